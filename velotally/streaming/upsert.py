"""Keep one current observation per feed and hour while observations arrive.

Every micro-batch is appended; the current row of a (feed_id, ts), the one
with the latest ``loaded_at``, is resolved when the table is read.  So no
batch rewrites earlier data, and neither a replay, nor a new checkpoint, nor
an older load that arrives late can change the result.  ``compact`` writes the
current rows to a new folder when the appended ones have grown too many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from velotally.operators.latest import OBSERVATION_KEY, latest_rows


def append_batch(batch: DataFrame, target_dir: str) -> None:
    """Append the batch's current rows; a replayed batch adds copies, which reading resolves."""
    latest_rows(batch, OBSERVATION_KEY).write.mode("append").parquet(target_dir)


def start_upsert(obs_stream: DataFrame, target_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start merging an observation stream into ``target_dir``."""
    writer = obs_stream.writeStream.foreachBatch(lambda batch, _: append_batch(batch, target_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per feed and hour: the one loaded last."""
    return latest_rows(spark.read.parquet(target_dir), OBSERVATION_KEY)


def compact(spark: SparkSession, target_dir: str, compacted_dir: str) -> None:
    """Write the current rows to the new folder ``compacted_dir``, from which a stream can go on."""
    read_target(spark, target_dir).write.mode("errorifexists").parquet(compacted_dir)
