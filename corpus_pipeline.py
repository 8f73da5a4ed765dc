"""From raw documents to token ids: low quality, near duplicates, benchmark passages and secrets go first.

Every stage takes (session, documents, folder of tables) and returns a DataFrame,
which is written as Parquet and read again as the next stage's documents. All but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.llm import contamination, line_quality, near_duplicates, secrets, sentence_pieces
from velotally.llm.queries import piece_model
from velotally.workspace import new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the line-quality field scores below 0.7; it is fitted on the labelled ones."""
    field = line_quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(line_quality.quality(F.col("text"), field) >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group that shares 80 % of its 5-word shingles."""
    groups = near_duplicates.group_near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more are benchmark passages."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where(contamination.is_contaminated()).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts."""
    return secrets.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every text that is left."""
    return sentence_pieces.encode(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `<folder>/documents.parquet`; the result is that of the last one."""
    kept = new_run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{number}")
        docs = spark.read.parquet(f"{kept}/{number}")
    return docs
