"""A bounded, repeatable sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, usable: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of at most `most` labelled documents.

    Rows with a null label, or for which `usable` (a condition on doc_id) does
    not hold, are left out. The `most` smallest hashes of doc_id are taken, so
    the sample neither follows the storage order nor changes between runs. Its
    bound is what makes broadcasting the chosen ids safe.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isNotNull())
    if usable is not None:
        known = known.where(usable)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
