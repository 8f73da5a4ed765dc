"""The corpus operators applied to a folder of tables, one function per query.

Tables are Parquet datasets named `<folder>/<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.llm import contamination, language_model, lexical_search, line_quality, long_repeats, near_duplicates, quality_rules, secrets, sentence_pieces, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """The document's part out of `parts`, by the CRC-32 of doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdicts of both policies per document."""
    ledger = quality_rules.build_ledger(_table(spark, folder, "documents"))
    base = quality_rules.passes(quality_rules.POLICIES["v1"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), quality_rules.passes(quality_rules.POLICIES["v2"]).alias("kept"), "failed_bits",
    )


def _predicted(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its lines, learnt without the held-out quarter."""
    docs, held = _table(spark, folder, "documents"), fold(4) == 2
    field = line_quality.train(docs, _table(spark, folder, "labels"), usable=~held)
    return _predicted(line_quality.score(docs, field), held, 0.7)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out fifth."""
    docs, held = _table(spark, folder, "documents"), fold(5) == 0
    machine = toxicity.train(docs, _table(spark, folder, "labels"), usable=~held)
    return _predicted(toxicity.score(docs, machine), held, 0.5)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and digest of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in secrets.STRONG],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*secrets.STRONG))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document are benchmark passages, and of which items."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"),
    )


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at `path`, by default piece_bpe_32k.model in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    return sentence_pieces.encode(_table(spark, folder, "documents"), piece_model())


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by word counts and by the language model, learnt without the held-out seventh."""
    held = fold(7) == 2
    scored, tokens = language_model.score_documents(_table(spark, folder, "documents"), ~held)
    return scored.select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share nine tenths of their 3-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), width=3, percent=90)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best by their words."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document are 200-byte strings that occur elsewhere too, and a digest of the rest."""
    found = long_repeats.remove_repeats(_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
