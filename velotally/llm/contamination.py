"""Benchmark decontamination by a prefix-filtered set join.

A window of WINDOW consecutive item words occurs in a document only if all its
shingles do. So one shingle per window is enough to find candidates, and the
rarest one finds fewest: that prefix is joined, bounds on position and length
drop impossible alignments, and the words themselves decide.

Documents are read once. What leaves that pass are runs of benchmark words long
enough to hold a window, a small part of most corpora; shingle frequencies, the
join and the check work on those runs alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
SHINGLE = 3
#: Distinct benchmark words sent to the tasks at once; larger benchmarks are taken in blocks.
WORDS_AT_ONCE = 200_000

#: Bytes of a word stay (A-Z in lower case, all of non-ASCII characters), others become blanks.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for null."""
    return (text or b"").translate(WORD_BYTES).split()


def promising_runs(words: list[bytes], need: dict[bytes, int]) -> list[tuple[int, int]]:
    """(start, end) of the runs of benchmark words that may hold a window.

    `need` has the shortest window of each benchmark word. A word whose run is
    shorter than that cannot be in a window; without it, its run falls apart,
    until nothing changes.
    """
    short = np.frombuffer(bytes(map(need.get, words, repeat(0))), np.uint8)
    alive = short > 0
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]])))
        starts, ends = edges[::2], edges[1::2]
        length = np.zeros(len(words), np.int64)
        for s, e in zip(starts, ends, strict=True) if len(starts) < 8 else ():
            length[s:e] = e - s
        if len(starts) >= 8:
            length[alive] = np.repeat(ends - starts, ends - starts)
        left = alive & (length >= short)
        if (left == alive).all():
            return list(zip(starts.tolist(), ends.tolist(), strict=True))
        alive = left


def item_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, words) of the items that have words; repeated rows count once."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"item_id": b["item_id"], "words": [[w.decode() for w in words_of(t)] for t in b["text"]]})

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return items.mapInPandas(read, "item_id string, words array<string>").where(F.size("words") > 0).distinct()


def document_runs(docs: DataFrame, need: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_words, runs) per document; a run has its first word's position and its words."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sizes, starts, texts = [], [], []
            for text in b["text"]:
                words = words_of(text)
                runs = promising_runs(words, need)
                sizes.append(len(words))
                starts.append([s for s, _ in runs])
                texts.append([b" ".join(words[s:e]).decode() for s, e in runs])
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_words": sizes, "starts": starts, "texts": texts})

    read_docs = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        read, "doc_id long, n_words long, starts array<int>, texts array<string>"
    )
    return read_docs.select("doc_id", "n_words", F.arrays_zip("starts", "texts").alias("runs"))


def _shingle(words: Column, at: Column, size: Column) -> Column:
    """The hash of `size` words from the 0-based position `at`."""
    return F.xxhash64(F.slice(words, at + 1, size))


def _positions(n_words: Column, width: int) -> Column:
    """array<struct<i, w>>: where a shingle of `width` words can start."""
    starts = F.when(n_words >= width, F.sequence(F.lit(0), n_words - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("i"), F.lit(width).alias("w")))


def _rarest(items: DataFrame, placed: DataFrame) -> DataFrame:
    """(item_id, words, size, key, at, first, last): the prefix shingle of each window.

    Windows first..last of an item share the shingle `key` at item position `at`.
    A window with a shingle that no document has is left out.
    """
    sized = items.select(
        "item_id", "words", F.least(F.lit(WINDOW), F.size("words")).alias("size"), F.least(F.lit(SHINGLE), F.size("words")).alias("width")
    )
    shingles = sized.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias("at")
    ).withColumn("key", _shingle(F.col("words"), F.col("at"), F.col("width")))
    counts = placed.join(shingles.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.count("*").alias("n"))
    counted = shingles.join(counts, "key", "left")
    # The windows that hold the shingle at `at` start between these bounds.
    windows = counted.withColumn(
        "window",
        F.explode(
            F.sequence(
                F.greatest(F.lit(0), F.col("at") + F.col("width") - F.col("size")), F.least(F.col("at"), F.size("words") - F.col("size"))
            )
        ),
    )
    best = windows.groupBy("item_id", "words", "size", "window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "at")).alias("best")
    )
    return best.where("best.n > 0").groupBy("item_id", "words", "size", F.col("best.key").alias("key"), F.col("best.at").alias("at")).agg(
        F.min("window").alias("first"), F.max("window").alias("last")
    )


def _hits(items: DataFrame, read: DataFrame, widths: list[int]) -> DataFrame:
    """(doc_id, item_id, start, end): document words covered by an item's window."""
    runs = read.select("doc_id", F.explode("runs").alias("run")).select(
        "doc_id", F.col("run.starts").alias("start"), F.split("run.texts", " ").alias("words")
    )
    each = F.explode(F.concat(*[_positions(F.size("words"), w) for w in widths]))
    reach = WINDOW - 1
    spots = runs.select("doc_id", "start", "words", each.alias("p")).select(
        "doc_id",
        _shingle(F.col("words"), F.col("p.i"), F.col("p.w")).alias("key"),
        (F.col("start") + F.col("p.i")).alias("spot"),
        F.least(F.col("p.i"), F.lit(reach)).alias("before"),
        F.slice("words", F.greatest(F.lit(0), F.col("p.i") - reach) + 1, F.lit(2 * reach + SHINGLE)).alias("around"),
    )
    prefixes = _rarest(items, spots.select("key"))
    found = spots.join(prefixes, "key").where(F.size("around") >= F.col("size"))
    around, words, size = F.col("around"), F.col("words"), F.col("size")
    offset = F.col("before") - F.col("at")  # of the item's first word within `around`
    matching = F.filter(
        F.sequence("first", "last"),
        lambda w: F.when(
            (offset + w >= 0) & (offset + w + size <= F.size(around)),
            F.slice(around, F.greatest(offset + w, F.lit(0)) + 1, size) == F.slice(words, w + 1, size),
        ).otherwise(False),
    )
    return found.select("doc_id", "item_id", "size", (F.col("spot") - F.col("at")).alias("zero"), F.explode(matching).alias("w")).select(
        "doc_id", "item_id", (F.col("zero") + F.col("w")).alias("start"), (F.col("zero") + F.col("w") + F.col("size")).alias("end")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of `docs`.

    `n_hit` counts the words inside occurrences of WINDOW consecutive item words
    (of all words, for a shorter item); `item_ids` lists the items found, as
    sorted strings. Null and empty texts have no words, an item without words is
    never found, an item without an id counts for `n_hit` only. doc_id must be
    unique. The session needs a checkpoint folder for what is kept of the texts.
    """
    items = item_words(benchmark)
    distinct = items.select(F.explode("words").alias("w")).agg(F.count_distinct("w")).first()[0]
    blocks = 1 + distinct // words_at_once
    hits, sizes = [], None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block) if blocks > 1 else items
        need = own.select(F.explode("words").alias("w"), F.least(F.lit(WINDOW), F.size("words")).alias("n")).groupBy("w").agg(F.min("n").alias("n"))
        shortest = {r["w"].encode(): r["n"] for r in need.collect()}
        read = document_runs(docs, shortest).checkpoint()
        sizes = sizes or read.select("doc_id", "n_words")
        hits.append(_hits(own, read, sorted({min(SHINGLE, n) for n in shortest.values()} | {SHINGLE})))
    spans = reduce(DataFrame.unionAll, hits).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["upto"], s["start"]))).alias("n"),
            F.greatest(acc["upto"], s["end"]).alias("upto"),
        ),
        lambda acc: acc["n"],
    )
    return sizes.join(spans.select("doc_id", covered.alias("n_hit"), "item_ids"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """At least one hit, and hits make up a twentieth of the words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
