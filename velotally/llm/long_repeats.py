"""Removes long strings that occur more than once in a corpus, byte by byte.

Equal strings have to meet in one task. Every window of `length` bytes is named by
the least hash among its runs of ANCHOR bytes, its anchor; equal windows have equal
anchors. Neighbouring windows mostly share theirs and travel together, as a segment.
Segments whose anchor occurs once in the corpus are unique, and equal segments are
counted like words, so that a passage's copies cost no more than their names.

Only different segments with a common anchor are compared as text. Each task sorts
the suffixes of a bucket of them into a Burrows-Wheeler transform. Where a run of
equal letters goes on, a match is its left neighbour's without the first letter. So
lengths are measured at the ends of runs alone, of which repetitive text has few, and
then streamed through the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.workspace import new_run_folder

ANCHOR = 48  # bytes
SLICE = 1 << 20  # bytes that are hashed at once; longer texts are cut with an overlap
SEGMENT = 256  # windows that a segment has at most
BUCKET = 1 << 20  # bytes of segments that a task sorts at once
CROWD = 8000  # segments of one anchor from which on windows are counted by their hashes

BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(BASE)
    return x ^ (x >> np.uint64(29))


def slide(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`function` (a minimum or maximum) over every `width` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = function(values[:-reach], values[reach:]), 2 * reach
    return function(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


class Hasher:
    """Polynomial hashes of all strings of a text from their prefixes' sums."""

    def __init__(self, length: int):
        size = 2 * SLICE + 2 * length
        self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * self.up[: len(data)])])

    def strings(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (sums[ends] - sums[starts]) * self.down[starts]


def cut_segments(data: np.ndarray, ends: np.ndarray, hasher: Hasher, length: int) -> tuple[np.ndarray, ...]:
    """(start, windows, anchor, whole, repeats) of the segments of joined texts that end at `ends`.

    `whole` is the segment's hash. `repeats` says that its anchor's string may occur
    in it twice, so that it can repeat itself.
    """
    width = length - ANCHOR + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    sums = hasher.sums(data)
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * hasher.down[: len(data) - ANCHOR + 1])
    least = slide(np.minimum, grams, width)
    at = np.arange(len(least))
    inside = at + length <= ends[np.searchsorted(ends, at, side="right")]
    changes = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
    windows = np.diff(np.append(changes, len(least)))
    windows, changes = windows[inside[changes]], changes[inside[changes]]
    # Where a string is some window's least, the greatest of the least values around is its own.
    around = np.pad(least, width - 1)
    chosen = np.flatnonzero(slide(np.maximum, around, width) == grams)
    order = np.lexsort((chosen, grams[chosen]))
    first, second = chosen[order][:-1], chosen[order][1:]
    close = (grams[first] == grams[second]) & (second - first <= width)
    low, high = np.minimum(second[close] - width + 1, first[close]), first[close]
    marks = np.zeros(len(changes) + 2, np.int64)
    np.add.at(marks, np.maximum(np.searchsorted(changes, low, side="right") - 1, 0), 1)
    np.add.at(marks, np.searchsorted(changes, high, side="right"), -1)
    repeats = np.cumsum(marks)[: len(changes)] > 0
    parts = -(-windows // SEGMENT)
    of = np.repeat(np.arange(len(changes)), parts)
    skipped = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
    start, windows = changes[of] + skipped, np.minimum(windows[of] - skipped, SEGMENT)
    whole = mix(hasher.strings(sums, start, start + windows + length - 1) + windows.astype(np.uint64))
    return start, windows, least[changes][of], whole, repeats[of]


def _slices(texts: pd.Series, ids: pd.Series, length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(doc_id, offset, bytes) in lists of about SLICE bytes; a long text's slices overlap by all but one byte of a window."""
    held, size = [], 0
    for doc, text in zip(ids, texts, strict=True):
        for offset in range(0, max(len(text or b"") - length + 1, 0), SLICE):
            part = text[offset : offset + SLICE + length - 1]
            held.append((doc, offset, part))
            size += len(part)
            if size >= SLICE:
                yield held
                held, size = [], 0
    if held:
        yield held


def find_segments(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, windows, anchor, whole, repeats) of every segment of `texts` (doc_id, text as bytes)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(length)
        for batch in batches:
            for held in _slices(batch["text"], batch["doc_id"], length):
                ends = np.cumsum([len(part) for _, _, part in held])
                data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
                start, windows, anchor, whole, repeats = cut_segments(data, ends, hasher, length)
                text = np.searchsorted(ends, start, side="right")
                shift = np.array([offset for _, offset, _ in held]) - np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": np.array([doc for doc, _, _ in held])[text], "start": start + shift[text], "windows": windows,
                    "anchor": anchor.view(np.int64), "whole": whole.view(np.int64), "repeats": repeats,
                })

    return texts.mapInPandas(find, "doc_id long, start long, windows int, anchor long, whole long, repeats boolean")


class RunIndex:
    """The Burrows-Wheeler transform of several strings, with match lengths at the ends of its runs."""

    def __init__(self, strings: list[bytes]):
        self.ends = np.cumsum([len(s) for s in strings])
        data = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
        at = np.arange(len(data))
        self.left = np.repeat(self.ends, np.diff(self.ends, prepend=0)) - at
        self.data, self.levels = data, []
        # Suffixes end with their string. They are ranked by 7 letters, then 14, 28 and so on.
        # A rank is the place of its first suffix in order; only suffixes that share theirs are sorted again.
        key = np.zeros(len(data), np.int64)
        for k in range(7):
            key = key * 257 + np.where(self.left > k, data[np.minimum(at + k, len(data) - 1)], 0)
        self.order, tied, rank = np.argsort(key, kind="stable"), at, np.zeros(len(data), np.int64)
        suffixes, key = self.order, key[self.order]
        reach, longest = 7, int(self.left.max(initial=0))
        while True:
            new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
            rank = rank.copy()
            rank[suffixes] = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            self.levels.append((reach, rank))
            shared = ~(new & np.append(new[1:], True)[: len(new)])
            tied, suffixes = tied[shared], suffixes[shared]
            if reach >= longest or not len(tied):
                break
            after = np.where(self.left[suffixes] > reach, rank[np.minimum(suffixes + reach, len(data) - 1)] + 1, 0)
            key, reach = rank[suffixes] * (len(data) + 1) + after, 2 * reach
            by_key = np.argsort(key, kind="stable")
            suffixes, key = suffixes[by_key], key[by_key]
            self.order[tied] = suffixes

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters the suffixes at `a` and `b` share."""
        most, length = np.minimum(self.left[a], self.left[b]), np.zeros(len(a), np.int64)
        for reach, rank in [*self.levels[::-1], *[(1, self.data)] * 6]:
            inside = length < most
            i, j = np.where(inside, a + length, 0), np.where(inside, b + length, 0)
            length += np.where(inside & (rank[i] == rank[j]), reach, 0)
        return np.minimum(length, most)

    def longest_matches(self, least: int = 0) -> np.ndarray:
        """Per letter, how long the string from it on occurs elsewhere too; matches shorter than `least` may come out shorter still."""
        lower, upper = self.order[:-1], self.order[1:]
        begins = np.zeros(len(self.data), bool)
        begins[np.concatenate([[0], self.ends[:-1]])[: len(self.ends)]] = True
        run_ends = begins[lower] | begins[upper] | (self.data[lower - 1] != self.data[upper - 1])
        for reach, rank in reversed(self.levels):
            if reach <= least:  # most neighbours differ early
                run_ends &= rank[lower] == rank[upper]
                break
        a, b = lower[run_ends], upper[run_ends]
        shared, reach = self.common(a, b), np.zeros(len(self.data), np.int64)
        for sampled in (a, b):
            np.maximum.at(reach, sampled, sampled + shared)
        return np.maximum(np.maximum.accumulate(reach) - np.arange(len(reach)), 0)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same bytes as spans that neither overlap nor touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(starts) else np.zeros(0, bool)
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)] if len(starts) else reach


def _repeated_windows(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """(doc_id, start, end) of the spans of a bucket's single segments that occur in another one, or in themselves again."""
    matches = RunIndex(list(pieces["piece"])).longest_matches(length) >= length
    edges = np.flatnonzero(np.diff(np.concatenate([[False], matches, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2] - 1 + length
    text_ends = np.cumsum(pieces["piece"].map(len).to_numpy())
    text = np.searchsorted(text_ends, starts, side="right")
    shift = (pieces["start"].to_numpy() - np.concatenate([[0], text_ends[:-1]]))[text]
    found = pd.DataFrame({"doc_id": pieces["doc_id"].to_numpy()[text], "start": starts + shift, "end": ends + shift})
    return found[pieces["single"].to_numpy()[text]]


def _window_hashes(pieces: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, single, window): a digest of every window of `pieces`."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, start + i, single, hashlib.blake2b(piece[i : i + length], digest_size=16).digest())
                for doc, start, single, piece in zip(batch["doc_id"], batch["start"], batch["single"], batch["piece"], strict=True)
                for i in range(len(piece) - length + 1)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "single", "window"])

    return pieces.select("doc_id", "start", "single", "piece").mapInPandas(split, "doc_id long, start long, single boolean, window binary")


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], total: int) -> DataFrame:
    """`rows` joined with `counted`, whose column `n` says how many of the `total` rows have the key.

    Keys with very many rows are few, so they are broadcast and no task receives all of one's rows.
    """
    many = max(2000, total // 50_000)  # at most 50,000 keys have more
    frequent = F.broadcast(counted.where(F.col("n") > many))
    return rows.join(frequent, keys).unionByName(rows.join(frequent, keys, "left_anti").join(counted.where(F.col("n") <= many), keys))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per document: its UTF-8 bytes without repeated strings.

    A byte goes if a string of `length` bytes that covers it also starts anywhere
    else, in the same text or another. All copies go, the first included. Matches
    overlap freely, do not cross documents, and are judged on the texts as given.
    `n_spans` counts the runs of bytes that go. Null texts are empty. doc_id must be
    unique and not null.
    """
    spark = docs.sparkSession
    run = new_run_folder(spark, "long-repeats")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{run}/{name}")

    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    found = find_segments(texts, length)
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("repeats").alias("again")).where("n > 1 or again")
    anchors = stored(anchors.select("anchor", "n"), "anchors")
    total = anchors.agg(F.sum("n")).first()[0] or 0
    shared = stored(join_counted(found, anchors, ["anchor"], total).drop("n"), "shared")
    segments = shared.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"),
        F.max("windows").alias("windows"), F.max("repeats").alias("repeats"),
    )
    segments = stored(segments, "segments")
    kinds = segments.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("repeats").alias("again")).where("kinds > 1 or again")
    kinds = kinds.select("anchor", F.col("kinds").alias("n"))
    compared = join_counted(segments.withColumnRenamed("n", "copies"), kinds, ["anchor"], total)
    compared = stored(compared.select("doc_id", "start", "windows", "anchor", (F.col("copies") == 1).alias("single"), (F.col("n") > CROWD).alias("crowd")), "compared")
    size = compared.agg(F.sum(F.col("windows") + length - 1)).first()[0] or 0

    names = ["start", "windows", "anchor", "single", "crowd"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[i : i + 500] for b in batches for i in range(0, len(b), 500)):
            columns = {name: np.concatenate(list(batch[name])) for name in names}
            ends = columns["start"] + columns.pop("windows") + length - 1
            of = np.repeat(np.arange(len(batch)), batch["start"].map(len))
            texts = list(batch["text"])
            pieces = [texts[i][start:end] for i, start, end in zip(of.tolist(), columns["start"].tolist(), ends.tolist(), strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[of], **columns, "piece": pieces})

    by_doc = compared.groupBy("doc_id").agg(F.collect_list(F.struct(*names)).alias("segments"))
    by_doc = by_doc.select("doc_id", *[F.col("segments")[name].alias(name) for name in names])
    pieces = texts.join(by_doc, "doc_id").mapInPandas(cut, "doc_id long, start long, single boolean, crowd boolean, anchor long, piece binary")
    pieces = stored(pieces, "pieces")
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(size // BUCKET + 1))
    span = "doc_id long, start long, end long"
    matched = pieces.where("not crowd").groupBy(bucket.alias("bucket")).applyInPandas(lambda p: _repeated_windows(p, length), span)
    hashes = _window_hashes(pieces.where("crowd"), length)
    repeated = hashes.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    crowded = join_counted(hashes.where("single"), repeated, ["window"], size).select("doc_id", "start", (F.col("start") + length).alias("end"))
    copies = join_counted(shared, segments.where("n > 1").select("anchor", "whole", "n"), ["anchor", "whole"], total)
    spans = copies.select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")).unionByName(matched).unionByName(crowded)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"], strict=True):
                text = text or b""
                starts, ends = merge_spans(*(np.zeros(0, np.int64) if side is None else side for side in (starts, ends)))
                kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True))
                rows.append((doc, len(text), len(text) - len(kept), len(starts), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    removed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    removed = removed.select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    return texts.join(removed, "doc_id", "left").mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
