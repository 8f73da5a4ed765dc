"""Exact n-gram Jaccard join with PartEnum signatures.

Two sets with a Jaccard similarity of at least t differ in at most k elements,
where k follows from their sizes. PartEnum hashes the elements of a size band
into more than k/2 partitions of two or three parts each. Some partition then
holds at most one difference, and leaving out the part it falls in, the rest is
equal in both sets. So each set enumerates its partitions' subsets without one
part, and similar sets always share one such signature.

Equal sets are linked by their hashes. A signature that only a few sets share gives
all their pairs; most of these merely have a passage in common, which sketches of the
sets show before any text is fetched. No step emits all pairs of a larger group: its
sets are compared with the first of them, their hub. From the differences follows what most sets of the group hold, the consensus. Two sets
that differ from it in no common element are linked only if both are close to it,
and then the closest set of all is linked with both. Other pairs are compared if
neither joins them already and a prefix filter over their deviations from the
consensus finds a common one. Copies rarely share those, as their own edits are rare
and what the hub alone has edited is no deviation of theirs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velotally.llm.components import connected_components
from velotally.workspace import new_run_folder

#: Bits of a bitmap; sets of one task remembered to skip equal ones; the largest group that gives all its pairs.
BITS, IDENTITIES, FREQUENT = 192, 1_000_000, 8
#: Sets of a group whose deviations one call counts, about; larger groups are dealt out in parts.
PART = 1000
#: Rows of 64 bits, at most, in the table of ids that is broadcast (a few megabytes).
ID_ROWS = 1 << 18
#: Rows, at most, that Spark hands to a Python function at once. Pairs carry two whole texts.
BATCH_ROWS = 1000
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads 64-bit values; products wrap around."""
    x = (values ^ np.uint64(seed)) * MIX_A
    x = (x ^ (x >> np.uint64(29))) * MIX_B
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `width` words (A-Z in lower case).

    A text with fewer words has its whole sequence as one; one without words, none.
    """
    index: defaultdict[bytes, int] = defaultdict(count().__next__)
    tokens = [np.fromiter(map(index.__getitem__, w), np.int64, len(w)) for w in ((t or b"").lower().split() for t in texts)]
    hashes = pd.util.hash_array(np.array([*index, b""], object), categorize=False)[:-1]
    out = []
    for at in tokens:
        own, n = hashes[at], min(width, len(at))
        code = np.full(len(at) - n + 1 if n else 0, n, np.uint64)
        for k in range(n):
            code = mix(code + own[k : k + len(code)])
        out.append(np.unique(code))
    return out


class PartEnum:
    """The size bands and partitions for sets that are similar by `percent` or more."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, edges = percent, [1]
        while edges[-1] < largest:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges)

    def differences(self, a: int, b: int) -> int:
        """The most elements in which linked sets of these sizes can differ."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def signatures(self, elements: np.ndarray) -> tuple[np.ndarray, int]:
        """A set signs for its band, and for the one below as the larger of a pair.

        The second value is how many of the signatures can be ignored: any set
        that is similar still shares another one.
        """
        band = int(np.searchsorted(self.edges, len(elements), side="right")) - 1
        signed = [self._sign(elements, b) for b in (band - 1, band) if b >= 0 and len(elements)]
        return np.concatenate([np.zeros(0, np.uint64), *[s for s, _ in signed]]).view(np.int64), min([spare for _, spare in signed], default=0)

    def _sign(self, elements: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        small = int(self.edges[band + 1]) - 1
        k = self.differences(small, small * 100 // self.percent)
        if k == 0:  # only equal sets link
            return np.zeros(0, np.uint64), 0
        partitions, parts = k // 2 + 1 + k // 8, 3 if k < 24 else 2
        spread = mix(elements, band + 1)
        slot = (spread % np.uint64(partitions * parts)).astype(np.int64)
        sums = np.zeros(partitions * parts, np.uint64)
        np.add.at(sums, slot, mix(spread))
        held = np.bincount(slot, minlength=len(sums)).reshape(partitions, parts)
        sums = sums.reshape(partitions, parts)
        rest, filled = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums, held.sum(axis=1, keepdims=True) - held > 0
        # At most k // 2 partitions hold two differences or more. Empty subsets say
        # nothing and are left out while more partitions than that have none.
        spare = int(filled.all(axis=1).sum()) - k // 2 - 1
        if spare < 0:
            filled[:] = True
        name = np.arange(sums.size, dtype=np.uint64).reshape(sums.shape) + np.uint64(band << 40)
        return mix(rest + mix(name))[filled], max(spare, 0)


def sketch(elements: np.ndarray) -> bytes:
    """A bit for every element or a little more, set if an odd number of elements falls on it."""
    bits = max(8, 1 << (len(elements) - 1).bit_length()) if len(elements) else 8
    return np.packbits(np.bincount((mix(elements, 3) % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1).tobytes()


def least_difference(p: bytes, q: bytes) -> int:
    """A number of elements in which the sets of two sketches differ at least.

    An element that only one set holds changes one bit. The longer sketch is folded to the length of the other.
    """
    short, long = sorted((np.frombuffer(p, np.uint8), np.frombuffer(q, np.uint8)), key=len)
    return int(np.unpackbits(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short).sum())


def _sign_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n, a, b, spare, signatures, sketch): set size, 128 bits that identify the set, its signatures and sketch.

    Of equal sets that one task reads, the first alone signs.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scheme, seen = PartEnum(percent), set()
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part, rows = batch.iloc[i : i + 1000], []
                for doc, own in zip(part["doc_id"], shingle_sets(list(part["text"]), width), strict=True):
                    name = tuple(int(mix(own, seed).sum(dtype=np.uint64).view(np.int64)) for seed in (7, 11))
                    rows.append((doc, len(own), *name, *(([], 0, b"") if name in seen else (*scheme.signatures(own), sketch(own)))))
                    if len(seen) >= IDENTITIES:
                        seen.clear()
                    seen.add(name)
                yield pd.DataFrame(rows, columns=["doc_id", "n", "a", "b", "signatures", "spare", "sketch"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        sign, "doc_id long, n long, a long, b long, signatures array<bigint>, spare int, sketch binary"
    )


def _find_copies(signed: DataFrame) -> DataFrame:
    """(doc_id) of the sets that equal an earlier one; several tasks can have signed the same set."""
    same = Window.partitionBy("n", "a", "b")
    return signed.select("doc_id", F.min("doc_id").over(same).alias("first")).where("doc_id != first").select("doc_id")


def _share_signatures(signed: DataFrame, stored: Callable[[DataFrame, str], DataFrame], copies: DataFrame | None = None) -> DataFrame:
    """(x, y, deviations): the pairs to compare of sets that share a signature, `copies` (doc_id) left out.

    Groups of at most FREQUENT sets give all their pairs. Common passages put
    unrelated sets together in larger ones. A set leaves these if they are no more
    than it can spare; sets that truly have many copies cannot spare theirs and stay.
    Each is paired with the first of its group, the hub x. `deviations` tells that
    x is the hub of several sets, whose own pairs are still to be found.
    """
    group = Window.partitionBy("signature")
    rows = signed.select("doc_id", F.explode("signatures").alias("signature"))
    shared = stored(rows.withColumn("size", F.count("*").over(group)).where("size > 1"), "shared")
    if copies is not None:
        shared = stored(shared.join(copies, "doc_id", "left_anti").withColumn("size", F.count("*").over(group)).where("size > 1"), "different")
    crowded = shared.where(F.col("size") > FREQUENT)
    crowds = crowded.groupBy("doc_id").agg(F.count("*").alias("crowds"))
    leaving = stored(crowds.join(signed.select("doc_id", "spare"), "doc_id").where("crowds <= spare").select("doc_id"), "leaving")
    staying = crowded.join(leaving, "doc_id", "left_anti").withColumn("x", F.min("doc_id").over(group))
    stars = staying.where("x != doc_id").select("x", F.col("doc_id").alias("y")).distinct()
    stars = stars.withColumn("deviations", F.count("*").over(Window.partitionBy("x")) > 1)
    few = shared.where(F.col("size") <= FREQUENT).groupBy("signature").agg(F.collect_list("doc_id").alias("sets"))
    pairs = few.select("sets", F.explode("sets").alias("x")).select("x", F.explode("sets").alias("y")).where("x < y")
    return pairs.withColumn("deviations", F.lit(False)).unionByName(stars).groupBy("x", "y").agg(F.max("deviations").alias("deviations"))


def _merge_hubs(pairs: DataFrame, signed: DataFrame, percent: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """`pairs` (x, y, deviations) with the groups of similar hubs made one, so that few sets belong to several.

    The signatures of a text's many near copies have different first sets, each the hub
    of much the same group. A hub that is also a set of another hub, and about as close
    to it as two sets that link with a third, hands over its group and joins it itself.
    So sets that had a common hub still have one.
    """
    stars = pairs.where("deviations")
    between = stars.join(stars.select(F.col("x").alias("y")).distinct(), "y", "left_semi").withColumn("deviations", F.lit(False))
    close = _without_far_pairs(between.select("x", "y", "deviations"), signed, percent * percent // 100)
    moves = stored(close.groupBy(F.col("y").alias("hub")).agg(F.min("x").alias("into")), "moves")
    moved = stars.join(moves, stars["x"] == moves["hub"], "left").select(F.coalesce("into", "x").alias("x"), "y")
    merged = moved.unionByName(moves.select(F.col("into").alias("x"), F.col("hub").alias("y"))).where("x != y").distinct()
    return pairs.where("not deviations").unionByName(merged.withColumn("deviations", F.lit(True))).groupBy("x", "y").agg(F.max("deviations").alias("deviations"))


def _without_far_pairs(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """`pairs` (x, y, deviations) without those that sizes or sketches show to be unlinked; all with deviations stay."""

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scheme = PartEnum(percent)
        for b in batches:
            sets = zip(b["deviations"], b["n1"], b["n2"], b["sketch1"], b["sketch2"], strict=True)
            yield b.loc[[d or least_difference(p, q) <= scheme.differences(m, n) for d, m, n, p, q in sets], ["x", "y", "deviations"]]

    first, second = (signed.select(F.col("doc_id").alias(side), F.col("n").alias(f"n{i}"), F.col("sketch").alias(f"sketch{i}")) for i, side in ((1, "x"), (2, "y")))
    sizes = f"deviations or (100 * n1 >= {percent} * n2 and 100 * n2 >= {percent} * n1)"
    return pairs.join(first, "x").join(second, "y").where(sizes).mapInPandas(near, "x long, y long, deviations boolean")


def _probably_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) without most of those that `wanted` (id) lacks; all that it has stay.

    Ids hash to the bits of a table of at most ID_ROWS rows, whatever their number.
    The more ids there are, the more other documents stay.
    """
    spread = lambda c: F.pmod(F.xxhash64(c), F.lit(64 * ID_ROWS))
    bits = wanted.select(spread("id").alias("at")).groupBy(F.expr("at div 64").alias("row")).agg(F.expr("bit_or(shiftleft(1L, int(at % 64)))").alias("held"))
    placed = docs.withColumn("at", spread("doc_id")).withColumn("row", F.expr("at div 64"))
    return placed.join(F.broadcast(bits), "row").where("getbit(held, int(at % 64)) = 1").select("doc_id", "text")


def bitmap(elements: np.ndarray) -> list[int]:
    """BITS bits, each set if an element falls on it, as signed 64-bit numbers.

    Two sets differ in at least as many elements as their bitmaps do in bits.
    """
    bits = np.zeros(BITS, np.uint8)
    bits[elements.view(np.uint64) % np.uint64(BITS)] = 1
    return np.packbits(bits).view(np.int64).tolist()


def _compare(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(x, y, linked, size_x, n, added, removed) for `pairs` (x, y, deviations).

    `n` is the size of y, `added` what it adds to x and `removed` what it lacks,
    both sorted; they are null where `deviations` is false. Texts travel to their
    pairs, as they are half as large as their sets of hashes.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in (batch.iloc[i : i + 500] for batch in batches for i in range(0, len(batch), 500)):
            hubs = b.drop_duplicates("x")
            firsts = dict(zip(hubs["x"], shingle_sets(list(hubs["p"]), width), strict=True))
            rows = []
            for r, q in zip(b.itertuples(), shingle_sets(list(b["q"]), width), strict=True):
                p = firsts[r.x]
                where = np.searchsorted(p, q)
                shared = (where < len(p)) & (p[np.minimum(where, len(p) - 1)] == q)
                common = int(shared.sum())
                added = removed = None
                if r.deviations:
                    lost = np.ones(len(p), bool)
                    lost[where[shared]] = False
                    added, removed = q[~shared].view(np.int64), p[lost].view(np.int64)
                linked = 100 * common >= percent * (len(p) + len(q) - common)
                rows.append((r.x, r.y, linked, len(p), len(q), added, removed))
            yield pd.DataFrame(rows, columns=["x", "y", "linked", "size_x", "n", "added", "removed"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    second, first = (_probably_in(texts, pairs.select(F.col(side).alias("id"))).toDF(side, text) for side, text in (("y", "q"), ("x", "p")))
    full = pairs.join(second, "y").join(first, "x")
    return full.select("x", "y", "deviations", "p", "q").mapInPandas(
        compare, "x long, y long, linked boolean, size_x long, n long, added array<bigint>, removed array<bigint>"
    )


def count_deviations(part: pd.DataFrame) -> pd.DataFrame:
    """(x, element, gained, times): in how many sets of a part of hub x's group an element is added or removed.

    If the part is the whole group, elements that the consensus does not need are left out.
    """
    found = []
    for name, gained in (("added", True), ("removed", False)):
        elements, times = np.unique(np.concatenate(list(part[name])).astype(np.int64), return_counts=True)
        if part["parts"].iloc[0] == 1:
            usual = 2 * times > part["sets"].iloc[0]
            elements, times = elements[usual], times[usual]
        found.append(pd.DataFrame({"x": part["x"].iloc[0], "element": elements, "gained": gained, "times": times}))
    return pd.concat(found)


def _place_around_consensus(stars: DataFrame, percent: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(hub, y, linked, n, plus, minus, bits, prefix) of the sets, the hub included, of every hub that does not join all.

    Deviations are from the consensus, the elements that more than half of the hub's
    sets hold: `plus` elements that y adds and `minus` that it lacks. `bits` are the
    bitmaps of both. `prefix` has the first k + 1 of them, added ones first, each
    kind by value; k is the most in which y can differ from a linked set.
    """
    groups = stars.where("added is not null")
    sizes = groups.groupBy("x").agg((F.count("*") + 1).alias("sets"), F.max("size_x").alias("size_x"), F.min("linked").alias("joins_all"))
    hubs = stored(sizes.where("not joins_all").drop("joins_all"), "hubs")
    members = groups.join(hubs.select("x"), "x", "left_semi")
    part = F.pmod(F.xxhash64("y"), F.col("parts")).alias("part")
    dealt = members.join(hubs.select("x", "sets", F.expr(f"sets div {PART} + 1").alias("parts")), "x").select("x", part, "parts", "sets", "added", "removed")
    changes = dealt.groupBy("x", "part").applyInPandas(count_deviations, "x long, element long, gained boolean, times long")
    usual = changes.groupBy("x", "element", "gained").agg(F.sum("times").alias("times")).join(hubs, "x").where("2 * times > sets")
    usual = usual.groupBy("x").agg(*[F.collect_list(F.when(F.col("gained") == kind, F.col("element"))).alias(name) for name, kind in (("gains", True), ("losses", False))])
    usual = stored(usual, "usual")
    nothing = F.array().cast("array<bigint>")
    own = hubs.select("x", F.col("x").alias("y"), F.lit(True).alias("linked"), F.col("size_x").alias("n"), nothing.alias("added"), nothing.alias("removed"))
    everyone = members.select(*own.columns).unionByName(own).join(usual, "x", "left")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scheme, ids = PartEnum(percent), lambda values: np.asarray([] if values is None else values, np.int64)
        for b in batches:
            rows = []
            for r in b.itertuples():
                added, removed, gains, losses = ids(r.added), ids(r.removed), ids(r.gains), ids(r.losses)
                plus = np.union1d(np.setdiff1d(added, gains), np.setdiff1d(losses, removed))
                minus = np.union1d(np.setdiff1d(removed, losses), np.setdiff1d(gains, added))
                prefix = np.concatenate([plus, minus])[: scheme.differences(r.n, r.n * 100 // percent) + 1]
                rows.append((r.x, r.y, r.linked, r.n, len(plus), len(minus), bitmap(plus) + bitmap(minus), prefix))
            yield pd.DataFrame(rows, columns=["hub", "y", "linked", "n", "plus", "minus", "bits", "prefix"])

    return everyone.mapInPandas(
        place, "hub long, y long, linked boolean, n long, plus long, minus long, bits array<bigint>, prefix array<bigint>"
    )


def _find_centres(placed: DataFrame, percent: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """`placed` with `centre`, the hub's set that is closest to the consensus for its size, and whether y is `near` it.

    The distances of two sets from the consensus bound their own. Where that bound
    links them, it links either with the centre, and both are near.
    """
    distance = (100 + percent) * (F.col("plus") + F.col("minus")) - (100 - percent) * F.col("n")
    ranked = placed.withColumn("distance", distance)
    centres = stored(ranked.groupBy("hub").agg(F.min("distance").alias("least"), F.min_by("y", "distance").alias("centre")), "centres")
    return ranked.join(centres, "hub").withColumn("near", F.col("distance") + F.col("least") <= 0).drop("distance", "least")


def _missed_pairs(placed: DataFrame, percent: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(x, y): pairs of one hub's sets that neither hub nor centre joins and that may be linked.

    Such sets deviate from the consensus in common elements. Beyond the first k + 1
    of its deviations, a set has too few left to be linked through them; for a pair,
    the places of the first common element bound how many more can follow. Elements
    that the consensus lacks come first. If the first common one is its own, the sets
    share no added element, which bounds their distance by their numbers of
    deviations alone. Bitmaps of the deviations rule out most of what is left.
    """
    c = F.col
    most = lambda a, b: F.floor((100 - percent) * (a + b) / (100 + percent))
    total, farthest = c("plus") + c("minus"), most(c("n"), F.floor(100 * c("n") / percent))
    # An element that only one set deviates in, or only sets near the centre or linked with the hub, finds no pair.
    # These are most, so they go before anything but the elements themselves is shuffled.
    places = placed.select("hub", "y", "near", "linked", total.alias("total"), farthest.alias("most"), F.posexplode("prefix").alias("rank", "element"))
    shared = places.groupBy("hub", "element").agg(
        F.count("*").alias("sets"), F.min("near").alias("all_near"), F.min("linked").alias("all_linked"), F.min("total").alias("least")
    ).where("sets > 1 and not all_near and not all_linked")
    shared = stored(shared.select("hub", "element", "least"), "shared_deviations")
    # After a first common element this late, too few can follow, even with the set that deviates least.
    places = places.join(shared, ["hub", "element"]).where("2 * rank <= most + total - least").select("hub", "y", "rank", "element")
    places = stored(places.join(placed.drop("prefix", "centre"), ["hub", "y"]), "places")
    columns = ["y", "linked", "near", "n", "plus", "minus", "rank", "bits"]
    left, right = (places.select("hub", "element", *[c(name).alias(f"{name}{side}") for name in columns]) for side in (1, 2))
    both_added = (c("rank1") < c("plus1")) & (c("rank2") < c("plus2"))
    near = both_added | (c("plus1") + c("plus2") + F.abs(c("minus1") - c("minus2")) <= most(c("n1"), c("n2")))
    total1, total2 = c("plus1") + c("minus1"), c("plus2") + c("minus2")
    follow = 2 * F.least(total1 - c("rank1"), total2 - c("rank2")) >= total1 + total2 - most(c("n1"), c("n2"))
    apart = reduce(add, [F.bit_count(c("bits1")[i].bitwiseXOR(c("bits2")[i])) for i in range(2 * BITS // 64)])
    sizes = (100 * c("n1") >= percent * c("n2")) & (100 * c("n2") >= percent * c("n1"))
    once = c("near2") | (c("y1") < c("y2"))
    possible = once & ~(c("linked1") & c("linked2")) & sizes & near & follow & (apart <= most(c("n1"), c("n2")))
    found = left.where("not near1").join(right, ["hub", "element"]).where(possible)
    return found.select(F.least("y1", "y2").alias("x"), F.greatest("y1", "y2").alias("y")).distinct()


def remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside pass at most BATCH_ROWS rows to Python at once; the session's own setting is back afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = spark.conf.get(name)
    spark.conf.set(name, str(min(int(own), BATCH_ROWS) if int(own) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, own)


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    Documents link when the Jaccard similarity of their sets of `width`-word
    shingles is `percent` or more; the component is the smallest doc_id that
    links lead to, itself included. Null texts and texts without words link with
    nothing. doc_id must be unique. Needs a shared checkpoint folder.
    """
    with small_batches(docs.sparkSession):  # all Python functions run before this returns
        return _group(docs, width, percent)


def _group(docs: DataFrame, width: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    run = new_run_folder(spark, "near-duplicates")  # also sets the session's checkpoint folder

    def stored(frame: DataFrame, name: str) -> DataFrame:
        """Written and read again: later joins know its size, and need not shuffle large sets to meet a small table."""
        frame.write.parquet(f"{run}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{run}/{name}")

    signed = stored(_sign_documents(docs, width, percent), "signed")
    equal, signing = ["n", "a", "b"], signed.where(F.size("signatures") > 0)
    shared = stored(_share_signatures(signing, stored, stored(_find_copies(signing), "copies")), "shared_pairs")
    pairs = stored(_without_far_pairs(_merge_hubs(shared, signing, percent, stored), signing, percent), "pairs")
    signed = stored(signed.select("doc_id", *equal, (F.size("signatures") > 0).alias("signs")), "identities")
    remove_folder(spark, f"{run}/signed")  # written above, and large
    first = signed.where("n > 0").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    stars = stored(_compare(pairs, docs, width, percent), "stars")
    placed = stored(_find_centres(stored(_place_around_consensus(stars, percent, stored), "placed"), percent, stored), "centred")
    centred = placed.where("near and y != centre").select(F.col("centre").alias("x"), "y")
    missed = stored(_missed_pairs(placed, percent, stored).withColumn("deviations", F.lit(False)), "missed")
    rest = _compare(missed, docs, width, percent)
    equals = signed.where("signs").join(first, equal).where("first != doc_id").select(F.col("first").alias("x"), F.col("doc_id").alias("y"))
    links = reduce(DataFrame.unionByName, [equals, centred, *[f.where("linked").select("x", "y") for f in (stars, rest)]])
    components = connected_components(links.toDF("a", "b"))
    classes = first.join(components, first["first"] == components["node"], "left").select(*equal, F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", *equal).join(classes, equal, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
