"""What conversations share from their start: a trie of their prefixes, as flat arrays.

A node stands for one sequence of first turns. Distinct prefixes are found by their
digests with ordinary aggregations. What has to be summed over subtrees is done in
shards that hold whole subtrees: a minimal perfect hash gives every digest of a
shard a slot, counts go to numpy arrays by slot, and a pass from the deepest level
up adds each slot to its parent's.

Subtrees too large for one shard are cut at the nodes that many conversations pass.
Those nodes are few, whatever the number of conversations, and are summed last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.workspace import new_run_folder

ROOT = bytes(16)

#: A node is crowded from this many conversations on, or from this share of all.
#: At one depth, conversations share no node, so at most CROWDS nodes of it are crowded.
CROWD, CROWDS = 50_000, 20_000
SHARD_NODES = 200_000
IDS_AT_ONCE = 10_000

NODE = "digest binary, parent binary, depth int, conv_id long, n_convs long"
SUMS = "n_children long, n_leaves long, saved_tokens long"


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys, given as rows of two 64-bit words.

    Level by level, keys that meet no other one in a table twice their number take
    their place, and the rest go on. A key's slot is the number of taken places
    before its own. The keys are kept by slot, so that strangers are recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        self.n, left = 0, keys
        while len(left):
            size = 2 * len(left) + 1
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((self.n, np.where(alone, np.cumsum(alone) - 1, -1)))
            self.n += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.zeros((self.n, 2), np.uint64)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xC2B2AE3D27D4EB4F) + keys[:, 1]
        return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)).astype(np.int64) % size

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        for level, (first, taken) in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            rank = taken[self._place(keys[open_], level, len(taken))]
            slots[open_] = np.where(rank < 0, -1, first + rank)
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 for keys that the table does not hold."""
        if not self.n:
            return np.full(len(keys), -1)
        found = self._slots(keys)
        return np.where((self.keys[found] == keys).all(axis=1), found, -1)


def words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds up one shard. Columns of NODE, `size` (code points of the last text) and SUMS of children elsewhere."""
    if nodes.empty:
        return nodes.assign(parent_conv_id=pd.Series(dtype="Int64"))
    keys = words(nodes["digest"])
    table = SlotTable(keys)
    slot, parent = table.slots(keys), np.full(table.n, -1)
    parent[slot] = table.slots(words(nodes["parent"].where(nodes["depth"] > 0, b"\xff" * 16)))
    scattered = {}
    for name in ("depth", "conv_id", "n_convs", "size", "n_children", "n_leaves", "saved_tokens"):
        scattered[name] = np.zeros(table.n, np.int64)
        scattered[name][slot] = nodes[name]
    depth, children, leaves, saved = (scattered[n] for n in ("depth", "n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (scattered["n_convs"] - 1) * scattered["size"]
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inside = level[parent[level] >= 0]
        np.add.at(leaves, parent[inside], leaves[inside])
        np.add.at(saved, parent[inside], saved[inside])
    above = pd.array(scattered["conv_id"][np.maximum(parent, 0)], "Int64")
    above[parent < 0] = pd.NA
    return nodes.assign(n_children=children[slot], n_leaves=leaves[slot], saved_tokens=saved[slot], parent_conv_id=above[slot])


def trace_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's prefixes from the root on, and their last texts' code points."""
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    said = F.concat(F.octet_length(empty("role")).cast("string"), F.lit(" "), empty("role"), empty("text"))
    rows = turns.select("conv_id", F.struct("turn", F.unhex(F.md5(said)).alias("said"), F.char_length(empty("text")).alias("size")).alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id").distinct(), allowMissingColumns=True)

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for said in batch["said"]:
                path = [ROOT]
                for turn in said:
                    path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
                paths.append(path)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "sizes": [[0, *s] for s in batch["sizes"]]})

    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.col("turns.said").alias("said"), F.col("turns.size").alias("sizes")).mapInPandas(
        trace, "conv_id long, path array<binary>, sizes array<int>"
    )


def _cut_subtrees(paths: DataFrame, crowded: frozenset[bytes]) -> DataFrame:
    """One row per conversation and prefix; `top` is the first one on the path that is not crowded, null for crowded ones."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, path, sizes in zip(batch["conv_id"], batch["path"], batch["sizes"], strict=True):
                first = next((i for i, digest in enumerate(path) if digest not in crowded), len(path))
                for depth, (digest, size) in enumerate(zip(path, sizes, strict=True)):
                    rows.append((None if depth < first else path[first], digest, path[depth - 1] if depth else None, depth, size, conv))
            yield pd.DataFrame(rows, columns=["top", "digest", "parent", "depth", "size", "conv_id"])

    return paths.mapInPandas(cut, "top binary, digest binary, parent binary, depth int, size int, conv_id long")


def digest_ends(paths: DataFrame) -> DataFrame:
    """(digest, ends_sha256): SHA-256 of the ascending, comma-joined ids of the conversations that end at a node.

    Ids are joined in ranges first. So a node at which very many conversations end
    is a few long rows to the task that hashes them one after the other.
    """

    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for digest, ids in zip(batch["digest"], batch["ids"], strict=True):
                if digest == at:
                    running.update(b",")
                else:
                    if at is not None:
                        done.append((at, running.hexdigest()))
                    at, running = digest, hashlib.sha256()
                running.update(ids.encode())
            yield pd.DataFrame(done, columns=["digest", "ends_sha256"])
        if at is not None:
            yield pd.DataFrame([(at, running.hexdigest())], columns=["digest", "ends_sha256"])

    ends = paths.select(F.element_at("path", -1).alias("digest"), "conv_id", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range"))
    joined = ends.groupBy("digest", "range").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined.repartition("digest").sortWithinPartitions("digest", "range").select("digest", "ids").mapInPandas(
        hash_rows, "digest binary, ends_sha256 string"
    )


def build_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in `turns` (conv_id, turn, role, text).

    `conv_id` is the smallest conversation with the prefix, `parent_conv_id` that of
    the prefix one turn shorter (null for the root, which has no turns), `n_convs`
    how many have it, `n_children` its continuations, `n_leaves` the prefixes below
    it that nothing continues, itself included. `saved_tokens` are the code points
    that are repeated below it and stored once here; `ends_sha256` is a digest of
    the conversations that say no more.

    Turns are ordered by `turn`, nulls first, repeated numbers by their contents;
    repeated rows are repeated turns. Null roles and texts count as empty. `members`
    (conv_id) adds conversations without turns. No rows give no nodes. A
    conversation is traced in one piece, as 20 bytes per turn.
    """
    spark = turns.sparkSession
    run = new_run_folder(spark, "prefix-trie")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{run}/{name}")

    paths = stored(trace_paths(turns, members), "paths")
    crowd = max(CROWD, paths.count() // CROWDS)
    passed = paths.select(F.explode("path").alias("digest")).groupBy("digest").agg(F.count("*").alias("n"))
    crowded = frozenset(bytes(r.digest) for r in passed.where(F.col("n") >= crowd).select("digest").toLocalIterator())
    # What follows from the digest is part of the key, so that the rest is numbers and aggregates before the shuffle.
    nodes = _cut_subtrees(paths, crowded).groupBy("top", "digest", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    nodes = stored(nodes, "nodes")
    nothing = [F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    shards = nodes.where("top is not null").count() // SHARD_NODES + 1
    schema = f"{NODE}, {SUMS}, parent_conv_id long"
    names = [part.split()[0] for part in schema.split(", ")]
    summed = lambda shard: sum_subtrees(shard)[names]
    light = nodes.where("top is not null").select("*", *nothing, F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard"))
    light = stored(light.groupBy("shard").applyInPandas(summed, schema), "light")
    if not crowded:
        found = light
    else:
        heavy = nodes.where("top is null")
        below = light.where("parent_conv_id is null and depth > 0").groupBy(F.col("parent").alias("digest")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
        )
        sums = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
        crown = stored(heavy.join(below, "digest", "left").select(*nodes.columns, *sums).groupBy("top").applyInPandas(summed, schema), "crown")
        # One row per crowded node, a bounded number.
        above = F.broadcast(crown.select(F.col("digest").alias("parent"), F.col("conv_id").alias("above")))
        found = light.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names).unionByName(crown)
    nobody = hashlib.sha256().hexdigest()
    return found.join(digest_ends(paths), "digest", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
    )
