"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

A word's probability is that of its class, given the classes of the two words
before, times that of the word within its class. The log-bilinear model gives the
first factor: each context class predicts a vector, and its product with every
class's own vector, normalised, is the distribution. Counts over the whole
training corpus give the second.

Classes are the most frequent words and, for all others, groups by ending, which
tell languages and word forms apart. With a fixed number of classes all contexts
can be counted exactly, so the model learns from the whole corpus through a small
table, and scoring is a lookup in one batched matrix product.

Word counts have no bound, so nothing collects them. Documents are packed into
blocks of a bounded size, each with its distinct words. Blocks send those to
buckets of the vocabulary, the buckets add up, and every block gets back the
totals of its own words. A frequent word is one entry per block, and so never a
hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.workspace import new_run_folder

CLASSES = 64
#: Classes of single words: the end of a text and the most frequent ones.
SINGLE = 25
BLOCK_TOKENS = 2_000_000
#: Ends a text. No word holds a line feed.
END = b"\n"
BLOCK = "block long, doc_ids binary, sizes binary, learn binary, words binary, groups binary, counts binary, tokens binary"


def ending_class(word: bytes) -> int:
    """The class of a word that has none of its own, by its last two bytes."""
    return SINGLE + (word[-1] * 31 + word[-2:][0] * 7 + len(word[-2:])) % (CLASSES - SINGLE)


def pack_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """BLOCK rows: documents, their tokens as positions in the block's distinct words, and counts over learning documents."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        index: defaultdict[bytes, int] = defaultdict(count().__next__)
        ids, sizes, used, tokens = [], [], [], []

        def block() -> pd.DataFrame:
            words, every = list(index), np.concatenate(tokens)
            own = every[np.repeat(np.array(used, bool), sizes)]
            row = {
                "block": number, "doc_ids": np.array(ids, np.int64), "sizes": np.array(sizes, np.int32), "learn": np.array(used, bool),
                "words": pd.util.hash_array(np.array(words, object), categorize=False), "groups": np.array([ending_class(w) for w in words], np.uint8),
                "counts": np.bincount(own, minlength=len(words)).astype(np.int32), "tokens": every,
            }
            return pd.DataFrame([{k: v if k == "block" else v.tobytes() for k, v in row.items()}])

        for b in batches:
            for doc, text, flag in zip(b["doc_id"], b["text"], b["learn"], strict=True):
                words = (text or b"").lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
                ids.append(doc)
                sizes.append(len(words))
                used.append(flag)
                if sum(sizes) >= BLOCK_TOKENS if len(sizes) % 64 == 0 or len(words) > 10_000 else False:
                    yield block()
                    number += 1
                    index = defaultdict(count().__next__)
                    ids, sizes, used, tokens = [], [], [], []
        if ids:
            yield block()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")).mapInPandas(pack, BLOCK)


def total_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """Per bucket and block, the corpus counts of the block's words in that bucket.

    The first row of a bucket (block null) has its summary instead: tokens and
    words per ending class, then the hashes and counts of its most frequent words.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for block, words, groups, counts in zip(b["block"], b["words"], b["groups"], b["counts"], strict=True):
                words, groups, counts = np.frombuffer(words, np.uint64), np.frombuffer(groups, np.uint8), np.frombuffer(counts, np.int32)
                order, starts, present = by_bucket(words, buckets)
                ends = [*starts[1:], len(words)]
                yield pd.DataFrame({
                    "bucket": present, "block": block,
                    **{k: [v[order[s:e]].tobytes() for s, e in zip(starts, ends, strict=True)] for k, v in (("words", words), ("groups", groups), ("counts", counts))},
                })

    def add(key: tuple, b: pd.DataFrame) -> pd.DataFrame:
        words, groups, counts = (np.frombuffer(b"".join(b[c]), t) for c, t in (("words", np.uint64), ("groups", np.uint8), ("counts", np.int32)))
        own, first, at = np.unique(words, return_index=True, return_inverse=True)
        totals = np.bincount(at, counts, len(own)).astype(np.int64)
        known, group = totals > 0, groups[first]
        top = np.argsort(-totals, kind="stable")[:SINGLE]
        summary = np.concatenate([
            np.bincount(group, totals, CLASSES).astype(np.int64), np.bincount(group[known], minlength=CLASSES), own[top].view(np.int64), totals[top], group[top],
        ])
        ends = np.cumsum([len(w) // 8 for w in b["words"]])
        return pd.DataFrame({
            "bucket": key[0], "block": pd.array([None, *b["block"]], dtype="Int64"),
            "totals": [summary.tobytes(), *(t.tobytes() for t in np.split(totals[at], ends[:-1]))],
        })

    sent = blocks.select("block", "words", "groups", "counts").mapInPandas(send, "bucket long, block long, words binary, groups binary, counts binary")
    return sent.groupBy("bucket").applyInPandas(add, "bucket long, block long, totals binary")


def by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of `words` by bucket, the start of each bucket in it, and the buckets present."""
    bucket = (words % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    return order, starts, present


@dataclass
class Vocabulary:
    """Sums over the learning documents; `single` has the class of each word with one of its own."""

    tokens: int
    words: int
    single: dict[int, int]
    mass: np.ndarray

    @classmethod
    def gather(cls, totals: DataFrame) -> Vocabulary:
        """Adds up the buckets' summaries: sums in Spark, and the most frequent words of all."""
        cell = F.posexplode(F.col("summary"))

        def open_summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield pd.DataFrame({"summary": [np.frombuffer(t, np.int64) for t in b["totals"]]})

        read = totals.where("block is null").select("totals").mapInPandas(open_summary, "summary array<bigint>")
        sums = {r["pos"]: r["n"] for r in read.select(cell).where(F.col("pos") < 2 * CLASSES).groupBy("pos").agg(F.sum("col").alias("n")).collect()}
        n = (F.size("summary") - 2 * CLASSES).cast("int") / 3
        part = [F.slice("summary", (2 * CLASSES + 1 + i * n).cast("int"), n.cast("int")).alias(c) for i, c in enumerate(("word", "n", "group"))]
        best = read.select(*part).select(F.explode(F.arrays_zip("word", "n", "group")).alias("w")).select("w.*")
        top = best.where("n > 0").orderBy(F.desc("n"), "word").limit(SINGLE).collect()
        count_of, kinds = (np.array([sums.get(k + at, 0) or 0 for k in range(CLASSES)], float) for at in (0, CLASSES))
        tokens, words = int(count_of.sum()), int(kinds.sum())
        end = int(pd.util.hash_array(np.array([END], object), categorize=False).view(np.int64)[0])
        single = {end: 0}
        for r in top:
            if r["word"] != end and len(single) < SINGLE:
                single[r["word"]] = len(single)
        for r in top:
            if r["word"] in single:
                count_of[r["group"]] -= r["n"]
                kinds[r["group"]] -= 1
                count_of[single[r["word"]]] += r["n"]
                kinds[single[r["word"]]] += 1
        return cls(tokens, words, single, count_of + kinds + 1)

    def classes(self, words: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The class of each distinct word of a block."""
        own, out = words.view(np.int64), groups.astype(np.int64)
        for word, c in self.single.items():
            out[own == word] = c
        return out


def contexts(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """class before the last * CLASSES + last class, for each token; texts begin after two ends."""
    before = np.zeros((2, len(classes)), np.int64)
    starts = np.cumsum(sizes) - sizes
    for row, back in ((0, 1), (1, 2)):
        before[row, back:] = classes[:-back]
        for k in range(back):
            before[row, (starts + k)[sizes > k]] = 0
    return before[1] * CLASSES + before[0]


def count_contexts(blocks: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each context in the learning documents: CLASSES^2 by CLASSES."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(CLASSES**3, np.int64)
        for b in batches:
            for r in b.itertuples():
                sizes = np.frombuffer(r.sizes, np.int32)
                c = vocabulary.classes(np.frombuffer(r.words, np.uint64), np.frombuffer(r.groups, np.uint8))[np.frombuffer(r.tokens, np.int32)]
                codes = (contexts(c, sizes) * CLASSES + c)[np.repeat(np.frombuffer(r.learn, bool), sizes)]
                table += np.bincount(codes, minlength=len(table))
        at = np.flatnonzero(table)
        yield pd.DataFrame({"code": at, "n": table[at]})

    found = blocks.select("sizes", "learn", "words", "groups", "tokens").mapInPandas(tally, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(CLASSES**3)
    table[found["code"].to_numpy(np.int64)] = found["n"]
    return table.reshape(CLASSES**2, CLASSES)


def train_log_bilinear(table: np.ndarray, width: int = 24, noise: int = 12, steps: int = 1000, batch: int = 2048) -> np.ndarray:
    """log10 P(class | context) for all contexts, by noise-contrastive estimation.

    The model learns to tell observed classes from `noise` samples of the class
    distribution each. Without observations the classes are equally likely.
    """
    rng, seen = np.random.default_rng(0), table.sum()
    if not seen:
        return np.full(table.shape, -np.log10(table.shape[1]))
    share = (table.sum(axis=0) + 1) / (seen + table.shape[1])
    p = {"near": rng.normal(0, 0.1, (CLASSES, width)), "far": rng.normal(0, 0.1, (CLASSES, width)), "own": rng.normal(0, 0.1, (CLASSES, width)), "bias": np.log(share)}
    m, s = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    edges, noise_edges = np.cumsum(table.ravel() / seen), np.cumsum(share)
    for step in range(1, steps + 1):
        context, target = np.divmod(np.minimum(np.searchsorted(edges, rng.random(batch)), table.size - 1), CLASSES)
        far, near = np.divmod(context, CLASSES)
        guess = p["near"][near] + p["far"][far]
        classes = np.column_stack([target, np.minimum(np.searchsorted(noise_edges, rng.random((batch, noise))), CLASSES - 1)])
        score = np.einsum("bd,bkd->bk", guess, p["own"][classes]) + p["bias"][classes] - np.log(noise * share[classes])
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        error[:, 0] -= 1
        cells = (np.arange(batch)[:, None] * CLASSES + classes).ravel()
        spread = np.bincount(cells, error.ravel() / batch, batch * CLASSES).reshape(batch, CLASSES)
        to_guess, one = spread @ p["own"], np.eye(CLASSES)
        slope = {"own": spread.T @ guess, "bias": spread.sum(axis=0), "near": one[near].T @ to_guess, "far": one[far].T @ to_guess}
        rate = 0.03 * (1 - step / (steps + 1))
        for k, v in p.items():
            m[k] += 0.1 * (slope[k] - m[k])
            s[k] += 0.01 * (slope[k] ** 2 - s[k])
            v -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-8)
    scores = (p["far"][:, None] + p["near"][None]).reshape(-1, width) @ p["own"].T + p["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_documents(docs: DataFrame, learn: Column) -> tuple[DataFrame, int]:
    """SCORES for every row of `docs`, and the number of training tokens.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end
    per text; null counts as empty. Documents for which `learn` (a condition on
    doc_id) holds are learnt from. `base_score` is the log10 probability by word
    counts alone, `score` that by the model; a word never seen counts as one more
    word of its class. `n_known` tokens were seen in training. Repeated rows are
    scored each. Needs a shared checkpoint folder for the packed corpus.
    """
    spark = docs.sparkSession
    run = new_run_folder(spark, "language-model")
    pack_blocks(docs, learn).write.option("compression", "zstd").parquet(f"{run}/blocks")
    blocks = spark.read.parquet(f"{run}/blocks")
    buckets = max(8, 2 * blocks.count())
    total_counts(blocks, buckets).write.option("compression", "zstd").parquet(f"{run}/totals")
    totals = spark.read.parquet(f"{run}/totals")
    vocabulary = Vocabulary.gather(totals)
    table = train_log_bilinear(count_contexts(blocks, vocabulary)).astype(np.float32)
    everything, mass = np.log10(vocabulary.tokens + vocabulary.words + 1), np.log10(vocabulary.mass)

    def score(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        r = block.iloc[0]
        words, sizes, tokens = np.frombuffer(r["words"], np.uint64), np.frombuffer(r["sizes"], np.int32), np.frombuffer(r["tokens"], np.int32)
        seen = np.empty(len(words), np.int64)
        seen[by_bucket(words, buckets)[0]] = np.frombuffer(b"".join(own.sort_values("bucket")["totals"]), np.int64)
        group = vocabulary.classes(words, np.frombuffer(r["groups"], np.uint8))
        classes, starts, weight = group[tokens], np.cumsum(sizes) - sizes, np.log10(seen + 1)
        per_text = lambda values: np.add.reduceat(values, starts)
        model = table[contexts(classes, sizes), classes] + (weight - mass[group])[tokens]
        return pd.DataFrame({
            "doc_id": np.frombuffer(r["doc_ids"], np.int64), "n_tokens": sizes, "n_known": per_text((seen > 0)[tokens].astype(np.int64)),
            "base_score": per_text(weight[tokens]) - sizes * everything, "score": per_text(model),
        })

    scored = (
        blocks.select("block", "doc_ids", "sizes", "words", "groups", "tokens").groupBy("block")
        .cogroup(totals.where("block is not null").groupBy("block")).applyInPandas(score, SCORES)
    )
    return scored, vocabulary.tokens
