"""Toxicity classifier: a factorization machine over hashed terms.

A text is the set of its lower-cased words, each hashed to 32 bits. Besides a
weight for every term, the machine learns a vector for each; the product of two
vectors is the weight of the pair. So an insult that is harmless alone can count
beside a mention of a group, which additive weights miss.

Every term of two or more labelled texts takes part. Shrinkage follows the evidence:
the less clearly a term's frequency differs between the classes, the more texts must
speak for its weight. So rare toxic words count, and long texts do not drown a few
telling words in noise.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from velotally.llm.labelled import labelled_sample

WORD = re.compile(r"[^\W\d_]+")


def hashed_terms(text: str | None) -> set[int]:
    """The distinct hashed words of a text; none for null."""
    return {zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in set(WORD.findall((text or "").lower()))}


@dataclass
class FactorizationMachine:
    """`terms` maps a hashed word to its row in `weights` and `vectors`."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, found: list[int]) -> float:
        """For the rows of the terms that a text holds."""
        v = self.vectors[found]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[found].sum()) + pairs, -30, 30))))


class TermMatrix:
    """Which texts hold which terms, stored by text and by term. A term must be in `least` texts."""

    def __init__(self, texts: list[Collection[int]], least: int):
        ids = np.concatenate([np.fromiter(t, np.int64, len(t)) for t in texts]) if texts else np.zeros(0, np.int64)
        terms, at, every = np.unique(ids, return_inverse=True, return_counts=True)
        kept = every >= least
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[kept[at]]
        self.terms, self.texts = terms[kept], len(texts)
        self.columns = (np.cumsum(kept) - 1)[at[kept[at]]]
        self.held, self.text_starts = np.unique(rows, return_index=True)
        self.rows = rows[np.argsort(self.columns, kind="stable")]
        self.term_starts = np.cumsum(every[kept]) - every[kept]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of `values` (kinds by terms) over the terms of each text."""
        out = np.zeros((len(values), self.texts), np.float32)
        if len(self.held):
            for row, v in zip(out, values, strict=True):
                row[self.held] = np.add.reduceat(v[self.columns], self.text_starts)
        return out

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """Sums of `values` (kinds by texts) over the texts of each term."""
        if not len(self.terms):
            return np.zeros((len(values), 0), np.float32)
        return np.stack([np.add.reduceat(v[self.rows], self.term_starts) for v in values])


def class_difference(x: TermMatrix, y: np.ndarray) -> np.ndarray:
    """z-score of each term: how clearly its share of texts differs between the classes."""
    ones, every = x.per_term(np.vstack([y, np.ones_like(y)]))
    n, n1 = max(len(y), 1), max(y.sum(), 1)
    n0, share = max(n - n1, 1), every / n
    return (ones / n1 - (every - ones) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)


def fit_machine(
    texts: list[Collection[int]], y: np.ndarray, rank: int = 4, least: int = 2, steps: int = 400, doubt: float = 1.0, pair_decay: float = 1.0
) -> FactorizationMachine:
    """Adam on the log loss over all given texts. With no texts, every score is 0.5.

    A term with a z-score of 3 gets a weight if more than `doubt` texts are left
    unexplained without it; others need more or fewer by the square of their z-score.
    The vectors' decay grows with the terms of a mean text, so that no single text
    makes pairs of its own.
    """
    y = np.asarray(y, np.float32)
    x = TermMatrix(texts, least)
    n = max(len(texts), 1)
    unclear = 3 / np.maximum(np.abs(class_difference(x, y)), 0.1)
    doubts = doubt * unclear**2 / n
    decays = [0.0, 0.0, pair_decay * np.clip(unclear, 0.1, 3) * len(x.rows) / n**2]
    p = [np.zeros(1, np.float32), np.zeros(len(x.terms), np.float32), np.random.default_rng(0).normal(0, 0.02, (rank, len(x.terms))).astype(np.float32)]
    m, s = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, steps + 1 if len(texts) else 1):
        single, *summed = x.per_text(np.vstack([p[1] - 0.5 * (p[2] ** 2).sum(axis=0), p[2]]))
        summed = np.stack(summed)
        error = (1 / (1 + np.exp(-np.clip(p[0] + single + 0.5 * (summed**2).sum(axis=0), -30, 30))) - y) / n
        alone, *paired = x.per_term(np.vstack([error, error * summed]))
        slopes = [error.sum(keepdims=True), alone, np.stack(paired) - p[2] * alone]
        for a, slope, first, second, shrink in zip(p, slopes, m, s, decays, strict=True):
            slope = slope + shrink * a
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            rate = 0.05 * (1 - step / (steps + 1)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            a -= rate * first / (1 - 0.9**step)
            if a is p[1]:
                a[:] = np.sign(a) * np.maximum(np.abs(a) - rate * doubts, 0)
    return FactorizationMachine({int(t): k for k, t in enumerate(x.terms)}, float(p[0][0]), p[1], p[2].T.copy())


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", usable: Column | None = None, most: int = 10_000) -> FactorizationMachine:
    """Fit on at most `most` labelled documents; only their term hashes reach the driver."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "terms": [np.fromiter(t, np.int64, len(t)) for t in map(hashed_terms, b["text"])]})

    rows = labelled_sample(docs, labels, label, most, usable).mapInPandas(encode, "label int, terms array<bigint>").toPandas()
    return fit_machine(list(rows["terms"]), rows["label"].to_numpy(np.float32))


def score(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every row of `docs`: the probability of label 1.

    A null or empty text has no terms and gets the machine's bias. Repeated rows
    are scored each; other columns are neither read nor returned.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = ([machine.terms[t] for t in hashed_terms(text) & machine.terms.keys()] for text in b["text"])
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": [machine.probability(f) for f in found]})

    return docs.select("doc_id", "text").mapInPandas(apply, "doc_id long, score double")
