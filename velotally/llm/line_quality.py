"""Document quality from its lines: a linear-chain conditional random field.

Each line is good or bad. The field sees features of the line and of its
neighbours, and learns how the two states follow each other, so a doubtful line
between bad ones is bad too. Forward-backward gives each line's probability of
being good; their mean, weighted by line length, is the document's quality.

For training, every line of a labelled document carries the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.labelled import labelled_sample

CAPITAL, SYMBOL, DIGIT, BLANK = 1, 2, 4, 8


def _character_classes() -> np.ndarray:
    """Class bits of the code points below 0x250; those above count as 0x24F."""
    table = np.zeros(0x250, np.uint8)
    for code in range(0x250):
        c = chr(code)
        table[code] = CAPITAL * c.isupper() | SYMBOL * (c in "#*$%&|<>!{}[]\\^~=_@") | DIGIT * c.isdigit() | BLANK * c.isspace()
    return table


CLASSES = _character_classes()
#: Per line: thresholds on shares of its characters or words, and what it repeats.
OWN = ("capitals", "some_symbols", "symbols", "digits", "stuttering", "monotonous", "long_words", "short", "empty", "repeats_a_line")
FEATURES = ("bias", *OWN, *(f"{f}_before" for f in OWN), *(f"{f}_after" for f in OWN))


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of FEATURES and a length (at least 1) per \\n-split line; null is one empty line."""
    lines = (text or "").split("\n")
    sizes = np.array([len(line) for line in lines]) + 1
    codes = np.frombuffer(((text or "") + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = CLASSES[np.minimum(codes, 0x24F)]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    capitals, symbols, digits, blanks = (np.add.reduceat((kinds & k) != 0, starts, dtype=np.int64) for k in (CAPITAL, SYMBOL, DIGIT, BLANK))
    visible = np.maximum(sizes - blanks, 0)
    stutter, variety, n_words, again, seen = [], [], [], [], set()
    for line in lines:
        words = line.split()
        n_words.append(len(words))
        stutter.append(sum(map(eq, words, words[1:])))
        variety.append(len(set(words)))
        again.append(bool(words) and line in seen)
        seen.add(line)
    words, shown = np.array(n_words), np.maximum(visible, 1)
    own = np.stack(
        [
            capitals > 0.4 * shown, symbols > 0.01 * shown, symbols > 0.06 * shown, digits > 0.3 * shown,
            np.array(stutter) > 0.2 * words, (words > 12) & (np.array(variety) < 0.35 * np.minimum(words, 200)),
            visible > 12 * np.maximum(words, 1), (words > 0) & (words < 4), words == 0, np.array(again),
        ],
        axis=1,
    ).astype(np.float32)
    none = np.zeros((1, len(OWN)), np.float32)
    return np.hstack([np.ones((len(lines), 1), np.float32), own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]), np.maximum(visible, 1)


@dataclass
class LineField:
    """`weights` of FEATURES for the good state; `moves[a, b]`: log weight of b after a (1: good)."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, lines: np.ndarray, counts: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """P(good) for each line of many documents at once, and summed pair marginals.

        `lines` holds the documents' lines one after another, `counts` how many
        each has. Documents are walked in step, the longest first, so that those
        still running are always a prefix.
        """
        order = np.argsort(-counts, kind="stable")
        first, left = (np.cumsum(counts) - counts)[order], counts[order]
        scores = np.clip(lines @ self.weights, -30, 30)
        local = np.stack([np.ones_like(scores), np.exp(scores)], axis=1)
        local /= local.sum(axis=1, keepdims=True)
        move, longest = np.exp(self.moves), int(left[0]) if len(left) else 0
        running = [int(np.searchsorted(-left, -t, side="left")) for t in range(longest + 1)]  # documents with more than t lines
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t in range(longest):
            at = first[: running[t]] + t
            reach = local[at] if t == 0 else (forward[at - 1] @ move) * local[at]
            forward[at] = reach / reach.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            at = first[: running[t + 1]] + t
            reach = (backward[at + 1] * local[at + 1]) @ move.T
            backward[at] = reach / reach.sum(axis=1, keepdims=True)
        both = forward * backward
        expected = np.zeros((2, 2))
        if pairs and len(local):
            inner = np.ones(len(local), bool)
            inner[first] = False
            b = np.flatnonzero(inner)
            joint = forward[b - 1][:, :, None] * move[None] * (local[b] * backward[b])[:, None, :]
            expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return both[:, 1] / both.sum(axis=1), expected

    def quality(self, lines: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the marginals per document, calibrated to 0..1."""
        if not len(counts):
            return np.zeros(0)
        starts = np.cumsum(counts) - counts
        mean = np.add.reduceat(self.marginals(lines, counts)[0] * sizes, starts) / np.add.reduceat(sizes, starts)
        return 1 / (1 + np.exp(-(self.slope * mean + self.shift)))


def fit_field(lines: np.ndarray, sizes: np.ndarray, counts: np.ndarray, y: np.ndarray, steps: int = 80, decay: float = 1e-3) -> LineField:
    """Adam on the mean log likelihood, then a logistic calibration of document quality.

    Without documents, or with one class alone, scores stay near that class's share.
    """
    field = LineField(np.zeros(lines.shape[1]), np.zeros((2, 2)))
    if not len(counts):
        return LineField(field.weights, field.moves, 0.0, 0.0)
    state = np.repeat(y, counts).astype(int)
    inner = np.ones(len(state), bool)
    inner[np.cumsum(counts) - counts] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (state[np.flatnonzero(inner) - 1], state[inner]), 1)
    p = np.zeros(lines.shape[1] + 4)
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        field = LineField(p[:-4], p[-4:].reshape(2, 2))
        good, pairs = field.marginals(lines, counts, pairs=True)
        slope = np.concatenate([lines.T @ (good - state), (pairs - seen).ravel()]) / len(state) + decay * p
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        p = p - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    field = LineField(p[:-4], p[-4:].reshape(2, 2))
    starts = np.cumsum(counts) - counts
    mean = np.add.reduceat(field.marginals(lines, counts)[0] * sizes, starts) / np.add.reduceat(sizes, starts)
    x, ab = np.stack([mean, np.ones_like(mean)], axis=1), np.zeros(2)
    for _ in range(30):  # Newton steps on a slightly damped logistic regression
        q = 1 / (1 + np.exp(-(x @ ab)))
        ab = ab - np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (q - y) + 0.1 * ab)
    return LineField(field.weights, field.moves, float(ab[0]), float(ab[1]))


def _stacked(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [line_features(t) for t in texts]
    counts = np.array([len(s) for _, s in parts], int)
    if not parts:
        return np.zeros((0, len(FEATURES)), np.float32), np.zeros(0), counts
    return np.vstack([f for f, _ in parts]), np.concatenate([s for _, s in parts]).astype(float), counts


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None, most: int = 5_000) -> LineField:
    """Fit on at most `most` labelled documents; only line features reach the driver, packed as bits."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = [line_features(t) for t in b["text"]]
            yield pd.DataFrame(
                {"label": b["label"], "bits": [np.packbits(f.astype(bool), axis=1).tobytes() for f, _ in parts], "sizes": [s.astype(np.int32).tobytes() for _, s in parts]}
            )

    rows = labelled_sample(docs, labels, label, most, usable).mapInPandas(encode, "label int, bits binary, sizes binary").toPandas()
    sizes = [np.frombuffer(s, np.int32) for s in rows["sizes"]]
    if not sizes:
        return fit_field(np.zeros((0, len(FEATURES))), np.zeros(0), np.zeros(0, int), np.zeros(0))
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(-1, -(-len(FEATURES) // 8))
    lines = np.unpackbits(bits, axis=1)[:, : len(FEATURES)].astype(np.float32)
    return fit_field(lines, np.concatenate(sizes).astype(float), np.array([len(s) for s in sizes]), rows["label"].to_numpy(float))


def quality(text: Column, field: LineField, batch_rows: int = 500) -> Column:
    """The probability of label 1 for a text column; null and empty texts are scored as one empty line.

    `batch_rows` documents are walked together.
    """

    def apply(texts: pd.Series) -> pd.Series:
        parts = [field.quality(*_stacked(texts.iloc[i : i + batch_rows])) for i in range(0, len(texts), batch_rows)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return F.pandas_udf(apply, "double")(text)


def score(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) for every row of `docs`.

    Repeated rows are scored each; other columns are neither read nor returned.
    """
    return docs.select("doc_id", quality(F.col("text"), field).alias("score"))
