"""The best documents for many queries at once, by the terms that they share.

Every document is scored as in BM25, in whole numbers. A task reads its documents
in blocks. For a query, it sets one bit per matched term in each document's mask and
groups the documents by mask. No document of a group can score more than its terms'
best contributions in the block add up to. So groups are scored from the highest
such bound down, until no other one can reach the query's last kept score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lower-cases A-Z and blanks all other ASCII characters but letters and digits.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

BLOCK = 4096  # documents whose masks are held at once
QUERY_BYTES = 16_000_000  # of query text that tasks hold at once; more is searched in several passes


def split_terms(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a UTF-8 text."""
    return (text or b"").translate(LETTERS).split()


class Postings:
    """The known terms of a block of texts: `doc`, `term` and `count`, sorted by document and term; `n`, all terms of each text."""

    def __init__(self, texts: Iterable[bytes | None], vocabulary: dict[bytes, int]):
        known, lengths = [], []
        for text in texts:
            words = split_terms(text)
            lengths.append(len(words))
            known.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
        self.n = np.array(lengths, np.int64)
        terms = np.concatenate([*known, np.zeros(0, np.int64)])
        at = np.repeat(np.arange(len(lengths)), self.n)[terms >= 0]
        size = max(len(vocabulary), 1)
        keys, self.count = np.unique(at * size + terms[terms >= 0], return_counts=True)
        self.doc, self.term = keys // size, keys % size


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """The documents with terms, all their terms, and how many documents hold each term of `vocabulary`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, texts, terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                found = Postings(batch["text"].iloc[i : i + BLOCK], vocabulary)
                holding += np.bincount(found.term, minlength=len(vocabulary))
                texts, terms = texts + int((found.n > 0).sum()), terms + int(found.n.sum())
        yield pd.DataFrame({"term": np.arange(-2, len(vocabulary)), "n": np.concatenate([[texts, terms], holding])})

    # One row per known term and task, added up before they reach the driver.
    sums = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict.fromkeys(range(-2, len(vocabulary)), 0) | {r.term: r.n for r in sums.collect()}
    return found[-2], found[-1], np.array([found[i] for i in range(len(vocabulary))], np.int64)


def group_masks(matched: list[np.ndarray], texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents that match anything, the number of each one's group, and the groups' masks as rows of bits.

    `matched` lists the documents of every query term.
    """
    masks = np.zeros((-(-len(matched) // 64), texts), np.uint64)
    for bit, docs in enumerate(matched):
        masks[bit // 64, docs] |= np.uint64(1 << bit % 64)
    docs = np.flatnonzero(masks.any(axis=0))
    groups = np.zeros(len(docs), np.int64)
    for part in masks[:, docs]:
        values, codes = np.unique(part, return_inverse=True)
        _, groups = np.unique(groups * len(values) + codes, return_inverse=True)
    _, one = np.unique(groups, return_index=True)
    bits = [(masks[bit // 64, docs[one]] >> np.uint64(bit % 64)) & np.uint64(1) for bit in range(len(matched))]
    return docs, groups, np.array(bits, np.int64).T


class Best:
    """The `most` highest scores so far, equal ones by ascending id."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def floor(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]


def search_block(ids: np.ndarray, found: Postings, gains: np.ndarray, queries: list[np.ndarray], best: list[Best]) -> None:
    """Adds the block's documents to `best`; `gains` has what each posting adds to its document's score."""
    if not len(found.term):
        return
    by_term = np.argsort(found.term, kind="stable")
    terms, starts = np.unique(found.term[by_term], return_index=True)
    where = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(by_term)], strict=True), strict=True))
    first = np.searchsorted(found.doc, np.arange(len(ids) + 1))
    most = {t: int(gains[by_term[a:b]].max()) for t, (a, b) in where.items()}
    asked = np.zeros(int(found.term.max()) + 1, bool)
    for query, kept in zip(queries, best, strict=True):
        held = [t for t in query.tolist() if t in where]
        if not held:
            continue
        docs, groups, masks = group_masks([found.doc[by_term[slice(*where[t])]] for t in held], len(ids))
        bounds = masks @ np.array([most[t] for t in held])
        order = np.argsort(-bounds[groups], kind="stable")
        docs, limits = docs[order], bounds[groups][order]
        asked[held] = True
        at, step = 0, 2 * kept.most
        while at < len(docs) and limits[at] >= kept.floor():
            some = docs[at : at + step]
            sizes = first[some + 1] - first[some]
            begins = np.cumsum(sizes) - sizes
            rows = np.arange(sizes.sum()) + np.repeat(first[some] - begins, sizes)
            kept.add(ids[some], np.add.reduceat(gains[rows] * asked[found.term[rows]], begins))
            at, step = at + step, 2 * step
        asked[held] = False


def _search(docs: DataFrame, queries: dict[object, set[bytes]], most: int) -> DataFrame:
    names = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    asked = [np.array(sorted(names[t] for t in terms), np.int64) for terms in queries.values()]
    texts, terms, holding = count_terms(docs, names)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(most) for _ in asked]
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch.iloc[i : i + BLOCK]
                found = Postings(part["text"], names)
                length = 50 + 50 * found.n * texts // max(terms, 1)
                gains = weights[found.term] * (1_000_000_000 * found.count // (1000 * found.count + 20 * length[found.doc]))
                search_block(part["doc_id"].to_numpy(), found, gains, asked, best)
        for number, kept in enumerate(best):
            yield pd.DataFrame({"query": number, "doc_id": kept.ids, "score": kept.scores})

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(search, "query int, doc_id long, score long")
    # The tasks' best are thinned in parts before a query's meet in one place.
    for keys in (["query", F.pmod("doc_id", F.lit(64))], ["query"]):
        ranked = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
    numbers = docs.sparkSession.createDataFrame(list(enumerate(queries)), "query int, item_id long")
    return found.join(F.broadcast(numbers), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the `most` best documents for every item, equal scores by ascending doc_id.

    A term's weight falls with the number of documents that hold it, and counts once
    per item however often the item repeats it; in a document, repeats count less and
    less, and more in short texts. Documents without a common term are not listed.
    Rows with the same item_id are one item. Null texts have no terms. All items are
    compared with all documents: items go to the tasks as a block of bounded size, and
    more blocks mean more passes over the documents.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    results = []
    for block in range(blocks):
        queries: dict[object, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", F.col("text").cast("binary").alias("text")).collect():
            queries.setdefault(row.item_id, set()).update(split_terms(row.text))
        results.append(_search(docs, queries, most))
    return reduce(DataFrame.unionByName, results)
