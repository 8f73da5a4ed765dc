"""Language model: counts against plain Python, normalisation, and held-out gain over word counts."""

from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from velotally.llm import language_model as lm


def test_base_scores_are_those_of_plain_counts(spark):
    texts = [*ODD_TEXTS, "The the THE cat\tsat\x0bon\n", "cat sat", "É é", *[prose(i, 50) for i in range(30)]]
    scored, total = lm.score_documents(documents(spark, texts, extra=True), F.col("doc_id") % 3 != 0)
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    c = Counter(w for i, own in enumerate(tokens) if i % 3 for w in own)
    assert total == sum(c.values())
    rows = scored.collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(c[w] > 0 for w in own))
        assert np.isclose(r["base_score"], sum(log10((c[w] + 1) / (total + len(c) + 1)) for w in own))
        assert r["score"] < 0


def test_contexts_do_not_cross_texts():
    got = lm.contexts(np.array([5, 6, 0, 7, 0, 0]), np.array([3, 2, 1]))
    assert got.tolist() == [0, 5, 5 * lm.CLASSES + 6, 0, 7, 0]


def test_distributions_are_normalised_and_learn_the_context():
    table = np.zeros((lm.CLASSES**2, lm.CLASSES))
    table[3, 4], table[4, 3], table[7, 1] = 500, 500, 500
    logs = lm.train_log_bilinear(table)
    assert np.allclose((10**logs).sum(axis=1), 1)
    assert logs[3].argmax() == 4 and logs[4].argmax() == 3 and logs[7].argmax() == 1
    assert np.allclose(10 ** lm.train_log_bilinear(table * 0), 1 / lm.CLASSES)


def test_held_out_texts_are_likelier_than_by_counts_alone(spark):
    # Two invented languages that never mix: the context tells which words can follow.
    words = [[f"{a}{b}{end}" for a in "bdgkl" for b in "aeiou"] for end in ("sha", "ten")]
    docs = documents(spark, [prose(i, 80, words[i % 2]) for i in range(300)])
    scored, _ = lm.score_documents(docs, F.col("doc_id") % 5 != 0)
    held = [r for r in scored.collect() if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.2 * sum(r["n_tokens"] for r in held)


def test_empty_table(spark):
    scored, total = lm.score_documents(documents(spark, ["a"]).limit(0), F.lit(True))
    assert scored.collect() == [] and total == 0
