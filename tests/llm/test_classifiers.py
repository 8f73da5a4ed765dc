"""Line-quality field and toxicity machine: exact small checks and held-out accuracy."""

import itertools
import random

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from velotally.llm import line_quality, toxicity


def test_marginals_match_enumeration_of_all_paths():
    rng = np.random.default_rng(3)
    field = line_quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    counts = np.array([4, 1, 6])
    lines = rng.normal(size=(counts.sum(), 3))
    got, pairs = field.marginals(lines, counts, pairs=True)
    want, want_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        own, total, good, joint = lines[at : at + n] @ field.weights, 0.0, np.zeros(n), np.zeros((2, 2))
        for path in itertools.product((0, 1), repeat=int(n)):
            w = np.exp(sum(own[i] for i, s in enumerate(path) if s) + sum(field.moves[a, b] for a, b in zip(path, path[1:])))
            total, good = total + w, good + w * np.array(path)
            for a, b in zip(path, path[1:]):
                joint[a, b] += w
        want, want_pairs, at = [*want, *(good / total)], want_pairs + joint / total, at + n
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs)


def test_quality_of_held_out_documents(spark):
    rng, texts, labels = random.Random(1), [], []
    for i in range(400):
        good = rng.random() < 0.6
        lines = [prose(100 * i + k, 12).capitalize() + "." for k in range(rng.randint(2, 9))]
        texts.append("\n".join(lines if good else [x.upper() + "!!" if k else x for k, x in enumerate(lines)]))
        labels.append((i, int(good)))
    docs = documents(spark, texts, extra=True)
    labels = spark.createDataFrame(labels + [(7, None)], "doc_id long, quality int")
    field = line_quality.train(docs, labels, usable=labels["doc_id"] % 4 != 2)
    truth = dict(r for r in labels.collect() if r[1] is not None)
    scored = {r["doc_id"]: r["score"] for r in line_quality.score(docs, field).collect()}
    held = [i for i in scored if i % 4 == 2]
    assert len(scored) == 400 and np.mean([(scored[i] >= 0.7) == truth[i] for i in held]) > 0.95


def test_odd_texts_and_empty_tables_are_scored(spark):
    docs, labels = documents(spark, ODD_TEXTS, extra=True), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (line_quality, toxicity):
        model = module.train(docs, labels)
        rows = module.score(docs, model).collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
        assert module.score(docs.limit(0), model).collect() == []


def test_machine_learns_a_pair_that_single_terms_miss():
    rng = random.Random(2)
    texts, y = [], []
    for i in range(1200):
        # Harmless alone, or both absent; the pair is what counts (invented words).
        insult, group = rng.random() < 0.4, rng.random() < 0.4
        words = [*prose(i, 20).split(), *["grobbly"] * insult, *["velmarians"] * group]
        texts.append(toxicity.hashed_terms(" ".join(words)))
        y.append(float(insult and group))
    machine = toxicity.fit_machine(texts[:900], np.array(y[:900]))
    p = [machine.probability([machine.terms[t] for t in x & machine.terms.keys()]) for x in texts[900:]]
    assert np.mean([(a >= 0.5) == b for a, b in zip(p, y[900:])]) > 0.98


def test_toxic_words_are_found_in_long_texts(spark):
    texts = [prose(i, 30 if i % 5 else 3000) + (" Snarfle, " if i % 3 == 0 else " ") + prose(-i, 9) for i in range(300)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels, usable=labels["doc_id"] % 5 != 0)
    rows = toxicity.score(docs, machine).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in rows if r["doc_id"] % 5 == 0]) == 1


def probabilities(machine, texts):
    return np.array([machine.probability([machine.terms[t] for t in x & machine.terms.keys()]) for x in texts])


def test_rare_toxic_words_count():
    # Eighty invented insults, each in three of 4,000 texts.
    texts = [toxicity.hashed_terms(prose(i, 20) + (f" snarf{chr(97 + i % 80 // 20)}{chr(97 + i % 20)}" if i < 240 else "")) for i in range(4000)]
    y = np.arange(4000) < 240
    held = np.arange(4000) % 240 < 40
    machine = toxicity.fit_machine([t for t, h in zip(texts, held) if not h], y[~held])
    p = probabilities(machine, [t for t, h in zip(texts, held) if h])
    assert np.mean((p >= 0.5) == y[held]) > 0.98 and np.mean(p[y[held]] >= 0.5) > 0.9


def test_a_rare_pair_of_nearly_neutral_words_counts():
    # Invented words: toxic in one text of ten, and always where both occur.
    rng = np.random.default_rng(1)
    texts = [{*(10 + rng.zipf(1.3, 20) % 5000).tolist(), *([1] if i < 1000 else []), *([2] if 950 <= i < 1450 else [])} for i in range(10_000)]
    both = np.array([{1, 2} <= t for t in texts])
    machine = toxicity.fit_machine(texts, both | (rng.random(len(texts)) < 0.1))
    plain = [{*(10 + rng.zipf(1.3, 20) % 5000).tolist()} for _ in range(1000)]
    assert np.mean(probabilities(machine, [t | {1, 2} for t in plain]) >= 0.5) > 0.9
    for alone in ({1}, {2}, set()):
        assert np.mean(probabilities(machine, [t | alone for t in plain]) >= 0.5) < 0.1
