"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re

from velotally.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def plain_search(docs, items, most):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    terms = {doc: split(text) for doc, text in docs if split(text)}
    total, all_terms, rows = len(terms), sum(map(len, terms.values())), []
    for item in {i for i, _ in items}:
        wanted, scores = {t for i, text in items if i == item for t in split(text)}, []
        for doc, own in terms.items():
            m, score = 50 + 50 * len(own) * total // all_terms, 0
            for t in wanted & set(own):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in o for o in terms.values()) + 1)))
                score += weight * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 40)
    made = random.Random(2)
    word = lambda: made.choice("né Né x1 b_c the the the of €".split()) if made.random() < 0.6 else f"w{int(made.paretovariate(0.7)) % 300}"
    docs = [(i, " ".join(word() for _ in range(made.randrange(60)))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "...")]
    items = [(i, " ".join(word() for _ in range(made.choice([3, 20, 200])))) for i in range(12)]
    items += [(3, "more né"), (90, None), (91, "nowhere"), (92, docs[5][1])]
    expected = plain_search(docs, items, 7)
    rows = spark.createDataFrame(docs, DOCS).repartition(3)
    assert sorted(map(tuple, lexical_search.search_documents(rows, spark.createDataFrame(items, ITEMS), 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 900)  # several passes
    assert sorted(map(tuple, lexical_search.search_documents(rows, spark.createDataFrame(items, ITEMS), 7).collect())) == expected


def test_empty_tables_give_no_ranks(spark):
    some, none = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], DOCS)
    item, nothing = spark.createDataFrame([(1, "a b")], ITEMS), spark.createDataFrame([], ITEMS)
    for docs, items in ((none, item), (some, nothing), (none, nothing)):
        assert lexical_search.search_documents(docs, items).collect() == []
