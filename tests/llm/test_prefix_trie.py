"""The prefix trie against one built from Python dicts, on conversations made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from velotally.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Rows of the trie of `conversations` (id to its (role, text) turns)."""
    members, ends = {}, {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
        ends.setdefault(tuple(said), []).append(conv)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = lambda n: [o for o in members if len(o) == len(n) + 1 and o[: len(n)] == n]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
            sum(not children(o) for o in below), saved, hashlib.sha256(ids.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("crowd", [50_000, 5])
def test_trie_equals_a_plain_one_also_when_cut(spark, monkeypatch, crowd):
    monkeypatch.setattr(prefix_trie, "CROWD", crowd)
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", 20)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 7)
    made = random.Random(1)
    conversations = {
        conv: [(made.choice(["user", ""]), made.choice(["hi", "", "né €"])) for _ in range(made.randrange(5))] for conv in range(60)
    }
    rows = [(conv, turn or None, role or None, text or None) for conv, said in conversations.items() for turn, (role, text) in enumerate(said)]
    made.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_no_conversations_make_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_slots_are_minimal_and_recognise_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = prefix_trie.SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert set(table.slots(keys[4000:])) == {-1}
    assert list(prefix_trie.SlotTable(keys[:0]).slots(keys[:2])) == [-1, -1]
