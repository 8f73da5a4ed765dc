"""Removal of long repeats against looking up every window, on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from velotally.llm import long_repeats

LENGTH = 60


def plain_removal(texts, length):
    data = {doc: (text or "").encode() for doc, text in texts}
    seen = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    rows = []
    for doc, t in data.items():
        gone = [False] * (len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(gone[i] and not gone[i + 1] for i in range(len(t)))
        rows.append((doc, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone, strict=False) if not g)))
    return sorted(rows)


def odd_texts():
    made = random.Random(3)
    words = lambda n: " ".join(made.choice(["no", "été", "yes", "of", "€"]) + str(made.randrange(50)) for _ in range(n))
    passage, long = words(30), words(400)
    texts = [words(made.randrange(60)) for _ in range(60)]
    texts += [words(made.randrange(4)) + passage + words(made.randrange(20)) for _ in range(60)]
    texts += [long, long[:900] + "x" + long[900:], long[3:], "a" * 500, "ab" * 300, "a" * LENGTH, "b" * (LENGTH + 1), words(9) * 9]
    texts += [None, "", "short", passage[: LENGTH // 2], texts[0], texts[0]]
    return list(enumerate(texts))


@pytest.mark.parametrize("crowd", [8000, 3])
def test_removal_equals_looking_up_every_window(spark, monkeypatch, crowd):
    monkeypatch.setattr(long_repeats, "CROWD", crowd)
    monkeypatch.setattr(long_repeats, "BUCKET", 5000)
    docs = odd_texts()
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = long_repeats.remove_repeats(rows, LENGTH).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == plain_removal(docs, LENGTH)


def test_segments_hold_every_window_once_and_know_their_repeats(monkeypatch):
    monkeypatch.setattr(long_repeats, "ANCHOR", 16)
    monkeypatch.setattr(long_repeats, "SEGMENT", 20)
    texts = [t.encode() for _, t in odd_texts() if t and len(t.encode()) >= LENGTH]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    start, windows, anchor, whole, repeats = long_repeats.cut_segments(data, ends, long_repeats.Hasher(LENGTH), LENGTH)
    covered = np.concatenate([np.arange(s, s + n) for s, n in zip(start, windows, strict=True)])
    assert covered.tolist() == [e - len(t) + i for e, t in zip(ends, texts, strict=True) for i in range(len(t) - LENGTH + 1)]
    names = {}
    for s, n, a, again in zip(start, windows, anchor, repeats, strict=True):
        own = [data[i : i + LENGTH].tobytes() for i in range(s, s + n)]
        assert again or len(set(own)) == n
        for window in own:
            assert names.setdefault(window, a) == a


def test_slices_of_a_long_text_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(long_repeats, "SLICE", 100)
    text = bytes(range(256)) * 2
    for size in (0, LENGTH - 1, LENGTH, 100, 100 + LENGTH - 1, 100 + LENGTH, 512):
        parts = [p for held in long_repeats._slices([None, text[:size]], [1, 2], LENGTH) for p in held]
        windows = [(at + i, part[i : i + LENGTH]) for _, at, part in parts for i in range(len(part) - LENGTH + 1)]
        assert windows == [(i, text[i : i + LENGTH]) for i in range(size - LENGTH + 1)]


def test_index_finds_the_longest_match_elsewhere():
    made = random.Random(4)
    strings = [bytes(made.choice(b"ab") for _ in range(made.randrange(1, 40))) for _ in range(30)] + [b"abab" * 8] * 2
    found = long_repeats.RunIndex(strings).longest_matches().tolist()
    tails = [(n, i, s[i:]) for n, s in enumerate(strings) for i in range(len(s))]
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    assert found == [max(common(t, other) for m, j, other in tails if (m, j) != (n, i)) for n, i, t in tails]


def test_index_can_leave_out_short_matches():
    strings = [text.encode() for _, text in odd_texts() if text]
    every, long = (long_repeats.RunIndex(strings).longest_matches(least) for least in (0, LENGTH))
    assert (long <= every).all()
    assert (long[every >= LENGTH] == every[every >= LENGTH]).all()
    assert long.sum() < every.sum()


def test_empty_table(spark):
    assert long_repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
