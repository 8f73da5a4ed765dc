"""Jaccard join and components against brute force."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from velotally.llm.components import connected_components
from velotally.llm import near_duplicates
from velotally.llm.near_duplicates import (
    PartEnum, _find_copies, _merge_hubs, _share_signatures, _without_far_pairs, count_deviations, group_near_duplicates, least_difference, sketch,
)


def brute_force(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        n = min(width, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, p in enumerate(sets):
        for j in range(i):
            common = len(p & sets[j])
            if p and sets[j] and 100 * common >= percent * (len(p) + len(sets[j]) - common):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        kind, at = rng.choice("sidd"), rng.randrange(len(words))
        words[at : at + (kind != "i")] = [] if kind == "d" and len(words) > 3 else [f"new{rng.randrange(40)}"]
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_groups_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [*ODD_TEXTS, "The CAT", "the cat"]
    for size in (8, 14, 30, 70, 150, 150, 600):
        base = prose(size + width, size)
        texts += [edited(rng, base, rng.randrange(1 + size // 12)) for _ in range(30)] + [base] * 3
    rng.shuffle(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_near_duplicates(documents(spark, texts, extra=True), width, percent).collect()}
    assert got == brute_force(texts, width, percent)


def test_groups_whose_deviations_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 7)
    rng, base = random.Random(5), prose(90, 5)
    texts = [edited(rng, base, rng.randrange(6)) for _ in range(60)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_near_duplicates(documents(spark, texts), 3, 90).collect()}
    assert got == brute_force(texts, 3, 90)


def test_elements_that_few_copies_lack_give_no_rows():
    own = np.arange(100, 140)
    group = pd.DataFrame({"x": 1, "parts": 1, "sets": 41, "added": [np.array([i]) for i in own], "removed": [np.array([7, i]) for i in own]})
    assert count_deviations(group).values.tolist() == [[1, 7, False, 40]]
    assert len(count_deviations(group.assign(parts=2))) == 81


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng, scheme = np.random.default_rng(percent), PartEnum(percent)
    for size in [*range(5, 60), 200, 900, 4000]:
        for _ in range(5):
            common = rng.integers(0, 2**63, size).astype(np.uint64)
            spare = size * 100 // percent - size
            extra = rng.integers(0, 2**63, spare).astype(np.uint64)
            cut = int(rng.integers(0, spare + 1))
            one, other = np.unique(np.append(common, extra[:cut])), np.unique(np.append(common, extra[cut:]))
            if spare:  # else only equal sets are similar
                assert np.intersect1d(scheme.signatures(one)[0], scheme.signatures(other)[0]).size > min(scheme.signatures(one)[1], scheme.signatures(other)[1])


def test_sketches_bound_the_difference_and_tell_unrelated_sets_apart():
    rng, scheme = np.random.default_rng(4), PartEnum(80)
    draw = lambda n: rng.integers(0, 2**63, n).astype(np.uint64)
    for size in (0, 1, 7, 8, 9, 60, 500, 4000):
        one = draw(size)
        for more in (0, 1, 5, size // 4, 3 * size):
            other = np.append(one[more // 2 :], draw(more))
            assert least_difference(sketch(one), sketch(other)) <= len(np.setxor1d(one, other))
        if size >= 60:
            assert least_difference(sketch(one), sketch(draw(size))) > scheme.differences(size, size)


def test_texts_with_a_common_passage_are_not_compared(spark):
    sets = [np.random.default_rng(i).integers(0, 2**63, 300).astype(np.uint64) for i in range(5)]
    sets[4] = np.append(sets[3][:-1], sets[0][0])
    rows = [(i, len(s), 0, [1, 2 + i // 3], bytearray(sketch(s))) for i, s in enumerate(sets)]
    signed = spark.createDataFrame(rows, "doc_id long, n long, spare int, signatures array<bigint>, sketch binary")
    pairs = _without_far_pairs(_share_signatures(signed, lambda frame, name: frame), signed, 80)
    assert [tuple(r) for r in pairs.collect()] == [(3, 4, False)]


def test_similar_hubs_share_one_group(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.append(base[i:], rng.integers(0, 2**63, i).astype(np.uint64)) for i in range(5)] + [rng.integers(0, 2**63, 300).astype(np.uint64)]
    signed = spark.createDataFrame([(i, len(s), bytearray(sketch(s))) for i, s in enumerate(sets)], "doc_id long, n long, sketch binary")
    stars = [(0, 1, True), (0, 2, True), (0, 5, True), (2, 3, True), (2, 4, True), (5, 6, True), (5, 7, True), (8, 9, False)]
    merged = _merge_hubs(spark.createDataFrame(stars, "x long, y long, deviations boolean"), signed, 90, lambda frame, name: frame)
    assert sorted(tuple(r) for r in merged.collect()) == [*[(0, y, True) for y in (1, 2, 3, 4, 5)], (5, 6, True), (5, 7, True), (8, 9, False)]


def test_common_deviations_that_cannot_find_a_link_are_dropped(spark):
    rows, kept = [], {}
    for y, own, linked in ((1, range(20), False), (2, range(20), False), (3, range(50, 60), True), (4, range(50, 60), True)):
        plus = np.array(own)
        rows.append((0, y, linked, 100, len(own), 0, near_duplicates.bitmap(plus) + near_duplicates.bitmap(plus[:0]), plus.tolist(), 0, False))
    columns = "hub long, y long, linked boolean, n long, plus long, minus long, bits array<bigint>, prefix array<bigint>, centre long, near boolean"

    def stored(frame, name):
        kept[name] = frame.count()
        return frame

    found = near_duplicates._missed_pairs(spark.createDataFrame(rows, columns), 80, stored)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert kept["places"] == 2 * 13  # linked sets differ in 25 elements at most, so their first common one is early


def test_equal_sets_signed_by_several_tasks_take_part_once(spark):
    rows = [(i, 9, i // 12, 0, 0, [1]) for i in range(14)]
    signed = spark.createDataFrame(rows, "doc_id long, n long, a long, b long, spare int, signatures array<bigint>")
    pairs = _share_signatures(signed, lambda frame, name: frame, _find_copies(signed))
    assert [tuple(r) for r in pairs.collect()] == [(0, 12, False)]


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 71), (71, 72), (72, 70), (70, 71), (80, 80)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 70: 70, 71: 70, 72: 70}


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []
