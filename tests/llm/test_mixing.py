from __future__ import annotations

from collections import defaultdict

import pytest

from cinewire.llm import mixing
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, source string, size string, key int"


def slow_targets(sizes: dict, weights=(5, 2, 1), passes: int = 3) -> dict:
    """Share by weight; cap; share the excess again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(passes * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: passes * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if target[s] > passes * sizes[s]}
        if not above:
            return target
        full |= above


def totals(rows, source_of) -> tuple[dict, dict]:
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    return taken, largest


@pytest.fixture(scope="module")
def made_up(spark):
    rows, k = [], 0
    for source, count in {"a": 30, "b": 700, "é": 100, None: 60, "Z": 8, "": 3}.items():
        for _ in range(count):
            rows.append((k, prose(k, k * 7 % 60 + 1) if k % 11 else None, source, "x", 1))
            k += 1
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_reach_their_targets(made_up):
    source_of = {r.doc_id: r.source for r in made_up.collect()}
    got = mixing.mixed(made_up).collect()
    words = {r.doc_id: len((r.text or "").split()) for r in made_up.collect()}
    assert {r.doc_id: r.size for r in got} == words
    sizes = defaultdict(int)
    for doc_id, size in words.items():
        sizes[source_of[doc_id]] += size
    expected = slow_targets(sizes)
    assert any(expected[s] == 3 * sizes[s] for s in sizes) and any(expected[s] < sizes[s] for s in sizes)
    assert all(r.source_size == sizes[source_of[r.doc_id]] for r in got)
    assert all(abs(r.target - expected[source_of[r.doc_id]]) < 1e-6 for r in got)
    taken, largest = totals(got, source_of)
    assert all(abs(taken[s] - expected[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    for r in got:  # whole passes first, then one more for some
        passes = int(expected[source_of[r.doc_id]] // sizes[source_of[r.doc_id]])
        assert r.taken in (passes * r.size, (passes + 1) * r.size) and r.taken <= 3 * r.size
    assert sorted(mixing.mixed(made_up.repartition(5)).collect()) == sorted(got)
    assert sorted(mixing.mixed(made_up, seed=1).collect()) != sorted(got)


def test_many_sources_are_joined_without_broadcast(made_up, monkeypatch):
    few = sorted(mixing.mixed(made_up).collect())
    monkeypatch.setattr(mixing, "MOST_BROADCAST", 0)
    assert sorted(mixing.mixed(made_up).collect()) == few


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(k, "one two", "a" if k < 3000 else "b") for k in range(4000)],
                                 "doc_id long, text string, source string")
    quality = spark.createDataFrame([(k, 4.0 if k % 2 else 1.0) for k in range(3000)] + [(1, 0.1)], "doc_id long, weight double")
    got = {r.doc_id: r.taken for r in mixing.mixed(docs, quality, weights=(1, 2)).collect()}
    good, poor = (sum(got[k] > 0 for k in range(start, 3000, 2)) for start in (1, 0))
    assert abs(sum(got.values()) - 8000) <= 4
    assert 1.8 < good / poor < 3.5


def test_empty_table_blank_texts_and_repeated_rows(spark):
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = spark.createDataFrame([(1, None, "a", "", 1), (2, " \t\n", None, "", 1), (None, "", "b", "", 1)], SCHEMA)
    assert {(r.doc_id, r.size, r.target, r.taken) for r in mixing.mixed(blank).collect()} == {
        (1, 0, 0, 0), (2, 0, 0, 0), (None, 0, 0, 0)}
    same = spark.createDataFrame([(1, "a b", "s", "", 1)] * 40 + [(None, "c d", "t", "", 1)] * 40, SCHEMA)
    got = mixing.mixed(same, weights=(1, 3)).collect()
    assert (len(got), sum(r.taken for r in got if r.doc_id), sum(r.taken for r in got if not r.doc_id)) == (80, 40, 120)
