from __future__ import annotations

import random
import time

import pytest

from cinewire.llm import leaks
from tests.llm.conftest import prose


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_finds_whole_reordered_and_scattered_passages(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 300)  # several blocks of items
    a, b, c = prose(11, 20), prose(12, 20), prose(13, 20)
    test_set = items(spark, [(1, f"{a} {b}"), (2, c), (3, "only four words here"), (None, a), (4, None), (5, "")])
    texts = {1: f"intro {a} {b} end", 2: f"{b.upper()}, then! {prose(14, 50)} {a}.", 3: a, 4: c, 5: None, 6: "",
             7: " ".join(c.split()[:15]) + " " + prose(15, 30), 8: "only four words here"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.covered, r.words) for r in leaks.benchmark_leaks(docs, test_set).collect()}
    assert got == {(1, 1): (40, 40), (2, 1): (40, 40), (4, 2): (20, 20)}
    assert {r.doc_id for r in leaks.without_leaks(docs, test_set).collect()} == {3, 5, 6, 7, 8}
    kept = leaks.without_leaks(odd_docs, test_set)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_a_tile_uses_each_word_once(spark):
    phrase = "one two three four five six"
    test_set = items(spark, [(1, f"{phrase} {phrase}")])
    docs = spark.createDataFrame([(1, phrase), (2, f"{phrase} and {phrase}")], "doc_id long, text string")
    assert [(r.doc_id, r.covered) for r in leaks.benchmark_leaks(docs, test_set).collect()] == [(2, 12)]


def test_no_items(spark, odd_docs):
    assert leaks.benchmark_leaks(odd_docs, items(spark, [])).count() == 0


def slow_tiles(item: list[str], doc: list[str], run: int) -> int:
    """Greedy string tiling as defined: mark the longest free common run, first in item, then in document."""
    in_item, in_doc = [False] * len(item), [False] * len(doc)
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                       and not in_item[i + n] and not in_doc[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < run:
            return sum(in_item)
        in_item[i:i + n] = in_doc[j:j + n] = [True] * n


@pytest.mark.parametrize("letters", [1, 2, 3, 12])
def test_covered_words_match_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(60):
        item = rng.choices("abcdefghijkl"[:letters], k=rng.randint(5, 30))
        doc = rng.choices("abcdefghijkl"[:letters] + "z", k=rng.randint(1, 40))
        if rng.random() < 0.7:
            cut = rng.randint(0, len(item))
            doc += item[cut:] + ["z"] + item[:cut]
        prepared = leaks.Benchmark([(1, " ".join(item))], coverage=0.01)
        covered = sum(n for _, n, _ in prepared.leaks(" ".join(doc)))
        assert covered == slow_tiles(item, doc, 5)


def test_repetitive_texts_take_little_time():
    prepared = leaks.Benchmark([(1, "zero " * 200), (2, "zero " * 150 + prose(41, 20))])
    start = time.process_time()
    assert prepared.leaks("zero " * 100_000) == [(1, 200, 200), (2, 150, 170)]
    assert time.process_time() - start < 5
