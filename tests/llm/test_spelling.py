from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cinewire.llm import spelling


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelled(rng: random.Random, word: str, letters: str) -> str:
    k = rng.randrange(len(word) + 1)
    return word[:k] + rng.choice(["", rng.choice(letters), rng.choice(letters)]) + word[k + rng.randrange(2):]


def made_up_words(seed: int, centres: int, each: int, letters: str = "abcdeé", length: int = 9) -> list[str]:
    rng = random.Random(seed)
    words = set()
    for _ in range(centres):
        centre = "".join(rng.choices(letters, k=rng.randint(length - 2, length + 2)))
        words |= {centre} | {misspelled(rng, centre, letters) for _ in range(each)}
    return sorted(words)


def slow_pairs(words: list[str]) -> set[tuple[str, str]]:
    return {(a, b) for a in words for b in words if abs(len(a) - len(b)) <= 1 and distance(a, b) == 1}


@pytest.mark.parametrize("words", [
    [], ["a"], ["", "a", "ab", "b"], made_up_words(1, 12, 12), made_up_words(2, 5, 40, "ab", 5),
    ["a" * k for k in range(1, 9)]])
def test_sorted_list_finds_all_pairs(words):
    found = {(words[a], words[b]) for a, b in spelling.one_edit_apart(words)}
    assert found | {(b, a) for a, b in found} == slow_pairs(words)


@pytest.mark.parametrize("block_words", [5000, 6])
def test_each_pair_is_found_once_whatever_the_blocks(spark, block_words):
    words = sorted(set(made_up_words(3, 25, 14) + made_up_words(4, 2, 60, "ab", 8) + ["a" * k for k in range(7, 12)]))
    counts = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    got = [(r.word, r.near) for r in spelling.near_words(counts, block_words).collect()]
    assert len(got) == len(set(got)) and set(got) == slow_pairs(words)


def slow_forms(runs: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in runs if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if distance(w, v) == 1] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_forms_and_roots_match_brute_force(spark):
    rng = random.Random(7)
    chain = ["mountain"] * 3000 + ["mountein"] * 300 + ["mountien"] * 30 + ["mountein"] + ["mountens"] * 3 + ["mountins"] * 30
    steps = ["abcdefgh"] * 2000 + ["abcdefg"] * 200 + ["abcdegg"] * 20 + ["abcdeggg"] * 2
    others = [w for word in made_up_words(8, 12, 10) for w in [word] * rng.choice([1, 2, 3, 25, 40])]
    runs = chain + steps + others + [None, "", "short"] * 3
    got = spelling.spelling_forms(spark.createDataFrame([(w,) for w in runs], "word string")).collect()
    expected = slow_forms(runs)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert next(r.root for r in got if r.word == "abcdeggg") == "abcdefgh"


def test_runs_of_letters(spark):
    texts = [None, "", "Straße ÜBERMUT übermut×÷ÿ", "mountain-Mountains2mountain mount", "x" * 30000 + " " + "日本語" * 9,
             "naïveté́ Ārsenals"]
    docs = spark.createDataFrame([(k, t, "w") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    got = sorted((r.doc_id, r.word) for r in spelling.letter_runs(docs).collect())
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    assert got == sorted((k, w.translate(lower)) for k, t in enumerate(texts)
                         for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.letter_runs(docs)).collect() == []
