"""Documents that the tests of the corpus operators share.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented prose: seeded words of random syllables."""
    rng = random.Random(seed)
    parts = ["ta", "ne", "ri", "so", "lu", "mé", "ka", "do"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, blanks, one-word, repeated and long texts, and clashing column names."""
    shared = prose(1, 90)
    texts = [None, "", " \n\t", "a", "Ab c", shared, shared, f"{prose(2, 40)} {shared} {prose(3, 30)}",
             f"{prose(4, 5)} {shared}", prose(5, 400), prose(5, 399) + " other", "a" * 3000, prose(6, 20000),
             "日本語 текст 😀" * 60, prose(8, 120)]
    rows = [(k * 3 + 1, t, None if k % 5 == 0 else "xx", None, len(t or ""), k, "x", 1.5)
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + ", spans int, score string, cell double")
