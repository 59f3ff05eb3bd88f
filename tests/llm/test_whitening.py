from __future__ import annotations

import numpy as np
import pytest

from cinewire.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string, x int"


def rows_of(vectors) -> list:
    return [(k, v, "x", 1) for k, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    return vectors + [vectors[0]] * 150


def slow(vectors, weigh_copies: bool = True):
    x = np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64) + 100_000
    fitted = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    return n, deviation, np.abs((x - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])), values[::-1] / values.sum()


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_matches_plain_algebra(spark, made_up, weigh_copies):
    bad = [None, [], [None] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("-inf")] + [0.0] * 5]
    df = spark.createDataFrame(rows_of(made_up + bad), SCHEMA)
    n, deviation, coordinates, explained = slow(made_up, weigh_copies)
    got = whitening.whitened(df, "vec_id", "embedding", 4, weigh_copies).collect()
    assert len(got) == 4 * len(made_up)
    assert {r.n for r in got} == {n}
    assert all(int(r.deviation) == deviation[r.vec_id] for r in got)
    assert all(abs(abs(r.whitened) - coordinates[r.vec_id, r.component - 1]) < 1e-8 for r in got)
    assert all(abs(r.explained - explained[r.component - 1]) < 1e-9 for r in got)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_signs_agree_between_rows(spark, made_up):
    df = spark.createDataFrame(rows_of(made_up), SCHEMA)
    got = np.zeros((len(made_up), 6))
    for r in whitening.whitened(df, "vec_id", "embedding").collect():
        got[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(np.cov(got.T, bias=True), np.eye(6), atol=1e-9)


def test_sums_beyond_64_bits_stay_exact(spark):
    vectors = [[4e6, 0.0], [-4e6, 1.0]] * 40
    df = spark.createDataFrame(rows_of(vectors), SCHEMA)
    _, deviation, _, _ = slow(vectors)
    assert all(int(r.deviation) == deviation[r.vec_id] for r in whitening.whitened(df, "vec_id", "embedding").collect())


def test_empty_table_one_row_and_equal_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nothing = whitening.whitened(empty, "vec_id", "embedding")
    some = whitening.whitened(spark.createDataFrame(rows_of([[1.0, 2.0]] * 3), SCHEMA), "vec_id", "embedding")
    assert nothing.collect() == []
    assert [f.dataType for f in nothing.schema] == [f.dataType for f in some.schema]
    assert {(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in some.collect()} == {(3, 0, 0, 0, 0)}
    assert some.count() == 6
