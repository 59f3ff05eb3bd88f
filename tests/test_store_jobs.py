"""Stored-result merges, summaries, run logs and splits against DuckDB."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinewire.operators import ratings as ops
from cinewire.operators import warehouse as wh
from cinewire.plans import ratings_jobs as rj
from cinewire.plans import split_jobs as sj
from cinewire.plans import store_jobs as st
from cinewire.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same

MEAN_AGE_STORED = ("occupation string, mean_age decimal(5,2), user_count int, std_dev decimal(5,2), "
                   "min_age int, max_age int, created_at timestamp, updated_at timestamp")

CASES = [
    (st.stored_age_summary, st.STORED_AGE_SUMMARY_SQL),
    (st.stored_movie_summary, st.STORED_MOVIE_SUMMARY_SQL),
    (st.stored_genre_summary, st.STORED_GENRE_SUMMARY_SQL),
    (st.stored_similarity_summary, st.STORED_SIMILARITY_SUMMARY_SQL),
    (st.result_counts, st.RESULT_COUNTS_SQL),
    (st.analysis_summary, st.ANALYSIS_SUMMARY_SQL),
    (st.log_ratings_run, st.LOG_RATINGS_RUN_SQL),
    (sj.per_user_holdout, sj.PER_USER_HOLDOUT_SQL),
    (sj.kfold_split, sj.KFOLD_SPLIT_SQL),
    (sj.validate_ratings, rj.VALIDATE_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    assert n > 0


def test_store_ratings_results_writes_four_tables(spark, sf001):
    out = {r["table_name"]: r["rows_written"] for r in st.store_ratings_results(spark, sf001).collect()}
    assert set(out) == {"mean_age", "top_movies", "top_genres", "similar_movies"}
    assert all(v > 0 for v in out.values())


def test_typed_result_tables_declares_every_table(spark, sf001):
    rows = {r["table_name"]: r for r in st.typed_result_tables(spark, sf001).collect()}
    assert len(rows) == 7
    assert rows["articles"]["stored_rows"] > 0
    assert rows["mean_age"]["stored_rows"] == 0


def test_kfold_writes_disjoint_complete_outputs(spark, sf001):
    folds = sj.kfold_split(spark, sf001)
    counts = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    total = sum(counts.values())
    assert sorted(counts) == [1, 2, 3, 4, 5]
    assert max(counts.values()) - min(counts.values()) <= 1
    assert folds.select("seq").distinct().count() == total
    assert folds.filter(F.col("fold").isNull()).count() == 0


def test_kfold_writes_every_set_whole_and_sorted(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(sj, "run_path", lambda *_: str(tmp_path / "folds"))
    fold_of = {r.seq: r.fold for r in sj.kfold_split(spark, sf001).collect()}
    for fold in range(1, 6):
        for role in ("test", "train"):
            files = sorted((tmp_path / "folds" / f"role={role}" / f"out_fold={fold}").glob("*.parquet"))
            rows = [r for f in files for r in pq.ParquetFile(f).read().to_pylist()]
            keys = [(r["user_id"], r["movie_id"], r["seq"]) for r in rows]
            assert keys == sorted(keys)
            assert sorted(k[2] for k in keys) == sorted(
                s for s, f in fold_of.items() if (f == fold) == (role == "test"))


def test_upsert_mean_age_replaces_known_keys_and_keeps_stale_ones(spark, sf001):
    fresh = {r.occupation: r for r in
             st.typed_mean_age(ops.mean_age_by_occupation(Tables(spark, sf001).users)).collect()}
    known = sorted(fresh)[0]
    old = datetime(2020, 1, 1, tzinfo=timezone.utc)
    # Stored rows made up for the test: one occupation absent from the data,
    # one present with measures the fresh run must replace.
    stored = spark.createDataFrame(
        [("no-such-occupation", Decimal("40.00"), 3, None, 39, 41, old, old),
         (known, Decimal("99.99"), 1, Decimal("0.00"), 99, 99, old, old)], MEAN_AGE_STORED)
    tables = st.new_store(spark)
    tables.replace(wh.MEAN_AGE, stored)
    got = {r.occupation: r for r in st.upsert_mean_age(spark, sf001, tables).collect()}
    assert {r.occupation: r.mean_age for r in tables.read(wh.MEAN_AGE).collect()} == {k: r.mean_age for k, r in got.items()}
    assert set(got) == set(fresh) | {"no-such-occupation"}
    assert got["no-such-occupation"].mean_age == Decimal("40.00")
    assert got["no-such-occupation"].std_dev is None
    assert all(got[k] == row for k, row in fresh.items())


def test_merge_keeps_created_at_of_known_keys(spark):
    old = datetime(2020, 1, 1, tzinfo=timezone.utc)
    as_of = datetime(2025, 1, 1, tzinfo=timezone.utc)
    stored = spark.createDataFrame([("a", 1, old, old), ("b", 2, old, old)],
                                   "k string, v int, created_at timestamp, updated_at timestamp")
    fresh = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    got = {r.k: r for r in wh.replace_by_key(stored, fresh, ["k"], as_of).collect()}
    assert {k: r.v for k, r in got.items()} == {"a": 1, "b": 20, "c": 30}
    assert got["a"].updated_at == datetime(2020, 1, 1)
    assert got["b"].created_at == datetime(2020, 1, 1) and got["b"].updated_at == datetime(2025, 1, 1)
    assert got["c"].created_at == got["c"].updated_at == datetime(2025, 1, 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profile_of_loads_equals_the_profile_of_all_ratings(spark, scale):
    folder, tables = data_dir(scale), st.new_store(spark)
    t = Tables(spark, folder)
    assert st.profile_of_loads(spark, folder, tables).first().unique_raters == 0
    for load in (0, 1, 2, 1):  # the second load is noted twice
        st.add_rating_load(tables, f"load {load}", t.ratings.filter(F.col("seq") % 3 == load))
    got = st.profile_of_loads(spark, folder, tables).collect()
    assert got == rj.dataset_profile(spark, folder).collect()
