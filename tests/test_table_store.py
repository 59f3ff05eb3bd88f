"""Shared declared tables: versions, merges that touch few parts, expiry."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cinewire.operators import warehouse as wh
from cinewire.sources import table_store
from cinewire.sources.table_store import TableStore


def day(year: int, month: int, number: int = 15) -> datetime:
    return datetime(year, month, number, tzinfo=timezone.utc)


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="cinewire-tables-"), buckets=16)


def articles(spark, count: int):
    """Made-up stored articles, created over 2024 or without a time."""
    rows = spark.range(count).select(
        F.col("id"), F.concat(F.lit("u"), "id").alias("url"), F.lit("s").alias("source"), F.lit("k").alias("keyword"),
        F.concat(F.lit("t"), "id").alias("title"),
        F.when(F.col("id") % 13 != 0, F.make_timestamp(F.lit(2024), (F.col("id") % 12 + 1).cast("int"), F.lit(15), F.lit(0),
                                                       F.lit(0), F.lit(0).cast("decimal(16,6)"))).alias("created_at"))
    return wh.to_declared(rows, wh.ARTICLES)


def test_empty_absent_and_replaced_tables(spark, store):
    assert store.read(wh.TOP_MOVIES).collect() == []
    store.create(wh.TOP_MOVIES)
    store.create(wh.TOP_MOVIES)
    assert store.version(wh.TOP_MOVIES).number == 1 and store.read(wh.TOP_MOVIES).count() == 0
    for title in ("a", "b"):
        row = spark.createDataFrame([(1, title, 4.5, 10)], "movie_id long, title string, avg_rating double, rating_count int")
        store.replace(wh.TOP_MOVIES, wh.to_declared(row, wh.TOP_MOVIES))
    assert [r.title for r in store.read(wh.TOP_MOVIES).collect()] == ["b"]
    assert store.read(wh.TOP_MOVIES).columns == wh.TOP_MOVIES.columns
    store.replace(wh.TOP_MOVIES, store.read(wh.TOP_MOVIES).limit(0))
    assert store.read(wh.TOP_MOVIES).collect() == []


def test_a_small_merge_leaves_other_parts_alone(spark, store):
    store.replace(wh.ARTICLES, articles(spark, 500))
    before = store.version(wh.ARTICLES)
    batch = spark.createDataFrame([("u7", "s", "k", "new", 0.9, 1), ("v1", "s", "k", "added", 0.1, 2)],
                                  "url string, source string, keyword string, title string, sentiment_score double, line_no long")
    store.merge(wh.ARTICLES, batch, lambda stored, rows, last_id: wh.merge_articles(stored, rows, day(2025, 1), last_id))
    after = store.version(wh.ARTICLES)
    assert 1 <= len({p.bucket for p in set(before.parts) - set(after.parts)}) <= 2
    assert len(set(before.parts) & set(after.parts)) > len(before.parts) / 2
    rows = {r.url: r for r in store.read(wh.ARTICLES).collect()}
    assert len(rows) == store.read(wh.ARTICLES).count() == 501
    assert rows["u7"].id == 7 and rows["u7"].title == "t7" and rows["u7"].sentiment_score == 0.9
    assert rows["v1"].id == 501 == after.last_id and len({r.id for r in rows.values()}) == 501


def test_expiry_rewrites_the_month_of_the_limit_only(spark, store):
    store.replace(wh.ARTICLES, articles(spark, 600))
    before = store.version(wh.ARTICLES)
    rows = store.read(wh.ARTICLES).collect()
    old = [r for r in rows if r.created_at and r.created_at.replace(tzinfo=timezone.utc) < day(2024, 5, 16)]
    assert store.expire(wh.ARTICLES, day(2024, 5, 16)) == len(old) > 0
    assert set(store.read(wh.ARTICLES).collect()) == set(rows) - set(old)
    later = [p for p in before.parts if p.month > "2024-05"]
    assert set(later) == set(store.version(wh.ARTICLES).parts)
    assert store.expire(wh.ARTICLES, day(2024, 5, 16)) == 0
    assert store.version(wh.ARTICLES).last_id == 599


def test_two_writers_of_one_version_conflict(spark, store):
    store.create(wh.MEAN_AGE)
    seen = store.version(wh.MEAN_AGE)
    store.create(wh.TOP_MOVIES)
    store._commit(wh.MEAN_AGE, seen, (), 0)
    with pytest.raises(Exception, match="(?i)exists"):
        store._commit(wh.MEAN_AGE, seen, (), 0)
    assert store.version(wh.MEAN_AGE).number == 2


def test_tables_are_dealt_out_by_their_size(spark, store, monkeypatch):
    monkeypatch.setattr(table_store, "BUCKET_ROWS", 100)
    sized = TableStore(spark, store.root)
    sized.create(wh.ARTICLES)
    for count, buckets in ((50, 1), (350, 4)):
        sized.replace(wh.ARTICLES, articles(spark, count))
        version = sized.version(wh.ARTICLES)
        assert version.buckets == buckets == len({p.bucket for p in version.parts})
        assert sized.read(wh.ARTICLES).count() == count
