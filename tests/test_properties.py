"""Properties: results do not depend on how the input is partitioned,
cleaning is idempotent, and the article stream given every payload in one
micro-batch equals the batch merge."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinewire.functions.text import clean_text
from cinewire.operators import articles as art
from cinewire.operators import news_batch as nb
from cinewire.operators import ratings as ops
from cinewire.operators import similarity as sim
from cinewire.operators import splits
from cinewire.operators import warehouse as wh
from cinewire.sources.tables import Tables, table_path
from cinewire.streaming.incremental import (
    compact_articles, current_articles, deal_out_articles, merge_feed_batch, start_article_stream)
from tests.conftest import data_dir


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


LAYOUTS = {
    "as read": lambda df: df,
    "one partition": lambda df: df.repartition(1),
    "by movie": lambda df: df.repartition(13, "movie_id"),
    "by user": lambda df: df.repartition(7, "user_id"),
}


def _analyses(ratings, t):
    return {
        "top_movies": ops.top_rated_movies(ratings, t.movies, 3, 20),
        "movie_stats": ops.movie_rating_stats(ratings),
        "cohort_genres": ops.cohort_genre_stats(ratings, t.users, t.movies),
        "top_genres": ops.top_genres_by_cohort(ratings, t.users, t.movies, 3),
        "pairs": sim.pair_correlations(ratings, [7, 50, 100]),
        "holdout": splits.per_user_holdout(ratings, 1, 10, 500),
        "folds": splits.kfold_split(ratings, 5),
        "profile": ops.dataset_profile(ratings, t.users, t.movies, t.genres, t.occupations),
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ratings_results_do_not_depend_on_partitioning(spark, scale):
    t = Tables(spark, data_dir(scale))
    expected = {k: _rows(v) for k, v in _analyses(t.ratings, t).items()}
    assert all(expected.values())
    for name, layout in LAYOUTS.items():
        if name == "as read":
            continue
        got = _analyses(layout(t.ratings), t)
        for key, df in got.items():
            assert _rows(df) == expected[key], (name, key)


def test_clean_text_is_idempotent(spark):
    t = Tables(spark, data_dir("odd"))
    # Made-up strings for the test: control characters, symbols, mixed scripts.
    invented = spark.createDataFrame(
        [("  a\t\tb -- c!!  ",), ("½ café́ ünïcödé — 100%",), ("",), (None,), ("\n\r\x00x",)],
        "text string")
    texts = (t.wire_articles.select(F.col("full_text").alias("text"))
             .unionByName(t.article_store.select(F.col("title").alias("text")))
             .unionByName(invented))
    once = texts.select(clean_text("text").alias("c"))
    twice = once.select(clean_text("c").alias("c2"), "c")
    assert twice.filter(F.col("c") != F.col("c2")).count() == 0
    assert once.filter(F.col("c").isNull()).count() == 0


def test_stream_of_one_batch_equals_the_batch_merge(spark, sf001):
    t = Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="cinewire-stream-batch-")
    t.feed_batches.coalesce(1).write.parquet(f"{root}/landing")
    initial = table_path(sf001, "article_store")
    query = start_article_stream(spark, f"{root}/landing", t.article_pages, initial,
                                 f"{root}/out", f"{root}/checkpoint", files_per_batch=10)
    query.awaitTermination()
    streamed = current_articles(spark, f"{root}/out", initial)

    feed, store = t.feed_batches, spark.read.parquet(initial)
    as_of = feed.agg(F.max("fetched_at")).first()[0]
    accepted = nb.scored_batch([nb.feed_articles(feed, t.article_pages)]).filter("accepted")
    max_id = store.agg(F.max("id")).first()[0] or 0
    merged = wh.merge_articles(store, accepted, as_of, max_id, order_col="batch_order").drop("change")
    assert merged.count() > store.count()
    assert _rows(streamed.select(*merged.columns)) == _rows(merged)


def test_article_table_does_not_depend_on_the_trigger_size(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="cinewire-stream-size-")
    t.feed_batches.repartition(4).write.parquet(f"{root}/landing")
    initial = table_path(sf0001, "article_store")
    matching = (art.keyword_match(art.latest_post_versions(t.feed_batches))
                .filter("url is not null and title is not null").select("url").distinct())
    urls = {}
    for size in (1, 10):
        out = f"{root}/out{size}"
        start_article_stream(spark, f"{root}/landing", t.article_pages, initial, out,
                             f"{root}/checkpoint{size}", files_per_batch=size).awaitTermination()
        table = current_articles(spark, out, initial)
        urls[size] = {r.url for r in table.select("url").collect()}
        assert table.count() == len(urls[size]) == table.select("id").distinct().count()
        assert matching.join(table, "url", "left_anti").count() == 0
    before = _rows(current_articles(spark, out, initial))
    assert compact_articles(spark, out, initial)
    assert _rows(current_articles(spark, out, initial)) == before
    written = spark.read.parquet(f"{root}/out1/changes").count()
    assert 0 < written < t.article_store.count() + matching.count()


def test_a_batch_reads_only_the_buckets_of_its_urls(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="cinewire-stream-buckets-")
    initial = table_path(sf0001, "article_store")
    deal_out_articles(spark, f"{root}/out", initial, buckets=8)
    merge_feed_batch(spark, t.feed_batches, 0, t.article_pages, f"{root}/out", initial)
    whole = current_articles(spark, f"{root}/out", initial)
    some = current_articles(spark, f"{root}/out", initial, buckets=[3, 6])
    expected = whole.filter(F.pmod(F.xxhash64("url"), F.lit(8)).isin(3, 6))
    assert _rows(some) == _rows(expected) and 0 < some.count() < whole.count() / 2
    plan = some._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("_bucket" in line.split("PartitionFilters:")[1].split("PushedFilters")[0] for line in scans)


def test_a_damaged_version_log_is_an_error(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cinewire-stream-log-")
    os.makedirs(f"{root}/versions")
    with open(f"{root}/versions/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        current_articles(spark, root, table_path(sf0001, "article_store")).count()
