"""Hand-worked cases: keyword picks, post versions, crawls, runs, declared tables.

All posts, pages and runs are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from cinewire.operators import articles as art
from cinewire.operators import news_batch as nb
from cinewire.operators import runs
from cinewire.operators import sentiment as sen
from cinewire.operators import warehouse as wh
from cinewire.plans import news_jobs as nj
from cinewire.plans import store_jobs as st
from cinewire.session import table_root
from cinewire.sources.tables import SCHEMAS

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def post(id, title, url="u", updated="2024-01-01", excerpt=None, visibility="public"):
    return (id, "slug", title, excerpt, url, updated, visibility)


def feed(spark, payloads):
    return spark.createDataFrame(
        [(k, datetime(2024, 1, k), 200, posts) for k, posts in enumerate(payloads, start=1)], SCHEMAS["feed_batches"])


def test_twenty_keywords_pick_like_one_after_another(spark):
    rng = random.Random(4)
    keywords = [f"firm{k:02d}" for k in range(20)]
    titles = [" ".join(rng.sample(keywords, rng.randint(0, 6))) for _ in range(400)]
    posts = spark.createDataFrame([(k + 1, str(k), t, None, "u", "d") for k, t in enumerate(titles)],
                                  "post_rank int, id string, title string, excerpt string, url string, updated_at string")
    taken, expected = set(), []
    for keyword in keywords:
        own = [str(k) for k, t in enumerate(titles) if keyword in t and str(k) not in taken][:3]
        taken.update(own)
        expected += [(keyword, rank, id) for rank, id in enumerate(own, start=1)]
    got = art.keyword_quota(posts, keywords, 3).collect()
    assert sorted((r.keyword, r.pick_rank, r.id) for r in got) == expected


def test_rules_are_checked_before_cleaning(spark):
    rows = [(1, "wire", "HDFC", None, "u1", "2024-01-01", None, "text"), (2, "wire", "HDFC", "t", "u2", "x", " a  b ", None)]
    batch = nb.scored_batch([nb.wire_articles(spark.createDataFrame(rows, SCHEMAS["wire_articles"]), 10)])
    got = {r.url: r for r in batch.collect()}
    assert (got["u1"].reason, got["u2"].reason) == ("null_title", None)
    assert got["u2"].excerpt == "a b" and got["u2"].batch_order == 12


def test_post_history(spark):
    payloads = [[post("a", "one"), post("a", "two")], [post("a", "two", updated="later")], [post("a", "one")],
                [post("b", None), post(None, "x")], [post("b", None)]]
    got = art.post_history(feed(spark, payloads)).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.title, r.batch_id, r.valid_to) for r in got] == [
        ("a", 1, "two", 1, datetime(2024, 1, 3)), ("a", 2, "one", 3, None), ("b", 1, None, 4, None)]


def test_pages_to_crawl(spark):
    posts = [post(k, "HDFC", url=k, updated="2024-02-01") for k in ("new", "failed", "stale", "fresh", "")]
    pages = spark.createDataFrame(
        [("failed", datetime(2024, 3, 1), 500, None), ("failed", datetime(2024, 3, 2), 200, None),
         ("stale", datetime(2024, 1, 1), 200, "x"), ("fresh", datetime(2024, 3, 1), 200, "x")], SCHEMAS["article_pages"])
    got = art.pages_to_crawl(feed(spark, [posts + [post("other", "Acme", url="other")]]), pages).collect()
    assert {(r.url, r.reason, r.attempts) for r in got} == {
        ("new", "never_fetched", 0), ("failed", "failed", 2), ("stale", "stale", 1)}


def test_missed_runs_latest_run_and_gate(spark):
    def run(dag, day, state, hour=20, id=""):
        return (f"r{day}{hour}{id}", dag, datetime(2024, 1, day, hour), state, datetime(2024, 1, day, hour), None)

    # 5 January 2024 is a Friday.
    history = spark.createDataFrame(
        [run("ratings_dag", 4, "success"), run("ratings_dag", 5, "failed"), run("ratings_dag", 5, "running", 21),
         run("ratings_dag", 6, "failed"), run("ratings_dag", 9, "success"), run("news_dag", 4, "success", 19)],
        SCHEMAS["dag_runs"])
    missed = runs.missed_runs(history).orderBy("run_date").collect()
    assert [tuple(r) for r in missed] == [("ratings_dag", date(2024, 1, 5), 2, "running"),
                                          ("ratings_dag", date(2024, 1, 8), 0, None)]
    assert {(r.dag_id, r.logical_ts.day) for r in runs.latest_dag_run(history).collect()} == {
        ("ratings_dag", 9), ("news_dag", 4)}
    assert {r.run_date.day: r.allowed for r in runs.same_day_success(history).collect()} == {
        4: True, 5: False, 6: False, 9: False}


def test_sentiment_trend_weighs_articles_equally(spark):
    rows = [("k", date(2024, 1, 1), 0.0), ("k", date(2024, 1, 1), 1.0), ("k", date(2024, 1, 7), 0.2),
            ("k", date(2024, 1, 8), None), ("k", None, 1.0)]
    df = spark.createDataFrame(rows, "keyword string, published_date date, sentiment_score double")
    got = [tuple(r)[2:] for r in sen.keyword_sentiment_trend(df).orderBy("published_date").collect()]
    assert got == [(2, 0.5, 0.5, None), (1, 0.2, 1.2 / 3, None), (1, None, 0.2, 0.5)]


def test_declared_tables_set_rows_apart_that_do_not_fit(spark):
    rows = [(1, "ok", 4.5, 10), (2, "x" * 501, 4.5, 10), (3, None, 4.5, 10), (4, "big", 4.5, 1 << 40), (5, "high", 12.5, 1)]
    offered = spark.createDataFrame(rows, "movie_id long, title string, avg_rating double, rating_count long")
    reasons = {r.movie_id: r.reason for r in wh.check_declared(offered, wh.TOP_MOVIES).collect()}
    assert reasons == {1: None, 2: "title_too_long", 3: "null_title", 4: "rating_count_out_of_range",
                       5: "avg_rating_out_of_range"}
    tables = st.new_store(spark)
    checked = st.merge_results(tables, offered, wh.TOP_MOVIES, AS_OF)
    assert (checked.filter("reason IS NULL").count(), checked.filter("reason IS NOT NULL").count()) == (1, 4)
    assert [r.movie_id for r in tables.read(wh.TOP_MOVIES).collect()] == [1]


def test_changes_of_the_article_table_are_counted(spark, sf0001):
    nj.upsert_articles(spark, sf0001)
    kept = nj.expire_articles(spark, sf0001)
    log = spark.read.parquet(table_root(spark, "article_changes") + "/log")
    counts = {r.operation: r.urls for r in log.orderBy("log_batch").collect()}
    wire = nj.scored_wire_batch(spark, sf0001)
    assert counts["upsert"] == wire.select("url").distinct().count() > 0
    assert counts["expire"] == st.Tables(spark, sf0001).article_store.count() - kept.count()
    assert log.filter(F.col("as_of").isNull()).count() == 0
