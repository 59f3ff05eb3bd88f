"""End-to-end jobs: what they write and how their parts fit together."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from cinewire.operators import articles as art
from cinewire.operators import warehouse as wh
from cinewire.plans import pipelines
from cinewire.plans import store_jobs as st
from cinewire.sources.tables import Tables


def test_news_batch_merges_every_url_once(spark, sf001):
    as_of = datetime(2025, 3, 1, tzinfo=timezone.utc)
    out = pipelines.run_news_batch(spark, sf001, as_of, run_id="manual__test")
    merged = out["articles"]
    store = Tables(spark, sf001).article_store
    assert merged.count() == merged.select("url").distinct().count()
    assert merged.join(store.select("url"), "url", "left_anti").filter(
        (F.col("created_at") != wh.instant(as_of)) | (F.col("updated_at") != wh.instant(as_of))).count() == 0
    assert merged.filter(F.col("updated_at") == wh.instant(as_of)).count() == out["changed"]
    assert store.join(merged.select("url"), "url", "left_anti").count() == 0
    batch = spark.read.parquet(out["batch_path"])
    accepted_urls = batch.filter("accepted").select("url").distinct().count()
    assert out["changed"] == accepted_urls
    t = Tables(spark, sf001)
    matching = art.keyword_match(art.latest_post_versions(t.feed_batches)).dropDuplicates(["id"])
    assert batch.filter("source = 'feed'").count() == matching.count() > 10
    assert matching.filter("url is not null and title is not null").join(merged, "url", "left_anti").count() == 0
    valid = art.reject_invalid_rows(t.wire_articles).filter("accepted").count()
    assert batch.filter("accepted and source <> 'feed'").count() == valid
    log = out["log"].collect()
    assert {r.run_id for r in log} == {"manual__test"}
    assert sum(r.articles_processed for r in log) == batch.count()
    assert sum(r.articles_inserted for r in log) == batch.filter("accepted").count()
    stats = out["stats"].agg(F.sum("article_count")).first()[0]
    assert stats == merged.count()


def test_stored_ids_and_times_survive_the_merge(spark, sf001):
    merged = pipelines.run_news_batch(spark, sf001)["articles"].alias("m")
    store = Tables(spark, sf001).article_store.alias("s")
    joined = merged.join(store, "url")
    assert joined.filter(F.col("m.id") != F.col("s.id")).count() == 0
    assert joined.filter(~F.col("m.created_at").eqNullSafe(F.col("s.created_at"))).count() == 0
    assert joined.filter(F.col("m.title") != F.col("s.title")).count() == 0
    assert merged.select("id").distinct().count() == merged.count()


def test_ratings_run_row(spark, sf001):
    row = pipelines.ratings_analysis_run(spark, sf001).first()
    assert row.allowed is True and row.total_ratings > 0
    assert row.total_results >= row.mean_age_count + row.top_movies_count + row.similar_movies_count
    assert row.genre_combinations_count > 0


def test_later_runs_parse_new_pages_only(spark, sf0001):
    tables = st.new_store(spark)
    plain = pipelines.run_news_batch(spark, sf0001)["articles"].select("url", "full_text")
    first = pipelines.run_news_batch(spark, sf0001, tables=tables)["articles"].select("url", "full_text")
    assert sorted(first.collect()) == sorted(plain.collect())
    parsed = tables.version(wh.PAGE_TEXTS)
    texts = tables.read(wh.PAGE_TEXTS)
    assert texts.count() == texts.select("page").distinct().count() > 1
    again = pipelines.run_news_batch(spark, sf0001, tables=tables)["articles"].select("url", "full_text")
    assert sorted(again.collect()) == sorted(first.collect())
    assert tables.version(wh.PAGE_TEXTS) == parsed


def test_expired_articles_leave_the_shared_table(spark, sf0001):
    tables, as_of = st.new_store(spark), datetime(2025, 1, 1, tzinfo=timezone.utc)
    st.article_table(spark, sf0001, tables)
    archive = Tables(spark, sf0001).article_store
    kept = wh.expire_articles(archive, as_of, 300)
    assert st.expire_shared_articles(tables, as_of, 300) == archive.count() - kept.count() > 0
    assert {r.id for r in tables.read(wh.ARTICLES).collect()} == {r.id for r in kept.collect()}
