"""The end-to-end jobs: the news batch, the ratings analysis run and both in one night.

News: feed payloads and the second-source batch become one ordered,
scored article batch; rule breakers go to quarantine; the rest merge into
the article table by url; a run-log row per source is appended after the
merge; the stats of the merged table are returned.

Ratings: a gate checks that the news job succeeded on the run's logical
date; then the profile, the four analyses (written as typed tables), their
counts and the run-log row.

Each intermediate that is read more than once is written once and read
back, which both avoids recomputing the HTML extraction and cuts lineage,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators import articles as art
from cinewire.operators import news_batch as nb
from cinewire.operators import ratings as ops
from cinewire.operators import reports as rep
from cinewire.operators import runs
from cinewire.operators import warehouse as wh
from cinewire.plans import store_jobs as st
from cinewire.plans.news_jobs import NEWS_DAG, append_run_rows
from cinewire.session import new_run_id, run_path
from cinewire.sources.table_store import TableStore
from cinewire.sources.tables import Tables


class GateBlocked(RuntimeError):
    """The upstream pipeline has no successful run on the logical date."""


def run_news_batch(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                   run_id: str | None = None, tables: TableStore | None = None) -> dict[str, object]:
    """Run the whole news job as of now or a given time, on the articles of
    ``tables`` (new ones unless given); returns the merged articles, the batch's
    path, the changed-url count, the run log and stats."""
    t = Tables(spark, data_dir)
    as_of = as_of or datetime.now(timezone.utc)
    run_id = run_id or f"manual__{new_run_id()}"
    if tables:  # shared with earlier runs, which have parsed most pages
        feed = nb.post_articles_with_known_texts(nb.ordered_posts(t.feed_batches), t.article_pages, tables)
    else:
        feed = nb.feed_articles(t.feed_batches, t.article_pages)
    landed = t.feed_batches.agg(F.sum(F.greatest(F.size("posts"), F.lit(0)))).first()[0]
    wire = nb.wire_articles(t.wire_articles, offset=landed or 0)
    batch_path = run_path(spark, "news_batch")
    nb.scored_batch([feed, wire]).write.parquet(batch_path)
    batch = spark.read.parquet(batch_path)

    tables = tables or st.new_store(spark)
    st.article_table(spark, data_dir, tables)
    merge_batch(tables, batch, as_of)
    articles = tables.read(wh.ARTICLES)
    changed = batch.filter("accepted").select("url").distinct().count()

    counts = art.source_load_counts(batch)
    log = append_run_rows(spark, wh.news_run_rows(counts, NEWS_DAG, run_id, as_of), "news_runs")
    return {"articles": articles, "batch_path": batch_path, "changed": changed,
            "log": log, "stats": rep.article_stats(articles)}


def merge_batch(tables: TableStore, batch: DataFrame, as_of: datetime) -> None:
    """Merge a written article batch and put its rejected rows in quarantine."""
    # Independent writes of the batch: submit them together so they share the cluster.
    with ThreadPoolExecutor(max_workers=2) as pool:
        quarantine = run_path(tables.spark, "news_quarantine")
        writes = [pool.submit(batch.filter(~F.col("accepted")).write.parquet, quarantine),
                  pool.submit(st.merge_article_batch, tables, batch, as_of)]
        for w in writes:
            w.result()


def news_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats of the article table after one news batch, with report lines."""
    stats = run_news_batch(spark, data_dir)["stats"]
    return stats.withColumn("line", rep.report_line())


def latest_gate(runs_table: DataFrame) -> DataFrame:
    """The same-day gate row of the latest ratings run date."""
    return runs.same_day_success(runs_table).orderBy(F.col("run_date").desc()).limit(1)


def ratings_analysis_run(spark: SparkSession, data_dir: str, enforce_gate: bool = True,
                         as_of: datetime | None = None, tables: TableStore | None = None) -> DataFrame:
    """Gate, profile, four analyses merged into their tables, counts, run row.

    Returns one row: run date, gate result, the data-set profile and the
    result counts as written.  A blocked gate raises :class:`GateBlocked`
    unless ``enforce_gate`` is off.
    """
    t = Tables(spark, data_dir)
    gate = latest_gate(t.dag_runs)
    row = gate.first()
    if row is None:
        raise GateBlocked("no ratings run in the run history")
    if enforce_gate and not row["allowed"]:
        raise GateBlocked(f"no successful news run on {row['run_date']}")
    profile = ops.dataset_profile(t.ratings, t.users, t.movies, t.genres, t.occupations)
    as_of = as_of or datetime.now(timezone.utc)
    counts = st.stored_counts(st.store_results(spark, data_dir, tables, as_of))
    status = "success" if row["allowed"] else "blocked"
    run_row = wh.ratings_run_row(counts, row["run_date"].isoformat(), status)
    append_run_rows(spark, run_row.withColumn("created_at", wh.instant(as_of)), "ratings_runs")
    return ops.one_row(gate, profile, counts)


def _key_changes(before: DataFrame, offered: DataFrame, after: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: how many keys a merge found, added and left in a table."""
    offered = offered.select(*keys).distinct()
    added = offered.join(before.select(*keys), list(keys), "left_anti")
    counts = ops.one_row(before.agg(F.count("*").alias("rows_before")), offered.agg(F.count("*").alias("offered")),
                         added.agg(F.count("*").alias("rows_inserted")), after.agg(F.count("*").alias("rows_after")))
    return counts.select(F.lit(name).alias("table_name"), "rows_before", "rows_inserted",
                         (F.col("offered") - F.col("rows_inserted")).alias("rows_updated"), "rows_after")


def nightly_warehouse_run(spark: SparkSession, data_dir: str, tables: TableStore,
                          as_of: datetime | None = None) -> DataFrame:
    """Both jobs of a night on one set of tables: new articles, then the ratings results.

    The news part takes the posts picked per keyword (a missing title becomes
    empty) and the second source's batch.  Both run rows are appended after the
    merges.  One row per table: rows before, keys inserted and updated, rows after.
    """
    as_of = as_of or datetime.now(timezone.utc)
    t, night = Tables(spark, data_dir), new_run_id()
    st.article_table(spark, data_dir, tables)
    declared = {"articles": wh.ARTICLES, "mean_age_by_occupation": wh.MEAN_AGE, "top_rated_movies": wh.TOP_MOVIES,
                "top_genres_by_cohort": wh.TOP_GENRES, "similar_movies": wh.SIMILAR_MOVIES}
    before = {name: tables.read(table) for name, table in declared.items()}  # stays readable after the merges

    picked = art.pick_posts(art.latest_feed_posts(t.feed_batches)).filter("url IS NOT NULL").withColumns(
        {"title": F.coalesce("title", F.lit("")), "batch_order": F.col("post_rank").cast("long")})
    path = run_path(spark, "news_batch")
    nb.scored_batch([nb.post_articles(picked, t.article_pages), nb.wire_articles(t.wire_articles, art.FEED_SIZE)]
                    ).write.parquet(path)
    batch = spark.read.parquet(path)
    merge_batch(tables, batch, as_of)
    results = st.store_results(spark, data_dir, tables, as_of)

    run_rows = wh.news_run_rows(art.source_load_counts(batch), NEWS_DAG, f"nightly__{night}", as_of)
    append_run_rows(spark, run_rows, "news_runs")
    ratings_row = wh.ratings_run_row(st.stored_counts(results), as_of.date().isoformat())
    append_run_rows(spark, ratings_row.withColumn("created_at", wh.instant(as_of)), "ratings_runs")

    offered = {"articles": batch.filter("accepted"), **{name: rows.filter("reason IS NULL") for name, rows in results.items()}}
    return reduce(DataFrame.unionByName, [
        _key_changes(before[name], offered[name], tables.read(table), table.keys, name) for name, table in declared.items()])
