"""Jobs that persist ratings results as typed, keyed tables, and their reports.

All jobs write to the declared tables of a :class:`TableStore`, where every
reader finds their current version: results are merged by key, and rows that
break a table's declaration go to quarantine.  Scheduled jobs share
``TableStore(spark)``; a job that isn't given a store works on a new one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators import news_batch as nb
from cinewire.operators import ratings as ops
from cinewire.operators import reports as rep
from cinewire.operators import similarity as sim
from cinewire.operators import warehouse as wh
from cinewire.plans import ratings_jobs as rj
from cinewire.plans.news_jobs import append_run_rows, log_change
from cinewire.session import run_path
from cinewire.sources.table_store import TableStore
from cinewire.sources.tables import Tables

RUN_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
RUN_DATE = "2025-01-01"

MEAN_AGE_COLUMNS = ["occupation", "mean_age", "user_count", "std_dev", "min_age", "max_age"]
TOP_MOVIE_COLUMNS = ["movie_id", "title", "avg_rating", "rating_count", "rating_std", "release_date"]
TOP_GENRE_COLUMNS = ["occupation", "age_group", "genre", "avg_rating", "rating_count", "genre_rank",
                     "total_users"]
SIMILAR_COLUMNS = ["target_movie", "similar_movie_id", "similar_movie_title", "similarity_score",
                   "cooccurrence_count", "correlation", "similarity_rank", "release_date"]


# ---- typed result shapes ----------------------------------------------------

def typed_mean_age(mean_age: DataFrame) -> DataFrame:
    return wh.to_declared(mean_age, wh.MEAN_AGE).select(*MEAN_AGE_COLUMNS)


def typed_top_movies(top: DataFrame) -> DataFrame:
    return wh.to_declared(top, wh.TOP_MOVIES).select(*TOP_MOVIE_COLUMNS)


def typed_top_genres(top: DataFrame) -> DataFrame:
    return wh.to_declared(top, wh.TOP_GENRES).select(*TOP_GENRE_COLUMNS)


def similar_columns(similar: DataFrame) -> DataFrame:
    return similar.select(
        "target_movie", F.col("movie_id").alias("similar_movie_id"),
        F.col("title").alias("similar_movie_title"), "similarity_score", "cooccurrence_count",
        "correlation", "similarity_rank", "release_date")


def typed_similar(similar: DataFrame) -> DataFrame:
    return wh.to_declared(similar_columns(similar), wh.SIMILAR_MOVIES).select(*SIMILAR_COLUMNS)


# ---- merges -------------------------------------------------------------------

def new_store(spark: SparkSession) -> TableStore:
    """A set of declared tables for one run."""
    return TableStore(spark, run_path(spark, "tables"))


def checked_rows(spark: SparkSession, offered: DataFrame, table: wh.TypedTable) -> DataFrame:
    """``offered`` in declared types with the broken rule as ``reason``, written once.

    Rows with a reason go to ``<table>_quarantine``.
    """
    path = run_path(spark, f"{table.name}_checked")
    wh.check_declared(offered, table).write.parquet(path)
    checked = spark.read.parquet(path)
    checked.filter(F.col("reason").isNotNull()).write.parquet(run_path(spark, f"{table.name}_quarantine"))
    return checked


def merge_results(tables: TableStore, offered: DataFrame, table: wh.TypedTable, as_of: datetime) -> DataFrame:
    """Merge the offered rows that keep the table's rules by key; returns all, checked."""
    checked = checked_rows(tables.spark, offered, table)
    accepted = checked.filter(F.col("reason").isNull()).drop("reason")
    tables.merge(table, accepted, lambda stored, rows, _: wh.replace_by_key(stored, rows, table.keys, as_of))
    return checked


def _upsert(spark: SparkSession, fresh: DataFrame, table: wh.TypedTable, tables: TableStore | None,
            columns: list[str]) -> DataFrame:
    """Merge a whole result, in the declared types, and read its table back.

    Nothing is set apart here: a value that doesn't fit its type is an error.
    """
    tables, path = tables or new_store(spark), run_path(spark, f"{table.name}_fresh")
    wh.to_declared(fresh, table).write.parquet(path)
    tables.merge(table, spark.read.parquet(path),
                 lambda stored, rows, _: wh.replace_by_key(stored, rows, table.keys, RUN_AS_OF))
    return tables.read(table).select(*columns)


def upsert_mean_age(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Merge this run's age statistics into their table by occupation."""
    fresh = ops.mean_age_by_occupation(Tables(spark, data_dir).users)
    return _upsert(spark, fresh, wh.MEAN_AGE, tables, MEAN_AGE_COLUMNS)


def mean_age_typed_sql(where: str) -> str:
    """DuckDB statement of the typed age-by-occupation result over users matching ``where``."""
    return f"""SELECT occupation,
  CAST(round_even(avg(age) * 100, 0) / 100 AS DECIMAL(5,2)) AS mean_age,
  CAST(count(age) AS INTEGER) AS user_count,
  CAST(coalesce(round_even(stddev_samp(age) * 100, 0) / 100, 0.0) AS DECIMAL(5,2)) AS std_dev,
  min(age) AS min_age, max(age) AS max_age
FROM users WHERE occupation IS NOT NULL AND {where} GROUP BY occupation"""


def upsert_top_movies(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Merge this run's top-rated movies into their table by movie_id."""
    t = Tables(spark, data_dir)
    fresh = ops.top_rated_movies(t.ratings, t.movies, rj.MIN_RATINGS, rj.TOP_MOVIES)
    return _upsert(spark, fresh, wh.TOP_MOVIES, tables, TOP_MOVIE_COLUMNS)


def top_movies_typed_sql(ratings: str) -> str:
    """DuckDB statement of the typed top-movies result over the ``ratings`` relation."""
    return f"""SELECT movie_id, title, CAST(avg_rating AS DECIMAL(4,3)) AS avg_rating,
  CAST(rating_count AS INTEGER) AS rating_count, CAST(rating_std AS DECIMAL(4,3)) AS rating_std,
  release_date FROM ({rj.top_rated_movies_sql(ratings)})"""


def upsert_top_genres(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Merge this run's per-cohort top genres into their table by occupation,
    age band and genre."""
    t = Tables(spark, data_dir)
    fresh = ops.top_genres_by_cohort(t.ratings, t.users, t.movies, rj.TOP_GENRES)
    return _upsert(spark, fresh, wh.TOP_GENRES, tables, TOP_GENRE_COLUMNS)


def top_genres_typed_sql(ratings: str) -> str:
    """DuckDB statement of the typed top-genres result over the ``ratings`` relation."""
    return f"""SELECT occupation, age_group, genre, CAST(avg_rating AS DECIMAL(4,3)) AS avg_rating,
  CAST(rating_count AS INTEGER) AS rating_count, genre_rank,
  CAST(total_users AS INTEGER) AS total_users FROM ({rj.top_genres_by_cohort_sql(ratings)})"""


def similar_for(spark: SparkSession, data_dir: str, ratings: DataFrame) -> DataFrame:
    """The scheduled similar-movies search over ``ratings``."""
    movies = Tables(spark, data_dir).movies
    return sim.similar_movies(ratings, movies, rj.target_title(spark, data_dir),
                              rj.SIMILARITY_THRESHOLD, rj.COOCCURRENCE_THRESHOLD, rj.SIMILAR_TOP_N)


def upsert_similar_movies(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Merge this run's similar movies into their table by target title and
    similar movie."""
    fresh = similar_columns(similar_for(spark, data_dir, Tables(spark, data_dir).ratings))
    return _upsert(spark, fresh, wh.SIMILAR_MOVIES, tables, SIMILAR_COLUMNS)


def similar_typed_sql(ratings: str) -> str:
    """DuckDB statement of the typed similar-movies result over the ``ratings`` relation."""
    return f"""SELECT target_movie, movie_id AS similar_movie_id, title AS similar_movie_title,
  CAST(similarity_score AS DECIMAL(6,4)) AS similarity_score,
  CAST(cooccurrence_count AS INTEGER) AS cooccurrence_count,
  CAST(correlation AS DECIMAL(6,4)) AS correlation, similarity_rank, release_date
  FROM ({rj.similar_movies_sql(ratings)})"""


# ---- summaries of stored results ------------------------------------------

def stored_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    users = Tables(spark, data_dir).users
    return rep.stored_age_summary(typed_mean_age(ops.mean_age_by_occupation(users)))


def _summary_sql(source: str, col: str, places: int, names: list[str]) -> str:
    scale = 10 ** places
    return f"""SELECT count(*) AS {names[0]},
  coalesce(round_even(avg({col}) * {scale}, 0) / {scale}, 0.0) AS {names[1]},
  coalesce(CAST(max({col}) AS DOUBLE), 0.0) AS {names[2]},
  coalesce(CAST(min({col}) AS DOUBLE), 0.0) AS {names[3]}
FROM ({source})"""


STORED_AGE_SUMMARY_SQL = _summary_sql(
    mean_age_typed_sql("TRUE"), "mean_age", 2,
    ["occupation_count", "avg_mean_age", "max_mean_age", "min_mean_age"])


def stored_movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    top = ops.top_rated_movies(t.ratings, t.movies, rj.MIN_RATINGS, rj.TOP_MOVIES)
    return rep.stored_movie_summary(typed_top_movies(top))


STORED_MOVIE_SUMMARY_SQL = _summary_sql(
    top_movies_typed_sql("ratings"), "avg_rating", 3,
    ["movie_count", "avg_rating", "max_rating", "min_rating"])


def stored_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.stored_genre_summary(rj.top_genres_by_cohort(spark, data_dir))


STORED_GENRE_SUMMARY_SQL = f"""
SELECT count(DISTINCT occupation || '-' || age_group) AS combination_count,
       count(DISTINCT occupation) AS occupation_count, count(DISTINCT age_group) AS age_group_count,
       count(DISTINCT genre) AS genre_count
FROM ({rj.TOP_GENRES_BY_COHORT_SQL})
"""


def stored_similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    similar = similar_for(spark, data_dir, Tables(spark, data_dir).ratings)
    return rep.stored_similarity_summary(typed_similar(similar))


STORED_SIMILARITY_SUMMARY_SQL = _summary_sql(
    similar_typed_sql("ratings"), "similarity_score", 4,
    ["similar_count", "avg_similarity", "max_similarity", "min_similarity"])


# ---- result counts, digest, store and run log -----------------------------

def analyses(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four analyses of a ratings run, plus the per-cohort lists."""
    t = Tables(spark, data_dir)
    top_genres = ops.top_genres_by_cohort(t.ratings, t.users, t.movies, rj.TOP_GENRES)
    return {
        "mean_age": ops.mean_age_by_occupation(t.users),
        "top_movies": ops.top_rated_movies(t.ratings, t.movies, rj.MIN_RATINGS, rj.TOP_MOVIES),
        "top_genres": top_genres,
        "cohort_lists": ops.cohort_genre_lists(top_genres),
        "similar": similar_for(spark, data_dir, t.ratings),
    }


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analyses(spark, data_dir)
    return rep.result_counts(a["mean_age"], a["top_movies"], a["top_genres"], a["cohort_lists"],
                             a["similar"])


RESULT_COUNTS_SQL = f"""
WITH ma AS (SELECT count(*) AS c FROM ({rj.MEAN_AGE_BY_OCCUPATION_SQL})),
tm AS (SELECT count(*) AS c FROM ({rj.TOP_RATED_MOVIES_SQL})),
tg AS (SELECT count(*) AS c FROM ({rj.TOP_GENRES_BY_COHORT_SQL})),
gl AS (SELECT count(*) AS c FROM ({rj.COHORT_GENRE_LISTS_SQL})),
sm AS (SELECT count(*) AS c FROM ({rj.SIMILAR_MOVIES_SQL}))
SELECT ma.c AS mean_age_count, tm.c AS top_movies_count, gl.c AS genre_combinations_count,
       sm.c AS similar_movies_count, ma.c + tm.c + tg.c + sm.c AS total_results
FROM ma, tm, tg, gl, sm
"""


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analyses(spark, data_dir)
    return rep.analysis_summary(a["mean_age"], a["top_movies"], a["top_genres"], a["similar"],
                                rj.target_title(spark, data_dir))


ANALYSIS_SUMMARY_SQL = f"""
WITH ma AS ({rj.MEAN_AGE_BY_OCCUPATION_SQL}), tm AS ({rj.TOP_RATED_MOVIES_SQL}),
tg AS ({rj.TOP_GENRES_BY_COHORT_SQL}), sm AS ({rj.SIMILAR_MOVIES_SQL})
SELECT (SELECT count(*) FROM ma) AS total_occupations,
       (SELECT arg_min(occupation, age_rank) FROM ma) AS oldest_occupation,
       (SELECT arg_max(occupation, age_rank) FROM ma) AS youngest_occupation,
       (SELECT count(*) FROM tm) AS total_qualified_movies,
       (SELECT arg_min(title, rank) FROM tm) AS highest_rated_movie,
       (SELECT CASE WHEN count(*) > 0 THEN printf('%.3f-%.3f', min(avg_rating), max(avg_rating)) END
        FROM tm) AS rating_range,
       (SELECT count(DISTINCT occupation) FROM tg) AS unique_occupations,
       (SELECT count(DISTINCT age_group) FROM tg) AS unique_age_groups,
       (SELECT title FROM movies WHERE movie_id = {rj.SIMILARITY_TARGET_ID}
        AND EXISTS (SELECT 1 FROM sm)) AS target_movie,
       (SELECT arg_min(similarity_score, similarity_rank) FROM sm) AS highest_similarity
"""


def declared_results(results: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, wh.TypedTable]]:
    """Results of :func:`analyses` by job name, each with the table that holds it."""
    return {
        "mean_age_by_occupation": (results["mean_age"], wh.MEAN_AGE),
        "top_rated_movies": (results["top_movies"], wh.TOP_MOVIES),
        "top_genres_by_cohort": (results["top_genres"], wh.TOP_GENRES),
        "similar_movies": (similar_columns(results["similar"]), wh.SIMILAR_MOVIES),
    }


def store_results(spark: SparkSession, data_dir: str, tables: TableStore | None = None,
                  as_of: datetime = RUN_AS_OF) -> dict[str, DataFrame]:
    """Merge the four analyses into their declared tables; this run's checked rows by job name."""
    tables = tables or new_store(spark)
    offered = declared_results(analyses(spark, data_dir))
    # Four small, independent merges: submit them together so they share the cluster.
    with ThreadPoolExecutor(max_workers=len(offered)) as pool:
        merges = {name: pool.submit(merge_results, tables, rows, table, as_of) for name, (rows, table) in offered.items()}
        return {name: merge.result() for name, merge in merges.items()}


def stored_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """Sizes of this run's results, from :func:`store_results`; quarantined rows count too."""
    top_genres = stored["top_genres_by_cohort"]
    return rep.result_counts(stored["mean_age_by_occupation"], stored["top_rated_movies"], top_genres,
                             top_genres.select("occupation", "age_group").distinct(), stored["similar_movies"])


def store_ratings_results(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Persist the four analyses and append the run row; one row per table with
    the rows this run wrote and the rows it holds now."""
    tables = tables or new_store(spark)
    stored = store_results(spark, data_dir, tables)
    run_row = wh.ratings_run_row(stored_counts(stored), RUN_DATE)
    append_run_rows(spark, run_row.withColumn("created_at", wh.instant(RUN_AS_OF)), "ratings_runs")
    declared = {"mean_age_by_occupation": wh.MEAN_AGE, "top_rated_movies": wh.TOP_MOVIES,
                "top_genres_by_cohort": wh.TOP_GENRES, "similar_movies": wh.SIMILAR_MOVIES}
    counts = [(declared[name].name, rows.filter("reason IS NULL").count(), tables.read(declared[name]).count())
              for name, rows in stored.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written long, stored_rows long")


def log_ratings_run(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Write the result tables, then append and return the run-log row."""
    row = wh.ratings_run_row(stored_counts(store_results(spark, data_dir, tables)), RUN_DATE)
    written = append_run_rows(spark, row.withColumn("created_at", wh.instant(RUN_AS_OF)),
                              "ratings_runs")
    return written.select(*row.columns)


LOG_RATINGS_RUN_SQL = f"""
SELECT DATE '{RUN_DATE}' AS run_date, CAST(total_results AS INTEGER) AS total_results,
       CAST(mean_age_count AS INTEGER) AS mean_age_count,
       CAST(top_movies_count AS INTEGER) AS top_movies_count,
       CAST(genre_combinations_count AS INTEGER) AS genre_combinations_count,
       CAST(similar_movies_count AS INTEGER) AS similar_movies_count,
       'success' AS status, CAST(NULL AS VARCHAR) AS error_message
FROM ({RESULT_COUNTS_SQL})
"""


# ---- the articles' table --------------------------------------------------------

def article_table(spark: SparkSession, data_dir: str, tables: TableStore) -> None:
    """Make sure the articles' table is there; a new one starts with the archive.

    So new articles get ids above the archive's, whichever job comes first.  Of
    an archived url that is repeated, the row with the greatest id counts.
    """
    if tables.version(wh.ARTICLES).number:
        return
    archive = wh.to_declared(Tables(spark, data_dir).article_store, wh.ARTICLES)
    newest = archive.groupBy("url").agg(F.max_by(F.struct(*wh.ARTICLES.columns), "id").alias("a"))
    tables.replace(wh.ARTICLES, newest.select("a.*"))


def merge_article_batch(tables: TableStore, batch: DataFrame, as_of: datetime) -> None:
    """Merge the accepted rows of a written :func:`news_batch.scored_batch` by url."""
    tables.merge(wh.ARTICLES, batch.filter("accepted"), lambda stored, rows, last_id:
                 wh.merge_articles(stored, rows, as_of, last_id, order_col="batch_order"))


def add_rating_load(tables: TableStore, load: str, ratings: DataFrame) -> None:
    """Note what one load of ratings adds to the profile; a repeated load replaces itself."""
    path = run_path(tables.spark, "load_profile")
    wh.to_declared(ops.load_profile(ratings, load), wh.LOAD_PROFILES).write.parquet(path)
    tables.merge(wh.LOAD_PROFILES, tables.spark.read.parquet(path),
                 lambda stored, rows, _: stored.filter(F.col("load") != load).unionByName(rows))


def profile_of_loads(spark: SparkSession, data_dir: str, tables: TableStore) -> DataFrame:
    """The data-set profile over all noted loads, without reading their ratings again."""
    t = Tables(spark, data_dir)
    return ops.profile_of_loads(tables.read(wh.LOAD_PROFILES), t.users, t.movies, t.genres, t.occupations)


def expire_shared_articles(tables: TableStore, as_of: datetime, days_old: int = 30) -> int:
    """Drop articles created more than ``days_old`` days before ``as_of``; logs and returns how many."""
    deleted = tables.expire(wh.ARTICLES, as_of - timedelta(days=days_old))
    log_change(tables.spark, "expire", deleted, as_of)
    return deleted


def load_declared_tables(spark: SparkSession, data_dir: str, tables: TableStore | None = None,
                         as_of: datetime | None = None) -> DataFrame:
    """Load the ratings results and the second source's articles into their
    declared tables; one row per table with the rows offered, accepted and
    rejected."""
    tables, as_of = tables or new_store(spark), as_of or datetime.now(timezone.utc)
    checked = store_results(spark, data_dir, tables, as_of)

    article_table(spark, data_dir, tables)
    path = run_path(spark, "articles_checked")
    nb.scored_batch([nb.wire_articles(Tables(spark, data_dir).wire_articles, offset=0)]).write.parquet(path)
    checked["articles"] = spark.read.parquet(path)
    checked["articles"].filter("NOT accepted").write.parquet(run_path(spark, "articles_quarantine"))
    merge_article_batch(tables, checked["articles"], as_of)

    counts = [rows.agg(F.count("*").alias("offered"), F.count("reason").alias("rejected"))
              .select(F.lit(name).alias("table_name"), F.col("offered").alias("rows_offered"),
                      (F.col("offered") - F.col("rejected")).alias("rows_accepted"), F.col("rejected").alias("rows_rejected"))
              for name, rows in checked.items()]
    return reduce(DataFrame.unionByName, counts)


def typed_result_tables(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Create every declared table that is absent; the articles' starts with the
    archive.  One row per table: name, column count, stored rows."""
    tables = tables or new_store(spark)
    article_table(spark, data_dir, tables)
    rows = []
    for table in wh.STORED_TABLES:
        tables.create(table)
        rows.append((table.name, len(table.columns), tables.read(table).count()))
    return spark.createDataFrame(rows, "table_name string, column_count int, stored_rows long")
