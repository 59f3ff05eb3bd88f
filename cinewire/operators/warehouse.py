"""Stored tables: declared types, keyed merges, expiry and run logs.

Parquet tables have no MERGE or DELETE, so every change computes the new
version of a table with joins and filters and writes it to a new folder;
an input is never overwritten in place.

Keyed merges are written so that a small batch never forces a shuffle of
the stored table: the batch is the build side of a left join and of a
semi join that finds which batch keys are already stored.  When the batch
is small the optimizer broadcasts it; when it is not, the same plan runs as
sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TypedTable:
    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...] = ()
    large: bool = False  # stored in several parts by key
    month_of: str | None = None  # stored by the month of this time column too

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, not f.required) for f in self.fields])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


AUDIT = (Field("created_at", TS), Field("updated_at", TS))

# Declared stored tables: types, NOT NULL columns, varchar lengths, keys.
ARTICLES = TypedTable("articles", (
    Field("id", L, True), Field("url", S, True), Field("source", S, True, 50),
    Field("keyword", S, True, 100), Field("title", S, True), Field("published_date", DT),
    Field("excerpt", S), Field("full_text", S), Field("sentiment_score", D),
    Field("sentiment_label", S, False, 20), *AUDIT), ("url",), large=True, month_of="created_at")
NEWS_RUNS = TypedTable("news_runs", (
    Field("dag_id", S, True, 100), Field("run_id", S, True, 100), Field("source", S, True, 50),
    Field("articles_processed", I), Field("articles_inserted", I),
    Field("status", S, False, 20), Field("error_message", S), Field("started_at", TS),
    Field("completed_at", TS)))
MEAN_AGE = TypedTable("mean_age", (
    Field("occupation", S, True, 100), Field("mean_age", dec(5, 2), True),
    Field("user_count", I, True), Field("std_dev", dec(5, 2)), Field("min_age", I),
    Field("max_age", I), *AUDIT), ("occupation",))
TOP_MOVIES = TypedTable("top_movies", (
    Field("movie_id", L, True), Field("title", S, True, 500), Field("avg_rating", dec(4, 3), True),
    Field("rating_count", I, True), Field("rating_std", dec(4, 3)),
    Field("release_date", S, False, 50), *AUDIT), ("movie_id",))
TOP_GENRES = TypedTable("top_genres", (
    Field("occupation", S, True, 100), Field("age_group", S, True, 20), Field("genre", S, True, 50),
    Field("avg_rating", dec(4, 3), True), Field("rating_count", I, True),
    Field("genre_rank", I, True), Field("total_users", I), *AUDIT),
    ("occupation", "age_group", "genre"))
SIMILAR_MOVIES = TypedTable("similar_movies", (
    Field("target_movie", S, True, 500), Field("similar_movie_id", L, True),
    Field("similar_movie_title", S, True, 500), Field("similarity_score", dec(6, 4), True),
    Field("cooccurrence_count", I, True), Field("correlation", dec(6, 4)),
    Field("similarity_rank", I, True), Field("release_date", S, False, 50), *AUDIT),
    ("target_movie", "similar_movie_id"))
RATINGS_RUNS = TypedTable("ratings_runs", (
    Field("run_date", DT, True), Field("total_results", I, True), Field("mean_age_count", I),
    Field("top_movies_count", I), Field("genre_combinations_count", I),
    Field("similar_movies_count", I), Field("status", S, True, 20), Field("error_message", S),
    Field("created_at", TS)))

# Body text of crawled pages by the MD5 of their HTML, so that no page is parsed twice.
PAGE_TEXTS = TypedTable("page_texts", (Field("page", S, True, 32), Field("text", S)), ("page",), large=True)

# What each load of ratings adds to the data-set profile.
LOAD_PROFILES = TypedTable("load_profiles", (
    Field("load", S, True), Field("kind", S, True), Field("bucket", L), Field("ids", T.BinaryType()),
    Field("total_ratings", L), Field("rating_n", L), Field("rating_sum", L), Field("min_rating", I),
    Field("max_rating", I)), ("load",))

STORED_TABLES = (ARTICLES, NEWS_RUNS, MEAN_AGE, TOP_MOVIES, TOP_GENRES, SIMILAR_MOVIES, RATINGS_RUNS)


def instant(as_of: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of session zone."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(as_of.timestamp())))


def to_declared(df: DataFrame, table: TypedTable) -> DataFrame:
    """Cast present columns to the declared types; absent ones become null.

    A value that does not fit its type is an error, never a null; use
    :func:`check_declared` to set such rows apart instead.
    """
    present = set(df.columns)
    cols = []
    for f in table.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dtype).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dtype).alias(f.name))
    return df.select(*cols)


def rule_violations(df: DataFrame, table: TypedTable) -> Column:
    """The first NOT NULL or length rule a row breaks, as text, or null."""
    reason = None
    for f in table.fields:
        checks = []
        if f.required:
            checks.append((F.col(f.name).isNull(), f"null_{f.name}"))
        if f.max_length is not None:
            checks.append((F.length(f.name) > f.max_length, f"{f.name}_too_long"))
        for cond, label in checks:
            reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason if reason is not None else F.lit(None).cast("string")


def check_declared(df: DataFrame, table: TypedTable) -> DataFrame:
    """``df`` in the declared types, with the first rule a row breaks as ``reason``.

    Rules: required values are there, texts are no longer than declared, and
    every value fits its type.  Rows that keep all rules have a null reason.
    """
    df = df.select("*", *[F.lit(None).cast(f.dtype).alias(f.name) for f in table.fields if f.name not in df.columns])
    checks = []
    for f in table.fields:
        if f.required:
            checks.append(F.when(F.col(f.name).isNull(), f"null_{f.name}"))
        if f.max_length is not None:
            checks.append(F.when(F.length(f.name) > f.max_length, f"{f.name}_too_long"))
        fits = F.col(f.name).isNull() | F.col(f.name).try_cast(f.dtype).isNotNull()
        checks.append(F.when(~fits, f"{f.name}_out_of_range"))
    return df.select(*[F.col(f.name).try_cast(f.dtype).alias(f.name) for f in table.fields],
                     F.coalesce(*checks).alias("reason"))


def empty_table(spark, table: TypedTable) -> DataFrame:
    return spark.createDataFrame([], table.schema)


# ---- article merge -------------------------------------------------------

# Values for article columns a batch does not carry at all.  A column that is
# present keeps its nulls: an explicit null score overwrites a stored one.
ARTICLE_DEFAULTS = {"source": "", "keyword": "", "title": "", "url": "", "excerpt": "",
                    "full_text": "", "sentiment_score": 0.0, "sentiment_label": "neutral"}


def fill_article_defaults(batch: DataFrame) -> DataFrame:
    """Add the article columns ``batch`` lacks, with their default values."""
    missing = {c: F.lit(v) for c, v in ARTICLE_DEFAULTS.items() if c not in batch.columns}
    if "published_date" not in batch.columns:
        missing["published_date"] = F.lit(None).cast("date")
    return batch.withColumns(missing) if missing else batch


DESCRIPTIVE = ["source", "keyword", "title", "published_date", "excerpt", "full_text"]
SCORED = ["sentiment_score", "sentiment_label"]


def collapse_batch(batch: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per url: descriptive columns from its first batch row, score
    and label from its last (even when null).  Aggregates map-side."""
    first = F.min_by(F.struct(*DESCRIPTIVE, order_col), order_col)
    last = F.max_by(F.struct(*SCORED), order_col)
    return (batch.filter(F.col("url").isNotNull()).groupBy("url")
            .agg(first.alias("first"), last.alias("last")))


def merge_articles(store: DataFrame, batch: DataFrame, as_of: datetime, max_id: int,
                   order_col: str = "line_no") -> DataFrame:
    """The article table after applying ``batch`` by url.

    Stored urls keep id, descriptive columns and created_at; a url in the
    batch takes score and label from its last batch row and ``as_of`` as
    updated_at.  New urls take descriptive columns from their first row,
    ``created_at = updated_at = as_of`` and id ``max_id + first line``,
    unique because batch lines are unique and above every stored id.
    Adds a ``change`` column: 'insert', 'update' or null.
    """
    now = instant(as_of)
    collapsed = collapse_batch(fill_article_defaults(batch), order_col)
    touched = store.join(collapsed.select("url", "last"), "url", "left")
    hit = F.col("last").isNotNull()
    updated = touched.select(
        "id", "url", *DESCRIPTIVE,
        *[F.when(hit, F.col("last")[c]).otherwise(F.col(c)).alias(c) for c in SCORED],
        "created_at",
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, F.lit("update")).alias("change"))
    stored_urls = store.select("url").join(collapsed.select("url"), "url", "left_semi")
    fresh = collapsed.join(stored_urls, "url", "left_anti")
    inserted = fresh.select(
        (F.lit(max_id) + F.col("first")[order_col]).cast("long").alias("id"), "url",
        *[F.col("first")[c].alias(c) for c in DESCRIPTIVE],
        *[F.col("last")[c].alias(c) for c in SCORED],
        now.alias("created_at"), now.alias("updated_at"), F.lit("insert").alias("change"))
    return updated.unionByName(inserted)


def expire_articles(store: DataFrame, as_of: datetime, days_old: int = 30) -> DataFrame:
    """Rows kept by expiry: created_at null or at/after ``as_of - days_old``."""
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(days_old))
    return store.filter(F.col("created_at").isNull() | (F.col("created_at") >= cutoff))


# ---- result merges -------------------------------------------------------

def stamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Give a fresh result both audit times."""
    now = instant(as_of)
    return df.withColumn("created_at", now).withColumn("updated_at", now)


def replace_by_key(stored: DataFrame, fresh: DataFrame, keys: Sequence[str],
                   as_of: datetime) -> DataFrame:
    """Keys in ``fresh`` take all of its values; stored-only keys stay.

    created_at survives for keys already stored and is ``as_of`` for new
    keys; updated_at is ``as_of`` on every merged key.  Stale stored keys
    are kept (overwrite the table for a clean snapshot).
    """
    now = instant(as_of)
    keys = list(keys)
    known = stored.select(*keys, F.col("created_at").alias("_created"), F.lit(True).alias("_known"))
    merged = (fresh.join(known, keys, "left")
              .withColumn("created_at", F.when(F.col("_known"), F.col("_created")).otherwise(now))
              .withColumn("updated_at", now)
              .drop("_created", "_known"))
    stale = stored.join(fresh.select(*keys), keys, "left_anti")
    return merged.unionByName(stale.select(*merged.columns))


# ---- run logs ------------------------------------------------------------

FINISHED_STATES = ("completed", "failed")


def news_run_rows(counts: DataFrame, dag_id: str, run_id: str, as_of: datetime,
                  status: str = "completed", error_message: str | None = None) -> DataFrame:
    """One run-log row per source of ``counts``; completed_at only when the
    status is final."""
    now = instant(as_of)
    finished = status in FINISHED_STATES
    return counts.select(
        F.lit(dag_id).alias("dag_id"), F.lit(run_id).alias("run_id"),
        F.coalesce("source", F.lit("unknown")).alias("source"),
        F.col("articles_processed").cast("int").alias("articles_processed"),
        F.col("articles_inserted").cast("int").alias("articles_inserted"),
        F.lit(status).alias("status"), F.lit(error_message).cast("string").alias("error_message"),
        now.alias("started_at"),
        (now if finished else F.lit(None).cast("timestamp")).alias("completed_at"))


def ratings_run_row(counts: DataFrame, run_date: str, status: str = "success",
                    error_message: str | None = None) -> DataFrame:
    """The ratings run-log row from a one-row result_counts frame."""
    return counts.select(
        F.to_date(F.lit(run_date)).alias("run_date"),
        F.col("total_results").cast("int").alias("total_results"),
        F.col("mean_age_count").cast("int").alias("mean_age_count"),
        F.col("top_movies_count").cast("int").alias("top_movies_count"),
        F.col("genre_combinations_count").cast("int").alias("genre_combinations_count"),
        F.col("similar_movies_count").cast("int").alias("similar_movies_count"),
        F.lit(status).alias("status"), F.lit(error_message).cast("string").alias("error_message"))
