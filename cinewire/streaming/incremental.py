"""Keep the article table current from a stream of landed feed payloads.

Each micro-batch is one or more landed payload files (rows shaped like the
feed table).  For every micro-batch the job does what one news run does: the
latest version of each post in the batch, its keyword, page and body, scoring,
rule checks and a keyed merge by url.

Only the articles that a batch inserts or updates are written, to
``<output>/changes``; an append-only log names the folder of each batch.
Readers take the newest row per url.  :func:`compact_articles` folds all
changes into a full table now and then, which later reads start from.  All
tables are dealt into buckets by a hash of the url, so a batch reads only the
buckets that its urls fall in, however large the article table is.  A
replayed micro-batch (``foreachBatch`` may run a batch id again) reads what was
there before its own id and writes a fresh folder, which then counts instead,
so replay gives the same table and nothing is ever deleted.  The merge time of
a batch comes from the data (its latest payload fetch time), not from the
clock.  Rows that break a rule go to ``<output>/quarantine`` with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinewire.operators import news_batch as nb
from cinewire.operators import warehouse as wh
from cinewire.session import new_run_id
from cinewire.sources.tables import SCHEMAS

VERSION_LOG = "versions"
LOG_SCHEMA = "batch_id long, kind string, path string, max_id long, written_at timestamp"
CHANGES, FULL = "changes", "full"
INITIAL_LOG = "initial"
BUCKET = "_bucket"
BUCKETS = 16


def _versions(spark: SparkSession, output_dir: str, before: int | None) -> DataFrame:
    """The log's current entry of each batch and kind; empty before the first batch."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{output_dir}/{VERSION_LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    newest = Window.partitionBy("batch_id", "kind").orderBy(F.desc("written_at"))
    return log.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n")


def _log(spark: SparkSession, output_dir: str, batch_id: int, kind: str, path: str, max_id: int) -> None:
    spark.range(1).select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(kind).alias("kind"), F.lit(path).alias("path"),
        F.lit(max_id).cast("long").alias("max_id"), F.current_timestamp().alias("written_at")
    ).write.mode("append").parquet(f"{output_dir}/{VERSION_LOG}")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")


def _write_buckets(articles: DataFrame, path: str, buckets: int) -> None:
    articles.withColumn(BUCKET, _bucket(buckets)).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)


def _read_buckets(spark: SparkSession, paths: Sequence[str], root: str, buckets: Sequence[int] | None) -> DataFrame:
    """Tables below ``root`` written in buckets, or only the rows of the named ones."""
    table = spark.read.option("basePath", root).parquet(*paths).drop("batch", "attempt")
    if buckets is not None:
        table = table.filter(F.col(BUCKET).isin(list(buckets)))
    return table.drop(BUCKET)


def _initial(spark: SparkSession, output_dir: str) -> Row | None:
    """Path, number of buckets and largest id of the initial table, once it is dealt out."""
    try:
        return spark.read.parquet(f"{output_dir}/{INITIAL_LOG}").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def deal_out_articles(spark: SparkSession, output_dir: str, initial_path: str, buckets: int = BUCKETS) -> Row:
    """Write the initial table in ``buckets``, if that hasn't been done yet.

    Call it before the first batch to choose the number for a large table, so
    that a bucket is a few gigabytes.
    """
    known = _initial(spark, output_dir)
    if known is None:
        table, path = spark.read.parquet(initial_path), f"{output_dir}/articles/{new_run_id()}"
        _write_buckets(table, path, buckets)
        (table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"))
         .withColumns({"path": F.lit(path), "buckets": F.lit(buckets)})
         .write.mode("append").parquet(f"{output_dir}/{INITIAL_LOG}"))
        known = _initial(spark, output_dir)
    return known


def current_articles(spark: SparkSession, output_dir: str, initial_path: str,
                     before: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
    """The article table after all micro-batches, or after those below ``before``.

    Starts from the last full table and takes the newest change of each url.
    With ``buckets`` only these are read, once the table is dealt out.  The log holds one small row
    per batch since the stream began.
    """
    entries = sorted(_versions(spark, output_dir, before).collect(), key=lambda e: e["batch_id"])
    full = [e for e in entries if e["kind"] == FULL]
    start = full[-1] if full else _initial(spark, output_dir)
    path = start["path"] if start else initial_path
    table = _read_buckets(spark, [path], path, buckets)
    since = full[-1]["batch_id"] if full else -1
    paths = [e["path"] for e in entries if e["kind"] == CHANGES and e["batch_id"] > since]
    if not paths:
        return table
    columns = [F.col(c) for c in table.columns]
    newest = (_read_buckets(spark, paths, f"{output_dir}/{CHANGES}", buckets).groupBy("url")
              .agg(F.max_by(F.struct(*columns), "batch_id").alias("_a")).select("_a.*"))
    return table.join(newest.select("url"), "url", "left_anti").select(*table.columns).unionByName(newest)


def merge_feed_batch(spark: SparkSession, payloads: DataFrame, batch_id: int, pages: DataFrame,
                     output_dir: str, initial_path: str) -> None:
    """Write what one micro-batch of payloads inserts or updates.

    The batch is read more than once, so it is kept for the duration of the
    merge; a lost copy is re-read from the landed files.
    """
    payloads = payloads.persist()
    try:
        as_of = payloads.agg(F.max("fetched_at")).first()[0]
        if as_of is not None:
            _merge_payloads(spark, payloads, batch_id, pages, output_dir, initial_path, as_of)
    finally:
        payloads.unpersist()


def _merge_payloads(spark: SparkSession, payloads: DataFrame, batch_id: int, pages: DataFrame,
                    output_dir: str, initial_path: str, as_of) -> None:
    folder = f"batch={batch_id:010d}/attempt={new_run_id()}"
    scored_path = f"{output_dir}/scored/{folder}"
    nb.scored_batch([nb.feed_articles(payloads, pages)]).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    scored.filter(~F.col("accepted")).write.parquet(f"{output_dir}/quarantine/{folder}")
    accepted = scored.filter(F.col("accepted"))

    initial = deal_out_articles(spark, output_dir, initial_path)
    buckets = [r[0] for r in accepted.select(_bucket(initial["buckets"])).distinct().collect()]
    store = current_articles(spark, output_dir, initial_path, before=batch_id, buckets=buckets)
    last = _versions(spark, output_dir, batch_id).agg(F.max("max_id")).first()[0]
    max_id = last if last is not None else initial["max_id"]
    touched = store.join(accepted.select("url").distinct(), "url", "left_semi")
    path = f"{output_dir}/{CHANGES}/{folder}"
    merged = wh.merge_articles(touched, accepted, as_of, max_id, order_col="batch_order")
    _write_buckets(merged.withColumn("batch_id", F.lit(batch_id).cast("long")), path, initial["buckets"])
    top = accepted.agg(F.max("batch_order")).first()[0] or 0
    _log(spark, output_dir, batch_id, CHANGES, path, max_id + top)


def compact_articles(spark: SparkSession, output_dir: str, initial_path: str) -> str | None:
    """Write the current table in full; later reads start from it.

    Returns its folder, or None if no batch has been merged yet.  Run it while
    the stream is stopped or between batches.
    """
    last = _versions(spark, output_dir, None).agg(F.max("batch_id"), F.max("max_id")).first()
    if last[0] is None:
        return None
    path = f"{output_dir}/articles/{new_run_id()}"
    buckets = deal_out_articles(spark, output_dir, initial_path)["buckets"]
    _write_buckets(current_articles(spark, output_dir, initial_path), path, buckets)
    _log(spark, output_dir, last[0], FULL, path, last[1])
    return path


def start_article_stream(spark: SparkSession, landing_dir: str, pages: DataFrame,
                         initial_path: str, output_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing_dir``; each trigger takes up to
    ``files_per_batch`` new payload files.  With ``available_now`` the query
    processes what has landed and stops; restarting it with the same
    checkpoint resumes after the last committed batch."""
    source = (spark.readStream.schema(SCHEMAS["feed_batches"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_feed_batch(spark, batch, batch_id, pages, output_dir, initial_path)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
