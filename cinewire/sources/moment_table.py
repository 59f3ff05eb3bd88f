"""Ratings added up per user and movie, kept in buckets of users across jobs.

Every similarity search joins ratings by user.  This table holds the sums that
such a search needs, already dealt out by user, so that a search shuffles its
result only.  A user has at most one row a movie and load, however often they
rated it, which also keeps the bucket of a very busy user small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators.similarity import user_movie_moments
from cinewire.session import run_path

# A search adds up and sorts a whole bucket in one task; a million ratings take up
# to half a gigabyte there.
BUCKET_RATINGS = 1_000_000
MOST_BUCKETS = 100_000  # Spark's own limit


def add_load(spark: SparkSession, ratings: DataFrame, table: str, buckets: int | None = None) -> None:
    """Add a load of ratings to the catalog's ``table``, which the first load creates.

    Later loads only add files of their own; add each load once.  ``buckets``
    (by default one per million ratings) counts for the first load: state it
    if later loads will make the table much larger.
    """
    if spark.catalog.tableExists(table):
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
        buckets = int(described["Num Buckets"])
    elif buckets is None:
        buckets = min(ratings.count() // BUCKET_RATINGS + 1, MOST_BUCKETS)
    writer = (user_movie_moments(ratings).repartition(buckets, "user_id").write
              .bucketBy(buckets, "user_id").sortBy("user_id", "movie_id"))
    if not spark.catalog.tableExists(table):
        writer = writer.option("path", run_path(spark, "user_movie_moments"))
    writer.mode("append").format("parquet").saveAsTable(table)


def read_moments(spark: SparkSession, table: str) -> DataFrame:
    """(user_id, movie_id, c, s, q) over all loads, added up without a shuffle."""
    return spark.table(table).groupBy("user_id", "movie_id").agg(*(F.sum(c).alias(c) for c in "csq"))
