"""Keep each user's current rating of each movie from a stream of ratings.

Of several ratings the newest counts, however late it arrives.  Taking the
newest needs no memory of earlier batches: every micro-batch appends its own
newest row per user and movie, and readers take the newest of those.  A batch
that runs again after a failure only adds rows that change nothing.

To compact a long history, stop the stream, write :func:`current_ratings` to a
new folder and go on with the same checkpoint and that folder as output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinewire.session import new_run_id, table_root
from cinewire.sources.tables import SCHEMAS, conform, table_path


def newest_ratings(ratings: DataFrame) -> DataFrame:
    """The non-null rating with the greatest ``rated_at``, then ``seq``, per user and movie."""
    newest = F.max(F.struct("rated_at", "seq", "rating")).alias("_r")
    return (ratings.where("rating is not null").groupBy("user_id", "movie_id").agg(newest)
            .select("user_id", "movie_id", "_r.rating", "_r.rated_at", "_r.seq"))


def start_ratings_stream(spark: SparkSession, landing_path: str, output_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files that land in ``landing_path`` (a folder or pattern).

    With ``available_now`` the query takes what has landed and stops; started
    again with the same checkpoint, it goes on after the last finished batch.
    """
    stored = spark.read.parquet(landing_path).schema
    source = conform(spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch)
                     .parquet(landing_path), SCHEMAS["ratings"])

    def append(batch: DataFrame, batch_id: int) -> None:
        newest_ratings(batch).write.mode("append").parquet(output_dir)

    writer = source.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current ratings after all finished micro-batches."""
    return newest_ratings(spark.read.parquet(output_dir))


def current_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files of the ratings table and return the current ratings."""
    root = f"{table_root(spark, 'current_ratings')}/run={new_run_id()}"
    # A table may be a folder or a single file; Spark streams the latter only if a pattern names it.
    files = table_path(data_dir, "ratings").replace(".parquet", "[.]parquet")
    start_ratings_stream(spark, files, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return current_ratings(spark, f"{root}/out")


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, seq
FROM ratings
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, seq DESC) = 1
"""
