"""Load landed files into typed tables; what can't be read goes to quarantine."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators.articles import unpack_feed_posts
from cinewire.session import run_path
from cinewire.sources import files
from cinewire.sources.tables import table_path

DELIMITED = {
    "ratings": (files.RATINGS_FILE, "\t"),
    "users": (files.USERS_FILE, "|"),
    "movies": (files.MOVIES_FILE, "|"),
    "genres": (files.GENRES_FILE, "|"),
}


def load_data_files(spark: SparkSession, landed_dir: str, target_dir: str | None = None,
                    encoding: str = "UTF-8") -> DataFrame:
    """Load a rating data set's five files (or folders) of ``landed_dir``.

    ``ratings``, ``users``, ``movies``, ``genres`` and ``occupations`` become typed
    tables in ``target_dir`` (a new folder unless given), from where all ratings jobs
    can read them; ratings are numbered in ``seq``.  Broken records go to the table
    ``broken_records`` there, with their file and text.  One row per file: how many
    records were loaded and how many rejected.
    """
    target_dir = target_dir or run_path(spark, "data_files")
    records = {name: files.read_records(spark, f"{landed_dir}/{name}", schema, sep, encoding)
               for name, (schema, sep) in DELIMITED.items()}
    sound = {name: files.sound_records(rows) for name, rows in records.items()}
    sound["ratings"] = sound["ratings"].select(F.monotonically_increasing_id().alias("seq"), "*")
    sound["occupations"] = files.read_occupations_file(spark, f"{landed_dir}/occupations")

    broken = [files.broken_records(rows).select(F.lit(name).alias("file_name"), "line")
              for name, rows in records.items()]
    quarantine = table_path(target_dir, "broken_records")
    with ThreadPoolExecutor(max_workers=len(sound) + 1) as pool:
        writes = [pool.submit(rows.write.parquet, table_path(target_dir, name)) for name, rows in sound.items()]
        writes.append(pool.submit(broken[0].union(broken[1]).union(broken[2]).union(broken[3]).write.parquet, quarantine))
        for write in writes:
            write.result()

    rejected = {r["file_name"]: r["count"] for r in spark.read.parquet(quarantine).groupBy("file_name").count().collect()}
    return spark.createDataFrame(
        [(name, spark.read.parquet(table_path(target_dir, name)).count(), rejected.get(name, 0)) for name in sound],
        "file_name string, rows_loaded long, rows_rejected long")


def load_feed_files(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load landed feed responses and account for every file.

    Posts of complete files are written to ``feed_posts``, files that aren't one
    complete JSON object to ``feed_quarantine`` with path and text.  One row per
    file: ``path``, ``outcome`` (loaded, no_posts or corrupt) and ``post_count``.
    """
    read_path = run_path(spark, "feed_files")
    files.read_feed_files(spark, landed_dir).write.parquet(read_path)
    landed = spark.read.parquet(read_path)
    payloads = landed.filter("broken IS NULL").select(
        F.xxhash64("path").alias("batch_id"), F.col("landed_at").alias("fetched_at"), "posts")
    unpack_feed_posts(payloads).write.parquet(run_path(spark, "feed_posts"))
    (landed.filter("broken IS NOT NULL").select("path", "landed_at", F.col("broken").alias("text"))
     .write.parquet(run_path(spark, "feed_quarantine")))
    count = F.coalesce(F.when(F.col("broken").isNull(), F.size("posts")), F.lit(0))
    count = F.greatest(count, F.lit(0)).cast("long")  # the size of a null array may be -1
    return landed.select("path", F.when(F.col("broken").isNotNull(), "corrupt").when(count == 0, "no_posts")
                         .otherwise("loaded").alias("outcome"), count.alias("post_count"))
