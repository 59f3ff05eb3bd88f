"""Split jobs: per-user holdout, k-fold folds, and the validated ratings load.

Each job writes its outputs under the output root and returns the labelled
rows read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators import ratings as ops
from cinewire.operators import splits
from cinewire.session import ensure_checkpoint_dir, run_path
from cinewire.sources.tables import Tables

HOLDOUT_START, HOLDOUT_STOP, HOLDOUT_MAX_TEST = 1, 10, 0
FOLDS = 5
USER_ORDER = ["user_id", "movie_id", "seq"]


def _in_user_ranges(df: DataFrame, *first: str) -> DataFrame:
    """``df`` in ranges of ``first``, then user and movie; a heavy user's rows spread over several."""
    return df.repartitionByRange(*first, *USER_ORDER)


def _write_sorted(ranged: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``ranged`` with rows sorted by user then movie inside every output."""
    (ranged.sortWithinPartitions(*partition_cols, *USER_ORDER)
     .write.partitionBy(*partition_cols).parquet(path))


def per_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every rating train/test and write both sets sorted by user, movie."""
    ratings = Tables(spark, data_dir).ratings
    labelled = splits.per_user_holdout(ratings, HOLDOUT_START, HOLDOUT_STOP, HOLDOUT_MAX_TEST)
    path = run_path(spark, "holdout")
    _write_sorted(_in_user_ranges(labelled, "split"), path, ["split"])
    return spark.read.parquet(path).select(*splits.RATING_COLUMNS, "split")


PER_USER_HOLDOUT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS pos FROM ratings)
SELECT seq, user_id, movie_id, rating, rated_at,
       CASE WHEN pos BETWEEN {HOLDOUT_START} AND {HOLDOUT_STOP} THEN 'test' ELSE 'train' END AS split
FROM r
"""


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign folds, write each fold's test and training set, return the folds.

    The ratings are shuffled into ranges of users once, before each is copied
    to the outputs of every fold.
    """
    ratings = Tables(spark, data_dir).ratings
    folded = splits.kfold_split(ratings, FOLDS)
    path = run_path(spark, "folds")
    ensure_checkpoint_dir(spark)
    ranged = _in_user_ranges(folded).checkpoint()
    _write_sorted(splits.fold_outputs(ranged, FOLDS), path, ["role", "out_fold"])
    tests = spark.read.parquet(path).filter(F.col("role") == "test")
    return tests.select(*splits.RATING_COLUMNS, "fold")


KFOLD_SPLIT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) AS p, count(*) OVER () AS n FROM ratings)
SELECT seq, user_id, movie_id, rating, rated_at,
       CAST((p - 1) * {FOLDS} // n + 1 AS INTEGER) AS fold
FROM r
"""


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every rating and write both outcomes in one pass.

    The output is partitioned by ``valid``: ``valid=true`` is the typed
    ratings table of accepted rows, ``valid=false`` the quarantine of
    rejected rows with their reason.  Returns every row with its reason.
    """
    t = Tables(spark, data_dir)
    checked = ops.validate_ratings(t.ratings, t.users, t.movies)
    path = run_path(spark, "ratings_checked")
    checked.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(path)
    return spark.read.parquet(path).select("seq", "user_id", "movie_id", "rating", "rated_at",
                                           "reason")
