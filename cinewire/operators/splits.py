"""Train/test splits of the ratings table by line order (``seq``).

Per-user holdout: a user's rows numbered ``start`` to ``stop`` (by seq) are
test candidates, up to a global cap.  The per-user numbering only needs the
first ``stop`` rows of each user, so it is written as a rank filter that
plans as a WindowGroupLimit: a heavy rater's history is cut to ``stop``
rows per map partition before any shuffle.  The candidates then join the
ratings on ``seq``, which is unique, so no user's rows meet in one task.

K-fold: fold = floor((position - 1) * k / N) + 1 over the global seq order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.operators.positions import with_global_position

RATING_COLUMNS = ["seq", "user_id", "movie_id", "rating", "rated_at"]


def holdout_candidates(ratings: DataFrame, start: int, stop: int) -> DataFrame:
    """``seq`` of every user's rows numbered ``start`` to ``stop``."""
    w = Window.partitionBy("user_id").orderBy("seq")
    ranked = ratings.select("user_id", "seq").withColumn("_pos", F.row_number().over(w))
    return ranked.filter(F.col("_pos") <= stop).filter(F.col("_pos") >= start).select("seq")


def per_user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10,
                     max_test: int = 0) -> DataFrame:
    """Every rating with split 'test' or 'train'.

    Candidates go to test while fewer than ``max_test`` earlier candidates
    (by seq, over all users) went to test; ``max_test <= 0`` means no cap.
    """
    test = holdout_candidates(ratings, start, stop)
    if max_test > 0:
        test = with_global_position(test, "seq", "_p").filter(F.col("_p") <= max_test).select("seq")
    split = F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    return (ratings.join(test.withColumn("_test", F.lit(True)), "seq", "left")
            .select(*RATING_COLUMNS, split.alias("split")))


def kfold_split(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Every rating with its fold 1..k; folds are contiguous seq blocks."""
    total = ratings.count()
    positioned = with_global_position(ratings, "seq", "_p")
    # Integral division keeps the fold boundary exact for any table size.
    fold = (F.expr(f"(_p - 1) * {int(k)} div {max(total, 1)}") + F.lit(1)).cast("int")
    return positioned.select(*RATING_COLUMNS, fold.alias("fold"))


def fold_outputs(folded: DataFrame, k: int) -> DataFrame:
    """Rows of every fold's test and training set, tagged (role, out_fold).

    A row appears once as test for its own fold and once as train for each
    other fold.  Each fold reads ``folded`` on its own, so no task holds more
    rows than it was given.
    """
    role = "CASE WHEN fold = {i} THEN 'test' ELSE 'train' END AS role"
    return reduce(DataFrame.union, [
        folded.selectExpr(*RATING_COLUMNS, "fold", role.format(i=i), f"{i} AS out_fold")
        for i in range(1, k + 1)])
