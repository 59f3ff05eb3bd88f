"""Rating prediction and recommendations from damped means.

A movie's score is the mean of its ratings, drawn towards the overall mean by a
few imagined ratings.  A user's leaning is how far their ratings lie from the
movies' scores on average, drawn towards zero likewise.  The prediction is the
sum of both.

Several models are learned at once: model ``i`` leaves out the rows of fold
``i``, so cross-validation passes over the ratings as often as a single model
does.  Scores are decimals, so sums don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.operators.positions import with_global_position
from cinewire.session import ensure_checkpoint_dir

# The middle of the rating scale: predicted where there is nothing to learn from.
NEUTRAL = 3.0
SCORE = "decimal(12,6)"


def _damped(total: Column, count: Column, towards: float, damping: float) -> Column:
    return F.round((total.cast("double") + damping * towards) / (count + damping), 6).cast(SCORE)


@dataclass(frozen=True)
class Predictor:
    """One value per model, in the order of the models, for every movie and user."""

    means: list[float]
    movies: DataFrame  # movie_id, movie_scores
    users: DataFrame  # user_id, user_leanings

    def predict(self, rows: DataFrame, model: Column) -> DataFrame:
        """``rows`` with ``predicted_rating`` by the model at position ``model`` (from 0).

        An unknown movie counts as average, an unknown user as without leaning.
        """
        mean = F.get(F.array(*map(F.lit, self.means)), model)
        score = F.coalesce(F.get("movie_scores", model).cast("double"), mean)
        leaning = F.coalesce(F.get("user_leanings", model).cast("double"), F.lit(0.0))
        return (rows.join(self.movies, "movie_id", "left").join(self.users, "user_id", "left")
                .select(*(rows[c] for c in rows.columns), (score + leaning).alias("predicted_rating")))


def learn(ratings: DataFrame, left_out: Sequence[int], movie_damping: float = 5,
          user_damping: float = 15) -> Predictor:
    """Learn one model per fold in ``left_out`` from the non-null ratings of all other folds.

    ``ratings`` has ``user_id``, ``movie_id``, ``rating`` and ``fold``.  The
    scores are written to the checkpoint folder, so that joins with them can
    split a movie that holds a large share of the ratings.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    rated = ratings.where("rating is not null")
    used = [F.when(F.col("fold") != fold, F.col("rating")) for fold in left_out]
    sums = rated.groupBy("movie_id").agg(*(
        F.struct(F.coalesce(F.sum(r), F.lit(0)).alias("total"), F.count(r).alias("n")).alias(f"m{k}")
        for k, r in enumerate(used))).checkpoint()
    whole = sums.agg(*(F.sum(f"m{k}.total") / F.nullif(F.sum(f"m{k}.n"), F.lit(0)) for k in range(len(used)))).first()
    means = [NEUTRAL if mean is None else mean for mean in whole]
    movies = sums.select("movie_id", F.array(*(
        _damped(F.col(f"m{k}.total"), F.col(f"m{k}.n"), mean, movie_damping)
        for k, mean in enumerate(means))).alias("movie_scores"))
    apart = [r - F.get("movie_scores", F.lit(k)) for k, r in enumerate(used)]
    users = rated.join(movies, "movie_id").groupBy("user_id").agg(F.array(*(
        _damped(F.coalesce(F.sum(a), F.lit(0)), F.count(a), 0.0, user_damping) for a in apart)).alias("user_leanings"))
    return Predictor(means, movies, users.checkpoint())


def cross_validate(folded: DataFrame, k: int) -> DataFrame:
    """Every row of ``folded`` with the rating that the other ``k - 1`` folds predict."""
    return learn(folded, range(1, k + 1)).predict(folded, F.col("fold") - 1)


def fold_errors(predicted: DataFrame) -> DataFrame:
    """Root mean squared error of each ``fold``, and their average as fold null.

    Folds without a rating have no row.
    """
    error = F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2))
    folds = predicted.where("rating is not null").groupBy("fold").agg(error.alias("rmse"))
    return folds.union(folds.select(F.lit(None).cast("int"), F.avg("rmse")).where("true"))


def recommend(ratings: DataFrame, users: DataFrame, movies: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` rated movies with the best prediction that each user hasn't rated.

    A user's leaning moves all their predictions alike, so everyone's order is
    that of the movies' scores (ties by ``movie_id``).  Who has rated ``s``
    movies finds ``top_n`` others among the first ``top_n + s``, so the work
    grows with the ratings and not with users times movies.  Rows with a null
    rating count as seen.  Users without a rating get no rows.
    """
    model = learn(ratings.withColumn("fold", F.lit(1)), [0])
    scored = movies.select("movie_id", "title").join(model.movies, "movie_id").select(
        "movie_id", "title", F.get("movie_scores", F.lit(0)).alias("score"), (-F.get("movie_scores", F.lit(0))).alias("_order"))
    ranked = with_global_position(scored, ["_order", "movie_id"], "place").drop("_order")
    seen = (ratings.join(ranked.select("movie_id", "place"), "movie_id")
            .select("user_id", "place").distinct().checkpoint())
    known = (users.select("user_id").join(model.users, "user_id")
             .join(seen.groupBy("user_id").agg(F.count("*").alias("n_seen")), "user_id", "left"))
    first = F.sequence(F.lit(1).cast("long"), F.coalesce("n_seen", F.lit(0)) + top_n)
    # Places beyond the last movie come after all others and find no movie in the end.
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    picks = (known.select("user_id", F.get("user_leanings", F.lit(0)).alias("leaning"), F.explode(first).alias("place"))
             .join(seen, ["user_id", "place"], "left_anti")
             .withColumn("recommendation_rank", rank).where(F.col("recommendation_rank") <= top_n))
    return picks.join(ranked, "place").select(
        "user_id", "recommendation_rank", "movie_id", "title",
        (F.col("score").cast("double") + F.col("leaning").cast("double")).alias("predicted_rating"))
