"""Prediction jobs: recommendations for every user and the predictor's cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinewire.operators import prediction, splits
from cinewire.plans.split_jobs import FOLDS
from cinewire.session import run_path
from cinewire.sources.tables import Tables

TOP_N = 10


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every user with a rating, none of which they have rated."""
    t = Tables(spark, data_dir)
    return prediction.recommend(t.ratings, t.users, t.movies, TOP_N)


def cross_validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every rating from the four folds it isn't in.

    The predictions are written to ``rating_predictions`` and the error of each
    fold, with their average, to ``rating_fold_errors`` under the output root.
    """
    folded = splits.kfold_split(Tables(spark, data_dir).ratings, FOLDS).drop("rated_at")
    path = run_path(spark, "rating_predictions")
    prediction.cross_validate(folded, FOLDS).write.parquet(path)
    predicted = spark.read.parquet(path)
    prediction.fold_errors(predicted).coalesce(1).write.parquet(run_path(spark, "rating_fold_errors"))
    return predicted
