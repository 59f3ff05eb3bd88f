"""Ratings added up per user and movie: loads add up, and searches don't shuffle them."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cinewire.operators import similarity as sim
from cinewire.sources.moment_table import add_load, read_moments
from cinewire.sources.tables import Tables
from tests.oracle import spark_rows


def test_loads_add_up_to_all_ratings(spark, sf001):
    ratings = Tables(spark, sf001).ratings
    add_load(spark, ratings.where("seq % 3 = 0"), "moments_of_loads", buckets=3)
    add_load(spark, ratings.where("seq % 3 > 0"), "moments_of_loads")
    add_load(spark, ratings.limit(0), "moments_of_loads")
    moments = read_moments(spark, "moments_of_loads")
    assert spark_rows(moments) == spark_rows(sim.user_movie_moments(ratings))
    best = sim.best_rated_movies(moments, 5, 4)
    assert len(best) == 4
    pairs = sim.moment_correlations(moments.where(moments.movie_id.isin(best)), moments)
    assert spark_rows(pairs) == spark_rows(sim.pair_correlations(ratings, best))


def test_only_pairs_are_shuffled(spark, sf001):
    add_load(spark, Tables(spark, sf001).ratings, "moments_to_search", buckets=4)
    moments = read_moments(spark, "moments_to_search")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = sim.moment_correlations(moments.where("movie_id in (7, 50)"), moments)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set(key, before)
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, (\w+)#", plan.toString()) == [("target_movie_id", "movie_id")]
    assert plan.toString().count("Exchange") == 1 and "SortMergeJoin" in plan.toString()


def test_empty_first_load(spark, sf001):
    add_load(spark, Tables(spark, sf001).ratings.limit(0), "moments_of_nothing")
    moments = read_moments(spark, "moments_of_nothing")
    assert moments.collect() == [] and sim.best_rated_movies(moments, 1, 5) == []


def test_buckets_stay_small_as_ratings_grow(spark):
    ratings = spark.range(2_500_000).select(
        (F.col("id") % 50_000).alias("user_id"), F.expr("id div 50000").alias("movie_id"), F.lit(3).alias("rating"))
    add_load(spark, ratings, "moments_of_many")
    sizes = [r["count"] for r in spark.table("moments_of_many").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 2_500_000 and max(sizes) < 1_200_000
