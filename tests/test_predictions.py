"""Rating predictions, recommendations and the stream of current ratings."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinewire.operators import prediction
from cinewire.plans import prediction_jobs as pj
from cinewire.session import new_run_id, output_root, table_root
from cinewire.sources.tables import SCHEMAS, Tables
from cinewire.streaming import current_ratings as cr
from tests.oracle import assert_same


def plain_model(rows: list) -> tuple[float, dict, dict]:
    """Mean, movie scores and user leanings, by loops over all ratings."""
    rows = [r for r in rows if r["rating"] is not None]
    mean = sum(r["rating"] for r in rows) / len(rows)
    by_movie, by_user = defaultdict(list), defaultdict(list)
    for r in rows:
        by_movie[r["movie_id"]].append(r["rating"])
    scores = {m: round((sum(x) + 5 * mean) / (len(x) + 5), 6) for m, x in by_movie.items()}
    for r in rows:
        by_user[r["user_id"]].append(r["rating"] - scores[r["movie_id"]])
    return mean, scores, {u: sum(x) / (len(x) + 15) for u, x in by_user.items()}


def test_cross_validation_matches_loops_and_beats_the_mean(spark, sf0001):
    got = pj.cross_validate_ratings(spark, sf0001).collect()
    assert len(got) == Tables(spark, sf0001).ratings.count()
    errors, plain_errors = [], []
    for fold in range(1, 6):
        mean, scores, leanings = plain_model([r for r in got if r["fold"] != fold])
        for r in (r for r in got if r["fold"] == fold):
            expected = scores.get(r["movie_id"], mean) + leanings.get(r["user_id"], 0)
            assert r["predicted_rating"] == pytest.approx(expected, abs=3e-6)
            if r["rating"] is not None:
                errors.append((r["rating"] - r["predicted_rating"]) ** 2)
                plain_errors.append((r["rating"] - mean) ** 2)
    assert math.sqrt(sum(errors)) < 0.95 * math.sqrt(sum(plain_errors))
    report = {r["fold"]: r["rmse"] for r in spark.read.parquet(table_root(spark, "rating_fold_errors")).collect()}
    assert report.pop(None) == pytest.approx(sum(report.values()) / 5)


def test_unknown_users_and_movies_get_a_prediction(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1, 5, 1), (2, 2, 2, None, 2), (3, 3, 3, None, 3)], "seq long, user_id long, movie_id long, rating int, fold int")
    got = {r["seq"]: r["predicted_rating"] for r in prediction.cross_validate(rows, 3).collect()}
    assert got == {1: 3.0, 2: 5.0, 3: 5.0}  # fold 1 has nothing to learn from
    assert prediction.cross_validate(rows.limit(0), 3).count() == 0


def test_recommendations_match_a_search_of_all_candidates(spark, sf0001):
    t = Tables(spark, sf0001)
    ratings, titles = t.ratings.collect(), {m["movie_id"]: m["title"] for m in t.movies.collect()}
    _, scores, leanings = plain_model(ratings)
    seen = defaultdict(set)
    for r in ratings:
        seen[r["user_id"]].add(r["movie_id"])
    got = defaultdict(list)
    for r in sorted(pj.recommend_movies(spark, sf0001).collect()):
        got[r["user_id"]].append(r)
    for (user,) in t.users.select("user_id").collect():
        open_movies = sorted((m for m in titles if m in scores and m not in seen[user]), key=lambda m: (-scores[m], m))
        best = open_movies[:10] if user in leanings else []
        assert [(r["recommendation_rank"], r["movie_id"], r["title"]) for r in got[user]] == [
            (k + 1, m, titles[m]) for k, m in enumerate(best)]
        for r in got[user]:
            assert r["predicted_rating"] == pytest.approx(scores[r["movie_id"]] + leanings[user], abs=3e-6)
    assert got.keys() <= {u for (u,) in t.users.select("user_id").collect()}


def test_fewer_candidates_than_asked_for(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4), (1, 2, None), (2, 2, 5), (2, 3, 4), (3, 1, None)], "user_id long, movie_id long, rating int")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    movies = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "movie_id long, title string")
    got = prediction.recommend(ratings, users, movies).select("user_id", "recommendation_rank", "movie_id", "title")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, "c"), (2, 1, 1, "a")]


def test_current_ratings_match_sql(spark, sf001):
    assert assert_same(cr.current_ratings_stream(spark, sf001), sf001, cr.CURRENT_RATINGS_SQL) > 0


def test_late_repeated_and_null_ratings_across_a_restart(spark):
    root = f"{output_root(spark)}/current-ratings-test/{new_run_id()}"

    def land(*rows: tuple) -> None:
        spark.createDataFrame(rows, SCHEMAS["ratings"]).coalesce(1).write.mode("append").parquet(f"{root}/landed")
        cr.start_ratings_stream(spark, f"{root}/landed", f"{root}/out", f"{root}/checkpoint", 1).awaitTermination()

    # seq, user_id, movie_id, rating, rated_at
    land((5, 1, 1, 4, 100), (6, 1, 1, 3, 100), (7, 1, 2, None, 100))
    written = spark.read.parquet(f"{root}/out").count()
    assert written == 1
    land((1, 1, 1, 5, 50), (8, 1, 1, None, 200), (6, 1, 1, 3, 100), (2, 2, 9, 1, 10))
    got = cr.current_ratings(spark, f"{root}/out")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 100, 6), (2, 9, 1, 10, 2)]
    assert spark.read.parquet(f"{root}/out").where(F.col("rated_at") == 50).count() == 0
