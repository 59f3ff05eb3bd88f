"""Ratings jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from cinewire.plans import ratings_jobs as rj
from tests.oracle import assert_same

CASES = [
    (rj.age_group_labels, rj.AGE_GROUP_LABELS_SQL),
    (rj.movie_genres, rj.MOVIE_GENRES_SQL),
    (rj.mean_age_by_occupation, rj.MEAN_AGE_BY_OCCUPATION_SQL),
    (rj.movie_rating_stats, rj.MOVIE_RATING_STATS_SQL),
    (rj.top_rated_movies, rj.TOP_RATED_MOVIES_SQL),
    (rj.cohort_sizes, rj.COHORT_SIZES_SQL),
    (rj.cohort_genre_stats, rj.COHORT_GENRE_STATS_SQL),
    (rj.top_genres_by_cohort, rj.TOP_GENRES_BY_COHORT_SQL),
    (rj.cohort_genre_lists, rj.COHORT_GENRE_LISTS_SQL),
    (rj.dataset_profile, rj.DATASET_PROFILE_SQL),
    (rj.genre_rating_stats, rj.GENRE_RATING_STATS_SQL),
    (rj.validate_ratings_checks, rj.VALIDATE_RATINGS_SQL),
    (rj.resolve_movie_title, rj.RESOLVE_MOVIE_TITLE_SQL),
    (rj.target_pair_correlation, rj.TARGET_PAIR_CORRELATION_SQL),
    (rj.similar_movies, rj.SIMILAR_MOVIES_SQL),
    (rj.similar_movies_many_targets, rj.SIMILAR_MOVIES_MANY_TARGETS_SQL),
    (rj.similar_to_top_rated, rj.SIMILAR_TO_TOP_RATED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    assert n > 0
