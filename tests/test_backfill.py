"""Jobs that look back, against DuckDB and the rules they must keep."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinewire.functions.text import clean_text
from cinewire.operators import articles as art
from cinewire.operators import audience as aud
from cinewire.operators import backfill as back
from cinewire.operators import extract as ext
from cinewire.operators import ratings as ops
from cinewire.operators import sentiment as sen
from cinewire.operators import warehouse as wh
from cinewire.plans import backfill_jobs as bj
from cinewire.plans import store_jobs as st
from cinewire.sources.tables import GENRE_FLAGS, Tables
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (bj.backfill_top_movies, bj.BACKFILL_TOP_MOVIES_SQL),
    (bj.feed_archive_gaps, bj.FEED_ARCHIVE_GAPS_SQL),
    (bj.rising_terms, bj.RISING_TERMS_SQL),
    (bj.rater_retention, bj.RATER_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_a_past_day_equals_a_run_on_that_day(spark, sf001):
    t = Tables(spark, sf001)
    days = spark.createDataFrame([(date(2022, 3, 1),), (date(2023, 7, 9),), (date(2020, 1, 1),), (date(2030, 1, 1),)], "run_date date")
    got = back.past_top_movies(t.ratings, t.movies, days, 5).collect()
    assert {r.run_date for r in got} == {date(2022, 3, 1), date(2023, 7, 9), date(2030, 1, 1)}
    for day in {r.run_date for r in got}:
        until = t.ratings.filter(F.col("rated_at") < (day - date(1970, 1, 1)).days * 86400 + 86400)
        expected = {tuple(r) for r in ops.top_rated_movies(until, t.movies, 5).collect()}
        assert {tuple(r)[1:] for r in got if r.run_date == day} == expected
    assert back.past_top_movies(t.ratings, t.movies, days.limit(0)).collect() == []


def test_every_matching_post_becomes_an_article(spark, sf0001):
    t, tables = Tables(spark, sf0001), st.new_store(spark)
    articles = bj.backfill_articles(spark, sf0001, tables)
    rows = {r.id: r for r in articles.collect()}
    posts = {r.id: r for r in art.with_first_keyword(art.latest_post_versions(t.feed_batches)).collect()}
    assert len(rows) == articles.count() and set(rows) == set(posts)
    assert all((r.url, r.keyword) == (posts[k].url, posts[k].keyword) for k, r in rows.items())
    body = clean_text(ext.body_text("html")["text"])
    texts = {r.url: r.text for r in art.best_pages(t.article_pages).select("url", body.alias("text")).collect()}
    assert all(r.full_text == texts.get(r.url, "") for r in rows.values()) and any(r.full_text for r in rows.values())
    scores = sen.with_scores(articles.select("id", "title", "full_text")).collect()
    assert all((r.sentiment_score, r.sentiment_label) == (rows[r.id].sentiment_score, rows[r.id].sentiment_label) for r in scores)
    stored = {r.url for r in tables.read(wh.ARTICLES).collect()}
    assert {r.url for r in rows.values() if r.url is not None} <= stored
    assert tables.read(wh.ARTICLES).count() == len(stored)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_taste_groups_are_full_and_tighter_than_all_users(spark, scale):
    t = Tables(spark, data_dir(scale))
    tastes = {r.user_id: tuple(r.taste) for r in aud.tastes(t.ratings, t.movies).collect()}
    groups = {r.user_id: r.taste_group for r in bj.taste_groups(spark, data_dir(scale)).collect()}
    assert set(groups) == set(tastes) and set(groups.values()) == set(range(1, 9))
    assert len({(taste, groups[user]) for user, taste in tastes.items()}) == len(set(tastes.values()))

    def spread(users):
        points = np.array([tastes[u] for u in users])
        return ((points - points.mean(axis=0)) ** 2).sum()

    inside = sum(spread([u for u, g in groups.items() if g == group]) for group in range(1, 9))
    assert inside <= 0.8 * spread(list(tastes))


@pytest.mark.parametrize("different", [0, 1, 3, 8, 9])
def test_few_tastes_fill_as_many_groups(spark, different):
    # Made-up movies with one to three genres, each watched by two users.
    movies = spark.createDataFrame([(k, *(int(g in (k, k // 2 + 9, 18)) for g in range(19))) for k in range(different)],
                                   "movie_id long, " + ", ".join(f"{flag} int" for flag in GENRE_FLAGS))
    ratings = spark.createDataFrame([(u, u // 2, 1 + u % 5) for u in range(2 * different)] + [(99, 0, None), (98, 77, 3)],
                                    "user_id long, movie_id long, rating int")
    users = aud.tastes(ratings, movies)
    counted = users.groupBy("taste").agg(F.count("*").cast("double").alias("users"))
    groups = {r.user_id: r.taste_group for r in aud.taste_groups(users, aud.taste_centres(counted, 8)).collect()}
    assert set(groups) == set(range(2 * different))
    assert all(groups[u] == groups[u + 1] for u in range(0, 2 * different, 2))
    assert len(set(groups.values())) == min(different, 8)
