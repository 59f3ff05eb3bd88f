"""Plan properties: where Python runs, what reaches one task, what is pushed down."""

from __future__ import annotations

import re

import pytest

from cinewire.operators import ratings as ops
from cinewire.operators import splits
from cinewire.plans import news_jobs as nj
from cinewire.plans import ratings_jobs as rj
from cinewire.plans import split_jobs as sj
from cinewire.sources.tables import Tables

LAZY_JOBS = [
    rj.age_group_labels, rj.movie_genres, rj.mean_age_by_occupation, rj.movie_rating_stats,
    rj.top_rated_movies, rj.cohort_sizes, rj.cohort_genre_stats, rj.top_genres_by_cohort,
    rj.cohort_genre_lists, rj.dataset_profile, rj.genre_rating_stats, rj.validate_ratings_checks,
    rj.target_pair_correlation, rj.similar_movies, rj.similar_movies_many_targets,
    nj.unpack_feed_posts, nj.parse_post_time, nj.latest_feed_posts, nj.keyword_match,
    nj.keyword_mentions_by_day, nj.keyword_quota, nj.attach_pages, nj.clean_text, nj.slug_url,
    nj.project_wire_articles, nj.source_load_counts, nj.lexicon_hits, nj.score_articles,
    nj.score_jitter, nj.sentiment_summary, nj.sentiment_distribution, nj.article_stats,
    nj.article_counts, nj.news_report_lines, nj.latest_dag_run, nj.same_day_success,
]
# Operators whose input to a single task is bounded: aggregates and top-n.
BOUNDED_CHILDREN = ("HashAggregate", "ObjectHashAggregate", "SortAggregate",
                    "TakeOrderedAndProject", "GlobalLimit", "LocalLimit", "Union")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PASS_THROUGH = ("Project", "Filter", "Sort", "WholeStageCodegen", "InputAdapter", "ColumnarToRow")


def single_partition_children(plan: str) -> list[str]:
    """The first operator below each single-partition exchange that is not a
    row-by-row pass-through (projection, filter, sort)."""
    lines = [re.sub(r"^[\s:+\-]*", "", line) for line in plan.splitlines()]
    children = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            j = i + 1
            while j < len(lines) and lines[j].startswith(PASS_THROUGH):
                j += 1
            if j < len(lines):
                children.append(lines[j])
    return children


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_unbounded_single_task(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan
    for child in single_partition_children(plan):
        assert child.startswith(BOUNDED_CHILDREN), child


def test_only_the_extractor_runs_python(spark, sf001):
    plan = plan_text(nj.extract_article_text(spark, sf001))
    assert "ArrowEvalPython" in plan


def test_kfold_positions_never_gather_the_table(spark, sf001):
    folded = splits.kfold_split(Tables(spark, sf001).ratings, 5)
    for child in single_partition_children(plan_text(folded)):
        assert child.startswith(BOUNDED_CHILDREN), child


def test_ratings_are_copied_to_the_folds_after_their_shuffle(spark, sf001, monkeypatch):
    write, plans = sj._write_sorted, []
    monkeypatch.setattr(sj, "_write_sorted", lambda df, *to: (plans.append(plan_text(df)), write(df, *to)))
    sj.kfold_split(spark, sf001)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_similarity_target_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(rj.similar_movies(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(movie_id", plan) or "EqualTo(movie_id" in plan


def test_many_targets_read_the_ratings_once(spark, sf001):
    plan = plan_text(rj.similar_movies_many_targets(spark, sf001))
    assert len(re.findall(r"ReadSchema: struct<[^>]*\brating:", plan)) == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(rj.movie_rating_stats(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("rated_at" not in s and "seq" not in s for s in schemas)


def test_per_group_limits_are_trimmed_before_the_shuffle(spark, sf001):
    plan = plan_text(rj.top_genres_by_cohort(spark, sf001))
    assert "WindowGroupLimit" in plan
    holdout = splits.per_user_holdout(Tables(spark, sf001).ratings)
    assert "Partial" in plan_text(holdout) and "WindowGroupLimit" in plan_text(holdout)


@pytest.mark.parametrize("job", [
    lambda t: ops.validate_ratings(t.ratings, t.users, t.movies), lambda t: splits.per_user_holdout(t.ratings, max_test=500)],
    ids=["validate_ratings", "per_user_holdout"])
def test_joined_rows_come_straight_from_their_shuffle(spark, sf001, job):
    """Only then can Spark split the partition of a movie or user with very many ratings."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_text(job(Tables(spark, sf001)))
    finally:
        spark.conf.set(key, before)
    lines = [re.sub(r"^[\s:+\-]*", "", line) for line in plan.splitlines()]
    joins = [i for i, line in enumerate(lines) if line.startswith("SortMergeJoin")]
    assert joins
    for i in joins:
        below = next(line for line in lines[i + 1:] if not line.startswith(PASS_THROUGH))
        assert below.startswith("Exchange hashpartitioning"), below
