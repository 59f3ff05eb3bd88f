"""News jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from cinewire.plans import news_jobs as nj
from tests.oracle import assert_same

CASES = [
    (nj.unpack_feed_posts, nj.UNPACK_FEED_POSTS_SQL),
    (nj.parse_post_time, nj.PARSE_POST_TIME_SQL),
    (nj.latest_feed_posts, nj.LATEST_FEED_POSTS_SQL),
    (nj.keyword_match, nj.KEYWORD_MATCH_SQL),
    (nj.keyword_mentions_by_day, nj.KEYWORD_MENTIONS_BY_DAY_SQL),
    (nj.keyword_quota, nj.KEYWORD_QUOTA_SQL),
    (nj.attach_pages, nj.ATTACH_PAGES_SQL),
    (nj.clean_text, nj.CLEAN_TEXT_SQL),
    (nj.slug_url, nj.SLUG_URL_SQL),
    (nj.project_wire_articles, nj.PROJECT_WIRE_ARTICLES_SQL),
    (nj.reject_invalid_rows, nj.REJECT_INVALID_ROWS_SQL),
    (nj.source_load_counts, nj.SOURCE_LOAD_COUNTS_SQL),
    (nj.upsert_articles, nj.UPSERT_ARTICLES_SQL),
    (nj.expire_articles, nj.EXPIRE_ARTICLES_SQL),
    (nj.log_news_run, nj.LOG_NEWS_RUN_SQL),
    (nj.lexicon_hits, nj.LEXICON_HITS_SQL),
    (nj.score_articles, nj.SCORE_ARTICLES_SQL),
    (nj.sentiment_summary, nj.SENTIMENT_SUMMARY_SQL),
    (nj.sentiment_distribution, nj.SENTIMENT_DISTRIBUTION_SQL),
    (nj.article_stats, nj.ARTICLE_STATS_SQL),
    (nj.article_counts, nj.ARTICLE_COUNTS_SQL),
    (nj.news_report_lines, nj.NEWS_REPORT_LINES_SQL),
    (nj.latest_dag_run, nj.LATEST_DAG_RUN_SQL),
    (nj.same_day_success, nj.SAME_DAY_SUCCESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    n = assert_same(job(spark, sf001), sf001, sql)
    assert n > 0
