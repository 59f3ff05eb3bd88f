"""Jobs that watch the news data: missed runs, post edits, open crawls, mood.

Each takes ``(spark, data_dir)``; the ``*_SQL`` constants state the same
results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinewire.operators import articles as art
from cinewire.operators import runs
from cinewire.operators import sentiment as sen
from cinewire.plans.news_jobs import UNPACKED_POSTS_SQL, instant_sql
from cinewire.sources.tables import Tables


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays on which a pipeline never succeeded, to be run again."""
    return runs.missed_runs(Tables(spark, data_dir).dag_runs)


MISSED_RUNS_SQL = """
WITH r AS (SELECT *, CAST(logical_ts AT TIME ZONE 'UTC' AS DATE) AS run_date FROM dag_runs),
due AS (SELECT dag_id, CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
        FROM r GROUP BY dag_id),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY dag_id, run_date
         ORDER BY logical_ts DESC, start_ts DESC NULLS LAST, run_id DESC) = 1)
SELECT d.dag_id, d.run_date, (SELECT count(*) FROM r WHERE r.dag_id = d.dag_id AND r.run_date = d.run_date) AS attempts,
       l.state AS last_state
FROM due d LEFT JOIN last l ON l.dag_id = d.dag_id AND l.run_date = d.run_date
WHERE isodow(d.run_date) <= 5 AND NOT EXISTS (
  SELECT 1 FROM r WHERE r.dag_id = d.dag_id AND r.run_date = d.run_date AND r.state = 'success')
"""


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every feed post and when it was valid."""
    return art.post_history(Tables(spark, data_dir).feed_batches)


POST_HISTORY_SQL = f"""
WITH seen AS (SELECT * FROM ({UNPACKED_POSTS_SQL}) WHERE id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY id, fetched_at, batch_id ORDER BY position DESC) = 1),
marked AS (SELECT *, lag(id) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w
             OR excerpt IS DISTINCT FROM lag(excerpt) OVER w OR url IS DISTINCT FROM lag(url) OVER w
             OR visibility IS DISTINCT FROM lag(visibility) OVER w AS edited
           FROM seen WINDOW w AS (PARTITION BY id ORDER BY fetched_at, batch_id))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, title, excerpt, url, visibility, batch_id,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM marked WHERE edited WINDOW w AS (PARTITION BY id ORDER BY fetched_at, batch_id)
"""


def pages_to_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article pages that the next crawl must fetch, with the reason."""
    t = Tables(spark, data_dir)
    return art.pages_to_crawl(t.feed_batches, t.article_pages)


PAGES_TO_CRAWL_SQL = f"""
WITH latest AS (SELECT * FROM ({UNPACKED_POSTS_SQL}) WHERE id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, batch_id DESC, position DESC) = 1),
posts AS (SELECT url, max({instant_sql('updated_at')}) AS updated FROM latest
          WHERE url <> '' AND ({' OR '.join(
              f"contains(lower(coalesce({field}, '')), '{keyword.lower()}')"
              for field in ('title', 'excerpt') for keyword in art.DEFAULT_KEYWORDS)})
          GROUP BY url),
tried AS (SELECT url, count(*) AS attempts,
                 max(fetched_at) FILTER (WHERE status = 200 AND html IS NOT NULL) AS last_success_at
          FROM article_pages GROUP BY url)
SELECT * FROM (
  SELECT p.url, CASE WHEN t.attempts IS NULL THEN 'never_fetched' WHEN t.last_success_at IS NULL THEN 'failed'
                     WHEN t.last_success_at < p.updated THEN 'stale' END AS reason,
         coalesce(t.attempts, 0) AS attempts, t.last_success_at
  FROM posts p LEFT JOIN tried t ON t.url = p.url) WHERE reason IS NOT NULL
"""


def keyword_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly mean sentiment per keyword over the article archive."""
    return sen.keyword_sentiment_trend(Tables(spark, data_dir).article_store)


KEYWORD_SENTIMENT_TREND_SQL = """
WITH a AS (SELECT * FROM article_store WHERE published_date IS NOT NULL),
days AS (SELECT keyword, published_date, count(*) AS article_count, avg(sentiment_score) AS mean_score
         FROM a GROUP BY keyword, published_date)
SELECT d.*,
       (SELECT avg(sentiment_score) FROM a WHERE a.keyword = d.keyword
        AND a.published_date BETWEEN d.published_date - 6 AND d.published_date) AS week_mean,
       (SELECT avg(sentiment_score) FROM a WHERE a.keyword = d.keyword
        AND a.published_date BETWEEN d.published_date - 13 AND d.published_date - 7) AS prior_week_mean
FROM days d
"""
