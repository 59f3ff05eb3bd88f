"""Jobs that look back: what earlier runs missed, how readers and topics change.

Each takes ``(spark, data_dir)``; the ``*_SQL`` constants state the same
results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators import articles as art
from cinewire.operators import audience as aud
from cinewire.operators import backfill as back
from cinewire.operators import news_batch as nb
from cinewire.operators import runs
from cinewire.operators import warehouse as wh
from cinewire.plans import ratings_jobs as rj
from cinewire.plans import store_jobs as st
from cinewire.plans.monitoring_jobs import MISSED_RUNS_SQL
from cinewire.plans.news_jobs import UNPACKED_POSTS_SQL, clean_sql, instant_sql
from cinewire.session import run_path
from cinewire.sources.table_store import TableStore
from cinewire.sources.tables import Tables

RATINGS_DAG = "ratings_dag"
TASTE_GROUPS = 8


def backfill_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-movies list of every day on which the ratings job never succeeded."""
    t = Tables(spark, data_dir)
    missed = runs.missed_runs(t.dag_runs).filter(F.col("dag_id") == RATINGS_DAG)
    return back.past_top_movies(t.ratings, t.movies, missed, rj.MIN_RATINGS, rj.TOP_MOVIES)


BACKFILL_TOP_MOVIES_SQL = f"""
WITH days AS (SELECT run_date FROM ({MISSED_RUNS_SQL}) WHERE dag_id = '{RATINGS_DAG}'),
daily AS (SELECT movie_id, rated_at // 86400 AS day, count(rating) AS n, sum(rating) AS s, sum(rating * rating) AS q
          FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
sums AS (SELECT run_date, movie_id, sum(n) AS n, sum(s) AS s, sum(q) AS q
         FROM days JOIN daily ON day <= run_date - DATE '1970-01-01' GROUP BY ALL),
top AS (SELECT run_date, movie_id, round_even(s / n * 1000, 0) / 1000 AS avg_rating, n AS rating_count,
               round_even(sqrt((n * q - s * s) / (n * (n - 1))) * 1000, 0) / 1000 AS rating_std,
               row_number() OVER (PARTITION BY run_date ORDER BY round_even(s / n * 1000, 0) DESC, movie_id) AS rank
        FROM sums WHERE n >= {rj.MIN_RATINGS} QUALIFY rank <= {rj.TOP_MOVIES})
SELECT run_date, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, CAST(rating_count AS BIGINT) AS rating_count,
       rating_std, CASE WHEN coalesce(release_date, '') = '' THEN 'Unknown' ELSE release_date END AS release_date
FROM top JOIN movies USING (movie_id)
"""


def backfill_articles(spark: SparkSession, data_dir: str, tables: TableStore | None = None,
                      as_of: datetime | None = None) -> DataFrame:
    """Scored articles of all posts on tracked keywords, whatever their number.

    They are merged into the articles' table by url; posts without a url go to
    quarantine.  One row per post.
    """
    t, tables = Tables(spark, data_dir), tables or st.new_store(spark)
    path = run_path(spark, "feed_articles")
    nb.scored_posts(t.feed_batches, t.article_pages).write.parquet(path)
    articles = spark.read.parquet(path)
    articles.filter("url IS NULL").write.parquet(run_path(spark, "feed_articles_quarantine"))
    st.article_table(spark, data_dir, tables)
    st.merge_article_batch(tables, articles.withColumn("accepted", F.col("url").isNotNull()),
                           as_of or datetime.now(timezone.utc))
    return articles.select("id", "url", "keyword", "title", "published_date", "excerpt", "full_text",
                           "sentiment_score", "sentiment_label")


LATEST_POSTS_SQL = f"""SELECT * FROM ({UNPACKED_POSTS_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, batch_id DESC, position DESC) = 1"""
_ON_KEYWORD = " OR ".join(f"contains(lower(coalesce({field}, '')), '{keyword.lower()}')"
                          for field in ("title", "excerpt") for keyword in art.DEFAULT_KEYWORDS)


def feed_archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which posts on tracked keywords the article archive lacks or has under an old title."""
    t = Tables(spark, data_dir)
    return back.feed_archive_gaps(t.feed_batches, t.article_store)


FEED_ARCHIVE_GAPS_SQL = f"""
WITH posts AS (SELECT url, title AS post_title FROM ({LATEST_POSTS_SQL}) WHERE url <> '' AND ({_ON_KEYWORD})
               QUALIFY row_number() OVER (PARTITION BY url ORDER BY {instant_sql('updated_at')} DESC NULLS LAST, id DESC) = 1),
stored AS (SELECT url, title AS stored_title FROM article_store
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY id DESC) = 1)
SELECT p.url, CASE WHEN s.url IS NULL THEN 'missing'
                   WHEN post_title IS NOT NULL AND {clean_sql('post_title')} <> {clean_sql('stored_title')} THEN 'outdated'
                   ELSE 'current' END AS state, post_title, stored_title
FROM posts p LEFT JOIN stored s ON s.url = p.url
"""


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the news of each month suddenly uses more, to find new keywords."""
    return art.rising_terms(Tables(spark, data_dir).feed_batches)


RISING_TERMS_SQL = f"""
WITH posts AS (SELECT id, CAST(date_trunc('month', {instant_sql('updated_at')} AT TIME ZONE 'UTC') AS DATE) AS month,
                      lower(concat_ws(' ', title, excerpt)) AS words
               FROM ({LATEST_POSTS_SQL}) WHERE {instant_sql('updated_at')} IS NOT NULL),
months AS (SELECT month, count(*) AS posts, sum(count(*)) OVER (ORDER BY month) - count(*) AS prior FROM posts GROUP BY month),
terms AS (SELECT DISTINCT id, month, unnest(regexp_extract_all(words, '{art.TERM}')) AS term FROM posts),
counts AS (SELECT month, term, count(*) AS post_count,
                  sum(count(*)) OVER (PARTITION BY term ORDER BY month) - count(*) AS before FROM terms GROUP BY month, term),
rises AS (SELECT month, term, post_count, post_count / posts AS share, before / prior AS prior_share,
                 round_even((post_count / posts - before / prior) * 1000000, 0) / 1000000 AS rise
          FROM counts JOIN months USING (month) WHERE prior > 0)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY rise DESC, term) AS INTEGER) AS term_rank,
       term, post_count, share, prior_share, rise
FROM rises WHERE rise > 0 QUALIFY term_rank <= 20
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raters stay: per starting month, the share active in each later month."""
    return aud.rater_retention(Tables(spark, data_dir).ratings)


RATER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', to_timestamp(rated_at) AT TIME ZONE 'UTC')::DATE AS month FROM ratings),
began AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM began GROUP BY cohort_month),
grid AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month,
           (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
counts AS (SELECT cohort_month, month, count(*) AS active_users FROM active JOIN began USING (user_id) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       coalesce(active_users, 0) AS active_users, coalesce(active_users, 0) / cohort_size AS retention
FROM grid LEFT JOIN counts USING (cohort_month, month)
"""


def taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by the genres they watch; writes each group's size and mean taste."""
    t, path = Tables(spark, data_dir), run_path(spark, "tastes")
    aud.tastes(t.ratings, t.movies).write.parquet(path)
    users = spark.read.parquet(path)
    different = users.groupBy("taste").agg(F.count("*").cast("double").alias("users"))
    groups = aud.taste_groups(users, aud.taste_centres(different, TASTE_GROUPS))
    aud.taste_group_report(groups).write.parquet(run_path(spark, "taste_group_report"))
    return groups.select("user_id", "taste_group")
