"""News jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
change stored tables write the new version under the output root (see
:mod:`cinewire.session`) and return what they wrote, read back, so the
result no longer depends on the lineage that produced it.  The ``*_SQL``
constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.functions import sentiment as fs
from cinewire.operators import articles as art
from cinewire.operators import extract as ext
from cinewire.operators import reports as rep
from cinewire.operators import runs
from cinewire.operators import sentiment as sen
from cinewire.operators import warehouse as wh
from cinewire.functions.text import clean_text as clean_col
from cinewire.functions.text import slug_url as slug_col
from cinewire.session import new_run_id, run_path, table_root
from cinewire.sources.tables import Tables

RUN_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
RUN_AS_OF_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
NEWS_DAG = "news_dag"
MANUAL_RUN_ID = "manual__2025-01-01"
WIRE_URL_PREFIX = "https://news.example.invalid/story/"
EXPIRY_DAYS = 30
JITTER_SEED = 42


# ---- feed -----------------------------------------------------------------

def unpack_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.unpack_feed_posts(Tables(spark, data_dir).feed_batches)


UNPACKED_POSTS_SQL = """
SELECT batch_id, fetched_at, CAST(position AS INTEGER) AS position, p.id, p.slug, p.title,
       p.excerpt, p.url, p.updated_at, p.visibility
FROM (SELECT batch_id, fetched_at, unnest(posts) AS p,
             unnest(generate_series(1, len(posts))) AS position
      FROM feed_batches WHERE posts IS NOT NULL AND len(posts) > 0)
"""
UNPACK_FEED_POSTS_SQL = UNPACKED_POSTS_SQL

ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
PLAIN_RE = r"\d{4}-\d{1,2}-\d{1,2}"


def instant_sql(raw: str) -> str:
    plain = (f"try_cast(split_part({raw}, '-', 1) || '-' || lpad(split_part({raw}, '-', 2), 2, '0')"
             f" || '-' || lpad(split_part({raw}, '-', 3), 2, '0') AS DATE)")
    iso = (f"try_cast(CASE WHEN regexp_matches({raw}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {raw} "
           f"ELSE {raw} || 'Z' END AS TIMESTAMPTZ)")
    return (f"CASE WHEN contains({raw}, 'T') THEN "
            f"(CASE WHEN regexp_full_match({raw}, '{ISO_RE}') THEN {iso} END) "
            f"ELSE (CASE WHEN regexp_full_match({raw}, '{PLAIN_RE}') THEN "
            f"CAST({plain} AS TIMESTAMPTZ) END) END")


def date_sql(raw: str) -> str:
    plain = (f"try_cast(split_part({raw}, '-', 1) || '-' || lpad(split_part({raw}, '-', 2), 2, '0')"
             f" || '-' || lpad(split_part({raw}, '-', 3), 2, '0') AS DATE)")
    return (f"CASE WHEN contains({raw}, 'T') THEN "
            f"(CASE WHEN ({instant_sql(raw)}) IS NOT NULL THEN try_cast(substr({raw}, 1, 10) AS DATE) END) "
            f"ELSE (CASE WHEN regexp_full_match({raw}, '{PLAIN_RE}') THEN {plain} END) END")


def parse_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return art.parse_post_time(t.feed_batches, t.wire_articles)


PARSE_POST_TIME_SQL = f"""
WITH raws AS (
  SELECT updated_at AS raw FROM ({UNPACKED_POSTS_SQL})
  UNION SELECT published_date FROM wire_articles)
SELECT raw, {date_sql('raw')} AS parsed_date, {instant_sql('raw')} AS instant
FROM raws WHERE raw IS NOT NULL
"""


def latest_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.latest_feed_posts(Tables(spark, data_dir).feed_batches, art.FEED_SIZE)


LATEST_FEED_POSTS_SQL = f"""
WITH u AS ({UNPACKED_POSTS_SQL}),
v AS (SELECT *, {instant_sql('updated_at')} AS instant FROM u WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id
                                 ORDER BY fetched_at DESC, batch_id DESC, position DESC) = 1),
r AS (SELECT *, row_number() OVER (ORDER BY instant DESC NULLS LAST, id) AS rk FROM v
      QUALIFY rk <= {art.FEED_SIZE})
SELECT CAST(rk AS INTEGER) AS post_rank, id, title, excerpt, url, updated_at, visibility, batch_id
FROM r
"""


def keyword_mentions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.keyword_mentions_by_day(Tables(spark, data_dir).feed_batches, art.DEFAULT_KEYWORDS)


def _keyword_rows() -> str:
    return ", ".join(f"('{k}', {i})" for i, k in enumerate(art.DEFAULT_KEYWORDS, start=1))


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = latest_feed_posts(spark, data_dir)
    return art.keyword_match(posts, art.DEFAULT_KEYWORDS).select(
        "id", "keyword", "keyword_priority")


MATCHES_SQL = f"""
SELECT p.*, k.keyword, CAST(k.keyword_priority AS INTEGER) AS keyword_priority
FROM ({LATEST_FEED_POSTS_SQL}) p, (VALUES {_keyword_rows()}) k(keyword, keyword_priority)
WHERE contains(lower(coalesce(p.title, '')), lower(k.keyword))
   OR contains(lower(coalesce(p.excerpt, '')), lower(k.keyword))
"""

KEYWORD_MATCH_SQL = f"SELECT id, keyword, keyword_priority FROM ({MATCHES_SQL})"

KEYWORD_MENTIONS_BY_DAY_SQL = f"""
WITH u AS ({UNPACKED_POSTS_SQL}),
v AS (SELECT * FROM u WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id
                                 ORDER BY fetched_at DESC, batch_id DESC, position DESC) = 1)
SELECT k.keyword, CAST(k.keyword_priority AS INTEGER) AS keyword_priority,
       {date_sql('v.updated_at')} AS post_date, count(*) AS post_count
FROM v, (VALUES {_keyword_rows()}) k(keyword, keyword_priority)
WHERE contains(lower(coalesce(v.title, '')), lower(k.keyword))
   OR contains(lower(coalesce(v.excerpt, '')), lower(k.keyword))
GROUP BY ALL
"""


def chosen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = latest_feed_posts(spark, data_dir)
    return art.keyword_quota(posts, art.DEFAULT_KEYWORDS, art.DEFAULT_QUOTA)


def keyword_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return chosen_posts(spark, data_dir)


def _quota_sql() -> str:
    parts, taken = [], []
    for i, k in enumerate(art.DEFAULT_KEYWORDS, start=1):
        exclude = "".join(f" AND id NOT IN (SELECT id FROM q{j})" for j in taken)
        parts.append(f"""q{i} AS (SELECT keyword, CAST(row_number() OVER (ORDER BY post_rank) AS INTEGER)
  AS pick_rank, id, title, url, updated_at FROM m WHERE keyword = '{k}'{exclude}
  QUALIFY pick_rank <= {art.DEFAULT_QUOTA})""")
        taken.append(i)
    unions = " UNION ALL ".join(f"SELECT * FROM q{i}" for i in taken)
    return f"WITH m AS ({MATCHES_SQL}), " + ", ".join(parts) + f" {unions}"


KEYWORD_QUOTA_SQL = _quota_sql()


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.attach_pages(chosen_posts(spark, data_dir), Tables(spark, data_dir).article_pages)


ATTACH_PAGES_SQL = f"""
WITH c AS ({KEYWORD_QUOTA_SQL}),
best AS (SELECT url, html FROM article_pages WHERE status = 200 AND html IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY url
                                    ORDER BY fetched_at DESC, length(html) DESC, html) = 1)
SELECT c.id, c.keyword, c.url, coalesce(best.html, '') AS html
FROM c LEFT JOIN best ON best.url = c.url
"""


def extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body text of every crawled page (empty for failed fetches)."""
    pages = Tables(spark, data_dir).article_pages
    extracted = pages.withColumn("_x", ext.body_text("html"))
    return extracted.select(
        "url", "fetched_at", "status", F.col("_x")["rule"].alias("rule"),
        F.col("_x")["text"].alias("full_text"),
        F.length(F.col("_x")["text"]).alias("body_chars"))


# ---- second source ----------------------------------------------------------

CLEAN_SQL_PATTERN = r"[^\pL\pN_.,!?;:()\-]+"


def clean_sql(c: str) -> str:
    return f"trim(regexp_replace(coalesce({c}, ''), '{CLEAN_SQL_PATTERN}', ' ', 'g'))"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    wire = Tables(spark, data_dir).wire_articles
    raws = (wire.select(F.col("title").alias("raw"))
            .unionByName(wire.select(F.col("excerpt").alias("raw")))
            .unionByName(wire.select(F.col("full_text").alias("raw"))).distinct())
    return raws.select("raw", clean_col("raw").alias("cleaned"))


CLEAN_TEXT_SQL = f"""
WITH raws AS (SELECT title AS raw FROM wire_articles UNION SELECT excerpt FROM wire_articles
              UNION SELECT full_text FROM wire_articles)
SELECT raw, {clean_sql('raw')} AS cleaned FROM raws
"""


def slug_url(spark: SparkSession, data_dir: str) -> DataFrame:
    wire = Tables(spark, data_dir).wire_articles
    titles = wire.select("title").filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", slug_col("title", WIRE_URL_PREFIX).alias("url"))


SLUG_URL_SQL = f"""
SELECT title, '{WIRE_URL_PREFIX}' || replace(replace(replace(lower(title), ' ', '-'), ',', ''), ':', '')
       AS url
FROM (SELECT DISTINCT title FROM wire_articles WHERE title IS NOT NULL)
"""


def project_wire_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.project_wire_articles(Tables(spark, data_dir).wire_articles)


PROJECT_WIRE_ARTICLES_SQL = f"""
SELECT line_no, source, keyword, {clean_sql('title')} AS title, url,
       {date_sql('published_date')} AS published_date,
       {clean_sql('excerpt')} AS excerpt, {clean_sql('full_text')} AS full_text
FROM wire_articles
"""


def checked_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.reject_invalid_rows(Tables(spark, data_dir).wire_articles)


def reject_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every wire row; write the rejects with reasons to quarantine."""
    checked = checked_wire(spark, data_dir)
    path = run_path(spark, "wire_quarantine")
    checked.filter(~F.col("accepted")).drop("accepted").write.parquet(path)
    return checked.select("line_no", "url", "accepted", "reason")


REASON_SQL = """CASE WHEN source IS NULL THEN 'null_source'
  WHEN length(source) > 50 THEN 'source_too_long'
  WHEN keyword IS NULL THEN 'null_keyword'
  WHEN length(keyword) > 100 THEN 'keyword_too_long'
  WHEN title IS NULL THEN 'null_title'
  WHEN url IS NULL THEN 'null_url' END"""

REJECT_INVALID_ROWS_SQL = f"""
SELECT line_no, url, reason IS NULL AS accepted, reason
FROM (SELECT *, {REASON_SQL} AS reason FROM wire_articles)
"""


def source_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return art.source_load_counts(checked_wire(spark, data_dir))


SOURCE_LOAD_COUNTS_SQL = f"""
SELECT source, count(*) AS articles_processed, count(*) FILTER (WHERE {REASON_SQL} IS NULL)
       AS articles_inserted
FROM wire_articles GROUP BY source
"""


def scored_wire_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted wire rows, shaped and scored, still carrying line_no."""
    accepted = checked_wire(spark, data_dir).filter(F.col("accepted")).drop("accepted", "reason")
    return sen.with_scores(art.project_wire_articles(accepted))


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scored wire batch into the article table by url.

    Writes the merged table to a new folder and returns it; the number of
    inserted plus updated urls goes to the change log.
    """
    merged, _ = merge_wire_batch(spark, data_dir)
    return merged


def merge_wire_batch(spark: SparkSession, data_dir: str, as_of: datetime = RUN_AS_OF):
    """(merged table as written, count of inserted plus updated urls)."""
    store = Tables(spark, data_dir).article_store
    batch = scored_wire_batch(spark, data_dir)
    max_id = store.agg(F.max("id")).first()[0] or 0
    merged = wh.merge_articles(store, batch, as_of, max_id)
    path = run_path(spark, "articles")
    merged.write.parquet(path)
    written = spark.read.parquet(path)
    changed = written.filter(F.col("change").isNotNull()).count()
    log_change(spark, "upsert", changed, as_of)
    return written.select(*ARTICLE_COLUMNS), changed


ARTICLE_COLUMNS = ["id", "url", "source", "keyword", "title", "published_date", "excerpt",
                   "full_text", "sentiment_score", "sentiment_label", "created_at", "updated_at"]



def _score_sql(title: str, body: str) -> dict[str, str]:
    text = f"lower(coalesce({title}, '') || ' ' || coalesce({body}, ''))"

    def hits(words):
        return " + ".join(f"CAST(contains({text}, '{w}') AS INTEGER)" for w in words)

    p, n = f"({hits(fs.POSITIVE_WORDS)})", f"({hits(fs.NEGATIVE_WORDS)})"
    s = f"(CASE WHEN {p} + {n} > 0 THEN (({p} - {n}) / ({p} + {n})::DOUBLE + 1) / 2 ELSE 0.5 END)"
    label = f"(CASE WHEN {s} > 0.6 THEN 'positive' WHEN {s} < 0.4 THEN 'negative' ELSE 'neutral' END)"
    conf = f"(CASE WHEN {s} > 0.6 OR {s} < 0.4 THEN least(0.95, 0.6 + 0.8 * abs({s} - 0.5)) ELSE 0.7 END)"
    return {"score": f"round_even({s} * 1000, 0) / 1000", "label": label,
            "confidence": f"round_even({conf} * 1000, 0) / 1000"}


_WIRE_SCORE = _score_sql("w.title", "w.full_text")

UPSERT_ARTICLES_SQL = f"""
WITH w AS (
  SELECT line_no, source, keyword, {clean_sql('title')} AS title, url,
         {date_sql('published_date')} AS published_date, {clean_sql('excerpt')} AS excerpt,
         {clean_sql('full_text')} AS full_text
  FROM wire_articles WHERE ({REASON_SQL}) IS NULL),
ws AS (SELECT w.*, {_WIRE_SCORE['score']} AS sentiment_score,
              {_WIRE_SCORE['label']} AS sentiment_label FROM w),
firsts AS (SELECT * FROM ws QUALIFY row_number() OVER (PARTITION BY url ORDER BY line_no) = 1),
lasts AS (SELECT url, sentiment_score, sentiment_label FROM ws
          QUALIFY row_number() OVER (PARTITION BY url ORDER BY line_no DESC) = 1),
mx AS (SELECT max(id) AS max_id FROM article_store)
SELECT s.id, s.url, s.source, s.keyword, s.title, s.published_date, s.excerpt, s.full_text,
       CASE WHEN l.url IS NOT NULL THEN l.sentiment_score ELSE s.sentiment_score END AS sentiment_score,
       CASE WHEN l.url IS NOT NULL THEN l.sentiment_label ELSE s.sentiment_label END AS sentiment_label,
       s.created_at,
       CASE WHEN l.url IS NOT NULL THEN {RUN_AS_OF_SQL} ELSE s.updated_at END AS updated_at
FROM article_store s LEFT JOIN lasts l ON l.url = s.url
UNION ALL
SELECT mx.max_id + f.line_no, f.url, f.source, f.keyword, f.title, f.published_date, f.excerpt,
       f.full_text, l.sentiment_score, l.sentiment_label, {RUN_AS_OF_SQL}, {RUN_AS_OF_SQL}
FROM firsts f JOIN lasts l ON l.url = f.url, mx
WHERE f.url NOT IN (SELECT url FROM article_store)
"""


def log_change(spark: SparkSession, operation: str, urls: int, as_of: datetime) -> DataFrame:
    """Append what an operation changed in the article table to ``article_changes``."""
    row = spark.range(1).select(F.lit(operation).alias("operation"), F.lit(urls).cast("long").alias("urls"),
                                wh.instant(as_of).alias("as_of"))
    return append_run_rows(spark, row, "article_changes")


def expire_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the article table without rows created over 30 days before
    the run time; returns the kept rows as written and logs how many went."""
    kept, _ = expire_stored_articles(spark, data_dir)
    return kept


def expire_stored_articles(spark: SparkSession, data_dir: str, as_of: datetime = RUN_AS_OF,
                           days_old: int = EXPIRY_DAYS):
    """(kept rows as written, number of deleted rows)."""
    store = Tables(spark, data_dir).article_store
    path = run_path(spark, "articles")
    wh.expire_articles(store, as_of, days_old).write.parquet(path)
    kept = spark.read.parquet(path).select(*ARTICLE_COLUMNS)
    deleted = store.count() - kept.count()
    log_change(spark, "expire", deleted, as_of)
    return kept, deleted


EXPIRE_ARTICLES_SQL = f"""
SELECT id, url, source, keyword, title, published_date, excerpt, full_text, sentiment_score,
       sentiment_label, created_at, updated_at
FROM article_store
WHERE created_at IS NULL OR created_at >= {RUN_AS_OF_SQL} - INTERVAL {EXPIRY_DAYS} DAY
"""


def log_news_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the wire batch, then append its per-source run-log rows."""
    merge_wire_batch(spark, data_dir)
    counts = source_load_counts(spark, data_dir)
    rows = wh.news_run_rows(counts, NEWS_DAG, MANUAL_RUN_ID, RUN_AS_OF)
    return append_run_rows(spark, rows, "news_runs")


def append_run_rows(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append rows to a run log as a new partition; return them as written."""
    batch = new_run_id()
    root = table_root(spark, table) + "/log"
    rows.withColumn("log_batch", F.lit(batch)).write.mode("append").partitionBy("log_batch").parquet(root)
    return spark.read.parquet(root).filter(F.col("log_batch") == batch).drop("log_batch")


LOG_NEWS_RUN_SQL = f"""
SELECT '{NEWS_DAG}' AS dag_id, '{MANUAL_RUN_ID}' AS run_id, coalesce(source, 'unknown') AS source,
       CAST(articles_processed AS INTEGER) AS articles_processed,
       CAST(articles_inserted AS INTEGER) AS articles_inserted, 'completed' AS status,
       CAST(NULL AS VARCHAR) AS error_message, {RUN_AS_OF_SQL} AS started_at,
       {RUN_AS_OF_SQL} AS completed_at
FROM ({SOURCE_LOAD_COUNTS_SQL})
"""


# ---- stored articles --------------------------------------------------------

def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sen.lexicon_hits(Tables(spark, data_dir).article_store)


def _hits_sql(words, text: str) -> str:
    return " + ".join(f"CAST(contains({text}, '{w}') AS INTEGER)" for w in words)


_STORE_TEXT = "lower(coalesce(title, '') || ' ' || coalesce(full_text, ''))"
LEXICON_HITS_SQL = f"""
SELECT id, CAST({_hits_sql(fs.POSITIVE_WORDS, _STORE_TEXT)} AS INTEGER) AS positive_hits,
       CAST({_hits_sql(fs.NEGATIVE_WORDS, _STORE_TEXT)} AS INTEGER) AS negative_hits,
       CAST({_hits_sql(fs.NEUTRAL_WORDS, _STORE_TEXT)} AS INTEGER) AS neutral_hits
FROM article_store
"""


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sen.score_articles(Tables(spark, data_dir).article_store)


_STORE_SCORE = _score_sql("title", "full_text")
SCORE_ARTICLES_SQL = f"""
SELECT id, {_STORE_SCORE['score']} AS sentiment_score, {_STORE_SCORE['label']} AS sentiment_label,
       {_STORE_SCORE['confidence']} AS sentiment_confidence
FROM article_store
"""


def score_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sen.score_jitter(Tables(spark, data_dir).article_store, seed=JITTER_SEED)


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sen.sentiment_summary(score_articles(spark, data_dir))


SENTIMENT_SUMMARY_SQL = f"""
SELECT count(*) AS total_articles,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count,
       coalesce(round_even(avg(sentiment_score) * 1000, 0) / 1000, 0.0) AS average_score
FROM ({SCORE_ARTICLES_SQL})
"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Tables(spark, data_dir).article_store
    scored = sen.score_articles(store, keep=["source", "keyword"])
    return sen.sentiment_distribution(scored)


SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT coalesce(a.source, 'unknown') || '_' || coalesce(a.keyword, 'unknown') AS source_keyword,
       count(*) FILTER (WHERE s.sentiment_label = 'positive') AS positive,
       count(*) FILTER (WHERE s.sentiment_label = 'negative') AS negative,
       count(*) FILTER (WHERE s.sentiment_label = 'neutral') AS neutral
FROM article_store a JOIN ({SCORE_ARTICLES_SQL}) s USING (id)
GROUP BY 1
"""


def article_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.article_stats(Tables(spark, data_dir).article_store)


ARTICLE_STATS_SQL = """
SELECT source, keyword, sentiment_label, count(*) AS article_count,
       coalesce(avg(sentiment_score), 0.0) AS avg_sentiment
FROM article_store GROUP BY source, keyword, sentiment_label
"""


def article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.article_counts(Tables(spark, data_dir).article_store)


ARTICLE_COUNTS_SQL = """
SELECT source, sentiment_label, count(*) AS article_count,
       (SELECT count(*) FROM article_store) AS total_articles
FROM article_store GROUP BY source, sentiment_label
"""


def news_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.news_report_lines(article_stats(spark, data_dir))


NEWS_REPORT_LINES_SQL = f"""
SELECT coalesce(source, 'unknown') AS source, coalesce(keyword, 'unknown') AS keyword,
       coalesce(sentiment_label, 'unknown') AS sentiment_label,
       upper(coalesce(source, 'unknown')) || ':' AS source_header,
       '  ' || coalesce(keyword, 'unknown') || ':' AS keyword_header,
       '    ' || coalesce(sentiment_label, 'unknown') || ': ' || article_count || ' articles (avg: '
         || printf('%.3f', round_even(avg_sentiment * 1000, 0) / 1000) || ')' AS line
FROM ({ARTICLE_STATS_SQL})
"""


# ---- run history ------------------------------------------------------------

def latest_dag_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.latest_dag_run(Tables(spark, data_dir).dag_runs)


LATEST_DAG_RUN_SQL = """
SELECT dag_id, run_id, logical_ts, state, start_ts, end_ts FROM dag_runs
QUALIFY row_number() OVER (PARTITION BY dag_id
                           ORDER BY logical_ts DESC, start_ts DESC NULLS LAST, run_id DESC) = 1
"""


def same_day_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.same_day_success(Tables(spark, data_dir).dag_runs)


SAME_DAY_SUCCESS_SQL = """
WITH g AS (SELECT DISTINCT CAST(timezone('UTC', logical_ts) AS DATE) AS run_date
           FROM dag_runs WHERE dag_id = 'ratings_dag'),
n AS (SELECT CAST(timezone('UTC', logical_ts) AS DATE) AS run_date, count(*) AS c
      FROM dag_runs WHERE dag_id = 'news_dag' AND state = 'success' GROUP BY 1)
SELECT g.run_date, coalesce(n.c, 0) > 0 AS allowed, coalesce(n.c, 0) AS news_success_runs
FROM g LEFT JOIN n USING (run_date)
"""
