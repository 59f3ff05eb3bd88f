"""One news batch: feed posts and second-source rows to a scored article batch.

Every post of the feed that mentions a tracked keyword takes part.  The batch
order decides which row of a repeated url supplies descriptive columns (the
first) and which supplies the score (the last): feed posts come first, newest
first, followed by second-source rows by line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.functions.text import clean_text, parse_post_date, parse_post_instant
from cinewire.operators import articles as art
from cinewire.operators import extract as ext
from cinewire.operators import sentiment as sen
from cinewire.operators import warehouse as wh
from cinewire.operators.positions import with_global_position
from cinewire.session import run_path
from cinewire.sources.table_store import TableStore

FEED_SOURCE = "feed"
ARTICLE_FIELDS = ["source", "keyword", "title", "url", "published_date", "excerpt", "full_text"]
TEXT_FIELDS = ["title", "excerpt", "full_text"]


def ordered_posts(feed: DataFrame, keywords: Sequence[str] = art.DEFAULT_KEYWORDS) -> DataFrame:
    """The latest version of all posts that match a keyword, newest first in
    ``batch_order``.  A post belongs to the first keyword it matches."""
    posts = art.with_first_keyword(art.latest_post_versions(feed), keywords)
    age = F.coalesce(-F.unix_micros(parse_post_instant("updated_at")), F.lit((1 << 63) - 1))
    return with_global_position(posts.withColumn("_age", age), ["_age", "id"], "batch_order")


def feed_articles(feed: DataFrame, pages: DataFrame, keywords: Sequence[str] = art.DEFAULT_KEYWORDS,
                  source: str = FEED_SOURCE) -> DataFrame:
    """Articles for all posts that match a keyword.

    Text is as landed; bodies are extracted from the crawled pages.
    """
    return post_articles(ordered_posts(feed, keywords), pages, source)


def scored_posts(feed: DataFrame, pages: DataFrame, keywords: Sequence[str] = art.DEFAULT_KEYWORDS) -> DataFrame:
    """Cleaned and scored articles for all posts that match a keyword, with their ``id``.

    No rule is checked: a missing title becomes an empty one.
    """
    articles = post_articles(ordered_posts(feed, keywords), pages, FEED_SOURCE, ["id"])
    return sen.with_scores(articles.withColumns({c: clean_text(c) for c in TEXT_FIELDS}))


def post_articles(posts: DataFrame, pages: DataFrame, source: str = FEED_SOURCE,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Posts with a keyword and ``batch_order`` in article form, with their pages' text
    and the post columns to ``keep``."""
    return _in_article_form(art.with_pages(posts, pages), ext.body_text("html")["text"], source, keep)


def _in_article_form(posts: DataFrame, body: Column, source: str, keep: Sequence[str] = ()) -> DataFrame:
    return posts.select(
        F.lit(source).alias("source"), "keyword", "title", "url",
        parse_post_date("updated_at").alias("published_date"), "excerpt", body.alias("full_text"), "batch_order", *keep)


def post_articles_with_known_texts(posts: DataFrame, pages: DataFrame, tables: TableStore,
                                   source: str = FEED_SOURCE) -> DataFrame:
    """As :func:`post_articles`, but only pages that ``tables`` doesn't know are parsed.

    Their texts are kept there under a hash of the page.
    """
    with_page = art.with_pages(posts, pages).withColumn("page", F.md5("html"))
    fresh = (with_page.select("page", "html").join(tables.read(wh.PAGE_TEXTS).select("page"), "page", "left_anti")
             .dropDuplicates(["page"]).select("page", ext.body_text("html")["text"].alias("text")))
    path = run_path(tables.spark, "parsed_pages")
    fresh.write.parquet(path)
    parsed = tables.spark.read.parquet(path)
    if not parsed.isEmpty():
        tables.merge(wh.PAGE_TEXTS, parsed, lambda stored, rows, _: stored.unionByName(rows))
    return _in_article_form(with_page.drop("html").join(tables.read(wh.PAGE_TEXTS), "page", "left"), F.col("text"), source)


def wire_articles(wire: DataFrame, offset: int) -> DataFrame:
    """Second-source rows in article form, text as landed, ordered after ``offset``."""
    return wire.withColumn("published_date", parse_post_date("published_date")).select(
        *ARTICLE_FIELDS, (F.lit(offset) + F.col("line_no")).cast("long").alias("batch_order"))


def scored_batch(parts: Sequence[DataFrame]) -> DataFrame:
    """Union the parts, mark rule breaks, then clean and score every article.

    Rules are checked first: cleaning turns a missing title into an empty one.
    """
    batch = parts[0]
    for p in parts[1:]:
        batch = batch.unionByName(p)
    checked = art.reject_invalid_rows(batch)
    return sen.with_scores(checked.withColumns({c: clean_text(c) for c in TEXT_FIELDS}))
