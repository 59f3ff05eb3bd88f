"""Feed posts and article batches: unpacking, versions, keywords, pages.

The feed arrives as landed payloads, one row per response, each holding an
array of posts.  Posts reappear across payloads, so the latest version of
each post is chosen with a ``max_by`` aggregate, which combines map-side
and cannot pile one hot post id into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.functions.numeric import round_half_even
from cinewire.functions.text import clean_text, parse_post_date, parse_post_instant

# Tracked keywords, in priority order, and picks per keyword.
DEFAULT_KEYWORDS = ["HDFC", "Tata Motors"]
DEFAULT_QUOTA = 5
FEED_SIZE = 10000

POST_FIELDS = ["id", "slug", "title", "excerpt", "url", "updated_at", "visibility"]


def unpack_feed_posts(feed: DataFrame) -> DataFrame:
    """One row per post element; null or empty arrays give no rows."""
    exploded = feed.select("batch_id", "fetched_at", F.posexplode("posts").alias("pos", "post"))
    return exploded.select(
        "batch_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("post")[f].alias(f) for f in POST_FIELDS])


def parse_post_time(feed: DataFrame, wire: DataFrame) -> DataFrame:
    """Each distinct non-null date string with its date and UTC instant."""
    raws = (unpack_feed_posts(feed).select(F.col("updated_at").alias("raw"))
            .unionByName(wire.select(F.col("published_date").alias("raw")))
            .filter(F.col("raw").isNotNull()).distinct())
    return raws.select("raw", parse_post_date("raw").alias("parsed_date"),
                       parse_post_instant("raw").alias("instant"))


def latest_post_versions(feed: DataFrame) -> DataFrame:
    """Per non-null post id, the version from the latest payload.

    Latest means greatest (fetched_at, batch_id, position).
    """
    posts = unpack_feed_posts(feed).filter(F.col("id").isNotNull())
    version = F.struct("fetched_at", "batch_id", "position")
    value = F.struct(*[c for c in POST_FIELDS if c != "id"], "batch_id")
    latest = posts.groupBy("id").agg(F.max_by(value, version).alias("v"))
    return latest.select("id", *[F.col("v")[c].alias(c) for c in POST_FIELDS if c != "id"],
                         F.col("v")["batch_id"].alias("batch_id"))


def latest_feed_posts(feed: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """The ``n`` most recently updated posts, newest first, ranked.

    Order: parsed update instant descending (nulls last), then id.  The
    limit plans as a TakeOrderedAndProject, so only ``n`` rows per map
    partition reach the final sort.
    """
    versions = latest_post_versions(feed).withColumn("_instant", parse_post_instant("updated_at"))
    order = [F.col("_instant").desc_nulls_last(), F.col("id").asc()]
    top = versions.orderBy(*order).limit(n)
    ranked = top.withColumn("post_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("post_rank", "id", "title", "excerpt", "url", "updated_at",
                         "visibility", "batch_id")


def keyword_hits(keywords: Sequence[str]) -> Column:
    """Array of the keywords that a post's title or excerpt holds, by priority.

    Case-insensitive plain substring test; null text counts as empty.  The
    keyword list is a literal array filtered per row, so no join is needed.
    """
    title = F.lower(F.coalesce("title", F.lit("")))
    excerpt = F.lower(F.coalesce("excerpt", F.lit("")))
    listed = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(i).alias("keyword_priority"))
                       for i, k in enumerate(keywords, start=1)])
    return F.filter(listed, lambda k: (F.instr(title, F.lower(k["keyword"])) > 0)
                    | (F.instr(excerpt, F.lower(k["keyword"])) > 0))


def keyword_match(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """One row per (post, keyword) where title or excerpt holds the keyword."""
    return posts.select("*", F.explode(keyword_hits(keywords)).alias("_k")).select(
        "*", F.col("_k")["keyword"].alias("keyword"),
        F.col("_k")["keyword_priority"].alias("keyword_priority")).drop("_k")


def with_first_keyword(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The posts that match any keyword, each with the first one it matches."""
    first = F.get(keyword_hits(keywords), F.lit(0))["keyword"]
    return posts.withColumn("keyword", first).filter(F.col("keyword").isNotNull())


def keyword_mentions_by_day(feed: DataFrame,
                            keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts mentioning each tracked keyword per day of their last update.

    Over the latest version of every post in the feed (not only the newest
    n); the day is the date written in ``updated_at`` (null when it does not
    parse).  Columns: keyword, keyword_priority, post_date, post_count.
    """
    posts = latest_post_versions(feed)
    matched = keyword_match(posts, keywords).withColumn("post_date", parse_post_date("updated_at"))
    return matched.groupBy("keyword", "keyword_priority", "post_date").agg(
        F.count(F.lit(1)).alias("post_count"))


def pick_posts(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
               quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Give each keyword its ``quota`` newest posts not taken by an earlier one.

    ``posts`` carries ``post_rank`` (1 = newest).  Earlier keywords take fewer
    than quota x keywords posts, so no keyword needs more candidates than
    that; the ranked limit trims them before the shuffle, and the picks are
    made in one pass over the few that are left, in priority order.
    Returns the picked posts with keyword, keyword_priority and pick_rank.
    """
    newest = Window.partitionBy("keyword_priority").orderBy("post_rank")
    candidates = (keyword_match(posts, keywords).withColumn("pick_rank", F.row_number().over(newest))
                  .filter(F.col("pick_rank") <= quota * len(keywords)))
    row = F.struct("keyword_priority", "pick_rank",
                   *[c for c in candidates.columns if c not in ("keyword_priority", "pick_rank")])

    def pick(picked: Column, post: Column) -> Column:
        same = F.size(F.filter(picked, lambda p: p["keyword_priority"] == post["keyword_priority"]))
        free = (same < quota) & ~F.exists(picked, lambda p: p["id"] == post["id"])
        return F.when(free, F.concat(picked, F.array(post.withField("pick_rank", same + 1)))).otherwise(picked)

    listed = candidates.agg(F.sort_array(F.collect_list(row)).alias("_c"))
    picks = listed.select(F.explode(F.aggregate("_c", F.slice("_c", 1, 0), pick)).alias("_p"))
    return picks.select(*[F.col("_p")[c].alias(c) for c in candidates.columns])


def keyword_quota(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                  quota: int = DEFAULT_QUOTA) -> DataFrame:
    """The picks of :func:`pick_posts`: keyword, pick_rank, id, title, url,
    updated_at."""
    return pick_posts(posts, keywords, quota).select(
        "keyword", "pick_rank", "id", "title", "url", "updated_at")


def best_pages(pages: DataFrame) -> DataFrame:
    """Per url, the latest successful crawl with a body.

    Ties on fetch time go to the longer, then the smaller html.  The rank
    filter plans as a WindowGroupLimit, so a url crawled many times keeps
    one row per map partition before the shuffle.
    """
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.length("html").desc(),
                                          F.col("html").asc())
    return (ok.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("url", "html"))


def with_pages(chosen: DataFrame, pages: DataFrame) -> DataFrame:
    """``chosen`` plus the html of each post's page ('' without a usable one).

    Both joins use the url, as the ranking of crawls does; small sides become
    broadcasts by their measured size.
    """
    wanted = chosen.select("url").filter(F.col("url").isNotNull()).distinct()
    best = best_pages(pages.join(wanted, "url", "left_semi"))
    return chosen.join(best, "url", "left").withColumn("html", F.coalesce("html", F.lit("")))


def attach_pages(chosen: DataFrame, pages: DataFrame) -> DataFrame:
    """Each chosen post with its page html: id, keyword, url, html."""
    return with_pages(chosen, pages).select("id", "keyword", "url", "html")


def project_wire_articles(wire: DataFrame) -> DataFrame:
    """Second-source rows in the common article form, text cleaned."""
    return wire.select(
        "line_no", "source", "keyword", clean_text("title").alias("title"), "url",
        parse_post_date("published_date").alias("published_date"),
        clean_text("excerpt").alias("excerpt"), clean_text("full_text").alias("full_text"))


# Article table rules: (reason, failing condition) in checking order.
SOURCE_MAX = 50
KEYWORD_MAX = 100


def reject_invalid_rows(batch: DataFrame) -> DataFrame:
    """Each batch row with the first rule it breaks (null when accepted).

    Checked on stored values: source not null and at most 50 characters,
    keyword not null and at most 100, title and url not null.
    """
    reason = (F.when(F.col("source").isNull(), "null_source")
              .when(F.length("source") > SOURCE_MAX, "source_too_long")
              .when(F.col("keyword").isNull(), "null_keyword")
              .when(F.length("keyword") > KEYWORD_MAX, "keyword_too_long")
              .when(F.col("title").isNull(), "null_title")
              .when(F.col("url").isNull(), "null_url"))
    return batch.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def source_load_counts(checked: DataFrame) -> DataFrame:
    """Rows processed and accepted per source (null source is its own group)."""
    return checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles_processed"),
        F.count_if("accepted").alias("articles_inserted"))


VERSIONED_FIELDS = ["title", "excerpt", "url", "visibility"]


def post_history(feed: DataFrame) -> DataFrame:
    """Every version of every feed post, with the time it was valid.

    A post's sightings are ordered by fetch time and batch; one that differs
    from the sighting before in title, excerpt, url or visibility starts the
    next version.  Of repeats within a payload the last position counts.  The
    current version has no ``valid_to``.
    """
    value = F.struct(*VERSIONED_FIELDS)
    seen = (unpack_feed_posts(feed).filter(F.col("id").isNotNull())
            .groupBy("id", "fetched_at", "batch_id").agg(F.max_by(value, "position").alias("_v")))
    order = Window.partitionBy("id").orderBy("fetched_at", "batch_id")
    edits = (seen.withColumn("_before", F.lag("_v").over(order))
             .filter(~F.col("_v").eqNullSafe(F.col("_before"))))
    return edits.select(
        "id", F.row_number().over(order).alias("version"), *[F.col("_v")[c].alias(c) for c in VERSIONED_FIELDS],
        "batch_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def pages_to_crawl(feed: DataFrame, pages: DataFrame,
                   keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Urls of posts on tracked keywords whose page must be fetched, and why.

    ``never_fetched``: no crawl of the url; ``failed``: none brought a page;
    ``stale``: the newest page is older than the post's last update.
    """
    posts = with_first_keyword(latest_post_versions(feed), keywords).filter(F.col("url") != "")
    wanted = posts.groupBy("url").agg(F.max(parse_post_instant("updated_at")).alias("_updated"))
    good = (F.col("status") == 200) & F.col("html").isNotNull()
    tried = pages.groupBy("url").agg(F.count(F.lit(1)).alias("_attempts"),
                                     F.max(F.when(good, F.col("fetched_at"))).alias("last_success_at"))
    reason = (F.when(F.col("_attempts").isNull(), "never_fetched").when(F.col("last_success_at").isNull(), "failed")
              .when(F.col("last_success_at") < F.col("_updated"), "stale"))
    return (wanted.join(tried, "url", "left").withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("url", "reason", F.coalesce("_attempts", F.lit(0)).alias("attempts"), "last_success_at"))


TERM = r"[\p{L}\p{M}\p{N}]+"


def rising_terms(feed: DataFrame, top_n: int = 20) -> DataFrame:
    """Per month, the words whose share of posts rose most against all months before.

    Words are runs of letters, marks and numbers of a post's title and excerpt,
    lower-cased; a post counts once per word, in the month (UTC) of its last
    update.  The first month has nothing to compare with and gives no rows.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_post_instant("updated_at")) / 86400).cast("int"))
    text = F.lower(F.concat_ws(" ", "title", "excerpt"))
    posts = latest_post_versions(feed).select(
        F.trunc(day, "month").alias("month"), F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))).alias("terms")
    ).filter("month IS NOT NULL")
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = posts.groupBy("month").agg(F.count("*").alias("posts")).withColumn("prior", F.sum("posts").over(earlier))
    of_term = Window.partitionBy("term").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    terms = (posts.select("month", F.explode("terms").alias("term")).groupBy("month", "term")
             .agg(F.count("*").alias("post_count"))
             .withColumn("before", F.coalesce(F.sum("post_count").over(of_term), F.lit(0))))
    share, prior_share = F.col("post_count") / F.col("posts"), F.col("before") / F.col("prior")
    risen = (terms.join(F.broadcast(months.filter("prior IS NOT NULL")), "month")  # a row per calendar month
             .select("month", "term", "post_count", share.alias("share"), prior_share.alias("prior_share"),
                     round_half_even(share - prior_share, 6).alias("rise")).filter("rise > 0"))
    order = Window.partitionBy("month").orderBy(F.desc("rise"), "term")
    return (risen.withColumn("term_rank", F.row_number().over(order)).filter(F.col("term_rank") <= top_n)
            .select("month", "term_rank", "term", "post_count", "share", "prior_share", "rise"))
