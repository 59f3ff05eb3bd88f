"""Make up for what earlier runs missed: past top lists, lost or outdated articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.functions.numeric import mean_from_sums, round_half_even, sample_stddev_from_sums
from cinewire.functions.text import clean_text, parse_post_instant
from cinewire.operators import articles as art
from cinewire.operators.audience import rated_on
from cinewire.operators.ratings import rating_moments, release_or_unknown


def past_top_movies(ratings: DataFrame, movies: DataFrame, days: DataFrame, min_ratings: int = 35,
                    top_n: int = 20) -> DataFrame:
    """The top-movies list of each ``run_date`` of ``days``, as a run on that day gave it.

    Ratings up to the end of a day (UTC) count.  They are added up once per movie
    and day; running sums then give every day's state, so the cost doesn't grow
    with ratings times days.
    """
    # A calendar: one row per day at most.
    order = Window.orderBy("run_date")
    due = days.select("run_date").distinct().select(
        "run_date", F.row_number().over(order).alias("day"), F.lag("run_date").over(order).alias("before"))
    span = due.agg(F.min("run_date"), F.max("day")).first()
    first, last = span[0], span[1] or 0
    since = F.coalesce(F.date_add("before", 1), "run_date")
    calendar = due.select("day", F.explode(F.sequence(since, "run_date")).alias("date"))

    daily = rating_moments(ratings.withColumn("date", F.greatest(rated_on(), F.lit(first).cast("date"))), ["movie_id", "date"])
    changes = daily.join(calendar, "date").groupBy("movie_id", "day").agg(*[F.sum(c).alias(c) for c in "nsq"])
    so_far = Window.partitionBy("movie_id").orderBy("day")
    until = F.coalesce(F.lead("day").over(so_far) - 1, F.lit(last))
    states = (changes.select("movie_id", "day", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in "nsq"])
              .filter(F.col("n") >= min_ratings)
              .select("movie_id", F.explode(F.sequence("day", "until")).alias("day"), "n", "s", "q"))
    stats = states.select(
        "day", "movie_id", round_half_even(mean_from_sums(F.col("s"), F.col("n")), 3).alias("avg_rating"),
        F.col("n").alias("rating_count"),
        F.coalesce(round_half_even(sample_stddev_from_sums(F.col("n"), F.col("s"), F.col("q")), 3), F.lit(0.0)).alias("rating_std"))
    best = Window.partitionBy("day").orderBy(F.col("avg_rating").desc(), "movie_id")
    top = stats.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_n)
    return (top.join(due.select("day", "run_date"), "day").join(movies.select("movie_id", "title", "release_date"), "movie_id")
            .select("run_date", "rank", "movie_id", "title", "avg_rating", "rating_count", "rating_std",
                    release_or_unknown().alias("release_date")))


def feed_archive_gaps(feed: DataFrame, store: DataFrame,
                      keywords: Sequence[str] = art.DEFAULT_KEYWORDS) -> DataFrame:
    """Urls of posts on tracked keywords, compared with the article archive.

    ``missing``: no article has the url; ``outdated``: the titles differ once
    cleaned; else ``current``.  Of several posts with a url the last updated
    counts, of several articles the one with the greatest id.  A post without a
    title is never outdated.
    """
    posts = art.with_first_keyword(art.latest_post_versions(feed), keywords).filter(F.col("url") != "")
    newest = posts.groupBy("url").agg(
        F.max_by("title", F.struct(parse_post_instant("updated_at"), "id")).alias("post_title"))
    stored = store.groupBy("url").agg(F.max_by("title", "id").alias("stored_title"), F.lit(True).alias("known"))
    differs = F.col("post_title").isNotNull() & (clean_text("post_title") != clean_text("stored_title"))
    state = F.when(F.col("known").isNull(), "missing").when(differs, "outdated").otherwise("current")
    return newest.join(stored, "url", "left").select("url", state.alias("state"), "post_title", "stored_title")
