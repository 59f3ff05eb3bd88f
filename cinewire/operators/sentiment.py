"""Sentiment scoring of article tables and its summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.functions import sentiment as fs

LABELS = ["positive", "negative", "neutral"]


def lexicon_hits(articles: DataFrame, positive: Sequence[str] = fs.POSITIVE_WORDS,
                 negative: Sequence[str] = fs.NEGATIVE_WORDS,
                 neutral: Sequence[str] = fs.NEUTRAL_WORDS, key: str = "id") -> DataFrame:
    """Distinct listed words found in title + ' ' + full_text, per article."""
    staged = articles.select(key, fs.scoring_text("title", "full_text").alias("_text"))
    text = F.col("_text")
    return staged.select(
        key,
        fs.lexicon_hits(text, positive).alias("positive_hits"),
        fs.lexicon_hits(text, negative).alias("negative_hits"),
        fs.lexicon_hits(text, neutral).alias("neutral_hits"))


def score_articles(articles: DataFrame, positive: Sequence[str] = fs.POSITIVE_WORDS,
                   negative: Sequence[str] = fs.NEGATIVE_WORDS,
                   noise_seed: int | None = None, key: str = "id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Score, label and confidence of every article (title and body only).

    With ``noise_seed`` set, scores get repeatable noise keyed by ``key``.
    """
    noise_key = F.col(key).cast("string") if noise_seed is not None else None
    scored = fs.add_scores(articles.select(key, *keep, "title", "full_text"), "title", "full_text",
                           positive, negative, noise_seed=noise_seed, noise_key=noise_key)
    return scored.select(key, *keep, "sentiment_score", "sentiment_label", "sentiment_confidence")


def with_scores(articles: DataFrame, positive: Sequence[str] = fs.POSITIVE_WORDS,
                negative: Sequence[str] = fs.NEGATIVE_WORDS) -> DataFrame:
    """``articles`` plus sentiment_score, sentiment_label, sentiment_confidence."""
    return fs.add_scores(articles, "title", "full_text", positive, negative)


def score_jitter(articles: DataFrame, seed: int = 42, key: str = "id") -> DataFrame:
    """Scores with repeatable noise of up to 0.05, clamped to [0, 1].

    Columns: id, base_score (no noise), sentiment_score, sentiment_label,
    sentiment_confidence.  The same seed always gives the same scores; one
    pass over the articles computes both the base and the noisy score.
    """
    scored = fs.add_scores(articles.select(key, "title", "full_text"), "title", "full_text",
                           noise_seed=seed, noise_key=F.col(key).cast("string"), keep_base=True)
    return scored.select(key, "base_score", "sentiment_score", "sentiment_label",
                         "sentiment_confidence")


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """Total, count per label and mean score (3 places); zeros when empty.

    The mean is taken over scores as decimals, so it does not depend on
    how rows are partitioned.
    """
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_articles"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(f"{lab}_count") for lab in LABELS],
        F.avg(F.col("sentiment_score").cast("decimal(20,3)")).alias("_mean"))
    return agg.select(
        "total_articles", "positive_count", "negative_count", "neutral_count",
        F.coalesce(F.bround("_mean", 3).cast("double"), F.lit(0.0)).alias("average_score"))


def source_keyword(source: str = "source", keyword: str = "keyword"):
    return F.concat(F.coalesce(F.col(source), F.lit("unknown")), F.lit("_"),
                    F.coalesce(F.col(keyword), F.lit("unknown")))


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Zero-filled label counts per source_keyword."""
    return scored.groupBy(source_keyword().alias("source_keyword")).agg(
        *[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in LABELS])


def keyword_sentiment_trend(articles: DataFrame) -> DataFrame:
    """Daily and weekly mean sentiment of each keyword.

    One row per keyword and publication date.  ``week_mean`` covers the seven
    days that end on the date, ``prior_week_mean`` the seven before; every
    scored article weighs the same.  Articles without a date are left out.
    """
    days = articles.filter(F.col("published_date").isNotNull()).groupBy("keyword", "published_date").agg(
        F.count(F.lit(1)).alias("article_count"), F.avg("sentiment_score").alias("mean_score"),
        F.sum("sentiment_score").alias("_sum"), F.count("sentiment_score").alias("_n"))
    by_day = Window.partitionBy("keyword").orderBy(F.unix_date("published_date"))

    def mean(first: int, last: int):
        frame = by_day.rangeBetween(first, last)
        return F.try_divide(F.sum("_sum").over(frame), F.sum("_n").over(frame))

    return days.select("keyword", "published_date", "article_count", "mean_score",
                       mean(-6, 0).alias("week_mean"), mean(-13, -7).alias("prior_week_mean"))
