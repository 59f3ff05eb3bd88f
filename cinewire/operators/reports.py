"""Report queries over stored tables and analysis results.

Single-row reports combine global aggregates with a union followed by one
more global aggregate (see ``one_row``), never a cross join.  Means of
stored decimal columns are exact decimal means rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.functions.numeric import round_half_even
from cinewire.operators.ratings import one_row


def article_stats(articles: DataFrame) -> DataFrame:
    """Count and unrounded mean score per (source, keyword, label); a null
    mean becomes 0.0."""
    return articles.groupBy("source", "keyword", "sentiment_label").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.coalesce(F.avg("sentiment_score"), F.lit(0.0)).alias("avg_sentiment"))


def article_counts(articles: DataFrame) -> DataFrame:
    """Counts per (source, label), each row carrying the table total.

    The total is a window sum over the grouped counts: the window sees one
    row per group, not the table.
    """
    grouped = articles.groupBy("source", "sentiment_label").agg(
        F.count(F.lit(1)).alias("article_count"))
    return grouped.withColumn("total_articles", F.sum("article_count").over(Window.partitionBy()))


def _unknown(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("unknown"))


def report_line() -> Column:
    """'    <label>: <count> articles (avg: <mean to 3 places>)' of a stats row."""
    mean = round_half_even(F.col("avg_sentiment"), 3)
    return F.format_string("    %s: %d articles (avg: %.3f)", _unknown("sentiment_label"),
                           F.col("article_count"), mean)


def news_report_lines(stats: DataFrame) -> DataFrame:
    """Text lines of the news report, one per article_stats row."""
    line = report_line()
    return stats.select(
        _unknown("source").alias("source"), _unknown("keyword").alias("keyword"),
        _unknown("sentiment_label").alias("sentiment_label"),
        F.concat(F.upper(_unknown("source")), F.lit(":")).alias("source_header"),
        F.concat(F.lit("  "), _unknown("keyword"), F.lit(":")).alias("keyword_header"),
        line.alias("line"))


def nested_article_stats(stats: DataFrame) -> DataFrame:
    """The article stats as one nested value: source -> keyword -> label ->
    (count, avg_sentiment), null keys written 'unknown'.

    The input is the grouped stats (one row per source, keyword and label),
    so the nesting folds a report-sized table, never the article table.
    """
    leaf = F.struct(F.col("article_count").alias("count"), F.col("avg_sentiment"))
    by_keyword = stats.groupBy(_unknown("source").alias("source"), _unknown("keyword").alias("keyword")).agg(
        F.map_from_entries(F.collect_list(F.struct(_unknown("sentiment_label"), leaf))).alias("labels"))
    by_source = by_keyword.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("keyword", "labels"))).alias("keywords"))
    return by_source.agg(
        F.map_from_entries(F.collect_list(F.struct("source", "keywords"))).alias("stats"))


def latest_ratings_run(run_log: DataFrame) -> DataFrame:
    """The newest ratings run-log row (by created_at, then run_date); empty
    when the log is empty."""
    return run_log.orderBy(F.col("created_at").desc_nulls_last(),
                           F.col("run_date").desc_nulls_last()).limit(1)


def _decimal_summary(df: DataFrame, col: str, places: int, names: tuple[str, str, str, str]) -> DataFrame:
    count_name, avg_name, max_name, min_name = names
    agg = df.agg(F.count(F.lit(1)).alias(count_name), F.avg(col).alias("_avg"),
                 F.max(col).alias("_max"), F.min(col).alias("_min"))
    zero = F.lit(0.0)
    return agg.select(
        count_name,
        F.coalesce(F.bround("_avg", places).cast("double"), zero).alias(avg_name),
        F.coalesce(F.col("_max").cast("double"), zero).alias(max_name),
        F.coalesce(F.col("_min").cast("double"), zero).alias(min_name))


def stored_age_summary(stored_mean_age: DataFrame) -> DataFrame:
    """Rows, plain mean (2 places), max and min of stored mean ages."""
    return _decimal_summary(stored_mean_age, "mean_age", 2,
                            ("occupation_count", "avg_mean_age", "max_mean_age", "min_mean_age"))


def stored_movie_summary(stored_top_movies: DataFrame) -> DataFrame:
    """Rows, plain mean (3 places), max and min of stored movie means."""
    return _decimal_summary(stored_top_movies, "avg_rating", 3,
                            ("movie_count", "avg_rating", "max_rating", "min_rating"))


def stored_similarity_summary(stored_similar: DataFrame) -> DataFrame:
    """Rows, mean (4 places), max and min of stored similarity scores."""
    return _decimal_summary(stored_similar, "similarity_score", 4,
                            ("similar_count", "avg_similarity", "max_similarity", "min_similarity"))


def stored_genre_summary(stored_top_genres: DataFrame) -> DataFrame:
    """Distinct cohorts ('occupation-age_group'), occupations, bands and genres."""
    return stored_top_genres.agg(
        F.count_distinct(F.concat_ws("-", "occupation", "age_group")).alias("combination_count"),
        F.count_distinct("occupation").alias("occupation_count"),
        F.count_distinct("age_group").alias("age_group_count"),
        F.count_distinct("genre").alias("genre_count"))


def result_counts(mean_age: DataFrame, top_movies: DataFrame, top_genres: DataFrame,
                  cohort_lists: DataFrame, similar: DataFrame) -> DataFrame:
    """Row counts of the four analyses; total counts flattened genre rows."""
    row = one_row(
        mean_age.agg(F.count(F.lit(1)).alias("mean_age_count")),
        top_movies.agg(F.count(F.lit(1)).alias("top_movies_count")),
        cohort_lists.agg(F.count(F.lit(1)).alias("genre_combinations_count")),
        similar.agg(F.count(F.lit(1)).alias("similar_movies_count")),
        top_genres.agg(F.count(F.lit(1)).alias("_genre_rows")))
    total = (F.col("mean_age_count") + F.col("top_movies_count") + F.col("_genre_rows")
             + F.col("similar_movies_count"))
    return row.select("mean_age_count", "top_movies_count", "genre_combinations_count",
                      "similar_movies_count", total.alias("total_results"))


def analysis_summary(mean_age: DataFrame, top_movies: DataFrame, top_genres: DataFrame,
                     similar: DataFrame, target_movie: str) -> DataFrame:
    """One-row digest of the four analyses; values of empty results are null."""
    low, high = F.min("avg_rating"), F.max("avg_rating")
    rating_range = F.when(F.count(F.lit(1)) > 0, F.format_string("%.3f-%.3f", low, high))
    row = one_row(
        mean_age.agg(F.count(F.lit(1)).alias("total_occupations"),
                     F.min_by("occupation", "age_rank").alias("oldest_occupation"),
                     F.max_by("occupation", "age_rank").alias("youngest_occupation")),
        top_movies.agg(F.count(F.lit(1)).alias("total_qualified_movies"),
                       F.min_by("title", "rank").alias("highest_rated_movie"),
                       rating_range.alias("rating_range")),
        top_genres.agg(F.count_distinct("occupation").alias("unique_occupations"),
                       F.count_distinct("age_group").alias("unique_age_groups")),
        similar.agg(F.min_by("similarity_score", "similarity_rank").alias("highest_similarity"),
                    F.when(F.count(F.lit(1)) > 0, F.lit(target_movie)).alias("target_movie")))
    return row.select(
        "total_occupations", "oldest_occupation", "youngest_occupation",
        "total_qualified_movies", "highest_rated_movie", "rating_range",
        "unique_occupations", "unique_age_groups",
        "target_movie", "highest_similarity")
