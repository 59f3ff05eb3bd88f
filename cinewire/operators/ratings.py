"""Ratings analyses: demographics, per-movie statistics, cohorts and genres.

Means and deviations are computed from exact integer sums (count, sum,
sum of squares), so results do not depend on partitioning and partial
aggregation stays map-side.  Joins against the user and movie dimensions
are left to the optimizer: it broadcasts a side whose estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges,
with adaptive execution splitting skewed partitions at run time.  Only
sides whose size is bounded by a parameter (top-n lists) are hinted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.functions.labels import GENRE_LABELS, age_group
from cinewire.functions.numeric import (mean_from_sums, round_half_even,
                                        sample_stddev_from_sums)
from cinewire.sources.tables import GENRE_FLAGS


def age_group_labels(users: DataFrame) -> DataFrame:
    """Every user with the age band used by the cohort analyses."""
    return users.select("user_id", "age", age_group("age").alias("age_group"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre flag set to 1: movie_id, title, genre."""
    long = movies.unpivot(["movie_id", "title"], GENRE_FLAGS, "flag", "value")
    labels = F.create_map(*[F.lit(x) for kv in GENRE_LABELS.items() for x in kv])
    return (long.filter(F.col("value") == 1)
            .select("movie_id", "title", labels[F.col("flag")].alias("genre")))


def mean_age_by_occupation(users: DataFrame) -> DataFrame:
    """Age statistics per occupation text, ranked by rounded mean age.

    Columns: occupation, mean_age, user_count, std_dev, min_age, max_age,
    age_rank.  ``user_count`` counts non-null ages; ``std_dev`` is 0.0 with
    fewer than two ages.
    """
    stats = (users.filter(F.col("occupation").isNotNull())
             .groupBy("occupation")
             .agg(F.count("age").alias("n"),
                  F.sum("age").alias("s"),
                  F.sum(F.col("age").cast("long") * F.col("age")).alias("q"),
                  F.min("age").alias("min_age"),
                  F.max("age").alias("max_age")))
    shaped = stats.select(
        "occupation",
        round_half_even(mean_from_sums(F.col("s"), F.col("n")), 2).alias("mean_age"),
        F.col("n").alias("user_count"),
        F.coalesce(round_half_even(sample_stddev_from_sums(F.col("n"), F.col("s"), F.col("q")), 2),
                   F.lit(0.0)).alias("std_dev"),
        "min_age", "max_age")
    # One row per occupation text: the ranking window sees an aggregate only.
    order = Window.orderBy(F.col("mean_age").desc_nulls_last(), F.col("occupation").asc())
    return shaped.withColumn("age_rank", F.row_number().over(order))


def rating_moments(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Count, sum and sum of squares of non-null ratings per ``keys``."""
    rated = ratings.filter(F.col("rating").isNotNull())
    return rated.groupBy(*keys).agg(
        F.count("rating").alias("n"),
        F.sum("rating").alias("s"),
        F.sum(F.col("rating").cast("long") * F.col("rating")).alias("q"))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Mean (3 places), count and sample deviation (3 places) per movie."""
    m = rating_moments(ratings, ["movie_id"])
    return m.select(
        "movie_id",
        round_half_even(mean_from_sums(F.col("s"), F.col("n")), 3).alias("avg_rating"),
        F.col("n").alias("rating_count"),
        round_half_even(sample_stddev_from_sums(F.col("n"), F.col("s"), F.col("q")), 3).alias("rating_std"))


def release_or_unknown(c: str = "release_date"):
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("Unknown")).otherwise(F.col(c))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int = 35,
                     top_n: int = 20) -> DataFrame:
    """The best-rated movies with at least ``min_ratings`` ratings.

    Ordered by rounded mean, then movie_id; ``rank`` is the position before
    details are attached, and a movie missing from ``movies`` drops out.
    The top-n is a TakeOrderedAndProject; titles join only the n winners.
    """
    stats = movie_rating_stats(ratings).filter(F.col("rating_count") >= min_ratings)
    top = stats.orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc()).limit(top_n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())))
    details = movies.select("movie_id", "title", "release_date")
    joined = details.join(F.broadcast(ranked), "movie_id")
    return joined.select(
        "rank", "movie_id", "title", "avg_rating", "rating_count",
        F.coalesce("rating_std", F.lit(0.0)).alias("rating_std"),
        release_or_unknown().alias("release_date"))


def cohort_sizes(users: DataFrame) -> DataFrame:
    """Users per (occupation, age_group), raters or not."""
    return (users.filter(F.col("occupation").isNotNull())
            .groupBy("occupation", age_group("age").alias("age_group"))
            .agg(F.count(F.lit(1)).alias("total_users")))


def cohort_genre_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating (3 places) and count per occupation, age band and genre.

    Ratings are first reduced to moments per (movie, cohort), which bounds
    the rows entering the many-to-many genre join by movies x cohorts
    instead of ratings x genres, and removes the hot-movie skew from it.
    """
    cohort_users = (users.filter(F.col("occupation").isNotNull())
                    .select("user_id", "occupation", age_group("age").alias("age_group")))
    rated = ratings.filter(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    per_movie = rating_moments(rated.join(cohort_users, "user_id"),
                               ["movie_id", "occupation", "age_group"])
    genres = movie_genres(movies).select("movie_id", "genre")
    per_genre = (per_movie.join(genres, "movie_id")
                 .groupBy("occupation", "age_group", "genre")
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    return per_genre.select(
        "occupation", "age_group", "genre",
        round_half_even(mean_from_sums(F.col("s"), F.col("n")), 3).alias("avg_rating"),
        F.col("n").alias("rating_count"))


def top_genres_by_cohort(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                         top_k: int = 3) -> DataFrame:
    """The ``top_k`` best-rated genres of each cohort, with cohort size.

    Ties on the rounded mean go to the genre name.  The per-cohort limit
    plans as a WindowGroupLimit, so only ``top_k`` rows per cohort and map
    partition cross the shuffle.
    """
    stats = cohort_genre_stats(ratings, users, movies)
    w = Window.partitionBy("occupation", "age_group").orderBy(
        F.col("avg_rating").desc(), F.col("genre").asc())
    ranked = stats.withColumn("genre_rank", F.row_number().over(w)).filter(F.col("genre_rank") <= top_k)
    sizes = cohort_sizes(users)
    return ranked.join(sizes, ["occupation", "age_group"], "left").select(
        "occupation", "age_group", "genre", "avg_rating", "rating_count", "genre_rank",
        F.coalesce("total_users", F.lit(0)).cast("long").alias("total_users"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating (3 places), rating count and distinct raters per genre.

    A rating counts once for each genre of its movie.  Ratings are reduced
    to moments per (movie, user) first, so the genre join sees at most one
    row per rated (movie, user) pair, and the raters count is exact.
    """
    per_pair = rating_moments(ratings, ["movie_id", "user_id"])
    genres = movie_genres(movies).select("movie_id", "genre")
    # Two-level grouping instead of a DISTINCT aggregate: (genre, user) first.
    per_user = per_pair.join(genres, "movie_id").groupBy("genre", "user_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"))
    per_genre = per_user.groupBy("genre").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("raters"))
    return per_genre.select(
        "genre",
        round_half_even(mean_from_sums(F.col("s"), F.col("n")), 3).alias("avg_rating"),
        F.col("n").alias("rating_count"), F.col("raters").alias("rater_count"))


def cohort_genre_lists(top_genres: DataFrame) -> DataFrame:
    """Per cohort, its kept genres as one list ordered by rank (1 to top_k)."""
    grouped = top_genres.groupBy("occupation", "age_group").agg(
        F.sort_array(F.collect_list(F.struct("genre_rank", "genre", "avg_rating", "rating_count"))).alias("entries"),
        F.max("total_users").alias("total_users"))
    items = F.transform("entries", lambda e: F.struct(
        e["genre"].alias("genre"), e["avg_rating"].alias("avg_rating"),
        e["rating_count"].alias("rating_count")))
    return grouped.select("occupation", "age_group", items.alias("top_genres"), "total_users")


def flatten_top_genres(cohort_lists: DataFrame, top_k: int = 3) -> DataFrame:
    """Rows of the first ``top_k`` list entries per cohort, ranked from 1."""
    exploded = cohort_lists.select(
        "occupation", "age_group", "total_users",
        F.posexplode(F.slice("top_genres", 1, top_k)).alias("pos", "g"))
    return exploded.select(
        "occupation", "age_group", F.col("g")["genre"].alias("genre"),
        F.col("g")["avg_rating"].alias("avg_rating"), F.col("g")["rating_count"].alias("rating_count"),
        (F.col("pos") + 1).cast("int").alias("genre_rank"), "total_users")


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row without a cross join.

    Each part is a global aggregate; their union carries nulls for the
    columns a part lacks, and a final global aggregate keeps the values.
    """
    columns: list[str] = []
    for p in parts:
        columns += [c for c in p.columns if c not in columns]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    return union.agg(*[F.max(c).alias(c) for c in columns])


def dataset_profile(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                    genres: DataFrame, occupations: DataFrame) -> DataFrame:
    """One-row profile: table sizes, distinct raters and movies, rating range,
    mean (2 places) and sparsity (4 places)."""
    r = ratings.agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n"))
    # Each distinct count is its own grouping (map-side deduplicated), which
    # avoids the row expansion of several DISTINCT aggregates in one.
    raters = ratings.select("user_id").filter(F.col("user_id").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("unique_raters"))
    rated = ratings.select("movie_id").filter(F.col("movie_id").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("unique_rated_movies"))
    return _profile(r, raters, rated, users, movies, genres, occupations)


def _profile(r: DataFrame, raters: DataFrame, rated: DataFrame, users: DataFrame, movies: DataFrame,
             genres: DataFrame, occupations: DataFrame) -> DataFrame:
    row = one_row(
        r, raters, rated,
        users.agg(F.count(F.lit(1)).alias("total_users")),
        movies.agg(F.count(F.lit(1)).alias("total_movies")),
        genres.agg(F.count(F.lit(1)).alias("total_genres")),
        occupations.agg(F.count(F.lit(1)).alias("total_occupations")))
    cells = F.col("total_users").cast("double") * F.col("total_movies").cast("double")
    return row.select(
        "total_ratings", "total_users", "total_movies", "total_genres", "total_occupations",
        "unique_raters", "unique_rated_movies", "min_rating", "max_rating",
        round_half_even(mean_from_sums(F.col("rating_sum"), F.col("rating_n")), 2).alias("mean_rating"),
        round_half_even(F.lit(1.0) - F.col("total_ratings").cast("double") / cells, 4).alias("sparsity"))


# Ids whose distinct values a load's profile keeps.
ID_KINDS = {"user": "user_id", "movie": "movie_id"}


def load_profile(ratings: DataFrame, load: str) -> DataFrame:
    """What one load of ratings adds to the data-set profile, in mergeable form.

    Sums and extremes in a row of kind ``sums``; the distinct users and movies as
    bitmaps, a row per 32,768 ids, so ids should be dense numbers.
    """
    parts = [ratings.agg(
        F.count("*").alias("total_ratings"), F.count("rating").alias("rating_n"), F.sum("rating").alias("rating_sum"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")).withColumn("kind", F.lit("sums"))]
    for kind, c in ID_KINDS.items():
        parts.append(ratings.filter(F.col(c).isNotNull()).groupBy(F.bitmap_bucket_number(c).alias("bucket"))
                     .agg(F.bitmap_construct_agg(F.bitmap_bit_position(c)).alias("ids")).withColumn("kind", F.lit(kind)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.withColumn("load", F.lit(load))


def profile_of_loads(loads: DataFrame, users: DataFrame, movies: DataFrame,
                     genres: DataFrame, occupations: DataFrame) -> DataFrame:
    """:func:`dataset_profile` from the :func:`load_profile` rows of all loads; just as exact."""
    def distinct(kind: str, name: str) -> DataFrame:
        merged = loads.filter(F.col("kind") == kind).groupBy("bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
        return merged.agg(F.coalesce(F.sum(F.bitmap_count("ids")), F.lit(0)).alias(name))

    sums = loads.filter("kind = 'sums'").agg(
        F.coalesce(F.sum("total_ratings"), F.lit(0)).alias("total_ratings"), F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"), F.sum("rating_sum").alias("rating_sum"), F.sum("rating_n").alias("rating_n"))
    return _profile(sums, distinct("user", "unique_raters"), distinct("movie", "unique_rated_movies"),
                    users, movies, genres, occupations)


def validate_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with the first failing check as ``reason`` (or null).

    Checks in order: null_rating, rating_out_of_range, unknown_user,
    unknown_movie.  Ids are unique in ``users`` and ``movies``, so both joins
    read their rows straight from the shuffle, which lets Spark split the
    partition of a movie that everyone rates.
    """
    known_users = users.select("user_id").withColumn("_user_known", F.lit(True))
    known_movies = movies.select("movie_id").withColumn("_movie_known", F.lit(True))
    checked = ratings.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")
    reason = (F.when(F.col("rating").isNull(), "null_rating")
              .when(~F.col("rating").between(1, 5), "rating_out_of_range")
              .when(F.col("_user_known").isNull(), "unknown_user")
              .when(F.col("_movie_known").isNull(), "unknown_movie"))
    return checked.select("seq", "user_id", "movie_id", "rating", "rated_at", reason.alias("reason"))
