"""Item-to-item similarity: Pearson correlation over co-raters.

For a target movie T and a candidate m, the pairs are, per user who rated
both, every combination of one of the user's T ratings with one of their m
ratings.  Instead of materialising those pairs, each (user, movie) is first
reduced to (count c, sum s, sum of squares q); a user then contributes

    pairs = cT*cm, sum x = sT*cm, sum y = sm*cT,
    sum x^2 = qT*cm, sum y^2 = qm*cT, sum xy = sT*sm

which the final aggregate adds up per (target, candidate).  The work is
linear in the ratings and duplicate rows cannot blow up a user's group.
Pearson r comes from those exact integer sums in decimal arithmetic:

    r = (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2))

evaluated as sign(cov) * sqrt(cov^2 / (var_x * var_y)) over the exact sums,
so two movies with the same correlation as a ratio get bit-identical scores
and the movie_id tie-break decides between them.

Targets travel as a grouping key, so one plan serves one or many targets.
The target list is a short parameter (one id, or the n most-rated).  A single
id is pushed to the scan as a filter, which leaves little to join.  Many
popular movies hold a good part of all ratings; those aren't read and shuffled
again but found among each user's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.functions.numeric import exact, mean_from_sums, round_half_even
from cinewire.operators.ratings import release_or_unknown


class TitleNotFound(LookupError):
    """No movie title contains the requested text."""


def title_matches(movies: DataFrame, text: str) -> DataFrame:
    """Movies whose lower-cased title contains ``text`` literally."""
    needle = F.lit(text.lower())
    return movies.filter(F.col("title").isNotNull() & (F.instr(F.lower("title"), needle) > 0))


def resolve_movie_title(movies: DataFrame, text: str) -> DataFrame:
    """The single matching movie with the smallest id; an error if none.

    Columns: movie_id, title, release_date.  At most one row reaches the
    driver, to check that a match exists.
    """
    match = (title_matches(movies, text).select("movie_id", "title", "release_date")
             .orderBy("movie_id").limit(1))
    if not match.take(1):
        raise TitleNotFound(f"no movie title contains {text!r}")
    return match


def resolve_target(movies: DataFrame, text: str):
    """(movie_id, title) of the target movie for ``text``; one row to the driver."""
    row = (title_matches(movies, text).select("movie_id", "title")
           .orderBy("movie_id").limit(1).first())
    if row is None:
        raise TitleNotFound(f"no movie title contains {text!r}")
    return row["movie_id"], row["title"]


def user_movie_moments(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, c, s, q) over non-null ratings."""
    rated = ratings.filter(F.col("rating").isNotNull())
    return rated.groupBy("user_id", "movie_id").agg(
        F.count("rating").alias("c"),
        F.sum("rating").alias("s"),
        F.sum(F.col("rating").cast("long") * F.col("rating")).alias("q"))


def pair_correlations(ratings: DataFrame, target_ids: list[int]) -> DataFrame:
    """Co-rater statistics of each target against every other movie.

    ``target_ids`` is a short list.
    Columns: target_movie_id, movie_id, cooccurrence_count, pair_count,
    correlation (null with fewer than two pairs, 0.0 with zero variance).
    """
    ids = sorted({int(t) for t in target_ids})
    moments = user_movie_moments(ratings)
    if len(ids) > 1:
        return moment_correlations(ids, moments)
    return moment_correlations(user_movie_moments(ratings.filter(F.col("movie_id").isin(ids))), moments)


def moment_correlations(targets: DataFrame | list[int], moments: DataFrame) -> DataFrame:
    """As :func:`pair_correlations`, from the moments of all movies.

    ``targets`` are the moments of the targets, or a short list of their ids;
    their moments are then found among each user's own, without a join.
    """
    as_target = [F.col("movie_id").alias("target_movie_id"),
                 F.col("c").alias("tc"), F.col("s").alias("ts"), F.col("q").alias("tq")]
    if isinstance(targets, DataFrame):
        paired = targets.select("user_id", *as_target).join(moments, "user_id")
    else:
        own_targets = F.collect_list(F.when(F.col("movie_id").isin(targets), F.struct(*as_target)))
        # Dealt out by user first, so that the shuffle carries no row twice.
        paired = (moments.where("user_id is not null").repartition("user_id")
                  .withColumn("targets", own_targets.over(Window.partitionBy("user_id")))
                  .select("movie_id", "c", "s", "q", F.inline("targets")))
    joined = paired.filter(F.col("movie_id") != F.col("target_movie_id"))
    per_pair = joined.groupBy("target_movie_id", "movie_id").agg(
        F.count(F.lit(1)).alias("cooccurrence_count"),
        F.sum(F.col("tc") * F.col("c")).alias("n"),
        F.sum(F.col("ts") * F.col("c")).alias("sx"),
        F.sum(F.col("s") * F.col("tc")).alias("sy"),
        F.sum(F.col("tq") * F.col("c")).alias("sxx"),
        F.sum(F.col("q") * F.col("tc")).alias("syy"),
        F.sum(F.col("ts") * F.col("s")).alias("sxy"))
    n, sx, sy = exact(F.col("n")), exact(F.col("sx")), exact(F.col("sy"))
    cov = n * exact(F.col("sxy")) - sx * sy
    var_x = n * exact(F.col("sxx")) - sx * sx
    var_y = n * exact(F.col("syy")) - sy * sy
    # r as sign(cov) * sqrt(cov^2 / (var_x * var_y)): movies whose ratios are
    # equal get the same double, so exact ties rank by movie_id as intended.
    cov_d, var_x_d, var_y_d = cov.cast("double"), var_x.cast("double"), var_y.cast("double")
    r = F.signum(cov_d) * F.sqrt((cov_d * cov_d) / (var_x_d * var_y_d))
    correlation = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
                   .when((var_x == 0) | (var_y == 0), F.lit(0.0))
                   .otherwise(r))
    return per_pair.select(
        "target_movie_id", "movie_id", "cooccurrence_count",
        F.col("n").alias("pair_count"), correlation.alias("correlation"))


def target_pair_correlation(ratings: DataFrame, target_movie_id: int) -> DataFrame:
    """Unthresholded co-rater statistics of one target against all movies."""
    return pair_correlations(ratings, [target_movie_id]).drop("target_movie_id")


def rank_similar(correlations: DataFrame, movies: DataFrame, similarity_threshold: float,
                 cooccurrence_threshold: int, top_n: int) -> DataFrame:
    """Threshold, rank per target by unrounded score, then attach details.

    The per-target top-n plans as a WindowGroupLimit; details join only the
    ranked rows.
    """
    scored = (correlations
              .filter((F.col("pair_count") >= 2)
                      & (F.col("cooccurrence_count") >= cooccurrence_threshold))
              .withColumn("score", (F.col("correlation") + F.lit(1.0)) / F.lit(2.0))
              .filter(F.col("score") >= similarity_threshold))
    w = Window.partitionBy("target_movie_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    ranked = scored.withColumn("similarity_rank", F.row_number().over(w)).filter(
        F.col("similarity_rank") <= top_n)
    details = movies.select("movie_id", "title", "release_date")
    return ranked.join(details, "movie_id").select(
        "target_movie_id", "similarity_rank", "movie_id", "title",
        round_half_even(F.col("score"), 4).alias("similarity_score"),
        "cooccurrence_count",
        round_half_even(F.col("correlation"), 4).alias("correlation"),
        release_or_unknown().alias("release_date"))


def similar_movies(ratings: DataFrame, movies: DataFrame, target_text: str,
                   similarity_threshold: float = 0.95, cooccurrence_threshold: int = 50,
                   top_n: int = 10) -> DataFrame:
    """Movies most correlated with the target named by ``target_text``.

    Columns: target_movie, similarity_rank, movie_id, title,
    similarity_score, cooccurrence_count, correlation, release_date.
    """
    target_id, target_title = resolve_target(movies, target_text)
    ranked = rank_similar(pair_correlations(ratings, [target_id]), movies,
                          similarity_threshold, cooccurrence_threshold, top_n)
    return ranked.select(F.lit(target_title).alias("target_movie"),
                         *[c for c in ranked.columns if c != "target_movie_id"])


def most_rated_movies(ratings: DataFrame, n: int) -> list[int]:
    """The ``n`` movie ids with most non-null ratings, ties by id.

    A top-n (TakeOrderedAndProject); only ``n`` ids reach the driver.
    """
    counts = ratings.filter(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("movie_id").asc()).limit(n)
    return [r["movie_id"] for r in top.select("movie_id").collect()]


def similar_movies_many_targets(ratings: DataFrame, movies: DataFrame, n_targets: int = 20,
                                similarity_threshold: float = 0.51,
                                cooccurrence_threshold: int = 3, top_n: int = 10) -> DataFrame:
    """The similar-movies search for the ``n_targets`` most-rated movies at once."""
    targets = most_rated_movies(ratings, n_targets)
    return rank_similar(pair_correlations(ratings, targets), movies,
                        similarity_threshold, cooccurrence_threshold, top_n)


def best_rated_movies(moments: DataFrame, min_ratings: int, n: int) -> list[int]:
    """The ``n`` movie ids with the best mean rating (3 places), ties by id, from moments.

    Movies with fewer than ``min_ratings`` ratings are left out.
    """
    sums = moments.groupBy("movie_id").agg(F.sum("c").alias("c"), F.sum("s").alias("s"))
    mean = round_half_even(mean_from_sums(F.col("s"), F.col("c")), 3)
    top = sums.filter(F.col("c") >= min_ratings).orderBy(mean.desc(), F.col("movie_id").asc()).limit(n)
    return [r["movie_id"] for r in top.select("movie_id").collect()]
