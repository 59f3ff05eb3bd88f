"""Who rates, for how long, and what they watch: retention and taste groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.sources.tables import GENRE_FLAGS


def rated_on(c: str = "rated_at") -> Column:
    """UTC date of epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.col(c) / 86400).cast("int"))


def _month(date: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Share of the users who began in a month that rate in each later month.

    Every rating row counts as activity.  Each month in which anyone began has a
    row for every month up to the latest one, active or not.  A user is
    reduced to the set of months they rated in, so one shuffle by user is enough.
    """
    months = ratings.groupBy("user_id").agg(F.collect_set(_month(rated_on())).alias("months"))
    active = (months.withColumn("began", F.array_min("months")).select("began", F.explode("months").alias("month"))
              .groupBy("began", "month").agg(F.count("*").alias("active_users")))
    latest = active.select(F.max("month").alias("latest"))
    grid = (active.filter(F.col("began") == F.col("month")).select("began", F.col("active_users").alias("cohort_size"))
            .join(F.broadcast(latest), F.col("began") <= F.col("latest"))  # one row
            .select("began", "cohort_size", F.explode(F.sequence("began", "latest")).alias("month")))
    users = F.coalesce("active_users", F.lit(0)).cast("long")
    return grid.join(active, ["began", "month"], "left").select(
        _first_day(F.col("began")).alias("cohort_month"), (F.col("month") - F.col("began")).cast("int").alias("months_later"),
        "cohort_size", users.alias("active_users"), (users / F.col("cohort_size")).alias("retention"))


def tastes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, the share of their ratings whose movie has each genre (user_id, taste).

    Null ratings and movies missing from ``movies`` don't count; repeats do.
    """
    rated = ratings.filter("rating IS NOT NULL").groupBy("user_id", "movie_id").agg(F.count("*").alias("n"))
    flags = movies.select("movie_id", *[(F.coalesce(flag, F.lit(0)) == 1).cast("long").alias(flag) for flag in GENRE_FLAGS])
    sums = rated.join(flags, "movie_id").groupBy("user_id").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(flag) * F.col("n")).alias(flag) for flag in GENRE_FLAGS])
    return sums.select("user_id", F.array(*[F.col(flag) / F.col("n") for flag in GENRE_FLAGS]).alias("taste"))


def _distances(taste: Column, centres: list[list[float]]) -> Column:
    """Squared distance of a taste to each centre."""
    points = F.from_json(F.lit(str(centres)), "array<array<double>>")
    return F.transform(points, lambda centre: F.aggregate(
        F.zip_with(taste, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x))


def taste_centres(different: DataFrame, k: int, seed: int = 1) -> list[list[float]]:
    """``k`` centres of the distinct tastes (taste, users), each nearest to some taste.

    Centres come from k-means.  One that is nobody's nearest is moved to the taste
    that lies farthest from its own centre, until every group has someone.
    With fewer than ``k`` tastes each is a centre.
    """
    few = [r["taste"] for r in different.select("taste").limit(k).collect()]
    if len(few) < k:
        return few
    model = KMeans(k=k, seed=seed, weightCol="users", featuresCol="point").fit(
        different.withColumn("point", array_to_vector("taste")))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centres += few[:k - len(centres)]
    while True:
        near = different.withColumn("far", _distances(F.col("taste"), centres))
        near = near.select("taste", F.array_min("far").alias("least"), F.array_position("far", F.array_min("far")).alias("group"))
        found = near.groupBy("group").agg(F.max_by("taste", "least").alias("taste"), F.max("least").alias("least")).collect()
        empty = sorted(set(range(1, k + 1)) - {r["group"] for r in found})
        if not empty:
            return centres
        centres[empty[0] - 1] = max(found, key=lambda r: r["least"])["taste"]


def taste_groups(users: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Put each user of :func:`tastes` in the group of the nearest centre, from 1."""
    far = _distances(F.col("taste"), centres) if centres else F.array(F.lit(0.0))
    return users.withColumn("far", far).select(
        "user_id", F.array_position("far", F.array_min("far")).cast("int").alias("taste_group"), "taste")


def taste_group_report(groups: DataFrame) -> DataFrame:
    """Size and mean share of each genre per group."""
    return groups.groupBy("taste_group").agg(
        F.count("*").alias("users"), *[F.avg(F.col("taste")[k]).alias(flag) for k, flag in enumerate(GENRE_FLAGS)])
