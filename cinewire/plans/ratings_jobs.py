"""Ratings jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs and returns
the result DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators import ratings as ops
from cinewire.operators import similarity as sim
from cinewire.session import new_run_id
from cinewire.sources.moment_table import add_load, read_moments
from cinewire.sources.tables import Tables

# Parameters the jobs run with.
MIN_RATINGS = 35
TOP_MOVIES = 20
TOP_GENRES = 3
SIMILARITY_TARGET_ID = 7
SIMILARITY_THRESHOLD = 0.51
COOCCURRENCE_THRESHOLD = 3
SIMILAR_TOP_N = 10


def age_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.age_group_labels(Tables(spark, data_dir).users)


def age_group_sql(age: str = "age") -> str:
    return (f"CASE WHEN {age} >= 45 THEN '45+' WHEN {age} >= 35 THEN '35-45' "
            f"WHEN {age} >= 25 THEN '25-35' WHEN {age} >= 20 THEN '20-25' ELSE 'Under 20' END")


AGE_GROUP_SQL = age_group_sql()

AGE_GROUP_LABELS_SQL = f"SELECT user_id, age, {AGE_GROUP_SQL} AS age_group FROM users"


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.movie_genres(Tables(spark, data_dir).movies)


MOVIE_GENRES_SQL = """
WITH long AS (
  UNPIVOT (SELECT movie_id, title, unknown, action, adventure, animation, childrens, comedy,
                  crime, documentary, drama, fantasy, film_noir, horror, musical, mystery,
                  romance, sci_fi, thriller, war, western FROM movies)
  ON unknown, action, adventure, animation, childrens, comedy, crime, documentary, drama,
     fantasy, film_noir, horror, musical, mystery, romance, sci_fi, thriller, war, western
  INTO NAME flag VALUE v)
SELECT movie_id, title,
  CASE flag WHEN 'unknown' THEN 'Unknown' WHEN 'action' THEN 'Action'
    WHEN 'adventure' THEN 'Adventure' WHEN 'animation' THEN 'Animation'
    WHEN 'childrens' THEN 'Children''s' WHEN 'comedy' THEN 'Comedy' WHEN 'crime' THEN 'Crime'
    WHEN 'documentary' THEN 'Documentary' WHEN 'drama' THEN 'Drama'
    WHEN 'fantasy' THEN 'Fantasy' WHEN 'film_noir' THEN 'Film-Noir' WHEN 'horror' THEN 'Horror'
    WHEN 'musical' THEN 'Musical' WHEN 'mystery' THEN 'Mystery' WHEN 'romance' THEN 'Romance'
    WHEN 'sci_fi' THEN 'Sci-Fi' WHEN 'thriller' THEN 'Thriller' WHEN 'war' THEN 'War'
    WHEN 'western' THEN 'Western' END AS genre
FROM long WHERE v = 1
"""


def mean_age_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_age_by_occupation(Tables(spark, data_dir).users)


MEAN_AGE_BY_OCCUPATION_SQL = """
WITH s AS (
  SELECT occupation,
         round_even(avg(age) * 100, 0) / 100 AS mean_age,
         count(age) AS user_count,
         coalesce(round_even(stddev_samp(age) * 100, 0) / 100, 0.0) AS std_dev,
         min(age) AS min_age, max(age) AS max_age
  FROM users WHERE occupation IS NOT NULL GROUP BY occupation)
SELECT *, CAST(row_number() OVER (ORDER BY mean_age DESC NULLS LAST, occupation) AS INTEGER) AS age_rank
FROM s
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.movie_rating_stats(Tables(spark, data_dir).ratings)


MOVIE_RATING_STATS_SQL = """
SELECT movie_id,
       round_even(avg(rating) * 1000, 0) / 1000 AS avg_rating,
       count(rating) AS rating_count,
       round_even(stddev_samp(rating) * 1000, 0) / 1000 AS rating_std
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.top_rated_movies(t.ratings, t.movies, MIN_RATINGS, TOP_MOVIES)


def top_rated_movies_sql(ratings: str = "ratings", min_ratings: int = MIN_RATINGS,
                         top_n: int = TOP_MOVIES) -> str:
    return f"""
WITH stats AS (
  SELECT movie_id, round_even(avg(rating) * 1000, 0) / 1000 AS avg_rating,
         count(rating) AS rating_count,
         round_even(stddev_samp(rating) * 1000, 0) / 1000 AS rating_std
  FROM {ratings} WHERE rating IS NOT NULL GROUP BY movie_id),
top AS (
  SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rk
  FROM stats WHERE rating_count >= {min_ratings} QUALIFY rk <= {top_n})
SELECT CAST(t.rk AS INTEGER) AS rank, t.movie_id, m.title, t.avg_rating, t.rating_count,
       coalesce(t.rating_std, 0.0) AS rating_std,
       CASE WHEN m.release_date IS NULL OR m.release_date = '' THEN 'Unknown'
            ELSE m.release_date END AS release_date
FROM top t JOIN movies m USING (movie_id)
"""


TOP_RATED_MOVIES_SQL = top_rated_movies_sql()


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_sizes(Tables(spark, data_dir).users)


COHORT_SIZES_SQL = f"""
SELECT occupation, {AGE_GROUP_SQL} AS age_group, count(*) AS total_users
FROM users WHERE occupation IS NOT NULL GROUP BY ALL
"""


def cohort_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.cohort_genre_stats(t.ratings, t.users, t.movies)


def cohort_genre_stats_sql(ratings: str = "ratings") -> str:
    return f"""
WITH mg AS ({MOVIE_GENRES_SQL}),
j AS (
  SELECT u.occupation, {age_group_sql('u.age')} AS age_group, mg.genre, r.rating
  FROM {ratings} r JOIN users u ON r.user_id = u.user_id
  JOIN mg ON r.movie_id = mg.movie_id
  WHERE u.occupation IS NOT NULL AND r.rating IS NOT NULL)
SELECT occupation, age_group, genre,
       round_even(avg(rating) * 1000, 0) / 1000 AS avg_rating, count(rating) AS rating_count
FROM j GROUP BY occupation, age_group, genre
"""


COHORT_GENRE_STATS_SQL = cohort_genre_stats_sql()


def top_genres_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.top_genres_by_cohort(t.ratings, t.users, t.movies, TOP_GENRES)


def top_genres_by_cohort_sql(ratings: str = "ratings") -> str:
    return f"""
WITH stats AS ({cohort_genre_stats_sql(ratings)}),
sizes AS ({COHORT_SIZES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY occupation, age_group
                               ORDER BY avg_rating DESC, genre) AS genre_rank
  FROM stats QUALIFY genre_rank <= {TOP_GENRES})
SELECT r.occupation, r.age_group, r.genre, r.avg_rating, r.rating_count,
       CAST(r.genre_rank AS INTEGER) AS genre_rank, coalesce(s.total_users, 0) AS total_users
FROM ranked r LEFT JOIN sizes s USING (occupation, age_group)
"""


TOP_GENRES_BY_COHORT_SQL = top_genres_by_cohort_sql()


def cohort_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_genre_lists(top_genres_by_cohort(spark, data_dir))


COHORT_GENRE_LISTS_SQL = f"""
WITH top AS ({TOP_GENRES_BY_COHORT_SQL})
SELECT occupation, age_group,
       list({{'genre': genre, 'avg_rating': avg_rating, 'rating_count': rating_count}}
            ORDER BY genre_rank) AS top_genres,
       max(total_users) AS total_users
FROM top GROUP BY occupation, age_group
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.genre_rating_stats(t.ratings, t.movies)


GENRE_RATING_STATS_SQL = f"""
WITH mg AS ({MOVIE_GENRES_SQL})
SELECT mg.genre, round_even(avg(r.rating) * 1000, 0) / 1000 AS avg_rating,
       count(r.rating) AS rating_count, count(DISTINCT r.user_id) AS rater_count
FROM ratings r JOIN mg ON r.movie_id = mg.movie_id
WHERE r.rating IS NOT NULL GROUP BY mg.genre
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.dataset_profile(t.ratings, t.users, t.movies, t.genres, t.occupations)


DATASET_PROFILE_SQL = """
WITH r AS (
  SELECT count(*) AS total_ratings, count(DISTINCT user_id) AS unique_raters,
         count(DISTINCT movie_id) AS unique_rated_movies,
         min(rating) AS min_rating, max(rating) AS max_rating,
         round_even(avg(rating) * 100, 0) / 100 AS mean_rating FROM ratings),
c AS (
  SELECT (SELECT count(*) FROM users) AS total_users,
         (SELECT count(*) FROM movies) AS total_movies,
         (SELECT count(*) FROM genres) AS total_genres,
         (SELECT count(*) FROM occupations) AS total_occupations)
SELECT r.total_ratings, c.total_users, c.total_movies, c.total_genres, c.total_occupations,
       r.unique_raters, r.unique_rated_movies, r.min_rating, r.max_rating, r.mean_rating,
       round_even((1 - r.total_ratings / (c.total_users::DOUBLE * c.total_movies)) * 10000, 0) / 10000
         AS sparsity
FROM r, c
"""


def validate_ratings_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row with its first failing check (no writes)."""
    t = Tables(spark, data_dir)
    return ops.validate_ratings(t.ratings, t.users, t.movies)


VALIDATE_RATINGS_SQL = """
SELECT r.seq, r.user_id, r.movie_id, r.rating, r.rated_at,
  CASE WHEN r.rating IS NULL THEN 'null_rating'
       WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
       WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) THEN 'unknown_user'
       WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id) THEN 'unknown_movie'
  END AS reason
FROM ratings r
"""


def target_title(spark: SparkSession, data_dir: str, movie_id: int = SIMILARITY_TARGET_ID) -> str:
    """The stored title of ``movie_id``, used as the similarity search text."""
    row = Tables(spark, data_dir).movies.filter(F.col("movie_id") == movie_id).select("title").first()
    if row is None or row["title"] is None:
        raise sim.TitleNotFound(f"movie {movie_id} has no title")
    return row["title"]


def resolve_movie_title(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sim.resolve_movie_title(t.movies, target_title(spark, data_dir))


RESOLVE_MOVIE_TITLE_SQL = f"""
WITH t AS (SELECT title AS needle FROM movies WHERE movie_id = {SIMILARITY_TARGET_ID})
SELECT m.movie_id, m.title, m.release_date
FROM movies m, t
WHERE m.title IS NOT NULL AND contains(lower(m.title), lower(t.needle))
ORDER BY m.movie_id LIMIT 1
"""


def target_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.target_pair_correlation(Tables(spark, data_dir).ratings, SIMILARITY_TARGET_ID)


def _pair_sql(ratings: str, target_filter: str) -> str:
    # Pairs materialised explicitly: an independent statement of the job.  Pearson r
    # from exact sums, so equal ratios tie exactly as in the job.
    return f"""
WITH r AS (SELECT user_id, movie_id, rating FROM {ratings} WHERE rating IS NOT NULL),
t AS (SELECT user_id, movie_id AS target_movie_id, rating AS x FROM r WHERE {target_filter}),
p AS (SELECT t.target_movie_id, r.movie_id, t.user_id, t.x, r.rating AS y
      FROM t JOIN r ON r.user_id = t.user_id AND r.movie_id <> t.target_movie_id),
g AS (SELECT target_movie_id, movie_id, count(DISTINCT user_id) AS cooccurrence_count,
             count(*) AS pair_count,
             count(*)::HUGEINT * sum(x::HUGEINT * y) - sum(x)::HUGEINT * sum(y) AS cov,
             count(*)::HUGEINT * sum(x::HUGEINT * x) - sum(x)::HUGEINT * sum(x) AS vx,
             count(*)::HUGEINT * sum(y::HUGEINT * y) - sum(y)::HUGEINT * sum(y) AS vy
      FROM p GROUP BY target_movie_id, movie_id)
SELECT target_movie_id, movie_id, cooccurrence_count, pair_count,
       CASE WHEN pair_count < 2 THEN NULL
            WHEN vx = 0 OR vy = 0 THEN 0.0
            ELSE sign(cov::DOUBLE) * sqrt((cov::DOUBLE * cov::DOUBLE) / (vx::DOUBLE * vy::DOUBLE))
       END AS correlation
FROM g
"""


TARGET_PAIR_CORRELATION_SQL = f"""
SELECT movie_id, cooccurrence_count, pair_count, correlation
FROM ({_pair_sql('ratings', f'movie_id = {SIMILARITY_TARGET_ID}')})
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sim.similar_movies(t.ratings, t.movies, target_title(spark, data_dir),
                              SIMILARITY_THRESHOLD, COOCCURRENCE_THRESHOLD, SIMILAR_TOP_N)


def _ranked_similar_sql(pairs: str) -> str:
    return f"""
WITH c AS ({pairs}),
s AS (SELECT *, (correlation + 1) / 2 AS score FROM c
      WHERE pair_count >= 2 AND cooccurrence_count >= {COOCCURRENCE_THRESHOLD}
        AND (correlation + 1) / 2 >= {SIMILARITY_THRESHOLD}),
k AS (SELECT *, row_number() OVER (PARTITION BY target_movie_id ORDER BY score DESC, movie_id) AS rk
      FROM s QUALIFY rk <= {SIMILAR_TOP_N})
SELECT k.target_movie_id, CAST(k.rk AS INTEGER) AS similarity_rank, k.movie_id, m.title,
       round_even(k.score * 10000, 0) / 10000 AS similarity_score, k.cooccurrence_count,
       round_even(k.correlation * 10000, 0) / 10000 AS correlation,
       CASE WHEN m.release_date IS NULL OR m.release_date = '' THEN 'Unknown'
            ELSE m.release_date END AS release_date
FROM k JOIN movies m ON m.movie_id = k.movie_id
"""


def similar_movies_sql(ratings: str = "ratings") -> str:
    target = f"""movie_id = (SELECT min(m.movie_id) FROM movies m, movies t
        WHERE t.movie_id = {SIMILARITY_TARGET_ID} AND m.title IS NOT NULL
          AND contains(lower(m.title), lower(t.title)))"""
    return f"""
WITH ranked AS ({_ranked_similar_sql(_pair_sql(ratings, target))})
SELECT (SELECT title FROM movies WHERE movie_id = ranked.target_movie_id) AS target_movie,
       similarity_rank, movie_id, title, similarity_score, cooccurrence_count, correlation,
       release_date
FROM ranked
"""


SIMILAR_MOVIES_SQL = similar_movies_sql()


def similar_movies_many_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sim.similar_movies_many_targets(t.ratings, t.movies, 20, SIMILARITY_THRESHOLD,
                                           COOCCURRENCE_THRESHOLD, SIMILAR_TOP_N)


SIMILAR_MOVIES_MANY_TARGETS_SQL = _ranked_similar_sql(_pair_sql("ratings", """movie_id IN (
    SELECT movie_id FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
    ORDER BY count(*) DESC, movie_id LIMIT 20)"""))


def similar_to_top_rated(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Similar movies for each of the best-rated movies, from ratings kept in buckets of users.

    ``table`` names the catalog table that earlier loads filled; without it, the
    ratings of ``data_dir`` become a new one.  Both the best-rated movies and
    their correlations come from it, and the ratings aren't shuffled again.
    """
    t = Tables(spark, data_dir)
    if table is None:
        table = "user_movie_moments_" + new_run_id().replace("-", "_").lower()
        add_load(spark, t.ratings, table)
    moments = read_moments(spark, table)
    best = sim.best_rated_movies(moments, MIN_RATINGS, TOP_MOVIES)
    pairs = sim.moment_correlations(moments.filter(F.col("movie_id").isin(best)), moments)
    return sim.rank_similar(pairs, t.movies, SIMILARITY_THRESHOLD, COOCCURRENCE_THRESHOLD, SIMILAR_TOP_N)


SIMILAR_TO_TOP_RATED_SQL = _ranked_similar_sql(_pair_sql("ratings", f"""movie_id IN (
    SELECT movie_id FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= {MIN_RATINGS}
    ORDER BY round_even(avg(rating) * 1000, 0) DESC, movie_id LIMIT {TOP_MOVIES})"""))
