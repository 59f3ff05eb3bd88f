"""Declared schemas of the input tables and a typed Parquet reader.

Reading through :func:`read_table` projects every table onto its declared
column list and types.  Casts that are no-ops disappear in Catalyst, so the
scan keeps column pruning and filter pushdown (``ReadSchema`` and
``PushedFilters`` in ``explain``) while downstream code can rely on types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Genre flag columns of the movies table, in file order.
GENRE_FLAGS = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy",
    "crime", "documentary", "drama", "fantasy", "film_noir", "horror",
    "musical", "mystery", "romance", "sci_fi", "thriller", "war", "western",
]

POST_TYPE = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["id", "slug", "title", "excerpt", "url", "updated_at", "visibility"]
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(),
                      T.DoubleType(), T.TimestampType(), T.DateType())

SCHEMAS: dict[str, T.StructType] = {
    "ratings": _schema(("seq", L), ("user_id", L), ("movie_id", L),
                       ("rating", I), ("rated_at", L)),
    "users": _schema(("user_id", L), ("age", I), ("gender", S),
                     ("occupation", S), ("zip_code", S)),
    "movies": _schema(("movie_id", L), ("title", S), ("release_date", S),
                      ("video_release_date", S), ("imdb_url", S),
                      *[(flag, I) for flag in GENRE_FLAGS]),
    "genres": _schema(("genre", S), ("genre_id", I)),
    "occupations": _schema(("occupation_id", I), ("occupation", S)),
    "feed_batches": _schema(("batch_id", L), ("fetched_at", TS), ("status", I),
                            ("posts", T.ArrayType(POST_TYPE))),
    "article_pages": _schema(("url", S), ("fetched_at", TS), ("status", I),
                             ("html", S)),
    "wire_articles": _schema(("line_no", L), ("source", S), ("keyword", S),
                             ("title", S), ("url", S), ("published_date", S),
                             ("excerpt", S), ("full_text", S)),
    "article_store": _schema(("id", L), ("source", S), ("keyword", S),
                             ("title", S), ("url", S), ("published_date", DT),
                             ("excerpt", S), ("full_text", S),
                             ("sentiment_score", D), ("sentiment_label", S),
                             ("created_at", TS), ("updated_at", TS)),
    "dag_runs": _schema(("run_id", S), ("dag_id", S), ("logical_ts", TS),
                        ("state", S), ("start_ts", TS), ("end_ts", TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    ``DataFrame.to`` matches columns by name (nested fields too), drops the
    rest and adds only the casts needed, all in one call; building one
    ``cast`` per column instead costs a JVM round trip per column, which adds
    up for wide tables read by every job.
    """
    return df.to(schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


class Tables:
    """Lazy accessors for the tables of one data folder.

    Each table is read once per instance: a job that uses a table several
    times lists its files once and sees one snapshot of them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.data_dir, name)
        setattr(self, name, df)
        return df
