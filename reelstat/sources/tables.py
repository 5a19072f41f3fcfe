"""Fixed-schema readers for the project's Parquet tables.

Each reader names its columns and types up front, so a scan never infers a
schema and only the selected columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]
JOINED_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log: ``user_id, movie_id, rating, ts``."""
    return _read(spark, table_path(data_dir, "ratings"), RATINGS_SCHEMA)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalogue: ``movie_id, title, genres``."""
    return _read(spark, table_path(data_dir, "movies"), MOVIES_SCHEMA)


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rating feed: ``file_name, line_no, line``."""
    return _read(spark, table_path(data_dir, "rating_lines"), LINES_SCHEMA)


def load_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue additions: ``file_name, line_no, line``."""
    return _read(spark, table_path(data_dir, "movie_lines"), LINES_SCHEMA)
