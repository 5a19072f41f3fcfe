"""Readers for ``::``-delimited text files, as the ratings data is published.

``read_ratings`` parses ``userId::movieId::rating::timestamp`` lines with the
same validation as the rating feed and drops invalid lines (use
``reelstat.sources.rating_feed`` to keep them). ``read_movies`` parses
``movieId::title::genres`` lines with no quoting: the CSV reader would merge
fields when a title starts with a double quote, so the text reader is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.movie_feed import parse_movie_lines
from reelstat.sources.rating_feed import parse_rating_lines


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line")
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, movie_id, rating, ts`` from ``::`` text; invalid lines dropped."""
    parsed = parse_rating_lines(_lines(spark, path))
    return parsed.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", "ts"
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """``movie_id, title, genres`` from ``::`` text; a bad id becomes NULL."""
    return parse_movie_lines(_lines(spark, path)).select("movie_id", "title", "genres")
