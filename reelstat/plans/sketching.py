"""Approximate summaries of the whole rating log, cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators.sketches import approx_distinct, approx_median, heavy_hitters
from reelstat.plans.datasets import RatingData
from reelstat.sources.tables import load_ratings


def approx_distinct_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and movies (HyperLogLog++, exact when small)."""
    return approx_distinct(
        load_ratings(spark, data_dir), ["user_id", "movie_id"], ["n_users", "n_movies"]
    )


def approx_popular_movies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ratings.

    The counts are written once, so the rating log is read once.
    """
    ws = RatingData(spark, data_dir).ws
    return heavy_hitters(load_ratings(spark, data_dir), "movie_id", share, materialize=ws.materializer("sketches"))


def approx_movie_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median rating of every movie."""
    return approx_median(load_ratings(spark, data_dir), "movie_id", "rating")
