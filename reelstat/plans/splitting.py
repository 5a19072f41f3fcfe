"""Preparation and splitting jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import split as S
from reelstat.operators.prepare import add_rating_year as with_rating_year
from reelstat.operators.prepare import enrich_ratings as enrich
from reelstat.plans.datasets import RatingData
from reelstat.sources.tables import RATING_COLUMNS, load_movies, load_ratings


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its catalogue title and genres (NULL when unknown)."""
    return enrich(load_ratings(spark, data_dir), load_movies(spark, data_dir))


def add_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with ``rated_at`` and its UTC ``year``."""
    return with_rating_year(load_ratings(spark, data_dir))


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its quartile ``stratum`` (exact quantiles)."""
    return S.rating_strata(load_ratings(spark, data_dir))


def approx_rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with a quartile ``stratum`` from approximate quantiles."""
    return S.approx_rating_strata(load_ratings(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with ``stratum`` and ``is_holdout`` (10% of each stratum)."""
    return RatingData(spark, data_dir).marked_ratings().select(*RATING_COLUMNS, "stratum", "is_holdout")


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ratings that are kept and those held out, from the written marks."""
    marked = RatingData(spark, data_dir).marked_ratings()
    return tuple(marked.where(F.col("is_holdout") == held).select(*RATING_COLUMNS) for held in (False, True))


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ratings whose user and movie both occur among the kept ratings."""
    train, hold = _sides(spark, data_dir)
    return S.keep_known_keys(hold, train)


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ratings that the known-keys filter removed."""
    train, hold = _sides(spark, data_dir)
    return S.removed_rows(hold, S.keep_known_keys(hold, train))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept ratings with the removed holdout rows appended back, and their titles and genres."""
    train, _ = _sides(spark, data_dir)
    return enrich(S.append_rows(train, removed_rows(spark, data_dir)), load_movies(spark, data_dir))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined ratings with ``split`` 'dev' or 'validation' (90/10, none lost)."""
    return RatingData(spark, data_dir).validation_split()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development rows with ``split`` 'train' or 'test' (80/20, cold test rows dropped)."""
    return RatingData(spark, data_dir).train_test_split()
