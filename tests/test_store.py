"""The bucketed store of current ratings: merges, untouched buckets, interrupted merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reelstat.plans.store import RatingStore
from reelstat.plans.workspace import Workspace
from reelstat.sources.tables import RATINGS_SCHEMA


@pytest.fixture()
def store(spark, scratch):
    log = spark.range(400).select(
        (F.col("id") % 50).alias("user_id"), F.floor(F.col("id") / 50).alias("movie_id"), F.lit(3.0).alias("rating"),
        F.when(F.col("id") % 9 > 0, F.lit(1000)).cast("long").alias("ts"),
    )
    made = RatingStore(Workspace(spark, f"file://{scratch}/ws"), "store", buckets=16)
    made.create(log.union(log))
    return made, log


def test_an_empty_log_takes_a_feed(spark, scratch):
    made = RatingStore(Workspace(spark, f"file://{scratch}/ws"), "store", buckets=4)
    made.create(spark.createDataFrame([], RATINGS_SCHEMA))
    assert made.read().count() == 0
    assert made.merge("feed", spark.createDataFrame([(1, 2, 3.0, None)], RATINGS_SCHEMA)).count() == 1
    assert made.read().count() == 1
