"""Validation of the rating log before modelling."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import on_half_star_scale

log = logging.getLogger(__name__)

# Default limits as fractions of all rows; exceeding one flags the run.
DEFAULT_LIMITS = {
    "n_repeat_rows": 0.01,
    "n_rerated_pairs": 0.02,
    "n_null_ts": 0.001,
    "n_unknown_movie": 0.005,
    "n_off_scale": 0.0,
}


class DataQualityError(ValueError):
    """Raised when a quality count exceeds its limit and failing is requested."""


def ratings_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row of counts: repeats, re-rated pairs, NULL times, unknown movies, off-scale.

    One scan of the rating log, then aggregates that shrink at every step:

    1. distinct rows with their multiplicity (``groupBy`` compares NULLs as
       equal, as ``distinct`` does); exact repeats of a row collapse in each
       task before the shuffle, so a row repeated a billion times moves once
       per task;
    2. per (user, movie) pair: rows, distinct versions, NULL times, off-scale;
    3. per movie: the pair counts summed, one partial row per task and movie,
       so a movie holding a third of the log is no hot key;
    4. the per-movie table meets the catalogue's movie ids (one row per movie
       on each side), and a global sum gives the report.
    """
    r = ratings.select("user_id", "movie_id", "rating", "ts")
    off_scale = (~F.coalesce(on_half_star_scale("rating"), F.lit(False))).cast("long")
    rows = r.groupBy("user_id", "movie_id", "rating", "ts").agg(F.count(F.lit(1)).alias("_c"))
    pairs = rows.groupBy("user_id", "movie_id").agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.col("ts").isNull().cast("long") * F.col("_c")).alias("_null_ts"),
        F.sum(off_scale * F.col("_c")).alias("_off_scale"),
    )
    per_movie = pairs.groupBy("movie_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_versions").alias("_distinct"),
        F.sum((F.col("_versions") >= 2).cast("long")).alias("_rerated"),
        F.sum("_null_ts").alias("_null_ts"),
        F.sum("_off_scale").alias("_off_scale"),
    )
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_movie.join(known, "movie_id", "left")

    def total(c) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return flagged.agg(
        total("_rows").alias("n_rows"),
        (total("_rows") - total("_distinct")).alias("n_repeat_rows"),
        total("_rerated").alias("n_rerated_pairs"),
        total("_null_ts").alias("n_null_ts"),
        total(F.when(F.col("_known").isNull(), F.col("_rows"))).alias("n_unknown_movie"),
        total("_off_scale").alias("n_off_scale"),
    )


def check_quality(
    report: DataFrame | Mapping[str, int],
    limits: Mapping[str, float] = DEFAULT_LIMITS,
    fail: bool = False,
) -> dict[str, float]:
    """Compare a report with limits (fractions of ``n_rows``).

    Returns the exceeded counts with their shares; logs a warning for each,
    and raises ``DataQualityError`` when ``fail`` is true.
    """
    row = report.first().asDict() if isinstance(report, DataFrame) else dict(report)
    n = max(1, int(row["n_rows"]))
    exceeded = {}
    for name, limit in limits.items():
        share = int(row[name]) / n
        if share > limit:
            exceeded[name] = share
            log.warning("rating log check %s: %.4f%% of rows exceeds %.4f%%", name, 100 * share, 100 * limit)
    if exceeded and fail:
        raise DataQualityError(f"rating log checks exceeded: {sorted(exceeded)}")
    return exceeded
