"""Cheap, bounded-error summaries for very large rating logs.

* ``approx_distinct`` - HyperLogLog++ (``approx_count_distinct``), with an
  exact recount when the estimate shows the set is small.
* ``heavy_hitters`` - keys with many rows, by counts taken in each task first.
* ``approx_median`` - ``percentile_approx`` per key; its summaries are merged
  map-side, so a key holding a third of all rows is still one small buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Materialize = Callable[[DataFrame, str], DataFrame]


def approx_distinct(
    df: DataFrame,
    cols: Sequence[str],
    aliases: Sequence[str] | None = None,
    rsd: float = 0.01,
    exact_below: int = 1000,
) -> DataFrame:
    """Estimated distinct counts of ``cols`` in one row.

    A column whose estimate is below twice ``exact_below`` is recounted
    exactly: its distinct set is small, so the exact aggregate is cheap.
    """
    aliases = list(aliases or cols)
    est = df.agg(*[F.approx_count_distinct(c, rsd).alias(a) for c, a in zip(cols, aliases)]).first()
    values = {a: int(est[a]) for a in aliases}
    small = [(c, a) for c, a in zip(cols, aliases) if values[a] < 2 * exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(c).alias(a) for c, a in small]).first()
        for _, a in small:
            values[a] = int(exact[a])
    spark = df.sparkSession
    return spark.createDataFrame(
        [tuple(values[a] for a in aliases)], ", ".join(f"{a} bigint" for a in aliases)
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, materialize: Materialize | None = None) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts ``n_est``.

    Rows are counted in each task before the shuffle, so a key that holds a
    third of them costs no more than any other. The counts are exact, which is
    within any error allowed, and ``materialize`` may keep them, so that the
    rows are read once for the total and the result. Rows without a key count
    towards the total only.
    """
    counts = df.groupBy(F.col(key).cast("long").alias(key)).agg(F.count(F.lit(1)).alias("n_est"))
    if materialize is not None:
        counts = materialize(counts, f"row_counts_{key}")
    total = counts.agg(F.coalesce(F.sum("n_est"), F.lit(0))).first()[0]
    return counts.where(F.col(key).isNotNull() & (F.col("n_est") >= F.lit(share * total)))


def approx_median(
    df: DataFrame, key: str, value: str = "rating", relative_error: float = 0.001
) -> DataFrame:
    """``key, n, median_est``: exact counts and an approximate median per key."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), 0.5, accuracy).cast("double").alias("median_est"),
    )
