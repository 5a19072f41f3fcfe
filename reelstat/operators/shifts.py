"""When a movie's ratings shifted: the best division of its months into periods.

A movie has few months, and their counts and sums are all that a division's
squared error depends on. So each movie's months become one row, and dynamic
programming finds the division of lowest error plus a penalty per period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import rating_day

TIE_DECIMALS = 6


def period_starts(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where the periods start that have the lowest squared error plus ``penalty`` each.

    The arrays give each month's number, sum and sum of squares of ratings.
    Equal totals go to fewer periods, then to the earlier start at the first difference.
    """
    months = len(n)
    n, total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total, squares))
    cost, periods, after = np.zeros(months + 1), np.zeros(months + 1, dtype=int), np.zeros(months + 1, dtype=int)
    for start in range(months - 1, -1, -1):
        ends = np.arange(start + 1, months + 1)
        error = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (n[ends] - n[start])
        costs = error + penalty + cost[ends]
        best = np.lexsort((ends, periods[ends], np.round(costs, TIE_DECIMALS)))[0]
        cost[start], periods[start], after[start] = costs[best], periods[ends[best]] + 1, ends[best]
    starts = [0]
    while after[starts[-1]] < months:
        starts.append(int(after[starts[-1]]))
    return starts


def movie_rating_shifts(ratings: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``movie_id, period, first_month, last_month, n, mean_rating`` of every movie's periods.

    Ratings without a time are left out. Months without ratings belong to no period.
    """

    @F.arrow_udf("array<int>")
    def starts(months: pa.Array) -> pa.Array:
        lists = ([[m[k] for m in movie] for k in ("n", "total", "squares")] for movie in months.to_pylist())
        return pa.array([period_starts(*map(np.array, x), penalty) for x in lists], pa.list_(pa.int32()))

    month = F.trunc(rating_day("ts"), "month").alias("month")
    monthly = ratings.where("ts is not null").groupBy("movie_id", month).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") ** 2).alias("squares")
    )
    movies = monthly.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("month", "n", "total", "squares"))).alias("months"))
    found = movies.withColumn("starts", starts("months")).select("movie_id", "months", "starts", F.posexplode("starts").alias("at", "start"))
    end = F.coalesce(F.get("starts", F.col("at") + 1), F.size("months"))
    found = found.withColumn("own", F.slice("months", F.col("start") + 1, end - F.col("start")))

    n = F.aggregate("own", F.lit(0).cast("long"), lambda sum_, m: sum_ + m["n"])
    total = F.aggregate("own", F.lit(0.0), lambda sum_, m: sum_ + m["total"])
    return found.select(
        "movie_id",
        (F.col("at") + 1).alias("period"),
        F.element_at("own", 1)["month"].alias("first_month"),
        F.element_at("own", -1)["month"].alias("last_month"),
        n.alias("n"),
        (total / n).alias("mean_rating"),
    )
