"""How certain movie effects and rankings are, by redrawing the ratings.

A redraw picks as many ratings as there are, with replacement. Each rating is
then picked about a Poisson(1) number of times, and ``count`` equal ratings of a
movie together a Poisson(``count``) number. So redraws need only the number of
each star rating by movie, and movies can be redrawn in separate tasks. The
draws are seeded by movie, so they don't depend on order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.effects import Materialize
from reelstat.operators.ranking import TIE_DECIMALS

SEED = 1
MOVIES_AT_ONCE = 256


def _redraws(batches: Iterator[pa.RecordBatch], redraws: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Movie ids, and the number and sum of each movie's ratings in every redraw, some movies at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, MOVIES_AT_ONCE):
            movies = batch.slice(start, MOVIES_AT_ONCE).to_pylist()
            n, total = np.zeros((2, len(movies), redraws))
            for i, movie in enumerate(movies):
                stars = np.array([[s["rating"], s["count"]] for s in movie["stars"]])
                rng = np.random.default_rng([SEED, movie["movie_id"] % (1 << 64)])
                drawn = rng.poisson(stars[:, 1:], (len(stars), redraws))
                n[i], total[i] = drawn.sum(axis=0), stars[:, 0] @ drawn
            yield np.array([m["movie_id"] for m in movies], dtype=np.int64), n, total


def effect_confidence(
    train: DataFrame, mu: float, materialize: Materialize, lam: float = 3.0, top: int = 10, redraws: int = 1000
) -> DataFrame:
    """``movie_id, n, effect, lo, hi, p_best, p_worst`` for every movie.

    ``lo`` and ``hi`` enclose the middle 95% of the movie's shrunken effects
    over all redraws, in which mean and effects are fitted anew; a movie that
    isn't picked has effect 0. ``p_best`` and ``p_worst`` are the shares of
    redraws that have it among the ``top`` highest or lowest effects. Effects
    that are equal after rounding go to the lower movie id.
    """
    counts = train.groupBy("movie_id", "rating").count()
    stars = F.sort_array(F.collect_list(F.struct("rating", "count"))).alias("stars")
    movies = materialize(counts.groupBy("movie_id").agg(stars), "stars")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, redraws))
        for _, n, total in _redraws(batches, redraws):
            sums += n.sum(axis=0), total.sum(axis=0)
        yield pa.record_batch([pa.array(range(redraws), pa.int32()), *map(pa.array, sums)], ["redraw", "n", "total"])

    sums = movies.mapInArrow(add_up, "redraw int, n double, total double").groupBy("redraw").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    means = np.zeros(redraws)
    for r in sums.where("n > 0").collect():
        means[r["redraw"]] = r["total"] / r["n"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["movie_id", "lo", "hi", "redraw", "side", "height"]
        types = [pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.int32(), pa.float64()]
        # For each side, the task's own leaders in every redraw.
        leaders = {side: (np.empty((0, redraws)), np.empty((0, redraws), dtype=np.int64)) for side in (-1, 1)}
        for ids, n, total in _redraws(batches, redraws):
            effects = (total - n * means) / np.maximum(n + lam, 1e-9)
            ranges = np.quantile(effects, [0.025, 0.975], axis=1, method="inverted_cdf")
            columns = [ids, *ranges, *[[None] * len(ids)] * 3]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            for side, (heights, holders) in leaders.items():
                heights = np.concatenate([heights, side * np.round(effects, TIE_DECIMALS)])
                holders = np.concatenate([holders, np.repeat(ids[:, None], redraws, axis=1)])
                first = np.lexsort((holders, heights), axis=0)[:top]
                leaders[side] = np.take_along_axis(heights, first, 0), np.take_along_axis(holders, first, 0)
        for side, (heights, holders) in leaders.items():
            none = [None] * heights.size
            redraw = np.tile(np.arange(redraws), len(heights))
            columns = [holders.ravel(), none, none, redraw, [side] * heights.size, heights.ravel()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "movie_id long, lo double, hi double, redraw int, side int, height double"
    judged = materialize(movies.mapInArrow(judge, schema), "redrawn")
    place = F.row_number().over(Window.partitionBy("redraw", "side").orderBy("height", "movie_id"))
    leading = judged.where("redraw is not null").withColumn("place", place).where(F.col("place") <= top)
    shares = leading.groupBy("movie_id").agg(
        (F.count_if(F.col("side") == -1) / redraws).alias("p_best"), (F.count_if(F.col("side") == 1) / redraws).alias("p_worst")
    )
    n = F.aggregate("stars", F.lit(0).cast("long"), lambda a, s: a + s["count"])
    total = F.aggregate("stars", F.lit(0.0), lambda a, s: a + s["rating"] * s["count"])
    fitted = movies.select("movie_id", n.alias("n"), ((total - n * F.lit(mu)) / (n + F.lit(float(lam)))).alias("effect"))
    ranges = judged.where("redraw is null").select("movie_id", "lo", "hi")
    return fitted.join(ranges, "movie_id").join(shares, "movie_id", "left").select(
        "movie_id", "n", "effect", "lo", "hi", *[F.coalesce(p, F.lit(0.0)).alias(p) for p in ("p_best", "p_worst")]
    )
