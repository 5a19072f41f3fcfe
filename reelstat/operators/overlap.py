"""Pairs of users who rated largely the same movies.

Comparing all users with each other is out of reach. MinHash gives each user
numbers, each of which two users share with a probability equal to the overlap
of their movies. Numbers are compared in bands: users who agree in all numbers
of any band become candidates, and only those are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.plans.workspace import checkpointed

#: With an overlap of a half, two users agree in a band of 4 once in 16 times, so 95% of such pairs agree in one of 48.
BANDS, BAND_SIZE = 48, 4
VALUES_AT_ONCE = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def band_keys(movies: np.ndarray) -> np.ndarray:
    """One number per band for a set of movie ids."""
    seeds = _mixed(np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64) << np.uint64(32))
    least = np.full(len(seeds), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(movies), VALUES_AT_ONCE):
        part = movies[start : start + VALUES_AT_ONCE].astype(np.int64).view(np.uint64)
        least = np.minimum(least, _mixed(_mixed(part)[:, None] ^ seeds).min(axis=0))
    keys = np.zeros(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_SIZE).T:
        keys = _mixed(keys ^ column)
    return keys.view(np.int64)


def alike_raters(ratings: DataFrame, min_overlap: float = 0.5, min_movies: int = 20) -> DataFrame:
    """``user_a, user_b, n_common, overlap`` of users with at least ``min_movies`` movies each.

    ``overlap`` is the number of movies that both rated, divided by that of
    movies that either rated, and at least ``min_overlap``. All values are exact;
    about 5% of the pairs with an overlap of just a half are missed, and hardly
    any with more. Repeated ratings count once.
    """

    @F.arrow_udf("array<long>")
    def keys(sets: pa.Array) -> pa.Array:
        return pa.array([band_keys(np.array(s)) for s in sets.to_pylist()], pa.list_(pa.int64()))

    users = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("movies")).where(F.size("movies") >= min_movies)
    signed = checkpointed(users.select("user_id", F.size("movies").alias("n"), keys("movies").alias("keys")))
    banded = signed.select("*", F.posexplode("keys").alias("band", "key"))
    left, right = (banded.select("band", "key", *[F.col(c).alias(f"{c}_{side}") for c in ("user_id", "n", "keys")]) for side in "ab")
    # A pair counts in the first band in which it agrees, so it is found once.
    earlier = F.zip_with(F.slice("keys_a", 1, F.col("band")), F.slice("keys_b", 1, F.col("band")), lambda a, b: a == b)
    sizes_allow = F.least("n_a", "n_b") >= F.lit(min_overlap) * F.greatest("n_a", "n_b")
    pairs = left.join(right, ["band", "key"]).where((F.col("user_id_a") < F.col("user_id_b")) & sizes_allow & ~F.exists(earlier, lambda same: same))
    for side in "ab":
        own = users.select(F.col("user_id").alias(f"user_id_{side}"), F.col("movies").alias(f"movies_{side}"))
        pairs = pairs.join(own, f"user_id_{side}")
    common = F.size(F.array_intersect("movies_a", "movies_b"))
    found = pairs.select("user_id_a", "user_id_b", common.cast("long").alias("n_common"), (F.col("n_a") + F.col("n_b")).alias("both"))
    overlap = F.col("n_common") / (F.col("both") - F.col("n_common"))
    return found.select(F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b"), "n_common", overlap.alias("overlap")).where(F.col("overlap") >= min_overlap)
