"""Properties checked against brute-force Python on generated rows.

The rows are generated for the test; Spark's results are compared with
plain Python computations of the same definitions.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstat.operators import profile as P
from reelstat.operators import split as S
from reelstat.operators.effects import fit_effects
from reelstat.operators.prepare import with_year
from reelstat.operators.sketches import approx_distinct, approx_median, heavy_hitters

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
JOINED_SCHEMA = RATING_SCHEMA + ", title string, genres string"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

stars = st.sampled_from([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0])
rating_rows = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.integers(1, 9),
        stars,
        st.one_of(st.none(), st.integers(0, 1_500_000_000)),
    ),
    min_size=1,
    max_size=80,
)


def brute_split(rows, salt, percent):
    values = sorted(r[2] for r in rows)
    n = len(values)

    def q(p):
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    qs = sorted({q(p) for p in (0, 0.25, 0.5, 0.75, 1)})
    breaks = qs[1:-1] if len(qs) > 2 else []
    strata = defaultdict(list)
    for r in rows:
        strata[sum(1 for b in breaks if r[2] > b)].append(r)
    out = Counter()
    for s, members in strata.items():
        def key(r):
            h = hashlib.md5(f"{salt}:{r[0]}:{r[1]}".encode()).hexdigest()
            return (h, r[0], r[1], (r[3] is not None, r[3] or 0), r[2])

        members.sort(key=key)
        quota = (len(members) * percent + 99) // 100
        for i, r in enumerate(members):
            out[(r, s, i < quota)] += 1
    return out


@SETTINGS
@given(
    rows=rating_rows,
    percent=st.integers(0, 100),
    parts=st.integers(1, 5),
    digits=st.sampled_from([1, 2, 4, 5]),
)
def test_split_equals_one_window_rank_whatever_the_partitioning(spark, rows, percent, parts, digits):
    df = spark.createDataFrame(rows, RATING_SCHEMA).repartition(parts)
    marked = S.stratified_split(S.rating_strata(df), "salt", percent, bucket_digits=digits)
    got = Counter(
        ((r.user_id, r.movie_id, r.rating, r.ts), r.stratum, r.is_holdout) for r in marked.collect()
    )
    assert got == brute_split(rows, "salt", percent)


@SETTINGS
@given(rows=rating_rows)
def test_validation_split_loses_no_rows(spark, rows):
    df = spark.createDataFrame([r + ("t", None) for r in rows], JOINED_SCHEMA)
    out = S.holdout_split(df, "1:validation", 10)
    assert Counter(tuple(r)[:4] for r in out.collect()) == Counter(rows)
    kept = out.where(F.col("split") == "dev")
    val = out.where(F.col("split") == "validation")
    assert val.join(kept, "user_id", "left_anti").count() == 0
    assert val.join(kept, "movie_id", "left_anti").count() == 0


def _train(spark, rows):
    return with_year(spark.createDataFrame([r + ("t", "g" if r[1] % 2 else None) for r in rows], JOINED_SCHEMA))


@SETTINGS
@given(rows=rating_rows)
def test_zero_penalty_is_the_plain_mean_and_shrinkage_never_grows(spark, rows):
    train = _train(spark, rows)
    mu = sum(r[2] for r in rows) / len(rows)
    by_movie = defaultdict(list)
    for r in rows:
        by_movie[r[1]].append(r[2] - mu)
    plain = {r.movie_id: r.effect for r in fit_effects(train, ("movie_id",), 0.0).tables["movie_id"].collect()}
    assert plain == pytest.approx({m: sum(v) / len(v) for m, v in by_movie.items()}, abs=1e-9)
    previous = plain
    for lam in (0.5, 3.0, 10.0):
        shrunk = {r.movie_id: r.effect for r in fit_effects(train, ("movie_id",), lam).tables["movie_id"].collect()}
        for m in plain:
            assert abs(shrunk[m]) <= abs(previous[m]) + 1e-12
            assert shrunk[m] * plain[m] >= 0
        previous = shrunk


@SETTINGS
@given(values=st.lists(st.floats(-50, 50, allow_nan=False), min_size=1, max_size=60), bins=st.integers(2, 12))
def test_histogram_counts_every_value_once(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    hist = P.histogram(df, "x", bins).collect()
    assert sum(r.n for r in hist) == len(values)
    assert sorted(r.bin for r in hist) == list(range(len(hist)))


@SETTINGS
@given(keys=st.lists(st.integers(1, 30), min_size=1, max_size=400), hot=st.integers(0, 600))
def test_heavy_hitters_are_the_keys_with_many_rows(spark, keys, hot):
    keys = keys + [7] * hot
    df = spark.createDataFrame([(k,) for k in keys], "movie_id bigint").repartition(4)
    got = {r.movie_id: r.n_est for r in heavy_hitters(df, "movie_id", 0.05).collect()}
    assert got == {k: c for k, c in Counter(keys).items() if c >= 0.05 * len(keys)}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 4), stars), min_size=1, max_size=200))
def test_approximate_median_is_a_value_near_the_middle_rank(spark, rows):
    df = spark.createDataFrame(rows, "movie_id bigint, rating double")
    for r in approx_median(df, "movie_id").collect():
        values = sorted(v for m, v in rows if m == r.movie_id)
        n = len(values)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_est]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_approximate_distinct_is_exact_when_small_and_close_when_large(spark):
    small = spark.createDataFrame([(i % 37, i) for i in range(5000)], "a bigint, b bigint")
    row = approx_distinct(small, ["a", "b"]).first()
    assert row.a == 37
    assert abs(row.b - 5000) <= 0.05 * 5000
