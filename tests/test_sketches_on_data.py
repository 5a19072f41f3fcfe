"""Approximate jobs on the sf0.01 rating log stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat.operators import split as S
from reelstat.plans import sketching, splitting
from reelstat.sources.tables import load_ratings


def test_popular_movies_guarantee(spark, sf001):
    ratings = load_ratings(spark, sf001)
    n = ratings.count()
    exact = {r.movie_id: r.c for r in ratings.groupBy("movie_id").agg(F.count("*").alias("c")).collect()}
    got = {r.movie_id: r.n_est for r in sketching.approx_popular_movies(spark, sf001).collect()}
    for movie, c in exact.items():
        if c >= 0.01 * n:
            assert movie in got
    for movie, est in got.items():
        assert exact[movie] >= (0.01 - 0.001) * n
        assert abs(est - exact[movie]) <= 0.001 * n


def test_distinct_estimates_within_five_percent(spark, sf001):
    ratings = load_ratings(spark, sf001)
    exact = ratings.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("movie_id").alias("m")).first()
    got = sketching.approx_distinct_users_movies(spark, sf001).first()
    assert abs(got.n_users - exact.u) <= 0.05 * exact.u
    assert got.n_movies == exact.m  # below 1000 distinct values: exact


def test_medians_within_rank_bound(spark, sf001):
    ratings = load_ratings(spark, sf001)
    med = sketching.approx_movie_median_rating(spark, sf001)
    ranked = ratings.join(med, "movie_id").groupBy("movie_id", "n", "median_est").agg(
        F.sum((F.col("rating") < F.col("median_est")).cast("long")).alias("below"),
        F.sum((F.col("rating") <= F.col("median_est")).cast("long")).alias("upto"),
    )
    # Some rank r in (below, upto] must be within 1% + 1 of n / 2.
    bad = ranked.where(
        (F.col("upto") < F.col("n") / 2 - (0.01 * F.col("n") + 1))
        | (F.col("below") + 1 > F.col("n") / 2 + (0.01 * F.col("n") + 1))
    )
    assert bad.count() == 0


def test_approximate_strata_differ_only_between_breaks(spark, sf001):
    ratings = load_ratings(spark, sf001)
    exact = S.quantile_breaks(ratings)
    approx = S.approx_quantile_breaks(ratings)
    got = splitting.approx_rating_strata(spark, sf001)
    want = S.rating_strata(ratings, breaks=exact)
    joined = got.groupBy("rating", "stratum").count().join(
        want.groupBy("rating").agg(F.first("stratum").alias("exact_stratum")), "rating"
    )
    for r in joined.where(F.col("stratum") != F.col("exact_stratum")).collect():
        assert any(min(e, a) <= r.rating <= max(e, a) for e, a in zip(exact, approx))
