"""Samples and split sides against sets computed in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from reelstat.plans import profiling, splitting
from reelstat.plans.datasets import RatingData
from reelstat.streaming.feed import stream_rejected_rating_lines


@pytest.fixture(scope="module")
def rated(spark, sf0001) -> set[tuple[int, int]]:
    return {tuple(r) for r in RatingData(spark, sf0001).dev().select("user_id", "movie_id").collect()}


def test_samples_are_distinct_reproducible_and_drawn_from_the_right_rows(spark, sf0001, rated):
    users = [r["user_id"] for r in profiling.sample_users(spark, sf0001, n=30).collect()]
    movies = [r["movie_id"] for r in profiling.sample_movies(spark, sf0001, n=10).collect()]
    assert len(set(users)) == 30 and set(users) <= {u for u, _ in rated}
    assert sorted(users) == sorted(r["user_id"] for r in profiling.sample_users(spark, sf0001, n=30).collect())
    assert set(users) != {r["user_id"] for r in profiling.sample_users(spark, sf0001, n=30, seed=2).collect()}
    chosen = {r["user_id"] for r in profiling.sample_users(spark, sf0001, n=10).collect()}
    assert len(set(movies)) == 10 and set(movies) <= {m for u, m in rated if u in chosen}


def test_presence_matrix_has_every_pair(spark, sf0001, rated):
    users = [r["user_id"] for r in profiling.sample_users(spark, sf0001).collect()]
    movies = [r["movie_id"] for r in profiling.sample_movies(spark, sf0001).collect()]
    found = [tuple(r) for r in profiling.presence_matrix(spark, sf0001).collect()]
    assert sorted(found, key=str) == sorted(((u, m, 1 if (u, m) in rated else None) for u in users for m in movies), key=str)


def test_sides_of_the_split_are_complete(spark, sf0001):
    marked = splitting.stratified_split(spark, sf0001).collect()
    kept, held = ([tuple(r)[:4] for r in marked if r["is_holdout"] == side] for side in (False, True))
    users, movies = {r[0] for r in kept}, {r[1] for r in kept}
    known = Counter(r for r in held if r[0] in users and r[1] in movies)
    rows = lambda job: Counter(tuple(r)[:4] for r in job(spark, sf0001).collect())
    assert rows(splitting.keep_known_keys) == known
    assert rows(splitting.removed_rows) == Counter(held) - known
    assert rows(splitting.append_rows) == Counter(kept) + (Counter(held) - known)
