"""Rating shifts against every possible division; confidence ranges against a plain bootstrap."""

from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstat.operators.resampling import effect_confidence
from reelstat.operators.shifts import movie_rating_shifts, period_starts

month_ratings = st.lists(st.integers(1, 10).map(lambda x: x / 2), min_size=1, max_size=6)


@settings(max_examples=80, deadline=None)
@given(st.lists(month_ratings, min_size=1, max_size=7), st.sampled_from([0.0, 0.5, 2.0, 10.0]))
def test_no_division_is_better(months, penalty):
    def total(starts: tuple[int, ...]) -> float:
        parts = [sum(months[a:b], []) for a, b in zip(starts, [*starts[1:], len(months)], strict=True)]
        return sum(penalty + sum((r - np.mean(p)) ** 2 for r in p) for p in parts)

    divisions = [(0, *s) for k in range(len(months)) for s in combinations(range(1, len(months)), k)]
    best = min(divisions, key=lambda s: (round(total(s), 6), len(s), s))
    sums = [np.array([f(m) for m in months], dtype=float) for f in (len, sum, lambda m: sum(r * r for r in m))]
    assert period_starts(*sums, penalty) == list(best)


def test_a_planted_shift_is_found(spark):
    at = lambda year, month: int(datetime(year, month, 15, tzinfo=UTC).timestamp())
    rows = [(1, 2.0, at(2000, m)) for m in range(1, 13) for _ in range(3)] + [(1, 4.5, at(2002, m)) for m in range(3, 9) for _ in range(3)]
    rows += [(1, 5.0, None), (2, 3.0, at(1999, 12)), (3, 1.0, None)]
    found = movie_rating_shifts(spark.createDataFrame(rows, "movie_id long, rating double, ts long")).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 1, date(2000, 1, 1), date(2000, 12, 1), 36, 2.0),
        (1, 2, date(2002, 3, 1), date(2002, 8, 1), 18, 4.5),
        (2, 1, date(1999, 12, 1), date(1999, 12, 1), 1, 3.0),
    ]


def test_ranges_and_places_match_a_plain_bootstrap(spark):
    rng = np.random.default_rng(8)
    sizes = [1, 1, 2, 3, 5, 8, 20, 60, 300, 4, 6, 9]
    rows = [(m, float(r) / 2) for m, size in enumerate(sizes) for r in rng.integers(1 + m % 4, 8 + m % 4, size)]
    movies, stars = np.array([m for m, _ in rows]), np.array([r for _, r in rows])
    effects = np.zeros((4000, len(sizes)))
    for i in range(len(effects)):
        drawn = rng.integers(0, len(rows), len(rows))
        n = np.bincount(movies[drawn], minlength=len(sizes))
        effects[i] = (np.bincount(movies[drawn], stars[drawn], len(sizes)) - n * stars[drawn].mean()) / (n + 3)
    rounded = np.round(effects, 9)
    places = [np.argsort(np.argsort(sign * rounded, axis=1, kind="stable"), axis=1) for sign in (-1, 1)]
    p_best, p_worst = ((p < 3).mean(axis=0) for p in places)

    table = spark.createDataFrame(rows, "movie_id long, rating double")
    runs = [effect_confidence(t, float(stars.mean()), lambda df, _: df, top=3).collect() for t in (table, table.orderBy("rating").repartition(5))]
    assert sorted(runs[0]) == sorted(runs[1])
    for r in runs[0]:
        own = effects[:, r["movie_id"]]
        assert r["n"] == sizes[r["movie_id"]] and r["lo"] <= r["hi"]
        assert (own < r["lo"] - 1e-2).mean() <= 0.05 and (own <= r["lo"] + 1e-2).mean() >= 0.01
        assert (own > r["hi"] + 1e-2).mean() <= 0.05 and (own >= r["hi"] - 1e-2).mean() >= 0.01
        assert abs(r["p_best"] - p_best[r["movie_id"]]) < 0.06 and abs(r["p_worst"] - p_worst[r["movie_id"]]) < 0.06
