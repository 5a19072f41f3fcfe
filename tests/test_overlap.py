"""Users with nearly the same movies, against a comparison of all users."""

from __future__ import annotations

import numpy as np

from reelstat.operators.overlap import alike_raters


def test_alike_raters_are_found_with_exact_overlaps(spark):
    rng = np.random.default_rng(9)
    sets: dict[int, set[int]] = {}
    for group in range(60):
        base = rng.choice(3000, 60, replace=False)
        for copy in range(4):
            changed = rng.random(60) < copy * 0.1
            sets[group * 10 + copy] = set(np.where(changed, rng.integers(3000, 9000, 60), base).tolist())
    sets |= {900 + i: set(range(19)) for i in range(3)} | {950 + i: set(range(5000, 5030)) for i in range(30)}
    rows = [(u, m, 3.0) for u, movies in sets.items() for m in movies] * 2
    found = [tuple(r) for r in alike_raters(spark.createDataFrame(rows, "user_id long, movie_id long, rating double").repartition(4)).collect()]
    expected = {}
    for a in sets:
        for b in sets:
            overlap = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if a < b and overlap >= 0.5 and min(len(sets[a]), len(sets[b])) >= 20:
                expected[a, b] = (a, b, len(sets[a] & sets[b]), overlap)
    assert len(found) == len(set(found)) and set(found) <= set(expected.values())
    assert len(found) >= 0.9 * len(expected) > 500
