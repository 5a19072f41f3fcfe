"""A user and a movie that each hold about a third of all rows.

The rows are made up for the test. Results must equal plain Python
computations of the same definitions, however the hot keys are spread.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from reelstat.operators.effects import fit_effects
from reelstat.operators.prepare import with_year
from reelstat.operators.quality import ratings_quality_report
from reelstat.operators.tuning import fit_effect_grid

JOINED_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string"
HOT_USER, HOT_MOVIE = 1, 7


def hot_rows(n: int = 3000, seed: int = 5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        third = i % 3
        user = HOT_USER if third == 0 else rnd.randint(2, 400)
        movie = HOT_MOVIE if third == 1 else rnd.randint(1, 300)
        if user == HOT_USER:
            movie = 1000 + i  # the hot user rates many distinct movies
        rating = rnd.choice([1.0, 2.0, 3.0, 3.5, 4.0, 5.0])
        genres = None if movie % 11 == 0 else ("Drama" if movie % 2 else "Comedy|Drama")
        rows.append((user, movie, rating, 946684800 + rnd.randint(0, 10**8), "t", genres))
    return rows


def brute_effects(rows, lam):
    mu = sum(r[2] for r in rows) / len(rows)
    def year(ts):
        import datetime as dt
        return dt.datetime.fromtimestamp(ts, dt.timezone.utc).year
    keyed = [dict(user_id=r[0], movie_id=r[1], rating=r[2], genres=r[5], year=year(r[3])) for r in rows]
    effects = {}
    for key in ("movie_id", "user_id", "genres", "year"):
        sums, counts = defaultdict(float), defaultdict(int)
        for r in keyed:
            resid = r["rating"] - mu - sum(effects[k][r[k]] for k in effects)
            sums[r[key]] += resid
            counts[r[key]] += 1
        effects[key] = {k: sums[k] / (counts[k] + lam) for k in sums}
    return mu, effects


@pytest.fixture(scope="module")
def hot(spark):
    rows = hot_rows()
    df = with_year(spark.createDataFrame(rows, JOINED_SCHEMA)).repartition(6)
    return rows, df


@pytest.mark.parametrize("lam", [0.0, 2.5])
def test_effects_with_hot_keys(hot, lam):
    rows, df = hot
    mu, want = brute_effects(rows, lam)
    model = fit_effects(df, lam=lam)
    assert model.mu == pytest.approx(mu)
    for key, table in model.tables.items():
        got = {r[key]: r.effect for r in table.collect()}
        assert got == pytest.approx(want[key], abs=1e-9)


def test_grid_fit_parts_the_hot_user_and_stays_exact(hot, spark):
    rows, df = hot
    lams = (0.0, 2.5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    mu, tables = fit_effect_grid(df, lams=lams)
    for j, lam in enumerate(lams):
        _, want = brute_effects(rows, lam)
        for key, table in tables.items():
            got = {r[key]: r.effects[j] for r in table.collect()}
            assert got == pytest.approx(want[key], abs=1e-9), (key, lam)


def brute_quality(rows, known_movies):
    distinct = set(rows)
    versions = defaultdict(int)
    for r in distinct:
        versions[(r[0], r[1])] += 1
    return {
        "n_rows": len(rows),
        "n_repeat_rows": len(rows) - len(distinct),
        "n_rerated_pairs": sum(1 for v in versions.values() if v >= 2),
        "n_null_ts": sum(1 for r in rows if r[3] is None),
        "n_unknown_movie": sum(1 for r in rows if r[1] not in known_movies),
        "n_off_scale": sum(1 for r in rows if not (0.5 <= r[2] <= 5 and r[2] * 2 == int(r[2] * 2))),
    }


def test_quality_report_with_hot_movie_and_hot_row(spark):
    """A third of the rows are one movie, many of them one repeated row.

    Odd rows too: NULL times, re-rated pairs, an off-scale rating and movies
    missing from the catalogue.
    """
    base = [(r[0], r[1], r[2], r[3]) for r in hot_rows()]
    repeated = (HOT_USER + 1, HOT_MOVIE, 4.0, 946684800)
    odd = [repeated] * 500 + [
        (3, HOT_MOVIE, 2.5, None),
        (3, HOT_MOVIE, 2.5, None),
        (3, HOT_MOVIE, 3.0, None),
        (4, 5, 7.0, 946684801),
        (5, 99999, 3.0, 946684802),
    ]
    rows = base + odd
    known = {m for m in range(1, 300)} | {HOT_MOVIE}
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint").repartition(6)
    movies = spark.createDataFrame([(m, "t", "Drama") for m in sorted(known)], "movie_id bigint, title string, genres string")
    got = ratings_quality_report(ratings, movies).first().asDict()
    assert got == brute_quality(rows, known)
