"""Exact values of the ordered effects model on a seven-rating example.

The ratings, titles and expected values are made up for the test; the
expected values were worked out by hand with exact fractions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.operators.effects import fit_effects, model_rows, predict
from reelstat.operators.prepare import enrich_ratings, with_year
from reelstat.sources.text import read_movies, read_ratings

RATINGS_DAT = """1::10::5::946684799
1::20::3::946684800
2::10::4::946684800
2::30::2::978307200
3::10::3::978307200
3::20::3.5::946684799
3::30::0.5::978307200
"""

MOVIES_DAT = """10::"Quoted" Tale, The: Two (1999)::Adventure|Drama
20::Café d'été (1995)::Drama
30::Plain (1990)::Adventure|Drama
"""

HOLDOUT = [(1, 30, 2.0, 946684800), (2, 20, 4.0, 978307200)]

EXPECTED = {
    0.0: {
        "movie_id": {10: 1.0, 20: 0.25, 30: -1.75},
        "user_id": {1: 0.375, 2: 0.375, 3: -0.5},
        "genres": {"Adventure|Drama": -0.025, "Drama": 0.0625},
        "year": {1999: 0.66875, 2000: -0.51875, 2001: -0.1},
        "predictions": [1.08125, 3.5875],
        "rmse": 0.712130,
    },
    5.0: {
        "movie_id": {10: 0.375, 20: 0.071429, 30: -0.5},
        "user_id": {1: 0.221939, 2: 0.017857, 3: -0.243304},
        "genres": {"Adventure|Drama": -0.039605, "Drama": 0.054073},
        "year": {1999: 0.294353, 2000: 0.042758, 2001: -0.285930},
        "predictions": [2.725092, 2.857429],
        "rmse": 0.956877,
    },
}


@pytest.fixture()
def seven(spark, scratch):
    (scratch / "ratings.dat").write_text(RATINGS_DAT, encoding="utf-8")
    (scratch / "movies.dat").write_text(MOVIES_DAT, encoding="utf-8")
    ratings = read_ratings(spark, str(scratch / "ratings.dat"))
    movies = read_movies(spark, str(scratch / "movies.dat"))
    train = with_year(enrich_ratings(ratings, movies))
    hold = spark.createDataFrame(HOLDOUT, "user_id bigint, movie_id bigint, rating double, ts bigint")
    test = with_year(enrich_ratings(hold, movies))
    return train, test, movies


def test_text_readers_keep_titles_and_types(seven):
    _, _, movies = seven
    titles = {r.movie_id: r.title for r in movies.collect()}
    assert titles[10] == '"Quoted" Tale, The: Two (1999)'
    assert titles[20] == "Café d'été (1995)"
    train = seven[0]
    assert train.count() == 7
    assert dict(train.dtypes)["user_id"] == "bigint"
    assert dict(train.dtypes)["rating"] == "double"


def test_model_rows_list_mean_then_effects(seven):
    train, _, _ = seven
    rows = model_rows(fit_effects(train, lam=5.0)).collect()
    assert rows[0].kind == "mu" and rows[0].key is None and rows[0].n == 7
    kinds = sorted({r.kind for r in rows})
    assert kinds == ["genres", "movie", "mu", "user", "year"]
    assert {r.key for r in rows if r.kind == "year"} == {"1999", "2000", "2001"}


def test_serving_treats_missing_effects_as_zero(seven, spark):
    train, _, movies = seven
    model = fit_effects(train, lam=0.0)
    unseen = spark.createDataFrame([(9, 99, 3.0, 2000000000)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    unseen = with_year(enrich_ratings(unseen, movies))
    strict = predict(model, unseen).first()
    serving = predict(model, unseen, unseen="zero").first()
    assert strict.prediction is None
    # Only the NULL genres key exists nowhere either, so all four lookups miss.
    assert serving.hit_count == 0
    assert serving.prediction == pytest.approx(3.0)
    assert predict(model, unseen).select(F.col("hit_count")).first()[0] == 0
