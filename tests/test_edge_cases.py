"""Edge cases of splits, joins, years, rankings, bins and parsing.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.functions.binning import histogram_edges
from reelstat.operators import profile as P
from reelstat.operators import split as S
from reelstat.operators.effects import fit_effects, predict
from reelstat.operators.prepare import add_rating_year, with_year
from reelstat.sources.rating_feed import parse_rating_lines

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
JOINED_SCHEMA = RATING_SCHEMA + ", title string, genres string"


def test_quota_is_exact_in_integers(spark):
    rows = [(u, 1, 3.0, 0) for u in range(100)]
    df = S.rating_strata(spark.createDataFrame(rows, RATING_SCHEMA))
    marked = S.stratified_split(df, "1:validation", 7)
    assert marked.where("is_holdout").count() == 7


def test_each_stratum_gets_its_own_quota(spark):
    rows = [(u, m, float(r), 0) for u in range(40) for m, r in ((1, 1), (2, 3), (3, 4), (4, 5))]
    strat = S.rating_strata(spark.createDataFrame(rows, RATING_SCHEMA))
    marked = S.stratified_split(strat, "s", 10)
    per = {r.stratum: r.c for r in marked.where("is_holdout").groupBy("stratum").agg(F.count("*").alias("c")).collect()}
    sizes = {r.stratum: r.c for r in strat.groupBy("stratum").agg(F.count("*").alias("c")).collect()}
    assert per == {s: (n * 10 + 99) // 100 for s, n in sizes.items()}


def test_cold_rows_returned_or_dropped(spark):
    # Movie 99 has one rating; with percent 100 every row is held out and cold.
    rows = [(1, 99, 4.0, 0, "t", "g")]
    df = spark.createDataFrame(rows, JOINED_SCHEMA)
    returned = S.holdout_split(df, "x", 100, cold="return")
    dropped = S.holdout_split(df, "x", 100, cold="drop", keep_label="train", holdout_label="test")
    assert [r.split for r in returned.collect()] == ["dev"]
    assert dropped.count() == 0


def test_unknown_movie_rows_land_once(spark):
    rows = [(u, m, float(1 + (u + m) % 5), u * 1000, None, None) for u in range(30) for m in range(1, 4)]
    rows += [(u, 77, 3.0, 5, None, None) for u in range(30)]
    df = spark.createDataFrame(rows, JOINED_SCHEMA)
    out = S.holdout_split(df, "1:validation", 10)
    assert out.count() == df.count()
    assert out.select("user_id", "movie_id").distinct().count() == df.select("user_id", "movie_id").distinct().count()


def test_user_mean_filter_counts_users(spark):
    rows99 = [(u, 1, 4.0, 0) for u in range(99)]
    rows100 = [(u, 1, 4.0, 0) for u in range(100)]
    assert P.user_mean_rating(spark.createDataFrame(rows99, RATING_SCHEMA)).count() == 0
    assert P.user_mean_rating(spark.createDataFrame(rows100, RATING_SCHEMA)).count() == 100


def test_years_ignore_session_zone(spark):
    df = add_rating_year(spark.createDataFrame([(1, 1, 3.0, 946684799), (1, 2, 3.0, 946684800), (1, 3, 3.0, None)], RATING_SCHEMA))
    assert [r.year for r in df.orderBy("movie_id").collect()] == [1999, 2000, None]


def test_inner_edge_goes_to_lower_bin_and_constant_column(spark):
    width, origin = histogram_edges(0.0, 2.0, 3)
    assert (width, origin) == (1.0, -0.5)
    df = spark.createDataFrame([(0.0,), (0.5,), (2.0,)], "x double")
    hist = {r.bin: r.n for r in P.histogram(df, "x", 3).collect()}
    assert hist == {0: 2, 1: 0, 2: 1}
    const = P.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 30).collect()
    assert len(const) == 1 and const[0].n == 2


def test_rating_lines_reasons(spark):
    # Invented feed lines covering each rejection reason.
    cases = {
        1: (" 5::7::4.5::100\t", None),
        2: ("", "blank"),
        3: ("1::2::3", "fields"),
        4: ("u1::2::3::4", "id"),
        5: ("1::2::4,5::4", "rating"),
        6: ("1::2::4.25::4", "rating"),
        7: ("1::2::5.5::4", "rating"),
        8: ("1::2::4::4102444800", "ts"),
        9: ("1::2::4.50::4102444799\r", None),
        10: ("1:: ::4::5", "id"),
        11: ("1::2::0.5::1e3", "ts"),
    }
    lines = spark.createDataFrame([("f", k, v[0]) for k, v in cases.items()], "file_name string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in parse_rating_lines(lines).collect()}
    assert got == {k: v[1] for k, v in cases.items()}


def test_predictions_are_not_clipped(spark):
    train = with_year(spark.createDataFrame(
        [(1, 1, 5.0, 0, "t", "g"), (2, 1, 4.0, 0, "t", "g"), (1, 2, 4.0, 0, "t", "g"), (2, 2, 1.0, 0, "t", "g")],
        JOINED_SCHEMA,
    ))
    model = fit_effects(train, lam=0.0)
    test = with_year(spark.createDataFrame([(1, 1, 5.0, 0, "t", "g")], JOINED_SCHEMA))
    # mu 3.5, movie +1, user +1, genre and year 0.
    assert predict(model, test).first().prediction == pytest.approx(5.5)


@pytest.mark.parametrize("bad", [-1, 101])
def test_percent_must_be_a_share(spark, bad):
    df = S.rating_strata(spark.createDataFrame([(1, 1, 3.0, 0)], RATING_SCHEMA))
    with pytest.raises(ValueError):
        S.stratified_split(df, "s", bad)


def test_quality_report_of_an_empty_log_is_zeros(spark):
    from reelstat.operators.quality import check_quality, ratings_quality_report

    ratings = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, ts bigint")
    movies = spark.createDataFrame([(1, "t", "Drama")], "movie_id bigint, title string, genres string")
    report = ratings_quality_report(ratings, movies)
    assert [f.dataType.simpleString() for f in report.schema.fields] == ["bigint"] * 6
    assert tuple(report.first()) == (0, 0, 0, 0, 0, 0)
    assert check_quality(report) == {}
