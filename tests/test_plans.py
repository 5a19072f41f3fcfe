"""Physical plans: no Python in the hot path, no pair-producing joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F
from reelstat.operators.prepare import with_year
from reelstat.plans.datasets import RatingData
from reelstat.sources.rating_feed import ingest_rating_lines
from reelstat.sources.tables import load_rating_lines, load_ratings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def assert_clean(text: str) -> None:
    for node in PYTHON_NODES + PAIR_JOINS:
        assert node not in text, node


def test_split_tables_are_pruned_by_partition(spark, sf001):
    text = plan(RatingData(spark, sf001).dev())
    assert "PartitionFilters: [isnotnull(split" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(load_ratings(spark, sf001).select("user_id").distinct())
    assert "ReadSchema: struct<user_id:bigint>" in text


def test_feed_validation_has_no_python(spark, sf001):
    assert_clean(plan(ingest_rating_lines(load_rating_lines(spark, sf001))))


def test_tuning_scores_in_one_aggregation_without_python(spark, sf001):
    from reelstat.operators.effects import DEFAULT_KEYS
    from reelstat.operators.tuning import DEFAULT_LAMBDAS, score_effect_grid

    rd = RatingData(spark, sf001)
    mu, tables = rd.train_grid()
    curves = score_effect_grid(with_year(rd.test()), mu, tables, DEFAULT_KEYS, DEFAULT_LAMBDAS, [0, 1, 2, 3, 4])
    text = plan(curves)
    assert_clean(text)
    # One aggregation by depth over the exploded test rows.
    assert text.count("Keys [1]: [depth") >= 1


def test_filters_reach_the_scan(spark, sf001):
    text = plan(load_ratings(spark, sf001).where(F.col("movie_id") == 7).select("rating"))
    assert "PushedFilters: [IsNotNull(movie_id), EqualTo(movie_id,7)]" in text


def test_grid_user_sums_shuffle_narrow_rows(spark):
    """With 129 ratings a user, only users too large for one task are summed before their shuffle."""
    from reelstat.operators.tuning import fit_effect_grid

    rows = spark.range(129 * 300).select(
        (F.col("id") % 300).alias("user_id"), F.floor(F.col("id") / 300).alias("movie_id"), (F.col("id") % 9 / 2).alias("rating")
    )
    _, tables = fit_effect_grid(rows, ("movie_id", "user_id"), mu=2.0)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        tables["user_id"].explain()
    text = out.getvalue()
    # From the top down, the first shuffle of the sums by user is that of the rows below them.
    above, below = text[: text.index("REPARTITION_BY_NUM")], text[text.index("REPARTITION_BY_NUM") :]
    assert above.count("Exchange") == 1 and "sum(" in above and "LeftAnti" in below
    assert_clean(text)


def test_spread_decides_without_running_a_job(spark, sf001):
    """Choosing whether to spread reads file metadata only, even over a shuffled join."""
    from reelstat.operators.prepare import enrich_ratings, spread
    from reelstat.sources.tables import load_movies

    sc = spark.sparkContext
    tracker = sc.statusTracker()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = enrich_ratings(load_ratings(spark, sf001), load_movies(spark, sf001))
        sc.setJobGroup("spread-decision", "spread-decision")
        spread(joined)
        assert tracker.getJobIdsForGroup("spread-decision") == []
    finally:
        sc.setJobGroup("", "")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_popular_movies_are_counted_without_python(spark, sf001):
    from reelstat.operators.sketches import heavy_hitters

    assert_clean(plan(heavy_hitters(load_ratings(spark, sf001), "movie_id")))


def test_splits_store_no_titles_and_jobs_without_titles_leave_out_the_catalogue(spark, sf001):
    rd = RatingData(spark, sf001)
    rd.train_test_split()
    for name in ("validation_split", "train_test_split"):
        assert "title" not in spark.read.parquet(rd.ws.committed_path(name)).columns
    assert "Join" not in plan(rd.dev().groupBy("genres").count())
    assert "Join" in plan(rd.dev().select("title"))


def test_sums_by_user_shuffle_once_unless_a_user_is_very_active(spark):
    from reelstat.operators.tuning import _sums_by_key

    rows = spark.range(10_000).select((F.col("id") % 1000).alias("user_id"), F.lit(1.0).alias("rating"))
    sums = _sums_by_key(rows, rows, "user_id", [F.sum("rating").alias("total")])
    assert plan(sums).count(") Exchange") == plan(sums).count("REPARTITION_BY_NUM") == 1
    assert {tuple(r) for r in sums.collect()} == {(i, 10.0) for i in range(1000)}
    hot = rows.unionByName(spark.range(90_000).select(F.lit(5).cast("long").alias("user_id"), F.lit(1.0).alias("rating")))
    found = _sums_by_key(hot, hot, "user_id", [F.sum("rating").alias("total")]).collect()
    assert {tuple(r) for r in found} == {(i, 10.0 + 90_000 * (i == 5)) for i in range(1000)}


def test_gathered_ratings_are_shuffled_once_for_all_uses_of_user_effects(spark, sf001):
    from reelstat.operators.tuning import gather, fit_later_effects, with_later_effects

    rows = with_year(RatingData(spark, sf001).train())
    rows = rows.select("user_id", "genres", "year", "rating", F.struct(F.lit(0.5).alias("total"), F.lit(2).alias("n")).alias("_first"))
    rows, gathered = gather(rows, "user_id")
    assert gathered and rows.count()
    tables = fit_later_effects(rows, ["user_id"], [0.0, 5.0], 3.0)
    # The one exchange is that of the persisted rows, which both sides of the join read.
    text = plan(with_later_effects(rows, tables, ["user_id"]))
    assert text.count("InMemoryTableScan") >= 2
    assert "ENSURE_REQUIREMENTS" not in text
    rows.unpersist()
