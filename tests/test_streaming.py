"""Streaming jobs give the batch results in any micro-batch grouping and survive restarts.

The feed is the project's own ``rating_lines`` table, split into several
files so that the stream sees several micro-batches; a restart is a second
run over the same checkpoint after more files arrived.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reelstat.operators.profile import ratings_per_movie_day
from reelstat.sources.rating_feed import ingest_rating_lines
from reelstat.streaming import feed as S
from tests.helpers import assert_same_rows


@pytest.fixture()
def feed_folder(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/rating_lines.parquet")
    folder = scratch / "feed"
    parts = lines.withColumn("_part", F.col("line_no") % 3)
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(folder / f"part-{i}"))
    return folder, lines


def _land(folder, part: int) -> str:
    """The Parquet file of one written part, to be copied into the landing folder."""
    files = sorted((folder / f"part-{part}").glob("*.parquet"))
    return str(files[0])


def _feed(scratch, folder, parts) -> str:
    target = scratch / "landing"
    target.mkdir(exist_ok=True)
    for p in parts:
        src = _land(folder, p)
        (target / f"feed-{p}.parquet").write_bytes(open(src, "rb").read())
    return str(target)


def test_stream_ingest_equals_batch_and_restarts_exactly_once(spark, sf0001, scratch, feed_folder):
    folder, lines = feed_folder
    landing = _feed(scratch, folder, [0, 1])
    first = S.stream_ingest_rating_lines(spark, sf0001, landing)
    assert first.count() == ingest_rating_lines(spark.read.parquet(str(folder / "part-0"), str(folder / "part-1"))).count()
    landing = _feed(scratch, folder, [2])
    second = S.stream_ingest_rating_lines(spark, sf0001, landing)
    again = S.stream_ingest_rating_lines(spark, sf0001, landing)
    want = [tuple(r) for r in ingest_rating_lines(lines).collect()]
    assert_same_rows([tuple(r) for r in second.collect()], want)
    assert_same_rows([tuple(r) for r in again.collect()], want)
    assert second.select("file_name", "line_no").distinct().count() == second.count()


def test_stream_latest_goes_on_after_the_catalogue_changes(spark, sf0001, scratch, feed_folder):
    """The catalogue isn't read, so a new file there must not start the feed again."""
    folder, _ = feed_folder
    data_dir = scratch / "data"
    for name in ("ratings", "movies"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    landing = _feed(scratch, folder, [0])
    workspace = lambda: S._workspace(spark, landing, str(data_dir), ["ratings"])
    S.stream_latest_ratings(spark, str(data_dir), landing)
    before = workspace()
    spark.createDataFrame([(10**9, "New", None)], "movie_id long, title string, genres string").write.mode("append").parquet(str(data_dir / "movies.parquet"))
    S.stream_latest_ratings(spark, str(data_dir), _feed(scratch, folder, [1]))
    assert workspace().root == before.root and sorted(before.numbered("stream/latest/batch")) == [0, 1]


def test_stream_movie_day_counts_equal_batch(spark, sf0001, scratch, feed_folder):
    folder, lines = feed_folder
    landing = _feed(scratch, folder, [0])
    S.stream_ratings_per_movie_day(spark, sf0001, landing)
    landing = _feed(scratch, folder, [1, 2])
    got = S.stream_ratings_per_movie_day(spark, sf0001, landing)
    want = ratings_per_movie_day(ingest_rating_lines(lines))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_batch_written_but_not_committed_counts_once(spark, sf0001, scratch, feed_folder, monkeypatch):
    """The run stops after a batch's table is written and before the stream notes it; the next run replays it."""
    folder, lines = feed_folder
    S.stream_ratings_per_movie_day(spark, sf0001, _feed(scratch, folder, [0]))
    landing = _feed(scratch, folder, [1, 2])
    write_tables = S._foreach_batch_tables

    def stopping(*args):
        write = write_tables(*args)

        def write_and_stop(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("stopped for the test")

        return write_and_stop

    with monkeypatch.context() as patched:
        patched.setattr(S, "_foreach_batch_tables", stopping)
        with pytest.raises(Exception, match="stopped for the test"):
            S.stream_ratings_per_movie_day(spark, sf0001, landing)
    got = S.stream_ratings_per_movie_day(spark, sf0001, landing)
    want = ratings_per_movie_day(ingest_rating_lines(lines))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
