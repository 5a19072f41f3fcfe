"""Structured Streaming jobs over the raw rating feed.

The feed folder is read as a file stream with a fixed schema, a bounded
number of files per micro-batch, and ``trigger(availableNow=True)``: each run
consumes what has arrived and stops, and its checkpoint (offsets and commits in
the shared folder) lets the next run resume exactly where this one stopped.

Exactly-once output without deleting anything:

* ``stream_ingest_rating_lines`` writes valid rows and quarantined lines with
  Spark's file sink, whose commit log makes replayed batches invisible.
* The other jobs use ``foreachBatch``: each micro-batch's rows are written as
  the table ``batch-<id>`` of the workspace, which a replay of the same batch
  finds committed and skips. Readers reduce the batch tables by key.

Late lines are never dropped: no watermark is set, so a line counts in its
own day however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import rating_day
from reelstat.operators.effects import predict
from reelstat.operators.merge import latest_ratings as merge_latest
from reelstat.operators.prepare import enrich_ratings, with_year
from reelstat.plans.datasets import FINAL_LAMBDA, RatingData
from reelstat.plans.store import RatingStore
from reelstat.plans.workspace import Workspace, is_directory
from reelstat.sources.rating_feed import (
    parse_rating_lines,
    rejected_rating_rows,
    valid_rating_rows,
)
from reelstat.sources.tables import LINES_SCHEMA, load_movies, load_ratings, table_path

# Bounds a batch's file list, not its tasks: Spark splits a batch like any other scan.
FILES_PER_TRIGGER = 10_000


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The raw feed (``file_name, line_no, line``) as a stream of Parquet files.

    ``path`` is the folder the feed files land in; a single file is streamed
    from its folder with a filter on its name.
    """
    reader = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_trigger))
    )
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _workspace(spark: SparkSession, feed_path: str, data_dir: str = "", names: Sequence[str] = ()) -> Workspace:
    """Where a stream over the feed keeps its progress and tables.

    ``names`` are the other tables that the job reads; it starts again when
    one of them changes, and otherwise goes on wherever it stopped.
    """
    return Workspace.for_inputs(
        spark,
        {name: table_path(data_dir, name) for name in names},
        namespace="reelstat-stream",
        growing={"rating_lines": feed_path},
    )


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_tables(ws: Workspace, prefix: str, after: int = -1) -> DataFrame | None:
    """Union of the committed ``prefix/batch-*`` tables after batch ``after``."""
    by_batch = ws.numbered(f"{prefix}/batch")
    paths = [by_batch[b] for b in sorted(by_batch) if b > after]
    if not paths:
        return None
    return ws.spark.read.parquet(*paths)


def _foreach_batch_tables(ws: Workspace, prefix: str, shape: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        ws.table(
            f"{prefix}/batch-{batch_id:012d}",
            lambda: shape(batch).withColumn("batch_id", F.lit(int(batch_id)).cast("long")),
        )

    return write


def stream_ingest_rating_lines(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Valid feed lines as typed ratings, ingested as a stream (exactly once).

    Invalid lines go to a quarantine table written by a second query over
    the same stream.
    """
    feed_path = feed_path or table_path(data_dir, "rating_lines")
    ws = _workspace(spark, feed_path)
    base = f"{ws.root}/stream/ingest"
    parsed = parse_rating_lines(feed_stream(spark, feed_path))
    _run(
        valid_rating_rows(parsed)
        .writeStream.format("parquet")
        .option("path", f"{base}/ratings")
        .option("checkpointLocation", f"{base}/_checkpoint_ratings")
        .outputMode("append")
    )
    _run(
        rejected_rating_rows(parsed)
        .writeStream.format("parquet")
        .option("path", f"{base}/quarantine")
        .option("checkpointLocation", f"{base}/_checkpoint_quarantine")
        .outputMode("append")
    )
    return spark.read.schema(
        "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"
    ).parquet(f"{base}/ratings")


def stream_rejected_rating_lines(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """The quarantine table written by ``stream_ingest_rating_lines``."""
    feed_path = feed_path or table_path(data_dir, "rating_lines")
    stream_ingest_rating_lines(spark, data_dir, feed_path)
    ws = _workspace(spark, feed_path)
    return spark.read.schema("file_name string, line_no bigint, line string, reason string").parquet(
        f"{ws.root}/stream/ingest/quarantine"
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """The rating log with the streamed feed upserted, one row per user and movie.

    Each micro-batch is reduced to its winning row per pair and written as a
    batch table. Batches that arrived since the last run are merged into the
    stored ratings, of which only the buckets that change are rewritten. The
    latest row wins, so replays and restarts change nothing and a late line
    never replaces a newer one.
    """
    feed_path = feed_path or table_path(data_dir, "rating_lines")
    ws = _workspace(spark, feed_path, data_dir, ["ratings"])
    prefix = "stream/latest"
    rows = valid_rating_rows(parse_rating_lines(feed_stream(spark, feed_path)))
    _run(
        rows.writeStream.foreachBatch(_foreach_batch_tables(ws, prefix, merge_latest))
        .option("checkpointLocation", f"{ws.root}/{prefix}/_checkpoint")
    )
    store = RatingStore(ws, f"{prefix}/store")
    store.create(load_ratings(spark, data_dir))
    merged = store.version().feed
    newer = _batch_tables(ws, prefix, after=int(merged) if merged else -1)
    if newer is not None:
        store.merge(str(max(ws.numbered(f"{prefix}/batch"))), newer)
    return store.read()


def _batch_sums(ws: Workspace, prefix: str, rows: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame | None:
    """``keys``, ``n`` and ``sums`` over all rows that have streamed in; None before the first batch.

    Each batch adds its own sums as a small table, so a run costs as much as
    what arrived, and executors keep no state. Late rows add to their old
    groups when the batches are summed up.
    """
    counted = {"n": F.lit(1), **sums}

    def shape(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(*[F.sum(column).alias(name) for name, column in counted.items()])

    _run(
        rows.writeStream.foreachBatch(_foreach_batch_tables(ws, prefix, shape))
        .option("checkpointLocation", f"{ws.root}/{prefix}/_checkpoint")
    )
    batches = _batch_tables(ws, prefix)
    if batches is None:
        return None
    return batches.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counted])


def stream_ratings_per_movie_day(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Running per-movie daily counts and mean ratings of the streamed feed."""
    feed_path = feed_path or table_path(data_dir, "rating_lines")
    ws = _workspace(spark, feed_path)
    rows = valid_rating_rows(parse_rating_lines(feed_stream(spark, feed_path))).withColumn("day", rating_day("ts"))
    state = _batch_sums(ws, "stream/movie_day", rows, ["movie_id", "day"], {"rating_sum": F.col("rating")})
    if state is None:
        return spark.createDataFrame([], "movie_id bigint, day date, n bigint, mean_rating double")
    return state.select(
        "movie_id", "day", F.col("n").cast("long").alias("n"),
        (F.col("rating_sum") / F.col("n")).alias("mean_rating"),
    )


def stream_feed_rmse_daily(
    spark: SparkSession, data_dir: str, feed_path: str | None = None, lam: float = FINAL_LAMBDA
) -> DataFrame:
    """Error of the stored final model on the streamed feed, per UTC day of rating.

    The feed stream is joined with the model's static effect tables; missing
    effects count as 0, as for serving.
    """
    feed_path = feed_path or table_path(data_dir, "rating_lines")
    ws = _workspace(spark, feed_path, data_dir, ["ratings", "movies"])
    prefix = f"stream/rmse_daily_lam{lam:g}"
    model = RatingData(spark, data_dir).final_model(lam)
    rows = valid_rating_rows(parse_rating_lines(feed_stream(spark, feed_path)))
    scored = predict(model, with_year(enrich_ratings(rows, load_movies(spark, data_dir))), unseen="zero")
    error = F.col("rating") - F.col("prediction")
    state = _batch_sums(ws, prefix, scored.withColumn("day", rating_day("ts")), ["day"], {"sse": error * error})
    if state is None:
        return spark.createDataFrame([], "day date, n bigint, rmse double")
    return state.select(
        "day", F.col("n").cast("long").alias("n"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse")
    )


__all__ = [
    "feed_stream",
    "stream_feed_rmse_daily",
    "stream_ingest_rating_lines",
    "stream_latest_ratings",
    "stream_ratings_per_movie_day",
    "stream_rejected_rating_lines",
]
