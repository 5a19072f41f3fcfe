"""Joins and derived columns that prepare ratings for splitting and modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import rated_at, rating_year


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach ``title`` and ``genres`` to every rating; unknown movies keep NULLs.

    ``movies.movie_id`` is unique, so the left join never multiplies a rating.
    The catalogue is a dimension table: Spark broadcasts it when its file
    statistics say it is small and falls back to a shuffled join otherwise,
    where adaptive skew handling splits a movie that holds many ratings.
    """
    return ratings.join(
        movies.select("movie_id", "title", "genres"), on="movie_id", how="left"
    ).select(*ratings.columns, "title", "genres")


def input_bytes(df: DataFrame, max_files: int) -> int | None:
    """Total size of the files ``df`` reads, or None beyond ``max_files`` files.

    Only file metadata is read (no Spark job). The file count bounds the
    status calls, so a large table answers None at once.
    """
    files = df.inputFiles()
    if len(files) > max_files:
        return None
    sc = df.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = sc._jvm.org.apache.hadoop.fs.Path(f)
        total += int(path.getFileSystem(conf).getFileStatus(path).getLen())
    return total


# Inputs below this size are cheap to shuffle whole; only they are spread.
SPREAD_MAX_BYTES = 1 << 30


def spread(df: DataFrame) -> DataFrame:
    """Give a step that reads every column at least one task per core.

    A small input written as a few files of one row group each scans as a few
    tasks, which would put every map-side step (hashing, partial aggregation,
    join probes) on a few cores. Such an input (fewer files than cores, under
    ``SPREAD_MAX_BYTES`` in all) is shuffled by a hash of all columns; a
    round-robin shuffle would first sort every partition to stay
    deterministic on retry. Larger inputs are returned as they are: they scan
    as one task per row group already. The decision reads file metadata
    only, never runs a job, so it costs nothing on a large table. Use it
    only where all columns are needed, since it stops column pruning.
    Streams are left as they are.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(df, max_files=target - 1)
    if size is None or size == 0 or size > SPREAD_MAX_BYTES:
        return df
    return df.repartition(target, *[F.col(c) for c in df.columns])


def add_rating_year(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``rated_at`` (TIMESTAMP) and ``year`` (UTC calendar year of ``ts``)."""
    return df.withColumn("rated_at", rated_at(ts_col)).withColumn(
        "year", rating_year(ts_col)
    )


def with_year(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add only ``year``, the key of the year effect."""
    return df.withColumn("year", rating_year(ts_col))
