"""Profiles of a rating table: counts, distributions, samples and sparsity.

All are single aggregations (with map-side partial aggregation) or short
chains of them; only scalars such as a minimum and maximum reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.binning import histogram_bin, histogram_edges, python_bin
from reelstat.functions.columns import is_whole, rating_day, rating_year

HISTOGRAM_SCHEMA = "bin int, lo double, hi double, n bigint"


def distinct_users_movies(df: DataFrame) -> DataFrame:
    """Exact ``n_users, n_movies``."""
    return df.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def distinct_genre_combinations(df: DataFrame) -> DataFrame:
    """Distinct whole ``genres`` strings; NULL counts as one more value.

    ``count(DISTINCT genres)`` would skip NULL, so the struct of the value is
    counted instead (a struct is never NULL itself).
    """
    return df.agg(F.count_distinct(F.struct("genres")).alias("n"))


def single_genres(df: DataFrame) -> DataFrame:
    """Each ``|``-separated genre name with the number of movies that carry it."""
    pairs = df.where(F.col("genres").isNotNull()).select("movie_id", "genres").distinct()
    pieces = pairs.select(
        "movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre")
    ).where(F.length("genre") > 0)
    return pieces.groupBy("genre").agg(F.count_distinct("movie_id").alias("n_movies"))


def matrix_density(df: DataFrame) -> DataFrame:
    """``n_ratings`` against ``n_cells = users x movies`` and their ratio."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("_u"),
        F.count_distinct("movie_id").alias("_m"),
    )
    cells = (F.col("_u") * F.col("_m")).cast("long")
    return agg.select(
        "n_ratings",
        cells.alias("n_cells"),
        F.when(cells > 0, F.col("n_ratings") / cells).alias("density"),
    )


def ratings_per_key(df: DataFrame, key: str) -> DataFrame:
    """``key, n``: rows per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def movie_titles(df: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, title)`` pairs."""
    return df.select("movie_id", "title").distinct()


def preview(
    df: DataFrame,
    n: int = 6,
    order: Sequence[str] = ("user_id", "movie_id", "ts", "rating"),
) -> DataFrame:
    """The first ``n`` rows in a fixed order, with ``rank`` 1..n.

    ``orderBy(...).limit(n)`` runs as a distributed top-k; only the ``n``
    chosen rows are numbered.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(int(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*keys))).select(
        "rank", *df.columns
    )


def ratings_by_year(df: DataFrame) -> DataFrame:
    """``year, n, mean_rating, half_star_share`` per UTC year of rating."""
    return (
        df.withColumn("year", rating_year("ts"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("rating").alias("mean_rating"),
            F.avg((~is_whole("rating")).cast("double")).alias("half_star_share"),
        )
    )


def ratings_per_movie_day(df: DataFrame) -> DataFrame:
    """``movie_id, day, n, mean_rating`` per movie and UTC calendar day of rating.

    Every row counts, repeats included. Partial sums per task come before the
    shuffle, so a movie holding a large share of the rows moves one row per
    task and day, not its rows. The mean is the rating sum over the count,
    as the streaming job keeps it.
    """
    return (
        df.withColumn("day", rating_day("ts"))
        .groupBy("movie_id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_sum"))
        .select("movie_id", "day", F.col("n").cast("long").alias("n"), (F.col("_sum") / F.col("n")).alias("mean_rating"))
    )


def ratings_by_genre_combination(df: DataFrame) -> DataFrame:
    """``genres, n, n_movies, mean_rating`` per whole genres string (NULL is a group)."""
    return df.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )


def histogram(values: DataFrame, col: str, bins: int, log10: bool = False) -> DataFrame:
    """``bin, lo, hi, n`` for one numeric column, empty bins included.

    Bins are right-closed and centred on multiples of the width (see
    ``reelstat.functions.binning``). NULL values are left out; with no values
    the result is empty.
    """
    spark = values.sparkSession
    x = F.log10(F.col(col)) if log10 else F.col(col).cast("double")
    xs = values.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = xs.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if stats["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    width, origin = histogram_edges(float(stats["lo"]), float(stats["hi"]), bins)
    n_bins = python_bin(float(stats["hi"]), width, origin) + 1
    counts = xs.groupBy(histogram_bin(F.col("x"), width, origin).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    frame = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    lo = F.lit(origin) + F.col("bin") * F.lit(width)
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            lo.alias("lo"),
            (lo + F.lit(width)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def user_mean_rating(
    train: DataFrame,
    min_users: int = 100,
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Raw mean rating per user, kept only when there are ``min_users`` users.

    The threshold counts users, not a user's ratings: the filter follows an
    ungrouped summary, so it sees the number of users. Use
    ``active_user_mean_rating`` to keep users with many ratings. The user
    count is one scalar, so the decision is made on the driver.
    ``materialize`` may write the means once, so that counting them and
    returning them do not aggregate the ratings twice.
    """
    means = train.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    if materialize is not None:
        means = materialize(means, "user_means")
    if means.count() >= int(min_users):
        return means
    return means.where(F.lit(False))


def active_user_mean_rating(train: DataFrame, min_ratings: int = 100) -> DataFrame:
    """Mean rating and count of users with at least ``min_ratings`` ratings."""
    return (
        train.groupBy("user_id")
        .agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(int(min_ratings)))
    )


def sample_keys(df: DataFrame, key: str, n: int = 100, seed: int = 1) -> DataFrame:
    """A reproducible uniform sample of ``n`` distinct ``key`` values.

    Each value is ranked by the MD5 of ``seed:value``, a pseudo-random order
    that depends on neither partitioning nor row order; the lowest ``n`` are
    kept by a distributed top-k. All values are kept when there are fewer.
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return (
        df.select(key)
        .where(F.col(key).isNotNull())
        .distinct()
        .orderBy(h, F.col(key))
        .limit(int(n))
    )


def presence_matrix(dev: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, movie_id, rated`` for every sampled user and sampled movie.

    Both samples are bounded by their sample size, so they are broadcast.
    Pairs are made by an equi-join on a movie slot number (each user row is
    expanded to the slots ``1..n_movies``), and ``rated`` is 1 where the user
    has a development row for the movie.
    """
    spark = dev.sparkSession
    u = users.select("user_id")
    m = movies.select("movie_id").withColumn(
        "slot", F.row_number().over(Window.orderBy("movie_id"))
    )
    n_movies = m.count()
    if n_movies == 0:
        return spark.createDataFrame([], "user_id bigint, movie_id bigint, rated int")
    pairs = u.withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(int(n_movies))))).join(
        F.broadcast(m), "slot"
    )
    rated = (
        dev.join(F.broadcast(u), "user_id", "left_semi")
        .join(F.broadcast(m.select("movie_id")), "movie_id", "left_semi")
        .select("user_id", "movie_id")
        .distinct()
        .withColumn("rated", F.lit(1))
    )
    return pairs.join(rated, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", F.col("rated").cast("int").alias("rated")
    )
