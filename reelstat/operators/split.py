"""Reproducible, exactly sized stratified splits.

The outcome is cut into at most four strata at its distinct 0/25/50/75/100%
quantiles. Within each stratum of ``n`` rows, rows are ordered by
``md5(salt:user_id:movie_id)`` and then by their own values, and the first
``(n * percent + 99) div 100`` rows are held out. The result depends only on
the data, never on partitioning or arrival order.

Scale: a window partitioned by stratum would push every row through at most
four tasks. Instead, rows are counted per ``(stratum, hash prefix)`` bucket
(a partial aggregate), running totals over that small table find the one
bucket per stratum that straddles the quota, and only the rows of those
buckets are ranked with a window. Every other row is marked by comparing its
bucket with the cut, a narrow map with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import hex_prefix_bucket, split_hash
from reelstat.operators.prepare import spread

QUANTILE_POINTS = [0.0, 0.25, 0.5, 0.75, 1.0]
INNER_POINTS = [0.25, 0.5, 0.75]

# Rows per hash bucket aimed at when the bucket width is chosen from the row
# count: the bucket table has about n / 4096 rows, and the one bucket per
# stratum that is ranked row by row has about 4096 rows, from thousands of
# rows to trillions (at most 16^7 buckets per stratum).
ROWS_PER_BUCKET = 4096
MAX_BUCKET_DIGITS = 7
# Bucket widths above this search the cut in two levels (16^3 coarse buckets).
COARSE_DIGITS = 3


def bucket_digits_for(n_rows: int) -> int:
    """Hex digits of the hash prefix so that buckets hold about ``ROWS_PER_BUCKET`` rows."""
    digits = 1
    while digits < MAX_BUCKET_DIGITS and n_rows / (16**digits) > ROWS_PER_BUCKET:
        digits += 1
    return digits


Materialize = Callable[[DataFrame, str], DataFrame]


def _inner(values: Sequence[float | None]) -> list[float]:
    distinct = sorted({v for v in values if v is not None})
    return distinct[1:-1] if len(distinct) > 2 else []


def quantile_breaks_and_count(df: DataFrame, col: str = "rating") -> tuple[list[float], int]:
    """Inner strata breaks from exact quantiles, and the row count, in one pass.

    Spark's exact ``percentile`` keeps one counter per distinct value, which
    is tiny for star ratings; use ``approx_quantile_breaks`` for labels with
    many distinct values.
    """
    row = df.agg(
        F.percentile(F.col(col), QUANTILE_POINTS).alias("q"), F.count(F.lit(1)).alias("n")
    ).first()
    return _inner(row["q"] or []), int(row["n"])


def quantile_breaks(df: DataFrame, col: str = "rating") -> list[float]:
    """Inner strata breaks from exact quantiles (linear interpolation)."""
    return quantile_breaks_and_count(df, col)[0]


def approx_quantile_breaks(
    df: DataFrame, col: str = "rating", relative_error: float = 0.001
) -> list[float]:
    """Inner strata breaks from approximate quartiles and the exact extremes.

    ``percentile_approx`` with accuracy ``1 / relative_error`` guarantees a
    rank error of at most ``relative_error * n`` and merges per-partition
    summaries, so a skewed or huge column costs one pass and little memory.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(
        F.min(col).alias("lo"),
        F.max(col).alias("hi"),
        F.percentile_approx(F.col(col), INNER_POINTS, accuracy).alias("q"),
    ).first()
    return _inner([row["lo"], *(row["q"] or []), row["hi"]])


def stratum_expr(breaks: Sequence[float], col: str = "rating") -> Column:
    """Number of breaks strictly below the value (a break goes to the lower group)."""
    expr: Column = F.lit(0)
    for b in breaks:
        expr = expr + (F.col(col) > F.lit(float(b))).cast("int")
    return expr.cast("int")


def rating_strata(
    df: DataFrame, col: str = "rating", breaks: Sequence[float] | None = None
) -> DataFrame:
    """Add ``stratum`` (0-3), the quartile group of ``col``."""
    if breaks is None:
        breaks = quantile_breaks(df, col)
    return df.withColumn("stratum", stratum_expr(breaks, col))


def approx_rating_strata(
    df: DataFrame, col: str = "rating", relative_error: float = 0.001
) -> DataFrame:
    """``rating_strata`` with approximate inner quartiles, for large continuous labels."""
    return rating_strata(df, col, approx_quantile_breaks(df, col, relative_error))


def _case(key: Column, mapping: dict, default) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = key.isNull() if k is None else key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _find_cuts(
    counts: DataFrame,
    strata_col: str,
    bucket: str,
    percent: int | None = None,
    quota_of: dict | None = None,
) -> dict:
    """Per stratum, the bucket where the running count reaches the quota.

    ``counts`` has one row per ``(stratum, bucket)`` with ``_cnt``. The quota
    is ``(total * percent + 99) div 100`` of the stratum, or given per
    stratum. Returns ``{stratum: (cut bucket, rows still needed in it)}``;
    strata with a zero quota are absent. The result has one row per stratum,
    a handful of scalars that are brought to the driver.
    """
    running = Window.partitionBy(strata_col).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.withColumn("_cum", F.sum("_cnt").over(running))
    if quota_of is None:
        ranked = ranked.withColumn(
            "_quota",
            F.expr(f"(sum(_cnt) OVER (PARTITION BY `{strata_col}`) * {int(percent)} + 99) div 100"),
        )
    else:
        ranked = ranked.withColumn("_quota", _case(F.col(strata_col), quota_of, 0))
    rows = (
        ranked.where((F.col("_quota") > 0) & (F.col("_cum") >= F.col("_quota")))
        .groupBy(strata_col)
        .agg(
            F.min_by(
                F.struct(
                    F.col(bucket).alias("cut"),
                    (F.col("_quota") - (F.col("_cum") - F.col("_cnt"))).alias("need"),
                ),
                F.col(bucket),
            ).alias("c")
        )
        .select(strata_col, "c.cut", "c.need")
        .collect()
    )
    return {r[strata_col]: (int(r["cut"]), int(r["need"])) for r in rows}


def stratified_split(
    df: DataFrame,
    salt: str,
    percent: int,
    strata_col: str = "stratum",
    id_cols: Sequence[str] = ("user_id", "movie_id"),
    tie_cols: Sequence[str] = ("ts", "rating"),
    bucket_digits: int | None = None,
    n_rows: int | None = None,
    materialize: Materialize | None = None,
) -> DataFrame:
    """Add ``is_holdout``: the first ``ceil(n * percent / 100)`` rows of each stratum.

    Rows are ordered by the salted hash of ``id_cols``, then ``id_cols``, then
    ``tie_cols`` ascending with NULLs first. Exact repeats are interchangeable.
    The quota is computed in integers. The bucket width follows ``n_rows``
    (counted when not given) unless ``bucket_digits`` fixes it; it changes
    the work, never the result. ``materialize`` may keep the rows with their
    buckets, which both the bucket counts and the marking read.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie in 0..100")
    if bucket_digits is None:
        bucket_digits = bucket_digits_for(df.count() if n_rows is None else n_rows)
    # The hash is wider than a rating, so it isn't kept: only rows of the cut buckets need it again.
    h = split_hash(salt, *id_cols)
    b = "_split_bucket"
    keyed = df.withColumn(b, hex_prefix_bucket(h, bucket_digits))
    if materialize is not None:
        keyed = materialize(keyed, "keyed")

    counts = keyed.groupBy(strata_col, b).agg(F.count(F.lit(1)).alias("_cnt"))
    if bucket_digits <= COARSE_DIGITS:
        found = _find_cuts(counts, strata_col, b, percent=percent)
    else:
        # Two levels keep every window small: first the coarse bucket that
        # straddles each quota, then the fine buckets inside it only.
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        shift = 16 ** (bucket_digits - COARSE_DIGITS)
        coarse = counts.groupBy(strata_col, F.floor(F.col(b) / shift).alias("_coarse")).agg(
            F.sum("_cnt").alias("_cnt")
        )
        coarse_cut = _find_cuts(coarse, strata_col, "_coarse", percent=percent)
        coarse_of = {k: v[0] for k, v in coarse_cut.items()}
        inside = counts.where(
            F.floor(F.col(b) / shift) == _case(F.col(strata_col), coarse_of, -1)
        )
        need_in_coarse = {k: v[1] for k, v in coarse_cut.items()}
        found = _find_cuts(inside, strata_col, b, quota_of=need_in_coarse)
        counts.unpersist()
    cut_of = {k: v[0] for k, v in found.items()}
    need_of = {k: v[1] for k, v in found.items()}

    cut_col = _case(F.col(strata_col), cut_of, -1)
    need_col = _case(F.col(strata_col), need_of, 0)

    order: list[Column] = [h] + [F.col(c).asc() for c in id_cols]
    order += [F.col(c).asc_nulls_first() for c in tie_cols]

    settled = keyed.where(F.col(b) != cut_col).withColumn(
        "is_holdout", F.col(b) < cut_col
    )
    straddle = (
        keyed.where(F.col(b) == cut_col)
        .withColumn(
            "_rn", F.row_number().over(Window.partitionBy(strata_col).orderBy(*order))
        )
        .withColumn("is_holdout", F.col("_rn") <= need_col)
        .drop("_rn")
    )
    return settled.unionByName(straddle).drop(b)


def keep_known_keys(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = ("movie_id", "user_id")
) -> DataFrame:
    """Holdout rows whose every key occurs in ``train`` (one semi join per key)."""
    out = holdout
    for k in keys:
        out = out.join(train.select(k).distinct(), on=k, how="left_semi")
    return out.select(*holdout.columns)


def removed_rows(holdout: DataFrame, kept: DataFrame) -> DataFrame:
    """Holdout rows equal to no kept row in all columns (NULL equals NULL)."""
    cols = holdout.columns
    right = kept.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = eq if cond is None else cond & eq
    return holdout.join(right, cond, "left_anti")


def append_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Multiset union by column name; duplicates are kept."""
    return first.unionByName(second)


def mark_holdout(
    df: DataFrame,
    salt: str,
    percent: int,
    label_col: str = "rating",
    breaks: Sequence[float] | None = None,
    materialize: Materialize | None = None,
) -> DataFrame:
    """Add ``stratum`` (quartile group of ``label_col``) and ``is_holdout``: ``percent`` % of each stratum."""
    df = spread(df)
    n_rows = None
    if breaks is None:
        breaks, n_rows = quantile_breaks_and_count(df, label_col)
    strat = rating_strata(df, label_col, breaks)
    return stratified_split(strat, salt, percent, n_rows=n_rows, materialize=materialize)


def label_split(
    marked: DataFrame, cold: str = "return", keep_label: str = "dev", holdout_label: str = "validation"
) -> DataFrame:
    """Replace the marks of ``mark_holdout`` by ``split``, so that every held-out user and movie is known.

    A held-out row is *cold* when its user or its movie occurs in no kept row.
    ``cold='return'`` gives cold rows back to the kept side, so no row is lost;
    ``cold='drop'`` discards them.
    """
    if cold not in ("return", "drop"):
        raise ValueError("cold must be 'return' or 'drop'")
    keep = marked.where(~F.col("is_holdout")).drop("stratum", "is_holdout")
    hold = marked.where(F.col("is_holdout")).drop("stratum", "is_holdout")
    cols = keep.columns
    users = keep.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    movies = keep.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    hold = hold.join(users, "user_id", "left").join(movies, "movie_id", "left")
    known = F.col("_user_known").isNotNull() & F.col("_movie_known").isNotNull()
    if cold == "return":
        hold = hold.withColumn("split", F.when(known, holdout_label).otherwise(keep_label))
    else:
        hold = hold.where(known).withColumn("split", F.lit(holdout_label))
    return keep.withColumn("split", F.lit(keep_label)).unionByName(hold.select(*cols, "split"))


def holdout_split(
    df: DataFrame,
    salt: str,
    percent: int,
    cold: str = "return",
    keep_label: str = "dev",
    holdout_label: str = "validation",
) -> DataFrame:
    """Add ``split``: a stratified holdout whose every user and movie is known."""
    return label_split(mark_holdout(df, salt, percent), cold, keep_label, holdout_label)
