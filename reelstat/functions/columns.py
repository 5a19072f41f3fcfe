"""Column expressions used across the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_day(ts: Column | str = "ts") -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone.

    ``date_from_unix_date`` counts days since 1970-01-01 without any zone, so
    946684799 is 1999-12-31 and 946684800 is 2000-01-01 in every session.
    """
    days = F.floor(col_or_name(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def rating_year(ts: Column | str = "ts") -> Column:
    """UTC calendar year of epoch seconds (NULL for a NULL ``ts``)."""
    return F.year(rating_day(ts)).cast("int")


def rated_at(ts: Column | str = "ts") -> Column:
    """The instant ``ts`` seconds after the epoch, as a TIMESTAMP."""
    return F.timestamp_seconds(col_or_name(ts))


def split_hash(salt: str, *cols: str) -> Column:
    """Lower-case hex MD5 of ``salt:col1:col2...`` with ids written in decimal.

    This is the reproducible ordering key of the stratified splits: it depends
    only on the row's identifying values, never on partitioning or row order.
    """
    parts = [F.lit(salt)] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def hex_prefix_bucket(hash_col: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of a hash as a non-negative integer."""
    return F.conv(F.substring(hash_col, 1, digits), 16, 10).cast("long")


def round_half_up(c: Column | str, decimals: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``, the same in Spark and DuckDB."""
    scale = float(10**decimals)
    return F.floor(col_or_name(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def null_safe_eq(left: Column, right: Column) -> Column:
    """Equality in which NULL equals NULL (a NULL key is a key of its own)."""
    return left.eqNullSafe(right)


def is_whole(c: Column | str) -> Column:
    """True when a rating is a whole number of stars."""
    x = col_or_name(c)
    return x == F.floor(x)


def on_half_star_scale(c: Column | str) -> Column:
    """True for 0.5, 1.0, ..., 5.0; False otherwise (NULL stays NULL)."""
    x = col_or_name(c)
    return (x >= 0.5) & (x <= 5.0) & (x * 2 == F.floor(x * 2))
