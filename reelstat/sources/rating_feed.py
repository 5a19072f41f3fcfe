"""Parsing and validation of the raw ``user::movie::rating::ts`` rating feed.

Every line lands in exactly one of two outputs: a typed rating row, or a
quarantine row with the first reason that applies, in this order:

``blank``  nothing but white space;
``fields`` not exactly four ``::``-separated fields after trimming the line;
``id``     user or movie id empty or not a 64-bit decimal integer;
``rating`` empty, not a plain decimal, off the half-star grid, or outside 0.5-5;
``ts``     not ASCII digits, or outside 0 .. 4102444799 (before 2100).

All checks are built-in Column expressions (regular expressions and
``try_cast``), so validation runs inside code generation with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.prepare import spread

# Characters removed from both ends of a line, and from both ends of a field.
LINE_BLANKS = " \t\r\n"
FIELD_BLANKS = " \t"

MAX_TS = 4102444799  # 2099-12-31 23:59:59 UTC

DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
HALF_STAR_TEXT = r"^[0-9]+(\.(0+|50*))?\z"

REASONS = ("blank", "fields", "id", "rating", "ts")


def _field(parts: Column, i: int) -> Column:
    return F.btrim(F.get(parts, i), F.lit(FIELD_BLANKS))


def _valid_id(text: Column) -> Column:
    return text.rlike(DIGITS) & text.try_cast("bigint").isNotNull()


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields and a ``reason`` (NULL for a valid line).

    Adds ``user_id, movie_id, rating, ts`` (NULL unless the line is valid) and
    ``reason``. Lines repeating other lines are kept each time. The trimmed
    fields are computed once, as columns, and every check reads them.
    """
    base = lines.columns
    fields = spread(lines).select(
        *base,
        F.split(F.btrim(F.col(line_col), F.lit(LINE_BLANKS)), "::", -1).alias("_parts"),
    ).select(
        *base,
        F.size("_parts").alias("_n"),
        _field(F.col("_parts"), 0).alias("_user"),
        _field(F.col("_parts"), 1).alias("_movie"),
        _field(F.col("_parts"), 2).alias("_rating"),
        _field(F.col("_parts"), 3).alias("_ts"),
        (F.length(F.btrim(F.col(line_col), F.lit(LINE_BLANKS))) == 0).alias("_blank"),
    )
    user_txt, movie_txt = F.col("_user"), F.col("_movie")
    rating_txt, ts_txt = F.col("_rating"), F.col("_ts")
    rating_val = rating_txt.try_cast("double")
    ts_val = ts_txt.try_cast("bigint")

    id_ok = _valid_id(user_txt) & _valid_id(movie_txt)
    rating_ok = (
        rating_txt.rlike(PLAIN_DECIMAL)
        & rating_txt.rlike(HALF_STAR_TEXT)
        & (rating_val >= 0.5)
        & (rating_val <= 5.0)
    )
    ts_ok = ts_txt.rlike(DIGITS) & ts_val.isNotNull() & (ts_val <= MAX_TS)

    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_n") != 4, F.lit("fields"))
        .when(~id_ok, F.lit("id"))
        .when(~rating_ok, F.lit("rating"))
        .when(~ts_ok, F.lit("ts"))
    )
    checked = fields.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select(
        *base,
        "reason",
        F.when(valid, user_txt.try_cast("bigint")).alias("user_id"),
        F.when(valid, movie_txt.try_cast("bigint")).alias("movie_id"),
        F.when(valid, rating_val).alias("rating"),
        F.when(valid, ts_val).alias("ts"),
    )


def valid_rating_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, keyed by ``(file_name, line_no)``."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def rejected_rating_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the original line, unchanged, with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def ingest_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid feed lines as typed ratings (one row per valid line)."""
    return valid_rating_rows(parse_rating_lines(lines))


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that fail validation, with the reason."""
    return rejected_rating_rows(parse_rating_lines(lines))
