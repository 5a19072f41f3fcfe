"""Readers and keys shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.plans.workspace import checkpointed

__all__ = ["ascii_lower", "checkpointed", "read_table", "text_key"]

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; with the document id it tells apart rows that repeat an id."""
    return F.xxhash64(text)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
