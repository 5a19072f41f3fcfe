"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return documents
with all their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstat.llm.language import drop_unknown_languages
from reelstat.llm.packing import pack_documents
from reelstat.llm.quality import drop_low_quality
from reelstat.llm.simhash import drop_near_duplicates
from reelstat.llm.tables import read_table
from reelstat.plans.workspace import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts in none of the languages that the documents name."""
    return drop_unknown_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops short, repetitive and junk texts."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages on the documents of a data folder; each writes its result to the shared folder."""
    folder = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
