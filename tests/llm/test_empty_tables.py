"""Every corpus operation takes tables without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.llm import bpe, hosts, licenses, packing, quality, search, toxicity, warc


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def test_documents(docs, labels):
    found = [
        toxicity.score_toxicity(docs, labels),
        licenses.label_licences(docs),
        bpe.encode_documents(docs),
        packing.pack_documents(docs),
        quality.drop_low_quality(docs, labels),
    ]
    assert [table.count() for table in found] == [0] * 5


def test_labels_without_documents_and_documents_without_labels(spark, docs, labels):
    some = spark.createDataFrame([(1, 1, 1), (2, 0, 0)], labels.schema)
    assert toxicity.score_toxicity(docs, some).count() == quality.drop_low_quality(docs, some).count() == 0
    prose = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(30)), "en", "a")], docs.schema)
    assert toxicity.score_toxicity(prose, labels).first()["score"] == 0
    assert quality.drop_low_quality(prose, labels).count() == 1


def test_pages_and_vectors(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc.write_archives(warc.mark_revisits(pages), f"file://{scratch}/w")
    assert warc.read_archives(index, 2).count() == 0
    assert hosts.judge_pages(pages.select("page_id", "url", F.lit(None).cast("boolean").alias("is_bad"))).count() == 0
    vectors = search.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert search.top_matches(vectors, vectors).count() == 0
