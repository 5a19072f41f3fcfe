"""Shards: equally many documents, no gaps, few moves when a shard is added."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm.sharding import fill_shards, shard_documents, write_shards


@pytest.mark.parametrize(("rows", "shards", "block"), [(1000, 7, 16), (1000, 24, 8192), (5, 24, 8192), (0, 24, 8192)])
def test_shards_hold_equally_many_documents_without_gaps(spark, rows, shards, block):
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(9).alias("shard"), F.lit("x").alias("place"))
    slots: dict[int, list[int]] = {}
    found = shard_documents(docs, shards, block).collect()
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(r["doc"]["doc_id"] for r in found) == list(range(rows))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(rows // shards <= len(slots.get(i, [])) <= -(-rows // shards) for i in range(shards))


def test_repeated_ids_stay_together(spark):
    rows = [(1, "a")] * 30 + [(None, "b")] * 3 + [(i, "") for i in range(2, 40)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert len(found) == len(rows) and len({(r["shard"], r["slot"]) for r in found}) == len(rows)
    assert len({r["shard"] for r in found if r["doc"]["doc_id"] == 1}) == 1


def test_written_shards_hold_the_documents(spark, scratch):
    docs = spark.createDataFrame([(i, "é" * i) for i in range(100)], "doc_id long, text string")
    write_shards(docs, f"file://{scratch}/shards", 5)
    one = spark.read.parquet(f"file://{scratch}/shards/shard=3").select("doc.*")
    assert one.count() == 20 and one.join(docs, ["doc_id", "text"]).count() == 20


def test_another_shard_moves_few_documents():
    counts = np.random.default_rng(1).integers(0, 9, 1 << 14).tolist()
    owners = [[s for cell in fill_shards(counts, shards) for s, n in cell for _ in range(n)] for shards in (24, 25)]
    moved = np.mean(np.array(owners[0]) != np.array(owners[1]))
    assert 1 / 25 <= moved < 0.1
