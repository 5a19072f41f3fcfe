"""Exact nearest vectors by inner product, term at a time.

Vectors are dealt into blocks, and every block of queries meets every block of
candidates in a task of its own. There each dimension is a term: a query's
weight times the posting list of the candidates' weights is added to the
query's row of scores. The best of each block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``weights``: floor(scale * x) of every component of ``embedding``.

    Vectors that are null or hold a null or a component that isn't finite are left out.
    """
    x = F.col("embedding")
    whole = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(whole).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("weights"))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their weights, a row per dimension; shorter vectors end in zeros."""
    table = table.sort_by("vec_id")
    lists = table.column("weights").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((width, len(lists)), dtype=np.int64)
    rows = np.repeat(np.arange(len(lists)), lengths)
    matrix[np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths), rows] = lists.flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), matrix


def _width(table: pa.Table) -> int:
    return max(table.column("weights").combine_chunks().value_lengths().to_pylist(), default=0)


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5, query_block: int = 1024, block: int = 4096) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``weights`` (whole numbers). Ties go to the
    smaller ``vec_id``; a candidate with the query's own id doesn't count. If
    there are fewer than ``k`` candidates, all are returned. Repeated queries
    count once, repeated candidates as often as they occur.
    """
    queries = queries.dropDuplicates(["vec_id"])
    numbers = [max(1, -(-table.count() // size)) for table, size in ((queries, query_block), (candidates, block))]

    def dealt(table: DataFrame, own: int) -> DataFrame:
        names = ["query_block", "block"]
        hashed = F.pmod(F.xxhash64("vec_id"), F.lit(numbers[own])).cast("int").alias(names[own])
        other = F.explode(F.sequence(F.lit(0), F.lit(numbers[1 - own] - 1))).alias(names[1 - own])
        return table.select("vec_id", "weights", hashed, other).groupBy(*names)

    def score(asked: pa.Table, there: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if asked.num_rows and there.num_rows:
            width = max(_width(asked), _width(there))
            (query_ids, weights), (ids, postings) = _matrix(asked, width), _matrix(there, width)
            for start in range(0, len(query_ids), 128):
                own = query_ids[start : start + 128]
                scores = np.zeros((len(own), len(ids)), dtype=np.int64)
                for weight, posting in zip(weights[:, start : start + 128], postings, strict=True):
                    scores += np.multiply.outer(weight, posting)
                for query, row in zip(own, scores, strict=True):
                    others = ids != query
                    row, rest = row[others], ids[others]
                    if len(row) > k:
                        best = np.flatnonzero(row >= np.partition(row, -k)[-k])
                        row, rest = row[best], rest[best]
                    order = np.argsort(-row, kind="stable")[:k]
                    found[0] += [query] * len(order)
                    found[1] += rest[order].tolist()
                    found[2] += row[order].tolist()
        return pa.table([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    best = dealt(queries, 0).cogroup(dealt(candidates, 1)).applyInArrow(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors.where(F.col("vec_id") % 50 == 0), vectors)
