"""Connected components of a graph given as links, at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import checkpointed


def _small_star(links: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root")))


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node, root``.

    ``links`` has columns ``node`` and ``root`` of one numeric type, with
    ``root < node``. Roots themselves get no row. The links are rewritten by
    small-star and large-star steps until every component is a star around its
    smallest node. Minima are partial aggregates, so a node with very many
    links needs no task that holds them all. No links give no rows.
    """
    state = None
    links = checkpointed(links.distinct())
    while True:
        row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if row[0] == 0 or (row[0], row[1]) == state:
            return links
        state = (row[0], row[1])
        links = checkpointed(_small_star(_large_star(links)).distinct())
