"""Shards of equally many documents by a consistent-hash ring with bounded loads.

Each shard stands at many places (virtual nodes) of a ring, and a document goes
to the first shard clockwise from the hash of its id. A shard takes no more
than its share of all documents; what is beyond it continues clockwise to the
next shard with room. So counts differ by at most one, and another shard moves
few documents between the old ones.

The ring is cut into a fixed number of cells. Only the documents' number in
each cell reaches the driver, and only the few cells that several shards share
are cut by rank.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_left

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table, text_key
from reelstat.plans.workspace import shared_folder

CELL_BITS = 16
#: Places on the ring are numbers of this many bits.
RING_BITS = 56
NODES = 128


def place_on_ring(doc_id: Column) -> Column:
    """Where a document stands on the ring."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - RING_BITS)


def fill_shards(counts: list[int], shards: int, nodes: int = NODES) -> list[list[tuple[int, int]]]:
    """For every cell of the ring, the shards that take its documents and how many each takes.

    ``counts`` are the documents in each cell. A shard first takes documents
    for which it comes first, then those that found the shards before it full.
    """
    ring = sorted((xxhash.xxh64_intdigest(f"{shard}:{i}") % len(counts), shard) for shard in range(shards) for i in range(nodes))
    room = [sum(counts) // shards + (shard < sum(counts) % shards) for shard in range(shards)]
    takers: list[list[tuple[int, int]]] = [[] for _ in counts]

    def offer(cell: int, node: int, n: int) -> int:
        """Offers ``n`` documents to the shard at ``node`` and returns how many it can't take."""
        shard = ring[node % len(ring)][1]
        taken = min(n, room[shard])
        if taken:
            takers[cell].append((shard, taken))
            room[shard] -= taken
        return n - taken

    first = [bisect_left(ring, (cell,)) for cell in range(len(counts))]
    left = [offer(cell, first[cell], n) for cell, n in enumerate(counts)]
    for cell, n in enumerate(left):
        node = first[cell]
        while n:
            node += 1
            n = offer(cell, node, n)
    return takers


def _shard_ranges(places: DataFrame, shards: int) -> tuple[DataFrame, int]:
    """Rows ``cell, ranges`` (where each shard's part of the cell starts) and the number of all documents."""
    cell = F.shiftright("place", RING_BITS - CELL_BITS).cast("int").alias("cell")
    counts = [0] * (1 << CELL_BITS)
    for row in places.groupBy(cell).count().collect():
        counts[row["cell"]] = row["count"]
    takers = fill_shards(counts, shards)
    cuts = {c: [sum(n for _, n in t[:i]) for i in range(1, len(t))] for c, t in enumerate(takers) if len(t) > 1}
    found: dict[tuple[int, int], int] = {}
    if cuts:
        spark = places.sparkSession
        wanted = spark.createDataFrame([(c, n + 1) for c, ns in cuts.items() for n in ns], "cell int, rank int")
        shared = places.select("place", cell).join(F.broadcast(wanted.select("cell").distinct()), "cell")
        ranked = shared.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("place")))
        found = {(r["cell"], r["rank"] - 1): r["place"] for r in ranked.join(F.broadcast(wanted), ["cell", "rank"]).collect()}
    rows = [(c, [(found[c, n] if n else 0, shard) for n, (shard, _) in zip([0, *cuts.get(c, [])], t, strict=True)]) for c, t in enumerate(takers) if t]
    return places.sparkSession.createDataFrame(rows, "cell int, ranges array<struct<start: long, shard: int>>"), sum(counts)


def shard_documents(docs: DataFrame, shards: int = 24, block: int = 8192) -> DataFrame:
    """Deals all documents into ``shards`` shards: ``doc`` (all columns), ``shard`` and ``slot``.

    ``slot`` numbers the documents of a shard from 0 without gaps. They are
    numbered in blocks of about ``block`` documents, which only bounds what a
    task holds. The numbers of documents in two shards differ by at most one.

    Texts may be null or empty. Rows that repeat a ``doc_id`` (null included)
    stand at one place of the ring and aren't parted, so they can make a shard
    larger. An empty table gives no rows.
    """
    places = docs.select(place_on_ring(F.col("doc_id")).alias("place"))
    ranges, n = _shard_ranges(places, shards)
    block_bits = min(RING_BITS, max(0, math.ceil(math.log2(max(1, n / block)))))

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("cell", F.shiftright("place", RING_BITS - CELL_BITS).cast("int")).join(F.broadcast(ranges), "cell")
        # Starts ascend, so the last one at or before the place counts.
        taker = F.element_at(F.filter("ranges", lambda r: r["start"] <= F.col("place")), -1)["shard"]
        return rows.withColumn("shard", taker).withColumn("block", F.shiftright("place", RING_BITS - block_bits)).drop("cell", "ranges")

    sizes = placed(places).groupBy("shard", "block").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = placed(docs.select(F.struct("*").alias("doc"), place_on_ring(F.col("doc_id")).alias("place")))
    order = Window.partitionBy("shard", "block").orderBy("place", text_key(F.col("doc.text")))
    numbered = rows.withColumn("within", F.row_number().over(order) - 1).join(sizes, ["shard", "block"])
    return numbered.select("doc", "shard", (F.col("before") + F.col("within")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 24) -> None:
    """Writes the documents to the new folder ``folder``, with one subfolder ``shard=N`` for each shard."""
    shard_documents(docs, shards).write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to 24 shards and lists what these hold.

    Gives ``doc_id, size`` (bytes of the text and 8 more), ``text_crc32, law``
    (``rows``: shards have equally many documents), ``shard, slot`` and
    ``grown_shard`` (null: with another shard, the place depends on all documents).
    """
    folder = f"{shared_folder(spark)}/shards/{uuid.uuid4().hex}"
    write_shards(read_table(spark, data_dir, "documents"), folder)
    text = F.coalesce("doc.text", F.lit(""))
    return spark.read.parquet(folder).select(
        "doc.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
