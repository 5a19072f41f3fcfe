"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits are linked; linked
fingerprints form a group. Cut into ``blocks`` blocks, two such fingerprints
agree in at least ``blocks - radius`` whole blocks. So each choice of that many
blocks deals the distinct fingerprints into shards, and no link is lost when
every shard is searched through a BK-tree of its own. A shard's tree is built
where the shard's fingerprints meet; the trees together grow with the corpus,
so they are never gathered or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.bktree import nearest_roots
from reelstat.llm.components import connected_components
from reelstat.llm.tables import checkpointed, read_table, text_key

BITS = 64
SEED = 42


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text, unsigned; 0 for a text without words.

    A bit is 1 if more than half of the shingles' hashes have it. Shingles are
    runs of ``shingle`` words in lower case (A-Z only), repeats included. A
    shorter text is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t, shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return simhash(text)


def _shards(prints: DataFrame, radius: int, blocks: int, cell: int) -> DataFrame:
    """Rows ``fp, choice, shard, a, b``: a fingerprint for every shard and cell pair that it belongs to.

    Shards of one fingerprint are left out. A shard of over ``cell``
    fingerprints is dealt into cells, and every pair of cells meets, so one
    task never holds more than about two cells.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    block = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    masks = np.array([sum(c) for c in combinations(block, blocks - radius)], dtype=np.uint64).view(np.int64).tolist()
    keys = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shard"))
    sizes = keys.groupBy("choice", "shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = F.ceil(F.col("n") / cell).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("cells")).cast("int")
    return (
        keys.join(sizes, ["choice", "shard"])
        .withColumn("cells", cells)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("fp", "choice", "shard", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )


def _links(shards: DataFrame, radius: int) -> DataFrame:
    """At most one link ``node, root`` for each fingerprint of a shard, found through the shard's BK-tree."""
    keys = ["choice", "shard", "a", "b"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, np.empty(0, np.int64)

        def linked(groups: list[np.ndarray]) -> pa.RecordBatch:
            pairs = [p for g in groups if len(g) > 1 for p in nearest_roots(g.tolist(), radius).items() if p[0] != p[1]]
            nodes, roots = zip(*pairs, strict=True) if pairs else ((), ())
            return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
            fps = batch.column("fp").to_numpy()
            cuts = np.flatnonzero((rows[:, 1:] != rows[:, :-1]).any(axis=0)) + 1
            groups = np.split(fps, cuts)
            if last is not None and (rows[:, 0] == last).all():
                groups[0] = np.concatenate([group, groups[0]])
            else:
                groups.insert(0, group)
            last, group = rows[:, -1], groups.pop()
            yield linked(groups)
        yield linked([group])

    dealt = shards.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(search, "node long, root long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, blocks: int = 6, cell: int = 1024) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Reads ``doc_id`` and ``text`` and returns one row per row of ``docs``:
    ``doc_id``, ``text_key`` (a hash of the text), ``fp`` (the fingerprint as a
    signed number) and ``first`` (``doc_id`` and ``text_key`` of the group's
    first document: the smallest id, null only if the whole group has none).

    ``blocks`` sets how finely candidates are dealt: with the default 6, shards
    of about 21 bits stay small up to some billions of distinct fingerprints;
    larger corpora take 7 or 8. Results don't depend on it.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows stay, in the same group. An empty table gives none.
    """
    prints = checkpointed(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), fingerprint(F.col("text"), shingle).alias("fp")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = prints.groupBy("fp").agg(F.min(order).alias("least"))
    stars = connected_components(_links(_shards(prints.select("fp").distinct(), radius, blocks, cell), radius))
    rooted = distinct.join(stars, distinct.fp == stars.node, "left").select("fp", F.coalesce("root", "fp").alias("root"), "least")
    firsts = rooted.groupBy("root").agg(F.min("least").alias("least"))
    members = rooted.select("fp", "root").join(firsts, "root").select("fp", F.struct("least.doc_id", "least.text_key").alias("first"))
    return prints.join(members, "fp").select("doc_id", "text_key", "fp", "first")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group, all columns kept.

    The first is the one with the smallest ``doc_id``, or any one document of a
    group in which no document has an id. Of repeated rows one stays.
    """
    groups = near_duplicates(docs, shingle, radius)
    firsts = groups.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key")).distinct()
    mark = "__text_key"  # not a name that documents have
    kept = docs.withColumn(mark, text_key(F.col("text")))
    kept = kept.join(firsts, kept.doc_id.eqNullSafe(firsts.first_id) & (kept[mark] == firsts.first_key), "left_semi")
    return kept.dropDuplicates(["doc_id", mark]).drop(mark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group: ``doc_id, fingerprint, component_id``."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )
