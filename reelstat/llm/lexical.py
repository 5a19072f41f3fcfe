"""Ranked lexical search over posting lists in geometric blocks.

Each task indexes its documents. A term's posting list is clustered into blocks
of similar documents, and a block's summary holds, for every term, the highest
score that any of its documents gets from it. So a query's sum over a summary
bounds all scores in the block, and the block is skipped only if that bound is
below the query's best documents so far. Results are those of scoring every
document. Lists are blocked when a query first opens them; common terms seldom
need it, since the rare ones come first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import checkpointed, read_table

#: ASCII letters in lower case, digits and all other characters' bytes; the rest parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
BLOCK_DOCUMENTS = 16
CHUNK_POSTINGS = 1 << 18


def terms_of(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(TERM_BYTES).split()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Best:
    """The best ``k`` documents of one query so far; equal scores go to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)
        #: The lowest score that can still enter.
        self.least = 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[enough]]), np.concatenate([self.ids, ids[enough]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


class BlockedPostings:
    """Documents as sorted term scores, with their posting lists in blocks. Every document has a term."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, scores: np.ndarray, directions: np.ndarray) -> None:
        self.starts, self.lengths = starts[:-1], np.diff(starts)
        self.terms, self.scores, self.width = terms, scores, len(directions)
        sketch = np.add.reduceat(scores[:, None] * directions[terms], self.starts)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        order = np.argsort(terms, kind="stable")
        self.documents = np.repeat(np.arange(len(self.starts)), self.lengths)[order]
        self.lists = np.searchsorted(terms[order], np.arange(self.width + 1))
        self.most = np.zeros(self.width, dtype=np.int64)
        there = np.flatnonzero(np.diff(self.lists))
        self.most[there] = np.maximum.reduceat(scores[order], self.lists[there])

    def blocked(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by block, the blocks' sizes, and each block's highest score for every term."""
        documents = self.documents[self.lists[term] : self.lists[term + 1]]
        heads = self.sketch[documents[::BLOCK_DOCUMENTS]]
        block = (self.sketch[documents] @ heads.T).argmax(axis=1)
        order = np.argsort(block, kind="stable")
        documents, lengths = documents[order], self.lengths[documents[order]]
        entries = _ranges(self.starts[documents], lengths)
        summaries = np.zeros(len(heads) * self.width, dtype=np.int64)
        np.maximum.at(summaries, np.repeat(block[order] * self.width, lengths) + self.terms[entries], self.scores[entries])
        return documents, np.bincount(block, minlength=len(heads)), summaries.reshape(len(heads), self.width)

    def score(self, documents: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The exact scores of documents for a query's terms."""
        asked = np.zeros(self.width, dtype=np.int64)
        asked[query] = 1
        lengths = self.lengths[documents]
        entries = _ranges(self.starts[documents], lengths)
        return np.add.reduceat(self.scores[entries] * asked[self.terms[entries]], np.cumsum(lengths) - lengths)

    def search(self, ids: np.ndarray, queries: list[np.ndarray], askers: list[list[int]], best: list[Best]) -> None:
        """Adds the documents that are among the best of each query; ``askers`` lists the queries with each term.

        Terms are opened by falling highest score, each list once for all queries.
        """
        order = np.argsort(-self.most, kind="stable")
        place = np.argsort(order)
        # A document without the terms opened so far gets no more than the later terms give.
        beyond = [int(self.most[q].sum()) for q in queries]
        later = [q[np.argsort(place[q])] if b >= top.least else q for q, b, top in zip(queries, beyond, best, strict=True)]
        seen: dict[int, np.ndarray] = {}
        for term in order[: np.count_nonzero(self.most)].tolist():
            asking = [i for i in askers[term] if beyond[i] >= best[i].least]
            if asking:
                documents, sizes, summaries = self.blocked(term)
            for i in asking:
                left = later[i][np.searchsorted(place[later[i]], place[term]) :]
                near = documents[np.repeat(summaries[:, left].sum(axis=1) >= best[i].least, sizes)]
                known = seen.setdefault(i, np.zeros(len(ids), dtype=bool))
                near = near[~known[near]]
                if len(near):
                    known[near] = True
                    best[i].add(self.score(near, queries[i]), ids[near])
            for i in askers[term]:
                beyond[i] -= int(self.most[term])


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n`` (all terms), ``terms`` (numbers in the vocabulary, ascending) and ``counts`` of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = terms_of(text)
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                sizes.append(len(found))
                terms.append(sorted(known))
                counts.append([known[t] for t in terms[-1]])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _rank_block(docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    """The best documents of a bounded number of items: ``item_id, doc_id, score``, up to ``k`` for an item and task."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    vectors = checkpointed(_term_vectors(docs, vocabulary))
    n_documents, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    queries = [np.array(sorted(vocabulary[t] for t in terms), dtype=np.int64) for terms in items.values()]
    askers: list[list[int]] = [[] for _ in vocabulary]
    for i, query in enumerate(queries):
        for term in query.tolist():
            askers[term].append(i)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(0).standard_normal((len(weights), 16)).astype(np.float32)
        best = [Best(k) for _ in queries]
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            lengths, ids = terms.value_lengths().to_numpy(), batch.column("doc_id").to_numpy()
            damping = np.array([10 + 90 * n * n_documents // n_terms for n in batch.column("n").to_pylist()], dtype=np.int64)
            terms = terms.flatten().to_numpy().astype(np.int64)
            scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, lengths)))
            starts = np.concatenate([[0], np.cumsum(lengths)])
            edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(terms), CHUNK_POSTINGS)), len(ids)))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                low = starts[a]
                postings = BlockedPostings(starts[a : b + 1] - low, terms[low : starts[b]], scores[low : starts[b]], directions)
                postings.search(ids[a:b], queries, askers, best)
        found = [(item, *pair) for item, b in zip(items, best, strict=True) for pair in zip(b.ids.tolist(), b.scores.tolist(), strict=True)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] if found else [pa.array([], pa.int64())] * 3, ["item_id", "doc_id", "score"])

    return vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1 << 15) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id, rank, doc_id, score``.

    A document's score sums, over the item's distinct terms, the term's weight
    (higher for terms in fewer documents) times its saturated count, damped
    for long documents; all in whole numbers. Only scores above 0 count, and
    equal scores are ranked by ``doc_id``.

    Items are searched in blocks of about ``block_terms`` terms, and each block
    reads all documents. Rows with the same ``item_id`` are one item with the
    terms of all. Documents without ``doc_id`` count in the statistics only;
    repeated documents are ranked each. Null and empty texts have no terms.
    """
    terms = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), "[^a-z0-9\\x{80}-\\x{10FFFF}]+"))
    # An item counts for eight terms at least, which also bounds the items of a block.
    total = items.agg(F.coalesce(F.sum(F.greatest(F.size(terms), F.lit(8))), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_terms))
    found = []
    for block in range(blocks):
        asked: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toLocalIterator():
            asked.setdefault(item, set()).update(terms_of(text))
        if any(asked.values()):
            found.append(_rank_block(docs, asked, k))
    if not found:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
