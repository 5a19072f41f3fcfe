"""Ranked lexical search against plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from reelstat.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranks(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for t, n in df.items()}
    ranks = set()
    for item, texts in items.items():
        wanted, scored = {t for text in texts for t in plain_terms(text)}, []
        for doc_id, c in counts:
            damping = 10 + 90 * c.total() * n_documents // max(1, n_terms)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t in wanted & c.keys())
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        ranks |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return ranks


@pytest.mark.parametrize("block_terms", [20, 1 << 15])
def test_ranks_equal_plain_scoring(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical, "CHUNK_POSTINGS", 50)
    rng = np.random.default_rng(5)
    prose = lambda size: " ".join(f"w{min(int(x), 60)}" for x in rng.pareto(0.7, size))
    docs = [(i, prose(int(rng.integers(1, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " .,- "), (None, "w1 w2 w3 rare"), (2003, "Été naïve 日本 ﬁ_x"), (2004, "w5 " * 20000)]
    items = [(1, prose(30)), (2, "ÉTÉ été Été naïve"), (3, None), (4, "W1-w2_w40"), (4, "w50 rare"), (None, "w7 w8"), (5, "nowhere"), (6, docs[7][1])]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, terms string, n int").repartition(3)
    found = lexical.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=7, block_terms=block_terms)
    texts: dict = {}
    for item, text in items:
        texts.setdefault(item, []).append(text)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain_ranks(docs, texts, 7) and len(rows) == len(set(rows))


def test_empty_tables_rank_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0


def test_summaries_are_the_highest_scores_of_their_documents():
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 100, (90, 12)) * (rng.random((90, 12)) < 0.4)
    matrix[:, 0] = 1
    terms, lengths = np.nonzero(matrix)[1], np.count_nonzero(matrix, axis=1)
    postings = lexical.BlockedPostings(np.concatenate([[0], np.cumsum(lengths)]), terms, matrix[matrix > 0], rng.standard_normal((12, 4)))
    for term in range(12):
        documents, sizes, summaries = postings.blocked(term)
        assert sorted(documents) == np.flatnonzero(matrix[:, term]).tolist()
        ends = np.cumsum(sizes)
        for size, end, summary in zip(sizes, ends, summaries, strict=True):
            assert (summary == matrix[documents[end - size : end]].max(axis=0, initial=0)).all()
