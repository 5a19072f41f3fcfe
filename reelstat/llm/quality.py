"""Quality rules for documents: counts, and a likelihood ratio against trusted text.

Word n-grams are hashed into buckets. How often they occur in all documents and in those
that people marked as good gives two multinomials, and each bucket a log-likelihood ratio.
A document's mean ratio tells how much more it is like the good ones; labelled documents
show which scores are too low.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
BUCKETS = 10_000
PRIOR = 5
# Scores are counted in steps of 1 / SCORE_STEPS, however many documents there are.
SCORE_STEPS = 10_000


def words_of(text: Column) -> Column:
    """The words between blanks (space, tab, line breaks) of a text; none for null."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{BLANKS}]+")).otherwise(F.array().cast("array<string>"))


def _with_hashes(docs: DataFrame) -> DataFrame:
    """Adds ``hashes`` of the words of ``doc.text``, and ``grams``: the buckets of its words and word pairs."""
    hashed = docs.withColumn("hashes", F.transform(words_of(F.col("doc.text")), lambda w: F.xxhash64(w)))
    hashes = F.col("hashes")
    words = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)))
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i - 1), h), F.lit(BUCKETS)))
    return hashed.withColumn("grams", F.concat(words, F.slice(pairs, 2, F.greatest(F.size(pairs), F.lit(1)))))


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words in windows of ``WINDOW`` words that a text has twice or more.

    Sorted by hash, equal windows stand side by side. Each of their places adds
    the words up to the next place, ``WINDOW`` at most.
    """
    hashes, windows, placed, places = map(F.col, ("hashes", "windows", "placed", "places"))
    last = F.size(hashes) - WINDOW
    docs = docs.withColumn("windows", F.when(last > 0, F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    docs = docs.withColumn("placed", F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    equal = F.filter(placed, lambda p, j: F.coalesce(F.get(placed, j - 1)["h"] == p["h"], F.lit(False)) | F.coalesce(F.get(placed, j + 1)["h"] == p["h"], F.lit(False)))
    docs = docs.withColumn("places", F.sort_array(F.transform(equal, lambda p: p["i"])))
    covered = F.transform(places, lambda p, j: F.least(F.coalesce(F.get(places, j + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, n: a + n)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("windows", "placed", "places")


def _labelled(labels: DataFrame) -> DataFrame:
    """``good_id`` and ``quality`` (1 if any row says so) of each labelled document."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    return known.groupBy(F.col("doc_id").alias("good_id")).agg(F.max("quality").alias("quality"))


def _with_labels(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The ``rows`` of labelled documents with ``quality``.

    ``rows`` have ``doc_id`` and what was computed from a text, which is smaller
    than the text. They are moved to the labels however few these are: a large
    table of labels can't be sent to every task.
    """
    return rows.join(known.hint("shuffle_hash"), F.col("doc_id") == F.col("good_id"))


def _added_up(docs: DataFrame, weight: str) -> np.ndarray:
    """The sum of ``weight`` over all occurrences of each bucket in ``grams``."""
    # explode() would add a filter on "grams", which Spark moves below the words' hashes and so computes them again for each word.
    grams = docs.select(weight, F.explode_outer("grams").alias("gram")).where("gram is not null")
    sums = np.zeros(BUCKETS)
    for r in grams.groupBy("gram").agg(F.sum(weight).alias("total")).collect():
        sums[r["gram"]] = r["total"]
    return sums


def gram_counts(docs: DataFrame, known: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in trusted documents, and how often it should if they were like all documents.

    All documents of ``docs`` are counted, and all trusted ones: those with
    ``quality`` 1 in ``known``. The labels ``known`` may cover some
    languages (``lang``) and sources (``source``) less than others, so each
    document counts towards the second number by the labelled share of its own
    language and source.
    """
    stratum = F.xxhash64(F.lit(0), *[F.struct(F.col(c).isNull(), c) for c in ("lang", "source") if c in docs.columns]).alias("stratum")
    shares = docs.select("doc_id", stratum).join(known, F.col("doc_id") == F.col("good_id"), "left").groupBy(F.col("stratum").alias("of")).agg((F.count("good_id") / F.count(F.lit(1))).alias("share"))
    marked = docs.select(F.struct("doc_id", "text").alias("doc"), stratum).join(F.broadcast(shares), F.col("stratum") == F.col("of"), "left")
    # Two bytes hold the number of a bucket.
    grams = _with_hashes(docs.select(F.struct("doc_id", "text").alias("doc"))).select("doc.doc_id", F.col("grams").cast("array<short>").alias("grams"))
    found = _added_up(_with_labels(grams, known.where("quality = 1")), "quality")
    expected = _added_up(_with_hashes(marked), "share")
    return found, expected * (found.sum() / max(expected.sum(), 1e-9))


def _ratios(found: np.ndarray, expected: np.ndarray) -> list[float]:
    """Log ratios of both numbers; few occurrences say little, so ``PRIOR`` more on both sides draw them to 0."""
    return np.log((np.maximum(found, 0) + PRIOR) / (expected + PRIOR)).tolist()


def log_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Each bucket's log-likelihood ratio between trusted documents and all documents; 0 without trusted ones."""
    known = _labelled(labels)
    return _ratios(*gram_counts(docs, known))


def lowest_good_score(good: Mapping[float, int] | Iterable[float], junk: Mapping[float, int] | Iterable[float], weight: float = 1.0) -> float:
    """The limit between the scores of good documents and those of junk that puts the fewest on the wrong side.

    Both are given as scores, or as the number of documents by score. The limit
    lies halfway between the scores beside it; of equal limits the lowest
    counts. A good document counts as ``weight`` junk ones, for samples of different
    shares. Without examples of both kinds nothing is known to be junk
    by its score, and the limit is minus infinity.
    """
    n_good, n_junk = Counter(good), Counter(junk)
    if not n_good or not n_junk:
        return -math.inf
    scores = np.array(sorted({*n_good, *n_junk}))
    limits = np.concatenate([[-math.inf], (scores[1:] + scores[:-1]) / 2])
    lost, stopped = (np.cumsum([0, *[n[s] for s in scores[:-1].tolist()]]) for n in (n_good, n_junk))
    return float(limits[np.argmin(lost * weight - stopped)])


def learn_rules(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """The ratios of ``log_ratios`` and the lowest score of a document to keep, for ``judge``.

    The limit comes from the scores of all labelled documents that pass the
    other rules. A trusted one is scored with one occurrence less of each
    n-gram, as documents without a label weren't counted as trusted themselves.
    """
    known = _labelled(labels)
    found, expected = gram_counts(docs, known)
    ratios = _ratios(found, expected)
    judged = judge(docs.select(F.struct("doc_id", "text").alias("doc")), ratios, without_own=_ratios(found - 1, expected))
    scored = _with_labels(judged.select("doc.doc_id", "base_failed", "score", "score_without_own"), known)
    score = F.when(F.col("quality") == 1, F.col("score_without_own")).otherwise(F.col("score"))
    steps = scored.where("quality in (0, 1)").groupBy("quality", F.floor(score * SCORE_STEPS).alias("step"))
    scores: dict[int, dict[float, int]] = {0: {}, 1: {}}
    for r in steps.agg(F.count_if(~F.col("base_failed")).alias("n")).collect():
        if r["n"]:
            scores[r["quality"]][(r["step"] + 0.5) / SCORE_STEPS] = r["n"]
    return ratios, lowest_good_score(scores[1], scores[0])


def _mean_ratio(ratios: list[float]) -> Column:
    """The mean of the ``ratios`` of all ``grams``; 0 without any."""
    ratio = F.lit(np.array(ratios))
    total = F.aggregate("grams", F.lit(0.0), lambda a, g: a + F.get(ratio, g.cast("int")))
    return total / F.greatest(F.size("grams"), F.lit(1))


def judge(docs: DataFrame, ratios: list[float], min_ratio: float = -math.inf, without_own: list[float] | None = None) -> DataFrame:
    """Adds counts and verdicts to a table with one column ``doc`` that holds ``doc_id`` and ``text``.

    ``base_failed``: fewer than 20 words, or over 30% of the words repeated.
    ``kept``: not so, and ``score``, the mean log-likelihood ratio of the
    document's n-grams, is at least ``min_ratio``. A text without words has
    counts and a score of 0 and fails. Repeated rows stay. With the ratios
    ``without_own`` there is a second score by them, ``score_without_own``.
    """
    text = F.coalesce("doc.text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    n = F.col("n_words")
    docs = _with_repeated_words(_with_hashes(docs)).withColumn("lines", lines).select(
        "doc",
        F.size("hashes").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, f"[{BLANKS}]+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        _mean_ratio(ratios).alias("score"),
        *([] if without_own is None else [_mean_ratio(without_own).alias("score_without_own")]),
    )
    docs = docs.withColumn("base_failed", (n < 20) | (100 * F.col("n_repeat_words") > 30 * n))
    return docs.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_ratio))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; all columns stay."""
    judged = judge(docs.select(F.struct("*").alias("doc")), *learn_rules(docs, labels))
    # A filter on "kept" would be moved below the counts, with each of them written out inside it again and again.
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("doc"))).alias("doc"))
    return kept.where("doc is not null").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    judged = judge(docs.select(F.struct("doc_id", "text").alias("doc")), *learn_rules(docs, read_table(spark, data_dir, "labels")))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
