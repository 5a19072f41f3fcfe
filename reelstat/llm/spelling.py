"""Spelling variants: words of a corpus that are one edit from a far more frequent word.

If two words are one edit apart, either the first or the last half of the
shorter one stands unchanged in the longer one. So words are dealt by their
halves, and each bucket of words gets an FM-index, in which one half is matched
exactly and the search goes on across the other with one edit allowed. For the
first half, words and index are turned around.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.fmindex import VocabularyIndex
from reelstat.llm.tables import checkpointed

WORD = re.compile(r"[a-zÀ-ÿ]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def frequent_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, with A-Z in lower case, and their occurrences.

    Only words of at least ``min_length`` characters and ``min_count`` occurrences are listed.
    """
    long_word = re.compile(rf"{WORD.pattern[:-1]}{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                words.update(long_word.findall((text or b"").translate(LOWER).decode()))
            yield pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _near_in_bucket(held: pa.Table, asked: pa.Table) -> pa.Table:
    """Pairs of an asked word and a held word of the same or the next length that are one edit apart."""
    pairs = [np.empty(0, np.int64)] * 2
    there, patterns = held.column("way").unique().to_pylist(), asked.column("way").to_pylist()
    if there and patterns:
        index, exact = VocabularyIndex(there), asked.column("exact").to_numpy().astype(np.int64)
        parts = [(i, *index.one_edit_longer(patterns[i : i + 8192], exact[i : i + 8192])) for i in range(0, len(patterns), 8192)]
        pairs = np.unique(np.concatenate([np.stack([p + i, w]) for i, p, w in parts], axis=1), axis=1)
    turned = [held.column("turned")[0].as_py() if there else 0] * len(pairs[0])
    names = [pa.array([patterns[p] for p in pairs[0]], pa.string()), pa.array([there[w] for w in pairs[1]], pa.string())]
    return pa.table([pa.array(turned, pa.int32()), *names], ["turned", "a", "b"])


def one_edit_pairs(words: DataFrame, bucket: int = 1 << 16) -> DataFrame:
    """All pairs of distinct words of ``word`` that differ by one inserted, deleted or replaced character.

    Gives ``word, near``, each pair both ways. ``bucket`` is about the number of
    words that one index holds; halves that more words share are dealt into
    parts that all meet, so no task grows with such a half.
    """
    both = F.explode(F.array(*[F.struct(F.lit(t).alias("turned"), way.alias("way")) for t, way in ((0, F.col("word")), (1, F.reverse("word")))])).alias("x")
    ways = words.select("word").distinct().select(both).select("x.*")

    def half(shorter: int) -> Column:
        """The length of the half that stays, for a word with ``shorter`` characters less."""
        return F.floor((F.length("way") - shorter + F.col("turned")) / 2).cast("int")

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("key", F.right("way", "exact"))

    held = keyed(ways.withColumn("exact", F.explode(F.array_distinct(F.array(half(0), half(1))))))
    asked = keyed(ways.withColumn("exact", half(0)))
    buckets = max(1, -(-held.count() // bucket))
    hot = held.groupBy("turned", "key").count().where(F.col("count") > bucket)
    hot = checkpointed(hot.select("turned", "key", F.ceil(F.col("count") / bucket).cast("int").alias("parts")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        parts = F.coalesce("parts", F.lit(1))
        rows = rows.join(hot, ["turned", "key"], "left").withColumn(own, F.pmod(F.xxhash64("way"), parts).cast("int"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), parts - 1)))
        columns = [F.col(c).alias(c) for c in ("turned", "way", "exact")]  # new columns, so that the two sides can meet
        return rows.select(*columns, F.pmod(F.xxhash64("key", "i", "j"), F.lit(buckets)).alias("bucket")).groupBy("turned", "bucket")

    found = dealt(held, "i", "j").cogroup(dealt(asked, "j", "i")).applyInArrow(_near_in_bucket, "turned int, a string, b string")
    a, b = (F.when(F.col("turned") == 1, F.reverse(c)).otherwise(F.col(c)) for c in "ab")
    pairs = checkpointed(found.select(F.least(a, b).alias("word"), F.greatest(a, b).alias("near")).distinct())
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form: the last word that forms lead to.

    Each round doubles the steps taken. Forms are ever more frequent, so there are no circles and few rounds.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = checkpointed(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left")
        if longer.where("next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Groups the words of all texts with the frequent words that they vary.

    A word's ``form`` is the most frequent word one edit away (ties: the
    smallest), if it occurs at least ``ratio`` times as often; else null.
    ``root`` follows forms to the last one. Gives ``word, form, root, n,
    n_near`` (words one edit away) and ``form_n``, a row per word.

    Null and empty texts have no words; repeated rows count again. Tables
    without words give no rows.
    """
    words = checkpointed(frequent_words(docs, min_length, min_count))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    first = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("first")
    near = one_edit_pairs(words).join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first)
    is_form = -F.col("first.minus_n") >= ratio * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("first.near")).alias("form"),
        F.when(is_form, -F.col("first.minus_n")).alias("form_n"),
    )
    rows = checkpointed(rows)
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
