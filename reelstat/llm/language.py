"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams in order. A text's own most
frequent n-grams are compared to it by how far out of place each one is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.quality import lowest_good_score
from reelstat.llm.tables import read_table

UNKNOWN = "und"
FOLDS = 3
#: Losing a text in a known language is as bad as keeping this many in other languages.
KNOWN_WEIGHT = 100
#: Scores from 0 to 1 are counted in this many steps, however many texts there are.
SCORE_STEPS = 10_000
#: So many texts' n-grams are held at a time before their counts are added up.
TEXTS_AT_ONCE = 200


@cache
def _is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def frequent_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's n-grams of one to three characters, in lower case.

    Any run of other characters than letters is one word boundary, which counts
    as a character; no n-gram spans it.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    points = np.concatenate([[0], np.where(_is_letter()[points], points, 0), [0]])
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[points[1:-1] != 0]
    # Single characters, pairs and triples get codes of their own: below 2**62, above it, and negative.
    return np.unique(np.concatenate([points[points != 0], pairs | 1 << 62, -1 - triples]), return_counts=True)


def _ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


class Profiles:
    """Ranks of n-grams by language; ``size`` stands for any n-gram outside a profile."""

    def __init__(self, ranked: dict[str, list[int]], size: int) -> None:
        self.languages, self.size = sorted(ranked), size
        self.codes = np.unique(np.array([c for codes in ranked.values() for c in codes], dtype=np.int64))
        self.ranks = np.full((len(self.codes) + 1, len(ranked)), size, dtype=np.int32)
        for column, language in enumerate(self.languages):
            codes = np.array(ranked[language], dtype=np.int64)
            self.ranks[np.searchsorted(self.codes, codes), column] = np.arange(len(codes))

    def likeness(self, text: str | None) -> np.ndarray:
        """For each language, 1 - out-of-place distance / the largest possible distance; empty for a text without letters."""
        codes, counts = frequent_ngrams(text or "")
        if not len(codes) or not self.languages:
            return np.empty(0)
        own = _ranked(codes, counts, self.size)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        at[self.codes[at] != own] = len(self.codes)
        ranks = self.ranks[at]
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        return 1 - away / (self.size * len(own))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The most alike language and its likeness."""
        found = self.likeness(text)
        return (self.languages[int(found.argmax())], float(found.max())) if len(found) else (UNKNOWN, 0.0)


def learning_rows(doc_id: Column) -> Column:
    """Whether profiles may be learned from a document: two of three folds by its id's CRC-32."""
    return F.crc32(doc_id.cast("string")) % FOLDS != 1


def _added_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of several n-gram counts and the sums of their counts."""
    codes, inverse = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    return codes, np.bincount(inverse, np.concatenate([n for _, n in found])).astype(np.int64)


def learn_profiles(docs: DataFrame, size: int = 400) -> Profiles:
    """Profiles of the languages in ``lang``, from all rows that ``learning_rows`` allows and whose ``text`` and ``lang`` aren't null."""
    rows = docs.where(learning_rows(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = {}
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                found = totals.setdefault(lang.as_py(), [])
                found.append(frequent_ngrams(text.as_py()))
                if len(found) > TEXTS_AT_ONCE:
                    found[:] = [_added_up(found)]
        for lang, found in totals.items():
            codes, counts = _added_up(found)
            yield pa.record_batch([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    grams = rows.select("lang", "text").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked: dict[str, list[int]] = {}
    for r in grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        ranked.setdefault(r["lang"], []).append(r["code"])
    return Profiles(ranked, size)


def language(text: Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of each whole text; null or letterless texts are UNKNOWN with score 0."""

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(t.as_py()) for t in texts]
        langs, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return identify(text)


def lowest_known_score(docs: DataFrame, profiles: Profiles) -> float:
    """The limit between scores of texts in a known language and of texts in others.

    All documents that profiles weren't learned from show both: how alike each
    is to its own language, and how alike to the nearest other one, as a text in
    a language without a profile would be. Minus infinity if no other language
    is known.
    """
    rows = docs.where(~learning_rows(F.col("doc_id")) & F.col("lang").isin(profiles.languages) & F.col("text").isNotNull())

    @F.arrow_udf("own double, other double")
    def compare(texts: pa.Array, langs: pa.Array) -> pa.Array:
        found = []
        for text, lang in zip(texts, langs, strict=True):
            scores = dict(zip(profiles.languages, profiles.likeness(text.as_py()).tolist(), strict=False))
            found.append((scores.pop(lang.as_py(), None), max(scores.values(), default=None)))
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in zip(*found, strict=True)] if found else [pa.array([], pa.float64())] * 2, ["own", "other"])

    scores = rows.select(compare("text", "lang").alias("x")).where("x.own is not null and x.other is not null").select("x.*")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.floor(F.col(kind) * SCORE_STEPS).alias("step")) for kind in ("own", "other")])
    counts: dict[str, dict[float, int]] = {"own": {}, "other": {}}
    for r in scores.select(F.explode(kinds).alias("x")).groupBy("x.kind", "x.step").count().collect():
        counts[r["kind"]][(r["step"] + 0.5) / SCORE_STEPS] = r["count"]
    return lowest_good_score(counts["own"], counts["other"], KNOWN_WEIGHT)


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in none of the languages in ``lang``.

    These are texts that are null or have no letter, and those less alike to
    every language than ``lowest_known_score``. All columns and repeated rows stay.
    """
    profiles = learn_profiles(docs)
    found = language(F.col("text"), profiles)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= lowest_known_score(docs, profiles)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", language(F.col("text"), learn_profiles(docs)).alias("found"))
    return found.select("doc_id", (~learning_rows(F.col("doc_id"))).alias("held_out"), "found.lang_pred", "found.score")
