"""Toxicity scores by boosted trees over a few dense features.

A lexicon of toxic words, or beginnings of words, is learned from labelled
documents. Each document becomes a short vector: how dense lexicon words are,
also close to a second-person pronoun, and rates of capitals, punctuation and
obfuscated words. Gradient-boosted trees score the vectors, and an isotonic
regression on labelled documents that the trees haven't seen turns their scores
into probabilities.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import checkpointed, read_table, text_key

FOLDS = 5
#: Lengths of the word beginnings that the lexicon may hold beside whole words.
BEGINNINGS = (4, 5)
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())
WORD = re.compile(r"[^\W\d_]+")
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
#: Signs that stand for letters in obfuscated words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Lexicon words (count and density), those near a second-person pronoun, capitals, punctuation, obfuscation, length."""
    text = text or ""
    words = WORD.findall(text.lower())
    known = lambda w: w[:4] in lexicon or w[:5] in lexicon or w in lexicon
    toxic = [i for i, w in enumerate(words) if known(w)]
    hidden = [w for w in text.lower().split() if OBFUSCATED.search(w)] if OBFUSCATED.search(text) else []
    unmasked = sum(known(w) for h in hidden for w in WORD.findall(h.translate(DISGUISES)))
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6]) for i in toxic)
    n, size = max(1, len(words)), max(1, len(text))
    marks = text.count("!") + text.count("?")
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    return [math.log1p(len(toxic) + unmasked), len(toxic) / n, near / n, capitals / size, marks / size, len(hidden) / n, math.log1p(len(words))]


def learn_lexicon(labelled: DataFrame, size: int = 200, min_documents: int = 5) -> frozenset[str]:
    """Words and beginnings of words that tell toxic documents apart.

    ``labelled`` is a bounded table of ``text``, ``toxic`` and ``weight`` (how many
    documents the row stands for). Only terms that nearly only toxic documents
    have are taken: those in at least 4% of the
    toxic documents, and then one by one the term in most toxic documents that
    have no term so far, until that is in fewer than ``min_documents``.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))

    def starts(length: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= length), lambda w: F.left(w, F.lit(length)))

    terms = F.array_distinct(F.concat(F.filter(words, lambda w: F.length(w) >= 3), *map(starts, BEGINNINGS)))
    rows = labelled.dropDuplicates(["text"]).select(text_key(F.col("text")).alias("document"), "toxic", "weight", F.explode_outer(terms).alias("term"))
    toxic = F.sum(F.col("toxic") * F.col("weight"))
    telling = rows.groupBy("term").agg(F.sum("toxic").alias("n"), (toxic / F.sum("weight")).alias("share")).where((F.col("n") >= min_documents) & (F.col("share") >= 0.95))
    having = rows.where("toxic = 1").join(telling.orderBy(F.desc("n"), "term").limit(20 * size), "term").groupBy("term").agg(F.collect_set("document").alias("documents"))
    left = {r["term"]: set(r["documents"]) for r in having.collect()}
    toxic = len(set().union(*left.values()))
    lexicon = [t for t in sorted(left, key=lambda t: (-len(left[t]), t)) if len(left[t]) >= max(min_documents, 0.04 * toxic)][:size]
    covered = set().union(*(left.pop(t) for t in lexicon))
    left = {t: d - covered for t, d in left.items()}
    while left and len(lexicon) < size:
        term = min(left, key=lambda t: (-len(left[t]), -len(t), t))
        covered = left.pop(term)
        if len(covered) < min_documents:
            break
        lexicon.append(term)
        left = {t: d - covered for t, d in left.items()}
    return frozenset(lexicon)


def learning_rows(doc_id: Column) -> Column:
    """Whether labels of a document may be learned from: four of five folds by its id's CRC-32."""
    return F.crc32(doc_id.cast("string")) % FOLDS != 0


def _examples(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``doc_id, text, toxic, weight``: about ``sample`` labelled documents of each kind at most, for learning."""
    known = labels.where(learning_rows(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, toxic = (min(1.0, sample / sizes.get(kind, 1)) for kind in (0, 1))
    share = F.when(F.col("toxic") == 1, toxic).otherwise(clean)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).withColumn("weight", 1 / share)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id").coalesce(8)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000, trees: int = 12) -> DataFrame:
    """The probability that each document is toxic: ``doc_id, score``, a row per row of ``docs``.

    Learns from about ``sample`` toxic and as many clean documents at most, as
    ``labels`` marks them with ``toxic`` 1 or 0, drawn by a hash of ``doc_id``
    from ``learning_rows`` and weighted back to their true shares. A quarter of
    them calibrates the trees. If both kinds aren't in either part, all of them
    serve for both. If only one kind is labelled, every score is 1 or 0 like
    its label, and 0 without labels. A null text is an empty one.
    """
    labelled = checkpointed(_examples(docs, labels, sample))
    calibrates = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(4)) == 0
    parts = {(r["toxic"], r["part"]) for r in labelled.select("toxic", calibrates.alias("part")).distinct().collect()}
    kinds = {toxic for toxic, _ in parts}
    if len(kinds) < 2:
        return docs.select("doc_id", F.lit(1.0 if 1 in kinds else 0.0).alias("score"))
    lexicon = learn_lexicon(labelled)

    @F.arrow_udf("array<double>")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([features(t, lexicon) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = checkpointed(labelled.select(F.col("toxic").cast("double").alias("label"), "weight", array_to_vector(vector("text")).alias("features"), calibrates.alias("calibrates")).coalesce(2))
    fitted, calibrating = (rows.where("not calibrates"), rows.where("calibrates")) if len(parts) == 4 else (rows, rows)
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, weightCol="weight").fit(fitted)
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(model.transform(calibrating).select("label", "weight", raw))
    scored = model.transform(docs.select("doc_id", array_to_vector(vector("text")).alias("features"))).select("doc_id", raw)
    return calibration.transform(scored).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", (~learning_rows(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
