"""Finding licence statements by diagonal voting.

Every run of ``GRAM`` words of every document that a licence template has is
joined to its places there. Matches of one statement lie on one diagonal: the
same difference between the place in the document and in the template. Words
added or left out shift the diagonal a little, so neighbouring diagonals are
merged before the span is verified: by how much of the template it covers, and
by the document's own words in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import ascii_lower, read_table, text_key

GRAM = 3
#: The most words between two matching runs of a span: those added, and those of the template left out.
GAP = 9
#: Words that make another licence of a statement they are added to.
QUALIFIERS = ("noncommercial", "commercial", "nc", "sharealike", "alike", "sa", "noderivatives", "noderivs", "derivatives", "derivative", "nd", "lesser", "library", "affero")
#: Short phrases whose places are counted, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
#: Licence statements and their labels.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-4.0", "Licensed under a Creative Commons Attribution 4.0 license"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("mpl-2.0", "Mozilla Public License, v. 2.0"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
)


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; none for null."""
    marked = F.btrim(F.regexp_replace(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(F.length(marked) > 0, F.split(marked, " ")).otherwise(F.array().cast("array<string>"))


def _grams(words: Column) -> Column:
    """The hash of each run of ``GRAM`` words, by the place of its first word."""
    last = F.size(words) - GRAM + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, GRAM))))


def _places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after the other."""
    first, *others = phrase.split(" ")
    here = lambda w, i: [w == first, *(F.get(words, i + k) == other for k, other in enumerate(others, 1))]
    found = F.transform(words, lambda w, i: F.when(F.coalesce(_all(here(w, i)), F.lit(False)), i))
    return F.array_compact(found)


def _all(tests: list[Column]) -> Column:
    joined = tests[0]
    for test in tests[1:]:
        joined = joined & test
    return joined


def licence_spans(docs: DataFrame, shift: int = 3, coverage: float = 0.8) -> DataFrame:
    """Places in documents that match a template: ``doc_id, text_key, label, first_word, last_word, covered``.

    Diagonals of one template at most ``shift`` apart are merged. A span counts
    if its matches cover at least ``coverage`` of the template's words;
    ``covered`` is that share. The document's words in the span must then name
    the same licence: the same ``QUALIFIERS`` as the template, and all of its
    version numbers. Rows that repeat a document add no spans.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(TEMPLATES)], "template int, label string, statement string")
    templates = templates.withColumn("words", words_of(F.col("statement")))
    known = [r["gram"] for r in templates.select(F.explode(_grams(F.col("words"))).alias("gram")).distinct().collect()]
    places = templates.select("template", "label", F.size("words").alias("size"), F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
    grams = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words")).withColumn("grams", _grams(F.col("words")))
    hits = F.array_compact(F.transform("grams", lambda g, i: F.when(g.isin(known), i)))
    hits = F.transform(hits, lambda i: F.struct(i.alias("place"), F.get("grams", i).alias("gram"), F.slice("words", i + 1, GRAM + GAP).alias("near")))
    # explode() would add a filter on the hits, which Spark moves below "words" and so splits the text again.
    grams = grams.select("doc_id", "text_key", F.explode_outer(hits).alias("hit")).select("doc_id", "text_key", "hit.*")
    document = ["doc_id", "text_key", "template", "label", "size"]
    votes = grams.join(F.broadcast(places), "gram").groupBy(*document, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("matched"), F.min("place").alias("first"), F.max("place").alias("last"), F.collect_list(F.struct("place", "near")).alias("near")
    )
    by_diagonal = Window.partitionBy(*document).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > shift, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_diagonal)).groupBy(*document, "span").agg(
        F.array_distinct(F.flatten(F.collect_list("matched"))).alias("matched"),
        F.min("first").alias("first_word"),
        (F.max("last") + GRAM - 1).alias("last_word"),
        F.flatten(F.collect_list("near")).alias("near"),
    )
    matched = F.flatten(F.transform("matched", lambda at: F.sequence(at, at + GRAM - 1)))
    spans = spans.withColumn("covered", F.size(F.array_distinct(matched)) / F.col("size")).where(F.col("covered") >= coverage)
    statements = templates.select(F.col("template").alias("of"), "words")
    spans = spans.join(F.broadcast(statements), F.col("template") == F.col("of"))
    inside = F.flatten(F.transform("near", lambda n: F.slice(n["near"], 1, F.col("last_word") - n["place"] + 1)))
    other = F.arrays_overlap(F.array_except(inside, "words"), F.array(*map(F.lit, QUALIFIERS)))
    needed = F.filter("words", lambda w: w.rlike("^[0-9]+$") | w.isin(*QUALIFIERS))
    same = ~other & (F.size(F.array_except(needed, inside)) == 0)
    return spans.where(same).select("doc_id", "text_key", "label", "first_word", "last_word", "covered")


def label_licences(docs: DataFrame) -> DataFrame:
    """Phrases and licence statements of every document.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (all
    places of ``PHRASES``), ``first_word`` and ``last_word`` (the first and last
    such place, null without any), ``base_labels`` (of the phrases), ``labels``
    (of the statements too; both sorted and joined by commas) and ``score`` (the
    best coverage of a statement; at least 0.5 with a phrase, 0 with nothing).
    A null text has no words.
    """
    base = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    # Looking for a phrase's words one after the other only where its first word occurs.
    places = [F.when(F.array_contains("words", phrase.split(" ")[-1]), _places(F.col("words"), phrase)) for phrase, _ in PHRASES]
    empty = F.array().cast("array<int>")
    base = base.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), F.array(*[F.coalesce(p, empty) for p in places]).alias("places"))
    found = F.flatten("places")
    own = F.filter(F.transform("places", lambda p, i: F.when(F.size(p) > 0, F.get(F.array(*[F.lit(label) for _, label in PHRASES]), i))), lambda x: x.isNotNull())
    spans = licence_spans(docs).groupBy("doc_id", "text_key").agg(F.collect_set("label").alias("more"), F.max("covered").alias("covered"))
    spans = spans.select(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "more", "covered")
    joined = base.join(spans, base["doc_id"].eqNullSafe(spans["span_id"]) & (base["text_key"] == spans["span_key"]), "left")
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id",
        "n_words",
        F.size(found).cast("long").alias("n_base"),
        F.array_min(found).cast("long").alias("first_word"),
        F.array_max(found).cast("long").alias("last_word"),
        listed(own).alias("base_labels"),
        listed(F.concat(own, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce("covered", F.lit(0.0)), F.when(F.size(found) > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return label_licences(read_table(spark, data_dir, "documents"))
