"""Corpus operations on small made-up rows: nulls, empty and long texts, ties, repeated rows and empty tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import bpe, hosts, language, licenses, packing, quality, search, simhash, toxicity, warc
from reelstat.llm.bktree import BKTree
from reelstat.llm.components import connected_components

COLUMNS = "doc_id long, text string, lang string, hashes string, kept string"
LONG = " ".join(f"word{i}" for i in range(5000))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows; two columns have names that the operations use inside."""
    prose = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree at night"
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, LONG), (6, LONG), (6, LONG), (7, prose), (None, prose), (8, "été ##$$ | ¿qué?\nx\nx"), (9, prose + " and more")]
    return spark.createDataFrame([(i, t, "en" if i != 4 else None, "a", "b") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1, 0), (7, 1, 1), (None, 1, None)], "doc_id long, quality int, toxic int")


def test_bk_tree_finds_what_brute_force_finds():
    values = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 60).tolist()
    values += [v ^ 5 for v in values[:20]]
    tree = BKTree()
    for v in values:
        tree.add(v)
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3
    assert all(sorted(tree.within(v, 3)) == sorted({x for x in values if near(x, v)}) for v in values)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(101, 100)], "node long, root long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, 101: 100}


@pytest.mark.parametrize("cell", [2, 1000])
def test_near_duplicate_groups_match_brute_force(spark, cell):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base[:k] + [f"x{k}"] + base[k + 1 :]) for k in range(0, 300, 12)] + ["", None, "alone here", " ".join(base)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint_of(t and t.encode(), 4) for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = {r["doc_id"]: r["first"]["doc_id"] for r in simhash.near_duplicates(rows, cell=cell).collect()}
    assert found == dict(enumerate(group))


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {1, 4, 5, 7} <= {r["doc_id"] for r in kept.collect()}
    assert kept.where("doc_id in (2, 3, 6) or doc_id is null").count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_language_of_odd_and_held_out_texts(spark):
    english, german = "the house and the garden with a tree", "das haus und der garten mit einem baum"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(60)] + [(99, None, "en"), (98, "12 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = table.select("lang", language.language(F.col("text"), language.learn_profiles(table)).alias("x")).select("lang", "x.*").collect()
    assert all(r["lang"] == r["lang_pred"] for r in found[:60])
    assert [(r["lang_pred"], r["score"]) for r in found[60:]] == [("und", 0.0)] * 2
    assert language.drop_unknown_languages(table).count() == 60
    assert language.drop_unknown_languages(table.limit(0)).count() == 0


def test_texts_in_languages_without_a_profile_go(spark):
    words = {
        "en": "the house and garden with old tree where children play after school while their mother reads that book".split(),
        "de": "das haus und der garten mit einem alten baum wo kinder nach schule spielen während ihre mutter liest".split(),
        "fr": "la maison et le jardin avec un vieil arbre où les enfants jouent après école pendant que leur mère lit".split(),
    }
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(words[lang], 60)), lang) for i, lang in enumerate(list(words) * 60)]
    other = [
        "W sobotę rano poszliśmy na targ, żeby kupić świeże warzywa i chleb, a potem wróciliśmy do domu przez park",
        "Lauantaiaamuna menimme torille ostamaan tuoreita vihanneksia ja leipää, ja sitten palasimme kotiin puiston läpi",
        "xkqz bvrt plmn wrtz ghjk fdsp qwrt zxcv bnmk lkjh gfds",
    ]
    table = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(other)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in language.drop_unknown_languages(table).collect()) == list(range(len(rows)))


def test_profiles_and_limit_come_from_all_documents(spark):
    """Against plain counts over more documents than fit one round of adding up."""
    rng = np.random.default_rng(3)
    letters = {"en": list("abcdefgh "), "de": list("efghijkl ")}
    rows = [(i, "".join(rng.choice(letters[lang], 12)), lang) for i, lang in enumerate(["en", "de"] * 7000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    profiles = language.learn_profiles(table, size=60)
    learned = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 3 != 1]
    ranked = {}
    for lang in letters:
        counts = Counter()
        for _, text, _ in (r for r in learned if r[2] == lang):
            codes, n = language.frequent_ngrams(text)
            counts.update(dict(zip(codes.tolist(), n.tolist())))
        ranked[lang] = sorted(counts, key=lambda c: (-counts[c], c))[:60]
    plain = language.Profiles(ranked, 60)
    assert profiles.codes.tolist() == plain.codes.tolist() and profiles.ranks.tolist() == plain.ranks.tolist()

    held = [(plain.likeness(text), plain.languages.index(lang)) for i, text, lang in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    own, other = (np.array([x[at if mine else 1 - at] for x, at in held if len(x)]) for mine in (True, False))

    def cost(limit):
        return language.KNOWN_WEIGHT * (own < limit).sum() + (other >= limit).sum()

    steps = np.arange(language.SCORE_STEPS + 1) / language.SCORE_STEPS
    assert cost(language.lowest_known_score(table, profiles)) == min(map(cost, steps))


def test_quality_counts_match_plain_counts(docs, labels):
    judged = quality.judge(docs.select(F.struct("*").alias("doc")), quality.log_ratios(docs, labels))
    for r in judged.collect():
        text = r["doc"]["text"] or ""
        words = text.split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else set()
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_symbols"], r["n_dup_lines"]) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert not r["base_failed"] or not r["kept"]
    assert quality.drop_low_quality(docs, labels).columns == docs.columns


def test_ratios_compare_counts_of_word_ngrams(spark):
    """Against plain counts; buckets are told apart by n-grams that no others share."""
    rows = [(1, "a a b", 1), (2, "a c", 0), (3, "b b b", 1), (4, None, 1), (5, "c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    grams = {i: [(w,) for w in words] + list(zip(words, words[1:])) for i, t, _ in rows for words in [(t or "").split()]}
    trusted = Counter(g for i in (1, 3) for g in grams[i])
    # All documents count by the labelled share of four in five, scaled to the trusted total.
    everything = Counter(g for found in grams.values() for g in found)
    scale = trusted.total() / everything.total()
    found = quality.log_ratios(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    expected = [np.log((trusted[g] + quality.PRIOR) / (n * scale + quality.PRIOR)) for g, n in everything.items()]
    assert sorted(x for x in found if x) == pytest.approx(sorted(expected))


def test_every_trusted_document_counts(spark):
    """One word in 25,000 trusted documents, another in as many without a label."""
    n = 25_000
    docs = spark.range(2 * n).select(F.col("id").alias("doc_id"), F.when(F.col("id") < n, "good").otherwise("other").alias("text"))
    found = quality.log_ratios(docs, spark.range(n).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")))
    assert sorted({*found}) == pytest.approx([np.log(quality.PRIOR / (n / 2 + quality.PRIOR)), 0, np.log((n + quality.PRIOR) / (n / 2 + quality.PRIOR))])


def test_repeated_windows_overlap(spark):
    text = " ".join("a b c d e f g h i".split() * 3 + ["end"])
    table = spark.createDataFrame([(1, text)], "doc_id long, text string").select(F.struct("*").alias("doc"))
    assert quality.judge(table, [0.0] * quality.BUCKETS).first()["n_repeat_words"] == 27


def test_clean_documents_stay_where_labels_are_thin(spark):
    """Labels cover one of 40 German documents and none of a source whose documents share a footer."""
    rng = np.random.default_rng(3)
    prose = lambda lang, mark="": " ".join(f"{lang}{i}{mark}" for i in rng.integers(0, 60, 80))
    rows = [(i, prose("en"), "en", "a", 1) for i in range(80)] + [(i, prose("de"), "de", "a", 1 if i == 100 else None) for i in range(100, 140)]
    rows += [(i, prose("en") + " " + " ".join(f"footer{k}" for k in range(40)), "en", "b", None) for i in range(200, 240)]
    # Made-up junk: words with symbols behind them.
    rows += [(i, prose("en", "###"), "en", "a", 0 if i % 2 else None) for i in range(300, 320)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    kept = quality.drop_low_quality(table.drop("quality"), table.select("doc_id", "quality"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [r[0] for r in rows if r[0] < 300]


def test_licence_phrases_and_statements(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "x all rights  reserved, ALL RIGHTS RESERVED", "Released under the MIT License.", None, "the license"]
    table = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    found = sorted({tuple(r)[:7] for r in licenses.label_licences(table).collect()})
    assert found == [
        (0, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"),
        (1, 7, 2, 1, 4, "reserved", "reserved"),
        (2, 5, 0, None, None, "", "mit"),
        (3, 0, 0, None, None, "", ""),
        (4, 2, 0, None, None, "", ""),
    ]


def test_added_words_and_other_versions_make_another_licence(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} International License, no fee"
    other = ["-NonCommercial 4.0", "-ShareAlike 4.0", "-NoDerivatives 4.0", "-NonCommercial-NoDerivatives 4.0", "-NonCommercial-ShareAlike 4.0", " 3.0"]
    texts = [cc.format(x) for x in other] + ["This work is licensed under the GNU General Public License, version 2.", cc.format(" 4.0"), cc.format(" (BY) 4.0")]
    spans = licenses.licence_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["doc_id"], r["label"]) for r in spans.collect()} == {(0, "cc-by-nc-4.0"), (1, "cc-by-sa-4.0"), (7, "cc-by-4.0"), (8, "cc-by-4.0")}


def test_common_notices_have_labels(spark):
    gnu = "you can redistribute it under the terms of the GNU {} General Public License as published by the Free Software Foundation"
    texts = ["Licensed under a Creative Commons Attribution 4.0 license", "subject to the terms of the Mozilla Public License, v. 2.0.", gnu.format("Lesser"), gnu.format("Affero"), "Mozilla Public License, v. 1.1"]
    found = {r["doc_id"]: r["labels"] for r in licenses.label_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: "cc-by-4.0", 1: "mpl-2.0", 2: "gpl,lgpl", 3: "agpl,gpl", 4: ""}


def test_encoding_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(20, "a  b\n\n c<|endoftext|> I'll 日本 12345 aaaaaaa")], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in more.collect()}
    for r in bpe.encode_documents(more).collect():
        assert np.frombuffer(r["tokens"], "<u4").tolist() == whole.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["decoded"] == texts[r["doc_id"]]


def test_packed_pieces_hold_each_token_once(docs):
    pieces = packing.pack_documents(docs.where("doc_id is not null and doc_id <> 6"), window=64).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p["start"], p["offset"])):
        assert p["start"] == by_doc.get(p["doc_id"], 0)
        by_doc[p["doc_id"]] = p["start"] + p["length"]
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert all(by_doc[p["doc_id"]] == p["doc_tokens"] for p in pieces) and by_doc[1] == 1
    for parts in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_best_fit_decreasing_fills_the_tightest_window():
    assert packing.pack_lengths([6, 5, 4, 3, 2], 10, slack=0) == [[(0, 0, 6), (2, 0, 4)], [(1, 0, 5), (3, 0, 3), (4, 0, 2)]]


def test_archives_give_back_their_records(spark, scratch):
    rows = [(3, "http://a/é b", "x" * 3000), (1, None, "x" * 3000), (2, "u", None), (4, "u", ""), (3, "http://a/é b", "x" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(warc.mark_revisits(pages), f"file://{scratch}/w", frame_bytes=4000)
    found = sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_archives(index, 2).collect())
    assert found == [(1, "response", None, 3000), (2, "response", None, 0), (3, "revisit", 1, 3000), (3, "revisit", 1, 3000), (4, "revisit", 2, 0)]


def test_addresses_keep_their_escapes():
    record = warc.warc_record(1, "http://a/x%20y z/é", b"", None, "2020-01-01T00:00:00Z")
    assert b"WARC-Target-URI: http://a/x%20y%20z/%C3%A9\r\n" in record


def test_page_rules_and_reputations(spark):
    urls = ["http://A.net/x", "http://a.example.net/en/1", "http://badexample.com/de/", "http://example.com/de/?q", None, "mailto:x", "http://b.org/fr/"]
    rows = [(i, u, None) for i, u in enumerate(urls)] + [(100 + i, "http://bad.test/", True) for i in range(50)]
    rows += [(200 + i, f"http://h{i}.fine.org/", False) for i in range(90)]
    found = {r["page_id"]: r for r in hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, is_bad boolean")).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["net/", "example.net/en/", None, "example.com/de/", None, None, "org/fr/"]
    assert (found[0]["host"], found[3]["path"], found[4]["host"]) == ("a.net", "/de/", "")
    assert found[100]["verdict"] == "block" and found[5]["verdict"] == "allow"


def test_top_matches_equal_brute_force_with_ties(spark):
    vectors = np.random.default_rng(2).integers(-2, 3, (60, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(70, None), (71, [1.0, None]), (72, [float("nan")] * 6)]
    table = search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = search.top_matches(table.where("vec_id % 10 = 0"), table, k=4, query_block=3, block=17).collect()
    scores = np.floor(vectors * 256).astype(int) @ np.floor(vectors * 256).astype(int).T
    for q in range(0, 60, 10):
        best = sorted((i for i in range(60) if i != q), key=lambda i: (-scores[q, i], i))[:4]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, scores[q, i]) for i in best]


def test_toxic_words_are_learned(spark, docs, labels):
    # The toxic word is made up for the test.
    rows = [(i, f"plain words number {i} " + ("you grobnik" if i % 4 == 0 else "and you too"), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).join(table, "doc_id")
    assert scored.where("(score >= 0.5) <> (toxic = 1)").count() == 0
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score = 0").count() == docs.count()


@pytest.mark.parametrize("calibrates", [[0, 0], [1, 1], [0, 1], [1, 0]])
def test_two_labelled_documents_are_enough_for_scores(spark, docs, calibrates):
    """Labels of one toxic and one clean document, in either part of the examples."""
    ids = spark.range(100, 400).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0).cast("int").alias("part"))
    ids = ids.where(toxicity.learning_rows(F.col("doc_id"))).collect()
    chosen = [[r["doc_id"] for r in ids if r["part"] == part][toxic] for toxic, part in enumerate(calibrates)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(i, f"text {i}") for i in chosen], "doc_id long, text string"))
    scores = toxicity.score_toxicity(rows, spark.createDataFrame([(i, toxic) for toxic, i in enumerate(chosen)], "doc_id long, toxic int"))
    assert scores.where("score between 0 and 1").count() == rows.count()


def test_reputations_of_hosts_with_one_page_each(spark):
    rows = spark.createDataFrame([(1, "http://a.org/", True), (2, "http://b.org/", False), (3, "http://c.com/", None)], "page_id long, url string, is_bad boolean")
    found = {r["page_id"]: r["bad_share"] for r in hosts.judge_pages(rows).collect()}
    # The host's page counts as much as its domain's share, and so on for the domain and the suffix.
    assert found[2] < 0.2 < 0.8 < found[1] < 1 and found[3] == pytest.approx(0.5)
    assert hosts.judge_pages(rows.limit(1)).count() == 1
    assert hosts.judge_pages(rows.limit(0)).count() == 0


def test_words_are_tokenised_as_the_tokenizers_library_does(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    texts = [r["text"] for r in docs.collect()] + ["Don't stop!! ΑΣ. x\r\n\ty z <|endoftext|>a 日本 ..., 12.5%", "İstanbul ﬁn\x85e  "]
    found = packing.WordTokenizer(path).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("size", [0, 50, 400_000])
def test_new_words_are_tokenised_many_at_a_time(size):
    """Whatever room there is to keep ids, and also where one piece of letters gives several words."""
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, words = tokenizers.Tokenizer.from_file(path), packing.WordTokenizer(path, size)
    given = []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    words.tokenizer = Counted()
    letters = "abcdefghiü"
    texts = [" ".join(a + b + c + d + mark for b in letters for c in letters for d in letters) for a in letters for mark in ("", ".", "?!")]
    for part in (texts[:20], texts[10:], ["a1b Ünï's x́y", None, ""]):
        assert [np.frombuffer(f, "<u4").tolist() for f in words.encode(part)] == [whole.encode(t or "", add_special_tokens=False).ids for t in part]
    assert len(given) < 100


def test_no_text_is_moved_to_its_label(spark, monkeypatch):
    """Only buckets and scores meet the labels, and the limit still parts good texts from junk made up here."""
    moved, with_labels = [], quality._with_labels
    monkeypatch.setattr(quality, "_with_labels", lambda rows, known: moved.append(dict(rows.dtypes)) or with_labels(rows, known))
    rows = [(i, " ".join(f"{'good' if i % 2 else 'junk'}{i * k % 31}" for k in range(1, 30)), i % 2) for i in range(1, 31)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = quality.drop_low_quality(table.drop("quality"), table.select("doc_id", "quality"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _, good in rows if good]
    assert [{*m.values()} for m in moved] == [{"bigint", "array<smallint>"}, {"bigint", "boolean", "double"}]
