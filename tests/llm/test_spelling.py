"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstat.llm.fmindex import VocabularyIndex
from reelstat.llm.spelling import one_edit_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


words_of = st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=40)


@settings(max_examples=80, deadline=None)
@given(words_of, words_of, st.integers(0, 6))
def test_index_finds_every_word_one_edit_away(held, asked, exact):
    held = sorted(set(held))
    exact = np.minimum([len(w) for w in asked], exact)
    found = VocabularyIndex(held).one_edit_longer(asked, exact)
    start = lambda w, e: w[: len(w) - e]
    expected = {
        (i, j)
        for i, a in enumerate(asked)
        for j, b in enumerate(held)
        if len(b) >= len(a) and b[len(b) - exact[i] :] == a[len(a) - exact[i] :] and one_edit(start(a, exact[i]), start(b, exact[i]))
    }
    assert set(zip(*(x.tolist() for x in found), strict=True)) == expected


@pytest.mark.parametrize("bucket", [5, 1 << 16])
def test_no_pair_is_lost_when_many_words_share_a_half(spark, bucket):
    rng = np.random.default_rng(4)
    words = sorted({"inter" + "".join(rng.choice(list("abc"), rng.integers(2, 5))) for _ in range(80)} | {"zzzzzzz", "zzzzzzzz", "a" * 3000, "a" * 2999})
    pairs = [tuple(r) for r in one_edit_pairs(spark.createDataFrame([(w,) for w in words * 2], "word string"), bucket).collect()]
    assert sorted(pairs) == [(a, b) for a in words for b in words if one_edit(a, b)]


def test_variants_lead_to_their_roots(spark):
    texts = ["elephant " * 400 + "Elephamt " * 30 + "elephimt " * 3, "ELEPHIMT", None, "", "elephamts× elephamts× shorter", "Été-ÉTÉÉTÉÉTÉ ÉTÉÉTÉÉTÉ", "window " * 9 + "windows " * 9]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert found == {
        "elephant": (None, "elephant", 400, 1, None),
        "elephamt": ("elephant", "elephant", 30, 2, 400),
        "elephimt": (None, "elephimt", 4, 1, None),
        "elephamts×": (None, "elephamts×", 2, 0, None),
        "ÉtÉÉtÉÉtÉ": (None, "ÉtÉÉtÉÉtÉ", 2, 0, None),
        "windows": (None, "windows", 9, 0, None),
    }
    assert spelling_variants(table.limit(0)).count() == 0


def test_roots_follow_several_forms(spark):
    # Made-up words: each occurs ten times as often as the one before and differs from it in one letter.
    steps = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb"]
    text = " ".join(" ".join([w] * 2 * 10**i) for i, w in enumerate(steps))
    found = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()}
    assert found == {w: (after, steps[-1]) for w, after in zip(steps, [*steps[1:], None], strict=True)}
