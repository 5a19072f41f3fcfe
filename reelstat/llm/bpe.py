"""Byte pair encoding by dynamic programming over prefixes, and decoding.

In a byte pair encoding, the last token of every prefix of a word is unique: it
is the one token ending there that encoding keeps apart from the last token of
the prefix before it. An automaton finds the tokens that end at each place, a
test of two neighbours picks the right one, and back-pointers give the ids.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table

TOKEN = np.dtype("<u4")
#: How byte-level tokenizers cut a text into words before encoding them.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?=\p{White_Space}|\Z)|\p{White_Space}+"
)
#: A text can be cut before a space and a visible character: no word spans such a place.
CHUNKS = re.compile(r"(?= \S)")


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class PrefixEncoder:
    """Encoder and decoder for a byte-level vocabulary with merges.

    ``size`` bounds the words, and the pieces between spaces, whose ids are kept.
    """

    def __init__(self, path: str, size: int = 400_000) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        byte_of = {ord(c): b for b, c in enumerate(byte_letters())}
        self.bytes_of = {i: token.translate(byte_of).encode("latin-1") for token, i in vocab.items()}
        self.made: dict[int, int] = dict.fromkeys(vocab.values(), 0)  # 0: a single byte, else the merge's place
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for place, merge in enumerate(merges, 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = vocab[left + right], (vocab[left], vocab[right])
            self.joined[pair] = place
            if not self.made[token]:
                self.made[token], self.parts[token] = place, pair
        self.tokens = ahocorasick.Automaton()
        for token, text in self.bytes_of.items():
            if token not in self.parts or self.apart(*self.parts[token], self.made[token]):
                self.tokens.add_word(text.decode("latin-1"), (len(text), token))
        self.tokens.make_automaton()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.added = {text: np.array([i], TOKEN).tobytes() for text, i in added.items()}
        self.bytes_of |= {i: text.encode() for text, i in added.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.size = size

    def apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether encoding keeps two neighbouring tokens apart (until the merge ``before``).

        Goes back in time from the finished tokens: undoes the later one's last
        merge and asks whether the two that then met would have merged earlier.
        Of equal merges the left one comes first.
        """
        joined, made, parts = self.joined, self.made, self.parts
        end = before or len(made) + 1
        while True:
            if joined.get((left, right), end) < end:
                return False
            if made[left] > made[right]:
                end, left = made[left], parts[left][1]
            elif made[right]:
                end, right = made[right] + 1, parts[right][0]
            else:
                return True

    def _word(self, word: str) -> bytes:
        text = word.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for at, (length, token) in self.tokens.iter(text):
            if last[at + 1] is not None:
                continue
            before = at + 1 - length
            if before:
                if last[before] is None:
                    continue
                pair = (last[before][1], token)
                fits = pairs.get(pair)
                if fits is None:
                    fits = self.apart(*pair)
                    if len(pairs) < 4 * self.size:
                        pairs[pair] = fits
                if not fits:
                    continue
            last[at + 1] = (before, token)
        ids, at = [], len(text)
        while at:
            at, token = last[at]
            ids.append(token)
        return np.array(ids[::-1], dtype=TOKEN).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        found = []
        for word in WORDS.findall(chunk):
            ids = self.words.get(word)
            if ids is None:
                ids = self._word(word)
                if len(self.words) < self.size:
                    self.words[word] = ids
            found.append(ids)
        ids = b"".join(found)
        if len(self.chunks) < self.size:
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers; none for null."""
        known, found = self.chunks, []
        for part in self.cut.split(text or "") if self.cut else [text or ""]:
            if part in self.added:
                found.append(self.added[part])
            elif part:
                found += [known.get(c) or self._chunk(c) for c in CHUNKS.split(part)]
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` gives them, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, TOKEN).tolist())).decode("utf-8", "replace")


@cache
def prefix_encoder(path: str) -> PrefixEncoder:
    """The encoder for the vocabulary in ``path``, loaded once per Python process."""
    return PrefixEncoder(path)


def _loaded(path: str | None) -> PrefixEncoder:
    return prefix_encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode(text: Column, tokenizer_file: str | None = None) -> Column:
    """Token ids of each whole text, as binary little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids. ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(map(_loaded(tokenizer_file).encode, texts.to_pylist()), pa.binary())

    return ids(text)


def decode(ids: Column, tokenizer_file: str | None = None) -> Column:
    """The text of each row's token ids, in the form that ``encode`` gives."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array(map(_loaded(tokenizer_file).decode, ids.to_pylist()), pa.string())

    return text(ids)


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id``, token ids (``tokens``) and the text decoded from them (``decoded``), a row per row of ``docs``."""
    tokens = docs.select("doc_id", encode(F.col("text"), tokenizer_file).alias("tokens"))
    return tokens.withColumn("decoded", decode(F.col("tokens"), tokenizer_file))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    done = encode_documents(read_table(spark, data_dir, "documents"))
    return done.select(
        "doc_id",
        (F.octet_length("tokens") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
