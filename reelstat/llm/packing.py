"""Packing tokenised documents into training sequences with little padding.

Every task packs its documents in groups of a few million tokens, so memory
stays bounded and nothing is shuffled. Documents longer than a window are cut
into full windows; what is left of them, and shorter documents, go best fit
decreasing into open windows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.bpe import byte_letters
from reelstat.llm.tables import read_table

END_OF_DOCUMENT = 2
TOKEN = np.dtype("<u4")
SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


MARKS = ".,;:!?"


class KnownIds(dict[str, bytes]):
    """Token ids that are kept, and in ``passing`` those for which there was no room."""

    def __init__(self) -> None:
        self.passing: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        return self.passing[key]


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins words across a space.

    The ids of up to ``size`` words are kept; later words are tokenised again
    in each batch. Marks after a word are tokens of their own, so the word and
    the marks are looked up apart.
    """

    def __init__(self, path: str, size: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        from tokenizers import Tokenizer

        self.tokenizer, self.size = Tokenizer.from_file(path), size
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Which tokens end a word, if the vocabulary marks that and has such a token for each byte.
        self.ends = np.zeros(max(vocab.values(), default=0) + 1, dtype=bool)
        if suffix and all(letter + suffix in vocab for letter in byte_letters()):
            self.ends[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.pieces = KnownIds()
        self.others = KnownIds()
        self.words = KnownIds()

    def _look_up(self, known: KnownIds, keys: set[str], find: Callable[[list[str]], Iterable[bytes]]) -> KnownIds:
        """``known`` with the ids of ``keys``; ``find`` gives those that it lacks, which stay while there is room."""
        fresh = list(keys.difference(known))
        known.passing = dict(zip(fresh, find(fresh), strict=True))
        if len(known) + len(fresh) <= self.size:
            known.update(known.passing)
            known.passing = {}
        return known

    def _tokenize(self, pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), 10_000):
            for e in self.tokenizer.encode_batch_fast(pieces[start : start + 10_000], add_special_tokens=False):
                yield np.array(e.ids, dtype=TOKEN).tobytes()

    def _tokenize_letters(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of pieces of letters only, many in one text, which is cut behind the tokens that end a word."""
        for start in range(0, len(pieces), 1000):
            part = pieces[start : start + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype=TOKEN)
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * TOKEN.itemsize).tolist()
            if len(cuts) == len(part):
                data = ids.tobytes()
                yield from (data[a:b] for a, b in zip([0, *cuts], cuts))
            else:  # the tokenizer takes some piece for several words
                yield from self._tokenize(part)

    def _tokenize_words(self, words: list[str]) -> Iterator[bytes]:
        cores, marks = [], []
        for w in words:
            core = w.rstrip(MARKS)
            if core.isalpha() and (core.isascii() or core.lower().isalpha()):
                cores.append(core)
                marks.append(w[len(core) :])
            else:
                cores.append(None)
                marks.append(w)
        letters = self._look_up(self.pieces, {*cores} - {None}, self._tokenize_letters)
        rest = self._look_up(self.others, {*marks}, self._tokenize)
        return (rest[m] if c is None else letters[c] + rest[m] for c, m in zip(cores, marks))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none for null."""
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        ids = self._look_up(self.words, set().union(*words), self._tokenize_words)
        found = [b"".join(map(ids.__getitem__, w)) for w in words]
        self.words.passing = self.pieces.passing = self.others.passing = {}
        return found


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in ``path``, loaded once per Python process."""
    return WordTokenizer(path)


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.at: dict[int, list[int]] = {}

    def put(self, room: int, number: int) -> None:
        self.at.setdefault(room, []).append(number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes the window with the least room of at least ``length``: its room and number."""
        counts, node = self.counts, length + self.leaves
        while not counts[node]:
            while node & 1:  # a right child: everything further right hangs higher up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not counts[2 * node])
        self._change(room := node - self.leaves, -1)
        return room, self.at[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1


Piece = tuple[int, int, int]  # document, start, length


def pack_lengths(lengths: list[int], window: int, slack: int) -> list[list[Piece]]:
    """Deals documents of the given lengths into sequences of at most ``window`` tokens.

    Windows that best fit decreasing leaves with more than ``slack`` tokens of
    room are poured together: into full windows, and at last into sequences
    whose lengths are powers of two, which need no padding.
    """
    sequences, rest = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % window
        sequences += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            rest.append((doc, whole, length - whole))
    windows, free = [], OpenWindows(window)
    for piece in sorted(rest, key=lambda p: (-p[2], p[0])):
        room, number = free.take(piece[2]) or (window, len(windows))
        if number == len(windows):
            windows.append([])
        windows[number].append(piece)
        if room > piece[2]:
            free.put(room - piece[2], number)
    loose = []
    for pieces in windows:
        length = sum(p[2] for p in pieces)
        if window - length <= slack or not length & (length - 1):
            sequences.append(pieces)
        else:
            loose += pieces
    return sequences + _pour(loose, window)


def _pour(pieces: list[Piece], window: int) -> list[list[Piece]]:
    left = sum(p[2] for p in pieces)
    sequences, room = [], 0
    for doc, start, length in pieces:
        while length:
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
                left -= room
                sequences.append([])
            taken = min(room, length)
            sequences[-1].append((doc, start, taken))
            start, length, room = start + taken, length - taken, room - taken
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = 4096, group_tokens: int = 4_000_000, slack: int = 16) -> DataFrame:
    """Cuts and packs all documents into sequences of at most ``window`` tokens.

    Reads ``doc_id`` and ``text``. A document is its token ids and then
    ``END_OF_DOCUMENT``; null and empty texts are that id alone. Returns a row
    per piece: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``
    (of the whole document), ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed as often as they occur. An empty table gives no
    rows. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names. The sequences hold at most ``slack`` padding
    tokens each, and none at a length that is a power of two.
    """
    end = np.array([END_OF_DOCUMENT], dtype=TOKEN).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        next_id = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            columns = [[] for _ in range(7)]
            for pieces in pack_lengths([len(t) // TOKEN.itemsize for t in tokens], window, slack):
                offset = 0
                for doc, start, length in pieces:
                    part = tokens[doc][start * TOKEN.itemsize : (start + length) * TOKEN.itemsize]
                    row = (ids[doc], start, length, part, len(tokens[doc]) // TOKEN.itemsize, next_id, offset)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                next_id += 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                for doc_id, doc in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist()), strict=True):
                    ids.append(doc_id)
                    tokens.append(doc + end)
                    held += len(doc) // TOKEN.itemsize + 1
                    if held >= group_tokens:
                        yield packed()
                        ids, tokens, held = [], [], 0
        yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
