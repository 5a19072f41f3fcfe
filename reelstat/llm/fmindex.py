"""An FM-index over a vocabulary, searched for words that are one edit away.

The words stand one after another, each ended by a delimiter, and their
suffixes are ranked. A pattern's occurrences are a range of ranks, and one more
character in front of the pattern narrows it. All patterns take their next step
together, as arrays.
"""

from __future__ import annotations

import numpy as np


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points one after another, and each word's length."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    return points, np.array([len(w) for w in words], dtype=np.int64)


def _suffix_ranks(text: np.ndarray, delimiters: int) -> np.ndarray:
    """The order of the suffixes of ``text``, whose first ``delimiters`` codes each occur once."""
    rank, step = text.copy(), 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == len(text) - 1:
            return order
        step = min(2 * step, len(text) - 1)


class VocabularyIndex:
    """Ranges of suffix ranks over distinct ``words``, none of them empty."""

    def __init__(self, words: list[str]) -> None:
        points, lengths = _code_points(words)
        self.alphabet, codes = np.unique(points, return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        self.size, self.starts = len(points) + len(words), ends - lengths
        text = np.empty(self.size, dtype=np.int64)
        is_end = np.zeros(self.size, dtype=bool)
        is_end[ends] = True
        # Delimiters differ only in the order of suffixes; patterns see one delimiter, 0.
        text[is_end], text[~is_end] = np.arange(len(words)), codes + len(words)
        self.order = _suffix_ranks(text, len(words))
        letters = np.where(is_end, 0, text - len(words) + 1)
        before = letters[self.order - 1]
        # Suffixes by the character before them, then by rank: a place here is a rank one step on.
        self.steps = np.sort(before * self.size + np.arange(self.size))
        self.words = len(words)

    def step(self, code: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """A bound of a range after one more character in front."""
        return np.searchsorted(self.steps, code * self.size + rank)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every character that can stand before each range, with the range that it gives.

        Equal ranges are looked up once. Returns the ranges' positions, characters and new bounds.
        """
        ranges, own = np.unique(low * (self.size + 1) + high, return_inverse=True)
        codes = np.arange(1, len(self.alphabet) + 1)
        lows = self.step(codes, (ranges // (self.size + 1))[:, None])
        highs = self.step(codes, (ranges % (self.size + 1))[:, None])
        at, code = np.nonzero(highs > lows)
        count = np.bincount(at, minlength=len(ranges))
        first = np.cumsum(count) - count
        many = count[own]
        state = np.repeat(np.arange(len(own)), many)
        place = np.repeat(first[own] - np.cumsum(many) + many, many) + np.arange(len(state))
        return state, codes[code[place]], lows[at, code][place], highs[at, code][place]

    def one_edit_longer(self, patterns: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words that replace or add one character of a pattern, as two arrays of positions.

        The last ``exact`` characters of each pattern must stand unchanged. A pair can occur more than once.
        """
        points, lengths = _code_points(patterns)
        place = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[place] == points, place + 1, len(self.alphabet) + 1)
        offsets = np.cumsum(lengths) - lengths
        # A state: pattern, characters still to match, range of ranks, whether the edit is made.
        zero = np.zeros(len(patterns), dtype=np.int64)
        states = np.stack([np.arange(len(patterns)), lengths, zero, zero + self.words, zero])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while states.shape[1]:
            pattern, left, low, high, edited = states
            done = (left == 0) & (edited == 1)
            # A whole word is left where a delimiter stands before the range.
            at = np.searchsorted(self.steps, low[done])
            whole = self.steps[np.minimum(at, self.size - 1)] < high[done]
            rows = self.order[self.steps[at[whole]]]
            found.append((pattern[done][whole], np.searchsorted(self.starts, rows)))

            more = left > 0
            code = codes[offsets[pattern[more]] + left[more] - 1]
            same = np.stack([pattern[more], left[more] - 1, self.step(code, low[more]), self.step(code, high[more]), edited[more]])
            free = (edited == 0) & (lengths[pattern] - left >= exact[pattern])
            pattern, left = pattern[free], left[free]
            state, other, lows, highs = self._branches(low[free], high[free])
            pattern, left = pattern[state], left[state]
            added = np.stack([pattern, left, lows, highs, np.ones_like(lows)])
            replaced = added[:, left > 0]
            replaced = replaced[:, codes[offsets[replaced[0]] + replaced[1] - 1] != other[left > 0]]
            replaced[1] -= 1
            states = np.concatenate([same, added, replaced], axis=1)
            states = states[:, states[3] > states[2]]
        return np.concatenate([p for p, _ in found]), np.concatenate([w for _, w in found])
