"""Words of many texts at once, as flat numpy arrays over the texts' UTF-8 bytes.

Tasks get their texts as Arrow columns. Nothing here makes a Python string per word:
words are spans in one byte array, and equal words have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about so many bytes, to keep the arrays small.
GROUP_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers whose every bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def groups(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part) of a text column, in parts of GROUP_BYTES or one longer text."""
    texts = texts.cast(pa.large_string())
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // GROUP_BYTES
    first = 0
    for end in [*np.flatnonzero(np.diff(part)) + 1, len(texts)]:
        if end > first:
            yield int(first), texts.slice(first, end - first)
        first = end


class Texts:
    """A group of texts and what is known of their words. Null counts as empty."""

    def __init__(self, texts: pa.Array):
        texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
        self.texts, self.n = texts, len(texts)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, self.n + 1, texts.offset * 8) if self.n else np.zeros(1, np.int64)
        held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data, self.offsets = held[offsets[0] : offsets[-1]], offsets - offsets[0]

    def take(self, rows: np.ndarray) -> Texts:
        """The texts at ``rows``."""
        return Texts(self.texts.take(pa.array(rows)))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def _spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the runs of marked bytes; runs end with their text."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        first = inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]]))
        last = inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.data]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each word: a run without blank, tab, LF, VT, FF or CR."""
        return self._spans(self.in_word)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.searchsorted(self.offsets, self.spans[0], "right") - 1

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.n)

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.full(len(self.data) + 1, _BASE, np.uint64)
        back = np.full(len(self.data) + 1, _INVERSE, np.uint64)
        powers[0] = back[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(back, out=back)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        return sums, back

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, whatever its place."""
        sums, back = self._sums
        return mixed((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64) * _BASE)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.spans)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        words, owner = self.word_hashes, self.owner
        n = len(words) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _BASE + words[k : k + n]
        first = np.flatnonzero(owner[:n] == owner[size - 1 :])
        return first, mixed(total[first])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Owner and hash of each line that has a word; lines end at LF."""
        begin, end = self._spans(self.data != 0x0A)
        words = np.concatenate([[0], np.cumsum(self.in_word, dtype=np.int64)])
        full = words[end] > words[begin]
        begin, end = begin[full], end[full]
        return np.searchsorted(self.offsets, begin, "right") - 1, self.hashes(begin, end)
