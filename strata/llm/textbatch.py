"""Words, lines and hashes of a batch of texts, as numpy arrays over its UTF-8 bytes.

Tasks that look at every word of a corpus read texts from Arrow batches through
this class.  Words are runs of anything but blank, tab, line feed, vertical tab,
form feed and carriage return.  Hashes are 64-bit polynomial hashes, so that the
hash of any stretch of bytes follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.RandomState(20240229).randint(0, 1 << 63, 256, dtype=np.int64).astype(
    np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1 << 10)
    down = _powers(_UNBASE, 1 << 10)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n, 2 * len(cls.up))
            cls.up, cls.down = _powers(_BASE, size), _powers(_UNBASE, size)
        return cls.up, cls.down


class TextBatch:
    """Texts as one byte array ``data`` with ``offsets``; a null text counts as empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        self.data = data
        self.offsets = offsets
        self.fold_case = fold_case

    @classmethod
    def from_arrow(cls, column: pa.Array, fold_case: bool = False) -> TextBatch:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        if not len(column):
            bounds = np.zeros(1, np.int64)
        return cls(raw[bounds[0]:bounds[-1]], bounds - bounds[0], fold_case)

    @classmethod
    def from_texts(cls, texts: list[str | None], fold_case: bool = False) -> TextBatch:
        return cls.from_arrow(pa.array(texts, type=pa.string()), fold_case)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def chunks(self, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, TextBatch]]:
        """Whole texts in runs of about ``size`` bytes: (first, end, batch)."""
        first = 0
        while first < len(self):
            end = int(np.searchsorted(self.offsets, self.offsets[first] + size, side="right")) - 1
            end = min(max(end, first + 1), len(self))
            lo, hi = self.offsets[first], self.offsets[end]
            yield first, end, TextBatch(self.data[lo:hi], self.offsets[first:end + 1] - lo,
                                        self.fold_case)
            first = end

    def take(self, rows: np.ndarray) -> TextBatch:
        """The texts at ``rows`` (ascending positions)."""
        sizes = np.diff(self.offsets)
        keep = np.zeros(len(self), dtype=bool)
        keep[rows] = True
        return TextBatch(self.data[np.repeat(keep, sizes)],
                         np.concatenate(([0], np.cumsum(sizes[keep]))), self.fold_case)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word; words end where their text ends."""
        inside = self.in_word
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        start[edges] = inside[edges]
        end[edges - 1] = inside[edges - 1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Position of each text's first word in ``words``, and the total."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def _prefix(self) -> np.ndarray:
        codes = _BYTE_CODES[_FOLDED] if self.fold_case else _BYTE_CODES
        up, _ = _PowerTable.upto(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes[self.data] * up[:len(self.data)], out=sums[1:])
        return sums

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes; equal stretches have equal hashes."""
        _, down = _PowerTable.upto(len(self.data))
        return mix((self._prefix[end] - self._prefix[start]) * down[start])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def shingles(self, width: int, of: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``width`` words within one text.

        ``of`` gives the words other hashes than their own.
        """
        h = self.word_hashes if of is None else of
        n = len(h) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = self.word_bounds[1:]
        ends = last[np.searchsorted(last, np.arange(n), side="right")]
        first = np.flatnonzero(np.arange(n) + width <= ends)
        total = np.zeros(len(first), dtype=np.uint64)
        for i in range(width):
            total = total * _BASE + h[first + i]
        return first, mix(total)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of the distinct runs of ``width`` words of every text, sorted.

        A text with fewer words, but any, has one: all its words.
        """
        first, value = self.shingles(width)
        text = np.searchsorted(self.word_bounds, first, side="right") - 1
        n, h = np.diff(self.word_bounds), self.word_hashes
        for few in range(1, width):
            short = np.flatnonzero(n == few)
            total = np.full(len(short), few, dtype=np.uint64)
            for i in range(few):
                total = total * _BASE + h[self.word_bounds[short] + i]
            text, value = np.concatenate((text, short)), np.concatenate((value, mix(total)))
        order = np.lexsort((value, text))
        text, value = text[order], value[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
        return text[new], value[new]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, start, end) of every line, split at line feeds."""
        breaks = np.flatnonzero(self.data == 10)
        owner = np.searchsorted(self.offsets, breaks, side="right") - 1
        filled = np.arange(len(self))
        start = np.concatenate((self.offsets[:-1], breaks + 1))
        end = np.concatenate((breaks, self.offsets[1:]))
        text = np.concatenate((filled, owner))
        order = np.lexsort((start, text))
        tail = np.concatenate((owner, filled))
        return text[order], start[order], end[np.lexsort((end, tail))]


def repeated(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal value of its owner exists, and exists earlier."""
    if not len(value):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((value, owner))
    same = (value[order[1:]] == value[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    later = np.concatenate(([False], same))
    again = np.zeros(len(value), dtype=bool)
    again[order] = later | np.concatenate((same, [False]))
    before = np.zeros(len(value), dtype=bool)
    before[order] = later  # lexsort is stable: the first of equals is the earliest
    return again, before
