"""Hashes of the words and word shingles of many texts at once, on their UTF-8 bytes.

Arrow hands a batch of texts over as one byte buffer. Words are runs of bytes other than
ASCII white space; ASCII upper case counts as lower case. Every function works on a slice of
whole documents, so nothing crosses from one text to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the usual xor-shift-multiply finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = np.arange(256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
BYTE_VALUES = mix(_CODES + np.uint64(1))
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """``base ** 0 .. base ** (length - 1)`` modulo 2**64; kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:length]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text (one more at the end); NULL is empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), bounds


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents holding up to ``limit`` bytes, or one longer document."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


@dataclass
class Words:
    """The words of a slice: hashes in order, and where each document's words begin."""

    hashes: np.ndarray
    first: np.ndarray  # one more than documents

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the documents between consecutive ``offsets`` into ``data``."""
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        inside = IN_WORD[data]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        last = edges[edges > 0] - 1
        ends[last] = inside[last]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        summed = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(MULTIPLIER, len(data)), out=summed[1:])
        hashes = (summed[stops] - summed[starts]) * powers(INVERSE, len(data) + 1)[starts]
        return cls(mix(hashes + (stops - starts).astype(np.uint64)), np.searchsorted(starts, offsets))

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, in order, and where each document's begin.

        A document with fewer words, but at least one, has one shingle: all its words.
        """
        counts = np.diff(self.first)
        documents = np.repeat(np.arange(len(counts)), counts)
        padded = np.concatenate([self.hashes, np.zeros(size - 1, np.uint64)])
        total = np.zeros(len(self.hashes), np.uint64)
        for step in range(size):
            following = padded[step : step + len(total)]
            inside = np.arange(len(total)) + step < self.first[1:][documents]
            total = total * np.uint64(MULTIPLIER) + np.where(inside, following, np.uint64(0))
        position = np.arange(len(total)) - self.first[:-1][documents]
        keep = (position + size <= counts[documents]) | (position == 0)
        kept = np.bincount(documents[keep], minlength=len(counts))
        return mix(total[keep]), np.concatenate([[0], np.cumsum(kept)])


def weighted_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Sum of smaller over sum of larger counts of the values in two arrays; 0 for two empty ones."""
    values, where = np.unique(np.concatenate([one, other]), return_inverse=True)
    left = np.bincount(where[: len(one)], minlength=len(values))
    right = np.bincount(where[len(one) :], minlength=len(values))
    larger = np.maximum(left, right).sum()
    return float(np.minimum(left, right).sum() / larger) if larger else 0.0
