"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
Everything here works on one Arrow batch inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 2)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER_A_TO_Z = np.arange(256, dtype=np.uint8)
_LOWER_A_TO_Z[65:91] += 32

# Text bytes handled together; bounds the temporary arrays of a task (about 60 bytes per text byte).
CHUNK_BYTES = 500_000


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(length, _BASE), np.full(length, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash so that any part of it can serve as a bucket number."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a run of texts: text i owns words ``first[i]`` to ``first[i + 1]``, and bytes ``edges[i]`` to ``edges[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    edges: np.ndarray

    def text(self, i: int, j: int) -> str:
        """Words i to j (exclusive) as they stand, with what separates them."""
        return self.data[self.start[i] : self.end[j - 1]].tobytes().decode("utf-8") if j > i else ""

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words within one text, and the word each starts at."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = np.zeros(n, np.uint64)
        for k in range(size):
            h *= _BASE
            h += self.hashes[k : n + k]
        ends = np.repeat(self.first[1:], np.diff(self.first))[:n]
        at = np.flatnonzero(np.arange(size, n + size) <= ends)
        return mix(h[at]), at


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; a null text has none. ``lower`` folds A to Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8)[offsets[0] : offsets[-1]] if whole is not None and whole.size else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data, offsets)
    space = _SPACE[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    start = np.flatnonzero(before & ~space)
    end = np.flatnonzero(after & ~space) + 1
    up, down = _powers(max(CHUNK_BYTES, 1 << int(len(data) - 1).bit_length()))
    values = _BYTE_VALUES[_LOWER_A_TO_Z] if lower else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, offsets), start, end, data, offsets)


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts so that each part holds about CHUNK_BYTES, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)
