"""Whole texts of an Arrow batch as numpy arrays: bytes, words, lines and their hashes.

Operators that look at every word of every document run these helpers inside
``mapInArrow``.  A batch is handed on in blocks of bounded size, so memory does not
depend on how many long texts meet in one batch; a single text is never split.
Null texts read as empty ones.  A word is a run of bytes other than the six ASCII
white-space characters, which never occur inside a UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class TextBlock:
    """Some consecutive texts: ``data`` holds their bytes, text i from offsets[i] to offsets[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text index, start, end) of each run of bytes marked in ``inside``; runs end with their text."""
        if not len(inside):
            none = np.zeros(0, np.int64)
            return none, none, none
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        return np.searchsorted(self.offsets, starts, side="right") - 1, starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
        size = max(BLOCK_BYTES, 1 << int(len(self.data)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=total[1:])
        # Starts at the end of the data belong to empty ranges, whose sum is zero.
        at = np.minimum(starts, size - 1)
        return mix((total[ends] - total[starts]) * down[at] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array | pa.ChunkedArray, most_bytes: int = BLOCK_BYTES, most_texts: int = BLOCK_TEXTS) -> Iterator[TextBlock]:
    """The texts of one batch in order, in blocks of bounded size (one text at least)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.dtype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    _, at, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(at, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(offsets, offsets[i] + most_bytes, side="right")) - 1
        j = min(max(j, i + 1), i + most_texts, len(texts))
        yield TextBlock(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def windows(text: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the first word, hash) of each window of ``width`` words within one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    at = np.flatnonzero(text[:n] == text[width - 1 :])
    return at, mix(total[at])
