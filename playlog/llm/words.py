"""Words of whole Arrow text columns, found and hashed without a Python object per word.

A word is a maximal run of bytes other than space and 0x09 to 0x0D. UTF-8 never uses those
bytes inside a longer character, so words of bytes are words of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """``start`` and ``end`` are byte positions in ``data``; document d has words ``first[d]:first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def find_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    lo, hi = offsets[0], offsets[-1]
    part = data[lo:hi]
    solid = (part != 32) & ((part < 9) | (part > 13))
    cut = np.zeros(len(part) + 1, bool)
    cut[offsets - lo] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:-1]
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    start, end = np.flatnonzero(begins) + lo, np.flatnonzero(ends) + lo + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 << 20,
                rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and about ``size`` bytes of text, whatever the length of the texts."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        lo = 0
        while lo < batch.num_rows:
            hi = min(lo + rows, max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1))
            yield batch.slice(lo, hi - lo)
            lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size + 1, _STEP, np.uint64)
    down = np.full(size + 1, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A-Z as a-z. Works through the text in blocks."""
    codes, out = _byte_codes(lower), np.empty(len(words.start), np.uint64)
    i = 0
    while i < len(out):
        lo = words.start[i]
        j = max(i + 1, int(np.searchsorted(words.end, lo + BLOCK, "right")))
        size = int(words.end[j - 1] - lo)
        up, down = _powers(BLOCK if size <= BLOCK else 1 << size.bit_length())
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[words.data[lo:lo + size]] * up[:size], out=total[1:])
        s, e = words.start[i:j] - lo, words.end[i:j] - lo
        out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; runs over document ends are the caller's to leave out."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i:i + size]
    return mix(out)


def within(first: np.ndarray, n: int) -> np.ndarray:
    """Which word positions start a run of ``n`` words inside their document (as long as ``run_hashes``)."""
    size = max(0, int(first[-1] - first[0]) - n + 1)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[0], first[-1])
    return left[:size] >= n
