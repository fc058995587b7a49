"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13. Its hash is a
polynomial of its bytes, read off one running sum over the whole block, so no Python code runs
per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; small enough for the CPU's cache.
TILE = 1 << 17
#: Bytes of text that one block of documents holds, unless a single document is longer.
BLOCK = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Hashes and last two bytes of all words in order; the words of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    tails: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, TILE * 2)
        _powers[:] = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, b, np.uint64)))) for b in (BASE, pow(BASE, -1, 1 << 64))]
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array end to end, and where each text starts (and the last ends)."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    at = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.empty(0, np.uint8)
    return raw, at - at[0]


def hash_words(texts: pa.Array, fold: bool = True) -> Words:
    """Hashes the words of each text; ``fold`` lower-cases A to Z first. NULL has no words."""
    raw, at = text_bytes(texts)
    n = len(raw)
    solid = (raw != 32) & ((raw - np.uint8(9)) > 4)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = at[(at > 0) & (at < n)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    ends_at = solid.copy()
    ends_at[:-1] &= ~solid[1:]
    ends_at[inner - 1] = solid[inner - 1]
    ends = np.flatnonzero(ends_at) + 1
    hashes = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        base = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, base + TILE, "right")))
        tile = raw[base:ends[hi - 1]]
        if fold:
            tile = tile + ((tile - np.uint8(65)) < 26) * np.uint8(32)
        up, down = powers(len(tile) + 1)
        total = np.zeros(len(tile) + 1, np.uint64)
        np.cumsum((tile.astype(np.uint64) + np.uint64(1)) * up[:len(tile)], out=total[1:])
        s = starts[lo:hi] - base
        hashes[lo:hi] = (total[ends[lo:hi] - base] - total[s]) * down[s]
        lo = hi
    tails = raw[ends - 1].astype(np.uint16) << np.uint16(8)
    tails |= np.where(ends - starts > 1, raw[ends - 2], np.uint8(0))
    return Words(mix(hashes), np.searchsorted(starts, at), tails)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into blocks of about ``size`` bytes of text, to bound a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + size, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n words in a row, in order; texts are told apart by the caller."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + hashes[i:i + len(out)]
    return mix(out)


def text_of(first: np.ndarray) -> np.ndarray:
    """For every word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
