"""Words of Arrow text columns as 64-bit hashes, without one Python object per word.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), with A-Z lower-cased. All functions take a whole Arrow column and work
on its bytes; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, which bounds the memory of one step.
BLOCK = 1 << 14

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# One random 64-bit code for each byte; capitals share the code of their small letter.
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, pow(_BASE, -1, 2**64), np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and, for n texts, the n + 1 positions where they begin and end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for n texts the n + 1 positions of their first words."""
    data, at = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    edges = at[:-1][np.diff(at) > 0]
    joined = solid[1:-2] & solid[2:-1]  # byte i and byte i + 1 belong to one word
    joined[edges[edges > 0] - 1] = False
    begins, ends = solid[1:-1].copy(), solid[1:-1]
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return _hashed(data, begin, end), np.searchsorted(begin, at)


def _hashed(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each range of bytes, from running sums over a block of them."""
    out, i = np.empty(len(begin), np.uint64), 0
    while i < len(begin):
        low = begin[i]
        j = int(np.searchsorted(begin, low + BLOCK))
        size = int(end[j - 1] - low)
        powers = _POWERS[:size] if size <= BLOCK else np.cumprod(np.full(size, _BASE, np.uint64))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[low : low + size]] * powers, out=sums[1:])
        out[i:j] = (sums[end[i:j] - low] - sums[begin[i:j] - low]) * _INVERSES[begin[i:j] - low]
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the positions of each text's first run.

    A text with fewer words gives its whole sequence as one run; a text without
    words gives none.
    """
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    place = np.arange(len(words))
    out = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = place + k < last
        nxt = words[np.minimum(place + k, max(len(words) - 1, 0))]
        stepped = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + nxt
        out = np.where(inside, stepped, out)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    keep = (place + size <= last) | (place == np.repeat(first[:-1], counts))
    return mix(out[keep]), np.concatenate([[0], np.cumsum(kept)])


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``size`` bytes together; a longer text comes alone."""
    _, at = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        stop = min(stop, row + 20_000)
        yield batch.slice(row, stop - row)
        row = stop
