"""Word and shingle hashes of whole Arrow text columns, computed with numpy instead of a Python loop per word.

A word is a run of bytes without ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_SPAN = 1 << 18  # bytes hashed at once, so that the arrays stay in the processor's cache
_LONG_WORD = 1 << 12  # longer words are hashed one by one
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_SPAN + _LONG_WORD + 1, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(_SPAN + _LONG_WORD + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64))
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
                  dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket number."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offset of each row in them (one more than rows); null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text column's bytes, where each word starts and ends in them, and each row's offset among the words.

    With `fold`, the bytes have A-Z lower-cased.
    """
    data, offsets = text_bytes(column)
    low = _LOWER[data] if fold else data
    inside = np.zeros(len(low) + 1, dtype=bool)
    inside[:-1] = _IN_WORD[low]
    before = np.zeros(len(low) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False  # a word never runs on into the next row
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(low) + 1, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return low, starts, ends, np.searchsorted(starts, offsets)


def hash_spans(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each span of bytes."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        if ends[at] - starts[at] > _LONG_WORD:
            hashes[at] = xxhash.xxh3_64_intdigest(low[starts[at]:ends[at]].tobytes())
            at += 1
            continue
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _SPAN)))
        long = np.flatnonzero(ends[at:to] - starts[at:to] > _LONG_WORD)
        to = at + int(long[0]) if len(long) else to
        first = starts[at]
        sums = np.zeros(ends[to - 1] - first + 1, dtype=np.uint64)
        np.cumsum(low[first:ends[to - 1]] * _POWERS[:len(sums) - 1], out=sums[1:])
        hashes[at:to] = (sums[ends[at:to] - first] - sums[starts[at:to] - first]) * _INVERSES[starts[at:to] - first]
        at = to
    return mix(hashes)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of a text column, and each row's offset among them."""
    low, starts, ends, rows = find_words(column)
    return hash_spans(low, starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `width` words, and each row's offset; a row with fewer words is one shingle."""
    counts = np.diff(rows)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    runs = sum((padded[k:len(words) + k] * _STEPS[k % 5] + np.uint64(k // 5) for k in range(width)), np.zeros(len(words), np.uint64))
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[rows[row]:rows[row + 1]]
        runs[rows[row]] = sum((own[k:k + 1] * _STEPS[k % 5] for k in range(len(own))), np.full(1, len(own), np.uint64))[0]
    inner = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], sizes)
    return mix(runs[inner]), offsets


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that none holds more than about `most` bytes of text, save where a single row does."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0))
        edges = [0, *(b for b in bounds if b), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
