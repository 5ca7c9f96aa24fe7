"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the controls 9 to 13; A-Z count
as a-z. Hashing works on the UTF-8 buffer of an Arrow column, so no word ever
becomes a Python object. Two different words share a hash with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_NEXT = np.uint64(0xA0761D6478BD642F)

#: Bytes of text hashed in one go; memory is about 40 times that.
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; null rows are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte of every word in a buffer."""
    solid = np.empty(len(raw) + 2, np.int8)
    solid[0] = solid[-1] = 0
    np.logical_not(_SPACE[raw], out=solid[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(solid))
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word of a buffer."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    codes = _BYTE[raw[~_SPACE[raw]]] * powers[place]
    return mix(np.add.reduceat(codes, first))


def _cuts(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows of at most ``CHUNK_BYTES``; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def document_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each row: its number, word hashes, and byte starts and ends of the words."""
    raw, offsets = utf8_buffer(texts)
    for a, b in _cuts(raw, offsets):
        base = offsets[a]
        # a space between rows keeps the last word of one from joining the next row's first
        sizes = np.diff(offsets[a:b + 1])
        part = np.insert(raw[base:offsets[b]], np.cumsum(sizes), 32)
        starts, ends = word_spans(part)
        hashes = word_hashes(part, starts, ends)
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        bounds = np.searchsorted(starts, begins)
        for i in range(b - a):
            w = slice(bounds[i], bounds[i + 1])
            yield a + i, hashes[w], starts[w] - begins[i], ends[w] - begins[i]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, in text order; fewer words make one run of all."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * _NEXT + words[k:len(words) - n + 1 + k])
    return out if n > 1 else mix(out * _NEXT)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct shingles of ``n`` words."""
    return np.unique(gram_hashes(words, n))
