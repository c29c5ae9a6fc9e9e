"""Hashes of words, word shingles and byte strings for whole Arrow batches at once.

A byte string's hash is a polynomial in a fixed odd base over random values of its bytes, modulo
2 ** 64. Prefix sums give the hash of any substring with one subtraction and one multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    size = max(CHUNK, 1 << (n - 1).bit_length()) + 1
    if size not in _powers:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        up, down = np.full(size, BASE), np.full(size, inverse)
        up[0] = down[0] = 1
        _powers.clear()
        _powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums to pass to substring_hashes; one longer than the data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of the texts in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_groups(texts: pa.Array, most: int = 4 * CHUNK):
    """Row ranges of an array whose texts hold at most so many bytes together, or one text each."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, A to Z lower-cased, and where each text's words begin.

    The second array has one element more than there are texts.
    """
    data, offsets = text_bytes(texts)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    # a word also ends where its text does
    cut = inner[~gap[inner] & ~gap[inner + 1]]
    if len(cut):
        cut = np.unique(cut)
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + CHUNK, "right")))
        sums = prefix_sums(_LOWER[data[low : ends[to - 1]]])
        hashes[at:to] = substring_hashes(sums, starts[at:to] - low, ends[at:to] - low)
        at = to
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of every text, and where each text's shingles begin.

    A text with fewer words than a shingle has one, its whole sequence; one without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    begins = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    length = np.repeat(np.minimum(n, size), counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = k < length
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        total = np.where(inside, total * BASE + mix(word + np.uint64(k + 1)), total)
    return mix(total + length.astype(np.uint64)), begins
