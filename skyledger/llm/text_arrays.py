"""Texts of an Arrow column as numpy byte arrays, and hashes of their words and substrings.

All functions work on a slice of documents at once: ``data`` holds their UTF-8 bytes one after
another and ``offsets`` where each document starts. Hashes are polynomials modulo 2**64 with a
final mix; a prefix sum gives the hash of any span in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most_bytes``: first row, end row, data, offsets.

    A longer text is a run of its own. Null texts are empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield row, end, whole[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums that :func:`span_hashes` takes, one more than there are bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal bytes have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each document.

    ``outside`` tells for each byte value whether it separates words.
    """
    inside = ~outside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of words before each document."""
    starts, ends, firsts = word_spans(data, offsets, outside)
    return span_hashes(prefix_sums(data), starts, ends), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``n`` words, and how many come before each document.

    A text of fewer words is one shingle; a text without words has none.
    """
    counts = np.diff(firsts)
    shingles = np.maximum(counts - n + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(before[-1]) + np.repeat(firsts[:-1] - before[:-1], shingles)
    last = np.repeat(firsts[1:], shingles)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    hashes = np.zeros(len(start), np.uint64)
    for k in range(n):
        hashes = mixed(hashes + np.where(start + k < last, padded[start + k], np.uint64(0)) + np.uint64(k + 1))
    return hashes, before
