"""Vectorised hashing of words, shingles and byte n-grams over Arrow string batches.

Work is done in slices of a few megabytes, so memory stays bounded however many
rows a batch holds. All hashes are fixed functions of the text: every task, and
every run, gives the same value for the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
SHINGLE_FACTORS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the batch and the start of each row in them, plus the end; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), starts


def slices(starts: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `size` bytes each; a longer row stands alone."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = int(np.searchsorted(starts, starts[row] + size, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of some rows, and where each row's words begin.

    `starts` are the rows' offsets in `data`. Words are separated by ASCII white space; only A-Z are lower-cased.
    """
    base = starts[0]
    text = LOWER[data[base:starts[-1]]]
    inner = starts - base
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    space = SPACE[text]
    before = np.empty(len(text), bool)
    before[0] = True
    before[1:] = space[:-1]
    before[inner[:-1][inner[:-1] < len(text)]] = True
    first = np.flatnonzero(~space & before)
    after = np.empty(len(text), bool)
    after[-1] = True
    after[:-1] = before[1:] | space[1:]
    length = np.flatnonzero(~space & after) + 1 - first
    order = np.argsort(-length, kind="stable")
    at, left = first[order], length[order]
    longest = int(left[0]) if len(left) else 0
    reach = np.searchsorted(-left, -np.arange(1, longest + 1), "right")
    codes = BYTE_CODES[text]
    value = np.zeros(len(first), np.uint64)
    for k, n in enumerate(reach):
        value[:n] = value[:n] * WORD_FACTOR + codes[at[:n] + k]
    hashes = np.empty_like(value)
    hashes[order] = mix(value)
    return hashes, np.searchsorted(first, inner)


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its five-word shingles.

    A row of one to four words has one shingle, the whole sequence; a row without words has none.
    """
    words, begin = word_hashes(data, starts)
    rolled = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k, factor in enumerate(SHINGLE_FACTORS):
        rolled += words[k:k + len(rolled)] * factor
    rolled = mix(rolled)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(rolled[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            short = (words[a:b] * SHINGLE_FACTORS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
