"""Words and shingles of a batch of texts as flat numpy arrays.

Arrow keeps a string column as one byte buffer with offsets. Words are found and hashed on that
buffer without creating a Python object per word: the hash of a word is a polynomial over its
bytes, taken from prefix sums modulo 2**64 and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between batches."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The white-space separated words of a batch: their hashes and the row each belongs to.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``i``.
    """

    hashes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_words(column: pa.Array) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text, hashed with A-Z lower-cased."""
    data, offsets = text_buffer(column)
    n = len(data)
    solid = ~SPACE[data]
    before = np.zeros(n, dtype=bool)
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(n, dtype=bool)
    after[:-1] = solid[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    powers, inverses = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    terms = LOWER[data].astype(np.uint64)
    terms += np.uint64(1)
    terms *= powers[:n]
    np.cumsum(terms, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    bounds = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(hashes, rows, bounds, starts, ends)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one row, and the bounds of each row's runs."""
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(BASE) + words.hashes[first + k])
    return total, bounds


def small_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part holds about ``max_bytes`` of text, or a single row.

    Working arrays are many times the text's size; this bounds them whatever the batch size is.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
