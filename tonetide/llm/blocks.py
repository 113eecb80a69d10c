"""Whole texts as flat NumPy arrays: words, their hashes and their documents.

Spark hands Arrow batches to the tasks; these helpers view the UTF-8 bytes of
many texts as one array, so that tokenizing and hashing run over millions of
bytes at a time. A block holds whole documents and at most ``MAX_BYTES`` bytes,
unless a single text is longer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_BYTES = 256 << 10

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


class Block(NamedTuple):
    """Some rows of a batch with the bytes of their texts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte ranges, and the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole texts; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), len(texts))
            cut = offsets[row : end + 1]
            yield Block(batch.slice(row, end - row), data[cut[0] : cut[-1]], cut - cut[0])
            row = end
        # Arrow keeps freed memory for itself, and a worker process outlives many tasks.
        del texts, data
        pa.default_memory_pool().release_unused()


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes marked in the 256-entry table ``is_word``, never across documents."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_powers = {base: np.ones(1, np.uint64) for base in (_ODD, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def hash_prefixes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums from which :func:`hash_ranges` takes the hash of any byte range."""
    values = _BYTE_VALUES[_FOLD] if fold_case else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_ODD, max(len(data), 1))[: len(data)], out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Hash of every word, with A-Z counted as a-z."""
    return hash_ranges(hash_prefixes(data, fold_case=True), words.starts, words.ends)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive word hashes from each position on; too few words give no value."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_ODD) + hashes[i : i + n]
    return mix(total)


def positions_in_rows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items grouped by row: each item's row, and its place within that row."""
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
