"""Vectorised reading of text columns: bytes, words and rolling hashes.

Texts are taken from Arrow batches as one run of UTF-8 bytes with offsets, so
words are found and hashed for thousands of texts at a time. Blocks are cut to
about ``BLOCK_BYTES``, whatever the batch size; only a longer text makes a
larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that equal bits mean equal values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


# One random 64-bit value for each byte; A-Z share the values of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


class Texts(NamedTuple):
    """Some rows of a batch: ids, their texts' bytes, and where each text starts."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
                ) -> Iterator[Texts]:
    """Blocks of texts from batches of (id, text); a NULL text is an empty one."""
    for batch in batches:
        if not len(batch):
            continue
        texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield Texts(ids[first:last], data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


class Words(NamedTuple):
    """Start and end byte of each word, and each text's first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: Texts) -> Words:
    """Runs of characters other than white space, never across texts.

    White space is a space, tab, line feed, vertical tab, form feed or return.
    """
    data, size = texts.data, len(texts.data)
    inside = np.zeros(size + 2, bool)
    np.logical_and(data != 0x20, data - np.uint8(9) > 4, out=inside[1:-1])
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text that begins in the middle of a run cuts the run in two.
    cuts = texts.offsets[1:-1]
    begins[cuts], stops[cuts] = inside[cuts + 1], inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 1), np.uint64(base))
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:count]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, wherever in the block it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_ODD, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values (``np.unique`` is many times slower on hashes)."""
    values = np.sort(values)
    return values[run_starts(values)]


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same for A-Z and a-z."""
    return span_hashes(np.take(LOWER_VALUES, texts.data), words.starts, words.ends)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first run.

    A text of fewer words, but not none, has its whole sequence as its one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    start = first[:-1][text] + np.arange(offsets[-1]) - offsets[:-1][text]
    length = np.minimum(counts, size)[text]
    total = length.astype(np.uint64)
    for k in range(size):
        there = length > k
        word = hashes[np.where(there, start + k, 0)] if len(hashes) else total
        total = total * np.uint64(_ODD) + np.where(there, word, np.uint64(0))
    return mix(total), offsets
