"""Vectorised hashing of the words of an Arrow batch of texts.

Every function works on a whole batch of UTF-8 texts as one byte buffer, so the
Python cost is per batch, not per text. Words are maximal runs of bytes other
than ASCII white space. Hashes are 64-bit and equal for equal byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CHUNK = 1 << 16
_SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    first = np.full(min(n, _CHUNK), base, np.uint64)
    if n:
        first[0] = 1
    first = np.multiply.accumulate(first)
    if n <= _CHUNK:
        return first
    steps = np.full(-(-n // _CHUNK), pow(base, _CHUNK, 1 << 64), np.uint64)
    steps[0] = 1
    return (np.multiply.accumulate(steps)[:, None] * first).ravel()[:n]


class TextBuffer(NamedTuple):
    """The bytes of a batch: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def text_buffer(texts: pa.Array) -> TextBuffer:
    """The batch's UTF-8 bytes back to back; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return TextBuffer(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    return TextBuffer(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0])


class RangeHasher:
    """Hashes any byte range of a buffer in constant time from prefix sums."""

    def __init__(self, data: np.ndarray):
        self._inverse = _powers(_BASE_INVERSE, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class Words(NamedTuple):
    """Word k spans ``starts[k]:ends[k]``; text i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(buffer: TextBuffer, between: np.ndarray = _SPACE) -> Words:
    """Runs of bytes that are not marked in ``between`` (256 flags, one per byte value)."""
    data, offsets = buffer
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # A word ends where its text ends, even if the next text goes on without white space.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)] if len(cuts) else cuts
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(starts, ends, np.searchsorted(starts, offsets))


class Shingles(NamedTuple):
    """Text i has the shingle hashes ``hashes[first[i]:first[i + 1]]``, in text order."""

    hashes: np.ndarray
    first: np.ndarray


def word_shingles(texts: pa.Array, width: int = 5) -> Shingles:
    """Hashes of all runs of ``width`` words; a shorter text with words has one, of all its words."""
    buffer = text_buffer(texts)
    words = find_words(buffer)
    hashes = RangeHasher(buffer.data)(words.starts, words.ends)
    counts = np.diff(words.first)
    rolling = np.zeros(len(hashes), np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(len(hashes))
    for j in range(width):
        part = hashes[j:] * np.uint64(pow(_BASE, j + 1, 1 << 64))
        if (counts < width).any():
            part[left[: len(part)] <= j] = 0
        rolling[: len(part)] += part
    keep = (left >= width) | (np.repeat(counts, counts) == left)
    keep &= (left >= width) | (np.repeat(counts, counts) < width)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return Shingles(mix(rolling[keep]), np.concatenate([[0], np.cumsum(made)]))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch cut where its texts reach ``limit`` bytes, to bound memory."""
    lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
    part = np.cumsum(lengths) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    sets = []
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        hashes, first = word_shingles(part["text"], width)
        sets += [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    return sets
