"""Words of whole batches of texts, found and hashed with array operations.

A word is a run of ASCII letters and digits and of characters beyond ASCII; A-Z counts as
a-z.  Working on the UTF-8 bytes of an Arrow batch costs a few nanoseconds per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that is handled at a time; bounds the memory of a task unless one text is longer.
SLICE_BYTES = 1_000_000
SLICE_TEXTS = 10_000

_BYTES = np.arange(256)
#: Lower-cased byte, or 0 for the bytes that separate words.
WORD_BYTE = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
WORD_BYTE[(_BYTES < 48) | ((_BYTES > 57) & (_BYTES < 65)) | ((_BYTES > 90) & (_BYTES < 97))
          | ((_BYTES > 122) & (_BYTES < 128))] = 0
_RANDOM = np.random.Generator(np.random.PCG64(20240131))
_BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


#: Step between the states of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A pseudo-random 64-bit number for each 64-bit number (SplitMix64's finaliser)."""
    x = x + np.uint64((int(GOLDEN) * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                most_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts' bytes and the offsets of each text in them.

    Null texts are empty.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1)
            last = min(last, first + SLICE_TEXTS)
            yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last


@dataclass
class Words:
    """Words of a slice in order: ``first`` and ``end`` byte, ``hashes``; text i has the words
    from ``bounds[i]`` up to ``bounds[i + 1]``."""

    first: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = WORD_BYTE) -> Words:
    """Words of each text; ``word_byte`` maps every byte to the one it counts as, separators to 0."""
    lower = word_byte[data]
    inside = lower != 0
    starts, ends = inside.copy(), np.ones(len(data) + 1, bool)
    starts[1:] &= ~inside[:-1]
    ends[:-1] = ~inside
    cuts = offsets[:-1][np.diff(offsets) > 0]
    starts[cuts] = inside[cuts]
    first = np.flatnonzero(starts)
    stops = ends[1:] & inside
    stops[cuts[1:] - 1] = inside[cuts[1:] - 1]
    end = np.flatnonzero(stops) + 1
    if not len(first):
        return Words(first, end, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    length = end - first
    used = lower[inside]
    begins = np.cumsum(length) - length
    place = np.arange(len(used)) - np.repeat(begins, length)
    weight = _PLACE_HASH[place & 255] + (place >> 8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16)
    hashes = mix(np.add.reduceat(_BYTE_HASH[used] * weight, begins) + length.astype(np.uint64))
    return Words(first, end, hashes, np.searchsorted(first, offsets))


def hash_word(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(find_words(data, np.array([0, len(data)])).hashes[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words in each text, and their bounds.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    count = np.diff(words.bounds)
    per_text = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    start = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], per_text)
    end = np.repeat(words.bounds[1:], per_text)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    for i in range(size):
        total += np.where(start + i < end, padded[start + i], np.uint64(0)) * _PLACE_HASH[i]
    return mix(total), bounds
