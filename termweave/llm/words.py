"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Texts are hashed straight from
the column's buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_VALUE = np.where(_SPACE, np.uint64(0), BYTE_VALUE)
_PLACE = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
_ORDER = np.cumprod(np.full(16, 0xC2B2AE3D27D4EB4F, np.uint64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column as one run of UTF-8 bytes, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(texts: pa.Array, size: int = 1 << 21) -> Iterator[slice]:
    """Rows of a text column in blocks of at most ``size`` bytes, or of one longer text."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield slice(at, to)
        at = to


def hash_runs(data: np.ndarray, starts: np.ndarray, value: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """The hash of each run of bytes from one start to the next; bytes of value 0 at its end don't count."""
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)))
        end = starts[to] if to < len(starts) else len(data)
        own = starts[at:to] - starts[at]
        place = np.arange(end - starts[at]) - np.repeat(own, np.diff(own, append=end - starts[at]))
        hashes[at:to] = np.add.reduceat(value[data[starts[at] : end]] * _PLACE[place & 4095], own)
        at = to
    return _mix(hashes)


def find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text column's bytes, where each word starts in them, and for each text the
    index of its first word, followed by the number of words. Null is empty."""
    data, offsets = text_bytes(pc.fill_null(texts, ""))
    word = ~_SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    own = offsets[offsets < len(data)]
    start[own] = word[own]
    starts = np.flatnonzero(start)
    return data, starts, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column in order, and each text's first word as in ``find_words``."""
    data, starts, first = find_words(pc.ascii_lower(texts))
    return hash_runs(data, starts, _WORD_VALUE), first


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted. A shorter text has
    its whole word sequence as one shingle; a text without words has none."""
    return [shingles for rows in text_blocks(texts) for shingles in _block_shingles(texts[rows], width)]


def _block_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, first = hash_words(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : len(words) - width + 1 + k] * _ORDER[k]
    runs = _mix(runs)
    sets = []
    for a, b in pairwise(first):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            sets.append(_mix((words[a:b] * _ORDER[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0])
    return sets


class Tally:
    """How often each 64-bit key was added, for one task's share of the rows."""

    def __init__(self) -> None:
        self.keys, self.times = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        new, n = np.unique(keys, return_counts=True)
        every, place = np.unique(np.concatenate([self.keys, new]), return_inverse=True)
        self.times = np.bincount(place, np.concatenate([self.times, n]), len(every)).astype(np.int64)
        self.keys = every

    def rows(self, least: int = 1) -> pa.RecordBatch:
        often = self.times >= least
        return pa.record_batch([pa.array(self.keys[often].view(np.int64)), pa.array(self.times[often])], names=["key", "n"])
