"""Words and word n-grams of whole texts as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Hashes come from prefix sums over the byte buffer of an Arrow column, so
their cost per word does not include a Python call.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is one slice of its own.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = 0x9E3779B97F4A7C15
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """Words of several texts in a row: ``hashes[first[i]:first[i + 1]]`` belong to text i."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
         ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, that returns freed memory when its task ends.

    Spark keeps workers for later tasks.  The allocators keep what a task has freed, so idle
    workers would otherwise hold as much as they ever needed.
    """
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim is not None:
                trim(0)
    return tidied


def joined(parts: list[np.ndarray]) -> np.ndarray:
    """All ``parts`` in a row.  Each one leaves the list once it is copied, so that they and the
    result are never held together."""
    whole = np.empty(sum(map(len, parts)), parts[0].dtype)
    parts.reverse()
    at = 0
    while parts:
        part = parts.pop()
        whole[at:at + len(part)] = part
        at += len(part)
    return whole


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_BLOCK, 1 << int(n).bit_length())
    if size not in _powers:
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 2 * _BLOCK:
            return tables[0], tables[1]
        _powers[size] = tables[0], tables[1]
    return _powers[size]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        power, inverse = _power_tables(hi - lo)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_CODES[data[lo:hi]] * power[:hi - lo], out=total[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (total[b] - total[a]) * inverse[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of ``texts`` (null: no words), with A-Z lower-cased first if ``lower``."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, values = texts.buffers()
    if not len(texts) or values is None:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(0, np.uint64),
                     np.zeros(len(texts) + 1, np.int64))
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds.astype(np.int64) - int(bounds[0])
    if lower:
        data = _LOWER[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _SPACE[data]
    inside = ~space[:-1]
    before = np.ones(len(data), bool)
    before[1:] = space[:-2]
    starts = np.flatnonzero(inside & (before | cut[:-1]))
    ends = np.flatnonzero(inside & (space[1:] | cut[1:])) + 1
    return Words(data, starts, ends, _hash_spans(data, starts, ends),
                 np.searchsorted(starts, bounds))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on (positions with fewer words left out)."""
    n = max(0, len(hashes) - k + 1)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total *= np.uint64(_MULTIPLIER)
        total += hashes[i:i + n]
    return mix(total)


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Sorted distinct k-word shingles of each lower-cased text; a text of fewer words is
    one shingle, a text without words has none."""
    w = find_words(texts, lower=True)
    grams = gram_hashes(w.hashes, k)
    sets = []
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b - a >= k:
            sets.append(np.unique(grams[a:b - k + 1]))
        else:
            sets.append(gram_hashes(w.hashes[a:b], int(b - a)) if b > a else grams[:0])
    return sets
