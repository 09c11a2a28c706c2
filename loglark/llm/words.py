"""Text columns as flat byte arrays, and their words as 64-bit hashes.

Arrow hands a batch of texts over as one byte buffer with row boundaries. The
functions here work on that buffer with numpy, so the cost per byte is a few
nanoseconds and no Python object is made per word. Texts are taken in slices of
about a megabyte; one longer text makes a slice of its own, so the memory of a
task follows the longest text, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
NOT_SPACE = ~SPACE
#: ASCII letters and every byte of a non-ASCII character.
LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_STEP = np.uint64(0x9E3779B97F4A7C15 ^ 0x6)  # odd, 3 modulo 8
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


_CODES = mix(LOWER.astype(np.uint64) + np.uint64(1))
_EXACT_CODES = mix(_BYTES.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_STEP, _STEP_INVERSE):
        p = np.full(size, base)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's multiplier and of its inverse, for n positions."""
    return _powers_of(1 << max(21, int(n).bit_length()))


class Slice(NamedTuple):
    """Some consecutive rows of a text column: ``data`` holds their bytes, row
    ``i`` of the slice (row ``first + i`` of the batch) is
    ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of a column, null as empty, in slices of at most ``limit``
    bytes or one row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, values = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    values = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(n, max(end, row + 1))
        yield Slice(row, values[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Words of a slice in order. Row ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The slice row of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def prefix_hashes(data: np.ndarray, exact: bool = False) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span
    (``exact``: upper and lower case differ)."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_EXACT_CODES if exact else _CODES)[data] * _powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans; equal bytes give equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def words(part: Slice, member: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``member`` bytes in each row, hashed with A-Z lower-cased."""
    data, bounds = part.data, part.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = member[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    opens[filled] = inside[filled]
    closes[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(span_hashes(prefix_hashes(data), starts, ends), starts, ends, np.searchsorted(starts, bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their row boundaries. A row
    with fewer words, but at least one, has its whole word sequence as its only
    shingle; a row without words has none."""
    counts = np.diff(found.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(made)))
    rows = np.repeat(np.arange(len(counts)), made)
    at = found.bounds[:-1][rows] + np.arange(bounds[-1]) - bounds[:-1][rows]
    out = np.zeros(len(at), np.uint64)
    last = np.minimum(at + size, found.bounds[1:][rows])
    for k in range(size):
        there = at + k < last
        h = found.hashes[np.minimum(at + k, max(0, len(found.hashes) - 1))]
        out = np.where(there, mix(out * np.uint64(3) + h + np.uint64(k + 1)), out)
    return out, bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes in ascending order, and their boundaries."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    h, r = hashes[order], rows[order]
    keep = np.ones(len(h), bool)
    keep[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return h[keep], np.searchsorted(r[keep], np.arange(len(bounds)))
