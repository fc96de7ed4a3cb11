"""Vectorised hashing of words and word windows over Arrow text columns.

Texts are handled as one UTF-8 buffer per slice of rows, so no Python string
is created per word.  Words are the runs of bytes other than ASCII white
space (0x20 and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for the arrays derived from a slice to stay in a processor cache.
SLICE_BYTES = 1 << 18
#: Set elements keep this many hash bits; the other bits of a sort key hold the row.
HASH_BITS = 48
SLICE_ROWS = 1 << (64 - HASH_BITS)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, size=256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_constants(seed: int, count: int) -> np.ndarray:
    """Reproducible odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(0, 2**63, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << log_size
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    return _powers(max(19, int(size).bit_length()))


@dataclass
class TextSlice:
    """Consecutive rows of a text column: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``limit`` bytes; null texts are empty.

    A single text longer than the limit forms a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS - 1, len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a slice in text order: byte range, owning row and hash."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    per_row: np.ndarray


def byte_values(fold_case: bool) -> np.ndarray:
    """The hash value of each byte; with ``fold_case``, A-Z count as a-z."""
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    return values


def prefix_hashes(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; :func:`range_hashes` takes differences of it."""
    power, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, equal for equal bytes wherever they stand."""
    _, inverse = powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def find_words(text: TextSlice, fold_case: bool = False) -> Words:
    """Locate and hash every word of a slice."""
    data, offsets = text.data, text.offsets
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.ones(len(data), dtype=bool)
    before[1:] = space[:-1]
    before[edges] = True
    after = np.ones(len(data), dtype=bool)
    after[:-1] = space[1:]
    after[edges - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    hashes = range_hashes(prefix_hashes(data, byte_values(fold_case)), starts, ends)
    return Words(starts, ends, row, hashes, np.bincount(row, minlength=text.rows))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word window and the rows they belong to.

    A row with fewer words gives its whole word sequence as one window.
    """
    multipliers = odd_constants(size, size)
    short = (words.per_row > 0) & (words.per_row < size)
    hashes = np.zeros(0, np.uint64)
    rows = np.zeros(0, np.int64)
    count = len(words.hashes) - size + 1
    if count > 0:
        total = np.zeros(count, dtype=np.uint64)
        for k, multiplier in enumerate(multipliers):
            total += words.hashes[k : k + count] * multiplier
        whole = words.row[:count] == words.row[size - 1 :]
        hashes, rows = mix(total[whole]), words.row[:count][whole]
    if short.any():
        firsts = np.cumsum(words.per_row) - words.per_row
        mine = np.flatnonzero(short[words.row])
        place = mine - firsts[words.row[mine]]
        total = np.zeros(len(short), dtype=np.uint64)
        np.add.at(total, words.row[mine], words.hashes[mine] * multipliers[place])
        extra = np.flatnonzero(short)
        total = total[extra] + words.per_row[extra].astype(np.uint64)
        hashes, rows = np.concatenate([hashes, mix(total)]), np.concatenate([rows, extra])
    return hashes, rows


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each substring of ``size`` bytes, from 8 up, by its starting position."""
    count = len(data) - size + 1
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    places = [*range(0, size - 8, 8), size - 8]
    total = np.zeros(count, dtype=np.uint64)
    for place, multiplier in zip(places, odd_constants(size, len(places))):
        total ^= total >> np.uint64(29)
        total += eights[place : place + count] * multiplier
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9FB21C651E98DF25)
    total ^= total >> np.uint64(28)
    return total


@dataclass
class RowSets:
    """One set of hashes per row: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``, ascending."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def row_sets(hashes: np.ndarray, rows: np.ndarray, count: int) -> RowSets:
    """Distinct hashes of each row, for up to :data:`SLICE_ROWS` rows."""
    keys = (rows.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=count)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return RowSets(keys & np.uint64((1 << HASH_BITS) - 1), bounds)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: int) -> np.ndarray:
    """``ufunc`` over each row's values; rows without values get ``empty``."""
    out = np.full(len(bounds) - 1, empty, dtype=values.dtype)
    filled = np.diff(bounds) > 0
    if filled.any():
        out[filled] = ufunc.reduceat(values, bounds[:-1][filled])
    return out
