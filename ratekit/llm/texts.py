"""Words and hashes of whole batches of texts, worked out with numpy.

A word is a run of bytes other than the six ASCII white-space characters.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Lower-cases A to Z and leaves every other byte as it is.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: Bytes hashed at once, which bounds the memory of a task whatever the length of a text.
SLICE_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets at which its texts begin."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batch: pa.RecordBatch, text: str, limit: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def words(data: np.ndarray, bounds: np.ndarray, member: np.ndarray = ~IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n + 1 values).

    ``member`` tells for each of the 256 byte values whether words may hold it.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | begins))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | begins))
    return starts, ends, np.searchsorted(starts, bounds)


def _table(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64, at least ``n`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalising step of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span; starts and ends ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * _table(_MULTIPLIER, high - low)[:high - low], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _table(_INVERSE, high - low)[starts[i:j] - low]
        i = j
    return mix(out)


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values; empty if there are fewer."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return span_hashes(values, starts, starts + length)
