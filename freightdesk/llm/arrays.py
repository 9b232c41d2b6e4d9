"""Text columns as flat NumPy arrays, for work inside Arrow batches.

Texts are handled in runs of about ``RUN_BYTES``, so memory stays level
however many rows a batch has. A text longer than that forms a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte offsets from 0, UTF-8 bytes) for run after run of a string column.

    The column holds no nulls.
    """
    wide = pa.types.is_large_string(column.type)
    width = np.int64 if wide else np.int32
    _, bounds, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(bounds, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + RUN_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, bounds[row:end + 1] - bounds[row], data[bounds[row]:bounds[end]]
        row = end


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, RUN_BYTES + 1), base)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", _BASE, len(data)), out=sums[1:])
    out = (sums[ends] - sums[starts]) * _power("down", _INVERSE, len(data) + 1)[starts]
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
