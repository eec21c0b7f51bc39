"""NumPy views of Arrow batches, for the work that the operators do inside their tasks.

Batches are cut to about a megabyte first, so a task's memory depends on its longest text and not
on the size of its partition.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 1 << 20
_BYTES_PER_ROW = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Packed(NamedTuple):
    """Sequences laid end to end: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def split(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def part(self, first: int, end: int) -> "Packed":
        """Consecutive sequences, without a copy of their values."""
        bounds = self.bounds[first : end + 1]
        return Packed(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, rows: np.ndarray) -> "Packed":
        buffers = [
            None,
            *map(pa.py_buffer, (self.bounds * self.values.itemsize, self.values)),
        ]
        whole = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        data, bounds = from_bytes(whole.take(rows))
        return Packed(data.view(self.values.dtype), bounds // self.values.itemsize)

    def without(self, dropped: np.ndarray) -> "Packed":
        """The same sequences, less the values that a mask marks."""
        shifts = np.searchsorted(np.flatnonzero(dropped), self.bounds)
        return Packed(filter_by_mask(self.values, ~dropped), self.bounds - shifts)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def from_lists(lists: pa.Array) -> Packed:
    """The elements of a list column; a null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Packed(lists.flatten().to_numpy(), lengths_to_bounds(lengths))


def from_bytes(column: pa.Array) -> Packed:
    """The bytes of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Packed(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def filter_by_mask(values: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """A read-only ``values[kept]``. Arrow copies whole runs, which is faster if most are kept."""
    bits = pa.py_buffer(np.packbits(kept, bitorder="little"))
    mask = pa.Array.from_buffers(pa.bool_(), len(kept), [None, bits])
    return pa.array(values).filter(mask).to_numpy()


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the number of each such copy from 0."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - lengths_to_bounds(counts)[index]


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    changes = np.ones(len(keys) + 1, bool)
    changes[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(changes)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most the budget plus their own last item."""
    cuts = run_bounds(lengths_to_bounds(costs)[:-1] // budget)
    return (slice(start, end) for start, end in pairwise(cuts.tolist()))


def coalesce_chunks(
    parts: Iterable[tuple[np.ndarray, ...]], at_once: int
) -> Iterator[np.ndarray]:
    """The same columns in fewer parts, each but the last with at least ``at_once`` rows."""
    pool, n_rows = [], 0
    for columns in parts:
        pool.append(columns)
        n_rows += len(columns[0])
        if n_rows >= at_once:
            yield np.concatenate(pool, axis=1)
            pool, n_rows = [], 0
    if n_rows:
        yield np.concatenate(pool, axis=1)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = BATCH_BYTES
) -> Batches:
    """The same rows, in batches with about ``n_bytes`` of a string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW
        for rows in slice_by_cost(sizes, n_bytes):
            yield batch[rows]


def align_batches_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Move the cuts between batches that are sorted by ``key`` so that no key spans two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_group = run_bounds(batch[key].to_numpy())[-2]
        if last_group or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, and for the end, the next eight bytes as one integer, padded by zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of bytes, over its whole length."""
    lengths = ends - starts
    n_chunks = (lengths >> 3) + 1
    index, step = repeat_indices(n_chunks)
    bounds = lengths_to_bounds(n_chunks)
    chunks = sliding_uint64(data)[starts[index] + 8 * step]
    chunks[bounds[1:] - 1] &= ((1 << 8 * (lengths & 7)) - 1).view(np.uint64)
    sums = np.add.reduceat(
        mix64(chunks + GOLDEN_RATIO_64 * (step + 1).view(np.uint64)), bounds[:-1]
    )
    return mix64(sums + lengths.view(np.uint64))
