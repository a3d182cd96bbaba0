"""Vectorised building blocks for the work inside one task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in pieces of about this size, which bounds the temporary arrays.
MAX_CHUNK_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last index of every stretch in which none of the columns changes."""
    borders = np.ones(len(columns[0]) + 1, bool)
    borders[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    borders = np.flatnonzero(borders)
    return borders[:-1], borders[1:] - 1


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Every position from which ``width`` items lie between two neighbouring offsets."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The run in which each position lies."""
    return np.searchsorted(offsets, positions, "right") - 1


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine every ``width`` consecutive values, by doubling; some are taken in more than once."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one-to-one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive ones, which depends on their order and number."""
    return rolling_reduce(
        hashes, width, lambda left, right: mix64(mix64(left) + right)
    ) + np.uint64(width)


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """The indexes, ascending, of the values that occur more than once."""
    order = np.argsort(values)
    equal = np.flatnonzero(np.diff(values[order]) == 0)
    found = np.zeros(len(values), bool)
    found[order[equal]] = found[order[equal + 1]] = True
    return np.flatnonzero(found)


class ByteStrings(NamedTuple):
    """Byte strings laid end to end."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """The bytes of a text or binary column, with null as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> Self:
        """Copies of the given stretches of the data, which may overlap."""
        stretches = pa.LargeListViewArray.from_arrays(
            starts, stops - starts, pa.array(self.data)
        )
        return type(self)(
            stretches.flatten().to_numpy(), lengths_to_offsets(stops - starts)
        )

    def eights(self) -> np.ndarray:
        """For every position, the eight bytes from there as one little-endian number."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Row ranges that hold about ``PIECE_BYTES`` each. A longer text is never split."""
    before = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for first, last in zip(*find_runs(before // MAX_CHUNK_BYTES), strict=True):
        yield slice(first, last + 1)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with a bounded amount of ``text``."""
    for batch in batches:
        for rows in pieces(batch["text"]):
            yield batch[rows]


def apply_in_chunks(
    function: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply a function of columns to one bounded piece of the texts after the other."""
    parts = list(pieces(texts)) or [slice(0, 0)]
    return pa.concat_arrays(
        [function(*(column[rows] for column in (texts, *others))) for rows in parts]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that come sorted by a numeric key, in batches that never part the rows of one key."""
    waiting = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or (waiting and waiting[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)


def make_struct_array(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()
