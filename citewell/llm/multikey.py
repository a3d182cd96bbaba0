"""Multikey quicksort of byte strings (Bentley and Sedgewick, 1997), vectorized across quicksort partitions."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from citewell.llm.arrays import lengths_to_offsets, concat_ranges

_KEY_BYTES = 8


def build_prefix_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return one row per string with its first ``prefix_length`` bytes, zero-padded to a multiple of the key size."""
    width = (prefix_length // _KEY_BYTES + 1) * _KEY_BYTES
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return rows * (np.arange(width) < np.minimum(lengths, prefix_length)[:, None])


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes of each pair of rows, excluding the final padding byte."""
    mismatches = left != right
    mismatches[:, -1] = True
    return mismatches.argmax(axis=1)


def multikey_argsort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows from ``build_prefix_matrix``.

    Each unsorted partition is split three ways around a pivot, using one eight-byte key. Only rows equal
    to the pivot advance to the next key, so prefixes known to be equal are never compared again.
    """
    keys = rows.view(">u8").astype(np.uint64)
    order = np.arange(len(rows))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(rows)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        values = keys[order[positions], np.repeat(depths, sizes)]
        pivot = np.repeat(keys[order[starts + rng.integers(sizes)], depths], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivot)
            + (values > pivot)
        )
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        starts = np.append(positions, 0)[lengths_to_offsets(sizes)[:-1]]
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
