"""Per-task kernels for nearest-neighbour search: sparse dot products and top-k selection per query."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Similarities are ranked at six decimal places, so thresholds include this tolerance for ties.
TIE = 2e-6

_PRODUCTS_PER_CHUNK = 1 << 18
_LEVELS = 256

_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """For each row of the sorted columns, return the index of the first row with the same values."""
    starts = np.arange(len(columns[0]))
    starts[1:] *= np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.maximum.accumulate(starts)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        bits = (bits ^ bits >> 30) * np.uint64(factor)
    return bits ^ bits >> 31


def _top_k_indices(
    query_ids: np.ndarray, candidate_ids: np.ndarray, similarity: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the ``limit`` most similar pairs for each query."""
    order = np.lexsort((candidate_ids, -np.floor(similarity * 1e6 + 0.5), query_ids))
    return order[np.arange(len(order)) - _find_run_starts(query_ids[order]) < limit]


class _SparseVectors:
    """Sparse vectors in coordinate (COO) format, with one ``row``, ``term`` and ``weight`` per entry.

    ``asks`` flags the query rows and ``offers`` flags the candidate rows.
    """

    def __init__(self, table: pa.Table):
        self.doc, self.asks, self.offers = (
            table[name].to_numpy() for name in ("doc", "asks", "offers")
        )
        terms = table["terms"].combine_chunks()
        sizes = terms.value_lengths().to_numpy()
        self.first = np.cumsum(sizes) - sizes
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        self.term = (
            terms.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        self.weight = table["weights"].combine_chunks().flatten().to_numpy()

    def products(
        self,
        query_entries: np.ndarray,
        min_keys: np.ndarray,
        candidate_entries: np.ndarray,
        keys: np.ndarray,
        weight: np.ndarray,
    ) -> Iterator[_Pairs]:
        """Yield (query row, candidate row, dot product) arrays for one chunk of query rows at a time.

        Each candidate entry's key is a multiple of ``_LEVELS`` plus a level. A query entry matches the keys
        from its value in ``min_keys`` up to the last level.
        """
        order = np.argsort(keys)
        candidate_entries = candidate_entries[order]
        keys = keys[order]
        match_starts = np.searchsorted(keys, min_keys)
        match_counts = (
            np.searchsorted(keys, min_keys | (_LEVELS - 1), "right") - match_starts
        )
        chunk_ids = (np.cumsum(match_counts) - match_counts)[
            _find_run_starts(self.row[query_entries])
        ] // _PRODUCTS_PER_CHUNK
        candidate_rows = self.row[candidate_entries]
        candidate_weights = weight[candidate_entries]
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(query_entries)]
        ):
            entries = query_entries[start:stop]
            counts = match_counts[start:stop]
            matches = np.repeat(
                match_starts[start:stop] - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            pairs, pair_ids = np.unique(
                np.repeat(self.row[entries] << 32, counts) | candidate_rows[matches],
                return_inverse=True,
            )
            dot_products = np.bincount(
                pair_ids,
                np.repeat(weight[entries], counts) * candidate_weights[matches],
            )
            yield pairs >> 32, pairs & 0xFFFFFFFF, dot_products.astype(
                float, copy=False
            )

    def best(
        self, chunks: Iterable[_Pairs], thresholds: np.ndarray, limit: int
    ) -> pa.Table:
        """Return each query row's top ``limit`` neighbours among those that meet its similarity threshold."""
        results = [(self.doc[:0], self.doc[:0], self.weight[:0])]
        for query_rows, candidate_rows, similarity in chunks:
            selected = np.flatnonzero(
                (similarity >= thresholds[query_rows])
                & (self.doc[query_rows] != self.doc[candidate_rows])
            )
            selected = selected[
                _top_k_indices(
                    query_rows[selected],
                    self.doc[candidate_rows[selected]],
                    similarity[selected],
                    limit,
                )
            ]
            results.append(
                (
                    self.doc[query_rows[selected]],
                    self.doc[candidate_rows[selected]],
                    similarity[selected],
                )
            )
        return pa.table(
            [*map(np.concatenate, zip(*results, strict=True))],
            names=["doc", "other", "similarity"],
        )

    def heaviest(
        self, group_ids: np.ndarray, limit: int, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of candidates whose first weight can reach their group's top k, and each row's group cutoff.

        The cutoff is the first weight of the candidate ranked ``limit + 1``, or 0 if the group has too few candidates.
        """
        weight = np.where(self.offers, self.weight[self.first].round(13), 0)
        order = np.lexsort((self.doc, -weight, group_ids))
        group_ids = group_ids[order]
        weight = weight[order]
        cutoff_index = _find_run_starts(group_ids) + limit
        cutoff = np.where(
            (cutoff_index < len(order))
            & (group_ids.take(cutoff_index, mode="clip") == group_ids),
            weight.take(cutoff_index, mode="clip"),
            0,
        )
        is_eligible = (weight >= cutoff - margin) & (
            np.arange(len(order)) - _find_run_starts(group_ids, weight) <= limit
        )
        inverse_order = np.argsort(order)
        return is_eligible[inverse_order] & self.offers, cutoff[inverse_order]

    def leaders(
        self, entry_mask: np.ndarray | bool, limit: int, margin: float
    ) -> np.ndarray:
        """Return the ``heaviest`` mask for groups of rows whose entries in ``entry_mask`` are proportional.

        Groups are identified by a 64-bit fingerprint.
        """
        ratios = (self.weight / self.weight[self.first][self.row]).round(12)
        entry_hashes = (
            _mix_hash(_mix_hash(self.term + 1) ^ ratios.view(np.uint64)) * entry_mask
        )
        return self.heaviest(np.add.reduceat(entry_hashes, self.first), limit, margin)[
            0
        ]


def best_of_blocks(table: pa.Table, limit: int, at_least: float) -> pa.Table:
    """Return the ``limit`` most similar candidates (``offers``) for each query vector (``asks``)."""
    vectors = _SparseVectors(table)
    query_entries = np.flatnonzero(vectors.asks[vectors.row])
    candidate_entries = np.flatnonzero(vectors.offers[vectors.row])
    pairs = vectors.products(
        query_entries,
        vectors.term[query_entries] * _LEVELS,
        candidate_entries,
        vectors.term[candidate_entries] * _LEVELS,
        vectors.weight,
    )
    return vectors.best(pairs, np.full(len(table), at_least - TIE), limit)


def best_of_block_pairs(
    batches: Iterable[pa.RecordBatch], limit: int, at_least: float
) -> Iterator[pa.RecordBatch]:
    """Merge the ``best_of_blocks`` results for a task's rows, each of which holds two blocks as lists of vectors."""
    top_k = None
    for batch in batches:
        for blocks in zip(*batch.columns, strict=True):
            vectors = pa.Table.from_struct_array(
                pa.concat_arrays([block.values for block in blocks])
            )
            block_top_k = best_of_blocks(vectors, limit, at_least)
            top_k = (
                block_top_k if top_k is None else pa.concat_tables([top_k, block_top_k])
            )
            top_k = top_k.take(
                _top_k_indices(*(column.to_numpy() for column in top_k.columns), limit)
            )
    if top_k is not None:
        yield from top_k.to_batches()


def leading_tails(table: pa.Table, limit: int, margin: float) -> pa.Table:
    """Prune tails (vector suffixes) that cannot be a top neighbour of any query.

    ``margin`` is the weight difference beyond which two proportional tails can never tie.
    """
    return table.filter(_SparseVectors(table).leaders(True, limit, margin))


def best_of_tails(
    table: pa.Table, limit: int, at_least: float, accuracy: float, margin: float
) -> pa.Table:
    """Find top neighbours like ``best_of_blocks``, among tails that start with the same term.

    The *core* is the set of terms common to all tails in such a group. Only a few candidates, the *seeds*, can reach
    the top k on core terms alone, so all other pairs are generated from shared non-core terms.
    """
    vectors = _SparseVectors(table)
    row = vectors.row
    weight = vectors.weight
    group_ids = vectors.term[vectors.first]
    _, key, term_counts = np.unique(
        group_ids[row] << 32 | vectors.term, return_inverse=True, return_counts=True
    )
    in_core = term_counts[key] == np.bincount(group_ids)[group_ids[row]]
    is_first = np.diff(row, prepend=-1) > 0
    is_seed = vectors.leaders(in_core, limit, margin)
    is_shared_non_core = ~in_core & (term_counts[key] > 1)
    query_entries = np.flatnonzero(vectors.asks[row] & (is_first | is_shared_non_core))
    candidate_entries = np.flatnonzero(
        is_seed[row] & is_first
        | (is_seed | vectors.leaders(True, limit, margin))[row] & is_shared_non_core
    )

    norm, residual_norm = (
        np.sqrt(np.bincount(row, weight**2 * mask)) for mask in (True, ~is_first)
    )
    lower_bound = (
        weight[vectors.first] * vectors.heaviest(group_ids, limit, margin)[1] - TIE
    )
    thresholds = np.maximum(lower_bound, max(at_least - TIE, 0))
    # A pruned candidate must also stay below the threshold at later terms, which compute only a partial similarity.
    min_norm = thresholds / np.where(
        lower_bound >= at_least, np.maximum(accuracy * norm, residual_norm), norm
    )
    min_level, level = (
        (np.minimum(length, 1) * (_LEVELS - 1)).astype(int)
        for length in (min_norm, norm + is_seed)
    )

    core_weights = weight[in_core]
    core_sizes = np.bincount(row[in_core])
    core_starts = np.cumsum(core_sizes) - core_sizes

    def add_core_similarity(pairs: _Pairs) -> _Pairs:
        query_rows, candidate_rows, similarity = pairs
        pending, offset = np.arange(len(query_rows)), 0
        while (pending := pending[core_sizes[query_rows[pending]] > offset]).size:
            similarity[pending] += (
                core_weights[core_starts[query_rows[pending]] + offset]
                * core_weights[core_starts[candidate_rows[pending]] + offset]
            )
            offset += 1
        return pairs

    key = key * _LEVELS
    pairs = vectors.products(
        query_entries,
        (key + min_level[row])[query_entries],
        candidate_entries,
        (key + level[row])[candidate_entries],
        weight * is_shared_non_core,
    )
    return vectors.best(map(add_core_similarity, pairs), thresholds, limit)
