"""A bidirectional FM-index over the words in one task, with vectorized search for many patterns at once.

The words are concatenated into a cyclic text, each preceded by a delimiter. A pattern is represented by an
interval in that text's suffix array and an equally sized interval in the reversed text's suffix array. Keeping
the two synchronized allows a pattern to be extended in either direction (Lam et al., 2009).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from citewell.llm.arrays import lengths_to_offsets

_DELIMITER = 0


class _MatchIntervals(NamedTuple):
    """Paired suffix array intervals of length ``size`` for each ``search``.

    They start at ``ahead`` in the extension direction and at ``behind`` in the opposite direction.
    """

    search: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    size: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        rows = np.flatnonzero(mask)
        return self._make(column.take(rows) for column in self)

    def joined(self, *others: Self) -> Self:
        return self._make(map(np.concatenate, zip(self, *others, strict=True)))


def _build_suffix_array(cyclic_text: np.ndarray) -> np.ndarray:
    """Build the suffix array of an aperiodic cyclic text by prefix doubling."""
    ranks = cyclic_text.astype(np.int64)
    prefix_length = 1
    while True:
        while (radix := int(ranks.max()) + 1) < 1 << 31:
            ranks = ranks * radix + np.roll(ranks, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(ranks)
        ranks[order] = lengths_to_offsets(np.diff(ranks[order]) > 0)
        if ranks[order[-1]] == len(cyclic_text) - 1:
            return order


class _BurrowsWheelerTransform:
    """The symbol preceding each sorted suffix, stored as a wavelet matrix of cumulative zero counts per bit."""

    def __init__(self, cyclic_text: np.ndarray):
        self.suffixes = _build_suffix_array(cyclic_text)
        symbols = cyclic_text[self.suffixes - 1]
        self._zeros = {}
        for bit in reversed(range(int(cyclic_text.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._zeros[bit] = lengths_to_offsets(is_zero)
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # Offset from each symbol's range after the last wavelet level to its range in the suffix array.
        self._shifts = (
            lengths_to_offsets(np.bincount(cyclic_text))[:-1]
            - np.unique(symbols, return_index=True)[1]
        )

    def extend(self, matches: _MatchIntervals, symbols: np.ndarray) -> _MatchIntervals:
        """Extend each match by its symbol. The size is 0 if the extended pattern does not occur."""
        search, ahead, behind, size = matches
        for bit, zeros in self._zeros.items():
            bit_values = symbols >> bit & 1
            zeros_before = zeros.take(ahead)
            zeros_within = zeros.take(ahead + size) - zeros_before
            ahead = zeros_before + bit_values * (zeros[-1] + ahead - 2 * zeros_before)
            behind = behind + bit_values * zeros_within
            size = zeros_within + bit_values * (size - 2 * zeros_within)
        return _MatchIntervals(search, ahead + self._shifts[symbols], behind, size)

    def branch(self, matches: _MatchIntervals) -> tuple[_MatchIntervals, np.ndarray]:
        """Return every one-symbol extension of the matches that occurs in the text, along with the added symbols."""
        symbols = np.zeros_like(matches.search)
        for bit, zeros in self._zeros.items():
            search, ahead, behind, size = matches
            zeros_before = zeros.take(ahead)
            zeros_within = zeros.take(ahead + size) - zeros_before
            one_branch = _MatchIntervals(
                search,
                zeros[-1] + ahead - zeros_before,
                behind + zeros_within,
                size - zeros_within,
            )
            matches = _MatchIntervals(
                search, zeros_before, behind, zeros_within
            ).joined(one_branch)
            symbols = np.concatenate([symbols, symbols | 1 << bit])[matches.size > 0]
            matches = matches.where(matches.size > 0)
        return matches._replace(ahead=matches.ahead + self._shifts[symbols]), symbols


class WordIndex:
    """An FM-index of distinct, non-empty words, each identified by its position in the input."""

    def __init__(self, words: Sequence[str]):
        self._lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0)[code_points]
        self._text = np.insert(symbols, lengths_to_offsets(self._lengths), _DELIMITER)
        self._starts = lengths_to_offsets(self._lengths + 1)[:-1] + 1

        cyclic_text = self._text[:-1]
        self._leftwards = _BurrowsWheelerTransform(cyclic_text)
        self._rightwards = _BurrowsWheelerTransform(cyclic_text[::-1])
        # Suffixes that start with a delimiter sort first, and each corresponds to a whole word.
        self._word_at_rank = np.searchsorted(
            self._starts, self._leftwards.suffixes[: len(words)]
        )

    def one_edit_away(
        self, words: np.ndarray, edit_starts: np.ndarray, edit_stops: np.ndarray
    ) -> np.ndarray:
        """Find the words reachable by one substitution or deletion within ``edit_starts:edit_stops``.

        Returns two rows: query word ids and matching word ids.

        Each search starts at the end of the word farther from the edit range, so exact matching narrows the
        interval before branching. Only the first character in a run of identical characters may be deleted,
        so each match is found once regardless of how the word is split into edit ranges.
        """
        from_left = edit_starts >= self._lengths[words] - edit_stops
        pairs = [np.empty((2, 0), np.int64)]
        for rightwards in (True, False):
            pairs += self._search(
                *(
                    column[from_left == rightwards]
                    for column in (words, edit_starts, edit_stops)
                ),
                rightwards,
            )
        return np.concatenate(pairs, axis=1)

    def _search(
        self,
        words: np.ndarray,
        edit_starts: np.ndarray,
        edit_stops: np.ndarray,
        rightwards: bool,
    ) -> Iterator[np.ndarray]:
        starts = self._starts[words]
        lengths = self._lengths[words]
        transform, stride = (
            (self._rightwards, 1) if rightwards else (self._leftwards, -1)
        )
        # Steps count the characters read, starting from -1 at the initial delimiter.
        origins = starts if rightwards else starts + lengths - 1
        start_steps, stop_steps = (
            (edit_starts, edit_stops)
            if rightwards
            else (lengths - edit_stops, lengths - edit_starts)
        )

        def get_symbols(matches: _MatchIntervals, offset: int = 0) -> np.ndarray:
            return self._text[origins[matches.search] + stride * step + offset]

        zeros = np.zeros(len(words), np.int64)
        exact = _MatchIntervals(
            np.arange(len(words)), zeros, zeros, zeros + len(self._text) - 1
        )
        edited, step = exact.where(zeros), -1
        while len(exact.search) or len(edited.search):
            edited = transform.extend(edited, get_symbols(edited))
            at_word_end = lengths[edited.search] == step
            completed, edited = (
                edited.where((edited.size > 0) & (at_word_end == state))
                for state in (True, False)
            )
            yield np.stack(
                [
                    words[completed.search],
                    self._word_at_rank[
                        completed.behind if rightwards else completed.ahead
                    ],
                ]
            )

            editable = exact.where(start_steps[exact.search] <= step)
            if len(editable.search):
                extended, symbols = transform.branch(editable)
                substituted = extended.where(
                    (symbols != get_symbols(extended)) & (symbols != _DELIMITER)
                )
                edited = edited.joined(
                    substituted,
                    editable.where(get_symbols(editable) != get_symbols(editable, -1)),
                )
            exact = exact.where(stop_steps[exact.search] > step + 1)
            exact = transform.extend(exact, get_symbols(exact))
            step += 1
