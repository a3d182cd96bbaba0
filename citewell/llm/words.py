"""Vectorized word tokenization. A word is a run of any bytes other than ASCII whitespace."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from citewell.llm.arrays import ByteStrings, mix64, lengths_to_offsets, concat_ranges

_SPACE = 0x20
_TAB, _CARRIAGE_RETURN = 0x09, 0x0D
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != _SPACE) & ((data < _TAB) | (data > _CARRIAGE_RETURN))


class Words(NamedTuple):
    """Start and stop byte positions of each word in ``texts``; ``offsets`` indexes each text's first word."""

    texts: ByteStrings
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        texts = ByteStrings.of(column)
        in_word = _is_word_byte(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, stops, np.searchsorted(starts, texts.offsets))

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = self.texts.eights()
        lengths = self.stops - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(mix64(first_blocks) + lengths.view(np.uint64))

        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        from_end = concat_ranges(1, block_counts)
        tail_blocks = blocks[
            np.repeat(self.stops[long_words], block_counts) - 8 * from_end
        ]
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_blocks) - from_end.view(np.uint64)),
            lengths_to_offsets(block_counts)[:-1],
        )
        return hashes

    def spaced(self) -> ByteStrings:
        """Return each word with one trailing space, so that equal word sequences are byte-identical."""
        lengths = self.stops - self.starts
        word_bytes = self.texts.data[_is_word_byte(self.texts.data)]
        return ByteStrings(
            np.insert(word_bytes, np.cumsum(lengths), _SPACE),
            lengths_to_offsets(lengths + 1),
        )
