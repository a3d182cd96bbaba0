"""Join spans marked for removal to their documents and remove them from the text."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citewell.functions.sql import named_aggregates
from citewell.llm.arrays import (
    ByteStrings,
    lengths_to_offsets,
    find_runs,
    make_struct_array,
)
from citewell.llm.corpus import DOC_KEY, pack_rows

SPAN_LIST_TYPE = "array<struct<start: long, stop: long>>"


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the packed documents with a ``spans`` array, whose size is bounded by the document's length."""
    spans_by_doc = spans.groupBy(DOC_KEY).agg(
        *named_aggregates(spans="collect_set(struct(start, stop))")
    )
    return pack_rows(docs).join(spans_by_doc, DOC_KEY, "left")


class Spans(NamedTuple):
    """Sorted, non-overlapping spans over concatenated texts that start at ``offsets``."""

    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def merged(cls, span_lists: pa.ListArray, offsets: np.ndarray) -> Self:
        """Merge overlapping or adjacent spans within each row."""
        flat_spans = span_lists.flatten()
        rows = np.repeat(
            np.arange(len(span_lists)),
            span_lists.value_lengths().fill_null(0).to_numpy(),
        )
        starts, stops = (
            flat_spans.field(name).to_numpy() + offsets[rows]
            for name in ("start", "stop")
        )
        order = np.argsort(starts)
        rows, starts, max_stops = (
            rows[order],
            starts[order],
            np.maximum.accumulate(stops[order]),
        )
        first, last = find_runs(rows, np.cumsum(starts > np.roll(max_stops, 1)))
        return cls(offsets, rows[first], starts[first], max_stops[last])

    def covered(self) -> np.ndarray:
        """Return the total span length in each text."""
        return np.bincount(
            self.rows, self.stops - self.starts, len(self.offsets) - 1
        ).astype(np.int64)

    def cut_from(self, texts: ByteStrings) -> ByteStrings:
        remaining = texts.slices(
            np.append(0, self.stops), np.append(self.starts, len(texts.data))
        )
        return ByteStrings(
            remaining.data, texts.offsets - lengths_to_offsets(self.covered())
        )

    def to_arrow(self) -> pa.ListArray:
        """Return one list of spans per text, with positions relative to the start of that text."""
        text_starts = self.offsets[self.rows]
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(len(self.offsets))),
            make_struct_array(
                start=self.starts - text_starts, stop=self.stops - text_starts
            ),
        )
