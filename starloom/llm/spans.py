"""Utilities for merging overlapping spans and removing them from texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import to_binary_array, to_list_array, sizes_to_offsets

SPANS_DDL = "array<struct<start: int, stop: int>>"


class Spans(NamedTuple):
    """Sorted, non-overlapping and non-adjacent ranges within a batch of texts."""

    texts: int
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.text, self.stop - self.start, self.texts).astype(
            np.int64
        )

    def to_arrow(self) -> pa.ListArray:
        """Return the spans of each text as an Arrow list array matching ``SPANS_DDL``."""
        bounds = [pa.array(self.start, pa.int32()), pa.array(self.stop, pa.int32())]
        offsets = np.searchsorted(self.text, np.arange(self.texts + 1))
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]), offsets
        )


def merge_spans(span_lists: pa.ListArray) -> Spans:
    """Merge overlapping or adjacent spans within each list. Null lists are treated as empty."""
    text_idx = np.repeat(
        np.arange(len(span_lists)),
        pc.list_value_length(span_lists).fill_null(0).to_numpy(),
    )
    # Pack the text index into the high bits so spans from different texts never merge.
    starts, stops = (
        np.sort(span_lists.flatten().field(name).to_numpy() + (text_idx << 32))
        for name in ("start", "stop")
    )
    is_new_span = np.ones(len(text_idx), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    base = text_idx[is_new_span] << 32
    return Spans(
        len(span_lists),
        text_idx[is_new_span],
        starts[is_new_span] - base,
        stops[np.roll(is_new_span, -1)] - base,
    )


def remove_spans(data: np.ndarray, offsets: np.ndarray, spans: Spans) -> pa.Array:
    """Return the bytes of each text with the given spans removed."""
    boundaries = np.column_stack([spans.start, spans.stop]) + offsets[spans.text, None]
    lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return to_binary_array(data[keep_mask], offsets - sizes_to_offsets(spans.sizes()))
