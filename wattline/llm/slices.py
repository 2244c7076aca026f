"""Arrow batches in small slices, so that a task holds few texts as Python objects at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_ROWS = 256


def row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, at most ``SLICE_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
