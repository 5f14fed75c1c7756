"""Helpers for executor-side NumPy processing of the size-bounded rows produced by `TileTree.meet`."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Number of entries in a matrix of query points by sites; small enough to fit in the CPU cache.
BLOCK_ENTRIES = 1 << 16
# Number of list items that a worker flattens and processes at a time.
ITEMS_PER_SLICE = 1 << 13


def slice_batches(
    batches: Iterator[pa.RecordBatch], list_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `ITEMS_PER_SLICE` items in ``list_column``.

    Spark limits batches by row count, which does not bound their size when each row holds an entire tile.
    """
    for batch in batches:
        sizes = batch[list_column].value_lengths().to_numpy()
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // ITEMS_PER_SLICE, return_index=True
        )[1].tolist()
        yield from (
            batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
        )


def get_coordinates(
    points: pa.StructArray | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``x`` and ``y`` fields as NumPy arrays."""
    get_column = points.column if isinstance(points, pa.RecordBatch) else points.field
    return get_column("x").to_numpy(), get_column("y").to_numpy()


def iter_list_slices(list_array: pa.ListArray) -> Iterator[slice]:
    """Iterate over the slices that the lists occupy in ``list_array.flatten()``."""
    ends = np.cumsum(list_array.value_lengths().to_numpy()).tolist()
    return map(slice, [0, *ends], ends)


def get_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each item in ``list_array.flatten()``."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def iter_row_blocks(rows: slice, num_columns: int) -> Iterator[slice]:
    """Split ``rows`` into blocks of about `BLOCK_ENTRIES` entries, given ``num_columns`` entries per row."""
    step = max(1, BLOCK_ENTRIES // max(1, num_columns))
    return (
        slice(start, min(start + step, rows.stop))
        for start in range(rows.start, rows.stop, step)
    )
