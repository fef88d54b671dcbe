"""Groups of rows out of Arrow batches that arrive sorted by the group's column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(column: pa.Array) -> np.ndarray:
    """Places where a value differs from the one before it, with the first; nulls are equal."""
    if len(column) < 2:
        return np.arange(len(column))
    same = pc.equal(column[1:], column[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    both_null = (column.is_null().to_numpy(zero_copy_only=False)[1:]
                 & column.is_null().to_numpy(zero_copy_only=False)[:-1])
    return np.concatenate([[0], np.flatnonzero(~(same | both_null)) + 1])


def sorted_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """One table for each run of equal values of ``column``; a run may span batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column)
        if rest and rest[0].column(column)[0].as_py() != values[0].as_py():
            yield pa.Table.from_batches(rest)
            rest = []
        starts = [*run_starts(values), len(batch)]
        for start, end in zip(starts[:-2], starts[1:-1]):
            yield pa.Table.from_batches([*rest, batch.slice(start, end - start)])
            rest = []
        rest.append(batch.slice(starts[-2]))
    if rest:
        yield pa.Table.from_batches(rest)
