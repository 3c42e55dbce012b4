"""Groups of rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Whole groups, many at a time, of rows sorted by their first ``keys`` columns."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows - 1, bool)
        for k in range(keys):
            column = batch.column(k).to_numpy(zero_copy_only=False)
            changed |= column[1:] != column[:-1]
        cuts = np.flatnonzero(changed) + 1
        fresh = bool(kept) and any(kept[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys))
        if fresh:
            yield pa.Table.from_batches(kept)
            kept = []
        if len(cuts):
            yield pa.Table.from_batches([*kept, batch.slice(0, cuts[-1])])
            kept = [batch.slice(cuts[-1])]
        else:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)
