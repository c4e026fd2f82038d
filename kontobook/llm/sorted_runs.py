"""Walk through the groups of a partition that is sorted by its group columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never split a group, each with the row numbers at which its groups begin.

    The partition must be sorted (or clustered) by ``columns``. Only the last,
    possibly unfinished group of a batch is held back for the next one.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(batch, columns)
        same = bool(held) and all(
            held[-1].column(c)[-1].as_py() == batch.column(c)[0].as_py() for c in columns
        )
        cut = int(starts[-1])
        if cut == 0 and (same or not held):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch.slice(0, cut)])
        if table.num_rows:
            yield table, _starts(table, columns)
        held = [batch.slice(cut)]
    if held:
        table = pa.Table.from_batches(held)
        yield table, _starts(table, columns)


def _starts(rows: pa.RecordBatch | pa.Table, columns: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows, dtype=bool)
    new[0] = True
    for c in columns:
        values = np.asarray(rows.column(c))
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
