"""Streaming over rows that arrive sorted by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that rows with equal ``keys`` (integers) are never cut apart.

    At most one group is held back at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        if held and any(c[0] != held[-1].column(k)[-1].as_py() for c, k in zip(columns, keys)):
            yield _joined(held)
            held = []
        other = np.flatnonzero(np.logical_or.reduce([c != c[-1] for c in columns]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield _joined([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def group_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Where each group of equal neighbouring keys starts, and the number of rows at the end."""
    n = len(columns[0])
    new = np.ones(n, bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.append(np.flatnonzero(new), n)
