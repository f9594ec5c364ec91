"""Groups of a sorted partition, read from Arrow batches one group at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal keys, across batches; longer ones in parts of ``most`` rows, if given."""
    held: list[pa.RecordBatch] = []
    rows, last = 0, None
    for batch in batches:
        columns = [np.array(batch[k]) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if a == b:
                continue
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
            last = key
            while most and rows + b - a >= most:
                yield pa.Table.from_batches([*held, batch.slice(a, most - rows)])
                a, held, rows = a + most - rows, [], 0
            if a < b:
                held.append(batch.slice(a, b - a))
                rows += b - a
    if held:
        yield pa.Table.from_batches(held)
