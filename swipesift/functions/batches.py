"""Resize Arrow record batches within a task."""

from collections.abc import Iterator

import pyarrow as pa


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield tables of ``batch_size`` rows in input order; only the last may be smaller."""
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while len(table) >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        buffered_batches = table.to_batches() if len(table) else []
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)
