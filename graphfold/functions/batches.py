"""Arrow record batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most `most` bytes of text, or one row."""
    for batch in batches:
        at, held = 0, 0
        for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if row > at and held + size > most:
                yield batch.slice(at, row - at)
                at, held = row, 0
            held += size
        if at < batch.num_rows:
            yield batch.slice(at)
