"""Working through Arrow and pandas batches in slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Rows that a Python worker handles at once, for documents and for images.
SLICE_ROWS = 1_000
SLICE_IMAGES = 256


def in_slices(batches: Iterator, rows: int = SLICE_ROWS) -> Iterator:
    """Arrow batches or pandas frames and series in slices, so that less is worked on at once.

    After each batch, memory that is no longer used goes back to the system: a
    Python worker stays alive for later stages.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield (batch.slice(start, rows) if isinstance(batch, pa.RecordBatch)
                   else batch.iloc[start:start + rows])
        pa.default_memory_pool().release_unused()
