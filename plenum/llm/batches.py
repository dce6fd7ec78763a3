"""Arrow batches cut to a bounded amount of text, so that long documents never pile up in a Python worker."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about ``limit`` bytes (one longer text stands alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield [text or "" for text in column.slice(start, stop - start).to_pylist()]
        start = stop
