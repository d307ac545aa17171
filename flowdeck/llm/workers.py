"""Objects that a Python worker builds once and keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_kept: dict[str, Any] = {}


def kept(key: str, make: Callable[[], Any]) -> Any:
    """``make()`` of the first call with ``key`` in this process.

    Only the newest key is kept. A lost worker simply builds its object again.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def slices(batch: pa.RecordBatch, text: str = "text", rows: int = 256, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``rows`` rows and ``size`` bytes of ``text``; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = min(max(int(np.searchsorted(ends, before + size, side="right")), start + 1), start + rows)
        yield batch.slice(start, stop - start)
        start = stop
