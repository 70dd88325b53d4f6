"""Memory of Python workers, which outlive their tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_unused() -> None:
    """Give memory that Arrow and the C library keep for later back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def reuse_freed() -> None:
    """Let the C library reuse the memory of large arrays, which it would fetch anew from the system for each one."""
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)  # glibc only
    if mallopt:
        mallopt(-3, 32 << 20)  # M_MMAP_THRESHOLD, at its greatest
        mallopt(-1, 256 << 20)  # M_TRIM_THRESHOLD


def released(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """`run`, giving back unused memory at its end, so that a worker's next task starts small."""

    def tidy(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            release_unused()

    return tidy
