"""Memory that Python workers keep between tasks.

A worker serves many tasks, one after another.  Its allocators hold on to what
one task's arrays took, hundreds of megabytes after tokenizing, and an executor
pays for this in every later stage.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def freeing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task`` for ``mapInArrow``, which at its end gives unused memory back to the system."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries do not
            if trim:
                trim(0)

    return run
