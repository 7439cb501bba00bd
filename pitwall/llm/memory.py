"""Keeps the memory of Python workers to what their current task needs.

Spark reuses a worker for many tasks, and several may wait on one executor. Freed
memory stays with the process until it is handed back.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def hand_back() -> None:
    """Returns free memory of this process to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For `mapInArrow`: hands memory back before a task, which may be a worker's first of a new stage, and at its end."""

    @functools.wraps(task)
    def run(batches):
        hand_back()
        yield from task(batches)
        hand_back()

    return run
