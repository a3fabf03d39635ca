"""Release unused Python worker memory between tasks."""

import ctypes
import sys
from collections.abc import Iterator

import pyarrow as pa


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory to the operating system. Runs on executors.

    Spark reuses its workers, and both Arrow and the C allocator retain freed memory. Without this, one stage's
    working memory would stay allocated during the next, even on idle workers.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
