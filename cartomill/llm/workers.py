"""Memory management for Python workers, which Spark reuses across tasks and jobs."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

Tables = TypeVar("Tables")


@lru_cache(maxsize=2)
def resident(build: Callable[[bytes], Tables], model: bytes) -> Tables:
    """Return a model's tables and caches, reused across tasks until ``evict_cached_tables``."""
    _release_unused_memory()
    return build(model)


def evict_cached_tables() -> None:
    """Evict tables that other operators cached via ``resident``, ahead of memory-intensive work."""
    if resident.cache_info().currsize:
        resident.cache_clear()
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed memory to the OS, as Arrow and libc each retain memory the other cannot use."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
