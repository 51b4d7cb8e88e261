"""What one Python worker keeps for its later tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

import pyarrow as pa

_NAME = "chronolake_worker_store"


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gave when this worker first asked for ``key``, unless it was dropped since.

    Task code arrives anew with each task, so what outlives a task is held by
    the interpreter's table of modules. Only for what every task would make alike.
    A worker keeps one object at a time: another key drops the one before it.
    """
    store = sys.modules.get(_NAME)
    if store is None or key not in store.__dict__:
        drop_kept()
        store = sys.modules.setdefault(_NAME, ModuleType(_NAME))
        store.__dict__[key] = make()
    return store.__dict__[key]


def drop_kept() -> None:
    """Frees what earlier tasks kept, for tasks that use none of it and need the memory."""
    sys.modules.pop(_NAME, None)
    hand_back_memory()


def hand_back_memory() -> None:
    """Returns memory that earlier work of this worker has freed, which Arrow and the C library otherwise keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
