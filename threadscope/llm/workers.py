"""Things that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any


def kept(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this process first asked for ``key``.

    Functions are shipped to tasks by value, so their own module's variables start anew in
    every task; an entry in the interpreter's module table stays.
    """
    store = sys.modules.setdefault("_threadscope_kept", ModuleType("_threadscope_kept")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
