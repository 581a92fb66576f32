"""Test helpers for query plan inspection and fault injection."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame


class Interrupted(Exception):
    """Raised to simulate a process crash."""


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def crash_after(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch `method` to raise `Interrupted` after completing a call whose positional arguments satisfy `when`."""
    original = getattr(owner, method)

    def call_then_crash(self, *args, **kwargs):
        result = original(self, *args, **kwargs)
        if when(*args):
            raise Interrupted(method)
        return result

    with patch.object(owner, method, call_then_crash):
        yield


def on_table(name: str) -> Callable[..., bool]:
    """Return a `crash_after` predicate that matches calls on the given table."""
    return lambda table, *_: table == name
