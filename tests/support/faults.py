"""Fault injection for simulating crashes at specific points in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def fail_on_call(
    owner: object, name: str, number: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise `SimulatedCrash` before the nth call of a function, or after it if `after` is set."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args: object, **kwargs: object) -> object:
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with patch.object(owner, name, inject_fault):
        yield
