"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_before(
    owner: object, name: str, when: Callable = lambda *_: True
) -> Iterator[None]:
    """Fail the first ``owner.name`` call whose arguments satisfy ``when``; expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args):
        if when(*args):
            raise SimulatedFailure("stopped on purpose")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
