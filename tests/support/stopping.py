"""Fault injection for failing a job at a chosen method call."""

import itertools
from contextlib import contextmanager

import pytest


@contextmanager
def stopping(owner: type, method: str, on_call: int = 1, *, after: bool = False):
    """Inject a failure into call number ``on_call`` of a method and assert that the block raises.

    The error is raised before the original method runs, or after it if ``after`` is true.
    """
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
