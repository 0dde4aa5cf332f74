"""Fault injection helpers that simulate an application crash partway through a job."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def stopping_at(owner: object, method: str, call: int = 1) -> AbstractContextManager:
    """Inject a failure in place of the given call to a method, and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    return _inject_failure(owner, method, fail_on_nth_call)


def stopping_after(owner: object, method: str) -> AbstractContextManager:
    """Inject a failure right after a method completes, and expect the block to raise."""
    original = getattr(owner, method)

    def fail_after_call(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    return _inject_failure(owner, method, fail_after_call)


def delete_last_commit(job_path: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(job_path, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@contextmanager
def _inject_failure(
    owner: object, method: str, replacement: Callable
) -> Iterator[None]:
    with mock.patch.object(owner, method, replacement), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
