"""Deferred cleanup of folders that a long-running job created and no longer needs.

Folders are never discovered by listing. The code that created a folder registers it for cleanup, and registrations are
held only in this process's memory, so data written by earlier runs or other writers is never deleted.
"""

import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import timedelta

CleanupAction = Callable[[], None]


class _CurrentBatch:
    def __init__(self):
        self.given_up: ContextVar[list[CleanupAction] | None] = ContextVar(
            "given_up", default=None
        )

    def __reduce__(self) -> tuple:
        # Task closures are pickled with everything they reference, and a ContextVar is not picklable.
        return _CurrentBatch, ()


_current_batch = _CurrentBatch()


def give_up(action: CleanupAction) -> None:
    """Schedule cleanup of a folder the caller created for after this batch. No-op outside `DeferredCleanup.batch`."""
    if (actions := _current_batch.given_up.get()) is not None:
        actions.append(action)


class DeferredCleanup:
    """Runs a batch's cleanup actions once a later batch starts and the `grace_period` for readers has elapsed."""

    def __init__(self, grace_period: timedelta):
        self._grace = grace_period.total_seconds()
        self._waiting: deque[tuple[int, float, list[CleanupAction]]] = deque()

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[None]:
        # Only clean up earlier batches: a replayed batch still reads the folders its first attempt marked for cleanup.
        while (
            self._waiting
            and self._waiting[0][0] < batch_id
            and self._waiting[0][1] <= time.monotonic()
        ):
            for action in self._waiting.popleft()[2]:
                action()
        actions = []
        token = _current_batch.given_up.set(actions)
        try:
            yield
        finally:
            _current_batch.given_up.reset(token)
            self._waiting.append((batch_id, time.monotonic() + self._grace, actions))
