"""Client-side rate limiting that keeps each sender within its share of a service's quota."""

import random
import time
from collections.abc import Callable
from http import HTTPStatus
from urllib.error import HTTPError

from shorelens.sinks.http import get_retry_after

# Initial and maximum backoff interval between calls after an HTTP 429, in seconds.
_FIRST_GAP, _WIDEST_GAP = 0.01, 60.0
_RECOVERY_FACTOR = 0.9


class RateLimiter:
    """Limits calls to `per_second`, if set, and backs off adaptively on HTTP 429.

    Each 429 doubles the interval and retries the same call, which preserves order. Each success shrinks the interval
    slightly, so independent senders converge on the service's overall limit without coordination. A throttled call
    fails only after `patience` seconds.
    """

    def __init__(self, per_second: float | None, patience: float):
        self._gap = self._least_gap = 1 / per_second if per_second else 0.0
        self._patience = patience
        # Delay the first call, since a previous sender may have just used this quota.
        self._due = time.monotonic() + self._gap

    def call[T](self, request: Callable[[], T]) -> T:
        deadline = max(self._due, time.monotonic()) + self._patience
        while True:
            if (delay := self._due - time.monotonic()) > 0:
                time.sleep(delay)
            start_time = time.monotonic()
            try:
                response = request()
            except HTTPError as error:
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    or time.monotonic() > deadline
                ):
                    raise
                self._gap = max(
                    min(2 * self._gap, _WIDEST_GAP), _FIRST_GAP, self._least_gap
                )
                # Add jitter so that senders throttled at the same time do not retry in lockstep.
                self._due = (
                    time.monotonic()
                    + (get_retry_after(error) or 0)
                    + self._gap * random.uniform(0.5, 1.5)
                )
            else:
                self._gap = max(_RECOVERY_FACTOR * self._gap, self._least_gap)
                self._due = start_time + self._gap
                return response
