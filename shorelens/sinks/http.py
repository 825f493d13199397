"""HTTP POST with retries, shared by the sinks that call external services."""

import itertools
import time
import urllib.request
from collections.abc import Callable, Mapping
from http import HTTPStatus
from urllib.error import HTTPError

# Takes a URL, a body and headers, and returns the response body.
Post = Callable[[str, bytes, Mapping[str, str]], bytes]

MAX_ATTEMPTS = 6
TIMEOUT_SECONDS = 60


def is_request_rejected(error: Exception) -> bool:
    """Return whether the service rejected the request's payload, as opposed to an auth or transient failure."""
    payload_error_codes = (
        HTTPStatus.BAD_REQUEST,
        HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
        HTTPStatus.UNSUPPORTED_MEDIA_TYPE,
        HTTPStatus.UNPROCESSABLE_ENTITY,
    )
    return isinstance(error, HTTPError) and error.code in payload_error_codes


def get_retry_after(error: Exception) -> int | None:
    """Return the `Retry-After` header in seconds, or None if it is missing or not an integer."""
    retry_after = (
        error.headers.get("Retry-After", "")
        if isinstance(error, HTTPError) and error.headers
        else ""
    )
    return int(retry_after) if retry_after.isdigit() else None


def post(url: str, body: bytes, headers: Mapping[str, str]) -> bytes:
    """POST `body`, retrying network errors, 5xx and 429 with exponential backoff. Other errors raise immediately."""
    request = urllib.request.Request(url, body, dict(headers))
    for attempt in itertools.count(1):
        try:
            with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
                return response.read()
        except OSError as error:
            is_fatal = (
                isinstance(error, HTTPError)
                and error.code < 500
                and error.code != HTTPStatus.TOO_MANY_REQUESTS
            )
            if is_fatal or attempt == MAX_ATTEMPTS:
                raise
            time.sleep(get_retry_after(error) or 2**attempt)
