"""Send photo alerts and retractions to a chat from the executors, using a pluggable transport."""

import base64
import json
import math
import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shorelens.schemas import MESSAGE_ID_COLUMNS
from shorelens.session import limit_python_batches, get_task_count
from shorelens.sinks import http
from shorelens.sinks.pacing import RateLimiter
from shorelens.storage.files import resolve_filesystem

RECEIPT_SCHEMA = "partition_no int, log_offset bigint, refusal string, photo_bytes bigint, photo_sha256 string"


@dataclass(frozen=True)
class Chat:
    """The destination chat for all alerts, and the token of the bot that posts them.

    `per_second` limits the combined request rate of all senders in a job. With or without that limit, senders back off
    on HTTP 429 and fail only if a single request is throttled for `patience` seconds.
    """

    chat_id: str
    token: str = field(default="", repr=False)
    per_second: float | None = None
    patience: float = 3600


class PhotoRequest(NamedTuple):
    """A single alert. `request_id` is stable across retries, so a transport can use it as an idempotency key."""

    request_id: str
    chat_id: str
    caption: str | None
    photo_name: str | None
    photo: bytes


class Retraction(NamedTuple):
    """A `text` message that retracts the alert identified by `withdraws`."""

    request_id: str
    chat_id: str
    withdraws: str
    text: str


Request = PhotoRequest | Retraction


class Transport(Protocol):
    def connect(self, chat: Chat) -> AbstractContextManager[Callable[[Request], None]]:
        """Open a connection for one task and yield a function that sends one request, raising on failure.

        An error that matches `http.is_request_rejected` marks that alert as rejected. Any other error fails the job.
        """


@dataclass(frozen=True)
class FolderTransport:
    """Writes requests to files instead of sending them: one JSON Lines file per connection, named by start time."""

    folder: str

    @contextmanager
    def connect(self, chat: Chat) -> Iterator[Callable[[Request], None]]:
        fs, root = resolve_filesystem(self.folder)
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{time.time_ns()}-{uuid.uuid4().hex}.jsonl"
        ) as stream:
            yield lambda request: stream.write(_to_json_line(request))


@dataclass(frozen=True)
class IdempotentFolderTransport:
    """Simulates a service that deduplicates by request id: one JSON file per request, written atomically and once."""

    folder: str

    @contextmanager
    def connect(self, chat: Chat) -> Iterator[Callable[[Request], None]]:
        fs, root = resolve_filesystem(self.folder)
        fs.create_dir(root)

        def send(request: Request) -> None:
            tmp_path = f"{root}/_{uuid.uuid4().hex}"
            target = f"{root}/{quote(request.request_id, safe='+')}.json"
            if not fs.get_file_info(target).is_file:
                with fs.open_output_stream(tmp_path) as file:
                    file.write(_to_json_line(request, received_ns=time.time_ns()))
                fs.move(tmp_path, target)

        yield send


@dataclass(frozen=True)
class TelegramTransport:
    """Posts to the Telegram Bot API. Long captions continue in follow-up text messages instead of being truncated."""

    url: str = "https://api.telegram.org"
    post: http.Post = http.post

    # Telegram limits a caption to 1,024 UTF-16 code units, and a character takes at most two.
    PART_LENGTH = 512

    @contextmanager
    def connect(self, chat: Chat) -> Iterator[Callable[[Request], None]]:
        def call_api(method: str, parts: dict[str, bytes]) -> None:
            boundary = uuid.uuid4().hex
            body = b"".join(
                f"--{boundary}\r\nContent-Disposition: form-data; {name}\r\n\r\n".encode()
                + value
                + b"\r\n"
                for name, value in {
                    'name="chat_id"': chat.chat_id.encode(),
                    **parts,
                }.items()
            )
            headers = {"Content-Type": f"multipart/form-data; boundary={boundary}"}
            try:
                self.post(
                    f"{self.url}/bot{chat.token}/{method}",
                    body + f"--{boundary}--\r\n".encode(),
                    headers,
                )
            except HTTPError as error:
                # An invalid chat or missing permissions get the same status as a bad photo, but affect every alert.
                if http.is_request_rejected(error) and re.search(
                    rb"chat|rights", response := error.read(), re.IGNORECASE
                ):
                    raise PermissionError(
                        f"Chat {chat.chat_id} takes no alerts: {response!r}"
                    ) from None
                raise

        def send(request: Request) -> None:
            chunk_size, chars_sent = self.PART_LENGTH, 0
            text = (
                request.text
                if isinstance(request, Retraction)
                else request.caption or ""
            )
            if isinstance(request, PhotoRequest):
                attachment = f'name="photo"; filename="{quote(request.photo_name or "photo", safe=" ")}"'
                call_api(
                    "sendPhoto",
                    {
                        'name="caption"': text[:chunk_size].encode(),
                        attachment: request.photo,
                    },
                )
                chars_sent = chunk_size
            for start in range(chars_sent, len(text), chunk_size):
                if chunk := text[start : start + chunk_size].strip():
                    call_api("sendMessage", {'name="text"': chunk.encode()})

        yield send


def with_rejection_reason(alerts: DataFrame) -> DataFrame:
    """Add a `reason` column explaining why an alert cannot be sent, or null if it is valid."""
    return alerts.selectExpr(
        "*",
        """CASE WHEN message_type IS DISTINCT FROM 'PHOTO' THEN 'not_a_photo'
                WHEN coalesce(length(photo_message.photo.contents), 0) = 0 THEN 'no_contents' END AS reason""",
    )


def send_requests(requests: DataFrame, chat: Chat, transport: Transport) -> DataFrame:
    """Deduplicate and send messages, returning one `RECEIPT_SCHEMA` row for each.

    A message has a `request_id`, a `caption`, and either a `photo_name` and `photo` or the alert that it `withdraws`.
    Its receipt holds the photo's size and digest, or the reason it was permanently rejected. Cameras are processed in
    parallel, each by one sender in offset order. Every evaluation of the result sends again, so write it immediately.
    """
    limit_python_batches(requests.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(RECEIPT_SCHEMA))
    columns = (
        *MESSAGE_ID_COLUMNS,
        "sender",
        "request_id",
        "caption",
        "photo_name",
        "photo",
        "withdraws",
    )
    partitioned, rates = _assign_senders(requests, chat)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, last_id = next(batches, None), None
        if first_batch is None:
            return
        rate_limiter = RateLimiter(
            rates.get(first_batch["sender"][0].as_py()), chat.patience
        )
        with transport.connect(chat) as send:
            for batch in chain([first_batch], batches):
                receipts = []
                for row in batch.to_pylist():
                    if row["request_id"] != last_id:
                        receipts.append(
                            row
                            | _try_send(rate_limiter, send, _build_request(row, chat))
                        )
                    last_id = row["request_id"]
                yield pa.RecordBatch.from_pylist(receipts, schema)

    return (
        partitioned.select(*columns)
        .sortWithinPartitions(*MESSAGE_ID_COLUMNS)
        .mapInArrow(send_partition, RECEIPT_SCHEMA)
    )


def _assign_senders(
    requests: DataFrame, chat: Chat
) -> tuple[DataFrame, dict[int, float]]:
    """Assign each camera to one `sender`, and split the rate limit among senders in proportion to their requests.

    All senders then finish at the same time, and a busy camera is not throttled while quiet ones leave quota unused.
    """
    camera_key = F.expr("coalesce(message_key, string(partition_no))")
    if not chat.per_second:
        return requests.repartition(camera_key).withColumn("sender", F.lit(0)), {}
    # Cap senders at the requests allowed per second; any more would occupy cores while idle.
    n_senders = min(get_task_count(requests.sparkSession), math.ceil(chat.per_second))
    assigned = requests.withColumn(
        "sender", F.pmod(F.hash(camera_key), F.lit(n_senders))
    )
    counts = dict(assigned.groupBy("sender").count().collect())
    rates = {
        sender: chat.per_second * count / sum(counts.values())
        for sender, count in counts.items()
    }
    return assigned.repartitionById(n_senders, "sender"), rates


def _build_request(row: dict, chat: Chat) -> Request:
    if row["withdraws"] is None:
        return PhotoRequest(
            row["request_id"],
            chat.chat_id,
            row["caption"],
            row["photo_name"],
            row["photo"],
        )
    return Retraction(row["request_id"], chat.chat_id, row["withdraws"], row["caption"])


def _try_send(
    rate_limiter: RateLimiter, send: Callable[[Request], None], request: Request
) -> dict:
    try:
        rate_limiter.call(lambda: send(request))
    except HTTPError as error:
        if not http.is_request_rejected(error):
            raise
        return {"refusal": f"refused_{error.code}"}
    if isinstance(request, Retraction):
        return {}
    return {
        "photo_bytes": len(request.photo),
        "photo_sha256": sha256(request.photo).hexdigest(),
    }


def _to_json_line(request: Request, **extra) -> bytes:
    return f"{json.dumps(request._asdict() | extra, default=lambda photo: base64.b64encode(photo).decode())}\n".encode()
