"""Tests for sink flow control against fake services with rate and request size limits."""

import fcntl
import json
import time
import tracemalloc
from collections import Counter
from contextlib import contextmanager
from urllib.error import HTTPError

import pytest

from shorelens.sinks.chat import Chat, send_requests
from shorelens.sinks.pacing import RateLimiter
from shorelens.sinks.search import SearchService
from shorelens.sources.catalog import Catalog
from shorelens.streaming.delivery import AlertDeliveryJob
from tests.support.rows import append_to_table


@pytest.mark.parametrize(("per_second", "is_turned_away"), [(None, True), (20, False)])
def test_rate_limited_chat_receives_every_alert_in_order(
    spark, tmp_path, per_second, is_turned_away
):
    class RateLimitedTransport:
        """Fake transport that accepts up to 40 requests per second across all senders and logs every attempt."""

        @contextmanager
        def connect(self, chat):
            def send(request):
                with (tmp_path / "calls").open("a+") as call_log:
                    fcntl.flock(call_log, fcntl.LOCK_EX)
                    call_log.seek(0)
                    recent_count = sum(
                        accepted and sent_at > time.time() - 1
                        for _, sent_at, accepted in map(json.loads, call_log)
                    )
                    call_log.write(
                        json.dumps(
                            [int(request.caption), time.time(), recent_count < 40]
                        )
                        + "\n"
                    )
                if recent_count >= 40:
                    raise HTTPError("https://chat.example", 429, "", {}, None)

            yield send

    cameras = [
        "busy" if offset % 3 == 0 else f"camera {offset % 7}" for offset in range(90)
    ]
    alerts = [
        {
            "partition_no": 0,
            "log_offset": offset,
            "message_key": camera,
            "message_type": "PHOTO",
        }
        | {"photo_message": {"caption": str(offset), "photo": {"contents": b"photo"}}}
        for offset, camera in enumerate(cameras)
    ]
    append_to_table(tmp_path, "alert_records", alerts)
    stream = Catalog(spark, str(tmp_path)).stream("alert_records")
    chat = Chat("watch", per_second=per_second)
    job = AlertDeliveryJob(
        stream, chat, RateLimitedTransport(), f"{tmp_path}/job"
    ).run()

    calls = [json.loads(line) for line in (tmp_path / "calls").read_text().splitlines()]
    accepted_offsets = [offset for offset, _, accepted in calls if accepted]
    assert sorted(accepted_offsets, key=cameras.__getitem__) == sorted(
        range(90), key=cameras.__getitem__
    )
    assert (len(calls) > 90) == is_turned_away and job.log.read().filter(
        "status = 'sent'"
    ).count() == 90


def test_rate_limiter_honors_retry_after_recovers_rate_and_times_out(monkeypatch):
    def send_request() -> None:
        start_times.append(sum(sleep_durations))
        if len(start_times) == 2 or len(start_times) > 30:
            raise HTTPError("https://chat.example", 429, "", {"Retry-After": "7"}, None)

    start_times, sleep_durations = [], []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    monkeypatch.setattr(time, "monotonic", lambda: sum(sleep_durations))
    limiter = RateLimiter(per_second=2, patience=600)
    with pytest.raises(HTTPError, match="429"):
        while True:
            limiter.call(send_request)
    assert (
        start_times[:2] == [0.5, 1]
        and start_times[2] > 8
        and start_times[29] - start_times[28] == pytest.approx(0.5)
    )
    assert 600 < start_times[-1] - start_times[30] < 700


def bulk_load(
    spark, tmp_path, get_status, largest_call: int = 10**6, **service_kwargs
) -> tuple[dict, list[list[int]]]:
    """Bulk load 200 documents, of which ID 150 is large. Return the rejections and the document IDs in each call."""

    def fake_post(url, body, headers):
        if len(body) > largest_call:
            raise HTTPError(url, 413, "", {}, None)
        doc_ids = [int(line.split()[0]) for line in body.splitlines()]
        prior_attempts = Counter(
            doc_id
            for line in call_log.read_text().splitlines()
            for doc_id in json.loads(line)
        )
        call_log.write_text(f"{call_log.read_text()}{doc_ids}\n")
        return json.dumps(
            {
                "items": [
                    {"index": {"status": get_status(doc_id, prior_attempts[doc_id])}}
                    for doc_id in doc_ids
                ]
            }
        )

    (call_log := tmp_path / "calls").touch()
    request_expr = "rpad(string(id), if(id = 150, 2000, 9), ' ') AS request"
    requests_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS doc_id", request_expr
    )
    rejected = dict(
        SearchService("", post=fake_post, first_pause=0, **service_kwargs)
        .load(requests_df)
        .collect()
    )
    return rejected, [json.loads(line) for line in call_log.read_text().splitlines()]


def test_bulk_load_retries_only_throttled_documents(spark, tmp_path):
    rejected, calls = bulk_load(
        spark,
        tmp_path,
        lambda doc_id, attempts: 429 if doc_id % 10 == 0 and not attempts else 201,
    )
    assert not rejected and calls == [list(range(200)), list(range(0, 200, 10))]


def test_bulk_load_limits_request_bytes_and_sends_oversized_document_alone(
    spark, tmp_path
):
    rejected, calls = bulk_load(
        spark, tmp_path, lambda doc_id, attempts: 201, max_call_bytes=500
    )
    assert not rejected and list(map(len, calls)) == [50, 50, 50, 1, 49]


def test_bulk_load_bisects_too_large_request_to_isolate_oversized_document(
    spark, tmp_path
):
    rejected, calls = bulk_load(
        spark, tmp_path, lambda doc_id, attempts: 201, largest_call=700
    )
    assert list(rejected) == ["150"] and sum(calls, []) == [
        doc_id for doc_id in range(200) if doc_id != 150
    ]


def test_bulk_load_fails_fast_on_permission_error(spark, tmp_path):
    with pytest.raises(Exception, match="did not take 3: .*403"):
        bulk_load(spark, tmp_path, lambda doc_id, attempts: 403 if doc_id == 3 else 201)


def test_sender_memory_is_bounded_for_camera_with_many_photos(spark, tmp_path):
    class MemoryTrackingTransport:
        """Fake transport that records the sender's peak memory usage."""

        @contextmanager
        def connect(self, chat):
            tracemalloc.start()
            try:
                yield lambda request: None
                (tmp_path / "peak").write_text(str(tracemalloc.get_traced_memory()[1]))
            finally:
                tracemalloc.stop()

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    requests_df = spark.sql(
        """
        SELECT 0 partition_no, id log_offset, 'busy' message_key, string(id) request_id, '' caption,
            'speedboat' photo_name, binary(repeat('x', 100000)) photo, string(NULL) withdraws FROM range(400)"""
    )
    receipts = (
        send_requests(requests_df, Chat("watch"), MemoryTrackingTransport())
        .select("log_offset", "photo_bytes")
        .collect()
    )
    assert receipts == [(offset, 100_000) for offset in range(400)]
    assert int((tmp_path / "peak").read_text()) < 20 << 20
