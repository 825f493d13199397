"""Convert tracking messages to search documents: typed rows, bulk request files, or requests to a live index."""

import json
import random
import time
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.operators.messages import deduplicate_messages, with_typed_fields
from shorelens.schemas import TRACKING_FIELDS
from shorelens.sinks import http
from shorelens.storage.folders import Folder

# Used as the index name, the document type, and the topic name in document ids.
INDEX_NAME = "image-events-elasticsearch"
DOCUMENT_SCHEMA = (
    "doc_id string, locationname string, predictionlabel string, probability float,"
    " lat double, lon double, event_time timestamp"
)

# About 6 MB, a payload size that bulk endpoints handle well.
DOCUMENTS_PER_REQUEST = 20_000

# A document id and its NDJSON request lines.
_BulkItem = tuple[str, bytes]


def document_id(index: str = INDEX_NAME) -> Column:
    """Build the id `index+partition+offset`, so redeliveries are idempotent and identical records stay distinct."""
    return F.concat_ws("+", F.lit(index), "partition_no", "log_offset")


def with_document_fields(messages: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Add the `DOCUMENT_SCHEMA` columns to tracking messages. Invalid timestamps and coordinates become null."""
    return with_typed_fields(messages).withColumn("doc_id", document_id(index))


def build_bulk_requests(records: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Build one `request` per distinct message: an action line, a newline, and a document line of raw strings."""
    request = _index_request(index, document_id(index), F.struct(*TRACKING_FIELDS))
    return deduplicate_messages(records, *TRACKING_FIELDS).select(request)


def build_typed_requests(documents: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Return `doc_id` and `request` for typed documents. The index rejects invalid times or positions but not nulls."""
    fields = F.struct(
        "locationname",
        F.expr("if(lat IS NULL, NULL, struct(lat, lon))").alias("latitudelongitude"),
        F.unix_millis("event_time").alias("timestamp"),
        "predictionlabel",
        "probability",
    )
    return documents.select("doc_id", _index_request(index, F.col("doc_id"), fields))


def build_delete_requests(documents: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Return the `doc_id` and delete `request` for each document."""
    return documents.select(
        "doc_id", _action_line("delete", index, F.col("doc_id")).alias("request")
    )


def _action_line(action: str, index: str, doc_id: Column) -> Column:
    metadata = F.struct(
        F.lit(index).alias("_index"), F.lit(index).alias("_type"), doc_id.alias("_id")
    )
    return F.to_json(F.struct(metadata.alias(action)))


def _index_request(index: str, doc_id: Column, fields: Column) -> Column:
    document = F.to_json(fields, {"ignoreNullFields": "false"})
    # Escape Unicode line separators: they are valid in JSON strings, but some line-based readers split on them.
    for separator in "\x85\u2028\u2029":
        document = F.replace(
            document, F.lit(separator), F.lit(f"\\u{ord(separator):04x}")
        )
    return F.concat_ws("\n", _action_line("index", index, doc_id), document).alias(
        "request"
    )


def write_bulk_files(requests: DataFrame, path: str) -> str:
    """Write a new export version under `path` and return its URI. Each file is the body of one bulk API call."""
    folder = Folder(requests.sparkSession, path)
    version = folder.next_version()
    with folder.staged(version) as staging:
        requests.write.option("maxRecordsPerFile", DOCUMENTS_PER_REQUEST).text(
            staging.uri
        )
    return f"{folder.uri}/{version}"


def read_bulk_files(spark: SparkSession, export_path: str) -> DataFrame:
    """Read an export as (`doc_id`, `action_line`, `document_line`) rows."""
    # Splitting records at the start of each action keeps a document with its action, and the files splittable.
    action_prefix = '{"index":'
    return (
        spark.read.text(export_path, lineSep=f"\n{action_prefix}")
        .selectExpr(
            f"if(startswith(value, '{action_prefix}'), value, '{action_prefix}' || value) AS request"
        )
        .selectExpr(
            r"substring_index(request, '\n', 1) AS action_line",
            r"split_part(request, '\n', 2) document_line",
        )
        .selectExpr("get_json_object(action_line, '$.index._id') AS doc_id", "*")
    )


@dataclass(frozen=True)
class SearchService:
    """Client for an Elasticsearch-compatible bulk endpoint. Pass any credentials in `headers`.

    Create the index first, mapping `locationname` and `predictionlabel` as keywords, `latitudelongitude` as a geo point
    and `timestamp` as a date.

    A bulk call holds at most `max_call_bytes`, or a single larger document. Only documents that fail with 429 or 5xx
    are retried, with a backoff that starts at `first_pause` seconds and doubles while no progress is made. The job
    fails after `max_attempts` consecutive attempts without progress.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    post: http.Post = http.post
    max_call_bytes: int = 5 << 20
    first_pause: float = 0.5
    max_attempts: int = 10

    def load(self, requests: DataFrame) -> DataFrame:
        """Post requests from the executors and return the `doc_id` and `reason` of each rejected document.

        Every evaluation of the result posts again. Deterministic ids make this idempotent.
        """

        def post_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            items = (
                (doc_id, f"{request}\n".encode())
                for batch in batches
                for doc_id, request in zip(
                    batch["doc_id"].to_pylist(), batch["request"].to_pylist()
                )
            )
            for chunk in _batch_by_size(items, self.max_call_bytes):
                if rejected := self._deliver(chunk):
                    yield pa.record_batch(
                        {"doc_id": list(rejected), "reason": list(rejected.values())}
                    )

        return requests.mapInArrow(post_partition, "doc_id string, reason string")

    def _deliver(self, items: list[_BulkItem]) -> dict[str, str]:
        """Post `items` until each is accepted or permanently rejected, and return rejection reasons by document id."""
        rejected, failed_attempts = {}, 0
        while True:
            retry_items = []
            for item, result in zip(items, self._results(items), strict=True):
                status = result["status"]
                if (
                    status == HTTPStatus.TOO_MANY_REQUESTS
                    or status >= HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    retry_items.append(item)
                elif status in (
                    HTTPStatus.BAD_REQUEST,
                    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
                ):
                    rejected[item[0]] = f"refused: {json.dumps(result.get('error'))}"
                # A replayed delete returns "not_found", which is not an error.
                elif (
                    status >= HTTPStatus.MULTIPLE_CHOICES
                    and result.get("result") != "not_found"
                ):
                    raise OSError(f"The index did not take {item[0]}: {result}")
            if not retry_items:
                return rejected
            failed_attempts = (
                failed_attempts + 1 if len(retry_items) == len(items) else 0
            )
            if failed_attempts >= self.max_attempts:
                raise OSError(
                    f"The index did not take {len(retry_items)} documents in {failed_attempts} attempts"
                )
            time.sleep(self.first_pause * 2**failed_attempts * random.uniform(0.5, 1))
            items = retry_items

    def _results(self, items: list[_BulkItem]) -> list[dict]:
        """Post `items` and return the result for each. On HTTP 413, split the batch in half and retry."""
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        try:
            response = self.post(
                f"{self.url}/_bulk", b"".join(lines for _, lines in items), headers
            )
        except HTTPError as error:
            if error.code == HTTPStatus.REQUEST_ENTITY_TOO_LARGE and (
                half := len(items) // 2
            ):
                return self._results(items[:half]) + self._results(items[half:])
            if error.code in (
                HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
                HTTPStatus.TOO_MANY_REQUESTS,
            ):
                return [{"status": error.code, "error": f"HTTP {error.code}"}] * len(
                    items
                )
            raise
        return [
            result for item in json.loads(response)["items"] for result in item.values()
        ]


def _batch_by_size(
    items: Iterable[_BulkItem], max_bytes: int
) -> Iterator[list[_BulkItem]]:
    batch, batch_bytes = [], 0
    for item in items:
        if batch and batch_bytes + len(item[1]) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += len(item[1])
    if batch:
        yield batch
