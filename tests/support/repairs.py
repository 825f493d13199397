"""Plain Python reference implementation that computes the events a quarantine replay should publish."""

from datetime import datetime
from operator import itemgetter

from shorelens.schemas import EVENT_FIELDS
from tests.support import expected
from tests.support.expected import pick
from tests.support.formats import parse_csv_records
from tests.support.rows import read_table


def get_publishable_events(folder: str, cutoff: datetime) -> dict[tuple, dict]:
    """Return the events recoverable from quarantine using only the data available before `cutoff`.

    Events are keyed by source: (file_name, row_no, partition_no, log_offset).
    """

    def parse_single_record(text: str) -> list[str] | None:
        records = parse_csv_records(text)
        return records[0][1] if len(records) == 1 else None

    quarantined_files = {
        file["file_name"]: {
            row_no: raw
            for row_no, (raw, _) in enumerate(parse_csv_records(file["content"]))
        }
        for file in read_table(folder, "spool_files")
        if file["modified_at"] < cutoff
        and file["file_name"].endswith(".csv")
        and expected.get_file_error(file["content"])
    }
    for repair in sorted(
        read_table(folder, "spool_repairs"), key=itemgetter("repaired_at", "repair_id")
    ):
        if repair["repaired_at"] < cutoff and repair["file_name"] in quarantined_files:
            quarantined_files[repair["file_name"]][repair["row_no"]] = (
                repair["new_record"] or ""
            )
    events = {}
    for file_name, raw_records in quarantined_files.items():
        header = parse_single_record(raw_records.get(0, ""))
        for row_no, text in raw_records.items():
            values = parse_single_record(f"\n{text}")
            if (
                row_no > 0
                and header
                and values
                and not expected.is_invalid_header(header)
                and len(values) == len(header)
            ):
                fields = pick(dict(zip(header, values)), *EVENT_FIELDS)
                events[file_name, row_no, None, None] = {
                    "message_key": fields["camera_id"],
                    **fields,
                }

    late_schema_ids = {
        row["schema_id"]
        for row in read_table(folder, "late_schemas")
        if row["registered_at"] < cutoff
    }
    late_schema_ids -= {
        row["schema_id"] for row in read_table(folder, "writer_schemas")
    }
    for raw, row in zip(
        expected.messages(folder, "event_messages"),
        expected.decode_messages(folder, "late_schemas"),
    ):
        if (
            raw["appended_at"] < cutoff
            and row["schema_id"] in late_schema_ids
            and row["status"] == "ok"
        ):
            events[None, None, row["partition_no"], row["log_offset"]] = pick(
                row, "message_key", *EVENT_FIELDS
            )
    return events
