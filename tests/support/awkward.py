"""Generate a small synthetic test catalog with ties, boundary values and malformed data.

The data is skewed: one camera produces a third of every feed, and a third of the events reference the same file.
Timestamps are coarse-grained so that they often tie or differ by exactly a threshold.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from shorelens.schemas import EVENT_FIELDS
from tests.support.formats import encode_avro_frame
from tests.support.rows import append_to_table, time_at, read_table

CAMERAS = ["busy"] * 5 + [
    "a",
    "A",
    "a ",
    "",
    "é",
    "e\u0301",
    "\U0001f6a4",
    "\uffee",
    "far",
    "quiet",
]
LOCATIONS = ["Mole", "Mole", " MOLE ", "Cádiz", "Ca\u0301diz", "", "  "]
LOCATIONS += ['a,"b"', "x\ny\r\n", "100% \\", "\u2028\U0001f6a4", "z" * 9000]
LABELS = ["trawler"] * 4 + [
    "ferry",
    "ferry",
    "sloop",
    "Speedboat",
    "",
    "goélette",
    "\U0001f6a4",
]
BOUNDARY_PERCENTAGES = [0.0, 10.0, 50.0, 100.0, 49.999996]
INVALID_TIMESTAMPS = ["", "null", "2024-02-30T10:00:00Z", "2024-02-05T24:00:00Z"]
INVALID_TIMESTAMPS += ["2024-02-05T10:00:00Z\n", "2024-02-05 10:00:00"]
EDGE_CASE_POSITIONS = [
    ("0.0", "0.0"),
    ("-0", "-0.0"),
    ("90", "10"),
    ("89.99", "-170"),
    ("10", "180"),
    ("10", "-179.99"),
    (" 45.0 ", "-22.5"),
    ("90.1", "0"),
    ("NaN", "1"),
    ("41,2", "1"),
    ("1e1", "1"),
    ("", ""),
]
EDGE_CASE_PATHS = ["", " ", "/", "..", "a.jpg", "/srv/shots", "/srv/shots-old/a.jpg"]
EDGE_CASE_PATHS += ["../../../x", "./b//c/../d/", "\0", "y" * 300]
CSV_HEADER = ",".join(EVENT_FIELDS)
CSV_RECORD = "c,l,1,2,t,f"
# A stored photo referenced only by ignored or malformed spool files.
ORPHAN_PHOTO_PATH = "/srv/shots/orphan.jpg"
EDGE_CASE_FILES = {
    "empty.csv": "",
    "mark only.csv": "\ufeff",
    "blank.csv": "\n\r\n\n",
    "header.csv": CSV_HEADER,
    "_hidden.csv": f"{CSV_HEADER}\n{CSV_RECORD}",
    ".dot: [1]{a}*%20+é.csv": f"\ufeff\r\n{CSV_HEADER}\r\n\r\n{CSV_RECORD}\r\n\n",
    "lone-return.csv": f"{CSV_HEADER}\nc\r,l,1,2,t,f\r",
    "empty fields.csv": f'{CSV_HEADER},\n,,,,,,\n"","","","","","",""\n',
    "quoted header.csv": f'"x,\ny",{CSV_HEADER}\n"""",{CSV_RECORD}\n',
    "twice.csv": f"{CSV_HEADER},location\n{CSV_RECORD},x\n{CSV_RECORD}\n",
    "upper.csv": f"{CSV_HEADER.upper()}\n{CSV_RECORD}\n",
    "widths.csv": f"{CSV_HEADER}\n{CSV_RECORD}\n \n{CSV_RECORD},more\n",
    "open.csv": f'{CSV_HEADER}\nshort\nc,"l,1,2,t,f\n{CSV_RECORD}\n',
    "inner.csv": f'{CSV_HEADER}\nc,l"l",1,2,t,f\n{CSV_RECORD}',
    "after.csv": f'{CSV_HEADER}\n{CSV_RECORD}\nc,"l" ,1,2,t,f\n',
    "broken header.csv": f'"a"b,{CSV_HEADER}\n{CSV_RECORD}\n',
    "upload.csv.tmp": f"{CSV_HEADER}\n{CSV_RECORD}\n",
    "LOUD.CSV": f"{CSV_HEADER}\nc,l,1,2,t,{ORPHAN_PHOTO_PATH}\n",
    "short.csv": f"{CSV_HEADER}\nc,l,1,2,t,{ORPHAN_PHOTO_PATH}\nc\n",
    "nothing.txt": "",
}


def write_edge_case_catalog(folder: Path, sample_folder: str, seed: int = 0) -> None:
    """Write all tables to `folder`, reusing the photos, models and schemas of the catalog in `sample_folder`."""
    for table_name, rows in _CatalogGenerator(sample_folder, seed).tables().items():
        random.Random(seed).shuffle(rows)
        for part in range(3):
            append_to_table(folder, table_name, rows[part::3])


class _CatalogGenerator:
    def __init__(self, sample_folder: str, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.models = read_table(sample_folder, "classifier_models")
        self.schemas = read_table(sample_folder, "writer_schemas")
        self.files = [
            file | {"modified_at": self.time()}
            for file in read_table(sample_folder, "image_files")
        ]
        photo = next(
            file["content"]
            for file in self.files
            if (file["content"] or b"").endswith(b"\xff\xd9")
        )
        for index, content in enumerate(
            [None, b"", b"no photo", b"no photo", photo[:-2], *[photo] * 12]
        ):
            path = f"/srv/shots/odd/{index} é%20[1].jpg"
            self.files.append(
                {"path": path, "modified_at": self.time(), "content": content}
            )
        self.paths = [file["path"] for file in self.files]

    def tables(self) -> dict[str, list[dict]]:
        events = [self.event() for _ in range(500)]
        event_ids = self.random.sample(range(-50, 2**40), 600)
        return {
            "camera_events": [
                {"event_id": event_id, "received_at": self.time(), **event}
                for event_id, event in zip(
                    event_ids, events + self.random.choices(events[:9], k=100)
                )
            ],
            "spool_files": self.spool_files(),
            "event_messages": self.topic(
                250, lambda: {"message_value": self.framed_event()}
            ),
            "tracking_records": self.topic(700, self.tracking_record),
            "alert_records": self.topic(350, self.alert),
            "writer_schemas": self.schemas,
            "image_files": [
                *self.files,
                {"path": ORPHAN_PHOTO_PATH, "modified_at": time_at(), "content": None},
            ],
            "pixel_frames": self.frames(),
            "classifier_models": self.models,
            "recorded_scores": [
                {"path": self.paths[-1], "scores": [0.01] * 7 + [0.7] + [0.0] * 24}
            ]
            + [
                {"path": path, "scores": self.scores()}
                for path in [*self.paths[3:-1], *EDGE_CASE_PATHS]
            ],
            "image_reviews": [
                {
                    "review_id": review_id,
                    "path": self.pick(self.paths),
                    "reviewed_at": self.pick(
                        [time_at(days=1), time_at(days=2), time_at(days=21)]
                    ),
                    "true_label": self.pick(
                        ["speedboat", "speedboat", "Speedboat", "tender", None]
                    ),
                }
                for review_id in range(150)
            ],
            "late_schemas": [],
            "spool_repairs": [self.repair(repair_id) for repair_id in range(160)],
            "incident_cases": [
                {
                    "case_id": case_id,
                    "camera_id": self.pick(CAMERAS),
                    "covers_from": (start := self.time()),
                    "covers_until": self.pick(
                        [start, start + timedelta(minutes=5), start - timedelta(days=1)]
                    ),
                    "closed_at": self.pick([None, None, time_at()]),
                }
                for case_id in range(40)
            ]
            + [{"case_id": 40, "camera_id": "a", "covers_from": time_at(days=21)}],
        }

    def repair(self, repair_id: int) -> dict:
        headers = [
            CSV_HEADER,
            CSV_HEADER,
            f"\ufeff\n{CSV_HEADER}\r\n",
            ",".join(reversed(EVENT_FIELDS)),
            f"{CSV_HEADER},x",
            None,
        ]
        records = [
            CSV_RECORD,
            f'\r\n"{repair_id}\n""",l,1,2,t,\n\n',
            f"\ufeff{CSV_RECORD}",
            f"{CSV_RECORD},x",
        ]
        records += [None, "", f"{CSV_RECORD}\n{CSV_RECORD}", f'"{CSV_RECORD}']
        row_no = self.pick([-1, 0, 1, 1, 2, 3, 9])
        return {
            "repair_id": repair_id,
            "file_name": self.pick([*EDGE_CASE_FILES, "unknown.csv"]),
            "row_no": row_no,
            "repaired_at": time_at(days=self.pick([1, 1, 14, 20])),
            "new_record": self.pick(records if row_no else headers),
        }

    def time(self) -> datetime:
        minutes = self.pick([0, 0, 1, 4]) + 5 * self.random.randrange(-6, 12)
        days = self.pick([0, 1, 7, 9, 14, 14, 14, 14, 14, 21, 22])
        return time_at(days=days, minutes=minutes, microseconds=self.pick([0, 0, 0, 1]))

    def clock(self) -> str:
        time = self.time()
        iso_time = f"{time:%Y-%m-%dT%H:%M:%S}"
        offset_time = f"{time - timedelta(hours=3, minutes=30):%Y-%m-%dT%H:%M:%S}-03:30"
        variants = [
            iso_time,
            f"{iso_time}.5Z",
            f"{iso_time}.001+19:00",
            offset_time,
            f"{time.timestamp():.0f}000",
        ]
        return self.pick(
            [f"{iso_time}Z"] * 5 + variants + [self.pick(INVALID_TIMESTAMPS)]
        )

    def position(self) -> tuple[str, str]:
        jittered = (
            f"{self.random.gauss(41.2, 0.03):.4f}",
            f"{self.random.gauss(-33.6, 0.1):.4f}",
        )
        return self.pick(
            [
                ("41.2", "-33.6"),
                ("41.200", "-33.60"),
                *[jittered] * 3,
                self.pick(EDGE_CASE_POSITIONS),
            ]
        )

    def event(self) -> dict:
        path = self.pick(self.paths)
        edge_case_path = self.pick(
            [
                *EDGE_CASE_PATHS,
                path.upper(),
                path.replace("/shots/", "/shots//"),
                f"{path}/",
            ]
        )
        source_file = self.pick(
            [self.paths[-1], self.paths[-1], path, path, path, edge_case_path]
        )
        values = [
            self.pick(CAMERAS),
            self.pick(LOCATIONS),
            *self.position(),
            self.clock(),
            source_file,
        ]
        return dict(zip(EVENT_FIELDS, values))

    def topic(self, count: int, make_payload) -> list[dict]:
        offsets, messages = {0: -1, 1: 60, 7: 2**33}, []
        for _ in range(count):
            partition = self.pick([0, 0, 1, 7])
            offsets[partition] += self.pick([1] * 12 + [2, 64, 1000])
            envelope = {
                "partition_no": partition,
                "log_offset": offsets[partition],
                "appended_at": self.time(),
            }
            messages.append(
                {
                    **envelope,
                    "message_key": self.pick([*CAMERAS, None]),
                    **make_payload(),
                }
            )
        return (
            messages
            + self.random.choices(messages, k=count // 10)
            + [messages[0]] * (count // 2)
        )

    def framed_event(self) -> bytes | None:
        schema = self.pick(
            [
                schema
                for schema in self.schemas
                if schema["subject"] == "camera-events-value"
            ]
        )
        definition = json.loads(schema["definition"])
        record = {
            "frame_no": self.pick([0, -1, 2**63 - 1, -(2**63)]),
            "firmware": "",
            **self.event(),
        }
        if self.random.random() < 0.1:
            record["location"] = (
                None
                if isinstance(definition["fields"][0]["type"], list)
                else b"\xff\xfe"
            )
        value = encode_avro_frame(schema["schema_id"], definition, record)
        corrupt_values = [
            None,
            b"",
            value[:4],
            value[:5],
            value[:-1],
            b"\x01" + value[1:],
            b"\0\xff\xff\xff\xff",
        ]
        corrupt_values += [value[:5] + b"\xff" * 12, value[:5] + b"\x09" + value[6:]]
        return self.pick(
            [value, value, value, value + b"rest", self.pick(corrupt_values)]
        )

    def tracking_record(self) -> dict:
        location = self.pick(LOCATIONS)
        return {
            "locationname": location,
            "latitudelongitude": ",".join(self.position()),
            "timestamp": self.clock(),
            "predictionlabel": self.pick(LABELS + ["tug"] * 4 * (location == "")),
            "probability": self.pick(
                [
                    *BOUNDARY_PERCENTAGES,
                    self.random.uniform(0, 100),
                    self.random.uniform(0, 100),
                ]
            ),
        }

    def alert(self) -> dict:
        name = self.pick(["speedboat", "", None])
        photo = {
            "name": name,
            "contents": self.pick([b"a", b"b", b"\xff" * 9000, b"", None]),
        }
        message = {
            "caption": self.pick([*LOCATIONS, None]),
            "photo": self.pick([photo] * 9 + [None]),
        }
        message_type = self.pick(["PHOTO"] * 9 + ["photo"])
        return {
            "message_type": message_type,
            "photo_message": self.pick([message] * 9 + [None]),
        }

    def scores(self) -> list | None:
        vector = [self.random.uniform(0, 0.02) for _ in range(32)]
        vector[self.pick([7] * 6 + [0, 11, 13, 20, 24, 31])] = self.pick(
            [0.7, 0.5, 1.5, self.random.random()]
        )
        edge_cases = [
            None,
            [],
            [0.5, None],
            [math.nan, 0.5],
            vector[:8],
            [*vector, 2.0],
            [0.25] * 32,
            [-1.0, -0.5],
        ]
        return self.pick([vector] * 5 + [self.pick(edge_cases)])

    def frames(self) -> list[dict]:
        shapes = [(1, 1), (1, 2), (5, 3), (7, 230), (460, 2)]
        frames = [
            (height, width, self.random.choices(range(256), k=3 * height * width))
            for height, width in shapes
        ]
        frames += [
            (0, 0, []),
            (-1, -1, [1, 2, 3]),
            (1, 1, None),
            (1, 1, [1, None, 3]),
            (1, 1, [None] * 3),
        ]
        frames.append((2**31 - 1, 2**31 - 1, [1, 2, 3]))
        return [
            {"frame_id": frame_id, "height": height, "width": width, "pixels": pixels}
            for frame_id, (height, width, pixels) in enumerate(frames)
        ]

    def spool_files(self) -> list[dict]:
        def quote_field(value: str) -> str:
            return (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set(',"\r\n')
                else value
            )

        contents = dict(EDGE_CASE_FILES)
        for index in range(5):
            header = self.random.sample(EVENT_FIELDS, len(EVENT_FIELDS))
            events = [self.event() for _ in range(100 if index == 0 else 10)]
            records = [header, *([event[name] for name in header] for event in events)]
            line_ending = self.pick(["\n", "\r\n"])
            contents[f"{index}.csv"] = line_ending.join(
                ",".join(map(quote_field, record)) for record in records
            )
        contents["again.csv"] = contents["1.csv"]
        return [
            {"file_name": name, "modified_at": self.time(), "content": text}
            for name, text in contents.items()
        ]
