"""Small synthetic test feeds with a high rate of dirty data and ties of every kind.

All names, headlines and malformed response bodies are fictional.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import HISTORICAL_SCHEMA, STORED_CANDIDATE_SCHEMA, write_parquet_rows
from tollbook.schema import (
    DEATH_COLUMNS,
    DOWNLOAD_SCHEMA,
    RELEASE_RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    REVISION_SCHEMA,
)
from tollbook.sources import tables

COUNTRIES = ["Northia"] * 6 + [
    "northia",
    " Northia ",
    "Île  Südia",
    "ÎLE SÜDIA",
    "Zed|Land",
    "\U0001d504",
    "",
    None,
]
CONFLICTS = ["Gov - Rebels"] * 6 + [
    "GOV  -  REBELS",
    "Clan A - Clan B",
    "Ézé - Civilians",
    "  ",
    None,
]
ACTORS = ["Gov"] * 4 + [
    " gov",
    "Rebels",
    "Clan A",
    "CLAN  A",
    "Clan B",
    "Ézé",
    "Civilians",
    " CIVILIANS",
    "",
    None,
]
PLACES = ["Ford"] * 4 + ["ford ", 'The "Old" Mill', "Hill, km 3", "", None]
SOURCES = ["police", "Police; police ;radio", ";;", "a  b; A B", "", None]
HEADLINES = [
    "Quiet day",
    'He said "no",\nthen left',
    "back\\slash\r\nand é",
    "NA ",
    "x" * 3000,
    None,
]
POSITIONS = [
    *[(10.0, 20.0)] * 4,
    *[
        (10.1, 20.1),
        (10.4, 20.6),
        (12.0, 20.0),
        (-0.2, -0.2),
        (0.0, 0.1),
        (-0.0, 0.1),
        (0.0, 0.0),
    ],
    *[
        (5.0, 180.0),
        (5.0, -180.0),
        (5.05, 179.9),
        (5.0, -179.95),
        (90.0, 0.0),
        (89.95, 170.0),
        (-90.0, 10.0),
    ],
    *[(91.0, 0.0), (1.0, -1e30), (float("nan"), 1.0), (None, 3.0), (None, None)],
]
DEATH_COUNTS = [0] * 6 + [1, 1, 2, 9, 30, 1200, -1, -40, None]
NUMERIC_STRINGS = [
    "2022",
    "2022",
    "2023",
    " 2022 ",
    "2022.0",
    "2022.7",
    "-3.7",
    "2.022e3",
    "",
    "unknown",
    "1,200",
    "1e30",
]
DOUBLES = [
    0.0,
    1.0,
    2.0,
    3.0,
    3.7,
    -3.7,
    0.5,
    700.0,
    float("nan"),
    float("inf"),
    1e30,
    2.0**63,
    None,
]
BATCHES = ["22_1", "22_2", "22_10", "22_12", "22_13", "22_full", "22_full", "23_1"]
FILE_NAMES = [
    *[
        "events_v22_01_22_12.csv",
        "events_v23_0_1.csv",
        "events_v23_0_2.csv",
        "events_v22_0_7.csv",
    ],
    *["events_v22_01_23_12.csv", "EVENTS_v23_0_1.csv", "notes.txt"],
]
MALFORMED_BODIES = [
    None,
    "",
    "<html></html>",
    '{"Result": [{"id": 1}',
    '{"Result": []} x',
    "[]",
    "null",
    "{}",
]
MALFORMED_BODIES += [
    '{"result": []}',
    '{"Result": null}',
    '{"Result": {}}',
    '{"Result": "[]"}',
    "{'Result': []}",
]


class _FeedGenerator(random.Random):
    def moment(self, start: datetime) -> datetime:
        return start + timedelta(
            days=self.choice([0, 0, 9, 31, 100, 365]),
            minutes=self.choice([0, 0, 59, 1439]),
        )

    def day_text(self, day: date) -> str | None:
        invalid_dates = [
            None,
            "",
            "unknown",
            "2021-02-30T00:00:00",
            f"{day:%d/%m/%Y}",
            "2021-1-1T00:00",
            "2021-01-1T00",
        ]
        return (
            self.choice(invalid_dates)
            if self.random() < 0.1
            else f"{day}{self.choice(['', 'T00:00:00', ' 23:59'])}"
        )

    def event(self, event_id: int, year: int) -> dict:
        start_date = date(year, 12, 20) + timedelta(
            self.choice([0, 0, -30, -61, -365, -700]) + self.randrange(16)
        )
        latitude, longitude = self.choice(POSITIONS)
        return {
            "id": event_id,
            "year": self.choice([start_date.year] * 8 + [1900, 2024, None]),
            "active_year": self.choice([True, False, None]),
            "type_of_violence": self.choice([1, 1, 2, 3, 3, 0, 12, None]),
            "conflict_name": self.choice(CONFLICTS),
            "side_a": self.choice([*ACTORS, f"Band {event_id % 9}"]),
            "side_b": self.choice(ACTORS),
            "number_of_sources": self.choice([1, 1, 2, -1, None]),
            "source_headline": self.choice(HEADLINES),
            "source_original": self.choice(SOURCES),
            "where_coordinates": self.choice(PLACES),
            "latitude": latitude,
            "longitude": longitude,
            "country": self.choice(COUNTRIES),
            "region": self.choice(["East", "East", "West", "east", None]),
            "date_start": self.day_text(start_date),
            "date_end": self.day_text(
                start_date + timedelta(self.choice([0, 0, 0, 0, 1, -3, 45]))
            ),
            **{name: self.choice(DEATH_COUNTS) for name in DEATH_COLUMNS},
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=20) + rows[:1] * 30

    def historical(self) -> list[dict]:
        rows = [
            self.event(event_id, 2020) | {"batch": "22.1_page-0"}
            for event_id in range(-5, 300)
        ]
        duplicates_with_new_ids = [
            row | {"id": row["id"] + 10_000} for row in rows[:25]
        ]
        return self.with_copies(rows + duplicates_with_new_ids)

    def candidates(self) -> list[dict]:
        rows = []
        for event_id in range(280, 400):
            for batch_index, batch in enumerate(
                dict.fromkeys(self.choices(BATCHES, k=self.randint(1, 4)))
            ):
                if batch_index == 0 or self.random() < 0.6:
                    event = self.event(event_id, 2022) | {
                        "conflict_name": self.choice([*CONFLICTS, "New  Feud"]),
                        "year": self.choice([*NUMERIC_STRINGS, None]),
                        "active_year": self.choice([0, 1, 2, None]),
                        "type_of_violence": self.choice(DOUBLES),
                        "deaths_a": self.choice(DOUBLES),
                        "code_status": self.choice(["Clear", "Check", None]),
                    }
                rows.append(
                    event
                    | {"batch": batch, "landed_at": self.moment(datetime(2022, 10, 31))}
                )
        return self.with_copies(rows)

    def revisions(self) -> list[dict]:
        rows = []
        for event_id in range(200, 420, 2):
            event = self.event(event_id, 2020)
            for version in self.sample(["23.1", "23.2", "24.1"], self.randint(1, 3)):
                event = self.choice([event, self.event(event_id, 2020)])
                revised_at = self.moment(datetime(2022, 10, 31))
                withdrawn = self.random() < 0.25
                rows.append(
                    event
                    | {
                        "api_version": version,
                        "revised_at": revised_at,
                        "withdrawn": withdrawn,
                    }
                )
        return self.with_copies(rows)

    def raw_record(self) -> dict:
        record = self.event(self.randrange(50), 2020) | {
            "year": self.choice([2020, 2020.0, *NUMERIC_STRINGS]),
            "active_year": self.choice(
                [True, False, "TRUE", "False", 0, 2, "1.0", "yes", None]
            ),
            "latitude": self.choice([1.5, " -2.25 ", "north", "NaN", 7, None]),
            "deaths_civilians": self.choice([1, 2.7, "3", "N/A", True, None]),
            "deaths_b": self.choice([4, -1, "several"]),
        }
        return {key: value for key, value in record.items() if self.random() < 0.95}

    def body(self, size: int) -> str | None:
        if self.random() < 0.25:
            return self.choice(MALFORMED_BODIES)
        overrides = [
            {},
            {},
            {"YEAR": 1, "a/b": [1]},
            {"review": {"year": 1, "Result": []}},
            {"deaths_a": [1]},
        ]
        records = [
            self.raw_record() | self.choice(overrides)
            for _ in range(self.choice([size, size, size, 0]))
        ]
        records += self.choice([[]] * 6 + [records[:1], [None], [7, "text", []]])
        envelope = {
            "Result": records,
            "TotalCount": self.choice([4, 4, 4, 7, 40, 0, -1, 2.5, None]),
        }
        return json.dumps(
            envelope, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def responses(self) -> list[dict]:
        requests = [
            (pull_id, page, size)
            for pull_id in range(12)
            for page, size in [(0, 1), (0, 2), (1, 2), (3, 3)]
        ]
        requests = self.choices(requests, k=130)
        return [
            {
                "response_id": response_id,
                "pull_id": pull_id,
                "api_version": "21.1" if pull_id == 3 else "22.1",
                "page": page,
                "page_size": size,
                "attempt": 1,
                "fetched_at": self.moment(datetime(2023, 3, 23)),
                "http_status": self.choice([200] * 8 + [503, None]),
                "body": self.body(size),
            }
            for response_id, (pull_id, page, size) in enumerate(requests)
        ]

    def content(self) -> str:
        columns = self.sample(RELEASE_RECORD_SCHEMA.names, self.choice([22, 22, 15]))
        columns = self.choice([columns, RELEASE_RECORD_SCHEMA.names[:-1]])
        header = [self.choice([name] * 5 + [name.upper()]) for name in columns]
        header += self.choice([[], ["Country", " year"]])
        records = [self.raw_record() for _ in range(self.choice([0, 1, 6, 6]))]
        rows = [
            [record.get(name) for name in columns]
            + ["x"] * (len(header) - len(columns))
            for record in records
        ]
        rows = [
            self.choice([row] * 5 + [row[:4], [*row, ""], []])
            for row in rows + rows[:1]
        ]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = self.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *rows]
        )
        csv_text = buffer.getvalue()
        variants = [
            csv_text.rstrip("\r\n"),
            "\N{BYTE ORDER MARK}" + csv_text,
            "\n" + csv_text,
            csv_text + '1,"open\n2,3',
            "",
        ]
        return self.choice([csv_text] * 3 + variants)

    def downloads(self) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "folder": self.choice(["desk-1", "007", "a/é=b", ""]),
                "file_name": self.choice(FILE_NAMES),
                "fetched_at": self.moment(datetime(2023, 3, 23)),
                "content": self.content(),
            }
            for file_id in range(70)
        ]


def write_edge_case_feeds(folder: Path, seed: int = 1, files: int = 3) -> None:
    """Write all five feeds to ``folder``, shuffling each feed's rows and splitting them across Parquet part files."""
    generator = _FeedGenerator(seed)
    feeds = {
        tables.HISTORICAL: (generator.historical(), HISTORICAL_SCHEMA),
        tables.CANDIDATES: (generator.candidates(), STORED_CANDIDATE_SCHEMA),
        tables.REVISIONS: (generator.revisions(), REVISION_SCHEMA),
        tables.RESPONSES: (generator.responses(), RESPONSE_SCHEMA),
        tables.DOWNLOADS: (generator.downloads(), DOWNLOAD_SCHEMA),
    }
    for name, (rows, schema) in feeds.items():
        generator.shuffle(rows)
        for part in range(files):
            write_parquet_rows(
                Path(tables.location(str(folder), name), f"part-{part}.parquet"),
                rows[part::files],
                schema,
            )
