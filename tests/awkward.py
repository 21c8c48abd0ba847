"""Small test datasets with many edge cases. All values, valid or malformed, are synthetic.

Each has nulls, duplicates, ties in arrival time and one skewed key with about a third of the rows. A dataset
is a directory of several files with rows in random order, so that a stream can read one file per micro-batch.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from galebook.schemas import (
    DATASETS,
    FEED_COLUMNS,
    INITIAL,
    LATEST,
    LATEST_PUBLISHED,
    OUTTURN,
    SLOT,
)

FILES_PER_DATASET = 3
NAN, INFINITY = float("nan"), float("inf")

# Ranges of half-hour slots covering a year end with ISO week 53, both DST transitions and the next year end.
SLOT_RANGES = {
    datetime(2020, 12, 30, 20): 230,
    datetime(2021, 3, 27, 21): 14,
    datetime(2021, 10, 30, 21): 14,
    datetime(2022, 1, 2, 22): 10,
}
SLOTS = [
    start + timedelta(minutes=30 * step)
    for start, steps in SLOT_RANGES.items()
    for step in range(steps)
]
SKEWED_SLOT = SLOTS[100]

BAD_FEED_TIMES = [
    None,
    "",
    "1/1/2021 0:00",
    "31/02/2021 10:00",
    "01/01/2021 24:00",
    " 01/01/2021 00:00",
    "soon",
]
BAD_ISO_TIMES = [
    None,
    "",
    "2021-1-1",
    "2021-02-30T10:00:00",
    "2021-01-01T24:00",
    "01/01/2021 00:00",
    "now",
]
EDGE_CASE_FORECASTS = [
    None,
    None,
    "",
    "NULL",
    "n/a",
    "-",
    "1,250 MW",
    "12.5",
    "-7",
    "1e3",
    "１２０",
    "007",
]
EDGE_CASE_DECIMALS = [
    None,
    None,
    "",
    "NaN",
    "Infinity",
    "1,250",
    "12 MW",
    "12.75",
    "-12.75",
    " 5 ",
    "+4",
    "1e2",
    "3e9",
    "1d",
]
SEARCH_TEXTS = [
    None,
    "",
    "calm",
    "STORM\ncurtailment storm",
    "pre-storm, Curtailment!",
    "storms curtailment",
    "stormé",
]


def write_datasets(
    data_dir: Path, datasets: Mapping[str, Sequence[dict]], files: int = 1
) -> str:
    """Append rows to each dataset, round-robin across ``files`` new files, and return ``data_dir`` as a string."""
    for name, rows in datasets.items():
        dataset_dir = data_dir / f"{name}.parquet"
        dataset_dir.mkdir(parents=True, exist_ok=True)
        num_existing_files = len(list(dataset_dir.iterdir()))
        for part in range(files):
            table = pa.Table.from_pylist(
                list(rows[part::files]), to_arrow_schema(DATASETS[name])
            )
            pq.write_table(
                table, dataset_dir / f"part-{num_existing_files + part}.parquet"
            )
    return str(data_dir)


def generate_edge_case_datasets(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of all seven datasets."""
    generator = _DatasetGenerator(seed)
    orders = [generator.order(record_id) for record_id in range(1, 500)]
    return {
        "forecast_raw": generator.with_copies(
            [generator.feed_row(slot, 5000) for slot in generator.slots()]
        ),
        "forecast_updates": generator.with_copies(generator.updates()),
        "site_forecast_raw": generator.with_copies(generator.site_rows()),
        "meter_readings": generator.with_copies(generator.readings()),
        "order_records": generator.with_copies(orders),
        "order_pages": generator.with_copies(generator.pages(orders)),
        "landing_files": generator.landing_files(),
    }


class _DatasetGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [rows[len(rows) // 2]] * (len(rows) // 5)
        )
        return self.sample(rows, len(rows))

    def slots(self) -> list[datetime]:
        sampled_slots = [slot for slot in SLOTS if self.random() > 0.02]
        quarter_hours = [slot + timedelta(minutes=15) for slot in self.sample(SLOTS, 8)]
        return (
            sampled_slots + quarter_hours + self.sample(SLOTS, 20) + [SKEWED_SLOT] * 100
        )

    def feed_row(self, slot: datetime, capacity: int) -> dict:
        wind_mw = capacity * (
            0.55 + 0.45 * math.sin((slot - SLOTS[0]) / timedelta(hours=6))
        )
        published_at = slot - timedelta(hours=self.choice([-1, 0, 2, 6, 30]))
        return {
            "Column1": self.mostly(str(self.randrange(30)), [None, "", "#1", " "]),
            "recordType": self.mostly(
                "WIND", [None, 'note, "quoted"\nZürich \\', " WIND ", "a\r\nb\r\n", '"']
            ),
            "startTimeOfHalfHrPeriod": self.mostly(
                f"{slot:%d/%m/%Y %H:%M}", BAD_FEED_TIMES
            ),
            "settlementPeriod": self.mostly(str(slot.hour * 2 + 1), EDGE_CASE_DECIMALS),
            INITIAL: self.mostly(
                str(round(wind_mw * self.uniform(0.7, 1.3))), EDGE_CASE_FORECASTS, 0.2
            ),
            LATEST_PUBLISHED: self.mostly(
                f"{published_at:%d/%m/%Y %H:%M}", BAD_FEED_TIMES
            ),
            LATEST: self.mostly(
                str(round(wind_mw * self.uniform(0.9, 1.1))), EDGE_CASE_FORECASTS
            ),
            SLOT: self.mostly(f"{slot:%d/%m/%Y %H:%M}", BAD_FEED_TIMES, 0.03),
            OUTTURN: (
                self.mostly(f"{wind_mw:.1f}", EDGE_CASE_DECIMALS, 0.06)
                if SLOTS[2] < slot < SLOTS[-2]
                else None
            ),
            "activeFlag": self.choice(["Y", "n", " TRUE ", "0", "maybe", "", None]),
            "EFA": self.choice([None, None, "9"]),
        }

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(hours=self.choice([-48, -24, -2, 0, 0, 2, 500]))

    def updates(self) -> list[dict]:
        slots = self.slots() + [
            SLOTS[-1] + timedelta(hours=hours) for hours in (1, 2, 200)
        ]
        return [
            {
                "update_id": update_id,
                "received_at": self.arrival(slot),
                **self.feed_row(slot, 5500),
            }
            | self.choice([{}, {OUTTURN: None}, {OUTTURN: None, INITIAL: None}])
            for update_id, slot in enumerate(self.sample(slots, len(slots)))
        ]

    def site_rows(self) -> list[dict]:
        site_slots = {
            1: self.slots(),
            2: self.slots(),
            3: SLOTS[:9],
            -4: [SLOTS[50]],
            5: [SLOTS[5] + timedelta(minutes=7)],
        }
        rows = [
            {
                "site_id": site_id,
                "received_at": self.arrival(slot),
                **self.feed_row(slot, 100 * abs(site_id)),
            }
            | ({OUTTURN: None} if site_id == 3 else {})
            for site_id, slots in site_slots.items()
            for slot in slots
        ]
        all_rows = rows + self.choices(rows, k=30)
        return [
            {"row_id": row_id, **row}
            for row_id, row in enumerate(self.sample(all_rows, len(all_rows)))
        ]

    def readings(self) -> list[dict]:
        gap_seconds = [
            0,
            0,
            1e-6,
            60,
            60,
            600,
            600,
            1800,
            1800.000001,
            6 * 3600,
            3 * 86400,
        ]
        rows = []
        for site_id, count, missing_rate in (
            (1, 300, 0.3),
            (2, 150, 0.85),
            (3, 20, 1.0),
            (4, 1, 0.0),
            (9, 100, 0.05),
        ):
            event_time = SLOTS[0]
            for _ in range(count):
                event_time += timedelta(seconds=self.choice(gap_seconds))
                power_mw = self.mostly(
                    self.randrange(-4, 400) / 4,
                    [None, None, NAN, INFINITY],
                    missing_rate,
                )
                received_at = event_time + timedelta(
                    seconds=self.choice([1, 1, 7200, 7200.000001, 1e6])
                )
                read_at = self.mostly(event_time, [None], 0.03)
                rows.append(
                    {
                        "site_id": site_id,
                        "read_at": read_at,
                        "received_at": received_at,
                        "power_mw": power_mw,
                    }
                )
        return [
            {"reading_id": reading_id, **row}
            for reading_id, row in enumerate(self.sample(rows, len(rows)))
        ]

    def iso_text(self, ts: datetime) -> str | None:
        east_ts = ts + timedelta(hours=5, minutes=30)
        west_ts = ts - timedelta(hours=1)
        variants = [
            f" {ts} ",
            f"{ts:%Y-%m-%dT%H:%M}",
            f"{ts}.000Z",
            f"{east_ts}+05:30",
            f"{west_ts}-01:00",
        ]
        return self.mostly(
            ts.isoformat(), [*variants, f"{ts}.25", f"{ts.date()}", *BAD_ISO_TIMES], 0.3
        )

    def order(self, record_id: int | None) -> dict:
        start = self.mostly(self.choice(SLOTS), [SKEWED_SLOT], 0.33)
        duration_hours = self.choice([0.5, 0.5, 1, 4, 4, 0.1, 0, -1, 700_000])
        order = {
            "record_id": record_id,
            "OrderID": self.mostly(f"L{self.randrange(250)}", [None, "", "Ł1", "l1"]),
            "OrderPeriodID": self.choice(["1", "2", "", None]),
            "TradeID": self.choice(
                [None, "", f"T{self.randrange(120)}", f"T{self.randrange(120)}"]
            ),
            "BiddingLevelName": self.choice(["UP", "UP", "DOWN", "up", "", None]),
            "MemberName": self.choice(
                ["Ärne", "ärne ", "ÄRNE", "B", "c", "D", "e", "F", "g", " ", "", None]
            ),
            "Portfolio": self.choice(["A", "A", "B", "a", "", None]),
            "OrderEntryTime": self.iso_text(self.arrival(start)),
            "DeliveryStart": self.iso_text(start),
            "DeliveryEnd": self.iso_text(start + timedelta(hours=duration_hours)),
            "EFA": self.choice([1.0, 2.0, 6.0, 2.5, NAN, None]),
            "ExecutedVolume": self.mostly(
                self.choice(["0", "5", "5.00", "8", "21"]), EDGE_CASE_DECIMALS, 0.25
            ),
            "full_text": self.mostly(
                self.choice(SEARCH_TEXTS), ["calm " * 8000 + "storm curtailment"], 0.004
            ),
        }
        for point in range(1, self.randrange(2, 6)):
            order[f"P{point}"] = self.mostly(
                self.randrange(40) / 2, [0.0, -0.0, -3.0, 1 / 3, NAN, None], 0.25
            )
            order[f"V{point}"] = self.mostly(
                float(self.randrange(1, 30)), [0.0, -1.0, INFINITY, None]
            )
        return order

    def pages(self, orders: list[dict]) -> list[dict]:
        def generate_record() -> dict | None:
            duplicate = self.mostly(self.choice(orders[:60]), [orders[0]], 0.5)
            amended = duplicate | self.choice(
                [
                    {"ExecutedVolume": "77"},
                    {"DeliveryStart": "2021-06-01"},
                    {"P1": None},
                ]
            )
            new_order = self.order(self.randrange(1000, 1100))
            return self.mostly(
                self.choice([duplicate, amended, new_order]), [None, self.order(None)]
            )

        results = [
            {"records": [generate_record() for _ in range(self.randrange(1, 25))]}
            for _ in range(25)
        ]
        return [
            {
                "page_id": page_id,
                "fetched_at": self.arrival(SLOTS[-1]),
                "success": page_id > 3,
                "result": result,
            }
            for page_id, result in enumerate(
                [*results, None, {"records": None}, {"records": []}]
            )
        ]

    def csv_body(self) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n"]),
            quoting=self.choice([0, csv.QUOTE_ALL]),
        )
        writer.writerow(FEED_COLUMNS)
        for slot in self.sample(SLOTS, 12):
            row = self.feed_row(slot, 5000)
            writer.writerow(
                [*map(row.get, FEED_COLUMNS), "surplus"][
                    : self.mostly(12, [0, 2, 11, 13], 0.4)
                ]
            )
        return buffer.getvalue()

    def json_body(self) -> str:
        records = []
        for record_id in range(5):
            order = self.order(record_id)
            record = {
                name: value
                for name, value in order.items()
                if value not in (NAN, INFINITY)
            }
            records.append(
                record
                | self.choice(
                    [{}, {"ExecutedVolume": 2.5}, {"Tags": [1]}, {"efa": {"a": True}}]
                )
            )
        return json.dumps(
            {"result": {"records": [*records, None]}}, indent=self.choice([None, 1])
        )

    def landing_files(self) -> list[dict]:
        csv_docs = [self.csv_body() for _ in range(6)]
        json_docs = [self.json_body() for _ in range(6)]
        csv_edge_cases = [
            None,
            "",
            "\n",
            ",".join(FEED_COLUMNS),
            "\n" + csv_docs[0],
            csv_docs[0],
            csv_docs[0],
        ]
        json_edge_cases = [
            None,
            "",
            " ",
            "[]",
            "7",
            "{}",
            '{"result": null}',
            '{"result": {"records": []}}',
        ]
        json_edge_cases += [
            json_docs[0],
            json_docs[0][:-40],
            json_docs[0] + "}",
            json_docs[0] * 2,
        ]
        files = [("csv", body) for body in csv_docs + csv_edge_cases] + [
            ("json", body) for body in json_docs + json_edge_cases
        ]
        files += [("CSV", csv_docs[0]), (None, json_docs[0]), ("xml", None)]
        return [
            {
                "file_id": file_id,
                "file_path": f"raw/{file_id}",
                "file_format": file_format,
                "received_at": self.arrival(SLOTS[0]),
                "body": body,
            }
            for file_id, (file_format, body) in enumerate(
                self.sample(files, len(files))
            )
        ]
