"""Small test tables covering edge cases, ties and boundary values.

All data is synthetic, including the corrupted lines and payloads.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from signalbox.schemas import TABLE_SCHEMAS, WIRE_KEYS
from signalbox.sources.tables import create_small_table

HUB_STATION = "ZUVARELLA CENTRALE"
COMMON_STATIONS = [HUB_STATION, HUB_STATION, "BRENNOVA", "TORVENTO ALTO"]
EDGE_CASE_STATIONS = [
    *("Zuvarella Centrale", "ZUVARELA CENTRALE", "ZUVARELA CENTRAL", "UVARELA CENTRAL"),
    *(
        "BRENNOVA ",
        "BRENOVA",
        "BRENNOVO",
        "TORVENTO  ALTO",
        "TORVENTO, ALTO",
        'TORRE "A"',
    ),
    *(
        "CALO\\'",
        "L`ORSA",
        "SANTÀ",
        "NULL",
        "NAN",
        "007",
        "--",
        "°",
        "A",
        "Ａ",
        "\U0001f686",
    ),
    *("unkown", "*", "", " "),
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        "X",
        "n.d.",
        "3.7",
        "-3.7",
        " 12 ",
        "+4",
        "007",
        "-0",
        "6.",
        ".5",
        "1e2",
        "2,5",
        "12D",
    ),
    *("NaN", "Infinity", "1e999", "2147483648", "٣", "5.5", "0x10", "\t7"),
]
EDGE_CASE_FEED_TIMESTAMPS = [
    *(
        "",
        "31/02/2024 10:00:00",
        "01/10/2024",
        "1/10/24 10:00:00",
        "01/10/2024 24:00:00",
    ),
    *(
        " 01/10/2024 10:00:00",
        "01/10/2024 10:00:60",
        "2024-10-01 10:00:00",
        "29/2/2024 0:0:0",
    ),
    *("1/1/0024 1:1:1", "5/10/0224 10:00:00", "10/10/1582 0:0:0", "1/6/9999 23:00:00"),
]
EDGE_CASE_ISO_TIMESTAMPS = [
    *("", "17/11/2024 09:13:00", "2024-11-17T09:13:00Z", "2024-02-30T09:13:00.000Z"),
    *(
        "2024-11-17T09:13:00.000Z ",
        "2031-01-01T00:00:00.000Z",
        "1969-12-31T23:59:59.999Z",
    ),
]
NOTES = [
    *(
        None,
        "",
        "Signal fault, signal FAULT at km12",
        'via "B"; à Santà',
        "ritardo\\n è già",
    ),
    "long " * 1500 + "tailword",
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(
    data_dir: Path, table_name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write a table as a single Parquet file, or add a part file if ``part`` is given."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path = Path(data_dir) / f"{table_name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def read_rows(data_dir: str | Path, table_name: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def make_run_message(
    offset: int, logged_at: datetime, dep_time: datetime, **overrides: str
) -> tuple:
    """Build a ``run_messages`` row for a default run from A to B, applying field overrides."""
    timestamp = f"{dep_time:%Y-%m-%dT%H:%M:%S}.000Z"
    defaults = dict(
        zip(
            WIRE_KEYS,
            ["RL", "1", "A", timestamp, "0", "B", timestamp, "0", "", ""],
            strict=True,
        )
    )
    event = {WIRE_KEYS[name]: value for name, value in (defaults | overrides).items()}
    return offset, logged_at, json.dumps({**event, "regione": "Zuvaria"}).encode()


def make_delay_history(spark: SparkSession, runs: list[tuple]) -> DataFrame:
    """Build a single-route ``run_history`` from ``(train, dep_delay, arr_delay)`` tuples."""
    rows = [
        (
            row_id,
            "RL",
            str(train),
            "A",
            None,
            str(dep_delay),
            "B",
            None,
            str(arr_delay),
            None,
            None,
        )
        for row_id, (train, dep_delay, arr_delay) in enumerate(runs)
    ]
    return create_small_table(spark, rows, TABLE_SCHEMAS["run_history"])


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Generate and write all eight tables with their rows in random order."""
    generator = _TestDataGenerator(seed)
    for table_name in TABLE_SCHEMAS:
        rows = getattr(generator, table_name)()
        generator.shuffle(rows)
        write_table(data_dir, table_name, rows)
    return str(data_dir)


class _TestDataGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def ids(self, count: int) -> list[int]:
        """Generate increasing IDs with a mix of consecutive values and very large gaps."""
        ids = [-(2**62)]
        while len(ids) < count:
            ids.append(ids[-1] + self.choice([1, 1, 1, 2**21, 2**43, 2**53]))
        return ids

    def station(self) -> str:
        return self.mostly(self.choice(COMMON_STATIONS), EDGE_CASE_STATIONS, 0.25)

    def train(self) -> str:
        train_number = self.choice(
            ["80003", str(self.randint(1, 9)), str(self.randint(10, 60))]
        )
        return self.mostly(
            train_number, ["007", "77A", "", " 7", "7.0", "-5", "2147483648"]
        )

    def category(self) -> str:
        return self.mostly(self.choice(["RL", "RX", "LD"]), ["", "rl", "*", "ZZ"])

    def feed_time(self, ts: datetime) -> str:
        padded = f"{ts:%d/%m/%Y %H:%M:%S}"
        unpadded = f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute}:{ts.second}"
        return self.mostly(
            self.choice([padded, padded, unpadded]), EDGE_CASE_FEED_TIMESTAMPS, 0.05
        )

    def delays(self) -> list[str]:
        dep_delay = self.choice([-1, 0, 2, 5, 6, 10, 15, 16, 25, 40])
        return [
            self.mostly(str(d), EDGE_CASE_NUMBERS)
            for d in (dep_delay, dep_delay + self.randint(-4, 6))
        ]

    def run(self, dep_time: str, arr_time: str) -> list:
        dep_delay, arr_delay = self.delays()
        measures = self.mostly(
            "", ["cancelled", " Cancelled ", "CANCELLED\t", "diverted"], 0.2
        )
        leading_fields = [
            self.category(),
            self.train(),
            self.station(),
            dep_time,
            dep_delay,
        ]
        return [
            *leading_fields,
            self.station(),
            arr_time,
            arr_delay,
            measures,
            self.mostly("", NOTES, 0.3),
        ]

    def timed_run(self, dep_time: datetime) -> list:
        return self.run(
            self.feed_time(dep_time), self.feed_time(dep_time + timedelta(minutes=45))
        )

    def run_history(self) -> list[tuple]:
        rows = []
        for row_id in self.ids(1500):
            dep_time = datetime(2024, 9, 20) + timedelta(
                minutes=self.randrange(53 * 24 * 60)
            )
            run = self.mostly(
                self.timed_run(dep_time), [list(WIRE_KEYS.values())], 0.005
            )
            if self.random() < 0.02:
                run[9] = "first line\r\nsecond line\n"
            rows.append((row_id, *(self.mostly(value, [None], 0.02) for value in run)))
        return rows

    def feed_lines(self) -> list[tuple]:
        lines, runs = [], []
        polled_at = datetime(2024, 11, 1, 3, tzinfo=UTC)
        for poll in range(45):
            polled_at += timedelta(hours=self.choice([1, 5, 14]), microseconds=600_001)
            for _ in range(6):
                lag_hours = self.mostly(self.randrange(9), [-75, -50, 47, 50, 75, 400])
                runs.append(self.timed_run(polled_at - timedelta(hours=lag_hours)))
            runs = runs[-25:]
            for run in self.sample(runs, 4):
                run[7] = self.choice(["", "3", "9"])
            snapshot_runs = [] if poll == 10 else self.choices(runs, k=len(runs))
            csv_lines = [
                _format_csv_line(self.mostly(run, [run[:9], [*run, "x"]], 0.05))
                for run in snapshot_runs
            ]
            csv_lines += self.sample(
                ["", "<html>", _format_csv_line(WIRE_KEYS.values()), "," * 9], 2
            )
            lines += [(polled_at, text) for text in csv_lines]
        ids = self.ids(len(lines))
        self.shuffle(ids)
        return [(line_id, *line) for line_id, line in zip(ids, lines, strict=True)]

    def payload(self, logged_at: datetime) -> bytes | None:
        lag_minutes = self.mostly(
            30 * self.randrange(8), [24 * 60, -24 * 60, 24 * 60 + 1, 99 * 60, 700]
        )
        departs_at = logged_at - timedelta(
            minutes=lag_minutes, milliseconds=self.mostly(0, [1, -1])
        )
        event_time = logged_at - timedelta(
            milliseconds=self.choice([80, -5, 60_000, 60_001])
        )
        dep_time, arr_time, event_time = (
            self.mostly(
                f"{ts:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z", EDGE_CASE_ISO_TIMESTAMPS, 0.05
            )
            for ts in (departs_at, departs_at + timedelta(hours=1), event_time)
        )
        event = dict(zip(WIRE_KEYS.values(), self.run(dep_time, arr_time), strict=True))
        event |= {
            "regione": self.choice(["Zuvaria", "unkown", ""]),
            "@timestamp": event_time,
        }
        key = self.choice(list(event))
        event[key] = self.mostly(
            event[key], [None, 12, 2.5, True, [1], {"numTreno": "1"}]
        )
        if self.random() < 0.05:
            event[key.upper()] = event.pop(key)
        text = json.dumps(event, ensure_ascii=self.random() < 0.5)
        malformed = [
            text[:-1],
            text[:60],
            f"[{text}]",
            text * 2,
            f"{text} x",
            "",
            "{}",
            "null",
            "7",
        ]
        return self.mostly(
            self.mostly(text, [*malformed, f" {text}\n"]).encode(), [None], 0.01
        )

    def run_messages(self) -> list[tuple]:
        rows = []
        logged_at = datetime(2024, 10, 29, tzinfo=UTC)
        for offset in self.ids(900):
            logged_at += timedelta(minutes=self.choice([0, 30, 30]))
            recent_payloads = [payload for *_, payload in rows[-30:]] or [None]
            rows.append(
                (
                    offset,
                    logged_at,
                    self.mostly(self.payload(logged_at), recent_payloads),
                )
            )
        return rows

    def indexed_runs(self) -> list[tuple]:
        rows = []
        base_times = [
            datetime(2024, 10, 26, 20, tzinfo=UTC),
            datetime(2024, 3, 30, 21, tzinfo=UTC),
        ]
        for doc_id in self.ids(1200):
            base_time = self.mostly(base_times[0], base_times) + timedelta(
                self.mostly(0, range(-27, 9), 0.3)
            )
            jitter = timedelta(seconds=self.mostly(0, [20, 59, 0.000001], 0.2))
            dep_time = base_time + timedelta(minutes=self.randrange(420)) + jitter
            duration_minutes = self.mostly(
                self.randrange(5, 40), [0, -1, -20, -70, 3000]
            )
            train = self.train()
            if rows and self.random() < 0.3:
                *_, dep_time, _, train = self.choice([rows[0], self.choice(rows)])
            dep_delay = self.choice([-1.5, 0, 1, 5, 6, 10, 12.5, 30, 30])
            arr_delay = self.mostly(
                dep_delay + self.randint(-2, 9), [None, -0.5, -40, 120, 900.25]
            )
            region = self.mostly("Zuvaria", ["Kraldonia", "unkown", "", "*"], 0.4)
            dep_fields = (self.station(), dep_delay)
            arr_fields = (
                self.station(),
                arr_delay,
                dep_delay + self.randint(-8, 8) / 4,
            )
            times = (dep_time, dep_time + timedelta(minutes=duration_minutes))
            rows.append(
                (
                    doc_id,
                    self.category(),
                    region,
                    1.0,
                    *dep_fields,
                    *arr_fields,
                    *times,
                    train,
                )
            )
        return rows

    def station_regions(self) -> list[tuple]:
        entries = [
            *(
                (HUB_STATION, "Dorzania"),
                (HUB_STATION, "Zuvaria"),
                ("BRENNOVA", "Kraldonia"),
                ("BRENNOVA", None),
            ),
            *(
                ("TORVENTO ALTO", None),
                ("TORVENTO ALTO", "Nerbasca"),
                ("TORVENTO, ALTO", "Veskia"),
            ),
            *(
                ("NULL", "NULL"),
                ("NULL", "NULL"),
                ("BRENNOVO", ""),
                ("BRENOVA", "Dorzania"),
            ),
            *(
                ("CALO\\'", 'Alta "V"'),
                ("--", "Zuvaria"),
                ("", "Kraldonia"),
                ("SANTÀ", None),
            ),
        ]
        return [
            (entry_id, *entry)
            for entry_id, entry in zip(self.ids(len(entries)), entries, strict=True)
        ]

    def delay_models(self) -> list[tuple]:
        save_dates = {2: (11, 1), 3: (11, 1), 5: (11, 7), 2**40: (11, 4)}
        return [
            (
                model_id,
                datetime(2024, *month_day, tzinfo=UTC),
                0.5,
                1e-5,
                self.random(),
                0.02,
                0,
                -0.3,
            )
            for model_id, month_day in save_dates.items()
        ]

    def model_labels(self) -> list[tuple]:
        stations = sorted({*COMMON_STATIONS, *EDGE_CASE_STATIONS})
        categories = ["RL", "RX", "", "*"]
        labels_by_field = {
            "dep_station": stations,
            "arr_station": stations,
            "category": categories,
        }
        return [
            (model_id, field, label, index)
            for model_id in (2, 3, 5, 2**40)
            for field, labels in labels_by_field.items()
            if (model_id, field) != (5, "category")
            for index, label in enumerate(self.sample(labels, len(labels) * 3 // 4))
        ]

    def saved_centres(self) -> list[tuple]:
        shared_centroid = (0.1, 0.4, 0.4, 0.2, 0.2)
        return [
            (7, *shared_centroid),
            (3, *shared_centroid),
            (2**40, 2.0, 1.5, 1.5, -0.5, 1.0),
            (-1, 900, 0, 0, 0, 0),
        ]


def _format_csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
