"""A small edge-case dataset for tests. All data, including the corrupted text, is synthetic.

It covers points at the poles and on both sides of the antimeridian, a dense cluster, a hot location
with a third of the rows, pre-epoch and fractional-second timestamps, frequent ties, and malformed
file names, response bodies, CSV files and pins.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airlattice.sources.dataset import TABLE_SCHEMAS
from tests.support import to_arrow_table, at

HOUR = timedelta(hours=1)
HOT_POINT = (10.0, 20.0)
POINTS = [
    HOT_POINT,
    *(
        (10 + 0.009 * row, 20.004 + 0.009 * column)
        for row in range(5)
        for column in range(3)
    ),
    *((10.001 + 0.00013 * n, 20.002 + 0.00007 * (n * n % 11)) for n in range(14)),
    (10.0180004, 20.0040001),
    (10.018, 20.004),
    (90.0, 180.0),
    (89.995, -20.0),
    (89.994, 140.0),
    (-90.0, -180.0),
    (-89.99, 3.0),
    (-16.0, 179.996),
    (-16.0, -179.997),
    (-16.004, 180.0),
    (0.0, 0.0),
    (-0.004, 0.004),
    (45.0, -90.0),
]
REQUEST_PERIODS = [
    (at("2024-03-25 23:59:59"), at("2024-03-31 23:59:59")),
    *(
        (at(f"2024-02-{day:02d}"), at(f"2024-02-{min(day + 6, 29):02d} 23:59:59"))
        for day in range(1, 30, 7)
    ),
]
CODES = ["uAQI"] * 30 + ["uaqi", "local", "", None]
CATEGORIES = ["Fresh"] * 6 + [
    "fresh",
    "Fresh ",
    "",
    None,
    "Café",
    "Café",
    "\U0001f32b",
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30T00:00:00Z",
    "2024-02-03T24:00:00Z",
    "2024-02-03T10:00:60Z",
    "2024-02-03 10:00:00Z",
    "2024-02-03T10:00:00",
    " 2024-02-03T10:00:00Z",
    "2024-02-03T10:00:00Z\n",
    "2024-02-03T10:00:00.1234567Z",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "NaN",
    "72.5",
    "72.0",
    " 7 ",
    "4e1",
    "+3",
    "-1",
    "999",
    "7 2",
    "\t5",
    "1d",
]
BAD_BODIES = [
    None,
    "",
    "{}",
    "null",
    "7",
    "[]",
    "<html></html>",
    '{"hoursInfo": null}',
    '{"hoursInfo": "pending"}',
    '{"hoursInfo": {}}',
    '{"hoursInfo": [null]}',
    '{"hoursInfo": [{"dateTime": "2024-02-02T00:00:00Z", "indexes": [{"aqi": 1}]}, 3]}',
    '{"hoursInfo": [{"dateTime": "2024-02-02T00:00:00Z", "indexes": [{"aqi": 1}, null]}]}',
    '{"hoursInfo": [{"dateTime": "2024-02-02T00:00:00Z", "indexes": {"aqi": 1}}]}',
    "{'hoursInfo': []}",
]
CSV_FILES = [
    "",
    "latitude,longitude",
    "lat,lon\n1,2\n",
    "Latitude,longitude\n1,2\n",
    '﻿"longitude",name,latitude\r\n20.0,"a,\r\n""b""",10\r\n\r\n 20.004 ,,"10.018"\r\n7\r\n',
    "\n\nlatitude,latitude,longitude\n1,2,3\n,,\nNaN,0,Infinity\n91,0,1\n.5,0,5.\n1e1,0,2E1,extra",
    'name,latitude,longitude\n"'
    + "long, long\n" * 3000
    + '",10.0000004,20\n \nlast,-0.004,0.004',
]
BAD_PINS = [
    None,
    "",
    ",",
    "1",
    "1,2,3",
    "a,b",
    "NaN,0",
    "(10,20)",
    "91,0",
    "0,-181",
    "1e999,0",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write all eight tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    tables = {
        "locations": _make_locations(),
        "location_files": [
            (f"{n}.csv", csv, at("2024-04-01")) for n, csv in enumerate(CSV_FILES)
        ],
        "readings": _readings(rng),
        "raw_archive": _make_raw_archive(rng),
        "service_replies": _make_service_replies(rng),
        "staged_records": _make_staged_records(rng),
        "map_pins": _make_map_pins(rng),
        "job_runs": _make_job_runs(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        _write(output_dir, name, to_arrow_table(rows, TABLE_SCHEMAS[name]))
    return str(output_dir)


def write_empty_dataset(output_dir: Path) -> str:
    """Write all eight tables with no rows to ``output_dir`` and return its path."""
    for name, schema in TABLE_SCHEMAS.items():
        _write(output_dir, name, to_arrow_table([], schema))
    return str(output_dir)


def _write(output_dir: Path, name: str, table: pa.Table) -> None:
    table_dir = output_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    midpoint = table.num_rows // 2
    pq.write_table(table.slice(0, midpoint), table_dir / "a.parquet")
    pq.write_table(table.slice(midpoint), table_dir / "b.parquet")


def _make_locations() -> list[tuple]:
    unmeasured_points = [(10.045 + 0.012 * step, 20.004) for step in range(4)] + [
        (50.0, 50.0)
    ]
    invalid_points = [(None, 1.0), (1.0, None), (330.1, 20.0)]
    points = POINTS[:-1] + [HOT_POINT] * 9 + unmeasured_points + invalid_points
    return [(3 * position, *point, None) for position, point in enumerate(points)]


def _readings(rng: random.Random) -> list[tuple]:
    time_ranges = [
        ("2024-01-26", 330),
        ("2024-02-20", 150),
        ("2024-03-26", 110),
        ("1969-12-30", 60),
    ]
    rows = []
    for point_idx, point in enumerate(dict.fromkeys(POINTS)):
        baseline_aqi = rng.choice([35, 48, 60, 78]) if abs(point[1]) < 100 else 88
        for start, hours in time_ranges[: 1 + point_idx % 5]:
            value = baseline_aqi
            for hour in range(rng.choice([hours, hours, hours, 99, 100, 5])):
                if hour % 90 > 14:
                    value = min(
                        max(round((value + baseline_aqi) / 2 + rng.gauss(0, 6)), 0), 100
                    )
                if rng.random() < 0.04 or 200 <= hour < 200 + point_idx % 9:
                    continue
                time = at(start) + hour * HOUR
                aqi = rng.choice([value] * 40 + [None, None, -1, 999, 0])
                rows.append(
                    (*point, time, aqi, rng.choice(CODES), rng.choice(CATEGORIES))
                )
                if rng.random() < 0.05:
                    offset_s = rng.choice([0, 1800, 3599, 3599.5])
                    aqi = rng.choice([None, value + 1])
                    rows.append(
                        (*point, time + timedelta(seconds=offset_s), aqi, "uAQI", None)
                    )
    for longitude in (1.0, 1.001, 1.002):
        rows += [
            (5.0, longitude, at("2024-02-08") + n * HOUR, 90, "uAQI", "")
            for n in range(149)
        ]
    rows += [(50.0, 50.0, at("2024-02-07 23:59:59.5"), None, None, None)] * 150
    rows += [(50.0, 50.0, at("2024-02-29 23:59:59"), None, None, None)] * 150
    hot_key_rows = [row for row in rows if row[:2] == HOT_POINT]
    return rows + hot_key_rows * (len(rows) // 2 // len(hot_key_rows))


def _make_timestamp_string(rng: random.Random, time: datetime) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(BAD_TIMES)
    tz = rng.choice([UTC] * 8 + [timezone(-3 * HOUR), timezone(5.5 * HOUR)])
    precision = rng.choice(["auto"] * 8 + ["milliseconds", "microseconds"])
    return time.astimezone(tz).isoformat(timespec=precision).replace("+00:00", "Z")


def _make_response_body(rng: random.Random, start: datetime, hours: int) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(BAD_BODIES)
    entries = []
    for hour in [*range(hours), 0, -1]:
        aqi = rng.randrange(30, 95)
        choices = [
            {"code": "uAQI", "aqi": aqi, "category": rng.choice(CATEGORIES)},
            {
                "code": "local",
                "aqi": 300 - 3 * aqi + rng.randrange(9),
                "more": {"a": [True, [1]]},
            },
            {
                "code": rng.choice(CODES[-5:]),
                "aqi": rng.choice([*EDGE_CASE_VALUES, 72.0, 72.5]),
            },
            {"code": "flat", "aqi": 1},
            {},
        ]
        indexes = rng.choices(
            choices, [8, 4, 2, 1, 1], k=rng.choice([0] + [1, 2, 3] * 20)
        )
        entries.append(
            {
                "dateTime": _make_timestamp_string(rng, start + hour * HOUR),
                "indexes": indexes,
            }
        )
    entries += [{}, {"dateTime": "2024-02-02T00:00:00Z", "indexes": None}]
    body = json.dumps({"hoursInfo": entries}, indent=rng.choice([None, 1]))
    malformed = [
        body[:-9],
        f"[{body}]",
        f"{body} junk",
        body + body,
        f"{body},{body}",
        f"{body}]",
    ]
    return rng.choice(malformed) if rng.random() < 0.1 else body


def _make_raw_archive(rng: random.Random) -> list[tuple]:
    paths = [
        f"raw_responses/{folder}/{latitude}_{longitude}.json"
        for latitude, longitude in dict.fromkeys(POINTS[::2])
        for folder in ("2024-02-01T00-00-00Z", "2024-02-01T00-00-00Z/again", "a_b")
    ]
    filenames = [
        "1_2.JSON",
        "1_2.json.tmp",
        "1_2_3.json",
        "a_b.json",
        "NaN_1.json",
        "1_2 .json",
    ]
    filenames += ["x1_2.json", "1_2.json\n", "10.000_+2e1.json", ".5_5..json"]
    paths += [f"raw_responses/{name}" for name in filenames] + [
        "old/raw_responses/1_2.json"
    ]
    rows = [
        (
            path,
            _make_response_body(rng, at("2024-02-08") + rng.randrange(9) * HOUR, 30),
            at("2024-03-01"),
        )
        for path in paths
    ]
    rows += [
        (f"raw_responses/{n}_0.json", b, at("2024-03-01"))
        for n, b in enumerate(BAD_BODIES)
    ]
    return [(path, body, time + rng.randrange(4) * HOUR) for path, body, time in rows]


def _make_service_replies(rng: random.Random) -> list[tuple]:
    status_sequences = [[200]] * 8 + [
        [],
        [429, 200],
        [200, 200],
        [500, 200],
        [None, 200],
        [503, 504],
    ]
    status_sequences += [[429] * retries + [200] for retries in (4, 5, 9, 10)]
    rows = []
    for point in dict.fromkeys(
        POINTS[::3] + [(round(a, 5), round(b, 5)) for a, b in POINTS[::3]]
    ):
        for start, end in REQUEST_PERIODS:
            for status in rng.choice(status_sequences):
                hours = rng.choice([6, 6, 172])
                start_hour = start.replace(minute=0, second=0)
                body = (
                    _make_response_body(rng, start_hour, hours)
                    if status == 200
                    else rng.choice([None, "busy"])
                )
                replied_at = at("2024-04-02 11:50") + timedelta(
                    minutes=2.5 * rng.randrange(9)
                )
                latency = rng.choice([None, 5, 80, 3000])
                rows.append(
                    (len(rows), *point, start, end, status, body, latency, replied_at)
                )
    return rows


def _make_staged_records(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in (1, 2, 19, 99):
        for point in [
            HOT_POINT,
            (50.0, 50.0),
            (None, 1.0),
            (7.0, 7.0),
            *rng.sample(POINTS, 3),
        ]:
            start = at(rng.choice(["2024-01-28", "2024-02-01", "2024-02-23"]))
            for hour in range(200):
                time = (
                    start
                    + hour * HOUR
                    + timedelta(seconds=rng.choice([0] * 30 + [0.5, 3599]))
                )
                aqi = rng.choice([str(rng.randrange(40, 99))] * 60 + EDGE_CASE_VALUES)
                received_at = at("2024-02-05") + rng.randrange(6) * 100 * HOUR
                labels = (rng.choice(CODES), rng.choice(CATEGORIES))
                rows.append(
                    (
                        run_id,
                        *point,
                        _make_timestamp_string(rng, time),
                        aqi,
                        *labels,
                        received_at,
                    )
                )
    return (
        rows + rows[:300] + [(3, None, None, None, None, None, None, at("2024-02-05"))]
    )


def _make_map_pins(rng: random.Random) -> list[tuple]:
    formats = ["{}, {}", "{},{}", " {}° , \t{} near the steps", "{:e},{:+f}"]
    texts = BAD_PINS + ["90,180", "-90,0", "10.,2e1x", "１,1", "1,−1", "10e,20e+"]
    for latitude, longitude in POINTS * 3 + [HOT_POINT] * 60 + [(5.0, 1.0005)]:
        jitter = rng.choice([0, 0.002, 0.02, 0.05])
        coords = (
            round(value + rng.uniform(-jitter, jitter), 6)
            for value in (latitude, longitude)
        )
        texts.append(rng.choice(formats).format(*coords))
    labels = [None, "All Time", "2024-02 (February)", "1969-12 (December)", "all time"]
    return [
        (
            pin_id,
            text,
            rng.choice(labels),
            rng.choice([None, 1, 7, 50, 100]),
            at(rng.choice(["2024-01-31", "1969-12-31"])) + rng.randrange(96) * HOUR / 2,
        )
        for pin_id, text in enumerate(texts)
    ]


def _make_job_runs() -> list[tuple]:
    months = [
        "2024-02",
        "2024-2",
        "2023-02",
        "1969-12",
        "2024-13",
        "2024-0",
        "24-01",
        "2024-01 ",
    ]
    weekly_runs = [
        ("2024-03-31 23:30", None, None),
        ("2027-01-01", 1, 7),
        ("2024-05-31", 3, 1),
    ]
    return [
        *(
            (n, "weekly", at(as_of), None, *rest)
            for n, (as_of, *rest) in enumerate(weekly_runs)
        ),
        *(
            (n, "backfill", at("2024-04-01"), text, None, None)
            for n, text in enumerate(months, 3)
        ),
        (20, "Weekly", at("2024-04-01"), "2024-03", None, None),
        (21, "backfill", at("2024-04-01"), None, None, None),
    ]
