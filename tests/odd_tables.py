"""Small edge-case tables with nulls, duplicates, skewed keys and invalid values.

All flights and malformed text below are synthetic test data.
"""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from delaylab.reporting import result_table
from delaylab.schema import (
    CATEGORICAL_PREDICTORS,
    FIELD_NAMES,
    FIELDS,
    HEADER,
    TEXT_NUMERIC_TYPES,
)
from delaylab.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CODES = (
    "",
    " ",
    "hub",
    "HUB ",
    "NA",
    "null",
    "A>B",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f6eb",
)
EDGE_CASE_VALUES = {
    "flight_year": (0, -1, 10_000),
    "flight_month": (0, 13, -3),
    "day_of_month": (0, 31, 32),
    "day_of_week": (0, 8),
    "dep_time": (0, 575, 2400, 2530, -50, 2**31 - 1),
    "crs_dep_time": (0, 2400, -(2**31)),
    "crs_arr_time": (0, 1260),
    "crs_elapsed_time": (0, -25, 1435),
    "arr_delay": (math.nan, -0.0, 12.5),
    "dep_delay": (math.nan, -0.0, 0.5, 1440.0),
    "distance": (math.nan, 0.0, -0.0),
    "cancelled": (1, 1, 2, -1),
    "cancellation_code": ("A", "b", "Z", ""),
    "tail_num": ("\u00d8" * 600, ""),
    **dict.fromkeys(CATEGORICAL_PREDICTORS, EDGE_CASE_CODES),
}
EDGE_CASE_NUMBER_STRINGS = (
    *(
        "NA",
        "na",
        "",
        " ",
        "?",
        "5 min",
        "7:45",
        "12.7",
        "-12.7",
        "+5",
        "00012",
        " 8 ",
        "\t8",
        "1e2",
        "5.",
        ".5",
        ".",
    ),
    *(
        "-",
        "1d",
        "2f",
        "0x1F",
        "1_000",
        "\u0663",
        "NaN",
        "nan",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    "99999999999",
)
FILE_NAMES = (
    "1987.csv",
    "88 a+b.csv",
    "50%.csv",
    "_hidden.csv",
    ".dot",
    "a/b=c:d*.csv",
    "\u00e9t\u00e9.csv.gz",
)


def make_flight(rng: random.Random) -> dict:
    """Generate a realistic flight. About a third share one date, flight number and route to create key skew."""
    day = date(rng.choice((1987, 1988, 2007)), rng.randint(1, 12), rng.randint(1, 4))
    carrier, flight_num, origin, dest = (
        rng.choice(("XA", "XB", "XC (1)")),
        rng.randint(1, 9),
        *rng.sample("ABCDEFG", 2),
    )
    if rng.random() < 1 / 3:
        day = date(2007, 7, 1)
        carrier = "XA"
        flight_num = 1
        origin = "HUB"
        dest = "A"
    scheduled_dep = rng.randrange(1440)
    duration = int(rng.lognormvariate(4.5, 0.5))
    delay = int(rng.expovariate(1 / 25)) - 8

    def to_hhmm(minutes: int) -> int:
        return minutes % 1440 // 60 * 100 + minutes % 60 or 2400

    return {
        **dict.fromkeys(FIELD_NAMES),
        "flight_year": day.year,
        "flight_month": day.month,
        "day_of_month": day.day,
        "day_of_week": day.isoweekday(),
        "dep_time": to_hhmm(scheduled_dep + delay),
        "crs_dep_time": to_hhmm(scheduled_dep),
        "arr_time": to_hhmm(scheduled_dep + delay + duration),
        "crs_arr_time": to_hhmm(scheduled_dep + duration),
        "unique_carrier": carrier,
        "flight_num": flight_num,
        "tail_num": f"T{rng.randrange(40)}" if day.year > 1995 else None,
        "crs_elapsed_time": duration,
        "arr_delay": float(delay + rng.randint(-6, 6)),
        "dep_delay": float(delay),
        "origin": origin,
        "dest": dest,
        "distance": duration * 7.0,
        "taxi_out": rng.randint(5, 30) if day.year > 1995 else None,
        "cancelled": int(rng.random() < 0.05),
        "cancellation_code": rng.choice("ABCD") if day.year > 2003 else None,
        "diverted": 0,
    }


def make_valid_flights(n: int) -> list[dict]:
    """Generate ``n`` non-cancelled flights with sequential IDs and no missing model inputs."""
    rng = random.Random(n)
    return [
        make_flight(rng) | {"flight_id": flight_id, "cancelled": 0}
        for flight_id in range(n)
    ]


def make_edge_case_flight(rng: random.Random) -> dict:
    row = make_flight(rng)
    for name in FIELD_NAMES:
        if rng.random() < 0.04:
            row[name] = rng.choice((None, *EDGE_CASE_VALUES.get(name, ())))
    return row


def format_value(value) -> str:
    if value is None:
        return "NA"
    return f"{value:g}" if isinstance(value, float) else str(value)


def as_line(row: dict) -> str:
    return ",".join(format_value(row[name]) for name in FIELD_NAMES)


def dictionary() -> list[dict]:
    rules = {
        "flight_month": {"min_value": 1, "max_value": 12},
        "dep_time": {"min_value": 1, "max_value": 2400},
        "flight_num": {"max_value": 8.5, "allowed_codes": ["1"]},
        "distance": {"min_value": 1, "max_value": 2000},
        "origin": {"min_value": 0},
        "tail_num": {"allowed_codes": []},
        "cancellation_code": {"allowed_codes": list("ABCD")},
    }
    return [
        {
            "column_name": name,
            "field_no": field_no,
            "header_name": header,
            "data_type": dtype,
            "meaning": name,
        }
        | rules.get(name, {})
        for field_no, (name, header, dtype) in reversed(
            list(enumerate(FIELDS, start=1))
        )
    ]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = [make_edge_case_flight(rng) for _ in range(900)]
    history += [
        *rng.choices(history, k=40),
        dict.fromkeys(FIELD_NAMES),
        dict.fromkeys(FIELD_NAMES) | {"cancelled": 0},
    ]
    history += [
        make_flight(rng)
        | dict.fromkeys(CATEGORICAL_PREDICTORS, code)
        | {"cancelled": 0}
        for code in EDGE_CASE_CODES
    ]
    history += [make_flight(rng) | {"flight_year": 1999, "cancelled": 1}]
    departures = _make_departures(rng)
    return {
        "flights": [{"flight_id": 7 * i - 100, **row} for i, row in enumerate(history)],
        "year_extract": _make_year_extract(rng),
        "flight_lines": _make_flight_lines(rng),
        "departures": departures + rng.choices(departures, k=30) + departures[:1] * 150,
        "arrivals": _make_arrivals(rng, departures),
        "flight_fields": dictionary(),
    }


def without_extreme_delays(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Drop rows with injected delays of a day or more, which would dominate any accuracy metric."""
    extreme_delays = {
        1440.0,
        *(text for text in EDGE_CASE_NUMBER_STRINGS if len(text) >= 10),
    }
    return {
        name: [
            row
            for row in rows
            if extreme_delays.isdisjoint((row.get("arr_delay"), row.get("dep_delay")))
        ]
        for name, rows in tables.items()
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(name)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_csv(path: Path, flights: list[dict], damaged: Sequence[str] = ()) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([HEADER, *map(as_line, flights), *damaged, ""]), encoding="utf-8"
    )
    return str(path)


def make_table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named table."""
    return result_table(spark, rows, SCHEMAS[table_name])


def arrow_schema(table_name: str) -> pa.Schema:
    return pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )


def _make_year_extract(rng: random.Random) -> list[dict]:
    string_columns = [
        field.name
        for field in arrow_schema("year_extract")
        if field.type == pa.string()
    ]
    rows = []
    for record_id in range(500):
        row = make_edge_case_flight(rng) | {
            "record_id": record_id,
            "flight_year": 1987,
            "tail_num": None,
            "taxi_out": None,
        }
        rows.append(
            row
            | {
                name: format_value(row[name])
                for name in string_columns
                if name not in CATEGORICAL_PREDICTORS
            }
        )
    edge_cases = [
        (name, text)
        for name in TEXT_NUMERIC_TYPES
        for text in (None, *EDGE_CASE_NUMBER_STRINGS)
    ]
    for row, (name, text) in zip(rows, edge_cases):
        row[name] = text
    return rows


def _make_flight_lines(rng: random.Random) -> list[dict]:
    valid_line = as_line(make_flight(rng))
    malformed = [
        "",
        "   ",
        "\t",
        HEADER,
        valid_line[:40],
        valid_line + ",",
        valid_line * 300,
        "," * 28,
        '"' + valid_line,
        "#" + valid_line,
    ]
    malformed += [
        as_line(make_flight(rng) | {"tail_num": text})
        for text in ('"T1', 'T"1"', "T\\", " T1 ", "na", "T\x00")
    ]
    malformed += [
        as_line(make_flight(rng) | {name: text})
        for name in ("dep_time", "distance")
        for text in EDGE_CASE_NUMBER_STRINGS
    ]
    files = {
        name: [as_line(make_edge_case_flight(rng)) for _ in range(40)]
        + [valid_line] * 2
        for name in FILE_NAMES
    }
    for i, line in enumerate(malformed):
        files[FILE_NAMES[i % 3]].insert(rng.randrange(40), line)
    files = {name: [HEADER, *lines] for name, lines in files.items()}
    files |= {
        "upload.csv._COPYING_": [HEADER, valid_line],
        "only_header.csv": [HEADER],
        "short_first.csv": [HEADER, "1987,1", valid_line, valid_line[:60], valid_line],
        "no_header.csv": [valid_line, valid_line, as_line(make_flight(rng))],
        "blank_first.csv": ["", HEADER, valid_line],
        "lower_header.csv": [HEADER.lower(), valid_line],
        "notes.csv": [
            "Topic,,Topic, Size ",
            "fog,1,NA,9223372036854775807",
            "rain,2.5,NA,-9223372036854775808,x",
        ],
        "wide.csv": ["Size", "9223372036854775808"],
    }
    rows = [
        {"file_name": name, "line_no": 3 * i - 4, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_departures(rng: random.Random) -> list[dict]:
    rows = []
    for leg_id in range(300):
        hours = rng.choice((24 * rng.randrange(12), rng.uniform(0, 300)))
        event_at = datetime(2008, 2, 25, tzinfo=timezone.utc) + timedelta(hours=hours)
        sent_at = event_at + timedelta(days=rng.choice((0, 0, 0, 20)), seconds=30)
        rows.append(
            make_edge_case_flight(rng)
            | {"leg_id": leg_id, "event_at": event_at, "sent_at": sent_at}
        )
    pre_epoch_event = {
        "leg_id": -1,
        "event_at": datetime(1969, 12, 31, 23, 59, 59, 500, timezone.utc),
        "sent_at": sent_at,
    }
    return [*rows, make_flight(rng) | pre_epoch_event | {"cancelled": 0}]


def _make_arrivals(rng: random.Random, departures: list[dict]) -> list[dict]:
    rows = []
    unmatched_leg = departures[5] | {"leg_id": 9_999}
    for leg in [
        *departures[10:],
        *rng.choices(departures, k=60),
        *departures[20:21] * 100,
        unmatched_leg,
    ]:
        event_at = leg["event_at"] + timedelta(
            seconds=rng.choice((0, -1, 86_400, 86_401, *[7_200] * 8))
        )
        sent_at = leg["sent_at"] + timedelta(days=rng.choice((0, 0, -20, 20)))
        delay = rng.choice(
            (None, math.nan, *(float(rng.randint(-20, 90)) for _ in range(10)))
        )
        rows.append(
            {
                "leg_id": leg["leg_id"],
                "event_at": event_at,
                "sent_at": sent_at,
                "arr_delay": delay,
            }
        )
    rows = [
        {"report_id": report_id, **row}
        for report_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return rows + rng.choices(rows, k=40)
