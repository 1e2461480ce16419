"""Test data builders. All calls, names and corrupted text are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from calltally.frames import create_literal_df
from calltally.plans.calls import current_calls
from calltally.plans.dimensions import deduplicate_org_chart
from calltally.schemas import EXPORT_HEADERS, FEEDS, column_names
from calltally.sources.feeds import stack_feeds
from calltally.sources.tables import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def night(offset: int) -> datetime:
    return datetime.combine(day(offset), time(22))


def version(call_ref: str, **fields: object) -> dict:
    """Build a staged call version, using defaults for unspecified fields."""
    defaults = {
        "agent_id_raw": "A1",
        "agent_num": 1,
        "call_date": MONDAY,
        "start_ts": datetime.combine(MONDAY, time(9)),
        "duration_sec": 100,
        "reason": "Billing",
        "resolved_flag": True,
        "load_ts": night(0),
        "source_system": "enterprise",
        "ingested_at": night(1),
    }
    return {**defaults, "call_ref": call_ref, **fields}


def make_export_row(call_ref: str | None, **fields: object) -> dict:
    """Build an export row, using well-formed strings for unspecified fields."""
    defaults = {
        "agent_id": "A1",
        "call_date": "2024-01-01",
        "start_time": "2024-01-01 09:00:00",
        "duration_sec": "100",
        "reason": "Billing",
        "resolved": "1",
        "load_timestamp": "2024-01-01 22:00:00",
    }
    return {"call_ref": call_ref, **defaults, **fields}


def add_row_numbers(rows: Iterable[dict], column: str, first: int = 1) -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, first)]


def _make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    schema = INPUT_SCHEMAS[table]
    return create_literal_df(
        spark,
        [[row.get(name) for name in column_names(schema)] for row in rows],
        schema,
    )


def staging(spark: SparkSession, *versions: dict) -> DataFrame:
    return _make_df(spark, "stg_call_raw", add_row_numbers(versions, "stg_call_raw_id"))


def calls(
    spark: SparkSession, *rows: tuple[int, int, int], **fields: object
) -> DataFrame:
    """Build a calls DataFrame from ``(agent, days after MONDAY, duration)`` tuples."""
    versions = [
        version(
            f"C{i}",
            agent_num=agent,
            call_date=day(offset),
            duration_sec=seconds,
            **fields,
        )
        for i, (agent, offset, seconds) in enumerate(rows)
    ]
    return current_calls(staging(spark, *versions))


def exports(spark: SparkSession, **feeds: Sequence[dict]) -> DataFrame:
    feed_dfs = {
        feed: _make_df(spark, f"export_{feed}", add_row_numbers(rows, "line_no"))
        for feed, rows in feeds.items()
    }
    return stack_feeds(feed_dfs)


def org_chart(
    spark: SparkSession, *assignments: tuple[int | None, str | None]
) -> DataFrame:
    """Build an org chart DataFrame from ``(agent, manager)`` tuples."""
    rows = [
        {"agent_num": agent, "agent_name": f"Agent {agent}", "manager_id": manager}
        for agent, manager in assignments
    ]
    return _make_df(spark, "org_chart", add_row_numbers(rows, "line_no"))


def agents(
    spark: SparkSession, *assignments: tuple[int | None, str | None]
) -> DataFrame:
    return deduplicate_org_chart(org_chart(spark, *assignments))


def managers(spark: SparkSession, *manager_ids: str) -> DataFrame:
    rows = [
        {"manager_id": manager, "manager_name": f"Boss {manager}", "title": "Lead"}
        for manager in manager_ids
    ]
    return _make_df(spark, "manager_reference", rows)


def csv_text(
    rows: Iterable[dict], headers: Mapping[str, str] = EXPORT_HEADERS, **dialect: object
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerows(
        [headers.values(), *([row.get(column) for column in headers] for row in rows)]
    )
    return buffer.getvalue()


def write_csv_feeds(output_dir: Path, feeds: Mapping[str, Sequence[dict]]) -> str:
    """Write feeds as CSV files, with an org chart in which agent 1 moves from manager M1 to M2."""
    contents = {feed: csv_text(feeds.get(feed, [])) for feed in FEEDS}
    contents["org_chart"] = (
        "AgentNum,AgentName,ManagerID\r\n1,Ann,M1\r\n,Vacant,M1\r\n1,Ann,M2\r\n"
    )
    contents["manager_reference"] = (
        "ManagerID,ManagerName,Title\r\nM1,Bo,Lead\r\nM2,Cy,Lead\r\n"
    )
    output_dir.mkdir()
    for name, text in contents.items():
        (output_dir / f"{name}.csv").write_text(text, newline="")
    return str(output_dir)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, INPUT_SCHEMAS[table].split(","))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written empty."""
    for table in INPUT_SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


# Covers a week spanning a year boundary, a long gap, and the spring DST transition in New York.
DATES = [
    date(2025, 12, 26) + timedelta(days=offset)
    for offset in (0, 1, 3, 5, 6, 7, 10, 66, 71, 72, 73, 75)
]
REASONS = [
    "Billing",
    "billing ",
    " Fault",
    "FAULT",
    "",
    None,
    " ",
    "\tRoaming",
    '"no", twice',
    "a\nb",
    "c:\\x",
    "📞",
]
EDGE_CASE_VALUES = {
    "call_ref": [None, "", " ", "c1", "C1 ", "C" * 20, "C" * 21, "📞" * 20],
    "agent_id": [
        None,
        "",
        "none",
        "R2-7",
        "-3",
        "A" + "0" * 25 + "4",
        "9" * 19,
        "9223372036854775807",
        "A２",
        "x" * 21,
    ],
    "call_date": [
        *(None, "", "2026", "2026-1-5", "2026-01-05\n", " 2026-01-05"),
        *("2026-02-30", "2024-02-29", "0000-01-01"),
    ],
    "start_time": [
        None,
        "2026-01-05 24:00:00",
        "2026-01-05 23:59:60",
        "2026-01-05 09:00",
        "2026-03-08 02:30:00",
    ],
    "duration_sec": [
        None,
        "",
        " +7\t",
        "12.0",
        "1e2",
        "2147483647",
        "2147483648",
        "1_0",
        "7\u00a0",
        "\x017",
        "+ 7",
    ],
    "reason": [
        "\u3000x\u00a0",
        "\u2003",
        "y" * 101,
        " " + "y" * 100 + " ",
        "line\r\nbreak",
        '"',
        "\u200bz",
    ],
    "resolved": [None, "", "-1", "2", "-0", " 0\n", "true", "Y", "1.0"],
    "load_timestamp": [
        None,
        "2026-01-05",
        "2026-01-05T22:00:00",
        "########",
        "2026-01-05 22:00:00.5",
    ],
}


def generate_edge_case_tables(
    seed: int = 1, faulty: bool = False
) -> dict[str, list[dict]]:
    """Generate a small copy of every input table, with skewed call, agent and team keys, ties, nulls and malformed text."""
    rng = random.Random(seed)
    durations = [
        60,
        61,
        62,
        64,
        90,
        91,
        300,
        2**31 - 1,
        *([0, -45, -(2**31)] if faulty else []),
    ]

    def random_version(call_count: int) -> dict:
        call_date = rng.choice(DATES)
        midnight = datetime.combine(call_date, time())
        exported_at = datetime.combine(rng.choice(DATES), time(2, 30))
        return version(
            "C0" if rng.random() < 0.2 else f"C{rng.randrange(call_count)}",
            agent_num=rng.choice([None, 1, 1, 1, 1, 1, *range(2, 12)]),
            call_date=call_date,
            start_ts=midnight
            + timedelta(hours=rng.choice([2, 25]), seconds=rng.randrange(80) / 4),
            duration_sec=rng.choice(durations),
            reason=rng.choice(REASONS),
            resolved_flag=rng.random() < 0.7,
            load_ts=exported_at
            + timedelta(
                days=rng.choice([0, 0, 30]), microseconds=rng.choice([0, 0, 0, 1])
            ),
            source_system=rng.choice([*FEEDS, "enterprise", "Enterprise"]),
            ingested_at=rng.choice([exported_at, midnight])
            + timedelta(hours=rng.choice([-1, 24, 25, 47, 48])),
        )

    def random_export_row() -> dict:
        typed_row = random_version(call_count=420)
        row = make_export_row(
            typed_row["call_ref"],
            agent_id=rng.choice(["A{}", "{}", "AGT-{}", "A000{}"]).format(
                rng.randrange(1, 15)
            ),
            call_date=str(typed_row["call_date"]),
            start_time=f"{typed_row['start_ts']:%F %T}",
            duration_sec=str(typed_row["duration_sec"]),
            reason=typed_row["reason"],
            resolved=str(int(typed_row["resolved_flag"])),
            load_timestamp=f"{typed_row['load_ts']:%F %T}",
        )
        return row | {
            field: rng.choice(values)
            for field, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.06
        }

    def random_feed() -> list[dict]:
        edge_values = [
            (field, value)
            for field, values in EDGE_CASE_VALUES.items()
            for value in values
        ]
        edge_rows = [
            make_export_row(f"X{n}") | {field: value}
            for n, (field, value) in enumerate(edge_values)
        ]
        return assign_random_ids(
            [
                *edge_rows,
                dict(EXPORT_HEADERS),
                {},
                *(random_export_row() for _ in range(120)),
            ],
            "line_no",
        )

    def random_org_chart(agent_nums: Sequence[int | None]) -> list[dict]:
        names = ["Ann", "Ann", " Bo ", None, "", "é" * 101]
        manager_ids = ["M1", "M1", "M1", "M2", "M3", "m1", "", None]
        assignments = [
            {
                "agent_num": agent,
                "agent_name": rng.choice(names),
                "manager_id": rng.choice(manager_ids),
            }
            for agent in agent_nums
        ]
        return assign_random_ids(assignments, "line_no")

    def random_site_file(file_index: int) -> dict:
        columns = rng.sample(
            [*EXPORT_HEADERS.items(), ("extra", "Extra")],
            8 if file_index % 4 == 0 else 9,
        )
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        rows = [random_export_row() for _ in range(rng.randrange(30))]
        text = csv_text(
            rows, dict(columns), lineterminator=line_ending, quoting=quoting
        )
        text = rng.choice(["", "\ufeff", line_ending]) + text
        text += rng.choice(
            ["", line_ending, "short,record", '""' + line_ending, "," * 12]
        )
        return {
            "file_name": f"{rng.choice('aZé')}{file_index}.csv",
            "site_name": f"site{file_index % 3}",
            "csv_text": text,
        }

    def assign_random_ids(rows: list[dict], column: str) -> list[dict]:
        ids = rng.sample(range(-(2**40), 2**40), len(rows))
        return [row | {column: row_id} for row, row_id in zip(rows, ids)]

    versions = [random_version(call_count=350) for _ in range(800)]
    files = [random_site_file(file_index) for file_index in range(14)]
    empty_files = {
        "null.csv": None,
        "empty.csv": "",
        "blank.csv": "\ufeff\r\n\n",
        "header.csv": csv_text([]),
    }
    files += [
        {"file_name": name, "site_name": "site0", "csv_text": text}
        for name, text in empty_files.items()
    ]
    manager_rows = [
        ("M1", "Cy", "Lead"),
        ("M2", "Cy", "Lead"),
        ("M3", "", "t" * 51),
        ("M" * 11, "Di", "Director"),
    ]
    return {
        "stg_call_raw": assign_random_ids(versions + versions[:40], "stg_call_raw_id"),
        **{f"export_{feed}": random_feed() for feed in FEEDS},
        "site_export_files": files + files[::5],
        "org_chart": random_org_chart([None, None, *range(1, 10), *range(1, 5), 20]),
        "org_chart_refresh": random_org_chart([None, 1, 2, 2, 3, 4, 5, 10, 21]),
        "manager_reference": [
            dict(zip(("manager_id", "manager_name", "title"), row))
            for row in manager_rows
        ],
    }
