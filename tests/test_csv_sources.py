"""Tests for CSV reading and writing, checked against Python's csv module. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import random
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltally.errors import InputLayoutError
from calltally.frames import create_literal_df
from calltally.schemas import EXPORT_HEADERS
from calltally.sources import csv_files, csv_records, site_files
from calltally.sources.site_folder import read_site_folder
from calltally.sources.tables import INPUT_SCHEMAS
from tests.comparing import assert_same_rows, physical_plan
from tests.made_up import csv_text, make_export_row, write_csv_feeds

EDGE_CASE_VALUES = [
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "two\r\nlines",
    " padded ",
    "back\\",
    '\\"',
    "#1",
    "📞",
]


def make_files_df(spark, files):
    return create_literal_df(spark, files, INPUT_SCHEMAS["site_export_files"])


def parse_csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def read_with_python(files) -> list[tuple]:
    rows = []
    for name, site, text in set(files):
        records = parse_csv_records((text or "").removeprefix("\ufeff"))
        if records and set(EXPORT_HEADERS.values()) <= set(records[0]):
            for record_no, record in enumerate(records[1:], 1):
                fields = dict(zip(records[0], record))
                rows.append(
                    (
                        name,
                        site,
                        record_no,
                        *[
                            fields.get(header) or None
                            for header in EXPORT_HEADERS.values()
                        ],
                    )
                )
    return rows


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def generate_mixed_dialect_csv(rng: random.Random, num_records: int) -> str:
    """Generate CSV text with a random column order, varying line endings and quoting per record."""
    headers = rng.sample(list(EXPORT_HEADERS.values()), len(EXPORT_HEADERS))
    values = [*EDGE_CASE_VALUES, "", "plain", "\n\n", '",\n"', "long\n" * 40]
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff"]) + rng.choice(["", "\r\n", "\n" * 300]))
    for record in [
        headers,
        *(rng.choices(values, k=rng.randint(2, 9)) for _ in range(num_records)),
    ]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line = io.StringIO(newline="")
        csv.writer(line, quoting=quoting).writerow(record)
        buffer.write(
            line.getvalue()[:-2]
            + rng.choice(["\n", "\r\n", "\r\n\r\n", ',a 5" disk\n'])
        )
    return buffer.getvalue().removesuffix(rng.choice(["", "\n"]))


def call_refs_in_read_order(df) -> list[str]:
    rows = df.select("line_no", "call_ref").collect()
    assert len({row.line_no for row in rows}) == len(rows)
    return [row.call_ref for row in sorted(rows)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_feed_maps_columns_by_header_and_preserves_text(
    spark, tmp_path, line_end, quoting
):
    rows = [make_export_row(text, reason=text) for text in [*EDGE_CASE_VALUES, None]]
    headers = {"extra": "Extra", **dict(reversed(EXPORT_HEADERS.items()))}
    text = (
        csv_text(rows, headers, lineterminator=line_end, quoting=quoting)
        + f"{line_end}x,short{line_end}"
    )
    rows.append(dict.fromkeys(EXPORT_HEADERS) | {"load_timestamp": "short"})
    (tmp_path / "a feed.csv").write_bytes(text.encode("utf-8-sig"))
    feed_df = csv_files.read_feed(spark, str(tmp_path / "a feed.csv"))
    assert [
        row.asDict() for row in feed_df.orderBy("line_no").drop("line_no").collect()
    ] == rows


def test_line_numbers_are_ordered_by_file_name_and_position(spark, tmp_path):
    session = session_with_split_size(spark, 4000)
    refs_by_file = {
        "a.csv": range(5),
        "b 1.csv": range(5, 400),
        "c%.csv": range(400, 420),
    }
    for name, refs in refs_by_file.items():
        (tmp_path / name).write_text(
            csv_text([make_export_row(str(ref)) for ref in refs]), newline=""
        )
    feed_df = csv_files.read_feed(session, str(tmp_path))
    assert call_refs_in_read_order(feed_df) == [str(ref) for ref in range(420)]


def test_missing_column_or_input_raises_layout_error(spark, tmp_path):
    (tmp_path / "old_enterprise_calls.csv").write_text("CallRef,AgentID\nC1,A1\n")
    with pytest.raises(InputLayoutError, match="CallDate"):
        csv_files.read_exports(spark, str(tmp_path), ["enterprise"])
    with pytest.raises(InputLayoutError, match="north_east"):
        csv_files.read_exports(spark, str(tmp_path), ["north_east"])


def test_read_feed_resolves_headers_and_line_endings_per_file(spark, tmp_path):
    rows = [make_export_row(f"C{i}") for i in range(4)]
    (tmp_path / "a.csv").write_bytes(
        csv_text(rows[:2]).replace("\r\n", "\n", 1).encode()
    )
    (tmp_path / "b.csv").write_text(
        csv_text(rows[2:], dict(reversed(EXPORT_HEADERS.items())), lineterminator="\n")
    )
    feed_df = csv_files.read_feed(spark, str(tmp_path))
    assert [
        row.asDict() for row in feed_df.orderBy("line_no").drop("line_no").collect()
    ] == rows
    (tmp_path / "c.csv").write_text(csv_text(rows).replace("Reason", "Why"))
    with pytest.raises(InputLayoutError, match="c.csv lacks the columns Reason"):
        csv_files.read_feed(spark, str(tmp_path))


@pytest.mark.parametrize(("split_bytes", "lines_per_chunk"), [(150, 1000), (3000, 2.6)])
def test_mixed_dialect_files_split_across_partitions_match_python_csv(
    spark, tmp_path, monkeypatch, split_bytes, lines_per_chunk
):
    monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", lines_per_chunk)
    rng = random.Random(split_bytes)
    session = session_with_split_size(spark, split_bytes)
    files = [
        (f"{site}.csv", str(site), generate_mixed_dialect_csv(rng, num_records))
        for site, num_records in enumerate([60, 5, 0, 9])
    ]
    for name, _, text in files:
        (tmp_path / name).write_bytes(text.encode())
    assert (
        csv_records.scan_lines(session, str(tmp_path / "0.csv")).rdd.getNumPartitions()
        > 2
    )
    expected = sorted(read_with_python(files), key=lambda row: row[:3])
    assert_same_rows(read_site_folder(session, str(tmp_path)).rows, expected)
    feed_df = (
        csv_files.read_feed(session, str(tmp_path)).orderBy("line_no").drop("line_no")
    )
    assert feed_df.collect() == [row[3:] for row in expected]


def test_large_file_is_parsed_with_bounded_task_size(
    cramped_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", 7.618)
    notes = [f"note\n{i}" for i in range(1000)]
    (tmp_path / "notes.csv").write_text(
        "Note\n" + "".join(f'"{note}"\n' for note in notes)
    )
    records = csv_records.split_csv_records(
        {"notes": csv_records.scan_lines(cramped_spark, str(tmp_path))}
    )
    assert (
        max(
            size
            for _, size in records._records.groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        <= 200
    )
    assert_same_rows(
        records.rows(["notes"], {"note": "Note"}).select("record_no", "note"),
        enumerate(notes, 1),
    )


def test_write_csv_round_trips_through_python_csv(spark, tmp_path):
    rows = [(str(i), value) for i, value in enumerate([*EDGE_CASE_VALUES, ""])]
    csv_files.write_csv(
        create_literal_df(spark, rows, "id string, value string"), str(tmp_path / "out")
    )
    parts = [
        parse_csv_records(part.read_bytes().decode())
        for part in tmp_path.glob("out/*.csv")
    ]
    assert all(part[0] == ["id", "value"] for part in parts)
    assert_same_rows([record for part in parts for record in part[1:]], rows)


def test_special_character_combinations_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a",\n\r \\#\0\ufeff', repeat=length)
    ]
    rows = [(text, text) for text in texts]
    csv_files.write_csv(
        create_literal_df(spark, rows, "First string, Last string"),
        str(tmp_path / "out"),
    )
    result_df = csv_files.read_csv(
        spark, str(tmp_path / "out"), {"first": "First", "last": "Last"}
    )
    assert_same_rows(result_df.drop("line_no"), rows)


@pytest.mark.parametrize("records_per_chunk", [1, 7, 1000])
@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_site_file_parsing_matches_python_csv(
    spark, request, tables, records_per_chunk
):
    table = pq.read_table(
        f"{request.getfixturevalue(tables)}/site_export_files.parquet"
    )
    files = [tuple(row.values()) for row in table.to_pylist()]
    records = site_files.split_records(make_files_df(spark, files), records_per_chunk)
    assert_same_rows(site_files.export_rows(records), read_with_python(files))


_records = st.lists(
    st.lists(st.text('ab ,"\n\r\\é', max_size=4), max_size=10), max_size=5
)
_dialects = st.fixed_dictionaries(
    {
        "lineterminator": st.sampled_from(["\n", "\r\n"]),
        "quoting": st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_records, _dialects), min_size=5, max_size=8))
def test_arbitrary_well_quoted_site_files_match_python_csv(spark, contents):
    files = []
    for i, (records, dialect) in enumerate(contents):
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows([EXPORT_HEADERS.values(), *records])
        files.append((f"{i}.csv", "site", buffer.getvalue()))
    result_df = site_files.export_rows(
        site_files.split_records(make_files_df(spark, files), records_per_chunk=2)
    )
    assert_same_rows(result_df, read_with_python(files))


def test_large_files_and_fields_are_not_truncated(spark):
    rows = [make_export_row(f"C{i}") for i in range(20_000)] + [
        make_export_row("long", reason='x",\n' * 100_000)
    ]
    files = [("long.csv", "site", csv_text(rows))]
    result_df = site_files.export_rows(
        site_files.split_records(make_files_df(spark, files))
    )
    assert result_df.count() == 20_001
    assert tuple(
        result_df.filter("call_ref = 'long'").select("record_no", "reason").first()
    ) == (20_001, rows[-1]["reason"])


def test_file_layouts_reports_status_and_counts(spark):
    header = ",".join(EXPORT_HEADERS.values())
    texts = {
        "null": None,
        "header": header,
        "renamed": header.replace("Reason", "reason").replace("CallRef", "CallRef ")
        + "\n1,2\n",
        "ragged": f"{header},Note\r\n\r\n1,2\r\n{',' * 8}\r\n{',' * 9}",
    }
    files = [(name, "site", text) for name, text in texts.items()]
    layouts_df = site_files.file_layouts(
        site_files.split_records(make_files_df(spark, files + files[-1:]))
    )
    assert_same_rows(
        layouts_df.drop("site_name"),
        [
            ("null", 1, "empty", header, 0, 0, 0, 0),
            ("header", 1, "no_records", "", 0, 0, 0, 0),
            ("renamed", 1, "missing_columns", "CallRef,Reason", 2, 1, 1, 0),
            ("ragged", 2, "ok", "", 1, 3, 1, 1),
        ],
    )


@pytest.mark.parametrize("split_bytes", [50, 2**27])
def test_read_site_folder_is_independent_of_split_size(spark, tmp_path, split_bytes):
    rows = [make_export_row(text) for text in EDGE_CASE_VALUES]
    files = [
        ("harbour_7_2026-01-12.csv", "harbour_7", csv_text(rows)),
        (
            "old town/2026/01.csv",
            "old town",
            csv_text(rows, dict(reversed(EXPORT_HEADERS.items()))),
        ),
        ("50%+.csv", "50%+", csv_text(rows[:1])),
        ("mill.csv", "mill", csv_text(rows).replace("Reason", "Why")),
        ("quay.csv", "quay", ""),
    ]
    for name, _, text in files:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    delivery = read_site_folder(
        session_with_split_size(spark, split_bytes), str(tmp_path)
    )
    assert_same_rows(delivery.rows, read_with_python(files))
    expected_unreadable = [
        ("mill.csv", "mill", "Reason"),
        ("quay.csv", "quay", ",".join(EXPORT_HEADERS.values())),
    ]
    assert_same_rows(delivery.unreadable_files, expected_unreadable)


def test_read_inputs_prunes_partitions_of_other_inputs(spark, tmp_path):
    for name in ("small", "large"):
        (tmp_path / f"{name}.csv").write_text(f"Name\n{name}\n")
    layouts = {
        str(tmp_path / f"{name}.csv"): {"name": "Name"} for name in ("small", "large")
    }
    small_df, large_df = csv_files.read_inputs(spark, layouts)
    assert [row.name for df in (small_df, large_df) for row in df.collect()] == [
        "small",
        "large",
    ]
    assert "PartitionFilters: [isnotnull(input_hash" in physical_plan(small_df)


def test_feeds_are_parsed_in_one_scan_and_numbered_in_input_order(spark, tmp_path):
    feeds = {
        "north_east": [make_export_row("a")],
        "enterprise": [make_export_row("b"), make_export_row("c")],
    }
    folder = write_csv_feeds(tmp_path / "in", feeds)
    delivery = csv_files.read_delivery(
        spark, folder, ["enterprise", "west_south", "north_east"]
    )
    expected = [
        ("enterprise", 0, 1, "b"),
        ("enterprise", 0, 2, "c"),
        ("north_east", 2, 1, "a"),
    ]
    assert_same_rows(
        delivery.exports.select("source", "feed_no", "line_no", "call_ref"), expected
    )
    assert physical_plan(delivery.exports).count("PartitionFilters: [input_hash") == 1
    expected_counts = {
        "enterprise": 2,
        "west_south": 0,
        "north_east": 1,
        "org_chart": 3,
        "manager_reference": 2,
    }
    assert dict(delivery.row_counts().collect()) == expected_counts
