"""Tests for consolidating CSV exports and site files into one row per call."""

from __future__ import annotations

from collections import Counter

import pytest

from calltally.errors import LoadRejectedError
from calltally.jobs import consolidation
from calltally.queries import exports
from calltally.queries.cross_check import sql_for
from calltally.schemas import EXPORT_FIELDS
from calltally.sources.csv_files import read_extract
from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import csv_text, make_export_row

LATER_TIMESTAMP = "2024-01-03 09:00:00"
FEEDS = {
    "north_east": [
        make_export_row("tie", duration_sec="10"),
        make_export_row("tie"),
        make_export_row("fixed", duration_sec="0"),
    ],
    "west_south": [make_export_row("bad", agent_id="nobody")],
    "enterprise": [
        make_export_row("tie"),
        make_export_row("gap", agent_id="AGT-9", resolved="0", reason=' "x",\ny '),
    ],
    "qa_corrections": [
        make_export_row(
            "fixed", duration_sec="45", reason="", load_timestamp=LATER_TIMESTAMP
        )
    ],
}


def read_csv_lines(folder) -> set[str]:
    return {
        line for part in folder.glob("*.csv") for line in part.read_text().splitlines()
    }


def test_consolidates_exports_into_clean_extract(spark, tmp_path):
    source = made_up.write_csv_feeds(tmp_path / "in", FEEDS)
    for _ in range(2):
        summary = consolidation.consolidate_exports(
            spark, source, str(tmp_path / "out")
        )

    extract_df = read_extract(spark, str(tmp_path / "out/fact_call_clean"))
    assert_same_rows(
        extract_df.select(
            "call_ref",
            "manager_id",
            "manager_assignment_status",
            "duration_sec",
            "reason",
            "source",
        ),
        [
            ("tie", "M2", "MAPPED", 10, "Billing", "north_east"),
            ("fixed", "M2", "MAPPED", 45, None, "qa_corrections"),
            ("gap", None, "UNMAPPED_ORG_CHART_GAP", 100, '"x",\ny', "enterprise"),
        ],
    )
    expected_line = f"fixed,1,Ann,M2,MAPPED,2024-01-01,2024-01-01 09:00:00,45,,True,{LATER_TIMESTAMP},qa_corrections"
    assert expected_line in read_csv_lines(tmp_path / "out/fact_call_clean")
    assert read_csv_lines(tmp_path / "out/dim_manager") == {
        "ManagerID,ManagerName,Title",
        "M1,Bo,Lead",
        "M2,Cy,Lead",
    }
    assert "9,1,2024-01-01,2024-01-01" in read_csv_lines(
        tmp_path / "out/unmapped_agents"
    )

    assert list(summary.rows_read.values()) == [3, 1, 2, 1]
    assert list(summary.rows_rejected.values()) == [0, 1, 0, 0]
    assert list(summary.calls_won.values()) == [1, 0, 1, 1]
    assert (
        summary.duplicates_resolved,
        summary.unmapped_agents,
        summary.profile["missing_reason_rows"],
    ) == (3, 1, 1)


def test_empty_feeds_produce_empty_extract(spark, tmp_path):
    summary = consolidation.consolidate_exports(
        spark, made_up.write_csv_feeds(tmp_path / "in", {}), str(tmp_path / "o")
    )
    assert (summary.unmapped_agents, summary.profile["total_calls"]) == (0, 0)


def test_rejected_consolidation_writes_no_output(spark, tmp_path):
    source = made_up.write_csv_feeds(tmp_path / "in", FEEDS | {"qa_corrections": []})
    with pytest.raises(LoadRejectedError, match="1 of 3 calls"):
        consolidation.consolidate_exports(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_quarantine_preserves_all_raw_fields(spark, warehouse):
    row = make_export_row("C1", duration_sec="n/a", resolved="Y", reason=" as typed ")
    counts = consolidation.quarantine_rejects(
        warehouse, made_up.exports(spark, enterprise=[row, make_export_row("C2")])
    )
    assert counts == {"enterprise": 1}
    quarantined_row = warehouse.read(consolidation.REJECTED_ROWS).first().asDict()
    assert (
        quarantined_row.items()
        >= (row | {"reject_reason": "bad_duration", "bad_value": "n/a"}).items()
    )


def test_consolidates_site_folder_and_counts_rejects(spark, warehouse, tmp_path):
    files = {
        "b_2024-01-01.csv": csv_text(
            [
                make_export_row("tie", duration_sec="2"),
                make_export_row("bad", call_date="soon"),
            ]
        ),
        "a_2024-01-01.csv": csv_text(
            [
                make_export_row("tie", duration_sec="1"),
                make_export_row("blank", reason=" "),
            ]
        ),
        "a_2024-01-02.csv": "CallRef\nlost\n",
        "c_2024-01-02.csv": "",
    }
    (tmp_path / "sites").mkdir()
    for name, text in files.items():
        (tmp_path / "sites" / name).write_text(text)
    org_chart_df = made_up.org_chart(spark, (1, "M1"))
    consolidation.consolidate_site_folder(
        warehouse, str(tmp_path / "sites"), org_chart_df
    )
    clean_rows = (
        warehouse.read(consolidation.CLEAN_CALLS)
        .select("call_ref", "duration_sec", "reason", "source")
        .collect()
    )
    assert_same_rows(clean_rows, [("tie", 1, "Billing", "a"), ("blank", 100, "", "a")])
    expected_counts = [("a", 2, 1, 2, 2, 0), ("b", 1, 0, 2, 1, 1), ("c", 1, 1, 0, 0, 0)]
    assert_same_rows(warehouse.read(consolidation.SITE_REJECT_COUNTS), expected_counts)

    (tmp_path / "sites/d.csv").write_text(
        csv_text([make_export_row("zero", duration_sec="0"), make_export_row(None)])
    )
    with pytest.raises(LoadRejectedError):
        consolidation.consolidate_site_folder(
            warehouse, str(tmp_path / "sites"), org_chart_df
        )
    assert warehouse.read(consolidation.CLEAN_CALLS).count() == 2
    assert_same_rows(
        warehouse.read(consolidation.SITE_REJECT_COUNTS),
        [*expected_counts, ("d", 1, 0, 2, 1, 1)],
    )
    assert_same_rows(
        warehouse.read(consolidation.REJECTED_ROWS).select("site_name"),
        [("b",), ("d",)],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_site_file_consolidation_matches_equivalent_single_feed(
    any_spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    _, records = run_sql(
        data_dir, sql_for("read_site_csv_files") + " ORDER BY file_name, record_no"
    )
    columns, org_chart_rows = run_sql(data_dir, "FROM org_chart")
    single_feed_tables = {
        "export_enterprise": made_up.add_row_numbers(
            (dict(zip(EXPORT_FIELDS, row[3:])) for row in records), "line_no"
        ),
        "org_chart": [dict(zip(dict(columns), row)) for row in org_chart_rows],
    }
    _, expected = run_sql(
        made_up.write_tables(tmp_path, single_feed_tables), sql_for("enrich_manager")
    )
    assert expected
    assert_same_rows(
        exports.consolidate_site_files(any_spark, data_dir).drop("source"),
        [row[:-1] for row in expected],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "faulty_dir"])
def test_site_reject_counts_match_layout_checks_and_single_feed_validation(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    _, records = run_sql(data_dir, sql_for("read_site_csv_files"))
    feed_rows = made_up.add_row_numbers(
        (dict(zip(EXPORT_FIELDS, row[3:])) for row in records), "line_no", first=0
    )
    _, valid_rows = run_sql(
        made_up.write_tables(tmp_path, {"export_enterprise": feed_rows}),
        sql_for("standardize_exports"),
    )
    _, layouts = run_sql(data_dir, sql_for("check_site_file_layouts"))
    file_counts, row_counts = (
        Counter(row[1] for row in rows) for rows in (layouts, records)
    )
    unreadable_counts = Counter(row[1] for row in layouts if row[4])
    valid_counts = Counter(records[row[1]][1] for row in valid_rows)
    expected = [
        (
            site,
            file_counts[site],
            unreadable_counts[site],
            row_counts[site],
            valid_counts[site],
            (row_counts - valid_counts)[site],
        )
        for site in file_counts
    ]
    assert_same_rows(exports.site_reject_counts(spark, data_dir), expected)


def test_site_files_with_invalid_durations_return_no_rows(spark, faulty_dir):
    assert exports.consolidate_site_files(spark, faulty_dir).collect() == []
