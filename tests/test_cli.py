"""End-to-end CLI tests that run the commands in typical workflow order."""

from __future__ import annotations

from calltally.cli import main
from calltally.schemas import FACT
from calltally.storage.warehouse import Warehouse
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import make_export_row

LATER_TIMESTAMP = "2024-01-05 22:00:00"


def test_end_to_end_from_csv_exports_to_measures(spark, tmp_path, capsys):
    history_dir = made_up.write_csv_feeds(
        tmp_path / "history",
        {"north_east": [make_export_row("C1"), make_export_row("C2")]},
    )
    nightly_dir = made_up.write_csv_feeds(
        tmp_path / "night", {"enterprise": [make_export_row("C3", agent_id="AGT-9")]}
    )
    (tmp_path / "fix.csv").write_text(
        made_up.csv_text(
            [make_export_row("C1", duration_sec="300", load_timestamp=LATER_TIMESTAMP)]
        )
    )
    (tmp_path / "staff.csv").write_text("AgentNum,AgentName,ManagerID\n9,Newcomer,M1\n")
    warehouse_dir = str(tmp_path / "warehouse")
    commands = [
        ["rebuild", warehouse_dir, history_dir],
        ["refresh", warehouse_dir, nightly_dir, "--batch", "tuesday"],
        ["queue-unmapped", warehouse_dir],
        ["keep-totals", warehouse_dir],
        ["audit", warehouse_dir],
        [
            "withdraw",
            warehouse_dir,
            "--feed",
            "enterprise",
            "--exported-at",
            LATER_TIMESTAMP,
        ],
        ["report", warehouse_dir, "--date", "2024-01-01"],
        ["correct", warehouse_dir, str(tmp_path / "fix.csv"), "--batch", "review"],
        [
            "update-agents",
            warehouse_dir,
            str(tmp_path / "staff.csv"),
            "--batch",
            "spring",
        ],
        ["morning-report", warehouse_dir],
        ["refresh-model", warehouse_dir],
        ["reconcile", warehouse_dir],
        ["publish-views", warehouse_dir],
        ["unused-folders", warehouse_dir],
        ["show", warehouse_dir, "manager_rollup"],
        [
            "measure",
            warehouse_dir,
            "--by",
            "manager_id",
            "--where",
            "is_weekday=true",
            "--output",
            str(tmp_path / "out"),
        ],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert "team_rank_by_volume" in stdout and "/dim_agent/_write=" in stdout
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [("M2", 2, 200.0, 1.0, 1), ("M1", 1, 100.0, 1.0, 1)],
    )
    assert spark.table("callcenter.vw_manager_daily_rollup").count() == 2


def test_load_backfill_and_stream_write_same_calls(spark, tmp_path):
    versions = made_up.add_row_numbers(
        [made_up.version("C1"), made_up.version("C1", duration_sec=5)],
        "stg_call_raw_id",
    )
    input_dir = made_up.write_tables(tmp_path, {"stg_call_raw": versions})
    for command in (
        ["load"],
        ["load", "--strict"],
        ["backfill"],
        ["stream", "--files-per-batch", "1", "rollup"],
    ):
        warehouse_dir = str(tmp_path / command[-1])
        assert main([*command, warehouse_dir, input_dir]) == 0
        assert_same_rows(
            Warehouse(spark, warehouse_dir)
            .read(FACT)
            .select("call_ref", "duration_sec"),
            [("C1", 5)],
        )


def test_runs_query_by_name(spark, small_dir, capsys):
    assert main(["query", "source_row_counts", small_dir]) == 0
    assert "qa_corrections" in capsys.readouterr().out


def test_validation_failures_and_missing_inputs_exit_with_error(
    spark, tmp_path, caplog
):
    input_dir = made_up.write_csv_feeds(
        tmp_path / "in", {"enterprise": [make_export_row("C1", duration_sec="0")]}
    )
    assert main(["consolidate", input_dir, str(tmp_path / "out")]) == 1
    assert "1 of 1 calls have no positive duration" in caplog.text
    assert main(["consolidate", str(tmp_path), str(tmp_path / "out")]) == 1
    assert main(["morning-report", str(tmp_path / "nowhere")]) == 1
