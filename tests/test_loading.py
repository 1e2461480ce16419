"""Tests for full warehouse loads and the views over the stored tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from calltally.errors import ConstraintViolationError, LoadRejectedError
from calltally.jobs import loading, views
from calltally.plans import quality
from calltally.queries.cross_check import sql_for
from calltally.queries.inputs import Inputs
from calltally.queries.warehouse import load_staging_table
from calltally.schemas import (
    DIM_AGENT,
    DIM_DATE,
    DIM_MANAGER,
    FACT,
    QUARANTINE,
    STAGING,
)
from calltally.storage.warehouse import Warehouse
from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_export_row, night, version
from tests.stopping import stopping_at_commit

NOON = datetime(2024, 2, 1, 12)


def fixed_clock():
    return F.lit(str(NOON)).cast("timestamp_ntz")


def load(warehouse, *versions):
    spark = warehouse.spark
    org_chart = made_up.org_chart(spark, (1, "M1"), (2, "nobody"))
    managers = made_up.managers(spark, "M1")
    loading.load_warehouse(
        warehouse, made_up.staging(spark, *versions), org_chart, managers
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_staging_ids_increase_in_read_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    staged = load_staging_table(spark, data_dir).orderBy("stg_call_raw_id").collect()
    assert len({row.stg_call_raw_id for row in staged}) == len(staged)
    renumbered = [(row_number, *row[1:]) for row_number, row in enumerate(staged, 1)]
    assert_same_rows(renumbered, run_sql(data_dir, sql_for("stageable_rows"))[1])


def test_staging_renumbers_rows_when_line_numbers_are_too_sparse_to_offset(
    any_spark, tmp_path
):
    rows = [
        make_export_row(f"C{n}", line_no=line_no)
        for n, line_no in enumerate([-(2**63), -1, 0, 7, 2**63 - 1])
    ]
    warehouse = Warehouse(any_spark, str(tmp_path))
    loading.load_staging(
        warehouse, made_up.exports(any_spark, north_east=rows[::-1], enterprise=rows)
    )
    staged_df = warehouse.read(STAGING).select(
        "stg_call_raw_id", "source_system", "call_ref"
    )
    expected_order = [
        (source, row["call_ref"])
        for source in ("north_east", "enterprise")
        for row in rows
    ]
    assert_same_rows(
        staged_df,
        [(row_number, *row) for row_number, row in enumerate(expected_order, 1)],
    )


def test_load_staging_stages_or_quarantines_every_row_idempotently(spark, tmp_path):
    rows = [
        make_export_row("C" * 20, agent_id=None),
        make_export_row("C" * 21),
        make_export_row("C", agent_id="?", resolved="Y"),
    ]
    warehouse = Warehouse(spark, str(tmp_path), clock=fixed_clock())
    for _ in range(2):
        loading.load_staging(warehouse, made_up.exports(spark, enterprise=rows))
    assert_same_rows(
        warehouse.read(STAGING).select("agent_id_raw", "agent_num", "ingested_at"),
        [("", None, NOON)],
    )
    quarantined_df = warehouse.read(QUARANTINE).select("line_no", "reject_reason")
    assert_same_rows(quarantined_df, [(2, "call_ref_too_long"), (3, "bad_resolved")])


def test_deduplication_keeps_latest_valid_version_without_merging_fields(warehouse):
    load(
        warehouse,
        version("tie", duration_sec=100),
        version("tie", duration_sec=200),
        version("blanked", reason=None, load_ts=night(2)),
        version("blanked", duration_sec=0),
        version("orphan", duration_sec=7),
        version("orphan", agent_num=None, load_ts=night(2)),
        version("lost", agent_num=None),
    )
    assert_same_rows(
        warehouse.read(FACT).select("call_ref", "duration_sec", "reason"),
        [("tie", 200, "Billing"), ("blanked", 100, None), ("orphan", 7, "Billing")],
    )


def test_rejected_load_leaves_stored_tables_unchanged(warehouse):
    load(warehouse, version("good"))
    with pytest.raises(LoadRejectedError) as exc_info:
        load(warehouse, version("bad", agent_num=9, duration_sec=-1))
    assert exc_info.value.invalid_rows == 1
    assert_same_rows(warehouse.read(FACT).select("call_ref"), [("good",)])
    assert warehouse.unused_folders() == []


def test_non_blocking_violations_are_reported(warehouse, caplog):
    load(warehouse, version("C" * 21, agent_num=9))
    violations_df = warehouse.read(loading.CONSTRAINT_REPORT).filter(
        "violation_count > 0"
    )
    assert_same_rows(
        violations_df,
        [("fact_call_clean", "max_length", 1), ("dim_agent", "foreign_key", 1)],
    )
    assert "max_length" in caplog.text


def test_views_reflect_reload_without_republishing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), schema="reloaded")
    load(warehouse, version("C1"))
    views.publish_views(warehouse)
    count_sql = "SELECT sum(calls_handled) FROM reloaded.vw_daily_agent_scorecard"
    assert spark.sql(count_sql).first()[0] == 1
    load(
        warehouse,
        version("C1"),
        version("C2", agent_num=9),
        version("C3", call_date=made_up.day(5)),
    )
    assert spark.sql(count_sql).first()[0] == 3
    assert_same_rows(
        spark.table("reloaded.vw_data_quality_unmapped"), [(made_up.MONDAY, 1, 1)]
    )


def test_all_views_reflect_reload_in_another_session_without_refresh(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), schema="served")
    client_session = spark.newSession()

    def reload(*assignments, agents):
        staging = made_up.staging(
            spark, *[version(f"C{agent}", agent_num=agent) for agent in agents]
        )
        managers = made_up.managers(spark, "M1", "M2")
        loading.load_warehouse(
            warehouse, staging, made_up.org_chart(spark, *assignments), managers
        )

    def read_views():
        view_columns = (
            ["agent_num", "manager_name"],
            ["manager_id", "team_calls_handled"],
            ["unmapped_call_count"],
        )
        return [
            sorted(client_session.table(f"served.{view}").select(columns).collect())
            for view, columns in zip(views.VIEWS, view_columns)
        ]

    reload((1, "M1"), agents=[1])
    views.publish_views(warehouse)
    assert read_views() == [[(1, "Boss M1")], [("M1", 1)], []]
    reload((1, "M2"), agents=[1, 9])
    assert read_views() == [[(1, "Boss M2"), (9, None)], [("M2", 1)], [(1,)]]
    loading.import_fact(warehouse, made_up.calls(spark, (77, 0, 100), (78, 0, 100)))
    assert read_views() == [[(77, None), (78, None)], [], [(2,)]]


def test_strict_load_reports_violations_and_leaves_stored_tables_unchanged(
    spark, warehouse
):
    calls = made_up.calls(spark, (1, 0, 100))
    managers = made_up.managers(spark, "M1")
    loading.load_warehouse_strict(
        warehouse, calls, made_up.agents(spark, (1, "M1"), (2, None)), managers
    )
    with pytest.raises(
        ConstraintViolationError, match="dim_agent.foreign_key"
    ) as exc_info:
        loading.load_warehouse_strict(
            warehouse,
            calls.union(calls),
            made_up.agents(spark, (2, "nobody")),
            managers,
        )
    assert exc_info.value.violations == {
        (FACT.name, "primary_key"): 1,
        (FACT.name, "foreign_key"): 2,
        (DIM_AGENT.name, "foreign_key"): 1,
    }
    assert_same_rows(warehouse.read(FACT).select(*calls.columns), calls)
    assert warehouse.read(DIM_AGENT).count() == 2 and warehouse.unused_folders() == []


def test_single_pass_violation_counts_match_separate_checks(spark, faulty_dir):
    inputs = Inputs(spark, faulty_dir)
    fact_df = (
        inputs.staging()
        .filter("agent_num IS NOT NULL")
        .withColumnRenamed("source_system", "winning_source")
    )
    separate_checks_df = quality.table_violations(
        {FACT: fact_df, DIM_AGENT: inputs.agents(), DIM_MANAGER: inputs.managers()}
    )
    single_pass_df = quality.fact_violations(
        quality.fact_quality_counts(quality.flag_duplicate_keys(fact_df)),
        inputs.agents(),
    )
    assert_same_rows(
        single_pass_df, separate_checks_df.filter(F.col("table_name") == FACT.name)
    )


def test_rebuild_interrupted_at_any_stage_produces_same_tables_on_rerun(
    spark, awkward_dir, tmp_path
):
    delivery = Inputs(spark, awkward_dir).delivery()
    baseline, interrupted = (
        Warehouse(spark, str(tmp_path / name), schema=name, clock=fixed_clock())
        for name in ("straight", "stopped")
    )
    loading.rebuild(baseline, delivery)
    for commit in (1, 2):
        with stopping_at_commit(commit):
            loading.rebuild(interrupted, delivery)
    loading.rebuild(interrupted, delivery)
    for table in (STAGING, QUARANTINE, FACT, DIM_AGENT, DIM_MANAGER, DIM_DATE):
        assert_same_rows(interrupted.read(table), baseline.read(table))
