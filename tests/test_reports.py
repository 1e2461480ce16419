"""Tests for reports, using small inputs with hand-calculated results, and for the jobs that write them."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from calltally.errors import DuplicateKeyError
from calltally.jobs import auditing, loading, reporting
from calltally.measures import Model
from calltally.measures.context import EvaluationContext
from calltally.plans import controls, reports
from calltally.plans.calls import agent_days, current_calls
from calltally.plans.reconciliation import LAYER_CHECKS, ReportInputs
from calltally.schemas import DIM_AGENT, DIM_MANAGER, FACT
from calltally.storage.warehouse import Table
from tests import made_up
from tests.comparing import assert_same_rows, physical_plan
from tests.made_up import MONDAY, day, night, version
from tests.stopping import stopping_at_commit


def make_agent_days_df(spark, *calls):
    return agent_days(made_up.calls(spark, *calls))


@pytest.fixture
def staff(spark):
    """Return the agent and manager dimensions.

    Agents 1 to 3 have a known manager, 4 has none and 5 has an unknown one. All other agents are unmapped.
    """
    assignments = (1, "M1"), (2, "M1"), (3, "M1"), (4, None), (5, "gone")
    return made_up.agents(spark, *assignments), made_up.managers(spark, "M1")


def test_volume_rank_skips_after_ties_and_speed_rank_uses_unrounded_values(
    spark, staff
):
    agent_days_df = make_agent_days_df(
        spark, (1, 0, 100), (1, 0, 101), (2, 0, 100), (2, 0, 100), (3, 0, 500)
    )
    scorecard_df = reports.agent_scorecard(agent_days_df, *staff)
    ranks_df = scorecard_df.select(
        "agent_num", "rank_within_team_by_volume", "rank_within_team_by_speed"
    )
    assert_same_rows(ranks_df, [(1, 1, 2), (2, 1, 1), (3, 3, 3)])
    assert_same_rows(
        controls.truncation_losses(agent_days_df), [(MONDAY, 1, 100, 100.5, 0.5)]
    )


def test_team_average_is_call_weighted_and_rolling_average_is_day_weighted(
    spark, staff
):
    team_row = reports.manager_rollup(
        make_agent_days_df(spark, (1, 0, 100), *[(2, 0, 200)] * 3), *staff
    ).first()
    assert (team_row.team_avg_handle_time_sec, team_row.active_agents) == (175, 2)
    rolling_df = reports.rolling_handle_time(
        make_agent_days_df(spark, (1, 0, 100), *[(1, 1, 200)] * 3)
    )
    assert_same_rows(rolling_df, [(1, day(0), 100, 100, 1), (1, day(1), 200, 150, 2)])


def test_rolling_window_uses_calendar_days_not_working_days(spark):
    agent_days_df = make_agent_days_df(
        spark,
        *[(1, offset, 100 * i) for i, offset in enumerate([0, 1, 2, 3, 4, 7, 8], 1)],
    )
    assert (1, day(8), 700, 500, 5) in reports.rolling_handle_time(
        agent_days_df
    ).collect()
    assert_same_rows(
        controls.overlong_windows(agent_days_df), [(1, day(8), day(0), 7, 9)]
    )
    assert_same_rows(
        controls.rolling_definition_gap(agent_days_df), [(1, 7, 2, 75, 100)]
    )


def test_calls_without_a_known_team_are_still_reported(spark, staff):
    agent_days_df = make_agent_days_df(
        spark, (1, 0, 10), (4, 0, 10), (5, 0, 10), (8, 0, 10), (9, 0, 10), (9, 0, 10)
    )
    scorecard_df = reports.agent_scorecard(agent_days_df, *staff).select(
        "agent_num", "rank_within_team_by_volume"
    )
    assert_same_rows(scorecard_df, [(1, 1), (5, 1), (9, 1), (4, 2), (8, 2)])
    assert reports.manager_rollup(agent_days_df, *staff).first().team_calls_handled == 1
    assert_same_rows(
        reports.unmapped_share(agent_days_df, staff[0]), [(MONDAY, 3, 2, 0.5)]
    )
    assert_same_rows(
        controls.volume_balance(agent_days_df, *staff), [(MONDAY, 6, 1, 3, 1, 1, False)]
    )


def test_check_date_filter_applies_after_deduplication(spark):
    versions = (
        version("C1"),
        version("C1", call_date=day(3)),
        version("C2", call_date=day(2)),
    )
    calls_df = current_calls(made_up.staging(spark, *versions))
    assert controls.agent_totals_for_date(calls_df, MONDAY).collect() == []
    assert_same_rows(controls.agent_totals_for_date(calls_df), [(day(2), 1, 1, 100, 1)])


def test_morning_reports_are_published_atomically(spark, warehouse, staff):
    def publish(*versions):
        staging_df = made_up.staging(spark, *versions)
        return reporting.publish_morning_reports(
            warehouse, staging_df, current_calls(staging_df), *staff
        )

    publish(version("C1"), version("C1"))
    with stopping_at_commit(1):
        publish(version("C2", agent_num=9))
    assert warehouse.read(Table("version_audit")).count() == 1
    assert [
        row.control_total for row in publish(version("C2", agent_num=9)).collect()
    ] == [0, 1, 1, 0, 1]


def test_model_refresh_and_reconciliation_reject_duplicate_keys(
    spark, warehouse, staff
):
    calls_df, (agents_df, managers_df) = made_up.calls(spark, (1, 0, 10)), staff
    with pytest.raises(DuplicateKeyError, match="dim_manager"):
        reporting.refresh_model(
            warehouse, calls_df, agents_df, managers_df.union(managers_df)
        )
    with pytest.raises(DuplicateKeyError):
        reporting.reconcile(warehouse, calls_df.union(calls_df), agents_df, managers_df)


def test_reconciliation_skips_only_columns_without_a_measure(spark, staff):
    calls_df = made_up.calls(spark, (1, 0, 10))
    inputs = ReportInputs(
        calls_df, controls.dedup_integrity(calls_df), agent_days(calls_df), *staff
    )
    model = Model(calls_df, *staff)
    unchecked_columns = set()
    for check in LAYER_CHECKS.values():
        unchecked_columns |= set(check.report(inputs).columns) - set(
            check.measured(model).columns
        )
    assert unchecked_columns == {"daily_avg_handle_time", "days_with_calls_in_window"}


def test_reconciliation_detects_truncated_averages(
    spark, warehouse, staff, monkeypatch
):
    monkeypatch.setattr(
        reports,
        "handle_time",
        lambda: F.floor(F.col("duration_sec") / F.col("calls")).cast("double"),
    )
    checks_df = reporting.reconcile(
        warehouse, made_up.calls(spark, (1, 0, 100), (1, 0, 101)), *staff
    )
    assert {row.check_name for row in checks_df.collect() if row.rows_different} == {
        "manager_day",
        "rolling_7day",
    }
    finding = (
        warehouse.read(reporting.RECONCILIATION_FINDINGS)
        .filter("check_name = 'manager_day'")
        .first()
    )
    assert json.loads(finding.row_key) == {
        "call_date": "2024-01-01",
        "manager_id": "M1",
    }
    assert json.loads(finding.report_values)["team_avg_handle_time_sec"] == 100
    assert json.loads(finding.measure_values)["team_avg_handle_time_sec"] == 100.5


def test_reconciliation_detects_dense_rank_mismatch(
    spark, warehouse, staff, monkeypatch
):
    monkeypatch.setattr(F, "rank", F.dense_rank)
    calls_df = made_up.calls(spark, *[(1, 0, 100), (2, 0, 100)] * 2, (3, 0, 200))
    checks_df = reporting.reconcile(warehouse, calls_df, *staff)
    assert {row.check_name for row in checks_df.collect() if row.rows_different} == {
        "agent_day"
    }


@pytest.mark.parametrize(
    "totals",
    ["calltally.plans.calls.count_totals", "calltally.measures.model._call_sums"],
)
def test_reconciliation_detects_incorrect_totals_in_either_layer(
    spark, warehouse, staff, monkeypatch, totals
):
    monkeypatch.setattr(
        totals,
        lambda: [
            F.count("*").alias(name) for name in ("calls", "duration_sec", "resolved")
        ],
    )
    checks_df = reporting.reconcile(
        warehouse, made_up.calls(spark, (1, 0, 100)), *staff
    )
    assert {row.check_name for row in checks_df.collect() if row.rows_different} >= {
        "agent_day",
        "manager_day",
    }


def test_reconciliation_reuses_partitioning_of_calls_and_totals(
    spark, warehouse, staff, monkeypatch
):
    captured_args = []
    original_compare_layers = reporting.compare_layers

    def spy_compare_layers(inputs, model, name):
        captured_args.append((inputs, model))
        return original_compare_layers(inputs, model, name)

    monkeypatch.setattr(reporting, "compare_layers", spy_compare_layers)
    reporting.reconcile(
        warehouse, made_up.calls(spark, (1, 0, 100), (2, 1, 50)), *staff
    )
    inputs, model = captured_args[0]
    shuffle_free_dfs = [
        controls.dedup_integrity(inputs.calls),
        LAYER_CHECKS["dedup_integrity"].measured(model),
        LAYER_CHECKS["grand_totals"].measured(model),
        LAYER_CHECKS["rolling_7day"].report(inputs),
    ]
    assert not any(
        "Exchange hashpartitioning" in physical_plan(df) for df in shuffle_free_dfs
    )
    assert not re.search(
        "Exchange|Aggregate",
        physical_plan(model.totals_in(EvaluationContext(["date_key"], {}))),
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_reconciliation_matches_null_keys_and_counts_duplicates_once(
    spark, warehouse, staff
):
    duplicate = version("copied", stg_call_raw_id=1)
    edge_cases = [
        version("undated", call_date=None),
        version("teamless", agent_num=4, resolved_flag=None),
    ]
    staging_df = made_up.staging(
        spark, duplicate, duplicate, *edge_cases, version("unmapped", agent_num=9)
    )
    expected = [
        ("dedup_integrity", 1, 0, 0, 0),
        ("grand_totals", 1, 0, 0, 0),
        ("agent_day", 4, 0, 0, 0),
        ("manager_day", 2, 0, 0, 1),
        ("unmapped_day", 1, 0, 0, 1),
        ("rolling_7day", 3, 0, 1, 0),
    ]
    assert_same_rows(
        reporting.reconcile(warehouse, current_calls(staging_df), *staff), expected
    )
    with pytest.raises(DuplicateKeyError):
        reporting.reconcile(
            warehouse, current_calls(made_up.staging(spark, version(None))), *staff
        )


def test_dated_report_scans_one_week_and_overwrites_one_partition(
    spark, warehouse, staff, monkeypatch
):
    calls_df = made_up.calls(
        spark, *[(1, offset, 100 * (offset + 1)) for offset in range(9)]
    )
    duplicate_df = calls_df.filter("call_ref = 'C0'").withColumn(
        "call_date", F.lit(day(2))
    )
    loading.import_fact(warehouse, calls_df.union(duplicate_df))
    for table, df in zip((DIM_AGENT, DIM_MANAGER), staff):
        warehouse.store(table, df)
    original_dated_report = reporting.dated_report
    scanned_dates = []

    def spy_dated_report(week_df, *args):
        scanned_dates.append(
            {file.split("call_date=")[1][:10] for file in week_df.inputFiles()}
        )
        return original_dated_report(week_df, *args)

    monkeypatch.setattr(reporting, "dated_report", spy_dated_report)
    for offset in (6, 7, 20, 7):
        report_df = reporting.dated_reports(warehouse, day(offset))
    assert scanned_dates[2:] == [set(), {str(day(offset)) for offset in range(1, 8)}]
    rolling_df = report_df.filter("section = 'agent'").select(
        "rolling_7day_avg_handle_time", "days_with_calls_in_window"
    )
    assert_same_rows(rolling_df, [(3400 / 7, 7)])
    totals_df = warehouse.read(reporting.DATED_REPORTS).filter("section = 'total'")
    expected = [
        (day(6), 1, controls.INTEGRITY_FAIL),
        (day(7), 1, "PASS"),
        (day(20), 0, "PASS"),
    ]
    assert_same_rows(
        totals_df.select("call_date", "calls_handled", "dedup_integrity"), expected
    )


def test_audit_reports_each_invalid_call_in_stored_fact_table(spark, warehouse):
    staging_df = made_up.staging(
        spark, *map(version, ["right", "twice", "lost", "stale"])
    )
    stale_version = version("stale", reason=None, load_ts=night(-1))
    fact_df = made_up.staging(
        spark, *map(version, ["right", "twice", "twice", "stray"]), stale_version
    )
    loading.import_fact(
        warehouse, fact_df.withColumnRenamed("source_system", "winning_source")
    )
    audit = auditing.audit(warehouse, warehouse.read(FACT), staging_df)
    assert audit.integrity == (5, 4, controls.INTEGRITY_FAIL)
    assert_same_rows(
        audit.findings,
        [
            ("twice", "duplicated", None, 2, MONDAY),
            ("lost", "missing", None, 0, MONDAY),
            ("stray", "unexpected", None, 1, None),
            ("stale", "different", "reason,load_ts", 1, MONDAY),
        ],
    )
    assert auditing.audit(
        warehouse, current_calls(staging_df), staging_df
    ).findings.isEmpty()
