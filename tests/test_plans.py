"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from calltally.jobs import loading, views
from calltally.measures import BASE_MEASURES, Model, evaluate
from calltally.plans.quality import flag_duplicate_keys
from calltally.queries import all_queries
from calltally.queries.inputs import Inputs
from calltally.schemas import FACT
from calltally.storage.warehouse import Warehouse
from tests import made_up
from tests.comparing import physical_plan

QUERIES = all_queries()


def test_versions_are_partially_deduplicated_before_single_shuffle(spark, small_dir):
    plan = physical_plan(Inputs(spark, small_dir).calls())
    assert re.findall(r"Exchange|Partial|Final", plan.partition("\n")[2]) == [
        "Final",
        "Exchange",
        "Partial",
    ]
    assert "PushedFilters: [IsNotNull(agent_num)]" in plan


def test_report_prunes_unused_columns(spark, small_dir):
    scan = re.search(
        r"FileScan parquet \[(.*?)\]",
        physical_plan(QUERIES["recon_window_span"](spark, small_dir)),
    )
    assert set(re.findall(r"(\w+)#", scan[1])) == {
        "stg_call_raw_id",
        "call_ref",
        "agent_num",
        "call_date",
        "load_ts",
    }


@pytest.mark.parametrize(
    "name",
    [
        "agent_scorecard",
        "manager_rollup",
        "recon_unmapped_pct",
        "measures_all_levels",
        "measure_agent_ranks",
    ],
)
def test_report_scans_staging_once(spark, small_dir, name):
    assert (
        physical_plan(QUERIES[name](spark, small_dir)).count(
            "FileScan parquet [stg_call_raw_id"
        )
        == 1
    )


def test_duplicate_key_check_adds_no_shuffle_or_sort(spark, small_dir):
    calls = Inputs(spark, small_dir).calls()
    for plan_node in ("Exchange", "Sort "):
        assert physical_plan(flag_duplicate_keys(calls)).count(
            plan_node
        ) == physical_plan(calls).count(plan_node)


@pytest.mark.parametrize(
    ("name", "tables"), [("reconcile_dedup_rules", 4), ("recon_dedup_integrity", 1)]
)
def test_reconciliation_scans_each_table_once_and_shuffles_by_call_once(
    spark, small_dir, name, tables
):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        tables,
        1,
    )


def test_rolling_average_uses_no_join(spark, small_dir):
    assert "Join" not in physical_plan(
        QUERIES["rolling_7day_handle_time"](spark, small_dir)
    )


def test_export_strings_are_parsed_once_without_shuffle(spark, small_dir):
    plan = physical_plan(QUERIES["standardize_exports"](spark, small_dir))
    assert plan.count("RLIKE(start_time") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["unmapped_daily", "measures_by_week", "team_hourly_load"]
)
def test_dimensions_above_threshold_are_not_broadcast(strained_spark, small_dir, name):
    assert "Broadcast" not in physical_plan(QUERIES[name](strained_spark, small_dir))


def test_date_filters_prune_fact_table_partitions(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), "pruned")
    day = made_up.DATES[1]
    loading.load_warehouse(
        warehouse, inputs.staging(), inputs.org_chart(), inputs.managers()
    )
    views.publish_views(warehouse)
    view_df = spark.sql(
        f"SELECT * FROM pruned.{views.SCORECARD_VIEW} WHERE call_date = DATE '{day}'"
    )
    measures_df = evaluate(
        Model(warehouse.read(FACT)), BASE_MEASURES, filters={"date_key": day}
    )
    for result_df in (view_df, measures_df):
        scans = [
            line
            for line in physical_plan(result_df).splitlines()
            if "FileScan" in line and "duration_sec" in line
        ]
        assert len(scans) == 1 and re.search(
            rf"PartitionFilters: \[[^]]*{day}", scans[0]
        )
