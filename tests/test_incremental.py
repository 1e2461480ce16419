"""Tests for incrementally merging batches into an existing warehouse."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from calltally.errors import LoadRejectedError
from calltally.jobs import incremental, loading, withdrawal
from calltally.jobs.merge import FactStats, get_fact_stats
from calltally.plans import merging
from calltally.plans.calls import agent_days, current_calls
from calltally.queries.cross_check import sql_for
from calltally.queries.inputs import Inputs
from calltally.schemas import (
    AGENT_DAYS,
    CALL_COLUMNS,
    DIM_AGENT,
    DIM_DATE,
    FACT,
    QUARANTINE,
    STAGING,
    UNMAPPED,
)
from calltally.storage.warehouse import Snapshot, Transaction, Warehouse
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, physical_plan
from tests.made_up import day, make_export_row, night, version
from tests.stopping import stopping_at_commit

LATER_TIMESTAMP = "2024-03-01 09:00:00"
BATCH = [
    make_export_row(
        "moved", agent_id="A7", call_date="2024-02-20", load_timestamp=LATER_TIMESTAMP
    ),
    make_export_row("tied", call_date="2024-01-02", duration_sec="55"),
    make_export_row("fresh", duration_sec="1"),
    make_export_row("new", call_date="2024-01-02", duration_sec="2"),
    make_export_row("new", call_date="2024-01-02", duration_sec="3"),
    make_export_row("tied", resolved="Y"),
]
EXPECTED_MERGED_ROWS = [
    ("moved", 7, day(50), 100),
    ("tied", 1, day(1), 55),
    ("fresh", 1, day(2), 100),
    ("new", 1, day(1), 3),
]


@pytest.fixture
def loaded(spark, warehouse):
    versions = (
        version("moved"),
        version("tied", call_date=day(1)),
        version("fresh", call_date=day(2), load_ts=night(5)),
    )
    loading.import_warehouse(
        warehouse,
        made_up.staging(spark, *versions),
        made_up.org_chart(spark, (1, "M1")),
    )
    return warehouse


def read_stored_calls(warehouse):
    return warehouse.read(FACT).select(
        "call_ref", "agent_num", "call_date", "duration_sec"
    )


def test_nightly_refresh_is_atomic_and_idempotent(spark, loaded):
    exports_df = made_up.exports(spark, enterprise=BATCH)
    before_df = loaded.read(FACT)
    with stopping_at_commit(1):
        incremental.run_nightly_refresh(loaded, exports_df, "night")
    assert_same_rows(loaded.read(FACT), before_df)

    assert incremental.run_nightly_refresh(loaded, exports_df, "night")
    assert not incremental.run_nightly_refresh(loaded, exports_df, "night")
    assert_same_rows(read_stored_calls(loaded), EXPECTED_MERGED_ROWS)
    assert_same_rows(
        loaded.read(FACT).select(*CALL_COLUMNS),
        current_calls(loaded.read(STAGING)).select(*CALL_COLUMNS),
    )
    assert (loaded.read(STAGING).count(), loaded.read(QUARANTINE).count()) == (8, 1)
    assert (7, None, None, UNMAPPED) in loaded.read(DIM_AGENT).collect()
    assert max(row.date_key for row in loaded.read(DIM_DATE).collect()) == day(80)

    unchanged_files = set(before_df.inputFiles()) & set(loaded.read(FACT).inputFiles())
    assert [f"call_date={day(2)}" in file for file in unchanged_files] == [True]


def test_inserts_only_append_and_updates_rewrite_only_affected_files(spark, loaded):
    imported_files = set(loaded.read(FACT).inputFiles())
    incremental.run_nightly_refresh(
        loaded,
        made_up.exports(spark, enterprise=[make_export_row("A"), make_export_row("B")]),
        "first",
    )
    files_after_insert = set(loaded.read(FACT).inputFiles())
    assert imported_files < files_after_insert
    incremental.run_nightly_refresh(
        loaded,
        made_up.exports(spark, enterprise=[make_export_row("A", duration_sec="9")]),
        "next",
    )
    assert set(loaded.read(FACT).inputFiles()) & files_after_insert == imported_files
    expected = [("moved", 1, day(0), 100), ("A", 1, day(0), 9), ("B", 1, day(0), 100)]
    assert_same_rows(
        read_stored_calls(loaded).filter(F.col("call_date") == day(0)), expected
    )


def test_validation_and_id_assignment_avoid_full_fact_table_scan(
    spark, loaded, monkeypatch
):
    original_read, full_scans = Snapshot.read, []

    def spy_read(snapshot, table, partitions=None):
        full_scans.append(table if partitions is None else None)
        return original_read(snapshot, table, partitions)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    incremental.run_nightly_refresh(
        loaded, made_up.exports(spark, enterprise=BATCH), "night"
    )
    recorded_stats = get_fact_stats(loaded.snapshot())
    assert FACT not in full_scans
    loaded.store(FACT, loaded.read(FACT))
    assert (
        not loaded.snapshot().figures(FACT)
        and get_fact_stats(loaded.snapshot()) == recorded_stats
    )


def test_import_computes_stats_during_write(spark, warehouse, monkeypatch):
    staging_df = made_up.staging(
        spark, version("A"), version("B", duration_sec=0), version("C", agent_num=None)
    )
    monkeypatch.setattr(
        type(staging_df),
        "collect",
        lambda _: pytest.fail("the rows were scanned again"),
    )
    loading.import_warehouse(warehouse, staging_df, made_up.org_chart(spark))
    assert get_fact_stats(warehouse.snapshot()) == FactStats(
        rows=2, invalid_rows=1, greatest_id=2
    )
    assert loading.last_staging_id(warehouse.snapshot()) == 3


def test_import_stats_handle_nulls_duplicates_withdrawn_rows_and_empty_input(
    spark, loaded
):
    withdrawal.withdraw_export(loaded, "enterprise", night(5))
    duplicate_row = version("copied", stg_call_raw_id=7, duration_sec=-1)
    null_row = version(None, stg_call_raw_id=None, call_date=None, duration_sec=None)
    staging_df = made_up.staging(
        spark,
        duplicate_row,
        duplicate_row,
        null_row,
        version("out", stg_call_raw_id=9, load_ts=night(5)),
    )
    loading.import_staging(loaded, staging_df)
    loading.import_fact(
        loaded,
        current_calls(made_up.staging(spark, duplicate_row, duplicate_row, null_row)),
    )
    assert (
        get_fact_stats(loaded.snapshot()),
        loading.last_staging_id(loaded.snapshot()),
    ) == (FactStats(2, 1, 7), 9)
    for empty_df in (loaded.read(STAGING).filter("agent_num = 5"), staging_df.limit(0)):
        loading.import_staging(loaded, empty_df)
        loading.import_fact(loaded, current_calls(empty_df))
        assert get_fact_stats(loaded.snapshot()) == FactStats(0, 0, 0)
        assert loading.last_staging_id(loaded.snapshot()) == 0


def test_large_nightly_batch_is_not_rescanned_for_row_count(
    cramped_spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(cramped_spark, str(tmp_path))
    exports_df = made_up.exports(cramped_spark, enterprise=BATCH)
    scanned_files = []
    original_count = type(exports_df).count

    def spy_count(df):
        scanned_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(type(exports_df), "count", spy_count)
    assert incremental.run_nightly_refresh(
        warehouse, exports_df.limit(0), "quiet night"
    )
    assert incremental.run_nightly_refresh(warehouse, exports_df, "night")
    assert not [file for file in scanned_files if STAGING.name in file]
    assert warehouse.read(FACT).count() == 4


def test_retried_withdrawal_matches_rebuild_without_export(any_spark, tmp_path):
    bad_export = {"source_system": "enterprise", "load_ts": night(3)}
    retained_rows = [
        version("restored", agent_num=5),
        version("newer", load_ts=night(4)),
        version("removed", agent_num=None),
    ]
    withdrawn_rows = [
        version(call_ref, call_date=day(1), **bad_export)
        for call_ref in ("restored", "removed", "removed", "newer")
    ]
    warehouse = Warehouse(any_spark, str(tmp_path))
    staging_df = made_up.staging(any_spark, *retained_rows, *withdrawn_rows)
    loading.import_warehouse(
        warehouse, staging_df, made_up.org_chart(any_spark, (1, "M1"))
    )
    incremental.enable_daily_totals(warehouse)
    for after_commit in (False, True):
        with stopping_at_commit(1, after_commit):
            withdrawal.withdraw_export(warehouse, *bad_export.values())
    outcomes_df = withdrawal.withdraw_export(warehouse, *bad_export.values()).select(
        "call_ref", "outcome", "new_agent_num"
    )
    assert_same_rows(
        outcomes_df, [("restored", "restored", 5), ("removed", "removed", None)]
    )
    rebuilt_df = current_calls(made_up.staging(any_spark, *retained_rows)).select(
        *CALL_COLUMNS
    )
    assert_same_rows(warehouse.read(FACT).select(*CALL_COLUMNS), rebuilt_df)
    assert_same_rows(warehouse.read(AGENT_DAYS), agent_days(rebuilt_df))
    assert (
        warehouse.read(withdrawal.WITHDRAWN_ROWS).count() == 4
        and get_fact_stats(warehouse.snapshot()).rows == 2
    )

    loading.import_staging(warehouse, staging_df)
    late_exports_df = made_up.exports(
        any_spark, enterprise=[make_export_row("late", load_timestamp=str(night(3)))]
    )
    incremental.run_nightly_refresh(warehouse, late_exports_df, "night")
    assert warehouse.read(STAGING).count() == 3
    assert warehouse.read(QUARANTINE).first().reject_reason == "withdrawn_export"


def test_withdrawal_rewrites_each_staged_batch_without_sorting(
    cramped_spark, tmp_path, monkeypatch
):
    bad_export = {"source_system": "enterprise", "load_ts": night(3)}
    retained_rows = [version(f"C{i}") for i in range(150)]
    warehouse = Warehouse(cramped_spark, str(tmp_path))
    with warehouse.transaction() as txn:
        for batch_id, batch_rows in {
            "first": retained_rows[:70],
            "second": retained_rows[70:],
            "third": [],
        }.items():
            batch_df = made_up.staging(
                cramped_spark, *batch_rows, version("C1", **bad_export)
            )
            txn.add_batch(
                {STAGING: batch_df.selectExpr("*", "NULL AS line_no")}, batch_id
            )
    loading.import_fact(warehouse, current_calls(warehouse.read(STAGING)))
    plans, original_replace = [], Transaction.replace

    def spy_replace(txn, table, df, partitions=None):
        if table is STAGING:
            plans.append(physical_plan(df))
        original_replace(txn, table, df, partitions)

    monkeypatch.setattr(Transaction, "replace", spy_replace)
    withdrawal.withdraw_export(warehouse, *bad_export.values())
    # Spark's writer sorts by the partition column unless it is a constant.
    assert sorted(re.findall(r"(\w+) AS batch#", "".join(plans))) == [
        "first",
        "second",
        "third",
    ]
    assert dict(warehouse.read(STAGING).groupBy("batch").count().collect()) == {
        "first": 70,
        "second": 80,
    }
    rebuilt_df = current_calls(made_up.staging(cramped_spark, *retained_rows))
    assert_same_rows(
        warehouse.read(FACT).select(*CALL_COLUMNS), rebuilt_df.select(*CALL_COLUMNS)
    )


def test_nightly_batch_wins_ties_with_externally_staged_calls(spark, warehouse):
    loading.import_fact(
        warehouse,
        current_calls(made_up.staging(spark, version("C1", stg_call_raw_id=2**40))),
    )
    incremental.run_nightly_refresh(
        warehouse,
        made_up.exports(spark, enterprise=[make_export_row("C1", duration_sec="7")]),
        "n",
    )
    assert_same_rows(read_stored_calls(warehouse), [("C1", 1, day(0), 7)])


def test_rejected_nightly_batch_changes_nothing_and_can_be_retried(spark, loaded):
    before_df = loaded.read(FACT)
    with pytest.raises(LoadRejectedError):
        incremental.run_nightly_refresh(
            loaded,
            made_up.exports(spark, enterprise=[make_export_row("C", duration_sec="0")]),
            "n",
        )
    assert_same_rows(loaded.read(FACT), before_df)
    assert incremental.run_nightly_refresh(
        loaded, made_up.exports(spark, enterprise=[make_export_row("C")]), "n"
    )


def test_existing_invalid_row_blocks_refresh_until_corrected(spark, warehouse):
    staging_df = made_up.staging(spark, version("bad", duration_sec=0))
    loading.import_warehouse(warehouse, staging_df, made_up.org_chart(spark))
    with pytest.raises(LoadRejectedError):
        incremental.run_nightly_refresh(
            warehouse,
            made_up.exports(spark, enterprise=[make_export_row("other")]),
            "first",
        )
    assert incremental.run_nightly_refresh(
        warehouse, made_up.exports(spark, enterprise=[make_export_row("bad")]), "second"
    )


def test_corrections_restate_totals_and_are_idempotent(spark, loaded):
    corrections_df = made_up.exports(spark, qa_corrections=BATCH)
    incremental.enable_daily_totals(loaded)
    incremental.apply_corrections(loaded, corrections_df, "first")
    outcomes = [
        row.outcome
        for row in loaded.read(incremental.CORRECTION_LOG).orderBy("line_no").collect()
    ]
    assert outcomes == [
        "replaced",
        "replaced",
        "stale",
        "superseded",
        "inserted",
        "rejected",
    ]
    assert_same_rows(read_stored_calls(loaded), EXPECTED_MERGED_ROWS)
    assert_same_rows(loaded.read(AGENT_DAYS), agent_days(loaded.read(FACT)))
    assert (day(0), 1, 1, 0, 100, 0, 1, 0, "first") in loaded.read(
        incremental.RESTATEMENTS
    ).collect()

    files_before = sorted(loaded.read(FACT).inputFiles())
    for batch_id in ("first", "second"):
        incremental.apply_corrections(loaded, corrections_df, batch_id)
        assert sorted(loaded.read(FACT).inputFiles()) == files_before
    assert_same_rows(loaded.read(AGENT_DAYS), agent_days(loaded.read(FACT)))


def test_corrections_can_be_reapplied_after_full_load_overwrites_them(spark, loaded):
    corrections_df = made_up.exports(
        spark,
        qa_corrections=[
            make_export_row("C0", duration_sec="9", load_timestamp=LATER_TIMESTAMP)
        ],
    )
    incremental.apply_corrections(loaded, corrections_df, "review")
    loading.import_fact(loaded, made_up.calls(spark, (1, 0, 100)))
    incremental.apply_corrections(loaded, corrections_df, "review")
    assert_same_rows(read_stored_calls(loaded), [("C0", 1, day(0), 9)])


def test_backfill_loads_late_arriving_rows_for_processed_week(spark, warehouse):
    assert incremental.backfill(warehouse, made_up.staging(spark, version("C1"))) == [
        day(0)
    ]
    assert incremental.backfill(
        warehouse, made_up.staging(spark, version("C1"), version("C2"))
    ) == [day(0)]
    assert (
        warehouse.read(FACT).count()
        == warehouse.read(incremental.LOAD_LOG).first().fact_rows
        == 2
    )


def test_full_load_refreshes_materialized_daily_totals(spark, loaded):
    incremental.enable_daily_totals(loaded)
    loading.import_fact(loaded, made_up.calls(spark, (4, 9, 30)))
    assert_same_rows(loaded.read(AGENT_DAYS), [(day(9), 4, 1, 30, 1)])


def test_backfill_resumes_from_persisted_state(spark, awkward_dir, tmp_path):
    staging_df = Inputs(spark, awkward_dir).staging()
    for after_commit in (False, True):
        with stopping_at_commit(3, after_commit):
            incremental.backfill(Warehouse(spark, str(tmp_path)), staging_df)
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read(incremental.LOAD_LOG).count() == 3
    incremental.backfill(warehouse, staging_df)
    assert incremental.backfill(warehouse, staging_df) == []
    assert_matches_sql(
        warehouse.read(incremental.LOAD_LOG),
        awkward_dir,
        sql_for("resume_incremental_load"),
    )
    assert_matches_sql(
        warehouse.read(FACT).select(*CALL_COLUMNS), awkward_dir, sql_for("dedup_latest")
    )


def make_version_in_week(week, call_ref, **overrides):
    return version(
        call_ref,
        **{"ingested_at": night(7 * week), "load_ts": night(7 * week), **overrides},
    )


def test_backfill_reads_and_rewrites_only_calls_with_later_versions(
    any_spark, tmp_path, monkeypatch
):
    versions = [
        make_version_in_week(week, call_ref)
        for week in range(4)
        for call_ref in ("again", f"once{week}")
    ]
    warehouse = Warehouse(any_spark, str(tmp_path))
    staging_df = made_up.staging(any_spark, *versions)
    incremental.backfill(warehouse, staging_df, max_batches=1)
    target_refs_per_merge = []
    original_plan_merge = merging.plan_merge

    def spy_plan_merge(target_df, batch_df):
        target_refs_per_merge.append([row.call_ref for row in target_df.collect()])
        return original_plan_merge(target_df, batch_df)

    monkeypatch.setattr(merging, "plan_merge", spy_plan_merge)
    incremental.backfill(warehouse, staging_df)
    assert target_refs_per_merge == [["again"]] * 3
    write_counts_df = (
        any_spark.read.parquet(f"{tmp_path}/{FACT.name}").groupBy("call_ref").count()
    )
    assert dict(write_counts_df.filter("call_ref != 'again'").collect()) == {
        "once0": 2,
        "once1": 1,
        "once2": 1,
        "once3": 1,
    }
    assert_same_rows(
        warehouse.read(FACT).select(*CALL_COLUMNS),
        current_calls(staging_df).select(*CALL_COLUMNS),
    )


@pytest.mark.parametrize("first_run", [1, 3, None])
def test_backfill_handles_null_keys_duplicates_and_stale_rows_from_any_resume_point(
    spark, warehouse, first_run
):
    stale_fields = {"load_ts": night(-1)}
    duplicate_row = make_version_in_week(
        2, "moved", stg_call_raw_id=99, call_date=day(3), duration_sec=7
    )
    staging_df = made_up.staging(
        spark,
        *[
            make_version_in_week(0, None),
            make_version_in_week(0, "moved"),
            make_version_in_week(0, "undated", call_date=None, reason=None),
        ],
        *[make_version_in_week(1, "moved", agent_num=None)],
        *[
            make_version_in_week(2, None),
            duplicate_row,
            duplicate_row,
            make_version_in_week(2, "undated", **stale_fields),
        ],
        *[make_version_in_week(3, "moved", **stale_fields)],
    )
    assert incremental.backfill(warehouse, staging_df.limit(0)) == []
    incremental.backfill(warehouse, staging_df, first_run)
    incremental.backfill(warehouse, staging_df)
    expected_log = [
        (day(0), 3, 0, 3, 0, 0, 3, 300),
        (day(7), 1, 1, 0, 0, 0, 3, 300),
        (day(14), 4, 0, 1, 1, 1, 4, 307),
        (day(21), 1, 0, 0, 0, 1, 4, 307),
    ]
    assert_same_rows(warehouse.read(incremental.LOAD_LOG), expected_log)
    null_key_rows = [(None, 1, day(0), 100)] * 2
    assert_same_rows(
        read_stored_calls(warehouse),
        [*null_key_rows, ("moved", 1, day(3), 7), ("undated", 1, None, 100)],
    )
    assert get_fact_stats(warehouse.snapshot()).rows == 4


def test_large_batches_are_deduplicated_and_flagged_in_one_shuffle_without_a_count(
    cramped_spark, monkeypatch
):
    versions = [
        make_version_in_week(week, f"C{i}") for i in range(80) for week in range(2)
    ]
    staging_df = made_up.staging(cramped_spark, *versions).withColumn(
        "week", F.col("ingested_at").cast("date")
    )
    monkeypatch.setattr(
        type(staging_df), "count", lambda _: pytest.fail("staging was counted again")
    )
    flagged_df = merging.flag_superseded_calls(
        current_calls(staging_df, per=["week"], row_count=len(versions)), "week"
    )
    assert physical_plan(flagged_df).count("Exchange") == 1
    assert (
        sorted(row[-2:] for row in flagged_df.collect())
        == [(day(0), True)] * 80 + [(day(7), False)] * 80
    )


def test_upsert_agents_is_idempotent(spark, loaded):
    org_chart_df = made_up.org_chart(spark, (1, None), (2, "M2"))
    first_result = incremental.upsert_agents(loaded, org_chart_df, "spring").collect()
    assert {row.agent_num: row.change_kind for row in first_result} == {
        1: "transferred",
        2: "added",
    }
    second_result = incremental.upsert_agents(loaded, org_chart_df, "spring").collect()
    assert_same_rows(
        [row[:4] for row in second_result], [row[:4] for row in first_result]
    )
    assert {row.change_kind for row in second_result} == {"unchanged"}
    assert loaded.read(incremental.AGENT_CHANGES).count() == 2
