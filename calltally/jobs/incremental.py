"""Incremental warehouse loads. Each batch is one atomic commit, so it is applied exactly once or not at all."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.functions.dates import week_start
from calltally.functions.metrics import sum_or_zero
from calltally.jobs.gate import raise_if_invalid
from calltally.jobs.loading import last_staging_id, stage_batch
from calltally.jobs.merge import (
    apply_merge,
    get_fact_stats,
    merge_calls,
    prepare_merge,
    compute_restated_totals,
    isolate_matched_calls,
)
from calltally.plans import merging, standardize
from calltally.plans.calls import agent_days, current_calls
from calltally.plans.dimensions import refreshed_agents
from calltally.schemas import AGENT_DAYS, DIM_AGENT, DIM_DATE, FACT, STAGING
from calltally.session import run_in_parallel
from calltally.storage.scratch import checkpoint, materialize_as_parquet
from calltally.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

CORRECTION_LOG = Table("correction_log", partition="batch")
REJECTED_CORRECTIONS = Table("rejected_corrections", partition="batch")
AGENT_CHANGES = Table("agent_changes", partition="batch")
RESTATEMENTS = Table(
    "restated_agent_days",
    "call_date date, agent_num bigint, old_calls bigint, new_calls bigint, old_duration_sec bigint, "
    "new_duration_sec bigint, old_resolved bigint, new_resolved bigint, batch string",
    partition="batch",
)
LOAD_LOG = Table(
    "load_log",
    "batch_week date, rows_read bigint, rows_skipped bigint, calls_inserted bigint, calls_replaced bigint, "
    "calls_kept bigint, fact_rows bigint, fact_duration_sec bigint",
    partition="batch_week",
)


def enable_daily_totals(warehouse: Warehouse) -> None:
    """Materialize totals per date and agent if they do not exist yet. Subsequent loads and merges maintain them."""
    if warehouse.snapshot().has(AGENT_DAYS):
        return
    with warehouse.transaction() as txn:
        txn.create_if_absent(AGENT_DAYS, RESTATEMENTS)
        if txn.partitions(FACT):
            txn.replace(AGENT_DAYS, agent_days(txn.read(FACT)))


def run_nightly_refresh(warehouse: Warehouse, exports: DataFrame, batch: str) -> bool:
    """Stage a batch of exports, merge it into the fact table and extend the dimensions, all in one commit.

    Returns False if a batch with this name was already ingested. Raises ``LoadRejectedError`` without
    committing if the merged table would contain a call with a non-positive duration.
    """
    if batch in warehouse.snapshot().partitions(STAGING):
        log.info("Batch %s was already taken in", batch)
        warehouse.register_tables()
        return False

    with warehouse.transaction() as txn:
        txn.create_if_absent(FACT, DIM_AGENT, DIM_DATE)
        usable_rows = stage_batch(txn, exports, batch, last_staging_id(txn))
        merge = merge_calls(
            txn, current_calls(txn.read(STAGING, [batch]), row_count=usable_rows), batch
        )
        fact_stats = get_fact_stats(txn)
        raise_if_invalid(fact_stats.invalid_rows, fact_stats.rows)
    log.info(
        "Batch %s: %d calls inserted, %d replaced, %d kept",
        batch,
        merge.inserted,
        merge.replaced,
        merge.kept,
    )
    return True


def apply_corrections(warehouse: Warehouse, corrections: DataFrame, batch: str) -> None:
    """Upsert late-arriving corrections directly into the fact table, regardless of their age or duration.

    The outcome of every row is recorded in ``correction_log``, and malformed rows are quarantined in
    ``rejected_corrections``. If daily totals are enabled, ``restated_agent_days`` lists the totals that
    changed. Reapplying a batch leaves both the calls and its original log unchanged.
    """
    validated = checkpoint(standardize.validate_exports(corrections))
    with warehouse.transaction() as txn:
        merge = prepare_merge(txn, merging.deduplicate_corrections(validated))
        if not merge.dates and batch in txn.partitions(CORRECTION_LOG):
            log.info("Corrections %s were already applied", batch)
            warehouse.register_tables()
            return
        audit_tables = {
            CORRECTION_LOG: merging.correction_log(
                validated, merge.changes, txn.read(FACT)
            ),
            REJECTED_CORRECTIONS: standardize.rejected(validated),
        }
        if txn.has(AGENT_DAYS):
            audit_tables[RESTATEMENTS] = merging.changed_agent_days(
                compute_restated_totals(txn, merge)
            )
        run_in_parallel(
            txn.spark,
            lambda: apply_merge(txn, merge, batch),
            lambda: txn.add_batch(audit_tables, batch),
        )


def backfill(
    warehouse: Warehouse, staging: DataFrame, max_batches: int | None = None
) -> list[date]:
    """Merge staging history into the fact table one ingestion week at a time, and return the weeks processed.

    Each week is committed with its ``load_log`` row, which is the only state a later run needs to resume.
    A logged week is reprocessed only if its row count has grown. ``max_batches`` limits the weeks per run.

    A multi-week run stores calls that reappear in a later week separately from the rest. Each week then
    reads and rewrites only those calls instead of the whole fact table.
    """
    with warehouse.transaction() as setup_txn:
        setup_txn.create_if_absent(FACT, LOAD_LOG)
    weekly_staging = staging.withColumn(
        "week", week_start(F.col("ingested_at").cast("date"))
    )
    weeks = (
        weekly_staging.groupBy("week")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("agent_num").isNull()))
        .collect()
    )
    logged_counts = dict(
        setup_txn.read(LOAD_LOG).select("batch_week", "rows_read").collect()
    )
    pending = sorted(
        counts for counts in weeks if counts.rows > logged_counts.get(counts.week, 0)
    )[:max_batches]
    batch_weeks = [counts.week for counts in pending]
    if not pending:
        return batch_weeks

    multi_week = len(pending) > 1
    usable_rows = sum(rows - skipped for _, rows, skipped in pending)
    calls = current_calls(
        weekly_staging.filter(F.col("week").isin(batch_weeks)),
        per=["week"],
        row_count=usable_rows,
    )
    # Filters on timestamp_ntz are not pushed down to Parquet, so partition once instead of scanning staging per week.
    batches = materialize_as_parquet(
        merging.flag_superseded_calls(calls, "week") if multi_week else calls,
        partition="week",
    )
    fact_rows, fact_duration_sec = (
        setup_txn.read(FACT).agg(F.count("*"), sum_or_zero("duration_sec")).first()
    )
    for batch_week, *row_counts in pending:
        with warehouse.transaction() as txn:
            if multi_week and batch_week == batch_weeks[0]:
                isolate_matched_calls(txn, batches, usable_rows)
            merge = prepare_merge(
                txn, batches.filter(F.col("week") == batch_week).drop("week")
            )
            fact_rows += merge.inserted
            fact_duration_sec += merge.added_seconds
            entry = [
                batch_week,
                *row_counts,
                merge.inserted,
                merge.replaced,
                merge.kept,
                fact_rows,
                fact_duration_sec,
            ]
            log_row = create_literal_df(txn.spark, [entry], LOAD_LOG.columns)
            run_in_parallel(
                txn.spark,
                partial(apply_merge, txn, merge, f"backfill-{batch_week}"),
                partial(txn.replace, LOAD_LOG, log_row, [batch_week.isoformat()]),
            )
        log.info(
            "Backfilled the week of %s; the fact table has %d rows",
            batch_week,
            fact_rows,
        )
    return batch_weeks


def upsert_agents(
    warehouse: Warehouse, staff_export: DataFrame, batch: str
) -> DataFrame:
    """Upsert a newer staff export into the agent dimension and record the changes in ``agent_changes``.

    Returns the full dimension with each agent's previous manager and change type.
    """
    with warehouse.transaction() as txn:
        agents = checkpoint(refreshed_agents(txn.read(DIM_AGENT), staff_export))
        txn.replace(DIM_AGENT, agents)
        if batch not in txn.partitions(AGENT_CHANGES):
            txn.add_batch(
                {AGENT_CHANGES: agents.filter(F.col("change_kind") != "unchanged")},
                batch,
            )
    return txn.read(DIM_AGENT).join(
        agents.select("agent_num", "previous_manager_id", "change_kind"), "agent_num"
    )
