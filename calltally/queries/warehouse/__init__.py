"""Full warehouse loads and incremental batch updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.errors import LoadRejectedError
from calltally.frames import create_empty_df
from calltally.jobs import incremental, loading, views, withdrawal
from calltally.plans.dimensions import agent_dimension, date_dimension
from calltally.plans.merging import KEPT
from calltally.plans.quality import cleaned_load_violations
from calltally.queries.inputs import Inputs
from calltally.schemas import (
    CALL_COLUMNS,
    CALL_SCHEMA,
    CORRECTION_FEED,
    DIM_AGENT,
    DIM_DATE,
    DIM_MANAGER,
    FACT,
    STAGING,
)
from calltally.storage.warehouse import Warehouse


def _build_call_warehouse(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    loading.import_fact(warehouse, inputs.calls())
    return warehouse


def load_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four feeds, keeping every version with its raw agent ID and arrival order, and return the table."""
    warehouse = Warehouse.temporary(spark)
    loading.load_staging(warehouse, Inputs(spark, data_dir).exports())
    return warehouse.read(STAGING).drop("ingested_at", "batch")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged version of each call before validation, so a rejected load can be inspected."""
    return Inputs(spark, data_dir).calls().select(*CALL_COLUMNS)


def cleaned_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and report the constraint violations left in the five core tables after deduplication."""
    inputs = Inputs(spark, data_dir)
    return cleaned_load_violations(
        inputs.staging(), inputs.calls(), inputs.agents(), inputs.managers()
    )


def load_call_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and dimension tables from staging and return the fact table.

    Returns an empty DataFrame if the load is rejected.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    try:
        loading.load_warehouse(
            warehouse, inputs.staging(), inputs.org_chart(), inputs.managers()
        )
    except LoadRejectedError:
        return create_empty_df(spark, CALL_SCHEMA)
    return warehouse.read(FACT).select(*CALL_COLUMNS)


def rebuild_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw feeds and return the published scorecard view.

    Returns an empty DataFrame if the load is rejected.
    """
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    try:
        loading.rebuild(warehouse, Inputs(spark, data_dir).delivery())
    except LoadRejectedError:
        return create_empty_df(spark, views.SCORECARD_SCHEMA)
    return views.read_view(warehouse, views.SCORECARD_VIEW)


def build_agent_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agent dimension from the org chart, adding a flagged row for each unmapped agent with calls."""
    inputs = Inputs(spark, data_dir)
    return Warehouse.temporary(spark).store(
        DIM_AGENT, agent_dimension(inputs.agents(), inputs.calls())
    )


def build_manager_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manager reference data as a typed dimension."""
    return Warehouse.temporary(spark).store(
        DIM_MANAGER, Inputs(spark, data_dir).managers()
    )


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a contiguous date dimension covering all call dates, padded by 30 days on each side."""
    return Warehouse.temporary(spark).store(
        DIM_DATE, date_dimension(Inputs(spark, data_dir).calls())
    )


def upsert_agent_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the refreshed org chart into the agent dimension, reporting transfers and newly mapped agents."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.store(DIM_AGENT, agent_dimension(inputs.agents(), inputs.calls()))
    return incremental.upsert_agents(
        warehouse, inputs.read("org_chart_refresh"), "staff_refresh"
    )


def nightly_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds into a warehouse seeded from staging and return each call with its merge action.

    Returns an empty DataFrame if the merge is rejected.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    batch = "nightly"
    loading.import_warehouse(warehouse, inputs.staging(), inputs.org_chart())
    try:
        incremental.run_nightly_refresh(warehouse, inputs.exports(), batch)
    except LoadRejectedError:
        return create_empty_df(spark, f"{CALL_SCHEMA}, merge_action string")
    merge_action = F.when(F.col("batch") == batch, F.col("merge_action")).otherwise(
        KEPT
    )
    return warehouse.read(FACT).select(
        *CALL_COLUMNS, merge_action.alias("merge_action")
    )


def apply_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the correction feed into the fact table and return the outcome of each correction row."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_call_warehouse(inputs)
    incremental.apply_corrections(
        warehouse, inputs.exports([CORRECTION_FEED]), "corrections"
    )
    return warehouse.read(incremental.CORRECTION_LOG).drop("batch")


def restate_agent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored daily totals from the correction feed and return the metrics that changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_call_warehouse(inputs)
    incremental.enable_daily_totals(warehouse)
    incremental.apply_corrections(
        warehouse, inputs.exports([CORRECTION_FEED]), "corrections"
    )
    return warehouse.read(incremental.RESTATEMENTS).drop("batch")


def withdraw_faulty_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the export that supplied the most fact rows and return the outcome for each affected call."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_call_warehouse(inputs)
    loading.import_staging(warehouse, inputs.staging())
    export_counts_df = warehouse.read(FACT).groupBy("winning_source", "load_ts").count()
    top_export = export_counts_df.orderBy(
        F.desc("count"), F.desc("load_ts"), "winning_source"
    ).first()
    if top_export is None:
        return create_empty_df(spark, withdrawal.WITHDRAWAL_LOG.columns).drop("export")
    return withdrawal.withdraw_export(
        warehouse, top_export.winning_source, top_export.load_ts
    )


def resume_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table in weekly batches over two runs and return the load log.

    The second run resumes from persisted state only.
    """
    staging_df = Inputs(spark, data_dir).staging()
    initial_warehouse = Warehouse.temporary(spark)
    incremental.backfill(initial_warehouse, staging_df, max_batches=2)
    resumed_warehouse = Warehouse(spark, initial_warehouse.root.path)
    incremental.backfill(resumed_warehouse, staging_df)
    return resumed_warehouse.read(incremental.LOAD_LOG)
