"""Full loads: staging from exports, and the fact table and dimensions from staging."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from calltally.errors import ConstraintViolationError
from calltally.functions.metrics import sum_or_zero
from calltally.jobs.gate import raise_if_invalid
from calltally.jobs.merge import FactStats, fact_stats_aggregates, get_fact_stats
from calltally.jobs.views import publish_views
from calltally.jobs.withdrawal import is_withdrawn
from calltally.plans import standardize
from calltally.plans.calls import agent_days, current_calls
from calltally.plans.dimensions import (
    agent_dimension,
    date_dimension,
    deduplicate_org_chart,
)
from calltally.plans.merging import INSERTED
from calltally.plans.quality import (
    fact_quality_counts,
    fact_violations,
    table_violations,
    flag_duplicate_keys,
)
from calltally.schemas import (
    AGENT_DAYS,
    DIM_AGENT,
    DIM_DATE,
    DIM_MANAGER,
    FACT,
    QUARANTINE,
    STAGING,
)
from calltally.session import run_in_parallel
from calltally.sources.feeds import Delivery
from calltally.storage.scratch import checkpoint
from calltally.storage.warehouse import Snapshot, Table, Transaction, Warehouse

log = logging.getLogger(__name__)

FULL_LOAD = "full_load"
CONSTRAINT_REPORT = Table("constraint_report")

_LAST_STAGING_ID = "last_staging_id"


def stage_batch(txn: Transaction, exports: DataFrame, batch: str, after_id: int) -> int:
    """Append export rows to staging with ids above ``after_id``, and quarantine rejected rows.

    Returns the number of staged rows with a non-null ``agent_num``.
    """
    withdrawn_reason = F.when(
        is_withdrawn(txn, "source", "typed.load_ts"), "withdrawn_export"
    )
    validated = standardize.validate_for_staging(exports)
    validated = standardize.checkpoint_validated(
        validated.withColumn(
            "reject_reason", F.coalesce("reject_reason", withdrawn_reason)
        )
    )
    validated, txn.marks[_LAST_STAGING_ID] = standardize.with_staging_ids(
        validated, after_id
    )
    staged = standardize.staging_rows(validated).withColumn("ingested_at", txn.now)
    observation = Observation()
    observed = staged.observe(observation, F.count("agent_num").alias("usable"))
    txn.add_batch(
        {STAGING: observed, QUARANTINE: standardize.rejected(validated)}, batch
    )
    return observation.get["usable"]


def load_staging(warehouse: Warehouse, exports: DataFrame) -> None:
    """Overwrite the staging and quarantine tables with the rows from ``exports``."""
    with warehouse.transaction() as txn:
        txn.truncate(STAGING, QUARANTINE)
        stage_batch(txn, exports, FULL_LOAD, after_id=0)


def last_staging_id(snapshot: Snapshot) -> int:
    """Return the highest id in use, including ids that backfills and streams wrote directly to the fact table."""
    return max(
        snapshot.marks.get(_LAST_STAGING_ID, 0), get_fact_stats(snapshot).greatest_id
    )


def import_staging(warehouse: Warehouse, staging: DataFrame) -> None:
    """Overwrite staging with typed call versions from a legacy system, preserving their ids and ingest times."""
    with warehouse.transaction() as txn:
        _replace_staging(txn, staging)


def import_fact(warehouse: Warehouse, calls: DataFrame) -> None:
    """Overwrite the fact table with a legacy system's calls as is, leaving invalid rows to be corrected later."""
    with warehouse.transaction() as txn:
        _replace_fact(txn, calls)


def import_warehouse(
    warehouse: Warehouse, staging: DataFrame, org_chart: DataFrame
) -> None:
    """Import legacy staging data and derive the fact table and the agent and date dimensions, without validation."""
    with warehouse.transaction() as txn:

        def import_calls() -> None:
            _replace_fact(txn, current_calls(staging))
            calls = txn.read(FACT)
            txn.replace_all(
                {
                    DIM_AGENT: agent_dimension(deduplicate_org_chart(org_chart), calls),
                    DIM_DATE: date_dimension(calls),
                }
            )

        run_in_parallel(
            warehouse.spark, lambda: _replace_staging(txn, staging), import_calls
        )


def load_warehouse(
    warehouse: Warehouse, staging: DataFrame, org_chart: DataFrame, managers: DataFrame
) -> None:
    """Atomically overwrite the fact table and its three dimensions, and report constraint violations.

    Raises ``LoadRejectedError``, leaving all tables unchanged, if a winning version lacks a positive
    duration. Other violations are written to ``constraint_report`` and logged, but do not block the load.
    """
    calls = checkpoint(flag_duplicate_keys(current_calls(staging)))
    # A single pass over the calls feeds the quality gate, the constraint checks and both derived dimensions.
    quality_counts = checkpoint(fact_quality_counts(calls))
    totals = quality_counts.agg(
        sum_or_zero("calls"),
        sum_or_zero("positive_duration"),
        F.zeroifnull(F.max("greatest_id")),
    )
    stats = FactStats(*totals.first())
    raise_if_invalid(stats.invalid_rows, stats.rows)

    with warehouse.transaction() as txn:

        def load_dimensions() -> None:
            agents = agent_dimension(deduplicate_org_chart(org_chart), quality_counts)
            dimensions = {
                DIM_AGENT: agents,
                DIM_MANAGER: managers,
                DIM_DATE: date_dimension(quality_counts),
            }
            txn.replace_all(dimensions)
            loaded = {table: txn.read(table) for table in dimensions}
            violations = fact_violations(quality_counts, loaded[DIM_AGENT]).unionByName(
                table_violations(loaded)
            )
            txn.replace(CONSTRAINT_REPORT, violations)

        run_in_parallel(
            warehouse.spark, lambda: _replace_fact(txn, calls, stats), load_dimensions
        )
    for table, constraint, count in (
        txn.read(CONSTRAINT_REPORT).filter(F.col("violation_count") > 0).collect()
    ):
        log.warning("%d rows of %s break its %s constraint", count, table, constraint)


def load_warehouse_strict(
    warehouse: Warehouse, calls: DataFrame, agents: DataFrame, managers: DataFrame
) -> None:
    """Atomically overwrite the fact, agent and manager tables with exactly these rows, and rebuild the date dimension.

    Raises ``ConstraintViolationError`` before writing if any row violates a primary key, foreign key,
    not-null, check or length constraint.
    """
    checkpointed = run_in_parallel(
        warehouse.spark, *[partial(checkpoint, df) for df in (calls, agents, managers)]
    )
    inputs = dict(zip((FACT, DIM_AGENT, DIM_MANAGER), checkpointed))
    if (
        violations := table_violations(inputs)
        .filter(F.col("violation_count") > 0)
        .collect()
    ):
        raise ConstraintViolationError(
            {(table, constraint): count for table, constraint, count in violations}
        )
    calls = inputs.pop(FACT)
    with warehouse.transaction() as txn:
        run_in_parallel(
            warehouse.spark,
            lambda: _replace_fact(txn, calls),
            lambda: txn.replace_all(inputs | {DIM_DATE: date_dimension(calls)}),
        )


def rebuild(warehouse: Warehouse, delivery: Delivery) -> None:
    """Run the full pipeline: stage raw exports, load the fact table and dimensions, and publish the views.

    Raises ``LoadRejectedError`` if the load is rejected. Staging is committed first, so its rows can be inspected.
    """
    load_staging(warehouse, delivery.exports)
    load_warehouse(
        warehouse, warehouse.read(STAGING), delivery.org_chart, delivery.managers
    )
    publish_views(warehouse)


def _replace_staging(txn: Transaction, staging: DataFrame) -> None:
    observation = Observation()
    staging = staging.observe(
        observation, F.zeroifnull(F.max("stg_call_raw_id")).alias("greatest_id")
    )
    active_rows = staging.filter(~is_withdrawn(txn, "source_system", "load_ts"))
    txn.replace(
        STAGING,
        active_rows.withColumns({"line_no": F.lit(None), "batch": F.lit(FULL_LOAD)}),
    )
    txn.marks[_LAST_STAGING_ID] = observation.get["greatest_id"]


def _replace_fact(
    txn: Transaction, calls: DataFrame, stats: FactStats | None = None
) -> None:
    audit_columns = {
        "loaded_at": txn.now,
        "batch": F.lit(FULL_LOAD),
        "merge_action": F.lit(INSERTED),
    }
    if stats:
        txn.replace(FACT, calls.withColumns(audit_columns))
        txn.record(FACT, asdict(stats))
    else:
        txn.replace_and_record(
            FACT, calls.withColumns(audit_columns), fact_stats_aggregates()
        )
    if txn.has(AGENT_DAYS):
        txn.replace(AGENT_DAYS, agent_days(txn.read(FACT)))
