"""Reporting jobs that write the reports, the review queue, the reporting model and its reconciliation results."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.errors import DuplicateKeyError
from calltally.frames import create_literal_df, union_all
from calltally.functions.metrics import sum_or_zero
from calltally.measures import Model
from calltally.operators.compare import DIFFERENT, MATCHED
from calltally.operators.constraints import PrimaryKey, count_violations
from calltally.plans import controls, reports
from calltally.plans.calls import agent_days
from calltally.plans.dated import dated_report
from calltally.plans.dimensions import enrich_calls, is_unmapped
from calltally.plans.reconciliation import LAYER_CHECKS, ReportInputs, compare_layers
from calltally.schemas import DIM_AGENT, DIM_MANAGER, FACT, STATUS, column_names
from calltally.session import run_in_parallel
from calltally.storage.scratch import (
    checkpoint,
    checkpoint_by,
    checkpoint_if_shuffled,
    with_known_partitioning,
)
from calltally.storage.warehouse import Table, Warehouse

# Maps each morning report to the column summed for its control total.
CONTROL_COLUMNS = {
    "version_audit": "version_count",
    "agent_scorecard": "calls_handled",
    "rolling_7day_handle_time": "days_with_calls_in_window",
    "manager_rollup": "team_calls_handled",
    "unmapped_daily": "unmapped_call_count",
}

DATED_REPORTS = Table(
    "dated_reports",
    "section string, call_date date, manager_id string, manager_name string, agent_num bigint, agent_name string, "
    "calls_handled bigint, active_agents bigint, avg_handle_time_sec double, resolution_rate double, volume_rank int, "
    "speed_rank int, rolling_7day_avg_handle_time double, days_with_calls_in_window bigint, unmapped_call_pct double, "
    "dedup_integrity string",
    partition="call_date",
)
REVIEW_QUEUE = Table("unmapped_review_queue")
RECONCILIATION_FINDINGS = Table("reconciliation_findings")
REPORTING_MODEL = Table(
    "reporting_model",
    f"call_ref string, agent_num bigint, agent_name string, {STATUS} string, manager_id string, manager_name string, "
    "title string, call_date date, day_of_week tinyint, is_weekday boolean, iso_week tinyint, year_month string, "
    "duration_sec int, reason string, resolved_flag boolean, team_id string, winning_source string",
    partition="year_month",
)


def publish_morning_reports(
    warehouse: Warehouse,
    staging: DataFrame,
    calls: DataFrame,
    agents: DataFrame,
    managers: DataFrame,
) -> DataFrame:
    """Overwrite the staging version audit and the four manager reports with sorted results, in one commit.

    Calls are aggregated once, so all four manager reports use the same totals. Returns one row of
    control totals per report, computed from the written tables.
    """
    with warehouse.transaction() as txn:

        def write_reports(report_dfs: dict[str, DataFrame]) -> None:
            txn.replace_all(
                {
                    Table(name): reports.sort_report(report, name)
                    for name, report in report_dfs.items()
                }
            )

        def write_manager_reports() -> None:
            daily_totals = checkpoint(agent_days(calls))
            write_reports(
                {
                    "agent_scorecard": reports.agent_scorecard(
                        daily_totals, agents, managers
                    ),
                    "rolling_7day_handle_time": reports.rolling_handle_time(
                        daily_totals
                    ),
                    "manager_rollup": reports.manager_rollup(
                        daily_totals, agents, managers
                    ),
                    "unmapped_daily": reports.unmapped_daily(daily_totals, agents),
                }
            )

        run_in_parallel(
            warehouse.spark,
            write_manager_reports,
            lambda: write_reports({"version_audit": reports.version_audit(staging)}),
        )
    return union_all(
        _compute_control_totals(name, txn.read(Table(name))) for name in CONTROL_COLUMNS
    )


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    call_date = (
        F.col("call_date")
        if "call_date" in report.columns
        else F.lit(None).cast("date")
    )
    return report.agg(
        F.lit(name).alias("report_name"),
        F.count("*").alias("row_count"),
        sum_or_zero(CONTROL_COLUMNS[name]).alias("control_total"),
        F.min(call_date).alias("first_date"),
        F.max(call_date).alias("last_date"),
    )


def dated_reports(warehouse: Warehouse, day: date) -> DataFrame:
    """Write and return the reports and controls for ``day``, overwriting only that date's partition.

    Only the fact partitions for that date and the six preceding days are listed or read.
    """
    with warehouse.transaction() as txn:
        partition_ages = {
            value: (day - date.fromisoformat(value)).days
            for value in txn.partitions(FACT)
        }
        window_calls = txn.read(
            FACT,
            [
                value
                for value, age in partition_ages.items()
                if 0 <= age < reports.ROLLING_DAYS
            ],
        )
        sections = dated_report(
            window_calls, txn.read(DIM_AGENT), txn.read(DIM_MANAGER), day
        )
        txn.replace(DATED_REPORTS, sections, [day.isoformat()])
    return txn.read(DATED_REPORTS, [day.isoformat()])


def queue_unmapped_calls(
    warehouse: Warehouse, calls: DataFrame, agents: DataFrame
) -> DataFrame:
    """Overwrite the review queue with the flagged calls of agents missing from the org chart, and return it."""
    return warehouse.store(
        REVIEW_QUEUE, enrich_calls(calls, agents).filter(is_unmapped())
    )


def refresh_model(
    warehouse: Warehouse, calls: DataFrame, agents: DataFrame, managers: DataFrame
) -> Model:
    """Write calls denormalized with their agent, manager and calendar attributes, so that measures need no joins.

    Raises ``DuplicateKeyError`` if duplicate dimension keys would fan out the join. Calendar attributes
    are derived from the date, so they cannot cause fan-out.
    """
    constraints = {
        DIM_AGENT.name: [PrimaryKey("agent_num")],
        DIM_MANAGER.name: [PrimaryKey("manager_id")],
    }
    violations = count_violations(
        {DIM_AGENT.name: agents, DIM_MANAGER.name: managers}, constraints
    )
    if invalid_tables := [
        row.table_name for row in violations.collect() if row.violation_count
    ]:
        raise DuplicateKeyError(f"Repeated keys in {', '.join(invalid_tables)}")
    denormalized = Model(calls, agents, managers).rows(
        column_names(REPORTING_MODEL.columns)
    )
    return Model(warehouse.store(REPORTING_MODEL, denormalized))


def reconcile(
    warehouse: Warehouse, calls: DataFrame, agents: DataFrame, managers: DataFrame
) -> DataFrame:
    """Compare the reports with the measures at every shared grain, and write the mismatched rows.

    Returns one row of counts per check. Raises ``DuplicateKeyError`` first if any call is duplicated,
    since both layers would then agree on incorrect totals.
    """
    projected = calls.select(
        "call_ref", "agent_num", "call_date", "duration_sec", "resolved_flag"
    )
    # Freshly deduplicated calls are partitioned by call, so both layers can count distinct calls without reshuffling.
    calls = checkpoint_if_shuffled(with_known_partitioning(projected))
    integrity = checkpoint(controls.dedup_integrity(calls))
    row_count, distinct_calls, integrity_status = integrity.first()
    if integrity_status != controls.INTEGRITY_PASS:
        raise DuplicateKeyError(
            f"{row_count} fact rows hold only {distinct_calls} calls"
        )

    # Partition by agent: nearly every check joins or groups on it, and one row per agent per day limits skew.
    inputs, model = run_in_parallel(
        warehouse.spark,
        lambda: ReportInputs(
            calls,
            integrity,
            checkpoint_by(agent_days(calls), "agent_num"),
            agents,
            managers,
        ),
        lambda: Model(calls, agents, managers).with_daily_totals(by_agent=True),
    )

    def run_check(name: str) -> DataFrame:
        return checkpoint(compare_layers(inputs, model, name))

    findings = run_in_parallel(
        warehouse.spark, *[partial(run_check, name) for name in LAYER_CHECKS]
    )
    stored_findings = warehouse.store(RECONCILIATION_FINDINGS, union_all(findings))
    status_by_column = {
        "rows_matched": MATCHED,
        "rows_different": DIFFERENT,
        "report_only": "report_only",
        "measure_only": "measure_only",
    }
    all_checks = create_literal_df(
        warehouse.spark, [[name] for name in LAYER_CHECKS], "check_name string"
    )
    return (
        stored_findings.unionByName(all_checks, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            *[
                sum_or_zero(
                    F.when(F.col("status") == status, F.col("row_count"))
                ).alias(col)
                for col, status in status_by_column.items()
            ]
        )
    )
