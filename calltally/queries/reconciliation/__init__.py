"""Control totals and reconciliation checks between independently defined metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from calltally.jobs.reporting import reconcile
from calltally.plans import controls, reports
from calltally.plans.reconciliation import compare_dedup_rules
from calltally.queries.inputs import Inputs
from calltally.storage.warehouse import Warehouse


def reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reports against the independently defined measures at every shared grain."""
    inputs = Inputs(spark, data_dir)
    return reconcile(
        Warehouse.temporary(spark), inputs.calls(), inputs.agents(), inputs.managers()
    )


def reconcile_dedup_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that file consolidation and the warehouse load deduplicate to different versions."""
    return compare_dedup_rules(Inputs(spark, data_dir).exports())


def recon_dedup_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for one row per call in both the deduplicated calls and staging. Staging is expected to fail."""
    return controls.integrity_of_staging_and_calls(Inputs(spark, data_dir).staging())


def recon_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfiltered control totals for calls, handle time, resolution rate and agents."""
    return controls.grand_totals(Inputs(spark, data_dir).calls())


def recon_agent_day(
    spark: SparkSession, data_dir: str, check_date: date | None = None
) -> DataFrame:
    """Return the agent scorecard for one date (the earliest by default) as a control for agent-level measures."""
    inputs = Inputs(spark, data_dir)
    ranked_df = reports.ranked_agent_days(
        controls.agent_totals_for_date(inputs.calls(), check_date), inputs.agents()
    )
    return reports.sort_report(ranked_df, "agent_scorecard").select(
        "call_date",
        "manager_id",
        "agent_num",
        "calls_handled",
        "avg_handle_time_sec",
        "resolution_rate",
        "rank_within_team_by_volume",
    )


def recon_manager_day(
    spark: SparkSession, data_dir: str, check_date: date | None = None
) -> DataFrame:
    """Return the manager rollup for one date (the earliest by default) as a control for team-level measures."""
    inputs = Inputs(spark, data_dir)
    rollup_df = reports.manager_rollup(
        controls.agent_totals_for_date(inputs.calls(), check_date),
        inputs.agents(),
        inputs.managers(),
    )
    return reports.sort_report(rollup_df, "manager_rollup")


def recon_unmapped_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of calls handled by agents missing from the org chart."""
    inputs = Inputs(spark, data_dir)
    return reports.unmapped_share(inputs.days(), inputs.agents()).orderBy("call_date")


def daily_volume_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that team totals plus unmapped volume equal the total call count for each day."""
    inputs = Inputs(spark, data_dir)
    return controls.volume_balance(inputs.days(), inputs.agents(), inputs.managers())


def recon_avg_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 agent-days with the largest error from truncating average handle time to whole seconds."""
    return controls.truncation_losses(Inputs(spark, data_dir).days())


def truncation_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent-days whose speed rank would change if averages were truncated to whole seconds."""
    inputs = Inputs(spark, data_dir)
    return controls.truncation_rank_changes(inputs.days(), inputs.agents())


def recon_window_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where an agent's last seven working days span more than seven calendar days."""
    return controls.overlong_windows(Inputs(spark, data_dir).days())


def rolling_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between each agent's seven-working-day and seven-calendar-day averages."""
    return controls.rolling_definition_gap(Inputs(spark, data_dir).days())
