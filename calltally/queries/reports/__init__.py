"""Reports for managers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.frames import create_empty_df, union_all
from calltally.jobs import loading, reporting, views
from calltally.plans import coaching, reports
from calltally.plans.dimensions import agent_dimension
from calltally.queries.inputs import Inputs
from calltally.schemas import DIM_AGENT, DIM_MANAGER, FACT
from calltally.storage.warehouse import Warehouse

# Maps equivalent columns from views at different grains to a common name for the union.
_UNION_COLUMN_NAMES = {
    "calls_handled": "calls",
    "team_calls_handled": "calls",
    "unmapped_call_count": "calls",
    "active_agents": "agents",
    "unmapped_agent_count": "agents",
    "team_avg_handle_time_sec": "avg_handle_time_sec",
    "team_resolution_rate": "resolution_rate",
}


def _build_star_warehouse(inputs: Inputs, in_catalog: bool = False) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark, in_catalog)
    loading.import_fact(warehouse, inputs.calls())
    with warehouse.transaction() as txn:
        agents_df = agent_dimension(inputs.agents(), txn.read(FACT))
        txn.replace_all({DIM_AGENT: agents_df, DIM_MANAGER: inputs.managers()})
    return warehouse


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's daily volume, handle time and resolution rate, ranked within the team by volume and speed."""
    inputs = Inputs(spark, data_dir)
    scorecard_df = reports.agent_scorecard(
        inputs.days(), inputs.agents(), inputs.managers()
    )
    return reports.sort_report(scorecard_df, "agent_scorecard")


def rolling_7day_handle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's handle time over the trailing seven calendar days."""
    return reports.sort_report(
        reports.rolling_handle_time(Inputs(spark, data_dir).days()),
        "rolling_7day_handle_time",
    )


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per team, ranked by volume across all teams."""
    inputs = Inputs(spark, data_dir)
    rollup_df = reports.manager_rollup(
        inputs.days(), inputs.agents(), inputs.managers()
    )
    return reports.sort_report(rollup_df, "manager_rollup")


def unmapped_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily call volume for agents missing from the org chart, so totals still account for their calls."""
    inputs = Inputs(spark, data_dir)
    return reports.sort_report(
        reports.unmapped_daily(inputs.days(), inputs.agents()), "unmapped_daily"
    )


def unmapped_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the calls of agents missing from the org chart to a review queue, and list those agents."""
    inputs = Inputs(spark, data_dir)
    review_queue_df = reporting.queue_unmapped_calls(
        Warehouse.temporary(spark), inputs.calls(), inputs.agents()
    )
    return reports.unmapped_agents(review_queue_df).orderBy("agent_num")


def version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version count and source feeds for each call staged more than once."""
    return reports.sort_report(
        reports.version_audit(Inputs(spark, data_dir).staging()), "version_audit"
    )


def version_audit_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version count per feed for each call staged more than once."""
    return reports.version_audit_by_feed(Inputs(spark, data_dir).staging())


def dated_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calls and dimensions, then report on the day before the latest call date.

    Returns an empty DataFrame if there are no calls.
    """
    warehouse = _build_star_warehouse(Inputs(spark, data_dir))
    partition_dates = warehouse.snapshot().partitions(FACT)
    if not partition_dates:
        return create_empty_df(spark, reporting.DATED_REPORTS.columns)
    return reporting.dated_reports(
        warehouse, date.fromisoformat(partition_dates[-1]) - timedelta(days=1)
    )


def morning_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging, write the version audit and the four manager reports, and return their control totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return reporting.publish_morning_reports(
        warehouse, inputs.staging(), inputs.calls(), inputs.agents(), inputs.managers()
    )


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calls and dimensions, publish the three reporting views, and return the union of their rows."""
    warehouse = _build_star_warehouse(Inputs(spark, data_dir), in_catalog=True)
    views.publish_views(warehouse)
    view_dfs = [
        views.read_view(warehouse, name)
        .withColumnsRenamed(_UNION_COLUMN_NAMES)
        .withColumn("view_name", F.lit(name))
        for name in views.VIEWS
    ]
    return union_all(view_dfs, fill_missing=True).select(
        "view_name",
        "call_date",
        "manager_id",
        "manager_name",
        "agent_num",
        "agent_name",
        "calls",
        "agents",
        "avg_handle_time_sec",
        "resolution_rate",
        "rank_within_team_by_volume",
    )


def agent_standing_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent with their team for the current day and week, and report their handle time trend."""
    inputs = Inputs(spark, data_dir)
    return coaching.current_agent_standing(inputs.days(), inputs.agents())


def agent_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's volume and team rank with their previous working day."""
    inputs = Inputs(spark, data_dir)
    return coaching.day_over_day(inputs.days(), inputs.agents())


def coaching_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each agent's handle time and resolution rate against their teammates to find coaching candidates."""
    inputs = Inputs(spark, data_dir)
    return coaching.outlier_scores(inputs.calls(), inputs.agents())


def team_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's volume and handle time by weekday and hour for shift planning."""
    inputs = Inputs(spark, data_dir)
    return coaching.hourly_load(inputs.calls(), inputs.agents())


def qa_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1.5% random sample of each agent's calls for quality review."""
    return coaching.review_sample(Inputs(spark, data_dir).calls())
