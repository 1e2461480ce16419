"""Queries that build the reporting model and evaluate its measures for dashboard pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.functions.dates import year_month
from calltally.jobs.reporting import refresh_model
from calltally.measures import (
    BASE_MEASURES,
    MEASURES,
    Filters,
    Model,
    evaluate,
    evaluate_levels,
)
from calltally.operators.groups import with_group_totals
from calltally.queries.inputs import Inputs
from calltally.schemas import MAPPED, STATUS
from calltally.storage.warehouse import Warehouse

WEEKDAYS_ONLY = {"is_weekday": True}


def build_reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each call with its agent, manager and date attributes, leaving org chart gaps visible."""
    inputs = Inputs(spark, data_dir)
    model = refresh_model(
        Warehouse.temporary(spark), inputs.calls(), inputs.agents(), inputs.managers()
    )
    return model.calls.drop("team_id", "winning_source")


def measures_on_request(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("week_start", "manager_id", "agent_num"),
    filters: Filters | None = WEEKDAYS_ONLY,
) -> DataFrame:
    """Evaluate measures with the given grain and filters; by default all fifteen per week, team and agent, on weekdays."""
    return evaluate(Inputs(spark, data_dir).model(), measures, by, filters)


def measures_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the base measures by week and manager, on weekdays only."""
    group_cols = ["week_start", "iso_week", "manager_id"]
    return evaluate(
        Inputs(spark, data_dir).model(), BASE_MEASURES, group_cols, WEEKDAYS_ONLY
    )


def measures_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the base measures at each drill-down level, from the grand total through months and managers to agents."""
    levels = {
        "total": [],
        "month": ["year_month"],
        "manager": ["manager_id"],
        "month_manager": ["year_month", "manager_id"],
        "month_manager_agent": ["year_month", "manager_id", "agent_num"],
    }
    return evaluate_levels(Inputs(spark, data_dir).model(), BASE_MEASURES, levels)


def measures_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the base measures by month and call reason, with each reason's share of the month's calls."""
    by_reason = evaluate(
        Model(Inputs(spark, data_dir).calls()), BASE_MEASURES, ["year_month", "reason"]
    )
    with_totals = with_group_totals(
        by_reason, ["year_month"], month_calls=F.sum("calls_handled")
    )
    return with_totals.select(
        *by_reason.columns,
        F.try_divide("calls_handled", "month_calls").alias("share_of_month"),
    )


def measure_agent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly within-team ranks by volume and speed. The filter to mapped agents does not affect the ranks."""
    inputs = Inputs(spark, data_dir)
    ranks = evaluate(
        Model(inputs.calls(), inputs.agents()),
        [
            "calls_handled",
            "avg_handle_time_sec",
            "rank_within_team_by_volume",
            "rank_within_team_by_speed",
        ],
        ["week_start", "agent_num", "team_id"],
        {STATUS: MAPPED},
    )
    return ranks.withColumnRenamed("team_id", "manager_id")


def measure_team_rank(
    spark: SparkSession, data_dir: str, managers: Sequence[str] | None = None
) -> DataFrame:
    """Rank all teams by weekly volume. ``managers`` filters the output rows without affecting the ranks."""
    filters = None if managers is None else {"manager_id": list(managers)}
    measures = ["calls_handled", "team_rank_by_volume"]
    return evaluate(
        Inputs(spark, data_dir).model(), measures, ["week_start", "manager_id"], filters
    )


def measure_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's rolling seven-calendar-day handle time for every date, including days off."""
    return evaluate(
        Model(Inputs(spark, data_dir).calls()),
        ["rolling_7day_avg_handle_time"],
        ["agent_num", "date_key"],
    )


def measure_rolling_7day_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-calendar-day handle time per team and overall, for dates in the latest month."""
    model = Inputs(spark, data_dir).model().with_daily_totals()
    latest_month = model.call_dates().agg(year_month(F.max("call_date"))).first()[0]
    levels = {"team": ["manager_id", "date_key"], "total": ["date_key"]}
    return evaluate_levels(
        model, ["rolling_7day_avg_handle_time"], levels, {"year_month": latest_month}
    )


def measure_rolling_7row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the control measure: each agent's handle time over their last seven working days, for every date."""
    return evaluate(
        Model(Inputs(spark, data_dir).calls()),
        ["rolling_7row_avg_handle_time"],
        ["agent_num", "date_key"],
    )


def measure_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly unmapped call count, agent count and share. These measures ignore the row's mapping status."""
    inputs = Inputs(spark, data_dir)
    measures = [
        "calls_handled",
        "unmapped_call_count",
        "unmapped_agent_count",
        "unmapped_call_pct",
    ]
    return evaluate(
        Model(inputs.calls(), inputs.agents()), measures, ["week_start", STATUS]
    )


def measure_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's validation measures by month: fact row count, distinct calls and the duplicate check result."""
    model = Model(Inputs(spark, data_dir).calls())
    return evaluate(
        model,
        ["fact_row_count", "distinct_call_refs", "dedup_integrity"],
        ["year_month"],
    )
