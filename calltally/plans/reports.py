"""Daily reports for managers.

``days`` holds totals per date and agent. ``agents`` is the agent dimension, or only the agents in the org chart:
any agent missing from it is treated as unmapped. Results are unordered; ``ORDER`` defines each report's sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.functions.metrics import (
    count_calls_where,
    handle_time,
    headline_metrics,
    resolution_rate,
    sum_totals,
)
from calltally.operators.groups import highest_first, lowest_first, with_ranks
from calltally.operators.ordered import concat_in_order
from calltally.operators.rolling import calendar_days_window
from calltally.operators.skew import is_small
from calltally.plans.dimensions import enrich_totals, is_unmapped
from calltally.storage.scratch import checkpoint_if_shuffled

ROLLING_DAYS = 7

# Sort keys per report; a "-" prefix means descending.
ORDER = {
    "version_audit": ("-version_count", "call_ref"),
    "agent_scorecard": (
        "call_date",
        "manager_id",
        "rank_within_team_by_volume",
        "agent_num",
    ),
    "rolling_7day_handle_time": ("agent_num", "call_date"),
    "manager_rollup": ("call_date", "team_rank_by_volume", "manager_id"),
    "unmapped_daily": ("call_date",),
}


def sort_report(report: DataFrame, name: str) -> DataFrame:
    """Sort a report for display. Every sort order ends in a unique key, so ties cannot cause partition skew."""
    # A global sort scans its input twice, first to sample the range partition boundaries.
    df = report if is_small(report) else checkpoint_if_shuffled(report)
    return df.orderBy(
        *[F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in ORDER[name]]
    )


def version_audit(staging: DataFrame) -> DataFrame:
    """Return the version count and source feeds, latest first, for each call staged more than once."""
    calls = concat_in_order(
        staging,
        ["call_ref"],
        ["load_ts", "stg_call_raw_id"],
        "source_system",
        ", ",
        descending=True,
    )
    duplicates = calls.filter(F.col("row_count") > 1)
    return duplicates.withColumnsRenamed(
        {"row_count": "version_count", "listing": "sources_seen"}
    )


def version_audit_by_feed(staging: DataFrame) -> DataFrame:
    """Return the version count and latest export time per feed for each call staged more than once."""
    per_feed = staging.groupBy("call_ref", "source_system").agg(
        F.count("*").alias("feed_version_count"),
        F.max("load_ts").alias("latest_load_ts"),
    )
    counts = per_feed.withColumn(
        "version_count",
        F.sum("feed_version_count").over(Window.partitionBy("call_ref")),
    )
    return counts.filter(F.col("version_count") > 1)


def ranked_agent_days(days: DataFrame, agents: DataFrame) -> DataFrame:
    """Add agent attributes, headline metrics and within-team ranks. Agents without a manager form one team."""
    return with_ranks(
        enrich_totals(days, agents).select("*", *headline_metrics()),
        ["call_date", "manager_id"],
        rank_within_team_by_volume=highest_first("calls_handled"),
        rank_within_team_by_speed=lowest_first("avg_handle_time_sec"),
    )


def agent_scorecard(
    days: DataFrame, agents: DataFrame, managers: DataFrame
) -> DataFrame:
    """Return daily volume, handle time, resolution rate and within-team ranks per agent. All calls are included."""
    agents_with_managers = agents.join(
        managers.select("manager_id", "manager_name"), "manager_id", "left"
    )
    return ranked_agent_days(days, agents_with_managers).select(
        "call_date",
        "manager_id",
        "manager_name",
        "agent_num",
        "agent_name",
        "calls_handled",
        "avg_handle_time_sec",
        "resolution_rate",
        "rank_within_team_by_volume",
        "rank_within_team_by_speed",
    )


def rolling_handle_time(days: DataFrame) -> DataFrame:
    """Return each agent's daily average handle time and its unweighted rolling average over seven calendar days."""
    rolling_window = calendar_days_window(["agent_num"], "call_date", ROLLING_DAYS)
    return days.select(
        "agent_num",
        "call_date",
        handle_time().alias("daily_avg_handle_time"),
        F.avg(handle_time()).over(rolling_window).alias("rolling_7day_avg_handle_time"),
        F.count("*").over(rolling_window).alias("days_with_calls_in_window"),
    )


def manager_rollup(
    days: DataFrame, agents: DataFrame, managers: DataFrame
) -> DataFrame:
    """Return daily team metrics, ranked by volume. Calls without a known manager are intentionally excluded."""
    team_totals = (
        days.join(agents.select("agent_num", "manager_id"), "agent_num")
        .groupBy("call_date", "manager_id")
        .agg(*sum_totals(), F.count("*").alias("active_agents"))
    )
    team_metrics = team_totals.join(managers, "manager_id").select(
        "call_date",
        "manager_id",
        "manager_name",
        F.col("calls").alias("team_calls_handled"),
        "active_agents",
        handle_time().alias("team_avg_handle_time_sec"),
        resolution_rate().alias("team_resolution_rate"),
    )
    return with_ranks(
        team_metrics,
        ["call_date"],
        team_rank_by_volume=highest_first("team_calls_handled"),
    )


def unmapped_share(days: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the unmapped call count, agent count and share of all calls for each date with unmapped calls."""
    unmapped_calls = count_calls_where(is_unmapped())
    daily = (
        enrich_totals(days, agents)
        .groupBy("call_date")
        .agg(
            unmapped_calls.alias("unmapped_call_count"),
            F.count_if(is_unmapped()).alias("unmapped_agent_count"),
            F.try_divide(unmapped_calls, F.sum("calls")).alias("unmapped_call_pct"),
        )
    )
    return daily.filter(F.col("unmapped_call_count") > 0)


def unmapped_daily(days: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the daily volume excluded from the manager rollup because the agents are missing from the org chart."""
    return unmapped_share(days, agents).drop("unmapped_call_pct")


def unmapped_agents(
    enriched_calls: DataFrame, calls_per_row: Column | int = 1
) -> DataFrame:
    """Return the call count and the first and last call dates for each unmapped agent."""
    return (
        enriched_calls.filter(is_unmapped())
        .groupBy("agent_num")
        .agg(
            F.sum(F.lit(calls_per_row)).alias("unmapped_call_count"),
            F.min("call_date").alias("first_call_date"),
            F.max("call_date").alias("last_call_date"),
        )
    )
