"""Lineage reports over staged versions: feed overlap and coverage gaps, corrections and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltally.functions.changes import differing_fields, is_distinct_from
from calltally.functions.dates import year_month
from calltally.functions.metrics import count_calls_where, sum_or_zero
from calltally.operators.lookup import prefilter
from calltally.operators.ordered import (
    max_before,
    min_before,
    next_row,
    position,
    previous_row,
    scan_in_order,
)
from calltally.plans.calls import (
    VERSION_ORDER,
    latest_fields_where,
    filter_eligible_versions,
)
from calltally.plans.dimensions import enrich_totals, refreshed_agents
from calltally.schemas import CORRECTION_FEED, ENTERPRISE_FEED, REGIONAL_FEEDS

TRACKED_FIELDS = (
    "agent_num",
    "call_date",
    "start_ts",
    "duration_sec",
    "reason",
    "resolved_flag",
)


def version_history(staging: DataFrame) -> DataFrame:
    """Build an audit trail with the validity interval and changed fields of each eligible call version."""
    versions = scan_in_order(
        filter_eligible_versions(staging).select(
            "call_ref", "source_system", *VERSION_ORDER, *TRACKED_FIELDS
        ),
        ["call_ref"],
        VERSION_ORDER,
        version_no=position(),
        before=previous_row(*TRACKED_FIELDS),
        after=next_row("load_ts"),
    )
    changed_fields = differing_fields(
        F.col("before"), F.struct(*TRACKED_FIELDS), TRACKED_FIELDS
    )
    return versions.select(
        "stg_call_raw_id",
        "call_ref",
        "source_system",
        F.col("version_no").cast("int"),
        F.col("load_ts").alias("valid_from"),
        F.col("after.load_ts").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
        F.when(F.col("before").isNotNull(), changed_fields).alias("changed_fields"),
    )


def coverage_gaps(staging: DataFrame) -> DataFrame:
    """Count each day's calls by whether they ever appeared in the enterprise feed, a regional feed, both or neither."""
    calls = staging.groupBy("call_ref").agg(
        latest_fields_where(F.col("agent_num").isNotNull(), "call_date")[
            "call_date"
        ].alias("call_date"),
        F.bool_or(F.col("source_system") == ENTERPRISE_FEED).alias("enterprise"),
        F.bool_or(F.col("source_system").isin(*REGIONAL_FEEDS)).alias("regional"),
    )
    in_enterprise = F.col("enterprise")
    in_regional = F.col("regional")
    return (
        calls.filter(F.col("call_date").isNotNull())
        .groupBy("call_date")
        .agg(
            F.count("*").alias("total_calls"),
            F.count_if(in_enterprise & in_regional).alias("in_both"),
            F.count_if(in_enterprise & ~in_regional).alias("enterprise_only"),
            F.count_if(~in_enterprise & in_regional).alias("regional_only"),
            F.count_if(~in_enterprise & ~in_regional).alias("in_neither"),
        )
    )


def correction_impact(staging: DataFrame, agents: DataFrame) -> DataFrame:
    """Summarize, per team and month, how the corrections in effect differ from the latest versions in other feeds."""
    fields = ("agent_num", "call_date", "duration_sec", "resolved_flag")
    is_correction = F.col("source_system") == CORRECTION_FEED
    calls = (
        prefilter(
            filter_eligible_versions(staging), staging.filter(is_correction), "call_ref"
        )
        .groupBy("call_ref")
        .agg(
            latest_fields_where(is_correction, *fields).alias("new"),
            latest_fields_where(~is_correction, *fields).alias("old"),
        )
    )
    new, old = F.col("new"), F.col("old")
    duration_delta = new["duration_sec"].cast("bigint") - old["duration_sec"]
    metrics = {
        "corrected_calls": F.count("*"),
        "without_original": F.count_if(old.isNull()),
        "net_change_sec": sum_or_zero(duration_delta),
        "absolute_change_sec": sum_or_zero(F.abs(duration_delta)),
        "agent_changed": F.count_if(new["agent_num"] != old["agent_num"]),
        "date_changed": F.count_if(new["call_date"] != old["call_date"]),
        "outcome_changed": F.count_if(new["resolved_flag"] != old["resolved_flag"]),
    }
    per_agent = (
        calls.filter(old.isNull() | (new > old))
        .groupBy(
            new["agent_num"].alias("agent_num"),
            year_month(new["call_date"]).alias("year_month"),
        )
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    by_team_month = enrich_totals(per_agent, agents).groupBy("manager_id", "year_month")
    return by_team_month.agg(*[F.sum(name).alias(name) for name in metrics])


def report_drift(staging: DataFrame) -> DataFrame:
    """Compare each day's totals as of the end of the next day with its final totals.

    A version counts toward its date's first report if it arrived by that cutoff and no newer version had. A single
    scan of each call's versions, newest first, evaluates this for all dates.
    """
    versions = scan_in_order(
        filter_eligible_versions(staging).select(
            "call_ref",
            *VERSION_ORDER,
            "call_date",
            "duration_sec",
            F.col("ingested_at").cast("date").alias("arrived"),
        ),
        ["call_ref"],
        VERSION_ORDER,
        descending=True,
        superseded=min_before("arrived"),
    )
    cutoff_date = F.date_add("call_date", 1)
    is_final = F.col("superseded").isNull()
    in_first_report = (F.col("arrived") <= cutoff_date) & (
        is_final | (F.col("superseded") > cutoff_date)
    )
    return (
        versions.filter(in_first_report | is_final)
        .groupBy("call_date")
        .agg(
            F.count_if(in_first_report).alias("first_calls"),
            F.count_if(is_final).alias("final_calls"),
            F.avg(F.when(in_first_report, F.col("duration_sec"))).alias(
                "first_avg_handle_time_sec"
            ),
            F.avg(F.when(is_final, F.col("duration_sec"))).alias(
                "final_avg_handle_time_sec"
            ),
        )
    )


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Count rows by feed and ingestion lag in days, including how many arrived after a newer version of their call."""
    lag_days = F.datediff(F.col("ingested_at").cast("date"), "call_date").alias(
        "lag_days"
    )
    versions = scan_in_order(
        staging.select("call_ref", *VERSION_ORDER, "source_system", lag_days),
        ["call_ref"],
        ["stg_call_raw_id"],
        newest_so_far=max_before("load_ts"),
    )
    lag_counts = versions.groupBy("source_system", "lag_days").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("newest_so_far") > F.col("load_ts")).alias("outdated_rows"),
    )
    feed_window = Window.partitionBy("source_system")
    cumulative_share = F.sum("row_count").over(feed_window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(feed_window)
    return lag_counts.withColumn("cumulative_share", cumulative_share)


def org_refresh_impact(
    calls: DataFrame, agents: DataFrame, staff_export: DataFrame
) -> DataFrame:
    """Compare team call totals before and after a staff refresh. Without effective dates, all calls follow the agent."""
    volumes = calls.groupBy("agent_num").agg(F.count("*").alias("calls"))
    assignments = volumes.join(
        refreshed_agents(agents, staff_export), "agent_num", "left"
    ).select(
        "calls",
        is_distinct_from(F.col("previous_manager_id"), F.col("manager_id")).alias(
            "moved"
        ),
        F.col("previous_manager_id").alias("before"),
        F.col("manager_id").alias("after"),
    )
    is_before = F.col("side") == "before"
    is_reassigned = F.col("moved")
    return (
        assignments.unpivot(
            ["calls", "moved"], ["before", "after"], "side", "manager_id"
        )
        .groupBy("manager_id")
        .agg(
            count_calls_where(is_before).alias("calls_before"),
            count_calls_where(~is_before).alias("calls_after"),
            count_calls_where(~is_before & is_reassigned).alias("calls_gained"),
            count_calls_where(is_before & is_reassigned).alias("calls_lost"),
        )
    )
