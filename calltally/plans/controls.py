"""Control totals, and diagnostics showing how truncated means and row-based rolling windows would distort reports.

``daily_totals`` holds one row per date and agent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.metrics import (
    count_calls_where,
    count_totals,
    handle_time,
    headline_metrics,
    sum_or_zero,
    sum_totals,
    truncated_handle_time,
)
from calltally.operators.groups import lowest_first, with_ranks
from calltally.operators.rolling import active_days_window, calendar_days_window
from calltally.plans.calls import agent_days
from calltally.plans.dimensions import enrich_totals, is_unmapped
from calltally.plans.reports import ROLLING_DAYS
from calltally.schemas import FACT, STAGING
from calltally.storage.scratch import checkpoint

# Status values for the call_ref uniqueness check.
INTEGRITY_PASS = "PASS"
INTEGRITY_FAIL = "FAIL - duplicate call_ref present"

GAP_TOLERANCE_SEC = 1e-6


def dedup_integrity(df: DataFrame) -> DataFrame:
    """Return one row indicating whether the row count equals the distinct ``call_ref`` count."""
    return df.agg(*_integrity_columns(F.count("*"), F.count_distinct("call_ref")))


def integrity_of_staging_and_calls(staging: DataFrame) -> DataFrame:
    """Compute :func:`dedup_integrity` for staging and its deduplicated calls in one scan; the latter always passes.

    To validate the data actually stored, see ``jobs.auditing``.
    """
    per_call = staging.groupBy("call_ref").agg(
        F.count("*").alias("versions"), F.count("agent_num").alias("usable")
    )
    call_count = F.count_if(F.col("usable") > 0)
    checks = {
        FACT.name: _integrity_columns(call_count, call_count),
        STAGING.name: _integrity_columns(sum_or_zero("versions"), F.count("*")),
    }
    check_structs = [
        F.struct(F.lit(name).alias("table_name"), *check)
        for name, check in checks.items()
    ]
    return per_call.agg(F.array(*check_structs).alias("rows")).select(F.inline("rows"))


def _integrity_columns(row_count: Column, distinct_count: Column) -> list[Column]:
    status = F.when(row_count == distinct_count, INTEGRITY_PASS).otherwise(
        INTEGRITY_FAIL
    )
    return [
        row_count.alias("row_count"),
        distinct_count.alias("distinct_call_refs"),
        status.alias("dedup_integrity"),
    ]


def grand_totals(calls: DataFrame) -> DataFrame:
    """Return one row of control totals over all calls, to detect broken joins or unintended filters downstream."""
    per_agent = calls.groupBy("agent_num").agg(*count_totals())
    totals = per_agent.agg(*sum_totals(), F.count("*").alias("active_agents"))
    return totals.select(*headline_metrics(), "active_agents")


def agent_totals_for_date(
    calls: DataFrame, check_date: date | None = None
) -> DataFrame:
    """Return per-agent totals for ``check_date``, which defaults to the earliest date with calls."""
    if check_date is not None:
        return agent_days(calls.filter(F.col("call_date") == check_date))
    daily_totals = checkpoint(agent_days(calls))
    return daily_totals.filter(
        F.col("call_date") == daily_totals.agg(F.min("call_date")).scalar()
    )


def volume_balance(
    daily_totals: DataFrame, agents: DataFrame, managers: DataFrame
) -> DataFrame:
    """Reconcile daily call counts by team mapping status to expose calls that no report includes."""
    known_managers = managers.select("manager_id", F.lit(True).alias("is_known"))
    enriched = enrich_totals(
        daily_totals, agents.join(known_managers, "manager_id", "left")
    )
    has_manager = F.col("manager_id").isNotNull()
    is_known = F.col("is_known").isNotNull()
    daily_counts = enriched.groupBy("call_date").agg(
        F.sum("calls").alias("total_calls"),
        count_calls_where(is_known).alias("team_calls"),
        count_calls_where(is_unmapped()).alias("unmapped_calls"),
        count_calls_where(~is_unmapped() & ~has_manager).alias("no_manager_calls"),
        count_calls_where(has_manager & ~is_known).alias("unknown_manager_calls"),
    )
    return daily_counts.withColumn(
        "balanced",
        F.col("team_calls") + F.col("unmapped_calls") == F.col("total_calls"),
    )


def truncation_losses(daily_totals: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the agent-days with the largest error from truncating mean handle time to whole seconds."""
    losses = daily_totals.filter(F.col("duration_sec") % F.col("calls") != 0).select(
        "call_date",
        "agent_num",
        truncated_handle_time().alias("aht_int_truncated"),
        handle_time().alias("aht_float_correct"),
        (handle_time() - truncated_handle_time()).alias("truncation_loss_sec"),
    )
    # Round the sort key so that losses differing only by floating-point error are treated as ties.
    return losses.orderBy(
        F.round("truncation_loss_sec", 9).desc(), "call_date", "agent_num"
    ).limit(top_n)


def truncation_rank_changes(daily_totals: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the agent-days whose speed rank would improve because truncated means create false ties."""
    means = enrich_totals(daily_totals, agents).select(
        "call_date",
        "agent_num",
        "manager_id",
        handle_time().alias("avg_handle_time_sec"),
        truncated_handle_time().alias("aht_int_truncated"),
    )
    ranked = with_ranks(
        means,
        ["call_date", "manager_id"],
        true_rank=lowest_first("avg_handle_time_sec"),
        truncated_rank=lowest_first("aht_int_truncated"),
    )
    return ranked.filter(F.col("true_rank") != F.col("truncated_rank"))


def overlong_windows(daily_totals: DataFrame) -> DataFrame:
    """Return windows where an agent's last seven active days span more than seven calendar days, longest first."""
    active_window = active_days_window(["agent_num"], "call_date", ROLLING_DAYS)
    windows = daily_totals.select(
        "agent_num",
        "call_date",
        F.min("call_date").over(active_window).alias("window_start_date"),
        F.count("*").over(active_window).alias("rows_in_window"),
    ).withColumn(
        "window_calendar_span", F.datediff("call_date", "window_start_date") + 1
    )
    overlong = windows.filter(
        (F.col("rows_in_window") == ROLLING_DAYS)
        & (F.col("window_calendar_span") > ROLLING_DAYS)
    )
    return overlong.orderBy(F.desc("window_calendar_span"), "agent_num", "call_date")


def rolling_definition_gap(daily_totals: DataFrame) -> DataFrame:
    """Measure, per agent, how often and by how much the means over seven active and seven calendar days differ."""
    active_window = active_days_window(["agent_num"], "call_date", ROLLING_DAYS)
    calendar_window = calendar_days_window(["agent_num"], "call_date", ROLLING_DAYS)
    windows_differ = F.count("*").over(active_window) > F.count("*").over(
        calendar_window
    )
    gap = F.abs(
        F.avg(handle_time()).over(active_window)
        - F.avg(handle_time()).over(calendar_window)
    )

    def zero_if_below_tolerance(seconds: Column) -> Column:
        return F.when(seconds < GAP_TOLERANCE_SEC, 0.0).otherwise(seconds)

    return (
        daily_totals.select("agent_num", F.when(windows_differ, gap).alias("gap"))
        .groupBy("agent_num")
        .agg(
            F.count("*").alias("active_days"),
            F.count("gap").alias("stretched_days"),
            zero_if_below_tolerance(F.avg("gap")).alias("mean_gap_sec"),
            zero_if_below_tolerance(F.max("gap")).alias("max_gap_sec"),
        )
    )
