"""Call metrics derived from additive totals.

``calls``, ``duration_sec`` and ``resolved`` can be rolled up to any coarser grain. Averages and rates are
computed after the rollup, so they are always weighted by call count and are never averages of averages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_COLUMNS = ("calls", "duration_sec", "resolved")


def count_totals() -> list[Column]:
    """Return aggregate expressions that compute totals from call-level rows."""
    return [
        F.count("*").alias("calls"),
        F.sum("duration_sec").alias("duration_sec"),
        F.count_if("resolved_flag").alias("resolved"),
    ]


def sum_totals() -> list[Column]:
    """Return aggregate expressions that roll totals up to a coarser grain."""
    return [sum_or_zero(name).alias(name) for name in TOTAL_COLUMNS]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def count_calls_where(condition: Column) -> Column:
    """Sum ``calls`` over the pre-aggregated rows that match a condition."""
    return sum_or_zero(F.when(condition, F.col("calls")))


def handle_time() -> Column:
    """Return the unrounded average duration in seconds, or null if there are no calls."""
    return F.try_divide("duration_sec", "calls")


def truncated_handle_time() -> Column:
    """Return the average duration truncated toward zero to whole seconds, matching an integer average."""
    return F.expr("duration_sec div calls").cast("int")


def resolution_rate() -> Column:
    """Return the fraction of calls resolved, from 0 to 1, or null if there are no calls."""
    return F.try_divide("resolved", "calls")


def headline_metrics() -> list[Column]:
    """Return the KPIs used by most reports: call count, average handle time and resolution rate."""
    return [
        F.col("calls").alias("calls_handled"),
        handle_time().alias("avg_handle_time_sec"),
        resolution_rate().alias("resolution_rate"),
    ]
