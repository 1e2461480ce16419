"""Deduplicate call versions and aggregate the resulting calls.

The latest export of a call is selected as a whole row; fields are never filled in from other versions. Filters
on date or agent must be applied after deduplication, because a correction can change either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.metrics import count_totals
from calltally.operators.versions import latest_version
from calltally.schemas import CALL_COLUMNS

FEED_ORDER = ("feed_no", "line_no")
VERSION_ORDER = ("load_ts", "stg_call_raw_id")


def filter_eligible_versions(staging: DataFrame) -> DataFrame:
    """Drop staged versions that have no agent, so an older version may be selected instead."""
    return staging.filter(F.col("agent_num").isNotNull())


def current_calls(
    staging: DataFrame, per: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Return the latest eligible version per call, or per call and ``per`` columns. Ties go to the last staged row.

    Pass the ``row_count`` of the eligible versions, if known, to avoid an extra scan of a large table.
    """
    versions = filter_eligible_versions(staging)
    latest = latest_version(
        versions,
        ["call_ref"],
        "load_ts",
        ["stg_call_raw_id"],
        ties="last",
        row_count=row_count,
        per=per,
    )
    return latest.withColumnRenamed("source_system", "winning_source").select(
        *CALL_COLUMNS, "stg_call_raw_id", *per
    )


def latest_fields_where(condition: Column, *fields: str) -> Column:
    """Build an aggregate returning ``fields`` from the latest version matching ``condition``, or null if none does."""
    return F.max(F.when(condition, F.struct(*VERSION_ORDER, *fields)))


def consolidate_calls(
    versions: DataFrame,
    read_order: Sequence[str] = FEED_ORDER,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return the latest version of each call using the tie-breaker for files: keep the first row read."""
    latest = latest_version(
        versions, ["call_ref"], "load_ts", read_order, ties="first", sized_by=sized_by
    )
    return latest.drop(*read_order)


def dedup_summary(versions: DataFrame) -> DataFrame:
    """Count the input rows, the duplicates and the calls remaining after deduplication."""
    row_count = F.count("*")
    call_count = F.count_distinct("call_ref")
    return versions.agg(
        row_count.alias("unioned_rows"),
        (row_count - call_count).alias("duplicates_resolved"),
        call_count.alias("clean_rows"),
    )


def wins_per_source(calls: DataFrame) -> DataFrame:
    """Count the consolidated calls supplied by each source."""
    return calls.groupBy(F.col("source").alias("winning_source")).agg(
        F.count("*").alias("calls_won")
    )


def agent_days(calls: DataFrame) -> DataFrame:
    """Aggregate calls by date and agent. Reports start from these totals so high-volume logins do not skew joins."""
    return calls.groupBy("call_date", "agent_num").agg(*count_totals())
