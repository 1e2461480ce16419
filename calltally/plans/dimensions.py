"""Build the agent and date dimensions, and join calls to the org chart without dropping unmatched rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.changes import is_distinct_from
from calltally.functions.dates import calendar_columns
from calltally.operators.lookup import lookup
from calltally.operators.versions import latest_version
from calltally.schemas import DATE_SCHEMA, MAPPED, STATUS, UNMAPPED, column_names

# Padding on each side of the call date range, and the fallback range used when there are no calls.
CALENDAR_PADDING_DAYS = 30
DEFAULT_CALENDAR_RANGE = (date(2026, 1, 1), date(2026, 12, 31))


def is_unmapped() -> Column:
    """Return whether the row's agent is missing from the org chart."""
    return F.col(STATUS) == UNMAPPED


def _flag_unmapped(joined: DataFrame) -> DataFrame:
    return joined.withColumn(STATUS, F.coalesce(STATUS, F.lit(UNMAPPED)))


def deduplicate_org_chart(org_chart: DataFrame) -> DataFrame:
    """Keep the last org chart line for each agent. Listed agents are marked as mapped even without a manager."""
    latest = latest_version(
        org_chart.filter(F.col("agent_num").isNotNull()), ["agent_num"], "line_no"
    )
    return latest.select(
        "agent_num", "agent_name", "manager_id", F.lit(MAPPED).alias(STATUS)
    )


def enrich_calls(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Add agent attributes to individual calls. Calls with no matching agent are flagged, never dropped."""
    return _flag_unmapped(lookup(calls, agents, ["agent_num"]))


def enrich_totals(totals: DataFrame, agents: DataFrame) -> DataFrame:
    """Like :func:`enrich_calls`, for rows aggregated by agent and period, where the join key is not skewed."""
    return _flag_unmapped(totals.join(agents, "agent_num", "left"))


def agent_dimension(agents: DataFrame, calls: DataFrame) -> DataFrame:
    """Return known agents plus a flagged inferred member for each unmapped agent, ensuring referential integrity."""
    return _flag_unmapped(
        agents.join(calls.select("agent_num").distinct(), "agent_num", "full")
    )


def refreshed_agents(dim_agent: DataFrame, staff_export: DataFrame) -> DataFrame:
    """Upsert a possibly partial staff export into the dimension, adding ``previous_manager_id`` and ``change_kind``.

    Agents in the export are fully overwritten, including with nulls. No agents are deleted.
    """

    def pack_attributes(agents: DataFrame, alias: str) -> DataFrame:
        return agents.select(
            "agent_num", F.struct("agent_name", "manager_id", STATUS).alias(alias)
        )

    joined = pack_attributes(dim_agent, "old").join(
        pack_attributes(deduplicate_org_chart(staff_export), "new"), "agent_num", "full"
    )
    previous, current = F.col("old"), F.col("now")
    change_kind = (
        F.when(previous.isNull(), "added")
        .when(previous[STATUS] != current[STATUS], "gap_closed")
        .when(
            is_distinct_from(previous["manager_id"], current["manager_id"]),
            "transferred",
        )
        .when(
            is_distinct_from(previous["agent_name"], current["agent_name"]), "renamed"
        )
        .otherwise("unchanged")
    )
    return joined.withColumn("now", F.coalesce("new", "old")).select(
        "agent_num",
        "now.*",
        previous["manager_id"].alias("previous_manager_id"),
        change_kind.alias("change_kind"),
    )


def date_dimension(calls: DataFrame) -> DataFrame:
    """Build a contiguous calendar covering the call dates, padded to allow for trailing windows."""
    default_start, default_end = DEFAULT_CALENDAR_RANGE
    date_range = calls.agg(
        F.coalesce(
            F.date_sub(F.min("call_date"), CALENDAR_PADDING_DAYS), F.lit(default_start)
        ).alias("first"),
        F.coalesce(
            F.date_add(F.max("call_date"), CALENDAR_PADDING_DAYS), F.lit(default_end)
        ).alias("last"),
    )
    dates = date_range.select(F.explode(F.sequence("first", "last")).alias("date_key"))
    return dates.withColumns(calendar_columns("date_key", *column_names(DATE_SCHEMA)))
