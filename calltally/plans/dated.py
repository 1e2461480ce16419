"""Union all reports and controls for one date into a single table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.frames import union_all, with_scalar_columns
from calltally.plans import controls, reports
from calltally.plans.calls import agent_days
from calltally.storage.scratch import checkpoint

# Maps equivalent columns from different sections to a common name for the union.
_UNION_COLUMN_NAMES = {
    "rank_within_team_by_volume": "volume_rank",
    "rank_within_team_by_speed": "speed_rank",
    "team_calls_handled": "calls_handled",
    "team_avg_handle_time_sec": "avg_handle_time_sec",
    "team_resolution_rate": "resolution_rate",
    "team_rank_by_volume": "volume_rank",
    "unmapped_call_count": "calls_handled",
    "unmapped_agent_count": "active_agents",
}


def dated_report(
    week: DataFrame, agents: DataFrame, managers: DataFrame, day: date
) -> DataFrame:
    """Build the agent, team, unmapped and total sections for ``day`` from the calls of the ``week`` ending on it.

    The total row is present even on a date with no calls, and reports whether that week contains duplicate calls.
    """
    is_report_date = F.col("call_date") == day
    daily_totals = checkpoint(agent_days(week))
    report_totals = daily_totals.filter(is_report_date)
    rolling = reports.rolling_handle_time(daily_totals).drop("daily_avg_handle_time")
    integrity_status = controls.dedup_integrity(week).select("dedup_integrity")
    sections = {
        "agent": reports.agent_scorecard(report_totals, agents, managers).join(
            rolling, ["agent_num", "call_date"]
        ),
        "team": reports.manager_rollup(report_totals, agents, managers),
        "unmapped": reports.unmapped_share(report_totals, agents),
        "total": with_scalar_columns(
            controls.grand_totals(week.filter(is_report_date)), integrity_status
        ),
    }
    section_dfs = [
        df.withColumnsRenamed(_UNION_COLUMN_NAMES).withColumn("section", F.lit(name))
        for name, df in sections.items()
    ]
    return union_all(section_dfs, fill_missing=True).withColumn("call_date", F.lit(day))
