"""Views for SQL clients and dashboards.

The views reference catalog tables, never staging or file paths, so they reflect each new load
without being republished. Calls are aggregated by date and agent before any join, and agents
missing from the dimension count as unmapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltally.schemas import DIM_AGENT, DIM_MANAGER, FACT, MAPPED
from calltally.storage.catalog import identifier
from calltally.storage.warehouse import Warehouse

SCORECARD_VIEW = "vw_daily_agent_scorecard"
ROLLUP_VIEW = "vw_manager_daily_rollup"
UNMAPPED_VIEW = "vw_data_quality_unmapped"

SCORECARD_SCHEMA = (
    "call_date date, manager_id string, manager_name string, agent_num bigint, agent_name string, "
    "calls_handled bigint, avg_handle_time_sec double, resolution_rate double, rank_within_team_by_volume int"
)

_AGENT_DAYS_CTE = """
    WITH agent_days AS (
        SELECT *
        FROM (
            SELECT call_date, agent_num,
                   count(*) AS calls, sum(duration_sec) AS seconds, count_if(resolved_flag) AS resolved
            FROM {fact}
            GROUP BY call_date, agent_num
        )
        LEFT JOIN {agents} USING (agent_num)
    )
"""

VIEWS = {
    SCORECARD_VIEW: """
        SELECT call_date, manager_id, manager_name, agent_num, agent_name,
               calls AS calls_handled,
               seconds / calls AS avg_handle_time_sec,
               resolved / calls AS resolution_rate,
               rank() OVER (PARTITION BY call_date, manager_id ORDER BY calls DESC) AS rank_within_team_by_volume
        FROM agent_days
        LEFT JOIN {managers} USING (manager_id)
    """,
    ROLLUP_VIEW: """
        SELECT call_date, manager_id, manager_name,
               team_calls_handled, active_agents, team_avg_handle_time_sec, team_resolution_rate
        FROM (
            SELECT call_date, manager_id,
                   sum(calls) AS team_calls_handled,
                   count(*) AS active_agents,
                   sum(seconds) / sum(calls) AS team_avg_handle_time_sec,
                   sum(resolved) / sum(calls) AS team_resolution_rate
            FROM agent_days
            GROUP BY call_date, manager_id
        )
        JOIN {managers} USING (manager_id)
    """,
    UNMAPPED_VIEW: f"""
        SELECT call_date, sum(calls) AS unmapped_call_count, count(*) AS unmapped_agent_count
        FROM agent_days
        WHERE manager_assignment_status IS DISTINCT FROM '{MAPPED}'
        GROUP BY call_date
    """,
}


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the three views in the warehouse's catalog schema."""
    if warehouse.schema is None:
        raise ValueError("Views need a warehouse with a catalog schema.")
    warehouse.register_tables(FACT, DIM_AGENT, DIM_MANAGER)
    tables = {"fact": FACT, "agents": DIM_AGENT, "managers": DIM_MANAGER}
    qualified_names = {
        placeholder: identifier(warehouse.schema, table.name)
        for placeholder, table in tables.items()
    }
    for view, select_sql in VIEWS.items():
        query = (_AGENT_DAYS_CTE + select_sql).format(**qualified_names)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {identifier(warehouse.schema, view)} AS {query}"
        )


def read_view(warehouse: Warehouse, view: str) -> DataFrame:
    """Read a published view by its catalog name, as a SQL client would."""
    return warehouse.spark.table(identifier(warehouse.schema, view))
