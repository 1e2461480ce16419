"""Input schemas and core warehouse table definitions."""

from __future__ import annotations

from calltally.operators.constraints import (
    Check,
    ForeignKey,
    MaxLength,
    NotNull,
    PrimaryKey,
)
from calltally.storage.warehouse import Table

# Call feeds, in read order.
REGIONAL_FEEDS = ("north_east", "west_south")
ENTERPRISE_FEED = "enterprise"
CORRECTION_FEED = "qa_corrections"
FEEDS = (*REGIONAL_FEEDS, ENTERPRISE_FEED, CORRECTION_FEED)

# Status column and values indicating whether an agent is in the org chart.
STATUS = "manager_assignment_status"
MAPPED = "MAPPED"
UNMAPPED = "UNMAPPED_ORG_CHART_GAP"

# Mappings from column name to CSV header.
EXPORT_HEADERS = {
    "call_ref": "CallRef",
    "agent_id": "AgentID",
    "call_date": "CallDate",
    "start_time": "StartTime",
    "duration_sec": "DurationSec",
    "reason": "Reason",
    "resolved": "Resolved",
    "load_timestamp": "LoadTimestamp",
}
ORG_CHART_HEADERS = {
    "agent_num": "AgentNum",
    "agent_name": "AgentName",
    "manager_id": "ManagerID",
}
MANAGER_HEADERS = {
    "manager_id": "ManagerID",
    "manager_name": "ManagerName",
    "title": "Title",
}

EXPORT_FIELDS = tuple(EXPORT_HEADERS)
EXPORT_SCHEMA = "line_no bigint, " + ", ".join(
    f"{field} string" for field in EXPORT_FIELDS
)
ORG_CHART_SCHEMA = (
    "line_no bigint, agent_num bigint, agent_name string, manager_id string"
)

# Extract for downstream systems: one row per call, enriched with the agent's name and team.
EXTRACT_SCHEMA = (
    "call_ref string, agent_num bigint, agent_name string, manager_id string, manager_assignment_status string, "
    "call_date date, start_ts timestamp_ntz, duration_sec int, reason string, resolved boolean, "
    "load_ts timestamp_ntz, source string"
)

# Call attributes, excluding the warehouse audit columns.
CALL_SCHEMA = (
    "call_ref string, agent_num bigint, call_date date, start_ts timestamp_ntz, duration_sec int, reason string, "
    "resolved_flag boolean, winning_source string, load_ts timestamp_ntz"
)

VERSION_SCHEMA = (
    "stg_call_raw_id bigint, call_ref string, agent_id_raw string, agent_num bigint, call_date date, "
    "start_ts timestamp_ntz, duration_sec int, reason string, resolved_flag boolean, load_ts timestamp_ntz, "
    "source_system string, ingested_at timestamp_ntz"
)


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names in a flat DDL schema."""
    return tuple(column.split()[0] for column in schema.split(","))


EXTRACT_COLUMNS = column_names(EXTRACT_SCHEMA)
CALL_COLUMNS = column_names(CALL_SCHEMA)

# Maximum string length for each warehouse column, in code points.
WIDTHS = {
    "call_ref": 20,
    "agent_id_raw": 20,
    "reason": 100,
    "source_system": 30,
    "winning_source": 30,
    "agent_name": 100,
    "manager_id": 10,
    "manager_name": 100,
    "title": 50,
}


def _max_length_constraint(*columns: str) -> MaxLength:
    return MaxLength({column: WIDTHS[column] for column in columns})


def _not_null_except(schema: str, *nullable_columns: str) -> NotNull:
    return NotNull(
        [column for column in column_names(schema) if column not in nullable_columns]
    )


STAGING = Table(
    "stg_call_raw",
    f"{VERSION_SCHEMA}, line_no bigint, batch string",
    partition="batch",
    constraints=(
        PrimaryKey("stg_call_raw_id"),
        _not_null_except(VERSION_SCHEMA, "agent_num", "reason"),
        _max_length_constraint("call_ref", "agent_id_raw", "reason", "source_system"),
    ),
)

# The audit columns record the source staging row, load time, batch and merge action.
FACT = Table(
    "fact_call_clean",
    f"{CALL_SCHEMA}, stg_call_raw_id bigint, loaded_at timestamp_ntz, batch string, merge_action string",
    partition="call_date",
    rebalance=True,
    constraints=(
        PrimaryKey("call_ref"),
        ForeignKey("agent_num", "dim_agent"),
        _not_null_except(CALL_SCHEMA, "reason"),
        Check("positive_duration", "duration_sec > 0"),
        _max_length_constraint("call_ref", "reason", "winning_source"),
    ),
)

DIM_AGENT = Table(
    "dim_agent",
    f"agent_num bigint, agent_name string, manager_id string, {STATUS} string",
    constraints=(
        PrimaryKey("agent_num"),
        ForeignKey("manager_id", "dim_manager"),
        NotNull(["agent_num", STATUS]),
        Check("known_status", f"{STATUS} IN ('{MAPPED}', '{UNMAPPED}')"),
        _max_length_constraint("agent_name", "manager_id"),
    ),
)

DIM_MANAGER = Table(
    "dim_manager",
    "manager_id string, manager_name string, title string",
    constraints=(
        PrimaryKey("manager_id"),
        NotNull(list(MANAGER_HEADERS)),
        _max_length_constraint(*MANAGER_HEADERS),
    ),
)

DATE_SCHEMA = (
    "date_key date, day_of_week tinyint, day_name string, is_weekday boolean, iso_week tinyint, "
    "month_num tinyint, month_name string, year_num smallint, year_month string"
)
DIM_DATE = Table(
    "dim_date",
    DATE_SCHEMA,
    constraints=(PrimaryKey("date_key"), _not_null_except(DATE_SCHEMA)),
)

AGENT_DAYS = Table(
    "agent_day_totals",
    "call_date date, agent_num bigint, calls bigint, duration_sec bigint, resolved bigint",
    partition="call_date",
    rebalance=True,
)

QUARANTINE = Table(
    "quarantined_rows",
    f"source string, {EXPORT_SCHEMA}, reject_reason string, bad_value string, batch string",
    partition="batch",
)
