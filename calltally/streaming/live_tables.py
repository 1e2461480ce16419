"""Incrementally maintain the fact table and its aggregates from a stream of staged call versions.

Any call can be corrected at any time, so the state is as large as the fact table. The fact table itself is
therefore used instead of a state store. Each of the three jobs extends the previous one; run only one per warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from calltally.jobs.incremental import enable_daily_totals
from calltally.jobs.merge import merge_calls
from calltally.plans.calls import current_calls
from calltally.plans.reports import manager_rollup
from calltally.schemas import AGENT_DAYS, FACT
from calltally.storage.warehouse import Table, Transaction, Warehouse
from calltally.streaming.sink import start_stream

LIVE_ROLLUP = Table(
    "live_manager_rollup",
    "call_date date, manager_id string, manager_name string, team_calls_handled bigint, active_agents bigint, "
    "team_avg_handle_time_sec double, team_resolution_rate double, team_rank_by_volume int",
    partition="call_date",
)


def maintain_fact(
    warehouse: Warehouse, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the fact table. Late-arriving older versions are ignored."""

    def write_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        merge_calls(transaction, current_calls(batch_df), batch_id)

    return start_stream(
        warehouse, versions, "current_calls", [FACT], write_batch, interval
    )


def maintain_daily_totals(
    warehouse: Warehouse, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the fact table and each agent's daily totals, retracting the contributions of superseded versions."""
    enable_daily_totals(warehouse)
    return maintain_fact(warehouse, versions, interval)


def maintain_manager_rollup(
    warehouse: Warehouse,
    versions: DataFrame,
    agents: DataFrame,
    managers: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the fact table, daily totals and team rollup. After the first batch, re-rank only changed dates."""
    enable_daily_totals(warehouse)

    def write_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        merge_result = merge_calls(transaction, current_calls(batch_df), batch_id)
        dates = merge_result.dates if transaction.partitions(LIVE_ROLLUP) else None
        transaction.replace(
            LIVE_ROLLUP,
            manager_rollup(transaction.read(AGENT_DAYS, dates), agents, managers),
            dates,
        )

    return start_stream(
        warehouse,
        versions,
        "manager_rollup",
        [FACT, LIVE_ROLLUP],
        write_batch,
        interval,
    )
