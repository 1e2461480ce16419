"""Monitor a stream of staged call versions for unmapped agents, feed health and corrections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from calltally.functions.dates import seconds_between
from calltally.functions.text import is_null_or_empty
from calltally.operators.lookup import lookup
from calltally.operators.rolling import get_date_bounds
from calltally.plans.calls import filter_eligible_versions
from calltally.schemas import CORRECTION_FEED, ENTERPRISE_FEED, MAPPED, STATUS, UNMAPPED
from calltally.storage.scratch import checkpoint, materialize_as_parquet
from calltally.storage.warehouse import Table, Transaction, Warehouse
from calltally.streaming.sink import start_stream

LATE_AFTER = timedelta(hours=24)
CORRECTION_WINDOW = timedelta(days=30)

UNMAPPED_ALERTS = Table(
    "unmapped_alerts",
    f"agent_num bigint, call_date date, {STATUS} string, raised_by string",
    partition="call_date",
    rebalance=True,
)
FEED_HEALTH = Table(
    "feed_health",
    "source_system string, load_date date, row_count bigint, no_agent_rows bigint, missing_reason_rows bigint, "
    "late_rows bigint, last_ingested_at timestamp_ntz",
)
_SEEN_SCHEMA = "stg_call_raw_id bigint, call_ref string, load_ts timestamp_ntz, load_date date, duration_sec bigint"
SEEN_CORRECTIONS = Table(
    "seen_corrections", f"{_SEEN_SCHEMA}, batch string", partition="batch"
)
SEEN_ORIGINALS = Table(
    "seen_originals", f"{_SEEN_SCHEMA}, batch string", partition="batch"
)
CORRECTION_MATCHES = Table(
    "correction_matches",
    "correction_id bigint, original_id bigint, call_ref string, delay_sec bigint, duration_change_sec bigint, "
    "batch string",
    partition="batch",
)


def alert_on_unmapped(
    warehouse: Warehouse,
    versions: DataFrame,
    agents: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per unmapped agent and date, tagged with the first batch to contain it.

    Alerts are never retracted.
    """
    mapped_agents = agents.filter(F.col(STATUS) == MAPPED)

    def write_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        # Deduplicate to agent-days first so that a high-volume login does not skew the joins.
        agent_days = (
            filter_eligible_versions(batch_df)
            .select("agent_num", "call_date")
            .distinct()
        )
        unmapped = checkpoint(agent_days.join(mapped_agents, "agent_num", "left_anti"))
        dates = unmapped.agg(F.collect_set("call_date").cast("array<string>")).first()[
            0
        ]
        new_alerts = unmapped.join(
            transaction.read(UNMAPPED_ALERTS, dates),
            ["agent_num", "call_date"],
            "left_anti",
        )
        transaction.append(
            UNMAPPED_ALERTS,
            new_alerts.withColumns(
                {STATUS: F.lit(UNMAPPED), "raised_by": F.lit(batch_id)}
            ),
        )

    agent_activity = versions.select("agent_num", "call_date")
    return start_stream(
        warehouse,
        agent_activity,
        "unmapped_alerts",
        [UNMAPPED_ALERTS],
        write_batch,
        interval,
    )


def monitor_feeds(
    warehouse: Warehouse, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each feed's daily volume, missing values and late arrivals. The state is one small row per feed and day."""
    health = versions.groupBy(
        "source_system", F.col("load_ts").cast("date").alias("load_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("agent_num").isNull()).alias("no_agent_rows"),
        F.count_if(is_null_or_empty(F.col("reason"))).alias("missing_reason_rows"),
        F.count_if(F.col("ingested_at") - F.col("load_ts") > LATE_AFTER).alias(
            "late_rows"
        ),
        F.max("ingested_at").alias("last_ingested_at"),
    )

    def write_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        transaction.replace(FEED_HEALTH, batch_df.hint("rebalance"))

    return start_stream(
        warehouse,
        health,
        "feed_monitor",
        [FEED_HEALTH],
        write_batch,
        interval,
        output_mode="complete",
    )


def match_corrections(
    warehouse: Warehouse, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Match each correction to the enterprise rows it amends, and record the match as soon as both have arrived.

    Either side can arrive first and arbitrarily late, so a stream-stream join could never evict its state.
    Previously seen rows are stored in tables instead, and each batch reads only the export dates that could match.
    """
    feeds = {SEEN_CORRECTIONS: CORRECTION_FEED, SEEN_ORIGINALS: ENTERPRISE_FEED}

    def write_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        previous_corrections = transaction.read(SEEN_CORRECTIONS)
        transaction.add_batch(
            {
                table: batch_df.filter(F.col("source_system") == feed)
                for table, feed in feeds.items()
            },
            batch_id,
        )
        corrections, originals = (
            transaction.read(table, [batch_id]) for table in feeds
        )
        min_date, max_date = get_date_bounds(corrections.union(originals), "load_date")
        window_days = CORRECTION_WINDOW.days
        in_window = F.col("load_date").between(
            F.date_sub(min_date, window_days), F.date_add(max_date, window_days)
        )
        new_correction_matches = _match_corrections(
            corrections, transaction.read(SEEN_ORIGINALS).filter(in_window)
        )
        late_original_matches = _match_corrections(
            previous_corrections.filter(in_window), originals
        )
        transaction.add_batch(
            {CORRECTION_MATCHES: new_correction_matches.union(late_original_matches)},
            batch_id,
        )

    load_date = F.col("load_ts").cast("date").alias("load_date")
    candidates = versions.filter(F.col("source_system").isin(*feeds.values())).select(
        "stg_call_raw_id",
        "call_ref",
        "source_system",
        "load_ts",
        "duration_sec",
        load_date,
    )
    return start_stream(
        warehouse,
        candidates,
        "match_corrections",
        [*feeds, CORRECTION_MATCHES],
        write_batch,
        interval,
    )


def _match_corrections(corrections: DataFrame, originals: DataFrame) -> DataFrame:
    """Join each correction to the same call's originals exported up to ``CORRECTION_WINDOW`` before it.

    A call's export dates are paired first, using their min and max timestamps. Rows are then joined only on date
    pairs that contain a match, so the cost scales with the output size even for a call with many versions.
    """

    def get_daily_bounds(df: DataFrame, side: str) -> DataFrame:
        bounds = F.struct(
            F.min("load_ts").alias("first"), F.max("load_ts").alias("last")
        )
        return df.groupBy("call_ref", F.col("load_date").alias(f"{side}_date")).agg(
            bounds.alias(f"{side}_span")
        )

    def select_versions(df: DataFrame, side: str) -> DataFrame:
        fields = F.struct("stg_call_raw_id", "load_ts", "duration_sec")
        return df.select(
            "call_ref", F.col("load_date").alias(f"{side}_date"), fields.alias(side)
        )

    date_pairs = materialize_as_parquet(
        get_daily_bounds(originals, "old")
        .join(get_daily_bounds(corrections, "new"), "call_ref")
        .filter(F.col("new_span.last") >= F.col("old_span.first"))
        .filter(F.col("new_span.first") - F.col("old_span.last") <= CORRECTION_WINDOW)
        .select("call_ref", "old_date", "new_date")
    )
    candidate_corrections = select_versions(corrections, "new").join(
        date_pairs, ["call_ref", "new_date"]
    )
    return (
        lookup(
            select_versions(originals, "old"),
            candidate_corrections,
            ["call_ref", "old_date"],
            "inner",
        )
        .filter(
            (F.col("new.load_ts") - F.col("old.load_ts")).between(
                timedelta(0), CORRECTION_WINDOW
            )
        )
        .select(
            F.col("new.stg_call_raw_id").alias("correction_id"),
            F.col("old.stg_call_raw_id").alias("original_id"),
            "call_ref",
            seconds_between(F.col("old.load_ts"), F.col("new.load_ts")).alias(
                "delay_sec"
            ),
            (F.col("new.duration_sec") - F.col("old.duration_sec")).alias(
                "duration_change_sec"
            ),
        )
    )
