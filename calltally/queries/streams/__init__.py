"""Queries that run a streaming job over all available files and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.functions.metrics import headline_metrics
from calltally.queries.inputs import Inputs
from calltally.schemas import AGENT_DAYS, CALL_COLUMNS, FACT
from calltally.storage.warehouse import Warehouse
from calltally.streaming import ingest, live_tables, monitors


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files exactly once and return the accepted and quarantined counts."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_exports(
        warehouse, Inputs(spark, data_dir).export_stream()
    ).awaitTermination()
    return ingest.ingest_summary(warehouse)


def stream_current_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed call versions into the fact table, with no lateness cutoff, and return the table."""
    warehouse = Warehouse.temporary(spark)
    live_tables.maintain_fact(
        warehouse, Inputs(spark, data_dir).staging_stream()
    ).awaitTermination()
    return warehouse.read(FACT).select(*CALL_COLUMNS)


def stream_agent_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each agent's daily metrics from a stream of call versions and return them."""
    warehouse = Warehouse.temporary(spark)
    live_tables.maintain_daily_totals(
        warehouse, Inputs(spark, data_dir).staging_stream()
    ).awaitTermination()
    return warehouse.read(AGENT_DAYS).select(
        "call_date", "agent_num", *headline_metrics()
    )


def stream_manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ranked daily team rollup from a stream of call versions and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    query = live_tables.maintain_manager_rollup(
        warehouse, inputs.staging_stream(), inputs.agents(), inputs.managers()
    )
    query.awaitTermination()
    return warehouse.read(live_tables.LIVE_ROLLUP)


def stream_unmapped_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per day for each agent in the stream who is missing from the org chart."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    monitors.alert_on_unmapped(
        warehouse, inputs.staging_stream(), inputs.agents()
    ).awaitTermination()
    return warehouse.read(monitors.UNMAPPED_ALERTS).drop("raised_by")


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into daily counts of exported rows, missing agents and late arrivals per feed."""
    warehouse = Warehouse.temporary(spark)
    monitors.monitor_feeds(
        warehouse, Inputs(spark, data_dir).staging_stream()
    ).awaitTermination()
    return warehouse.read(monitors.FEED_HEALTH)


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed correction to the enterprise rows it amends."""
    warehouse = Warehouse.temporary(spark)
    monitors.match_corrections(
        warehouse, Inputs(spark, data_dir).staging_stream()
    ).awaitTermination()
    return warehouse.read(monitors.CORRECTION_MATCHES).drop("batch")
