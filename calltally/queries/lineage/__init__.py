"""Queries for call lineage and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.plans import lineage
from calltally.plans.duplicates import link_duplicates
from calltally.plans.overlap import source_overlap
from calltally.queries.inputs import Inputs


def call_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the validity period and changed fields of each call version."""
    return lineage.version_history(Inputs(spark, data_dir).staging())


def source_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap and field-level mismatches between each pair of feeds."""
    return source_overlap(Inputs(spark, data_dir).staging())


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the enterprise feed and the regional feeds cover the same calls each day."""
    return lineage.coverage_gaps(Inputs(spark, data_dir).staging())


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much corrections changed the calls they superseded, per team and month."""
    inputs = Inputs(spark, data_dir)
    return lineage.correction_impact(inputs.staging(), inputs.agents())


def next_morning_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's totals as of the next day with the final totals including late-arriving rows."""
    return lineage.report_drift(Inputs(spark, data_dir).staging())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival lag in days since the call, and count the rows already superseded on arrival."""
    return lineage.late_arrivals(Inputs(spark, data_dir).staging())


def org_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in each team's call total when the stale org chart is refreshed."""
    inputs = Inputs(spark, data_dir)
    return lineage.org_refresh_impact(
        inputs.calls(), inputs.agents(), inputs.read("org_chart_refresh")
    )


def link_duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicates: calls that appear to be one conversation logged under several call refs."""
    return link_duplicates(Inputs(spark, data_dir).calls())
