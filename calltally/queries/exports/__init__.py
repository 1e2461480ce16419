"""Queries that read, clean, validate and consolidate raw exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.errors import LoadRejectedError
from calltally.frames import create_empty_df, create_literal_df
from calltally.jobs import consolidation
from calltally.jobs.consolidation import CLEAN_CALLS, REJECTED_ROWS
from calltally.plans import calls, quality
from calltally.plans.dimensions import enrich_calls
from calltally.plans.standardize import (
    agent_id_spellings,
    validate_exports,
    standardize,
)
from calltally.queries.inputs import Inputs
from calltally.schemas import CORRECTION_FEED, EXTRACT_COLUMNS, EXTRACT_SCHEMA, FEEDS
from calltally.session import run_in_parallel
from calltally.sources import site_files
from calltally.storage.warehouse import Warehouse


def _consolidate_feeds(inputs: Inputs, feeds: Sequence[str] = FEEDS) -> DataFrame:
    exports = inputs.exports(feeds)
    return calls.consolidate_calls(standardize(exports), sized_by=exports)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six inputs, for a run's audit trail."""
    return Inputs(spark, data_dir).delivery().row_counts()


def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding, distinct values and lengths for each raw field of each feed."""
    return quality.field_profile(Inputs(spark, data_dir).exports())


def normalize_agent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw agent id in the feeds to its agent number."""
    return agent_id_spellings(Inputs(spark, data_dir).exports())


def standardize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all feeds as typed call versions, tagged with their source."""
    return standardize(Inputs(spark, data_dir).exports()).drop("feed_no")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed rows and return each with its first failed check."""
    warehouse = Warehouse.temporary(spark)
    consolidation.quarantine_rejects(warehouse, Inputs(spark, data_dir).exports())
    return warehouse.read(REJECTED_ROWS).select(
        "source", "line_no", "reject_reason", "bad_value"
    )


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feeds to the latest version of each call, keeping the first row read on ties."""
    return _consolidate_feeds(Inputs(spark, data_dir))


def enrich_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich consolidated calls with agent name and team before validation, so that a rejected load can be inspected."""
    inputs = Inputs(spark, data_dir)
    return enrich_calls(_consolidate_feeds(inputs), inputs.agents()).select(
        *EXTRACT_COLUMNS
    )


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input versions, the duplicates and the calls remaining after deduplication."""
    return calls.dedup_summary(standardize(Inputs(spark, data_dir).exports()))


def source_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated calls by the feed that supplied the retained version, in descending order."""
    return calls.wins_per_source(_consolidate_feeds(Inputs(spark, data_dir))).orderBy(
        F.desc("calls_won"), "winning_source"
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the consolidated calls, whether or not they would pass load validation."""
    inputs = Inputs(spark, data_dir)
    return quality.call_profile(_consolidate_feeds(inputs), inputs.agents())


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a load with and without the correction feed, and report the validation result and rows written for each."""

    def attempt_load(load_name: str, feeds: Sequence[str]) -> tuple:
        warehouse = Warehouse.temporary(spark)
        try:
            checked = consolidation.write_clean_calls(
                warehouse, _consolidate_feeds(Inputs(spark, data_dir), feeds)
            )
            invalid = 0
        except LoadRejectedError as error:
            checked, invalid = error.checked_rows, error.invalid_rows
        snapshot = warehouse.snapshot()
        return (
            load_name,
            checked,
            invalid,
            invalid == 0,
            snapshot.read(CLEAN_CALLS).count() if snapshot.has(CLEAN_CALLS) else 0,
        )

    results = run_in_parallel(
        spark,
        lambda: attempt_load("all_feeds", FEEDS),
        lambda: attempt_load(
            "without_corrections", [feed for feed in FEEDS if feed != CORRECTION_FEED]
        ),
    )
    schema = "load_name string, clean_rows bigint, invalid_duration_rows bigint, passed boolean, rows_written bigint"
    return create_literal_df(spark, results, schema)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key, check and length constraint violations that loading each raw input unchanged would cause."""
    inputs = Inputs(spark, data_dir)
    return quality.raw_load_violations(inputs.staging(), inputs.delivery())


def read_site_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all site files as strings, mapping columns by each file's header. Files missing a column are reported."""
    delivery = site_files.parse_files(Inputs(spark, data_dir).site_files())
    consolidation.report_unreadable_files(Warehouse.temporary(spark), delivery)
    return delivery.rows


def check_site_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivered site file deviates from the expected layout."""
    return site_files.file_layouts(
        site_files.split_records(Inputs(spark, data_dir).site_files())
    )


def site_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable files and malformed records per site, to identify site databases that need fixing."""
    delivery = site_files.parse_files(Inputs(spark, data_dir).site_files())
    return quality.site_reject_counts(delivery, validate_exports(delivery.rows))


def consolidate_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the site files into one clean, enriched table. The result is empty if the load is rejected."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    try:
        consolidation.consolidate_sites(
            warehouse, site_files.parse_files(inputs.site_files()), inputs.org_chart()
        )
    except LoadRejectedError:
        return create_empty_df(spark, EXTRACT_SCHEMA)
    return warehouse.read(CLEAN_CALLS)
