"""Deduplicate overlapping CSV exports into one validated row per call."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from calltally.jobs.gate import raise_if_invalid, validate_calls
from calltally.plans import standardize
from calltally.plans.calls import consolidate_calls
from calltally.plans.dimensions import enrich_calls, deduplicate_org_chart
from calltally.plans.quality import (
    profile_counts,
    profile_from_counts,
    site_reject_counts,
)
from calltally.plans.reports import unmapped_agents
from calltally.schemas import EXTRACT_COLUMNS, FEEDS, STATUS
from calltally.session import run_in_parallel
from calltally.sources import csv_files
from calltally.sources.site_files import SiteDelivery
from calltally.sources.site_folder import read_site_folder
from calltally.storage.scratch import checkpoint
from calltally.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Subfolders of the consolidation output folder.
EXTRACT_FOLDER = "fact_call_clean"
MANAGER_FOLDER = "dim_manager"
UNMAPPED_FOLDER = "unmapped_agents"

CLEAN_CALLS = Table("clean_calls")
REJECTED_ROWS = Table("rejected_rows")
UNREADABLE_FILES = Table("unreadable_files")
SITE_REJECT_COUNTS = Table("site_reject_counts")


@dataclass(frozen=True)
class ConsolidationSummary:
    """Audit metrics for one consolidation run. The first three fields are keyed by feed."""

    rows_read: dict[str, int]
    rows_rejected: dict[str, int]
    calls_won: dict[str, int]
    duplicates_resolved: int
    unmapped_agents: int
    profile: dict[str, int | float | None]


def consolidate_exports(
    spark: SparkSession, input_dir: str, output_dir: str, feeds: Sequence[str] = FEEDS
) -> ConsolidationSummary:
    """Consolidate the CSV feeds, org chart and manager list in a folder into a clean CSV extract.

    Also writes the manager list and the agents missing from the org chart. Raises ``LoadRejectedError``
    without writing any output if a deduplicated call has a non-positive duration.
    """
    delivery = csv_files.read_delivery(spark, input_dir, feeds)
    agents = deduplicate_org_chart(delivery.org_chart)
    validated = standardize.checkpoint_validated(
        standardize.validate_exports(delivery.exports)
    )
    (rows_read, rows_rejected), calls = run_in_parallel(
        spark,
        lambda: _count_read_and_rejected(validated, feeds),
        lambda: checkpoint(
            enrich_calls(consolidate_calls(standardize.accepted(validated)), agents)
        ),
    )
    # Aggregate once so that the quality gate and the summary metrics share a single scan of the calls.
    daily_counts = checkpoint(
        calls.groupBy("agent_num", "call_date", "source", STATUS).agg(*profile_counts())
    )
    profile = profile_from_counts(daily_counts).first()
    raise_if_invalid(profile.invalid_duration_rows, profile.total_calls)

    unmapped = unmapped_agents(daily_counts, F.col("calls"))
    observation = Observation()
    observed_unmapped = unmapped.orderBy("agent_num").observe(
        observation, F.count("*").alias("agents")
    )
    calls_per_feed, *_ = run_in_parallel(
        spark,
        daily_counts.groupBy("source").agg(F.sum("calls")).collect,
        lambda: csv_files.write_extract(calls, f"{output_dir}/{EXTRACT_FOLDER}"),
        lambda: csv_files.write_managers(
            delivery.managers, f"{output_dir}/{MANAGER_FOLDER}"
        ),
        lambda: csv_files.write_csv(
            observed_unmapped, f"{output_dir}/{UNMAPPED_FOLDER}"
        ),
    )
    summary = ConsolidationSummary(
        rows_read,
        rows_rejected,
        calls_won=dict.fromkeys(feeds, 0) | dict(calls_per_feed),
        duplicates_resolved=sum(rows_read.values())
        - sum(rows_rejected.values())
        - profile.total_calls,
        unmapped_agents=observation.get["agents"],
        profile=profile.asDict(),
    )
    log.info("Consolidated %s into %s: %s", input_dir, output_dir, summary)
    return summary


def _count_read_and_rejected(
    validated: DataFrame, feeds: Sequence[str]
) -> tuple[dict[str, int], dict[str, int]]:
    """Count rows read and rejected per feed, logging them immediately so they appear even if the load is rejected."""
    rows_read = dict.fromkeys(feeds, 0)
    rows_rejected = dict.fromkeys(feeds, 0)
    for feed, total, malformed in (
        validated.groupBy("source")
        .agg(F.count("*"), F.count("reject_reason"))
        .collect()
    ):
        rows_read[feed], rows_rejected[feed] = total, malformed
        log.info(
            "Read %d rows of %s, of which %d are malformed", total, feed, malformed
        )
    return rows_read, rows_rejected


def write_clean_calls(warehouse: Warehouse, calls: DataFrame) -> int:
    """Overwrite ``clean_calls`` and return the row count, or raise ``LoadRejectedError`` if validation fails."""
    validated_calls = validate_calls(calls)
    warehouse.store(CLEAN_CALLS, validated_calls.calls)
    return validated_calls.row_count


def quarantine_rejects(warehouse: Warehouse, exports: DataFrame) -> dict[str, int]:
    """Quarantine malformed export rows with their reject reason and all raw fields, and return the count per feed."""
    rejects = warehouse.store(
        REJECTED_ROWS, standardize.rejected(standardize.validate_exports(exports))
    )
    counts = dict(rejects.groupBy("source").count().collect())
    log.info("Rows rejected per feed: %s", counts)
    return counts


def report_unreadable_files(warehouse: Warehouse, delivery: SiteDelivery) -> int:
    """Record the names of site files that are empty or missing a column, and return the file count."""
    count = warehouse.store(UNREADABLE_FILES, delivery.unreadable_files).count()
    if count:
        log.warning(
            "%d site files give no rows; see %s in %s",
            count,
            UNREADABLE_FILES.name,
            warehouse.root.path,
        )
    return count


def consolidate_sites(
    warehouse: Warehouse, delivery: SiteDelivery, org_chart: DataFrame
) -> None:
    """Overwrite ``clean_calls`` with the deduplicated calls from any number of site files.

    Unreadable files and malformed records are first recorded for review and counted per site; they do not fail the job.
    Raises ``LoadRejectedError``, leaving ``clean_calls`` unchanged, if a deduplicated call has a non-positive duration.
    """
    validated = standardize.checkpoint_validated(
        standardize.validate_exports(delivery.rows)
    )
    with warehouse.transaction() as txn:
        txn.replace_all(
            {
                REJECTED_ROWS: standardize.rejected(validated),
                UNREADABLE_FILES: delivery.unreadable_files,
                SITE_REJECT_COUNTS: site_reject_counts(delivery, validated),
            }
        )
    versions = standardize.accepted(validated).withColumnRenamed("site_name", "source")
    deduped = validate_calls(consolidate_calls(versions, ["file_name", "record_no"]))
    warehouse.store(
        CLEAN_CALLS,
        enrich_calls(deduped.calls, deduplicate_org_chart(org_chart)).select(
            *EXTRACT_COLUMNS
        ),
    )
    log.info("Consolidated site files into %d calls", deduped.row_count)


def consolidate_site_folder(
    warehouse: Warehouse, folder: str, org_chart: DataFrame
) -> None:
    """Run :func:`consolidate_sites` on all files in a folder."""
    consolidate_sites(warehouse, read_site_folder(warehouse.spark, folder), org_chart)
