"""Command-line interface with one subcommand per job. Exits with code 1 on a rejected load or failed check."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.errors import DataQualityError, JobError
from calltally.jobs import (
    auditing,
    consolidation,
    incremental,
    loading,
    reporting,
    views,
    withdrawal,
)
from calltally.measures import ATTRIBUTES, BASE_MEASURES, MEASURES, Model, evaluate
from calltally.plans.calls import current_calls
from calltally.plans.controls import INTEGRITY_FAIL
from calltally.plans.dimensions import agent_dimension
from calltally.plans.reports import unmapped_agents
from calltally.queries import all_queries
from calltally.queries.inputs import Inputs
from calltally.schemas import (
    CORRECTION_FEED,
    DIM_AGENT,
    DIM_MANAGER,
    FACT,
    FEEDS,
    STAGING,
)
from calltally.session import build_session
from calltally.sources import csv_files
from calltally.sources.feeds import stack_feeds
from calltally.storage.warehouse import Table, Warehouse
from calltally.streaming import ingest, live_tables, monitors

log = logging.getLogger(__name__)

# Job name -> (start function, stream reader, *static table readers).
STREAMING_JOBS = {
    "ingest": (ingest.ingest_exports, Inputs.export_stream),
    "fact": (live_tables.maintain_fact, Inputs.staging_stream),
    "totals": (live_tables.maintain_daily_totals, Inputs.staging_stream),
    "rollup": (
        live_tables.maintain_manager_rollup,
        Inputs.staging_stream,
        Inputs.agents,
        Inputs.managers,
    ),
    "alerts": (monitors.alert_on_unmapped, Inputs.staging_stream, Inputs.agents),
    "feeds": (monitors.monitor_feeds, Inputs.staging_stream),
    "corrections": (monitors.match_corrections, Inputs.staging_stream),
}

ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "input_dir": {"help": "a folder of CSV exports"},
    "output_dir": {"help": "the folder for the CSV results"},
    "site_dir": {"help": "a folder with any number of site files"},
    "data_dir": {"help": "a folder of Parquet input tables"},
    "feed": {"help": "a CSV export of calls"},
    "org_chart": {"help": "a CSV staff export"},
    "table": {"help": "a table of the warehouse"},
    "job": {"choices": STREAMING_JOBS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--batch": {
        "required": True,
        "help": "a name for this delivery; repeating it is safe",
    },
    "--feeds": {
        "nargs": "+",
        "default": FEEDS,
        "help": "the call feeds in reading order",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse on any broken key, reference, required column or width",
    },
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a call date, as 2026-01-31",
    },
    "--feed": {"required": True, "help": "the feed that sent the export"},
    "--exported-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "its time, as '2026-01-31 22:00:00'",
    },
    "--schema": {
        "default": "callcenter",
        "help": "the catalog schema for tables and views (default: %(default)s)",
    },
    "--max-batches": {
        "type": int,
        "help": "stop after this many; the next run carries on",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files of an input that one micro-batch takes",
    },
    "--interval": {
        "help": "keep running, with a micro-batch this often, such as '1 minute'"
    },
    "--measures": {
        "nargs": "+",
        "choices": MEASURES,
        "default": BASE_MEASURES,
        "metavar": "M",
        "help": "%(choices)s",
    },
    "--by": {
        "nargs": "+",
        "choices": ATTRIBUTES,
        "default": [],
        "metavar": "ATTRIBUTE",
        "help": "%(choices)s",
    },
    "--where": {
        "nargs": "+",
        "default": [],
        "metavar": "ATTRIBUTE=VALUE",
        "help": "an empty value means blank",
    },
    "--output": {
        "help": "write all rows as Parquet to this new folder instead of showing the first ones"
    },
}


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Consolidate CSV exports into a validated CSV extract with one row per call."""
    consolidation.consolidate_exports(
        spark, args.input_dir, args.output_dir, args.feeds
    )


def consolidate_sites(spark: SparkSession, args: Namespace) -> None:
    """Consolidate CSV files from any number of sites into the clean_calls table."""
    org_chart = csv_files.read_org_chart(spark, args.org_chart)
    consolidation.consolidate_site_folder(
        _get_warehouse(spark, args), args.site_dir, org_chart
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build staging, the fact table, the dimensions and the views from CSV exports."""
    delivery = csv_files.read_delivery(spark, args.input_dir, args.feeds)
    loading.rebuild(_get_warehouse(spark, args), delivery)


def load(spark: SparkSession, args: Namespace) -> None:
    """Import a Parquet staging table and build the fact and dimension tables from it."""
    inputs = Inputs(spark, args.data_dir)
    warehouse = _get_warehouse(spark, args)
    loading.import_staging(warehouse, inputs.staging())
    if args.strict:
        calls = current_calls(warehouse.read(STAGING))
        loading.load_warehouse_strict(
            warehouse, calls, agent_dimension(inputs.agents(), calls), inputs.managers()
        )
    else:
        loading.load_warehouse(
            warehouse, warehouse.read(STAGING), inputs.org_chart(), inputs.managers()
        )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Stage a nightly batch of CSV exports and merge it into the fact table."""
    exports = csv_files.read_exports(spark, args.input_dir, args.feeds)
    incremental.run_nightly_refresh(_get_warehouse(spark, args), exports, args.batch)


def correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert a CSV feed of late-arriving corrections directly into the fact table."""
    feed = stack_feeds({CORRECTION_FEED: csv_files.read_feed(spark, args.feed)})
    incremental.apply_corrections(_get_warehouse(spark, args), feed, args.batch)


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back a faulty export and list the calls whose current version came from it."""
    return withdrawal.withdraw_export(
        _get_warehouse(spark, args), args.feed, args.exported_at
    )


def update_agents(spark: SparkSession, args: Namespace) -> None:
    """Merge a newer CSV staff export into the agent dimension."""
    incremental.upsert_agents(
        _get_warehouse(spark, args),
        csv_files.read_org_chart(spark, args.org_chart),
        args.batch,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet staging history into the fact table in weekly batches, resuming where the last run stopped."""
    incremental.backfill(
        _get_warehouse(spark, args),
        Inputs(spark, args.data_dir).staging(),
        args.max_batches,
    )


def keep_totals(spark: SparkSession, args: Namespace) -> None:
    """Materialize daily totals per agent. Subsequent loads and merges keep them up to date."""
    incremental.enable_daily_totals(_get_warehouse(spark, args))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive."""
    start_query, read_stream, *table_readers = STREAMING_JOBS[args.job]
    inputs = Inputs(spark, args.data_dir)
    input_dfs = [
        read_stream(inputs, args.files_per_batch),
        *(read(inputs) for read in table_readers),
    ]
    start_query(
        _get_warehouse(spark, args), *input_dfs, interval=args.interval
    ).awaitTermination()


def morning_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the version audit and the four manager reports, and show their control totals."""
    warehouse = _get_warehouse(spark, args)
    return reporting.publish_morning_reports(
        warehouse, warehouse.read(STAGING), *_read_star_schema(warehouse)
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write and show the reports and control checks for a date, using the 7-day window of calls ending on it."""
    reports = reporting.dated_reports(_get_warehouse(spark, args), args.date)
    if not reports.filter(F.col("dedup_integrity") == INTEGRITY_FAIL).isEmpty():
        raise DataQualityError(
            f"A call is stored twice in the week to {args.date}; run audit to find it."
        )
    return reports


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit every call in the fact table against staging and write the findings."""
    warehouse = _get_warehouse(spark, args)
    snapshot = warehouse.snapshot()
    if finding_count := auditing.audit(
        warehouse, snapshot.read(FACT), snapshot.read(STAGING)
    ).findings.count():
        raise DataQualityError(
            f"See {auditing.AUDIT_FINDINGS.name} for {finding_count} calls that depart from staging."
        )


def queue_unmapped(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route the calls of agents missing from the org chart to the review queue, and list those agents."""
    warehouse = _get_warehouse(spark, args)
    calls, agents, _ = _read_star_schema(warehouse)
    return unmapped_agents(
        reporting.queue_unmapped_calls(warehouse, calls, agents)
    ).orderBy("agent_num")


def publish_views(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the three reporting views in the catalog."""
    views.publish_views(_get_warehouse(spark, args))


def refresh_model(spark: SparkSession, args: Namespace) -> None:
    """Denormalize calls with their agent, manager and calendar attributes into the reporting_model table."""
    warehouse = _get_warehouse(spark, args)
    reporting.refresh_model(warehouse, *_read_star_schema(warehouse))


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the reports against the measures computed from the fact table."""
    warehouse = _get_warehouse(spark, args)
    checks = reporting.reconcile(warehouse, *_read_star_schema(warehouse))
    if failed := checks.filter(
        F.col("rows_different") + F.col("report_only") > 0
    ).collect():
        raise DataQualityError(
            f"See {reporting.RECONCILIATION_FINDINGS.name} for {[row.check_name for row in failed]}"
        )
    return checks


def measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate measures on the fact table with the given grain and filters."""
    filters = defaultdict(list)
    for attribute, _, value in (condition.partition("=") for condition in args.where):
        filters[attribute].append(value or None)
    result = evaluate(
        Model(*_read_star_schema(_get_warehouse(spark, args))),
        args.measures,
        args.by,
        filters,
    )
    return result.orderBy(*args.by) if args.by else result


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a warehouse table."""
    return _get_warehouse(spark, args).read(Table(args.table))


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print warehouse folders no longer referenced by any table, one per line. Nothing is deleted."""
    for folder in _get_warehouse(spark, args).unused_folders():
        print(folder)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet input tables."""
    return all_queries()[args.name](spark, args.data_dir)


COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], str] = {
    consolidate: "input_dir output_dir --feeds",
    consolidate_sites: "warehouse site_dir org_chart --schema",
    rebuild: "warehouse input_dir --feeds --schema",
    load: "warehouse data_dir --strict --schema",
    refresh: "warehouse input_dir --batch --feeds --schema",
    correct: "warehouse feed --batch --schema",
    withdraw: "warehouse --feed --exported-at --schema --output",
    update_agents: "warehouse org_chart --batch --schema",
    backfill: "warehouse data_dir --max-batches --schema",
    keep_totals: "warehouse --schema",
    stream: "job warehouse data_dir --files-per-batch --interval --schema",
    morning_report: "warehouse --schema",
    report: "warehouse --date --schema --output",
    audit: "warehouse --schema",
    queue_unmapped: "warehouse --schema",
    publish_views: "warehouse --schema",
    refresh_model: "warehouse --schema",
    reconcile: "warehouse --schema",
    measure: "warehouse --measures --by --where --output",
    show: "warehouse table --output",
    unused_folders: "warehouse",
    query: "name data_dir --output",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(prog="calltally", description=__doc__)
    parser.set_defaults(schema=None, output=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for run, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in arguments.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("calltally").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except JobError as exc:
        log.error("%s", exc)
        return 1
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=False)
    return 0


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema)


def _read_star_schema(warehouse: Warehouse) -> list[DataFrame]:
    """Read the fact table and the agent and manager dimensions from the same snapshot."""
    snapshot = warehouse.snapshot()
    return [snapshot.read(table) for table in (FACT, DIM_AGENT, DIM_MANAGER)]
