"""Withdraw a faulty export (all rows with a given feed and export time) from a warehouse."""

from __future__ import annotations

import logging
import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.jobs.merge import apply_merge, materialize_merge_plan
from calltally.plans.merging import REMOVED, plan_withdrawal
from calltally.schemas import FACT, STAGING
from calltally.session import run_in_parallel
from calltally.storage.warehouse import Snapshot, Table, Transaction, Warehouse

log = logging.getLogger(__name__)

WITHDRAWN_ROWS = Table(
    "withdrawn_rows", f"{STAGING.columns}, export string", partition="export"
)
WITHDRAWAL_LOG = Table(
    "withdrawal_log",
    "call_ref string, outcome string, "
    "old_source string, old_load_ts timestamp_ntz, old_agent_num bigint, old_call_date date, old_duration_sec int, "
    "new_source string, new_load_ts timestamp_ntz, new_agent_num bigint, new_call_date date, new_duration_sec int, "
    "export string",
    partition="export",
)

_WITHDRAWN_EXPORTS_KEY = "withdrawn_exports"
_LOGGED_COLUMNS = {"source": "winning_source"} | {
    name: name for name in ("load_ts", "agent_num", "call_date", "duration_sec")
}


def withdraw_export(
    warehouse: Warehouse, feed: str, exported_at: datetime
) -> DataFrame:
    """Roll back an export in one commit, and return the log of calls whose winning version came from it.

    Its rows move from staging to ``withdrawn_rows``, and any late arrivals are kept out of staging. Each affected call
    falls back to its best remaining version, regardless of duration, or is removed. The operation is idempotent.
    """
    export = [feed, exported_at.isoformat(" ")]
    export_name = " ".join(export)
    with warehouse.transaction() as txn:
        withdrawn = txn.marks.setdefault(_WITHDRAWN_EXPORTS_KEY, [])
        if export not in withdrawn:
            withdrawn.append(export)
            in_export = _is_from_export(export, "source_system", "load_ts")
            staging = txn.read(STAGING)
            affected_calls = txn.read_with_origin(FACT).filter(
                _is_from_export(export, "winning_source", "load_ts")
            )
            merge = materialize_merge_plan(
                plan_withdrawal(affected_calls, staging.filter(~in_export))
            )
            txn.add_batch(
                {
                    WITHDRAWN_ROWS: staging.filter(in_export),
                    WITHDRAWAL_LOG: _build_withdrawal_log(merge.changes),
                },
                export_name,
            )
            batches = (
                txn.read(WITHDRAWN_ROWS, [export_name])
                .agg(F.collect_set("batch"))
                .first()[0]
            )
            run_in_parallel(
                txn.spark,
                lambda: _remove_from_staging(txn, in_export, batches),
                lambda: apply_merge(txn, merge, f"withdrawal of {export_name}"),
            )
            log.info(
                "Withdrew %s: %d calls restored, %d removed",
                export_name,
                merge.replaced,
                merge.removed,
            )
    return txn.read(WITHDRAWAL_LOG, [export_name]).drop("export")


def is_withdrawn(snapshot: Snapshot, feed_column: str, time_column: str) -> Column:
    """Return a predicate matching rows from any export withdrawn from this warehouse."""
    predicates = (
        _is_from_export(export, feed_column, time_column)
        for export in snapshot.marks.get(_WITHDRAWN_EXPORTS_KEY, [])
    )
    return reduce(operator.or_, predicates, F.lit(False))


def _remove_from_staging(
    txn: Transaction, in_export: Column, batches: list[str]
) -> None:
    """Rewrite batches one at a time without the export. A dynamic partition write would sort each task's input."""
    for batch in batches:
        txn.add_batch({STAGING: txn.read(STAGING, [batch]).filter(~in_export)}, batch)


def _is_from_export(export: list[str], feed_column: str, time_column: str) -> Column:
    feed, exported_at = export
    return F.col(feed_column).eqNullSafe(feed) & F.col(time_column).eqNullSafe(
        F.lit(exported_at).cast("timestamp_ntz")
    )


def _build_withdrawal_log(changes: DataFrame) -> DataFrame:
    return changes.select(
        "call_ref",
        F.when(F.col("merge_action") == REMOVED, REMOVED)
        .otherwise("restored")
        .alias("outcome"),
        *[
            F.col("stored")[field].alias(f"old_{name}")
            for name, field in _LOGGED_COLUMNS.items()
        ],
        *[F.col(field).alias(f"new_{name}") for name, field in _LOGGED_COLUMNS.items()],
    )
