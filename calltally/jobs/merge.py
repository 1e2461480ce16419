"""Upsert calls into the fact table and keep its dependent tables in sync."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.functions.metrics import sum_or_zero
from calltally.operators.skew import broadcast_limit, required_task_count
from calltally.plans import merging
from calltally.plans.dimensions import agent_dimension, date_dimension
from calltally.plans.quality import has_invalid_duration
from calltally.schemas import AGENT_DAYS, DIM_AGENT, DIM_DATE, FACT
from calltally.session import run_in_parallel
from calltally.storage.scratch import checkpoint
from calltally.storage.warehouse import ISOLATED, WRITE_ID, Snapshot, Transaction


@dataclass(frozen=True)
class FactStats:
    """Fact table statistics, maintained by every load and merge to avoid full table scans."""

    rows: int
    invalid_rows: int
    greatest_id: int


def fact_stats_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute :class:`FactStats` from calls."""
    return [
        F.count("*").alias("rows"),
        sum_or_zero(has_invalid_duration().cast("int")).alias("invalid_rows"),
        F.zeroifnull(F.max("stg_call_raw_id")).alias("greatest_id"),
    ]


def get_fact_stats(snapshot: Snapshot) -> FactStats:
    """Return the recorded statistics, scanning the fact table only if its last write recorded none."""
    if recorded := snapshot.figures(FACT):
        return FactStats(**recorded)
    if not snapshot.partitions(FACT):
        return FactStats(0, 0, 0)
    return FactStats(*snapshot.read(FACT).agg(*fact_stats_aggregates()).first())


@dataclass(frozen=True)
class MergePlan:
    """The changes a batch makes to the fact table, with summary metrics.

    ``dates`` lists the partitions with added or removed rows, and ``losing`` the ``(date, write id)``
    pairs with removed rows.
    """

    changes: DataFrame
    inserted: int
    replaced: int
    kept: int
    removed: int
    added_seconds: int
    added_invalid_rows: int
    greatest_id: int
    leaving_key_bytes: int
    dates: list[str]
    losing: list[tuple[str, str]]


def prepare_merge(snapshot: Snapshot, calls: DataFrame) -> MergePlan:
    """Plan the merge of ``calls`` (one row per call) into the fact table, without applying it.

    An ``ISOLATED`` column marks a batch from a series prepared by :func:`isolate_matched_calls`. All of its possible
    matches are in the isolated folders, so only those are read.
    """
    fact = (
        snapshot.read_apart(FACT)
        if ISOLATED in calls.columns
        else snapshot.read_with_origin(FACT)
    )
    return materialize_merge_plan(merging.plan_merge(fact, calls))


def isolate_matched_calls(
    change: Transaction, batches: DataFrame, max_rows: int
) -> None:
    """Move existing calls that match an upcoming series of batches into separate folders.

    Row values are unchanged. Unmatched calls in the same folders are rewritten once here, instead of once per batch.
    """
    if not change.partitions(FACT):
        return
    matched = checkpoint(
        merging.find_matched_calls(change.read_with_origin(FACT), batches, max_rows)
    )
    origin = F.struct(F.col("call_date").cast("string"), WRITE_ID)
    origins, key_bytes = matched.agg(
        F.collect_set(origin), sum_or_zero(F.octet_length("call_ref"))
    ).first()
    if not origins:
        return
    stats = change.figures(FACT)
    folders = change.folders(FACT, origins)
    existing = change.read_folders(FACT, folders).drop(WRITE_ID)
    flags = matched.select("call_ref").distinct().withColumn(ISOLATED, F.lit(True))
    can_broadcast = key_bytes <= broadcast_limit(change.spark)
    if can_broadcast:
        flags = F.broadcast(flags)
    elif num_tasks := required_task_count(existing):
        existing, flags = (
            df.repartition(num_tasks, "call_ref") for df in (existing, flags)
        )
    change.append(
        FACT, existing.join(flags, "call_ref", "left"), folders, clustered=can_broadcast
    )
    change.record(FACT, stats)


def materialize_merge_plan(planned_changes: DataFrame) -> MergePlan:
    """Checkpoint the planned changes and compute their summary metrics in one pass."""
    changes = checkpoint(planned_changes)
    action = F.col("merge_action")
    alters_fact = F.col("alters_fact")
    is_removal = alters_fact & F.col("stored").isNotNull()
    new_seconds = F.col("duration_sec").cast("bigint")
    old_seconds = F.col("stored.duration_sec")

    def sum_delta(new: Column, old: Column) -> Column:
        return sum_or_zero(F.when(alters_fact, F.zeroifnull(new) - F.zeroifnull(old)))

    actions = (merging.INSERTED, merging.REPLACED, merging.KEPT, merging.REMOVED)
    new_dates, old_dates = (
        F.collect_set(F.when(alters_fact, F.col(date_col)))
        for date_col in ("call_date", "stored.call_date")
    )
    summary = changes.agg(
        *[F.count_if(action == name).alias(name) for name in actions],
        sum_delta(new_seconds, old_seconds).alias("added_seconds"),
        sum_delta(
            *[
                has_invalid_duration(col).cast("int")
                for col in (new_seconds, old_seconds)
            ]
        ).alias("added_invalid_rows"),
        F.zeroifnull(F.max("stg_call_raw_id")).alias("greatest_id"),
        sum_or_zero(F.when(is_removal, F.octet_length("call_ref"))).alias(
            "leaving_key_bytes"
        ),
        F.sort_array(F.array_union(new_dates, old_dates))
        .cast("array<string>")
        .alias("dates"),
        F.collect_set(
            F.when(
                is_removal, F.struct(F.col("stored.call_date").cast("string"), WRITE_ID)
            )
        ).alias("losing"),
    )
    return MergePlan(changes, **summary.first().asDict())


def apply_merge(change: Transaction, merge: MergePlan, batch: str) -> None:
    """Append the winning versions, rewriting only folders with removed rows (none for an insert-only merge).

    The same transaction restates the daily totals, adds new agents as unmapped and extends the date
    dimension, where those tables exist.
    """
    if not merge.dates:
        return
    winners = merging.filter_additions(merge.changes).withColumns(
        {"loaded_at": change.now, "batch": F.lit(batch)}
    )
    writes = [partial(_write_calls, change, merge, winners)]
    if change.has(AGENT_DAYS):
        totals = merging.remaining_agent_days(compute_restated_totals(change, merge))
        writes.append(partial(change.replace, AGENT_DAYS, totals, merge.dates))
    if change.has(DIM_AGENT):
        writes.append(
            partial(
                change.replace,
                DIM_AGENT,
                agent_dimension(change.read(DIM_AGENT), winners),
            )
        )
    if change.has(DIM_DATE):
        dates = create_literal_df(
            change.spark,
            [[day] for day in change.partitions(FACT) + merge.dates],
            "day string",
        )
        dim_date = date_dimension(
            dates.select(F.col("day").cast("date").alias("call_date"))
        )
        writes.append(partial(change.replace, DIM_DATE, dim_date))
    run_in_parallel(change.spark, *writes)


def _write_calls(change: Transaction, merge: MergePlan, winners: DataFrame) -> None:
    """Update the fact table and its statistics. Retained rows avoid a shuffle if the removed keys can be broadcast."""
    old_stats = get_fact_stats(change)
    folders = change.folders(FACT, merge.losing)
    existing = change.read_folders(FACT, folders).drop(WRITE_ID)
    if ISOLATED in winners.columns:
        existing = existing.withColumn(ISOLATED, F.lit(True))
    winners, removed_keys = winners.select(*existing.columns), merging.filter_removals(
        merge.changes
    ).select("call_ref")
    can_broadcast = merge.leaving_key_bytes <= broadcast_limit(change.spark)
    if can_broadcast:
        removed_keys, winners = F.broadcast(removed_keys), winners.hint(
            "rebalance", "call_date"
        )
    elif num_tasks := required_task_count(existing):
        existing, removed_keys = (
            df.repartition(num_tasks, "call_ref") for df in (existing, removed_keys)
        )
    change.append(
        FACT,
        existing.join(removed_keys, "call_ref", "left_anti").unionByName(winners),
        folders,
        clustered=can_broadcast,
    )
    new_stats = FactStats(
        old_stats.rows + merge.inserted - merge.removed,
        old_stats.invalid_rows + merge.added_invalid_rows,
        max(old_stats.greatest_id, merge.greatest_id),
    )
    change.record(FACT, asdict(new_stats))


def merge_calls(change: Transaction, calls: DataFrame, batch: str) -> MergePlan:
    """Prepare and apply a merge."""
    merge = prepare_merge(change, calls)
    apply_merge(change, merge, batch)
    return merge


def compute_restated_totals(snapshot: Snapshot, merge: MergePlan) -> DataFrame:
    """Return pre- and post-merge daily totals for the affected dates. The merge must not have been applied yet."""
    return merging.restated_agent_days(
        snapshot.read(AGENT_DAYS, merge.dates), merge.changes
    )
