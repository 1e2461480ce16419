"""Plan the upsert of a batch of call versions into the fact table and the incremental update of daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltally.functions.changes import is_distinct_from
from calltally.functions.metrics import TOTAL_COLUMNS, sum_or_zero
from calltally.operators.lookup import lookup, prefilter
from calltally.operators.skew import is_small, required_task_count
from calltally.operators.versions import latest_version
from calltally.plans.calls import current_calls
from calltally.plans.standardize import accepted
from calltally.schemas import CALL_COLUMNS
from calltally.storage.scratch import checkpoint_if_shuffled, materialize_as_parquet
from calltally.storage.warehouse import ISOLATED, WRITE_ID

INSERTED = "inserted"
REPLACED = "replaced"
KEPT = "kept"
REMOVED = "removed"
VERSION_FIELDS = (
    *(column for column in CALL_COLUMNS if column != "call_ref"),
    "stg_call_raw_id",
)


def plan_merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the ``stored`` row as a struct, its ``WRITE_ID`` and the ``merge_action`` to a batch of one row per call.

    The newer export takes precedence regardless of arrival order. Ties go to the row staged later, or to
    the batch if either row bypassed staging. ``alters_fact`` indicates whether the row must be
    written; it is false for a replacement that is identical to the stored row.
    """
    if not is_small(stored):
        batch = checkpoint_if_shuffled(batch)
        stored = prefilter(stored, batch, "call_ref")
    old = F.col("stored")
    staged_later = F.coalesce(
        F.col("stg_call_raw_id") > old["stg_call_raw_id"], F.lit(True)
    )
    is_newer = (F.col("load_ts") > old["load_ts"]) | (
        (F.col("load_ts") == old["load_ts"]) & staged_later
    )
    action = F.when(old.isNull(), INSERTED).when(is_newer, REPLACED).otherwise(KEPT)
    alters_fact = (action != KEPT) & is_distinct_from(old, F.struct(*VERSION_FIELDS))
    # Sort-merge join: deduplication already partitioned and sorted the batch by call; never broadcast the fact table.
    joined = batch.join(_pack_stored_version(stored).hint("merge"), "call_ref", "left")
    return joined.withColumns({"merge_action": action, "alters_fact": alters_fact})


def flag_superseded_calls(batches: DataFrame, order: str) -> DataFrame:
    """Flag rows as ``ISOLATED`` if their call recurs in a later batch by ``order``. Expects one row per call and batch."""
    next_batch = F.lead(order).over(Window.partitionBy("call_ref").orderBy(order))
    return batches.withColumn(ISOLATED, next_batch.isNotNull())


def find_matched_calls(
    stored: DataFrame, batches: DataFrame, max_rows: int
) -> DataFrame:
    """Return the key, date and ``WRITE_ID`` of stored calls found in ``batches``, which has at most ``max_rows`` rows."""
    if not is_small(stored):
        stored = prefilter(stored, batches, "call_ref")
    stored, keys = stored.select("call_ref", "call_date", WRITE_ID), batches.select(
        "call_ref"
    )
    if num_partitions := required_task_count(keys, max_rows):
        stored, keys = (
            df.repartition(num_partitions, "call_ref") for df in (stored, keys)
        )
    return stored.join(keys.hint("merge"), "call_ref", "left_semi")


def plan_withdrawal(withdrawn: DataFrame, staging: DataFrame) -> DataFrame:
    """Like :func:`plan_merge`, for withdrawn versions: fall back to the latest left in staging, or remove the call."""
    withdrawn = checkpoint_if_shuffled(withdrawn)
    fallback_versions = current_calls(
        staging
        if is_small(staging)
        else materialize_as_parquet(prefilter(staging, withdrawn, "call_ref"))
    )
    action = F.when(F.col("load_ts").isNull(), REMOVED).otherwise(REPLACED)
    joined = _pack_stored_version(withdrawn).join(fallback_versions, "call_ref", "left")
    return joined.withColumns({"merge_action": action, "alters_fact": F.lit(True)})


def filter_additions(changes: DataFrame) -> DataFrame:
    """Return the planned changes that write a row to the fact table."""
    return changes.filter(F.col("alters_fact") & (F.col("merge_action") != REMOVED))


def filter_removals(changes: DataFrame) -> DataFrame:
    """Return the planned changes that remove their ``stored`` row from the fact table."""
    return changes.filter(F.col("alters_fact") & (F.col("merge_action") != INSERTED))


def _pack_stored_version(stored: DataFrame) -> DataFrame:
    return stored.select(
        "call_ref", F.struct(*VERSION_FIELDS).alias("stored"), WRITE_ID
    )


def restated_agent_days(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute daily totals before (``old_``) and after (``new_``) a planned merge, without reading unaffected calls.

    Each new row is added to the totals for its date and agent; each replaced or removed row is subtracted from its own.
    """

    def build_deltas(calls: DataFrame, sign: int) -> DataFrame:
        return calls.select(
            "call_date",
            "agent_num",
            F.lit(sign).alias("calls"),
            (F.col("duration_sec").cast("bigint") * sign).alias("duration_sec"),
            (F.col("resolved_flag").cast("int") * sign).alias("resolved"),
            F.lit(False).alias("was_stored"),
        )

    totals_and_deltas = (
        totals.withColumn("was_stored", F.lit(True))
        .unionByName(build_deltas(filter_additions(changes), 1))
        .unionByName(build_deltas(filter_removals(changes).select("stored.*"), -1))
    )
    agg_exprs = []
    for name in TOTAL_COLUMNS:
        agg_exprs.append(
            sum_or_zero(F.when(F.col("was_stored"), F.col(name))).alias(f"old_{name}")
        )
        agg_exprs.append(F.sum(name).alias(f"new_{name}"))
    return totals_and_deltas.groupBy("call_date", "agent_num").agg(*agg_exprs)


def changed_agent_days(restated: DataFrame) -> DataFrame:
    """Return the restated rows in which any total changed."""
    old, new = (
        F.array(*[f"{prefix}_{name}" for name in TOTAL_COLUMNS])
        for prefix in ("old", "new")
    )
    return restated.filter(old != new)


def remaining_agent_days(restated: DataFrame) -> DataFrame:
    """Return the new totals of the restated rows that still have calls."""
    new_totals = [F.col(f"new_{name}").alias(name) for name in TOTAL_COLUMNS]
    return restated.filter(F.col("new_calls") > 0).select(
        "call_date", "agent_num", *new_totals
    )


def deduplicate_corrections(validated: DataFrame) -> DataFrame:
    """Return the latest accepted correction for each call, with its ``line_no``. These rows bypass staging."""
    latest = latest_version(
        accepted(validated), ["call_ref"], "load_ts", ["line_no"], ties="last"
    )
    renamed = latest.withColumnsRenamed(
        {"resolved": "resolved_flag", "source": "winning_source"}
    )
    return renamed.select(
        *CALL_COLUMNS, F.lit(None).cast("bigint").alias("stg_call_raw_id"), "line_no"
    )


def correction_log(
    validated: DataFrame, changes: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return the outcome of each correction feed line, with its call's date and duration before and after the merge.

    ``fact`` is the table before the merge; it supplies the old values even for rejected lines.
    """
    lines = validated.select("line_no", "call_ref", "reject_reason")
    old_values = prefilter(fact, lines, "call_ref").select(
        "call_ref",
        F.col("call_date").alias("old_call_date"),
        F.col("duration_sec").alias("old_duration_sec"),
    )
    planned = changes.select(
        "call_ref",
        F.col("line_no").alias("last_word"),
        "merge_action",
        "call_date",
        "duration_sec",
    )
    action = F.col("merge_action")
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), "rejected")
        .when(F.col("line_no") != F.col("last_word"), "superseded")
        .when(action == KEPT, "stale")
        .otherwise(action)
    )
    return lookup(
        lines, old_values.join(planned, "call_ref", "full"), ["call_ref"]
    ).select(
        "line_no",
        "call_ref",
        outcome.alias("outcome"),
        "old_call_date",
        "old_duration_sec",
        *[
            F.when(action != KEPT, F.col(name))
            .otherwise(F.col(f"old_{name}"))
            .alias(f"new_{name}")
            for name in ("call_date", "duration_sec")
        ],
    )
