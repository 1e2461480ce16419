"""Parse and validate raw export rows into typed call versions, rejected rows and staging rows.

Input rows have the eight export fields. Any other column, such as ``source`` or ``line_no``, is
lineage metadata and is passed through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.frames import with_column_no_pushdown
from calltally.functions import text
from calltally.operators.ordered import position, scan_in_order
from calltally.schemas import EXPORT_FIELDS, WIDTHS
from calltally.storage.scratch import checkpoint

# Reject reason -> (raw field, typed field), in evaluation order.
PARSE_CHECKS = {
    "bad_agent_id": ("agent_id", "agent_num"),
    "bad_duration": ("duration_sec", "duration_sec"),
    "bad_resolved": ("resolved", "resolved"),
    "missing_call_ref": ("call_ref", "call_ref"),
    "bad_call_date": ("call_date", "call_date"),
    "bad_start_time": ("start_time", "start_ts"),
    "bad_load_timestamp": ("load_timestamp", "load_ts"),
}

_MAX_ID = 2**63 - 1


def _with_typed_fields(exports: DataFrame) -> DataFrame:
    typed = F.struct(
        text.null_if_empty(F.col("call_ref")).alias("call_ref"),
        text.first_number(F.col("agent_id")).alias("agent_num"),
        text.parse_date(F.col("call_date")).alias("call_date"),
        text.parse_timestamp(F.col("start_time")).alias("start_ts"),
        text.parse_integer(F.col("duration_sec")).alias("duration_sec"),
        text.clean_note(F.col("reason")).alias("reason"),
        text.parse_flag(F.col("resolved")).alias("resolved"),
        text.parse_timestamp(F.col("load_timestamp")).alias("load_ts"),
    )
    return with_column_no_pushdown(exports, "typed", typed)


def _parse_error_checks() -> dict[str, tuple[Column, str]]:
    return {
        reason: (F.col("typed")[typed].isNull(), raw)
        for reason, (raw, typed) in PARSE_CHECKS.items()
    }


def _length_checks() -> dict[str, tuple[Column, str]]:
    return {
        "call_ref_too_long": (F.length("call_ref") > WIDTHS["call_ref"], "call_ref"),
        "agent_id_too_long": (
            F.length("agent_id") > WIDTHS["agent_id_raw"],
            "agent_id",
        ),
        "reason_too_long": (F.length("typed.reason") > WIDTHS["reason"], "reason"),
    }


def exceeds_staging_widths() -> Column:
    """Check whether a validated row exceeds any of the staging table's column length limits."""
    return F.coalesce(
        F.greatest(*[failed for failed, _ in _length_checks().values()]), F.lit(False)
    )


def _with_reject_reason(
    df: DataFrame, checks: Mapping[str, tuple[Column, str]]
) -> DataFrame:
    reason = F.coalesce(*[F.when(failed, name) for name, (failed, _) in checks.items()])
    bad_value = F.coalesce(
        *[
            F.when(F.col("reject_reason") == name, F.col(raw))
            for name, (_, raw) in checks.items()
        ]
    )
    return df.withColumn("reject_reason", reason).withColumn("bad_value", bad_value)


def validate_exports(exports: DataFrame) -> DataFrame:
    """Add the ``typed`` struct and, for malformed rows, the first ``reject_reason`` and its ``bad_value``."""
    return _with_reject_reason(_with_typed_fields(exports), _parse_error_checks())


def validate_for_staging(exports: DataFrame) -> DataFrame:
    """Like :func:`validate_exports`, but allow unparseable agent ids and reject (never truncate) over-length text."""
    checks = {
        name: check
        for name, check in _parse_error_checks().items()
        if name != "bad_agent_id"
    } | _length_checks()
    with_raw_id = exports.withColumn("agent_id_raw", F.coalesce("agent_id", F.lit("")))
    return _with_reject_reason(_with_typed_fields(with_raw_id), checks)


def checkpoint_validated(validated: DataFrame) -> DataFrame:
    """Checkpoint validated rows used by several outputs, so that the input is read and parsed only once.

    Only rejected rows keep their raw values.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    return checkpoint(
        validated.withColumns(
            {field: F.when(is_rejected, F.col(field)) for field in EXPORT_FIELDS}
        )
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the lineage columns and typed fields of the rows that passed validation."""
    lineage_cols = [
        name
        for name in validated.columns
        if name not in {*EXPORT_FIELDS, "typed", "reject_reason", "bad_value"}
    ]
    return validated.filter(F.col("reject_reason").isNull()).select(
        *lineage_cols, "typed.*"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with all their raw fields unchanged."""
    return validated.filter(F.col("reject_reason").isNotNull()).drop("typed")


def standardize(exports: DataFrame) -> DataFrame:
    """Return the valid rows as typed call versions, without deduplicating."""
    return accepted(validate_exports(exports))


def staging_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_for_staging`, with columns renamed to the staging schema."""
    return accepted(validated).withColumnsRenamed(
        {"resolved": "resolved_flag", "source": "source_system"}
    )


def with_staging_ids(exports: DataFrame, last_id: int = 0) -> tuple[DataFrame, int]:
    """Add a ``stg_call_raw_id`` above ``last_id`` that increases in read order; also return the maximum id assigned.

    Each feed's line numbers are offset into a disjoint range, which avoids a shuffle and is deterministic
    across task retries. Line numbers are sorted and renumbered only if too sparse to fit the remaining id range.
    """
    feed_stats = (
        exports.groupBy("feed_no")
        .agg(F.min("line_no"), F.max("line_no"), F.count("*"))
        .collect()
    )
    available_ids = _MAX_ID - max(last_id, 0)
    if sum(high - low + 1 for _, low, high, _ in feed_stats) <= available_ids:
        ranges = {feed_no: (low, high) for feed_no, low, high, _ in feed_stats}
        numbered = exports.withColumn("_number", F.col("line_no"))
    elif sum(row_count for *_, row_count in feed_stats) <= available_ids:
        ranges = {feed_no: (1, row_count) for feed_no, *_, row_count in feed_stats}
        numbered = scan_in_order(exports, ["feed_no"], ["line_no"], _number=position())
    else:
        raise OverflowError(f"There are too few staging ids left above {last_id}.")

    staging_id = F.lit(None).cast("bigint")
    for feed_no, (low, high) in sorted(ranges.items()):
        staging_id = F.when(
            F.col("feed_no") == feed_no, F.col("_number") - low + (last_id + 1)
        ).otherwise(staging_id)
        last_id += high - low + 1
    return numbered.withColumn("stg_call_raw_id", staging_id).drop("_number"), last_id


def agent_id_spellings(exports: DataFrame) -> DataFrame:
    """Return each distinct raw agent id with its parsed agent number and row count."""
    counts = exports.groupBy(F.col("agent_id").alias("agent_id_raw")).agg(
        F.count("*").alias("row_count")
    )
    return counts.select(
        "agent_id_raw",
        text.first_number(F.col("agent_id_raw")).alias("agent_num"),
        "row_count",
    )
