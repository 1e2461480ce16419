"""Data quality gate that every load must pass before writing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.errors import LoadRejectedError
from calltally.plans.quality import has_invalid_duration
from calltally.storage.scratch import checkpoint


@dataclass(frozen=True)
class ValidatedCalls:
    """Calls that passed the quality gate, checkpointed so that the rows written are exactly the rows validated."""

    calls: DataFrame
    row_count: int


def validate_calls(calls: DataFrame) -> ValidatedCalls:
    """Checkpoint and validate deduplicated calls, raising ``LoadRejectedError`` on any non-positive duration."""
    calls = checkpoint(calls)
    invalid_rows, total_rows = calls.agg(
        F.count_if(has_invalid_duration()), F.count("*")
    ).first()
    raise_if_invalid(invalid_rows, total_rows)
    return ValidatedCalls(calls, total_rows)


def raise_if_invalid(invalid_rows: int, checked_rows: int) -> None:
    """Raise ``LoadRejectedError`` if any row has an invalid duration. For jobs that already have the counts."""
    if invalid_rows:
        raise LoadRejectedError(invalid_rows, checked_rows)
