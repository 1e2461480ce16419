"""Column expressions for detecting changes between two versions of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def is_close(left: Column, right: Column, tolerance: float) -> Column:
    """Test null-safe equality of floats within a relative tolerance."""
    within_tolerance = F.abs(left - right) <= tolerance * F.least(
        F.abs(left), F.abs(right)
    )
    return left.eqNullSafe(right) | F.coalesce(within_tolerance, F.lit(False))


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, or an empty string if none do."""
    return F.concat_ws(
        ",",
        *[
            F.when(is_distinct_from(left[field], right[field]), field)
            for field in fields
        ],
    )
