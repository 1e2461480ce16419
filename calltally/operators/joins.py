"""Joins on nullable keys, such as the team key of agents without a manager."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.frames import with_scalar_columns


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two aggregates on their grouping keys. Without keys, attach the single row of ``right`` to every row."""
    return (
        join_null_safe(left, right, keys, how)
        if keys
        else with_scalar_columns(left, right)
    )
