"""Row-level reconciliation of two implementations of the same metrics."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from calltally.functions.changes import is_close
from calltally.operators.joins import join_aggregates

MATCHED = "matched"
DIFFERENT = "different"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: float = 1e-9,
    null_safe: bool = True,
) -> DataFrame:
    """Full outer join two tables on ``keys`` and compare their shared non-key columns.

    Returns the keys, each side's values as the structs ``left`` and ``right`` (null for a missing row),
    and a ``status``. Floats are compared with a relative tolerance. Without keys, both tables must have one
    row. Disabling ``null_safe`` key matching avoids a shuffle if the tables are already partitioned by key.
    """
    shared_fields = [
        field
        for field in left.schema
        if field.name in right.columns and field.name not in keys
    ]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *keys, F.struct(*[field.name for field in shared_fields]).alias(side)
        )

    def field_matches(field: StructField) -> Column:
        a = F.col("left")[field.name]
        b = F.col("right")[field.name]
        return (
            is_close(a, b, tolerance)
            if isinstance(field.dataType, FractionalType)
            else a.eqNullSafe(b)
        )

    status = (
        F.when(F.col("right").isNull(), LEFT_ONLY)
        .when(F.col("left").isNull(), RIGHT_ONLY)
        .when(
            reduce(operator.and_, map(field_matches, shared_fields), F.lit(True)),
            MATCHED,
        )
        .otherwise(DIFFERENT)
    )
    left_df = pack_values(left, "left")
    right_df = pack_values(right, "right")
    joined = (
        join_aggregates(left_df, right_df, keys, "full")
        if null_safe
        else left_df.join(right_df, list(keys), "full")
    )
    return joined.select(*keys, "left", "right", status.alias("status"))
