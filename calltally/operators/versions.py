"""Deduplicate records by keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltally.operators.skew import find_hot_groups, required_task_count

TieRule = Literal["first", "last"]


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    arrival_cols: Sequence[str] = (),
    ties: TieRule = "last",
    sized_by: DataFrame | None = None,
    row_count: int | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key; ``ties`` picks the first or last by ``arrival_cols``.

    Filtering on ``row_number() = 1`` makes Spark plan a partial ``WindowGroupLimit`` before the
    shuffle, so each task emits at most one row per key regardless of the number of duplicates.
    This requires each task to sort its entire input, so large tables use it only for hot keys. Other rows
    are first repartitioned according to the row count, then sorted after the shuffle.

    For large tables, planning eagerly counts and samples the keys. If ``df`` is expensive to compute, pass
    a cheaper DataFrame with roughly the same keys as ``sized_by``. Pass ``row_count`` to skip the count.
    Neither affects the result.

    With ``per``, keep one row per key and value of those columns, which must be low-cardinality (e.g. weeks).
    """
    direction = {"first": F.asc, "last": F.desc}[ties]
    window = Window.partitionBy(*keys, *per).orderBy(
        F.desc(version_col), *map(direction, arrival_cols)
    )

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("_place", F.row_number().over(window))
            .filter(F.col("_place") == 1)
            .drop("_place")
        )

    sized_by = df if sized_by is None else sized_by
    if not (num_tasks := required_task_count(sized_by, row_count)):
        return deduplicate(df)
    if hot_groups := find_hot_groups(sized_by, keys):
        df = hot_groups.cold_rows(df).unionByName(deduplicate(hot_groups.hot_rows(df)))
    return deduplicate(df.repartition(num_tasks, *keys))
