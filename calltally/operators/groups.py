"""Add within-group ranks and group totals to aggregated rows.

Groups such as teams grow with the data, so a window over a whole group is used only when it fits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.operators.lookup import lookup, lookup_all
from calltally.operators.ordered import scan_in_order, sum_before
from calltally.operators.skew import find_hot_groups, is_small
from calltally.storage.scratch import checkpoint_if_shuffled, materialize_as_parquet


@dataclass(frozen=True)
class Ranking:
    """The column to rank by and its sort direction."""

    column: str
    descending: bool


def highest_first(column: str) -> Ranking:
    return Ranking(column, descending=True)


def lowest_first(column: str) -> Ranking:
    return Ranking(column, descending=False)


def with_ranks(df: DataFrame, keys: Sequence[str], **rankings: Ranking) -> DataFrame:
    """Add each row's ranks within its group. Ties share a rank and leave gaps: 1, 1, 3."""
    if not keys:
        return with_ranks(
            df.withColumn("_everyone", F.lit(0)), ["_everyone"], **rankings
        ).drop("_everyone")
    if is_small(df):
        return _rank_by_window(df, keys, rankings)
    df = checkpoint_if_shuffled(df)
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return _rank_by_window(df, keys, rankings)

    hot_ranked = ranks_by_histogram(hot_groups.hot_rows(df), keys, rankings)
    return _rank_by_window(hot_groups.cold_rows(df), keys, rankings).unionByName(
        hot_ranked
    )


def ranks_by_histogram(
    df: DataFrame, keys: Sequence[str], rankings: dict[str, Ranking]
) -> DataFrame:
    """Rank like :func:`with_ranks` without loading a whole group into one task. ``df`` must be cheap to rescan."""
    rank_lookups = [
        (_rank_distinct_values(df, keys, name, spec), [*keys, spec.column])
        for name, spec in rankings.items()
    ]
    return lookup_all(df, rank_lookups)


def _rank_by_window(
    df: DataFrame, keys: Sequence[str], rankings: dict[str, Ranking]
) -> DataFrame:
    def rank(ranking: Ranking) -> Column:
        order = F.desc(ranking.column) if ranking.descending else F.asc(ranking.column)
        return F.rank().over(Window.partitionBy(*keys).orderBy(order))

    return df.withColumns({name: rank(ranking) for name, ranking in rankings.items()})


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], rank_col: str, ranking: Ranking
) -> DataFrame:
    """Rank each distinct value as one plus the number of preceding rows, computed from a histogram."""
    histogram = df.groupBy(*keys, ranking.column).agg(F.count("*").alias("_tied"))
    cumulative = scan_in_order(
        histogram,
        keys,
        [ranking.column],
        ranking.descending,
        _ahead=sum_before("_tied"),
    )
    return materialize_as_parquet(
        cumulative.select(
            *keys, ranking.column, (F.col("_ahead") + 1).cast("int").alias(rank_col)
        )
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row using partial aggregation and a join, or a window for small inputs."""
    if is_small(df):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    df = checkpoint_if_shuffled(df)
    totals = df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return lookup(df, materialize_as_parquet(totals), keys)
