"""Order-dependent calculations within groups of any size.

A window processes each group in one task. To handle skew, hot groups are range-partitioned into slices. Each
slice is scanned independently and summarized in one row, then adjusted using the other slices' summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from calltally.operators.joins import join_null_safe
from calltally.operators.skew import SORT_POSITION, SLICE_ID, find_hot_groups
from calltally.storage.scratch import checkpoint_if_shuffled

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_WHOLE_GROUP_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window calculation that can be computed per slice and then merged.

    ``local`` evaluates it over a window of rows. ``summary`` aggregates one slice, given each row's sort
    position. ``carry`` is computed over a window of summaries, and ``combine`` merges it with the local value.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _add_carry(local: Column, carry: Column) -> Column:
    return local + F.coalesce(carry, F.lit(0))


def position() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return Scan(
        local=lambda window: F.row_number().over(window).cast("bigint"),
        summary=F.count,
        carry=lambda counts, slice_window: F.sum(counts).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add_carry,
    )


def group_size() -> Scan:
    """Build a scan for the row count of each group."""
    return Scan(
        local=lambda window: F.count("*").over(window.rowsBetween(*_WHOLE_GROUP_FRAME)),
        summary=F.count,
        carry=lambda counts, slice_window: F.sum(counts).over(
            slice_window.rowsBetween(*_WHOLE_GROUP_FRAME)
        ),
        combine=lambda _, total: total,
    )


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the running sum of preceding rows (0 for a group's first row)."""
    return Scan(
        local=lambda window: F.coalesce(
            F.sum(value).over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
        ),
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add_carry,
    )


def _extreme_before(
    value: Column | str, agg_fn: Callable, combine_fn: Callable
) -> Scan:
    return Scan(
        local=lambda window: agg_fn(value).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda _: agg_fn(value),
        carry=lambda extremes, slice_window: agg_fn(extremes).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine_fn,
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the running maximum of preceding rows (null for a group's first row)."""
    return _extreme_before(value, F.max, F.greatest)


def min_before(value: Column | str) -> Scan:
    """Build a scan for the running minimum of preceding rows (null for a group's first row)."""
    return _extreme_before(value, F.min, F.least)


def _adjacent_row(
    columns: Sequence[str], offset_fn: Callable, boundary_fn: Callable
) -> Scan:
    record = F.struct(*columns)
    return Scan(
        local=lambda window: offset_fn(record).over(window),
        summary=lambda sort_position: boundary_fn(record, sort_position),
        carry=lambda boundary_rows, slice_window: offset_fn(boundary_rows).over(
            slice_window
        ),
        combine=F.coalesce,
    )


def previous_row(*columns: str) -> Scan:
    """Build a scan for the previous row's ``columns`` as a struct (null for a group's first row)."""
    return _adjacent_row(columns, F.lag, F.max_by)


def next_row(*columns: str) -> Scan:
    """Build a scan for the next row's ``columns`` as a struct (null for a group's last row)."""
    return _adjacent_row(columns, F.lead, F.min_by)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    **scans: Scan,
) -> DataFrame:
    """Add a column for each scan. ``order`` must be unique within a group."""
    df = checkpoint_if_shuffled(df)
    sort_cols = _sort_columns(order, descending)

    def apply_local_scans(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_cols)
        return input_df.withColumns(
            {name: scan.local(window) for name, scan in scans.items()}
        )

    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return apply_local_scans(df, keys)

    slice_keys = [*keys, SLICE_ID]
    sliced = hot_groups.ordered_slices(df, sort_cols)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_ID)
    carry_cols = {name: f"_carry_{name}" for name in scans}
    carry_df = (
        sliced.groupBy(*slice_keys)
        .agg(
            *[
                scan.summary(F.col(SORT_POSITION)).alias(carry_cols[name])
                for name, scan in scans.items()
            ]
        )
        .withColumns(
            {
                carry_cols[name]: scan.carry(F.col(carry_cols[name]), slice_window)
                for name, scan in scans.items()
            }
        )
    )
    slice_results = apply_local_scans(
        hot_groups.spread(sliced.drop(SORT_POSITION)), slice_keys
    )
    # Safe to broadcast: there is one summary per hot group plus one per slice boundary, and both counts are bounded.
    hot_results = join_null_safe(
        slice_results, F.broadcast(carry_df), slice_keys
    ).withColumns(
        {
            name: scan.combine(F.col(name), F.col(carry_cols[name]))
            for name, scan in scans.items()
        }
    )
    return apply_local_scans(hot_groups.cold_rows(df), keys).unionByName(
        hot_results.drop(SLICE_ID, *carry_cols.values())
    )


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    text_col: str,
    separator: str,
    descending: bool = False,
) -> DataFrame:
    """Return one row per group with its ``row_count`` and its ``text_col`` values concatenated in order as ``listing``.

    Hot groups are sorted and concatenated per slice, so only the partial strings are merged in a single task.
    """

    def concat_sorted(
        value_col: str, sort_cols: Sequence[str], ascending: bool
    ) -> Column:
        items = F.sort_array(
            F.collect_list(F.struct(*sort_cols, value_col)), asc=ascending
        )
        return F.array_join(items[value_col], separator).alias("listing")

    def build_listings(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        # Repartition first, since partial aggregation does not reduce the shuffle size for collect_list.
        grouped = input_df.repartition(*partition_keys).groupBy(*partition_keys)
        return grouped.agg(
            F.count("*").alias("row_count"),
            concat_sorted(text_col, order, not descending),
        )

    df = checkpoint_if_shuffled(df.select(*keys, *order, text_col))
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return build_listings(df, keys)
    slice_results = build_listings(
        hot_groups.spread(
            hot_groups.ordered_slices(df, _sort_columns(order, descending))
        ),
        [*keys, SLICE_ID],
    )
    hot_results = slice_results.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        concat_sorted("listing", [SLICE_ID], True),
    )
    return build_listings(hot_groups.cold_rows(df), keys).unionByName(hot_results)


def _sort_columns(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(column) if descending else F.asc(column) for column in order]
