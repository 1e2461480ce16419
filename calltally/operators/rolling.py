"""Trailing windows over sparse daily time series.

The input has at most one row per series and day, so window partition size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F


def get_date_bounds(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Eagerly compute the minimum and maximum dates and return them as literals. Both are null for empty input."""
    min_date, max_date = df.agg(
        F.min(date_col).cast("string"), F.max(date_col).cast("string")
    ).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")


def build_date_spine(
    spark: SparkSession, start_date: Column, end_date: Column, date_col: str
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date`` inclusive, or no rows if either is null."""
    return spark.tvf.explode(F.sequence(start_date, end_date)).toDF(date_col)


def calendar_days_window(
    keys: Sequence[str], date_col: str, window_days: int
) -> WindowSpec:
    """Return a window of ``window_days`` calendar days ending at the current row. Missing days do not extend it."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - window_days, 0)
    )


def active_days_window(
    keys: Sequence[str], date_col: str, window_days: int
) -> WindowSpec:
    """Return a window of the last ``window_days`` rows, regardless of gaps between dates."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rowsBetween(1 - window_days, 0)
    )


def dense_calendar_mean(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Replace ``value_col`` with its rolling mean over calendar days, for every date with a non-empty window."""
    partitioned = df.repartition(*keys) if keys else df
    window_ends = F.explode(
        F.sequence(F.col(date_col), F.date_add(date_col, window_days - 1))
    )
    return (
        partitioned.withColumn(date_col, window_ends)
        .groupBy(*keys, date_col)
        .agg(F.avg(value_col).alias(value_col))
    )


def dense_active_mean(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: int,
    end_date: Column,
) -> DataFrame:
    """Replace ``value_col`` with its rolling mean over active days, forward-filling gaps through ``end_date``."""
    window = Window.partitionBy(*keys).orderBy(F.unix_date(date_col))
    intervals = df.select(
        *keys,
        date_col,
        F.avg(value_col)
        .over(active_days_window(keys, date_col, window_days))
        .alias(value_col),
        F.date_sub(F.lead(date_col).over(window), 1).alias("_until"),
    )
    fill_dates = F.explode(
        F.sequence(F.col(date_col), F.coalesce(F.col("_until"), end_date))
    )
    return intervals.select(*keys, fill_dates.alias(date_col), value_col)
