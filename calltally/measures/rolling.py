"""Unweighted rolling means of daily mean handle time, as of a cell's last date. Date filters never truncate windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.functions.dates import calendar_columns
from calltally.measures.context import DATE_ATTRIBUTES, EvaluationContext
from calltally.measures.model import Model
from calltally.operators.rolling import (
    get_date_bounds,
    dense_active_mean,
    dense_calendar_mean,
    build_date_spine,
)
from calltally.storage.scratch import checkpoint

# The working-day mean covers an agent's last seven working days and is only a control for the calendar-day mean.
CALENDAR_DAY_MEAN = "rolling_7day_avg_handle_time"
WORKING_DAY_MEAN = "rolling_7row_avg_handle_time"
ROLLING_MEANS = (CALENDAR_DAY_MEAN, WORKING_DAY_MEAN)
WINDOW_DAYS = 7


def compute_rolling_means(
    model: Model, measures: Sequence[str], context: EvaluationContext
) -> list[DataFrame]:
    """Return one DataFrame per measure with the cells that have a value. The date spine ends on the last call date."""
    series_context = context.without(DATE_ATTRIBUTES)
    date_context = context.only(DATE_ATTRIBUTES)
    daily_context = series_context.also_by("date_key")
    mean = F.sum("duration_sec") / F.sum("calls")
    daily_means = checkpoint(
        model.totals_in(daily_context)
        .groupBy(*daily_context.grain)
        .agg(mean.alias("mean"))
    )

    call_dates = (
        model.call_dates().toDF("date_key") if series_context.filters else daily_means
    )
    first_day, last_day = get_date_bounds(call_dates, "date_key")
    dates = build_date_spine(daily_means.sparkSession, first_day, last_day, "date_key")
    filtered_dates = date_context.apply_filters(
        dates.withColumns(calendar_columns("date_key", *date_context.attributes()))
    )
    # Safe to broadcast: there is at most one row per calendar day.
    last_dates = F.broadcast(
        filtered_dates.groupBy(*date_context.grain).agg(
            F.max("date_key").alias("as_of")
        )
    )

    def compute_measure(measure: str) -> DataFrame:
        window_args = daily_means, series_context.grain, "date_key", "mean", WINDOW_DAYS
        dense = (
            dense_calendar_mean(*window_args)
            if measure == CALENDAR_DAY_MEAN
            else dense_active_mean(*window_args, last_day)
        )
        as_of_means = dense.withColumnRenamed("date_key", "as_of").join(
            last_dates, "as_of"
        )
        return as_of_means.select(*context.grain, F.col("mean").alias(measure))

    return [compute_measure(measure) for measure in measures]
