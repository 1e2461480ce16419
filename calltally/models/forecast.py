"""Forecast each team's daily call volume as its share of all calls times the median total volume for that weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.metrics import count_calls_where, sum_or_zero
from calltally.operators.rolling import get_date_bounds, build_date_spine
from calltally.plans.dimensions import enrich_totals
from calltally.storage.scratch import checkpoint

BACKTEST_DAYS = 7
HORIZON_DAYS = 7

# Call weights decay exponentially so that a team's share adapts to transfers and new hires.
SHARE_HALF_LIFE_DAYS = 10


def forecast_team_volume(
    daily_totals: DataFrame, agents: DataFrame, lookback_days: int | None = None
) -> DataFrame:
    """Return each team's forecast for the last observed week, with actuals, and for the following week.

    The last observed week is excluded from training and serves as a backtest. Each weekday's baseline is its
    median volume over the training period, which is robust to holidays. If total volume is growing or shrinking
    quickly, set ``lookback_days`` to compute the baseline from only the most recent training days.
    """
    by_team_and_date = enrich_totals(daily_totals, agents).groupBy(
        "manager_id", "call_date"
    )
    volumes = checkpoint(by_team_and_date.agg(F.sum("calls").alias("calls")))
    start_date, end_date = get_date_bounds(volumes, "call_date")
    call_date = F.col("call_date")
    backtest_start = F.date_sub(end_date, BACKTEST_DAYS - 1)

    decay = F.pow(0.5, F.datediff(backtest_start, call_date) / SHARE_HALF_LIFE_DAYS)
    weight = sum_or_zero(F.when(call_date < backtest_start, F.col("calls") * decay))
    actuals = [
        count_calls_where(call_date == F.date_add(backtest_start, offset))
        for offset in range(BACKTEST_DAYS)
    ]
    forecast_grid = (
        volumes.groupBy("manager_id")
        .agg(
            weight.alias("weight"),
            F.array(*actuals, *[F.lit(None)] * HORIZON_DAYS).alias("actuals"),
        )
        .select(
            "manager_id",
            "weight",
            F.posexplode("actuals").alias("offset", "actual_calls"),
        )
        .withColumn("forecast_date", F.date_add(backtest_start, F.col("offset")))
    )
    if lookback_days is not None:
        start_date = F.greatest(start_date, F.date_sub(backtest_start, lookback_days))
    baseline = F.broadcast(_median_weekday_volume(volumes, start_date, backtest_start))
    with_baseline = forecast_grid.join(
        baseline, F.weekday("forecast_date") == F.col("weekday"), "left"
    )
    share = F.try_divide("weight", volumes.agg(weight).scalar())
    forecast = F.zeroifnull(share * F.col("usual_calls")).alias("forecast_calls")
    return with_baseline.select("manager_id", "forecast_date", "actual_calls", forecast)


def _median_weekday_volume(
    volumes: DataFrame, start_date: Column, cutoff_date: Column
) -> DataFrame:
    """Return the median total call volume per weekday (at most seven rows), counting days without calls as 0."""
    date_spine = build_date_spine(
        volumes.sparkSession, F.least(start_date, cutoff_date), cutoff_date, "call_date"
    )
    total_volumes = volumes.groupBy("call_date").agg(F.sum("calls").alias("calls"))
    return (
        date_spine.filter(F.col("call_date") < cutoff_date)
        .join(total_volumes, "call_date", "left")
        .groupBy(F.weekday("call_date").alias("weekday"))
        .agg(F.median(F.zeroifnull("calls")).alias("usual_calls"))
    )
