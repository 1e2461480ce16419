"""Coaching reports: agent performance relative to the team and over time, and team load by hour.

``daily_totals`` holds one row per date and agent. Agents without a manager are treated as one team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.frames import with_scalar_columns
from calltally.functions.dates import day_of_week, week_start
from calltally.functions.metrics import (
    count_calls_where,
    count_totals,
    handle_time,
    headline_metrics,
    sum_totals,
)
from calltally.operators.groups import highest_first, with_group_totals, with_ranks
from calltally.operators.ordered import group_size, position, scan_in_order
from calltally.plans.dimensions import enrich_totals
from calltally.plans.reports import ROLLING_DAYS, ranked_agent_days
from calltally.storage.scratch import checkpoint_if_shuffled

SCORE_TOLERANCE = 1e-9
REVIEWS_PER_THOUSAND = 15


def current_agent_standing(daily_totals: DataFrame, agents: DataFrame) -> DataFrame:
    """Return daily and weekly volume and rank, and the handle time trend, for agents active in the latest week."""
    daily_totals = checkpoint_if_shuffled(daily_totals)
    with_as_of_date = with_scalar_columns(
        daily_totals, daily_totals.agg(F.max("call_date").alias("as_of_date"))
    )
    age_days = F.datediff("as_of_date", "call_date")
    is_current_week = F.col("call_date") >= week_start(F.col("as_of_date"))
    per_agent = (
        with_as_of_date.filter(age_days < 2 * ROLLING_DAYS)
        .groupBy("agent_num", "as_of_date")
        .agg(
            count_calls_where(age_days == 0).alias("calls_today"),
            count_calls_where(is_current_week).alias("calls_week"),
            F.sum(F.when(is_current_week, F.col("duration_sec"))).alias("seconds_week"),
            F.avg(F.when(age_days < ROLLING_DAYS, handle_time())).alias(
                "rolling_7day_now"
            ),
            F.avg(F.when(age_days >= ROLLING_DAYS, handle_time())).alias(
                "rolling_7day_before"
            ),
        )
        .filter(F.col("calls_week") > 0)
    )
    with_team_totals = with_group_totals(
        enrich_totals(per_agent, agents),
        ["manager_id"],
        team_calls=F.sum("calls_week"),
        team_seconds=F.sum("seconds_week"),
    )
    ranked = with_ranks(
        with_team_totals,
        ["manager_id"],
        rank_today=highest_first("calls_today"),
        rank_week=highest_first("calls_week"),
    )
    return ranked.select(
        "agent_num",
        "manager_id",
        "as_of_date",
        "calls_today",
        "calls_week",
        F.when(F.col("calls_today") > 0, F.col("rank_today")).alias("rank_today"),
        "rank_week",
        F.try_divide("seconds_week", "calls_week").alias("avg_handle_time_week"),
        F.try_divide("team_seconds", "team_calls").alias("team_avg_handle_time_week"),
        "rolling_7day_now",
        "rolling_7day_before",
    )


def day_over_day(daily_totals: DataFrame, agents: DataFrame) -> DataFrame:
    """Compare each agent's volume and rank with their previous active day, regardless of the gap between dates."""
    agent_window = Window.partitionBy("agent_num").orderBy("call_date")
    volume = F.col("calls_handled")
    rank = F.col("rank_within_team_by_volume")
    return ranked_agent_days(daily_totals, agents).select(
        "agent_num",
        "call_date",
        "manager_id",
        volume,
        rank,
        F.lag("call_date").over(agent_window).alias("previous_date"),
        (volume - F.lag(volume).over(agent_window)).alias("calls_change"),
        (F.lag(rank).over(agent_window) - rank).alias("places_gained"),
    )


def outlier_scores(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute within-team z-scores for each agent's handle time and resolution rate, weighting agents equally."""
    score_metrics = {
        "handle_time_z": "avg_handle_time_sec",
        "resolution_z": "resolution_rate",
    }
    agg_funcs = {
        "mean": F.avg,
        "deviation": F.stddev_samp,
        "least": F.min,
        "greatest": F.max,
    }
    totals = enrich_totals(calls.groupBy("agent_num").agg(*count_totals()), agents)
    agent_metrics = totals.select("agent_num", "manager_id", *headline_metrics())
    team_aggs = {
        f"{name}_{metric}": func(metric)
        for metric in score_metrics.values()
        for name, func in agg_funcs.items()
    }
    with_team_stats = with_group_totals(agent_metrics, ["manager_id"], **team_aggs)

    def z_score(metric: str) -> Column:
        # Detect constant values with min and max: floating-point error can make their standard deviation nonzero.
        has_variance = F.col(f"least_{metric}") < F.col(f"greatest_{metric}")
        score = F.when(
            has_variance,
            F.try_divide(
                F.col(metric) - F.col(f"mean_{metric}"), f"deviation_{metric}"
            ),
        )
        return F.when(F.abs(score) <= SCORE_TOLERANCE, 0.0).otherwise(score)

    return with_team_stats.select(
        *agent_metrics.columns,
        *[z_score(metric).alias(name) for name, metric in score_metrics.items()],
    )


def hourly_load(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Aggregate each team's metrics by the weekday and hour in which its calls started."""
    hourly_totals = calls.groupBy(
        "agent_num",
        day_of_week(F.col("start_ts").cast("date")).alias("day_of_week"),
        F.hour("start_ts").cast("tinyint").alias("hour_of_day"),
    ).agg(*count_totals())
    group_keys = ["manager_id", "day_of_week", "hour_of_day"]
    team_totals = (
        enrich_totals(hourly_totals, agents)
        .groupBy(*group_keys)
        .agg(*sum_totals(), F.count("*").alias("active_agents"))
    )
    return team_totals.select(*group_keys, *headline_metrics(), "active_agents")


def review_sample(
    calls: DataFrame, per_thousand: int = REVIEWS_PER_THOUSAND, seed: int = 0
) -> DataFrame:
    """Sample an exact fraction of each agent's calls, rounded up, for quality review.

    Calls are ordered by a seeded hash of their key, so the sample is deterministic for a given seed.
    """
    hashed_calls = calls.select(
        "agent_num",
        "call_ref",
        "call_date",
        "duration_sec",
        F.xxhash64(F.lit(seed), "call_ref").alias("ticket"),
    )
    numbered = scan_in_order(
        hashed_calls,
        ["agent_num"],
        ["ticket", "call_ref"],
        draw_no=position(),
        agent_calls=group_size(),
    )
    sampled = numbered.filter(
        (F.col("draw_no") - 1) * 1000 < F.col("agent_calls") * per_thousand
    )
    return sampled.select(
        "agent_num", "draw_no", "agent_calls", "call_ref", "call_date", "duration_sec"
    )
