"""Additive models that predict a call's duration and outcome from topic, team and agent effects.

Each effect is shrunk toward zero by a prior equivalent to a few average calls. Predictions therefore fall back
toward the team average for a new agent, and toward the overall average for a rare topic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.metrics import count_totals, handle_time, sum_totals
from calltally.functions.text import topic_of
from calltally.models.holdout import Holdout
from calltally.operators.effects import EFFECT, fit_effects, with_total_effect
from calltally.storage.scratch import checkpoint

PACE_ITERATIONS = 10
HANDLE_TIME_PRIOR_CALLS = 5
RESOLUTION_PRIOR_CALLS = 20
MIN_PROBABILITY = 1e-4


def estimate_adjusted_pace(
    calls: DataFrame, iterations: int = PACE_ITERATIONS
) -> DataFrame:
    """Estimate each agent's handle time, adjusted for their topic mix.

    Uses backfitting: agent and topic effects are alternately set to the mean residual left by the other.
    """
    cells = checkpoint(
        calls.groupBy("agent_num", topic_of(F.col("reason")).alias("topic")).agg(
            *count_totals()
        )
    )

    def mean_residual(fitted_effect: Column) -> Column:
        return F.sum(F.col("duration_sec") - F.col("calls") * fitted_effect) / F.sum(
            "calls"
        )

    effects = fit_effects(
        cells, ["agent_num", "topic"] * (iterations - 1), mean_residual
    )
    effects.pop("agent_num", None)
    agents = (
        with_total_effect(cells, effects)
        .groupBy("agent_num")
        .agg(
            mean_residual(F.col(EFFECT)).alias("adjusted_handle_time_sec"),
            *sum_totals(),
        )
    )
    return agents.select(
        "agent_num",
        F.col("calls").alias("calls_handled"),
        handle_time().alias("avg_handle_time_sec"),
        "adjusted_handle_time_sec",
    )


def expected_handle_time(holdout: Holdout) -> DataFrame:
    """Predict each recent call's typical duration from log-scale effects; null if there is no training data."""
    factors = ["topic", "manager_id", "agent_num"]
    cells = checkpoint(
        holdout.earlier.groupBy(*factors).agg(
            F.count("*").alias("calls"), F.sum("log_duration").alias("log_total")
        )
    )
    baseline = F.lit(
        cells.agg(F.try_divide(F.sum("log_total"), F.sum("calls"))).first()[0]
    ).cast("double")

    def shrunken_mean(fitted_effect: Column) -> Column:
        residual_sum = F.sum(
            F.col("log_total") - F.col("calls") * (baseline + fitted_effect)
        )
        return residual_sum / (F.sum("calls") + HANDLE_TIME_PRIOR_CALLS)

    # Refit topic effects last to correct for confounding by the agents who handled each topic.
    scored = with_total_effect(
        holdout.recent, fit_effects(cells, [*factors, "topic"], shrunken_mean)
    )
    expected = F.exp(baseline + F.col(EFFECT)).alias("expected_duration_sec")
    return scored.select("call_ref", "agent_num", "duration_sec", expected)


def resolution_probability(holdout: Holdout) -> DataFrame:
    """Predict each recent call's resolution probability from log-odds effects; null if there is no training data.

    Durations are bucketed into log-scale bands, each about two thirds longer than the previous one.
    """
    factors = ["topic", "manager_id", "agent_num", "duration_band"]
    band = F.floor(2 * F.col("log_duration"))
    cells = checkpoint(
        holdout.earlier.withColumn("duration_band", band)
        .groupBy(*factors)
        .agg(*count_totals())
    )
    resolved_count, call_count = cells.agg(F.sum("resolved"), F.sum("calls")).first()
    base_rate = ((resolved_count or 0) + 0.5) / ((call_count or 0) + 1)

    def probability(effect: Column) -> Column:
        return 1 / (1 + F.exp(-effect - math.log(base_rate / (1 - base_rate))))

    def log_odds_ratio(fitted_effect: Column) -> Column:
        def smoothed_odds(successes: Column) -> Column:
            failures = F.sum("calls") - successes
            return (successes + RESOLUTION_PRIOR_CALLS * base_rate) / (
                failures + RESOLUTION_PRIOR_CALLS * (1 - base_rate)
            )

        return F.log(
            smoothed_odds(F.sum("resolved"))
            / smoothed_odds(F.sum(F.col("calls") * probability(fitted_effect)))
        )

    effects = fit_effects(cells, factors, log_odds_ratio)
    scored = with_total_effect(
        holdout.recent.withColumn("duration_band", band), effects
    )
    clipped = F.least(
        F.greatest(probability(F.col(EFFECT)), F.lit(MIN_PROBABILITY)),
        F.lit(1 - MIN_PROBABILITY),
    )
    prediction = clipped if call_count else F.lit(None).cast("double")
    return scored.select(
        "call_ref",
        "agent_num",
        "resolved_flag",
        prediction.alias("resolved_probability"),
    )
