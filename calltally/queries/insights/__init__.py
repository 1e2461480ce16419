"""Approximate aggregations and machine learning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.models import expectations, forecast, segments, topics
from calltally.models.holdout import Holdout, split_by_date
from calltally.plans import estimates
from calltally.queries.inputs import Inputs


def _build_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    inputs = Inputs(spark, data_dir)
    return split_by_date(inputs.calls(), inputs.agents())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct call and agent counts per day, per week and overall, directly from staging."""
    return estimates.distinct_counts(Inputs(spark, data_dir).staging())


def approx_handle_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of handle time per team and month."""
    inputs = Inputs(spark, data_dir)
    return estimates.handle_time_percentiles(inputs.calls(), inputs.agents())


def approx_frequent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent call reasons in a long-tailed free-text field."""
    return estimates.frequent_topics(Inputs(spark, data_dir).calls())


def reason_adjusted_agent_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each agent's handle time for their mix of call reasons, so that agents are comparable."""
    return expectations.estimate_adjusted_pace(Inputs(spark, data_dir).calls())


def segment_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment agents into four coaching groups by workload, handle time and resolution rate."""
    return segments.segment_agents(Inputs(spark, data_dir).days())


def predict_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution probability of each call in the last two weeks, training on earlier calls."""
    return expectations.resolution_probability(_build_holdout(spark, data_dir))


def predict_handle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each call in the last two weeks, training on earlier calls."""
    return expectations.expected_handle_time(_build_holdout(spark, data_dir))


def fill_missing_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a reason for calls logged without one, and for the last two weeks' calls to evaluate accuracy."""
    return topics.suggest_topics(_build_holdout(spark, data_dir))


def forecast_team_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's daily volume for the next week, with a backtest on the last observed week."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_team_volume(inputs.days(), inputs.agents())
