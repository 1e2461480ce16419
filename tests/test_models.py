"""Test models against brute-force references, against naive baselines on holdout calls, and for target leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from calltally.models.expectations import expected_handle_time, resolution_probability
from calltally.models.forecast import forecast_team_volume
from calltally.models.holdout import split_by_date
from calltally.models.segments import segment_agents
from calltally.models.topics import suggest_topics
from calltally.plans.calls import agent_days
from calltally.queries import insights
from calltally.queries.cross_check import sql_for
from calltally.queries.inputs import Inputs
from tests import made_up
from tests.comparing import assert_same_rows, run_sql


def all_calls(data_dir: str) -> pd.DataFrame:
    """Return all calls with their team, topic and ``age`` in days before the latest call date."""
    columns, rows = run_sql(
        data_dir,
        f"""SELECT *, coalesce(lower(trim(reason, ' ')), '') AS topic, max(call_date) OVER () - call_date AS age
            FROM ({sql_for("related_calls")})""",
    )
    return pd.DataFrame(rows, columns=list(dict(columns)))


@pytest.fixture(scope="module")
def calls(medium_dir) -> pd.DataFrame:
    return all_calls(medium_dir)


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "medium_dir"), ("strained_spark", "awkward_dir")]
)
def test_adjusted_pace_matches_ten_call_level_backfitting_iterations(
    request, session, tables
):
    data_dir = request.getfixturevalue(tables)
    pdf = all_calls(data_dir).assign(effect=0.0)
    for _ in range(10):
        pdf["pace"] = (
            (pdf.duration_sec - pdf.effect).groupby(pdf.agent_num).transform("mean")
        )
        pdf["effect"] = (
            (pdf.duration_sec - pdf.pace).groupby(pdf.topic).transform("mean")
        )
    expected = pdf.groupby("agent_num").agg(
        {"call_ref": "size", "duration_sec": "mean", "pace": "first"}
    )
    pace_df = insights.reason_adjusted_agent_pace(
        request.getfixturevalue(session), data_dir
    )
    assert_same_rows(pace_df, expected.itertuples())


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "faulty_dir"])
def test_segments_are_compact_and_agents_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    agents = insights.segment_agents(spark, request.getfixturevalue(tables)).toPandas()
    features = np.column_stack(
        [
            np.log(agents.calls_per_day),
            agents.avg_handle_time_sec,
            agents.resolution_rate,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(agents.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[agents.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == agents.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), agents.segment].sum()
        <= 0.7 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("durations", "segments"),
    [([60], 1), ([60] * 5, 1), ([60, 60, 90], 2), ([60] * 200 + [61, 62, 9000], 4)],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, durations, segments
):
    agent_days_df = agent_days(
        made_up.calls(
            spark, *[(agent, 0, seconds) for agent, seconds in enumerate(durations)]
        )
    )
    assert {row.segment for row in segment_agents(agent_days_df).collect()} == set(
        range(segments)
    )


def test_resolution_model_beats_base_rate_baseline(spark, medium_dir, calls):
    predictions = insights.predict_resolution(spark, medium_dir).toPandas()
    assert sorted(predictions.call_ref) == sorted(calls[calls.age < 14].call_ref)

    def log_loss(probability) -> float:
        return -np.log(
            np.where(predictions.resolved_flag, probability, 1 - probability)
        ).mean()

    assert log_loss(predictions.resolved_probability) <= 0.95 * log_loss(
        calls[calls.age >= 14].resolved_flag.mean()
    )


def test_handle_time_model_beats_median_baseline(spark, medium_dir, calls):
    predictions = insights.predict_handle_time(spark, medium_dir).toPandas()
    assert sorted(predictions.call_ref) == sorted(calls[calls.age < 14].call_ref)
    baseline_error = (
        (predictions.duration_sec - calls[calls.age >= 14].duration_sec.median())
        .abs()
        .mean()
    )
    assert (
        predictions.duration_sec - predictions.expected_duration_sec
    ).abs().mean() <= 0.85 * baseline_error


def test_predicts_rare_topics_despite_shared_login_with_high_cardinality_reasons(spark):
    row_id = F.col("id")
    is_shared_login = row_id >= 250 * 20
    calls = spark.range(250 * 20 + 200_000).select(
        row_id.cast("string").alias("call_ref"),
        F.when(is_shared_login, 2000).otherwise(row_id % 250).alias("agent_num"),
        F.date_add(
            F.lit(made_up.MONDAY), (F.floor(row_id / 250) % 20).cast("int")
        ).alias("call_date"),
        (F.pmod(F.hash(row_id), F.lit(300)) + 100).alias("duration_sec"),
        (F.hash(row_id, row_id) > 0).alias("resolved_flag"),
        F.when(is_shared_login, row_id)
        .otherwise(row_id % 250)
        .cast("string")
        .alias("reason"),
    )
    agents = made_up.agents(spark, *[(agent, f"M{agent % 10}") for agent in range(250)])
    predictions_df = suggest_topics(split_by_date(calls, agents))
    is_correct = F.when(
        F.col("topic").cast("int") < 250,
        (F.col("topic") == F.col("predicted_topic")).cast("int"),
    )
    accuracy, prediction_count = predictions_df.agg(
        F.avg(is_correct), F.count("predicted_topic")
    ).first()
    assert accuracy > 0.9 and prediction_count == calls.count() * 14 // 20


def test_topic_model_beats_majority_class_baseline(spark, medium_dir, calls):
    predictions = insights.fill_missing_reasons(spark, medium_dir).toPandas()
    assert sorted(predictions.call_ref) == sorted(
        calls[(calls.age < 14) | (calls.topic == "")].call_ref
    )
    train_topics = calls[(calls.age >= 14) & (calls.topic != "")].topic
    holdout = predictions.dropna(subset="topic")
    assert set(predictions.predicted_topic) <= set(train_topics)
    assert (holdout.topic == holdout.predicted_topic).mean() >= (
        holdout.topic == train_topics.mode()[0]
    ).mean() + 0.08


def test_forecast_beats_team_daily_mean_baseline(spark, medium_dir, calls):
    forecast = (
        insights.forecast_team_volume(spark, medium_dir)
        .toPandas()
        .fillna({"manager_id": "none"})
    )
    calls = calls.fillna({"manager_id": "none"})
    dates = [calls.call_date.max() + timedelta(days=offset) for offset in range(-6, 8)]
    assert_same_rows(
        forecast.values[:, :2],
        [(team, day) for team in set(calls.manager_id) for day in dates],
    )

    holdout = forecast.dropna(subset="actual_calls")
    volumes = calls.groupby(["manager_id", "call_date"]).size()
    assert set(holdout.forecast_date) == set(dates[:7])
    assert list(holdout.actual_calls) == [
        volumes.get(tuple(key), 0) for key in holdout.values[:, :2]
    ]
    daily_mean = calls[calls.age >= 7].groupby("manager_id").size() / (
        calls.age.max() - 6
    )
    baseline_error = (
        (holdout.actual_calls - holdout.manager_id.map(daily_mean).fillna(0))
        .abs()
        .sum()
    )
    assert (
        holdout.actual_calls - holdout.forecast_calls
    ).abs().sum() <= 0.6 * baseline_error


@pytest.mark.parametrize(
    ("predict", "target", "tampered", "is_valid"),
    [
        (
            resolution_probability,
            "resolved_flag",
            False,
            lambda probability: 0 < probability < 1,
        ),
        (expected_handle_time, "duration_sec", 7, lambda seconds: 0 < seconds < np.inf),
        (
            suggest_topics,
            "reason",
            "tampered",
            lambda topic: topic not in (None, "", "tampered"),
        ),
    ],
)
def test_predictions_are_valid_and_have_no_target_leakage(
    spark, faulty_dir, predict, target, tampered, is_valid
):
    inputs = Inputs(spark, faulty_dir)
    is_holdout = F.col("call_date") > made_up.DATES[-1] - timedelta(days=14)
    tampered_df = inputs.calls().withColumn(
        target, F.when(is_holdout, tampered).otherwise(F.col(target))
    )
    original_predictions, tampered_predictions = (
        [
            (row.call_ref, row[-1])
            for row in predict(split_by_date(calls_df, inputs.agents())).collect()
        ]
        for calls_df in (inputs.calls(), tampered_df)
    )
    assert original_predictions and all(
        is_valid(prediction) for _, prediction in original_predictions
    )
    assert_same_rows(tampered_predictions, original_predictions)


@pytest.mark.parametrize(
    "predict", [resolution_probability, expected_handle_time, suggest_topics]
)
def test_prediction_is_null_only_without_training_data(spark, predict):
    def get_predictions(*rows) -> list:
        return [
            row[-1]
            for row in predict(
                split_by_date(made_up.calls(spark, *rows), made_up.agents(spark))
            ).collect()
        ]

    assert get_predictions((1, 0, 60), (2, 13, 90)) == [None, None]
    assert [value is None for value in get_predictions((1, 0, 60), (2, 14, 90))] == [
        False
    ]


def test_forecast_excludes_holdout_week_from_training(spark):
    agent_days_df = agent_days(
        made_up.calls(spark, (1, 0, 60), (1, 7, 60), *[(1, 14, 60)] * 5, (2, 14, 60))
    )
    forecast_df = forecast_team_volume(agent_days_df, made_up.agents(spark, (1, "M1")))
    nonzero_df = forecast_df.where("forecast_calls <> 0 OR actual_calls > 0")
    assert_same_rows(
        nonzero_df,
        [
            ("M1", made_up.day(14), 5, 1.0),
            ("M1", made_up.day(21), None, 1.0),
            (None, made_up.day(14), 1, 0.0),
        ],
    )
