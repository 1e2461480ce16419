"""Tests for approximate aggregates, sampling and near-duplicate linking, checked against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from calltally.plans.calls import current_calls
from calltally.plans.coaching import review_sample
from calltally.plans.duplicates import link_duplicates
from calltally.queries import insights
from calltally.queries.cross_check import sql_for
from calltally.queries.inputs import Inputs
from calltally.queries.reports import qa_review_sample
from tests import made_up
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "faulty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_related_calls(
    data_dir: str, select_list: str, extra_clauses: str = ""
) -> list[tuple]:
    return run_sql(
        data_dir,
        f"SELECT {select_list} FROM ({sql_for('related_calls')}) {extra_clauses}",
    )[1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT grain, CASE grain WHEN 'day' THEN call_date WHEN 'week' THEN date_trunc('week', call_date)::DATE END,
               count(*), count(DISTINCT call_ref), count(DISTINCT agent_num)
        FROM (SELECT *, unnest(['day', 'week', 'total']) AS grain FROM stg_call_raw WHERE agent_num IS NOT NULL)
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in insights.approx_distinct_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for grain, period_start, row_count, *distinct_counts in exact:
        assert estimates[grain, period_start][0] == row_count
        assert estimates[grain, period_start][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_percentiles_are_observed_durations_within_rank_tolerance(any_spark, data_dir):
    groups = query_related_calls(
        data_dir,
        "manager_id, year_month, list(duration_sec ORDER BY duration_sec)",
        "GROUP BY ALL",
    )
    estimates = {
        row[:2]: row[2:]
        for row in insights.approx_handle_time_percentiles(
            any_spark, data_dir
        ).collect()
    }
    assert len(estimates) == len(groups)
    for manager, month, durations in groups:
        count, *values = estimates[manager, month]
        assert count == len(durations) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_frequent_reasons_exclude_long_tail(spark, data_dir):
    exact = Counter(
        topic
        for (topic,) in query_related_calls(data_dir, "lower(trim(reason, ' '))")
        if topic
    )
    estimates = dict(insights.approx_frequent_reasons(spark, data_dir).collect())
    assert {
        topic for topic, count in exact.items() if count >= 0.02 * exact.total()
    } <= estimates.keys()
    for topic, estimate in estimates.items():
        assert exact[topic] >= 0.01 * exact.total()
        assert abs(estimate - exact[topic]) <= 0.005 * exact.total()


def test_review_sample_draws_exact_fraction_of_deduplicated_calls_per_agent(
    any_spark, data_dir
):
    calls = query_related_calls(
        data_dir, "agent_num, call_ref, call_date, duration_sec"
    )
    sample_rows = qa_review_sample(any_spark, data_dir).collect()
    calls_per_agent = Counter(agent for agent, *_ in calls)
    expected_draws = [
        (agent, n + 1, count)
        for agent, count in calls_per_agent.items()
        for n in range(math.ceil(count * 15 / 1000))
    ]
    assert_same_rows([row[:3] for row in sample_rows], expected_draws)
    assert len({(row[0], *row[3:]) for row in sample_rows} & set(calls)) == len(
        sample_rows
    )


def test_review_sample_is_deterministic_per_seed_and_unbiased(spark, medium_dir):
    calls_df = Inputs(spark, medium_dir).calls()
    sample_df = review_sample(calls_df, per_thousand=200)
    assert_same_rows(
        review_sample(
            calls_df.repartition(5).orderBy(F.desc("duration_sec")), per_thousand=200
        ),
        sample_df,
    )
    overlap_df = sample_df.join(
        review_sample(calls_df, per_thousand=200, seed=1), "call_ref"
    )
    assert overlap_df.count() == pytest.approx(sample_df.count() / 5, rel=0.15)
    agg_exprs = F.avg((F.col("duration_sec") > 250).cast("int")), F.avg(
        F.dayofmonth("call_date") / 31
    )
    assert sample_df.agg(*agg_exprs).first() == pytest.approx(
        calls_df.agg(*agg_exprs).first(), abs=0.03
    )


def test_long_duplicate_chain_forms_one_connected_component(spark):
    def make_call(
        call_ref: str, offset_sec: float, duration_sec: int, agent: int = 1
    ) -> dict:
        start_ts = made_up.night(0) + timedelta(seconds=offset_sec)
        return made_up.version(
            call_ref, start_ts=start_ts, duration_sec=duration_sec, agent_num=agent
        )

    chain = [make_call(f"link{i:04}", 5 * i, 100 + 2 * i) for i in range(1200)]
    exact_matches = [make_call(f"copy{i:04}", -500, 100) for i in range(300)]
    near_misses = [
        make_call("too early", -5.000001, 100),
        make_call("too short", 0, 97),
        make_call("other agent", 0, 100, agent=2),
    ]
    linked_df = link_duplicates(
        current_calls(made_up.staging(spark, *chain, *exact_matches, *near_misses))
    )
    assert_same_rows(
        linked_df,
        [
            (row["call_ref"], 1, group[0]["call_ref"], len(group))
            for group in (chain, exact_matches)
            for row in group
        ],
    )
