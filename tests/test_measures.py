"""Tests for which filters apply to each measure, at grains not covered by the predefined queries."""

from __future__ import annotations

import pytest

from calltally.errors import InvalidRequestError
from calltally.jobs.reporting import refresh_model
from calltally.measures import BASE_MEASURES, MEASURES, Model, evaluate, evaluate_levels
from calltally.schemas import MAPPED, STATUS, UNMAPPED
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import day

ROLLING_MEASURES = ["rolling_7day_avg_handle_time", "rolling_7row_avg_handle_time"]


@pytest.fixture
def floor(spark) -> Model:
    """Team M1 has agents 1 and 2 with three and two calls, M2 has agent 3 with one, and unmapped agent 9 has four."""
    calls = made_up.calls(
        spark, *[(1, 0, 300)] * 3, *[(2, 1, 100)] * 2, (3, 1, 50), *[(9, 0, 10)] * 4
    )
    return Model(
        calls,
        made_up.agents(spark, (1, "M1"), (2, "M1"), (3, "M2")),
        made_up.managers(spark, "M1", "M2"),
    )


@pytest.fixture
def fortnight(spark) -> Model:
    """One agent whose daily mean handle time rises from 100 to 700 seconds over seven weekdays."""
    return Model(
        made_up.calls(
            spark,
            *[
                (1, offset, 100 * n)
                for n, offset in enumerate([0, 1, 2, 3, 4, 7, 8], 1)
            ],
        )
    )


def test_all_fifteen_measures_evaluate_at_grand_total(floor):
    assert len(set(MEASURES)) == 15
    expected = [
        10,
        119.0,
        1.0,
        4,
        4,
        1,
        0.4,
        None,
        None,
        None,
        (940 / 7 + 250 / 3) / 2,
        None,
        10,
        10,
        "PASS",
    ]
    assert_same_rows(evaluate(floor, MEASURES), [expected])


def test_empty_grand_total_has_zero_counts_and_null_ratios(floor):
    expected = [
        0,
        None,
        None,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
        None,
        0,
        10,
        "PASS",
    ]
    assert_same_rows(
        evaluate(floor, MEASURES, filters={"reason": "never given"}), [expected]
    )


@pytest.mark.parametrize("by", [["agent_num"], []])
def test_agent_ranks_ignore_agent_filter(floor, by):
    rank_measures = ["rank_within_team_by_volume", "rank_within_team_by_speed"]
    assert_same_rows(
        evaluate(floor, rank_measures, by, {"agent_num": 2}).select(*rank_measures),
        [(2, 1)],
    )


def test_agent_ranks_respect_date_filter(floor):
    ranks_df = evaluate(
        floor, ["rank_within_team_by_volume"], ["agent_num"], {"date_key": day(1)}
    )
    assert_same_rows(ranks_df, [(2, 1), (3, 1)])


@pytest.mark.parametrize("agents", [[3], [2, 3]])
def test_team_rank_ignores_agent_filter(floor, agents):
    ranks_df = evaluate(
        floor,
        ["team_rank_by_volume"],
        ["manager_id", "agent_num"],
        {"agent_num": agents},
    )
    assert_same_rows(
        ranks_df, [row for row in [("M1", 2, 1), ("M2", 3, 2)] if row[1] in agents]
    )


def test_team_rank_ignores_manager_filter(floor):
    request = (
        floor,
        ["team_rank_by_volume"],
        ["manager_id"],
        {"manager_name": ["Boss M2", None]},
    )
    assert_same_rows(evaluate(*request), [("M2", 2), (None, None)])
    assert_same_rows(
        evaluate(*request, rank_blank_manager=True), [("M2", 3), (None, 2)]
    )


def test_team_rank_at_agent_grain_uses_team_totals(floor):
    ranks_df = evaluate(floor, ["team_rank_by_volume"], ["manager_id", "agent_num"])
    assert_same_rows(
        ranks_df, [("M1", 1, 1), ("M1", 2, 1), ("M2", 3, 2), (None, 9, None)]
    )


@pytest.mark.parametrize(("status", "calls"), [(MAPPED, 6), (UNMAPPED, 4)])
def test_unmapped_measures_ignore_status_filter(floor, status, calls):
    measures = [
        "calls_handled",
        "unmapped_call_count",
        "unmapped_agent_count",
        "unmapped_call_pct",
    ]
    assert_same_rows(
        evaluate(floor, measures, filters={STATUS: status}), [(calls, 4, 1, 0.4)]
    )


def test_resolved_count_ignores_resolved_flag_filter(spark):
    calls = made_up.calls(spark, (1, 0, 10)).union(
        made_up.calls(spark, *[(1, 0, 10)] * 4, resolved_flag=False)
    )
    rates_df = evaluate(
        Model(calls), ["calls_handled", "resolution_rate"], ["resolved_flag"]
    )
    assert_same_rows(rates_df, [(True, 1, 1.0), (False, 4, 0.25)])


def test_dedup_integrity_passes_with_filters_and_fails_on_duplicates(floor):
    measures = ["fact_row_count", "distinct_call_refs", "dedup_integrity"]
    assert_same_rows(
        evaluate(floor, measures, filters={"manager_id": "M2"}), [(10, 1, "PASS")]
    )
    with_duplicates_df = evaluate(Model(floor.calls.union(floor.calls)), measures)
    assert_same_rows(
        with_duplicates_df,
        [(20, 10, "FAIL - duplicate call_ref present in fact_call_clean")],
    )


def test_date_filter_does_not_truncate_rolling_window(fortnight):
    rolling_df = evaluate(
        fortnight,
        ["calls_handled", *ROLLING_MEASURES],
        ["agent_num", "date_key"],
        {"date_key": [day(5), day(8)]},
    )
    assert_same_rows(
        rolling_df, [(1, day(5), 0, 300.0, 300.0), (1, day(8), 1, 500.0, 400.0)]
    )


def test_rolling_measures_use_last_selected_date_of_period(fortnight):
    before_thursday = {
        "day_of_week": lambda day_of_week: day_of_week < 4,
        "agent_num": 1,
    }
    assert_same_rows(
        evaluate(fortnight, ROLLING_MEASURES, ["week_start"], before_thursday),
        [(day(0), 200.0, 200.0), (day(7), 500.0, 400.0)],
    )


def test_single_pass_evaluation_matches_per_level_evaluation(floor):
    levels = {
        "all": [],
        "day": ["date_key"],
        "team": ["manager_id"],
        "agent": ["manager_id", "agent_num"],
    }
    measures = [*BASE_MEASURES, "unmapped_agent_count"]
    per_level_df = evaluate_levels(floor, [*measures, "fact_row_count"], levels).drop(
        "fact_row_count"
    )
    assert_same_rows(evaluate_levels(floor, measures, levels), per_level_df)


def test_stored_model_returns_same_results_without_dimensions(floor, warehouse):
    stored_model = refresh_model(warehouse, floor.calls, floor.agents, floor.managers)
    request = (
        MEASURES,
        ["week_start", "manager_name", "agent_num"],
        {"is_weekday": True, "reason": "Billing"},
    )
    assert_same_rows(evaluate(stored_model, *request), evaluate(floor, *request))


def test_invalid_requests_raise_descriptive_errors(floor, fortnight):
    with pytest.raises(InvalidRequestError, match="Unknown measure profit"):
        evaluate(floor, ["profit"])
    with pytest.raises(InvalidRequestError, match="Unknown attribute planet"):
        evaluate(floor, BASE_MEASURES, filters={"planet": 3})
    with pytest.raises(InvalidRequestError, match="no dimension that gives manager_id"):
        evaluate(fortnight, BASE_MEASURES, ["manager_id"])
