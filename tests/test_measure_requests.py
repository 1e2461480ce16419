"""Compare random requests for all measures with a per-cell reference implementation in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest

from calltally.measures import MEASURES, evaluate
from calltally.measures.context import AGENT_ATTRIBUTES, MANAGER_ATTRIBUTES
from calltally.queries.cross_check import sql_for
from calltally.queries.inputs import Inputs
from calltally.schemas import STATUS, UNMAPPED
from tests.comparing import assert_same_rows, run_sql

DATE_ATTRIBUTES = ("date_key", "week_start", "year_month", "is_weekday")
ATTRIBUTES = (
    "agent_num",
    "agent_name",
    STATUS,
    "team_id",
    "manager_id",
    "reason",
    "resolved_flag",
    *DATE_ATTRIBUTES,
)


def make_calendar_row(day: date) -> dict:
    return dict(
        zip(
            DATE_ATTRIBUTES,
            (
                day,
                day - timedelta(days=day.weekday()),
                f"{day:%Y-%m}",
                day.weekday() < 5,
            ),
        )
    )


@pytest.fixture(scope="module")
def calls(awkward_dir) -> list[dict]:
    columns, rows = run_sql(
        awkward_dir,
        f"""SELECT call_date, duration_sec, resolved_flag, nullif(reason, '') AS reason, agent_num, agent_name,
                   {STATUS}, manager_id AS team_id, known_manager_id AS manager_id
            FROM ({sql_for("related_calls")})""",
    )
    return [dict(zip(dict(columns), row)) | make_calendar_row(row[0]) for row in rows]


def filter_rows(rows: list[dict], filters: dict, ignored_attributes=()) -> list[dict]:
    active_filters = {
        name: values
        for name, values in filters.items()
        if name not in ignored_attributes
    }
    return [
        row
        for row in rows
        if all(
            row[name] in values
            for name, values in active_filters.items()
            if name in row
        )
    ]


def group_durations_by(rows: list[dict], attribute: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[attribute]].append(row["duration_sec"])
    return groups


def safe_divide(numerator: float, denominator: int) -> float | None:
    return numerator / denominator if denominator else None


def compute_aggregates(calls: list[dict], filters: dict) -> list:
    cell_calls = filter_rows(calls, filters)
    any_status_calls = filter_rows(calls, filters, [STATUS])
    resolved_count = sum(
        call["resolved_flag"] for call in filter_rows(calls, filters, ["resolved_flag"])
    )
    unmapped_calls = [call for call in any_status_calls if call[STATUS] == UNMAPPED]
    return [
        len(cell_calls),
        safe_divide(sum(call["duration_sec"] for call in cell_calls), len(cell_calls)),
        safe_divide(resolved_count, len(cell_calls)),
        len(group_durations_by(cell_calls, "agent_num")),
        len(unmapped_calls),
        len(group_durations_by(unmapped_calls, "agent_num")),
        safe_divide(len(unmapped_calls), len(any_status_calls)),
    ]


def ranks(calls: list[dict], cell: dict, filters: dict) -> list:
    cell_calls = filter_rows(calls, filters | cell)
    cell_ranks = [None, None, None]
    if cell_calls and "agent_num" in cell:
        team_calls = filter_rows(
            filter_rows(calls, filters | cell, AGENT_ATTRIBUTES),
            {"team_id": [cell_calls[0]["team_id"]]},
        )
        durations_by_agent = group_durations_by(team_calls, "agent_num")
        agent_durations = durations_by_agent[cell_calls[0]["agent_num"]]
        cell_ranks[0] = 1 + sum(
            len(durations) > len(agent_durations)
            for durations in durations_by_agent.values()
        )
        cell_ranks[1] = 1 + sum(
            fmean(durations) < fmean(agent_durations)
            for durations in durations_by_agent.values()
        )
    if "manager_id" in cell:
        ignored_attributes = [*MANAGER_ATTRIBUTES, "agent_num", "agent_name", "team_id"]
        filtered_calls = filter_rows(
            filter_rows(calls, filters, ignored_attributes), cell, ignored_attributes
        )
        volumes = Counter(
            call["manager_id"]
            for call in filtered_calls
            if call["manager_id"] is not None
        )
        if team_volume := volumes[cell["manager_id"][0]]:
            cell_ranks[2] = 1 + sum(volume > team_volume for volume in volumes.values())
    return cell_ranks


def compute_rolling_means(
    calls: list[dict], calendar: list[dict], filters: dict, is_single_agent: bool
) -> list:
    as_of = max(day["date_key"] for day in filter_rows(calendar, filters))
    daily_durations = sorted(
        group_durations_by(
            filter_rows(calls, filters, DATE_ATTRIBUTES), "date_key"
        ).items()
    )
    row_window = (
        [fmean(durations) for day, durations in daily_durations if day <= as_of][-7:]
        if is_single_agent
        else []
    )
    range_window = [
        fmean(durations)
        for day, durations in daily_durations
        if 0 <= (as_of - day).days < 7
    ]
    return [fmean(means) if means else None for means in (range_window, row_window)]


@pytest.mark.parametrize("seed", range(18))
def test_random_request_matches_reference_implementation(
    spark, awkward_dir, calls, seed
):
    rng = random.Random(seed)
    group_by = rng.sample(ATTRIBUTES, rng.randrange(1, 5))
    filters = {
        name: [call[name] for call in rng.sample(calls, 3)]
        for name in rng.sample(ATTRIBUTES, seed % 3)
    }

    min_date = min(call["date_key"] for call in calls)
    max_date = max(call["date_key"] for call in calls)
    calendar = [
        make_calendar_row(min_date + timedelta(days=offset))
        for offset in range((max_date - min_date).days + 1)
    ]
    candidate_rows = [
        call | day
        for call in filter_rows(calls, filters, DATE_ATTRIBUTES)
        for day in filter_rows(calendar, filters)
    ]
    expected = []
    for key in {tuple(row[name] for name in group_by) for row in candidate_rows}:
        cell = {name: [value] for name, value in zip(group_by, key)}
        aggregates = compute_aggregates(calls, filters | cell)
        rolling_means = compute_rolling_means(
            calls, calendar, filters | cell, "agent_num" in group_by
        )
        if aggregates[0] or rolling_means != [None, None]:
            expected.append(
                (
                    *key,
                    *aggregates,
                    *ranks(calls, cell, filters),
                    *rolling_means,
                    aggregates[0],
                    len(calls),
                    "PASS",
                )
            )
    assert_same_rows(
        evaluate(Inputs(spark, awkward_dir).model(), MEASURES, group_by, filters),
        expected,
    )
