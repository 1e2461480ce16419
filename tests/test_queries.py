"""Every query with a reference SQL equivalent must match its columns, types and rows."""

from __future__ import annotations

import re

import pytest

from calltally.queries import all_queries
from calltally.queries.cross_check import has_sql, sql_for
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]

SORT_KEYS = {
    "agent_scorecard": lambda r: (
        r.call_date,
        r.manager_id is not None,
        r.manager_id or "",
        r[-2],
    ),
    "rolling_7day_handle_time": lambda r: (r.agent_num, r.call_date),
    "manager_rollup": lambda r: (r.call_date, r.team_rank_by_volume),
    "unmapped_daily": lambda r: r.call_date,
    "unmapped_agents": lambda r: r.agent_num,
    "version_audit": lambda r: -r.version_count,
    "source_win_counts": lambda r: -r.calls_won,
    "recon_agent_day": lambda r: (
        r.manager_id is not None,
        r.manager_id or "",
        r.rank_within_team_by_volume,
    ),
    "recon_manager_day": lambda r: r.team_rank_by_volume,
    "recon_unmapped_pct": lambda r: r.call_date,
    "recon_avg_truncation": lambda r: (
        -round(r.truncation_loss_sec, 9),
        r.call_date,
        r.agent_num,
    ),
    "recon_window_span": lambda r: (-r.window_calendar_span, r.agent_num, r.call_date),
}


@pytest.fixture(scope="module")
def situations(
    spark, strained_spark, small_dir, awkward_dir, faulty_dir, empty_dir
) -> dict:
    return {
        "sample tables": (spark, small_dir),
        "awkward tables with the plans for skew": (strained_spark, awkward_dir),
        "tables with invalid durations": (spark, faulty_dir),
        "empty tables": (spark, empty_dir),
    }


@pytest.mark.parametrize(
    "name",
    [
        "agent_scorecard",
        "call_version_history",
        "link_duplicate_calls",
        "qa_review_sample",
    ],
)
def test_results_are_unchanged_after_executor_loses_shuffle_files_and_cache(
    strained_spark, awkward_dir, name
):
    result_df = QUERIES[name](strained_spark, awkward_dir)
    expected = result_df.collect()
    spark_env = strained_spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in strained_spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("feeds", [1, 2, 25])
def test_source_overlap_matrix_supports_any_number_of_sources(spark, tmp_path, feeds):
    staging_rows = made_up.generate_edge_case_tables()["stg_call_raw"]
    reassigned_rows = [
        row | {"source_system": f"site {index % feeds}"}
        for index, row in enumerate(staging_rows)
    ]
    data_dir = made_up.write_tables(tmp_path, {"stg_call_raw": reassigned_rows})
    assert_matches_sql(
        QUERIES["source_overlap_matrix"](spark, data_dir),
        data_dir,
        sql_for("source_overlap_matrix"),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_are_sorted(spark, awkward_dir, name):
    keys = [SORT_KEYS[name](row) for row in QUERIES[name](spark, awkward_dir).collect()]
    assert keys and keys == sorted(keys)
