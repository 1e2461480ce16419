"""Tests that streaming results match batch results despite out-of-order input and failures before or after a commit."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest

from calltally.errors import JobError
from calltally.functions.metrics import headline_metrics
from calltally.queries.cross_check import sql_for
from calltally.queries.inputs import Inputs
from calltally.schemas import AGENT_DAYS, CALL_COLUMNS, FACT, FEEDS
from calltally.streaming import ingest, live_tables, monitors, sink
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import day, night, version
from tests.stopping import stopping_at_commit

NUM_CHUNKS = 4
STREAMED_TABLES = ("stg_call_raw", *(f"export_{feed}" for feed in FEEDS))

# Job name -> (function that starts the job, {query name: function that reads the stored result}).
JOBS = {
    "ingest": (
        lambda warehouse, stream_inputs, _: ingest.ingest_exports(
            warehouse, stream_inputs.export_stream(1)
        ),
        {"stream_export_ingest": ingest.ingest_summary},
    ),
    "live tables": (
        lambda warehouse, stream_inputs, static_inputs: live_tables.maintain_manager_rollup(
            warehouse,
            stream_inputs.staging_stream(1),
            static_inputs.agents(),
            static_inputs.managers(),
        ),
        {
            "stream_current_calls": lambda warehouse: warehouse.read(FACT).select(
                *CALL_COLUMNS
            ),
            "stream_agent_day_totals": lambda warehouse: warehouse.read(
                AGENT_DAYS
            ).select("call_date", "agent_num", *headline_metrics()),
            "stream_manager_rollup": lambda warehouse: warehouse.read(
                live_tables.LIVE_ROLLUP
            ),
        },
    ),
    "alerts": (
        lambda warehouse, stream_inputs, static_inputs: monitors.alert_on_unmapped(
            warehouse, stream_inputs.staging_stream(1), static_inputs.agents()
        ),
        {
            "stream_unmapped_alerts": lambda warehouse: warehouse.read(
                monitors.UNMAPPED_ALERTS
            ).drop("raised_by")
        },
    ),
    "feed health": (
        lambda warehouse, stream_inputs, _: monitors.monitor_feeds(
            warehouse, stream_inputs.staging_stream(1)
        ),
        {"stream_feed_monitor": lambda warehouse: warehouse.read(monitors.FEED_HEALTH)},
    ),
    "corrections": (
        lambda warehouse, stream_inputs, _: monitors.match_corrections(
            warehouse, stream_inputs.staging_stream(1)
        ),
        {
            "stream_match_corrections": lambda warehouse: warehouse.read(
                monitors.CORRECTION_MATCHES
            ).drop("batch")
        },
    ),
}


def write_landing_chunks(landing_dir: Path, *chunk_ids: int) -> None:
    """Split each streamed table into chunks in seeded random order and write the given chunks to `landing_dir`."""
    tables = made_up.generate_edge_case_tables()
    for name in STREAMED_TABLES:
        rows = random.Random(3).sample(tables[name], len(tables[name]))
        for chunk_id in chunk_ids:
            made_up.write_rows(
                landing_dir / f"{name}.parquet/{chunk_id}.parquet",
                name,
                rows[chunk_id::NUM_CHUNKS],
            )


@pytest.mark.parametrize("job", JOBS)
def test_results_are_independent_of_batching_order_and_restarts(
    spark, warehouse, awkward_dir, tmp_path, job
):
    start_job, result_readers = JOBS[job]

    def run_job() -> None:
        start_job(
            warehouse, Inputs(spark, str(tmp_path)), Inputs(spark, awkward_dir)
        ).awaitTermination()

    write_landing_chunks(tmp_path, *range(NUM_CHUNKS - 1))
    with stopping_at_commit(3):
        run_job()
    with stopping_at_commit(2, after=True):
        run_job()
    run_job()
    write_landing_chunks(tmp_path, NUM_CHUNKS - 1)
    run_job()
    for query_name, read_result in result_readers.items():
        assert_matches_sql(read_result(warehouse), awkward_dir, sql_for(query_name))


@pytest.mark.parametrize("job", ["ingest", "corrections"])
def test_batch_compaction_does_not_drop_or_duplicate_rows(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(sink, "BATCHES_PER_BUNDLE", 3)
    start_job, result_readers = JOBS[job]
    write_landing_chunks(tmp_path, *range(NUM_CHUNKS))
    start_job(
        warehouse, Inputs(spark, str(tmp_path)), Inputs(spark, awkward_dir)
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    append_tables = ingest.CALL_VERSIONS, monitors.SEEN_ORIGINALS
    assert any(
        ".." in batch for table in append_tables for batch in snapshot.partitions(table)
    )
    for query_name, read_result in result_readers.items():
        assert_matches_sql(read_result(warehouse), awkward_dir, sql_for(query_name))


@pytest.mark.parametrize(
    ("job", "table"), [("alerts", monitors.UNMAPPED_ALERTS), ("live tables", FACT)]
)
def test_partition_compaction_does_not_drop_or_duplicate_rows(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(sink, "FOLDERS_PER_PARTITION", 1)
    start_job, result_readers = JOBS[job]
    write_landing_chunks(tmp_path, *range(NUM_CHUNKS))
    start_job(
        warehouse, Inputs(spark, str(tmp_path)), Inputs(spark, awkward_dir)
    ).awaitTermination()
    folders = {file.rpartition("/")[0] for file in warehouse.read(table).inputFiles()}
    assert len(folders) == len(warehouse.snapshot().partitions(table))
    for query_name, read_result in result_readers.items():
        assert_matches_sql(read_result(warehouse), awkward_dir, sql_for(query_name))


def test_correction_matching_avoids_join_explosion_on_hot_key(
    spark, warehouse, tmp_path
):
    export_ts = night(0)
    one_second = timedelta(seconds=1)
    load_times_by_feed = {
        "enterprise": [export_ts] * 100_000,
        "qa_corrections": [
            export_ts - one_second,
            export_ts + timedelta(days=30) + one_second,
        ]
        * 50_000,
    }
    rows = [
        version("hot", source_system=feed, load_ts=ts)
        for feed, times in load_times_by_feed.items()
        for ts in times
    ]
    rows.append(version("edges", source_system="enterprise", load_ts=export_ts))
    for delay in (
        -one_second,
        0 * one_second,
        timedelta(days=30),
        timedelta(days=30) + one_second,
    ):
        rows.append(
            version("edges", source_system="qa_corrections", load_ts=export_ts + delay)
        )
    made_up.write_rows(
        tmp_path / "stg_call_raw.parquet",
        "stg_call_raw",
        made_up.add_row_numbers(rows, "stg_call_raw_id"),
    )
    query = monitors.match_corrections(
        warehouse, Inputs(spark, str(tmp_path)).staging_stream()
    )
    try:
        assert query.awaitTermination(90), "ten billion pairs are being compared"
    finally:
        query.stop()
    matches_df = warehouse.read(monitors.CORRECTION_MATCHES).select(
        "call_ref", "delay_sec"
    )
    assert_same_rows(matches_df, [("edges", 0), ("edges", 30 * 86_400)])


def test_daily_totals_are_up_to_date_after_each_micro_batch(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "stg_call_raw.parquet"
    landing_dir.mkdir()
    micro_batches = [
        (version("C1", load_ts=night(1)), (day(0), 1)),
        (version("C1", load_ts=night(90), call_date=day(2), agent_num=2), (day(2), 2)),
        (version("C1", load_ts=night(0), agent_num=3), (day(2), 2)),
    ]
    query = live_tables.maintain_daily_totals(
        warehouse, Inputs(spark, str(tmp_path)).staging_stream(), "0 seconds"
    )
    try:
        for batch_id, (row, expected_key) in enumerate(micro_batches):
            made_up.write_rows(
                landing_dir / "_incoming",
                "stg_call_raw",
                [row | {"stg_call_raw_id": batch_id}],
            )
            (landing_dir / "_incoming").rename(landing_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
            assert_same_rows(warehouse.read(AGENT_DAYS), [(*expected_key, 1, 100, 1)])
    finally:
        query.stop()


def test_stream_with_committed_batches_fails_to_start_without_checkpoint(
    spark, warehouse, awkward_dir
):
    with warehouse.transaction() as txn:
        txn.marks["stream:current_calls"] = 4
    with pytest.raises(JobError, match="is missing"):
        live_tables.maintain_fact(
            warehouse, Inputs(spark, awkward_dir).staging_stream()
        )


def test_alert_records_first_batch_that_raised_it(spark, warehouse, tmp_path):
    for batch_id, agent_nums in enumerate([(1, 8), (8, 9)]):
        rows = made_up.add_row_numbers(
            (version("C1", agent_num=num) for num in agent_nums),
            "stg_call_raw_id",
            10 * batch_id,
        )
        made_up.write_rows(
            tmp_path / f"stg_call_raw.parquet/{batch_id}.parquet", "stg_call_raw", rows
        )
        stream_df = Inputs(spark, str(tmp_path)).staging_stream()
        monitors.alert_on_unmapped(
            warehouse, stream_df, made_up.agents(spark, (1, None))
        ).awaitTermination()
    alerts_df = warehouse.read(monitors.UNMAPPED_ALERTS).select(
        "agent_num", "raised_by"
    )
    assert_same_rows(
        alerts_df, [(8, "unmapped_alerts-00000000"), (9, "unmapped_alerts-00000001")]
    )
