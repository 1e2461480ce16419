"""Detect near-duplicate calls logged under different call refs, which key-based deduplication misses.

Two calls by the same agent are linked if their start times and durations are within tolerance; a group is a
connected component. To avoid pairwise comparison, calls are binned into cells by agent, duration and a time slot
short enough that all calls in a cell are linked. Each cell has a fixed number of neighbours, so the cell graph
stays linear in size even for a shared login with thousands of calls per second.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltally.functions.dates import seconds_between
from calltally.operators.components import connected_components
from calltally.operators.lookup import lookup
from calltally.storage.scratch import checkpoint, materialize_as_parquet

CELL_KEYS = ("agent_num", "slot", "duration_sec")
SLOTS_PER_BLOCK = 1000


def link_duplicates(
    calls: DataFrame, start_gap_sec: int = 5, duration_gap_sec: int = 2
) -> DataFrame:
    """Return one row per call in a group of two or more, with the group's minimum ``call_ref`` and its size."""
    if start_gap_sec < 1 or duration_gap_sec < 0:
        raise ValueError(
            "The start gap must be at least 1 second and the duration gap at least 0."
        )
    start_seconds = seconds_between(
        F.lit("0001-01-01").cast("timestamp_ntz"), F.col("start_ts")
    )
    binned = checkpoint(
        calls.select(
            "call_ref",
            "agent_num",
            "start_ts",
            F.floor(start_seconds / start_gap_sec).alias("slot"),
            F.col("duration_sec").cast("bigint"),
        )
    )
    cells = materialize_as_parquet(_drop_isolated_cells(binned))
    labels = connected_components(
        _build_cell_edges(cells, start_gap_sec, duration_gap_sec)
    )
    labelled_cells = checkpoint(
        cells.join(labels, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )

    groups = labelled_cells.groupBy("component").agg(
        F.min("node").alias("group_ref"), F.sum("calls").alias("group_size")
    )
    duplicate_cells = lookup(
        labelled_cells, groups.filter(F.col("group_size") > 1), ["component"], "inner"
    )
    duplicate_calls = lookup(
        binned,
        materialize_as_parquet(
            duplicate_cells.select(*CELL_KEYS, "group_ref", "group_size")
        ),
        CELL_KEYS,
        "inner",
    )
    return duplicate_calls.select("call_ref", "agent_num", "group_ref", "group_size")


def _drop_isolated_cells(binned: DataFrame) -> DataFrame:
    """Aggregate calls into cells, pruning single-call cells with no neighbour in the same or an adjacent slot."""
    cells = binned.groupBy(*CELL_KEYS).agg(
        F.min("call_ref").alias("node"),
        F.count("*").alias("calls"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )
    slot = F.col("slot")
    block_window = Window.partitionBy(
        "agent_num", F.floor(slot / SLOTS_PER_BLOCK)
    ).orderBy("slot")
    at_block_boundary = (slot % SLOTS_PER_BLOCK).isin(0, SLOTS_PER_BLOCK - 1)
    has_neighbour = (slot - F.lag(slot).over(block_window) <= 1) | (
        F.lead(slot).over(block_window) - slot <= 1
    )
    return (
        cells.withColumn(
            "keep", (F.col("calls") > 1) | at_block_boundary | has_neighbour
        )
        .filter("keep")
        .drop("keep")
    )


def _build_cell_edges(
    cells: DataFrame, start_gap_sec: int, duration_gap_sec: int
) -> DataFrame:
    """Build edges between cells with linked calls by checking the closest pair: one's last and the other's first."""
    offsets = [
        (0, duration_offset) for duration_offset in range(1, duration_gap_sec + 1)
    ]
    offsets += [
        (1, duration_offset)
        for duration_offset in range(-duration_gap_sec, duration_gap_sec + 1)
    ]
    neighbours = [
        F.struct(
            (F.col("slot") + slot_offset).alias("slot"),
            (F.col("duration_sec") + duration_offset).alias("duration_sec"),
        )
        for slot_offset, duration_offset in offsets
    ]
    probes = cells.select(
        "agent_num",
        F.col("node").alias("a"),
        "last_start",
        F.inline(F.array(*neighbours)),
    )
    targets = cells.select(*CELL_KEYS, F.col("node").alias("b"), "first_start")
    within_start_gap = F.col("first_start") - F.col("last_start") <= F.lit(
        timedelta(seconds=start_gap_sec)
    )
    return (
        probes.join(targets, list(CELL_KEYS)).filter(within_start_gap).select("a", "b")
    )
