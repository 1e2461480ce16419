"""Size estimates and skew detection for choosing between an operator's default plan and its large or skewed input plan.

Both plans return the same rows, so these estimates affect only performance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.operators.joins import join_null_safe
from calltally.storage.scratch import checkpoint

HOT_GROUP_ROWS = "spark.calltally.hotGroupRows"
SMALL_INPUT_BYTES = "spark.calltally.smallInputBytes"
TASK_ROWS = "spark.calltally.taskRows"
DEFAULTS = {HOT_GROUP_ROWS: 50_000, SMALL_INPUT_BYTES: 128 * 2**20, TASK_ROWS: 500_000}

# Above this task count, tracking shuffle blocks costs more than letting the tasks spill.
MAX_TASKS = 100_000

# Caps the broadcast list of hot groups. Any group beyond the cap holds under 1 / 100,000 of the
# rows and uses the default plan without being split.
MAX_HOT_GROUPS = 100_000
SAMPLED_ROWS_PER_HOT_GROUP = 50

# Slices are hash-partitioned, so use several per task to even out hash collisions.
SLICES_PER_TASK = 4

# Temporary column names.
SORT_POSITION = "_place"
SLICE_ID = "_slice"
SLICE_COUNT = "_slices"


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from the plan's leaf statistics without running a job. Unknown sizes count as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the entire input fits in a typical task, in which case no group can be too large."""
    return estimate_input_bytes(df) <= _get_int_conf(df.sparkSession, SMALL_INPUT_BYTES)


def required_task_count(df: DataFrame, row_count: int | None = None) -> int | None:
    """Return the number of tasks needed to limit each to about ``spark.calltally.taskRows`` rows.

    Returns None if the session's default partitioning is sufficient. That uses a fixed count or compressed size, both
    poor predictors of sort memory. Triggers a count on large inputs unless ``row_count`` is provided.
    """
    spark = df.sparkSession
    if is_small(df):
        return None
    row_count = df.count() if row_count is None else row_count
    if (num_tasks := math.ceil(row_count / _get_int_conf(spark, TASK_ROWS))) <= 1:
        return None
    return min(max(num_tasks, spark.sparkContext.defaultParallelism), MAX_TASKS)


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated total input size is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= broadcast_limit(df.sparkSession)


@dataclass(frozen=True)
class HotGroups:
    """The groups of a table that are too large for one task.

    ``groups`` is a broadcast table of their keys, with the number of slices for each group in ``SLICE_COUNT``.
    """

    keys: Sequence[str]
    groups: DataFrame
    total_slices: int

    def cold_rows(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.groups, self.keys, "left_anti")

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.groups, self.keys, "left_semi")

    def ordered_slices(self, df: DataFrame, order: Sequence[Column]) -> DataFrame:
        """Range-partition the hot groups' rows by key and ``order`` into evenly sized slices.

        ``SLICE_ID`` identifies each slice and ``SORT_POSITION`` increases within it. Range boundaries are
        sampled, so the result is checkpointed to keep them stable across reads.
        """
        partitioned = self.hot_rows(df).repartitionByRange(
            self.total_slices, *self.keys, *order
        )
        slice_cols = {
            SLICE_ID: F.spark_partition_id(),
            SORT_POSITION: F.monotonically_increasing_id(),
        }
        return checkpoint(
            partitioned.sortWithinPartitions(*self.keys, *order).withColumns(slice_cols)
        )

    def spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition slices with an explicit partition count so that AQE does not coalesce a group into one task."""
        return sliced.repartition(self.total_slices, *self.keys, SLICE_ID)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Detect groups with more than ``spark.calltally.hotGroupRows`` rows from a small sample of the key columns."""
    spark = df.sparkSession
    threshold = _get_int_conf(spark, HOT_GROUP_ROWS)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    max_slices = SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sampled_rows_per_slice = math.ceil(threshold * fraction / SLICES_PER_TASK)
    hot_keys_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sampled"))
        .filter(F.col("_sampled") > threshold * fraction)
        .orderBy(F.desc("_sampled"))
        .limit(MAX_HOT_GROUPS)
        .select(
            *keys,
            F.least(
                F.ceil(F.col("_sampled") / sampled_rows_per_slice), F.lit(max_slices)
            ).alias(SLICE_COUNT),
        )
    )
    hot_key_rows = hot_keys_df.collect()
    if not hot_key_rows:
        return None
    groups = F.broadcast(create_literal_df(spark, hot_key_rows, hot_keys_df.schema))
    return HotGroups(
        keys, groups, min(sum(row[SLICE_COUNT] for row in hot_key_rows), max_slices)
    )
