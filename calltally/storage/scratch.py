"""Store intermediate results in the shared ``spark.checkpoint.dir`` folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from calltally.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

_session_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()


def _session_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder, creating it on first use."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    cache_key = (sc.applicationId, configured_dir)
    with _lock:
        if cache_key not in _session_folders:
            shared_dir = configured_dir or sc.getCheckpointDir()
            if not shared_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            parent = Location(spark, shared_dir or f"file://{tempfile.gettempdir()}")
            _session_folders[cache_key] = parent.create_session_folder("calltally").path
            # Let Spark clean up checkpoints that no DataFrame references. Long-running streams depend on this.
            sc._conf.setIfMissing(
                "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
            )
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(f"{_session_folders[cache_key]}/checkpoints")
        return _session_folders[cache_key]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return f"{_session_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that all downstream steps see the same rows without recomputing them."""
    _session_folder(df.sparkSession)
    return df.checkpoint()


def with_known_partitioning(df: DataFrame) -> DataFrame:
    """Plan the DataFrame so that checkpointing it preserves its output partitioning and sort order.

    Checkpointing an adaptive plan loses both, so every downstream aggregation or join shuffles again. AQE is
    therefore disabled while this plan is built. Use only where skew join handling is not needed.
    """
    conf = df.sparkSession.conf
    planned_df = df.select("*")
    with _lock:
        previous_aqe_setting = conf.get(_ADAPTIVE_SETTING)
        conf.set(_ADAPTIVE_SETTING, "false")
        try:
            planned_df._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_ADAPTIVE_SETTING, previous_aqe_setting)
    return planned_df


def checkpoint_by(df: DataFrame, key: str) -> DataFrame:
    """Return a checkpoint that can be grouped or joined on ``key`` without a shuffle. The key must not be skewed."""
    return checkpoint(
        with_known_partitioning(df.repartition(key).sortWithinPartitions(key))
    )


def checkpoint_if_shuffled(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame for cheap reuse if its plan contains a shuffle; otherwise return it unchanged."""
    has_shuffle = re.search(
        r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString()
    )
    return checkpoint(df) if has_shuffle else df


def materialize_as_parquet(df: DataFrame, partition: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that downstream joins are planned with accurate size statistics."""
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=partition)
    return df.sparkSession.read.schema(df.schema).parquet(path)
