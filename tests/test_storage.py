"""Tests for warehouse commits and the shared scratch space."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import SparkConf
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from calltally.errors import TableNotFoundError
from calltally.frames import create_literal_df
from calltally.storage import scratch
from calltally.storage.warehouse import Table, Warehouse
from tests.comparing import assert_same_rows

FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 2)
THIRD = date(2024, 1, 3)
UNPARTITIONED_TABLE = Table("plain")
DATE_PARTITIONED_TABLE = Table(
    "dated", "day date, amount bigint", partition="day", rebalance=True
)
BATCH_PARTITIONED_TABLE = Table("batched", "id bigint, batch string", partition="batch")


def dated(spark, *rows):
    return create_literal_df(spark, rows, "day date, amount int")


def test_missing_table_raises_and_empty_table_preserves_schema(spark, warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.read(DATE_PARTITIONED_TABLE)
    stored_df = warehouse.store(DATE_PARTITIONED_TABLE, dated(spark))
    assert stored_df.dtypes == [("day", "date"), ("amount", "bigint")]
    assert stored_df.collect() == []


def test_replace_overwrites_only_specified_partitions(spark, warehouse):
    before_df = warehouse.store(
        DATE_PARTITIONED_TABLE, dated(spark, (FIRST, 1), (SECOND, 2), (THIRD, 3))
    )
    with warehouse.transaction() as txn:
        txn.replace(
            DATE_PARTITIONED_TABLE,
            dated(spark, (SECOND, 20)),
            [str(SECOND), str(THIRD)],
        )
    after_df = warehouse.read(DATE_PARTITIONED_TABLE)
    assert_same_rows(after_df, [(FIRST, 1), (SECOND, 20)])
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    assert before_df.count() == 3
    assert [folder.rpartition("/")[2] for folder in warehouse.unused_folders()] == [
        f"day={SECOND}",
        f"day={THIRD}",
    ]


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    warehouse.store(UNPARTITIONED_TABLE, spark.range(1))
    with pytest.raises(SparkRuntimeException), warehouse.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, spark.range(5))
        txn.marks["progress"] = 1
        txn.replace(
            DATE_PARTITIONED_TABLE,
            dated(spark, (FIRST, 1)).filter(F.raise_error(F.lit("stop")).isNull()),
        )
    snapshot = warehouse.snapshot()
    assert snapshot.read(UNPARTITIONED_TABLE).count() == 1
    assert not snapshot.has(DATE_PARTITIONED_TABLE) and snapshot.marks == {}


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_txn:
        stale_txn.replace(UNPARTITIONED_TABLE, spark.range(1))
        warehouse.store(UNPARTITIONED_TABLE, spark.range(2))
    assert warehouse.read(UNPARTITIONED_TABLE).count() == 2


def test_add_batch_preserves_names_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), schema="storage_batches")
    batch_names = ["007", "it's 1:30/night", "2024-01-01"]
    for name in [*batch_names, batch_names[1]]:
        with warehouse.transaction() as txn:
            txn.add_batch({BATCH_PARTITIONED_TABLE: spark.range(1)}, name)
    assert warehouse.snapshot().partitions(BATCH_PARTITIONED_TABLE) == sorted(
        batch_names
    )
    assert_same_rows(
        warehouse.read(BATCH_PARTITIONED_TABLE), [(0, name) for name in batch_names]
    )
    assert_same_rows(
        spark.table("storage_batches.batched"), [(0, name) for name in batch_names]
    )


def test_catalog_is_updated_after_each_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), schema="storage_commits")
    for rows in ([(FIRST, 1), (SECOND, 2)], [], [(THIRD, 3)]):
        warehouse.store(DATE_PARTITIONED_TABLE, dated(spark, *rows))
        assert_same_rows(
            spark.sql("SELECT day, amount FROM storage_commits.dated"), rows
        )


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE SCHEMA storage_shared")
    spark.range(3).write.saveAsTable("storage_shared.plain")
    with pytest.raises(ValueError, match="not made by this library"):
        Warehouse(spark, str(tmp_path), schema="storage_shared").store(
            UNPARTITIONED_TABLE, spark.range(1)
        )
    assert spark.table("storage_shared.plain").count() == 3


def make_stub_session(spark, master: str, conf: dict) -> SimpleNamespace:
    """Stub the session attributes used by the scratch module, for a master that tests cannot start."""
    context = SimpleNamespace(
        applicationId=f"{master}{conf}", master=master, folder=None, _conf=SparkConf()
    )
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = make_stub_session(
        spark, "yarn", {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    )
    assert scratch.scratch_folder(session, "work").startswith(f"file:{tmp_path}/")
    assert session.sparkContext.getCheckpointDir().startswith(f"file:{tmp_path}/")


def test_scratch_folder_has_no_local_fallback_on_cluster(spark):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(make_stub_session(spark, "yarn", {}), "work")
