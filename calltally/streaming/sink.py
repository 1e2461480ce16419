"""Exactly-once streaming writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from calltally.errors import JobError
from calltally.storage.warehouse import Table, Transaction, Warehouse

BatchWriter = Callable[[Transaction, DataFrame, str], object]

BATCHES_PER_BUNDLE = 200
FOLDERS_PER_PARTITION = 64


def start_stream(
    warehouse: Warehouse,
    stream_df: DataFrame,
    name: str,
    tables: Sequence[Table],
    write_batch: BatchWriter,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Create any missing ``tables``, then call ``write_batch(txn, batch_df, batch_name)`` for each micro-batch.

    The batch ID is committed in the same transaction as the data, so a batch that Spark replays after a
    failure is detected and skipped. With a trigger ``interval`` such as ``"1 minute"`` the query keeps
    running; otherwise it processes the available data and stops.
    """
    marker_key = f"stream:{name}"
    checkpoint_dir = warehouse.root / f"_streams/{name}"
    with warehouse.transaction() as setup_txn:
        if marker_key in setup_txn.marks and not checkpoint_dir.exists():
            raise JobError(
                f"{checkpoint_dir.path} is missing, so new rows could not be told from those already stored."
            )
        setup_txn.create_if_absent(*tables)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().marks.get(marker_key, -1):
            # A replayed batch must still be evaluated, or stateful operators will not save their state.
            batch_df.write.format("noop").mode("overwrite").save()
            warehouse.register_tables()
            return
        with warehouse.transaction() as txn:
            write_batch(txn, batch_df, f"{name}-{batch_id:08d}")
            for table in tables:
                _compact_batches(txn, table)
                txn.compact(table, FOLDERS_PER_PARTITION)
            txn.marks[marker_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def _compact_batches(txn: Transaction, table: Table) -> None:
    """Compact accumulated batch partitions into one ``FIRST..LAST`` partition to limit the number of small files."""
    uncompacted = [batch for batch in txn.partitions(table) if ".." not in batch]
    if table.partition == "batch" and len(uncompacted) >= BATCHES_PER_BUNDLE:
        compacted_df = txn.read(table, uncompacted).withColumn(
            "batch", F.lit(f"{uncompacted[0]}..{uncompacted[-1]}")
        )
        txn.replace(table, compacted_df, uncompacted)
