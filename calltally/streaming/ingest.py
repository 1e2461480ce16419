"""Streaming ingestion of export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from calltally.plans import standardize
from calltally.schemas import QUARANTINE
from calltally.storage.warehouse import Table, Transaction, Warehouse
from calltally.streaming.sink import start_stream

CALL_VERSIONS = Table(
    "call_versions",
    "source string, line_no bigint, call_ref string, agent_num bigint, call_date date, start_ts timestamp_ntz, "
    "duration_sec int, reason string, resolved boolean, load_ts timestamp_ntz, batch string",
    partition="batch",
)
INGEST_QUARANTINE = Table(
    "call_versions_quarantine", QUARANTINE.columns, partition="batch"
)


def ingest_exports(
    warehouse: Warehouse, exports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Cast and append a stream's valid rows to ``call_versions``, and quarantine the invalid rows."""

    def write_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        validated = standardize.checkpoint_validated(
            standardize.validate_exports(batch_df)
        )
        outputs = {
            CALL_VERSIONS: standardize.accepted(validated),
            INGEST_QUARANTINE: standardize.rejected(validated),
        }
        transaction.add_batch(outputs, batch_id)

    return start_stream(
        warehouse,
        exports,
        "export_ingest",
        [CALL_VERSIONS, INGEST_QUARANTINE],
        write_batch,
        interval,
    )


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize the rows ingested so far by feed and outcome (``accepted`` or the reject reason)."""
    snapshot = warehouse.snapshot()
    accepted = snapshot.read(CALL_VERSIONS).withColumn("outcome", F.lit("accepted"))
    rejected = snapshot.read(INGEST_QUARANTINE).select(
        "source", F.col("reject_reason").alias("outcome")
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("source", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("duration_sec").alias("total_duration_sec"),
            F.max("load_ts").alias("latest_load_ts"),
        )
    )
