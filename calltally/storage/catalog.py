"""Register stored tables in the Spark catalog for SQL clients.

Each table version is a separate external table, and the table name is a view over the latest one. Sessions
cache a table's file listing but never a view definition, so all sessions switch versions atomically and never see
a missing or partial table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def identifier(*parts: str) -> str:
    """Build a backtick-quoted, dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} LOCATION {_quote_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    schema: str,
    name: str,
    columns_ddl: str,
    partition_keys: Sequence[str],
    location: str,
    folders: Mapping[str, Mapping[str, str]],
) -> None:
    """Create or replace a typed table over ``folders``, which maps each path to its partition values.

    Partition keys not in ``columns_ddl`` are typed as strings and hidden from the view. ``location`` must be an
    empty folder.
    """
    table = identifier(schema, name)
    column_names = StructType.fromDDL(columns_ddl).names
    table_rows = spark.sql(
        f"SHOW TABLES IN {identifier(schema)} LIKE {_quote_literal(f'{name}|{name}__v*')}"
    ).collect()
    existing_names = sorted(row.tableName for row in table_rows if not row.isTemporary)
    if existing_names == [name]:
        _drop_external_table(spark, table)

    versioned_table = identifier(schema, f"{name}__v{time.time_ns()}")
    hidden_ddl = "".join(
        f", {identifier(key)} string"
        for key in partition_keys
        if key not in column_names
    )
    storage_clause = f"USING parquet PARTITIONED BY ({', '.join(map(identifier, partition_keys))}) LOCATION {_quote_literal(location)}"
    spark.sql(
        f"CREATE TABLE {versioned_table} ({columns_ddl}{hidden_ddl}) {storage_clause}"
    )
    if folders:
        partition_clauses = " ".join(
            f"PARTITION ({_partition_spec(values)}) LOCATION {_quote_literal(path)}"
            for path, values in folders.items()
        )
        spark.sql(f"ALTER TABLE {versioned_table} ADD {partition_clauses}")
    command = "ALTER" if name in existing_names[:-1] else "CREATE"
    spark.sql(
        f"{command} VIEW {table} AS SELECT {', '.join(map(identifier, column_names))} FROM {versioned_table}"
    )
    # Keep the previous version for queries already planned against it.
    for stale_name in existing_names[:-1]:
        if stale_name != name:
            spark.sql(f"DROP TABLE {identifier(schema, stale_name)}")


def _partition_spec(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{identifier(key)} = {_quote_literal(value)}" for key, value in values.items()
    )


def _drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table to free its name, keeping its files. Raise for other table types to avoid data loss."""
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} was not made by this library, and replacing it could delete its data."
        )
    spark.sql(f"DROP TABLE {table}")
