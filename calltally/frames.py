"""DataFrame helpers shared across layers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow gives the optimizer its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Catalyst pushes a filter through a projection by inlining the projected expressions into it.
    It cannot push one through a generator, so the value is emitted by a single-element ``explode``.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def with_scalar_columns(df: DataFrame, scalar_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as a grand total, to every row using one scalar subquery."""
    subquery = scalar_df.select(F.struct(*scalar_df.columns)).scalar()
    return df.withColumn("_constants", subquery).select(*df.columns, "_constants.*")
