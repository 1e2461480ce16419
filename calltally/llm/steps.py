"""Shared operator helpers for preparing input documents and passing intermediate results between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.storage.scratch import materialize_as_parquet

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text`` for rows with a non-null ID. Null text becomes empty.

    These rows are sent to Python workers, and both the JVM and the workers retain the buffers of their largest batch.
    To bound memory use, this sets a small Arrow batch byte limit unless the session already has one.
    """
    conf = docs.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES_CONF, conf.get(ARROW_BATCH_BYTES_CONF, "2m"))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """For each ``doc_id``, keep the row whose other columns sort first. Deterministic across runs and retries."""
    row = F.struct(*df.drop("doc_id").columns)
    return df.groupBy("doc_id").agg(F.min(row).alias("row")).select("doc_id", "row.*")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and let Spark clean up its shuffle files.

    Downstream steps tolerate executor loss and get accurate size statistics. Adaptive query execution can also
    split skewed keys in a join with a materialized aggregate, which it cannot do with an unmaterialized one.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame with :func:`stored`, writing at most one file per cluster core.

    Shuffle partitions are sized for full texts, so one file per partition would be dominated by small-file overhead.
    """
    return stored(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))


def join_by_id(docs: DataFrame, narrow_df: DataFrame, how: str = "inner") -> DataFrame:
    """Shuffle hash join on ``doc_id`` with ``narrow_df`` as the build side, so texts are never sorted or spilled.

    ``narrow_df`` is never broadcast: it grows with the corpus, and its Parquet size is a poor estimate of memory use.
    """
    return docs.join(narrow_df.hint("shuffle_hash"), "doc_id", how)


def with_working_columns(
    df: DataFrame, *overwritten_cols: str, **working_cols: Column
) -> DataFrame:
    """Add working columns and rename the input columns by position to avoid name collisions.

    Columns in ``overwritten_cols`` keep their names, and each must be passed as a result to :func:`restored`.
    """
    names = [
        name if name.lower() in overwritten_cols else f"input_{index}"
        for index, name in enumerate(df.columns)
    ]
    return df.select("*", *working_cols.values()).toDF(*names, *working_cols)


def restored(df: DataFrame, original_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns of ``original_df`` and append ``results``. A result replaces a column of the same name."""
    inputs = enumerate(original_df.columns)
    columns = [
        results.pop(name.lower(), F.col(f"input_{index}")).alias(name)
        for index, name in inputs
    ]
    return df.select(*columns, *(value.alias(name) for name, value in results.items()))
