"""Data quality measures for a validation page, which check that the model has no duplicate calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.measures.context import EvaluationContext
from calltally.measures.model import Model

DISTINCT_CALLS = "distinct_call_refs"
FACT_INTEGRITY_MEASURES = ("fact_row_count", "dedup_integrity")

# Possible values of dedup_integrity.
VERDICT_PASS = "PASS"
VERDICT_FAIL = "FAIL - duplicate call_ref present in fact_call_clean"


def count_distinct_calls(model: Model, context: EvaluationContext) -> DataFrame:
    """Count the distinct calls in each cell."""
    return (
        model.rows_in(context)
        .groupBy(*context.grain)
        .agg(F.count_distinct("call_ref").alias(DISTINCT_CALLS))
    )


def check_fact_integrity(model: Model) -> DataFrame:
    """Return one row with the row count and uniqueness verdict. Filters are ignored so they cannot cause a failure."""
    verdict = F.when(
        F.count("*") == F.count_distinct("call_ref"), VERDICT_PASS
    ).otherwise(VERDICT_FAIL)
    return model.calls.agg(F.count("*"), verdict).toDF(*FACT_INTEGRITY_MEASURES)
