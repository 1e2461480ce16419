"""Data profiling and pre-load data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.frames import union_all
from calltally.functions.metrics import count_calls_where, sum_or_zero
from calltally.functions.text import is_null_or_empty, trim_whitespace
from calltally.operators.constraints import (
    MaxLength,
    NotNull,
    RowConstraint,
    build_violation_report,
    count_violations,
)
from calltally.plans.dimensions import (
    agent_dimension,
    date_dimension,
    enrich_totals,
    is_unmapped,
)
from calltally.schemas import (
    DIM_AGENT,
    DIM_DATE,
    DIM_MANAGER,
    EXPORT_FIELDS,
    FACT,
    MAPPED,
    STAGING,
    STATUS,
    WIDTHS,
)
from calltally.sources.feeds import Delivery
from calltally.sources.site_files import SiteDelivery
from calltally.storage.scratch import checkpoint_if_shuffled
from calltally.storage.warehouse import Table


def has_invalid_duration(seconds: Column | None = None) -> Column:
    """Check for a non-positive duration, the only issue that blocks a load if it remains after deduplication."""
    return (F.col("duration_sec") if seconds is None else seconds) <= 0


def call_profile(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Return a single-row profile of coverage, missing reasons, unmapped calls and invalid durations."""
    return profile_from_counts(
        enrich_totals(
            calls.groupBy("agent_num", "call_date").agg(*profile_counts()), agents
        )
    )


def profile_counts() -> list[Column]:
    """Return the aggregate expressions over calls that :func:`profile_from_counts` requires."""
    return [
        F.count("*").alias("calls"),
        F.count_if(is_null_or_empty(F.col("reason"))).alias("without_reason"),
        F.count_if(has_invalid_duration()).alias("invalid"),
    ]


def profile_from_counts(daily_counts: DataFrame) -> DataFrame:
    """Compute :func:`call_profile` from counts at agent-day grain or finer that include the agent's mapping status."""
    total = sum_or_zero("calls")
    without_reason = sum_or_zero("without_reason")
    unmapped = count_calls_where(is_unmapped())
    return daily_counts.agg(
        total.alias("total_calls"),
        F.count_distinct("agent_num").alias("distinct_agents"),
        F.count_distinct("call_date").alias("distinct_dates"),
        without_reason.alias("missing_reason_rows"),
        F.try_divide(without_reason, total).alias("missing_reason_share"),
        unmapped.alias("unmapped_rows"),
        F.try_divide(unmapped, total).alias("unmapped_share"),
        sum_or_zero("invalid").alias("invalid_duration_rows"),
    )


def site_reject_counts(delivery: SiteDelivery, validated: DataFrame) -> DataFrame:
    """Count total and rejected files and ``validated`` records per site, including sites with no errors."""
    is_malformed = F.col("reject_reason").isNotNull()
    record_flags = {
        "records_read": F.lit(True),
        "valid_records": ~is_malformed,
        "malformed_records": is_malformed,
    }
    flag_dfs = [
        delivery.files.select("site_name", F.lit(True).alias("file_count")),
        delivery.unreadable_files.select(
            "site_name", F.lit(True).alias("unreadable_files")
        ),
        validated.withColumns(record_flags).select("site_name", *record_flags),
    ]
    flags = union_all(flag_dfs, fill_missing=True)
    return flags.groupBy("site_name").agg(
        *[F.count_if(name).alias(name) for name in flags.columns[1:]]
    )


def field_profile(exports: DataFrame) -> DataFrame:
    """Profile each text field per feed: null, empty, padded and exact distinct counts, and maximum length."""
    values = exports.unpivot("source", list(EXPORT_FIELDS), "field_name", "value")
    value_counts = values.groupBy("source", "field_name", "value").agg(
        F.count("*").alias("rows")
    )
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("rows")))

    return value_counts.groupBy("source", "field_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        count_rows_where(value != trim_whitespace(value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def cleaned_load_violations(
    staging: DataFrame, calls: DataFrame, agents: DataFrame, managers: DataFrame
) -> DataFrame:
    """Count constraint violations in the five core tables after deduplicating calls and building dimensions."""
    calls = checkpoint_if_shuffled(calls)
    tables = {
        STAGING: staging,
        FACT: calls,
        DIM_AGENT: agent_dimension(agents, calls),
        DIM_MANAGER: managers,
        DIM_DATE: date_dimension(calls),
    }
    return table_violations(tables)


def table_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations per table and constraint. ``tables`` must include every table referenced by a foreign key."""
    dfs_by_name = {table.name: df for table, df in tables.items()}
    return count_violations(
        dfs_by_name, {table.name: table.constraints for table in tables}
    )


def flag_duplicate_keys(calls: DataFrame) -> DataFrame:
    """Flag all but the latest row per call. Deduplication output is already in this order, so it needs no shuffle."""
    latest_first_window = Window.partitionBy("call_ref").orderBy(F.desc("load_ts"))
    return calls.withColumn("repeats_key", F.row_number().over(latest_first_window) > 1)


def fact_quality_counts(calls: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`flag_duplicate_keys` into all the counts a load needs, per agent and date."""
    violation_conditions = {
        rule.name: rule.broken()
        for rule in FACT.constraints
        if isinstance(rule, RowConstraint)
    }
    return calls.groupBy("agent_num", "call_date").agg(
        F.count("*").alias("calls"),
        F.max("stg_call_raw_id").alias("greatest_id"),
        F.count_if("repeats_key").alias("primary_key"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ],
    )


def fact_violations(quality_counts: DataFrame, dim_agent: DataFrame) -> DataFrame:
    """Build the fact table's rows of the :func:`table_violations` report from :func:`fact_quality_counts`."""
    agent_keys = dim_agent.select("agent_num", F.lit(True).alias("is_member"))
    orphan_count = F.when(F.col("is_member").isNull(), F.col("calls"))
    counts = quality_counts.join(agent_keys, "agent_num", "left").withColumn(
        "foreign_key", orphan_count
    )
    return build_violation_report(
        counts,
        FACT.name,
        {rule.name: sum_or_zero(rule.name) for rule in FACT.constraints},
    )


def raw_load_violations(staging: DataFrame, delivery: Delivery) -> DataFrame:
    """Count the warehouse constraint violations that loading each input without cleaning would cause."""

    def get_constraints(table: Table, *names: str) -> list:
        return [rule for rule in table.constraints if rule.name in names]

    tables = {
        FACT.name: staging.withColumnRenamed("source_system", "winning_source"),
        DIM_AGENT.name: delivery.org_chart.withColumn(STATUS, F.lit(MAPPED)),
        DIM_MANAGER.name: delivery.managers,
        STAGING.name: delivery.exports.withColumnRenamed("agent_id", "agent_id_raw"),
    }
    constraints = {
        FACT.name: get_constraints(
            FACT, "primary_key", "not_null", "foreign_key", "positive_duration"
        ),
        DIM_AGENT.name: get_constraints(
            DIM_AGENT, "primary_key", "not_null", "foreign_key", "max_length"
        ),
        DIM_MANAGER.name: get_constraints(DIM_MANAGER, "primary_key", "max_length"),
        STAGING.name: [
            NotNull(
                [
                    column
                    for column in tables[STAGING.name].columns
                    if column != "reason"
                ]
            ),
            MaxLength(
                {
                    column: WIDTHS[column]
                    for column in ("call_ref", "agent_id_raw", "reason")
                }
            ),
        ],
    }
    return count_violations(tables, constraints)
