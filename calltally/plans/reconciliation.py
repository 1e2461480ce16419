"""Row-level reconciliation of independently defined results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.functions.changes import differing_fields, is_distinct_from
from calltally.measures import BASE_MEASURES, Model, evaluate
from calltally.operators.compare import (
    DIFFERENT,
    LEFT_ONLY,
    MATCHED,
    RIGHT_ONLY,
    compare_tables,
)
from calltally.plans import controls, reports
from calltally.plans.calls import FEED_ORDER, current_calls
from calltally.plans.standardize import (
    accepted,
    validate_exports,
    exceeds_staging_widths,
)
from calltally.schemas import CALL_COLUMNS

WINNER_FIELDS = (
    "agent_num",
    "call_date",
    "start_ts",
    "duration_sec",
    "reason",
    "resolved",
    "load_ts",
    "source",
)


def compare_dedup_rules(exports: DataFrame) -> DataFrame:
    """Return the calls that differ between file consolidation and a warehouse load of the same exports.

    The two break ties in opposite directions, and only the warehouse rejects text that exceeds its length limits.
    """
    versions = accepted(
        validate_exports(exports).withColumn("fits", ~exceeds_staging_widths())
    )
    record = F.struct(*WINNER_FIELDS)
    read_order = [F.col(name) for name in FEED_ORDER]
    is_file_only = F.col("right").isNull()
    mismatched_fields = differing_fields(F.col("left"), F.col("right"), WINNER_FIELDS)
    return (
        versions.groupBy("call_ref")
        .agg(
            F.max_by(
                record, F.struct("load_ts", *map(F.bitwise_not, read_order))
            ).alias("left"),
            F.max_by(
                record, F.when(F.col("fits"), F.struct("load_ts", *read_order))
            ).alias("right"),
        )
        .filter(is_distinct_from(F.col("left"), F.col("right")))
        .select(
            "call_ref",
            F.when(is_file_only, "file_only").otherwise(DIFFERENT).alias("status"),
            F.when(~is_file_only, mismatched_fields).alias("differing_fields"),
            F.col("left.source").alias("file_source"),
            F.col("left.duration_sec").alias("file_duration_sec"),
            F.col("right.source").alias("warehouse_source"),
            F.col("right.duration_sec").alias("warehouse_duration_sec"),
        )
    )


def audit_fact(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Compare the fact table with deduplicated staging and return duplicate, missing, unexpected or mismatched calls."""
    fields = [name for name in CALL_COLUMNS if name != "call_ref"]
    stored = fact.groupBy("call_ref").agg(
        F.count("*").alias("stored_rows"), F.max(F.struct(*fields)).alias("stored")
    )
    expected = current_calls(staging).select(
        "call_ref", F.struct(*fields).alias("expected")
    )
    stored_record = F.col("stored")
    expected_record = F.col("expected")
    finding = (
        F.when(F.col("stored_rows") > 1, "duplicated")
        .when(stored_record.isNull(), "missing")
        .when(expected_record.isNull(), "unexpected")
        .when(is_distinct_from(stored_record, expected_record), DIFFERENT)
    )
    return (
        stored.join(expected, "call_ref", "full")
        .filter(finding.isNotNull())
        .select(
            "call_ref",
            finding.alias("finding"),
            F.when(
                finding == DIFFERENT,
                differing_fields(stored_record, expected_record, fields),
            ).alias("differing_fields"),
            F.zeroifnull("stored_rows").alias("stored_rows"),
            expected_record["call_date"].alias("expected_call_date"),
        )
    )


@dataclass(frozen=True)
class ReportInputs:
    """Input DataFrames for the reports. Only the calls and dimensions are shared with the measures."""

    calls: DataFrame
    integrity: DataFrame
    days: DataFrame
    agents: DataFrame
    managers: DataFrame


@dataclass(frozen=True)
class LayerCheck:
    """A report, the measures that should reproduce it, and the mapping from measure to report column names."""

    report: Callable[[ReportInputs], DataFrame]
    measures: Sequence[str]
    by: Sequence[str] = ()
    keys: Sequence[str] = ()
    report_names: Mapping[str, str] = field(default_factory=dict)

    def measured(self, model: Model) -> DataFrame:
        """Evaluate the measures at the report's grain and rename the columns to match the report."""
        measure_values = evaluate(model, self.measures, self.by)
        return measure_values.withColumnsRenamed(
            {"date_key": "call_date", **self.report_names}
        )


LAYER_CHECKS = {
    "dedup_integrity": LayerCheck(
        lambda inputs: inputs.integrity,
        ["fact_row_count", "distinct_call_refs", "dedup_integrity"],
        report_names={"fact_row_count": "row_count"},
    ),
    "grand_totals": LayerCheck(
        lambda inputs: controls.grand_totals(inputs.calls), BASE_MEASURES
    ),
    "agent_day": LayerCheck(
        lambda inputs: reports.agent_scorecard(
            inputs.days, inputs.agents, inputs.managers
        ),
        [*BASE_MEASURES, "rank_within_team_by_volume", "rank_within_team_by_speed"],
        by=["date_key", "agent_num", "agent_name", "team_id", "manager_name"],
        keys=["call_date", "agent_num"],
        report_names={"team_id": "manager_id"},
    ),
    "manager_day": LayerCheck(
        lambda inputs: reports.manager_rollup(
            inputs.days, inputs.agents, inputs.managers
        ),
        [*BASE_MEASURES, "team_rank_by_volume"],
        by=["date_key", "manager_id", "manager_name"],
        keys=["call_date", "manager_id"],
        report_names={
            name: f"team_{name}"
            for name in ("calls_handled", "avg_handle_time_sec", "resolution_rate")
        },
    ),
    "unmapped_day": LayerCheck(
        lambda inputs: reports.unmapped_share(inputs.days, inputs.agents),
        ["unmapped_call_count", "unmapped_agent_count", "unmapped_call_pct"],
        by=["date_key"],
        keys=["call_date"],
    ),
    "rolling_7day": LayerCheck(
        lambda inputs: reports.rolling_handle_time(inputs.days),
        ["rolling_7day_avg_handle_time"],
        by=["agent_num", "date_key"],
        keys=["agent_num", "call_date"],
    ),
}


def compare_layers(inputs: ReportInputs, model: Model, name: str) -> DataFrame:
    """Run one check and return each differing or unmatched row, with its key and both sides as JSON.

    Matching rows are aggregated into a single result row; ``row_count`` is the number of rows each result represents.
    """
    check = LAYER_CHECKS[name]
    comparison = compare_tables(check.report(inputs), check.measured(model), check.keys)
    details = {
        "row_key": F.struct(*check.keys),
        "report_values": F.col("left"),
        "measure_values": F.col("right"),
    }
    json_cols = [
        F.when(
            F.col("status") != MATCHED, F.to_json(value, {"ignoreNullFields": "false"})
        ).alias(column)
        for column, value in details.items()
    ]
    results = comparison.groupBy(
        F.lit(name).alias("check_name"), "status", *json_cols
    ).agg(F.count("*").alias("row_count"))
    return results.replace(
        {LEFT_ONLY: "report_only", RIGHT_ONLY: "measure_only"}, subset="status"
    )
