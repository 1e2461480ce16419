"""Approximate aggregations using sketches, whose size is fixed regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.functions.dates import week_start, year_month
from calltally.functions.text import topic_of
from calltally.plans.calls import filter_eligible_versions
from calltally.plans.dimensions import enrich_calls

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A percentile's rank error is at most 1 / 2,000 of its group's row count.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

# Topics are counted in several sketches so that no single task merges state from every partition. The
# per-sketch tracking and reporting limits keep the error of each count within 0.2% of total calls.
TOPIC_SKETCHES = 128
TRACKED_TOPICS = 3000
REPORTED_TOPICS = 1000


def distinct_counts(staging: DataFrame) -> DataFrame:
    """Estimate distinct calls and agents per day, per week and overall, without deduplicating.

    Staging is read once into daily sketches, which are merged for the longer periods.
    """
    daily_sketches = (
        filter_eligible_versions(staging)
        .groupBy("call_date")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("call_ref"), DISTINCT_PRECISION).alias("calls"),
            F.hll_sketch_agg("agent_num", DISTINCT_PRECISION).alias("agents"),
        )
    )
    period_counts = (
        daily_sketches.withColumn("week", week_start(F.col("call_date")))
        .rollup("week", "call_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("calls")).alias("approx_calls"),
            F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("approx_agents"),
        )
    )
    grain = (
        F.when(F.col("call_date").isNotNull(), "day")
        .when(F.col("week").isNotNull(), "week")
        .otherwise("total")
    )
    period_start = F.coalesce("call_date", "week").alias("period_start")
    return period_counts.select(
        grain.alias("grain"), period_start, "row_count", "approx_calls", "approx_agents"
    )


def handle_time_percentiles(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Estimate median and tail handle times per team and month. These are robust to a few extreme durations."""
    enriched = enrich_calls(
        calls.select("agent_num", "call_date", "duration_sec"), agents
    )
    quantiles = F.percentile_approx(
        "duration_sec", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return enriched.groupBy(
        "manager_id", year_month(F.col("call_date")).alias("year_month")
    ).agg(
        F.count("*").alias("calls_handled"),
        *[quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def frequent_topics(calls: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Estimate which topics cover at least ``min_share`` of calls with a topic, without shuffling the long tail."""
    topics = calls.select(topic_of(F.col("reason")).alias("topic")).dropna()
    partial_top_k = topics.groupBy(F.spark_partition_id() % TOPIC_SKETCHES).agg(
        F.count("*").alias("calls"),
        F.expr(f"approx_top_k(topic, {REPORTED_TOPICS}, {TRACKED_TOPICS})").alias(
            "top"
        ),
    )
    summary = partial_top_k.agg(
        F.sum("calls").alias("calls"), F.flatten(F.collect_list("top")).alias("top")
    )
    return (
        summary.select("calls", F.inline("top"))
        .groupBy(F.col("item").alias("topic"), "calls")
        .agg(F.sum("count").alias("approx_calls"))
        .filter(F.col("approx_calls") >= min_share * F.col("calls"))
        .drop("calls")
    )
