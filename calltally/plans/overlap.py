"""Measure overlap and conflicts between feeds without exploding each call into pairs of versions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.changes import is_distinct_from
from calltally.functions.metrics import count_calls_where
from calltally.operators.versions import latest_version
from calltally.plans.calls import latest_fields_where, filter_eligible_versions

CONFLICTS = {
    "agent_conflicts": "agent_num",
    "date_conflicts": "call_date",
    "duration_conflicts": "duration_sec",
    "reason_conflicts": "reason",
    "resolved_conflicts": "resolved_flag",
}
FIELDS = tuple(CONFLICTS.values())

MAX_PIVOT_FEEDS = 6


def source_overlap(staging: DataFrame) -> DataFrame:
    """For each pair of feeds, count shared calls and per-field conflicts between their latest versions."""
    versions = filter_eligible_versions(staging)
    feeds = [
        feed
        for (feed,) in versions.select("source_system")
        .distinct()
        .take(MAX_PIVOT_FEEDS + 1)
    ]
    if 2 <= len(feeds) <= MAX_PIVOT_FEEDS:
        return _overlap_by_pivot(versions, sorted(feeds))
    return _overlap_by_pattern(versions)


def _overlap_by_pivot(versions: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Pivot each call's versions to one column per feed, then compare all column pairs in a single aggregation."""
    feed_columns = {feed: f"feed_{index}" for index, feed in enumerate(feeds)}
    pivoted = versions.groupBy("call_ref").agg(
        *[
            latest_fields_where(F.col("source_system") == feed, *FIELDS).alias(column)
            for feed, column in feed_columns.items()
        ]
    )

    def build_pair_counts(feed_a: str, feed_b: str) -> Column:
        a = F.col(feed_columns[feed_a])
        b = F.col(feed_columns[feed_b])
        is_shared = a.isNotNull() & b.isNotNull()
        return F.struct(
            F.lit(feed_a).alias("source_a"),
            F.lit(feed_b).alias("source_b"),
            F.count_if(is_shared).alias("shared_calls"),
            *[
                F.count_if(is_shared & is_distinct_from(a[field], b[field])).alias(name)
                for name, field in CONFLICTS.items()
            ],
        )

    pairs = pivoted.agg(
        F.array(*[build_pair_counts(*pair) for pair in combinations(feeds, 2)]).alias(
            "pairs"
        )
    )
    return pairs.select(F.inline("pairs")).filter(F.col("shared_calls") > 0)


def _overlap_by_pattern(versions: DataFrame) -> DataFrame:
    """Group calls by their pattern of feed coverage and field agreement, then explode only the distinct patterns."""
    per_feed = latest_version(
        versions, ["call_ref", "source_system"], "load_ts", ["stg_call_raw_id"]
    )
    # Each list has one entry per feed. Prefix reasons so a null becomes a distinct value that array_position can match.
    null_safe = per_feed.withColumn(
        "reason", F.concat_ws(":", F.lit("reason"), "reason")
    ).repartition("call_ref")
    calls = null_safe.groupBy("call_ref").agg(
        F.collect_list(F.struct("source_system", *FIELDS)).alias("feeds")
    )

    def encode_agreement(feed: Column) -> Column:
        first_match_positions = [
            F.array_position(F.col("feeds")[field], feed[field]).alias(field)
            for field in FIELDS
        ]
        return F.struct(feed["source_system"].alias("source"), *first_match_positions)

    pattern = F.sort_array(F.transform("feeds", encode_agreement)).alias("pattern")
    a, b = F.col("a"), F.col("b")
    return (
        calls.groupBy(pattern)
        .agg(F.count("*").alias("calls"))
        .withColumn("a", F.explode("pattern"))
        .withColumn(
            "b",
            F.explode(F.filter("pattern", lambda feed: feed["source"] > a["source"])),
        )
        .groupBy(a["source"].alias("source_a"), b["source"].alias("source_b"))
        .agg(
            F.sum("calls").alias("shared_calls"),
            *[
                count_calls_where(a[field] != b[field]).alias(name)
                for name, field in CONFLICTS.items()
            ],
        )
    )
