"""Raw inputs for a single run, independent of the source format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.frames import create_literal_df, union_all


def stack_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds, tagging each row with its ``source``. Read order is defined by ``feed_no``, then ``line_no``."""
    return union_all(
        feed_df.select(
            F.lit(name).alias("source"), F.lit(feed_no).alias("feed_no"), "*"
        )
        for feed_no, (name, feed_df) in enumerate(feeds.items())
    )


@dataclass(frozen=True)
class Delivery:
    """Call feed names and the union of their raw string rows, plus the org chart and manager reference data."""

    feeds: Sequence[str]
    exports: DataFrame
    org_chart: DataFrame
    managers: DataFrame

    def row_counts(self) -> DataFrame:
        """Return each input's row count before cleaning, including 0 for empty inputs."""
        reference_dfs = {
            "org_chart": self.org_chart,
            "manager_reference": self.managers,
        }
        tagged_dfs = [
            df.select(F.lit(name).alias("source")) for name, df in reference_dfs.items()
        ]
        unit_counts_df = union_all(
            [self.exports.select("source"), *tagged_dfs]
        ).withColumn("rows", F.lit(1))
        zero_counts_df = create_literal_df(
            unit_counts_df.sparkSession,
            [(name, 0) for name in (*self.feeds, *reference_dfs)],
            unit_counts_df.schema,
        )
        return (
            unit_counts_df.union(zero_counts_df)
            .groupBy("source")
            .agg(F.sum("rows").alias("row_count"))
        )
