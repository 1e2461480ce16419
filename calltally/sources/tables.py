"""Input tables stored as ``NAME.parquet`` files or folders, read in batch or as streams with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from calltally.schemas import (
    DIM_MANAGER,
    EXPORT_SCHEMA,
    FEEDS,
    ORG_CHART_SCHEMA,
    VERSION_SCHEMA,
)
from calltally.sources.feeds import Delivery, stack_feeds

INPUT_SCHEMAS = {
    "stg_call_raw": VERSION_SCHEMA,
    **{f"export_{feed}": EXPORT_SCHEMA for feed in FEEDS},
    "site_export_files": "file_name string, site_name string, csv_text string",
    "org_chart": ORG_CHART_SCHEMA,
    "org_chart_refresh": ORG_CHART_SCHEMA,
    "manager_reference": DIM_MANAGER.columns,
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in a folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))

    def staging(self) -> DataFrame:
        """Read all typed call versions ingested so far."""
        return self.read("stg_call_raw")

    def org_chart(self) -> DataFrame:
        return self.read("org_chart")

    def managers(self) -> DataFrame:
        return self.read("manager_reference")

    def site_files(self) -> DataFrame:
        """Read one row per site file delivery, including the file's full text."""
        return self.read("site_export_files")

    def exports(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Union the raw string rows of the given feeds in read order."""
        return stack_feeds(self._feeds(feeds))

    def delivery(self) -> Delivery:
        return Delivery(FEEDS, self.exports(), self.org_chart(), self.managers())

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream a table's files as they arrive. By default, each micro-batch reads all available files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # By default, Spark skips files modified more than a week before the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A plain streaming path must be a folder, whereas a glob can also match a single file.
        return reader.parquet(self._path("{" + name + "}"))

    def staging_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream typed call versions from the staging table."""
        return self.stream("stg_call_raw", max_files_per_trigger)

    def export_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the raw string rows of all feeds."""
        return stack_feeds(
            {
                feed: self.stream(f"export_{feed}", max_files_per_trigger)
                for feed in FEEDS
            }
        )

    def _feeds(self, feeds: Sequence[str]) -> dict[str, DataFrame]:
        return {feed: self.read(f"export_{feed}") for feed in feeds}

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
