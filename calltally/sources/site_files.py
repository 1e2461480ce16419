"""Parse nightly CSV files from many sites, each with its own column order, quoting and line endings.

Spark's CSV source applies a single header to all files in a scan. Here each file is a row of
``(file_name, site_name, csv_text)`` parsed with column expressions, so every file uses its own header.
Large files are split into chunks of records before the only shuffle, which distributes the chunks across
tasks and also deduplicates repeated deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.frames import with_column_no_pushdown
from calltally.schemas import EXPORT_HEADERS
from calltally.sources import csv_syntax

RECORDS_PER_CHUNK = 1000

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class SiteDelivery:
    """Export rows from the readable files, plus one row per distinct file with its header column ``names``."""

    rows: DataFrame
    files: DataFrame

    @property
    def unreadable_files(self) -> DataFrame:
        """Files that produce no rows because they are empty or missing a required column."""
        missing = F.array_except(F.lit(list(EXPORT_HEADERS.values())), "names")
        missing_columns = F.array_join(missing, ",").alias("missing_columns")
        return self.files.filter(F.size(missing) > 0).select(
            "file_name", "site_name", missing_columns
        )


def parse_files(files: DataFrame) -> SiteDelivery:
    """Parse a DataFrame of whole CSV files into export rows and per-file headers."""
    headers = _with_header(files).select("file_name", "site_name", "header").distinct()
    parsed_headers = headers.withColumn(
        "names", csv_syntax.parse_header(F.col("header"))
    ).drop("header")
    return SiteDelivery(export_rows(split_records(files)), parsed_headers)


def split_records(
    files: DataFrame, records_per_chunk: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Return one row per record of each distinct file, with its still-quoted ``fields`` and file metadata.

    The header has ``record_no`` 0. A file without a header produces a single row with a null ``record_no``.
    ``positions`` holds each expected column's 1-based index in the header, or 0 if it is missing.
    """
    chunk_pattern = F.lit(rf"(?:{csv_syntax.RECORD}[\r\n]*+){{1,{records_per_chunk}}}+")
    chunks = (
        _with_header(files)
        .select(
            "*",
            F.posexplode_outer(
                F.regexp_extract_all("csv_text", chunk_pattern, 0)
            ).alias("chunk_no", "chunk"),
        )
        .groupBy("file_name", "site_name", "header", "chunk_no")
        .agg(F.count("*").alias("deliveries"), F.first("chunk").alias("chunk"))
    )
    records = _with_positions(chunks).select(
        "*",
        F.posexplode_outer(csv_syntax.extract_records(F.col("chunk"))).alias(
            "offset", "record"
        ),
    )
    return records.select(
        "file_name",
        "site_name",
        "deliveries",
        "positions",
        "header_width",
        (F.col("chunk_no").cast("bigint") * records_per_chunk + F.col("offset")).alias(
            "record_no"
        ),
        csv_syntax.extract_fields(F.col("record")).alias("fields"),
    )


def export_rows(records: DataFrame) -> DataFrame:
    """Return records from files with every expected column, as untrimmed strings. Empty or absent fields are null."""
    readable_records = records.filter(
        (F.col("record_no") > 0) & (F.size(_missing_headers()) == 0)
    )
    values = csv_syntax.extract_values(
        F.col("fields"), F.col("positions"), EXPORT_HEADERS
    )
    return readable_records.select("file_name", "site_name", "record_no", *values)


def file_layouts(records: DataFrame) -> DataFrame:
    """Return one row per file, summarizing how its header and records differ from the expected layout."""
    is_data = F.col("record_no") > 0
    header_width = F.col("header_width")
    file_stats = records.groupBy(
        "file_name", "site_name", "deliveries", "positions", "header_width"
    ).agg(
        F.count_if(is_data).alias("record_count"),
        F.count_if(is_data & (F.size("fields") < header_width)).alias("short_records"),
        F.count_if(is_data & (F.size("fields") > header_width)).alias("long_records"),
    )
    missing = _missing_headers()
    status = (
        F.when(header_width == 0, "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .when(F.col("record_count") == 0, "no_records")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_name",
        "site_name",
        "deliveries",
        status.alias("status"),
        F.array_join(missing, ",").alias("missing_columns"),
        (header_width - len(EXPORT_HEADERS) + F.size(missing)).alias("extra_columns"),
        "record_count",
        "short_records",
        "long_records",
    )


def _with_header(files: DataFrame) -> DataFrame:
    text = F.col("csv_text")
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return with_column_no_pushdown(
        files.withColumn("csv_text", without_bom),
        "header",
        F.regexp_extract(text, csv_syntax.RECORD, 0),
    )


def _with_positions(df: DataFrame) -> DataFrame:
    parsed_df = df.withColumn(
        "names", csv_syntax.parse_header(F.col("header"))
    ).withColumn("header_width", F.size("names"))
    return with_column_no_pushdown(
        parsed_df,
        "positions",
        csv_syntax.header_positions(F.col("names"), EXPORT_HEADERS),
    )


def _missing_headers() -> Column:
    return csv_syntax.missing_headers(F.col("positions"), EXPORT_HEADERS)
