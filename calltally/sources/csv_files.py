"""Read a delivery's CSV inputs by header name and write results with Spark's CSV writer."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calltally.errors import InputLayoutError, MissingColumnsError
from calltally.functions.text import parse_integer
from calltally.schemas import (
    EXPORT_HEADERS,
    EXTRACT_COLUMNS,
    EXTRACT_SCHEMA,
    FEEDS,
    MANAGER_HEADERS,
    ORG_CHART_HEADERS,
)
from calltally.sources.csv_records import CsvRecords, split_csv_records, scan_lines
from calltally.sources.feeds import Delivery
from calltally.storage.files import Location

# Options that make Spark's CSV reader and writer follow the ``csv_syntax`` dialect.
DIALECT = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_inputs(
    spark: SparkSession, headers_by_path: Mapping[str, Mapping[str, str]]
) -> list[DataFrame]:
    """Read each file or directory as string columns, matching columns to headers by name.

    Files may differ in column order, quoting and line endings. ``line_no`` increases in read order: by file name, then
    by position. Raises ``MissingColumnsError`` if a file's header lacks a column or no file in an input has a header.
    """
    records = _read_validated_records(spark, headers_by_path)
    return [
        _select_input_rows(records, path, headers)
        for path, headers in headers_by_path.items()
    ]


def _read_validated_records(
    spark: SparkSession, headers_by_path: Mapping[str, Mapping[str, str]]
) -> CsvRecords:
    records = split_csv_records(
        {path: scan_lines(spark, path) for path in headers_by_path}
    )
    required_headers = F.coalesce(
        *[
            F.when(F.col("input") == path, F.lit(list(input_headers.values())))
            for path, input_headers in headers_by_path.items()
        ]
    )
    missing_headers = F.array_except(required_headers, "names")
    first_error = F.min(
        F.when(F.size(missing_headers) > 0, F.struct("path", missing_headers))
    )
    errors_by_input = dict(
        records.headers().groupBy("input").agg(first_error).collect()
    )
    for path, headers in headers_by_path.items():
        if error := errors_by_input.get(path, (path, list(headers.values()))):
            raise MissingColumnsError(*error)
    return records


def _select_input_rows(
    records: CsvRecords, path: str, headers: Mapping[str, str]
) -> DataFrame:
    return records.rows([path], headers).select("line_no", *headers)


def read_csv(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """Read a single CSV input. See :func:`read_inputs`."""
    return read_inputs(spark, {path: headers})[0]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read one call feed with every field as a string."""
    return read_csv(spark, path, EXPORT_HEADERS)


def read_org_chart(spark: SparkSession, path: str) -> DataFrame:
    """Read an org chart export. Agent numbers that cannot be parsed become null."""
    return _with_agent_numbers(read_csv(spark, path, ORG_CHART_HEADERS))


def _with_agent_numbers(org_chart_df: DataFrame) -> DataFrame:
    return org_chart_df.withColumn(
        "agent_num", parse_integer(F.col("agent_num"), "bigint")
    )


def find_input(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return the path of the single file or subdirectory matching ``[PREFIX_]NAME[_calls][.csv]``."""
    pattern = re.compile(rf"([^._].*_)?{re.escape(name)}(_calls)?(\.csv)?")
    matches = [
        child
        for child in Location(spark, input_dir).children()
        if pattern.fullmatch(child)
    ]
    if len(matches) != 1:
        raise InputLayoutError(
            f"Expected one input for {name} in {input_dir}, found {matches or 'none'}"
        )
    return f"{input_dir}/{matches[0]}"


def read_exports(
    spark: SparkSession, input_dir: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Read the named call feeds into one DataFrame, tagged with ``source`` and ``feed_no`` (the index in ``feeds``)."""
    paths = _find_inputs(spark, input_dir, feeds)
    return _parse_feeds(
        _read_validated_records(spark, dict.fromkeys(paths, EXPORT_HEADERS)),
        feeds,
        paths,
    )


def read_delivery(
    spark: SparkSession, input_dir: str, feeds: Sequence[str] = FEEDS
) -> Delivery:
    """Read the call feeds, ``org_chart`` and ``manager_reference`` from a directory."""
    *feed_paths, org_chart_path, managers_path = _find_inputs(
        spark, input_dir, [*feeds, "org_chart", "manager_reference"]
    )
    reference_headers = {
        org_chart_path: ORG_CHART_HEADERS,
        managers_path: MANAGER_HEADERS,
    }
    records = _read_validated_records(
        spark, dict.fromkeys(feed_paths, EXPORT_HEADERS) | reference_headers
    )
    return Delivery(
        feeds,
        _parse_feeds(records, feeds, feed_paths),
        _with_agent_numbers(
            _select_input_rows(records, org_chart_path, ORG_CHART_HEADERS)
        ),
        _select_input_rows(records, managers_path, MANAGER_HEADERS),
    )


def _find_inputs(
    spark: SparkSession, input_dir: str, names: Sequence[str]
) -> list[str]:
    paths = [find_input(spark, input_dir, name) for name in names]
    if len(set(paths)) < len(paths):
        raise InputLayoutError(
            f"Some of {', '.join(names)} name the same input in {input_dir}"
        )
    return paths


def _parse_feeds(
    records: CsvRecords, feeds: Sequence[str], paths: list[str]
) -> DataFrame:
    """Parse all feeds with a single scan and join, which is possible because they share a schema."""
    feed_no = (F.array_position(F.lit(paths), F.col("input")) - 1).cast("int")
    source_columns = F.lit(list(feeds))[feed_no].alias("source"), feed_no.alias(
        "feed_no"
    )
    return records.rows(paths, EXPORT_HEADERS).select(
        *source_columns, "line_no", *EXPORT_HEADERS
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting the directory. Nulls and empty strings both become empty fields."""
    df.write.csv(path, mode="overwrite", emptyValue="", **DIALECT)


def write_extract(calls_df: DataFrame, path: str) -> None:
    """Write the clean extract, with timestamps as ``yyyy-MM-dd HH:mm:ss`` and ``resolved`` as ``True`` or ``False``."""
    string_df = calls_df.select(
        *[F.col(column).cast("string") for column in EXTRACT_COLUMNS]
    )
    write_csv(string_df.withColumn("resolved", F.initcap("resolved")), path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean extract and cast it to the extract schema.

    The files share a schema and each fits in one task, so Spark's built-in CSV reader is sufficient.
    """
    string_schema = ", ".join(f"{column} string" for column in EXTRACT_COLUMNS)
    string_df = spark.read.csv(path, schema=string_schema, multiLine=True, **DIALECT)
    return string_df.select(
        *[
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(EXTRACT_SCHEMA)
        ]
    )


def write_managers(managers_df: DataFrame, path: str) -> None:
    """Write the manager reference data with its original CSV headers."""
    write_csv(
        managers_df.select(
            *[F.col(column).alias(header) for column, header in MANAGER_HEADERS.items()]
        ),
        path,
    )
