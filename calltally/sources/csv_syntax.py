"""Column expressions for parsing the supported CSV dialect.

A field that starts with a double quote may contain commas, line breaks and doubled quotes. Any line break outside
quotes ends a record, and empty lines are skipped. Values are never trimmed, and empty or missing fields are null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from calltally.functions.text import null_if_empty

# Possessive quantifiers keep matching linear and free of recursion on text of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\r\n]*+'
RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def extract_records(text: Column) -> Column:
    """Split text into CSV records. The text must start outside quotes."""
    return F.regexp_extract_all(text, F.lit(RECORD), 0)


def ends_in_quotes(text: Column) -> Column:
    """Return whether text that starts outside quotes ends in an unclosed quoted field."""
    return ~text.rlike(rf"\A(?:{_CLOSED_FIELD}[,\r\n])*+{_CLOSED_FIELD}\z")


def extract_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def parse_header(header: Column) -> Column:
    """Return the column names in a header, or an empty array if the header is null or empty."""
    return F.coalesce(
        F.transform(extract_fields(null_if_empty(header)), _unquote), F.array()
    )


def header_positions(names: Column, headers: Mapping[str, str]) -> Column:
    """Return a struct mapping each column in ``headers`` to its 1-based position in ``names``, or 0 if missing."""
    return F.struct(
        *[
            F.array_position(names, header).cast("int").alias(column)
            for column, header in headers.items()
        ]
    )


def missing_headers(positions: Column, headers: Mapping[str, str]) -> Column:
    return F.array_compact(
        F.array(
            *[
                F.when(positions[column] == 0, header)
                for column, header in headers.items()
            ]
        )
    )


def extract_values(
    fields: Column, positions: Column, headers: Mapping[str, str]
) -> list[Column]:
    """Return the unquoted string value of each column in ``headers``."""
    return [
        null_if_empty(_unquote(F.get(fields, positions[column] - 1))).alias(column)
        for column in headers
    ]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
