"""Calendar expressions independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(day) + 1).cast("tinyint")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))


def year_month(day: Column) -> Column:
    """Format a date as a sortable ``yyyy-MM`` string."""
    return F.substring(day.cast("string"), 1, 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between two ``timestamp_ntz`` values; ``timestampdiff`` would shift times in a DST gap."""
    return (end - start).cast("bigint")


# Date dimension attributes, each derived from a date column.
CALENDAR_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": lambda day: day,
    "day_of_week": day_of_week,
    "day_name": lambda day: F.date_format(day, "EEEE"),
    "is_weekday": lambda day: day_of_week(day) <= 5,
    "week_start": week_start,
    "iso_week": lambda day: F.weekofyear(day).cast("tinyint"),
    "month_num": lambda day: F.month(day).cast("tinyint"),
    "month_name": lambda day: F.date_format(day, "MMMM"),
    "year_num": lambda day: F.year(day).cast("smallint"),
    "year_month": year_month,
}


def calendar_columns(day: str, *names: str) -> dict[str, Column]:
    """Return the requested calendar attributes of a date column as a mapping for ``withColumns``."""
    return {name: CALENDAR_ATTRIBUTES[name](F.col(day)) for name in names}
