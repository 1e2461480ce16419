"""Exceptions for expected job failures, caused by invalid data or requests rather than bugs."""

from __future__ import annotations


class JobError(ValueError):
    """Base class for all job errors."""


class LoadRejectedError(JobError):
    """The load was aborted because some calls have a non-positive duration."""

    def __init__(self, invalid_rows: int, checked_rows: int):
        super().__init__(
            f"Load refused: {invalid_rows} of {checked_rows} calls have no positive duration."
        )
        self.invalid_rows = invalid_rows
        self.checked_rows = checked_rows


class ConstraintViolationError(JobError):
    """A strict load was aborted by constraint violations. ``violations`` maps (table, constraint) to a row count."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        details = ", ".join(
            f"{table}.{constraint} ({n})"
            for (table, constraint), n in sorted(violations.items())
        )
        super().__init__(f"Load refused: rows break {details}.")
        self.violations = violations


class InputLayoutError(JobError):
    """An input is missing, is ambiguous or lacks a required column."""


class MissingColumnsError(InputLayoutError):
    """A CSV input is missing expected headers."""

    def __init__(self, path: str, headers: list[str]):
        super().__init__(f"{path} lacks the columns {', '.join(headers)}")
        self.headers = headers


class TableNotFoundError(JobError):
    """The table does not exist in the warehouse."""


class DuplicateKeyError(JobError):
    """A table has duplicates on its unique key, which would inflate downstream metrics."""


class DataQualityError(JobError):
    """A data quality check on the warehouse tables failed, such as reconciling reports against measures."""


class InvalidRequestError(JobError):
    """A measure or attribute is unknown, or requires a dimension missing from the model."""
