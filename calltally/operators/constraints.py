"""Table constraints validated with queries, since Parquet enforces none. Nulls violate only :class:`NotNull`."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.frames import union_all


@dataclass(frozen=True)
class NotNull:
    """Require all of the given columns to be non-null."""

    columns: Sequence[str]
    name: str = "not_null"

    def broken(self) -> Column:
        return reduce(operator.or_, [F.col(column).isNull() for column in self.columns])


@dataclass(frozen=True)
class MaxLength:
    """Limit each string column to a maximum length, measured in code points."""

    widths: Mapping[str, int]
    name: str = "max_length"

    def broken(self) -> Column:
        return reduce(
            operator.or_,
            [F.length(column) > width for column, width in self.widths.items()],
        )


@dataclass(frozen=True)
class Check:
    """Require every row to satisfy a SQL condition."""

    name: str
    condition: str

    def broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class PrimaryKey:
    """Require unique keys. Each row after the first for a key counts as one violation."""

    column: str
    name: str = "primary_key"

    def offenders(
        self, key_counts: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        return key_counts.withColumn("count", F.col("count") - 1)


@dataclass(frozen=True)
class ForeignKey:
    """Require every value to exist in the parent table's column of the same name."""

    column: str
    parent: str
    name: str = "foreign_key"

    def offenders(
        self, key_counts: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        return key_counts.join(
            tables[self.parent].select(self.column).distinct(), self.column, "left_anti"
        )


RowConstraint = NotNull | MaxLength | Check
KeyConstraint = PrimaryKey | ForeignKey
Constraint = RowConstraint | KeyConstraint


def count_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Sequence[Constraint]]
) -> DataFrame:
    """Return the ``violation_count`` for each ``table_name`` and ``constraint_name``, including zero counts.

    A table's row constraints share one scan. Key constraints use per-key counts, so a hot key reduces to one row.
    """
    reports = []
    for table_name, rules in constraints.items():
        df = tables[table_name]
        row_violations = {
            rule.name: F.count_if(rule.broken())
            for rule in rules
            if isinstance(rule, RowConstraint)
        }
        if row_violations:
            reports.append(build_violation_report(df, table_name, row_violations))
        for rule in rules:
            if isinstance(rule, KeyConstraint):
                key_counts = (
                    df.filter(F.col(rule.column).isNotNull())
                    .groupBy(rule.column)
                    .count()
                )
                total = F.coalesce(F.sum("count"), F.lit(0))
                reports.append(
                    build_violation_report(
                        rule.offenders(key_counts, tables),
                        table_name,
                        {rule.name: total},
                    )
                )
    return union_all(reports)


def build_violation_report(
    df: DataFrame, table_name: str, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per named aggregate, with the same schema as :func:`count_violations`."""
    wide_df = df.agg(
        F.lit(table_name).alias("table_name"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    return wide_df.unpivot(
        "table_name", list(count_exprs), "constraint_name", "violation_count"
    )
