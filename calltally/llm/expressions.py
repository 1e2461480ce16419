"""Column expressions shared across operators, using only built-in Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
ASCII_WHITESPACE = r"\x20\x09-\x0D"
_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``, even in lambdas, where Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{ASCII_WHITESPACE}]+")), F.lit(0)
    ).cast("long")


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return let(
        F.struct(
            *(F.sort_array(spans[field]).alias(field) for field in ("start", "end"))
        ),
        merge,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def running_totals(values: Column) -> Column:
    """Compute the cumulative sum of an integer array, in blocks to avoid quadratic time on long arrays."""

    def prefix_sums(elements: Column, initial: Column) -> Column:
        return F.aggregate(
            elements,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        sums = F.zip_with(
            blocks,
            F.slice(prefix_sums(block_totals, F.lit(0)), 1, F.size(blocks)),
            prefix_sums,
        )
        return F.flatten(
            F.transform(sums, lambda block_sums: F.slice(block_sums, 2, _BLOCK_SIZE))
        )

    def split_into_blocks(elements: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(elements), F.lit(_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(elements, start + 1, _BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), accumulate_blocks)


def interleave_text(segments: Column, replacements: Column) -> Column:
    """Rebuild a text from the segments of ``split(text, pattern)`` and one replacement per pattern match."""
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
