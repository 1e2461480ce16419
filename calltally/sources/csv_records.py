"""Split any number of CSV files of any size into records, using multiple tasks per file.

Whether a line starts inside quotes depends on all preceding lines. However, each line can only preserve, toggle or
reset the quote state, and the same holds for a chunk of lines. A prefix scan over the chunks' state transitions
therefore identifies the chunks that start mid-record. These are merged into the preceding chunk, and the merged
chunks can be parsed independently (Ge et al., SIGMOD 2019).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from calltally.frames import with_column_no_pushdown, union_all
from calltally.operators.skew import required_task_count
from calltally.sources import csv_syntax
from calltally.storage.scratch import materialize_as_parquet

# Fractional so that chunk boundaries do not repeatedly fall mid-record when records span a fixed number of lines.
LINES_PER_CHUNK = 16384.618
URI_PREFIX = "^[^/]*:(//[^/]*)?"

_CHUNK_KEYS = ["input", "path", "split", "chunk"]
# Records are partitioned by input. An input name may be a long path, so its hash is used as the partition value.
_PARTITION_COLUMN = "input_hash"


@dataclass(frozen=True)
class CsvRecords:
    """Unparsed records from named inputs, plus the file header and record offsets of each merged chunk."""

    _records: DataFrame
    _pieces: DataFrame

    def headers(self) -> DataFrame:
        """Return the ``input``, ``path`` and column ``names`` of each file that has a header."""
        return self._pieces.filter(F.col("before_in_file") == 0).select(
            "input", "path", "names"
        )

    def rows(self, inputs: Sequence[str], headers: Mapping[str, str]) -> DataFrame:
        """Parse the given inputs in one scan, resolving columns against each file's own header.

        Files missing a required header are skipped. ``record_no`` starts at 1 in each ``path``. ``line_no`` increases
        within each ``input``, ordered by path and position.
        """
        chunks_df = with_column_no_pushdown(
            self._pieces,
            "positions",
            csv_syntax.header_positions(F.col("names"), headers),
        )
        valid_chunks_df = chunks_df.filter(
            F.size(csv_syntax.missing_headers(F.col("positions"), headers)) == 0
        )
        pruned_df = self._records.filter(
            F.col(_PARTITION_COLUMN).isin(*[F.xxhash64(F.lit(name)) for name in inputs])
        )
        records_df = pruned_df.join(valid_chunks_df, _CHUNK_KEYS).filter(
            F.col("input").isin(*inputs)
        )
        numbered_df = records_df.select(
            "input",
            "path",
            (F.col("before_in_file") + F.col("offset")).alias("record_no"),
            (F.col("before_in_input") + F.col("offset")).alias("line_no"),
            "positions",
            csv_syntax.extract_fields(F.col("record")).alias("fields"),
        )
        value_columns = csv_syntax.extract_values(
            F.col("fields"), F.col("positions"), headers
        )
        return numbered_df.filter(F.col("record_no") > 0).select(
            "input", "path", "record_no", "line_no", *value_columns
        )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory tree, dropping byte-order marks and preserving carriage returns."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def uri_to_path(uri: Column) -> Column:
    """Return the percent-decoded path of a file URI."""
    return F.url_decode(
        F.replace(F.regexp_replace(uri, URI_PREFIX, ""), F.lit("+"), F.lit("%2B"))
    )


def split_csv_records(inputs: Mapping[str, DataFrame]) -> CsvRecords:
    """Split the :func:`scan_lines` output of several inputs into records.

    The text is shuffled once. Records are partitioned by input, so later reads of one input skip the others' files.
    """
    lines_df = materialize_as_parquet(
        _with_quote_states(
            union_all(
                _with_line_locations(text_df, name) for name, text_df in inputs.items()
            )
        )
    )
    rechunked_df = (
        lines_df.join(
            materialize_as_parquet(_find_continuation_chunks(lines_df)),
            _CHUNK_KEYS,
            "left",
        )
        .withColumns(
            {
                "home": F.coalesce("home", F.struct("split", "chunk")),
                "line": F.struct("split", "row", "text"),
            }
        )
        .select("input", "path", "home.split", "home.chunk", "line")
    )
    # Limit the data per task: each task buffers all the lines it collects and sorts all the records it writes.
    if num_partitions := required_task_count(lines_df):
        rechunked_df = rechunked_df.repartition(num_partitions, *_CHUNK_KEYS)
    sorted_lines = F.sort_array(F.collect_list("line"))["text"]
    records_df = materialize_as_parquet(
        rechunked_df.groupBy(*_CHUNK_KEYS)
        .agg(
            csv_syntax.extract_records(F.array_join(sorted_lines, "\n")).alias(
                "records"
            )
        )
        .withColumns(
            {
                "path": uri_to_path(F.col("path")),
                "piece_size": F.size("records"),
                _PARTITION_COLUMN: F.xxhash64("input"),
            }
        )
        .select(
            *_CHUNK_KEYS,
            "piece_size",
            F.posexplode("records").alias("offset", "record"),
            _PARTITION_COLUMN,
        ),
        partition=_PARTITION_COLUMN if len(inputs) > 1 else None,
    )

    def count_preceding_records(window: WindowSpec) -> Column:
        return F.sum("piece_size").over(window) - F.col("piece_size")

    # These windows process one row per merged chunk, so even a 1 TB file contributes fewer than a million rows.
    input_window = Window.partitionBy("input").orderBy("path", "split", "chunk")
    file_window = Window.partitionBy("input", "path").orderBy("split", "chunk")
    chunks_df = records_df.filter(F.col("offset") == 0).select(
        *_CHUNK_KEYS,
        count_preceding_records(input_window).alias("before_in_input"),
        count_preceding_records(file_window).alias("before_in_file"),
        F.first("record").over(file_window).alias("header"),
    )
    return CsvRecords(
        records_df,
        materialize_as_parquet(
            chunks_df.withColumn(
                "names", csv_syntax.parse_header(F.col("header"))
            ).drop("header")
        ),
    )


def _with_line_locations(text_df: DataFrame, name: str) -> DataFrame:
    """Tag each line with its input name, file path, split offset, row ID and chunk."""
    return text_df.select(
        F.lit(name).alias("input"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    ).withColumn("chunk", F.floor(F.col("row") / LINES_PER_CHUNK))


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's ending quote state (1 for inside quotes) for both possible starting states."""
    text = F.col("text")

    def compute_end_state(prefix: str, start_state: int) -> Column:
        in_quotes = csv_syntax.ends_in_quotes(F.concat(F.lit(prefix), text))
        return F.when(text.contains('"'), in_quotes.cast("int")).otherwise(start_state)

    return lines_df.withColumns(
        {
            "from_outside": compute_end_state("", 0),
            "from_inside": compute_end_state('"', 1),
        }
    )


def _find_continuation_chunks(lines_df: DataFrame) -> DataFrame:
    """Find chunks that start inside quotes. ``home`` is the nearest preceding chunk that starts outside quotes."""
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    row_id = F.col("row")
    transitions_df = lines_df.groupBy(*_CHUNK_KEYS).agg(
        F.max_by(from_outside, F.when(from_outside == from_inside, row_id)).alias(
            "sets"
        ),
        F.max(F.when(from_outside == from_inside, row_id).otherwise(-1)).alias(
            "set_at"
        ),
        F.collect_list(F.when(from_outside > from_inside, row_id)).alias("flipped_at"),
    )
    flip_count = F.col("flips")
    cumulative_flips = F.col("flips_so_far")
    file_window = Window.partitionBy("input", "path").orderBy("split", "chunk")
    last_reset_offset = F.last(
        F.col("sets") - (cumulative_flips - flip_count), ignorenulls=True
    ).over(file_window)
    starts_outside_quotes = F.col("start_state") == 0
    return (
        transitions_df.withColumn(
            "flips",
            F.size(
                F.filter(
                    "flipped_at", lambda flip_row_id: flip_row_id > F.col("set_at")
                )
            ),
        )
        .withColumn("flips_so_far", F.sum(flip_count).over(file_window))
        .withColumn(
            "end_state", (F.zeroifnull(last_reset_offset) + cumulative_flips) % 2
        )
        .withColumn("start_state", F.lag("end_state", default=0).over(file_window))
        .withColumn(
            "home",
            F.max(F.when(starts_outside_quotes, F.struct("split", "chunk"))).over(
                file_window
            ),
        )
        .filter(~starts_outside_quotes)
        .select(*_CHUNK_KEYS, "home")
    )
