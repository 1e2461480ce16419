"""Benchmark decontamination using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles at known offsets. A document span that matches enough of
them must contain at least one of the rarest few, known as the window's prefix (Chaudhuri, Ganti and Kaushik,
ICDE 2006). The join therefore uses only prefix tokens, and only candidates within document bounds are verified.
Windows shared by many items, such as common instructions, are deduplicated before the join and verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from calltally.frames import with_column_no_pushdown
from calltally.llm.expressions import SPANS_TYPE, total_span_length, merge_spans, span
from calltally.llm.rarity import RarityOrder, compute_rarity_order
from calltally.llm.steps import select_texts_with_id, stored, materialize_narrow
from calltally.llm.words import ALPHANUMERIC, TokenizedTexts, iter_chunks

# The prefilter bitmap is capped at 32 MiB. A denser bitmap passes more false positives to the join.
PREFILTER_BITS_PER_TOKEN = 2**12
MAX_SCREEN_BITS = 2**28

_PREFIX_SCHEMA = pa.schema(
    {"item_id": pa.string(), "item_words": pa.binary()}
    | dict.fromkeys(["token", "width", "offset", "length", "needed"], pa.int64())
)
_PROBE_TYPE = pa.struct(
    dict.fromkeys(["token", "position", "lead"], pa.int64()) | {"context": pa.binary()}
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "probes": pa.list_(_PROBE_TYPE)}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    shingle: int = 4,
    containment: float = 1.0,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Find the word spans in each document that match a window of a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. It matches a span of equal length that has
    at least a ``containment`` fraction of its ``shingle``-word shingles at the same offsets; 1 means an exact match.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions, end
    exclusive), ``item_ids`` (sorted strings) and ``contaminated``, which is true when at least one word matches
    and the fraction of matched words is at least ``min_hit_share``.

    Null or empty texts have no words and never match. Documents with a null ID are dropped; items with a null ID
    can match but are not listed. Duplicate rows count once, and items with identical windows are all listed.
    Different texts with the same ID are treated as one document, with the maximum length and the union of their matches.
    Texts are never truncated. An empty benchmark produces no matches. Other columns are ignored.
    """
    if not (0 < containment <= 1 and 1 <= shingle <= window):
        raise ValueError("Need 0 < containment <= 1 and 1 <= shingle <= window.")
    texts = select_texts_with_id(docs)
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    order = compute_rarity_order(texts, ALPHANUMERIC, shingle)
    extract_fn = partial(
        _extract_prefixes,
        order=order,
        window=window,
        shingle=shingle,
        containment=Fraction(str(containment)),
    )
    prefixes, item_sets = _deduplicate_prefixes(
        materialize_narrow(
            items.mapInArrow(extract_fn, from_arrow_schema(_PREFIX_SCHEMA)).distinct()
        )
    )
    scan_fn = partial(
        _scan_documents,
        screen=_BitmapPrefilter.of(prefixes),
        window=window,
        shingle=shingle,
    )
    scanned_docs = stored(texts.mapInArrow(scan_fn, from_arrow_schema(_SCAN_SCHEMA)))

    hits = _hits(_find_occurrences(scanned_docs, prefixes), item_sets)
    doc_lengths = scanned_docs.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    hit_spans = F.coalesce("hit_spans", F.array().cast(SPANS_TYPE))
    n_hit = F.col("n_hit")
    threshold = Fraction(str(min_hit_share))
    return (
        doc_lengths.join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            total_span_length(hit_spans).alias("n_hit"),
            hit_spans.alias("hit_spans"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0)
            & (n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator),
        )
    )


def _deduplicate_prefixes(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct window prefixes, each with an ``item_set`` key, and a mapping from those keys to item IDs.

    The key combines the minimum item ID with a hash of all IDs, which avoids collecting the whole set in one place.
    """
    prefix_cols = prefixes.drop("item_id").columns
    item_set_key = F.struct(
        F.min("item_id").alias("least"),
        F.bit_xor(F.xxhash64("item_id")).alias("digest"),
    )
    deduplicated = materialize_narrow(
        prefixes.groupBy(*prefix_cols).agg(item_set_key.alias("item_set"))
    )
    return deduplicated, materialize_narrow(
        prefixes.join(deduplicated, prefix_cols)
        .select("item_set", "item_id")
        .distinct()
    )


def _hits(occurrences: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Aggregate ``hit_spans`` and ``item_ids`` per matched document, joining each item set once per document."""
    merged_spans = merge_spans(F.collect_set("span"))
    item_set_keys = F.collect_set("item_set")
    hits = materialize_narrow(
        occurrences.groupBy("doc_id").agg(
            merged_spans.alias("hit_spans"), item_set_keys.alias("item_sets")
        )
    )
    matched_items = (
        hits.select("doc_id", F.explode("item_sets").alias("item_set"))
        .join(item_sets, "item_set")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return hits.drop("item_sets").join(matched_items, "doc_id")


def _find_occurrences(scanned_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix tokens, drop windows that exceed the document bounds, and verify the rest word by word."""
    length = F.col("length")
    width = F.col("width")
    start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidates = (
        scanned_docs.select("doc_id", "n_words", F.inline("probes"))
        .join(prefixes, "token")
        .where(long_enough & in_bounds)
    )
    context_words, item_words = (
        F.split(F.col(col_name).cast("string"), " +")
        for col_name in ("context", "item_words")
    )
    candidate_words = F.slice(
        context_words,
        (F.col("lead") - F.col("offset") + 1).cast("int"),
        length.cast("int"),
    )
    compared = with_column_no_pushdown(
        candidates,
        "agrees",
        F.zip_with(
            candidate_words, item_words, lambda actual, expected: actual == expected
        ),
    )
    matching_shingles = F.filter(
        F.sequence(F.lit(1), (length - width + 1).cast("int")),
        lambda shingle_start: F.array_min(
            F.slice("agrees", shingle_start, width.cast("int"))
        ),
    )
    verified = compared.where(F.size(matching_shingles) >= F.col("needed"))
    return verified.select(
        "doc_id", "item_set", span(start, start + length).alias("span")
    )


@dataclass(frozen=True)
class _BitmapPrefilter:
    """Broadcast bitmap that filters out non-prefix shingles before the shuffle, with no false negatives."""

    bitmap: Broadcast
    widths: list[int]

    @classmethod
    def of(cls, prefixes: DataFrame) -> _BitmapPrefilter:
        n_tokens, widths = prefixes.agg(
            F.count_distinct("token"), F.collect_set("width")
        ).first()
        n_bits = min(
            2 ** (PREFILTER_BITS_PER_TOKEN * max(n_tokens, 1)).bit_length(),
            MAX_SCREEN_BITS,
        )
        bit_positions = prefixes.select(
            F.col("token").bitwiseAND(n_bits - 1).alias("bit")
        )
        bits_by_slot = bit_positions.groupBy(F.shiftright("bit", 6).alias("slot"))
        slot_masks = bits_by_slot.agg(
            F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS marks")
        ).toArrow()
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[slot_masks["slot"].to_numpy()] = slot_masks["marks"].to_numpy()
        return cls(prefixes.sparkSession.sparkContext.broadcast(bitmap), widths)

    def passes(self, tokens: np.ndarray) -> np.ndarray:
        bitmap = self.bitmap.value
        return (bitmap[(tokens >> 6) & (len(bitmap) - 1)] >> (tokens & 63)) & 1 == 1


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch],
    order: RarityOrder,
    window: int,
    shingle: int,
    containment: Fraction,
) -> Iterator[pa.RecordBatch]:
    """Yield the prefix of each item window: enough of its rarest shingles that any match must contain one."""
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(chunk, ALPHANUMERIC)
        hashes, bounds = words.shingles(shingle)
        rarity_keys = order.tokens(hashes)
        for item_idx in np.flatnonzero(words.counts):
            length = min(int(words.counts[item_idx]), window)
            width = min(length, shingle)
            n_shingles = length - width + 1
            min_matches = math.ceil(containment * n_shingles)
            windows = sliding_window_view(
                rarity_keys[bounds[item_idx] : bounds[item_idx + 1]], n_shingles
            )
            offsets = np.argsort(windows, axis=1, kind="stable")[
                :, : n_shingles - min_matches + 1
            ]
            starts, offsets = (
                np.repeat(np.arange(len(windows)), offsets.shape[1]),
                offsets.ravel(),
            )
            item_fields = {
                "item_id": chunk["item_id"][item_idx].as_py(),
                "width": width,
                "length": length,
                "needed": min_matches,
            }
            prefix_columns = {
                "item_words": [
                    words.passage(start, start + length)
                    for start in words.bounds[item_idx] + starts
                ],
                "token": hashes[bounds[item_idx] + starts + offsets].view(np.int64),
                "offset": offsets,
            }
            item_columns = {
                name: [value] * len(starts) for name, value in item_fields.items()
            }
            yield pa.record_batch(prefix_columns | item_columns, schema=_PREFIX_SCHEMA)


def _scan_documents(
    batches: Iterator[pa.RecordBatch],
    screen: _BitmapPrefilter,
    window: int,
    shingle: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count and the shingles that pass the prefilter, with context for verification."""
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(chunk, ALPHANUMERIC)
        probes = [[] for _ in range(len(chunk))]
        for width in screen.widths:
            starts, hashes = words.ngrams(width)
            tokens = hashes.view(np.int64)
            candidate_mask = screen.passes(tokens)
            context_radius = window - width if width == shingle else 0
            for start, token in zip(starts[candidate_mask], tokens[candidate_mask]):
                doc_idx = words.owners[start]
                position = words.positions[start]
                n_preceding = min(position, context_radius)
                context = words.passage(
                    start - n_preceding,
                    min(start + width + context_radius, words.bounds[doc_idx + 1]),
                )
                probes[doc_idx].append((token, position, n_preceding, context))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_words": words.counts, "probes": probes},
            schema=_SCAN_SCHEMA,
        )
