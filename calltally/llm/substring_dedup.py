"""Substring deduplication using suffix automata built over reference shards.

Reference blocks hold text that is repeated later in the corpus, and are partitioned into shards of bounded size.
Query blocks are streamed through a shard's automaton to compute matching statistics, and maximal spans at or above
the threshold are removed. Fingerprints only route blocks to shards; the automata find every span.

Shards with the most frequently repeated blocks are broadcast, so boilerplate is matched without a shuffle. The
reference set grows with the corpus and cannot be broadcast in full, so each remaining automaton is built in the
task that receives its query blocks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import cache, partial
from hashlib import sha256
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from calltally.llm.block_routing import WINDOWS_PER_BLOCK, link_earlier_blocks
from calltally.llm.expressions import SPANS_TYPE, total_span_length, merge_spans, span
from calltally.llm.steps import select_texts_with_id, join_by_id, stored
from calltally.llm.suffix_automaton import SuffixAutomaton
from calltally.llm.words import LONG_WORD_BYTES, VERBATIM, TokenizedTexts, iter_chunks

# Colocate adjacent blocks so that a duplicate spanning two of them is routed to only one shard.
MAX_COLOCATED_BLOCKS = 16
# A reference block with more query blocks than this is replicated across shards to spread the load.
VISITORS_PER_COPY = 1024
ROWS_PER_BATCH = 2048

# The join key for spans includes the text hash because different texts may share an ID.
_TEXT_KEY = ["doc_id", "text_hash"]
_POSITION_FIELDS = dict.fromkeys([*_TEXT_KEY, "start"], pa.int64())
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "visiting": pa.bool_(),
        **_POSITION_FIELDS,
        "text": pa.binary(),
    }
)
_SPAN_SCHEMA = pa.schema({**_POSITION_FIELDS, "end": pa.int64()})


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_blocks: int = 256,
    broadcast_shards: int = 4,
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that has an occurrence starting earlier in the corpus.

    Words are split on ASCII whitespace and compared verbatim. Corpus order is by document ID, then word position.
    Spans are matched against the original input and may overlap their earlier occurrence. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets, end exclusive) and
    ``text``, with those words and their trailing whitespace removed.

    The broadcast is limited to ``broadcast_shards`` shards of ``shard_blocks`` blocks, about 150,000 words by default.
    Neither setting affects the result. Only a 64-bit fingerprint collision can cause a missed duplicate; there are
    no false positives.

    Null text is treated and returned as empty. Rows with a null ID are dropped. Duplicate rows count as one document
    and are not deduplicated against each other. For identical texts with different IDs, the smallest ID keeps its
    words. Different texts with the same ID each have only their own duplicate spans removed, and spans shared only
    between them may remain. Texts are never truncated. Empty input returns no rows, and other columns are ignored.
    """
    if min(min_words, shard_blocks, broadcast_shards) < 1:
        raise ValueError(
            "min_words, shard_blocks and broadcast_shards must be at least 1."
        )
    texts = select_texts_with_id(docs)
    routes = _route_to_shards(
        stored(link_earlier_blocks(texts, min_words)), shard_blocks, broadcast_shards
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    split_blocks = partial(_split_into_blocks, min_words=min_words)
    blocks = stored(
        join_by_id(texts, routes).mapInArrow(
            split_blocks, from_arrow_schema(_BLOCK_SCHEMA)
        )
    )

    is_broadcast = F.col("shard") < 0
    is_query = F.col("visiting")
    automata_df = _partition_by_shard(
        blocks.where(is_broadcast & ~is_query)
    ).mapInArrow(_build_automata, "shard long, automaton binary")
    automata = docs.sparkSession.sparkContext.broadcast(
        {shard: bytes(data) for shard, data in automata_df.collect()}
    )
    match_broadcast = partial(
        _match_broadcast_shards, automata=automata, min_words=min_words
    )
    match_partitioned = partial(_match_partitioned_shards, min_words=min_words)
    matches = (
        blocks.where(is_broadcast & is_query)
        .mapInArrow(match_broadcast, from_arrow_schema(_SPAN_SCHEMA))
        .unionByName(
            _partition_by_shard(blocks.where(~is_broadcast)).mapInArrow(
                match_partitioned, from_arrow_schema(_SPAN_SCHEMA)
            )
        )
    )
    spans = merge_spans(F.collect_set(span(F.col("start"), F.col("end"))))
    removals = stored(matches.groupBy(*_TEXT_KEY).agg(spans.alias("removed_spans")))
    annotated = texts.join(removals.hint("shuffle_hash"), _TEXT_KEY, "left")
    annotated = annotated.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    )
    return annotated.mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, removed_spans {SPANS_TYPE}, text binary",
    ).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        "removed_spans",
        F.col("text").cast("string"),
    )


def _route_to_shards(
    links: DataFrame, shard_blocks: int, broadcast_shards: int
) -> DataFrame:
    """Assign each document's reference and query blocks to shards. Broadcast shards have negative IDs."""
    ref_key = ["ref_id", "ref_block"]
    references = stored(links.groupBy(*ref_key).agg(F.count("*").alias("visitors")))
    n_replicas = F.ceil(F.col("visitors") / VISITORS_PER_COPY)
    n_shards = math.ceil(
        (references.agg(F.sum(n_replicas)).first()[0] or 1) / shard_blocks
    )
    hot_references = references.orderBy(F.desc("visitors"), *ref_key).limit(
        broadcast_shards * shard_blocks
    )

    colocation_key = F.xxhash64(
        "ref_id", F.floor(F.col("ref_block") / MAX_COLOCATED_BLOCKS)
    )
    salt = F.pmod(F.xxhash64("doc_id", "block"), n_replicas)
    shard = F.when(
        F.col("popular"), -1 - F.pmod(colocation_key, F.lit(broadcast_shards))
    ).otherwise(F.pmod(F.xxhash64(colocation_key, salt), F.lit(n_shards)))
    query_block = F.struct("doc_id", "block", F.lit(True).alias("visiting"))
    reference_block = F.struct(
        F.col("ref_id").alias("doc_id"),
        F.col("ref_block").alias("block"),
        F.lit(False).alias("visiting"),
    )
    return stored(
        links.join(references, ref_key)
        .join(
            F.broadcast(hot_references.select(*ref_key, F.lit(True).alias("popular"))),
            ref_key,
            "left",
        )
        .select(shard.alias("shard"), F.inline(F.array(query_block, reference_block)))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("block", "shard", "visiting")).alias("trips"))
    )


def _partition_by_shard(blocks: DataFrame) -> DataFrame:
    """Repartition by shard, sorting each shard's reference blocks in corpus order ahead of its query blocks."""
    return blocks.repartition("shard").sortWithinPartitions(
        "shard", "visiting", "doc_id", "start", "text_hash"
    )


class _Block(NamedTuple):
    shard: int
    visiting: bool
    doc_id: int
    text_hash: int
    start: int
    text: bytes

    @property
    def place(self) -> int:
        return (self.doc_id << 32) + self.start

    def repeats_in(
        self, automaton: SuffixAutomaton, min_words: int
    ) -> Iterator[tuple[int, int, int, int]]:
        for start, end in automaton.repeated_spans(
            self.text.split(), self.place, min_words
        ):
            yield self.doc_id, self.text_hash, self.start + start, self.start + end


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for chunk in iter_chunks(batches):
        yield from map(_Block, *(column.to_pylist() for column in chunk.columns))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    def split_document(
        doc_id: int, text: bytes, text_hash: int, trips: Iterable[dict]
    ) -> Iterator[_Block]:
        words = text.split()
        if max(map(len, words), default=0) >= LONG_WORD_BYTES:
            # Replace oversized words with their digest to bound block size in bytes as well as in words.
            words = [
                (
                    word
                    if len(word) < LONG_WORD_BYTES
                    else sha256(word).hexdigest().encode()
                )
                for word in words
            ]
        for route in trips:
            start = route["block"] * WINDOWS_PER_BLOCK
            block_words = words[start : start + WINDOWS_PER_BLOCK + min_words - 1]
            yield _Block(
                route["shard"],
                route["visiting"],
                doc_id,
                text_hash,
                start,
                b" ".join(block_words),
            )

    rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
    return _to_record_batches(
        (block for row in rows for block in split_document(**row)), _BLOCK_SCHEMA
    )


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, blocks in groupby(_iter_blocks(batches), key=lambda block: block.shard):
        automaton = SuffixAutomaton()
        for block in blocks:
            automaton.add(block.text.split(), block.place)
        yield pa.record_batch(
            {"shard": [shard], "automaton": [pickle.dumps(automaton)]}
        )


def _match_broadcast_shards(
    batches: Iterator[pa.RecordBatch], automata: Broadcast, min_words: int
) -> Iterator[pa.RecordBatch]:
    load_automaton = cache(lambda shard: pickle.loads(automata.value[shard]))
    spans = (
        match
        for block in _iter_blocks(batches)
        for match in block.repeats_in(load_automaton(block.shard), min_words)
    )
    return _to_record_batches(spans, _SPAN_SCHEMA)


def _match_partitioned_shards(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    def iter_spans() -> Iterator[tuple[int, int, int, int]]:
        for _, blocks in groupby(_iter_blocks(batches), key=lambda block: block.shard):
            automaton = SuffixAutomaton()
            for block in blocks:
                if block.visiting:
                    yield from block.repeats_in(automaton, min_words)
                else:
                    automaton.add(block.text.split(), block.place)

    return _to_record_batches(iter_spans(), _SPAN_SCHEMA)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        words = TokenizedTexts(texts, VERBATIM)
        for index, spans in enumerate(chunk["removed_spans"].to_pylist()):
            offsets = [
                0,
                *(
                    words.byte_offset(index, word_span[field])
                    for word_span in spans
                    for field in ("start", "end")
                ),
                None,
            ]
            texts[index] = b"".join(
                texts[index][start:end]
                for start, end in zip(offsets[::2], offsets[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "removed_spans": chunk["removed_spans"],
                "text": texts,
            }
        )
