"""Link text blocks to earlier blocks they may duplicate, to avoid sending each document to every reference shard.

A block is ``WINDOWS_PER_BLOCK`` consecutive windows of one document. Window fingerprints are hashed into buckets of a
fixed expected size. They are shuffled as packed arrays, which takes half the bytes of one row per fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.llm.words import VERBATIM, TokenizedTexts, iter_chunks, combine

WINDOWS_PER_BLOCK = 128
TEXT_BYTES_PER_BUCKET = 4 * 2**20
SIGHTINGS_PER_SORT = 2**20

_PACKED_SCHEMA = "bucket long, keys binary, docs binary, blocks binary"
_LINK_COLUMNS = ["doc_id", "block", "ref_id", "ref_block"]


def link_earlier_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, block, ref_id, ref_block)`` links to an earlier occurrence of each duplicated window."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET))
    return (
        texts.mapInArrow(
            partial(_emit_fingerprints, window=window, buckets=num_buckets),
            _PACKED_SCHEMA,
        )
        .repartitionById(num_partitions, F.col("bucket").cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(_link_buckets, "doc_id long, block int, ref_id long, ref_block int")
        .distinct()
    )


class _Occurrences(NamedTuple):
    """Parallel arrays of fingerprints and the documents and blocks in which they occur."""

    keys: np.ndarray
    docs: np.ndarray
    blocks: np.ndarray

    @classmethod
    def stacked(cls, parts: list[_Occurrences]) -> _Occurrences:
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def unpacked(cls, row: tuple[pa.Scalar, ...]) -> _Occurrences:
        dtypes = (np.uint64, np.int64, np.int32)
        return cls(
            *(
                np.frombuffer(value.as_buffer(), dtype)
                for value, dtype in zip(row, dtypes)
            )
        )

    def take(self, indexer: np.ndarray) -> _Occurrences:
        return _Occurrences(*(column[indexer] for column in self))

    def packed(self, buckets: int) -> pa.RecordBatch:
        """Pack the occurrences into one row per non-empty bucket."""
        bucket_ids = (self.keys % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
        offsets = np.append(starts, len(bucket_ids)).astype(np.int32)
        column_buffers = (
            [None, pa.py_buffer(offsets * array.itemsize), pa.py_buffer(array)]
            for array in self.take(order)
        )
        columns = [
            pa.Array.from_buffers(pa.binary(), len(unique_buckets), buffers)
            for buffers in column_buffers
        ]
        return pa.record_batch(
            [unique_buckets.astype(np.int64), *columns], names=["bucket", *self._fields]
        )

    def reduced(self) -> tuple[_Occurrences, _Occurrences, _Occurrences]:
        """Return the earliest occurrence of each key, followed by the sources and targets of the distinct links.

        A link points from a later occurrence to the earliest one. Both endpoints share a new key identifying the link.
        """
        order = np.argsort(self.keys)
        equals_previous = np.diff(self.keys[order]) == 0
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[1:][equals_previous]] = is_duplicate[
            order[:-1][equals_previous]
        ] = True
        duplicates = self.take(is_duplicate)
        duplicates = duplicates.take(np.lexsort(duplicates[::-1]))
        _, first_indices, counts = np.unique(
            duplicates.keys, return_index=True, return_counts=True
        )
        later = duplicates.take(
            np.delete(np.arange(len(duplicates.keys)), first_indices)
        )
        earlier = duplicates.take(np.repeat(first_indices, counts - 1))
        endpoints = (
            column.astype(np.uint64)
            for column in (later.docs, later.blocks, earlier.docs, earlier.blocks)
        )
        link_keys, link_indices = np.unique(
            reduce(combine, endpoints), return_index=True
        )
        earliest = _Occurrences.stacked(
            [self.take(~is_duplicate), duplicates.take(first_indices)]
        )
        return (
            earliest,
            later.take(link_indices)._replace(keys=link_keys),
            earlier.take(link_indices)._replace(keys=link_keys),
        )


def _emit_fingerprints(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per chunk. Links within a chunk are encoded as two occurrences of the link's key."""
    for chunk in iter_chunks(batches):
        tokens = TokenizedTexts.of(chunk, VERBATIM)
        starts, keys = tokens.ngrams(window)
        docs = chunk["doc_id"].to_numpy()[tokens.owners[starts]]
        blocks = (tokens.positions[starts] // WINDOWS_PER_BLOCK).astype(np.int32)
        yield _Occurrences.stacked(
            list(_Occurrences(keys, docs, blocks).reduced())
        ).packed(buckets)


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link occurrences within each bucket. State holds only the earliest occurrence per key, even for hot keys."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), *batch.columns[1:])
    )
    for _, bucket_rows in groupby(rows, key=lambda row: row[0]):
        state: list[_Occurrences] = []
        for incoming in _batch_occurrences(
            _Occurrences.unpacked(row[1:]) for row in bucket_rows
        ):
            earliest, later, earlier = _Occurrences.stacked(state + incoming).reduced()
            state = [earliest]
            yield pa.record_batch(
                [later.docs, later.blocks, earlier.docs, earlier.blocks],
                names=_LINK_COLUMNS,
            )


def _batch_occurrences(parts: Iterator[_Occurrences]) -> Iterator[list[_Occurrences]]:
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += len(part.keys)
        if size >= SIGHTINGS_PER_SORT:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
