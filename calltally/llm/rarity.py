"""Global shingle ordering by ascending corpus frequency.

Shingles are counted in a fixed number of hash buckets, so the ordering takes 4 MiB regardless of corpus
size. Prefix filtering is exact under any ordering; a good one just keeps common shingles out of the prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from calltally.llm.words import TokenizedTexts, iter_chunks

BUCKET_BITS = 20
NUM_STRIPES = 2**10
_BUCKET_SHIFT = 64 - BUCKET_BITS
_STRIPE_SCHEMA = "stripe long, counts binary"


@dataclass(frozen=True)
class RarityOrder:
    """Hash bucket ranks, ordered by ascending shingle count."""

    ranks: Broadcast

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Map shingle hashes one-to-one to token IDs, giving rarer shingles smaller IDs."""
        ranks = self.ranks.value[_hash_buckets(hashes)].astype(np.uint64)
        return (ranks << _BUCKET_SHIFT) | (hashes & (2**_BUCKET_SHIFT - 1))


def compute_rarity_order(texts: DataFrame, rule: bytes, n: int) -> RarityOrder:
    """Count the ``n``-word shingles in ``text`` and rank their hash buckets by frequency.

    Each task emits one set of partial counts, which are then summed by stripe.
    """
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, rule=rule, n=n), _STRIPE_SCHEMA
    )
    counts = np.zeros((NUM_STRIPES, 2**BUCKET_BITS // NUM_STRIPES), np.uint64)
    for stripe, totals in (
        partial_counts.repartition("stripe")
        .mapInArrow(_sum_stripes, _STRIPE_SCHEMA)
        .collect()
    ):
        counts[stripe] = np.frombuffer(totals, np.uint64)
    ranks = np.empty(counts.size, np.uint32)
    ranks[np.argsort(counts, axis=None, kind="stable")] = np.arange(counts.size)
    return RarityOrder(texts.sparkSession.sparkContext.broadcast(ranks))


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _BUCKET_SHIFT).view(np.int64)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], rule: bytes, n: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**BUCKET_BITS, np.uint32)
    for chunk in iter_chunks(batches):
        np.add.at(
            counts,
            _hash_buckets(TokenizedTexts.of(chunk, rule).shingles(n)[0]),
            np.uint32(1),
        )
    if counts.any():
        yield _stripes_to_batch(dict(enumerate(counts.reshape(NUM_STRIPES, -1))))


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            sums[stripe] = sums.get(stripe, 0) + np.frombuffer(
                counts.as_buffer(), np.uint32
            ).astype(np.uint64)
    if sums:
        yield _stripes_to_batch(sums)


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "stripe": list(stripes),
            "counts": [counts.tobytes() for counts in stripes.values()],
        }
    )
