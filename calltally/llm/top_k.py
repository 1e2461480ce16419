"""Exact top-k search by inner product: tiled matrix products, partial selection per tile, and a merge tree."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Small enough for the top-k selection passes to fit in the CPU cache and reuse memory.
SCORES_PER_PRODUCT = 2**18
_MAX_LONG = 2**63 - 1


def top_k_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    k: int = 10,
    exclude_self: bool = True,
    tile_values: int = 2**21,
    fan_in: int = 32,
) -> DataFrame:
    """For each query, return the ``k`` corpus rows with the highest inner product, or all rows if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.
    Integer vectors produce exact ``long`` scores, clamped to that type's range; other vectors produce doubles.
    ``exclude_self`` excludes the corpus row with the same ID as the query.

    Queries are partitioned into blocks and the corpus into shards of about ``tile_values`` components each. Both are
    hash-partitioned by ID, so identical vectors do not cause skew. Nothing is broadcast. Each tile keeps ``k`` rows
    per query, and these partial results are merged ``fan_in`` at a time.

    Ties are broken by ascending ID. Rows with a null ID, a null vector, or a null or non-finite component are dropped.
    Shorter vectors, including empty ones, are zero-padded. Duplicate rows count once, and an ID with multiple
    vectors uses the one that sorts first. Empty input returns no rows, and other columns are ignored.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("Need k >= 1 and fan_in >= 2.")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    element_type = "long" if is_integral else "double"
    queries, corpus = _filter_valid_vectors(
        queries, element_type
    ), _filter_valid_vectors(corpus, element_type)
    (n_queries, query_dim), (n_rows, corpus_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, corpus)
    )
    dim = min(query_dim or 1, corpus_dim or 1)
    n_blocks = max(math.ceil(n_queries * dim / tile_values), 1)
    min_shards_for_parallelism = math.ceil(
        corpus.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_shards = max(math.ceil(n_rows * dim / tile_values), min_shards_for_parallelism)

    def assign_tiles(
        df: DataFrame, is_query: bool, block: Column, shard: Column
    ) -> DataFrame:
        padded = F.slice(
            F.concat("vector", F.array_repeat(F.lit(0), dim - F.size("vector"))), 1, dim
        )
        tile_key = (
            block.cast("long").alias("block"),
            shard.cast("long").alias("shard"),
        )
        return df.select(
            *tile_key,
            F.lit(is_query).alias("is_query"),
            "vec_id",
            padded.alias("vector"),
        )

    def replicate(df: DataFrame, n_replicas: int) -> DataFrame:
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    id_hash = F.xxhash64("vec_id")
    replica_id = F.col("copy")
    tiles = assign_tiles(
        replicate(queries, n_shards), True, F.pmod(id_hash, F.lit(n_blocks)), replica_id
    ).unionByName(
        assign_tiles(
            replicate(corpus, n_blocks),
            False,
            replica_id,
            F.pmod(id_hash, F.lit(n_shards)),
        )
    )
    top_k_df = tiles.groupBy("block", "shard").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k, exclude_self),
        f"query_id long, shard long, best array<struct<cost: {element_type}, vec_id: long>>",
    )
    while n_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged.alias("best"))
        n_shards = math.ceil(n_shards / fan_in)
    return top_k_df.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - F.col("col.cost")).alias("score"),
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda component: (component > -math.inf) & (component < math.inf)
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


def _top_k_in_tile(tile: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    """Return each query's top matches in one shard as (negated score, ID) pairs, which sort into rank order."""
    is_query = tile["is_query"].to_numpy()
    (query_ids, queries), (corpus_ids, vectors) = _to_deduplicated_matrix(
        tile.filter(is_query)
    ), _to_deduplicated_matrix(tile.filter(~is_query))
    score_dtype = queries.dtype
    n_candidates = min(k + exclude_self, len(corpus_ids))
    exact_dtype = _select_exact_dtype(queries, vectors)
    queries = queries.astype(exact_dtype)
    vectors = vectors.astype(exact_dtype)

    top_ids = np.zeros((len(queries), n_candidates), np.int64)
    top_scores = np.zeros((len(queries), n_candidates), score_dtype)
    batch_size = max(SCORES_PER_PRODUCT // max(len(corpus_ids), 1), 1)
    for start in range(0, len(queries) if n_candidates else 0, batch_size):
        scores = queries[start : start + batch_size] @ vectors.T
        if exact_dtype is object:
            scores = scores.clip(-_MAX_LONG, _MAX_LONG).astype(np.int64)
        top_indices = _top_k_indices(scores, n_candidates)
        top_ids[start : start + batch_size] = corpus_ids[top_indices]
        top_scores[start : start + batch_size] = np.take_along_axis(
            scores, top_indices, axis=1
        )

    keep_mask = (top_ids != query_ids[:, None]) | (not exclude_self)
    entries = pa.StructArray.from_arrays(
        [-top_scores[keep_mask], top_ids[keep_mask]], names=["cost", "vec_id"]
    )
    matches = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(keep_mask.sum(axis=1))), entries
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": np.full(len(query_ids), tile["shard"][0].as_py()),
            "best": matches,
        }
    )


def _to_deduplicated_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct IDs and the lexicographically smallest vector for each, so all tiles and retries agree."""
    row_ids = table["vec_id"].to_numpy()
    values = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.reshape(len(table), len(values) // max(len(table), 1))
    unique_ids, row_indices = np.unique(row_ids, return_index=True)
    if len(unique_ids) < len(row_ids):
        order = np.lexsort([*vectors.T[::-1], row_ids])
        row_indices = order[np.searchsorted(row_ids[order], unique_ids)]
    return unique_ids, vectors[row_indices]


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Select the fastest dtype that computes integer inner products without rounding or overflow in any partial sum."""
    if queries.dtype == np.float64:
        return np.float64
    bound = (
        math.prod(
            np.abs(matrix.astype(np.float64)).max(initial=0)
            for matrix in (queries, vectors)
        )
        * queries.shape[1]
    )
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores without sorting. Ties are broken by lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    top_k_mask = is_above | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )
    return np.nonzero(top_k_mask)[1].reshape(-1, k)
