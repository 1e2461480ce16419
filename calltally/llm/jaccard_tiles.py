"""Per-tile steps of the Jaccard join: intersect the prefix filters, verify candidates and aggregate links."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from calltally.llm.words import combine

LINKS_SCHEMA = "doc_id long, root long, n_links long"
LABELS_SCHEMA = "node long, component long"
TOKENS_PER_PRODUCT = 4096


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length at which sets meeting the threshold must share a token, under any common ordering."""
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    return min(size, size - min_overlap + 1)


def join_tile(tile: pa.Table, threshold: Fraction, orders: int) -> pa.Table:
    """Link similar documents across two slices of a group, or within a single slice.

    Pairs stay local to the task. Returns one row per linked document, with the minimum ID in its component and its
    link count, both within the tile. Pairs that share an earlier group are skipped because that group handles them.
    """
    doc_ids, row_indices = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    tile = tile.take(row_indices)
    token_sets = _to_numpy_arrays(tile["tokens"])
    slices = tile["slice"].to_numpy()
    sizes = np.array([len(tokens) for tokens in token_sets])
    is_single_slice = tile["left"][0] == tile["right"][0]

    pair_mask = (
        np.less.outer(doc_ids, doc_ids)
        if is_single_slice
        else np.less.outer(slices, slices)
    )
    pair_mask &= (
        _intersection_sizes(_to_numpy_arrays(tile["earlier_groups"]), pair_mask) == 0
    )
    pair_mask = candidates(token_sets, pair_mask, threshold, orders)
    overlaps = _intersection_sizes(token_sets, pair_mask)
    pair_mask &= (
        overlaps * threshold.denominator
        >= (np.add.outer(sizes, sizes) - overlaps) * threshold.numerator
    )

    adjacency = pair_mask | pair_mask.T
    roots = doc_ids[_min_reachable_nodes(len(doc_ids), *np.nonzero(adjacency))]
    summary = {
        "doc_id": doc_ids,
        "root": roots,
        "n_links": adjacency @ tile["copies"].to_numpy(),
    }
    return pa.table(summary).filter(adjacency.any(axis=1))


def candidates(
    token_sets: Sequence[np.ndarray],
    pair_mask: np.ndarray,
    threshold: Fraction,
    orders: int,
) -> np.ndarray:
    """Restrict ``pair_mask`` to pairs that pass the length filter and share a prefix token under every ordering.

    Sets must be sorted by rarity, the first ordering. Each further ordering is a seeded permutation of all tokens.
    """
    sizes = np.array([len(tokens) for tokens in token_sets])
    meets_min_size = np.greater_equal.outer(
        sizes * threshold.denominator, sizes * threshold.numerator
    )
    pair_mask = pair_mask & meets_min_size & meets_min_size.T
    for seed in range(orders):
        if not pair_mask.any():
            break
        sorted_sets = (
            np.sort(combine(tokens, np.uint64(seed))) if seed else tokens
            for tokens in token_sets
        )
        pair_mask &= (
            _intersection_sizes(
                [
                    tokens[: prefix_length(len(tokens), threshold)]
                    for tokens in sorted_sets
                ],
                pair_mask,
            )
            > 0
        )
    return pair_mask


def label_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` in a partition's ``(a, b)`` edges with its ``component``, the minimum reachable node ID."""
    if edge_batches := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(edge_batches), return_inverse=True)
        edges = node_indices.reshape(2, -1)
        labels = _min_reachable_nodes(len(nodes), edges.ravel(), edges[::-1].ravel())
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    list_array = column.combine_chunks()
    return np.split(
        list_array.values.to_numpy().view(np.uint64),
        list_array.offsets.to_numpy()[1:-1],
    )


def _intersection_sizes(
    sets: Sequence[np.ndarray], pair_mask: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair in ``pair_mask`` by multiplying incidence matrices of shared tokens."""
    overlaps = np.zeros(pair_mask.shape, np.int64)
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    active_indices = np.flatnonzero(row_mask | col_mask)
    if not len(active_indices):
        return overlaps
    tokens = np.concatenate([sets[i] for i in active_indices])
    sort_order = np.argsort(tokens)
    set_indices = np.repeat(active_indices, [len(sets[i]) for i in active_indices])[
        sort_order
    ]
    counts = np.unique(tokens, return_counts=True)[1]
    set_indices = set_indices[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    token_indices = np.repeat(np.arange(len(counts)), counts)
    for block_start in range(0, len(counts), TOKENS_PER_PRODUCT):
        start, end = np.searchsorted(
            token_indices, [block_start, block_start + TOKENS_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sets), min(TOKENS_PER_PRODUCT, len(counts) - block_start)), np.float32
        )
        incidence[set_indices[start:end], token_indices[start:end] - block_start] = 1
        overlaps[np.ix_(row_mask, col_mask)] += (
            incidence[row_mask] @ incidence[col_mask].T
        ).astype(np.int64)
    return overlaps


def _min_reachable_nodes(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum node reachable from each node. Nodes are zero-indexed; edges must be listed in both directions."""
    labels = np.arange(n_nodes)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, labels[sources], labels[targets])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
