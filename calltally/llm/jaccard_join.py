"""Exact n-gram Jaccard self-join using prefix filters under multiple global orderings (Rong et al., TKDE 2013).

1. Deduplicate documents with identical shingle sets, using the minimum ID as the representative.
2. Join on prefixes under the first ordering (rarest shingle first). Documents that share a token are grouped
   under its minimum indexed document ID rather than paired, so the output stays linear in the prefixes.
3. Split groups into slices of bounded size. Each task processes a tile (a pair of slices), intersecting the
   filters of all orderings and verifying the remaining candidates; see ``jaccard_tiles``.
4. Compute connected components from the tiles' spanning links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.llm.jaccard_tiles import (
    LABELS_SCHEMA,
    LINKS_SCHEMA,
    join_tile,
    label_graph,
    prefix_length,
)
from calltally.llm.rarity import RarityOrder, compute_rarity_order
from calltally.llm.steps import (
    select_texts_with_id,
    join_by_id,
    stored,
    materialize_narrow,
)
from calltally.llm.words import LOWER_CASED, TokenizedTexts, iter_chunks
from calltally.operators.components import connected_components

# A document uses one slot in a slice per this many shingles, with a minimum of one slot.
SHINGLES_PER_SLOT = 512
MIN_BAND_RATIO = 1.25


def cluster_similar_documents(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.75,
    orders: int = 3,
    count_links: bool = True,
    slice_size: int = 512,
) -> DataFrame:
    """Cluster documents by linking those whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased; a text with fewer than ``n`` words is one shingle.
    Shingles are compared by 64-bit hash. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum ID in its connected component) and ``n_links`` (the number of directly linked documents).

    Counting links requires comparing all candidate pairs in a group of distinct near-duplicates, albeit through
    a matrix product. With ``count_links=False``, ``n_links`` is omitted and documents already known to be
    connected are not compared, giving the same components in time linear in the size of such a group. ``orders``
    and ``slice_size`` (the number of documents per side of a tile) do not affect the result.

    Null or blank texts have no shingles and no links. Rows with a null ID are dropped, and duplicate rows count
    once. Each ID should identify one text: an ID with several shingle sets gets a row for each, and their clusters
    may merge. The threshold is inclusive. Texts are never truncated. Empty input produces no rows,
    and other columns are ignored.
    """
    if not (0 < threshold <= 1 and min(n, orders, slice_size) >= 1):
        raise ValueError(
            "Need 0 < threshold <= 1, and n, orders and slice_size of at least 1."
        )
    texts = select_texts_with_id(docs)
    encoder = _ShingleEncoder(
        n, Fraction(str(threshold)), compute_rarity_order(texts, LOWER_CASED, n)
    )
    signatures = stored(texts.mapInArrow(encoder.signatures, encoder.SIGNATURE_SCHEMA))
    members = materialize_narrow(_group_identical_sets(signatures))
    duplicate_ids = members.filter(F.col("doc_id") != F.col("representative")).select(
        "doc_id"
    )
    groups = _build_candidate_groups(
        join_by_id(signatures, duplicate_ids, "left_anti"), encoder.threshold
    )
    tiled_join = _TiledJoin(
        texts, members.select("doc_id", "copies"), encoder, orders, slice_size
    )

    links = (
        tiled_join.links(groups.withColumn("open", F.lit(True)))
        if count_links
        else tiled_join.spanning_links(groups)
    )
    clusters = members.join(
        _find_connected_components(links).withColumnRenamed("doc_id", "representative"),
        "representative",
        "left",
    )
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "representative").alias("component_id"),
    ]
    if not count_links:
        return clusters.select(*columns)
    degrees = materialize_narrow(
        links.groupBy("doc_id").sum("n_links").toDF("representative", "n_links")
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return clusters.join(degrees, "representative", "left").select(
        *columns, n_links.alias("n_links")
    )


@dataclass(frozen=True)
class _ShingleEncoder:
    """Encodes texts as sets of shingle tokens sorted by rarity. Runs on the executors."""

    n: int
    threshold: Fraction
    order: RarityOrder

    SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, prefix array<long>"

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            token_sets = self._sets(chunk)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(tokens) for tokens in token_sets],
                "digest": [
                    blake2b(tokens, digest_size=16).digest() for tokens in token_sets
                ],
                "prefix": [
                    tokens[: prefix_length(len(tokens), self.threshold)]
                    for tokens in token_sets
                ],
            }
            yield pa.record_batch(columns)

    def tokens_for_text(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "tokens", pa.array(self._sets(chunk))
            )

    def _sets(self, chunk: pa.RecordBatch) -> list[np.ndarray]:
        hashes, bounds = TokenizedTexts.of(chunk, LOWER_CASED).shingles(self.n)
        tokens = self.order.tokens(hashes)
        sorted_tokens = (
            np.sort(tokens[start:end]).view(np.int64) for start, end in pairwise(bounds)
        )
        return [
            np.concatenate(
                [doc_tokens[:1], doc_tokens[1:][doc_tokens[1:] != doc_tokens[:-1]]]
            )
            for doc_tokens in sorted_tokens
        ]


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Annotate each document with the minimum ID and count of the documents that have the same non-empty shingle set."""
    documents = signatures.select("doc_id", "n_shingles", "digest")
    duplicate_groups = materialize_narrow(
        documents.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("representative"),
            F.count_distinct("doc_id").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        documents.distinct()
        .join(duplicate_groups, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("representative", "doc_id").alias("representative"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )


def _build_candidate_groups(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Build ``(group, doc_id, size)`` rows such that every pair of similar documents shares at least one group."""
    postings = signatures.select(
        "doc_id",
        F.col("n_shingles").alias("size"),
        F.posexplode("prefix").alias("rank", "token"),
    )
    shared_tokens = stored(
        postings.groupBy("token").count().filter(F.col("count") > 1).select("token")
    )
    shared_postings = stored(
        postings.join(shared_tokens.hint("shuffle_hash"), "token", "left_semi")
    )

    # Length and positional filters: "reach" is the maximum size of a match whose first shared token is at this rank.
    p, q = threshold.numerator, threshold.denominator
    shared_postings = shared_postings.withColumn(
        "reach", F.expr(f"(size - rank) * {p + q} div {p} - size")
    )
    size = F.col("size")
    max_match_size = F.col("reach")

    def size_band(set_size: Column) -> Column:
        return F.floor(F.log(max(q / p, MIN_BAND_RATIO), set_size))

    # Index the smaller document of each pair by size band; the larger document probes the index.
    inverted_index = stored(
        shared_postings.filter(max_match_size >= size)
        .groupBy("token", size_band(size).alias("band"))
        .agg(
            F.min("doc_id").alias("group"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    min_match_size = F.expr(f"(size * {p} + {q - 1}) div {q}")
    probes = shared_postings.withColumn(
        "band", F.explode(F.sequence(size_band(min_match_size), size_band(size)))
    )
    within_size_bounds = (F.least(size, max_match_size) >= F.col("least_size")) & (
        size <= F.col("most_reach")
    )
    groups = stored(
        probes.join(inverted_index, ["token", "band"])
        .filter(within_size_bounds)
        .select("group", "doc_id", "size")
        .distinct()
        .withColumn("first_group", F.min("group").over(Window.partitionBy("doc_id")))
    )

    # A group adds no new pairs if it has one member, or if all its members share the same earlier group.
    is_redundant = (F.min("first_group") == F.max("first_group")) & (
        F.min("first_group") < F.col("group")
    )
    required_groups = (
        groups.groupBy("group")
        .agg(((F.count("*") > 1) & ~is_redundant).alias("useful"))
        .filter("useful")
    )
    return materialize_narrow(
        groups.join(materialize_narrow(required_groups), "group", "left_semi").drop(
            "first_group"
        )
    )


@dataclass(frozen=True)
class _TiledJoin:
    """Partitions candidate groups into tiles and runs the similarity join on each tile."""

    texts: DataFrame
    copies: DataFrame
    sets: _ShingleEncoder
    orders: int
    slice_size: int

    def links(self, groups: DataFrame) -> DataFrame:
        """Compare each ``open`` member of a group with all other members of that group."""
        assignments = (
            self._seats(groups)
            .groupBy("doc_id")
            .agg(F.collect_list("seat").alias("seats"))
        )
        assigned_docs = join_by_id(
            self.texts, materialize_narrow(assignments.join(self.copies, "doc_id"))
        )
        tokenized_schema = (
            f"{assigned_docs.drop('text').schema.toDDL()}, tokens array<long>"
        )
        tiled_docs = (
            assigned_docs.mapInArrow(self.sets.tokens_for_text, tokenized_schema)
            .select("*", F.inline("seats"))
            .withColumn(
                "earlier_groups",
                F.filter(
                    "seats.group", lambda other_group: other_group < F.col("group")
                ),
            )
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
            )
            .withColumns(
                {
                    "left": F.least("slice", "partner"),
                    "right": F.greatest("slice", "partner"),
                }
            )
            .select(
                "group",
                "left",
                "right",
                "slice",
                "doc_id",
                "copies",
                "earlier_groups",
                "tokens",
            )
        )
        join_fn = partial(join_tile, threshold=self.sets.threshold, orders=self.orders)
        return stored(
            tiled_docs.groupBy("group", "left", "right").applyInArrow(
                lambda tile: join_fn(tile), LINKS_SCHEMA
            )
        )

    def spanning_links(self, groups: DataFrame) -> DataFrame:
        """Find enough links for exact connected components without comparing all pairs in large groups.

        The first pass compares every member with one slice of its group, which resolves small groups and connects
        most of a large one. The second compares members outside a large group's largest component with all the others.
        """
        slice_counts = materialize_narrow(
            groups.groupBy("group").agg(self._slices(F.lit(True)).alias("slices"))
        )
        sized_groups = groups.join(slice_counts, "group")
        links = self.links(
            sized_groups.withColumn(
                "open", F.pmod(F.hash("doc_id"), "slices") == 0
            ).drop("slices")
        )
        large_groups = materialize_narrow(
            sized_groups.filter(F.col("slices") > 1).drop("slices")
        )
        if large_groups.isEmpty():
            return links
        labeled_docs = large_groups.join(
            _find_connected_components(links), "doc_id", "left"
        )
        labeled_docs = materialize_narrow(
            labeled_docs.withColumn(
                "component_id", F.coalesce("component_id", "doc_id")
            )
        )
        component_sizes = labeled_docs.groupBy("group", "component_id").count()
        largest_components = materialize_narrow(
            component_sizes.groupBy("group").agg(
                F.max_by("component_id", "count").alias("main")
            )
        )
        second_pass_groups = labeled_docs.join(largest_components, "group").withColumn(
            "open", F.col("component_id") != F.col("main")
        )
        return links.unionByName(self.links(second_pass_groups))

    def _slices(self, condition: Column) -> Column:
        slots = F.greatest(F.lit(1), F.col("size") / SHINGLES_PER_SLOT)
        return F.least(
            F.ceil(F.sum(F.when(condition, slots).otherwise(0)) / self.slice_size),
            F.count_if(condition),
        )

    def _seats(self, groups: DataFrame) -> DataFrame:
        """Assign each member a slice (``open`` slices first) and the number of slices, from 0, to compare it with."""
        is_open = F.col("open")
        n_open = F.col("n_open")
        n_closed = F.col("n_closed")
        slice_counts = groups.groupBy("group").agg(
            self._slices(is_open).alias("n_open"),
            self._slices(~is_open).alias("n_closed"),
        )
        doc_hash = F.xxhash64("doc_id")
        assignment = F.struct(
            "group",
            F.when(is_open, F.pmod(doc_hash, n_open))
            .otherwise(n_open + F.pmod(doc_hash, n_closed))
            .alias("slice"),
            F.when(is_open, n_open + n_closed).otherwise(n_open).alias("partners"),
        )
        return groups.join(
            materialize_narrow(slice_counts.filter(n_open > 0)), "group"
        ).select("doc_id", assignment.alias("seat"))


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked document with the minimum ID in its connected component."""
    edges = links.filter(F.col("doc_id") != F.col("root")).select(
        F.col("root").alias("a"), F.col("doc_id").alias("b")
    )
    edges = edges.coalesce(links.sparkSession.sparkContext.defaultParallelism)
    labels = materialize_narrow(connected_components(edges, finish=_label_small_graph))
    component_ids = materialize_narrow(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return labels.join(component_ids, "component").select(
        F.col("node").alias("doc_id"), "component_id"
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    return edges.distinct().coalesce(1).mapInArrow(label_graph, LABELS_SCHEMA)
