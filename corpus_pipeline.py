"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, mask secrets, and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is a
directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Every stage drops input columns outside the ``documents`` schema and returns an empty result for empty input. Stages
that select documents drop rows with a null ``doc_id``, and keep or drop all rows sharing an ID together. When
deduplicating by ID, the row whose text sorts first is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.llm.decontamination import find_contamination
from calltally.llm.jaccard_join import cluster_similar_documents
from calltally.llm.mixing import mix_sources
from calltally.llm.queries import read_table, score_by_source
from calltally.llm.secret_examples import train_default_forest
from calltally.llm.secret_scan import redact_secrets
from calltally.llm.steps import (
    join_by_id,
    deduplicate_by_id,
    stored,
    materialize_narrow,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: low-quality, toxic, null or containing no words."""
    return _filter_by_doc_ids(
        docs, score_by_source(docs, read_table(spark, sf_dir, "labels")).filter("keep")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster of exact or near duplicates. Blank texts are not duplicates."""
    clusters = cluster_similar_documents(docs, count_links=False)
    return deduplicate_by_id(
        _filter_by_doc_ids(
            docs, clusters.filter(F.col("doc_id") == F.col("component_id"))
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark items. Null and empty texts are kept."""
    return _filter_by_doc_ids(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            ~F.col("contaminated")
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping rows, and recompute ``n_chars`` for redacted texts."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    redacted = redact_secrets(docs, train_default_forest(docs), path=F.col("source"))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per draw of a document, with its ``epoch`` and its ``position`` in the training order.

    Large sources are downsampled and small ones upsampled. Duplicate rows count once; texts with no words are skipped.
    """
    draws = materialize_narrow(
        mix_sources(docs).draws.select("doc_id", "epoch", "position")
    )
    return join_by_id(
        deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS).repartition("doc_id")), draws
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the checkpoint directory as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return join_by_id(
        docs.select(*DOCUMENT_COLUMNS),
        materialize_narrow(selected_docs.select("doc_id")),
        "left_semi",
    )
