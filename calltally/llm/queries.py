"""Queries that run each operator with production settings on a full table in a directory of ``NAME.parquet`` tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.llm.decontamination import find_contamination
from calltally.llm.expressions import ASCII_WHITESPACE
from calltally.llm.jaccard_join import cluster_similar_documents
from calltally.llm.mixing import mix_sources
from calltally.llm.pii import replace_pii
from calltally.llm.pii_entities import GIVEN_NAMES
from calltally.llm.quality import classify_quality
from calltally.llm.secret_examples import train_default_forest
from calltally.llm.secret_scan import redact_secrets
from calltally.llm.substring_dedup import remove_repeated_spans
from calltally.llm.top_k import top_k_inner_product
from calltally.llm.url_filter import apply_url_rules

# Spark config key for the surrogate HMAC secret. The default is public and provides no protection.
SURROGATE_KEY_SETTING = "spark.calltally.surrogateSecret"
EXAMPLE_KEY = "example key"
# Spark config key for the path to a Parquet table of given names. If unset, only the built-in common names are used.
GIVEN_NAMES_SETTING = "spark.calltally.givenNames"
FIXED_POINT_SCALE = 1024
QUERY_ID_STEP = 100
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{ASCII_WHITESPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, using fixed point for exact ranks."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * FIXED_POINT_SCALE
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    return top_k_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def build_temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix the size of the corpus, rebalanced so that no source dominates."""
    return mix_sources(read_table(spark, data_dir, "documents")).draws


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the list of replacements."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, EXAMPLE_KEY).encode()
    names_path = spark.conf.get(GIVEN_NAMES_SETTING, None)
    names = spark.read.parquet(names_path) if names_path else GIVEN_NAMES
    replaced = replace_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        key,
        given_names=names,
    )
    return replaced.withColumn("n_entities", F.size("entities"))


def redact_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each document's credentials and report their locations. The ``source`` column is used as the path."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    redacted = redact_secrets(docs, train_default_forest(docs), path=F.col("source"))
    return redacted.withColumn("n_secrets", F.size("secrets"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL, as written, is allowed and which rule matched."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules, bare_hosts=False).drop("url")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probabilities of being high quality and non-toxic, and whether to keep it."""
    return score_by_source(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def score_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality using ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return classify_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
