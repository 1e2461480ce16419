"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "two words",
    "Ünï çödé wörds \x00 here",
    "x" * 5000,
    "x" * 5001,
]
# Matches the fake credentials in the sample tables.
SAMPLE_SECRET_PATTERN = (
    r'(?i)(?<=password=)[^\s,]+|(?<=")[0-9a-f]{40}(?=")|AKIA[A-Z0-9]{16}'
)


def random_words(rng: random.Random, length: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def make_near_duplicate(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def generate_corpus(seed: int, count: int = 150) -> dict[int, str | None]:
    """Generate texts by shuffled ID: exact and near duplicates, a shared passage, repeated phrases and edge cases."""
    rng = random.Random(seed)
    passage = random_words(rng, 45)
    word_lists: list[list[str]] = [random_words(rng, 700)]
    for _ in range(count):
        original = rng.choice(word_lists)
        choices = [
            random_words(rng, rng.randrange(20, 300)),
            original,
            make_near_duplicate(rng, original, rng.randrange(1, 8)),
            make_near_duplicate(rng, original, 1),
            random_words(rng, rng.randrange(12))
            + passage
            + random_words(rng, rng.randrange(8)),
            random_words(rng, rng.randrange(1, 9)) * rng.randrange(20, 40),
            random_words(rng, rng.randrange(30, 200), vocabulary=2),
        ]
        word_lists.append(rng.choice(choices))
    texts = [
        "".join(word + rng.choice([" "] * 8 + ["\n", " \t "]) for word in words)
        for words in word_lists
    ]
    texts += [texts[3].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ids = [*rng.sample(range(-50, 1000), len(texts) - 1), 2**62]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(
        partitions
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate and output columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("clutter")))
