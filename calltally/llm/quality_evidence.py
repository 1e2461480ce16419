"""Document classifier for the quality filter: logistic regression on text statistics, words and character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.llm.steps import deduplicate_by_id, stored
from calltally.llm.words import ALPHANUMERIC, TokenizedTexts, iter_chunks, combine

LEXICON_SIZE = 2048
# Minimum G statistic for a word to count as discriminative; about 1 in 20,000 words reaches it by chance.
MIN_G_STATISTIC = 16.0
RIDGE_PENALTY = 0.5
NEWTON_STEPS = 25
# Smooth character ratios as if this many plain characters were appended, so very short texts do not look extreme.
PADDING_BYTES = 60

_WORD_BITS = 44
_CELL_BITS = 20
_CHARACTER_CLASSES = [
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.digits,
        string.punctuation.translate(dict.fromkeys(b".,'-")),
    )
]


@dataclass(frozen=True)
class Lexicon:
    """Word keys in ascending order, with each word's log odds ratio in favour of a good document."""

    keys: np.ndarray
    weights: np.ndarray

    def evidence(
        self, text_indices: np.ndarray, keys: np.ndarray, n_texts: int
    ) -> list[np.ndarray]:
        """Return log1p of each text's summed absolute word weights, separately for positive and negative words."""
        positions = np.searchsorted(self.keys, keys)
        in_lexicon = np.append(self.keys, -1)[positions] == keys
        weights = self.weights[positions[in_lexicon]]
        return [
            np.log1p(
                np.bincount(
                    text_indices[in_lexicon], np.maximum(sign * weights, 0), n_texts
                )
            )
            for sign in (1, -1)
        ]


@dataclass(frozen=True)
class CharNgramCounts:
    """Document frequencies of each character n-gram hash bucket in the good and bad examples.

    N-grams let every word contribute, even if it is too rare for the lexicon or was not seen in training.
    Most buckets share a few ``counts`` pairs, so each distinct pair is stored once.
    """

    pair_of_cell: np.ndarray
    counts: np.ndarray
    n_good: int
    n_bad: int

    @cached_property
    def weights(self) -> np.ndarray:
        """Weights per count pair, in three rows: one bad example held out, one good example held out, and none."""
        rows = []
        for held_out in np.array([(0, 1), (1, 0), (0, 0)]):
            counts = self.counts - held_out[:, None]
            totals = (self.n_good, self.n_bad) - held_out
            rows.append(
                _shrunk_log_odds(*np.maximum(counts, 0), *np.maximum(totals, 0))
            )
        return np.array(rows, np.float32)

    def strongest(self, buckets: np.ndarray, sizes: np.ndarray, row: int) -> np.ndarray:
        """Return each word's largest positive and negative weight magnitudes, given ``sizes`` buckets per word."""
        weights = self.weights[row][self.pair_of_cell[buckets]]
        offsets = np.cumsum(sizes) - sizes
        return np.maximum(
            [
                np.maximum.reduceat(weights, offsets),
                -np.minimum.reduceat(weights, offsets),
            ],
            0,
        )


@dataclass(frozen=True)
class CriterionModel:
    """Trained model for one criterion, such as quality: word and n-gram weights, coefficients and base log odds."""

    lexicon: Lexicon
    fragments: CharNgramCounts
    coefficients: np.ndarray
    base_log_odds: float


@dataclass(frozen=True)
class DocumentClassifier:
    """Scores a document on each named criterion using only its text."""

    criteria: Mapping[str, CriterionModel]

    def log_odds(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_words`` and ``log_odds``, an array with one entry per criterion."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            models = list(self.criteria.values())
            for chunk in iter_chunks(batches):
                n_words, features = _extract_features(
                    chunk, [(model.lexicon, model.fragments) for model in models]
                )
                scores = np.column_stack(
                    [
                        matrix @ model.coefficients
                        for matrix, model in zip(features, models)
                    ]
                )
                output = chunk.drop_columns("text").append_column(
                    "n_words", pa.array(n_words)
                )
                yield output.append_column("log_odds", pa.array(list(scores)))

        return texts.mapInArrow(
            score_batches,
            f"{texts.drop('text').schema.toDDL()}, n_words long, log_odds array<double>",
        )


def train_classifier(
    texts: DataFrame,
    labels: DataFrame,
    positive_labels: Mapping[str, int],
    max_examples: int,
) -> DocumentClassifier:
    """Train one binary model per entry in ``positive_labels``, which maps a label column to its positive value.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the label broadcast and the small
    feature vectors collected to the driver. Null labels are ignored, and a document with conflicting labels counts as
    bad. If an id has several texts, the one that sorts first is used.
    """
    binary_labels = F.array(
        *(
            F.min((F.col(name) == value).cast("double"))
            for name, value in positive_labels.items()
        )
    )
    sampled_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(binary_labels.alias("good"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = stored(
        deduplicate_by_id(texts.join(F.broadcast(sampled_labels), "doc_id"))
    )
    word_counts = stored(
        examples.mapInArrow(
            _count_word_frequencies, "key long, good array<long>, bad array<long>"
        )
    )
    class_counts = [_count_labels(examples, i) for i in range(len(positive_labels))]
    lexicons = [
        _select_discriminative_words(word_counts, i, *counts)
        for i, counts in enumerate(class_counts)
    ]
    models = list(zip(lexicons, _collect_ngram_counts(examples, class_counts)))
    # Arrow's memory pool would otherwise retain the pages of the collected counts until the application exits.
    pa.default_memory_pool().release_unused()

    featurized = examples.mapInArrow(
        partial(_featurize_examples, models=models),
        "doc_id long, criterion long, good double, features array<double>",
    )
    rows = featurized.toArrow().sort_by("doc_id")
    n_features = _extract_features(pa.record_batch({"text": [b""]}), models)[1][
        0
    ].shape[1]
    criteria = {}
    for i, (name, model) in enumerate(zip(positive_labels, models)):
        subset = rows.filter(rows["criterion"].to_numpy() == i)
        targets = subset["good"].to_numpy()
        features = subset["features"].combine_chunks().flatten().to_numpy()
        base_log_odds = float(
            np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
        )
        criteria[name] = CriterionModel(
            *model,
            _fit_logistic(features.reshape(-1, n_features), targets),
            base_log_odds,
        )
    return DocumentClassifier(criteria)


def _distinct_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word key for each distinct word in each text."""
    pairs = np.sort(
        (words.owners << _WORD_BITS)
        | (words.hashes >> (64 - _WORD_BITS)).view(np.int64)
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> _WORD_BITS, pairs & (2**_WORD_BITS - 1)


def _hash_char_ngrams(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the selected words' character n-grams and the number of n-grams per word."""
    hashes, sizes = words.fragments(word_indices)
    return (hashes >> (64 - _CELL_BITS)).view(np.int64), sizes


def _char_ngram_features(
    words: TokenizedTexts, tables: Sequence[CharNgramCounts], labels: np.ndarray | None
) -> Iterator[list[np.ndarray]]:
    """For each table, yield the log1p sum and the maximum of each text's positive and negative word scores.

    Labelled examples use leave-one-out counts; otherwise their rare n-grams would leak the label.
    """
    _, first_indices, inverse = np.unique(
        words.hashes, return_index=True, return_inverse=True
    )
    buckets, sizes = _hash_char_ngrams(words, first_indices)
    n_texts = len(words.counts)
    for i, table in enumerate(tables):
        if labels is None:
            word_scores = table.strongest(buckets, sizes, -1)[:, inverse]
        else:
            scores_if_bad, scores_if_good = (
                table.strongest(buckets, sizes, label)[:, inverse] for label in (0, 1)
            )
            word_scores = np.where(
                labels[i][words.owners] == 1, scores_if_good, scores_if_bad
            )
        columns = []
        for scores in word_scores:
            max_scores = np.zeros(n_texts, scores.dtype)
            np.maximum.at(max_scores, words.owners, scores)
            columns += [
                np.log1p(np.bincount(words.owners, scores, n_texts)),
                max_scores,
            ]
        yield columns


def _extract_features(
    chunk: pa.RecordBatch,
    models: Sequence[tuple[Lexicon, CharNgramCounts]],
    labels: np.ndarray | None = None,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's word count and one feature matrix per criterion, with the intercept column first."""
    texts = chunk["text"].to_pylist()
    words = TokenizedTexts(texts, ALPHANUMERIC)
    text_indices, keys = _distinct_words(words)
    padded_bytes = np.array([len(text) + PADDING_BYTES for text in texts])
    padded_words = words.counts + PADDING_BYTES / 6
    repeat_counts = words.counts - np.bincount(text_indices, minlength=len(texts))
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    char_counts = [
        [len(text) - len(text.translate(None, chars)) for text in texts]
        for chars in _CHARACTER_CLASSES
    ]
    ratios = [
        np.bincount(words.owners[1:][is_adjacent_repeat], minlength=len(texts))
        / padded_words,
        *(np.array(char_counts) / padded_bytes),
    ]
    text_stats = [
        np.ones(len(texts)),
        np.log(padded_words),
        np.log(padded_bytes / padded_words),
        repeat_counts / padded_words,
        *np.sqrt(ratios),
    ]
    word_features = [
        lexicon.evidence(text_indices, keys, len(texts)) for lexicon, _ in models
    ]
    ngram_features = _char_ngram_features(
        words, [ngram_counts for _, ngram_counts in models], labels
    )
    return words.counts, [
        np.column_stack(text_stats + word_cols + ngram_cols)
        for word_cols, ngram_cols in zip(word_features, ngram_features)
    ]


def _label_matrix(chunk: pa.RecordBatch) -> np.ndarray:
    """Return the labels with one row per criterion: 1 for good, 0 for bad and NaN for unknown."""
    return (
        chunk["good"].flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1).T
    )


def _count_word_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the good and bad documents that contain each word, per chunk and criterion."""
    for chunk in iter_chunks(batches):
        text_indices, keys = _distinct_words(TokenizedTexts.of(chunk, ALPHANUMERIC))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        labels, columns = _label_matrix(chunk), {"key": unique_keys}
        for name, value in (("good", 1), ("bad", 0)):
            counts = [
                np.bincount(
                    inverse[row[text_indices] == value], minlength=len(unique_keys)
                )
                for row in labels
            ]
            offsets = np.arange(len(unique_keys) + 1) * len(labels)
            columns[name] = pa.ListArray.from_arrays(
                offsets, np.column_stack(counts).ravel()
            )
        yield pa.record_batch(columns)


def _count_ngram_frequencies(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count the good and bad documents for each n-gram hash bucket seen in a partition, per criterion."""
    counts = np.zeros((len(names), 2**_CELL_BITS), np.int32)
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(chunk, ALPHANUMERIC)
        word_indices = np.unique(
            combine(words.hashes, words.owners.view(np.uint64)), return_index=True
        )[1]
        buckets, sizes = _hash_char_ngrams(words, word_indices)
        pairs = np.sort(
            (np.repeat(words.owners[word_indices], sizes) << _CELL_BITS) | buckets
        )
        text_indices, buckets = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], 2**_CELL_BITS
        )
        for row, class_mask in zip(
            counts,
            (labels == value for labels in _label_matrix(chunk) for value in (1, 0)),
        ):
            row += np.bincount(buckets[class_mask[text_indices]], minlength=len(row))
    seen_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield from pa.table(
        [seen_buckets, *counts[:, seen_buckets]], ["cell", *names]
    ).to_batches(2**16)


def _collect_ngram_counts(
    examples: DataFrame, class_counts: Sequence[tuple[int, int]]
) -> list[CharNgramCounts]:
    """Collect n-gram counts over all examples, per criterion. The number of hash buckets bounds the collected size."""
    names = [
        f"{label}_{i}" for i in range(len(class_counts)) for label in ("good", "bad")
    ]
    schema = ", ".join(f"{name} int" for name in ["cell", *names])
    partial_counts = examples.mapInArrow(
        partial(_count_ngram_frequencies, names=names), schema
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(*(F.sum(name).cast("int").alias(name) for name in names))
        .toArrow()
    )
    tables = []
    for i, (n_good, n_bad) in enumerate(class_counts):
        good, bad = (
            totals[f"{label}_{i}"].to_numpy().astype(np.int64)
            for label in ("good", "bad")
        )
        packed = np.zeros(2**_CELL_BITS, np.int64)
        packed[totals["cell"].to_numpy()] = good * (n_bad + 1) + bad
        pairs, pair_indices = np.unique(packed, return_inverse=True)
        counts = np.array(np.divmod(pairs, n_bad + 1))
        tables.append(
            CharNgramCounts(
                pair_indices.astype(np.min_scalar_type(len(pairs))),
                counts,
                n_good,
                n_bad,
            )
        )
    return tables


def _shrunk_log_odds(
    good: np.ndarray, bad: np.ndarray, n_good: int, n_bad: int
) -> np.ndarray:
    """Return the log odds ratio, shrunk by a sigmoid of the G statistic that equals 0.5 at ``MIN_G_STATISTIC``."""
    rate = (good + bad) / max(n_good + n_bad, 1)
    cells = [(good, n_good * rate), (bad, n_bad * rate)]
    cells += [(n_good - good, n_good * (1 - rate)), (n_bad - bad, n_bad * (1 - rate))]
    g_statistic = 2 * sum(
        obs * np.log(np.maximum(obs, 1) / np.where(obs, expected, 1))
        for obs, expected in cells
    )
    weight = np.log((good + 0.5) / (n_good - good + 0.5)) - np.log(
        (bad + 0.5) / (n_bad - bad + 0.5)
    )
    return (
        weight
        * (good + bad > 0)
        * (1 + np.tanh((g_statistic - MIN_G_STATISTIC) / 4))
        / 2
    )


def _count_labels(examples: DataFrame, criterion_index: int) -> tuple[int, int]:
    label = F.col("good")[criterion_index]
    return tuple(examples.agg(F.count_if(label == 1), F.count_if(label == 0)).first())


def _select_discriminative_words(
    word_counts: DataFrame, criterion_index: int, n_good: int, n_bad: int
) -> Lexicon:
    """Select the words whose frequency differs most between good and bad documents, by G-test (Dunning, 1993)."""
    good, bad = F.col("good"), F.col("bad")
    rate = (good + bad) / max(n_good + n_bad, 1)
    cells = [(good, n_good * rate), (bad, n_bad * rate)]
    cells += [(n_good - good, n_good * (1 - rate)), (n_bad - bad, n_bad * (1 - rate))]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / expected)).otherwise(0.0)
        for obs, expected in cells
    )
    weight = F.log((good + 0.5) / (n_good - good + 0.5)) - F.log(
        (bad + 0.5) / (n_bad - bad + 0.5)
    )
    top_words = sorted(
        word_counts.groupBy("key")
        .agg(
            F.sum(good[criterion_index]).alias("good"),
            F.sum(bad[criterion_index]).alias("bad"),
        )
        .filter(g_statistic >= MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "key")
        .limit(LEXICON_SIZE)
        .select("key", weight)
        .collect()
    )
    return Lexicon(
        np.array([key for key, _ in top_words], np.int64),
        np.array([w for _, w in top_words], np.float64),
    )


def _featurize_examples(
    batches: Iterator[pa.RecordBatch], models: Sequence[tuple[Lexicon, CharNgramCounts]]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        labels = _label_matrix(chunk)
        n_words, features = _extract_features(chunk, models, labels)
        for i, (targets, matrix) in enumerate(zip(labels, features)):
            data = {
                "doc_id": chunk["doc_id"],
                "criterion": [i] * len(chunk),
                "good": targets,
                "features": list(matrix),
            }
            yield pa.record_batch(data).filter((n_words > 0) & ~np.isnan(targets))


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method on standardised features, returning raw-scale coefficients.

    A positive pseudo-example is added at the feature mean, so a criterion with no negative examples passes everything.
    """
    n_features = features.shape[1]
    mean, scale = (
        (features.mean(axis=0), features.std(axis=0) + 0.01)
        if len(targets)
        else np.ones((2, n_features))
    )
    mean[0], scale[0] = 0, 1
    standardised = np.vstack([(features - mean) / scale, np.eye(1, n_features)])
    targets = np.append(targets, 1)
    coefficients = np.zeros(n_features)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(standardised @ coefficients / 2)) / 2
        hessian = (
            standardised.T * (probs * (1 - probs))
        ) @ standardised + RIDGE_PENALTY * np.eye(n_features)
        coefficients += np.linalg.solve(
            hessian, standardised.T @ (targets - probs) - RIDGE_PENALTY * coefficients
        )
    coefficients /= scale
    coefficients[0] -= coefficients @ mean
    return coefficients
