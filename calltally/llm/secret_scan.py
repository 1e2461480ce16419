"""Secret scanning: broad regexes extract candidates, and a random forest filters out false positives.

The forest is trained on labelled findings and compiled to SQL, so a scan is a single pass with no shuffle.
The features follow Saha et al., "Secrets in Source Code" (COMSNETS 2020).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.frames import with_column_no_pushdown
from calltally.llm.expressions import let, running_totals, interleave_text
from calltally.llm.steps import restored, with_working_columns, stored

CONTEXT_CHARACTERS = 48
MIN_WORD_LENGTH = 4
# Words common in placeholders and identifiers, regardless of the corpus language.
PLACEHOLDER_WORDS = (
    "access account change client config default dummy environment example here insert null password placeholder "
    "redacted replace request sample secret service string test token user value your"
).split()

_ASSIGNMENT = r"""[=:] ?["']?"""
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{16,}+-----END [A-Z ]{0,20}PRIVATE KEY-----"
_ASSIGNED_SECRET = rf"""(?<={_ASSIGNMENT})(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?{_ASSIGNMENT})[^\s"',;]{{6,}}+"""
_URL_PASSWORD = r"(?<=:)(?<=://[A-Za-z0-9_.-]{1,64}:)[^\s@/:]{4,128}+(?=@)"
_LONG_TOKEN = r"[A-Za-z0-9][A-Za-z0-9_+/-]{15,}+(?:\.[A-Za-z0-9_-]{16,}+){0,2}(?:==?+(?![A-Za-z0-9]))?"
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY}|{_ASSIGNED_SECRET}|{_URL_PASSWORD}|{_LONG_TOKEN})"

# Credential prefixes used by well-known services.
_ISSUER_PREFIX = "^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN)"
_SECRET_KEYWORD = "pass(word|wd)|pwd|secret|token|key|credential|bearer|authorization"
_BENIGN_KEYWORD = "commit|checksum|digest|hash|sha-?[0-9]|md5|uuid|etag|revision|base64|(?<![a-z])id(?![a-z])"
_CHARACTER_RUNS = "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"
_TRIGRAM = "(?=([a-z0-9]{3}))"


def build_corpus_dictionary(docs: DataFrame, size: int = 4096) -> list[str]:
    """Return the ``size`` most frequent lowercase words in the corpus, followed by ``PLACEHOLDER_WORDS``."""
    word_pattern = rf"(?<![A-Za-z0-9])[a-z]{{{MIN_WORD_LENGTH},24}}+(?![A-Za-z0-9])"
    words = docs.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(word_pattern), 0)).alias(
            "word"
        )
    )
    top_words = (
        words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    )
    return [row.word for row in top_words.collect() if row.word] + PLACEHOLDER_WORDS


def contexts(candidates: Column, gaps: Column) -> Column:
    """Extract ``CONTEXT_CHARACTERS`` characters of context ``before`` and ``after`` each candidate.

    Context can include other candidates, since a long key name is itself a candidate. It is built by concatenating
    adjacent segments, because seeking to each offset in a long UTF-8 string would take quadratic time.
    """
    width = F.lit(CONTEXT_CHARACTERS)
    tails = F.transform(
        candidates,
        lambda candidate, index: F.right(F.concat(gaps[index], candidate), width),
    )
    heads = F.transform(
        candidates,
        lambda candidate, index: F.left(F.concat(candidate, gaps[index + 1]), width),
    )

    def build_context(segments: Column, index: Column) -> Column:
        # Candidates are never empty, so `width` adjacent segments are always enough to fill the window.
        preceding = F.slice(
            segments["tails"],
            F.greatest(index - width, F.lit(0)) + 1,
            F.least(index, width),
        )
        following = F.slice(segments["heads"], index + 2, width)
        before = F.concat_ws("", preceding, gaps[index])
        after = F.concat_ws("", gaps[index + 1], following)
        return F.struct(
            F.right(before, width).alias("before"), F.left(after, width).alias("after")
        )

    tails_and_heads = F.struct(tails.alias("tails"), heads.alias("heads"))
    return let(
        tails_and_heads,
        lambda segments: F.transform(
            candidates, lambda _, index: build_context(segments, index)
        ),
    )


def features(
    candidate: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a struct of numeric features from a candidate, its surrounding context and its document path."""
    length = F.length(candidate)
    lowercased = F.lower(candidate)
    before, after, path = (
        F.lower(F.coalesce(text, F.lit(""))) for text in (before, after, path)
    )
    trigrams = F.regexp_extract_all(lowercased, F.lit(_TRIGRAM), 1)
    known_trigrams = F.filter(
        trigrams, lambda trigram: _contains_trigram(dictionary, trigram)
    )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / F.greatest(length, F.lit(1))

    def is_preceded_by(pattern: str, max_words: int) -> Column:
        return before.rlike(
            f"({pattern})[a-z0-9_]*+([^a-z0-9_]++[a-z0-9_]++){{0,{max_words - 1}}}[^a-z0-9_]*+$"
        )

    feature_exprs = {
        "length": length,
        "transitions": match_ratio(_CHARACTER_RUNS),
        "doubled": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "brackets": candidate.rlike(r"[<{(\[]"),
        "dictionary_coverage": F.size(known_trigrams)
        / F.greatest(F.size(trigrams), F.lit(1)),
        "issuer_prefix": candidate.rlike(_ISSUER_PREFIX),
        "sample_path": path.rlike("test|example|sample|fixture|mock|docs?/|readme"),
        "settings_path": path.rlike(r"config|setting|credential|secret|\.env"),
        "lock_path": path.rlike(r"lock|\.sum$|vendor/"),
        "assigned": before.rlike(f"{_ASSIGNMENT}$"),
        "in_url": before.rlike(r"://\S+:$") & after.startswith("@"),
        "secret_word_adjoins": is_preceded_by(_SECRET_KEYWORD, 1),
        "secret_word_near": is_preceded_by(_SECRET_KEYWORD, 3),
        "harmless_word_near": is_preceded_by(_BENIGN_KEYWORD, 2),
        "sample_word_follows": after.rlike("example|dummy|fake|placeholder"),
    }
    return F.struct(
        *(value.cast("double").alias(name) for name, value in feature_exprs.items())
    )


def _contains_trigram(dictionary: Sequence[str], trigram: Column) -> Column:
    """Check whether any dictionary word contains the trigram.

    The trigram is parsed as base 36: its first two characters select a bitmask and its last selects a bit.
    """
    masks = [0] * 36**2
    for known_trigram in set(re.findall(_TRIGRAM, " ".join(dictionary).lower())):
        masks[int(known_trigram[:2], 36)] |= 1 << int(known_trigram[2], 36)
    lookup_table = F.split(F.lit(" ".join(map(str, masks))), " ").cast("array<long>")
    trigram_code = F.conv(trigram, 36, 10).cast("int")
    return let(
        trigram_code,
        lambda code: F.bit_get(lookup_table[(code / 36).cast("int")], code % 36) == 1,
    )


@dataclass(frozen=True)
class SecretForest:
    """A corpus dictionary and one SQL expression per tree, each predicting 1 or 0 from a candidate's features ``f``."""

    dictionary: Sequence[str]
    trees: Sequence[str]

    def scores(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature struct in an array column."""
        return F.expr(
            f"transform({features_col}, f -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    num_trees: int = 25,
    max_depth: int = 10,
    max_examples: int = 50_000,
    seed: int = 0,
) -> SecretForest:
    """Train the forest on labelled findings: ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

    Samples at most ``max_examples`` rows by hash. Drops rows with a null candidate or label, and raises
    ``ValueError`` if none remain.
    """
    input_cols = [F.col(name) for name in ("candidate", "before", "after", "path")]
    labelled = findings.select(*input_cols, "is_secret").dropna(
        subset=["candidate", "is_secret"]
    )
    sample = stored(
        labelled.orderBy(F.xxhash64(*input_cols), "is_secret").limit(max_examples)
    )
    if sample.isEmpty():
        raise ValueError("There are no labelled findings to learn from.")
    before = F.right("before", F.lit(CONTEXT_CHARACTERS))
    after = F.left("after", F.lit(CONTEXT_CHARACTERS))
    feature_struct = features(
        F.col("candidate"), before, after, F.col("path"), dictionary
    )
    train_df = stored(
        sample.select(
            F.inline(F.array(feature_struct)),
            F.col("is_secret").cast("double").alias("label"),
        )
    )
    names = train_df.drop("label").columns
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    forest = classifier.fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(train_df)
    )
    tree_dumps = [tree.toDebugString.splitlines()[1:] for tree in forest.trees]
    return SecretForest(
        dictionary, [_tree_to_sql(iter(lines), names) for lines in tree_dumps]
    )


def _tree_to_sql(lines: Iterator[str], names: Sequence[str]) -> str:
    """Recursively convert the next node of a tree's ``toDebugString`` output to SQL.

    A node is either a prediction, or a split condition followed by its left branch, an "Else" line and its right branch.
    """
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines, names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, names)
    return f"if(f.{names[int(feature)]} <= {threshold}D, {left_sql}, {right_sql})"


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    path: Column,
    threshold: float = 0.5,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each candidate in ``text`` with ``mask`` if its fraction of tree votes is at least ``threshold``.

    Returns the input columns with the redacted ``text``, ``n_candidates`` and ``secrets``, overwriting input columns
    with those names. ``secrets`` holds each secret's ``start`` (zero-based character offset in the original text),
    ``length`` and ``score``, but not its value. ``path`` is the document's source path.

    Produces one row per input row, including duplicates, and requires no ID. Null or empty text is unchanged, and a
    null path is treated as empty. Texts are never truncated. Empty input returns no rows.
    """
    text = F.col("text")
    candidates = F.col("candidates")
    gaps = F.col("gaps")

    def extract_features(candidate: Column, context: Column) -> Column:
        return features(
            candidate,
            context["before"],
            context["after"],
            F.col("path"),
            forest.dictionary,
        )

    def build_finding(score: Column, index: Column) -> Column:
        length = F.length(candidates[index])
        return F.struct(
            (F.col("ends")[index] - length).alias("start"),
            length.alias("length"),
            score.alias("score"),
        )

    segment_lengths = F.transform(
        candidates, lambda candidate, index: F.length(gaps[index]) + F.length(candidate)
    )
    column_exprs = {
        "candidates": F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0
        ),
        "gaps": F.when(F.size(candidates) > 0, F.split(text, CANDIDATE_PATTERN)),
        "described": F.zip_with(
            candidates, contexts(candidates, gaps), extract_features
        ),
        "scores": forest.scores("described"),
        "ends": running_totals(segment_lengths),
    }
    working_df = with_working_columns(docs, "text", path=path.cast("string"))
    for name, value in column_exprs.items():
        working_df = with_column_no_pushdown(working_df, name, value)
    replacements = F.zip_with(
        candidates,
        "scores",
        lambda candidate, score: F.when(score < threshold, candidate).otherwise(mask),
    )
    return restored(
        working_df,
        docs,
        text=F.coalesce(interleave_text(gaps, replacements), text),
        n_candidates=F.size(candidates),
        secrets=F.filter(
            F.transform("scores", build_finding),
            lambda finding: finding["score"] >= threshold,
        ),
    )
