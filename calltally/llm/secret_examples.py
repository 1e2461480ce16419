"""Synthetic training data for the secret scanner, for use until a team has labelled its own findings.

All credentials are fake: random characters in real credential formats. Words in the candidates and their context
are sampled from the corpus to be scanned, so the forest learns what is benign in that corpus' languages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.frames import with_column_no_pushdown
from calltally.llm.expressions import let
from calltally.llm.secret_scan import (
    PLACEHOLDER_WORDS,
    SecretForest,
    build_corpus_dictionary,
    train_forest,
)

# Context templates, where "|" marks the position of the candidate.
_SECRET_TEMPLATES = [
    "password=|",
    "PASSWORD=|",
    "db_passwd: |",
    'token = "|"',
    "auth_token=|",
    '"api_key": "|",',
    "client_secret = '|'",
    "export SECRET_KEY=|",
    "postgres://admin:|@db.example.com",
]
_LOOSE_SECRET_TEMPLATES = [
    "Authorization: Bearer |",
    "the token is |",
    '**token** -> "|"',
    "--api-key |",
]
_BENIGN_TEMPLATES = [
    "commit |",
    "sha256: |",
    'checksum = "|"',
    "md5=|",
    "request_id=|",
    "data:image/png;base64,|",
]
_PROSE_TEMPLATES = ["|", "|.", "|!", "(|)", '"|"']
_ORDINARY_PATHS = [
    "",
    "web",
    "forum",
    "src/app/client.py",
    "deploy/run.sh",
    "config/prod.yaml",
    ".env",
]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/quickstart.js",
    "README.md",
]
_ALL_PATHS = [*_ORDINARY_PATHS, *_SAMPLE_PATHS, "package-lock.json"]


def train_default_forest(docs: DataFrame) -> SecretForest:
    """Train a forest on synthetic findings generated from the corpus dictionary of ``docs``."""
    dictionary = build_corpus_dictionary(docs)
    return train_forest(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    rows_per_family: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Generate ``rows_per_family`` labelled findings for each of 12 families of credentials and false positives."""
    rng = _SeededRandomColumns(seed, dictionary)
    assignment_templates = _SECRET_TEMPLATES
    mixed_templates = _SECRET_TEMPLATES + _LOOSE_SECRET_TEMPLATES + _PROSE_TEMPLATES * 3
    hexadecimal = "0123456789abcdef"
    base32 = string.ascii_uppercase + "234567"
    base62 = string.ascii_letters + string.digits

    def random_digest() -> Column:
        return rng.one_of(
            *[rng.characters(hexadecimal, 16, 64)] * 3,
            rng.characters(hexadecimal.upper(), 16, 64),
        )

    def random_token() -> Column:
        return rng.one_of(
            random_digest(),
            random_digest(),
            rng.characters(base62, 16, 48),
            rng.characters(base62 + "+/", 24, 64),
        )

    def random_weak_password() -> Column:
        return F.concat(
            rng.cased(rng.word()),
            rng.characters(string.digits, 2, 4),
            rng.among(["", "!", "#", "$"]),
        )

    issuer_prefix = rng.among(["ghp_", "xoxb-", "sk_live_", "AIza", "glpat-", "eyJ"])
    prefixed_token = F.concat(issuer_prefix, rng.characters(base62, 20, 60))
    access_key = F.concat(rng.among(["AKIA", "ASIA"]), rng.characters(base32, 16, 16))
    key_body = F.repeat(F.concat(rng.characters(base62 + "+/", 64, 64), F.lit("\n")), 3)
    private_key = F.format_string(
        "-----BEGIN %1$s-----\n%2$s-----END %1$s-----", F.lit("PRIVATE KEY"), key_body
    )
    compound_word = rng.cased(
        F.left(F.concat(*(rng.word() for _ in range(6))), rng.number(16, 26))
    )
    identifier = rng.cased(
        F.concat_ws(
            "_", rng.word(), rng.among(PLACEHOLDER_WORDS), rng.word(), rng.word()
        )
    )
    placeholder = rng.one_of(
        rng.cased(F.concat_ws("_", *(rng.among(PLACEHOLDER_WORDS) for _ in range(3)))),
        F.printf(
            rng.among(["${%s}", "<%s>", "{{%s}}", "os.environ[%s]", "%s"]),
            rng.cased(rng.word()),
        ),
        F.repeat(rng.among(["x", "X", "*", "0"]), rng.number(6, 32)),
    )
    families = [
        (True, random_token(), assignment_templates, _ALL_PATHS),
        (
            True,
            F.concat(random_token(), rng.among(["", "", ".", ")", "!!", "***"])),
            assignment_templates,
            _ALL_PATHS,
        ),
        (True, random_token(), _LOOSE_SECRET_TEMPLATES, _ALL_PATHS),
        (
            True,
            rng.one_of(prefixed_token, prefixed_token, prefixed_token, private_key),
            mixed_templates,
            _ALL_PATHS,
        ),
        (True, access_key, mixed_templates, _ALL_PATHS),
        (True, random_weak_password(), assignment_templates, _ORDINARY_PATHS),
        (False, random_weak_password(), assignment_templates, _SAMPLE_PATHS),
        (False, random_token(), _BENIGN_TEMPLATES + _PROSE_TEMPLATES, _ALL_PATHS),
        (
            False,
            rng.characters(string.digits, 16, 24),
            _BENIGN_TEMPLATES + _PROSE_TEMPLATES * 3,
            _ALL_PATHS,
        ),
        (
            False,
            compound_word,
            _PROSE_TEMPLATES * 2 + _LOOSE_SECRET_TEMPLATES,
            _ALL_PATHS,
        ),
        (
            False,
            F.replace(identifier, F.lit("_"), rng.among(["_", "-", "/"])),
            mixed_templates,
            _ALL_PATHS,
        ),
        (False, placeholder, assignment_templates, _ALL_PATHS),
    ]

    def build_finding(
        is_secret: bool, candidate: Column, templates: list[str], paths: list[str]
    ) -> Column:
        template = rng.among(templates)
        return F.struct(
            candidate.alias("candidate"),
            F.concat_ws(
                " ", rng.word(), rng.word(), F.substring_index(template, "|", 1)
            ).alias("before"),
            F.concat_ws(" ", F.substring_index(template, "|", -1), rng.word()).alias(
                "after"
            ),
            rng.among(paths).alias("path"),
            F.lit(is_secret).alias("is_secret"),
        )

    base_df = with_column_no_pushdown(
        spark.range(rows_per_family, numPartitions=1),
        "words",
        _string_array(dictionary),
    )
    return base_df.select(
        F.inline(F.array(*(build_finding(*family) for family in families)))
    )


def _string_array(values: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(values)), "\t")


class _SeededRandomColumns:
    """Pseudorandom columns derived only from the seed and row ``id``, so task retries are deterministic."""

    def __init__(self, seed: int, dictionary: Sequence[str]):
        self._seed = seed
        self._serials = count()
        self._n_words = len(dictionary)

    def number(self, low: int, high: int) -> Column:
        return F.expr(
            f"int(pmod(xxhash64(id, {self._seed}, {next(self._serials)}), {high - low + 1})) + {low}"
        )

    def among(self, values: Sequence[str]) -> Column:
        return F.element_at(_string_array(values), self.number(1, len(values)))

    def one_of(self, *options: Column) -> Column:
        return F.element_at(F.array(*options), self.number(1, len(options)))

    def word(self) -> Column:
        return F.element_at("words", self.number(1, self._n_words))

    def cased(self, text: Column) -> Column:
        return let(
            text,
            lambda value: self.one_of(value, value, F.initcap(value), F.upper(value)),
        )

    def characters(self, alphabet: str, min_length: int, max_length: int) -> Column:
        random_chars = F.expr(
            f"base64(unhex(sha2(concat_ws(' ', id, {self._seed}, {next(self._serials)}), 384)))"
        )
        base64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
        return F.left(
            F.translate(random_chars, base64, (alphabet * 64)[:64]),
            self.number(min_length, max_length),
        )
