"""Replace personal data with keyed surrogates of the same type, gender, script and format."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltally.frames import with_column_no_pushdown, create_literal_df, union_all
from calltally.llm.expressions import let, interleave_text
from calltally.llm.pii_entities import (
    DIGIT_KINDS,
    GIVEN_NAMES,
    SURNAME_ENDING,
    GivenNames,
    parse_mention,
    luhn_remainder,
    mention_pattern,
    extract_capitalised_pair_words,
    pattern_with_given_names,
    pattern_with_short_forms,
)
from calltally.llm.steps import restored, with_working_columns, stored

# After this many collisions, treat the format as saturated and lengthen later candidates by one character.
ATTEMPTS_PER_LENGTH = 4
MAX_ATTEMPTS = 64
ENTITIES_TYPE = "array<struct<kind:string,surrogate:string>>"

# A character is replaced by one from the alphabet of the first pattern that it matches.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "".join(map(chr, range(0x0628, 0x063B))),
    r"\p{IsHebrew}": "".join(map(chr, range(0x05D0, 0x05EB))),
    r"\p{IsDevanagari}": "".join(map(chr, range(0x0915, 0x0939))),
    r"\p{IsHan}": "".join(map(chr, range(0x4E00, 0x4E40))),
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}


def replace_pii(
    docs: DataFrame, key: bytes, *, given_names: GivenNames | DataFrame = GIVEN_NAMES
) -> DataFrame:
    """Rewrite ``text`` with a surrogate for each name, email address, phone, card or national id number and IP address.

    Surrogates preserve the original's format, case and script. Cards keep their network and a valid check digit, phone
    numbers their country code, and names their title and gender. Entities map one-to-one to surrogates across the
    corpus, regardless of formatting. Apart from given names, which are permuted, no surrogate occurs in the original
    corpus. If a text contains a full name, standalone occurrences of its parts in that text are also replaced.

    Names are detected after a title or one of ``given_names``: either lists by group, or a DataFrame of any size with
    ``name`` and ``group`` columns that is joined to the texts' capitalised word pairs. A name listed in several groups
    is assigned to the group that sorts first.

    Surrogates are derived with HMAC-SHA-256 under ``key``. They are deterministic for a given corpus and key, and
    cannot be reversed without the key. The key is visible in the query plan, so treat Spark's logs as secret too.

    Returns the input columns with the rewritten ``text`` and ``entities``, the ``kind`` and ``surrogate`` of each
    replacement in order; an existing ``entities`` column is overwritten. Each input row, including duplicates, yields
    one output row, and no id is required. Null and empty texts are unchanged, texts are never truncated, and empty
    input returns no rows.
    """
    if not isinstance(given_names, DataFrame):
        name_rows = [
            (name, group) for group, names in given_names.items() for name in names
        ]
        given_names = create_literal_df(
            docs.sparkSession, name_rows, "name string, group string"
        )
    name_mapping = _build_name_mapping(given_names, key)
    text = F.col("text")
    rows = with_working_columns(docs, "text")
    may_have_pii = F.coalesce(text.rlike(mention_pattern()), F.lit(False))

    # Only materialize and shuffle texts that may contain PII; the rest pass through unchanged from a second scan.
    candidates = stored(
        rows.filter(may_have_pii).withColumn("row_id", F.monotonically_increasing_id())
    )
    row_name_maps = (
        candidates.select(
            "row_id",
            F.explode_outer(extract_capitalised_pair_words(text)).alias("name"),
        )
        .join(name_mapping, "name")
        .groupBy("row_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "successor"))).alias(
                "swaps"
            )
        )
    )
    row_names = F.map_keys("swaps")
    row_pattern = F.col("own_pattern")
    with_names = candidates.join(row_name_maps.hint("shuffle_hash"), "row_id", "left")
    parsed = F.transform(
        F.regexp_extract_all(text, row_pattern, 0),
        lambda mention: parse_mention(mention, row_names),
    )
    row_mentions = F.transform(
        parsed,
        lambda m: m.withField("head", _replace_given_names(m["head"], F.col("swaps"))),
    )
    segmented = stored(
        with_column_no_pushdown(
            with_names,
            "own_pattern",
            pattern_with_short_forms(text, pattern_with_given_names(row_names)),
        )
        .withColumns({"gaps": F.split(text, row_pattern), "mentions": row_mentions})
        .drop("text", "own_pattern", "swaps")
    )
    mentions = segmented.select("row_id", F.posexplode("mentions")).select(
        "row_id", "pos", "col.*"
    )
    surrogates = assign_surrogates(
        mentions.filter(F.col("value") != ""), key, name_mapping
    )
    formatted = F.concat("head", _format_surrogate(F.col("surrogate")), "tail")
    replacements = (
        mentions.join(surrogates, ["kind", "canonical"], "left")
        .groupBy("row_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("pos", "kind", formatted.alias("surrogate")))
            ).alias("new")
        )
    )
    entities = F.transform(
        F.filter("new", lambda m: m["kind"].isNotNull()), lambda m: m.dropFields("pos")
    )
    new_text = F.coalesce(
        interleave_text(F.col("gaps"), F.col("new.surrogate")), F.col("gaps")[0]
    )
    joined = segmented.join(replacements, "row_id", "left")
    empty_entities = F.array().cast(ENTITIES_TYPE)
    rewritten = restored(
        joined, docs, text=new_text, entities=F.coalesce(entities, empty_entities)
    )
    unchanged = restored(
        rows.filter(~may_have_pii), docs, text=text, entities=empty_entities
    )
    return rewritten.union(unchanged)


def assign_surrogates(
    mentions: DataFrame, key: bytes, given_names: DataFrame
) -> DataFrame:
    """Assign each distinct ``kind`` and ``canonical`` pair a unique ``surrogate`` that matches no real value.

    Each attempt generates one candidate per entity. If several entities get the same unused candidate, it goes to the
    smallest ``canonical`` value. Unassigned entities are retried.
    """
    entity_keys = ["kind", "canonical"]
    pending = stored(mentions.select(*entity_keys).distinct())
    reserved = given_names.select(
        F.lit("name").alias("kind"), F.lower("name").alias("surrogate")
    )
    used = [pending.toDF("kind", "surrogate"), reserved]
    assigned = []
    has_surname_suffix = F.col("surrogate").rlike(f"^[^@]{{2,}}{SURNAME_ENDING}$")
    for attempt in range(MAX_ATTEMPTS):
        accepted = stored(
            pending.select(
                *entity_keys,
                F.explode(F.array(_propose_surrogate(key, attempt))).alias("surrogate"),
            )
            .filter(~has_surname_suffix)
            .join(union_all(used), ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("canonical").alias("canonical"))
        )
        assigned.append(accepted)
        used.append(accepted.drop("canonical"))
        pending = stored(pending.join(accepted, entity_keys, "left_anti"))
        if pending.isEmpty():
            return union_all(assigned)
    raise ValueError(
        f"The corpus leaves no free surrogates of the kind {pending.first().kind}."
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute a hex-encoded HMAC-SHA-256 (RFC 2104) using Spark SQL's ``sha2``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_pad, F.unhex(F.sha2(F.concat(inner_pad, message.cast("binary")), 256))
        ),
        256,
    )


def _propose_surrogate(key: bytes, attempt: int) -> Column:
    kind = F.col("kind")
    value = F.col("canonical")
    extra_chars = attempt // ATTEMPTS_PER_LENGTH

    def generate_candidate(seed: Column) -> Column:
        def scramble(template: Column) -> Column:
            padding = F.repeat(
                F.regexp_replace(template, r"[^\p{L}\p{N}]", ""), extra_chars
            )
            return _scramble_characters(
                F.concat(template, F.left(padding, F.lit(extra_chars))), seed
            )

        def generate_octet(original: Column, index: Column) -> Column:
            low = F.lit(1) if extra_chars else F.pow(10, F.length(original) - 1)
            high = F.lit(255) if extra_chars else F.least(low * 10, F.lit(255))
            return (
                (low + F.pmod(F.xxhash64(seed, index), (high - low).cast("long")))
                .cast("int")
                .cast("string")
            )

        def append_check_digit(body: Column) -> Column:
            return F.concat(
                body,
                F.pmod(-luhn_remainder(F.concat(body, F.lit("0"))), F.lit(10)).cast(
                    "string"
                ),
            )

        tld = F.regexp_extract(value, r"\.[^.]+$", 0)
        card_body = F.concat(
            F.left(value, F.lit(1)), scramble(F.regexp_extract(value, ".(.*).", 1))
        )
        return (
            F.when(
                kind == "email",
                F.concat(scramble(F.regexp_extract(value, r"(.*)\.", 1)), tld),
            )
            .when(
                kind == "ip",
                F.array_join(F.transform(F.split(value, r"\."), generate_octet), "."),
            )
            .when(kind == "card", let(card_body, append_check_digit))
            .otherwise(scramble(value))
        )

    return let(
        hmac_sha256(key, F.concat_ws("\n", kind, F.lit(str(attempt)), value)),
        generate_candidate,
    )


def _scramble_characters(template: Column, seed: Column) -> Column:
    """Replace digits with digits, and letters with same-script vowels or consonants. Keep other characters."""

    def replace_character(character: Column, index: Column) -> Column:
        options = [
            F.when(character.rlike(pattern), alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        ]
        position_hash = F.xxhash64(seed, index)
        return let(
            F.coalesce(*options, character),
            lambda alphabet: F.substr(
                alphabet,
                F.pmod(position_hash, F.length(alphabet)).cast("int") + 1,
                F.lit(1),
            ),
        )

    return F.array_join(F.transform(F.split(template, ""), replace_character), "")


def _format_surrogate(surrogate: Column) -> Column:
    """Apply the separators or casing of the mention's ``value`` to a surrogate. Null becomes an empty string."""
    value = F.col("value")
    characters = F.split(surrogate, "")

    def match_case(character: Column, index: Column) -> Column:
        return F.when(
            F.substr(value, index + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(character)
        ).otherwise(character)

    with_separators = interleave_text(F.split(value, "[0-9]"), characters)
    with_case = F.array_join(F.transform(characters, match_case), "")
    return F.coalesce(
        F.when(F.col("kind").isin(*DIGIT_KINDS), with_separators).otherwise(with_case),
        F.lit(""),
    )


def _build_name_mapping(given_names: DataFrame, key: bytes) -> DataFrame:
    """Map each ``name`` to a different, unique ``successor``: the next name in its group in cyclic HMAC order."""
    names = (
        given_names.select("name", "group")
        .dropna()
        .groupBy("name")
        .agg(F.min("group").alias("group"))
    )
    group_window = Window.partitionBy("group").orderBy(hmac_sha256(key, F.col("name")))
    next_name = F.coalesce(
        F.lead("name").over(group_window), F.first("name").over(group_window)
    )
    name_mapping = stored(names.select("name", next_name.alias("successor")))
    if not name_mapping.filter(F.col("name") == F.col("successor")).isEmpty():
        raise ValueError("Each group of given names needs at least two.")
    return name_mapping


def _replace_given_names(text: Column, name_map: Column) -> Column:
    """Replace each given name in ``text`` with its value in ``name_map``."""
    replaced = F.transform(
        F.split(text, " "),
        lambda word: F.coalesce(F.try_element_at(name_map, word), word),
    )
    return F.array_join(replaced, " ")
