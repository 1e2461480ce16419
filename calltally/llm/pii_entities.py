"""PII detection patterns, lists of given names and titles, and mention parsing."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from calltally.llm.expressions import let

GivenNames = Mapping[str, Sequence[str]]

# Common given names, grouped by script and typical gender. A name is only replaced by another from the same group.
GIVEN_NAMES: GivenNames = {
    "Latin, feminine": (
        "Abigail Agnieszka Aisha Alice Amanda Amelia Amy Ana Andrea Angela Anjali Ann Anna Anne Ashley Barbara Betty "
        "Birgit Brenda Brigitte Camille Carmen Carol Carolyn Catherine Charlotte Cheryl Chiara Chloe Chloé Christina "
        "Christine Claire Claudia Cristina Cynthia Céline Danielle Deborah Debra Denise Diana Diane Dolores Donna "
        "Doris Dorothy Elena Elizabeth Emily Emma Evelyn Fatima Frances Francesca Françoise Gabriela Giulia Gloria "
        "Hannah Heather Heike Helen Helga Hélène Ingrid Isabel Isabella Isabelle Jacqueline Jane Janet Janice "
        "Jennifer Jessica Joan Josefa Joyce Judith Judy Julia Julie Karen Karin Katarzyna Katharina Katherine "
        "Kathleen Kathryn Kayla Kelly Kimberly Laura Lauren Leila Lena Linda Lisa Lucia Lucía Léa Manon Margaret "
        "Maria Marie Marilyn Marta Martha Mary María Megan Mei Melissa Mia Michelle Monika Monique Nancy Natalie "
        "Nathalie Nicole Olga Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Ruth Sabine "
        "Samantha Sandra Sara Sarah Sharon Shirley Sofía Sophia Sophie Stephanie Susan Susanne Sylvie Teresa Theresa "
        "Ursula Victoria Yuki"
    ).split(),
    "Latin, masculine": (
        "Aaron Adam Ahmed Alain Alan Albert Alejandro Alexander Ali Amit Andreas Andrew André Anthony Antoine Antonio "
        "Arthur Benjamin Bernard Billy Brandon Brian Bruce Bryan Carl Carlos Charles Christian Christopher Daniel "
        "David Dennis Diego Dieter Donald Douglas Dylan Edward Elijah Eric Ethan Eugene Felix Fernando Florian "
        "Francisco Frank François Gabriel Gary George Gerald Giovanni Giuseppe Gregory Hans Harold Henry Hiroshi Hugo "
        "Ivan Jack Jacob Jacques James Jan Jason Javier Jean Jeffrey Jeremy Jerry Jesse Joe John Jonathan Jorge Jose "
        "Joseph Joshua José João Juan Julien Justin Jürgen Karl Keith Kenneth Kevin Klaus Krzysztof Kyle Larry "
        "Laurent Lawrence Liam Logan Louis Luca Lucas Luis Lukas Manfred Manuel Marco Mark Matthew Matthias Mehmet "
        "Michael Michel Miguel Mohammed Muhammad Nathan Nicholas Nicolas Noah Oliver Omar Pablo Patrick Paul Pedro "
        "Peter Philip Philippe Pierre Piotr Rafael Rahul Ralph Randy Raymond Richard Robert Roger Ronald Roy Russell "
        "Ryan Samuel Scott Sean Sergio Stefan Stephen Steven Terry Thomas Timothy Tyler Uwe Vincent Walter Wayne Wei "
        "Werner William Wolfgang Zachary"
    ).split(),
    "Cyrillic, feminine": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Cyrillic, masculine": "Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Greek, feminine": "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    "Greek, masculine": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
TITLES = (
    "Mr. Mr Mrs. Mrs Ms. Ms Miss Dr. Dr Prof. Herr Frau Mme Sr. Sra. г-н г-жа".split()
)
# Gendered suffixes of Russian and Greek surnames. Suffixes are preserved; family members share the preceding stem.
SURNAME_ENDING = "(?:(?:ов|ев|ин)а?|ский|ская|ος|ου|ης|η|ας|α)"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_SURNAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_CAPITALISED = r"\p{Lu}[\p{L}\p{M}'’-]{0,63}+"
_TITLE = "|".join(map(re.escape, TITLES))
_NAME_START = (
    rf"(?=[\p{{Lu}}{''.join(title[0] for title in TITLES if title.islower())}])"
)
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
)
_NUMBERS = {
    "ip": rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])",
    "card": "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "national_id": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+1[\s.-]?)?(?:\([0-9]{3}\)[\s\p{Punct}]{0,5}|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}"
    ),
}
DIGIT_KINDS = ("card", "national_id", "phone")


def mention_pattern(given_name: str = _CAPITALISED) -> str:
    """Build a regex that matches every kind of PII. All quantifiers are bounded, so matching takes linear time.

    ``given_name`` is the regex for a given name; the default matches any capitalised word.
    """
    name = f"{_NAME_START}(?:(?:{_TITLE}) (?:(?:{given_name}) ){{0,2}}|(?:(?:{given_name}) ){{1,2}}){_SURNAME}"
    return f"{_START}(?:{_EMAIL}|(?=[0-9+(])(?:{'|'.join(_NUMBERS.values())})|{name}){_END}"


def extract_capitalised_pair_words(text: Column) -> Column:
    """Return the distinct words in capitalised word pairs, which may overlap. Only these need a name lookup."""
    pairs = F.regexp_extract_all(
        text,
        F.lit(f"{_NAME_START}{_START}(?=((?:{_TITLE}|{_CAPITALISED}) {_SURNAME}))"),
        1,
    )
    return F.array_distinct(
        F.flatten(F.transform(pairs, lambda pair: F.split(pair, " ")))
    )


def pattern_with_given_names(names: Column) -> Column:
    """Build a per-row regex from ``names``, the given names found via :func:`extract_capitalised_pair_words`."""
    alternatives = F.concat_ws("|", F.sort_array(names), F.lit("(?!)"))
    return F.replace(F.lit(mention_pattern("<given>")), F.lit("<given>"), alternatives)


def pattern_with_short_forms(text: Column, pattern: Column) -> Column:
    """Extend ``pattern`` to also match standalone parts of the full names found in ``text``."""
    mentions = F.array_distinct(F.regexp_extract_all(text, pattern, 0))
    names = F.filter(mentions, lambda mention: _classify_mention(mention) == "name")
    name_parts = F.array_except(
        F.flatten(F.transform(names, lambda name: F.split(name, " "))), F.lit(TITLES)
    )
    alternatives = F.array_join(
        F.array_append(F.sort_array(name_parts, asc=False), "(?!)"), "|"
    )
    return F.concat(
        pattern, F.lit(f"|{_START}(?=\\p{{Lu}})(?:"), alternatives, F.lit(f"){_END}")
    )


def parse_mention(mention: Column, given_names: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``head``, the identifying ``value``, ``tail`` and ``canonical``.

    ``canonical`` is the value with case and formatting normalized, so it is equal for all mentions of an entity.
    ``kind`` is null for card-like numbers that fail the Luhn check, and ``value`` is empty if no lookup is needed.
    """

    def split_mention(kind: Column) -> Column:
        ends_in_given_name = F.array_contains(
            given_names, F.substring_index(mention, " ", -1)
        )
        parts_pattern = (
            F.when(
                kind.isNull() | ((kind == "name") & ends_in_given_name), "(?s)(.*)()()"
            )
            .when(kind == "name", rf"(.* |)(\S\S+?)({SURNAME_ENDING}?)$")
            .when(kind == "phone", r"(?s)(\+[17]|\+[0-9]{2}|)(.*)()")
            .otherwise("(?s)()(.*)()")
        )
        head, value, tail = (
            F.regexp_extract_all(mention, parts_pattern, group)[0]
            for group in (1, 2, 3)
        )
        canonical = F.when(kind.isin(*DIGIT_KINDS), _extract_digits(value)).otherwise(
            F.lower(value)
        )
        fields = {
            "kind": kind,
            "head": head,
            "value": value,
            "tail": tail,
            "canonical": canonical,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    return let(_classify_mention(mention), split_mention)


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _classify_mention(mention: Column) -> Column:
    kind = F.when(mention.contains("@"), "email")
    for name, pattern in _NUMBERS.items():
        validated_kind = (
            F.when(luhn_remainder(mention) == 0, name) if name == "card" else name
        )
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), validated_kind)
    return kind.otherwise("name")
