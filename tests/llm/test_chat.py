"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.llm.chat import ChatTemplate, format_conversations, render_segments
from tests.comparing import assert_same_rows
from tests.llm.corpora import add_conflicting_columns

TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>", "\n", "<|end|>", controls=("<|",), escape="~", loss_on_close=True
)


def make_turns_df(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_segments_and_loss_flags(spark):
    turns = make_turns_df(
        spark, [(1, 5, "assistant", "Hi ### </turn> \\"), (1, 2, "user", "Hello")]
    )
    expected = [("### user:\n", False), ("Hello", False), ("</turn>\n", False)]
    expected += [
        ("### assistant:\n", False),
        ("Hi \\1 \\2 \\0", True),
        ("</turn>\n", False),
    ]
    formatted = format_conversations(
        add_conflicting_columns(turns, "part", "segments", "valid", "roles")
    )
    assert_same_rows(formatted, [(1, 0, 2, expected, True, None)])
    assert [
        loss
        for _, loss in format_conversations(turns, TAGGED_TEMPLATE).first().segments
    ] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "#",
        "### ",
        "</turn>",
        "</turn>\n",
        "<",
        "|",
        "<|end|>",
        "\\",
        "~",
        "0",
        "1",
        "3",
        ":",
        "\n",
        "é😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2000)]
    rows = [
        (i % 100, i, rng.choice(["user", text]), rng.choice(texts))
        for i, text in enumerate(texts)
    ]
    rows += [(100, 0, "assistant", "long ### " * 300_000)]
    formatted = format_conversations(
        make_turns_df(spark, rows), template, turns_per_part=5000
    )
    parsed = formatted.select(
        "conv_id", template.parse(render_segments(F.col("segments")))
    )
    assert_same_rows(
        parsed,
        [
            (conv_id, [row[2:] for row in rows if row[0] == conv_id])
            for conv_id in range(101)
        ],
    )


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_validates_role_order(spark, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product(roles, repeat=length)
    ]
    rows = [
        (conv, turn, roles[letter], "")
        for conv, seq in enumerate(sequences)
        for turn, letter in enumerate(seq)
    ]
    parts = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    ).collect()
    assert (
        sum(part.n_turns for part in parts) == len(rows)
        and max(part.n_turns for part in parts) <= turns_per_part
    )
    assert all(
        part.valid == bool(re.fullmatch("s?ua([ut]a)*", sequences[part.conv_id]))
        for part in parts
    )
    problems = {sequences[part.conv_id]: part.problem for part in parts}
    assert (problems["uaasu"], problems["uau"]) == (
        "'assistant' may not speak when answered",
        "ends when asked",
    )


def test_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 1, None, "b"),
        (1, 1, None, "a"),
        (1, 1, None, "a"),
    ]
    formatted = format_conversations(
        make_turns_df(spark, [*rows, (None, 0, "user", "lost")])
    )
    parts = formatted.orderBy("part").select(
        "valid", ChatTemplate().parse(render_segments(F.col("segments")))
    )
    assert parts.collect() == [
        (False, [("user", ""), ("", "a"), ("", "a"), ("", "b")]),
        (False, [("user", "last")]),
    ]


def test_empty_table(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"escape": "#"},
        {"turn_close": "\n"},
        {"turn_close": "###"},
        {"accepting": ["nowhere"]},
    ],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
