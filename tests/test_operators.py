"""Test the generic operators against plain Python references, with both default and skew-handling plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from calltally.frames import create_literal_df
from calltally.operators import ordered
from calltally.operators.compare import compare_tables
from calltally.operators.components import connected_components
from calltally.operators.constraints import (
    Check,
    ForeignKey,
    MaxLength,
    NotNull,
    PrimaryKey,
    count_violations,
)
from calltally.operators.groups import (
    highest_first,
    lowest_first,
    with_group_totals,
    with_ranks,
)
from calltally.operators.lookup import lookup, prefilter
from calltally.operators.skew import find_hot_groups, fits_broadcast, is_small
from calltally.operators.versions import latest_version
from tests.comparing import assert_same_rows, physical_plan

SCHEMA = "team string, id int, value int"
_rng = random.Random(0)
ROWS = [
    (
        _rng.choice(["hot", "hot", None, f"cold{row_id % 40}"]),
        row_id,
        _rng.choice([None, *range(25)]),
    )
    for row_id in _rng.sample(range(1000), 240)
]


def get_sorted_group(row: tuple, descending: bool = False) -> list[tuple]:
    return sorted(
        (other for other in ROWS if other[0] == row[0]),
        key=lambda other: other[1],
        reverse=descending,
    )


@pytest.mark.parametrize("descending", [False, True])
def test_scan_in_order_matches_reference(any_spark, descending):
    result_df = ordered.scan_in_order(
        create_literal_df(any_spark, ROWS, SCHEMA),
        ["team"],
        ["id"],
        descending,
        place=ordered.position(),
        size=ordered.group_size(),
        total=ordered.sum_before("value"),
        most=ordered.max_before("value"),
        least=ordered.min_before("value"),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
    )
    expected = []
    for row in ROWS:
        group = get_sorted_group(row, descending)
        row_index = group.index(row)
        preceding_values = [
            value for _, _, value in group[:row_index] if value is not None
        ]
        neighbours = [
            (group[index][2],) if 0 <= index < len(group) else None
            for index in (row_index - 1, row_index + 1)
        ]
        extremes = max(preceding_values, default=None), min(
            preceding_values, default=None
        )
        expected.append(
            (
                *row,
                row_index + 1,
                len(group),
                sum(preceding_values),
                *extremes,
                *neighbours,
            )
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("descending", [False, True])
def test_concat_in_order_matches_reference(any_spark, descending):
    df = create_literal_df(any_spark, ROWS, SCHEMA).withColumn(
        "text", F.col("id").cast("string")
    )
    groups = {row[0]: get_sorted_group(row, descending) for row in ROWS}
    assert_same_rows(
        ordered.concat_in_order(df, ["team"], ["id"], "text", "|", descending),
        [
            (team, len(group), "|".join(str(row[1]) for row in group))
            for team, group in groups.items()
        ],
    )


@pytest.mark.parametrize("keys", [["team"], []])
def test_ties_share_a_rank_and_leave_gaps(any_spark, keys):
    rows = [row for row in ROWS if row[2] is not None]
    df = create_literal_df(any_spark, rows, SCHEMA)
    ranked_df = with_ranks(
        df, keys, up=lowest_first("value"), down=highest_first("value")
    )
    expected = []
    for team, row_id, value in rows:
        group_values = [other[2] for other in rows if other[0] == team or not keys]
        expected.append(
            (
                team,
                row_id,
                value,
                1 + sum(v < value for v in group_values),
                1 + sum(v > value for v in group_values),
            )
        )
    assert_same_rows(ranked_df, expected)


def test_group_totals(any_spark):
    totals_df = with_group_totals(
        create_literal_df(any_spark, ROWS, SCHEMA), ["team"], total=F.sum("id")
    )
    assert_same_rows(
        totals_df,
        [(*row, sum(other[1] for other in get_sorted_group(row))) for row in ROWS],
    )


def test_lookup_keeps_every_row_once_and_matches_null_keys(any_spark):
    names = {"hot": "busy", None: "blank", "cold1": "quiet", "unused": "idle"}
    lookup_df = create_literal_df(any_spark, names.items(), "team string, name string")
    joined_df = lookup(create_literal_df(any_spark, ROWS, SCHEMA), lookup_df, ["team"])
    assert_same_rows(joined_df, [(*row, names.get(row[0])) for row in ROWS])


@pytest.mark.parametrize(
    ("limit", "rows_left"),
    [(100_000, 5_001), (1_000, 5_093), (100, 19_993), (-1, 99_993)],
)
def test_prefilter_keeps_all_matches_and_selectivity_depends_on_broadcast_threshold(
    spark, limit, rows_left
):
    """The prefilter uses exact keys, blocks of 100, blocks of 10,000, or only the key range.

    The range filter always removes the seven rows with the lowest keys.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    history_df = session.range(100_000).withColumn(
        "ref", F.format_string("CL%07d", "id")
    )
    unmatched_keys_df = create_literal_df(session, [[None], ["z"]], "ref string")
    keys_df = (
        history_df.filter("id = 7 OR id >= 95000")
        .select("ref")
        .union(unmatched_keys_df)
    )
    filtered_df = prefilter(history_df, keys_df, "ref")
    assert filtered_df.count() == rows_left
    assert filtered_df.join(keys_df, "ref").count() == 5_001


@pytest.fixture
def lopsided(spark):
    """Return 600,000 skewed rows, half with key 0, with broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(600_000).withColumn(
        "key", F.col("id") % 2 * (F.col("id") % 1000)
    )


def test_find_hot_groups_detects_only_hot_key(lopsided):
    assert [row.key for row in find_hot_groups(lopsided, ["key"]).groups.collect()] == [
        0
    ]
    assert find_hot_groups(lopsided.filter("key > 0"), ["key"]) is None


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordered.scan_in_order(
            df, ["key"], ["id"], result=ordered.position()
        ),
        lambda df: lookup(
            df,
            df.sparkSession.range(1000).selectExpr("id AS key", "id AS result"),
            ["key"],
        ),
    ],
    ids=["scan", "lookup"],
)
def test_hot_key_is_split_across_partitions(lopsided, operator):
    partition_counts = (
        operator(lopsided)
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("result") >= 0))
        .collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 600_000
    assert max(sizes) < 150_000


def test_table_of_unknown_size_is_neither_small_nor_broadcastable(spark):
    known_size_df = create_literal_df(spark, ROWS, SCHEMA)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), SCHEMA)
    assert is_small(known_size_df) and fits_broadcast(known_size_df)
    assert not is_small(known_size_df.union(unknown_size_df)) and not fits_broadcast(
        unknown_size_df
    )


@pytest.mark.parametrize(("ties", "winner"), [("first", 2), ("last", 3)])
def test_latest_version_breaks_ties_by_arrival_order(spark, ties, winner):
    df = create_literal_df(
        spark, [("a", 1, 5), ("a", 2, 6), ("a", 3, 6), ("a", 4, 4)], SCHEMA
    )
    assert_same_rows(
        latest_version(df, ["team"], "value", ["id"], ties), [("a", winner, 6)]
    )


def max_partition_rows(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_latest_version_sorts_large_input_only_in_bounded_partitions(cramped_spark):
    df = cramped_spark.range(3000, numPartitions=1).withColumn(
        "key", F.col("id") % 1500
    )
    latest_df = latest_version(df, ["key"], "id")
    assert "Sort" not in physical_plan(latest_df).partition("Exchange")[2]
    assert max_partition_rows(latest_df) <= 100
    assert_same_rows(latest_df, [(key + 1500, key) for key in range(1500)])


@pytest.mark.parametrize(("ties", "sign"), [("first", -1), ("last", 1)])
def test_latest_version_reduces_hot_keys_in_large_input_before_shuffle(
    cramped_spark, ties, sign
):
    latest_df = latest_version(
        create_literal_df(cramped_spark, ROWS * 2, SCHEMA),
        ["team"],
        "value",
        ["id"],
        ties,
    )
    assert "Partial" in physical_plan(latest_df)
    expected = {
        max(
            get_sorted_group(row),
            key=lambda r: (r[2] is not None, r[2] or 0, sign * r[1]),
        )
        for row in ROWS
    }
    assert_same_rows(latest_df, expected)


@pytest.mark.parametrize("null_keys", [1, 80])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_is_joined_in_bounded_partitions(cramped_spark, how, null_keys):
    rows = [(row_id, None if row_id < null_keys else row_id) for row_id in range(2000)]
    names = {key: str(key) for key in [None, *range(0, 2000, 2)]}
    lookup_df = create_literal_df(cramped_spark, names.items(), "key long, name string")
    joined_df = lookup(
        create_literal_df(cramped_spark, rows, "id long, key long"),
        lookup_df,
        ["key"],
        how,
    )
    assert max_partition_rows(joined_df) <= 250
    assert_same_rows(
        joined_df,
        [(*row, names.get(row[1])) for row in rows if how == "left" or row[1] in names],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
    ]
    labels_df = connected_components(create_literal_df(spark, edges, "a int, b int"))
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(500)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_comparison_statuses(spark):
    schema = "key string, mean double, name string"
    pairs = {
        None: [(1.0, None), (1.0, None)],
        "close": [(1e6, "x"), (1e6 + 1e-4, "x")],
        "far": [(1.0, "x"), (1.00001, "x")],
        "blank": [(None, "x"), (0.0, "x")],
        "text": [(1.0, ""), (1.0, None)],
        "l": [(0.0, "x"), None],
        "r": [None, (None, None)],
    }
    left_rows, right_rows = (
        [(key, *pair[side]) for key, pair in pairs.items() if pair[side]]
        for side in (0, 1)
    )
    comparison_df = compare_tables(
        create_literal_df(spark, left_rows, schema),
        create_literal_df(spark, right_rows, schema),
        ["key"],
    )
    assert dict(comparison_df.select("key", "status").collect()) == {
        **dict.fromkeys([None, "close"], "matched"),
        **dict.fromkeys(["far", "blank", "text"], "different"),
        "l": "left_only",
        "r": "right_only",
    }


def test_nulls_violate_only_not_null_constraint(spark):
    rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 1, 0),
        ("📞📞", 2, 1),
        ("abc", 3, 1),
        (None, None, None),
        (None, None, 1),
    ]
    parent_df = create_literal_df(spark, [["a"], ["a"]], "team string")
    tables = {"child": create_literal_df(spark, rows, SCHEMA), "parent": parent_df}
    constraints = [
        PrimaryKey("id"),
        ForeignKey("team", "parent"),
        NotNull(["id", "value"]),
        MaxLength({"team": 2}),
        Check("positive", "value > 0"),
    ]
    counts_df = count_violations(tables, {"child": constraints}).drop("table_name")
    assert dict(counts_df.collect()) == {
        "primary_key": 2,
        "foreign_key": 2,
        "not_null": 2,
        "max_length": 1,
        "positive": 1,
    }
