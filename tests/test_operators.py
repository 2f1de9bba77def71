"""Compare the generic operators with brute-force results, with and without hot-key splitting."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import groupby

import pytest

from legwork.operators import running
from legwork.operators.components import connected_components, links_within_groups
from legwork.operators.groups import SkewAwareGroups
from legwork.operators.intervals import with_nearest_time, find_overlapping_spans
from legwork.operators.joins import lookup_join, bloom_lookup_join
from legwork.operators.quantiles import describe_values
from legwork.operators.rows import merge_counts, keep_first
from legwork.session import session_settings
from legwork.sources.tables import create_local_df
from tests.support import count_shuffled_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("both_paths")

SKEWED_KEYS = ["hot"] * 20 + [None] * 10 + [f"key{number}" for number in range(30)]


@pytest.fixture
def chance():
    return random.Random(11)


def test_running_values_match_brute_force(spark, chance):
    rows = [
        (
            chance.choice(SKEWED_KEYS),
            n,
            chance.choice([None, *range(50)]),
            chance.randrange(9),
        )
        for n in range(300)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values, weights = [None, *(row[2] for row in group), None], [
            row[3] for row in group
        ]
        for position, row in enumerate(group, start=1):
            prefix_max = max(
                (value for value in values[: position + 1] if value is not None),
                default=None,
            )
            suffix_min = min(
                (value for value in values[position:] if value is not None),
                default=None,
            )
            sums = sum(weights[:position]), sum(weights[position - 1 :])
            expected.append(
                (
                    row[1],
                    values[position - 1],
                    values[position + 1],
                    position,
                    *sums,
                    prefix_max,
                    suffix_min,
                )
            )

    columns = {
        "before": running.lag_value("value"),
        "after": running.following("value"),
        "place": running.row_number(),
        "so_far": running.running_sum("weight"),
        "from_here": running.reverse_running_sum("weight"),
        "highest": running.running_max("value"),
        "lowest": running.reverse_running_min("value"),
    }
    df = create_local_df(spark, rows, "key string, id int, value int, weight int")
    assert collect_sorted_tuples(
        SkewAwareGroups.of(df, ["key"]).order_by("id").scan(**columns).rows(),
        "id",
        *columns,
    ) == sorted(expected)


def test_number_rows(spark, chance):
    ids = chance.sample(range(10**6), 500)
    numbered = running.number_rows(
        create_local_df(spark, [(n,) for n in ids], "id int"), ["id"], "place"
    )
    assert collect_sorted_tuples(numbered, "place", "id") == list(
        enumerate(sorted(ids), start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_null_safe_and_loses_no_rows(spark, chance, how):
    rows = [(row_id, chance.choice(SKEWED_KEYS)) for row_id in range(300)]
    lookup = {None: 1, "key1": 2, "absent": 3} | ({"hot": 4} if how != "left" else {})
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = create_local_df(spark, lookup.items(), "key string, value int")
        joined = collect_sorted_tuples(
            lookup_join(
                create_local_df(spark, rows, "id int, key string"),
                lookup_df,
                ["key"],
                how,
            )
        )
    assert (
        joined
        == {
            "inner": [(*row, lookup[row[1]]) for row in rows if row[1] in lookup],
            "left": [(*row, lookup.get(row[1])) for row in rows],
            "semi": [row for row in rows if row[1] in lookup],
            "anti": [row for row in rows if row[1] not in lookup],
        }[how]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_lookup_join_matches_lookup_join_and_reduces_shuffle(spark, how):
    df = spark.range(4000).selectExpr("id", "nullif(string(id % 2000), '0') AS key")
    lookup_df = spark.range(0, 2400, 20).selectExpr(
        "nullif(string(id), '0') AS key", "id AS value"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = bloom_lookup_join(df, lookup_df, ["key"], how)
        assert collect_sorted_tuples(joined) == collect_sorted_tuples(
            lookup_join(df, lookup_df, ["key"], how)
        )
        assert 200 <= count_shuffled_rows(joined, "id") < 250


def test_exact_quantiles(spark, chance):
    rows = [
        (chance.choice(SKEWED_KEYS), chance.choice([None, *range(40)]))
        for _ in range(600)
    ]
    probabilities = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    stats_df = describe_values(
        create_local_df(spark, rows, "key string, value int"),
        ["key"],
        "value",
        probabilities,
    )
    results = {key: stats for key, *stats in collect_sorted_tuples(stats_df)}
    assert results.keys() == {key for key, value in rows if value is not None}
    for key, stats in results.items():
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        quantiles = [
            values[math.ceil(len(values) * probability) - 1]
            for probability in probabilities.values()
        ]
        assert stats == pytest.approx(
            [len(values), sum(values) / len(values), *quantiles]
        )


def test_overlapping_spans(spark, chance):
    starts = [chance.randrange(1500) for _ in range(600)]
    lengths = [0, 0, 1, 2, 5, 40]
    spans = [
        (
            span_id,
            chance.choice(SKEWED_KEYS),
            chance.choice("aaab"),
            start,
            start + chance.choice(lengths),
        )
        for span_id, start in enumerate(starts)
    ]
    expected = [
        (span_id,)
        for span_id, key, owner, start, end in spans
        if any(
            k == key and o != owner and s <= end and start <= e
            for _, k, o, s, e in spans
        )
    ]
    df = create_local_df(
        spark, spans, "id int, key string, owner string, start int, end int"
    )
    assert 50 < len(expected) < 500
    assert (
        collect_sorted_tuples(
            find_overlapping_spans(df, ["key"], "owner", "start", "end", tie="id"), "id"
        )
        == expected
    )


def test_nearest_time(spark, chance):
    rows = [
        (row_id, chance.choice(SKEWED_KEYS), chance.randrange(60))
        for row_id in range(300)
    ]
    lookup_rows = [
        (chance.choice(SKEWED_KEYS), chance.randrange(0, 60, 2)) for _ in range(60)
    ]

    def find_nearest(key, time):
        return min(
            sorted(t for k, t in lookup_rows if k == key),
            key=lambda t: abs(t - time),
            default=None,
        )

    dfs = create_local_df(spark, rows, "id int, key string, time int"), create_local_df(
        spark, lookup_rows, "key string, time int"
    )
    assert collect_sorted_tuples(with_nearest_time(*dfs, ["key"], "time", "near")) == [
        (*row, find_nearest(*row[1:])) for row in rows
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    shuffled = chance.sample(range(100), 100)
    edges = list(zip(shuffled, shuffled[1:]))
    edges += [(node, node + 1) for node in range(100, 140)]
    edges += [(299, node) for node in range(200, 300)] * 2
    edges += [
        (chance.randrange(300, 500), chance.randrange(300, 500)) for _ in range(120)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_local_df(spark, edges, "node int, other int"))
        )
        == expected
    )


def test_links_within_groups_connects_each_member_to_group_minimum(spark):
    members = spark.range(50).selectExpr("'ticket' AS ticket", "id AS member")
    assert collect_sorted_tuples(
        links_within_groups(members, ["ticket"], "member")
    ) == [(member, 0) for member in range(1, 50)]


def test_keep_first_sorts_nulls_last(spark):
    df = create_local_df(
        spark,
        [(None, None), (None, 2), (None, 1), ("a", None)],
        "key string, value int",
    )
    assert collect_sorted_tuples(keep_first(df, ["key"], ["value"])) == [
        ("a", None),
        (None, 1),
    ]


def test_merge_counts_fills_missing_counts_with_zero(spark):
    dfs = [create_local_df(spark, [(None, 1), ("a", 2)], "key string, x int")]
    dfs.append(create_local_df(spark, [(None, 5)], "key string, y int"))
    assert collect_sorted_tuples(merge_counts(dfs, ["key"])) == [
        ("a", 2, 0),
        (None, 1, 5),
    ]
