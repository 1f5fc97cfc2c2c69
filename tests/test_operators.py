"""Tests comparing generic operators with brute force on skewed inputs (one value in a third of the rows)."""

from itertools import accumulate, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from millage.operators import joins, spelling
from millage.operators.components import with_component
from millage.operators.merging import apply_changes, compare_versions
from millage.operators.ordered import (
    RunningAggregate,
    top_k,
    with_rank,
    with_running_aggregates,
    with_slice,
)
from millage.operators.prefixes import prefix_join
from millage.operators.quantiles import exact_quantiles
from tests.support import (
    LARGE_DATA_SETTINGS,
    frame,
    in_order,
    group_by_label,
    physical_plan,
    rows,
    spark_settings,
    find_connected_components,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        yield


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    facts_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = (
        spark.range(120_000)
        .groupBy(F.expr("id DIV 2 AS key"))
        .agg(F.expr("max(id) AS value"))
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with spark_settings(spark, skew_settings):
        lookup_join_df = joins.lookup_join(facts_df, lookup_df, "key")
        plain_join_df = facts_df.join(lookup_df, "key", "left")
        assert sorted(lookup_join_df.collect()) == sorted(plain_join_df.collect())
        assert "skew=true" in physical_plan(lookup_join_df)
        assert "skew=true" not in physical_plan(plain_join_df)


def test_lookup_join_is_null_safe(spark):
    left_df = frame(spark, "key int", [(None,), (1,), (2,)])
    right_df = frame(spark, "key int, v string", [(None, "a"), (1, "b")])
    assert rows(joins.lookup_join(left_df, right_df, "key")) == [
        (None, "a"),
        (1, "b"),
        (2, None),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = spark.range(10).join(joins.broadcast_if_small(spark.range(100)), "id")
    assert joined_df.count() == 10
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = Random(1)
    values = [
        None,
        0.0,
        -3.5,
        1e-8,
        1e15,
        *[0.047925] * 100,
        *(round(rng.gauss(0.05, 1e-3), 8) for _ in range(200)),
    ]
    samples = [
        (group, value) for group in (None, "a") for value in rng.choices(values, k=700)
    ] + [("one", 2.0)]

    result_df = exact_quantiles(
        frame(spark, "g string, v double", samples), ["g"], "v", range(101)
    )

    expected = []
    for group in (None, "a", "one"):
        ordered = sorted(
            value
            for sample_group, value in samples
            if sample_group == group and value is not None
        )
        expected += [
            (group, p, ordered[max(1, -(-p * len(ordered) // 100)) - 1], len(ordered))
            for p in range(101)
        ]
    assert rows(result_df) == in_order(expected)


def test_running_aggregates_carry_across_slices(spark):
    rng = Random(2)
    samples = [
        (
            rng.choice((None, 1, 2, 2, 2)),
            position,
            rng.choice((None, None, position % 97)),
        )
        for position in range(900)
    ]
    aggregates = {
        "so_far": RunningAggregate("sum", "v"),
        "least_ahead": RunningAggregate("min", "v", "onward"),
        "top": RunningAggregate("max", "v", "all"),
    }

    result_df = with_running_aggregates(
        frame(spark, "g int, place int, v int", samples), ["g"], ["place"], aggregates
    )

    def ignore_nulls(agg_func):
        return lambda acc, x: (
            x if acc is None else acc if x is None else agg_func((acc, x))
        )

    expected = []
    for group in (None, 1, 2):
        group_rows = [row for row in samples if row[0] == group]
        values = [value for _, _, value in group_rows]
        suffix_mins = list(accumulate(values[::-1], ignore_nulls(min)))[::-1]
        group_max = max(filter(None, values))
        expected += [
            (*row, running_sum, suffix_min, group_max)
            for row, running_sum, suffix_min in zip(
                group_rows, accumulate(values, ignore_nulls(sum)), suffix_mins
            )
        ]
    assert rows(result_df) == in_order(expected)


def test_ranking_distributes_tied_values_across_slices(spark):
    tied_df = spark.range(4000).selectExpr("1 AS g", "7 AS value", "id")
    assert rows(with_rank(tied_df, ["g"], ["value", "id"])) == [
        (1, 7, n, n + 1, 4000) for n in range(4000)
    ]
    slice_sizes = rows(
        with_slice(tied_df, ["g", "value", "id"], "slice").groupBy("slice").count()
    )
    assert max(size for _, size in slice_sizes) < 1000


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS g", "id"),
        ["g"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "Partial" in physical_plan(top_df).partition("Exchange")[2]


@pytest.mark.parametrize(
    ("node_type", "edges_per_task"),
    [("string", 10**6), ("string", 40), ("bigint", 150)],
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, node_type, edges_per_task
):
    rng = Random(3)
    to_node_id = (lambda number: f"n\0{number:04}") if node_type == "string" else int
    int_edges = [
        *pairwise(range(400)),
        *pairwise(rng.sample(range(400, 700), 300)),
        *((700, leaf) for leaf in range(700, 1200)),
        *((rng.randrange(1200, 1600), rng.randrange(1200, 1600)) for _ in range(200)),
    ]
    edges = [(to_node_id(src), to_node_id(dst)) for src, dst in int_edges]
    nodes = [to_node_id(number) for number in range(1610)]

    result_df = with_component(
        frame(spark, f"node {node_type}", zip(nodes)),
        "node",
        frame(spark, f"a {node_type}, b {node_type}", edges),
        edges_per_task,
    )

    assert result_df.count() == len(nodes)
    assert group_by_label(rows(result_df)) == find_connected_components(
        [*edges, *zip(nodes, nodes)]
    )


def test_connected_components_of_isolated_nodes(spark):
    nodes_df = spark.range(3)
    assert rows(
        with_component(nodes_df, "id", nodes_df.selectExpr("id", "id AS same"))
    ) == [(0, 0), (1, 1), (2, 2)]


def test_prefix_join_matches_startswith(spark):
    rng = Random(4)
    texts = {"".join(rng.choices("aa🏠%", k=rng.randrange(30))) for _ in range(300)} | {
        "a" * 5000
    }
    terms = [text[: rng.randrange(32)] for text in texts] + [
        "a" * 4999,
        "a" * 5001,
        "a_a",
    ]

    result_df = prefix_join(
        frame(spark, "term string", zip([None, *terms])),
        "term",
        frame(spark, "text string", zip([None, *texts])),
        "text",
        3,
    )

    assert rows(result_df) == in_order(
        {
            (t, text)
            for t in terms
            for text in texts
            if len(t) >= 3 and text.startswith(t)
        }
    )


def edit_distance(a, b):
    costs = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("comparisons_per_filing", [8, 0.02])
def test_close_spellings_match_brute_force(spark, monkeypatch, comparisons_per_filing):
    monkeypatch.setattr(spelling, "COMPARISONS_PER_FILING", comparisons_per_filing)
    rng = Random(5)
    vocabulary = [
        "",
        "a",
        "ab",
        *(f"{''.join(digits)} ELM STREET WEST" for digits in product("123", repeat=4)),
    ]
    vocabulary += [
        "".join(rng.choices("abé", k=rng.randrange(3, 12))) for _ in range(80)
    ]

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(("", "a", "1", "🏠"))
                + text[index + rng.randrange(2) :]
            )
        return text

    queries = [add_typos(text) for text in vocabulary]
    result_df = spelling.close_spellings(
        frame(spark, "t string", zip([None, *queries])),
        frame(spark, "k string", zip(vocabulary)),
    )

    pairs = {
        (a, b, edit_distance(a, b))
        for a in queries
        for b in vocabulary
        if abs(len(a) - len(b)) <= 2
    }
    assert rows(result_df) == in_order(pair for pair in pairs if pair[2] <= 2)


def test_applying_diff_reproduces_new_version(spark):
    old_df = frame(
        spark, "id int, v string", [(1, None), (2, "a"), (3, None), (4, "gone")]
    )
    new_df = frame(spark, "id int, v string", [(1, None), (2, "A"), (3, ""), (5, None)])
    changes_df = compare_versions(old_df, new_df, "id", ["v"])
    assert rows(changes_df.select("key", "action")) == list(
        enumerate(("keep", "update", "update", "delete", "insert"), 1)
    )
    assert rows(apply_changes(old_df, changes_df, "id")) == rows(new_df)
