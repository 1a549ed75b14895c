"""Tests comparing the operators with single-task reference implementations on skewed data."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import ranking
from starloom.operators.cooccurrence import frequent_pairs
from starloom.operators.graphs import connected_components, page_rank
from starloom.operators.joins import (
    join_every_match,
    join_in_blocks,
    lookup,
    prefilter_by_batch_keys,
    salted_lookup,
)
from starloom.operators.neighbourhoods import neighbourhood_sums
from starloom.operators.ordered import ordered_groups
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.rows import repeat_rows, union_labelled
from starloom.workspace import materialize
from tests.builders import executed_plan, make_dataframe, sum_shuffle_metric
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: one hot key with half the rows, one dominant timestamp and some null keys."""
    rng = random.Random(7)
    keys = ["hot"] * 6 + [None, "", "a", "b", "c", "d"]
    rows = [
        (rng.choice(keys), rng.choice([None, 1, 5, 5, 5, 9]), id_, rng.randint(-5, 40))
        for id_ in range(600)
    ]
    return make_dataframe(spark, "k string, t int, id int, v int", rows).repartition(3)


@pytest.mark.parametrize("key", [["k"], []])
@pytest.mark.parametrize("piece_rows", [1, 20, 10**6])
def test_ordered_groups_match_window_functions(skewed, key, piece_rows):
    actual_df = (
        ordered_groups(skewed, key, ["t", "id"], piece_rows)
        .with_previous(before="v")
        .with_running_total("total", F.col("v"))
        .with_row_number("number")
        .rows()
    )
    window = Window.partitionBy(*key).orderBy("t", "id")
    columns = (F.lag("v"), F.sum("v"), F.row_number())
    assert_rows_equal(
        actual_df,
        skewed.select("*", *(column.over(window) for column in columns)).collect(),
    )


def test_ordered_groups_split_hot_key(skewed):
    chunk_sizes_df = (
        ordered_groups(skewed, ["k"], ["t", "id"], 10)
        .pieces.groupBy("k", "_piece")
        .count()
    )
    assert (
        chunk_sizes_df.agg(F.max("count")).first()[0]
        < skewed.filter("k = 'hot'").count() / 4
    )


def test_row_numbers_are_unique_with_tied_sort_keys(skewed):
    numbered_df = ordered_groups(skewed, [], ["v"], 3).with_row_number("number").rows()
    rows = sorted(numbered_df.select("number", "v").collect())
    assert [row_number for row_number, _ in rows] == list(range(1, 601))
    assert [value for _, value in rows] == sorted(value for _, value in rows)


def test_exact_quantiles_match_builtin_percentile(skewed):
    quantiles = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}
    for column in ("v", "t"):
        expected_df = skewed.groupBy("k").agg(
            F.count(column),
            *(F.percentile(column, quantile) for quantile in quantiles.values()),
        )
        assert_rows_equal(
            exact_quantiles(skewed, ["k"], column, quantiles), expected_df.collect()
        )


def test_first_and_last_per_key_return_whole_rows(spark):
    df = make_dataframe(
        spark, "k int, n int, v string", [(1, 2, None), (1, 1, "a"), (1, None, "b")]
    )
    assert_rows_equal(ranking.first_per_key(df, ["k"], ["n"]), [(1, None, "b")])
    assert_rows_equal(
        ranking.first_per_key(df, ["k"], ranking.nulls_last("n")), [(1, 1, "a")]
    )
    assert_rows_equal(ranking.last_per_key(df, ["k"], ["n"]), [(1, 2, None)])


def test_latest_keeps_ties_and_drops_nulls(spark):
    df = make_dataframe(
        spark, "k int, t int", [(1, 2), (1, 2), (1, 1), (2, None), (None, 3)]
    )
    assert_rows_equal(ranking.latest_with_ties(df, ["k"], "t"), [(1, 2), (1, 2)])


def test_top_per_key_applies_limit_before_shuffle(skewed, settings):
    top_df = ranking.top_per_key(skewed, ["k"], [F.desc("v"), "id"], 3, "place")
    assert ", 3, Partial" in executed_plan(top_df)

    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert_rows_equal(
        ranking.top_per_key(skewed, ["k"], [F.desc("v"), "id"], 3, "place"),
        top_df.collect(),
    )


def test_lookup_is_null_safe_only_when_requested(spark):
    fact_df = make_dataframe(spark, "k int", [(1,), (2,), (None,)])
    dim_df = make_dataframe(spark, "k int, name string", [(1, "one"), (None, "none")])
    assert_rows_equal(
        lookup(fact_df, dim_df, ["k"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows_equal(lookup(fact_df, dim_df, ["k"], "anti"), [(2,), (None,)])
    matched_df = lookup(fact_df, dim_df, ["k"], "inner", nulls_match=True)
    assert_rows_equal(matched_df, [(1, "one"), (None, "none")])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("key", ["id", "nullif(id, 1)"], ids=["never_null", "nullable"])
def test_lookup_allows_aqe_skew_join(spark, settings, how, key):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    fact_df = spark.range(0, 40_000, 1, 4).selectExpr(
        f"IF(id % 10 > 0, 0, {key}) AS k", "id AS v"
    )
    dim_df = spark.range(0, 1000, 1, 2).selectExpr(f"{key} AS k").groupBy("k").count()
    totals_df = lookup(fact_df, dim_df, ["k"], how).groupBy("k").sum("v")
    assert "skew=true" in executed_plan(totals_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_unsalted_lookup(spark, settings, how, nulls_match):
    fact_df = spark.range(0, 6000, 1, 6).selectExpr("array(0, NULL, id)[id % 3] AS k")
    dim_df = make_dataframe(
        spark, "k int, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "none")]
    )
    expected = lookup(fact_df, dim_df, ["k"], how, nulls_match=nulls_match).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    salted_df = salted_lookup(fact_df, dim_df, ["k"], how, nulls_match=nulls_match)
    assert_rows_equal(salted_df, expected)
    assert "_salt" in executed_plan(salted_df)


def test_salted_lookup_and_ordered_groups_recover_from_lost_shuffle_output(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(0, 4000, 1, 4).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    joined_df = salted_lookup(
        fact_df, spark.range(50).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    numbered_df = (
        ordered_groups(joined_df, [], ["id"], 100).with_row_number("number").rows()
    )
    keys = [0 if n % 3 == 0 else n for n in range(4000)]
    expected = [(n, k, -k if k < 50 else None, n + 1) for n, k in enumerate(keys)]
    assert_rows_equal(numbered_df, expected)

    # Simulate executor loss by removing the first map output of every shuffle.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().values().iterator()
    while shuffle_statuses.hasNext():
        if (status := shuffle_statuses.next()).numAvailableMapOutputs():
            status.removeMapOutput(0, block_manager_id)
    assert_rows_equal(numbered_df, expected)


def test_salting_distributes_duplicate_rows_and_skips_broadcast_joins(spark, settings):
    duplicates_df = spark.range(0, 32_000, 1, 32).selectExpr("IF(id < 0, id, 0) AS k")
    dim_df = make_dataframe(spark, "k long, name string", [(0, "zero")])
    assert "_salt" not in executed_plan(salted_lookup(duplicates_df, dim_df, ["k"]))

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    partition_counts_df = (
        salted_lookup(duplicates_df, dim_df, ["k"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 32_000 / 5


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_join_every_match_preserves_duplicates(spark, settings, how, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    fact_df = make_dataframe(spark, "k int", [(1,), (1,), (2,), (None,)])
    dim_df = make_dataframe(
        spark, "k int, v string", [(1, "a")] * 3 + [(1, None), (None, "b")]
    )
    assert_rows_equal(
        join_every_match(fact_df, dim_df, ["k"], how),
        fact_df.join(dim_df, "k", how).collect(),
    )


def test_prefilter_applies_only_to_batches_within_broadcast_limit(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_df = spark.range(100).selectExpr("nullif(id, 0) AS k")
    batch_df = make_dataframe(spark, "k int", [(None,), (7,), (500,)])
    assert_rows_equal(
        prefilter_by_batch_keys(existing_df, batch_df, ["k"]), [(None,), (7,)]
    )
    monkeypatch.setattr("starloom.operators.joins.MAX_BROADCAST_HASHES", 2)
    assert prefilter_by_batch_keys(existing_df, batch_df, ["k"]) is existing_df


def test_block_join_matches_regular_join(skewed):
    left_df = skewed.select("k", "id")
    right_df = skewed.filter("id < 40").select("k", "v")
    assert_rows_equal(
        join_in_blocks(left_df, right_df, ["k"], 16),
        left_df.join(right_df, "k").collect(),
    )


def test_repeat_rows_indexes_are_contiguous_across_array_chunks(spark):
    repeated_df = repeat_rows(
        make_dataframe(spark, "n int", [(1,), (10_000,), (20_001,)]), "n", "i"
    )
    actual_df = repeated_df.groupBy("n").agg(
        F.count("*"), F.count_distinct("i"), F.min("i"), F.max("i")
    )
    assert_rows_equal(actual_df, [(n, n, n, 1, n) for n in (1, 10_000, 20_001)])


def test_union_aligns_by_name_and_preserves_duplicates(spark):
    tables = {
        "x": make_dataframe(spark, "a int", [(1,), (1,)]),
        "y": make_dataframe(spark, "b int, a int", [(2, 3)]),
    }
    assert_rows_equal(
        union_labelled("from", tables), [("x", 1, None), ("x", 1, None), ("y", 3, 2)]
    )


@pytest.mark.parametrize("min_shared", [1, 3])
@pytest.mark.parametrize("block_items", [4, 1000])
def test_frequent_pairs_match_brute_force_counts(spark, min_shared, block_items):
    rng = random.Random(3)
    sizes = [30, 30, 25, 20, *(rng.randint(1, 7) for _ in range(40))]
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )

    basket_items_df = make_dataframe(
        spark, "basket int, item int", rows + rows[:9] + [(None, 1), (1, None)]
    )
    assert_rows_equal(
        frequent_pairs(basket_items_df, min_shared, block_items),
        [
            (a, b, item_counts[a], item_counts[b], n)
            for (a, b), n in pair_counts.items()
            if n >= min_shared
        ],
    )


@pytest.mark.parametrize(("sparse", "block"), [(10**6, 10**6), (100, 10**6), (0, 900)])
def test_neighbourhood_sums_match_brute_force_search(spark, sparse, block):
    rng = np.random.default_rng(4)
    # With a grid spacing of 10, many points lie exactly 50 apart or on a tile boundary.
    clustered = rng.integers([0, -4, -2, 0], [1, 14, 12, 25], (4000, 4)) * [
        1,
        10,
        10,
        1,
    ]
    scattered = rng.integers([0, -300, -300, -30], [2, 300, 300, 40], (500, 4))
    points = np.unique(np.vstack([clustered, scattered]), axis=0)
    values = rng.integers(1, 1000, (len(points), 2))

    kind_diff, dx, dy, day_diff = (
        np.subtract.outer(column, column) for column in points.T
    )
    is_neighbour = (
        (kind_diff == 0) & (dx**2 + dy**2 <= 50**2) & (day_diff >= 1) & (day_diff <= 20)
    )

    def build_rows(measures: np.ndarray) -> list[tuple]:
        rows = np.hstack([points, measures]).tolist()
        return [
            (str(k), x, y, day, n, float(amount))
            for k, x, y, day, n, amount in rows
            if n
        ]

    ddl = "kind string, x int, y int, day int, items long, amount double"
    actual_df = neighbourhood_sums(
        make_dataframe(spark, ddl, build_rows(values)), 50, 20, sparse, block
    )
    assert_rows_equal(actual_df, build_rows(is_neighbour @ values))


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((9, leaf) for leaf in range(1, 9)),
        (50, 50),
        (2, 9),
    ]
    expected = [(node, 100) for node in range(101, 160)] + [
        (node, 1) for node in range(2, 10)
    ]
    assert_rows_equal(
        connected_components(make_dataframe(spark, "a int, b int", edges)), expected
    )


# Node 3 links only to itself, 4 and 5 form a closed cycle, 6 is a dangling node and 7 is isolated.
EDGE_CASE_ROWS = [
    (0, 1, 3),
    (0, 2, 1),
    (1, 0, 1),
    (1, 1, 2),
    (2, 3, 1),
    (2, 6, 4),
    (3, 3, 1),
]
EDGE_CASE_ROWS += [(1, 4, 1), (4, 5, 1), (5, 4, 1)]


@pytest.mark.parametrize(
    ("edges", "hub_edges"),
    [
        (EDGE_CASE_ROWS, 100),
        (EDGE_CASE_ROWS, 2),
        ([(0, 1, 1), (1, 2, 1)], 100),
        ([], 100),
    ],
)
def test_page_rank_matches_closed_form_solution(spark, monkeypatch, edges, hub_edges):
    monkeypatch.setattr("starloom.operators.graphs.HUB_EDGES", hub_edges)
    weights = np.zeros((8, 8))
    for source, target, weight in edges:
        weights[source, target] = weight
    transition_matrix = (
        0.85 * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    )
    visits = np.linalg.solve(np.eye(8) - transition_matrix.T, np.ones(8))

    ranks_df = page_rank(
        spark.range(8).toDF("node"),
        make_dataframe(spark, "source long, target long, weight long", edges),
    )
    scores = [score for _, score in sorted(ranks_df.collect())]
    assert scores == pytest.approx(visits / visits.sum(), rel=1e-6)


def test_page_rank_shuffles_one_aggregate_per_iteration(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = df
        return materialize(df, label)

    monkeypatch.setattr("starloom.operators.graphs.materialize", spy_materialize)
    edges_df = make_dataframe(
        spark, "source long, target long, weight long", [(0, 1, 1), (1, 2, 1)]
    )
    page_rank(spark.range(3).toDF("node"), edges_df)
    partial_sum_counts = [
        line.count("partial_sum")
        for line in executed_plan(materialized["walks"]).splitlines()
    ]
    assert sorted(filter(None, partial_sum_counts)) == [1] * 10 + [12]


def test_page_rank_shuffles_isolated_nodes_only_at_start_of_pass(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = df
        return materialize(df, label)

    monkeypatch.setattr("starloom.operators.graphs.materialize", spy_materialize)
    cycle_df = spark.range(100).selectExpr(
        "id AS source", "(id + 1) % 100 AS target", "1L AS weight"
    )
    page_rank(spark.range(1000).toDF("node"), cycle_df)
    # Shuffle budget: nodes twice, edges once, plus one row per edge in each of the ten iterations.
    assert (
        sum_shuffle_metric(materialized["walks"], "shuffleRecordsWritten")
        <= 2 * 1000 + 100 + 10 * 100
    )


@pytest.fixture
def pass_lengths(monkeypatch) -> list[int]:
    """Record the number of iterations in each PageRank pass run by a test."""
    iteration_counts = []

    def spy_materialize(df, label):
        if label == "walks":
            iteration_counts.append(
                sum(name.startswith("rest_") for name in df.columns)
            )
        return materialize(df, label)

    monkeypatch.setattr("starloom.operators.graphs.materialize", spy_materialize)
    return iteration_counts


def test_self_loops_add_no_page_rank_iterations(spark, pass_lengths):
    edges = [(n, n, n) for n in range(1, 60)] + [(n, 0, 5) for n in range(1, 60)]
    ranks_df = page_rank(
        spark.range(60).toDF("node"),
        make_dataframe(spark, "source long, target long, weight long", edges),
    )
    self_loop_visits = [1 / (1 - 0.85 * n / (n + 5)) for n in range(1, 60)]
    sink_inflow = sum(
        visits * 0.85 * 5 / (n + 5) for n, visits in enumerate(self_loop_visits, 1)
    )
    visits = np.array([1 + sink_inflow, *self_loop_visits])
    assert [score for _, score in sorted(ranks_df.collect())] == pytest.approx(
        visits / visits.sum()
    )
    assert pass_lengths == [10]


def test_page_rank_shortens_final_pass_near_convergence(spark, pass_lengths):
    edges = [(n, n + 1, 1) for n in range(1, 40)] + [(n, 0, 2) for n in range(1, 40)]
    ranks_df = page_rank(
        spark.range(41).toDF("node"),
        make_dataframe(spark, "source long, target long, weight long", edges),
    )
    chain_visits = np.cumsum((0.85 / 3) ** np.arange(40))
    visits = np.array([1 + 0.85 * 2 / 3 * chain_visits[:-1].sum(), *chain_visits])
    assert [score for _, score in sorted(ranks_df.collect())] == pytest.approx(
        visits / visits.sum()
    )
    assert len(pass_lengths) == 2
    assert pass_lengths[1] < 10
