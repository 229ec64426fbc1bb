"""Test the skew-resistant operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyhouse import scratch
from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators import graph
from tallyhouse.operators.graph import component_roots, page_rank
from tallyhouse.operators.ordered import (
    with_running_aggregate,
    as_of_join,
    build_quantile_slices,
    build_hot_key_slices,
    build_value_history,
)
from tallyhouse.operators.skew import SALT_COLUMN, Salting, with_group_aggregate
from tallyhouse.operators.winners import get_max_row_per_key, anti_join_null_safe
from tallyhouse.session import overridden
from tests.support import assert_rows, data_files, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the keys are 0 and a tenth are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 500)
    return spark.range(3000, numPartitions=4).select(key.alias("key"), "id")


def bucket_except_key(excluded_key, width):
    return when(~col("k").eqNullSafe(excluded_key), floor_div(col("n"), width))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, frame, how):
    right_df = frame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key BIGINT, name STRING"
    )
    joined_df = Salting.measure(skewed, ["key"]).join(skewed, right_df, how)
    assert_rows(joined_df, collect_rows(skewed.join(right_df, "key", how)))


def test_salting_splits_only_hot_key(skewed):
    salting = Salting.measure(skewed, ["key"])
    sizes = Counter(collect_rows(salting.scatter(skewed).select("key", SALT_COLUMN)))
    assert max(size for (key, _), size in sizes.items() if key == 0) < 200
    assert {salt for key, salt in sizes if key != 0} == {0}
    with pytest.raises(ValueError):
        salting.join(skewed, skewed, "full")


def test_salting_distributes_identical_rows_from_different_partitions(spark):
    duplicates_df = spark.range(1600, numPartitions=16).select(lit(1).alias("key"))
    assert (
        Salting.measure(duplicates_df, ["key"])
        .scatter(duplicates_df)
        .distinct()
        .count()
        > 4
    )


def test_uniform_keys_are_not_salted(spark):
    assert Salting.measure(spark.range(1000), ["id"]).join_keys == ["id"]


def test_group_aggregate_is_added_to_every_row(skewed):
    rows = collect_rows(skewed.dropna())
    sums = Counter()
    for key, value in rows:
        sums[key] += value
    result = with_group_aggregate(skewed.dropna(), ["key"], "total", col("id"), F.sum)
    assert_rows(result, [(key, value, sums[key]) for key, value in rows])


def test_max_row_per_key_returns_one_intact_row(frame):
    rows = [("k", 1, 9, "z"), ("k", 2, None, "y"), ("k", 2, 0, None), (None, 1, 1, "a")]
    result = get_max_row_per_key(
        frame(rows, "k STRING, seq INT, a INT, b STRING"), ["k"], ["seq"]
    )
    assert_rows(result, rows[2:])


def test_null_safe_anti_join_excludes_matching_null_keys(frame):
    df = frame([(None,), ("",), ("a",)], "k STRING")
    assert_rows(anti_join_null_safe(df, df.filter("k IS NULL"), ["k"]), [("",), ("a",)])


@pytest.mark.parametrize("width", [1, 7, 1000])
@pytest.mark.parametrize("combine, plain", [(F.max, max), (F.sum, sum)])
def test_running_aggregate_is_independent_of_slice_width(frame, width, combine, plain):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, "a", "b"]), n, rng.choice([None, n % 17]))
        for n in range(-50, 50)
    ]
    expected = []
    for key, order, value in rows:
        preceding = [v for k, n, v in rows if k == key and n < order and v is not None]
        expected.append((key, order, value, plain(preceding) if preceding else None))
    df = frame(rows, "k STRING, n BIGINT, v BIGINT")
    slices = bucket_except_key("b", width)
    assert_rows(
        with_running_aggregate(df, ["k"], ["n"], slices, "before", col("v"), combine),
        expected,
    )


def test_quantile_slices_are_robust_to_outliers(spark):
    df = spark.range(1200).union(spark.range(2**62, 2**62 + 1))
    sizes = df.groupBy(build_quantile_slices(df, "id")).count()
    assert max(size for _, size in sizes.collect()) < 200


def test_only_hot_key_is_sliced(skewed):
    sizes = Counter(
        collect_rows(skewed.select("key", build_hot_key_slices(skewed, ["key"], "id")))
    )
    assert max(size for (key, _), size in sizes.items() if key == 0) < 200
    assert {slice_id for key, slice_id in sizes if key != 0} == {None}


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("width", [3, 100, None])
def test_as_of_join_finds_nearest_candidate(frame, forward, width):
    rng = random.Random(3)
    times = [*range(-40, 40), 2**63 - 1, -(2**63)]
    left_rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice(times)) for _ in range(200)
    ]
    right_rows = [
        (rng.choice(["a", "b", None]), rng.choice([*times, None]), None)
        for _ in range(20)
    ]
    right_rows += [
        (key, time, rng.choice("xyz")) for key, time, _ in right_rows[:8] * 2
    ]
    right_rows = right_rows[4:]

    expected = []
    for key, time in set(left_rows):
        sign = 1 if forward else -1
        candidates = [
            (t, name)
            for k, t, name in right_rows
            if None not in (k, t) and k == key and 0 <= sign * (t - time) <= 10
        ]
        nearest = min(
            candidates, key=lambda row: (abs(row[0] - time), row[1] or ""), default=None
        )
        expected.append((key, time, nearest))

    left_df = frame(left_rows, "k STRING, t BIGINT")
    right_df = frame(right_rows, "k STRING, t BIGINT, name STRING")
    slices = width and floor_div(col("t"), width)
    assert_rows(
        as_of_join(left_df, right_df, ["k"], "t", 10, forward, slices), expected
    )


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_value_history_merges_runs_across_slices(frame, width):
    rng = random.Random(4)
    writes = [
        (k, n, rng.choice([None, 1, 1, 1, 2])) for k in "abcd" for n in range(0, 90, 2)
    ]
    writes += [("steady", n, None) for n in range(20)]
    expected = []
    for key, key_writes in groupby(writes, lambda write: write[0]):
        runs = [next(run) for _, run in groupby(key_writes, lambda write: write[2])]
        ends = [start for _, start, _ in runs[1:]] + [None]
        for version, ((_, start, value), end) in enumerate(zip(runs, ends), 1):
            expected.append((key, version, value, start, end))
    df = frame(writes, "k STRING, n BIGINT, v BIGINT")
    assert_rows(
        build_value_history(df, "k", "n", "v", bucket_except_key("d", width)), expected
    )


def test_connected_components_of_long_chain_star_and_cycle(frame):
    chain = random.Random(5).sample(range(1, 200), 120)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    components = [chain, [*range(500, 600), 999], [300, 301, 302]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows(component_roots(frame(edges, "src INT, dst INT")), expected)


def test_graph_jobs_clean_up_intermediate_scratch_files(spark, frame, tmp_path):
    edges = frame([(n, n + 1, 1) for n in range(9)], "src INT, dst INT, weight BIGINT")
    with mock.patch.object(
        scratch, "scratch_folder", lambda _, name: f"{tmp_path}/{name}"
    ):
        component_roots(edges)
        page_rank(edges)
    folders = {path.relative_to(tmp_path).parts[0] for path in data_files(tmp_path)}
    assert folders == {"roots", "ranks"}


def test_page_rank_matches_linear_system_solution(frame):
    """Node 0 is the source of most edges, nodes 12+ are dangling, and node 1 has no in-edges."""
    rng, num_nodes = random.Random(6), 30
    weights = {(0, node): 1 for node in range(2, num_nodes)} | {(1, 0): 2, (3, 3): 1}
    weights |= {
        (rng.randrange(12), rng.randrange(2, num_nodes)): rng.randint(1, 9)
        for _ in range(25)
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[source, target] = weight
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges = frame(
        [(*pair, w) for pair, w in weights.items()], "src INT, dst INT, weight BIGINT"
    )
    _, scores, in_weights = zip(*sorted(collect_rows(page_rank(edges))))
    assert np.abs(np.array(scores) - expected).sum() < 1e-9
    assert list(in_weights) == adjacency.sum(axis=0).tolist()


def test_page_rank_iterations_use_one_task_per_core_and_split_hub_edges(spark, frame):
    edges = frame(
        [(0, leaf, 1) for leaf in range(1, 101)], "src INT, dst INT, weight BIGINT"
    )
    original_propagate = graph._spread
    partition_sizes = {}

    def propagate_spy(masses, transitions, *args):
        partition_sizes.update(
            collect_rows(transitions.groupBy(spark_partition_id()).count())
        )
        return original_propagate(masses, transitions, *args)

    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        with mock.patch.multiple(graph, _spread=propagate_spy, MIN_EDGES_PER_TASK=1):
            scores = page_rank(edges).select("node", "score")
    assert (
        len(partition_sizes) == spark.sparkContext.defaultParallelism
        and max(partition_sizes.values()) < 100
    )
    assert_rows(
        scores, [(0, 1 / 101.85), *((leaf, 1.0085 / 101.85) for leaf in range(1, 101))]
    )


@pytest.mark.parametrize("edges", [10**6, 10**8, 10**10])
def test_page_rank_task_count_is_multiple_of_cores_and_caps_edges_per_task(edges):
    num_tasks = graph._estimate_iteration_tasks(edges, cores=12)
    assert num_tasks % 12 == 0 and edges / num_tasks <= graph.MAX_EDGES_PER_TASK
