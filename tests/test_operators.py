"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from kilotrace.operators.components import connected_components
from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.kernels import (
    align_to_legs,
    find_block_leg_boundaries,
    build_leg_score_table,
    partial_bootstrap_sums,
)
from kilotrace.operators.pagerank import pagerank
from kilotrace.operators.polygons import AreaIndex
from kilotrace.operators.proximity import (
    DistanceThreshold,
    single_linkage_clusters,
    find_candidate_pairs,
    clique_cell_key,
)
from kilotrace.operators.ranking import split_into_ntiles, value_ranks
from kilotrace.operators.regression import fit_logistic, fit_ridge
from kilotrace.operators.slices import (
    NUM_LANES,
    SLICE_S,
    with_lag_across_slices,
    with_slices,
)
from kilotrace.sources.scratch import checkpoint
from tests.support import assert_same_rows, at, collect_rows


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        components.update(
            dict.fromkeys(
                components[source] | components[target],
                components[source] | components[target],
            )
        )
    return set(components.values())


@pytest.mark.parametrize("may_broadcast", [False, True])
def test_interval_join_finds_each_pair_once(spark, may_broadcast):
    cycle_s = NUM_LANES * SLICE_S
    seconds = [
        cycle * cycle_s + offset
        for cycle in (-1, 0, 1, 3)
        for offset in (-1, 0, 1, SLICE_S)
    ]
    events = [(key, at(second)) for key in ("a", "b", None) for second in seconds]
    intervals = [("a", at(start), at(end)) for start, end in product(seconds, seconds)]

    joined_df = join_intervals(
        spark.createDataFrame(events, "id string, local_ts timestamp_ntz"),
        spark.createDataFrame(
            intervals, "id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
        ),
        "left",
        may_broadcast=may_broadcast,
    )

    expected = []
    for key, ts in events:
        matches = [
            (start, end)
            for interval_key, start, end in intervals
            if interval_key == key and start <= ts <= end
        ]
        expected += [(key, ts, *interval) for interval in matches or [(None, None)]]
    assert Counter(
        joined_df.select("id", "local_ts", "start_ts", "end_ts").collect()
    ) == Counter(expected)


def test_lag_crosses_slice_boundaries(spark):
    seconds = [0, 1, 899, 900, 5000, 9000, 9001, 10**7]
    rows = [
        (key, at(second), None if second == 900 else second)
        for key in ("a", None)
        for second in seconds
    ]
    df = with_slices(
        spark.createDataFrame(rows, "key string, local_ts timestamp_ntz, value int")
    )

    result_df = with_lag_across_slices(
        df, ["key"], ["local_ts"], {"earlier": "value"}
    ).orderBy("key", "local_ts")

    assert [row.earlier for row in result_df.collect()] == [
        None,
        0,
        1,
        899,
        None,
        5000,
        9000,
        9001,
    ] * 2


@pytest.mark.parametrize(
    "values", [[3.0, 1.0, 1.0], [0.0] * 40 + [1e-30, 1.0, 1.0000001, 1e30] * 4 + [7.0]]
)
def test_ranks_split_into_ntiles(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value double")

    ntiles = split_into_ntiles(value_ranks(df, [], "value"), lit(10)).collect()

    expected = [
        (rank, -(-10 * rank // len(values)), value)
        for rank, value in enumerate(sorted(values), start=1)
    ]
    assert (
        sorted(
            (row.before + n + 1, row.part, row.value)
            for row in ntiles
            for n in range(row.copies)
        )
        == expected
    )


def test_connected_components_handles_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(200, n) for n in range(201, 260)]
        + [(1, 0), (7, 7)]
    )
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]

    labels_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )

    assert group_by_label(labels_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_candidate_pairs_are_exactly_those_within_thresholds(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice("ab"), rng.randint(-12, 12), rng.randint(-40, 40))
        for n in range(200)
    ]
    df = spark.createDataFrame(rows, "n int, key string, x int, t int")

    pairs = (
        find_candidate_pairs(
            df, [DistanceThreshold(["x"], 2), DistanceThreshold(["t"], 5)], ["key"]
        )
        .select("a.n", "b.n")
        .collect()
    )

    same_key_pairs = [(a, b) for a, b in product(rows, rows) if a[1] == b[1]]
    assert sorted(pairs) == [
        (a[0], b[0])
        for a, b in same_key_pairs
        if abs(a[2] - b[2]) <= 2 and abs(a[3] - b[3]) <= 5
    ]


def test_single_linkage_handles_dense_and_sparse_points(spark):
    rng = random.Random(3)
    centres = [complex(rng.uniform(-7, 7), rng.uniform(-7, 7)) for _ in range(60)]
    repeated_centres = [
        centre for centre in centres for _ in range(rng.choice([1, 12]))
    ]
    points = [
        centre + complex(rng.gauss(0, 0.1), rng.gauss(0, 0.1))
        for centre in repeated_centres
    ]
    thresholds = [DistanceThreshold(["x", "y"], 1.0)]
    df = spark.createDataFrame(
        [(n, p.real, p.imag) for n, p in enumerate(points)], "n int, x double, y double"
    )

    def is_linked(a, b):
        return expr(f"hypot({a}.x - {b}.x, {a}.y - {b}.y) <= 1")

    clustered_df = single_linkage_clusters(
        df.withColumn("clique", clique_cell_key(thresholds)),
        thresholds,
        ["x", "y"],
        is_linked,
    )

    edges = [
        (i, j)
        for i, p in enumerate(points)
        for j, q in enumerate(points[:i])
        if abs(p - q) <= 1
    ]
    assert group_by_label(
        clustered_df.select("n", "cluster").collect()
    ) == find_connected_components(range(len(points)), edges)


@pytest.mark.parametrize(
    "sources", [range(12), range(7)], ids=["no dead ends", "dead ends"]
)
def test_pagerank_matches_power_iteration(spark, sources):
    rng = random.Random(4)
    edges = [
        (source, target, rng.randint(1, 5))
        for source in sources
        for target in rng.sample(range(1, 12), 5)
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(nodes), 1 / len(nodes))
            for row in weights
        ]
    )
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix

    ranked_df = pagerank(
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
        iterations=7,
    )

    expected = zip(
        nodes,
        weights.sum(1).astype(int).tolist(),
        weights.sum(0).astype(int).tolist(),
        scores.tolist(),
    )
    assert_same_rows(
        ranked_df,
        [
            dict(zip(("node", "out_weight", "in_weight", "score"), row))
            for row in expected
        ],
    )


def test_locates_points_in_concave_and_overlapping_areas(spark):
    rings = {
        "B": [(0, 0), (0, 4), (4, 4), (2, 2), (4, 0)],
        "A": [(0, 4), (0, 6), (1, 6), (1, 3)],
        "0": [(0, 0), (9, 9)],
        "1": [(0, 0), (0, 9), (None, 9), (9, 0)],
    }
    areas_df = spark.createDataFrame(
        rings.items(), "area_code string, boundary array<struct<lat: int, lon: int>>"
    )
    areas_df = areas_df.withColumn(
        "boundary", col("boundary").cast("array<struct<lat: double, lon: double>>")
    )
    cases = {
        (1.0, 1.0): "B",
        (2.0, 1.0): "B",
        (2.0, 2.0): "B",
        (3.0, 1.0): "B",
        (0.0, 2.0): "B",
        (4.0, 4.0): "B",
        (0.5, 3.9): "A",
        (1.0, 5.0): "A",
        (3.0, 2.0): None,
        (4.0, 2.0): None,
        (2.0, -1.0): None,
        (0.0, -1.0): None,
        (80.0, 170.0): None,
    }

    located_df = AreaIndex(areas_df).locate(
        spark.createDataFrame(list(cases), "lat double, lon double")
    )

    assert {
        (row["lat"], row["lon"]): row["area_code"] for row in collect_rows(located_df)
    } == cases


def test_ridge_solves_the_normal_equations(spark):
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [np.ones(50), rng.normal(40, 15, 50), rng.integers(0, 2, 50), np.full(50, 3)]
    )
    outcome = features @ [1, 0.02, -0.5, 0] + rng.normal(size=50)
    rows = np.column_stack([features[:, 1:], outcome]).tolist()

    count, actual = fit_ridge(
        spark.createDataFrame(rows, "a double, b double, c double, outcome double"),
        "abc",
    )

    expected = np.linalg.solve(
        features.T @ features + np.diag([0, 1, 1, 1]), features.T @ outcome
    )
    assert count == 50
    assert list(actual.values()) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("noise", [0, 30], ids=["separable", "noisy"])
def test_logistic_fit_converges_to_zero_gradient(spark, noise):
    rng = np.random.default_rng(6)
    features = np.column_stack(
        [np.ones(60), rng.normal(0, 20, 60), np.append(rng.integers(0, 3, 59), 1e6)]
    )
    outcome = features[:, 1] + rng.normal(0, noise, 60) > 5
    weights = rng.integers(1, 4, 60)
    rows = list(
        zip(*features[:, 1:].T.tolist(), outcome.astype(int).tolist(), weights.tolist())
    )
    df = checkpoint(
        spark.createDataFrame(rows, "a double, b double, outcome int, copies bigint")
    )

    count, coefficients_by_term = fit_logistic(df, "ab")

    coefficients = np.array(list(coefficients_by_term.values()))
    probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
    gradient = features.T @ (weights * (probabilities - outcome)) + coefficients * [
        0,
        1,
        1,
    ]
    assert count == weights.sum()
    assert gradient == pytest.approx(0, abs=1e-5)


@pytest.mark.parametrize("block_steps", [1, 2, 100])
def test_leg_alignment_matches_exhaustive_search(block_steps):
    def score_alignment(scores, legs):
        return scores[np.arange(len(legs)), legs].sum() - 1.5 * (
            scores.shape[1] - len(set(legs))
        )

    rng = np.random.default_rng(7)
    for _ in range(200):
        scores = rng.normal(0, 2, (rng.integers(1, 7), rng.integers(1, 5)))
        candidates = combinations_with_replacement(
            range(scores.shape[1]), scores.shape[0]
        )
        blocks = np.split(scores, range(block_steps, len(scores), block_steps))
        boundaries = find_block_leg_boundaries(
            np.array([build_leg_score_table(block, 1.5) for block in blocks]), 1.5
        )
        actual = np.hstack(
            [
                align_to_legs(block, 1.5, *boundaries[n : n + 2])
                for n, block in enumerate(blocks)
            ]
        )
        assert actual.tolist() == max(
            map(list, candidates), key=lambda legs: score_alignment(scores, legs)
        )


def test_partial_bootstrap_draw_counts_sum_to_group_size():
    draw_counts = [
        partial_bootstrap_sums(np.ones(3), 23, part, 7, 500, seed=8)
        for part in range(1, 8)
    ]
    assert (sum(draw_counts) == 23).all()
    assert [part_counts.mean() for part_counts in draw_counts] == pytest.approx(
        [3, 3, 3, 4, 3, 3, 4], abs=0.3
    )
