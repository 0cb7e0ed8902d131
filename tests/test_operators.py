"""Tests comparing the generic operators with single-machine reference implementations."""

import random
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from tests.comparison import assert_same_rows, reference_sigma_clip, collect_sorted_rows
from wardlake.operators.clipping import clip_outliers
from wardlake.operators.dedup import (
    COPY_COUNT_COLUMN,
    REPLACED_COLUMN,
    DeduplicationRule,
)
from wardlake.operators.distribution import describe
from wardlake.operators.graph import (
    connected_components,
    link_to_min_node,
    trace_to_roots,
)
from wardlake.operators.moments import paired_moments
from wardlake.operators.neighbours import sorted_neighbourhood_edges
from wardlake.operators.sketches import frequent_keys, stratified_sample

DEDUP_RULE = DeduplicationRule("id", ("seq",), ("seq",))


def make_df(spark, column_names, rows):
    columns = map(list, zip(*rows, strict=True))
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), columns, strict=True)))
    )


@pytest.fixture
def copies():
    rng = random.Random(2)
    ids = [None, *"abcdefgh"]
    values = [None, "x", "y"]
    return [(rng.choice(ids), *rng.choices(values, k=3), seq) for seq in range(40)]


def reference_deduplicate(rows):
    lowest_priority_first = sorted(
        rows, key=lambda row: (row.count(None), row[-1]), reverse=True
    )
    return {row[0]: row for row in lowest_priority_first}


def test_deduplication_keeps_most_complete_then_earliest_record(spark, copies):
    df = make_df(spark, "id a b.c d` seq", copies + copies[:10]).repartition(3)
    counts_by_id = Counter(row[0] for row in copies + copies[:10])
    expected = reference_deduplicate(copies).values()
    assert_same_rows(DEDUP_RULE.survivors(df).collect(), expected)
    with_counts_df = DEDUP_RULE.survivors_with(df)
    assert with_counts_df.columns == [*df.columns, COPY_COUNT_COLUMN]
    assert_same_rows(
        with_counts_df.collect(), [(*row, counts_by_id[row[0]]) for row in expected]
    )


def test_incremental_deduplication_matches_full_deduplication(spark, copies):
    existing_rows = copies[1::4]
    incoming_rows = copies
    existing_df = DEDUP_RULE.survivors(make_df(spark, "id a b c seq", existing_rows))
    incoming_df = DEDUP_RULE.survivors(make_df(spark, "id a b c seq", incoming_rows))
    expected = set(reference_deduplicate(copies).values()) - set(
        reference_deduplicate(existing_rows).values()
    )
    assert_same_rows(
        DEDUP_RULE.improvements(incoming_df, existing_df)
        .drop(REPLACED_COLUMN)
        .collect(),
        expected,
    )


def test_quantiles_are_exact_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    groups = {
        "continuous": [1e9 + rng.gauss(0, 1e3) for _ in range(3001)],
        "repeats": [float(rng.randint(-3, 3)) for _ in range(1000)],
        "pair": [1.0, 2.0],
        "single": [0.1],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    expected = [
        (name, len(v) + 1, len(v), np.mean(v), np.std(v, ddof=len(v) > 1))
        + tuple(np.quantile(v, list(quantiles.values())))
        for name, v in groups.items()
    ]
    df = make_df(spark, "name x", [*rows, ("blank", None)])
    actual = describe(df, ["name"], "x", quantiles).collect()
    assert_same_rows(actual, [*expected, ("blank", 1, 0, *[None] * 6)])


def test_clip_outliers_matches_iterative_sigma_clipping(spark):
    rng = random.Random(4)
    groups = {
        "rounded": [round(rng.lognormvariate(0, 1), 1) for _ in range(3000)],
        "cuts through cells": [1000 + rng.gauss(0, 0.01) for _ in range(3000)]
        + [0.0, 2000.0],
        "both signs": [rng.gauss(0, 1) ** 3 for _ in range(300)] + [0.0, -0.0],
        "one per round": [0.0] * 20 + [10.0**power for power in range(1, 60)],
        **{
            f"on the cut at {c}": [c] * 17 + [c - 3, c + 3]
            for c in (0.0, 7.0, 100.0, 1e6)
        },
        "square overflows": [1.0, 2.0] * 10 + [1e300],
        "constant": [0.1] * 7,
        "single": [5.0],
    }
    df = make_df(
        spark, "name x", [(name, x) for name, values in groups.items() for x in values]
    )
    expected = [
        (name, *reference_sigma_clip(values)) for name, values in groups.items()
    ]
    assert_same_rows(clip_outliers(df, "name", "x").collect(), expected)


def test_paired_moments_use_complete_pairs_and_detect_constant_columns(spark):
    rng = random.Random(5)
    points = [(rng.random(), rng.choice([None, rng.random()]), 0.1) for _ in range(200)]
    x, y = np.array([point[:2] for point in points if point[1] is not None]).T
    df = make_df(spark, "a b c", points).repartition(7)
    moments_df = paired_moments(df, [("a", "b"), ("a", "a"), ("a", "c"), ("c", "a")])
    assert_same_rows(
        collect_sorted_rows(
            moments_df, "x_name", "y_name", "pair_count", "slope", "correlation"
        ),
        [
            ("a", "b", len(x), np.polyfit(x, y, 1)[0], np.corrcoef(x, y)[0, 1]),
            ("a", "a", 200, 1.0, 1.0),
            ("a", "c", 200, 0.0, None),
            ("c", "a", 200, None, None),
        ],
    )


def test_block_members_link_only_to_the_min_node(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS node", "IF(id < 2000, -1, id) AS block"
    )
    assert set(link_to_min_node(members_df).collect()) == {
        (node, 0) for node in range(1, 2000)
    }


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(6)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *((node, node + 1) for node in range(100)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((2999, node) for node in range(2000, 2500)),
        *(rng.sample(range(3000, 3300), 2) for _ in range(200)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    edges_df = make_df(spark, "node lesser", [(max(edge), min(edge)) for edge in edges])
    assert_same_rows(connected_components(edges_df).collect(), expected)


def test_trace_to_roots_handles_deep_chains_and_cycles(spark):
    rng = random.Random(7)
    parents = {node + 1: node for node in range(300)}
    parents |= {node: rng.randrange(1000, 1210) for node in range(1000, 1200)}
    parents |= {node: 2000 + (node + 1) % 50 for node in range(2000, 2100)}

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = trace_to_roots(make_df(spark, "node parent", parents.items()))
    assert_same_rows(
        roots_df.collect(), [(node, *find_root_and_depth(node)) for node in parents]
    )


def test_frequent_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_count, min_support = 100_000, 0.01
    key_expr = """CASE WHEN id % 100 = 0 THEN -1 WHEN id % 3 = 1 THEN -2 WHEN id % 300 = 2 THEN -3
                  ELSE id END"""
    df = spark.range(row_count, numPartitions=5).selectExpr(
        f"{key_expr} AS number", "'a\"b' AS text"
    )
    exact_counts = dict(df.filter("number < 0").groupBy("number").count().collect())
    actual = frequent_keys(df, ["number", "text"], min_support).collect()
    assert {(row.number, row.text) for row in actual} == {(-1, 'a"b'), (-2, 'a"b')}
    assert all(
        abs(row.approx_count - exact_counts[row.number]) <= row_count * min_support / 4
        for row in actual
    )


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id", "id < 30 AS rare")
    sample = collect_sorted_rows(stratified_sample(df, "rare", "id", 500))
    assert Counter((rare, weight) for _, rare, weight in sample) == {
        (True, 1.0): 30,
        (False, 9970 / 500): 500,
    }
    common_ids = [key for key, rare, _ in sample if not rare]
    assert statistics.mean(common_ids) == pytest.approx(5000, abs=400)
    assert (
        collect_sorted_rows(
            stratified_sample(df.orderBy(desc("id")), "rare", "id", 500)
        )
        == sample
    )


def test_sorted_neighbourhood_pairs_nodes_across_partition_boundaries(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    members_df = spark.range(300).selectExpr(
        "id AS node", "int(id >= 290) AS block", "-id AS order"
    )
    expected = [
        (a, b)
        for a in range(300)
        for b in (a - 1, a - 2)
        if b >= (290 if a >= 290 else 0)
    ]
    assert_same_rows(sorted_neighbourhood_edges(members_df, 2).collect(), expected)
