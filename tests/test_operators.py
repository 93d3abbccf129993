"""Test the generic operators against brute-force implementations in plain Python."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderflow.operators.components import connected_components
from orderflow.operators.merge import find_ambiguous_keys, merge, replace_keys
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.quantiles import exact_quantiles
from orderflow.operators.schema import compare_schemas
from orderflow.operators.similarity import SimilarSets
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, to_tuples

small_or_null = st.none() | st.integers(0, 3)
targets = st.lists(st.tuples(small_or_null, small_or_null), max_size=8)
sources = st.dictionaries(small_or_null, small_or_null)
HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(target=targets, source=sources)
def test_merge_follows_sql_semantics(spark, target, source):
    matched_keys = (set(source) & {key for key, _ in target}) - {None}
    expected = [
        (key, source[key] if key in matched_keys else value) for key, value in target
    ]
    expected += [
        (key, value) for key, value in source.items() if key not in matched_keys
    ]
    dfs = [literal_df(spark, rows, "k int, v int") for rows in (target, source.items())]
    assert_rows_equal(merge(*dfs, ["k"]), expected)


@HYPOTHESIS_SETTINGS
@given(target=targets, source=sources)
def test_replace_keys_is_idempotent(spark, target, source):
    target_df, source_df = [
        literal_df(spark, rows, "k int, v int") for rows in (target, source.items())
    ]
    expected = [row for row in target if row[0] not in source] + list(source.items())
    assert_rows_equal(
        replace_keys(replace_keys(target_df, source_df, ["k"]), source_df, ["k"]),
        expected,
    )


def test_merge_preserves_target_schema_and_target_only_columns(spark):
    target_df = literal_df(
        spark, [(1, 1, "kept")], "k bigint, v bigint, only_here string"
    )
    source_df = literal_df(
        spark, [("x", 5, 1), ("y", 6, 2)], "extra string, v int, k int"
    )
    merged_df = merge(target_df, source_df, ["k"])
    assert merged_df.dtypes == target_df.dtypes
    assert_rows_equal(merged_df, [(1, 5, "kept"), (2, 6, None)])


def test_only_duplicate_source_keys_matching_target_are_ambiguous(spark):
    target_df = literal_df(spark, [(1,), (1,), (2,), (None,)], "k int")
    source_df = literal_df(
        spark, [(key,) for key in (1, 1, 2, 3, 3, None, None)], "k int"
    )
    assert to_tuples(find_ambiguous_keys(target_df, source_df, ["k"])) == [(1, 2)]


def test_compare_schemas_detects_name_order_and_type_drift_ignoring_case_and_nullability(
    spark,
):
    expected_schema = StructType.fromDDL("a int not null, b int, c int, d int")
    drifts = compare_schemas(
        expected_schema, StructType.fromDDL("new int, A int, c bigint, b int")
    )
    assert list(map(str, drifts)) == [
        "d missing",
        "new added",
        "b moved",
        "c moved",
        "c retyped",
    ]


@pytest.mark.parametrize("keys", [["k"], []])
def test_split_windows_match_sequential_scan_per_group(spark, cut_small_tables, keys):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 0, rng.randint(1, 200)]),
            position,
            position if rng.random() < 0.01 else None,
        )
        for position in range(3000)
    ]
    expected = []
    for key in {row[0] for row in rows} if keys else [None]:
        group = [row for row in rows if not keys or row[0] == key]
        last_non_null = None
        for row_number, (_, position, sparse_value) in enumerate(group, 1):
            expected.append(
                (
                    position,
                    last_non_null,
                    group[row_number][1] if row_number < len(group) else None,
                    row_number,
                )
            )
            last_non_null = last_non_null if sparse_value is None else sparse_value
    rng.shuffle(rows)
    groups = OrderedGroups.of(
        literal_df(spark, rows, "k int, place int, rare int"), keys, ["place"]
    )
    actual_df = (
        groups.previous("last", "rare")
        .following("next", "place")
        .running_totals(number=lit(1))
        .rows()
    )
    assert groups.hot is not None
    assert_rows_equal(actual_df.select("place", "last", "next", "number"), expected)


def test_exact_quantiles_match_numpy(spark, cut_small_tables):
    rng = random.Random(0)
    groups = {
        None: [rng.randint(0, 400) / 4 for _ in range(1000)],
        1: [7.0],
        2: [1.0, 2.0],
        3: [-1.0, 5.0, 5.0, 5.0],
    }
    values_df = literal_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "k int, value double",
    )
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "most": 1.0}
    expected = [
        (key, *map(float, np.quantile(group, list(quantiles.values()))))
        for key, group in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(values_df.groupBy("k", "value").count(), ["k"], quantiles),
        expected,
    )


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 40)],
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 2),
        (7, 7),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(literal_df(spark, edges, "a bigint, b bigint"))
    assert_rows_equal(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    ("threshold", "crowd"),
    [(Fraction(1, 2), 3), (Fraction(1, 2), 1000), (Fraction(3, 4), 3)],
)
def test_similar_sets_match_brute_force_jaccard(
    spark, cut_small_tables, monkeypatch, threshold, crowd
):
    monkeypatch.setattr("orderflow.operators.similarity.SLICE", crowd)
    rng = random.Random(0)
    starts = [rng.randint(0, 150) for _ in range(90)]
    sets = [{-1, *range(start, start + rng.randint(0, 12))} for start in starts]
    sets += [
        set(range(200, 500)),
        set(range(290, 560)),
        set(range(300, 600)),
        *sets[:5],
    ]
    expected_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    similar_sets = SimilarSets.of(
        literal_df(spark, memberships * 2, "set_id bigint, member int"), threshold
    )
    assert_rows_equal(similar_sets.pairs(), expected_pairs)
    assert_rows_equal(
        similar_sets.groups(),
        find_component_roots(
            range(len(sets)), [pair[:2] for pair in expected_pairs]
        ).items(),
    )
