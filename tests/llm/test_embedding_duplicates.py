"""Tests for projection forest search, validated against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from orderflow.llm import plans
from orderflow.llm.embedding_duplicates import ForestSearch, embedding_components
from orderflow.llm.kernels.forest import Tree, l2_normalize
from orderflow.llm.kernels.quantizer import may_reach_cosine, quantize
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import with_clashing_columns


def table(spark, rows, element_type="float"):
    return with_clashing_columns(
        literal_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors):
    normalized = l2_normalize(np.array(vectors, np.float32))
    adjacency, labels = normalized @ normalized.T >= 0.9, np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(vectors)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, int(label), bool(vec_id == label))
        for vec_id, label in enumerate(labels)
    ]


def test_tree_is_balanced_with_limited_spill_on_skewed_data():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.standard_normal((8000, 32)) + 1)
    row_ids, leaf_ids = Tree.fit(vectors[:2000], 5, 0.01, rng).route(vectors)
    assert set(row_ids) == set(range(8000)) and 8000 < len(row_ids) < 12_000
    assert np.bincount(leaf_ids).max() < 2 * len(row_ids) / 32


@pytest.mark.parametrize("dimension", [2, 3, 64, 1535])
@pytest.mark.parametrize("cosine", [0.5, 0.9, 1.0])
def test_quantized_filter_keeps_pairs_at_threshold_even_with_dominant_component(
    dimension, cosine
):
    rng = np.random.default_rng(dimension)
    base_vectors = l2_normalize(
        np.vstack(
            (
                rng.standard_normal((200, dimension)),
                rng.standard_cauchy((200, dimension)),
            )
        )
    )
    codes, errors = quantize(
        np.vstack((base_vectors, rotate_vectors(base_vectors, cosine, rng)))
    )
    assert codes.shape == (800, (dimension + 1) // 2)
    assert (
        may_reach_cosine(codes, errors, np.arange(400), np.arange(400, 800), cosine)
        .diagonal()
        .all()
    )


def test_quantized_filter_rejects_unrelated_vectors():
    codes, errors = quantize(
        l2_normalize(np.random.default_rng(0).standard_normal((1000, 64)))
    )
    assert not may_reach_cosine(
        codes, errors, np.arange(500), np.arange(500, 1000), 0.9
    ).any()


@pytest.mark.parametrize("offset", [0, 1])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(offset)
    base_vectors = l2_normalize(rng.standard_normal((2000, 64)) + offset)
    vectors = np.vstack(
        (
            base_vectors,
            rotate_vectors(base_vectors[:1000], 0.901, rng),
            rotate_vectors(base_vectors[1000:], 0.899, rng),
        )
    )
    actual = embedding_components(
        table(spark, enumerate(vectors.tolist())), ForestSearch(leaf_size=64)
    )
    degrees = np.array(sorted(to_tuples(actual)))[:, 1]
    expected_degrees = np.array(brute_force_clusters(vectors))[:, 1]
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() >= 0.95


def test_counts_edges_once_in_dense_cluster_of_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((500, 64)))
    duplicates = np.repeat(base_vectors[:1], 400, axis=0)
    vectors = np.vstack(
        (
            base_vectors,
            duplicates[:100],
            rotate_vectors(duplicates, 0.995, rng),
            rotate_vectors(duplicates[:60], 0.95, rng),
        )
    )
    actual = embedding_components(
        table(spark, enumerate(vectors.tolist())),
        ForestSearch(leaf_size=64, least_trees=30),
    )
    assert_rows_equal(actual, brute_force_clusters(vectors))


def test_isolates_invalid_vectors_and_clusters_duplicates(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    other_rows = [
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (24, [1.0]),
        (25, [2.0, 2.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), 23, 24)]
    expected += [(20, 3, 20, True)] * 2 + [(None, 3, 20, False), (21, 3, 20, False)]
    expected += [(22, 1, 22, True), (25, 1, 22, False)]
    assert_rows_equal(
        embedding_components(
            table(
                spark,
                [*enumerate(invalid_vectors), *duplicate_rows, *other_rows],
                "double",
            )
        ),
        expected,
    )


def test_empty_input_returns_no_components(spark):
    assert embedding_components(table(spark, [])).isEmpty()


def test_plan_matches_brute_force_clusters(spark, small_data):
    rows = sorted(
        to_tuples(
            plans.read_table(spark, small_data, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    assert_rows_equal(
        plans.near_duplicate_embeddings(spark, small_data),
        brute_force_clusters([vector for _, vector in rows]),
    )
