"""Tests for ProbMinHash and near-duplicate clustering, validated against exact probability Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import plans
from orderflow.llm.kernels.probminhash import Shingles, probability_jaccard
from orderflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from orderflow.sources.scratch import materialize
from tests.comparing import assert_rows_equal, to_tuples
from tests.events import broadcast_row_counts
from tests.llm.corpus import documents, words


def shingle_weights(text, shingle_size=5):
    tokens = text.lower().split()
    counts = Counter(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(1, len(tokens) - shingle_size + 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    pair_counts = Counter((x.get(j, 0), y.get(j, 0)) for j in x.keys() | y.keys())
    return sum(
        1 / sum(n * max(a / x[i], b / y[i]) for (a, b), n in pair_counts.items())
        for i in x.keys() & y.keys()
    )


def brute_force_clusters(rows):
    weights, labels = {doc_id: shingle_weights(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for a, b in combinations(weights, 2):
        if labels[a] != labels[b] and similarity(weights[a], weights[b]) >= 0.8 - 1e-12:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    return [
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(tokens, num_edits, seed):
    tokens = list(tokens)
    for position, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, f"edit {seed}"),
    ):
        tokens[position] = word
    return tokens


@settings(deadline=None)
@given(*[st.lists(st.sampled_from("aAbc"), min_size=1, max_size=30).map(" ".join)] * 2)
def test_probability_jaccard_matches_reference(text_a, text_b):
    actual = probability_jaccard(*Shingles.of(pa.array([text_a, text_b]), 2).sets())
    assert actual == pytest.approx(
        similarity(shingle_weights(text_a, 2), shingle_weights(text_b, 2))
    )


@pytest.mark.parametrize(
    "texts",
    [("a " * 400 + "b c", "a " + "b " * 400 + "c"), ("a b c d", "a b c e"), ("a", "b")],
)
def test_signature_collision_rate_approximates_weighted_similarity(texts):
    signature_a, signature_b = Shingles.of(pa.array(texts), 1).signatures(8000)
    assert (signature_a == signature_b).mean() == pytest.approx(
        similarity(*(shingle_weights(text, 1) for text in texts)), abs=0.02
    )


def test_distinct_single_shingle_texts_have_no_band_collisions():
    first_bands = Shingles.of(pa.array(map(str, range(1000))), 5).signatures(224)[:, :7]
    assert len(set(map(bytes, first_bands))) == 1000


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [" ".join(words(count, count)) for count in (1, 0, 40, 3000)]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(224)
    assert batch_signatures.tolist() == [
        Shingles.of(pa.array([text]), 5).signatures(224)[0].tolist() for text in texts
    ]


def test_clusters_match_brute_force_for_chained_dense_and_borderline_groups(spark):
    chain = [words(200, "chain")]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 3, step))
    dense_cluster = [
        apply_random_edits(words(200, "crowd"), 1, seed) for seed in range(80)
    ]
    borderline = [
        apply_random_edits(words(200, "crowd"), 2 + seed % 4, seed)
        for seed in range(100, 160)
    ]
    shared_passage = [
        words(100, "passage") + words(10 + seed % 15, seed) for seed in range(60)
    ]
    texts = [
        " ".join(tokens)
        for tokens in (*chain, *dense_cluster, *borderline, *shared_passage)
    ] + ["Hi there", "hi  THERE"]
    random.Random(0).shuffle(texts)
    actual = cluster_near_duplicates(documents(spark, texts), block_rows=8)
    assert_rows_equal(actual, brute_force_clusters([*enumerate(texts)]))


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(odd_documents):
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (2, 3, 5, 5, None, -(2**63), 2**63 - 1)
    ]
    duplicates = [(0, 0, 2, True), (1, 0, 2, False), (4, 4, 2, True), (4, 4, 2, False)]
    assert_rows_equal(cluster_near_duplicates(odd_documents), singletons + duplicates)
    expected = odd_documents.where("NOT doc_id <=> 1").distinct()
    assert_rows_equal(drop_near_duplicates(odd_documents), expected)


def test_empty_input_returns_no_clusters(no_documents):
    assert cluster_near_duplicates(no_documents).isEmpty()


def test_plan_matches_brute_force_clusters(spark, small_data):
    rows = to_tuples(
        plans.read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, label, is_kept)
        for doc_id, label, _, is_kept in brute_force_clusters(rows)
    ]
    assert_rows_equal(plans.near_duplicate_documents(spark, small_data), expected)


def test_does_not_broadcast_full_lsh_bucket_table(spark, configure, tmp_path):
    """The signatures fit within the broadcast threshold, but their 32,000 LSH bucket rows do not."""
    configure("spark.sql.autoBroadcastJoinThreshold", "300k")
    texts = [" ".join(words(60, seed)) for seed in range(1000)]
    docs = materialize(documents(spark, [*texts, f"{texts[0]} again"]))

    def run_clustering():
        assert_rows_equal(
            cluster_near_duplicates(docs).where("NOT kept"), [(1000, 0, 2, False)]
        )

    assert max(broadcast_row_counts(spark, run_clustering, tmp_path)) <= docs.count()
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "300k"
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") is None
