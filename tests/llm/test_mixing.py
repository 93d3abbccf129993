"""Tests for data mixing: source targets, block allocation and word sampling."""

import heapq
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderflow.llm import plans
from orderflow.llm.mixing import Mix, MixConfig, assign_cyclic_weights
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import documents


def make_corpus(spark, **sizes_by_source):
    """Build documents with the given word counts for each source."""
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def weights(spark, **weights_by_source):
    return literal_df(spark, weights_by_source.items(), "source string, weight double")


def usage_by_source(usage_df):
    return usage_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )


def test_block_allocation_matches_sainte_lague_method(spark, cut_small_tables):
    source_weights = {"a": 53, "b": 24, "c": 23}
    config = MixConfig(volume=0.1, block_words=10, least_blocks=1, blocks_per_shard=7)
    mix = Mix.of(
        make_corpus(spark, a=[10_000], b=[37] * 200 + [2600], c=[10_000]),
        weights(spark, **source_weights),
        config,
    )
    heap = [(-weight, source, 1) for source, weight in source_weights.items()]
    expected = []
    for seat in range(300):
        _, source, divisor = heap[0]
        heapq.heapreplace(
            heap, (-source_weights[source] / (divisor + 2), source, divisor + 2)
        )
        expected.append((seat, source))
    assert_rows_equal(mix.seats.select("seat", "source"), expected)
    assert_rows_equal(
        mix.quotas().where("shard = 0"), [(0, "a", 3), (0, "b", 2), (0, "c", 2)]
    )
    assert_rows_equal(
        mix.pieces().groupBy("seat").sum("n_words"), [(seat, 10) for seat in range(300)]
    )


def test_iteratively_redistributes_shortfall_from_small_sources(spark):
    docs = make_corpus(
        spark, a=[4, 6], b=[25, 25], c=[70, 70, 60], d=[140], unweighted=[100]
    )
    mix = Mix.of(
        docs,
        weights(spark, a=4, b=1, c=3, d=1, unweighted=float("nan")),
        MixConfig(1.2, max_epochs=2),
    )
    expected = [
        ("a", 10, 20.0, 20),
        ("b", 50, 100.0, 100),
        ("c", 200, 360.0, 360),
        ("d", 140, 120.0, 120),
    ]
    assert_rows_equal(
        usage_by_source(mix.usage()), [*expected, ("unweighted", 100, 0.0, 0)]
    )


def test_sampling_completes_epoch_before_repeating_and_is_deterministic_per_seed(spark):
    def count_sampled_words(docs, seed):
        spans = (
            Mix.of(
                docs,
                weights(spark, a=1),
                MixConfig(1.5, 2, 7, least_blocks=1, seed=seed),
            )
            .pieces()
            .collect()
        )
        return Counter(
            (span.doc_id, span.first_word + offset)
            for span in spans
            for offset in range(span.n_words)
        )

    docs = make_corpus(spark, a=range(30))
    counts = count_sampled_words(docs, seed=1)
    assert set(counts) == {
        (size, offset) for size in range(30) for offset in range(size)
    }
    assert max(counts.values()) == 2 and counts.total() == pytest.approx(
        1.5 * len(counts), abs=7
    )
    assert (
        counts
        == count_sampled_words(docs.repartition(5), seed=1)
        != count_sampled_words(docs, seed=2)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", source) for source in (None, "b", "📦", "B", "\uffee", "b")]
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (5, 2, 1)),
        [("B", 5.0), ("b", 2.0), ("\uffee", 1.0), ("📦", 5.0), (None, 2.0)],
    )


def test_two_epochs_emit_each_non_blank_edge_case_row_twice(odd_documents):
    mix = Mix.of(
        odd_documents,
        assign_cyclic_weights(odd_documents, (1,)),
        MixConfig(volume=3, max_epochs=2),
    )
    assert mix.usage().where("taken = 2 * size").count() == odd_documents.count()
    assert_rows_equal(
        mix.documents(), 2 * to_tuples(odd_documents.where(col("text").rlike(r"\S")))
    )


def test_empty_input_returns_empty_mix(no_documents):
    assert plans.build_training_mix(no_documents).usage().isEmpty()


def test_plan_meets_source_targets(spark, small_data):
    usage_df = plans.source_mix(spark, small_data)
    rows = to_tuples(
        plans.read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        usage_df.where("taken <= 2 * size").select("doc_id", "size"),
        [(doc_id, len(text.split())) for doc_id, text in rows],
    )
    sources = usage_by_source(usage_df).orderBy("source").collect()
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    words_per_weight = max(
        row.target / (5, 2, 1)[rank % 3] for rank, row in enumerate(sources)
    )
    for rank, row in enumerate(sources):
        assert row.target == pytest.approx(
            min(2 * row.source_size, words_per_weight * (5, 2, 1)[rank % 3])
        )
        assert row.taken == pytest.approx(row.target, rel=0.005)
