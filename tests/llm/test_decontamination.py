"""Tests for Wu-Manber search and benchmark decontamination."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import plans
from orderflow.llm.decontamination import drop_contaminated, find_contamination
from orderflow.llm.kernels.wu_manber import WuManber
from orderflow.llm.plans_sql import CONTAMINATED_WORDS
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, edge_case_rows, run_sql, with_clashing_columns

ITEMS = [
    (10, "one two three four five"),
    (9, "Two, three; FOUR"),
    (2, "é"),
    (2, "six seven"),
]
ITEMS += [(None, "eight"), (3, None)]
TEXTS = [
    (0, "zero ONE-two_three four. x three four five"),
    (1, "É éé six"),
    (2, "seven é eight"),
    (2, "seven é eight"),
    (None, "one two"),
    (3, "three six\nseven"),
    (4, None),
]


def make_benchmark_df(spark, items):
    return with_clashing_columns(literal_df(spark, items, "item_id long, text string"))


@settings(deadline=None)
@given(st.integers(1, 8), st.integers(2, 5), st.integers(0, 900), st.randoms())
def test_wu_manber_matches_brute_force_search(
    pattern_length, alphabet_size, text_length, seed_rng
):
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    text = rng.integers(alphabet_size, size=text_length)
    patterns = np.unique(rng.integers(alphabet_size, size=(9, pattern_length)), axis=0)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    expected = [
        (start, pattern_ids[ngram])
        for start in range(text_length)
        if (ngram := tuple(text[start : start + pattern_length])) in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(text))) == expected


@pytest.mark.parametrize("part_bytes", [1000, 40])
def test_matches_ngrams_and_short_items_within_document_boundaries(spark, part_bytes):
    docs = documents(spark, TEXTS)
    benchmark_df = make_benchmark_df(spark, ITEMS)
    expected = [
        (0, 9, [1, 2, 3, 4, 6, 7, 8], [9, 10]),
        (1, 3, [], []),
        (None, 2, [], []),
        (4, 0, [], []),
    ]
    expected += [(2, 3, [1, 2], [2]), (2, 3, [1, 2], [2]), (3, 3, [1, 2], [2])]
    assert_rows_equal(find_contamination(docs, benchmark_df, 3, part_bytes), expected)
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df, 3, part_bytes).select("doc_id"),
        [(1,), (None,), (4,)],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark, odd_documents, no_documents):
    assert_rows_equal(
        drop_contaminated(odd_documents, make_benchmark_df(spark, [])), odd_documents
    )
    assert find_contamination(no_documents, make_benchmark_df(spark, ITEMS)).isEmpty()


def assert_plan_matches_sql(spark, data_dir):
    tables = {
        name: plans.read_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    }
    actual = plans.benchmark_contamination(spark, data_dir)
    expected = run_sql(CONTAMINATED_WORDS, **tables)
    assert actual.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_rows_equal(actual, to_tuples(expected))


def test_plan_matches_reference_sql(spark, small_data):
    assert_plan_matches_sql(spark, small_data)


def test_plan_matches_reference_sql_on_edge_cases(spark, odd_documents, folder_of):
    items = [
        (i + 7, (text or "")[-200:]) for i, (_, text, _) in enumerate(edge_case_rows())
    ]
    short_docs = odd_documents.where("NOT doc_id <=> 3")
    assert_plan_matches_sql(
        spark,
        folder_of(
            documents=short_docs,
            benchmark=make_benchmark_df(spark, [*items, (9, items[4][1])]),
        ),
    )


def test_finds_contamination_at_end_of_long_document(spark, odd_documents):
    last_words = " ".join(edge_case_rows()[3][1].split()[-10:])
    actual = find_contamination(
        odd_documents, make_benchmark_df(spark, [(1, last_words)])
    ).where("size(hit_words) > 0")
    assert to_tuples(actual) == [(3, 60_000, list(range(59_990, 60_000)), [1])]
