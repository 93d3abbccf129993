"""Tests for fuzzy matching, context windows and the trained toxicity model. All insults are synthetic test data."""

import zlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from orderflow.llm import plans
from orderflow.llm.kernels.abuse import Lexicon
from orderflow.llm.kernels.automaton import FuzzyMatcher
from orderflow.llm.toxicity import ToxicityModel
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, generate_text, with_clashing_columns

WORDS = st.text("abé", max_size=6)


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def make_labels_df(spark, rows):
    return with_clashing_columns(literal_df(spark, rows, "doc_id long, toxic int"))


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(WORDS, st.integers(0, 2), max_size=6), st.lists(WORDS))
def test_fuzzy_matcher_agrees_with_brute_force_search(terms, words):
    matcher = FuzzyMatcher(terms)
    for word in words:
        matches = [
            (distance(word, term), term)
            for term, max_edits in terms.items()
            if distance(word, term) <= max_edits
        ]
        assert matcher.closest(word) == min(matches, default=None)


def test_match_weight_depends_on_spelling_and_context():
    expected = {
        "What a NITWIT!!": 1.0,
        "nitwit—really": 1.0,
        "a n1twit, a nitw*t, a nitwitt, a ntwit": 3.2,
        "a nutwot or a nitwig": 0.0,
        "you nitwit": 2.0,
        "the “hopeless nitwit” remark": 0.05,
        '"hello" nitwit "bye"': 1.0,
        'a stray " mark, nitwit': 1.0,
        'nitwit" and you': 2.0,
        "someone called the mayor a nitwit": 0.3,
        "": 0.0,
    }
    weights = Lexicon({"nitwit": 1.0}, ordinary={"nitwig"}).evidence(
        pa.array(expected.keys())
    )["weight"]
    assert dict(zip(expected, weights)) == pytest.approx(expected)


def test_repeated_low_confidence_term_adds_little_weight():
    evidence = Lexicon({"nitwit": 1.0, "goose": 0.2}).evidence(
        pa.array(["goose " * 60, "goose", "nitwit " * 60])
    )
    assert evidence["weight"] == pytest.approx([0.25, 0.2, 60])


def test_learns_terms_from_labels_and_flags_misspellings_but_not_quotes(spark):
    clean = [f"{generate_text(80, seed)} The dullart stands." for seed in range(300)]
    toxic = [
        f"{generate_text(40, -seed)} nitwit dullard {generate_text(40, seed)} nitwit"
        for seed in range(300, 340)
    ]
    model = ToxicityModel.fit(
        documents(spark, clean + toxic),
        make_labels_df(spark, [(n, int(n >= 300)) for n in range(340)]),
    )
    expected_by_suffix = {
        "nitwitt dulard n1twit": True,
        '"nitwit dullard nitwit"': False,
        "dullart dullart dullart": False,
    }
    scored_df = model.score(
        documents(
            spark,
            [f"{generate_text(60, 'new')} {suffix}" for suffix in expected_by_suffix],
        )
    )
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.7"),
        enumerate(expected_by_suffix.values()),
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    docs = documents(
        spark,
        [generate_text(60_000, "long") + " You nitwit, you utter nitwit, nitwit."],
    )
    assert ToxicityModel.untrained({"nitwit": 1.0}).score(docs).first().score > 0.7


def test_edge_case_rows_and_labels_produce_low_scores(spark, odd_documents):
    model = ToxicityModel.fit(
        odd_documents,
        make_labels_df(spark, [(0, 1), (1, 0), (4, 0), (4, None), (5, 0), (None, 1)]),
    )
    assert_rows_equal(
        model.score(odd_documents).where("score BETWEEN 0 AND 0.2").select("doc_id"),
        odd_documents[["doc_id"]],
    )


def test_empty_input_returns_empty_output(spark, no_documents):
    assert (
        ToxicityModel.fit(no_documents, make_labels_df(spark, []))
        .score(no_documents)
        .isEmpty()
    )


def test_plan_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_data, folder_of
):
    docs, labels_df = (
        plans.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scored_rows = plans.toxicity_scores(spark, medium_data).collect()
    label_by_id = dict(to_tuples(labels_df.select("doc_id", "toxic")))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out]
    toxic_doc_preds, clean_doc_preds = (
        [row.predicted for row in held_out if label_by_id.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(toxic_doc_preds) >= 0.55 * len(toxic_doc_preds) and sum(
        clean_doc_preds
    ) <= 0.02 * len(clean_doc_preds)

    flipped_labels_df = labels_df.withColumn(
        "toxic", expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    assert_rows_equal(
        plans.toxicity_scores(
            spark, folder_of(documents=docs, labels=flipped_labels_df)
        ),
        scored_rows,
    )
