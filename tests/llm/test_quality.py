"""Tests for the label model and the quality scorer trained on its labels. Low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import plans
from orderflow.llm.kernels.label_model import LabelModel
from orderflow.llm.kernels.logistic import fit_logistic, sigmoid
from orderflow.llm.kernels.traits import WordTrait, WordTraits
from orderflow.llm.quality import LABELLING_FUNCTIONS, LabellingFunction, QualityModel
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, generate_text, words


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    y_true = np.where(rng.random(40_000) < 0.7, 1, -1)
    is_correct = rng.random((40_000, 5)) < accuracies
    has_vote = rng.random((40_000, 5)) < 0.7
    votes = y_true[:, None] * np.where(is_correct, 1, -1) * has_vote
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.positive_share == pytest.approx(0.7, abs=0.02)
    assert ((model.posteriors(votes) > 0.5) == (y_true > 0)).mean() > (
        (votes.sum(axis=1) >= 0) == (y_true > 0)
    ).mean()


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).standard_normal((500, 2))
    weights = fit_logistic(features, sigmoid(features @ [2, -1] + 0.5), penalty=1e-6)
    assert weights == pytest.approx([2, -1, 0.5], abs=0.01)


def test_detects_repetition_within_but_not_across_texts():
    traits = WordTraits.of(pa.array(["a b c d x a b c d d", "d a b c d", "", "A1 #é."]))
    for repeat_trait in (WordTrait.ENDS_REPEATED_PHRASE, WordTrait.SAME_AS_LAST):
        assert traits.share(repeat_trait).tolist() == [0.1, 0, 0, 0]
    assert traits.traits[-2:].tolist() == [
        WordTrait.UPPER | WordTrait.DIGIT,
        WordTrait.SYMBOL | WordTrait.LOWER | WordTrait.SENTENCE_END,
    ]


def test_filters_all_low_quality_texts_despite_one_wrong_labelling_function(spark):
    corruptions = [
        " | ".join,
        lambda tokens: " ".join(tokens).upper(),
        lambda tokens: " ".join(tokens[:3] * 30),
        lambda tokens: " ".join(str(sum(token.encode())) for token in tokens),
        lambda tokens: " ".join(f"<{token}>" for token in tokens),
    ]
    low_quality_texts = [
        corrupt(words(60, seed)) for seed in range(8) for corrupt in corruptions
    ]
    docs = documents(
        spark,
        [*(generate_text(20 + seed, seed) for seed in range(150)), *low_quality_texts],
    )
    wrong_labeller = LabellingFunction(
        "dislikes sentences", having=WordTrait.SENTENCE_END, bad=(0.05, 1)
    )
    model = QualityModel.fit(docs, [*LABELLING_FUNCTIONS, wrong_labeller])
    assert (
        model.accuracies["dislikes sentences"] == 0.5
        and model.accuracies["symbols"] > 0.9
    )
    assert_rows_equal(model.score(docs).where("kept").select("doc_id"), zip(range(150)))


def test_drops_rows_without_words_and_preserves_other_edge_cases(odd_documents):
    model = QualityModel.fit(odd_documents)
    assert_rows_equal(
        model.keep_good(odd_documents), odd_documents.where("text RLIKE '[a-z]'")
    )
    assert_rows_equal(
        model.score(odd_documents).where("NOT kept"),
        [(doc_id, 0.0, False) for doc_id in range(3)],
    )


def test_empty_input_returns_empty_output(no_documents):
    assert QualityModel.fit(no_documents).score(no_documents).isEmpty()


def test_quality_plan_agrees_with_unseen_labels(spark, medium_data):
    scored_df = plans.quality_scores(spark, medium_data).join(
        plans.read_table(spark, medium_data, "labels"), "doc_id"
    )
    keep_rates = dict(
        to_tuples(
            scored_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
