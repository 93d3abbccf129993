"""A weakly supervised quality classifier that requires no labelled data.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates the accuracy of
each from their agreement across the corpus. The resulting soft labels train a linear model on hashed features, which
also scores documents on which the heuristics abstain or disagree. The full corpus is scanned but never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderflow.llm.documents import doc_id, sanitized_text
from orderflow.llm.kernels.arrays import (
    lengths_to_bounds,
    unique_counts,
    build_list_array,
    mix64,
    owners,
)
from orderflow.llm.kernels.label_model import LabelModel
from orderflow.llm.kernels.logistic import SparseMatrix, fit_logistic, sigmoid
from orderflow.llm.kernels.traits import WordTrait, WordTraits
from orderflow.llm.kernels.words import text_bytes
from orderflow.llm.tasks import make_text_udf

_NUM_BUCKETS = 1 << 14
_L2_PENALTY = 0.02
# The prior assumes that a text containing words is more likely good than bad.
_PRIOR_BIAS = 2.0


@dataclass(frozen=True)
class LabellingFunction:
    """Votes based on the fraction of words that have certain traits and lack others; abstains on short texts."""

    name: str
    having: WordTrait = WordTrait(0)
    lacking: WordTrait = WordTrait(0)
    good: tuple[float, float] | None = None
    bad: tuple[float, float] | None = None
    least_words: int = 4

    def votes(self, words: WordTraits) -> np.ndarray:
        """Return a vote per text: +1 if the fraction is in the ``good`` range, -1 if in ``bad``, otherwise 0."""
        fraction = words.share(self.having, self.lacking)
        votes = np.zeros(len(words.words.counts), np.int8)
        for vote, limits in ((1, self.good), (-1, self.bad)):
            if limits:
                votes[
                    (limits[0] <= fraction)
                    & (fraction <= limits[1])
                    & (words.words.counts >= self.least_words)
                ] = vote
        return votes


_NOISE_TRAITS = (
    WordTrait.SYMBOL
    | WordTrait.OVERLONG
    | WordTrait.SAME_AS_LAST
    | WordTrait.ENDS_REPEATED_PHRASE
)

LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", having=WordTrait.SYMBOL, bad=(0.3, 1)),
    LabellingFunction(
        "no letters",
        lacking=WordTrait.LOWER | WordTrait.UPPER,
        bad=(0.35, 1),
        least_words=8,
    ),
    LabellingFunction(
        "shouting", having=WordTrait.UPPER, lacking=WordTrait.LOWER, bad=(0.4, 1)
    ),
    LabellingFunction(
        "fragments", having=WordTrait.SENTENCE_END, bad=(0.7, 1), least_words=8
    ),
    LabellingFunction("stutter", having=WordTrait.SAME_AS_LAST, bad=(0.35, 1)),
    LabellingFunction("loops", having=WordTrait.ENDS_REPEATED_PHRASE, bad=(0.75, 1)),
    LabellingFunction("blobs", having=WordTrait.OVERLONG, bad=(0.3, 1), least_words=1),
    LabellingFunction(
        "plain words",
        having=WordTrait.LOWER,
        lacking=_NOISE_TRAITS,
        good=(0.8, 1),
        bad=(0, 0.3),
        least_words=1,
    ),
    LabellingFunction(
        "running text",
        WordTrait.LOWER,
        _NOISE_TRAITS | WordTrait.UPPER | WordTrait.SENTENCE_END,
        (0.6, 1),
        (0, 0.2),
        least_words=8,
    ),
    LabellingFunction(
        "fresh wording",
        WordTrait.LOWER,
        _NOISE_TRAITS | WordTrait.UPPER | WordTrait.DIGIT,
        (0.6, 1),
        (0, 0.15),
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """Holds each labelling function's estimated accuracy and the model weights (one per bucket, then the bias).

    A text that is null or has no words scores 0. Scores depend only on the text, so ids may be null or duplicated.
    """

    accuracies: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        sample_size: int = 8000,
    ) -> "QualityModel":
        """Estimate accuracies on all documents, and train the classifier on at most ``sample_size`` distinct texts."""
        spark = docs.sparkSession
        texts = docs.select(sanitized_text().alias("text"))
        votes = make_text_udf(spark, partial(_compute_votes, labellers), "binary")(
            "text"
        ).alias("votes")
        # One row per distinct vote pattern, so at most 3 ** len(labellers) rows are collected.
        vote_counts = texts.groupBy(votes).count().toArrow().sort_by("votes")
        counts = vote_counts["count"].to_numpy()
        label_model = LabelModel.fit(
            _to_vote_matrix(vote_counts["votes"], len(labellers)), counts
        )

        sample_key = pmod(xxhash64("text"), lit(max(1, int(counts.sum()))))
        sampled_texts = texts.where(
            (sample_key < sample_size) & col("text").rlike(r"\S")
        ).distinct()
        features_udf = make_text_udf(
            spark,
            _compute_sparse_features,
            "struct<buckets: array<short>, shares: array<float>>",
        )
        features = sampled_texts.select(
            xxhash64("text").alias("draw"), votes, features_udf("text").alias("entries")
        )
        sample = features.orderBy("draw").limit(sample_size).toArrow()
        targets = label_model.posteriors(
            _to_vote_matrix(sample["votes"], len(labellers))
        )
        prior = np.append(np.zeros(_NUM_BUCKETS), _PRIOR_BIAS)
        weights = fit_logistic(
            _to_sparse_matrix(sample["entries"].combine_chunks()),
            targets,
            _L2_PENALTY,
            prior=prior,
        )
        return cls(
            {
                labeller.name: float(accuracy)
                for labeller, accuracy in zip(labellers, label_model.accuracies)
            },
            weights,
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (the probability of good quality) and ``kept`` flag."""
        scored = docs.select(doc_id(), self._score_column(docs).alias("score"))
        return scored.withColumn("kept", col("score") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self._score_column(docs) >= threshold)

    def _score_column(self, docs: DataFrame) -> Column:
        return make_text_udf(docs.sparkSession, self._scores, "double")(
            sanitized_text()
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        words = WordTraits.of(texts)
        weight_sums = np.bincount(
            words.text,
            sum(self.weights[buckets] for buckets in _hash_features(words)),
            len(texts),
        )
        counts = words.words.counts
        return pa.array(
            np.where(
                counts > 0,
                sigmoid(weight_sums / np.maximum(counts, 1) + self.weights[-1]),
                0.0,
            )
        )


def _compute_votes(labellers: Sequence[LabellingFunction], texts: pa.Array) -> pa.Array:
    words = WordTraits.of(texts)
    return pa.array(
        map(bytes, np.column_stack([labeller.votes(words) for labeller in labellers])),
        pa.binary(),
    )


def _to_vote_matrix(votes: pa.ChunkedArray, labeller_count: int) -> np.ndarray:
    return (
        text_bytes(votes.combine_chunks())[0].view(np.int8).reshape(-1, labeller_count)
    )


def _hash_features(words: WordTraits) -> list[np.ndarray]:
    """Hash three features per word: the word, its traits, and its traits paired with the previous word's.

    Words hash to the upper half of the buckets, so frequent words cannot collide with trait features.
    """
    half = _NUM_BUCKETS // 2
    traits = words.traits.astype(np.int64)
    prev_traits = np.where(
        np.diff(words.text, prepend=-1) == 0, np.roll(traits, 1) + 1, 0
    )
    trait_buckets = (mix64(np.arange(258 << 8, dtype=np.uint64)) % half).view(np.int64)
    word_buckets = half + (words.words.hashes() & half - 1).view(np.int64)
    return [
        word_buckets,
        trait_buckets[traits],
        trait_buckets[prev_traits + 1 << 8 | traits],
    ]


def _compute_sparse_features(texts: pa.Array) -> pa.Array:
    """Return each text's feature buckets and their counts, normalized by the text's word count."""
    words = WordTraits.of(texts)
    keys, counts = unique_counts(
        np.concatenate(
            [words.text * _NUM_BUCKETS + buckets for buckets in _hash_features(words)]
        )
    )
    text_idx, buckets = np.divmod(keys, _NUM_BUCKETS)
    columns = {
        "buckets": buckets.astype(np.int16),
        "shares": (counts / words.words.counts[text_idx]).astype(np.float32),
    }
    return pa.record_batch(
        {
            name: build_list_array(values, text_idx, len(texts))
            for name, values in columns.items()
        }
    ).to_struct_array()


def _to_sparse_matrix(features: pa.StructArray) -> SparseMatrix:
    buckets, frequencies = features.flatten()
    rows = owners(lengths_to_bounds(buckets.value_lengths().to_numpy()))
    columns = buckets.flatten().to_numpy().astype(np.int64)
    return SparseMatrix(
        rows, columns, frequencies.flatten().to_numpy(), (len(features), _NUM_BUCKETS)
    )
