"""Document toxicity scoring with a lexicon that matches misspellings and distinguishes quoted terms from direct use.

The lexicon is learned from labelled documents, so it is language-agnostic, and can be seeded with known terms. See
``kernels.abuse`` for matching and context windows. Logistic regression maps the weight, density and peak of a
document's hits to a probability. It is fitted on a holdout set excluded from the lexicon used to compute those
features; otherwise, label leakage would make terms selected by chance look predictive.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from orderflow.llm.documents import doc_id, sanitized_text
from orderflow.llm.kernels.abuse import Lexicon, split
from orderflow.llm.kernels.arrays import unique_counts
from orderflow.llm.kernels.logistic import fit_logistic, sigmoid
from orderflow.llm.tasks import Columns, iter_chunks, map_batches, make_text_udf
from orderflow.sources.scratch import materialize, scratch_scope

# Limit a learned lexicon to its highest-confidence terms and most frequent benign words to bound the broadcast size.
MAX_TERMS = 5_000
MAX_ORDINARY_WORDS = 200_000

_MAX_TERM_LENGTH = 40
# Priors: about 1 word in 1,000 is abusive, and the toxic rate of documents containing it is one of these precisions.
_TERM_LOG_ODDS = -7.0
_TERM_PRECISIONS = (0.97, 0.7)
_MIN_STRENGTH = 0.05
# Prior coefficients for the three features, followed by the intercept.
_PRIOR_WEIGHTS = np.array([1.5, 2.0, 1.0, -4.0])
_L2_PENALTY = 1.0
_COUNT_COLUMNS = ("n_hits", "n_misspelt", "n_quoted")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression weights for its hit features. Scores depend only on the text."""

    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def untrained(cls, terms: Mapping[str, float]) -> "ToxicityModel":
        """Build a model for an unlabelled corpus from lowercase terms and their strengths."""
        return cls(Lexicon(terms), _PRIOR_WEIGHTS)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_lexicon: Lexicon = Lexicon({}),
        sample_size: int = 50_000,
    ) -> "ToxicityModel":
        """Train on the documents for up to ``sample_size`` ids in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Null labels and null ids are ignored, an id is toxic if any of its labels is, and texts are deduplicated.
        The model inherits the settings of ``seed_lexicon`` and, if there are no labels, contains only its terms.
        """
        spark = docs.sparkSession
        doc_labels = (
            labels.select(doc_id(), col("toxic").cast("int"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic"))
        )
        sampled_labels = (
            doc_labels.toDF("doc_id", "toxic")
            .orderBy(xxhash64("doc_id"))
            .limit(sample_size)
        )
        labelled_docs = docs.select(doc_id(), sanitized_text().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        with scratch_scope():
            examples = labelled_docs.groupBy("text").agg(
                (F.max("toxic") > 0).alias("toxic")
            )
            examples = materialize(
                examples.withColumn("reserved", pmod(xxhash64("text"), lit(4)) == 0)
            )
            partial_counts = map_batches(
                examples,
                _count_document_frequencies,
                "word string, reserved boolean, toxic long, clean long",
            )
            doc_frequencies = materialize(_summed(partial_counts, "word", "reserved"))
            train_lexicon = spark.sparkContext.broadcast(
                _learn_lexicon(doc_frequencies.where("NOT reserved"), seed_lexicon)
            )
            schema = "weight double, density double, peak double, toxic boolean"
            holdout_features = map_batches(
                examples.where("reserved"),
                lambda batch: _featurize_examples(train_lexicon.value, batch),
                schema,
            )
            rows = np.column_stack(
                [column.to_numpy() for column in holdout_features.toArrow().columns]
            ).astype(float)
            rows, counts = np.unique(rows, axis=0, return_counts=True)
            weights = fit_logistic(
                rows[:, :-1], rows[:, -1], _L2_PENALTY, counts, _PRIOR_WEIGHTS
            )
            return cls(
                _learn_lexicon(
                    materialize(_summed(doc_frequencies, "word")), seed_lexicon
                ),
                weights,
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``n_hits``, ``n_misspelt`` and ``n_quoted`` for each row.

        Null or empty text scores the same as text with no hits. Ids may be null or duplicated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        result_schema = "score double, " + ", ".join(
            f"{name} long" for name in _COUNT_COLUMNS
        )
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.judge(texts),
            result_schema,
        )
        return docs.select(doc_id(), score_udf(sanitized_text()).alias("found")).select(
            "doc_id", "found.*"
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the score and hit counts for each text in a chunk."""
        evidence = self.lexicon.evidence(texts)
        scores = sigmoid(
            sum(map(np.multiply, _compute_features(evidence), self.weights))
            + self.weights[-1]
        )
        return pa.record_batch(
            {"score": scores} | {name: evidence[name] for name in _COUNT_COLUMNS}
        ).to_struct_array()


def _learn_lexicon(words: DataFrame, seed_lexicon: Lexicon) -> Lexicon:
    """Learn a lexicon from the ``toxic`` and ``clean`` document frequencies in ``words``.

    A word's strength is the probability that it is abusive, times its normalized excess toxicity over the base rate.
    """
    toxic, clean = col("toxic"), col("clean")
    base_rate = words.agg(
        (zeroifnull(F.sum(toxic)) + 1) / (zeroifnull(F.sum(toxic + clean)) + 2)
    ).first()[0]
    log_likelihood_ratios = [
        toxic * np.log(precision / base_rate)
        + clean * np.log((1 - precision) / (1 - base_rate))
        for precision in _TERM_PRECISIONS
    ]
    log_odds = greatest(*log_likelihood_ratios) + _TERM_LOG_ODDS
    strength = (
        (toxic / (toxic + clean) - base_rate) / (1 - base_rate) / (1 + exp(-log_odds))
    )
    top_terms = (
        words.where(strength >= _MIN_STRENGTH)
        .orderBy(log_odds.desc(), "word")
        .limit(MAX_TERMS)
    )
    lexicon = replace(
        seed_lexicon,
        terms=dict(top_terms.select("word", strength).collect())
        | dict(seed_lexicon.terms),
    )

    broadcast_lexicon = words.sparkSession.sparkContext.broadcast(lexicon)
    misspelling_udf = make_text_udf(
        words.sparkSession, partial(_flag_misspellings, broadcast_lexicon), "boolean"
    )
    false_positives = (
        words.where(clean > toxic)
        .where(misspelling_udf("word"))
        .orderBy(clean.desc(), "word")
    )
    benign_words = (
        false_positives.limit(MAX_ORDINARY_WORDS)
        .select("word")
        .toArrow()["word"]
        .to_pylist()
    )
    return replace(lexicon, ordinary=frozenset((*benign_words, *seed_lexicon.ordinary)))


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_document_frequencies(examples: pa.RecordBatch) -> Iterator[Columns]:
    """Count the toxic and clean documents containing each word, per chunk."""
    for is_holdout in (False, True):
        subset = examples.filter(
            examples["reserved"].to_numpy(zero_copy_only=False) == is_holdout
        )
        for chunk in iter_chunks(subset["text"]):
            words, toxic = split(subset["text"][chunk])[0], subset["toxic"][
                chunk
            ].to_numpy(zero_copy_only=False)
            doc_indices, codes = np.divmod(
                unique_counts(words.owners() << 32 | words.codes)[0], 1 << 32
            )
            length_mask = (
                pc.utf8_length(words.vocabulary).to_numpy() <= _MAX_TERM_LENGTH
            )
            counts = [
                np.bincount(
                    codes[toxic[doc_indices] == label], minlength=len(length_mask)
                )[length_mask]
                for label in (True, False)
            ]
            yield [
                words.vocabulary.filter(length_mask),
                np.full(length_mask.sum(), is_holdout),
                *counts,
            ]


def _flag_misspellings(lexicon: Broadcast[Lexicon], words: pa.Array) -> pa.Array:
    return pa.array(
        [
            bool(match and match[0])
            for match in map(lexicon.value.resembles, words.to_pylist())
        ]
    )


def _featurize_examples(
    lexicon: Lexicon, examples: pa.RecordBatch
) -> Iterator[Columns]:
    for chunk in iter_chunks(examples["text"]):
        yield [
            *_compute_features(lexicon.evidence(examples["text"][chunk])),
            examples["toxic"][chunk],
        ]


def _compute_features(evidence: Mapping[str, np.ndarray]) -> list[np.ndarray]:
    per_hundred_words = 100 * evidence["weight"] / np.maximum(evidence["n_words"], 25)
    return [
        np.log1p(feature)
        for feature in (evidence["weight"], per_hundred_words, evidence["peak"])
    ]
