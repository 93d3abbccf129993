"""Finding credentials in documents: fixed rules, and a character network for what the rules miss.

What a rule finds always stands. Every other token that could be a key is a *candidate*, which the network judges
together with the text around it. Its output is calibrated to a probability on labelled findings that it was not trained
on, and the threshold is the highest that still reaches a required recall on them.
"""

import logging
import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from orderflow.llm.documents import doc_id, whole_text
from orderflow.llm.kernels.char_network import (
    AFTER,
    BEFORE,
    PIECE,
    CharNetwork,
    Sighting,
)
from orderflow.llm.kernels.logistic import fit_logistic, sigmoid
from orderflow.llm.tasks import Columns, chunks, map_batches, text_function
from orderflow.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A match is a finding if its value, ``group``, has ``least`` characters. Matches of one rule do not overlap."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        group=2,
        least=6,
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]{16,}")),
    Rule("hex", re.compile("[0-9a-f]{24,}")),
)
MODEL_KIND = "model"
FINDINGS = "before string, value string, after string, is_secret boolean"

# A candidate has twelve or more characters of the kinds that keys use, with a digit or a capital inside.
_TOKEN = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}")
_UNLIKE_WORDS = re.compile("[0-9]|[a-z][A-Z]")
# Numbers, dates and addresses; and words with short numbers between them, as in host names, paths and versions.
_HARMLESS = re.compile(r"[0-9+/_.-]+|(?:[A-Z]?[a-z]*+[0-9]{0,4}+(?:[/_.-]|$))++")
_SPANS = "array<struct<kind: string, start: int, end: int, probability: double, value_start: int>>"
_SPAN = pa.struct(
    dict(
        kind=pa.string(),
        start=pa.int32(),
        end=pa.int32(),
        probability=pa.float64(),
        value_start=pa.int32(),
    )
)
# Outputs are counted in steps of one twentieth, within these limits.
_STEPS, _LIMIT = 20, 50


class Span(NamedTuple):
    """Where a finding lies. It ends with its value; an assignment starts earlier, at its keyword."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretModel:
    """A network, the slope and offset that calibrate its output, and the probability from which it reports.

    Without a network, only the rules report.
    """

    network: CharNetwork | None = None
    calibration: Sequence[float] = (1.0, 0.0)
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, findings: DataFrame, recall: float = 0.98, sample_size: int = 20_000
    ) -> "SecretModel":
        """Learn from labelled ``findings``: a ``value``, the text ``before`` and ``after`` it, and ``is_secret``.

        A quarter of the values are reserved, and all of those set the calibration and the threshold, which is never
        above one half. The network is trained on at most ``sample_size`` pieces of the others. Rows without a value or
        a label are ignored, and repeated ones count once. Unless both parts have both labels, no network is trained.
        """
        context = {name: coalesce(name, lit("")) for name in ("before", "after")}
        labelled = findings.withColumns(context).where(
            "value <> '' AND is_secret IS NOT NULL"
        )
        labelled = labelled.selectExpr(
            f"right(before, {BEFORE}) AS before",
            "value",
            f"left(after, {AFTER}) AS after",
            "is_secret",
        )
        reserved = pmod(xxhash64("value"), lit(4)) == 0
        with scratch_scope():
            labelled = materialize(labelled.distinct())
            if labelled.select(reserved, "is_secret").distinct().count() < 4:
                logger.warning(
                    "There are too few labelled findings to train on; only the rules will report"
                )
                return cls()
            network = _train(labelled.where(~reserved), sample_size)
            outputs, labels, counts = _output_counts(network, labelled.where(reserved))
        # Platt's targets stop short of 0 and 1, the more so the fewer examples there are.
        alike = np.where(labels, counts[labels].sum(), counts[~labels].sum())
        targets = np.where(labels, alike + 1, 1) / (alike + 2)
        calibration = fit_logistic(
            outputs[:, None], targets, 1e-3, counts, np.array([1.0, 0.0])
        )
        cut = recall_cut(
            sigmoid(outputs * calibration[0] + calibration[1])[labels],
            counts[labels],
            recall,
        )
        return cls(network, calibration, min(cut, 0.5))

    def probabilities(self, sightings: list[Sighting]) -> np.ndarray:
        """How likely each (before, value, after) is a secret; NaN without a network."""
        if self.network is None:
            return np.full(len(sightings), np.nan)
        return sigmoid(
            self.network.logits(sightings) * self.calibration[0] + self.calibration[1]
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """For each row: ``doc_id`` and its ``spans`` of ``kind``, ``start``, ``end`` and the network's ``probability``.

        Positions are code points, and the end is exclusive. Spans are ordered by start, and then as ``RULES`` lists
        their kinds. A span is a whole match, whose secret begins at ``value_start``. A null text is empty, and ids may
        be null or repeat.
        """
        spans = text_function(docs.sparkSession, self._spans, _SPANS)
        return docs.select(doc_id(), spans(whole_text()).alias("spans"))

    def _spans(self, texts: pa.Array) -> pa.Array:
        rows = enumerate(texts.to_pylist())
        found = [
            (row, span, _sighting(text, span))
            for row, text in rows
            for span in _find(text)
        ]
        spans = [[] for _ in texts]
        for (row, span, _), probability in zip(
            found, self.probabilities([sighting for *_, sighting in found])
        ):
            if span.kind != MODEL_KIND or probability >= self.threshold:
                spans[row].append(
                    (span.kind, span.start, span.end, probability, span.value_start)
                )
        return pa.array(spans, pa.list_(_SPAN))


def rule_labelled_findings(docs: DataFrame) -> DataFrame:
    """Labelled findings that need no review: what the rules find, and the candidates of a plainly harmless shape."""

    def label(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in chunks(batch["text"]):
            texts = batch["text"][rows].to_pylist()
            found = [
                (*_sighting(text, span), span.kind != MODEL_KIND)
                for text in texts
                for span in _find(text)
            ]
            if sure := [row for row in found if row[-1] or _HARMLESS.fullmatch(row[1])]:
                yield [list(column) for column in zip(*sure)]

    return map_batches(docs.select(whole_text().alias("text")), label, FINDINGS)


def recall_cut(scores: np.ndarray, counts: np.ndarray, recall: float) -> float:
    """The highest threshold at which a new secret is expected to be caught with the chance ``recall``.

    ``scores`` are those of known secrets. With too few of them for that promise, it is the lowest score.
    """
    order = np.argsort(scores)
    rank = max(1, math.floor((1 - recall) * (counts.sum() + 1)))
    return float(scores[order][np.searchsorted(np.cumsum(counts[order]), rank)])


def _find(text: str) -> list[Span]:
    """What the rules find, and the candidates that overlap none of its values, by start."""
    ruled = [
        Span(rule.kind, *match.span(), match.start(rule.group))
        for rule in RULES
        for match in rule.pattern.finditer(text)
        if len(match[rule.group]) >= rule.least
    ]
    values = sorted((span.value_start, span.end) for span in ruled)
    reach = list(accumulate((end for _, end in values), max, initial=0))
    tokens = (
        match.span()
        for match in _TOKEN.finditer(text)
        if _UNLIKE_WORDS.search(match[0])
    )
    free = [
        (start, end)
        for start, end in tokens
        if reach[bisect_left(values, (end,))] <= start
    ]
    return sorted(
        ruled + [Span(MODEL_KIND, start, end, start) for start, end in free],
        key=lambda span: span.start,
    )


def _sighting(text: str, span: Span) -> Sighting:
    start, end = span.value_start, span.end
    return (
        text[max(0, start - BEFORE) : start],
        text[start:end],
        text[end : end + AFTER],
    )


def _train(findings: DataFrame, sample_size: int) -> CharNetwork:
    pieces = findings.withColumn(
        "value", explode(regexp_extract_all("value", lit(f"(?s)(.{{1,{4 * PIECE}}})")))
    )
    drawn = pieces.distinct().orderBy(xxhash64(*pieces.columns))
    sample = [
        row
        for label in ("is_secret", "NOT is_secret")
        for row in drawn.where(label).take(sample_size // 2)
    ]
    labels = np.array([row.is_secret for row in sample])
    return CharNetwork.fit([row[:3] for row in sample], labels)


def _output_counts(
    network: CharNetwork, findings: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A histogram of the network's outputs, rounded down, by label: the outputs, the labels and the counts."""

    def outputs(*columns: pa.Array) -> pa.Array:
        logits = network.logits(list(zip(*(column.to_pylist() for column in columns))))
        return pa.array(np.floor(logits.clip(-_LIMIT, _LIMIT) * _STEPS) / _STEPS)

    output = text_function(findings.sparkSession, outputs, "double")(
        "before", "value", "after"
    )
    rows = np.array(
        sorted(findings.groupBy(output, "is_secret").count().collect())
    ).reshape(-1, 3)
    return rows[:, 0], rows[:, 1] > 0, rows[:, 2]
