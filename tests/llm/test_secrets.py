"""Tests for secret detection rules, the character-level network and its threshold. All credentials are fake."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from orderflow.llm import plans
from orderflow.llm.kernels.char_network import CharNetwork, encode
from orderflow.llm.secrets import (
    FINDINGS_SCHEMA,
    SecretModel,
    threshold_for_recall,
    label_findings_with_rules,
)
from orderflow.sources.literal import literal_df
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, generate_text

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2
RULE_CASES = [
    f"📦 API_KEY\" : '{HEX}' and {ACCESS}",
    "token=abc token=secret=1 password = short",
    "token=token: abcdefgh",
    f"to\u212aen=abcdefgh {HEX[:-1]} {ACCESS[:-1]} {HEX.upper()}",
    f"passwd:{ACCESS}{'1' * 24}",
]


def generate_findings(count, seed):
    """Generate labelled findings with random keys, where only the preceding context determines the label."""
    rng = random.Random(seed)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "7" + "".join(rng.choices(alphabet, k=rng.randint(20, 70)))
        for _ in range(count)
    ]
    cues = [("Bearer", True), ("trace", False)]
    return [
        (f"{generate_text(5, key)} {cues[i % 2][0]} ", key, " and so", cues[i % 2][1])
        for i, key in enumerate(keys)
    ]


def reference_secret_scan(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = {
        "assign": [
            match.span()
            for match in re.finditer(assign_pattern, text, re.ASCII | re.I)
            if len(match[2]) >= 6
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    }
    sorted_spans = sorted(
        (start, rank, kind, end)
        for rank, kind in enumerate(spans)
        for start, end in spans[kind]
    )
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted_spans
    )
    return (
        *map(len, spans.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "0123456789xY", None, False),
        ("a", None, "b", True),
        ("a", "", "b", True),
        ("a", "b", "c", None),
    ]
    return SecretModel.fit(
        literal_df(
            spark, generate_findings(1200, "training") + edge_cases * 2, FINDINGS_SCHEMA
        )
    )


def test_gradients_equal_finite_differences():
    candidates = [row[:3] for row in generate_findings(4, 0)]
    labels = np.array([1, 0, 1, 0])
    network = CharNetwork(
        [
            weights.astype(float)
            for weights in CharNetwork.fit(candidates, labels, steps=1).parameters
        ]
    )
    windows, bounds = encode(candidates)
    windows = windows[bounds[:-1]]

    def compute_perturbed_loss(weights, delta):
        weights += delta
        logits = network.forward(windows)[-1]
        weights -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        delta = np.random.default_rng(0).normal(0, 1e-7, weights.shape)
        loss_diff = compute_perturbed_loss(weights, delta) - compute_perturbed_loss(
            weights, -delta
        )
        assert loss_diff == pytest.approx(2 * (gradient * delta).sum(), 1e-3)


def test_threshold_meets_target_recall():
    scores = np.array([0.9, 0.1, 0.2, 0.3])
    counts = np.array([95, 1, 2, 2])
    assert [
        threshold_for_recall(scores, counts, recall)
        for recall in (0.999, 0.98, 0.95, 0.9)
    ] == [0.1, 0.2, 0.3, 0.9]


def test_classifies_unseen_findings_by_context_with_calibrated_probabilities(model):
    probabilities = model.probabilities(
        [row[:3] for row in generate_findings(600, "unseen")]
    )
    assert (probabilities[0::2] >= model.threshold).mean() >= 0.98
    assert (probabilities[1::2] >= model.threshold).mean() <= 0.02
    assert probabilities.mean() == pytest.approx(0.5, abs=0.02)


def test_network_scans_full_text_and_preserves_rule_matches(spark, model):
    key = "Zq8" * 400
    text = (
        f"trace {HEX} trace {key[:30]} {generate_text(30_000, 0)} Bearer {key} and so"
    )
    spans = model.scan(documents(spark, [text])).first().spans
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("hex", HEX),
        ("model", key),
    ]


def test_assignment_span_covers_full_match_and_reports_value_start(spark):
    text = f'📦 Token = "{HEX}" secret=short'
    spans = SecretModel().scan(documents(spark, [text])).first().spans
    assert [(span.kind, span.start, span.end) for span in spans] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
    ]
    assert [text[span.value_start : span.end] for span in spans] == [HEX, HEX]


def test_rules_label_only_high_confidence_candidates(spark):
    docs = documents(
        spark,
        [f"{HEX} on 192.168.100.200 in docs/guide-2.html or Zq8Zq8Zq8Zq8Zq8", None],
    )
    expected = [(HEX, True), ("192.168.100.200", False), ("docs/guide-2.html", False)]
    assert_rows_equal(
        label_findings_with_rules(docs).select("value", "is_secret"), expected
    )


def test_finds_no_secrets_in_edge_case_rows_or_empty_input(
    model, odd_documents, no_documents
):
    assert_rows_equal(
        model.scan(odd_documents),
        [(doc_id, []) for (doc_id,) in to_tuples(odd_documents.select("doc_id"))],
    )
    assert model.scan(no_documents).isEmpty()


def test_falls_back_to_rules_without_findings_of_both_classes(spark, folder_of, caplog):
    findings_df = plans.secret_findings(
        spark, folder_of(documents=documents(spark, [f"{HEX} Bearer Zq8Zq8Zq8Zq8Zq8"]))
    )
    assert findings_df.first().spans == "hex:0:24"
    assert "too few labelled findings" in caplog.text


def test_plan_rule_findings_match_reference(spark, medium_data, folder_of):
    texts = [
        *RULE_CASES,
        *plans.read_table(spark, medium_data, "documents")
        .toArrow()["text"]
        .to_pylist(),
    ]
    reviewed_df = literal_df(spark, generate_findings(200, "reviewed"), FINDINGS_SCHEMA)
    findings = to_tuples(
        plans.secret_findings(
            spark, folder_of(documents=documents(spark, texts)), reviewed_df
        )
    )
    rule_findings = [
        (
            *row[:-1],
            ",".join(span for span in row[-1].split(",") if "model" not in span),
        )
        for row in findings
    ]
    assert_rows_equal(
        rule_findings,
        [(doc_id, *reference_secret_scan(text)) for doc_id, text in enumerate(texts)],
    )
