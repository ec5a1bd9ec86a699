"""Test PII detection against reference regexes. All names, addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm.label_model import estimate_reliabilities, train_classifier
from playlake.llm.pii import detect_pii, redact
from playlake.llm.pii_rules import PRIOR_RELIABILITY
from tests.llm.support import assert_extra_columns_preserved, documents


def is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", found))]
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 10 <= len(re.sub(r"\D", "", found)) <= 15,
    ),
}

REDACTION_CASES = {
    "🎈 write to a.b@example.com from 192.0.2.1": "🎈 write to [EMAIL] from [IP]",
    "Call +1 (555) 555-0100 or call (555) 555-0199.": "Call [PHONE] or call [PHONE].",
    "4111 1111 1111 1111": "[CARD]",
    "192.0.2.7@example.org": "[EMAIL]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "Dear Maria Exampleton, your SSN 123-45-6789": "Dear [NAME], your SSN [SSN]",
    "Ask Dr. Zorblat Quux": "Ask Dr. [NAME]",
    "She lives at 12 Imaginary Street": "She lives at [ADDRESS]",
    "someone [at] example [dot] org": "[EMAIL]",
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "order 9913866557355101 and commit 0123456789abcdef0123456789abcdef",
    "version 1.2.3.400 of Buy Buy Buy in 2026",
    "",
    None,
]


def find_reference_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_base_spans_match_reference_detectors(spark):
    rng = random.Random(10)
    fragments = [
        *"@.-+_( 🎈a1",
        "a@b.c",
        "255",
        "256.",
        "007.",
        "1.2.3.4",
        "4111111111111111",
        "+1 555",
        "555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)]
    long_text_cases = {
        "a" * 200_000 + " a@b.c": [("email", 200_001, 200_006)],
        "1" * 200_000: [],
        "1 " * 100_000: [],
    }
    rows = [*enumerate([*texts, *long_text_cases]), (0, texts[0]), (None, texts[1])]
    result_rows = detect_pii(documents(spark, rows, "spans")).documents.collect()

    assert len(result_rows) == len(rows)
    assert_extra_columns_preserved(result_rows)
    assert {span.kind for row in result_rows for span in row.spans if span.base} == set(
        REFERENCE_DETECTORS
    )
    for row in result_rows:
        expected = (
            long_text_cases[row.text]
            if row.text in long_text_cases
            else find_reference_spans(row.text)
        )
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.base
        ] == expected, row.text[:200]


@pytest.mark.parametrize("lopsided", [False, True])
def test_labeler_votes_add_spans_without_false_positives(spark, lopsided):
    """Negative labelers must not learn to override the others when non-PII candidates far outnumber PII."""
    imbalanced_texts = [PII_FREE_TEXTS[2]] * 3_000 + [
        text for text in REDACTION_CASES if text.startswith("token")
    ] * 200
    spans_df = detect_pii(
        documents(
            spark,
            enumerate(
                [*REDACTION_CASES, *PII_FREE_TEXTS, *imbalanced_texts * lopsided]
            ),
        )
    ).documents
    redacted = dict(
        spans_df.select("text", redact(F.col("text"), F.col("spans"))).collect()
    )
    assert redacted == REDACTION_CASES | {text: text for text in PII_FREE_TEXTS}


def test_empty_input_returns_prior_reliabilities(spark):
    result = detect_pii(documents(spark, []))
    assert (result.documents.collect(), result.reliabilities) == ([], PRIOR_RELIABILITY)


def test_recovers_reliabilities_and_classifier_outperforms_weighted_vote():
    rng = np.random.default_rng(11)
    true_reliabilities = np.array([0.95, 0.8, 0.7, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 4)) < 0.6
    )
    feature = np.where(rng.random((40_000, 1)) < 0.9, labels, -labels)
    counts = np.ones(len(votes))

    reliabilities = estimate_reliabilities(votes, counts, prior=np.full(4, 0.75))
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.025)
    weights = train_classifier(votes, feature, counts, reliabilities)
    classifier_preds = np.column_stack([votes, feature]) @ weights > 0
    vote_preds = votes @ np.log(reliabilities / (1 - reliabilities)) > 0
    # When all four labelers abstain, the feature alone is 90% accurate, versus 50% for a random guess.
    abstention_gain = 0.4**4 * (0.9 - 0.5)
    classifier_accuracy, vote_accuracy = (
        (preds == (labels[:, 0] > 0)).mean() for preds in (classifier_preds, vote_preds)
    )
    assert classifier_accuracy > vote_accuracy + abstention_gain
