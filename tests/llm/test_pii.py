"""Test PII detection and redaction. All addresses, numbers and passwords are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tallyline.llm import pii, queries
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_doc_ids, read_documents


def luhn(span: str) -> bool:
    digits = [
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(re.findall("[0-9]", span)[::-1])
    ]
    return (
        12 <= len(digits) <= 19
        and sum(digit - 9 * (digit > 9) for digit in digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(re.findall("[0-9]", span)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(text: str) -> dict[str, tuple[str, float]]:
    spans = [span for recognizer in pii.RECOGNIZERS for span in recognizer.find(text)]
    return {
        kind: (text[start:end], score)
        for kind, start, end, score in spans
        if score >= pii.MIN_SCORE
    }


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"a@._-+() 😀é٣",
        "@b.c",
        "1.2",
        "256",
        "007",
        "4111111111111111",
        "+55 11",
        "5550123",
        "order",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    docs = [
        *assign_doc_ids([*texts, *EDGE_CASE_TEXTS[:6]]),
        (None, "a@b.c_d@e.f"),
        (None, "a@b.c_d@e.f"),
    ]
    result_df = pii.find_personal_data(documents(spark, docs))
    base_spans = [
        (
            row.doc_id,
            [span[:3] for span in row.pii_spans if span.kind in REFERENCE_RULES],
        )
        for row in result_df.collect()
    ]
    assert_rows_equal(
        base_spans, [(doc_id, reference_pii_spans(text)) for doc_id, text in docs]
    )
    assert {span[0] for _, spans in base_spans for span in spans} == set(
        REFERENCE_RULES
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("kind", "context", "valid", "invalid"),
    [
        ("card", "", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("iban", "", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "", "DE89370400440532013000", "DE89370400440532013001"),
        ("cpf", "CPF", "529.982.247-25", "529.982.247-26"),
        ("ssn", "SSN", "123-45-6789", "666-45-6789"),
        ("local_phone", "call", "(415) 555-0123", "55-555-012"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_spans(
    kind, context, valid, invalid
):
    assert findings(f"{context} {valid}.")[kind][0] == valid
    assert kind not in findings(f"{context} {invalid}.")
    assert (kind in findings(f"see {valid}.")) == (context == "")


def test_context_words_adjust_confidence_score():
    scores = [
        findings(f"{context} 4111111111111111")["card"][1]
        for context in ("Visa:", "see", "order")
    ]
    assert scores == [1.0, 0.8, 0.55]
    assert findings(f"Visa{' and so on' * 9} 4111111111111111")["card"][1] == 0.8
    assert list(findings("password=made-up-value")) == ["password"] and not findings(
        "colour=made-up-value"
    )


def test_scans_long_character_runs_in_linear_time():
    n_repeats = 300_000
    text = f"{'a' * n_repeats} @ {'1' * n_repeats} {'0' * n_repeats}.0.0.1 +1{' ' * n_repeats} {'1-' * n_repeats} z@y.x"
    assert set(findings(text)) == {"email", "ip"}


def test_redaction_covers_overlapping_spans(spark):
    docs = assign_doc_ids(
        ["😀 to 4111111111111111@mail.test or +1 (415) 555-0123!", *EDGE_CASE_TEXTS]
    )
    docs_df = documents(spark, docs)
    redacted_df = pii.redact(pii.find_personal_data(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(docs[0][0], "😀 to <EMAIL> or <PHONE>!"), *docs[1:]],
    )
    assert pii.redact(pii.find_personal_data(documents(spark, []))).collect() == []


def test_personal_data_query_matches_reference(spark, small_dir):
    expected = []
    for doc_id, text in read_documents(small_dir):
        spans = reference_pii_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES],
                digest,
            )
        )
    assert_rows_equal(
        queries.personal_data(spark, str(small_dir)).drop("spans", "max_score"),
        expected,
    )
