"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random
import re
from collections import Counter

from hirelens.llm.pii import redact, with_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    get_preserved_columns,
    add_clashing_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# Naive versions of the patterns, not optimized to avoid backtracking.
REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    return [
        row.spans
        for row in sorted(
            with_spans(create_documents_df(spark, list(enumerate(texts)))).collect()
        )
    ]


def redact_texts(spark, texts):
    return [
        row.text
        for row in sorted(
            redact(create_documents_df(spark, list(enumerate(texts)))).collect()
        )
    ]


def test_spans_match_reference_detectors(spark):
    rng = random.Random(2)
    fragments = [
        *"ab_@@..-+ ()\n0129é\U0001f600",
        "x@y.z",
        "255",
        "256",
        "0000",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)
    ] + ["a@b.c_d@e.f"]
    actual = [
        [(s.kind, s.start, s.end) for s in spans if s.kind in REFERENCE_DETECTORS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert (
        min(
            Counter(kind for spans in actual for kind, _, _ in spans)[kind]
            for kind in REFERENCE_DETECTORS
        )
        > 20
    )


def test_validation_accepts_or_rejects_entire_match(spark):
    expected = {
        "pay 4111-1111-1111-1111.": "pay [CARD].",
        "pay 4111-1111-1111-1112.": None,
        "pay 7 4111 1111 1111 1111.": None,
        "to GB82 WEST 1234 5698 7654 32, or DE89370400440532013000": "to [IBAN], or [IBAN]",
        "to GB82 WEST 1234 5698 7654 33": None,
        "at 192.0.2.255, not 192.0.2.256": "at [IP], not 192.0.2.256",
    }
    assert redact_texts(spark, expected) == [
        redacted or original for original, redacted in expected.items()
    ]


def test_context_words_raise_and_lower_scores(spark):
    texts = [
        "192.0.2.1",
        "Server 192.0.2.1",
        "192.0.2.1 is the version",
        "server" + " " * 50 + "192.0.2.1",
    ]
    assert [span.score for (span,) in collect_spans(spark, texts)] == [
        0.65,
        0.95,
        0.55,
        0.65,
    ]


def test_low_confidence_patterns_require_context_word(spark):
    expected = {
        "SSN: 123-45-6789": "SSN: [SSN]",
        "item 123-45-6789": None,
        "SSN: 666-45-6789": None,
        "call (202) 555-0100": "call [LOCAL_PHONE]",
        "row 202-555-0100": None,
    }
    assert redact_texts(spark, expected) == [
        redacted or original for original, redacted in expected.items()
    ]


def test_overlapping_and_adjacent_spans_are_fully_redacted(spark):
    texts = [
        "\U0001f600 4111111111111111@192.0.2.1.example é",
        "a@b.c_d@e.f",
        "\ufeff" + "é" * 700 + " a@b.c\r\n",
    ]
    assert redact_texts(spark, texts) == [
        "\U0001f600 [CARD] é",
        "[EMAIL][EMAIL]",
        "\ufeff" + "é" * 700 + " [EMAIL]\r\n",
    ]


def test_very_long_texts_do_not_overflow_or_hang(spark):
    adversarial_texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "+1" + "(" * 500_000,
    ]
    repeated_emails = "é x@example.org " * 20_000
    assert redact_texts(
        spark, [*adversarial_texts, "a@b" + ".c" * 200_000, repeated_emails]
    ) == [*adversarial_texts, "[EMAIL]", "é [EMAIL] " * 20_000]


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    df = add_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert redact(df).collect() == df.collect()
    assert [row.spans for row in with_spans(df).collect()] == [[]] * len(EDGE_CASE_ROWS)
    assert get_preserved_columns(with_spans(df)) == set(CONFLICTING_COLUMN_NAMES) - {
        "spans"
    }
    assert redact(create_documents_df(spark, [])).collect() == []


def test_query_plan_has_no_shuffle_or_python_udf(spark, capsys):
    redact(spark.range(1).selectExpr("string(id) AS text")).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
