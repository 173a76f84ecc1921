"""Tests for PII detection against reference regexes. All addresses, numbers and secrets are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
    mask_spans,
    find_spans,
)
from foresift.llm.reports import personal_data_spans
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    make_dataframe,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        16 <= len(weighted) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    "4111111111111111",
    "4111 ",
    "255",
    "256",
    "007",
    "1.2.",
    "a@b.c",
    *"@.-_ +(a1é٣\n",
]


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans(text):
    return find_spans(text, RECOGNIZERS, 0.5)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in spans(text) if span.base] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "clean"),
    [
        (
            "\N{GRINNING FACE} ann@example.org, 10.0.0.1",
            "\N{GRINNING FACE} [EMAIL], [IP]",
        ),
        ("version 10.0.0.1 of 10.0.0.256", "version [IP] of 10.0.0.256"),
        ("4111 1111 1111 1111 or 4111 1111 1111 1112", "[CARD] or 4111 1111 1111 1112"),
        ("4111111111111111 5500000000000004", "[GROUPED_CARD] [GROUPED_CARD]"),
        ("paid with 3782 822463 10005", "paid with [GROUPED_CARD]"),
        ("serial 378282246310005", "serial 378282246310005"),
        ("+1 (202) 555-0143 192.168.100.200", "[AMERICAN_PHONE] [IP]"),
        ("call 020 7946 0958", "call [LOCAL_PHONE]"),
        ("counted 020 7946 0958", "counted 020 7946 0958"),
        ("to GB82 WEST 1234 5698 7654 32.", "to [IBAN]."),
        ("to GB83 WEST 1234 5698 7654 32.", "to GB83 WEST 1234 5698 7654 32."),
        ("SSN 219-09-9999, not 000-09-9999", "SSN [SSN], not 000-09-9999"),
        ("from 2001:db8::8a2e:7334 at 12:30:45", "from [IPV6] at 12:30:45"),
        ('api_key = "9f8e7d6c5b4a39281706f5e4"', 'api_key = "[SECRET]"'),
        ("commit 9f8e7d6c5b4a39281706f5e4", "commit 9f8e7d6c5b4a39281706f5e4"),
        ("root@10.0.0.1 logs", "[EMAIL] logs"),
    ],
)
def test_masking_respects_validators_and_context(text, clean):
    assert mask_spans(text, spans(text)) == clean


def test_context_words_adjust_score():
    scores = [
        spans(f"{word} 10.0.0.1")[0].score for word in ("version", "see", "server")
    ]
    assert scores[0] < scores[1] < scores[2]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "a.", "+1(", "A1", "f:", "0"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    spans(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 10


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, "é " * 50_000 + "bob@example.org"),
    ]
    docs = add_conflicting_columns(make_dataframe(spark, rows))
    spans_df = find_personal_data(docs).selectExpr("doc_id", "spans.start")
    assert_rows_equal(spans_df, [(row[0], [100_000] * (row[0] == 1)) for row in rows])
    expected_masked = [
        (row[0], row[1] and row[1].replace("bob@example.org", "[EMAIL]"))
        for row in rows
    ]
    assert_rows_equal(
        mask_personal_data(docs).select("doc_id", "text"), expected_masked
    )
    assert mask_personal_data(docs).columns == docs.columns
    assert find_personal_data(make_dataframe(spark, [])).collect() == []


def test_sample_report_matches_reference(spark, sample_dir):
    def build_expected_row(row):
        expected_spans = reference_pii_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in expected_spans)
        counts = [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        return row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = personal_data_spans(spark, sample_dir)
    assert_rows_equal(
        result_df.drop("spans"),
        map(build_expected_row, read_table_rows(sample_dir, "documents")),
    )
    assert not result_df.filter("spans like '%secret:%'").isEmpty()
