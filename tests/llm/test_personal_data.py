"""Tests for anchor-based PII detection, checked against full-text regex scans.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankgauge.llm import queries
from rankgauge.llm.personal_data import build_automaton, find_personal_data, find_spans
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, get_query_plan

AUTOMATON = build_automaton()


def _passes_luhn(found):
    digits = [int(digit) for digit in re.findall("[0-9]", found)][::-1]
    checksum = sum(
        sum(map(int, str(digit * (1 + position % 2))))
        for position, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(re.findall("[0-9]", found)) <= 15,
    ),
}
TEXT_FRAGMENTS = [*"aZ@@..--+  ()0179_İ😀٣\n", "255", "256", "0001", "1.2", "b.c"]
TEXT_FRAGMENTS += ["4111111111111111", "555 01"]


def _find_pii_with_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    assert [
        span for span in find_spans(AUTOMATON, text) if span[0] in PATTERNS
    ] == _find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 or 1.2.3.4.5", [("ip", "1.2.3.4")]),
        ("4111 1111 1111 1111 7", []),
        (
            "to jo.do [at] example [dot] org now",
            [("spelt_email", "jo.do [at] example [dot] org")],
        ),
        ("see FTP://jo:pw@files/x", [("login", "FTP://jo:pw@files")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 123-456-789.", [("account", "123-456-789")]),
        ("SSN 123-45-6789, not ssn 000-45-6789", [("ssn", "123-45-6789")]),
        ("Tel: (555) 010-0199", [("local_phone", "(555) 010-0199")]),
        ('my_token = "abc123def456"; password: required', [("secret", "abc123def456")]),
        ("the hotel 5550100199 at https://example.org/a:b has 2 accounts", []),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(AUTOMATON, text)
    ] == expected


@pytest.mark.parametrize("piece", ["a", "1", "1.", "a@", "+1(", "token=", "http://a:"])
def test_adversarial_input_is_scanned_in_linear_time(piece):
    find_spans(AUTOMATON, piece * 100_000 + "@")


def test_edge_case_rows_are_redacted_without_a_shuffle(spark):
    filler = "word " * 500_000
    rows = [(1, None), (2, ""), (None, "😀 x@1.2.3.4!"), (None, "😀 x@1.2.3.4!")]
    rows.append((3, f"{filler}+1 (555) 010-0199"))
    documents = with_clashing_columns(make_texts_df(spark, rows), "spans", "redacted")
    result = find_personal_data(documents)
    assert "Exchange" not in get_query_plan(result)
    result = result.collect()
    expected_redacted = [None, "", "😀 [EMAIL]!", "😀 [EMAIL]!", f"{filler}[PHONE]"]
    assert [row.redacted for row in result] == expected_redacted
    assert [row.spans for row in result[:3]] == [
        [],
        [],
        [("email", 2, 11), ("ip", 4, 11)],
    ]
    assert_clashing_columns_preserved(result)
    assert find_personal_data(documents.limit(0)).collect() == []


def test_sample_spans_match_regex_scan(spark, sample, on_sample):
    expected = []
    for row in queries.read_table(spark, sample, "documents").collect():
        spans = _find_pii_with_regex(row.text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result = on_sample["personal_data_spans"]
    assert_same_rows(result.drop("spans"), expected)
    assert get_query_plan(result).count("_inspect(") == 1
