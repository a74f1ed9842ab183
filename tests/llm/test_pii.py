"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest

from meterhouse.llm.pii import CORE_KINDS, find_pii, redact_pii, scan_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_spans_by_regex(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_parsers_match_reference_regexes_on_fuzzed_text():
    rng = random.Random(1)
    fragments = [
        *"@@..--+  ()aZ_%é😀İ\n01259",
        "256",
        "007",
        "1.2",
        "4111 1111",
        "+1 ",
        "555",
        "a@b.c",
    ]
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert [
            span for span in scan_text(text) if span.kind in CORE_KINDS
        ] == find_spans_by_regex(text)
        seen_kinds.update(span.kind for span in scan_text(text, CORE_KINDS))
    assert seen_kinds == set(CORE_KINDS)


@pytest.mark.parametrize(
    "kind, before, item, after",
    [
        ("ipv6", "host ", "2001:db8::8a2e:370:7334", "."),
        ("spelled_email", "write to ", "ann.lee [at] example [dot] org", "."),
        ("personal_url", "see ", "ftp://ann:pw1@files.example.org/a", ", then"),
        ("personal_url", "(", "https://example.org/users/ann?tab=1", ")"),
        ("personal_url", "", "http://example.org/?a=1&token=0123abcd", "."),
        ("call_uri", '<a href="', "tel:555-010-9999", '">'),
        ("handle", "ask ", "@ann_92", ", please"),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " is hers"),
        ("ssn", "SSN ", "078-05-1120", ""),
        ("account", "Account number: ", "AB-12345678", " was closed"),
        ("secret", 'API_KEY = "', "0123abcd4567efab", '"'),
    ],
)
def test_detects_full_span_of_extended_pii_kinds(kind, before, item, after):
    assert (kind, len(before), len(before + item)) in scan_text(before + item + after)


@pytest.mark.parametrize(
    "text",
    [
        "At 12:30:45 std::vector failed, see https://example.org/a.",
        "IBAN GB82 WEST 1234 5698 7654 33, SSN 000-12-3456, on account of 12 things",
        "The secret: patience. Three @ 5 each, version 1.2.3 or 300.1.1.1, hotel:12345678.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert scan_text(text) == []


def test_redaction_merges_overlaps_and_uses_code_point_offsets(spark):
    docs_df = documents(
        spark, [(1, "😀 ann@10.0.0.1 or +1 (555) 010-9999."), (2, None)]
    )
    redacted_df = redact_pii(docs_df)
    assert collect_by_doc_id(redacted_df, "redacted") == {
        1: "😀 <EMAIL> or <PHONE>.",
        2: "",
    }
    assert collect_by_doc_id(redacted_df, "pii")[1] == [
        ("email", 2, 14),
        ("ip", 6, 14),
        ("phone", 18, 35),
    ]
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_handles_edge_case_rows(spark):
    long_text = "a" * 1_000_000 + " " + "9" * 50_000 + ".1.1.1 x@y.zz"
    rows = [
        (1, None),
        (2, ""),
        (None, "x@y.zz"),
        (3, "x@y.zz"),
        (3, "x@y.zz"),
        (4, long_text),
    ]
    result_rows = assert_conflicting_columns_preserved(
        find_pii(with_conflicting_columns(documents(spark, rows), "PII"))
    )
    assert [len(row.pii) for row in result_rows] == [0, 0, 1, 1, 1, 1]
    assert result_rows[-1].pii[0].end == len(long_text)
    assert find_pii(documents(spark, [])).collect() == []
    invalid_utf8_df = spark.sql("SELECT cast(X'FF20784079' AS string) || '.zz' AS text")
    assert find_pii(invalid_utf8_df).first().pii == [("email", 2, 8)]
