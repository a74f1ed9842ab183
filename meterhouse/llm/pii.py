"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, URL schemes, digits and
keywords such as "password". A small deterministic parser then expands each anchor to the full
match and validates it. Text without anchors is scanned only once.
"""

import ipaddress
import string
from collections.abc import Callable, Collection, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.columns import sanitize_text
from meterhouse.llm.kernels import with_kernel_columns

DIGITS = frozenset(string.digits)
ALPHANUMERIC = DIGITS | frozenset(string.ascii_lowercase)
MAILBOX_CHARS = ALPHANUMERIC | frozenset("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | frozenset("-")
PHONE_CHARS = DIGITS | frozenset(" ().-")
IPV6_CHARS = DIGITS | frozenset("abcdef:")
USERNAME_CHARS = ALPHANUMERIC | frozenset("_")
URL_CHARS = ALPHANUMERIC | frozenset("._~%!$&*+=:-/?#@,;")
IDENTIFIER_CHARS = ALPHANUMERIC | frozenset("_-")
SECRET_CHARS = ALPHANUMERIC | frozenset("_-+/=.~!@#$%^&*")
KEYWORD_SEPARATOR_CHARS = frozenset(" \t:=#.\"'")

# Profile paths and query parameters that mark a URL as personal, even without credentials.
PERSONAL_URL_PARTS = (
    *("/~", "/@", "/user/", "/users/", "/profile/", "/people/"),
    *(
        f"{separator}{name}="
        for name in ("email", "user", "user_id", "token", "key")
        for separator in "?&"
    ),
)
CALL_SCHEMES = ("tel:", "sms:", "sip:", "callto:")

# Common obfuscations used to hide email addresses from scrapers.
OBFUSCATED_AT = ("[at]", "(at)", " [at] ", " (at) ")
OBFUSCATED_DOT = (".", "[dot]", "(dot)", " [dot] ", " (dot) ")

# Context keywords that precede an identifier.
ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "customer id",
    "user id",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
SSN_KEYWORDS = ("ssn", "social security number")


class Span(NamedTuple):
    """The kind and character offsets of a detected PII entity."""

    kind: str
    start: int
    end: int


class Match(NamedTuple):
    """The result of expanding an anchor. Invalid matches consume their text but aren't reported."""

    start: int
    end: int
    is_valid: bool = True


def _scan_right(text: str, at: int, allowed: Collection[str]) -> int:
    """Return the end of the run of allowed characters starting at ``at``."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_left(text: str, at: int, allowed: Collection[str], floor: int) -> int:
    """Return the start of the run of allowed characters ending at ``at``, bounded by ``floor``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in DIGITS]


def _passes_luhn(digits: Sequence[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _parse_email(
    text: str, at: int, after: int, floor: int, dots: Sequence[str] = "."
) -> Match | None:
    start = _scan_left(text, at, MAILBOX_CHARS, floor)
    end = first_label_end = _scan_right(text, after, HOST_LABEL_CHARS)
    if start == at or first_label_end == after:
        return None
    while label_start := next(
        (end + len(dot) for dot in dots if text.startswith(dot, end)), None
    ):
        if text[label_start : label_start + 1] not in HOST_LABEL_CHARS:
            break
        end = _scan_right(text, label_start, HOST_LABEL_CHARS)
    return Match(start, end) if end > first_label_end else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> Match | None:
    start, end = _scan_left(text, at, DIGITS, floor), at + 1
    for _ in range(3):
        if text[end : end + 1] != "." or text[end + 1 : end + 2] not in DIGITS:
            return None
        end = _scan_right(text, end + 1, DIGITS)
    octets = (octet.lstrip("0") for octet in text[start:end].split("."))
    return Match(start, end, all((len(octet), octet) <= (3, "255") for octet in octets))


def _parse_card(text: str, at: int, after: int, floor: int) -> Match:
    end = _scan_right(text, after, DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in DIGITS:
        end = _scan_right(text, end + 1, DIGITS)
    digits = _extract_digits(text[at:end])
    return Match(at, end, 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, at: int, after: int, floor: int) -> Match:
    end = _scan_left(text, _scan_right(text, after, PHONE_CHARS), " ().-", after)
    return Match(at, end, 10 <= len(_extract_digits(text[at:end])) <= 15)


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> Match:
    start = _scan_left(text, at, IPV6_CHARS, floor)
    end = _scan_right(text, after, IPV6_CHARS)
    address = text[start:end]
    has_word_boundaries = (
        not {text[start - 1 : start], text[end : end + 1]} & USERNAME_CHARS
    )
    if not (
        has_word_boundaries
        and address.count(":") >= 2
        and len(_extract_digits(address)) >= 3
    ):
        return Match(start, end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Match(start, end, False)
    return Match(start, end)


def _parse_obfuscated_email(text: str, at: int, after: int, floor: int) -> Match | None:
    return _parse_email(text, at, after, floor, OBFUSCATED_DOT)


def _find_uri_end(text: str, after: int) -> int:
    """Return the end offset of a URI, excluding trailing sentence punctuation."""
    return _scan_left(text, _scan_right(text, after, URL_CHARS), ".,;:!?", after)


def _parse_personal_url(text: str, at: int, after: int, floor: int) -> Match:
    start = _scan_left(text, at, ALPHANUMERIC, floor)
    end = _find_uri_end(text, after)
    address = text[after:end]
    has_credentials = "@" in address.partition("/")[0]
    is_personal = has_credentials or any(part in address for part in PERSONAL_URL_PARTS)
    return Match(start, end, start < at and is_personal)


def _parse_call_uri(text: str, at: int, after: int, floor: int) -> Match:
    end = _find_uri_end(text, after)
    has_callee = "@" in text[after:end] or len(_extract_digits(text[after:end])) >= 7
    return Match(at, end, text[at - 1 : at] not in ALPHANUMERIC and has_callee)


def _parse_handle(text: str, at: int, after: int, floor: int) -> Match | None:
    if text[at - 1 : at] not in ("", " ", "\t", "\n", "("):
        return None
    end = _scan_right(text, after, USERNAME_CHARS)
    return Match(at, end, 3 <= end - after <= 30 and not text[after:end].isdigit())


def _find_value_after_keyword(
    text: str, at: int, after: int, allowed: Collection[str]
) -> tuple[int, int]:
    """Return the range of the value after a keyword; empty if the keyword is part of a longer word."""
    start = _scan_right(text, after, KEYWORD_SEPARATOR_CHARS)
    if text[at - 1 : at] in ALPHANUMERIC or start == after:
        return after, after
    return start, _scan_right(text, start, allowed)


def _parse_iban(text: str, at: int, after: int, floor: int) -> Match | None:
    start, end = _find_value_after_keyword(text, at, after, ALPHANUMERIC)
    iban = text[start:end]
    if not (iban[:2].isalpha() and iban[2:4].isdigit()):
        return None
    while len(iban) <= 34:
        numeric_iban = "".join(
            str(int(character, 36)) for character in iban[4:] + iban[:4]
        )
        if len(iban) >= 15 and int(numeric_iban) % 97 == 1:
            return Match(start, end)
        if text[end : end + 1] != " " or text[end + 1 : end + 2] not in ALPHANUMERIC:
            break
        end = _scan_right(text, end + 1, ALPHANUMERIC)
        iban = text[start:end].replace(" ", "")
    return None


def _parse_ssn(text: str, at: int, after: int, floor: int) -> Match:
    start, end = _find_value_after_keyword(text, at, after, "0123456789-")
    parts = text[start:end].split("-")
    has_valid_format = [len(part) for part in parts] == [3, 2, 4]
    return Match(
        start, end, has_valid_format and all(map(int, parts)) and parts[0] < "900"
    )


def _parse_account(text: str, at: int, after: int, floor: int) -> Match | None:
    start, end = _find_value_after_keyword(text, at, after, IDENTIFIER_CHARS)
    return Match(start, end) if len(_extract_digits(text[start:end])) >= 6 else None


def _parse_secret(text: str, at: int, after: int, floor: int) -> Match:
    start, end = _find_value_after_keyword(text, at, after, SECRET_CHARS)
    is_assignment = not {":", "="}.isdisjoint(text[after:start])
    is_word = text[start:end].rstrip(".!").isalpha()
    return Match(start, end, is_assignment and end - start >= 8 and not is_word)


class PiiDetector(NamedTuple):
    """The anchors and parser for one kind of PII.

    The parser receives the text, the anchor's start (``at``) and end (``after``) offsets, and the
    end offset of the previous match of the same kind (``floor``).
    """

    anchors: Sequence[str]
    parser: Callable[[str, int, int, int], Match | None]


DETECTORS = {
    "email": PiiDetector(["@"], _parse_email),
    "ip": PiiDetector(
        [f"{a}.{b}" for a in string.digits for b in string.digits], _parse_ipv4
    ),
    "card": PiiDetector(string.digits, _parse_card),
    "phone": PiiDetector([f"+{digit}" for digit in string.digits], _parse_phone),
    "ipv6": PiiDetector([":"], _parse_ipv6),
    "spelled_email": PiiDetector(OBFUSCATED_AT, _parse_obfuscated_email),
    "personal_url": PiiDetector(["://"], _parse_personal_url),
    "call_uri": PiiDetector(CALL_SCHEMES, _parse_call_uri),
    "handle": PiiDetector(["@"], _parse_handle),
    "iban": PiiDetector(["iban"], _parse_iban),
    "ssn": PiiDetector(SSN_KEYWORDS, _parse_ssn),
    "account": PiiDetector(ACCOUNT_KEYWORDS, _parse_account),
    "secret": PiiDetector(SECRET_KEYWORDS, _parse_secret),
}
ALL_KINDS = tuple(DETECTORS)
CORE_KINDS = ("email", "ip", "card", "phone")

_SPANS_FIELD = "pii array<struct<kind: string, start: int, end: int>>"


@cache
def _build_automaton(kinds: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for kind in kinds for anchor in DETECTORS[kind].anchors}:
        anchor_kinds = [
            kind for kind in kinds if anchor in set(DETECTORS[kind].anchors)
        ]
        automaton.add_word(anchor, (len(anchor), anchor_kinds))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, kinds: tuple[str, ...] = ALL_KINDS) -> list[Span]:
    """Return the PII spans in a single text. See `find_pii` for the matching rules."""
    # All PII patterns are ASCII. This normalization preserves the offset of each code point.
    normalized = text.encode("ascii", "replace").lower().decode()
    last_match_ends = dict.fromkeys(kinds, 0)
    spans = []
    for last_index, (length, anchor_kinds) in _build_automaton(kinds).iter(normalized):
        at = last_index + 1 - length
        for kind in anchor_kinds:
            if at < last_match_ends[kind]:
                continue
            if match := DETECTORS[kind].parser(
                normalized, at, last_index + 1, last_match_ends[kind]
            ):
                last_match_ends[kind] = match.end
                if match.is_valid:
                    spans.append(Span(kind, match.start, match.end))
    return sorted(spans, key=lambda span: (span.start, ALL_KINDS.index(span.kind)))


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _validate_kinds(kinds: Collection[str]) -> tuple[str, ...]:
    if not kinds or not set(kinds) <= set(DETECTORS):
        raise ValueError(f"kinds must be some of {', '.join(DETECTORS)}")
    return tuple(kind for kind in DETECTORS if kind in kinds)


def find_pii(
    docs: DataFrame, kinds: Collection[str] = ALL_KINDS, text_col: str = "text"
) -> DataFrame:
    """Add a ``pii`` column of spans (``kind``, ``start``, ``end``), sorted by start and then kind.

    - ``email``: a mailbox, an at-sign and a host of two or more labels.
    - ``ip``: four dot-separated octets of at most 255. ``ipv6``: an address between word boundaries.
    - ``card``: 14 to 19 digits that pass the Luhn check, with optional single spaces or hyphens.
    - ``phone``: a plus sign and 10 to 15 digits, with optional spaces, parentheses, dots or hyphens.
    - ``spelled_email``: an address obfuscated with ``[at]`` or ``(at)``. ``handle``: an ``@name``.
    - ``personal_url``: a URL with credentials, a profile path or an identifying query parameter.
    - ``call_uri``: a ``tel:``, ``sms:``, ``sip:`` or ``callto:`` link.
    - ``iban``, ``ssn``, ``account``, ``secret``: a valid value following a context keyword.

    Matches of the same kind are leftmost-longest and non-overlapping. A match that fails validation
    isn't searched for a shorter one. Matches of different kinds may overlap.

    Rows are processed independently, without a shuffle, so duplicate rows get the same spans. A null
    or empty text has no spans. Runtime is linear in text length. An existing ``pii`` column is
    replaced. Empty input produces empty output.
    """
    selected_kinds = _validate_kinds(kinds)

    def scan_batch(texts: pa.Array) -> list:
        return [[scan_text(text, selected_kinds) for text in texts.to_pylist()]]

    return with_kernel_columns(
        docs, [sanitize_text(text_col)], _SPANS_FIELD, scan_batch
    )


def redact_pii(
    docs: DataFrame, kinds: Collection[str] = ALL_KINDS, text_col: str = "text"
) -> DataFrame:
    """Add ``pii`` as in `find_pii`, plus ``redacted``: the text with placeholders like ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. A null text produces an empty
    string.
    """
    selected_kinds = _validate_kinds(kinds)

    def redact_batch(texts: pa.Array) -> list:
        originals = texts.to_pylist()
        spans = [scan_text(text, selected_kinds) for text in originals]
        return [spans, list(map(_redact_spans, originals, spans))]

    return with_kernel_columns(
        docs,
        [sanitize_text(text_col)],
        f"{_SPANS_FIELD}, redacted string",
        redact_batch,
    )
