"""Detect and redact personal data (PII) by parsing around anchor strings.

A single Aho-Corasick pass over a text finds every anchor: at signs, plus signs, digits, URL schemes
and keywords such as ``iban``. A parser for each PII kind then expands from its anchors to the match
boundaries and validates the candidate, so ordinary prose costs only that one pass.

Matches of the same kind are found left to right and do not overlap. A candidate that fails
validation is discarded entirely, and no part of it is retried. Different kinds may overlap.
"""

import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.llm.scanning import decode_strings
from rankgauge.llm.tables import unique_column_name


class Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool


# A parser takes the text, the anchor's start and end offsets, and its previous candidate's end.
Parser = Callable[[str, int, int, int], Candidate | None]

_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_EMAIL_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_CREDENTIALS = re.compile(r"[^\s/:@]++:[^\s/@]++@[a-z0-9-]++(?:\.[a-z0-9-]++)*+")
_KEYWORD_SEPARATOR = r"\b\.?(?: (?:number|no|nr|id)\b\.?)?(?: is\b)?[ :=#]{1,4}"
_IBAN = re.compile(_KEYWORD_SEPARATOR + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_SSN = re.compile(
    _KEYWORD_SEPARATOR
    + r"((?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})\b"
)
_ACCOUNT = re.compile(
    _KEYWORD_SEPARATOR + r"([0-9](?:[ -]?[0-9]){5,19}+)(?![ -]?[0-9])"
)
_LOCAL_PHONE = re.compile(
    _KEYWORD_SEPARATOR + r"(\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+)(?![0-9])"
)
_SECRET = re.compile(r"""["']? ?[:=] ?["']?([\w+/=.~!#$%&*@-]{8,}+)""")


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _find_local_part_start(text: str, end: int, floor: int) -> int:
    start = end
    while start > floor and text[start - 1] in _LOCAL_PART_CHARS:
        start -= 1
    return start


def _parse_email(text: str, at: int, after: int, floor: int) -> Candidate | None:
    start = _find_local_part_start(text, at, floor)
    domain = start < at and _EMAIL_DOMAIN.match(text, after)
    return Candidate(start, domain.end(), True) if domain else None


def _parse_obfuscated_email(
    text: str, at: int, after: int, floor: int
) -> Candidate | None:
    """An address written like ``name [at] example [dot] org``."""
    end = at - text.endswith(" ", floor, at)
    start = _find_local_part_start(text, end, floor)
    domain = start < end and _OBFUSCATED_DOMAIN.match(text, after)
    return Candidate(start, domain.end(), True) if domain else None


def _parse_url_credentials(
    text: str, at: int, after: int, floor: int
) -> Candidate | None:
    """Parse a URL containing a username and password, up to the end of its host."""
    match = _URL_CREDENTIALS.match(text, after)
    return match and Candidate(at, match.end(), True)


def _make_anchored_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Parser:
    def parse(text: str, at: int, after: int, floor: int) -> Candidate | None:
        match = pattern.match(text, at)
        return match and Candidate(at, match.end(), is_valid(match[0]))

    return parse


def _make_keyword_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    def parse(text: str, at: int, after: int, floor: int) -> Candidate | None:
        match = not text[at - 1 : at].isalnum() and pattern.match(text, after)
        return Candidate(*match.span(1), is_valid(match[1])) if match else None

    return parse


def _parse_iban(text: str, at: int, after: int, floor: int) -> Candidate | None:
    """Parse an IBAN up to the first word boundary with a valid checksum; the regex can overmatch."""
    if not (candidate := _make_keyword_parser(_IBAN)(text, at, after, floor)):
        return None
    for end in range(candidate.start + 15, candidate.end + 1):
        compact = text[candidate.start : end].replace(" ", "")
        number = int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
        if (
            len(compact) >= 15
            and number % 97 == 1
            and not text[end : end + 1].isalnum()
        ):
            return Candidate(candidate.start, end, True)
    return None


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Check that the number has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(number)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _is_secret(value: str) -> bool:
    """Require both letters and digits, to distinguish secrets from words such as ``required``."""
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


_URL_SCHEMES = "amqp ftp http https mongodb mysql postgresql redis sftp ssh".split()
_SECRET_KEYWORDS = [
    "access_key",
    "api_key",
    "apikey",
    "passwd",
    "password",
    "secret",
    "token",
]

# Anchors and parser for each PII kind, in the order in which spans are reported.
_RULES: dict[str, tuple[list[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (list(string.digits), _make_anchored_parser(_IP, _is_ip)),
    "card": (list(string.digits), _make_anchored_parser(_CARD, _is_card)),
    "phone": (["+"], _make_anchored_parser(_PHONE, _is_phone)),
    "spelt_email": (["(at)", "[at]"], _parse_obfuscated_email),
    "local_phone": (
        ["fax", "mobile", "phone", "tel", "telephone"],
        _make_keyword_parser(_LOCAL_PHONE),
    ),
    "login": ([f"{scheme}://" for scheme in _URL_SCHEMES], _parse_url_credentials),
    "iban": (["iban"], _parse_iban),
    "account": (["account", "acct"], _make_keyword_parser(_ACCOUNT)),
    "ssn": (["social security", "ssn"], _make_keyword_parser(_SSN)),
    "secret": (_SECRET_KEYWORDS, _make_keyword_parser(_SECRET, _is_secret)),
}
PII_KINDS = tuple(_RULES)

_REDACTION_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, redacted string"
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add the PII ``spans`` found in each row's ``text``, along with the ``redacted`` text.

    Each span has a ``kind`` from ``PII_KINDS``, a ``start`` and an exclusive ``end`` in code points.
    Spans are ordered by kind, then start. Redaction replaces them with a tag such as ``[EMAIL]``;
    overlapping spans share the tag of the earliest span, with ties going to the longest.

    Null or empty texts have no spans and are left unchanged. Rows are processed independently,
    without a shuffle, so ids and duplicates have no effect. Existing ``spans`` and ``redacted``
    columns are overwritten.
    """
    result_col = unique_column_name(documents, "_found")
    result = F.col(result_col)
    return (
        documents.withColumn(
            result_col, F.arrow_udf(_inspect, _REDACTION_SCHEMA)("text")
        )
        .withColumns(
            {
                "spans": result["spans"],
                "redacted": F.coalesce(result["redacted"], "text"),
            }
        )
        .drop(result_col)
    )


def build_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton mapping each anchor to its length and possible PII kinds."""
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for anchors, _ in _RULES.values() for anchor in anchors}:
        kinds = [kind for kind, (anchors, _) in _RULES.items() if anchor in anchors]
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def find_spans(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    # All rules are ASCII-only. Replace each non-ASCII character with one "?" to preserve offsets.
    text = text.encode("ascii", "replace").lower().decode()
    last_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    spans = []
    for last_index, (length, kinds) in automaton.iter(text):
        anchor_start = last_index + 1 - length
        if anchor_start and text[anchor_start - 1 : anchor_start + 1].isdigit():
            continue
        for kind in kinds:
            candidate = anchor_start >= last_end_by_kind[kind] and _RULES[kind][1](
                text, anchor_start, last_index + 1, last_end_by_kind[kind]
            )
            if candidate:
                last_end_by_kind[kind] = candidate.end
                if candidate.is_valid:
                    spans.append((kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: PII_KINDS.index(span[0]))


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _inspect(texts: pa.Array) -> pa.Array:
    """Detect and redact PII in a batch. Unchanged texts return as null to avoid sending them back."""
    automaton = build_automaton()
    results = []
    for text in decode_strings(texts):
        spans = find_spans(automaton, text)
        results.append((spans, _redact(text, spans) if spans else None))
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"spans": pa.list_(span_type), "redacted": pa.string()})
    )
