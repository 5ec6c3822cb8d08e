"""Detect and mask personal data (PII) using anchor expansion.

A single Aho-Corasick pass over the text finds the anchors: at-signs, plus signs and dots next to digits,
digit pairs, URL schemes and keywords such as ``IBAN`` or ``password``. A small parser expands each anchor
to the boundaries of a candidate match, which is then validated. The parsers never backtrack, so runtime
is linear in the text length, and text without anchors is never scanned in Python.

==========  ========================================================================================
``email``   a local part, ``@`` and at least two domain labels
``ip``      four dot-separated octets, each at most 255
``card``    16 to 19 digits that pass the Luhn check, optionally separated by single spaces or hyphens
``phone``   ``+`` and 8 to 15 digits, optionally separated by spaces, parentheses, dots or hyphens
``url``     a scheme followed by an address with a plausible host
``iban``    an account number that passes the mod-97 check, following the keyword ``IBAN``
``account`` 8 to 17 digits following a keyword such as ``account`` or ``SSN``
``secret``  the value assigned to a keyword such as ``password`` or ``api_key``
==========  ========================================================================================

Within a kind, candidates are matched left to right and do not overlap. A candidate that fails validation
is discarded and no part of it is rescanned. Spans of different kinds may overlap.
"""

import string
from collections.abc import Callable, Collection, Iterable
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.kernels.texts import decode_utf8
from tiffin.llm.tasks import Columns, select_id_and_text, apply_text_udf

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_URL_CHARS = _ALPHANUMERIC | frozenset("-._~:/?#@!$&*+,;=%")
_IBAN_CHARS = _DIGITS | frozenset(string.ascii_uppercase)
_SECRET_CHARS = _ALPHANUMERIC | frozenset(string.punctuation) - frozenset("\"',;")

_SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
_ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "ssn",
    "social security number",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "secret_key",
)


class Span(NamedTuple):
    """A match covering code points ``start:end`` of a text."""

    kind: str
    start: int
    end: int


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, including duplicates and rows with null ids.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive). Spans are ordered by
    kind, as listed in the module docstring, then by start. Null text yields no spans.
    """

    def detect_pii(texts: pa.Array) -> Columns:
        return {"spans": [find_spans(text or "") for text in decode_utf8(texts)]}

    result = apply_text_udf(
        documents.sparkSession,
        detect_pii,
        "spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>",
    )
    return select_id_and_text(documents).select(
        "doc_id", result["spans"].alias("spans")
    )


def mask_personal_data(documents: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Kinds in ``keep`` are not masked. Overlapping spans merge into the first span's placeholder. Nulls are preserved.
    """

    def mask_pii(texts: pa.Array) -> Columns:
        return {
            "text": [text and _mask_text(text, keep) for text in decode_utf8(texts)]
        }

    return documents.withColumn(
        "text", apply_text_udf(documents.sparkSession, mask_pii, "text STRING")["text"]
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text, ordered by kind and start offset."""
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    consumed = dict.fromkeys(KINDS, 0)
    for last_index, (kind, anchor_length) in _build_automaton().iter(text):
        if last_index + 1 - anchor_length < consumed[kind]:
            continue
        start, end = _RULES[kind].expand(
            text, last_index + 1 - anchor_length, last_index + 1
        )
        # An email's local part expands backwards and must not overlap the end of the previous address.
        start = max(start, consumed[kind])
        if start < end and (kind != "email" or start < last_index):
            consumed[kind] = end
            if _RULES[kind].is_valid(text[start:end]):
                spans_by_kind[kind].append(Span(kind, start, end))
    return [span for spans in spans_by_kind.values() for span in spans]


def _mask_text(text: str, keep: Collection[str]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if kind not in keep:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _skip(text: str, position: int, allowed: Collection[str]) -> int:
    length = len(text)
    while position < length and text[position] in allowed:
        position += 1
    return position


def _skip_back(text: str, position: int, allowed: Collection[str]) -> int:
    while position > 0 and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_groups(
    text: str,
    start: int,
    allowed: Collection[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, int]:
    """Scan groups of ``allowed`` characters joined by single ``separators``; return the end offset and group count."""
    end, count = start, 0
    while count != most and (group_end := _skip(text, start, allowed)) > start:
        end = group_end
        count = count + 1
        start = group_end + 1
        if end == len(text) or text[end] not in separators:
            break
    return end, count


# Each parser takes an anchor's start and end offsets and returns the candidate's, or an empty range if there is none.


def _match_email(text: str, start: int, end: int) -> tuple[int, int]:
    end, label_count = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (_skip_back(text, start, _LOCAL_PART_CHARS) if label_count > 1 else end), end


def _match_ip(text: str, start: int, _: int) -> tuple[int, int]:
    start = _skip_back(text, start, _DIGITS)
    end, octet_count = _scan_groups(text, start, _DIGITS, ".", most=4)
    return (start if octet_count == 4 else end), end


def _match_card(text: str, start: int, _: int) -> tuple[int, int]:
    return start, _scan_groups(text, start, _DIGITS, " -")[0]


def _match_phone(text: str, start: int, end: int) -> tuple[int, int]:
    end = _skip_back(text, _skip(text, end, _PHONE_CHARS), " ().-")
    return start, end


def _match_url(text: str, start: int, end: int) -> tuple[int, int]:
    return start, _skip_back(text, _skip(text, end, _URL_CHARS), ".,;:!?")


def _match_iban(text: str, cue: int, end: int) -> tuple[int, int]:
    start = _skip(text, end, " :")
    ends = (
        _scan_groups(text, start, _IBAN_CHARS, " ", max_groups)[0]
        for max_groups in range(1, 10)
    )
    is_whole_word = start > end and _is_word_start(text, cue)
    return start, (
        next((end for end in ends if _is_iban(text[start:end])), start)
        if is_whole_word
        else start
    )


def _match_account(text: str, cue: int, end: int) -> tuple[int, int]:
    start = _skip(text, end, " :#.")
    return start, (
        _scan_groups(text, start, _DIGITS, "-")[0]
        if _is_word_start(text, cue)
        else start
    )


def _match_secret(text: str, cue: int, end: int) -> tuple[int, int]:
    operator_pos = _skip(text, end, "\"' ")
    if text[operator_pos : operator_pos + 1] not in ("=", ":") or not _is_word_start(
        text, cue
    ):
        return operator_pos, operator_pos
    start = _skip(text, operator_pos + 1, "\"' ")
    return start, _skip_back(text, _skip(text, start, _SECRET_CHARS), ".")


def _is_word_start(text: str, position: int) -> bool:
    return not text[position - 1 : position].isalnum()


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    if not 16 <= _digit_count(candidate) <= 19:
        return False
    digits = [int(char) for char in reversed(candidate) if char in _DIGITS]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_url(candidate: str) -> bool:
    authority = candidate.partition("://")[2].partition("/")[0]
    return (
        "@" in authority or _scan_groups(authority, 0, _DOMAIN_LABEL_CHARS, ".")[1] > 1
    )


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    if not (
        15 <= len(compact) <= 34 and compact[:2].isalpha() and compact[2:4].isdigit()
    ):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_secret(candidate: str) -> bool:
    """Check the minimum length, which is higher for alphabetic values to exclude prose like "my secret: patience"."""
    return len(candidate) >= (20 if candidate.isalpha() else 6)


def _digit_count(candidate: str) -> int:
    return sum(char in _DIGITS for char in candidate)


def _digit_separator_patterns(*separators: str) -> list[str]:
    return [
        "".join(parts) for parts in product(string.digits, separators, string.digits)
    ]


def _case_variants(keywords: Iterable[str]) -> list[str]:
    return [
        variant
        for word in keywords
        for variant in (word, word.capitalize(), word.title(), word.upper())
    ]


class _Rule(NamedTuple):
    anchors: list[str]
    expand: Callable[[str, int, int], tuple[int, int]]
    is_valid: Callable[[str], bool]


_RULES = {
    "email": _Rule(["@"], _match_email, bool),
    "ip": _Rule(_digit_separator_patterns("."), _match_ip, _is_ip),
    "card": _Rule(_digit_separator_patterns("", " ", "-"), _match_card, _is_card),
    "phone": _Rule(
        [f"+{digit}" for digit in string.digits],
        _match_phone,
        lambda phone: 8 <= _digit_count(phone) <= 15,
    ),
    "url": _Rule(_case_variants(_SCHEMES), _match_url, _is_url),
    "iban": _Rule(_case_variants(["iban"]), _match_iban, _is_iban),
    "account": _Rule(
        _case_variants(_ACCOUNT_KEYWORDS),
        _match_account,
        lambda number: 8 <= _digit_count(number) <= 17,
    ),
    "secret": _Rule(_case_variants(_SECRET_KEYWORDS), _match_secret, _is_secret),
}
KINDS = tuple(_RULES)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, rule in _RULES.items():
        for anchor in rule.anchors:
            automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton
