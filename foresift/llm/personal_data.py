"""Detection and masking of personally identifiable information (PII).

Each recognizer finds candidate spans with a regex, drops those that fail checksum or range
validation, and adjusts the score based on context words. Base recognizers are precise enough that
their spans are always reported; spans from other recognizers must meet a score threshold.
"""

import ipaddress
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.texts import Texts, add_text_metrics, temp_column_name
from foresift.operators.columns import named

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_SCORE_BOOST = 0.35
CONTEXT_WORD = regex.compile(r"\p{L}+")
NOT_DIGIT = regex.compile(r"[^0-9]+")
SPANS_FIELD = "spans array<struct<kind string, start bigint, end bigint, score double, base boolean>>"

# Context words that raise the score of a nearby match or, for NON_PII_WORDS, lower it.
EMAIL_WORDS = frozenset("mail email contact courriel correo".split())
HOST_WORDS = frozenset("ip address host client server login".split())
CARD_WORDS = frozenset(
    "card credit debit visa mastercard amex carte karte tarjeta".split()
)
PHONE_WORDS = frozenset(
    "phone tel telephone call mobile fax telefon téléphone teléfono".split()
)
BANK_WORDS = frozenset("iban account bank transfer konto compte cuenta".split())
SSN_WORDS = frozenset("ssn social security taxpayer".split())
SECRET_WORDS = frozenset(
    "token key apikey secret password passwd bearer credential".split()
)
NON_PII_WORDS = frozenset(
    "version isbn serial sku order invoice commit checksum sha".split()
)


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the length and check digits of an IBAN (ISO 13616)."""
    compact = iban.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    def is_valid_card(match: str) -> bool:
        digits = NOT_DIGIT.sub("", match)
        return min_digits <= len(digits) <= max_digits and passes_luhn(digits)

    return is_valid_card


def _is_phone(match: str) -> bool:
    return 8 <= len(NOT_DIGIT.sub("", match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return not ipaddress.IPv6Address(match).is_unspecified
    except ValueError:
        return False


def _is_valid_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_high_entropy(match: str) -> bool:
    probabilities = [count / len(match) for count in Counter(match).values()]
    has_digits_and_letters = any(map(str.isdigit, match)) and any(
        map(str.isalpha, match)
    )
    return has_digits_and_letters and -sum(p * math.log2(p) for p in probabilities) >= 3


@dataclass(frozen=True)
class Recognizer:
    """Pattern, validator and scoring rules for one ``kind`` of PII."""

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                before = text[max(start - CONTEXT_BEFORE, 0) : start]
                after = text[end : end + CONTEXT_AFTER]
                words = set(CONTEXT_WORD.findall(f"{before} {after}".lower()))
                boost_sign = bool(words & self.context) - bool(words & NON_PII_WORDS)
                score = min(
                    max(self.score + boost_sign * CONTEXT_SCORE_BOOST, 0.0), 1.0
                )
                yield Span(self.kind, start, end, score, self.base)


# (*SKIP) does not affect the matches. It stops a failed attempt from being retried later in the
# same run of characters, which would take quadratic time on very long runs.
EMAIL = r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IPV4 = r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"
DIGIT_RUN = r"[0-9](?:[ -]?[0-9]+)+"
INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Card numbers in standard issuer groupings, which can be detected even next to other numbers.
GROUPED_CARD = (
    r"[2-6](?<![\w.].)[0-9]{3}"
    r"(?:[0-9]{9,15}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))\b"
)
NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b"
LOCAL_PHONE = r"[0-9](?<![\w.+-].)[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}\b"
IBAN = r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
SSN = r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"
IPV6 = r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
LONG_TOKEN = r"[A-Za-z0-9_+/-]+(*SKIP)(?<=[A-Za-z0-9_+/-]{20})={0,2}"

RECOGNIZERS = (
    Recognizer("email", EMAIL, bool, 0.9, EMAIL_WORDS, base=True),
    Recognizer("ip", IPV4, _is_ipv4, 0.6, HOST_WORDS, base=True),
    Recognizer(
        "card", DIGIT_RUN, _make_card_validator(16, 19), 0.7, CARD_WORDS, base=True
    ),
    Recognizer("phone", INTERNATIONAL_PHONE, _is_phone, 0.6, PHONE_WORDS, base=True),
    Recognizer(
        "grouped_card", GROUPED_CARD, _make_card_validator(13, 19), 0.55, CARD_WORDS
    ),
    Recognizer("american_phone", NORTH_AMERICAN_PHONE, _is_phone, 0.55, PHONE_WORDS),
    Recognizer("local_phone", LOCAL_PHONE, _is_phone, 0.2, PHONE_WORDS),
    Recognizer("iban", IBAN, passes_mod_97, 0.9, BANK_WORDS),
    Recognizer("ssn", SSN, _is_valid_ssn, 0.4, SSN_WORDS),
    Recognizer("ipv6", IPV6, _is_ipv6, 0.6, HOST_WORDS),
    Recognizer("secret", LONG_TOKEN, _has_high_entropy, 0.3, SECRET_WORDS),
)


def find_spans(
    text: str, recognizers: Sequence[Recognizer], threshold: float
) -> list[Span]:
    """Return all base spans, plus others that meet ``threshold`` and are not inside a base span."""
    candidates = [span for recognizer in recognizers for span in recognizer.spans(text)]
    base_ranges = sorted((span.start, span.end) for span in candidates if span.base)
    max_ends = list(accumulate((end for _, end in base_ranges), max, initial=0))

    def is_uncovered(span: Span) -> bool:
        return span.end > max_ends[bisect_right(base_ranges, (span.start, math.inf))]

    return [
        span
        for span in candidates
        if span.base or (span.score >= threshold and is_uncovered(span))
    ]


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders like ``[EMAIL]``. Overlapping spans merge into the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column of PII matches in the full text, ordered by recognizer, then start.

    Null and empty texts have no spans. Spans of different kinds may overlap. Rows are scanned
    independently, so duplicate rows get the same result and empty input produces empty output. Even
    a very long text is loaded fully into memory, both as bytes and as a string. An existing
    ``spans`` column is overwritten; other columns are preserved.
    """

    def scan_batch(texts: Texts) -> list[list]:
        return [[find_spans(doc, recognizers, threshold) for doc in texts.decoded()]]

    return add_text_metrics(docs, text, SPANS_FIELD, scan_batch)


def mask_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Mask the spans ``find_personal_data`` detects in ``text``, preserving nulls, rows and other columns."""

    def mask_batch(texts: Texts) -> list[list]:
        return [
            [
                mask_spans(doc, find_spans(doc, recognizers, threshold))
                for doc in texts.decoded()
            ]
        ]

    masked_col = temp_column_name()
    scanned = add_text_metrics(docs, text, f"{masked_col} string", mask_batch)
    return scanned.withColumn(
        text, F.when(named(text).isNotNull(), F.col(masked_col))
    ).drop(masked_col)
