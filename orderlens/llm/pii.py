"""Detect and mask personally identifiable information (PII).

Regular expressions find candidate spans, validators check them, and context words adjust each
span's score. Distinctive patterns always score above the default threshold, while ambiguous
patterns need a context word to reach it. All scans run in time linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from orderlens.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_11,
    passes_mod_97,
)
from orderlens.llm.columns import make_text_udf, with_struct_fields

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release serial sku isbn invoice tracking".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CARD_START = re.compile(
    r"(?<![0-9A-Za-z])(?=([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b)"
)
_IBAN_START = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b)")
_LETTERS = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A PII match and its recogniser. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    recognizer: str


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII, run only on texts with a character from ``needs``."""

    name: str
    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context: str
    needs: str = string.digits


def make_regex_finder(pattern: str) -> CandidateFinder:
    """Build a finder that yields the spans of a pattern's leftmost, non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find each domain, then its local part; searching from the left would take quadratic time."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start() + 1
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _find_card_candidates(text: str) -> Iterator[tuple[int, int]]:
    return (match.span(1) for match in _CARD_START.finditer(text))


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield each possible IBAN span, longest first, as uppercase words may follow the IBAN."""
    for match in _IBAN_START.finditer(text):
        start, end = match.span(1)
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_issued_card(value: str) -> bool:
    return value[0] in "23456" and passes_luhn(extract_digits(value))


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_tax_number(value: str) -> bool:
    return passes_mod_11(
        digits := extract_digits(value), 11 if len(digits) == 11 else 9
    )


_CARD_WORDS = "card visa mastercard amex credit debit karte carte tarjeta cartão"
_PHONE_WORDS = "phone tel call mobile fax telefon téléphone teléfono telefone celular"
_TAX_WORDS = "cpf cnpj contribuinte"

# Patterns that reach the default threshold regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "email",
        _find_emails,
        bool,
        0.9,
        "email mail contact courriel correo",
        "@",
    ),
    Recognizer(
        "ip",
        "ip",
        make_regex_finder(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
        _is_ipv4_address,
        0.75,
        "ip address host client server",
    ),
    Recognizer(
        "card",
        "card",
        make_regex_finder(r"[0-9](?:[ -]?[0-9])+"),
        _is_card,
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        "phone",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.75,
        _PHONE_WORDS,
        "+",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        "iban",
        _find_iban_candidates,
        passes_mod_97,
        0.8,
        "iban account bank konto compte",
    ),
    Recognizer(
        "card_in_run", "card", _find_card_candidates, _is_card, 0.55, _CARD_WORDS
    ),
    Recognizer(
        "short_card",
        "card",
        make_regex_finder(r"\b[0-9]{13}\b"),
        _is_issued_card,
        0.3,
        _CARD_WORDS,
    ),
    Recognizer(
        "national_phone",
        "phone",
        make_regex_finder(
            r"(?<![\w+])\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,5}[ .-]?[0-9]{4}\b"
        ),
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        "ssn",
        make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        "ssn social security",
    ),
    Recognizer(
        "tax_number",
        "tax_id",
        make_regex_finder(r"\b[0-9]{2,3}\.[0-9]{3}\.[0-9]{3}(?:/[0-9]{4})?-[0-9]{2}\b"),
        _is_tax_number,
        0.8,
        _TAX_WORDS,
    ),
    Recognizer(
        "bare_tax_number",
        "tax_id",
        make_regex_finder(r"\b[0-9]{11}(?:[0-9]{3})?\b"),
        _is_tax_number,
        0.3,
        _TAX_WORDS,
    ),
)


def _score_span(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    before = text[max(0, start - CONTEXT_CHARACTERS) : start]
    context = set(
        _LETTERS.findall(f"{before} {text[end : end + CONTEXT_CHARACTERS]}".lower())
    )
    bonus = CONTEXT_BONUS * (not context.isdisjoint(recognizer.context.split()))
    penalty = CONTEXT_PENALTY * (not context.isdisjoint(NEGATIVE_CONTEXT_WORDS))
    return round(min(1.0, max(0.0, recognizer.score + bonus - penalty)), 6)


def _find_spans(
    text: str | None, recognizers: Sequence[Recognizer], threshold: float
) -> list[Span]:
    text = text or ""
    present = {
        chars
        for chars in {r.needs for r in recognizers}
        if any(c in text for c in chars)
    }
    active = [recognizer for recognizer in recognizers if recognizer.needs in present]
    covered_by_kind = {recognizer.kind: bytearray(len(text)) for recognizer in active}
    spans = []
    for recognizer in active:
        covered = covered_by_kind[recognizer.kind]
        for start, end in recognizer.propose(text):
            if covered.find(1, start, end) >= 0 or not recognizer.confirm(
                text[start:end]
            ):
                continue
            if (score := _score_span(text, start, end, recognizer)) >= threshold:
                covered[start:end] = b"\x01" * (end - start)
                spans.append(Span(recognizer.kind, start, end, score, recognizer.name))
    return sorted(spans, key=lambda span: span.start)


def _mask_text(
    text: str | None, recognizers: Sequence[Recognizer], threshold: float
) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in _find_spans(text, recognizers, threshold):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the PII ``spans`` in each full text that score at least ``threshold``; see ``Span``.

    Spans are sorted by start offset, then by recogniser order. Spans of the same kind never overlap
    (the earlier recogniser takes precedence), but spans of different kinds may.

    Null and empty texts have no spans. Rows are scanned independently, so duplicates are preserved
    and empty input gives empty output. An existing ``spans`` column is replaced.
    """
    detect_udf = make_text_udf(
        partial(_find_spans, recognizers=recognizers, threshold=threshold),
        "array<struct<kind:string,start:int,end:int,score:double,recognizer:string>>",
    )
    return with_struct_fields(docs, struct(detect_udf(col("text")).alias("spans")))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null, and everything else is
    unchanged.
    """
    mask = make_text_udf(
        partial(_mask_text, recognizers=recognizers, threshold=threshold), "string"
    )
    return docs.withColumn("text", mask(col("text")))
