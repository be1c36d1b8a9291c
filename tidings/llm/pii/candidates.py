"""Find strict and candidate PII spans. Every pattern runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"

# Every span contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({]at[\])}]| dot "

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4 = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT_SIGN = re.compile(r"@|[\[({][aA][tT][\])}]| at (?=[\w-]{1,63} dot )")
_LOOSE_DOMAIN = re.compile(
    r" ?[\w-]{1,63}+(?:(?:\.| ?[\[({](?i:dot|\.)[\])}] ?| dot )[\w-]{1,63}+){1,8}"
)
_LOOSE_LOCAL_REVERSED = re.compile(r" ?[\w.%+-]++")
_LOOSE_IPV4 = re.compile(r"[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\)| dot )[0-9]{1,3}){3}")
_IPV6_TAIL = re.compile(r":[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){1,7}")
_NUMBER = re.compile(r"[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[0-9]++")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_DIGIT_COUNTS_BY_KIND = {PHONE: range(7, 16), CARD: range(13, 20)}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS_BY_KIND.values()))
_MAX_LOCAL_PART_LENGTH = 64
_CONTEXT_CHARS = 32

# Context keywords that help classify a span: one pattern per PII kind, then patterns for non-PII numbers.
_CONTEXT_PATTERNS = [
    re.compile(rf"\b(?:{keywords})\b")
    for keywords in (
        "e-?mail|mail|write|contact|reach|courriel|correo",
        "ip|ipv[46]|host|server|client|from|address|login|gateway",
        "card|visa|mastercard|amex|credit|debit|pay|paid|karte|carte|tarjeta",
        "phone|tel|telephone|call|fax|mobile|cell|dial|telefon|téléphone|teléfono",
        "version|release|build|section|chapter|v",
        "order|invoice|isbn|serial|tracking|ticket|id|ref|sku|doi",
        "date|on|since|until|at|year|years|total|price|eur|usd|score|scores",
    )
]
_DATE = re.compile(
    r"(?:19|20)\d\d[-/.]\d\d?[-/.]\d\d?(?!\d)|\d\d?[-/.]\d\d?[-/.](?:19|20)\d\d(?!\d)"
)
_FILE_EXTENSION = re.compile(r"\.(?:png|jpe?g|gif|svg|js|css|\d+)$")


class Span(NamedTuple):
    """A PII kind and its code point offsets in a text; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def find_strict_spans(text: str) -> list[Span]:
    """Return the spans of well-formed PII values, sorted by start offset and kind.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped,
    and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    spans += [
        Span(IP, *match.span())
        for match in _IPV4.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    ]
    for match in _DIGIT_RUN.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(Span(CARD, *match.span()))
    spans += [
        Span(PHONE, *match.span())
        for match in _INTERNATIONAL_PHONE.finditer(text)
        if 10 <= len(extract_digits(match[0])) <= 15
    ]
    return sorted(spans, key=span_sort_key)


def span_sort_key(span: Span) -> tuple[int, int]:
    """Return a key that sorts spans by start offset, then kind."""
    return span.start, PII_KINDS.index(span.kind)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each ``@``; a single regex would retry at every letter."""
    min_start = 0
    for match in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield Span(EMAIL, start, match.end())
        min_start = match.end() if start < match.start() else match.start() + 1


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans, including alternative boundaries and kinds."""
    ipv4_spans = (Span(IP, *match.span()) for match in _LOOSE_IPV4.finditer(text))
    return [
        *_find_email_candidates(text),
        *ipv4_spans,
        *_find_ipv6_candidates(text),
        *_find_number_candidates(text),
    ]


def _find_email_candidates(text: str) -> Iterator[Span]:
    for match in _AT_SIGN.finditer(text):
        before = text[max(match.start() - _MAX_LOCAL_PART_LENGTH, 0) : match.start()]
        local_part = _LOOSE_LOCAL_REVERSED.match(before[::-1])
        domain = _LOOSE_DOMAIN.match(text, match.end())
        if local_part and domain:
            yield Span(EMAIL, match.start() - local_part.end(), domain.end())


def _find_ipv6_candidates(text: str) -> Iterator[Span]:
    for match in _IPV6_TAIL.finditer(text):
        before = text[max(match.start() - 4, 0) : match.start()]
        if extract_digits(match[0]):
            yield Span(
                IP,
                match.start() - len(before) + len(before.rstrip(string.hexdigits)),
                match.end(),
            )


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield each run of adjacent digit groups whose digit count fits a phone or card number."""
    for number in _NUMBER.finditer(text):
        groups = [group.span() for group in _DIGIT_GROUP.finditer(text, *number.span())]
        for i, (start, _) in enumerate(groups):
            start -= text[start - 1 : start] in ("+", "(")
            n_digits = 0
            for group_start, end in groups[i : i + _MAX_DIGITS]:
                if (n_digits := n_digits + end - group_start) > _MAX_DIGITS:
                    break
                yield from (
                    Span(kind, start, end)
                    for kind, counts in _DIGIT_COUNTS_BY_KIND.items()
                    if n_digits in counts
                )


def features(text: str, span: Span) -> list[float]:
    """Build a span's feature vector from its format, adjacent characters and context keywords."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS].lower()
    groups = _DIGIT_GROUP.findall(value)
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups] or [0]
    format_features = [
        PII_KINDS.index(span.kind),
        len(value),
        len(digits),
        sum(map(str.isalpha, value)),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *map(value.count, " -./:(+@["),
        value.count("(") == value.count(")"),
        "::" in value,
        int(digits[:1] or -1),
        bool(digits) and passes_luhn(digits),
        all(map(_is_octet, groups)),
        bool(_DATE.search(value)),
        bool(_FILE_EXTENSION.search(value)),
    ]
    boundary_features = [
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before.rstrip(" ()./:-")[-1:].isdigit(),
        after.lstrip(" ()./:-")[:1].isdigit(),
        before[-1:] in tuple("./:-"),
        after[:1] in tuple("./:-") and after[1:2].isalnum(),
    ]
    distances = [
        min(
            (len(before) - match.end() for match in pattern.finditer(before)),
            default=99,
        )
        for pattern in _CONTEXT_PATTERNS
    ]
    return [
        *format_features,
        *boundary_features,
        *distances,
        distances[format_features[0]],
        bool(_CONTEXT_PATTERNS[format_features[0]].search(after)),
    ]
