"""Find strict and candidate personal data (PII) spans in a text and extract their features."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class Span(NamedTuple):
    """A text span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


DIGITS_PATTERN = regex.compile(r"[0-9]+")


def _extract_digits(value: str) -> str:
    return "".join(DIGITS_PATTERN.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _has_valid_octets(value: str) -> bool:
    return all(
        int(part.lstrip("0")[:4] or 0) <= 255 for part in DIGITS_PATTERN.findall(value)
    )


# (pattern, validator) pairs for standard formats that count as PII regardless of context.
# (*SKIP) skips an entire run that cannot start a match, which keeps the search linear.
STRICT_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (r"[0-9]++(?:[ -][0-9]++)*+", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}

# High-recall patterns. Their matches overlap, and most are false positives.
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_LABEL = r"[\w-]{1,63}"
CANDIDATE_PATTERNS = [
    (
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,6}}",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"),
    ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    (
        "card",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{4,5}(?![0-9])",
    ),
    ("phone", r"(?<![0-9+(])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    (
        "phone",
        r"(?<![0-9(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    (
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?\b",
    ),
    ("national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    ("secret", r"(?<![\w+-])(?=[A-Za-z_+-]{0,64}+[0-9])[A-Za-z0-9_+-]{16,}+"),
]

# Every match of any pattern above contains a match of this one.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]|[a-f]::?[a-f]"

# Keywords that indicate the category of a following value. Their distance from a span is a feature.
CONTEXT_KEYWORDS = {
    "email": ["email", "e-mail", "mail", "write to", "contact"],
    "ip": ["ip", "host", "address", "client", "server"],
    "card": ["card", "visa", "mastercard", "amex", "paid with"],
    "phone": ["phone", "tel", "call", "mobile", "fax"],
    "iban": ["iban", "account", "transfer to"],
    "national_id": ["ssn", "social security", "tax id"],
    "secret": ["token", "key", "secret", "password", "bearer"],
    "catalogue": ["order", "invoice", "isbn", "serial", "tracking", "item", "ticket"],
    "software": ["version", "release", "build", "commit", "checksum", "sha", "file"],
    "quantity": ["total", "population", "price", "timestamp", "about"],
}
CONTEXT_CHARS = 24

_STRICT_REGEXES = [
    (kind, regex.compile(pattern), validator)
    for kind, (pattern, validator) in STRICT_PATTERNS.items()
]
_CANDIDATE_REGEXES = [
    (kind, regex.compile(pattern)) for kind, pattern in CANDIDATE_PATTERNS
]
_KEYWORD_REGEXES = [
    regex.compile(r"(?r)(?<![a-z])\L<cues>(?![a-z])", cues=keywords)
    for keywords in CONTEXT_KEYWORDS.values()
]
_DATE_REGEX = regex.compile(
    r"(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d"
)
_NUMBER_BEFORE = regex.compile(r"[0-9]\W{0,2}$")
_NUMBER_AFTER = regex.compile(r"\W{0,2}[0-9]")


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern, validator in _STRICT_REGEXES
        for match in pattern.finditer(text)
        if validator(match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    for kind, pattern in _CANDIDATE_REGEXES:
        for match in pattern.finditer(text, overlapped=True):
            yield Span(kind, *match.span())


def extract_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate span's kind, format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + 3]
    run_lengths = [len(digits) for digits in DIGITS_PATTERN.findall(value)] or [0]
    keyword_matches = (pattern.search(before) for pattern in _KEYWORD_REGEXES)
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        *(
            sum(run_lengths),
            len(run_lengths),
            max(run_lengths),
            min(run_lengths),
            run_lengths[0],
            run_lengths[-1],
        ),
        *(sum(map(predicate, value)) for predicate in (str.isalpha, str.isupper)),
        *(value.count(char) for char in " .-:(/+_"),
        len(set(value.lower()) - set("0123456789abcdef")),
        value[0] == "0",
        _is_card(value),
        _has_valid_octets(value),
        _DATE_REGEX.match(value) is not None,
        *(before[-1:].isalnum(), after[:1].isalnum(), "=" in before[-3:]),
        *(bool(_NUMBER_BEFORE.search(before)), bool(_NUMBER_AFTER.match(after))),
        *(
            len(before) - match.end() if match else CONTEXT_CHARS
            for match in keyword_matches
        ),
    ]
