"""PII span detection: strict patterns, looser candidate patterns, and features for scoring the candidates.

Spans are ``kind, start, end`` in code points, with an exclusive end. All searches run in time linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Iterable, Iterator

from gistmill.llm.boosting import N_BINS

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

Span = tuple[str, int, int]

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_EMAIL_MARKERS = ("@", "at]", "at)", "at}", "AT]", "AT)", "AT}", " dot ", " DOT ")
# The lookahead allows overlapping matches, so "me at jo.abo at example dot org" yields both possible addresses.
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++))"
)
_NUMBER_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b"),
        ("ip", r"\b[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}\b"),
        ("card", r"\b[0-9]{12,19}\b"),
        (
            "card",
            r"\b[0-9]{4}([ .\-\xa0])(?:[0-9]{6}\1[0-9]{4,5}|[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        ),
        (
            "phone",
            r"(?<![\w+])(?:\+ ?)?\(?[0-9]{1,5}+\)?(?:[ ./-]?\(?[0-9]{1,10}+\)?){1,5}(?<!\))\b",
        ),
        ("phone", r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"),
        ("national_id", r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
        (
            "iban",
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        ),
        ("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"),
    )
]

# Context keywords that indicate each PII kind. The last entry lists those that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email mail write contact address",
    "ip": "ip host server client login address",
    "card": "card visa mastercard amex credit debit payment",
    "phone": "phone call tel telephone mobile cell fax contact reach",
    "national_id": "ssn social security taxpayer passport",
    "iban": "iban account bank transfer",
    "secret": "token key secret password bearer api auth",
    "harmless": (
        "order invoice isbn version build serial tracking ticket item part ref total price commit checksum hash"
    ),
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARS = 40
_LETTERS = re.compile(r"[^\W\d_]+")
_GROUPS = re.compile(r"[^\W_]+")


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start, then kind, then end."""
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def strict_spans(text: str) -> list[Span]:
    """Find well-formed email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded entirely.
    """
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ipv4),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sort_spans(spans)


def candidates(text: str) -> list[Span]:
    """Find candidate PII spans using the loose patterns. Candidates may overlap, and most are not PII."""
    spans = set()
    if any(marker in text for marker in _EMAIL_MARKERS):
        spans |= {("email", *match.span(1)) for match in _LOOSE_EMAIL.finditer(text)}
    if _DIGIT.search(text):
        spans |= {
            (kind, *match.span())
            for kind, pattern in _NUMBER_CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        }
    return sort_spans(spans)


def features(text: str, span: Span) -> list[int]:
    """Extract integer features for a span's kind, format and context, capped at ``N_BINS - 1``."""
    kind, start, end = span
    value = text[start:end]
    digits = _extract_digits(text[start:end])
    group_lengths = [len(group) for group in _GROUPS.findall(value)] or [0]
    left = text[max(start - _CONTEXT_CHARS, 0) : start]
    right = text[end : end + _CONTEXT_CHARS]
    words_before = _LETTERS.findall(left.lower())[::-1]
    words_after = _LETTERS.findall(right.lower())
    keyword_sets = _CONTEXT_KEYWORD_SETS[kind], _CONTEXT_KEYWORD_SETS["harmless"]
    distances = [
        _keyword_distance(words, keywords)
        for words in (words_before, words_after)
        for keywords in keyword_sets
    ]
    raw_features = [
        *(kind == other for other in PII_KINDS),
        len(value),
        len(digits),
        sum(map(str.islower, value)),
        sum(map(str.isupper, value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        *(value.count(char) for char in " .-/:([+@_"),
        int(digits[:1] or 0),
        _is_card(value),
        _is_ip(value),
        _is_iban(value),
        *distances,
        distances[0] < distances[1],
        left[-2:-1].isdigit() and left[-1] != " ",
        right[1:2].isdigit() and right[0] != " ",
    ]
    return [min(int(feature), N_BINS - 1) for feature in raw_features]


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 checksum of an alphanumeric string, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backwards from the @ sign to avoid retrying the match at every position in a long run of letters.
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield "email", start, last_end


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and iban.isascii()
        and iban.isalnum()
        and iban_remainder(iban) == 1
    )


def _keyword_distance(words: list[str], keywords: frozenset[str]) -> int:
    return next((index for index, word in enumerate(words) if word in keywords), N_BINS)
