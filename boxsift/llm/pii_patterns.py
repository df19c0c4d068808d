"""Regex-based PII detection: e-mail addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every valid IP, card or phone match lies within one match of this pattern.
_NUMERIC_RE = re.compile(r"[+0-9][ ().0-9+-]{6,}")


class Span(NamedTuple):
    """A labelled half-open range ``[start, end)`` of code points."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by kind and start, in linear time."""
    spans = list(_find_emails(text))
    if any(map(text.__contains__, string.digits)):
        candidates = [candidate.span() for candidate in _NUMERIC_RE.finditer(text)]
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            matches = (
                match
                for candidate in candidates
                for match in pattern.finditer(text, *candidate)
            )
            spans += [
                Span(kind, *match.span())
                for match in matches
                if is_valid(match.group())
            ]
    return spans


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Scan outwards from each ``@``, since trying the mailbox pattern at every letter is quadratic in word length."""
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in match.split("."))
    )


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
