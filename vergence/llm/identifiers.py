"""Rule-based PII detection and extraction of candidate PII tokens.

Both scan the UTF-8 bytes of a single text in linear time and return byte spans.
"""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
MIN_LENGTH = 6

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_EMAIL_LOCAL = _ALPHANUMERIC + b"._%+-"
_EMAIL_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_SEQUENCE = re.compile(rb"[0-9+][0-9\x20().+-]{6,}")
_IP = re.compile(rb"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")

_CONNECTOR_CHARS = b"_.@+-"
_CANDIDATE_END = re.compile(rb"[0-9@_](?:[A-Za-z0-9_.@+-]|(?<=[0-9])\x20(?=[0-9]))*+")

# Key names that mark the assigned value as a credential.
_CREDENTIAL = re.compile(
    rb"(?i)(?:password|passwd|secret|token|api[_-]?key)\W?\s*[:=]\s*\W?\Z"
)
_CREDENTIAL_LOOKBEHIND_BYTES = 32


def _extract_digits(number: bytes) -> list[int]:
    return [byte - ord("0") for byte in number.translate(None, b" ().+-")]


def _is_ip_address(number: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in number.split(b"."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: bytes) -> bool:
    digits = _extract_digits(number)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: bytes) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15


def _extend_match_left(
    text: bytes, start: int, min_start: int, allowed_chars: bytes
) -> int:
    return min_start + len(text[min_start:start].rstrip(allowed_chars))


def find_rule_matches(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the valid, leftmost non-overlapping matches of each kind."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = _extend_match_left(text, domain.start(), min_start, _EMAIL_LOCAL)
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    numeric_spans = [candidate.span() for candidate in _NUMERIC_SEQUENCE.finditer(text)]
    numeric_rules = (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        for candidate in numeric_spans:
            for number in pattern.finditer(text, *candidate):
                if is_valid(number[0]):
                    yield kind, *number.span()


def find_candidates(text: bytes) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, is_credential)`` for each candidate PII token.

    A candidate has at least ``MIN_LENGTH`` bytes and contains a digit, ``@`` or ``_``. Digit groups
    separated by single spaces count as one token.
    """
    min_start = 0
    for suffix in _CANDIDATE_END.finditer(text):
        start = _extend_match_left(
            text, suffix.start(), min_start, _ALPHANUMERIC + _CONNECTOR_CHARS
        )
        min_start = suffix.end()
        end = start + len(text[start:min_start].rstrip(_CONNECTOR_CHARS))
        if end - start >= MIN_LENGTH:
            credential_match = _CREDENTIAL.search(
                text, max(0, start - _CREDENTIAL_LOOKBEHIND_BYTES), start
            )
            yield start, end, bool(credential_match)
