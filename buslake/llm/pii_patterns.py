"""Rule-based PII detection with regexes and checksums: emails, IPs, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind anchors a match to the start of a digit run, keeping the search linear on long numbers.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def is_ip(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers of at most 255."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return bool(_IP_PATTERN.fullmatch(text)) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def is_card(text: str) -> bool:
    """Return whether the text is 13 to 19 digits, optionally grouped, that pass the Luhn check."""
    digits = _DIGIT_PATTERN.findall(text)[::-1]
    if not 13 <= len(digits) <= 19 or not _CARD_PATTERN.fullmatch(text):
        return False
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


def is_phone(text: str) -> bool:
    """Return whether the text is an international phone number of 9 to 15 digits."""
    return (
        bool(_PHONE_PATTERN.fullmatch(text))
        and 9 <= len(_DIGIT_PATTERN.findall(text)) <= 15
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an upper-case IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_iban(text: str) -> bool:
    """Return whether the text is an IBAN, optionally grouped, with valid check digits."""
    iban = text.replace(" ", "")
    format_match = re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", iban)
    return bool(format_match) and iban_remainder(iban) == 1


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each @; trying every start is quadratic on long words."""
    last_email_end = at_sign_index = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        search_start = max(last_email_end, at_sign_index)
        at_sign_index = domain.start()
        start = search_start + len(
            text[search_start:at_sign_index].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < at_sign_index:
            last_email_end = domain.end()
            yield Span("email", start, last_email_end)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    spans = list(_find_emails(text))
    if _DIGIT_PATTERN.search(text):
        checks = (
            ("ip", _IP_PATTERN, is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, is_phone),
        )
        for kind, pattern, is_valid in checks:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans
