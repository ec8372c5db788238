"""Detect direct identifiers (PII) in text: email addresses, IP addresses, payment cards and phone numbers."""

import re
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# The domain is optional so that a long token without one is scanned once, not once per character.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")


class Mention(NamedTuple):
    """An entity's span in code points (end exclusive) and its normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Mention]:
    """Return the leftmost non-overlapping matches of each kind, grouped by kind. Different kinds may overlap.

    IP octets must be at most 255, card numbers must have 14 to 19 digits and pass the Luhn check, and phone
    numbers must have 10 to 15 digits. Invalid matches are dropped without retrying their substrings.
    """
    emails = EMAIL.finditer(text) if "@" in text else ()
    cards, phones = (
        ((m, NOT_DIGITS.sub("", m[0])) for m in pattern.finditer(text))
        for pattern in (CARD, PHONE)
    )
    return [
        *(Mention("email", *m.span(), m[0].lower()) for m in emails if m[1]),
        *(
            Mention("ip", *m.span(), m[0])
            for m in IP.finditer(text)
            if all(map(_is_octet, m[0].split(".")))
        ),
        *(
            Mention("card", *m.span(), digits)
            for m, digits in cards
            if 14 <= len(digits) <= 19 and _passes_luhn_check(digits)
        ),
        *(
            Mention("phone", *m.span(), digits)
            for m, digits in phones
            if 10 <= len(digits) <= 15
        ),
    ]


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or "0") <= 255


def _passes_luhn_check(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
