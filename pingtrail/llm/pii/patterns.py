"""Strict PII patterns whose matches are always redacted, regardless of model score."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind anchors matches to the first digit of a number, which keeps matching linear-time on long numbers.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile(r"[^0-9]+")


class Finding(NamedTuple):
    """A PII span in character offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_base_matches(text: str) -> Iterator[Finding]:
    """Yield the leftmost non-overlapping matches per kind. Matches that fail validation are dropped, not retried."""
    # Searching from each "@" finds the same addresses as searching from every character, without rescanning long words.
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        min_start = max(min_start, text.rfind("@", min_start, match.start()) + 1)
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < match.start():
            yield Finding("email", start, match.end())
            min_start = match.end()
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Finding("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Finding("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Finding("phone", *match.span())


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_A_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum of an ASCII alphanumeric account number, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )
