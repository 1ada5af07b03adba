"""High-recall generation of candidate PII spans, and feature extraction for classifying them."""

import ipaddress
import re
from collections.abc import Iterator

from pingtrail.llm.pii.patterns import KINDS, Finding, iban_remainder, passes_luhn

CONTEXT_CHARS = 28

# Spans never cross line boundaries and always contain a match for this pattern.
_PREFILTER = re.compile(r"[0-9@\[({]|::| dot ")
_NUMBER = re.compile(r"[+(]?[0-9]+(?:(?:\) ?| ?\(|[ ./-])[0-9]+)*+")
_DIGITS = re.compile(r"[0-9]+")
# Minimum and maximum digit counts for each numeric PII kind.
_NUMBER_KINDS = {"phone": (7, 15), "card": (13, 19), "national_id": (9, 9)}
_MAX_GROUPS = 7
_AT = r"(?: ?[\[({]at[\])}] ?| ?@ ?| at )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_LOOSE_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}",
        re.I,
    ),
    "ip": re.compile(r"(?<![\w:])[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])"),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "secret": re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+"),
}

# Context keywords for each PII kind in English, German, French and Spanish, followed by keywords for non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("mail", "email", "e-mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "address", "client", "host", "adresse"),
    "card": ("card", "credit card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "call me at",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "api_key", "secret", "password", "bearer", "passwort"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "commit",
    "sha",
    "checksum",
    "ref",
    "total",
    "serial",
    "date",
)


def _compile_keyword_pattern(keywords: tuple[str, ...]) -> re.Pattern[str]:
    return re.compile(rf"(?<![^\W_])(?:{'|'.join(keywords)})\b", re.IGNORECASE)


_KEYWORD_PATTERN_BY_KIND = {
    kind: _compile_keyword_pattern(keywords)
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_PATTERN = _compile_keyword_pattern(NON_PII_KEYWORDS)
_DATE = re.compile(
    r"(?:19|20)\d\d[./-](?:\d\d?[./-]\d\d?|(?:19|20)\d\d)\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b"
)
_TOP_LEVEL_DOMAIN = re.compile(r"\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$")


def find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) for each line that may contain a strict match or a candidate span."""
    end = 0
    while match := _PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) + 1 or len(text)
        yield start, text[start:end]


def generate_candidates(line: str) -> Iterator[Finding]:
    """Yield digit-group sequences with a valid digit count, and all loose pattern matches. Spans may overlap."""
    for number in _NUMBER.finditer(line):
        groups = [group.span() for group in _DIGITS.finditer(line, *number.span())]
        for first_group, (start, _) in enumerate(groups):
            start -= line[start - 1 : start] in ("+", "(")
            n_digits = 0
            for group_start, end in groups[first_group : first_group + _MAX_GROUPS]:
                n_digits += end - group_start
                for kind, (min_digits, max_digits) in _NUMBER_KINDS.items():
                    if min_digits <= n_digits <= max_digits:
                        yield Finding(kind, start, end)
    for kind, pattern in _LOOSE_PATTERNS.items():
        for match in pattern.finditer(line):
            yield Finding(kind, *match.span())


def extract_candidate_features(line: str, candidate: Finding) -> list[int]:
    """Return count and boolean features for a candidate's kind, format and surrounding context."""
    kind, start, end = candidate
    value = line[start:end]
    before = line[max(start - CONTEXT_CHARS, 0) : start]
    after = line[end : end + CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    return [
        *(kind == other for other in KINDS),
        len(value),
        len(digits),
        len(set(value)),
        sum(map(str.isupper, value)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        max(map(len, groups)),
        *map(value.count, " -.:/+()[@"),
        value.startswith("0"),
        _is_well_formed(kind, value, digits),
        bool(_DATE.search(value)),
        bool(_KEYWORD_PATTERN_BY_KIND[kind].search(before)),
        bool(_NON_PII_KEYWORD_PATTERN.search(before)),
        before[-1:].isalpha() or after[:1].isalpha(),
        any(map(str.isdigit, before[-3:])),
        any(map(str.isdigit, after[:3])),
    ]


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "email":
            return bool(_TOP_LEVEL_DOMAIN.search(value))
        case "ip":
            try:
                return int(ipaddress.IPv6Address(value)) >= 1 << 125
            except ValueError:
                return False
    return value.count("(") == value.count(")")
