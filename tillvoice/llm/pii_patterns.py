"""Regex patterns and validators for standard PII formats."""

import regex

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

_NOT_DIGIT = regex.compile("[^0-9]")
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))
        % 10
        == 0
    )


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def has_byte_parts(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


# The lookbehinds do not affect the matches. They avoid retrying at every position in a long run.
_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", has_byte_parts),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
_COMPILED_PATTERNS = {
    kind: (regex.compile(pattern), validator)
    for kind, (pattern, validator) in _PATTERNS.items()
}

KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping any that fail validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
