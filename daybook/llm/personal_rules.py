"""Detection rules for fixed-format personal data (PII). Each rule runs in linear time."""

import re
import string
from collections.abc import Iterator

from daybook.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MIN_REQUIREMENTS = {
    "email": ("@", 1),
    "ip": ("[.:]", 3),
    "card": ("[0-9]", 12),
    "phone": ("[0-9]", 7),
}

# An English, German, French or Spanish title, followed by one or two candidate name words.
_TITLED_NAME = re.compile(
    r"\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? ([^\W\d_]+)(?: ([^\W\d_]+))?"
)
_WORD = re.compile(r"[^\W\d_]+")


def rule_matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield (span, is_valid) for the leftmost matches of each kind, in `KINDS` order."""
    yield from ((span, True) for span in _find_emails(text))
    if _DIGIT.search(text):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, validator in rules:
            for match in pattern.finditer(text):
                yield Span(kind, *match.span()), validator(match[0])


def meets_min_requirements(kind: str, text: str) -> bool:
    """Check that `text` has enough digits or separators for `kind`. Unlisted kinds always pass."""
    pattern, min_count = _MIN_REQUIREMENTS.get(kind, ("", 0))
    return len(re.findall(pattern, text)) >= min_count


def find_titled_names(text: str) -> list[Span]:
    """Find all mentions of capitalised words that follow a title anywhere in the text."""
    names = set()
    for first, second in _TITLED_NAME.findall(text):
        if first.istitle():
            names.update(
                word for word in (first, second) if word.istitle() and len(word) > 1
            )
    words = _WORD.finditer(text) if names else ()
    return [Span("name", *word.span()) for word in words if word[0] in names]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from `@`, since trying each start is quadratic on long words."""
    last_end = at_pos = 0
    for domain in _DOMAIN.finditer(text):
        lower_bound = max(last_end, at_pos)
        at_pos = domain.start()
        start = lower_bound + len(text[lower_bound:at_pos].rstrip(_LOCAL_PART_CHARS))
        if start < at_pos:
            last_end = domain.end()
            yield Span("email", start, last_end)


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check for 16 to 19 digits with a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT.findall(match)) <= 15
