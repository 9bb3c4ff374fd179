"""Regex-based PII detection for e-mail addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PiiPattern(NamedTuple):
    """A regular expression `head + tail` and a validator that each match must also pass."""

    head: str
    tail: str
    accepts: Callable[[str], bool]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def is_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


PATTERNS = {
    "email": PiiPattern(
        r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": PiiPattern(r"[0-9]+", r"\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip_address),
    "card": PiiPattern(r"[0-9]", r"(?:[ -]?[0-9])+", is_card_number),
    "phone": PiiPattern(
        r"\+[0-9]",
        r"[ ().0-9-]+[0-9]",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_patterns(texts: pa.Array) -> np.ndarray:
    """Return one `(row, start, end, kind)` per match, where `kind` is an index into `PATTERNS`.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
    without retrying its substrings.
    """
    spans = []
    for kind, (head, tail, is_valid) in enumerate(PATTERNS.values()):
        # Consume the whole head even if no tail follows. Retrying inside it would take quadratic time.
        scanner = re.compile(f"{head}({tail})?")
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, tail)
        ).to_pylist():
            matches = scanner.finditer(texts[row].as_py())
            spans += [
                (row, *match.span(), kind)
                for match in matches
                if match[1] and is_valid(match[0])
            ]
    return np.array(spans, np.int64).reshape(-1, 4)
