"""PII patterns: strict ones whose matches are always accepted, and loose ones that find candidates.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

_DIGIT_GROUP = re.compile(r"[+(]*[0-9]+")
_DIGIT_GROUPS = re.compile(r"[+(0-9][+(]?[0-9]*(?:[ ()./-]{1,3}[0-9]+)*+")

# Upper bounds on the size of a formatted phone, card or id number.
_MAX_DIGIT_GROUPS = 7
_MAX_NUMBER_CHARS = 40


class Span(NamedTuple):
    """A text span from ``start`` to ``end`` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int


class Finder(NamedTuple):
    """A ``search`` function with a prefilter regex, ``trigger``, that any text with a hit matches."""

    trigger: str
    search: Callable[[str], Iterator[Span]]


def run_finders(
    finders: list[Finder], texts: pa.Array
) -> Iterator[tuple[int, str, Span]]:
    """Yield (row index, text, span) per match. Arrow prefilters keep most texts out of Python."""
    for prefilter, search in finders:
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, prefilter).fill_null(False)
        )
        for row, text in zip(rows.tolist(), texts.take(rows).to_pylist()):
            yield from ((row, text, span) for span in search(text))


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an ASCII alphanumeric IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def has_byte_parts(value: str) -> bool:
    """Return whether every digit group is a valid octet (at most 255)."""
    parts = (part.lstrip("0") for part in re.findall("[0-9]+", value))
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _make_regex_finder(
    kind: str, prefilter: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> Finder:
    """Build a finder for the leftmost non-overlapping matches of ``pattern``.

    A match that fails ``is_valid`` is discarded without trying a shorter one.
    """
    compiled = regex.compile(pattern)

    def search(text: str) -> Iterator[Span]:
        return (
            Span(kind, *match.span())
            for match in compiled.finditer(text)
            if is_valid(match[0])
        )

    return Finder(prefilter, search)


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups once per kind its digit count or format fits."""
    for run in _DIGIT_GROUPS.finditer(text):
        groups = [group.span() for group in _DIGIT_GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            for _, end in groups[i : i + _MAX_DIGIT_GROUPS]:
                if end - start > _MAX_NUMBER_CHARS:
                    break
                for kind in _classify_number(text[start:end]):
                    yield Span(kind, start, end)


def _classify_number(value: str) -> Iterator[str]:
    num_digits = len(extract_digits(value))
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", value):
        yield "ip"
    if 13 <= num_digits <= 19:
        yield "card"
    if 7 <= num_digits <= 15:
        yield "phone"
    if num_digits == 9:
        yield "national_id"


_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"

# The lookbehinds don't affect results. They avoid rescanning a character run after a failed match.
BASE_FINDERS = [
    _make_regex_finder(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    ),
    _make_regex_finder(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        has_byte_parts,
    ),
    _make_regex_finder(
        "card", r"[0-9]([ -]?[0-9]){13}", r"[0-9](?:[ -]?[0-9])++", _is_card
    ),
    _make_regex_finder("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
]

CANDIDATE_FINDERS = [
    _make_regex_finder(
        "email",
        rf"@|{_AT}[^ ]+{_DOT}\w",
        rf"(?<![\w.%+'-])\w[\w.%+'-]{{0,63}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}",
    ),
    _make_regex_finder(
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)",
    ),
    Finder(r"[0-9]([ ()./-]*[0-9]){3}", _find_number_spans),
    _make_regex_finder(
        "iban",
        r"[A-Z][A-Z][0-9][0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    # Secret candidates: assignment values, and long tokens that are not ordinary words.
    _make_regex_finder(
        "secret",
        r"""[=:] ?["']?[^\s"']{6}""",
        r"""[=:] ?["']?\K[^\s"',;]{5,}[^\s"',;.]""",
    ),
    _make_regex_finder(
        "secret",
        r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]|[A-Z]{16}",
        r"(?<![\w+/-])(?![A-Z]?[a-z]++(?![\w+/-]))[A-Za-z0-9_+/-]{16,}+={0,2}(?!\w)",
    ),
]
