"""Feature extraction for candidate spans: format, adjacent characters and preceding cue words.

Every feature is an integer below ``QUANTIZATION_LEVELS``, so the trees need no further binning.
"""

import re
from itertools import groupby

from apron.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    has_byte_parts,
    iban_remainder,
    passes_luhn,
)

QUANTIZATION_LEVELS = 64
HARMLESS = "harmless"

# Cue words that typically precede each kind of value, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
        "passe",
        "contraseña",
    ),
    HARMLESS: (
        "amount",
        "build",
        "checksum",
        "commit",
        "date",
        "file",
        "invoice",
        "isbn",
        "item",
        "name",
        "order",
        "price",
        "reference",
        "serial",
        "sha",
        "status",
        "time",
        "total",
        "tracking",
        "url",
        "uuid",
        "version",
    ),
}

# API key and token prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)

_KIND_BY_CUE = {word: kind for kind, words in CUES.items() for word in words}
_CONTEXT_CHARS = 40
_CUE_WINDOW_WORDS = 4
_DATE_PATTERN = re.compile(
    r"\b((19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](19|20)\d\d)\b"
    r"|\b(1[5-9]|20)\d\d[ /-]+(1[5-9]|20)\d\d\b"
)


def describe(text: str, span: Span) -> bytes:
    """Return the feature vector of a span, encoded as one byte per feature."""
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    features = [
        *(span.kind == kind for kind in KINDS),
        *_extract_format_features(text[span.start : span.end]),
        *_extract_boundary_features(left_context, right_context),
        *_extract_cue_features(left_context, span.kind),
    ]
    return bytes(min(feature, QUANTIZATION_LEVELS - 1) for feature in features)


def _extract_format_features(value: str) -> list[int]:
    digits = extract_digits(value)
    compact = value.replace(" ", "")
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    last_word = re.split(r"\W", value)[-1]
    is_iban = re.fullmatch("[A-Z0-9]{15,34}", compact) and iban_remainder(compact) == 1
    return [
        len(value),
        len(digits),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        len(set(value)),
        sum(1 for _ in groupby(value, lambda char: (char.isdigit(), char.isupper()))),
        *map(value.count, " .-/:@_"),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or 0),
        len(last_word) * last_word.isalpha(),
        value.startswith("+"),
        value.startswith(KEY_PREFIXES),
        "::" in value,
        bool(re.search(r"[\[({]", value)),
        value.count("(") == value.count(")"),
        bool(re.fullmatch("[0-9a-f]+", value)),
        bool(_DATE_PATTERN.search(value)),
        passes_luhn(digits),
        has_byte_parts(value),
        bool(is_iban),
    ]


def _extract_boundary_features(left_context: str, right_context: str) -> list[int]:
    """Flag whether the span is part of a longer token or the value of an assignment."""
    reversed_left = left_context[::-1]
    checks = [
        (r"\w", reversed_left),
        (r"[()./:+-]+[0-9]|[(+]", reversed_left),
        (r" \)?[0-9]", reversed_left),
        (r"""["']? ?[=:]""", reversed_left),
        (r"[#$€£]", reversed_left),
        (r"\w", right_context),
        (r"[()./:,-]+[0-9]|\) [0-9]", right_context),
        (r" \(?[0-9]", right_context),
    ]
    return [bool(re.match(pattern, context)) for pattern, context in checks]


def _extract_cue_features(left_context: str, kind: str) -> list[int]:
    """Return the proximity of the nearest preceding cue word as [same kind, harmless, other kind].

    A cue applies only to the first value after it, so the search stops at an earlier number.
    """
    words = re.findall(r"[^\W\d_]+", re.split(r"\d{4}", left_context.lower())[-1])
    for proximity, word in zip(range(_CUE_WINDOW_WORDS, 0, -1), reversed(words)):
        if cue_kind := _KIND_BY_CUE.get(word):
            flags = (
                cue_kind == kind,
                cue_kind == HARMLESS,
                cue_kind not in (kind, HARMLESS),
            )
            return [proximity * flag for flag in flags]
    return [0, 0, 0]
