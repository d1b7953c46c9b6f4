"""Generate training data for an unlabelled corpus by inserting synthetic PII between its words.

All values are randomly generated from the templates below; none comes from a real person.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, regexp_extract_all, xxhash64

from apron.llm.pii.features import CUES, HARMLESS
from apron.llm.pii.patterns import Span, extract_digits, iban_remainder, passes_luhn

# Templates by kind for PII that is recognisable without a cue word. See _FIELDS for placeholders.
_PLAIN_FORMATS = {
    "email": (
        "{a5}.{d2}@{a6}.{a3}",
        "{a4}{d1}@{a4}{d1}.{a7}.{a3}",
        "{a2}é{a3}@{a6}.{a2}",
        "{a6}@{a3}ü{a3}.{a2}",
        "{a6} @ {a7}.{a3}",
        "{a5} [at] {a6} [dot] {a3}",
        "{a4}.{a5}(at){a6}.{a2}",
        "{a6} at {a6} dot {a3}",
        "{a5} AT {a5} DOT {a3}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "2{x3}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}",
        "2{x3}:{x3}::{x4}:{x3}:{x4}",
        "fe80::{x4}:{x4}",
        "2{x3}:{x3}::{x1}",
    ),
    "card": (
        "4{d15}",
        "5{d15}",
        "4{d3} {d4} {d4} {d4}",
        "5{d3}-{d4}-{d4}-{d4}",
        "3{d3} {d6} {d5}",
        "4{d3}.{d4}.{d4}.{d4}",
        "6{d3} {d4} {d4} {d4}",
    ),
    "phone": (
        "+1 ({n3}) {n3}-{d4}",
        "({n3}) {n3}-{d4}",
        "{n3}-{n3}-{d4}",
        "{n3}.{n3}.{d4}",
        "1-{n3}-{n3}-{d4}",
        "+{n2} {n2} {d4} {d4}",
        "+{n2} (0){n2} {d7}",
        "+{n11}",
        "0{n1} {d2} {d2} {d2} {d2}",
        "0{n2} {d4} {d4}",
        "0{n3}/{d7}",
        "0{n4} {d6}",
    ),
    "national_id": ("{d3}-{d2}-{d4}",),
    "iban": (
        "DE00 {d4} {d4} {d4} {d4} {d2}",
        "DE00{d18}",
        "ES00 {d4} {d4} {d4} {d4} {d4}",
        "FR00{d23}",
        "GB00 {A4} {d4} {d4} {d4} {d2}",
        "NL00{A4}{d10}",
    ),
    "secret": (
        "AIza{z35}",
        "AKIA{Z16}",
        "AKIA{A16}",
        "ASIA{Z16}",
        "eyJ{z40}",
        "ghp_{z36}",
        "glpat-{z20}",
        "sk-{z40}",
        "sk_live_{z24}",
        "xoxb-{z12}-{z24}",
    ),
}

# Ambiguous values that count as PII only after a cue word of the same kind.
_CUED_FORMATS = {
    "card": ("4{d12}",),
    "phone": ("{n10}", "{n3}-{d4}", "{n3} {d3} {d3}", "{n3} {n3} {d4}", "0{d10}"),
    "national_id": ("{d9}", "{d3} {d2} {d4}"),
    "secret": (
        "{x12}",
        "{x16}",
        "{x20}",
        "{x32}",
        "{x40}",
        "{x64}",
        "{z10}",
        "{z24}",
        "{z43}=",
        "{A1}{a6}{d2}!",
        "{a6}{d1}",
        "{a5}{d4}",
    ),
}

# Hard negatives: values that resemble PII but never are.
_DECOY_FORMATS = (
    "20{d2}-0{n1}-1{d1}",
    "20{d2}-0{n1}-2{d1} 1{d1}:3{d1}:0{d1}",
    "1{d1}.0{n1}.19{d2}",
    "0{n1}/2{d1}/20{d2}",
    "19{d2}-20{d2}",
    "18{d2} - 19{d2}",
    "1{d1}:2{d1}:4{d1}",
    "{n1}.{d2}.{d4}",
    "{n2}.{d1}.{n5}.{d3}",
    "{n1}.{n1}.{n1}.9{d2}",
    "{n3}.{d6}",
    "{n1}.{d14}",
    "{n1} {d3} {d3}",
    "{n2}.{d3}.{d3}",
    "{n7}",
    "{n8}",
    "{n12}",
    "1{d12}",
    "1{d15}",
    "{n6}.{d2}",
    "978-{d1}-{d3}-{d5}-{d1}",
    "{n2} {n2} {n1} {n3} {n2} {n1}",
    "{n4} {n4} {n4}",
    "{n4}-{n4}",
    "1{d3} {d4} {d4} {d4}",
    "{x8}-{x4}-{x4}-{x4}-{x12}",
    "{A2}{d14}",
    "{A2}{d2} {A4} {d4} {d4}",
    "{A16}",
    "{A20}",
    "{A24}",
    "{a5}{A1}{a6}{A1}{a5}",
    "{a6}_{a5}_{a7}",
    "{a7}-{a4}-{a6}-{d2}",
    "https://{a7}.{a3}/{a8}/{a6}{d2}",
    "{a4} at {a7}.{a3}",
    "{a5} at {n1}.{d2}",
    "{a5}@{n1}.{d2}",
    "{a6}: {a8}",
    "{a5}={a9}",
    "{a5}={d6}",
    "{a3}::{a4}",
)

# A placeholder like {d4} expands to four characters from alphabet d. n never starts with 0 or 1.
_FIELDS = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "d": string.digits,
    "n": string.digits,
    "x": "0123456789abcdef",
    "z": string.ascii_letters + string.digits,
    "Z": string.ascii_uppercase + string.digits,
}

# Pairs of (separator between the cue word and value, suffix after the value).
_CUE_DELIMITERS = (
    (" ", ""),
    (": ", ""),
    (" is ", ""),
    ("=", ""),
    (' = "', '"'),
    ("': '", "'"),
)

_VALUES_PER_TEXT = 8
_LENDERS, _WORDS_PER_LENDER = 200, 50
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def planted_examples(documents: DataFrame, num_examples: int = 1500) -> DataFrame:
    """Generate ``num_examples`` short texts with ``spans`` labelling all of their PII.

    PII values and hard negatives are inserted between plain words from a fixed-size sample of the
    documents, so the texts contain no unlabelled PII. Output is deterministic for a given corpus.
    """
    sample_df = documents.select("text").orderBy(xxhash64("text")).limit(_LENDERS)
    plain_words = regexp_extract_all("text", lit(r"(?<!\S)\p{L}{1,15}[.,]?(?!\S)"), 0)
    word_rows = sample_df.select(
        explode(F.slice(plain_words, 1, _WORDS_PER_LENDER))
    ).collect()
    words = sorted(row[0] for row in word_rows) or ["and"]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["id"].to_pylist()
            texts, spans = zip(
                *(_generate_example(random.Random(seed), words) for seed in seeds)
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return documents.sparkSession.range(num_examples).mapInArrow(
        generate_batches, schema
    )


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(_VALUES_PER_TEXT):
        text += "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(8)))
        kind, value, cue = _generate_value(rng)
        separator, suffix = rng.choice(_CUE_DELIMITERS) if cue else ("", "")
        text += rng.choice([cue, cue.title(), cue.upper()]) + separator
        if kind != HARMLESS:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix + rng.choice([" ", " ", ". ", ", ", "\n"])
    return text, spans


def _generate_value(rng: random.Random) -> tuple[str, str, str]:
    """Return a random ``(kind, value, cue)`` tuple. The cue precedes the value and may be empty."""

    def sample_optional_cue(kind: str) -> str:
        return rng.choice(["", rng.choice(CUES[kind])])

    category = rng.choices(["plain", "cued", "uncued", "decoy"], [4, 2, 2, 4])[0]
    if category == "decoy":
        return (
            HARMLESS,
            _fill_template(rng.choice(_DECOY_FORMATS), rng),
            sample_optional_cue(HARMLESS),
        )
    templates = _PLAIN_FORMATS if category == "plain" else _CUED_FORMATS
    kind, template = rng.choice(
        [(kind, template) for kind in templates for template in templates[kind]]
    )
    value = _with_checksum(kind, _fill_template(template, rng))
    if category == "uncued":
        return HARMLESS, value, sample_optional_cue(HARMLESS)
    return (
        kind,
        value,
        sample_optional_cue(kind) if category == "plain" else rng.choice(CUES[kind]),
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(name: str | None) -> str:
        if name in (None, "byte"):
            return str(rng.randrange(256)) if name else ""
        length = int(name[1:])
        if name[0] == "a" and length > 3:
            length += rng.randint(-2, 2)
        chars = "".join(rng.choices(_FIELDS[name[0]], k=length))
        return rng.choice("23456789") + chars[1:] if name[0] == "n" else chars

    return "".join(
        text + expand_placeholder(name)
        for text, name, _, _ in string.Formatter().parse(template)
    )


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        numbers = (value[:-1] + digit for digit in string.digits)
        return next(number for number in numbers if passes_luhn(extract_digits(number)))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
