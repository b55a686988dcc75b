"""Finding personal data in texts: patterns, checksums and context.

Patterns propose spans. Card numbers must pass the Luhn check and bank account
numbers (IBAN) the mod-97 check. Numbers that have no checksum are scored by
the words around them: a social security number, passport or bank account
number is reported only where a word or phrase nearby speaks of one.

All patterns take time in proportion to the text: none starts anew within a run
of characters that it has already rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.session import ship_package
from scanflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters in an account number of each country, without spaces.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
NUMBER = re.compile(r"(?<![A-Za-z0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{6,12})(?![A-Za-z0-9-])")

# Phrases that speak of each kind of number, and how much each adds to a span's score.
CONTEXT = {
    "ssn": {"ssn": 0.6, "social": 0.3, "security": 0.2, "taxpayer": 0.6},
    "passport": {"passport": 0.6, "reisepass": 0.6, "passeport": 0.6, "pasaporte": 0.6},
    "account": {"account": 0.4, "account number": 0.2, "bank": 0.3, "konto": 0.6, "cuenta": 0.6,
                "compte": 0.6, "routing": 0.4, "routing number": 0.2},
}
NEARBY = 48
LEAST_SCORE = 0.8
DIGIT = re.compile(r"[0-9]")
Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def mod97(number: str) -> bool:
    """Whether an international bank account number passes its check."""
    moved = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their domains back to the start of the local part."""
    end = 0
    for found in DOMAIN.finditer(text):
        at = start = found.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = found.end()
            yield start, end


def addresses(text: str) -> Iterator[Span]:
    for found in IP.finditer(text):
        parts = [part.lstrip("0") for part in found.group().split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            yield found.span()


def cards(text: str) -> Iterator[Span]:
    for found in CARD.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[Span]:
    for found in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(found.group())) <= 15:
            yield found.span()


def accounts(text: str) -> Iterator[Span]:
    """International account numbers, without the capitals and digits that may follow them."""
    found = IBAN.search(text)
    while found:
        start, end = found.span()
        ends = [i + 1 for i in range(start, end) if text[i] != " "]
        length = IBAN_LENGTHS.get(text[start:start + 2], len(ends))
        resume = start + 1
        if length <= len(ends):
            end = ends[length - 1]
            if not text[end:end + 1].isalnum() and mod97(text[start:end].replace(" ", "")):
                yield start, end
                resume = end
        found = IBAN.search(text, resume)


BASE: dict[str, Callable[[str], Iterator[Span]]] = dict(
    zip(KINDS, (emails, addresses, cards, phones)))


def further(text: str) -> Iterator[tuple[str, int, int]]:
    """Bank account numbers with a valid checksum, and numbers that the context explains."""
    for span in accounts(text):
        yield "iban", *span
    for found in NUMBER.finditer(text):
        start, end = found.span()
        shape = "ssn" if text[start:end].count("-") == 2 else None
        near = f" {' '.join(re.findall('[a-z]+', text[max(0, start - NEARBY):end + NEARBY].lower()))} "
        scores = {kind: 0.3 + sum(weight for phrase, weight in phrases.items() if f" {phrase} " in near)
                  for kind, phrases in CONTEXT.items() if (kind == "ssn") == (shape == "ssn")}
        kind = max(scores, key=scores.get)
        if scores[kind] >= LEAST_SCORE:
            yield kind, start, end


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in characters, the end exclusive: base kinds first, then others."""
    if not DIGIT.search(text) and "@" not in text:
        return []
    spans = [(kind, *span) for kind, find in BASE.items() for span in find(text)]
    return spans + sorted(further(text))


COLUMNS = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
           "base_sha256 string, spans string")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for each row of ``docs`` (``COLUMNS``).

    ``spans`` joins ``kind:start:end`` with commas; ``base_sha256`` is the hash
    of that list for the four base kinds alone. A null text counts as empty and
    has no spans. Further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        joined = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = personal_spans(text)
                base = [span for span in spans if span[0] in BASE]
                kinds = [span[0] for span in base]
                rows.append((*map(kinds.count, KINDS),
                             sha256(joined(base).encode()).hexdigest(), joined(spans)))
            made = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")][1:])
            made.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield made

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, COLUMNS))


def mask_personal_data(text: str) -> str:
    """The text with each span replaced by its kind in square brackets."""
    parts, end = [], 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in personal_spans(text)):
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
