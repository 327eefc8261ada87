"""Personal data in texts: regular expressions propose spans, checksums confirm them, context adjusts the score.

Always reported once found: e-mail addresses, IPv4 addresses, payment cards
(Luhn) and international phone numbers. Further kinds are reported when their
score reaches a threshold: account numbers (IBAN, mod 97) and national
insurance-like numbers, which only words nearby can confirm.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.batches import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
SPANS = "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"

# Each pattern finds the same matches as a plain greedy one, but does not try again inside a run that
# already failed, so its time grows with the length of the text only.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}(?<![A-Z0-9]..)[0-9]{2}(?=((?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
_SSN = re.compile(r"[0-9]{3}(?<![0-9-]...)-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Signs of an IBAN, spaces aside, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}

CONTEXT_CHARS = 40
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
CONTEXT_GAIN = 0.3
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|whatsapp)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security)\b", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits fit: letters count from A = 10, the first four signs go last."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    after = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            after = found.end()
            yield start, after


def _accounts(text: str):
    """(start, end) of every IBAN whose check digits fit.

    Capitals and numbers that follow after a space look like further groups of
    the account. The country's length tells where it ends; for countries not
    listed every word end is tried, the farthest first.
    """
    after = 0
    for found in _IBAN.finditer(text):
        if found.start() < after:
            continue
        ends = {}
        for end in range(found.end(1), found.end(), -1):
            if end == found.end(1) or text[end] == " ":
                account = text[found.start():end].replace(" ", "")
                ends[len(account)] = end, account
        length = IBAN_LENGTHS.get(found.group()[:2])
        for size in (length, max(ends)) if length else [n for n in ends if n >= 15]:
            if size in ends and mod_97(ends[size][1]):
                after = ends[size][0]
                yield found.start(), after
                break


def proposals(text: str):
    """(kind, start, end) of every confirmed candidate, kind by kind, leftmost and non-overlapping per kind."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for found in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in
               (p.lstrip("0") for p in found.group().split("."))):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", found.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span()
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", found.group())) <= 15:
                yield "phone", *found.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for found in _SSN.finditer(text):
        yield "ssn", *found.span()


def find_spans(text: str | None, threshold: float = 0.5) -> list[dict]:
    """Scored spans of a text in code points, ordered by start, then by kind."""
    spans = []
    for kind, start, end in proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_GAIN * bool(CONTEXT[kind].search(near)))
        if kind in BASE_KINDS or score >= threshold:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def redact(text: str | None, spans: list[dict]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, after = [], 0
    for span in spans:
        if span["start"] >= after:
            parts += [text[after:span["start"]], f"[{span['kind'].upper()}]"]
        after = max(after, span["end"])
    return "".join(parts) + text[after:]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in every whole text: (doc_id, spans). A null or empty text has none."""
    id_type = docs.select(id_col).dtypes[0][1]
    return map_texts(docs, id_col, text_col, f"doc_id {id_type}, {SPANS}",
                     lambda ids, texts: {"doc_id": ids, "spans": [find_spans(t, threshold) for t in texts]})


def redact_texts(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind, such as ``[EMAIL]``.

    All rows and other columns stay as they are; null texts stay null.
    """
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: redact(t, find_spans(t, threshold)), na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))
