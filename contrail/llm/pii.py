"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby raise or lower the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import as_bytes, map_texts, rewrite_documents
from contrail.sources.tables import read_table

# Kinds that always count once confirmed, in the order used for ties.
BASE_KINDS = ("email", "ip", "card", "phone")
# Further kinds count from this score on.
LEAST_SCORE = 0.6

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A digit run that fails from its first digit fails from all others, hence the lookbehind.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Length of an account number by its country code, from the IBAN registry.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Kind: start score, and words that raise or lower it when they stand nearby.
CONTEXT = {
    "email": (0.9, {"mail", "email", "contact", "write"}, {"example", "noreply"}),
    "ip": (0.7, {"ip", "address", "host", "login", "server"}, {"version", "release", "section"}),
    "card": (0.8, {"card", "credit", "visa", "mastercard", "payment", "pay"}, {"order", "isbn", "serial"}),
    "phone": (0.8, {"phone", "call", "tel", "mobile", "fax"}, {"order", "serial"}),
    "iban": (0.9, {"iban", "account", "bank", "transfer"}, {"serial"}),
    "national_id": (0.5, {"ssn", "social", "security", "identity", "taxpayer"}, {"order", "part", "serial"}),
    "local_phone": (0.6, {"phone", "call", "tel", "mobile", "fax"}, {"order", "part", "serial"}),
}
CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A find in code points, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a digit string ends in its Luhn check digit."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the local part, ``@`` and a dotted domain, found from each ``@``.

    The same as searching from the left, without scanning every word for an ``@``.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their checksum.

    A match of the pattern may run on into the words after the number. It is cut
    at the space where it has its country's length; for a country that is not
    listed, at the last space that leaves a right checksum.
    """
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 4
        length = _IBAN_LENGTHS.get(m[0][:2])
        for end in (m.end(), *(i for i in range(m.end() - 1, at, -1) if text[i] == " ")):
            account = text[m.start():end].replace(" ", "")
            if (len(account) == length if length else 15 <= len(account) <= 34) and mod97(account):
                yield m.start(), end
                at = end
                break


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed matches of every kind; within a kind they do not overlap."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for kind, pattern in (("national_id", _SSN), ("local_phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_spans(text: str, least_score: float = LEAST_SCORE) -> list[Span]:
    """Personal data in ``text``, by start and then by kind.

    Spans of the ``BASE_KINDS`` always stay; others need ``least_score`` after
    the words within ``CONTEXT_CHARS`` characters have been looked at, and must
    not overlap a base span.
    """
    found = []
    for kind, start, end in _proposals(text):
        score, raising, lowering = CONTEXT[kind]
        nearby = set(re.findall(r"[a-z]+", (text[max(0, start - CONTEXT_CHARS):start] + " "
                                            + text[end:end + CONTEXT_CHARS]).lower()))
        score += 0.2 * bool(nearby & raising) - 0.3 * bool(nearby & lowering)
        if kind in BASE_KINDS or score >= least_score:
            found.append(Span(kind, start, end, round(min(score, 1.0), 2)))
    base = sorted((s.start, s.end) for s in found if s.kind in BASE_KINDS)
    order = list(CONTEXT)
    found = [s for s in found if s.kind in BASE_KINDS or not any(a < s.end and s.start < b for a, b in base)]
    return sorted(found, key=lambda s: (s.start, order.index(s.kind)))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans as one."""
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, spans, text) for every row of ``docs``; ``text`` has the spans masked.

    A null text has no spans and stays null.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def one(part: pa.RecordBatch) -> dict:
        texts = [None if t is None else t.decode("utf-8", "replace") for t in part.column("text").to_pylist()]
        spans = [find_spans(t or "", least_score) for t in texts]
        return {"doc_id": part.column("doc_id"), "spans": pa.array([[s._asdict() for s in x] for x in spans], kind),
                "text": pa.array([t and masked(t, s) for t, s in zip(texts, spans)], pa.string())}

    return map_texts(as_bytes(docs, "doc_id"), one,
                     "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, score: double>>, text string")


def mask_documents(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with personal data in its texts masked; ``n_chars``, if there, is counted anew."""
    done = rewrite_documents(docs, lambda texts: [t and masked(t, find_spans(t, least_score)) for t in texts])
    if "n_chars" not in docs.columns:
        return done
    return done.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(
        F.char_length("text")).cast(docs.schema["n_chars"].dataType))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and span lists of personal data in the ``documents`` table."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = F.expr(f"filter(spans, s -> s.kind IN {BASE_KINDS})")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("bigint").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
