"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Every span has a kind, a start and an end (code points, end exclusive) and a score from 0
to 1.  ``email``, ``ip``, ``card`` and ``phone`` spans are reported whenever their pattern
and check hold; the kinds that need more evidence, ``iban`` and ``local_phone``, are
reported from a score of 0.5.  A null or empty text has no spans; texts are read whole, in
time proportional to their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text import map_texts, read

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The first digit of each is the first of its run: a later one could only match less.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?<![A-Za-z0-9]{5})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"[(0-9](?<![0-9+(.-][(0-9])(?:[0-9]{1,4}\)?[ ./-]){1,3}[0-9]{3,8}(?![0-9.-]?[0-9])")
DIGIT = re.compile(r"[0-9]")

# Score of a confirmed span without context, and words near it that raise or lower it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.8, "local_phone": 0.3}
RAISING = {
    "email": re.compile(r"(?i)mail|contact|write to"),
    "ip": re.compile(r"(?i)\bip\b|address|host|login|client"),
    "card": re.compile(r"(?i)card|visa|credit|debit|payment"),
    "phone": re.compile(r"(?i)phone|\btel|call|mobile|fax"),
    "iban": re.compile(r"(?i)iban|account|bank|transfer|konto"),
    "local_phone": re.compile(r"(?i)phone|\btel|call|mobile|fax"),
}
LOWERING = re.compile(r"(?i)version|release|\border\b|invoice|isbn|serial|example")
CONTEXT = 40


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces leaves 1 modulo 97, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers.  Words behind a number can look like its last groups, so the longest
    part up to the end of a group that has the right check digits counts."""
    low = 0
    while m := IBAN.search(text, low):
        start, end = m.span()
        low = start + 1
        while end > start:
            number = text[start:end].replace(" ", "")
            if 15 <= len(number) <= 34 and mod97(number):
                yield start, end
                low = end
                break
            end = text.rfind(" ", start, end)


def _digits(span: str) -> str:
    return "".join(DIGIT.findall(span))


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(map(_octet, m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    phones = [m.span() for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    yield from (("phone", *span) for span in phones)
    yield from (("iban", *span) for span in ibans(text))
    for m in LOCAL_PHONE.finditer(text):
        if 7 <= len(_digits(m[0])) <= 12 and not any(a < m.end() and m.start() < b for a, b in phones):
            yield "local_phone", *m.span()


def find_spans(text: str) -> list[dict]:
    """Reported spans of one text, by kind in the order of ``KINDS``, then by start."""
    found = []
    for kind, start, end in _confirmed(text):
        near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
        score = SCORES[kind] + 0.3 * bool(RAISING[kind].search(near)) - 0.2 * bool(LOWERING.search(near))
        if kind in BASE_KINDS or score >= 0.5:
            found.append({"kind": kind, "start": start, "end": end, "score": round(min(score, 1.0), 2)})
    return found


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, one row for each row of ``docs``."""
    work = lambda texts: {"spans": pa.array(map(find_spans, texts), SPANS_ARROW)}
    return map_texts(docs, work, f"spans {SPANS}", key, text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the base kinds in each document, all its spans as ``kind:start:end``, and a
    digest of those of the base kinds, by which two runs can be compared."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    return personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        F.transform("spans", lambda s: s.score).alias("scores"),
    )
