"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and phone numbers are always reported once
their form is confirmed. International bank accounts need their mod-97 check and a score of at least
``least_score``: with the length that their country uses they have it, otherwise only if a word such
as "iban" stands close by. Offsets count code points; ends are
exclusive; spans of one kind never overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import tables

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")

# Every pattern starts at a character that cannot stand inside a longer match that has failed, or
# looks behind for one, so the time stays in proportion to the text.
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
#: Characters of an account number by country, without spaces.
IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 "
    "FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 "
    "LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 "
    "RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}

#: Words that make a kind more likely when they stand within ``CONTEXT`` characters before a span.
WORDS = {
    "email": re.compile(r"mail|contact|write|correo|courriel", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"card|visa|credit|debit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|tel|call|mobil|fax|telefon", re.I),
    "iban": re.compile(r"iban|account|konto|compte|cuenta|bank", re.I),
}
CONTEXT = 40
SPANS = "spans array<struct<kind: string, start: int, stop: int, score: double>>"


def luhn(digits: str) -> bool:
    total = 0
    for place, d in enumerate(reversed(digits)):
        n = int(d) * (1 + place % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of name@domain: each domain is found first, then the name to its left."""
    end = 0
    for m in MAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def usual_length(account: str) -> bool:
    return IBAN_LENGTHS.get(account[:2]) == len(account.replace(" ", ""))


def ibans(text: str) -> list[tuple[int, int]]:
    """Spans that pass mod-97. Words and numbers in capitals may follow, so every end of a word is
    tried, the longest first; spans of the length usual in their country go before all others."""
    possible = []
    for m in IBAN.finditer(text):
        for stop in range(m.end(1), m.start() + 14, -1):
            account = text[m.start():stop]
            if account[-1] != " " and not re.match("[A-Za-z0-9]", text[stop:stop + 1]):
                if len(plain := account.replace(" ", "")) >= 15 and mod97(plain):
                    possible.append((not usual_length(account), m.start(), stop))
    found, taken = [], set()
    for _, start, stop in sorted(possible, key=lambda p: (p[0], p[1], -p[2])):
        if taken.isdisjoint(range(start, stop)):
            taken.update(range(start, stop))
            found.append((start, stop))
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, in the order of ``KINDS`` and then of the text."""
    for start, stop in emails(text):
        yield "email", start, stop
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            yield "phone", *m.span()
    for start, stop in ibans(text):
        yield "iban", start, stop


def find(text: str | None, least_score: float = 0.6) -> list[tuple[str, int, int, float]]:
    """(kind, start, stop, score) of the personal data in ``text``; null counts as empty."""
    found = []
    for kind, start, stop in candidates(text or ""):
        near = WORDS[kind].search(text, max(0, start - CONTEXT), start)
        sure = {"card": 0.8, "email": 0.8, "iban": 0.8 if usual_length(text[start:stop]) else 0.5}.get(kind, 0.6)
        score = sure + 0.2 * bool(near)
        if kind in BASE_KINDS or score >= least_score:
            found.append((kind, start, stop, score))
    return found


def find_spans(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its spans. Rows without any, null and empty texts among them,
    get an empty array; repeated rows are each searched."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])
    names = [f.name for f in span]
    return tables.per_text(docs, lambda texts: (([dict(zip(names, s)) for s in find(t)],) for t in texts),
                           pa.schema([("spans", pa.list_(span))]), SPANS)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest of the base spans and all spans (kind:start:stop) for every document."""
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return find_spans(tables.read(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(spans).alias("spans"), F.transform(spans, lambda s: s["score"]).alias("scores"))
