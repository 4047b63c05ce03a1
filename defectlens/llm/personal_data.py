"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also where they are disguised.

Transducers rewrite disguises (look-alike letters, spelled digits, "at" and "dot") and carry along, for
every character that they write, the span of source characters that it stands for. Identifiers found in
the rewritten text are thereby mapped back to the source.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.common import documents, slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Cyrillic, Greek and other letters and signs that look like the ASCII characters below them.
GLYPHS = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁвкмнтԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανικρτυχıａ＠．。․＋－‐‑‒–−",
    "ABEKMHOPCTXaeopcyxijsdbkmhtqwABEZHIKMNOPTYXoavikptuxia@...+------",
) | {0xFF10 + i: str(i) for i in range(10)} | {0x0660 + i: str(i) for i in range(10)} | {0xFF21 + i: chr(65 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}
LOOK_ALIKE = re.compile("[" + "".join(map(re.escape, map(chr, GLYPHS))) + "​‌‍⁠﻿­]")
INVISIBLE = re.compile("[​‌‍⁠﻿­]+")

DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
SPELLED = "(?:" + "|".join(DIGIT_WORDS) + ")"
SPELLED_RUN = re.compile(rf"(?:\bplus[ -]+)?\b(?:{SPELLED}|[0-9]+)(?:[ .-]+(?:{SPELLED}|[0-9]+)){{3,}}\b", re.I)
SPELLED_WORD = re.compile(rf"plus[ -]+|{SPELLED}", re.I)
#: Signs begin at the first of several spaces, so that no run of spaces is read twice.
BRACKETED_AT = r"[(\[{] *+(?:at|arroba) *+[)\]}]"
DOT = r"(?<! )(?: *+[(\[{] *+(?:dot|punto|punkt|point) *+[)\]}] *+| ++(?:dot|punto|punkt|point) ++)"
SIGN = re.compile(rf"(?P<dot>{DOT})|(?<! )(?P<bare> ++(?:at|arroba) ++)|(?<! ) *+(?:{BRACKETED_AT}|@) *+", re.I)
IN_BRACKETS = re.compile(BRACKETED_AT)
SPELLED_IP = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:(?:\.|{DOT})[0-9]{{1,3}}){{3}}(?![0-9])", re.I)
LOCAL_NAME = re.compile(r"[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*")
HOST_NAME = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")


def luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the plain identifiers of a text, by start; of each kind, leftmost and without overlaps."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        if m := DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                found.append((start, 0, m.end()))
                free = m.end()
        free = max(free, at + 1)
        at = text.find("@", free)
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def has_signs(text: str) -> bool:
    """Whether a text in lower case can have a spelled "dot" or a disguised "at" before a plain one."""
    return any(x in text for x in ("dot", "punto", "punkt", "point", " @", "@ ")) or IN_BRACKETS.search(text) is not None


def spelled_addresses(text: str) -> list[tuple[int, int, str]]:
    """(start, end, sign) of the "at" and "dot" signs that stand in addresses.

    From each "at" sign, names and "dot" signs are followed to both sides, up to the next "at" sign. A bare "at" is only a
    disguise if a spelled "dot" follows the first name.
    """
    signs, edits = list(SIGN.finditer(text)), []
    dots = [m["dot"] is not None for m in signs]
    for i in (i for i, dot in enumerate(dots) if not dot):
        last, at = i, signs[i].end()
        host = HOST_NAME.match(text, at)
        spelled = bool(host) and last + 1 < len(signs) and dots[last + 1] and host.end() == signs[last + 1].start()
        if not host or not spelled and (signs[i]["bare"] or "." not in host[0]):
            continue
        start = signs[i].start()
        if start == (signs[i - 1].end() if i else 0) or text[start - 1] not in LOCAL:
            continue
        while host and last + 1 < len(signs) and dots[last + 1] and host.end() == signs[last + 1].start() and HOST_NAME.match(text, signs[last + 1].end()):
            last += 1
            host = HOST_NAME.match(text, signs[last].end())
        first = i
        while first and dots[first - 1] and LOCAL_NAME.fullmatch(text, signs[first - 1].end(), signs[first].start()):
            if text[signs[first - 1].start() - 1 : signs[first - 1].start()] not in LOCAL:
                break
            first -= 1
        edits += [(*signs[k].span(), "." if dots[k] else "@") for k in range(first, last + 1)]
    return edits


class Aligned:
    """A rewritten text; start[i] and end[i] bound the source characters of its i-th character."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replaces spans (start, end, at most one character), in order and without overlaps."""
        text, start, end, done = [], [], [], 0
        for a, b, new in edits:
            text += [self.text[done:a], new]
            start += self.start[done:a] + [self.start[a]] * len(new)
            end += self.end[done:a] + [self.end[b - 1]] * len(new)
            done = b
        self.text, self.start, self.end = "".join([*text, self.text[done:]]), start + self.start[done:], end + self.end[done:]


def disguised(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, plain form) of identifiers that only show after rewriting and cut through none of ``base``."""
    odd = not text.isascii() and LOOK_ALIKE.search(text)
    low = text.lower()
    spelled = any(w in low for w in DIGIT_WORDS) and SPELLED_RUN.search(text)
    if not (odd or spelled or has_signs(low)):
        return []
    a = Aligned(text.translate(GLYPHS) if odd else text)
    if odd:
        a.rewrite([(m.start(), m.end(), "") for m in INVISIBLE.finditer(a.text)])
    edits = []
    for run in SPELLED_RUN.finditer(a.text):
        edits += [(m.start(), m.end(), DIGIT_WORDS.get(m[0].lower(), "+")) for m in SPELLED_WORD.finditer(a.text, *run.span())]
    a.rewrite(edits)
    if has_signs(a.text.lower()):
        # An "at" sign may end one address and begin the next, which have a sign in common then.
        a.rewrite(sorted(set(spelled_addresses(a.text))))
        a.rewrite([(*m.span(), ".") for run in SPELLED_IP.finditer(a.text) for m in SIGN.finditer(a.text, *run.span()) if m["dot"]])
    inside = bytearray(len(text) + 1)
    for start, _, end in base:
        inside[start + 1 : end] = b"\1" * (end - start - 1)
    found = []
    for start, kind, end in identifiers(a.text):
        if a.text[start - 1 : start].isalnum() or a.text[end : end + 1].isalnum():
            continue
        s, e = a.start[start], a.end[end - 1]
        # A whole identifier may be disguised where only a part of it is plain, but it must not cut through a plain one.
        if text[s:e] != a.text[start:end] and not inside[s] and not inside[e]:
            found.append((s, kind, e, a.text[start:end]))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, value, disguised) of every row of ``docs`` (doc_id, text), by start and kind.

    Positions count characters from 0, the end is exclusive; value is the plain form. A null text has none.
    """

    def find(batches):
        for batch in slices(batches):
            spans = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                base = identifiers(text)
                every = sorted([(s, k, e, text[s:e], False) for s, k, e in base] + [(*x, True) for x in disguised(text, base)])
                spans.append([{"kind": KINDS[k], "start": s, "end": e, "value": v, "disguised": d} for s, k, e, v, d in every])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("disguised", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of their places, and the places of all, disguised ones included."""
    plain = F.filter("spans", lambda x: ~x["disguised"])

    def places(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(documents(spark, tables_dir)).select("doc_id", *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places("spans").alias("spans"))
