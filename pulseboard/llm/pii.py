"""Finds personal identifiers in text, plain or disguised, with their places in the source.

Plain identifiers are matched as they stand. Disguised ones are found on a
normalised copy: small transducers replace look-alike characters, "at" and
"dot" put into words or brackets, and spelled digits. Each keeps, for every
character it writes, the stretch of source it came from, so a match maps back
to the characters that a redaction has to cover.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import id_and_valid_text, schema_of

KINDS = ["email", "ip", "card", "phone"]

LOCAL, HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
LOCAL_CHARS = frozenset(chr(c) for c in range(128) if re.match(f"[{LOCAL}]", chr(c)))
DOMAIN = re.compile(rf"[{HOST}]+(?:\.[{HOST}]+)+")
# A match can only begin where a run of digits does, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip(
    "асеорхуіјѕԁһӏАВЕКМНОРСТХУІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aceopxyijsdhlABEKMHOPCTXYIJSaopvikABEZHIKMNOPTYX",
))
#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}

WORD_DOT = r"(?:\s?[\[({<]\s?(?:dot|punkt|point|punto|\.)\s?[\])}>]\s?|\s(?:dot|punkt|point|punto)\s)"
BRACKET_AT = r"(?:\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?)"
# The domain is optional, so words that lead to none are passed over at once and long texts are read once.
ADDRESS = re.compile(
    rf"(?<![{LOCAL}])[{LOCAL}]+(?:{WORD_DOT}(?!at\s)[{LOCAL}]+)*"
    rf"(?P<domain>(?:{BRACKET_AT}|@)[{HOST}]+(?:(?:{WORD_DOT}|\.)[{HOST}]+)+|\sat\s[{HOST}]+(?:{WORD_DOT}[{HOST}]+)+)?", re.I,
)
SIGN = re.compile(rf"(?P<dot>{WORD_DOT})|{BRACKET_AT}|\sat\s", re.I)
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
SPELLED = re.compile(rf"(?<!\w)(?:plus[ -])?(?:{_DIGIT})(?:[ -]+(?:(?:dot|point)[ -]+)?(?:{_DIGIT})){{3,}}(?!\w)", re.I)
SPELLED_PART = re.compile(r"[^\W_]+[ -]*")
BEYOND_LATIN = re.compile("[^\x00-ɏ]|\xad")

Span = tuple[int, int, str]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """``(start, end, kind)`` of identifiers written as they are; a match that fails its check is dropped."""
    found = [(a, b, "email") for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Normalised:
    """A rewritten text and, for each of its characters, the source range behind it."""

    text: str
    starts: list[int]
    ends: list[int]

    def rewritten(self, edits: list[tuple[int, int, str]]) -> "Normalised":
        """With ranges replaced, in order; each replacement stands for its whole range."""
        text, starts, ends, at = [], [], [], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            text += self.text[at:a], new
            starts += self.starts[at:a] + [self.starts[a] if b > a else 0] * len(new)
            ends += self.ends[at:a] + [self.ends[b - 1] if b > a else 0] * len(new)
            at = b
        return Normalised("".join(text), starts, ends)


def _plain_character(c: str) -> str:
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    if unicodedata.category(c) == "Cf":
        return ""
    if (digit := unicodedata.decimal(c, None)) is not None:
        return str(digit)
    wide = unicodedata.normalize("NFKC", c)
    return wide if len(wide) == 1 and wide.isascii() else c


def _character_edits(text: str) -> list[tuple[int, int, str]]:
    found = ((m.start(), m.end(), _plain_character(m[0])) for m in BEYOND_LATIN.finditer(text))
    return [(a, b, new) for a, b, new in found if new != text[a:b]]


def _address_edits(text: str) -> list[tuple[int, int, str]]:
    return [(*s.span(), "." if s["dot"] else "@") for m in ADDRESS.finditer(text) if m["domain"] for s in SIGN.finditer(text, *m.span())]


def _digit_edits(text: str) -> list[tuple[int, int, str]]:
    signs = DIGIT_WORDS | {"plus": "+", "dot": ".", "point": "."}
    edits = []
    for m in SPELLED.finditer(text):
        for part in SPELLED_PART.finditer(text, *m.span()):
            edits.append((*part.span(), signs[part[0].rstrip(" -").lower()]))
    return edits


def disguised_identifiers(text: str) -> list[Span]:
    """Source spans of identifiers that only show once the text is normalised."""
    lower = text.lower()
    strange = BEYOND_LATIN.search(text) is not None
    if not (strange or ("at" in lower or "@" in lower) and any(x in lower for x in ("dot", "punkt", "point", "punto", "[", "(", "{", "<"))
            or SPELLED.search(text)):
        return []
    current = None
    for edits_of in (_character_edits, _digit_edits, _address_edits):
        if edits := edits_of(current.text if current else text):
            current = current or Normalised(text, list(range(len(text))), list(range(1, len(text) + 1)))
            current = current.rewritten(edits)
    if current is None:
        return []
    return [(current.starts[a], current.ends[b - 1], kind) for a, b, kind in plain_identifiers(current.text)]


def identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans; a disguised find inside a plain one of its kind adds nothing."""
    plain = plain_identifiers(text or "")
    ends: dict[str, tuple[list[int], list[int]]] = {kind: ([], []) for kind in KINDS}
    for a, b, kind in plain:
        ends[kind][0].append(a)
        ends[kind][1].append(b)

    def inside(span: Span) -> bool:
        starts, stops = ends[span[2]]
        before = bisect_right(starts, span[0])  # plain finds of a kind do not overlap, so only the last one can hold it
        return before > 0 and span[1] <= stops[before - 1]

    added = {s for s in disguised_identifiers(text or "") if not inside(s)}
    return plain, sorted([*plain, *added], key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id`` and ``spans``: ``start, end`` (code points, end exclusive), ``kind, plain``.

    Spans are ordered by start, then kind (email, ip, card, phone). A null text is empty.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("plain", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                plain, spans = identifiers(text.as_py())
                known = set(plain)
                rows.append([{"start": a, "end": b, "kind": kind, "plain": (a, b, kind) in known} for a, b, kind in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    docs = id_and_valid_text(docs, id_col, text_col)
    return docs.mapInArrow(run, schema_of(docs, "spans array<struct<start:long,end:long,kind:string,plain:boolean>>"))


def _place(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))


def identifier_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of plain identifiers by kind, a digest of their places, and all places as text."""
    found = find_identifiers(docs)
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(F.transform(plain, _place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", _place), ",").alias("spans"),
    )
