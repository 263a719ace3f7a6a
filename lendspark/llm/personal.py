"""Personal data in texts, in plain writing and in disguise.

Email and network addresses, card numbers and phone numbers are first searched in the
text as it stands. Two transducers then undo common disguises: one replaces
characters that look like others, the next reads spelled digits and written-out
`at` and `dot`. They remember which characters everything came from, so what is
found in their output is reported by its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from lendspark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts and marks that look like the ASCII character below them.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρα。•·‐‑‒–—−",
    "ABEKMHOPCTYXSIJaeopcyxsijdhqwABEZHIKMNOPTYXovpa...------")
# Digits as spelled in English, French, German and Spanish.
_SPELLED = {word: str(digit) for digit, words in enumerate((
    "zero oh zéro null cero", "one un une eins uno una", "two deux zwei zwo dos", "three trois drei tres",
    "four quatre vier cuatro", "five cinq fünf cinco", "six sechs seis", "seven sept sieben siete",
    "eight huit acht ocho", "nine neuf neun nueve")) for word in words.split()}
_WORD = "(?:" + "|".join(sorted(_SPELLED, key=len, reverse=True)) + ")"
_DOT = "(?:dot|punkt|punto|point)"
_AT = "(?:at|ät|arroba|arobase)"
_HIDDEN = "\u00AD\u200B\u200C\u200D\u2060\uFEFF"
_AFTER_DOT = r"(?:(?<=dot\s)|(?<=punkt\s)|(?<=punto\s)|(?<=point\s))"
_DISGUISE = re.compile(  # for lower-case texts; spaces before a mark are dropped later
    rf"[\[({{<]\s?(?:(?P<marked_at>{_AT}|@)|(?P<marked_dot>{_DOT}|\.))\s?[\])}}>]\s{{0,3}}"
    rf"|\b(?:(?P<at>(?<=[\w.]\s){_AT}\s{{1,3}}(?=[a-z0-9-]+(?:\.[a-z0-9-]+)*\s{{1,3}}{_DOT}\s{{1,3}}[a-z0-9]))"
    rf"|(?P<dot>(?<=[a-z0-9]\s){_DOT}\s{{1,3}}(?=[a-z0-9]))"
    rf"|(?P<plus>plus\s{{1,3}}(?={_WORD}\s{{1,3}}{_WORD}\b))"
    rf"|(?P<digits>{_WORD}(?:(?:[\s,-]{{1,3}}{_WORD})+\b|(?=\s{{1,3}}{_DOT}\b))|{_AFTER_DOT}{_WORD}\b))"
    rf"|(?P<hidden>[{_HIDDEN}]+)")
_SPELLED_WORD = re.compile(_WORD)
_MARKED = re.compile(rf"[\[({{<]\s?(?:{_AT}|{_DOT}|[@.])\s?[\])}}>]|[{_HIDDEN}]")
_MARKS = {"marked_at": "@", "at": "@", "marked_dot": ".", "dot": ".", "plus": "+", "hidden": ""}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, end, index in KINDS) of all identifiers in plain writing, by start and kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split("."))):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _without_lookalikes(text: str) -> str:
    """The text with look-alikes, digits of other scripts and wide or styled forms as ASCII, character by character."""
    if text.isascii():
        return text
    table = {}
    for char in set(text):
        if not char.isascii():
            plain = char.translate(_LOOKALIKES)
            plain = str(unicodedata.digit(char)) if char.isdecimal() else unicodedata.normalize("NFKC", plain)
            if len(plain) == 1 and plain.isascii() and not char.isspace():
                table[ord(char)] = plain
    return text.translate(table) if table else text


def _shows_signs(text: str) -> bool:
    """Whether a lower-case text can hold spelled digits, written-out marks or hidden characters; quicker than looking for them."""
    words = text.replace(",", " ").replace("-", " ").split()
    return (any(f" {dot} " in text for dot in ("dot", "punkt", "punto", "point"))
            or any(a in _SPELLED and b in _SPELLED for a, b in zip(words, words[1:])) or _MARKED.search(text) is not None)


class Undisguised:
    """A text with its disguises undone, and where each of its characters came from."""

    def __init__(self, text: str):
        self.parts: list[str] = []
        self.places = [0]  # in the new text, where each part starts
        self.sources: list[tuple[int, int]] = []
        done = 0
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text) if len(text.lower()) != len(text) else text.lower()
        for m in _DISGUISE.finditer(lower) if _shows_signs(lower) else ():
            before = text[done:m.start()]
            if m.lastgroup not in ("digits", "plus", "hidden"):
                before = before.rstrip()
            self._add(before, done, done + len(before))
            done = m.end()
            if m["digits"]:
                for word in _SPELLED_WORD.finditer(lower, *m.span()):
                    self._add(_SPELLED[word.group()], *word.span())
            else:
                self._add(_MARKS[m.lastgroup], *m.span())
        self._add(text[done:], done, len(text))
        self.text = "".join(self.parts)

    def _add(self, part: str, start: int, end: int) -> None:
        if part:
            self.parts.append(part)
            self.places.append(self.places[-1] + len(part))
            self.sources.append((start, end))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text behind a span of the new one."""
        first, last = bisect_right(self.places, start) - 1, bisect_right(self.places, end - 1) - 1
        kept = lambda i: len(self.parts[i]) == self.sources[i][1] - self.sources[i][0]
        a, b = self.sources[first][0], self.sources[last][1]
        if kept(first):
            a += start - self.places[first]
        if kept(last):
            b = self.sources[last][0] + end - self.places[last]
        return a, b


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only show once disguises are undone and that overlap none of their kind in `plain`."""
    even = _without_lookalikes(text)
    undone = Undisguised(even)
    if undone.text == text:
        return []
    found = []
    for start, end, kind in find_plain(undone.text):
        a, b = undone.source(start, end)
        if text[a:b] != undone.text[start:end] and not any(k == kind and s < b and a < e for s, e, k in plain):
            found.append((a, b, kind))
    return found


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shape = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("disguised", pa.bool_())]))
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            plain = find_plain(text)
            both = [(*s, False) for s in plain] + [(*s, True) for s in find_disguised(text, plain)]
            rows.append([{"start": a, "end": b, "kind": KINDS[k], "disguised": d}
                         for a, b, k, d in sorted(both, key=lambda s: (s[0], s[2]))])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, shape)], [*batch.schema.names, "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text and spans of every row of `docs` (columns doc_id and text, others ignored).

    Each span has start and end (in characters, the end excluded), kind (email,
    ip, card or phone) and whether it was disguised; spans are sorted by start, then
    kind. Spans of different kinds may overlap. NULL and empty texts have none.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    spans = "array<struct<start:int,end:int,kind:string,disguised:boolean>>"
    schema = StructType([*rows.schema.fields, StructField("spans", DataType.fromDDL(spans))])
    return rows.mapInArrow(_spans, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row of `docs`, with each span of personal data replaced by its kind in brackets.

    Of overlapping spans the first one names the kind, and all that they cover is replaced.
    """
    step = lambda done, s: F.struct(
        F.when(s["start"] >= done["end"], F.concat(done["text"], F.substring("text", done["end"] + 1, s["start"] - done["end"]),
                                                   F.lit("["), F.upper(s["kind"]), F.lit("]")))
        .otherwise(done["text"]).alias("text"), F.greatest(done["end"], s["end"]).alias("end"))
    masked = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), step,
                         lambda done: F.concat(done["text"], F.substring("text", done["end"] + 1, F.length("text"))))
    return find_personal_data(docs).select("doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(masked).alias("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of what stands in plain writing, then all spans and the disguised ones' number."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"))
