"""Personal data in texts, plain or disguised, by its place in the original text.

E-mail addresses, IP addresses, payment cards and phone numbers are first found
as written. Then a chain of transducers rewrites disguises (look-alike letters,
invisible characters, spelled-out digits, "at" and "dot" in words or brackets)
and the same patterns run over the rewritten text. Every rewrite remembers
which source characters it stands for, so what is found there is reported, and
redacted, by its offsets in the source. Offsets count code points.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Digits are taken whole (possessive, and not from inside a run), so a long run of digits is read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_GROUP = re.compile("[0-9]+")

# Letters of other scripts that look like Latin ones, in the order of the Latin letters below them.
LOOKALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТХУасеіјорѕхуԁһ" + "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν",
    "ABESIJKMHOPCTXYaceijopsxydh" + "ABEZHIKMNOPTYXopv",
)
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

# Words that stand before a plain "at" in prose, so no mailbox is meant.
NO_MAILBOXES = frozenset(
    "am and are arrive arrived available based be been bought buy called find found get go hosted is it listed live located look looked looking looks me meet met more now online or order out page posted published read register registered see shop sign site sold start stay store this up us visit was website were work worked working you".split()
)

_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"(?:\bplus[ -]+)?\b{_WORD}(?:[ .-]+(?:{_WORD}\b|[0-9]+)){{2,}}", re.I)
_SPELLED_PART = re.compile(rf"plus[ -]+|{_WORD}|[ .-]+", re.I)
# White space is taken whole and from its beginning, so a long run of it is read once.
_AT = re.compile(r"(?<!\s)\s*+[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*+|(?<=[A-Za-z0-9])\s++at\s+(?=[A-Za-z0-9-]+(?:\s+dot\s|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]))", re.I)
_DOT = re.compile(r"(?<!\s)\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*+|(?<=[A-Za-z0-9])\s++dot\s+(?=[A-Za-z0-9])", re.I)
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+")
# Characters that Unicode itself maps to ASCII (full-width, mathematical, circled), and digits of other scripts.
_COMPATIBLE = re.compile("[\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u2070-\u209c\u2460-\u24ff\uff01-\uff5e\U0001d400-\U0001d7ff]")
_FOREIGN = re.compile("[\u00ad\u0370-\u06ff\u0966-\u096f\u2000-\u24ff\ufeff-\uffef\U0001d400-\U0001d7ff]")
_SIGNS = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]|\sdot\s|(?:zero|one|two|three|four|five|six|seven|eight|nine)[ .-]+(?:oh|zero|one|two|three|four|five|six|seven|eight|nine|[0-9])")


class Span(NamedTuple):
    start: int
    order: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each at sign is tried once, with all of the local part before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """What stands in the text as written; kinds may overlap one another."""
    found = [Span(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 12 <= m.end() - m.start() and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


class Rewritten:
    """A text with some slices replaced, which knows the source offsets of its characters."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]) -> None:
        self.at, self.source, self.long = [0], [0], [0]  # where pieces begin in the new text and in the source; source length of replaced ones
        parts, done, length = [], 0, 0
        for start, end, new in sorted(edits):
            if start < done:
                continue
            parts += [source[done:start], new]
            length += start - done
            self._piece(length, start, end - start)
            length += len(new)
            self._piece(length, end, 0)
            done = end
        self.text = "".join([*parts, source[done:]])

    def _piece(self, at: int, source: int, long: int) -> None:
        self.at.append(at)
        self.source.append(source)
        self.long.append(long)

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source slice that a slice of the new text stands for."""
        a, b = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        first = self.source[a] if self.long[a] else self.source[a] + start - self.at[a]
        last = self.source[b] + (self.long[b] or end - self.at[b])
        return first, last


def _crowded(text: str) -> list[tuple[int, int, str]]:
    """Line breaks to put between numbers that stand so close that they read as one too long."""
    out = []
    for m in _PHONE.finditer(text):
        if sum(map(str.isdigit, m[0])) > 15:
            digits, end = 0, 0
            for group in _GROUP.finditer(m[0]):
                digits += len(group[0])
                if digits > 15:
                    break
                end = group.end() if digits >= 9 else 0
            out += [(m.start() + end, m.start() + end, "\n")] if end else []
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 13 and (" " in m[0] or "-" in m[0]):
            for group in _GROUP.finditer(m[0]):
                if 13 <= len(group[0]) <= 19 and _luhn(group[0]):
                    out += [(m.start() + k, m.start() + k, "\n") for k in group.span()]
    return out


def _undisguise(text: str) -> Rewritten | None:
    """The text with its disguises rewritten, or None if it has none."""
    foreign = not text.isascii() and _FOREIGN.search(text)
    breaks = _crowded(text) if _DIGIT.search(text) else []
    if not foreign and not breaks and not _SIGNS.search(text if text.islower() else text.lower()):
        return None
    edits = breaks
    if foreign:
        edits += [(m.start(), m.end(), "") for m in _INVISIBLE.finditer(text)]
        edits += [(m.start(), m.end(), new) for m in _COMPATIBLE.finditer(text) if (new := _compatible(m[0])).isascii()]
        text = text.translate(LOOKALIKES)  # one for one: offsets stay
    edits += [(m.start(), m.end(), "@") for m in _AT.finditer(text) if m[0].strip().lower() != "at" or _word_before(text, m.start()) not in NO_MAILBOXES]
    edits += [(m.start(), m.end(), ".") for m in _DOT.finditer(text)]
    for run in _SPELLED.finditer(text):
        for m in _SPELLED_PART.finditer(text, run.start(), run.end()):
            word = m[0].lower()
            edits.append((m.start(), m.end(), DIGIT_WORDS.get(word, "+" if word.startswith("plus") else "")))
    return Rewritten(text, edits)


def _word_before(text: str, end: int) -> str:
    """The last characters before a place up to white space, in lower case; 12 at most, more than any of NO_MAILBOXES has."""
    return text[max(end - 12, 0) : end].split()[-1].lower()


def _compatible(char: str) -> str:
    digit = unicodedata.digit(char, None)
    return unicodedata.normalize("NFKC", char) if digit is None else str(digit)


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and those that only the rewritten text shows, wholly or in full length; null texts have neither."""
    text = text or ""
    plain = plain_spans(text)
    new = _undisguise(text)
    added: list[Span] = []
    if new:
        for s in plain_spans(new.text):
            start, end = new.back(s.start, s.end)
            if not any(p.start <= start and end <= p.end for p in plain if p.order in (s.order, 3)):
                added.append(Span(start, s.order, end))
    return plain, sorted(added)


def redact(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind in capitals and brackets."""
    parts, done = [], 0
    for s in sorted(sum(find_spans(text), [])):
        if s.start >= done:
            parts += [text[done : s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def personal_data(text: Column) -> Column:
    """Spans of a text: arrays `plain` and `disguised` of (kind, start, end), in order of start."""
    kind = "array<struct<kind string, start int, end int>>"

    def run(texts: pa.Array) -> pa.Array:
        found = [find_spans(t) for t in texts.to_pylist()]
        rows = [{name: [{"kind": s.kind, "start": s.start, "end": s.end} for s in spans] for name, spans in zip(("plain", "disguised"), f, strict=True)} for f in found]
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("plain", span), ("disguised", span)]))

    return F.arrow_udf(run, f"plain {kind}, disguised {kind}")(text)


def redacted(text: Column) -> Column:
    """The text without personal data; null stays null."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(text)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many plain identifiers of each kind, a digest of their places, and all places.

    Places read kind:start:end, in order of start, joined by commas; the digest
    covers the plain ones, `spans` adds those found behind disguises.
    """
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("f")).select("doc_id", "f.plain", "f.disguised")
    order = F.array(*map(F.lit, KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(places(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        places(F.concat("plain", "disguised")).alias("spans"),
        F.size("disguised").cast("long").alias("n_disguised"),
    )
