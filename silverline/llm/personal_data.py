"""Finds personal data, also where it is disguised, at its place in the source text.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand.
Then small transducers rewrite look-alike letters, spelled digits and disguised
"at" and "dot" signs, and keep for every rewritten character where it came from. What
is found in the rewritten text is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O", "Ρ": "P", "Τ": "T",
}
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}

_FOREIGN = re.compile("[" + "".join(LOOK_ALIKES) + "‐-―․①-⑳！-～\U0001d400-\U0001d7ff]")
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(
    rf"(?<![a-z0-9])(?:plus[\s,.-]++)?(?:(?:{_DIGIT}|[0-9]++)[\s,.-]++){{4,}}(?:{_DIGIT}|[0-9]++)(?![a-z])", re.I)
_DIGIT_WORD = re.compile(rf"(?<![a-z])(?:plus(?=[\s,.-]++(?:{_DIGIT}|[0-9]))|{_DIGIT})(?![a-z])", re.I)

_BRACKETED = re.compile(r"[\[({<]\s*+(at|dot)\s*+[\])}>]", re.I)
_WORD_SIGN = re.compile(r"(?<=[a-z0-9])\s++(at|dot)(?=\s)", re.I)
_SPACES = re.compile(r"\s*+")
_HOST_PART = re.compile(r"[a-z0-9-]++", re.I)
#: Ends of host names that plain words "at" and "dot" are believed with.
_TOP = re.compile(r"(?:com|org|net|edu|gov|info|io|co|uk|eu|us|de|fr|es)\b", re.I)
#: With a plain "at", a host may end in any two letters, such as a country's.
_TWO_LETTERS = re.compile(r"[a-z]{2}(?![a-z0-9-])", re.I)
#: Words before "dot" that speak of a dot, not of a host.
_NO_HOST = re.compile(r"(?:an?|the|this|that|each|every|any|one|no|my|your|his|her|its|our|their|which|what|some|another)\s", re.I)
_BRACKETED_DOT = re.compile(r"\s*+[\[({<]\s*+dot\b", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        n = int(c) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of undisguised identifiers, end exclusive, in code points."""
    found = [(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), "card"))
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Rewritten:
    """A text after some replacements, which can tell the source place of each character."""

    def __init__(self, text: str):
        self.text = text
        self.starts, self.sources, self.whole = [0], [(0, len(text))], [False]

    def replace(self, spans: list[tuple[int, int, str]]) -> "Rewritten":
        """Replace ascending, disjoint ranges of the current text."""
        new, out, at, size = Rewritten(""), [], 0, 0
        new.starts, new.sources, new.whole = [], [], []

        def add(piece: str, source: tuple[int, int], whole: bool) -> None:
            nonlocal size
            if piece:
                new.starts.append(size), new.sources.append(source), new.whole.append(whole), out.append(piece)
                size += len(piece)

        def copy(low: int, high: int) -> None:
            k = bisect_right(self.starts, low) - 1
            while low < high:
                upto = min(high, self.starts[k + 1] if k + 1 < len(self.starts) else len(self.text))
                a, b = self.sources[k]
                add(self.text[low:upto], (a, b) if self.whole[k] else (a + low - self.starts[k], b), self.whole[k])
                low, k = upto, k + 1

        for low, high, by in spans:
            copy(at, low)
            add(by, self.source(low, high), True)
            at = high
        copy(at, len(self.text))
        new.text = "".join(out)
        return new

    def source(self, low: int, high: int) -> tuple[int, int]:
        """Range of the source text that the range [low, high) came from."""
        k, m = bisect_right(self.starts, low) - 1, bisect_right(self.starts, high - 1) - 1
        start = self.sources[k][0] + (0 if self.whole[k] else low - self.starts[k])
        end = self.sources[m][1] if self.whole[m] else self.sources[m][0] + high - self.starts[m]
        return start, end


def _plain_letter(c: str) -> str:
    return LOOK_ALIKES.get(c) or ("-" if "‐" <= c <= "―" else unicodedata.normalize("NFKC", c))


def _joints(run: re.Match) -> Iterator[tuple[int, int, str]]:
    """Separators in a run of spelled digits that a plain number would not have, each to become one space."""
    for m in re.finditer(r"(?<=[a-z0-9])[\s,.-]+(?=[a-z0-9])", run[0], re.I):
        if m[0] != " " and not (m[0] in ".-" and run[0][m.start() - 1].isdigit() and run[0][m.end()].isdigit()):
            yield run.start() + m.start(), run.start() + m.end(), " "


def _word_signs(text: str) -> Iterator[tuple[int, int, str]]:
    """Plain words "at" and "dot" that stand in an address, or a "dot" between numbers.

    Each one is judged from what follows it, so they are gone through from the last to the first.
    """
    signs = [(m.start(), _SPACES.match(text, m.end()).end(), m[1].lower()) for m in _WORD_SIGN.finditer(text)]
    believed = set()
    #: where the sign after this one starts, whether its host ends well, and its last "dot" before two letters
    next_start, ends_well, last_short = -1, False, None
    for k in range(len(signs) - 1, -1, -1):
        start, end, word = signs[k]
        part = _HOST_PART.match(text, end)
        joined = part is not None and part.end() == next_start
        ends_well, last_short = joined and ends_well, last_short if joined else None
        if word == "at":
            if ends_well or part and _BRACKETED_DOT.match(text, part.end()):
                believed.add(k)
            if last_short is not None and not _NO_HOST.match(text, end):
                believed.update(range(k, last_short + 1))
            next_start = -1
            continue
        ends_well = ends_well or _TOP.match(text, end) is not None
        if last_short is None and _TWO_LETTERS.match(text, end):
            last_short = k
        if ends_well or text[start - 1].isdecimal() and text[end:end + 1].isdecimal():
            believed.add(k)
        next_start = start
    for k in sorted(believed):
        yield signs[k]


def _signs(text: str) -> list[tuple[int, int, str]]:
    """Disguised "at" and "dot" signs, with the spaces around them and what they stand for."""
    found = list(_word_signs(text))
    for m in _BRACKETED.finditer(text):
        start = m.start()
        while start and text[start - 1].isspace():
            start -= 1
        found.append((start, _SPACES.match(text, m.end()).end(), m[1].lower()))
    apart, at = [], 0
    for start, end, word in sorted(found):
        if start >= at:
            apart.append((start, end, "@" if word == "at" else "."))
            at = end
    return apart


def rewritings(text: str) -> Iterator[Rewritten]:
    """The text with its disguises undone; if spelled digits have commas or the like between them, first without those."""
    new = Rewritten(text)
    if not text.isascii():
        found = [(m.start(), m.end(), _plain_letter(m[0])) for m in _FOREIGN.finditer(text)]
        new = new.replace(found) if found else new
    digits, joints = [], []
    for run in _SPELLED.finditer(new.text):
        words = [(run.start() + m.start(), run.start() + m.end(), DIGIT_WORDS.get(m[0].lower(), "+"))
                 for m in _DIGIT_WORD.finditer(run[0])]
        digits += words
        joints += _joints(run) if words else []
    for spans in ([sorted(digits + joints)] if joints else []) + [digits]:
        plain = new.replace(spans) if spans else new
        if spans:
            gaps = [(m.start(), m.end(), "") for m in re.finditer(r"(?<=\+)[\s,.-]+(?=[0-9])", plain.text)]
            plain = plain.replace(gaps) if gaps else plain
        signs = _signs(plain.text)
        plain = plain.replace(signs) if signs else plain
        if len(plain.starts) > 1 or any(plain.whole):
            yield plain


def find_spans(text: str) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, disguised) in order; a disguised one may reach beyond a plain one, never lie inside it."""
    found = [(*s, False) for s in plain_spans(text)]
    layers = [_by_kind(found)]
    for new in rewritings(text):
        spans = [(*new.source(low, high), kind, True) for low, high, kind in plain_spans(new.text)]
        spans = [s for s in spans if not any(_covered(layer[s[2]], s[0], s[1]) for layer in layers)]
        found += spans
        layers.append(_by_kind(spans))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _by_kind(spans: list[tuple[int, int, str, bool]]) -> dict[str, list[tuple[int, int]]]:
    return {kind: [s[:2] for s in spans if s[2] == kind] for kind in KINDS}


def _covered(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of these ascending, disjoint spans holds all of [start, end)."""
    k = bisect_right(spans, start, key=lambda s: s[0]) - 1
    return k >= 0 and end <= spans[k][1]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and spans, an array of (kind, start, end, disguised) in text order.

    Places count code points, the end is exclusive. NULL and empty texts have no spans.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def find(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                spans = [[{"kind": k, "start": a, "end": b, "disguised": d} for a, b, k, d in find_spans(t or "")]
                         for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(item))], names=["id", "spans"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        find, f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    ).withColumnRenamed("id", id_col)
