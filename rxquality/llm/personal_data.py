"""Personal data in texts, plain or disguised, with places in the original text.

Plain identifiers are found first.  Then small transducers undo disguises (look-alike characters,
spelled digits, "(at)" and "dot"), noting where each character came from; what the same detectors
find in the rewritten text is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, in time linear in the text: everything before an at sign that may stand
    in a local part belongs to it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_plain(text: str) -> dict[str, list[Span]]:
    """Identifiers as they stand, leftmost and without overlap within a kind."""
    found: dict[str, list[Span]] = {"email": list(_emails(text))}
    found["ip"] = [m.span() for m in _IP.finditer(text)
                   if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found["card"] = [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 13
                     and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# ---------------------------------------------------------------- disguises

# Letters of other scripts that look like Latin ones.
_ALIKE = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧαοινı", "ABEKMHOPCTXaeopcyxijsdhABEZHIKMNOPTYXaoivi"))
_DASHES = "\u2010\u2011\u2012\u2013\u2014\u2212"
_SPACES = "\u00a0\u2002\u2003\u2007\u2009\u202f\u3000"


@lru_cache(maxsize=4096)
def _plain_char(c: str) -> str:
    """The ASCII character that ``c`` stands for, or ``c`` itself."""
    if c in _ALIKE:
        return _ALIKE[c]
    if c in _DASHES:
        return "-"
    if c in _SPACES:
        return " "
    if c.isdecimal():
        return str(unicodedata.decimal(c))
    wide = unicodedata.normalize("NFKC", c)
    return wide if len(wide) == 1 and wide.isascii() else c


# Characters beyond the Latin blocks, no-break spaces and the dotless i may be look-alikes.
_FOREIGN = re.compile("[\u00a0\u00ad\u0131\u0250-\U0010ffff]")
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")
_NUMBERS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_NUMBER = "|".join(_NUMBERS)
# Spelled digits in a row; separators between them stay out of the number.
_SPELLED = re.compile(rf"\b(?:{_NUMBER})(?:[ ,.()-]{{1,3}}(?:{_NUMBER}))*\b", re.I)
_WORDS = re.compile(rf"{_NUMBER}", re.I)
# What makes a few spelled digits part of a longer number.
_NUMBER_BEFORE, _NUMBER_AFTER = re.compile(r"[0-9+][ ,.()-]{0,3}\Z"), re.compile(r"[ ,.()-]{1,3}[0-9]")
_MARKED_AT, _MARKED_DOT = (rf"[\[({{<]\s?(?:{sign})\s?[\])}}>]" for sign in ("at|@", r"dot|\."))
_AT = rf"\s{{0,3}}(?:{_MARKED_AT}|\bat\b)\s{{0,3}}"
_DOT = rf"\s{{0,3}}(?:{_MARKED_DOT}|\bdot\b)\s{{0,3}}"
_MARKED = re.compile(rf"{_MARKED_AT}|{_MARKED_DOT}", re.I)
_LABEL = r"[A-Za-z0-9-]{1,63}"
# An address needs a disguised at sign or dot, and a dot after its at sign.
_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]{{1,64}}(?:(?:\.|{_DOT})[A-Za-z0-9_%+-]{{1,64}}){{0,4}}?(?:@|{_AT})"
    rf"{_LABEL}(?:(?:\.|{_DOT}){_LABEL}){{1,5}}", re.I)
_AT_ONLY, _DOT_ONLY = re.compile(_AT, re.I), re.compile(_DOT, re.I)
_PART = rf"(?:[0-9]{{1,3}}|\b(?:{_NUMBER})(?:[ ,-]{{1,2}}(?:{_NUMBER})){{0,2}}\b)"
_IP_DOTS = re.compile(rf"(?<![0-9]){_PART}(?:(?:\.|{_DOT}){_PART}){{3}}(?![0-9])", re.I)
_IP_PART = re.compile(_PART, re.I)


def _digit_edits(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """Edits that turn the spelled digits of one number into figures, without what separates them."""
    words = list(_WORDS.finditer(text, start, end))
    ends = [w.start() for w in words[1:]] + [end]
    return [(w.start(), to, _NUMBERS[w[0].lower()]) for w, to in zip(words, ends)]


def _edits(text: str) -> list[tuple[int, int, str]]:
    """Places (start, end, new text) where a disguise of several characters is undone."""
    lower, edits = text.lower(), []
    hidden = "dot" in lower or _MARKED.search(text)
    if hidden:
        for m in _ADDRESS.finditer(text):
            marks = [(x.start(), x.end(), ".") for x in _DOT_ONLY.finditer(text, m.start(), m.end())]
            ats = [(x.start(), x.end(), "@") for x in _AT_ONLY.finditer(text, m.start(), m.end())]
            # A bare word "at" is a disguise only together with a spelled dot.
            if marks or any(not text[a:b].strip().isalpha() for a, b, _ in ats):
                edits += marks + ats
    spelled = [m.span() for m in _SPELLED.finditer(text)] if any(w in lower for w in _NUMBERS) else []
    ips = []
    if hidden or any("." in text[max(0, a - 1):b + 1] for a, b in spelled):
        ips = [m.span() for m in _IP_DOTS.finditer(text)]
    for start, end in ips:
        for x in _DOT_ONLY.finditer(text, start, end):
            edits.append((x.start(), x.end(), "."))
        for x in _IP_PART.finditer(text, start, end):
            edits += _digit_edits(text, *x.span())
    for start, end in spelled:
        long = len(_WORDS.findall(text, start, end)) >= 4
        if ((long or _NUMBER_BEFORE.search(text, max(0, start - 4), start) or _NUMBER_AFTER.match(text, end))
                and not any(start < b and a < end for a, b in ips)):
            edits += _digit_edits(text, start, end)
    edits.sort()
    return [e for i, e in enumerate(edits) if i == 0 or e[0] >= edits[i - 1][1]]


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that appear once disguises are undone, except those that lie wholly within a plain
    one of their kind."""
    changed = []
    if not text.isascii() and _FOREIGN.search(text):
        new = "".join(c if c < " " else _plain_char(c) for c in text)
        changed = [i for i, (a, b) in enumerate(zip(text, new)) if a != b]
    else:
        new = text
    edits = _edits(new)
    if not text.isascii():
        # Invisible characters go, except where another edit covers them.
        ends = [b for _, b, _ in edits]
        unseen = [(*m.span(), "") for m in _INVISIBLE.finditer(new)]
        edits = sorted(edits + [u for u in unseen if (k := bisect_right(ends, u[0])) == len(edits) or u[1] <= edits[k][0]])
    if not changed and not edits:
        return {}
    # Parts of the rewritten text: where each starts there and in the source, and whether it is an edit.
    parts, here, there, out = [], 0, 0, []
    for start, end, with_ in edits:
        parts += [(here, there, False), (here + start - there, start, True)]
        out += [new[there:start], with_]
        here, there = here + start - there + len(with_), end
        changed.append(start)
    parts.append((here, there, False))
    out.append(new[there:])
    changed.sort()
    starts, ends = [p[0] for p in parts], [e[1] for e in edits]

    def source(at: int, last: bool) -> int:
        k = bisect_right(starts, at) - 1
        begin, origin, edit = parts[k]
        if edit:
            return ends[k // 2] if last else origin
        return origin + at - begin + last

    found = {}
    for kind, spans in find_plain("".join(out)).items():
        begins = [c for c, _ in plain[kind]]
        back = ((source(a, False), source(b - 1, True)) for a, b in spans)
        found[kind] = [(a, b) for a, b in back
                       if bisect_right(changed, b - 1) > bisect_right(changed, a - 1)
                       and not ((k := bisect_right(begins, a)) and b <= plain[kind][k - 1][1])]
    return found


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text).

    ``spans`` lists kind, start, end and whether it was disguised; places count code points of the
    original text, the end is exclusive.  They stand in order of kind (email, ip, card, phone),
    then start.  A disguised identifier may hold a plain one, where only a part of it was disguised.
    A null or empty text has none.  Other columns are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                plain = find_plain(text)
                hidden = find_disguised(text, plain)
                rows.append([{"kind": k, "start": a, "end": b, "disguised": d} for k in KINDS for a, b, d in sorted(
                    [(*s, False) for s in plain[k]] + [(*s, True) for s in hidden.get(k, ())])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(search, "doc_id long, spans array<struct<kind: string, start: long, end: long, "
                                "disguised: boolean>>"))
