"""Secret scan: keyword automaton first, anchored patterns at its hits, checksums last.

One pass of an Aho-Corasick automaton over a text finds the few places where a secret can start;
only there does a regular expression run, anchored at the hit.  Hexadecimal runs have no keyword
of their own, so they get one: in an image of the text where every hexadecimal digit is the same
byte, a long run is a fixed string.  Tokens that carry a checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import map_texts, ship_package

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
HEX_LEAST = 24

#: Keyword that starts a secret -> kind.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm",
}

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOWER = bytes(range(256)).lower()
HEX_IMAGE = bytes(ord("h") if chr(c) in "0123456789abcdef" else ord(".") for c in range(256))
HEX_RUN = b"h" * HEX_LEAST


def _automaton() -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        made.add_word(word, (len(word), kind))
    made.make_automaton()
    return made


AUTOMATON = _automaton()


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start, then kind; code points, end exclusive.

    Per kind, matches are leftmost and do not overlap; one that is too short or whose checksum
    fails still uses up its characters, as in one left-to-right scan with the pattern.
    """
    image = text.encode("ascii", "replace")  # one byte for each code point
    spans = []
    used = dict.fromkeys(KINDS, 0)
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in AUTOMATON.iter(image.translate(LOWER).decode("ascii")))
    for start, kind in hits:
        if start < used[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "github": GITHUB, "npm": NPM}[kind].match(text, start)
        if not match:
            continue
        used[kind] = match.end()
        if kind == "assign":
            holds = len(match[2]) >= 6
        elif kind == "access":
            holds = len(match[0]) >= 20
        else:
            holds = checksum_holds(match[1], match[2])
        if holds:
            spans.append((kind, start, match.end()))
    digits = image.translate(HEX_IMAGE)
    start = digits.find(HEX_RUN)
    while start >= 0:
        end = HEX.match(text, start).end()
        spans.append(("hex", start, end))
        start = digits.find(HEX_RUN, end)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _spans_of(text: str) -> tuple:
    return ([{"kind": k, "start": s, "end": e} for k, s, e in find_spans(text)],)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) for every row of ``docs``.

    A null or empty text has no spans.  Repeated rows give repeated results.
    """
    return map_texts(docs, _spans_of, "spans array<struct<kind:string,start:int,end:int>>", id_col, text_col)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, mark: str = "[SECRET]") -> tuple[str]:
    """``text`` with each secret, overlapping ones together, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in find_spans(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return ("".join([*parts, text[at:]]) if parts else text,)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced and ``n_chars``, if there, counted anew.

    All rows stay.  A null text stays null.  The other columns pass through the scan in the same
    rows, so nothing is joined.
    """
    ship_package(docs.sparkSession)
    clean = F.udf(_redact_one, "string", useArrow=True)
    made = docs.withColumn("text", clean("text"))
    return made.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else made


def _redact_one(text: str | None) -> str | None:
    return None if text is None else redact(text)[0]
