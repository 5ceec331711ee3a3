"""Secrets in texts: keyword prefilter, anchored patterns near hits, checksums of the tokens that carry one."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "github", "npm"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Tokens of code and package hosts: a prefix, 30 random characters and their CRC-32 in six base-62 digits.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Lower-case keyword -> the kind whose pattern is tried where the keyword starts.
KEYWORDS = ({w: "assign" for w in ("password", "passwd", "secret", "token", "apikey", "api_key")}
            | {"akia": "access", "npm_": "npm"} | {f"gh{c}_": "github" for c in "pousr"})


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, digits: str) -> bool:
    """Whether `digits` are the CRC-32 of `body` in base 62, padded with zeros."""
    value, found = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        found = _BASE62[digit] + found
    return found == digits


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, leftmost and non-overlapping within each kind.

    A match that is too short or fails its checksum is dropped, and the search of
    its kind goes on behind it.
    """
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only: keeps positions
    behind = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (length, kind) in automaton.iter(lower):
        start = last - length + 1
        if start < behind[kind]:
            continue
        if kind == "assign":
            match = _ASSIGN.match(text, start)
            good = match and len(match[2]) >= 8
        elif kind == "access":
            match = _ACCESS.match(text, start)
            good = match and len(match[0]) >= 16
        else:
            match = _CHECKED.match(text, start)
            good = match and checksum_holds(match[1], match[2])
        if match:
            behind[kind] = match.end()
            if good:
                spans.append((kind, start, match.end()))
    spans += [("hex", *match.span()) for match in _HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of `docs`; null and empty texts have no spans.

    Repeated rows are searched each for itself.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py() or "", automaton)]
                     for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        of_batches, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def spans_text(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans, of the given kinds only if any are given, as comma-joined kind:start:end."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
