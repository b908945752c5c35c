"""Secrets in text: fixed patterns, and literals assigned to names that sound secret.

The lexer reads assignments as source code and configuration files write them
(``name = "value"``, ``"name": "value"``, ``name: value``, ``name => value``,
``name: type = "value"``),
follows a name that is set from an earlier one back to its literal, and scores
each literal by the name it ends up in and by how random it looks. Quoted
pieces joined by an operator are one literal. Addresses and values that read
as words count for less than random ones.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "literal")
SPANS_TYPE = T.ArrayType(T.StructType().add("start", T.LongType()).add("kind", T.StringType()).add("end", T.LongType()))
MASK = "<secret>"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"=>|:=|(?<![=!<>:])[:=](?![=:/])")
_NAME = re.compile(r"""([A-Za-z_][A-Za-z0-9_.-]*)["']?\]?[ \t]*$""", re.ASCII)
_VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;#<>(){}\[\]]+))""")
_JOINED = re.compile(r"""[ \t]*+(?:\+|\.{1,2})[ \t]*+(?:\n[ \t]*+)?(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)')""")
# What may stand between the colon and the equals sign of a typed assignment.
_TYPE_NAME = r"""[A-Za-z_][A-Za-z0-9_.:]{0,80}+(?:\[[^=\n"']{0,80}\]|<[^=\n"']{0,80}>)?(?:\[\]){0,4}[?!]?"""
_TYPE = re.compile(
    rf"""[ \t]*["']?(?:&(?:'[a-z_]+[ ]+)?)?(?P<type>{_TYPE_NAME}(?:[ ]*\|[ ]*{_TYPE_NAME}){{0,8}})["']?(?P<space>[ \t]*)=(?![=>~])""", re.ASCII
)
_TEXT_TYPES = {"str", "string", "bytes", "any", "object"}
_NAME_REACH = 80
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How much each part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "key": 0.7, "auth": 0.7, "bearer": 0.7, "private": 0.5, "access": 0.4, "signature": 0.4,
}
# Parts that name something about a secret, not the secret.
HARMLESS = {"public", "path", "file", "name", "url", "type", "length", "count", "id", "hint", "policy", "expiry", "header"}
# Parts that make a key one to look something up by.
LOOKUPS = {"cache", "sort", "primary", "foreign", "partition", "group", "row", "index", "map", "dict", "order", "unique", "lookup", "object"}
_PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|changeme|example.*|your[_-].*|none|null|true|false|undefined|todo|\$.*|%.*%)$")
_ADDRESS = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*+://[^@]*$")  # one that names no user
# Words of one case, years and versions, such as user-profile-2024-v2.
_WORDED = re.compile(r"(?:(?:[A-Z]?[a-z]{2,12}|[A-Z]{2,12}|[a-z]|[0-9]{1,4}|v[0-9]{1,3})(?:[-_./:]|$))+")
_WORDED_SHARE = 0.65
LEAST_SCORE = 0.6


def name_score(name: str) -> float:
    """From 0 to 1, how surely a variable or setting of this name holds a secret."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    if HARMLESS.intersection(parts):
        return 0.0
    telling = set(parts) - {"key"} if LOOKUPS.intersection(parts) else set(parts)
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in telling))


def literal_score(value: str) -> float:
    """From 0 to 1, how much a literal looks like a key rather than a word or a placeholder."""
    if len(value) < 6 or _PLACEHOLDER.match(value) or _ADDRESS.match(value) or any(c.isspace() for c in value):
        return 0.0
    bits = sum(-n * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = any(c.isdigit() for c in value) or any(not c.isalnum() for c in value)
    score = min(1.0, bits / 30) if mixed else min(1.0, bits / 80)
    return score * _WORDED_SHARE if mixed and _WORDED.fullmatch(value) else score


def _typed(text: str, colon: int) -> int | None:
    """Where the value of a typed assignment starts, given the end of its colon; None if no type follows.

    In ``env: db_pwd=value`` a second name follows, not a type: it is written
    close to the equals sign or sounds secret, and doesn't look like a class.
    """
    found = _TYPE.match(text, colon)
    if found is None:
        return None
    kind = found["type"]
    is_name = re.fullmatch(r"[a-z_][A-Za-z0-9_.]*|[A-Z0-9_]+", kind) and kind.lower() not in _TEXT_TYPES
    return None if is_name and (not found["space"] or name_score(kind) > 0) else found.end()


def _literal(text: str, value: re.Match[str]) -> tuple[int, int, str]:
    """Start, end and content of a literal; of quoted pieces that are joined, from the first to the last."""
    start, end = value.span(value.lastindex)
    pieces, after = [value[value.lastindex]], value.end()
    while value.lastindex != 3 and (more := _JOINED.match(text, after)):
        pieces.append(more[more.lastindex])
        end, after = more.end(more.lastindex), more.end()
    return start, end, "".join(pieces)


def assigned_literals(text: str) -> list[tuple[str, int, int, str]]:
    """Every (name, start, end, content) of a literal that a name is given, directly or through an earlier name."""
    found, known, done = [], {}, 0
    for operator in _OPERATOR.finditer(text):
        if operator.start() < done:
            continue
        name = _NAME.search(text[max(0, operator.start() - _NAME_REACH) : operator.start()])
        typed = _typed(text, operator.end()) if name and operator[0] == ":" else None
        done = typed or operator.end()
        value = _VALUE.match(text, done)
        if name is None or value is None:
            continue
        literal = known.get(value[3]) or _literal(text, value)
        known[name[1]] = literal
        found.append((name[1], *literal))
    return found


def find_spans(text: str | None) -> list[tuple[int, str, int]]:
    """All (start, kind, end) in code points, by start and then kind; a literal inside another span is left out."""
    if not text:
        return []
    spans = []
    assigns = "=" in text or ":" in text
    if assigns:
        spans += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    if assigns:
        fixed = sorted(spans)
        starts, reach = [a for a, _, _ in fixed], [0, *accumulate((b for _, _, b in fixed), max)]
        for name, start, end, content in dict.fromkeys(assigned_literals(text)):
            covered = end <= reach[bisect_right(starts, start)]
            if not covered and name_score(name) * literal_score(content) >= LEAST_SCORE:
                spans.append((start, "literal", end))
    return sorted(set(spans), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


@F.arrow_udf(SPANS_TYPE)
def secret_spans(text: pa.Array) -> pa.Array:
    """Secrets of every text as structs of start, kind and end (code points, end exclusive); none for null."""
    spans = [[{"start": a, "kind": kind, "end": b} for a, kind, b in find_spans(t)] for t in text.to_pylist()]
    return pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])))


@F.arrow_udf(T.StringType())
def masked_text(text: pa.Array) -> pa.Array:
    """Every text with its secrets replaced by a mark; overlapping spans share one. Null stays null."""
    return pa.array([_masked(t) for t in text.to_pylist()], pa.string())


def _masked(text: str | None) -> str | None:
    spans = find_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]
