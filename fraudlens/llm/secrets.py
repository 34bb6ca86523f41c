"""Secret scans over whole texts through a trigram inverted index.

From each rule's pattern follows a Boolean query: the runs of three bytes that
every match must hold.  Each batch of texts gets an inverted index of the
trigrams that the rules ask for; intersecting the posting lists leaves a few
candidates per rule, and only those are searched by the pattern itself.  A rule
without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fraudlens.llm.columns import whole

SPANS = "array<struct<kind:string,start:int,`end`:int>>"
#: Literal texts followed at once while a query is derived, and bytes indexed at once.
MOST_TEXTS = 64
INDEXED_BYTES = 1 << 22


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if ``group`` has ``least`` characters or more.

    Matches are leftmost and don't overlap; one that is too short is dropped,
    and the search goes on after it.  Classes and case follow ASCII.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
)

# A query holds if each of its parts does; a part holds if the text has all
# trigrams of one of the part's options.
Query = list[set[frozenset[bytes]]]


def _texts(items: Iterable) -> set[bytes] | None:
    """All texts, in lower case, that the parsed items match; None if too many."""
    found = {b""}
    for kind, value in items:
        options: set[bytes] | None = None
        if kind is op.LITERAL:
            options = {chr(value).encode().lower()}
        elif kind is op.AT:
            options = {b""}
        elif kind is op.IN and all(x is op.LITERAL for x, _ in value):
            options = {chr(x).encode().lower() for _, x in value}
        elif kind is op.SUBPATTERN:
            options = _texts(value[-1])
        elif kind is op.BRANCH:
            each = [_texts(x) for x in value[1]]
            options = None if None in each else set().union(*each)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            once = _texts(value[2])
            options = once if once is None or value[0] else once | {b""}
        if options is None or len(found) * len(options) > MOST_TEXTS:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams that a text must hold to match; an empty query asks for nothing."""
    query: Query = []

    def ask(texts: set[bytes]) -> None:
        options = {frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in texts}
        if frozenset() not in options:
            query.append({x for x in options if not any(y < x for y in options)})

    def walk(items: Iterable) -> None:
        run = {b""}
        for item in items:
            kind, value = item
            texts = _texts([item])
            if texts is not None and len(run) * len(texts) <= MOST_TEXTS:
                run = {a + b for a, b in product(run, texts)}
                continue
            ask(run)
            run = texts or {b""}
            if kind is op.SUBPATTERN:
                walk(value[-1])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                walk(value[2])
        ask(run)

    walk(_parser.parse(pattern, re.ASCII))
    return query


def build_postings(texts: Sequence[str], trigrams: Iterable[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram, the sorted numbers of the texts that hold it in any ASCII case."""
    trigrams = sorted(trigrams)
    numbers = np.zeros(1 << 24, np.uint16)
    for n, trigram in enumerate(trigrams, 1):
        numbers[int.from_bytes(trigram, "big")] = n
    # No text holds these two bytes, so no trigram reaches from one to the next.
    encoded = [x.encode() for x in texts]
    starts = np.cumsum([0] + [len(x) + 2 for x in encoded])
    data = np.frombuffer(b"\xff\xff".join(encoded).lower(), np.uint8)
    where, which = [], []
    for at in range(0, max(0, len(data) - 2), INDEXED_BYTES):
        part = data[at : at + INDEXED_BYTES + 2].astype(np.int32)
        found = numbers[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
        hits = np.flatnonzero(found)
        where.append(np.searchsorted(starts, hits + at, "right") - 1)
        which.append(found[hits])
    rows = np.concatenate([np.empty(0, np.int64), *where])
    kinds = np.concatenate([np.empty(0, np.uint16), *which])
    return {x: np.unique(rows[kinds == n]) for n, x in enumerate(trigrams, 1)}


def matching(query: Query, postings: dict[bytes, np.ndarray], size: int) -> np.ndarray:
    """The numbers of the texts, out of ``size``, for which the query holds."""
    rows = np.arange(size)
    for options in query:
        either = np.empty(0, np.int64)
        for trigrams in options:
            each = sorted((postings[x] for x in trigrams), key=len)
            for more in each[1:]:
                each[0] = np.intersect1d(each[0], more, assume_unique=True)
            either = np.union1d(either, each[0])
        rows = np.intersect1d(rows, either, assume_unique=True)
    return rows


def scan(texts: Sequence[str], rules: Sequence[Rule] = RULES) -> list[list[tuple[str, int, int]]]:
    """Each text's secrets as (kind, start, end) in code points, by start, then rule."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = build_postings(texts, {x for q in queries for part in q for o in part for x in o})
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, (rule, query) in enumerate(zip(rules, queries)):
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in matching(query, postings, len(texts)).tolist():
            found[row] += [
                (m.start(), order, m.end())
                for m in pattern.finditer(texts[row])
                if len(m[rule.group]) >= rule.least
            ]
    return [[(rules[n].kind, start, end) for start, n, end in sorted(x)] for x in found]


def secret_spans(column: str = "text", rules: Sequence[Rule] = RULES) -> Column:
    """Kind, start and end of every secret in a text, in code points, end exclusive."""
    kind = DataType.fromDDL(SPANS)
    arrow = to_arrow_type(kind)

    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end")
        found = scan(texts.to_pylist(), rules)
        return pa.array([[dict(zip(names, x)) for x in each] for each in found], arrow)

    return F.arrow_udf(spans, kind).asNondeterministic()(whole(column))


def redacted(column: str = "text", mark: str = "[SECRET]", rules: Sequence[Rule] = RULES) -> Column:
    """The text with each secret replaced by a mark; overlapping ones share a mark."""

    def redact(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        for row, spans in enumerate(scan(values, rules)):
            parts, at = [], 0
            for _, start, end in spans:
                if start >= at:
                    parts += [values[row][at:start], mark]
                at = max(at, end)
            if spans:
                values[row] = "".join([*parts, values[row][at:]])
        return pa.array(values, pa.string())

    return F.arrow_udf(redact, "string").asNondeterministic()(whole(column))
