"""Secrets in documents: passwords, tokens and keys, found through a trigram index.

Every rule is a regular expression. From it follows a Boolean query over the
trigrams that any match must hold. The documents of a batch are indexed by the
trigrams that some rule asks for; each query intersects and unites their
postings, and only the documents that pass are searched with the expression. A
rule without such trigrams is searched for in every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as tokens
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm import text as texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, for ASCII letters in either case if ``any_case``.

    Matches are taken from left to right without overlaps. Then those go whose
    last group has fewer than ``shortest`` characters.
    """

    kind: str
    pattern: str
    any_case: bool = False
    shortest: int = 0

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        any_case=True,
        shortest=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Published formats of widely used services.
    Rule("private-key", r"-----BEGIN (RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web-token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url-login", r"://[^\s:/@]+:[^\s:/@]+@"),
)

MOST_STRINGS = 64  # spellings of a part of a pattern that are told apart

# A query in conjunctive form: each clause lists sets of trigrams, one of which a match holds.
Query = list[frozenset[frozenset[bytes]]]


def _spellings(item: tuple) -> set[bytes] | None:
    """All UTF-8 strings that a part of a parsed pattern matches, A-Z in lower case; None if they are too many."""
    kind, value = item
    if kind is tokens.LITERAL:
        return {chr(value).encode().lower()}
    if kind is tokens.IN and all(op in (tokens.LITERAL, tokens.RANGE) for op, _ in value):
        codes: set[int] = set()
        for op, part in value:
            codes.update([part] if op is tokens.LITERAL else range(part[0], part[1] + 1))
        return {chr(c).encode().lower() for c in codes} if len(codes) <= 8 else None
    if kind is tokens.SUBPATTERN:
        return _joined(value[-1])
    if kind is tokens.BRANCH:
        ways = [_joined(way) for way in value[1]]
        return None if None in ways else set().union(*ways)
    if kind is tokens.MAX_REPEAT and value[1] <= 4:
        once = _joined(value[2])
        out: set[bytes] = set()
        for times in range(value[0], value[1] + 1):
            part = {b""} if once is not None else None
            for _ in range(times):
                part = _products(part, once)
            if part is None:
                return None
            out |= part
        return out if len(out) <= MOST_STRINGS else None
    return None


def _products(left: set[bytes] | None, right: set[bytes] | None) -> set[bytes] | None:
    if left is None or right is None or len(left) * len(right) > MOST_STRINGS:
        return None
    return {a + b for a in left for b in right}


def _joined(parts) -> set[bytes] | None:
    out: set[bytes] | None = {b""}
    for part in parts:
        out = _products(out, _spellings(part))
    return out


def trigram_query(pattern: str) -> Query:
    """The trigrams (lower-case UTF-8) that every match of ``pattern`` holds; an empty query rules out nothing.

    Neighbouring parts with few spellings are joined into strings. A part with
    too many ends them, and the strings so far give one clause.
    """
    clauses: Query = []
    strings = {b""}

    def close() -> None:
        ways = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
        if all(ways):
            clauses.append(ways)

    def walk(parts) -> None:
        nonlocal strings
        for part in parts:
            found = _spellings(part)
            longer = _products(strings, found)
            if longer is not None:
                strings = longer
                continue
            close()
            strings = found or {b""}
            kind, value = part
            if found is None and kind is tokens.SUBPATTERN:
                walk(value[-1])
            elif found is None and kind is tokens.MAX_REPEAT and value[0] > 0:
                walk(value[2])  # one of the repeats that must be there
                close()
                strings = {b""}

    walk(parser.parse(pattern))
    close()
    return clauses


class Index:
    """Postings of one batch of texts for the trigrams that ``listed`` marks."""

    def __init__(self, listed: np.ndarray, found: list[str]) -> None:
        self.size = len(found)
        encoded = [t.encode("utf-8") for t in found]
        ends = np.cumsum([len(t) + 2 for t in encoded])  # two separators, so that no trigram spans texts
        letters = np.frombuffer(b"\0\0".join([*encoded, b""]).lower(), np.uint8).astype(np.uint32)
        codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:] if len(letters) > 2 else letters[:0]
        at = np.flatnonzero(listed[codes])
        pairs = np.unique((codes[at].astype(np.int64) << 32) | np.searchsorted(ends, at, side="right"))
        trigrams, starts = np.unique(pairs >> 32, return_index=True)
        lists = np.split(pairs & 0xFFFFFFFF, starts[1:])
        self.postings = dict(zip(trigrams.tolist(), lists))

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that may hold a match, in order."""
        rows = np.arange(self.size)
        none = rows[:0]
        for clause in query:
            either = none
            for trigrams in clause:
                lists = sorted((self.postings.get(int.from_bytes(t), none) for t in trigrams), key=len)
                both = lists[0]
                for other in lists[1:]:
                    both = np.intersect1d(both, other, assume_unique=True)
                either = np.union1d(either, both)
            rows = np.intersect1d(rows, either, assume_unique=True)
        return rows


def matches(rule: Rule, pattern: re.Pattern[str], text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every secret of one kind, in characters."""
    for match in pattern.finditer(text):
        if not rule.shortest or len(match[match.re.groups] or "") >= rule.shortest:
            yield match.span()


BATCH_BYTES = 16 << 20  # text that is indexed at once, unless a single text is longer

_SPANS = "array<struct<kind:string,start:long,end:long>>"


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id") -> DataFrame:
    """Secrets in every row of ``docs`` (an integer ``id_column`` and text).

    Returns the id and ``spans``: kind, start and end (exclusive) of each
    secret in characters, in order of start and then of the rules. Null and
    empty texts have none. Rows with null or repeated identifiers keep their own
    results; other columns are not read.
    """
    texts.prepare(docs.sparkSession)
    schema = f"`{id_column}` long, spans {_SPANS}"
    types = texts.arrow_schema(schema)
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted({t for query in queries for clause in query for way in clause for t in way})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        listed = np.zeros(1 << 24, bool)
        listed[[int.from_bytes(t) for t in wanted]] = True
        for batch in texts.by_size(batches, "text", BATCH_BYTES):
            found = [t or "" for t in batch["text"].to_pylist()]
            index = Index(listed, found)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in found]
            for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                for i in index.candidates(query).tolist():
                    spans[i] += [(start, k, end) for start, end in matches(rule, pattern, found[i])]
            named = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays(
                [batch[id_column].cast(pa.int64()), pa.array(named, types.field("spans").type)], schema=types
            )

    return docs.select(id_column, "text").mapInArrow(search, schema)
