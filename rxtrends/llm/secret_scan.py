"""Secrets in texts: trigram postings choose the texts that each rule's pattern is tried on."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
from pyspark.sql import DataFrame

from rxtrends.llm.texts import as_bytes, map_rows, texts_of

#: A trigram query in disjunctive form: a text qualifies if it has all trigrams of one of
#: the sets. An empty set means that every text qualifies.
Query = frozenset[frozenset[str]]
EVERY: Query = frozenset([frozenset()])
#: Larger sets of literal strings are cut down to what any text may hold.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the match, or group ``group`` of it, must be."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
#: Further kinds, found besides the basic ones.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


def _all(a: Query, b: Query) -> Query:
    both = frozenset(x | y for x, y in product(a, b))
    return frozenset(x for x in both if not any(y < x for y in both))


def _trigrams(strings: Iterable[str]) -> Query:
    """Texts that hold one of ``strings`` (lower case)."""
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return frozenset(x for x in sets if not any(y < x for y in sets))


def trigram_query(pattern: str) -> Query:
    """Lower-case trigrams that every match of a regular expression must hold.

    Walks the parsed expression, extending the literal strings that the last
    elements can spell; whatever may match many characters ends them.
    """
    query, strings = _walk(_parser.parse(pattern))
    return _all(query, _trigrams(strings))


def _walk(items) -> tuple[Query, set[str]]:
    query, strings = EVERY, {""}
    for kind, value in items:
        found = _spelled(kind, value)
        if isinstance(found, tuple):
            # What stands inside holds on its own; the strings around it end here.
            query = _all(query, _all(_trigrams(strings), found[0]))
            strings = {""}
        elif len(strings) * len(found) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, found)}
        else:
            query, strings = _all(query, _trigrams(strings)), {""}
    return query, strings


def _spelled(kind, value) -> set[str] | tuple[Query]:
    """All strings that an element can match, or what any match of it must hold."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.SUBPATTERN:
        return _closed(value[-1])
    if kind is op.BRANCH:
        parts = [_closed(part) for part in value[1]]
        if all(isinstance(part, set) for part in parts):
            return set().union(*parts)
        return (frozenset().union(*(_trigrams(p) if isinstance(p, set) else p[0] for p in parts)),)
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 4:
        return {chr(v).lower() for _, v in value}
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, part = value
        found = _closed(part)
        if isinstance(found, set) and (least, most) == (0, 1):
            return found | {""}
        if least:
            return (_trigrams(found) if isinstance(found, set) else found[0],)
    return (EVERY,)


def _closed(items) -> set[str] | tuple[Query]:
    query, strings = _walk(items)
    return strings if query == EVERY else (_all(query, _trigrams(strings)),)


class TrigramIndex:
    """Postings of some texts: for each trigram that a query may ask for, the texts that hold it."""

    def __init__(self, texts: list[bytes], wanted: frozenset[str]):
        self.size = len(texts)
        joined = np.frombuffer(b"\0\0\0".join([*texts, b""]).lower(), np.uint8).astype(np.uint32)
        ends = np.cumsum([len(t) + 3 for t in texts])
        codes = {t: int.from_bytes(t.encode()[:3], "big") for t in wanted}
        listed = np.zeros(1 << 24, bool)
        listed[list(codes.values())] = True
        grams = joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:] if len(joined) > 2 else joined[:0]
        places = np.flatnonzero(listed[grams])
        owners, grams = np.searchsorted(ends, places, "right"), grams[places]
        self.postings = {t: np.unique(owners[grams == code]) for t, code in codes.items()}

    def candidates(self, query: Query) -> Iterable[int]:
        """Texts that a query lets through, in order."""
        if frozenset() in query:
            return range(self.size)
        found = np.zeros(self.size, bool)
        for trigrams in query:
            counts = np.bincount(np.concatenate([self.postings[t] for t in trigrams]), minlength=self.size)
            found |= counts == len(trigrams)
        return np.flatnonzero(found).tolist()


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id`` and ``spans`` per row of ``docs``: what each rule finds, by start and then in the order of ``rules``.

    A span has ``kind``, ``start`` and ``end`` (in characters, end exclusive).
    Matches are the leftmost non-overlapping ones of each rule; those too short
    are left out. Each partition indexes its texts by the trigrams that the
    rules' patterns require, intersects the postings and tries a pattern only
    on the texts that remain; a pattern without required trigrams is tried on
    all. Null and empty texts have no spans; repeated rows stay.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = frozenset(t for query in queries for trigrams in query for t in trigrams)

    def scan(batch: dict):
        texts = as_bytes(batch["text"])
        index = TrigramIndex(texts, wanted)
        found: list[list[tuple]] = [[] for _ in texts]
        for number, (rule, query) in enumerate(zip(rules, queries)):
            pattern = re.compile(rule.pattern, re.ASCII)
            for i in index.candidates(query):
                for match in pattern.finditer(texts[i].decode()):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(), number, match.end()))
        for key, spans in zip(batch["id"].to_pylist(), found):
            yield key, [{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in sorted(spans)]

    schema = "id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_rows(texts_of(docs, id_column, text_column), scan, schema)
