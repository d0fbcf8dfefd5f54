"""Secret scanning with a trigram index.

Each rule is a regular expression. From its syntax tree follow trigrams that
every match must contain: a Boolean query over an index that tells which
documents have which trigrams. Only documents that satisfy the query are
searched with the expression itself. Rules without mandatory trigrams search
every document.

The index is built per batch of documents, in the task that holds their texts:
one bitmap of documents per trigram that some rule asks for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.common import text_batches

# Alternatives that are followed while literals are strung together.
MAX_ALTERNATIVES = 64
# Text whose trigrams are looked up at once.
BLOCK_BYTES = 4_000_000

# A query is a list of clauses, all of which must hold. A clause is a list of
# alternatives, each a set of trigrams that occur together.
Query = list[list[frozenset[bytes]]]


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters; ``span`` is the group to report."""

    name: str
    pattern: str
    group: int = 0
    shortest: int = 0
    span: int = 0


# In the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # the same as runs of any length of which short ones are dropped
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # what follows a run is looked at once, where the run starts, and not from every eyJ in it
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-])[A-Za-z0-9_-]*?"
                      r"(eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+)", span=1),
    # starting only where letters start keeps the time linear on long runs of them
    Rule("url_login", r"(?<![a-z])[a-z]+://[A-Za-z0-9._%-]+:[A-Za-z0-9._%!-]+@[A-Za-z0-9.-]+"),
)


def _clause(literals: set[str]) -> Query:
    """One clause from the alternatives for a stretch of text, if all can be looked up."""
    folded = [word.encode().lower() for word in literals]
    if not folded or min(map(len, folded)) < 3:
        return []
    return [[frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in folded]]


def _exact(op, value) -> set[str] | None:
    """All texts that a part of an expression matches, if they are few."""
    if op is kinds.LITERAL:
        return {chr(value)}
    if op is kinds.IN:
        found = {chr(v) for o, v in value if o is kinds.LITERAL}
        return found if len(found) == len(value) else None
    if op is kinds.BRANCH:
        parts = [_all_exact(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op is kinds.SUBPATTERN:
        return _all_exact(value[-1])
    if op is kinds.MAX_REPEAT and value[1] == 1:
        part = _all_exact(value[2])
        return part if part is None or value[0] else part | {""}
    return None


def _all_exact(parts) -> set[str] | None:
    found = {""}
    for op, value in parts:
        more = _exact(op, value)
        if more is None or len(found) * len(more) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams that every match of ``pattern`` contains, letters in lower case.

    An empty query means that nothing can be said, and every text has to be
    searched.
    """
    def walk(parts) -> Query:
        query, found = [], {""}
        for op, value in parts:
            more = _exact(op, value)
            if more is not None and len(found) * len(more) <= MAX_ALTERNATIVES:
                found = {a + b for a, b in product(found, more)}
                continue
            query += _clause(found)
            found = more or {""}
            if more is None and op is kinds.SUBPATTERN:
                query += walk(value[-1])
            elif more is None and op is kinds.MAX_REPEAT and value[0]:
                query += walk(value[2])
        return query + _clause(found)

    return walk(parser.parse(pattern))


class TrigramIndex:
    """Which texts have which of the given trigrams, letters in lower case."""

    def __init__(self, texts: list[bytes], slots: dict[bytes, int], lookup: np.ndarray):
        self.slots = slots
        self.postings = np.zeros((len(slots), len(texts)), bool)
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (size < BLOCK_BYTES or end == start):
                size, end = size + len(texts[end]) + 3, end + 1
            block = np.frombuffer(b"\0\0\0".join(texts[start:end]).lower() + b"\0\0", np.uint8)
            codes = block[:-2].astype(np.uint32) << 16 | block[1:-1].astype(np.uint32) << 8 | block[2:]
            found = lookup[codes]
            places = np.flatnonzero(found)
            ends = np.cumsum([len(t) + 3 for t in texts[start:end]])
            self.postings[found[places] - 1, start + np.searchsorted(ends, places, "right")] = True
            start = end

    def candidates(self, query: Query) -> np.ndarray:
        """Texts that satisfy a query: alternatives are united, clauses intersected."""
        every = np.ones(self.postings.shape[1], bool)
        for clause in query:
            some = [reduce(np.logical_and, (self.postings[self.slots[t]] for t in grams)) for grams in clause]
            every &= reduce(np.logical_or, some)
        return np.flatnonzero(every)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find the matches of all rules in every text.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.

    Returns:
        One row per input row: ``doc_id`` and ``spans``, an array of ``kind``,
        ``start`` and ``end`` (code points, end exclusive) ordered by start,
        then by the order of the rules. Matches of one rule do not overlap.
        NULL and empty texts have no spans; repeated rows get equal results.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    slots = {t: n for n, t in enumerate(sorted({t for q in queries for clause in q for grams in clause for t in grams}))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = np.zeros(1 << 24, np.uint16)
        for gram, slot in slots.items():
            lookup[int.from_bytes(gram, "big")] = slot + 1
        compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            index = TrigramIndex([t.encode() for t in texts], slots, lookup)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for n, (rule, pattern, query) in enumerate(zip(rules, compiled, queries, strict=True)):
                for doc in index.candidates(query):
                    spans[doc] += [(m.start(rule.span), n, m.end(rule.span)) for m in pattern.finditer(texts[doc])
                                   if len(m[rule.group]) >= rule.shortest]
            rows = [[{"kind": rules[n].name, "start": a, "end": b} for a, n, b in sorted(s)] for s in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_batches(docs).select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")
