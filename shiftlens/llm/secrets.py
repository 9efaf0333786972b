"""Secret scanning with a trigram index: only texts that can match a rule are searched with its regex."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.wordhash import BLOCK_BYTES, slices, text_buffer
from shiftlens.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Credentials by assignment, access key ids and long hexadecimal keys.
CORE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Credentials that carry their issuer's prefix.
ISSUER_RULES = (
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)

# A query is None (any text may match), a trigram, or ("and" | "or", queries).
Query = None | str | tuple
_MAX_STRINGS = 64


def _both(op: str, queries: list[Query]) -> Query:
    if op == "and":
        queries = [q for q in queries if q is not None]
    elif None in queries:
        return None
    queries = list(dict.fromkeys(queries))
    return None if not queries else queries[0] if len(queries) == 1 else (op, tuple(queries))


def _of_strings(strings: set[str]) -> Query:
    """Texts holding one of the strings: all trigrams of any of them."""
    return _both("or", [_both("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _analyse(items) -> tuple[set[str] | None, Query]:
    """The exact strings that a parsed pattern matches if they are few, and its trigram query otherwise."""
    strings: set[str] | None = {""}
    known: list[Query] = []
    exact = True
    for op, arg in items:
        name, found, query = str(op), None, None
        if name == "LITERAL":
            found = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            found = {chr(a).lower() for _, a in arg}
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            found = {""}
        elif name == "SUBPATTERN":
            found, query = _analyse(arg[-1])
        elif name == "BRANCH":
            parts = [_analyse(p) for p in arg[1]]
            if all(p[0] is not None for p in parts):
                found = set().union(*(p[0] for p in parts))
            else:
                query = _both("or", [_of_strings(p[0]) if p[0] is not None else p[1] for p in parts])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, part = arg
            inner, inner_query = _analyse(part)
            if (low, high) == (0, 1) and inner is not None:
                found = inner | {""}
            elif low:
                query = _of_strings(inner) if inner is not None else inner_query
        if found is not None and len(found) * len(strings) <= _MAX_STRINGS:
            strings = {a + b for a in strings for b in found}
            continue
        exact = False
        known += [_of_strings(strings), query if found is None else None]
        strings = found if found is not None and len(found) <= _MAX_STRINGS else {""}
    return (strings, None) if exact else (None, _both("and", [*known, _of_strings(strings)]))


def trigram_query(pattern: str) -> Query:
    """The Boolean query over lower-case trigrams that every text matching ``pattern`` satisfies.

    None if the pattern demands no trigram; such a rule has to read all texts.
    """
    strings, query = _analyse(regex_parser.parse(pattern))
    return _of_strings(strings) if strings is not None else query


class TrigramIndex:
    """Postings of one block of texts: for each trigram of bytes, the sorted texts that hold it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.texts = len(offsets) - 1
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
        owner = np.repeat(np.arange(self.texts), np.diff(offsets))
        codes = ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) << 32 | owner[:-2])[owner[:-2] == owner[2:]] if len(low) > 2 else low[:0]
        codes.sort()
        codes = codes[np.flatnonzero(np.diff(codes, prepend=-1))]
        self.trigrams, self.owners = codes >> 32, codes & 0xFFFFFFFF

    def postings(self, trigram: str) -> np.ndarray:
        code = int.from_bytes(trigram.encode(), "big")
        return self.owners[np.searchsorted(self.trigrams, code):np.searchsorted(self.trigrams, code, "right")]

    def candidates(self, query: Query) -> np.ndarray:
        """The texts that satisfy a query, by intersecting and uniting postings."""
        if query is None:
            return np.arange(self.texts)
        if isinstance(query, str):
            # A trigram outside ASCII takes more than three bytes and is not in the index.
            return self.postings(query) if query.isascii() else np.arange(self.texts)
        join = np.intersect1d if query[0] == "and" else np.union1d
        return reduce(join, [self.candidates(q) for q in query[1]])


def find_secrets(docs: DataFrame, rules: Sequence[Rule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its ``key`` and ``spans``: kind, first and last-plus-one character of each secret.

    Spans of one rule do not overlap; they come by start, then in the order of ``rules``. Null and
    empty texts have none. Every text is indexed in blocks as it is read, so nothing is shuffled.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(r.pattern, re.ASCII) for r in rules]  # either case of A to Z, and no letters that fold to them
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for i, j in slices(offsets, BLOCK_BYTES):
                part = data[offsets[i]:offsets[j]]
                # A text longer than a block is searched by every rule: indexing it cannot save a read.
                index = TrigramIndex(part, offsets[i:j + 1] - offsets[i]) if len(part) <= BLOCK_BYTES else None
                found: dict[int, list[tuple[int, int, int]]] = {}
                texts: dict[int, str] = {}
                for n, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                    for t in (index.candidates(query) if index else np.arange(j - i)).tolist():
                        if t not in texts:
                            texts[t] = data[offsets[i + t]:offsets[i + t + 1]].tobytes().decode("utf-8", "replace")
                        for m in pattern.finditer(texts[t]):
                            if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                                found.setdefault(t, []).append((m.start(), n, m.end()))
                spans = [[{"start": s, "kind": rules[n].kind, "end": e} for s, n, e in sorted(found.get(t, ()))] for t in range(j - i)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(spans, span)], names=[key, "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, spans array<struct<start:long,kind:string,end:long>>")


def spans_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == kind


def secret_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts and a digest of the core kinds, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"), CORE_RULES + ISSUER_RULES)
    core = [r.kind for r in CORE_RULES]
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{k}") for k in core),
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(core))).cast("binary"), 256).alias("base_sha256"),
        spans_text("spans").alias("spans"))
