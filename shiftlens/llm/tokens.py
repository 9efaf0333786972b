"""Exact token counts of texts and of all their prefixes, by dynamic programming over prefixes.

Byte-pair encoding has a property that makes prefixes cheap: a token sequence is the encoding of its
text exactly when every two neighbouring tokens encode to themselves. So each prefix of a word ends
in one determined token, and its count is one more than that of the prefix before this token. Words
are encoded apart, so the count at a word's end is the one before it plus the word's own. A word's own
count needs only those of its prefixes that a last token may follow; a cut inside the word needs all.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shiftlens.sources.tables import read_table

#: How byte-level tokenizers cut text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts a worker keeps before it starts afresh.
MAX_STORED_WORDS = 1_000_000
ROWS_AT_ONCE = 256
#: Bytes of a word up to which its prefixes are looked up from the end; in longer words they are all filled in from the start.
SHORT_WORD = 200


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    for i, b in enumerate(b for b in range(256) if b not in letters):
        letters[b] = chr(256 + i)
    return letters


class PrefixCounter(dict):
    """Maps a word to its token count, computed once for all texts that contain it.

    Counts at word ends add up to those of the text's prefixes; ``prefix_counts`` has all counts inside
    a word, which only a cut in that word needs.
    """

    def __init__(self, specification: bytes):
        super().__init__()
        data = json.loads(specification)
        kind = data["pre_tokenizer"] or {}
        if data["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or data["normalizer"]:
            raise ValueError("prefix counts need a byte-level BPE tokenizer without normalizer or prefix space")
        self.model = Tokenizer.from_str(specification.decode()).model
        self.vocabulary = frozenset(data["model"]["vocab"])
        self.longest: dict[str, int] = {}  # token by its last letter
        for token in self.vocabulary:
            self.longest[token[-1:]] = max(len(token), self.longest.get(token[-1:], 0))
        self.words = regex.compile(WORD_PATTERN)
        self.special = [t["content"] for t in data["added_tokens"]]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.pairs: dict[tuple[str, str], bool] = {}

    def __missing__(self, word: str) -> int:
        if word in self.special:
            total = 1
        else:
            symbols = self._symbols(word)
            total = self._ending(symbols, len(symbols), {})[1] if len(symbols) <= SHORT_WORD else self.prefix_counts(word)[-1]
        self[word] = total
        return total

    def _symbols(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.letters)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the two tokens side by side encode to themselves."""
        known = self.pairs.get((left, right))
        if known is None:
            known = [t.value for t in self.model.tokenize(left + right)] == [left, right]
            self.pairs[left, right] = known
        return known

    def _ending(self, symbols: str, end: int, table: dict[int, tuple[str, int]]) -> tuple[str, int]:
        """Last token and token count of the first ``end`` symbols; ``table`` keeps those of the prefixes looked up."""
        if end in table:
            return table[end]
        for start in range(max(0, end - self.longest.get(symbols[end - 1], 0)), end):
            token = symbols[start:end]
            if token in self.vocabulary:
                last, count = self._ending(symbols, start, table) if start else ("", 0)
                if not start or self._stay_apart(last, token):
                    table[end] = token, count + 1
                    return table[end]
        raise ValueError(f"the vocabulary has no token for the end of {symbols[:end]!r}")

    def prefix_counts(self, word: str) -> list[int]:
        """Token counts of the word's byte prefixes, from none to all of its bytes."""
        if word in self.special:  # cut anywhere, its letters are ordinary text
            return [*(self.count(word[:n]) for n in range(len(word))), 1]
        symbols, table = self._symbols(word), {}
        return [0, *(self._ending(symbols, end, table)[1] for end in range(1, len(symbols) + 1))]

    def split(self, text: str) -> list[str]:
        """The words of a text, special tokens among them as words of their own."""
        if self.marks is None or not any(s in text for s in self.special):
            return self.words.findall(text)
        return [w for i, part in enumerate(self.marks.split(text)) for w in ([part] if i % 2 else self.words.findall(part))]

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.split(text)))

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
        used = at = 0
        previous = ""
        for word in self.split(text):
            if used + self[word] > budget:
                table = self.prefix_counts(word)
                ends = list(accumulate(len(c.encode()) for c in word))
                for chars in range(len(word), 0, -1):
                    if chars == 1 and previous.isspace() or word[0] == "'":
                        # Cut here, the last characters group into words differently.
                        before = used - (self[previous] if previous else 0)
                        n = before + self.count(previous + word[:chars])
                    else:
                        n = used + table[ends[chars - 1]]
                    if n <= budget:
                        return at + chars
                return at
            used += self[word]
            at += len(word)
            previous = word
        return at

    def forget(self) -> None:
        """Bound the memory: start afresh once too many words are stored."""
        if len(self) > MAX_STORED_WORDS:
            self.clear()
        if len(self.pairs) > MAX_STORED_WORDS:
            self.pairs.clear()


@lru_cache(maxsize=1)
def prefix_counter(specification: bytes) -> PrefixCounter:
    """The worker's counter; tasks that run one after the other in a worker share it."""
    return PrefixCounter(specification)


def count_tokens(docs: DataFrame, tokenizer: str, budget: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every text and where to cut it to fit ``budget`` tokens.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``; its content travels to the workers.
    Returns the key, ``n_bytes``, ``n_tokens`` and ``fits_chars``, the characters of the longest prefix
    within the budget. A null text counts as empty; repeated rows and null keys are kept as they are.
    """
    with open(tokenizer, "rb") as f:
        specification = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(specification.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                counts = [counter.count(t) for t in texts]
                fits = [len(t) if n <= budget else counter.longest_prefix(t, budget) for t, n in zip(texts, counts, strict=True)]
                size = [len(t.encode()) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(size, pa.int64()), pa.array(counts, pa.int64()), pa.array(fits, pa.int64())],
                    names=[key, "n_bytes", "n_tokens", "fits_chars"])
                counter.forget()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long, fits_chars long")


def token_table(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts of all ``documents``, with those over the context ``limit`` marked.

    ``tokenizer`` defaults to the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path, limit)
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit", "fits_chars")
