"""Removal of benchmark text from training documents by shared word windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.wordhash import ALPHANUMERIC, Words, mix, slices, split_words, text_buffer
from shiftlens.sources.tables import read_table

#: Benchmark text that one pass over the documents broadcasts; a larger benchmark takes more passes.
MAX_BROADCAST_BYTES = 64 << 20
_FILTER_BITS = 22
#: Per byte value: itself in lower case, or 0 outside words.
_LOWER = (np.maximum(ALPHANUMERIC, np.uint64(1)) - np.uint64(1)).astype(np.uint8)


def _window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words within one text."""
    starts = np.flatnonzero(np.arange(len(words.hashes)) + length <= np.repeat(words.first[1:], np.diff(words.first)))
    out = np.full(len(starts), length, np.uint64)
    for k in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts + k]
    return starts, mix(out)


def _normal(words: Words, start: int, length: int) -> bytes:
    """The words from ``start`` on, in the form of :func:`_normal_text`."""
    ranges = zip(words.starts[start:start + length], words.ends[start:start + length], strict=True)
    return b"".join(words.data[a:b].tobytes() + b"\0" for a, b in ranges).lower()


def _normal_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words in lower case, each followed by a zero byte, and where each begins."""
    low = _LOWER[words.data]
    inside = low != 0
    sizes = words.ends - words.starts
    at = np.concatenate([[0], np.cumsum(sizes + 1)])
    out = np.zeros(at[-1], np.uint8)
    out[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = low[inside]
    return out, at


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class WindowIndex:
    """The windows of some benchmark items, in arrays of about four times the size of the items' text.

    Per window length there are the sorted hashes, and beside each where its words begin in ``text``, which
    confirms a hit. ``first`` tells where each item begins there, so a place also names the item.
    """

    ids: pa.ChunkedArray
    text: np.ndarray
    first: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def build(items: pa.Table, size: int) -> WindowIndex:
        """Index a table of item ids and texts, a few megabytes of text at a time."""
        data, offsets = text_buffer(items.column(1))
        texts, first, end = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)], 0
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for i, j in slices(offsets):
            words = split_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ALPHANUMERIC)
            text, at = _normal_text(words)
            count = np.diff(words.first)
            for length in np.unique(np.minimum(count, size)).tolist():
                if length:
                    starts, hashes = _window_hashes(words, length)
                    whole = (length == size) | (count[np.searchsorted(words.first, starts, "right") - 1] == length)
                    found.setdefault(length, []).append((hashes[whole], (at[starts[whole]] + end).astype(np.uint32)))
            texts.append(text)
            first.append(at[words.first[1:]] + end)
            end += len(text)
        windows = {}
        for length, parts in found.items():
            hashes, places = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            windows[length] = hashes[order], places[order]
        return WindowIndex(items.column(0), np.concatenate(texts), np.concatenate(first), windows)

    def nbytes(self) -> int:
        return self.text.nbytes + self.first.nbytes + sum(h.nbytes + p.nbytes for h, p in self.windows.values())

    def filters(self) -> dict[int, tuple[int, np.ndarray]]:
        """Per window length a number of leading bits and which values of them occur; most words fail this test."""
        out = {}
        for length, (hashes, _) in self.windows.items():
            bits = min(len(hashes).bit_length() + 2, _FILTER_BITS)
            out[length] = bits, np.zeros(1 << bits, bool)
            out[length][1][_top_bits(hashes, bits)] = True
        return out

    def _owners(self, places: np.ndarray, window: bytes) -> list[int]:
        """The items among those at ``places`` that really hold the words of ``window``."""
        at = np.minimum(places.astype(np.int64)[:, None] + np.arange(len(window)), len(self.text) - 1)
        same = (self.text[at] == np.frombuffer(window, np.uint8)).all(axis=1)
        return (np.searchsorted(self.first, places[same], "right") - 1).tolist()

    def scan(self, words: Words, filters: dict[int, tuple[int, np.ndarray]]) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words lie in a benchmark window, and the items found per text."""
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[int]] = {}
        for length, (known, places) in self.windows.items():
            bits, occurs = filters[length]
            starts, hashes = _window_hashes(words, length)
            maybe = np.flatnonzero(occurs[_top_bits(hashes, bits)])
            low, high = (np.searchsorted(known, hashes[maybe], side) for side in ("left", "right"))
            found = np.flatnonzero(high > low)
            starts = starts[maybe[found]]
            text = np.searchsorted(words.first, starts, "right") - 1
            for s, t, a, b in zip(starts.tolist(), text.tolist(), low[found].tolist(), high[found].tolist(), strict=True):
                owners = self._owners(places[a:b], _normal(words, s, length))
                if owners:
                    depth[s] += 1
                    depth[s + length] -= 1
                    items.setdefault(t, set()).update(owners)
        return np.cumsum(depth[:-1]) > 0, items


def _runs(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _scan_documents(docs: DataFrame, items: pa.Table, size: int, key: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(WindowIndex.build(items, size))
    runs, ids = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        filters = index.filters()
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for i, j in slices(offsets):
                words = split_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ALPHANUMERIC)
                hit, found = index.scan(words, filters)
                spans = [_runs(hit[words.first[t]:words.first[t + 1]]) if t in found else [] for t in range(j - i)]
                owners = [sorted({index.ids[o].as_py() for o in found.get(t, ())} - {None}) for t in range(j - i)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], batch.column(1)[i:j], pa.array(np.diff(words.first)), pa.array(spans, runs), pa.array(owners, ids)],
                    names=[key, "_text", "n_words", "spans", "items"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(run, f"`{key}` {kind}, _text long, n_words long, spans array<struct<start:long,end:long>>, items array<string>")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text",
                        item: str = "item_id", max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Per row of ``docs``: a hash of it, its word count, the word ranges that repeat benchmark text, and the items found.

    A window is ``size`` consecutive words of an item, or all words of a shorter one; words are runs of
    letters, digits and non-ASCII characters in lower case. Every hash hit is confirmed on the text.
    The benchmark is indexed and broadcast in blocks of about ``max_bytes``, one pass over the documents each. Null
    and empty texts have no words; null item ids mark words but are not listed.
    """
    texts = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // max_bytes) or 1
    narrow = docs.select(key, F.xxhash64(key, text).alias("_text"), text)
    passes = [_scan_documents(narrow, texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).toArrow(), size, key)
              for b in range(blocks)]
    if blocks == 1:
        return passes[0]
    hits = (reduce(DataFrame.unionByName, passes).where(F.size("spans") > 0)
            .groupBy(F.col(key).alias("_key"), F.col("_text").alias("_hash"))
            .agg(F.flatten(F.collect_set("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    none = F.array().cast("array<string>")
    return (passes[0].drop("spans", "items")
            .join(hits, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text") == F.col("_hash")), "left")
            .select(key, "_text", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
                    F.coalesce("items", none).alias("items")))


def covered_words(spans: str):
    """Words in the union of ``spans``, which may overlap."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])


def contamination_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with its number of words, of words shared with ``benchmark``, and the items found."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", covered_words("spans").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that share no window with the benchmark; each row is judged by its own text, with or without id."""
    bad = (find_benchmark_text(docs, benchmark, key=key).where(F.size("spans") > 0)
           .select(F.col(key).alias("_bad"), F.col("_text").alias("_hash")).distinct())
    return docs.join(bad, F.col(key).eqNullSafe(F.col("_bad")) & (F.xxhash64(key, "text") == F.col("_hash")), "left_anti")
