"""Spelling variants of words: exact neighbours at one edit, through pairs of trie nodes.

All words form one trie, all reversed words another. A word with one place left open is the pair of the
node before it in the first trie and the node behind it in the second. Two words that share such a pair
differ in that place only. A word that is as long as the open one without its place shares the pair of
nodes that meet there. So neighbours are found by joining pairs of integers, never by comparing words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import materialize

#: Distinct words that a task counts before it hands them on.
WORDS_AT_ONCE = 200_000
#: What a row of the pair dictionary stands for: a whole word, a word with one letter left open, and the last
#: of equal letters left open. Leaving out any of equal letters gives the same word, so only the last one counts.
WHOLE, OPEN, LAST_OPEN = 0, 1, 2


def count_words(docs: DataFrame, text: str = "text", least_length: int = 1) -> DataFrame:
    """``word`` and its number of occurrences ``n``.

    Words are the longest runs of A to Z and U+00C0 to U+00FF, with A to Z in lower case. Null texts have none.
    """
    runs = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)

    def counted(total: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total]), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:  # one byte for each character; those that no word contains become question marks
                    total.update(runs.findall(value.as_py().encode("latin-1", "replace").lower()))
                if len(total) > WORDS_AT_ONCE:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shared_length(a: str, b: str) -> int:
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


def number_nodes(words: DataFrame, column: str) -> DataFrame:
    """Number the trie nodes of a column of distinct words; adds ``rank`` and the ``nodes`` from the root to each word.

    The sorted words are numbered range by range. Nodes that lie on both sides of a border between ranges
    get their numbers beforehand, from the two words at each border, so a node has one number everywhere.
    ``rank`` rises in code-point order.
    """
    ordered = materialize(words.repartitionByRange(column).sortWithinPartitions(column))
    ranges = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min(column).alias("first"), F.max(column).alias("last")).orderBy("part").collect()
    borders: dict[int, tuple[list[int], list[int], str]] = {r.part: ([0], [0], r["last"]) for r in ranges}
    count = 0
    for left, right in pairwise(ranges):
        length = _shared_length(left["last"], right["first"])
        before = borders[left.part][0]
        common = _shared_length(left["first"], left["last"][:length])
        nodes = before[:common + 1]
        while len(nodes) <= length:
            count += 1
            nodes.append(count)
        borders[left.part] = (before, nodes, left["last"])
        borders[right.part] = (nodes, [0], right["last"])
    shared = words.sparkSession.sparkContext.broadcast(borders)
    at = ordered.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path, coming, end = shared.value.get(part, ([0], [0], ""))
        count = rank = part + 1 << 32
        last = None
        for batch in batches:
            ranks, nodes = [], []
            for word in batch.column(at).to_pylist():
                known = len(path) - 1 if last is None else _shared_length(last, word)
                path = path[:known + 1]
                border = min(_shared_length(word, end), len(coming) - 1)
                path += coming[known + 1:border + 1]
                new = len(word) + 1 - len(path)
                path += range(count + 1, count + 1 + new)
                count += new
                rank += 1
                last = word
                ranks.append(rank)
                nodes.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))], names=[*batch.schema.names, "rank", "nodes"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInArrow(run, f"{kinds}, rank long, nodes array<long>")


def node_pairs(words: DataFrame) -> DataFrame:
    """The pair dictionary of ``words`` (rank, n, word, nodes, back): rows of ``before``, ``behind``, ``rank``, ``n`` and ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, n, word, nodes, back = batch.columns
            if not batch.num_rows:
                continue
            before, sizes = nodes.flatten().to_numpy(), nodes.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            starts = ends - sizes
            # A word of n letters has n + 1 nodes each way; those behind count from its end.
            behind = back.flatten().to_numpy()[np.repeat(starts + ends - 1, sizes) - np.arange(ends[-1])]
            letters = np.frombuffer("".join(word.to_pylist()).encode("utf-32-le"), np.uint32)
            last = np.append(letters[1:] != letters[:-1], True)
            last[np.cumsum(sizes - 1) - 1] = True
            ranks, counts = rank.to_numpy(), n.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [np.concatenate([before, np.delete(before, ends - 1)]), np.concatenate([behind, np.delete(behind, starts)]),
                 np.concatenate([np.repeat(ranks, sizes), np.repeat(ranks, sizes - 1)]), np.concatenate([np.repeat(counts, sizes), np.repeat(counts, sizes - 1)]),
                 np.concatenate([np.full(len(before), WHOLE), np.where(last, LAST_OPEN, OPEN)]).astype(np.int32)],
                names=["before", "behind", "rank", "n", "kind"])

    return words.select("rank", "n", "word", "nodes", "back").mapInArrow(run, "before long, behind long, rank long, n long, kind int")


def near_words(pairs: DataFrame) -> DataFrame:
    """Per ``rank`` the number of its neighbours and the best of them: the most frequent, then the first in order.

    Words that share a pair differ in one letter, so there are never more of them than letters.
    """
    word = F.struct((-F.col("n")).alias("order"), "rank", "kind")
    groups = (pairs.groupBy("before", "behind").agg(F.array_sort(F.collect_list(word)).alias("all")).where("size(`all`) > 1")
              .select(F.filter("all", lambda w: w.kind != WHOLE).alias("open"), F.filter("all", lambda w: w.kind == LAST_OPEN).alias("last"),
                      F.get(F.filter("all", lambda w: w.kind == WHOLE), F.lit(0)).alias("whole"), F.explode("all").alias("word")))
    kind = F.col("word.kind")
    other = F.get("open", F.when(F.get("open", F.lit(0)).rank == F.col("word.rank"), 1).otherwise(0))
    inserted = (kind == LAST_OPEN) & F.col("whole").isNotNull()
    return (groups.select("word.rank",
                          F.when(kind == WHOLE, F.size("last")).otherwise(F.size("open") - 1 + inserted.cast("int")).alias("n_near"),
                          F.when(kind == WHOLE, F.get("last", F.lit(0))).otherwise(F.least(other, F.when(inserted, F.col("whole")))).alias("best"))
            .groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``rank`` to the last one, as ``root``; each round doubles the steps taken."""
    ahead = materialize(forms.select("rank", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        moved = materialize(ahead.join(further, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return ahead
        ahead = moved.select("rank", F.coalesce("next", "root").alias("root"))


def group_variants(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Frequent words of all texts, each with its likely right spelling.

    Words of at least ``least_length`` letters and ``least_count`` occurrences are near each other if one
    inserted, deleted or replaced letter makes them equal. A word's ``form`` is its most frequent near word
    (the first in code-point order of several), if that one is at least ``ratio`` times as frequent. ``root``
    is where following the forms ends, the word itself without a form. Null and empty texts add no words;
    repeated rows count each time. Other columns are ignored. Returns word, form, root, n, n_near and form_n.
    """
    words = number_nodes(count_words(docs, text, least_length).where(F.col("n") >= least_count), "word")
    words = materialize(words)
    back = number_nodes(words.select("rank", F.reverse("word").alias("reversed")).withColumnRenamed("rank", "id"), "reversed")
    paired = words.join(back.select(F.col("id").alias("rank"), F.col("nodes").alias("back")), "rank")
    near = near_words(node_pairs(paired))
    known = words.select("rank", "word", "n")
    judged = materialize(known.join(near, "rank", "left").withColumn("form", F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best.rank"))))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return (judged.join(roots, "rank", "left")
            .join(known.select(F.col("rank").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n")), "form", "left")
            .join(known.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
