"""The prefix trie of conversations: which openings are shared, and what storing them once would save.

A node is a distinct sequence of first turns. It is named by its depth and the smallest conversation that
starts with it, and its parent never comes later in that order. Totals over subtrees are found by time-forward
processing: nodes are sorted by level, and a priority queue that spills to disk carries what one node owes
another to the moment at which that one is read. A shard is a range of the nodes, so its size is bounded
however many conversations share an opening and however long one of them is.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from heapq import heappop, heappush
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.text import text_of
from shiftlens.session import materialize

#: Messages that a task's queue keeps in memory before it writes them to disk.
QUEUE_LIMIT = 1_000_000
#: Two polynomials over 64-bit turn hashes name a sequence of turns.
BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)


class SpillingQueue:
    """A priority queue of tuples whose sorted overflow waits on disk."""

    def __init__(self, limit: int = QUEUE_LIMIT):
        self.limit = limit
        self.items: list[tuple] = []
        self.spilled: list[tuple] = []  # the first item of each run on disk, the run's number and the rest of it

    def push(self, item: tuple) -> None:
        heappush(self.items, item)
        if len(self.items) > self.limit:
            self._wait(self._store(sorted(self.items)), len(self.spilled))
            self.items = []

    @staticmethod
    def _store(items: list[tuple]) -> Iterator[tuple]:
        with TemporaryFile() as run:
            for at in range(0, len(items), 10_000):
                pickle.dump(items[at:at + 10_000], run)
            chunks = (len(items) + 9_999) // 10_000
            run.seek(0)
            items.clear()
            for _ in range(chunks):
                yield from pickle.load(run)

    def _wait(self, run: Iterator[tuple], number: int) -> None:
        first = next(run, None)
        if first is not None:
            heappush(self.spilled, (first, number, run))

    def pop_up_to(self, key: tuple) -> Iterator[tuple]:
        """Remove and return, in order, the items that are not greater than ``key`` in their first fields."""
        while True:
            from_disk = bool(self.spilled) and (not self.items or self.spilled[0][0] < self.items[0])
            if not from_disk and not self.items:
                return
            if (self.spilled[0][0] if from_disk else self.items[0])[:len(key)] > key:
                return
            if from_disk:
                item, number, run = heappop(self.spilled)
                self._wait(run, number)
                yield item
            else:
                yield heappop(self.items)


def number_turns(turns: DataFrame, conversation: str, order: list[str], hashes: tuple[str, str] | None = None) -> DataFrame:
    """Add ``depth``, the place of each turn in its conversation from 1, and names of the turns' sequences.

    With two columns of turn ``hashes``, ``node`` names the sequence that ends with the turn and ``parent``
    the one before it, each an array of two numbers. Rows are sorted range by range; a range goes on where
    the one before it ended, so one conversation may hold any share of the rows.
    """
    ordered = materialize(turns.repartitionByRange(conversation, *order).sortWithinPartitions(conversation, *order))
    used = [ordered.columns.index(c) for c in (conversation, *(hashes or ()))]

    def runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The batch's conversations, where each begins, and the sequence sums as if each began there."""
        ids = batch.column(used[0]).to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        place = np.arange(len(ids)) - np.repeat(begins, np.diff(np.append(begins, len(ids))))
        sums = np.zeros((2, len(ids) + 1), np.uint64)
        for k, column in enumerate(used[1:]):
            powers = np.cumprod(np.append(np.uint64(1), np.full(place.max() + 1, BASES[k])), dtype=np.uint64)
            np.cumsum(batch.column(column).to_numpy().view(np.uint64) * powers[place + 1], out=sums[k, 1:], dtype=np.uint64)
        return ids, begins, sums

    def longer(before: tuple[int, list[int]], count: int, sums: np.ndarray) -> tuple[int, list[int]]:
        """The length and sums of a sequence after ``count`` more turns."""
        shift = [pow(int(b), before[0], 1 << 64) for b in BASES]
        return before[0] + count, [(s + f * int(x)) % (1 << 64) for s, f, x in zip(before[1], shift, sums, strict=True)]

    def last_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        state = (0, [0, 0])
        for batch in batches:
            if batch.num_rows:
                ids, begins, sums = runs(batch)
                if ids[-1] != last:
                    state = (0, [0, 0])
                begin = begins[-1]
                state = longer(state, len(ids) - int(begin), sums[:, -1] - sums[:, begin])
                first, last = ids[0] if first is None else first, ids[-1]
        if first is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (part, int(first), int(last), state[0])]
                                             + [pa.array(np.array(state[1], np.uint64).view(np.int64)[k:k + 1]) for k in (0, 1)],
                                             names=["part", "first", "last", "n", "a", "b"])

    # A range begins in the middle of a conversation if the one before it ends with the same.
    starts: dict[int, tuple[int, list[int]]] = {}
    before, last = (0, [0, 0]), None
    for r in ordered.mapInArrow(last_runs, "part long, first long, last long, n long, a long, b long").orderBy("part").collect():
        starts[r.part] = before if r["first"] == last else (0, [0, 0])
        before = longer(starts[r.part] if r["first"] == r["last"] else (0, [0, 0]), r.n, [r.a, r.b])
        last = r["last"]
    shared = turns.sparkSession.sparkContext.broadcast(starts)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last = shared.value.get(TaskContext.get().partitionId(), (0, [0, 0])), None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, begins, sums = runs(batch)
            if last is not None and ids[0] != last:
                state = (0, [0, 0])
            sizes = np.diff(np.append(begins, len(ids)))
            depth = np.arange(1, len(ids) + 1) - np.repeat(begins, sizes)
            own = sums[:, 1:] - np.repeat(sums[:, begins], sizes, axis=1)
            earlier = sums[:, :-1] - np.repeat(sums[:, begins], sizes, axis=1)
            head = slice(0, sizes[0])
            for k in (0, 1):
                shift, start = np.uint64(pow(int(BASES[k]), state[0], 1 << 64)), np.uint64(state[1][k])
                own[k, head] = own[k, head] * shift + start
                earlier[k, head] = earlier[k, head] * shift + start
            depth[head] += state[0]
            state, last = (int(depth[-1]), [int(x) for x in own[:, -1]]), ids[-1]
            names = [pa.FixedSizeListArray.from_arrays(pa.array(x.T.ravel().view(np.int64)), 2).cast(pa.list_(pa.int64())) for x in (own, earlier)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(depth, pa.int64()), *(names if hashes else [])],
                                             names=[*batch.schema.names, "depth", *(["node", "parent"] if hashes else [])])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInArrow(number, f"{kinds}, depth long" + (", node array<long>, parent array<long>" if hashes else ""))


def list_digests(members: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its ``conv_id`` in ascending order, as decimals joined by commas.

    A digest has to read its list in order. The sorted ids stream past, so a list of any length takes no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None

        def done(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.string())], names=["node", "digest"])

        for batch in batches:
            rows = []
            for name, conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != node:
                    if digest:
                        rows.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(str(conversation).encode())
                else:
                    digest.update(f",{conversation}".encode())
            yield done(rows)
        if digest:
            yield done([(node, digest.hexdigest())])

    return members.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node array<long>, digest string")


def mark_shards(nodes: DataFrame) -> DataFrame:
    """Add ``root``, the topmost node of each node's shard above it, as (conv_id, depth).

    Level by level, each node leaves its root in the queue for its children, which are read in the order of
    their parents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        parent = (0, 0, 0, 0)
        for batch in batches:
            roots = []
            for depth, above, conversation in zip(*(batch.column(c).to_pylist() for c in ("depth", "parent_conv_id", "conv_id")), strict=True):
                key = (depth - 1, conversation if above is None else above)
                for parent in queue.pop_up_to(key):
                    pass
                root = parent[2:] if parent[:2] == key else (conversation, depth)
                queue.push((depth, conversation, *root))
                roots.append(root)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([{"conv_id": c, "depth": d} for c, d in roots], ROOT)], names=[*batch.schema.names, "root"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return (nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("depth", "parent_conv_id", "conv_id")
            .mapInArrow(run, f"{kinds}, root struct<conv_id: long, depth: long>"))


ROOT = pa.struct([("conv_id", pa.int64()), ("depth", pa.int64())])


def totals_across_shards(marked: DataFrame) -> DataFrame:
    """What subtrees in other shards add to a node: ``conv_id``, ``depth``, ``more_leaves`` and ``more_saved``.

    The shard roots form a tree of their own. Each round passes their sums on to the root twice as far up.
    """
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    top = F.max(F.when((F.col("root.conv_id") == F.col("conv_id")) & (F.col("root.depth") == F.col("depth")), F.col("parent_conv_id"))).alias("above")
    roots = (marked.groupBy("root").agg(*sums, top).where("above IS NOT NULL")
             .select("root", "leaves", "saved", F.struct(F.col("above").alias("conv_id"), (F.col("root.depth") - 1).alias("depth")).alias("target")))
    place = marked.select(F.struct("conv_id", "depth").alias("target"), F.col("root").alias("to"))
    roots = materialize(roots.join(place, "target"))
    targets, ahead = roots.select("root", "target"), roots.select("root", "to", "leaves", "saved")
    while not ahead.where("to IS NOT NULL").isEmpty():
        received = ahead.where("to IS NOT NULL").groupBy(F.col("to").alias("root")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        further = ahead.select(F.col("root").alias("to"), F.col("to").alias("next"))
        ahead = materialize(ahead.join(received, "root", "left").join(further, "to", "left").select(
            "root", F.col("next").alias("to"), (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved")))
    return (targets.join(ahead, "root").groupBy("target").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
            .select("target.conv_id", "target.depth", "more_leaves", "more_saved"))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sum ``leaves`` and ``saved`` over the subtree of every node (conv_id, depth, parent_conv_id).

    Within a shard nodes are read from the deepest level up, and each passes its total to its parent through
    the queue. What comes from other shards is found first, on the tree of the shards' roots.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in batches:
            leaves, saved = [], []
            names = ("conv_id", "depth", "parent_conv_id", "leaves", "saved")
            for conversation, depth, above, own, bytes_ in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                for message in queue.pop_up_to((-depth, conversation)):
                    own += message[3]
                    bytes_ += message[4]
                if above is not None:
                    queue.push((1 - depth, above, conversation, own, bytes_))
                leaves.append(own)
                saved.append(bytes_)
            out = {**dict(zip(batch.schema.names, batch.columns, strict=True)), "leaves": pa.array(leaves, pa.int64()), "saved": pa.array(saved, pa.int64())}
            yield pa.RecordBatch.from_pydict(out)

    marked = materialize(mark_shards(nodes))
    more = totals_across_shards(marked)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    # A root and all nodes of its shard below it stay together. A root's own parent is elsewhere and was served already.
    inner = F.when((F.col("root.conv_id") != F.col("conv_id")) | (F.col("root.depth") != F.col("depth")), F.col("parent_conv_id"))
    ready = (marked.join(more, ["conv_id", "depth"], "left")
             .withColumns({"leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0)),
                           "keep": F.col("parent_conv_id"), "parent_conv_id": inner})
             .repartition("root").sortWithinPartitions(F.desc("depth"), "conv_id"))
    return (ready.select(*nodes.columns, "keep").mapInArrow(run, f"{kinds}, keep long")
            .withColumn("parent_conv_id", F.col("keep")).drop("keep"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role, text) of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns go by ``turn``, null first,
    equal ones in an order fixed by their content; repeated rows are turns of their own. A null role or text is
    empty. Rows without conv_id belong to no conversation. ``conversations`` (conv_id) may name more
    conversations, which have no turns. An empty table has no nodes.

    Returns the smallest ``conv_id`` that starts with the sequence, its ``depth``, the parent's
    ``parent_conv_id`` (null for the root, depth 0), ``n_convs``, ``n_children``, ``n_leaves`` of the subtree,
    ``saved_bytes`` (UTF-8 bytes of the subtree's texts that repeat, if each node's text is kept once) and
    ``ends_sha256``, a digest of the conversations that end there.
    """
    text, role = text_of("text"), text_of("role")
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"), F.xxhash64(role, text).alias("_a"), F.xxhash64(text, F.lit(1), role).alias("_b"))
    members = materialize(number_turns(known, "conv_id", ["turn", "_a", "_b"], ("_a", "_b")).select("conv_id", "depth", "node", "parent", "bytes"))
    ends = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        ends = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct().join(ends, "conv_id", "left")
    ends = materialize(ends.withColumn("node", F.coalesce("node", F.array(F.lit(0).cast("long"), F.lit(0).cast("long")))))
    digests = list_digests(ends)
    nodes = materialize(members.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("parent").alias("parent"),
                                                             F.first("bytes").alias("bytes")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    # An opening that many share has many children; adaptive execution splits such a group of the join.
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(children, "node", "left").join(above, "parent", "left").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), "digest")
    totals = materialize(subtree_totals(linked))
    # The nodes of depth 1 hang from the root, which is put together from them.
    total = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    below = totals.withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(total.conv_id)).otherwise(F.col("parent_conv_id")))
    sums = totals.where("depth = 1").agg(F.count(F.lit(1)), F.sum("leaves"), F.sum("saved")).first()
    digest = digests.where("node = array(0L, 0L)").first()
    root = [(total.conv_id, 0, None, total.n_convs, sums[0], sums[1] or 1, sums[2] or 0, digest and digest.digest)] if total.n_convs else []
    return turns.sparkSession.createDataFrame(root, below.schema).unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
