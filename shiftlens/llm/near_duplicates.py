"""Near-duplicate documents: a forest of sorted MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.components import connected_components
from shiftlens.llm.text import row_key
from shiftlens.llm.wordhash import SPACE_SEPARATED, mix, shingles, slices, split_words, text_buffer
from shiftlens.session import materialize
from shiftlens.sources.tables import read_table

#: Each tree of the forest sorts by hash functions of its own: so many, and two bytes of each.
TREE_HASHES = 4
PREFIX_BYTES = 2 * TREE_HASHES
#: Hash functions, one byte of each, by which neighbours in a sorted order are compared.
COMPARED = 48
#: How far apart two documents may be in a sorted order to be compared there.
NEIGHBOURS = 64
#: Largest share of the pairs just at the threshold that may have a tree's whole prefix in common in no tree.
MISSED = 0.0005
#: Documents on either side of one comparison inside a crowd.
CROWD_TILE = 4096
SALTS = 8


def trees_for(threshold: int) -> int:
    """Trees needed to find pairs of ``threshold`` percent similarity; the lower, the more."""
    found = min(threshold / 100, 0.99) ** TREE_HASHES
    return int(np.ceil(np.log(MISSED) / np.log1p(-found)))


def signature_length(threshold: int) -> int:
    """Hash functions of a signature: those of all trees, and enough to compare neighbours by others."""
    return max(TREE_HASHES * trees_for(threshold), TREE_HASHES + COMPARED)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a text column with the distinct shingle hashes of each text."""
    data, offsets = text_buffer(column)
    for i, j in slices(offsets):
        codes, first = shingles(split_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SPACE_SEPARATED), size)
        sets = [np.unique(codes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        yield i, j, np.concatenate([*sets, codes[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def min_hashes(codes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The MinHash signature, two bytes per hash function, of each non-empty set ``codes[first[i]:first[i + 1]]``."""
    short = (codes >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(7).integers(0, 1 << 31, length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    signature = np.empty((len(first) - 1, length), np.uint16)
    for k, factor in enumerate(factors):
        least = np.minimum.reduceat(short * factor, first[:-1])
        signature[:, k] = mix(least.astype(np.uint64) + np.uint64(k)) & np.uint64(0xFFFF)
    return signature


def sign_documents(docs: DataFrame, size: int, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its number of shingles, a hash of its shingle set and the set's MinHash signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, codes, first in _shingle_sets(batch.column(2), size):
                count = np.diff(first)
                full = np.flatnonzero(count)
                signature = np.zeros((j - i, length), np.uint16)
                content = np.zeros(j - i, np.uint64)
                if len(full):
                    signature[full] = min_hashes(codes, np.append(first[full], first[-1]), length)
                    content[full] = np.add.reduceat(mix(codes), first[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], batch.column(1)[i:j], pa.array(count), pa.array(content.view(np.int64)),
                     pa.array([s.tobytes() for s in signature], pa.binary())],
                    names=[key, "row", "n_shingles", "content", "signature"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, row_key(key, text).alias("row"), text).mapInArrow(
        run, f"`{key}` {kind}, row long, n_shingles long, content long, signature binary")


def least_agreeing(threshold: int, hashes: int) -> int:
    """Fewest of so many hash values that a candidate pair has in common: five standard deviations below the threshold."""
    share = threshold / 100
    return int(hashes * share - 5 * np.sqrt(hashes * share * (1 - share)))


def tree_order(signature: np.ndarray, tree: int) -> np.ndarray:
    """The bytes a tree sorts by: its own hash values, then one byte of each of the functions that follow them."""
    own = signature[:, TREE_HASHES * tree:TREE_HASHES * (tree + 1)]
    others = signature[:, (TREE_HASHES * (tree + 1) + np.arange(COMPARED)) % signature.shape[1]]
    return np.concatenate([own >> 8, own & 255, others & 255], axis=1).astype(np.uint8)


def _neighbour_blocks(tree: np.ndarray, order: np.ndarray, node: np.ndarray, agreeing: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Groups of nodes, close in sorted order, in which every candidate pair of near neighbours lies.

    Two documents are compared if the prefix that they share is long enough for their distance: where
    signatures are dense, neighbours must agree to a greater depth. Also tells which nodes are crowded:
    more than ``NEIGHBOURS`` nodes share their prefix, so some of these are out of reach.
    """
    n = len(node)
    equal = order[1:] == order[:-1]
    step = np.where(equal.all(1), order.shape[1], equal.argmin(1))
    step[tree[1:] != tree[:-1]] = -1
    shared, reach, linked = step, np.arange(n), np.zeros(n, bool)
    crowd = np.zeros(n + 1, np.int64)
    for distance in range(1, min(NEIGHBOURS, n - 1) + 1):
        if distance > 1:
            shared = np.minimum(shared[:-1], step[distance - 1:])
        left = np.flatnonzero(shared >= int(np.log2(distance)))
        if not len(left):
            break
        if distance == NEIGHBOURS:
            crowd[left] += 1
            np.subtract.at(crowd, left + distance + 1, 1)
        left = left[np.count_nonzero(order[left, PREFIX_BYTES:] == order[left + distance, PREFIX_BYTES:], axis=1) >= agreeing]
        reach[left] = left + distance
        linked[left] = linked[left + distance] = True
    ends = np.flatnonzero(np.maximum.accumulate(reach) <= np.arange(n)) + 1
    blocks = []
    for a, b in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
        if b - a > 1:
            members = node[a:b][linked[a:b]]
            blocks += [members[s:s + 2 * NEIGHBOURS] for s in range(0, max(1, len(members) - NEIGHBOURS), NEIGHBOURS)]
    return blocks, np.cumsum(crowd[:-1]) > 0


def _crowd_names(tree: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each tree's prefix; its last seven bits are the tree."""
    prefix = np.ascontiguousarray(order[:, :PREFIX_BYTES]).view(np.uint64)[:, 0]
    return (mix(prefix) & ~np.uint64(127) | tree.astype(np.uint64)).view(np.int64)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of byte strings of one length as the rows of a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def candidate_blocks(signatures: DataFrame, agreeing: int, trees: int) -> DataFrame:
    """``block`` and ``node``: small groups of documents that may be near duplicates.

    Each of the forest's trees sorts all signatures in its own order. A range of a sorted order is one
    task's work, however many documents look alike. Rows with ``crowded`` are no such group: they list the
    documents that share a tree's whole prefix where too many do, or where the border of a range may part
    them. :func:`crowd_blocks` compares these.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signature = _matrix(batch.column(1), np.uint16)
                for tree in range(trees):
                    order = pa.array([s.tobytes() for s in tree_order(signature, tree)], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(signature), tree, np.int32)), order, batch.column(0)], names=["tree", "order", "node"])

    def groups(names: np.ndarray, nodes: np.ndarray, crowded: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(nodes, pa.int64()), pa.array(np.full(len(nodes), crowded))],
                                          names=["block", "node", "crowded"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            if not table.num_rows:
                continue
            tree, order, node = table.column(0).to_numpy(), _matrix(table.column(1), np.uint8), table.column(2).to_numpy()
            blocks, crowded = _neighbour_blocks(tree, order, node, agreeing)
            crowds = _crowd_names(tree, order)
            # A crowd may go on in the range before or after this one.
            crowded |= (crowds == crowds[-1]) | ((crowds == crowds[0]) & (kept is None))
            kept = table.slice(max(0, table.num_rows - NEIGHBOURS)).combine_chunks()
            if blocks:
                names = [int(mix(b.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for b in blocks]
                yield groups(np.repeat(np.array(names), [len(b) for b in blocks]), np.concatenate(blocks), False)
            if crowded.any():
                yield groups(crowds[crowded], node[crowded], True)

    spread = signatures.select("content", "signature").mapInArrow(expand, "tree int, `order` binary, node long")
    return (spread.repartitionByRange("tree", "order", "node").sortWithinPartitions("tree", "order", "node")
            .mapInArrow(run, "block long, node long, crowded boolean").distinct())


def _compare_crowd(agreeing: int):
    """Blocks of the candidate pairs between the strangers of a crowd and its members, from one tile of both."""

    def compare(tile: pa.Table) -> pa.Table:
        tree = tile.column("crowd")[0].as_py() & 127 if tile.num_rows else 0
        node, label = tile.column("node").to_numpy(), tile.column("label").to_numpy()
        signature, asks = _matrix(tile.column("signature"), np.uint16), tile.column("asks").to_numpy()
        strangers, members = np.flatnonzero(asks), np.flatnonzero(~asks)
        strangers = strangers[np.argsort(label[strangers], kind="stable")]
        names, nodes = [], []
        for at in range(0, len(strangers), NEIGHBOURS):
            some = strangers[at:at + NEIGHBOURS]
            near = np.stack([np.count_nonzero(signature[members] == signature[q], axis=1) >= agreeing for q in some])
            near &= label[some][:, None] != label[members][None, :]
            q, m = np.nonzero(near)
            for earlier in range(0, TREE_HASHES * tree, TREE_HASHES):  # a pair that shares an earlier crowd was compared there
                own = slice(earlier, earlier + TREE_HASHES)
                new = (signature[some[q], own] != signature[members[m], own]).any(1)
                q, m = q[new], m[new]
            found = np.unique(m)
            for j in range(0, len(found), 2 * NEIGHBOURS):
                part = found[j:j + 2 * NEIGHBOURS]
                block = np.unique(np.concatenate([node[some[np.unique(q[np.isin(m, part)])]], node[members[part]]]))
                names.append(np.full(len(block), mix(block.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)))
                nodes.append(block)
        empty = np.zeros(0, np.int64)
        return pa.table({"block": np.concatenate([empty, *names]), "node": np.concatenate([empty, *nodes])})

    return compare


def crowd_blocks(crowds: DataFrame, labels: DataFrame, signatures: DataFrame, agreeing: int) -> DataFrame:
    """``block`` and ``node`` for the candidate pairs that lie too far apart in crowded parts of a sorted order.

    Most of a crowd usually is one component by now (``labels``). Only the others, its strangers, are
    compared with all members, in tiles of bounded size.
    """
    members = (crowds.select(F.col("block").alias("crowd"), "node").join(labels, "node", "left")
               .withColumns({"label": F.coalesce("label", "node"), "salt": F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int")}))
    parts = members.groupBy("crowd", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = (parts.groupBy("crowd").agg(F.sum("n").alias("size"), F.max("n").alias("largest"), F.max_by("label", F.struct("n", "label")).alias("main"))
             .where("size > largest")
             .select("crowd", "main", F.ceil(F.col("size") / CROWD_TILE).alias("rows"), F.ceil((F.col("size") - F.col("largest")) / CROWD_TILE).alias("columns"),
                     F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    spot = F.xxhash64("node", F.lit("tile"))
    found = (members.join(mixed, ["crowd", "salt"]).join(signatures.select(F.col("content").alias("node"), "signature"), "node")
             .withColumns({"row": F.pmod(spot, "rows"), "column": F.pmod(spot, "columns")}))
    columns = ["crowd", "node", "label", "signature"]
    everyone = found.select(*columns, F.lit(False).alias("asks"), "row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column"))
    strangers = found.where("label <> main").select(*columns, F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), "column")
    return everyone.unionByName(strangers).groupBy("crowd", "row", "column").applyInArrow(_compare_crowd(agreeing), "block long, node long").distinct()


def _confirm_links(threshold: int):
    """Per block, the links between its documents, reduced to one link per document but the first of a component."""

    def confirm(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        codes = np.concatenate(sets)
        by = np.argsort(codes, kind="stable")
        owner, codes = owner[by], codes[by]
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        times = np.diff(np.append(first, len(codes)))
        # Shingles that all or only one of the sets hold need no matrix.
        open_ = np.flatnonzero((times > 1) & (times < len(sets)))
        column = np.full(len(first), -1)
        column[open_] = np.arange(len(open_))
        column = np.repeat(column, times)
        owner, column = owner[column >= 0], column[column >= 0]
        shared = np.full((len(sets), len(sets)), np.count_nonzero(times == len(sets)))
        for at in range(0, len(open_), 1 << 14):
            i, j = np.searchsorted(column, [at, at + (1 << 14)])
            part = np.zeros((len(sets), min(1 << 14, len(open_) - at)), np.float32)
            part[owner[i:j], column[i:j] - at] = 1
            shared += (part @ part.T).astype(np.int64)
        np.fill_diagonal(shared, size)
        linked = 100 * shared >= threshold * (size[:, None] + size[None, :] - shared)
        label = np.arange(len(sets))
        while True:  # each document takes the smallest label among its links
            least = np.where(linked, label[None, :], len(sets)).min(1)
            if (least == label).all():
                break
            label = least
        far = np.flatnonzero(label != np.arange(len(sets)))
        return pa.table({"a": nodes[label[far]], "b": nodes[far]})

    return confirm


def confirmed_links(docs: DataFrame, contents: DataFrame, blocks: DataFrame, size: int, threshold: int, key: str, text: str) -> DataFrame:
    """Links (a, b) between the documents of each block, by their whole shingle sets."""
    needed = contents.join(blocks.select(F.col("node").alias("content")).distinct(), "content", "left_semi").select("row", "content")
    texts = docs.select(row_key(key, text).alias("row"), F.col(text).alias("text")).join(needed, "row")

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, codes, first in _shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array([codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                    names=["node", "shingles"])

    sets = texts.select("content", "text").mapInArrow(shingle_sets, "node long, shingles binary").dropDuplicates(["node"])
    return blocks.join(sets, "node").groupBy("block").applyInArrow(_confirm_links(threshold), "a long, b long")


def find_near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``n_shingles`` and the smallest ``key`` of its near-duplicate component.

    Texts are lower-cased (A-Z) and split at white space. Two texts are linked if their sets of
    ``size``-word shingles share at least ``threshold`` percent of their union. Copies of one set are
    handled as one document. The forest finds the candidates, in crowded regions by comparing all that
    are not yet in one component; whole sets confirm each link. A text
    without words is linked with nothing. Rows without key take their component's smallest key, null
    if all lack one. Repeated rows are copies of one document.
    """
    length = signature_length(threshold)
    signed = materialize(sign_documents(docs, size, length, key, text))
    full = signed.where("n_shingles > 0")
    contents = full.groupBy("content").agg(F.min(key).alias("least"), F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"),
                                           F.first("signature").alias("signature")).checkpoint()
    found = candidate_blocks(contents, least_agreeing(threshold, COMPARED), trees_for(threshold)).checkpoint()
    blocks = found.where("NOT crowded").select("block", "node")
    labels = connected_components(confirmed_links(docs, contents, blocks, size, threshold, key, text))
    rest = crowd_blocks(found.where("crowded"), labels, contents, least_agreeing(threshold, length)).checkpoint()
    if not rest.isEmpty():
        links = confirmed_links(docs, contents, rest, size, threshold, key, text)
        labels = connected_components(links.union(labels.select("node", "label")))
    labels = labels.withColumnRenamed("node", "content")
    groups = contents.join(labels, "content", "left").where("copies > 1 OR label IS NOT NULL").withColumn("label", F.coalesce("label", "content"))
    least = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    members = groups.join(least, "label").select("content", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (signed.withColumn("salt", F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int"))
            .withColumn("content", F.when(F.col("n_shingles") > 0, F.col("content")))
            .join(members, ["content", "salt"], "left")
            .select(key, "row", "n_shingles", F.coalesce("component_id", key).alias("component_id")))


def near_duplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all ``documents`` whose sets of three-word shingles are at least 85 percent alike."""
    found = find_near_duplicates(read_table(spark, data_dir, "documents"), size=3, threshold=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate component, with its columns as they are; repeated rows once."""
    kept = (find_near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("row").agg(F.count(F.lit(1)).alias("_copies")).select(F.col("row").alias("_row"), "_copies"))
    rows = docs.withColumn("_row", row_key("doc_id", "text")).join(kept, "_row")
    once, again = rows.where("_copies = 1"), rows.where("_copies > 1").dropDuplicates(["_row"])
    return once.unionByName(again).select(*(F.col(c) for c in docs.columns))
