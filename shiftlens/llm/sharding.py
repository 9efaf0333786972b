"""Stable sharding of documents with jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.sources.tables import read_table

#: Rows of a shard are numbered in this many independent blocks, so no task orders a whole shard.
BLOCKS_PER_SHARD = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every 64-bit key among ``shards``.

    A key leaves its shard only for a newly appended one, and there is no ring table to keep: each
    step draws from the key the next shard count at which it would move.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    open_ = np.arange(len(state))
    while len(open_):
        shard[open_] = jump[open_]
        state[open_] = state[open_] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[open_] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[open_] = ((shard[open_] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        open_ = open_[jump[open_] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a 64-bit key column."""

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return assign(key)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The stable key of a document: its id, or its text where the id is null."""
    return F.when(F.col(doc_id).isNotNull(), F.xxhash64(F.col(doc_id))).otherwise(F.xxhash64(F.col(text), F.lit(1)))


def number_rows(df: DataFrame, group: str, key: str, ties: list[str]) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``group``, in an order fixed by ``key``.

    Rows are numbered inside hash blocks of the group; a small table of block sizes gives each block
    its first number. One group may hold any share of the rows.
    """
    blocks = df.withColumn("_block", F.pmod(F.col(key), F.lit(BLOCKS_PER_SHARD)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = (blocks.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
             .select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(group, "_block").orderBy(key, *ties)
    return (blocks.withColumn("_at", F.row_number().over(inside) - 1)
            .join(first, [group, "_block"])
            .withColumn("slot", F.col("_first") + F.col("_at"))
            .drop("_block", "_first", "_at"))


def shard_table(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """One row per row of ``documents``: its shard among ``shards`` and its slot there.

    ``grown_shard`` is the shard after one more is appended: either the same or the new one. ``size``
    is the text's bytes plus one, so a null or empty text has size 1. A document without id is keyed
    by its text. Repeated rows share a shard and take neighbouring slots. An empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        document_key().alias("key"),
    ).checkpoint()
    placed = narrow.withColumns({"shard": shard_of(F.col("key"), shards), "grown_shard": shard_of(F.col("key"), shards + 1)})
    return number_rows(placed, "shard", "key", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def shard_documents(docs: DataFrame, shards: int = 16, files_per_shard: int = 4) -> DataFrame:
    """``docs`` with a ``shard`` column, laid out so that each output file holds rows of few shards.

    An existing column of that name is replaced. Every row is kept, with or without text.
    """
    key = document_key()
    return (docs.withColumn("shard", shard_of(key, shards))
            .repartition(F.col("shard"), F.pmod(key, F.lit(files_per_shard))))
