"""Mixing sources to target weights along a curriculum that changes over the training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.text import row_key, text_of, word_count
from shiftlens.sources.tables import read_table

#: The most often that a document may be repeated.
MAX_EPOCHS = 3
#: Each source is laid out in 2 ** BLOCK_BITS blocks, so no task orders a whole source.
BLOCK_BITS = 12


def source_weights(sizes: DataFrame) -> DataFrame:
    """Default schedule: sources in code-point order, null last, weigh 1, 2, 3 in turn.

    A source's weight runs linearly from ``weight * (1 - ramp)`` to ``weight * (1 + ramp)`` over the
    training run: every other source fades out while its neighbours fade in.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumns({"weight": (rank % 3 + 1).cast("double"), "ramp": F.when(rank % 2 == 0, 0.5).otherwise(-0.5)})


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: the words that each source supplies to a mix as large as all sources together.

    A source's share is its schedule integrated over the run, which is its weight. What exceeds
    ``max_epochs`` times the source is shared out again by weight until nothing exceeds it. All targets
    then are ``min(limit, level * weight)`` for one common level, the largest one found when sources are
    filled in the order in which they reach their limits.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - filled) / open_weight
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(limit.cast("double"), F.max("_level").over(everything) * F.col("weight")))
            .drop("_level"))


def training_position(demand: Column, ramp: Column) -> Column:
    """The time from 0 to 1 at which a source has supplied the share ``demand`` of its words.

    Inverts the integral ``t + ramp * (t * t - t)`` of a weight that changes linearly.
    """
    rest = F.lit(1.0) - ramp
    return F.when(demand <= 0, 0.0).otherwise(2 * demand / (rest + F.sqrt(rest * rest + 4 * ramp * demand)))


def plan_mix(docs: DataFrame, weights=source_weights, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per row of ``docs``: its size in words, its source's size and target, and the words that the mix takes.

    The documents of a source lie end to end in an order fixed by their content. The mix takes that
    sequence from its start, again and again, until the target is met; so the last document may be taken
    in part. ``position`` is when the first copy is due, null if none is. Documents without words take
    no part. Null sources form one source. Repeated rows are documents of their own.
    """
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    rows = docs.select("doc_id", "source", row_key("doc_id", "text").alias("row"), word_count(text_of()).alias("size"),
                       group.alias("_group")).withColumn("_block", F.shiftright("row", 64 - BLOCK_BITS)).checkpoint()
    blocks = rows.groupBy("_group", "_block").agg(F.first("source").alias("source"), F.sum("size").alias("_words"))
    sources = source_targets(weights(blocks.groupBy("_group").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))),
                             max_epochs).drop("source").checkpoint()
    before = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.select("_group", "_block", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_first"))
              .join(sources, "_group"))
    inside = Window.partitionBy("_group", "_block").orderBy("row", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    part = F.greatest(F.lit(0), F.least("size", wanted - F.col("_epochs") * F.col("source_size") - F.col("_at")))
    return (rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(blocks, ["_group", "_block"])
            .withColumns({"_at": F.col("_first") + F.col("_inside"), "_epochs": epochs})
            .withColumn("taken", (F.col("_epochs") * F.col("size") + part).cast("long"))
            .withColumn("position", F.when(F.col("taken") > 0, training_position(F.col("_at") / F.col("target"), F.col("ramp"))))
            .select("doc_id", "row", "size", "source_size", "target", "taken", "position", "ramp", F.col("_at").alias("offset")))


def mix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``, range-sorted by the position at which each is first due."""
    return (plan_mix(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "position")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def mix_documents(docs: DataFrame, weights=source_weights, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed training set: each document as often as the mix takes it, in training order.

    A last copy that the mix takes in part is kept whole if at least half of it is wanted, else left
    out. Columns stay as they are.
    """
    plan = plan_mix(docs, weights, max_epochs).where("taken > 0")
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    due = (plan.withColumn("_copies", copies).where("_copies > 0").groupBy("row")
           .agg(*(F.first(c).alias(c) for c in ("_copies", "offset", "source_size", "target", "ramp"))))
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), row_key("doc_id", "text").alias("row"))
    demand = (F.col("offset") + F.col("_epoch") * F.col("source_size")) / F.col("target")
    return (keyed.join(due, "row")
            .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn("_position", training_position(F.least(demand, F.lit(1.0)), F.col("ramp")))
            .repartitionByRange("_position", "row").sortWithinPartitions("_position", "row")
            .select("_doc.*"))
