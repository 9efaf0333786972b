"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (a, b); nodes of one component share a label.

    Every round merges each node into its smallest neighbour and keeps the links between merged nodes,
    so the table shrinks by a constant factor while node keys are random, like hashes. Nothing but the
    emptiness of the remaining links reaches the driver.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("label"), F.least("a", "b").alias("into")).checkpoint()
        links = (links.join(merged.select(F.col("label").alias("a"), F.col("into").alias("_a")), "a")
                 .join(merged.select(F.col("label").alias("b"), F.col("into").alias("_b")), "b")
                 .where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct().checkpoint())
        labels = labels.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label")).checkpoint()
    return labels
