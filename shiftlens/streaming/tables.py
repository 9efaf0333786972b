"""A keyed table kept current by loads that can be repeated, in batches or streaming micro-batches.

Each load is one partition of the table's folder, and readers take the highest version of every key. So a load
costs as much as its own rows, however large the table is, and a repeated load replaces its partition by the same
rows. Old loads stay as history. Where loads arrive by the minute for years, a table format with MERGE (Delta Lake,
Apache Iceberg) keeps the number of folders down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftlens.session import path_exists
from shiftlens.sources.tables import latest_version

#: The partition column: the load that brought a row.
LOAD = "load_id"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str] | str, version: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.version = version

    def merge(self, rows: DataFrame, load: Column) -> None:
        """Apply ``rows``: each replaces the stored row of its key only if its version is higher.

        ``load`` names the load of each row. All loads in ``rows`` are written at once, each to its own
        partition, which replaces what an earlier attempt left there.
        """
        # Rebalancing packs small loads into few files and splits large ones over several tasks.
        (rows.withColumn(LOAD, load.cast("string")).hint("rebalance", LOAD)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).parquet(self.path))

    def read(self) -> DataFrame:
        """One row per key, its highest version; no rows before the first load."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return latest_version(self.spark.read.schema(self.schema).parquet(self.path).drop(LOAD), self.key, self.version)
