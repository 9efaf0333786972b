"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import nan_as_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder (``.parquet`` or ``.pq``) with NaN in float columns read as NULL."""
    return nan_as_null(spark.read.parquet(path))


def latest_version(df: DataFrame, key: Sequence[str] | str, version: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    Rows equal in key and version are re-deliveries of one record, so any of them may stand for
    the group. The ``row_number() = 1`` filter lets Spark keep only each task's best row per key
    before the shuffle, so re-deliveries and superseded versions are not shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns absent from ``df`` (exact, case-sensitive names), in the given order."""
    present = set(df.schema.fieldNames())
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail, naming every missing column, unless all ``required`` columns exist."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df
