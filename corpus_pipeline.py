"""The training-corpus pipeline: raw documents in, a clean, mixed and sharded corpus out.

Each stage is a function of the session, the documents so far and the folder of the tables. Its result is
written as Parquet to shared storage and read again by the next, so a lost executor never costs more than
the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.llm.decontamination import drop_contaminated
from shiftlens.llm.mixing import mix_documents
from shiftlens.llm.near_duplicates import keep_one_of_each
from shiftlens.llm.quality import clean_documents
from shiftlens.llm.sharding import shard_documents
from shiftlens.session import job_dir
from shiftlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and documents that are repetitive, very short or little else than boilerplate."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat text of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights, in training order."""
    return mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to one of 16 shards."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
