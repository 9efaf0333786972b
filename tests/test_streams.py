"""The keyed table and the streaming jobs: repeats, late rows and restarts leave the result as it should be."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftlens.plans import drift
from shiftlens.sources.tables import read_table
from shiftlens.streaming.tables import KeyedTable

SCHEMA = "id string, version int, value double"


def test_keyed_table_keeps_highest_versions_whatever_the_order_and_repeats(spark, tmp_path):
    first = spark.createDataFrame([("a", 2, 2.0), ("b", 1, 1.0), ("b", 1, 1.0)], SCHEMA)
    late = spark.createDataFrame([("a", 1, 9.0), ("b", 3, 3.0), ("c", 1, None)], SCHEMA)
    table = KeyedTable(spark, str(tmp_path / "table"), first.schema, "id", "version")
    assert table.read().count() == 0
    for load, rows in enumerate([first, late, late.limit(0)]):
        table.merge(rows, F.lit(load))
    expected = [("a", 2, 2.0), ("b", 3, 3.0), ("c", 1, None)]
    assert sorted(map(tuple, table.read().collect())) == expected
    stored = spark.read.parquet(table.path).count()
    table.merge(late, F.lit(1))
    assert sorted(map(tuple, table.read().collect())) == expected
    assert spark.read.parquet(table.path).count() == stored


def test_merge_writes_each_load_to_its_own_partition(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 5.0)], SCHEMA)
    table = KeyedTable(spark, str(tmp_path / "table"), rows.schema, "id", "version")
    table.merge(rows, F.when(F.col("id") == "a", F.col("version")))
    assert len(list((tmp_path / "table").glob("load_id=*"))) == 3  # 1, 2 and rows without a load
    assert sorted(map(tuple, table.read().collect())) == [("a", 2, 2.0), ("b", 1, 5.0)]


@pytest.mark.data
def test_stored_baselines_score_months_without_any_value(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "applications")
    march = F.trunc(F.to_date("applied_at"), "month") == F.lit(dt.date(2025, 3, 1))
    log.withColumn("LoanAmount", F.when(~march, F.col("LoanAmount"))).write.parquet(str(tmp_path / "applications.parquet"))
    read_table(spark, small_dir, "baseline_docs").write.parquet(str(tmp_path / "baseline_docs.parquet"))
    scores = drift.drift_vs_stored_baseline(spark, str(tmp_path)).where("feature = 'LoanAmount'").toPandas()
    months = scores.groupby("baseline_id")["month"].nunique()
    assert (months == 12).all()
    empty = scores[scores["month"].astype(str) == "2025-03-01"]
    assert (empty["psi"] == 0).all() and not empty["is_drifted"].any()
