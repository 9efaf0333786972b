import warnings

import pytest
from shiftlens.session import data_version


def test_data_version_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    before = data_version(spark, path)
    assert data_version(spark, path) == before
    spark.range(5).write.mode("append").parquet(path)
    assert data_version(spark, path) != before
