"""Jobs whose category lists grow with the data, and reruns that replace what they wrote."""

import json

import pytest
from pyspark.sql import functions as F

from shiftlens.operators.drift import categorical_scores
from shiftlens.operators.prepare import Preprocessor
from shiftlens.plans import investigate


def test_hundreds_of_thousands_of_categories(spark):
    n = 220_000
    freqs = spark.range(n).select(F.lit("c").alias("feature"), F.concat(F.lit("v"), "id").alias("category"), F.lit(1 / n).alias("frequency"))
    batch = spark.range(10).select(F.lit("d").alias("day"), F.concat(F.lit("v"), "id").alias("c"))
    row = categorical_scores(batch, freqs, spark.createDataFrame([("c",)], "feature string"), ["c"], ["day"]).first()
    # ten categories hold a tenth of the batch each, all others none of it
    assert row.dof == n - 1 and row.chi2_stat == pytest.approx(n - 10, rel=1e-6)

    rows = spark.range(n).select(F.col("id").cast("double").alias("x"), F.concat(F.lit("v"), "id").alias("c"))
    state = {r.feature: r for r in Preprocessor(["x"], ["c"], one_hot=False).fit(rows).state.collect()}
    assert state["x"].fill_num == (n - 1) / 2 and state["c"].fill_cat == "v0"


def test_one_hot_of_many_categories(spark):
    fitted = Preprocessor([], ["c"]).fit(spark.range(20_000).select(F.format_string("%05d", "id").alias("c")))
    got = [r.features for r in fitted.transform(spark.createDataFrame([("00007",), ("none",)], "c string")).collect()]
    assert [len(v) for v in got] == [20_000, 20_000] and got[0].index(1.0) == 7 and sum(got[0]) == 1 and sum(got[1]) == 0


def test_missing_scores_stay_in_the_incident_document(spark):
    scores = spark.createDataFrame([("d", "Gender", "categorical", 0.0, None, None, None, None, False)],
                                   "day string, feature string, kind string, psi double, ks_stat double, ks_p_value double, chi2_stat double, chi2_p_value double, is_drifted boolean")
    incident = spark.createDataFrame([("d", "inc_1", [], 3)], "day string, incident_id string, drifted_features array<string>, batch_sample_size long")
    doc = json.loads(investigate.incident_documents(scores, incident, ["day"]).first()["json"])
    assert doc["drift_scores"]["Gender"] == {"type": "categorical", "psi": 0.0, "chi2_stat": None, "chi2_p_value": None, "is_drifted": False}


def test_rerun_removes_the_report_of_a_day_without_drift(spark, tmp_path):
    incidents = spark.createDataFrame([("a",), ("b",)], "incident_id string")
    schema = "incident_id string, severity string, report string"
    for drifted in (["a", "b"], ["b"]):
        reports = spark.createDataFrame([(i, "HIGH", "text") for i in drifted], schema)
        investigate.write_reports(investigate.with_every_incident(reports, incidents), str(tmp_path / "r"))
    assert [r.incident_id for r in investigate.read_reports(spark, str(tmp_path / "r")).collect()] == ["b"]
