import pytest
from pyspark.sql import functions as F

from shiftlens.operators import investigate as I

ORDER = {"income": 0, "loan_amount": 1, "home_ownership": 2}


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame(
        [("d", "income", "numerical", 0.28, 0.35, 0.001, True),
         ("d", "loan_amount", "numerical", 0.05, 0.02, 0.9, False),
         ("d", "home_ownership", "categorical", 0.45, None, None, True)],
        "b string, feature string, kind string, psi double, ks_stat double, ks_p_value double, is_drifted boolean")


def test_impact_and_auc_drop_with_importances(spark, scores):
    imp = spark.createDataFrame([("income", 0.6), ("loan_amount", 0.3), ("home_ownership", 0.1)],
                                "feature string, importance double")
    rows = I.impacts(scores, imp, ["b"])
    got = {r.feature: r.impact_score for r in rows.collect()}
    assert got == {"income": pytest.approx(0.168), "home_ownership": pytest.approx(0.045)}
    drop = I.auc_drop(rows, scores, ["b"]).first()
    assert drop.weighted_drift_impact == pytest.approx(0.213)
    assert drop.estimated_auc_drop == pytest.approx(0.032)
    sev = spark.range(1).select(I.severity(F.lit(2), F.lit(drop.estimated_auc_drop)).alias("s")).first().s
    assert sev == "HIGH"


def test_impact_without_model_uses_floor(spark, scores):
    rows = I.impacts(scores, None, ["b"])
    drop = I.auc_drop(rows, scores, ["b"]).first()
    assert drop.weighted_drift_impact == pytest.approx(0.073)
    assert drop.estimated_auc_drop == pytest.approx(0.015)


def test_ranking_and_hypotheses(spark, scores):
    ranks = I.ranked_shifts(scores, ["b"], ORDER)
    assert [r.feature for r in ranks.orderBy("rank").collect()] == ["home_ownership", "income"]
    inc = spark.createDataFrame([("d", 2), ("e", 0)], "b string, num_drifted int")
    hyps = {(r.b, r.hypothesis_id): r for r in I.hypotheses(inc, ranks, ["b"]).collect()}
    assert hyps[("d", "HYP-001")].confidence == "HIGH" and hyps[("d", "HYP-002")].confidence == "MEDIUM"
    assert hyps[("d", "HYP-001")].features == ["home_ownership", "income"]
    assert hyps[("e", "HYP-000")].features == []
    acts = I.actions(inc, ["b"]).collect()
    assert [a.action for a in sorted(acts, key=lambda a: a.position)] == ["audit_ingestion", "retrain",
                                                                         "adjust_threshold"]
    assert "2" in [a.text for a in acts if a.action == "retrain"][0]


def test_mean_shift_directions(spark, scores):
    base = spark.createDataFrame([("income", 50000.0)], "feature string, mean double")
    batch = spark.createDataFrame([("d", "income", 80000.0)], "b string, feature string, mean double")
    got = {r.feature: r for r in I.mean_shifts(scores, base, batch, ["b"]).collect()}
    assert got["income"].pct_change == 60.0 and got["income"].direction == "increased"
    assert got["home_ownership"].direction == "shifted" and got["home_ownership"].pct_change is None


def test_source_column_longest_match(spark):
    df = spark.createDataFrame([("Property_Area_Urban",), ("Credit_History",), ("feature_3",)], "f string")
    cols = ["Property", "Property_Area", "Credit_History"]
    assert [r.s for r in df.select(I.source_column(F.col("f"), cols).alias("s")).collect()] == [
        "Property_Area", "Credit_History", "feature_3"]


def test_summaries_name_means_or_top_category(spark, scores):
    base = spark.createDataFrame([("income", 1234567.891)], "feature string, mean double")
    batch = spark.createDataFrame([("d", "income", 2.5)], "b string, feature string, mean double")
    tops = spark.createDataFrame([("d", "home_ownership", "RENT, é", 66.66)], "b string, feature string, top_category string, top_pct double")
    got = {r.feature: r for r in I.shift_summaries(scores, base, batch, tops, ["b"]).collect()}
    assert set(got) == {"income", "home_ownership"}
    assert got["income"].summary == "The mean of income decreased from 1234567.89 to 2.50." and got["income"].top_category is None
    assert got["home_ownership"].summary == "The most frequent value of home_ownership is RENT, é, with 66.7 percent of the batch."
