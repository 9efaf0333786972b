import pytest
from pyspark.sql import functions as F

from shiftlens.operators import drift as D
from shiftlens.operators.profile import build_baseline, strict_edges

OWNERSHIP = {"RENT": 0.5, "MORTGAGE": 0.4, "OWN": 0.1}


def numeric_ref(spark, values):
    base = spark.createDataFrame([(float(v),) for v in values], "x double")
    profile, _ = build_baseline(base, ["x"], [])
    return D.numeric_reference(profile)


def batch_of(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def cat_scores(spark, counts, keys=("b",)):
    rows = [("1", c) for c, k in counts.items() for _ in range(k)]
    batch = batch_of(spark, rows, "b string, home string")
    freqs = spark.createDataFrame([("home", c, f) for c, f in OWNERSHIP.items()], "feature string, category string, frequency double")
    feats = spark.createDataFrame([("home",)], "feature string")
    return D.score_batches(batch, None, freqs, feats, [], ["home"], list(keys), digits=None).first()


def test_strict_edges(spark):
    row = spark.range(1).select(strict_edges(F.array(*[F.lit(float(v)) for v in [0, 0, 0, 1, 1]])).alias("e")).first()
    assert row.e == pytest.approx([0, 0.00001, 0.00002, 1, 1.00001])


def test_psi_whole_batch_out_of_range(spark):
    ref = numeric_ref(spark, range(100))
    batch = batch_of(spark, [("1", 1000.0 + i) for i in range(50)], "b string, x double")
    s = D.score_batches(batch, ref, None, None, ["x"], [], ["b"], digits=None).first()
    assert s.psi == pytest.approx(6.90875, abs=1e-5)
    assert s.is_drifted


def test_psi_whole_batch_in_one_bin(spark):
    ref = numeric_ref(spark, range(100))
    batch = batch_of(spark, [("1", 1.0)] * 30, "b string, x double")
    s = D.score_batches(batch, ref, None, None, ["x"], [], ["b"], digits=None).first()
    assert s.psi == pytest.approx(8.28940, abs=1e-5)


def test_tied_decile_quirk_and_empirical_fix(spark):
    values = [0.0] * 20 + [1.0] * 80
    ref = numeric_ref(spark, values)
    batch = batch_of(spark, [("1", v) for v in values], "b string, x double")
    s = D.score_batches(batch, ref, None, None, ["x"], [], ["b"], digits=None).first()
    assert s.psi == pytest.approx(7.05127, abs=1e-5)
    base = spark.createDataFrame([(v,) for v in values], "x double")
    shares = D.empirical_bin_shares(base, ref, ["x"])
    ref_emp = ref.drop("expected").join(shares, "feature")
    e = D.score_batches(batch, ref_emp, None, None, ["x"], [], ["b"], digits=None).first()
    assert e.psi == pytest.approx(0.0, abs=1e-12)


def test_ks_against_percentiles_and_p_value(spark):
    ref = numeric_ref(spark, range(101))
    same = batch_of(spark, [("1", float(v)) for v in range(101)], "b string, x double")
    s = D.score_batches(same, ref, None, None, ["x"], [], ["b"], digits=None).first()
    # p (n - 1) is not exact in floating point (0.29 * 100 < 29), so one point may sit a hair off
    assert s.ks_stat <= 1 / 101 + 1e-12
    assert s.ks_p_value == pytest.approx(1.0)
    shifted = batch_of(spark, [("1", float(v) + 60) for v in range(101)], "b string, x double")
    s = D.score_batches(shifted, ref, None, None, ["x"], [], ["b"], digits=None).first()
    assert s.ks_stat == pytest.approx(60 / 101, abs=1e-9)
    assert s.ks_p_value < 1e-10 and s.is_drifted


@pytest.mark.parametrize("counts,psi,chi2", [
    ({"RENT": 40, "MORTGAGE": 40, "OWN": 20}, 0.09157, 12.0),
    ({"OWN": 200}, 9.64793, 1800.0),
    ({"OWN": 180, "CONDO": 20}, 9.95442, 21422.162),
    ({"RENT": 50, "MORTGAGE": 39, "OWN": 10, "CONDO": 1}, 0.03908, 98.04480),
])
def test_categorical_psi_and_chi_square(spark, counts, psi, chi2):
    s = cat_scores(spark, counts)
    assert s.psi == pytest.approx(psi, abs=1e-5)
    assert s.chi2_stat == pytest.approx(chi2, rel=1e-6)


def test_chi_square_p_and_verdict_by_p_alone(spark):
    s = cat_scores(spark, {"RENT": 40, "MORTGAGE": 40, "OWN": 20})
    assert s.dof == 2
    assert s.chi2_p_value == pytest.approx(0.00248, abs=1e-5)
    assert s.psi < 0.2 and s.is_drifted


def test_chi_square_null_below_five_values(spark):
    s = cat_scores(spark, {"RENT": 2, "OWN": 2})
    assert s.chi2_stat is None and s.chi2_p_value is None


def test_all_null_batch_column_keeps_a_neutral_row(spark):
    ref = numeric_ref(spark, range(50))
    batch = batch_of(spark, [("1", None), ("1", None)], "b string, x double")
    s = D.score_batches(batch, ref, None, None, ["x"], [], ["b"], digits=None).first()
    assert (s.psi, s.ks_stat, s.ks_p_value, s.is_drifted) == (0.0, 0.0, 1.0, False)


def test_grouped_scores_equal_scores_of_each_batch(spark):
    ref = numeric_ref(spark, [float(i % 37) for i in range(300)])
    rows = [("a", float(i % 11)) for i in range(80)] + [("b", float(i % 37) * 1.3) for i in range(120)]
    both = batch_of(spark, rows, "b string, x double")
    together = {r.b: r for r in D.score_batches(both, ref, None, None, ["x"], [], ["b"]).collect()}
    for key in ("a", "b"):
        alone = D.score_batches(both.where(F.col("b") == key), ref, None, None, ["x"], [], ["b"]).first()
        assert (alone.psi, alone.ks_stat, alone.ks_p_value) == (together[key].psi, together[key].ks_stat,
                                                                 together[key].ks_p_value)


def test_incident_lists_drifted_features_in_baseline_order(spark):
    scores = spark.createDataFrame(
        [("d", "z", True), ("d", "a", True), ("d", "m", False), ("e", "a", False)],
        "b string, feature string, is_drifted boolean")
    batch = spark.createDataFrame([("d",), ("d",), ("e",)], "b string")
    inc = {r.b: r for r in D.incidents(scores, batch, ["b"], {"z": 0, "m": 1, "a": 2}, id_from=F.col("b")).collect()}
    assert inc["d"].drifted_features == ["z", "a"] and inc["d"].batch_sample_size == 2
    assert inc["e"].drifted_features == [] and not inc["e"].has_drift and inc["e"].incident_id == "inc_e"


def test_a_filter_on_p_values_leaves_their_work_spread_over_tasks(spark):
    sizes = spark.range(40).select("id", F.lit(0.3).alias("ks_stat"), F.lit(101).alias("m"), (F.col("id") + 5).alias("n"))
    drifted = D.with_ks_pvalue(sizes).where("ks_p_value < 0.05")
    assert 0 < drifted.count() < 40
    # Moved before the repartition, the filter would take the Python step with it.
    assert "ks_pvalue_udf" not in drifted._jdf.queryExecution().optimizedPlan().toString()
