import numpy as np
import pytest

from shiftlens.operators import metrics as M


def brute_auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert M.roc_auc(df, []).first().roc_auc == pytest.approx(0.875)


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in ("a", "b"):
        for _ in range(3000):
            y = int(rng.random() < 0.4)
            s = float(np.round(np.clip(rng.normal(0.55 if y else 0.45, 0.2), 0, 1), 3))
            rows.append((g, y, s))
    rows.append(("c", 1, 0.7))  # a group with one class only
    return rows, spark.createDataFrame(rows, "g string, label int, score double")


def test_exact_auc_matches_brute_force(scored):
    rows, df = scored
    got = {r.g: r for r in M.roc_auc(df, ["g"]).collect()}
    for g in ("a", "b"):
        labels = [y for k, y, _ in rows if k == g]
        scores = [s for k, _, s in rows if k == g]
        assert got[g].roc_auc == pytest.approx(brute_auc(labels, scores), abs=1e-12)
    assert got["c"].roc_auc is None and got["c"].negatives == 0


def test_auc_unchanged_by_increasing_transform(scored):
    from pyspark.sql import functions as F
    _, df = scored
    a = {r.g: r.roc_auc for r in M.roc_auc(df, ["g"]).collect()}
    b = {r.g: r.roc_auc for r in M.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3) - 7), ["g"]).collect()}
    assert a["a"] == pytest.approx(b["a"], abs=1e-12)


def test_approximate_auc_within_bound(scored):
    _, df = scored
    exact = {r.g: r.roc_auc for r in M.roc_auc(df, ["g"]).collect()}
    approx = {r.g: r for r in M.roc_auc_approx(df, ["g"]).collect()}
    for g in ("a", "b"):
        assert abs(approx[g].roc_auc - exact[g]) <= 0.002
    assert approx["c"].roc_auc is None


def test_confusion_rates_and_zero_denominators(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, predicted int")
    r = M.rates(M.confusion(df, [])).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 0, 1, 1)
    assert r.precision == 1.0 and r.recall == 0.5 and r.accuracy == 0.75
    none_pos = spark.createDataFrame([(0, 0)], "label int, predicted int")
    z = M.rates(M.confusion(none_pos, [])).first()
    assert (z.precision, z.recall, z.f1_score) == (0.0, 0.0, 0.0)


def test_threshold_sweep_is_monotone_and_exact(scored):
    rows, df = scored
    ts = [round(0.05 * k, 2) for k in range(1, 20)]
    out = sorted((r.threshold, r.tp, r.fp) for r in M.threshold_sweep(df.where("g = 'a'"), [], ts).collect())
    flagged = [tp + fp for _, tp, fp in out]
    assert all(a >= b for a, b in zip(flagged, flagged[1:]))
    t, tp, fp = out[9]
    assert tp == sum(1 for k, y, s in rows if k == "a" and y == 1 and s >= t)


def test_predictor_without_probabilities_scores_the_mean_of_its_recalls(spark):
    rows = [("m", i % 3 != 0, i / 50, i % 4 != 0) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, y boolean, s double, r boolean").selectExpr("k", "int(y) AS label", "s", "int(s >= 0.4) AS p", "int(r) AS r")
    got = {r.predictor: r for r in M.compare_predictors(df, {"model": ("s", "p"), "rule": ("r", "r")}, ["k"]).collect()}
    recalls = [sum(r == want for _, y, _, r in rows if y == want) / sum(y == want for _, y, _, _ in rows) for want in (True, False)]
    assert got["rule"].roc_auc == pytest.approx(sum(recalls) / 2) and got["rule"].recall == pytest.approx(recalls[0])
    assert {r.rows for r in got.values()} == {50}
