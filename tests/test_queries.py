"""Jobs over the sample tables compared with reference SQL run by DuckDB, or with NumPy brute force."""

import datetime as dt
import math

import duckdb
import numpy as np
import pytest

from shiftlens.plans import drift, investigate, metrics, profiles

TABLES = ["applications", "score_log", "model_registry", "baseline_docs", "branches", "upload_lines"]

CASES = [
    ("current_applications", profiles.current_applications, profiles.CURRENT_APPLICATIONS_SQL, ["Loan_ID"]),
    ("encode_label", profiles.encode_label, profiles.ENCODE_LABEL_SQL, ["Loan_ID", "revision"]),
    ("drop_missing", profiles.drop_missing, profiles.DROP_MISSING_SQL, ["Loan_ID", "feature"]),
    ("missing_summary", profiles.missing_summary, profiles.MISSING_SUMMARY_SQL, ["column"]),
    ("class_distribution", profiles.class_distribution, profiles.CLASS_DISTRIBUTION_SQL, ["Loan_Status"]),
    ("numeric_profile", profiles.numeric_profile, profiles.NUMERIC_PROFILE_SQL, ["feature"]),
    ("quantile_profile", profiles.quantile_profile, profiles.QUANTILE_PROFILE_SQL, ["feature"]),
    ("categorical_profile", profiles.categorical_profile, profiles.CATEGORICAL_PROFILE_SQL, ["feature", "category"]),
    ("confusion_matrix", metrics.confusion_matrix, metrics.CONFUSION_MATRIX_SQL, ["model_version"]),
    ("classification_metrics", metrics.classification_metrics, metrics.CLASSIFICATION_METRICS_SQL, ["model_version"]),
    ("roc_auc", metrics.roc_auc, metrics.ROC_AUC_SQL, ["model_version"]),
    ("rule_vs_model", metrics.rule_vs_model, metrics.RULE_VS_MODEL_SQL, ["model_version", "predictor"]),
    ("predict_threshold", metrics.predict_threshold, metrics.PREDICT_THRESHOLD_SQL, ["request_id"]),
    ("prediction_table", metrics.prediction_table, metrics.PREDICTION_TABLE_SQL, ["request_id"]),
    ("threshold_sweep", metrics.threshold_sweep, metrics.THRESHOLD_SWEEP_SQL, ["model_version", "threshold"]),
    ("feature_importances", investigate.feature_importances, investigate.FEATURE_IMPORTANCES_SQL,
     ["model_version", "feature"]),
    ("top_category", investigate.top_category, investigate.TOP_CATEGORY_SQL, ["batch_date", "feature"]),
    ("categorical_psi", drift.categorical_psi, drift.CATEGORICAL_PSI_SQL, ["batch_date", "feature"]),
    ("chi_square", drift.chi_square, drift.CHI_SQUARE_SQL, ["batch_date", "feature"]),
]


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple, np.ndarray)) and isinstance(b, (list, tuple, np.ndarray)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, con, small_dir, name, job, sql, key):
    got = job(spark, small_dir)
    cols = got.columns
    want = con.execute(sql).df()
    assert sorted(want.columns) == sorted(cols)
    want = want[cols]
    spark_rows = {tuple(r[k] for k in key): r.asDict() for r in got.collect()}
    want_rows = {}
    for rec in want.to_dict("records"):
        rec = {k: (None if isinstance(v, float) and math.isnan(v) else v)
               for k, v in rec.items()}
        rec = {k: (v.date() if hasattr(v, "date") and k in ("batch_date", "month") else v) for k, v in rec.items()}
        rec = {k: (list(v) if isinstance(v, np.ndarray) else v) for k, v in rec.items()}
        want_rows[tuple(rec[k] for k in key)] = rec
    assert set(spark_rows) == set(want_rows), name
    bad = [(k, c, spark_rows[k][c], want_rows[k][c]) for k in want_rows for c in cols
           if not same(spark_rows[k][c], None if want_rows[k][c] is None else
                       (int(want_rows[k][c]) if isinstance(want_rows[k][c], (np.integer,)) else want_rows[k][c]))]
    assert not bad, bad[:5]


def brute_ks(ref, x):
    m, n = len(ref), len(x)
    if n < 2:
        return 0.0
    return max(max(abs((ref <= r).sum() / m - (x <= r).sum() / n), abs((ref < r).sum() / m - (x < r).sum() / n))
               for r in ref)


def test_numeric_drift_matches_brute_force(spark, con, small_dir):
    cur = con.execute("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Loan_ID ORDER BY revision DESC) rn "
                      "FROM applications) WHERE rn = 1").df()
    base = cur[cur.applied_at < "2025-01-01"]
    bat = cur[(cur.applied_at >= "2025-01-01") & (cur.applied_at < "2026-01-01")].copy()
    bat["batch_date"] = bat.applied_at.dt.date
    ks = {(r.batch_date, r.feature): r.ks_stat for r in drift.ks_statistic(spark, small_dir).collect()}
    psi = {(r.batch_date, r.feature): r.psi for r in drift.numeric_psi(spark, small_dir).collect()}
    assert set(ks) == set(psi)
    for f in ["ApplicantIncome", "LoanAmount", "Credit_History"]:
        v = base[f].dropna().to_numpy(dtype=float)
        v = v[~np.isnan(v)]
        ref = np.percentile(v, np.arange(101))
        raw = np.percentile(v, np.arange(11) * 10)
        edges = [raw[0]]
        for r in raw[1:]:
            edges.append(r if r > edges[-1] else edges[-1] + 1e-5)
        for day, g in list(bat.groupby("batch_date"))[:40]:
            x = g[f].to_numpy(dtype=float)
            x = x[~np.isnan(x)]
            assert ks[(day, f)] == pytest.approx(brute_ks(ref, x), abs=1e-9)
            if len(x):
                a = np.histogram(x, bins=edges)[0] / len(x)
                want = max(0.0, float(np.sum((a - 0.1) * np.log((a + 1e-4) / (0.1 + 1e-4)))))
            else:
                want = 0.0
            assert psi[(day, f)] == pytest.approx(want, abs=1e-9)


def test_channel_month_drift_matches_brute_force(spark, con, small_dir):
    cur = con.execute("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Loan_ID ORDER BY revision DESC) rn "
                      "FROM applications) WHERE rn = 1").df()
    base = cur[cur.applied_at < "2025-01-01"]
    bat = cur[(cur.applied_at >= "2025-01-01") & (cur.applied_at < "2026-01-01")].copy()
    bat["month"] = bat.applied_at.dt.to_period("M").dt.to_timestamp().dt.date
    got = {(r.channel, r.month, r.feature): r for r in drift.drift_by_channel_month(spark, small_dir).collect()}
    groups = list(bat.groupby(["channel", "month"]))
    assert {(c, m) for (c, m), _ in groups} == {(k[0], k[1]) for k in got}
    for f in ["ApplicantIncome", "LoanAmount"]:
        v = base[f].dropna().to_numpy(dtype=float)
        v = v[~np.isnan(v)]
        ref = np.percentile(v, np.arange(101))
        raw = np.percentile(v, np.arange(11) * 10)
        edges = [raw[0]]
        for r in raw[1:]:
            edges.append(r if r > edges[-1] else edges[-1] + 1e-5)
        for (channel, month), g in groups:
            x = g[f].to_numpy(dtype=float)
            x = x[~np.isnan(x)]
            row = got[(channel, month, f)]
            assert row.n == len(x)
            assert row.ks_stat == pytest.approx(round(brute_ks(ref, x), 5), abs=1e-5)
            if len(x):
                a = np.histogram(x, bins=edges)[0] / len(x)
                want = max(0.0, float(np.sum((a - 0.1) * np.log((a + 1e-4) / (0.1 + 1e-4)))))
                assert row.psi == pytest.approx(round(want, 5), abs=1e-5)
