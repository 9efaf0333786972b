"""Quality of the deployed models, measured from the scoring log once decisions are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import encode_label
from shiftlens.operators import metrics as M
from shiftlens.plans import loan
from shiftlens.sources.tables import read_table

SWEEP_THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]


# DuckDB SQL: distinct requests with a score and a known label of the application's current revision.
SCORED_ROWS_CTE = f"""{loan.CURRENT_APPLICATIONS_CTE},
labels AS (SELECT Loan_ID, CASE WHEN regexp_replace(Loan_Status, '^\\s+|\\s+$', '', 'g') IN ('Y', '1') THEN 1
                               WHEN regexp_replace(Loan_Status, '^\\s+|\\s+$', '', 'g') IN ('N', '0') THEN 0 END AS label
           FROM cur),
req AS (SELECT DISTINCT * FROM score_log),
scored AS (SELECT r.*, l.label, CAST(r.score >= r.threshold AS INTEGER) AS predicted
           FROM req r JOIN labels l USING (Loan_ID) WHERE r.score IS NOT NULL AND l.label IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT model_version, count_if(label = 0 AND predicted = 0) AS tn, count_if(label = 0 AND predicted = 1) AS fp,
       count_if(label = 1 AND predicted = 0) AS fn, count_if(label = 1 AND predicted = 1) AS tp
FROM scored GROUP BY model_version
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_ROWS_CTE},
c AS (SELECT model_version, count_if(label = 0 AND predicted = 0) AS tn, count_if(label = 0 AND predicted = 1) AS fp,
             count_if(label = 1 AND predicted = 0) AS fn, count_if(label = 1 AND predicted = 1) AS tp
      FROM scored GROUP BY model_version)
SELECT model_version,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy
FROM c
"""

ROC_AUC_SQL = f"""
WITH {SCORED_ROWS_CTE},
per AS (SELECT model_version, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
        FROM scored GROUP BY model_version, score),
run AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY score
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per)
SELECT model_version, sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM run GROUP BY model_version
"""

PREDICT_THRESHOLD_SQL = """
SELECT DISTINCT request_id, model_version, score, threshold,
       CASE WHEN score IS NULL THEN NULL WHEN score >= threshold THEN 1 ELSE 0 END AS prediction
FROM score_log
"""

PREDICTION_TABLE_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT request_id, Loan_ID, model_version, CASE WHEN label = 1 THEN 'Y' ELSE 'N' END AS actual,
       CASE WHEN predicted = 1 THEN 'Y' ELSE 'N' END AS predicted,
       round(100 * score, 2) AS pct_y, round(100 * (1 - score), 2) AS pct_n
FROM scored
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_ROWS_CTE},
t AS (SELECT round(0.05 * k, 2) AS cut FROM range(1, 20) r(k)),
c AS (SELECT model_version, t.cut AS threshold, count_if(label = 1 AND score >= t.cut) AS tp,
             count_if(label = 0 AND score >= t.cut) AS fp, count_if(label = 0 AND score < t.cut) AS tn,
             count_if(label = 1 AND score < t.cut) AS fn
      FROM scored, t GROUP BY model_version, t.cut)
SELECT model_version, threshold, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score
FROM c
"""

RULE_VS_MODEL_SQL = f"""
WITH {SCORED_ROWS_CTE},
p AS (SELECT model_version, 'model' AS predictor, label, score AS s, predicted AS d FROM scored
      UNION ALL
      SELECT model_version, 'rule', label, CAST(coalesce(Credit_History = 1, false) AS DOUBLE), CAST(coalesce(Credit_History = 1, false) AS INTEGER)
      FROM scored JOIN cur USING (Loan_ID)),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_version, predictor, s) - 1) / 2.0 AS rk FROM p
      WINDOW w AS (PARTITION BY model_version, predictor ORDER BY s)),
c AS (SELECT model_version, predictor, count(*) AS n, sum(label) AS pos, n - pos AS neg, sum(CASE WHEN label = 1 THEN rk END) AS rs,
             count_if(label = 1 AND d = 1) AS tp, count_if(label = 0 AND d = 1) AS fp, count_if(label = 0 AND d = 0) AS tn,
             count_if(label = 1 AND d = 0) AS fn FROM r GROUP BY ALL)
SELECT model_version, predictor, n AS rows, CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2.0) / (pos * neg) END AS roc_auc,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_score, (tp + tn) / n AS accuracy
FROM c
"""


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id: retried requests are logged as identical rows and count once."""
    return read_table(spark, data_dir, "score_log").distinct()


def known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Loan_ID, label`` of current applications whose decision is known."""
    cur = loan.current(spark, data_dir).select(loan.ID, loan.LABEL)
    return cur.withColumn("label", encode_label(F.col(loan.LABEL))).where(F.col("label").isNotNull()).select(
        loan.ID, "label")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests with a score and a known label, with ``predicted`` at the threshold in force."""
    reqs = requests(spark, data_dir).where(F.col("score").isNotNull())
    rows = reqs.join(known_labels(spark, data_dir), loan.ID)
    return rows.withColumn("predicted", (F.col("score") >= F.col("threshold")).cast("int"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each deployed model's logged decisions against known decisions."""
    return M.confusion(scored_rows(spark, data_dir), ["model_version"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy per deployed model."""
    conf = M.confusion(scored_rows(spark, data_dir), ["model_version"])
    return M.rates(conf).select("model_version", "precision", "recall", "f1_score", "accuracy")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per deployed model, ties counting one half."""
    return M.roc_auc(scored_rows(spark, data_dir), ["model_version"])


def rule_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deployed model beside the plain rule that approves whoever meets the credit-history guidelines."""
    history = loan.current(spark, data_dir).select(loan.ID, F.coalesce((F.col("Credit_History") == 1).cast("int"), F.lit(0)).alias("rule"))
    rows = scored_rows(spark, data_dir).join(history, loan.ID)
    return M.compare_predictors(rows, {"model": ("score", "predicted"), "rule": ("rule", "rule")}, ["model_version"])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each registered model's measured ROC-AUC meets its promotion gate (missing AUC counts as 0)."""
    auc = M.roc_auc(scored_rows(spark, data_dir), ["model_version"])
    reg = read_table(spark, data_dir, "model_registry").select("model_version", "min_roc_auc")
    out = reg.join(auc.select("model_version", "roc_auc"), "model_version", "left")
    return out.select("model_version", "roc_auc", "min_roc_auc",
                      (F.coalesce(F.col("roc_auc"), F.lit(0.0)) >= F.col("min_roc_auc")).alias("passed"))


def performance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC, accuracy and F1 per deployed model and month of scoring."""
    rows = scored_rows(spark, data_dir).withColumn("month", F.trunc(F.to_date("scored_at"), "month"))
    keys = ["model_version", "month"]
    conf = M.rates(M.confusion(rows, keys))
    auc = M.roc_auc(rows, keys)
    return conf.join(auc, keys).select(
        *keys, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("rows"), "roc_auc", "accuracy",
        "f1_score")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC per deployed model and month within 0.002 of the exact value, without a sort."""
    rows = scored_rows(spark, data_dir).withColumn("month", F.trunc(F.to_date("scored_at"), "month"))
    return M.roc_auc_approx(rows, ["model_version", "month"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions of each deployed model at thresholds 0.05, 0.10, ..., 0.95."""
    return M.threshold_sweep(scored_rows(spark, data_dir), ["model_version"], SWEEP_THRESHOLDS)


def model_version_comparison(spark: SparkSession, data_dir: str,
                             pair: tuple[str, str] = (loan.PRIMARY_MODEL, loan.SHADOW_MODEL)) -> DataFrame:
    """Primary and shadow model compared on exactly the applications both scored."""
    reqs = requests(spark, data_dir).where(F.col("score").isNotNull() & F.col("model_version").isin(*pair))
    w = Window.partitionBy(loan.ID, "model_version").orderBy(F.col("scored_at").desc())
    latest = reqs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        loan.ID, "model_version", "score")
    both = latest.groupBy(loan.ID).agg(F.count_distinct("model_version").alias("_v")).where(
        F.col("_v") == len(pair)).select(loan.ID)
    common = latest.join(both, loan.ID).join(known_labels(spark, data_dir), loan.ID)
    auc = M.roc_auc(common, ["model_version"])
    means = common.groupBy("model_version").agg(F.count(F.lit(1)).alias("applications"),
                                                F.avg("score").alias("mean_score"))
    return means.join(auc, "model_version", "left").select("model_version", "applications", "roc_auc",
                                                            "mean_score")


def predict_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores turned into 0/1 decisions with the threshold in force for each request."""
    reqs = requests(spark, data_dir)
    pred = F.when(F.col("score").isNull(), F.lit(None).cast("int")).otherwise(
        (F.col("score") >= F.col("threshold")).cast("int"))
    return reqs.select("request_id", "model_version", "score", "threshold", pred.alias("prediction"))


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted decision text with both probabilities as percentages, per decided request."""
    rows = scored_rows(spark, data_dir)
    yn = lambda c: F.when(c == 1, F.lit("Y")).otherwise(F.lit("N"))
    return rows.select(
        "request_id", loan.ID, "model_version", yn(F.col("label")).alias("actual"),
        yn(F.col("predicted")).alias("predicted"),
        F.round(100 * F.col("score"), 2).alias("pct_y"), F.round(100 * (1 - F.col("score")), 2).alias("pct_n"))
