"""Investigation, reporting and the daily monitoring run over 2025 application batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import investigate as I
from shiftlens.operators.drift import incidents as roll_up
from shiftlens.operators.profile import category_counts, numeric_profile
from shiftlens.plans import drift as PD
from shiftlens.plans import loan
from shiftlens.session import job_dir, materialize
from shiftlens.sources.tables import read_table

KEYS = PD.BATCH_KEYS

FEATURE_IMPORTANCES_SQL = """
WITH e AS (SELECT model_version, unnest(importances, recursive := true) FROM model_registry)
SELECT model_version, feature, importance,
       CASE WHEN sum(importance) OVER (PARTITION BY model_version) <> 0
            THEN importance / sum(importance) OVER (PARTITION BY model_version) END AS share
FROM e
"""

TOP_CATEGORY_SQL = f"""
WITH {loan.CURRENT_APPLICATIONS_CTE},
cnt AS (SELECT batch_date, feature, v, count(*) AS c FROM bat_cat WHERE v IS NOT NULL GROUP BY ALL)
SELECT batch_date, feature, arg_min(v, (-c, v)) AS top_category, 100.0 * max(c) / sum(c) AS top_pct
FROM cnt GROUP BY batch_date, feature
"""


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered model's importances by input name with each input's share of the total."""
    return I.importance_shares(read_table(spark, data_dir, "model_registry"))


def importance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot input importances summed back to their source application column, per model."""
    return I.rolled_up_importances(read_table(spark, data_dir, "model_registry"), loan.FEATURES)


def deployed_importances(spark: SparkSession, data_dir: str, model: str = loan.DEPLOYED_MODEL) -> DataFrame:
    """``feature, importance`` of the deployed model, one-hot inputs summed per source column."""
    reg = read_table(spark, data_dir, "model_registry").where(F.col("model_version") == model)
    return I.rolled_up_importances(reg, loan.FEATURES).select("feature", "importance")


@dataclass
class Investigation:
    ctx: PD.DriftContext
    scores: DataFrame
    incidents: DataFrame


def _scored(spark: SparkSession, data_dir: str) -> Investigation:
    ctx = PD.context(spark, data_dir)
    scores = materialize(PD.daily_scores(ctx))
    inc = roll_up(scores, ctx.batches, KEYS, PD.FEATURE_ORDER)
    return Investigation(ctx, scores, inc)


def _batch_means(ctx: PD.DriftContext) -> DataFrame:
    return numeric_profile(ctx.batches, loan.NUMERIC, KEYS).select(*KEYS, "feature", "mean")


def mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of the mean and its direction for each drifted feature of each daily batch."""
    inv = _scored(spark, data_dir)
    return I.mean_shifts(inv.scores, inv.ctx.profile, _batch_means(inv.ctx), KEYS)


def shift_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per drifted feature of each daily batch, naming both means or the top category."""
    inv = _scored(spark, data_dir)
    tops = I.top_categories(category_counts(inv.ctx.batches, loan.CATEGORICAL, KEYS), KEYS)
    return I.shift_summaries(inv.scores, inv.ctx.profile, _batch_means(inv.ctx), tops, KEYS)


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent category of each categorical feature per daily batch, and its share."""
    b = loan.batches(loan.current(spark, data_dir))
    return I.top_categories(category_counts(b, loan.CATEGORICAL, KEYS), KEYS)


def rank_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drifted features of each daily batch ranked by PSI, then KS distance."""
    return I.ranked_shifts(_scored(spark, data_dir).scores, KEYS, PD.FEATURE_ORDER)


def _impacts(spark: SparkSession, data_dir: str, inv: Investigation) -> DataFrame:
    return I.impacts(inv.scores, deployed_importances(spark, data_dir), KEYS)


def feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drifted feature's PSI weighted by the deployed model's importance of it."""
    inv = _scored(spark, data_dir)
    return _impacts(spark, data_dir, inv).drop("_impact")


def estimated_auc_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic ROC-AUC loss of the deployed model per daily batch from its weighted drift."""
    inv = _scored(spark, data_dir)
    return I.auc_drop(_impacts(spark, data_dir, inv), inv.incidents, KEYS)


def hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based root-cause hypotheses per daily incident, naming its top three drifted features."""
    inv = _scored(spark, data_dir)
    return I.hypotheses(inv.incidents, I.ranked_shifts(inv.scores, KEYS, PD.FEATURE_ORDER), KEYS)


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineering actions for each daily batch that drifted."""
    return I.actions(_scored(spark, data_dir).incidents, KEYS)


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert severity per daily incident from its drifted-feature count and estimated AUC drop."""
    inv = _scored(spark, data_dir)
    drops = I.auc_drop(_impacts(spark, data_dir, inv), inv.incidents, KEYS)
    out = inv.incidents.join(drops, KEYS)
    return out.select(*KEYS, "num_drifted", "estimated_auc_drop",
                      I.severity(F.col("num_drifted"), F.col("estimated_auc_drop")).alias("severity"))


def _records(spark: SparkSession, data_dir: str, inv: Investigation, only_drifted: bool = False) -> DataFrame:
    scores = inv.scores
    incidents = inv.incidents
    if only_drifted:
        incidents = incidents.where(F.col("has_drift"))
    ranks = I.ranked_shifts(scores, KEYS, PD.FEATURE_ORDER)
    shifts = I.mean_shifts(scores, inv.ctx.profile, _batch_means(inv.ctx), KEYS)
    imp = _impacts(spark, data_dir, inv)
    hyps = I.hypotheses(incidents, ranks, KEYS)
    drops = I.auc_drop(imp, incidents, KEYS)
    acts = I.actions(incidents, KEYS)
    return I.investigation_records(incidents, shifts, ranks, imp, hyps, drops, acts, KEYS)


def investigate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested investigation record per daily incident."""
    inv = _scored(spark, data_dir)
    return _records(spark, data_dir, inv)


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investigated incident rendered as five-section Markdown."""
    rec = investigate(spark, data_dir)
    return rec.select(*KEYS, "incident_id", "severity", I.render_report(rec).alias("report"))


def incident_documents(scores: DataFrame, incidents: DataFrame, keys: list[str]) -> DataFrame:
    """``incident_id, json``: incident id, run timestamp, drifted features, per-feature scores, size."""
    keep_nulls = {"ignoreNullFields": "false"}
    num = F.to_json(F.struct(F.lit("numerical").alias("type"), "psi", "ks_stat", "ks_p_value", "is_drifted"), keep_nulls)
    cat = F.to_json(F.struct(F.lit("categorical").alias("type"), "psi", "chi2_stat", "chi2_p_value", "is_drifted"), keep_nulls)
    ordinal = F.create_map(*[x for f, i in PD.FEATURE_ORDER.items() for x in (F.lit(f), F.lit(i))])
    entries = scores.select(
        *keys, ordinal[F.col("feature")].alias("_o"),
        F.concat(F.regexp_extract(F.to_json(F.array("feature")), r"^\[(.*)\]$", 1), F.lit(": "),
                 F.when(F.col("kind") == "numerical", num).otherwise(cat)).alias("_e"))
    per = entries.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_o", "_e"))).alias("_es"))
    head = F.to_json(F.struct(
        "incident_id", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        "drifted_features", "batch_sample_size"))
    body = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(', "drift_scores": {'),
                    F.array_join(F.transform("_es", lambda s: s["_e"]), ", "), F.lit("}}"))
    return incidents.join(per, keys, "left").withColumn(
        "_es", F.coalesce("_es", F.array().cast("array<struct<_o:int,_e:string>>"))).withColumn(
        "_head", head).select("incident_id", body.alias("json"))


def incident_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily incident as one JSON document, written as JSON lines and read back."""
    inv = _scored(spark, data_dir)
    docs = incident_documents(inv.scores, inv.incidents, KEYS)
    out = job_dir(spark, "incidents")
    docs.select("json").write.mode("overwrite").text(out)
    back = spark.read.text(out).select(F.col("value").alias("json"))
    return back.select(F.get_json_object("json", "$.incident_id").alias("incident_id"), "json")


def _write_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_reports(reports: DataFrame, path: str) -> None:
    """Store reports partitioned by incident_id; a rerun replaces the incidents it rewrites.

    Rows are first hash-partitioned on incident_id so each incident folder gets one file from one
    task instead of a file from every task; the partition count is fixed so that adaptive
    execution does not pack every folder's writer into one task.
    """
    (reports.repartition(_write_tasks(reports), "incident_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("incident_id").parquet(path))


def with_every_incident(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """``reports`` plus a row without report for each other incident, which replaces what an earlier run stored."""
    return incidents.select("incident_id").join(reports, "incident_id", "left")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored reports of incidents that have one."""
    return spark.read.parquet(path).where("report IS NOT NULL").select("incident_id", "severity", "report")


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored report per incident; running the job twice still leaves one row per incident."""
    rec = investigate(spark, data_dir)
    reports = materialize(rec.select("incident_id", "severity", I.render_report(rec).alias("report")))
    path = job_dir(spark, "report_store")
    write_reports(reports, path)
    write_reports(reports, path)
    return read_reports(spark, path)


def monitor_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily monitoring run.

    Scores every 2025 batch, investigates only the batches that drifted, and records an incident
    with severity for every batch. Writes per-feature scores and incident JSON partitioned by
    batch date and one report per incident; every write replaces only the batches it covers, so
    rerunning a day overwrites that day.
    """
    out = out_dir or job_dir(spark, "monitor")
    inv = _scored(spark, data_dir)
    # one task writes each batch's folder, so a date holds one file rather than one per task
    dyn = lambda df: df.repartition(_write_tasks(df), *KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    dyn(inv.scores).partitionBy(*KEYS).parquet(f"{out}/scores")
    docs = incident_documents(inv.scores, inv.incidents, KEYS).join(
        inv.incidents.select("incident_id", *KEYS), "incident_id")
    dyn(docs.select(*KEYS, "json")).partitionBy(*KEYS).text(f"{out}/incidents")
    drifted = _records(spark, data_dir, inv, only_drifted=True)
    write_reports(with_every_incident(drifted.select("incident_id", "severity", I.render_report(drifted).alias("report")), inv.incidents),
                  f"{out}/reports")
    drops = I.auc_drop(_impacts(spark, data_dir, inv), inv.incidents, KEYS)
    result = inv.incidents.join(drops, KEYS).select(
        *KEYS, "incident_id", "batch_sample_size", "has_drift", "drifted_features", "estimated_auc_drop",
        I.severity(F.col("num_drifted"), F.col("estimated_auc_drop")).alias("severity"))
    dyn(result).partitionBy(*KEYS).parquet(f"{out}/incident_table")
    return spark.read.parquet(f"{out}/incident_table").select(
        *KEYS, "incident_id", "batch_sample_size", "has_drift", "drifted_features", "estimated_auc_drop", "severity")
