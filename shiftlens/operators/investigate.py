"""Investigation of drift incidents: what moved, how much it matters, what to do.

All functions work on score tables keyed by batch keys (see :mod:`shiftlens.operators.drift`),
so one job investigates every incident at once. The AUC-drop estimate is a heuristic: a constant
times importance-weighted PSI, not a measurement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IMPACT_WEIGHT_WITHOUT_MODEL = 0.1
AUC_DROP_PER_IMPACT = 0.15
AUC_DROP_FLOOR_IMPACT = 0.1
AUC_DROP_CAP = 0.25


def explode_importances(registry: DataFrame) -> DataFrame:
    """``model_version, feature, importance``: one row per entry of each model's importance list."""
    return registry.select("model_version", F.inline(F.coalesce(
        F.col("importances"), F.array().cast("array<struct<feature:string,importance:double>>"))))


def importance_shares(registry: DataFrame) -> DataFrame:
    """``model_version, feature, importance, share`` with share = importance / the model's total."""
    imp = explode_importances(registry)
    totals = imp.groupBy("model_version").agg(F.sum("importance").alias("_total"))
    return imp.join(totals, "model_version").select(
        "model_version", "feature", "importance",
        F.when(F.col("_total") != 0, F.col("importance") / F.col("_total")).alias("share"))


def source_column(name: Column, columns: Sequence[str]) -> Column:
    """The source column an input name belongs to: the name itself or ``<column>_<category>``.

    The longest matching column wins; a name matching none stays itself.
    """
    expr = name
    for c in sorted(columns, key=len):
        expr = F.when((name == F.lit(c)) | name.startswith(c + "_"), F.lit(c)).otherwise(expr)
    return expr


def rolled_up_importances(registry: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``model_version, feature, importance`` with one-hot inputs summed into their source column."""
    imp = explode_importances(registry)
    return imp.groupBy("model_version", source_column(F.col("feature"), columns).alias("feature")).agg(
        F.sum("importance").alias("importance"))


def mean_shifts(scores: DataFrame, base_means: DataFrame, batch_means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, feature, kind, base_mean, batch_mean, pct_change, direction`` for drifted features.

    ``pct_change = round((b - m) / |m| * 100, 2)``; direction ``increased`` when positive, else
    ``decreased``; ``shifted`` with NULL change for categoricals, a zero or absent baseline
    mean, or no batch values.
    """
    d = scores.where(F.col("is_drifted")).select(*keys, "feature", "kind")
    d = d.join(F.broadcast(base_means.select("feature", F.col("mean").alias("base_mean"))), "feature", "left")
    d = d.join(batch_means.select(*keys, "feature", F.col("mean").alias("batch_mean")), [*keys, "feature"], "left")
    numeric = F.col("kind") == "numerical"
    ok = numeric & F.col("base_mean").isNotNull() & (F.col("base_mean") != 0) & F.col("batch_mean").isNotNull()
    pct = F.round((F.col("batch_mean") - F.col("base_mean")) / F.abs(F.col("base_mean")) * 100, 2)
    return d.select(
        *keys, "feature", "kind",
        F.when(numeric, F.col("base_mean")).alias("base_mean"), F.when(numeric, F.col("batch_mean")).alias("batch_mean"),
        F.when(ok, pct).alias("pct_change"),
        F.when(~ok, F.lit("shifted")).when(pct > 0, F.lit("increased")).otherwise(F.lit("decreased"))
        .alias("direction"))


def top_categories(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, feature, top_category, top_pct``: most frequent value, ties to the smallest."""
    agg = counts.groupBy(*keys, "feature").agg(
        F.min_by("category", F.struct((-F.col("count")).alias("c"), F.col("category").alias("v"))).alias("top_category"),
        F.max("count").alias("_top"), F.sum("count").alias("_n"))
    return agg.select(*keys, "feature", "top_category", (100.0 * F.col("_top") / F.col("_n")).alias("top_pct"))


def shift_summaries(scores: DataFrame, base_means: DataFrame, batch_means: DataFrame, tops: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One sentence per drifted feature: how its mean moved, or which category leads the batch.

    ``keys, feature, base_mean, batch_mean, top_category, top_pct, summary``; means are null for categorical
    features, the category for numeric ones.
    """
    shifts = mean_shifts(scores, base_means, batch_means, keys).select(*keys, "feature", "kind", "base_mean", "batch_mean")
    numeric = F.col("kind") == "numerical"
    rows = shifts.join(tops.select(*keys, "feature", "top_category", "top_pct"), [*keys, "feature"], "left")
    base, batch = (F.coalesce(F.format_string("%.2f", c), F.lit("no value")) for c in ("base_mean", "batch_mean"))
    moved = F.when(F.col("base_mean") == 0, "moved").when(F.col("batch_mean") > F.col("base_mean"), "increased").otherwise("decreased")
    of_means = F.concat(F.lit("The mean of "), "feature", F.lit(" "), moved, F.lit(" from "), base, F.lit(" to "), batch, F.lit("."))
    of_category = F.concat(F.lit("The most frequent value of "), "feature", F.lit(" is "), "top_category", F.lit(", with "),
                           F.format_string("%.1f", "top_pct"), F.lit(" percent of the batch."))
    return rows.select(*keys, "feature", "base_mean", "batch_mean", F.when(~numeric, F.col("top_category")).alias("top_category"),
                       F.when(~numeric, F.col("top_pct")).alias("top_pct"), F.when(numeric, of_means).otherwise(of_category).alias("summary"))


def ranked_shifts(scores: DataFrame, keys: Sequence[str], order: dict[str, int]) -> DataFrame:
    """``keys, rank, feature, kind, psi, ks_stat, ks_p_value`` of drifted features.

    Order: psi descending, then KS distance descending, then baseline order; absent scores
    count as psi 0, KS 0, p 1. Windows cover one batch's features only.
    """
    ordinal = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    d = scores.where(F.col("is_drifted")).select(
        *keys, "feature", "kind", F.coalesce("psi", F.lit(0.0)).alias("psi"),
        F.coalesce("ks_stat", F.lit(0.0)).alias("ks_stat"), F.coalesce("ks_p_value", F.lit(1.0)).alias("ks_p_value"),
        ordinal[F.col("feature")].alias("_o"))
    w = Window.partitionBy(*keys).orderBy(F.col("psi").desc(), F.col("ks_stat").desc(), F.col("_o"))
    return d.withColumn("rank", F.row_number().over(w)).select(
        *keys, "rank", "feature", "kind", "psi", "ks_stat", "ks_p_value")


def impacts(scores: DataFrame, importances: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """``keys, feature, psi, importance_weight, impact_score, _impact`` for drifted features.

    ``impact = psi * importance / W`` with ``W`` the model's total importance, a feature unknown
    to the model counting 0; without importances (or W = 0) ``impact = psi * 0.1``.
    ``importance_weight`` and ``impact_score`` are rounded to 4 decimals; ``_impact`` is not.
    """
    d = scores.where(F.col("is_drifted")).select(*keys, "feature", "psi")
    if importances is None:
        d = d.withColumn("_imp", F.lit(0.0)).withColumn("_w", F.lit(0.0))
    else:
        imp = F.broadcast(importances.select("feature", F.col("importance").alias("_imp")))
        total = importances.agg(F.sum("importance")).first()[0] or 0.0
        d = d.join(imp, "feature", "left").withColumn("_imp", F.coalesce("_imp", F.lit(0.0))).withColumn(
            "_w", F.lit(float(total)))
    impact = F.when(F.col("_w") != 0, F.col("psi") * F.col("_imp") / F.col("_w")).otherwise(
        F.col("psi") * IMPACT_WEIGHT_WITHOUT_MODEL)
    return d.select(*keys, "feature", "psi", F.round("_imp", 4).alias("importance_weight"),
                    F.round(impact, 4).alias("impact_score"), impact.alias("_impact"))


def auc_drop(impact_rows: DataFrame, batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, weighted_drift_impact, estimated_auc_drop`` for every batch, drift or not."""
    s = impact_rows.groupBy(*keys).agg(F.sum("_impact").alias("_s"))
    out = batches.select(*keys).distinct().join(s, list(keys), "left").withColumn("_s", F.coalesce("_s", F.lit(0.0)))
    drop = F.least(F.lit(AUC_DROP_CAP), AUC_DROP_PER_IMPACT * F.greatest(F.lit(AUC_DROP_FLOOR_IMPACT), F.col("_s")))
    return out.select(*keys, F.round("_s", 4).alias("weighted_drift_impact"), F.round(drop, 4).alias("estimated_auc_drop"))


def severity(num_drifted: Column, drop: Column) -> Column:
    """CRITICAL for 3+ drifted features or a drop >= 0.10; HIGH for 1+ or >= 0.03; else LOW."""
    return (F.when((num_drifted >= 3) | (drop >= 0.10), F.lit("CRITICAL"))
            .when((num_drifted >= 1) | (drop >= 0.03), F.lit("HIGH")).otherwise(F.lit("LOW")))


def hypotheses(incidents: DataFrame, ranks: DataFrame, keys: Sequence[str], top: int = 3) -> DataFrame:
    """``keys, hypothesis_id, category, confidence, features, description`` from a rule table."""
    tops = ranks.where(F.col("rank") <= top).groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "feature"))), lambda s: s["feature"]).alias("_top"))
    inc = incidents.select(*keys, "num_drifted").join(tops, list(keys), "left").withColumn(
        "_top", F.coalesce("_top", F.array().cast("array<string>")))
    names = F.array_join("_top", ", ")
    k = F.col("num_drifted")
    rules = F.when(k >= 1, F.array(
        F.struct(F.lit("HYP-001").alias("hypothesis_id"), F.lit("population_shift").alias("category"),
                 F.when(k >= 2, F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("confidence"),
                 F.col("_top").alias("features"),
                 F.concat(F.lit("The incoming population differs from the baseline in "), names,
                          F.lit("; the model now scores applicants unlike those it was trained on.")).alias("description")),
        F.struct(F.lit("HYP-002").alias("hypothesis_id"), F.lit("ingestion_anomaly").alias("category"),
                 F.lit("MEDIUM").alias("confidence"), F.col("_top").alias("features"),
                 F.concat(F.lit("A change in how records are delivered (units, defaults, missing values) may explain "
                                "the movement in "), names, F.lit(".")).alias("description")),
    )).otherwise(F.array(
        F.struct(F.lit("HYP-000").alias("hypothesis_id"), F.lit("no_drift").alias("category"),
                 F.lit("HIGH").alias("confidence"), F.col("_top").alias("features"),
                 F.lit("No feature moved beyond its thresholds; the batch matches the baseline.").alias("description"))))
    return inc.select(*keys, F.inline(rules))


def actions(incidents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, position, action, text``: three steps for every batch that drifted, none otherwise."""
    k = F.col("num_drifted").cast("string")
    steps = F.array(
        F.struct(F.lit(1).alias("position"), F.lit("audit_ingestion").alias("action"),
                 F.lit("Check upstream delivery for unit changes, new codes and missing values.").alias("text")),
        F.struct(F.lit(2).alias("position"), F.lit("retrain").alias("action"),
                 F.concat(F.lit("Retrain on a recent window: "), k,
                          F.lit(" feature(s) drifted from the baseline.")).alias("text")),
        F.struct(F.lit(3).alias("position"), F.lit("adjust_threshold").alias("action"),
                 F.lit("Revisit the decision threshold against recent outcomes.").alias("text")))
    return incidents.where(F.col("num_drifted") >= 1).select(*keys, F.inline(steps))


def _md_table_rows(arr: Column, fmt) -> Column:
    return F.array_join(F.transform(arr, fmt), "\n")


def render_report(inv: DataFrame) -> Column:
    """Five-section Markdown: summary, ranked features, hypotheses, impact, actions.

    ``inv`` must have the columns of :func:`investigation_records`.
    """
    fmt_num = lambda c, d=4: F.coalesce(F.format_number(c, d), F.lit("n/a"))
    shifts = _md_table_rows(F.col("shifts"), lambda s: F.format_string(
        "| %d | %s | %s | %s | %s | %s |", s["rank"], s["feature"], s["kind"], fmt_num(s["psi"], 5),
        fmt_num(s["ks_stat"], 5), F.concat(s["direction"], F.when(s["pct_change"].isNotNull(),
                                                                  F.format_string(" (%+.2f%%)", s["pct_change"]))
                                             .otherwise(F.lit("")))))
    hyps = _md_table_rows(F.col("hypotheses"), lambda h: F.format_string(
        "- **%s** %s (%s): %s", h["hypothesis_id"], h["category"], h["confidence"], h["description"]))
    imps = _md_table_rows(F.col("impacts"), lambda i: F.format_string(
        "| %s | %s | %s | %s |", i["feature"], fmt_num(i["psi"], 5), fmt_num(i["importance_weight"]),
        fmt_num(i["impact_score"])))
    acts = _md_table_rows(F.col("actions"), lambda a: F.format_string("%d. %s: %s", a["position"], a["action"], a["text"]))
    empty = lambda arr, txt, body: F.when(F.size(arr) > 0, body).otherwise(F.lit(txt))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("# Drift incident "), F.col("incident_id")),
        F.lit(""), F.lit("## Summary"), F.lit(""),
        F.format_string("- Severity: **%s**", F.col("severity")),
        F.format_string("- Batch size: %d rows", F.col("batch_sample_size")),
        F.format_string("- Drifted features: %d", F.col("num_drifted")),
        F.concat(F.lit("- Estimated ROC-AUC drop (heuristic): "), fmt_num(F.col("estimated_auc_drop"))),
        F.lit(""), F.lit("## Ranked features"), F.lit(""),
        empty(F.col("shifts"), "No feature drifted.", F.concat_ws(
            "\n", F.lit("| rank | feature | kind | psi | ks | direction |"), F.lit("|---|---|---|---|---|---|"), shifts)),
        F.lit(""), F.lit("## Hypotheses"), F.lit(""),
        empty(F.col("hypotheses"), "No hypotheses.", hyps),
        F.lit(""), F.lit("## Impact"), F.lit(""),
        empty(F.col("impacts"), "No weighted impact: nothing drifted.", F.concat_ws(
            "\n", F.lit("| feature | psi | importance | impact |"), F.lit("|---|---|---|---|"), imps)),
        F.lit(""), F.lit("## Actions"), F.lit(""),
        empty(F.col("actions"), "No action needed.", acts),
        F.lit(""))


def investigation_records(incidents: DataFrame, shifts: DataFrame, ranks: DataFrame, impact_rows: DataFrame,
                          hyps: DataFrame, drops: DataFrame, acts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One nested record per incident: shifts, impacts, hypotheses, AUC-drop estimate and actions."""
    k = list(keys)
    ranked = ranks.join(shifts.select(*k, "feature", "base_mean", "batch_mean", "pct_change", "direction"),
                        [*k, "feature"], "left")
    nest = lambda df, cols, name, order: df.groupBy(*k).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *cols))),
                    lambda s: s.dropFields("_o")).alias(name))
    sh = nest(ranked, ["rank", "feature", "kind", "psi", "ks_stat", "ks_p_value", "base_mean", "batch_mean",
                       "pct_change", "direction"], "shifts", "rank")
    im = nest(impact_rows.join(ranks.select(*k, "feature", "rank"), [*k, "feature"]),
              ["feature", "psi", "importance_weight", "impact_score"], "impacts", "rank")
    hy = nest(hyps, ["hypothesis_id", "category", "confidence", "features", "description"], "hypotheses",
              "hypothesis_id")
    ac = nest(acts, ["position", "action", "text"], "actions", "position")
    out = incidents.join(drops, k, "left")
    for part in (sh, im, hy, ac):
        out = out.join(part, k, "left")
    empty = lambda c, t: F.coalesce(F.col(c), F.array().cast(t))
    out = out.select(
        *k, "incident_id", F.lit("investigation_completed").alias("status"), "batch_sample_size", "has_drift",
        "num_drifted", "drifted_features",
        empty("shifts", "array<struct<rank:int,feature:string,kind:string,psi:double,ks_stat:double,"
                        "ks_p_value:double,base_mean:double,batch_mean:double,pct_change:double,direction:string>>")
        .alias("shifts"),
        empty("impacts", "array<struct<feature:string,psi:double,importance_weight:double,impact_score:double>>")
        .alias("impacts"),
        "hypotheses", "weighted_drift_impact", "estimated_auc_drop",
        empty("actions", "array<struct<position:int,action:string,text:string>>").alias("actions"))
    return out.withColumn("severity", severity(F.col("num_drifted"), F.col("estimated_auc_drop")))
