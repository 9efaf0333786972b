"""Drift jobs: score 2025 application batches against the pre-2025 baseline.

The baseline profile is fitted state: it is computed once per job, collected (it is a few
hundred numbers per feature) and broadcast. Batches are scanned once per job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import drift as D
from shiftlens.operators.profile import (
    DECILES, approx_quantiles, build_baseline, strict_edges, to_long,
)
from shiftlens.plans import loan
from shiftlens.session import materialize, small_table
from shiftlens.sources import baselines as stored
from shiftlens.sources.tables import read_table

BATCH_KEYS = ["batch_date"]
FEATURE_ORDER = {f: i for i, f in enumerate(loan.FEATURES)}


# DuckDB SQL for the categorical tests: per daily batch and feature, cells over baseline and batch
# categories (``f`` baseline frequency, ``c`` batch count, ``n`` batch non-null count).
CATEGORICAL_CELLS_CTE = f"""{loan.CURRENT_APPLICATIONS_CTE},
freq AS (SELECT feature, v AS category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS f
         FROM base_cat WHERE v IS NOT NULL GROUP BY feature, v),
n AS (SELECT batch_date, feature, count(v) AS n FROM bat_cat GROUP BY ALL),
cnt AS (SELECT batch_date, feature, v AS category, count(*) AS c FROM bat_cat WHERE v IS NOT NULL GROUP BY ALL),
grid AS (SELECT n.batch_date, n.feature, freq.category, freq.f FROM n JOIN freq USING (feature)),
cells AS (SELECT coalesce(g.batch_date, k.batch_date) AS batch_date, coalesce(g.feature, k.feature) AS feature,
                 g.f, coalesce(k.c, 0) AS c
          FROM grid g FULL OUTER JOIN cnt k
            ON g.batch_date = k.batch_date AND g.feature = k.feature AND g.category = k.category)"""

CATEGORICAL_PSI_SQL = f"""
WITH {CATEGORICAL_CELLS_CTE}
SELECT batch_date, feature,
       CASE WHEN any_value(n) = 0 THEN 0.0 ELSE greatest(0.0, sum((c / n - coalesce(f, 1e-4))
            * ln((c / n + 1e-4) / (coalesce(f, 1e-4) + 1e-4)))) END AS psi
FROM cells JOIN n USING (batch_date, feature) GROUP BY batch_date, feature
"""

CHI_SQUARE_SQL = f"""
WITH {CATEGORICAL_CELLS_CTE},
agg AS (SELECT batch_date, feature, any_value(n) AS n, sum(f) AS fsum, sum(CASE WHEN f IS NULL THEN c ELSE 0 END) AS u,
               count(f) AS k, list(struct_pack(f := f, c := c)) AS cl
        FROM cells JOIN n USING (batch_date, feature) GROUP BY batch_date, feature),
e AS (SELECT *, (fsum + CASE WHEN u > 0 THEN 1e-4 ELSE 0 END) AS t FROM agg)
SELECT batch_date, feature, n,
       CASE WHEN n >= 5 AND k > 0 THEN
         list_sum(list_transform(list_filter(cl, lambda x: x.f IS NOT NULL), lambda x: (x.c - x.f * n / t) ^ 2 / (x.f * n / t)))
         + CASE WHEN u > 0 THEN (u - 1e-4 * n / t) ^ 2 / (1e-4 * n / t) ELSE 0 END END AS chi2_stat,
       CASE WHEN n >= 5 AND k > 0 THEN CAST(k + CASE WHEN u > 0 THEN 1 ELSE 0 END - 1 AS INTEGER) END AS dof
FROM e
"""


@dataclass
class DriftContext:
    current: DataFrame
    batches: DataFrame
    profile: DataFrame
    freqs: DataFrame
    num_ref: DataFrame
    cat_features: DataFrame


def context(spark: SparkSession, data_dir: str, empirical: bool = False, numeric: bool = True, categorical: bool = True
            ) -> DriftContext:
    """Current applications, 2025 batches and the collected pre-2025 baseline.

    Jobs that score features of one kind only leave the other out of the baseline.
    """
    features = [*(loan.NUMERIC if numeric else []), *(loan.CATEGORICAL if categorical else [])]
    cur = loan.current_table(spark, data_dir, [*features, "applied_at", "branch_id", "channel"])
    base = loan.baseline(cur)
    profile, freqs = build_baseline(base, loan.NUMERIC if numeric else [], loan.CATEGORICAL if categorical else [])
    profile = small_table(profile)
    freqs = materialize(freqs) if categorical else None
    shares = None
    if empirical:
        ref0 = D.numeric_reference(profile)
        shares = small_table(D.empirical_bin_shares(base, ref0, loan.NUMERIC))
    num_ref = D.numeric_reference(profile, empirical_shares=shares)
    cat_features = profile.where(F.col("kind") == "categorical").select("feature")
    return DriftContext(cur, loan.batches(cur), profile, freqs, num_ref, cat_features)


def daily_scores(ctx: DriftContext, digits: int | None = 5) -> DataFrame:
    return D.score_batches(ctx.batches, ctx.num_ref, ctx.freqs, ctx.cat_features, loan.NUMERIC,
                           loan.CATEGORICAL, BATCH_KEYS, digits=digits)


def psi_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric PSI bin edges: the baseline deciles forced to increase strictly."""
    ctx = context(spark, data_dir, categorical=False)
    return ctx.num_ref.select("feature", "edges")


def _numeric_parts(ctx: DriftContext):
    return D.numeric_histogram(ctx.batches, ctx.num_ref, loan.NUMERIC, BATCH_KEYS)


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance of each daily batch against the 101 baseline percentiles, per numeric feature."""
    ctx = context(spark, data_dir, categorical=False)
    hist, groups, prep = _numeric_parts(ctx)
    return D.ks_distance(hist, groups, prep, BATCH_KEYS).select("batch_date", "feature", "n", "ks_stat")


def ks_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided KS p-value per daily batch and numeric feature (exact up to 10,000 values)."""
    ctx = context(spark, data_dir, categorical=False)
    hist, groups, prep = _numeric_parts(ctx)
    ks = D.with_ks_pvalue(D.ks_distance(hist, groups, prep, BATCH_KEYS))
    return ks.select("batch_date", "feature", "ks_stat", "ks_p_value")


def psi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily batch in each baseline PSI bin, empty bins included."""
    ctx = context(spark, data_dir, categorical=False)
    hist, groups, prep = _numeric_parts(ctx)
    return D.psi_bins(hist, groups, prep, BATCH_KEYS).select(
        "batch_date", "feature", F.col("bin").cast("int"), "count", "share")


def numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each numeric feature per daily batch over equal-mass decile bins."""
    ctx = context(spark, data_dir, categorical=False)
    hist, groups, prep = _numeric_parts(ctx)
    return D.numeric_psi(D.psi_bins(hist, groups, prep, BATCH_KEYS), groups, BATCH_KEYS)


def empirical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric PSI with the baseline's own bin shares as expected values (no tied-decile inflation)."""
    ctx = context(spark, data_dir, empirical=True, categorical=False)
    hist, groups, prep = _numeric_parts(ctx)
    return D.numeric_psi(D.psi_bins(hist, groups, prep, BATCH_KEYS), groups, BATCH_KEYS)


def out_of_range_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily batch's numeric values outside the baseline PSI edges."""
    ctx = context(spark, data_dir, categorical=False)
    hist, groups, prep = _numeric_parts(ctx)
    return D.out_of_range(hist, groups, prep, BATCH_KEYS)


def _categorical(ctx: DriftContext) -> DataFrame:
    return D.categorical_scores(ctx.batches, ctx.freqs, ctx.cat_features, loan.CATEGORICAL, BATCH_KEYS)


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each categorical feature per daily batch, unseen categories expecting 0.0001."""
    return _categorical(context(spark, data_dir, numeric=False)).select("batch_date", "feature", "psi")


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square goodness of fit per daily batch and categorical feature, unseen values pooled."""
    return _categorical(context(spark, data_dir, numeric=False)).select("batch_date", "feature", "n", "chi2_stat", "dof")


def chi_square_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-tail p-value of each daily categorical chi-square statistic."""
    from shiftlens.functions.pvalues import chi2_sf
    c = _categorical(context(spark, data_dir, numeric=False))
    return c.select("batch_date", "feature", "chi2_stat", "dof",
                    chi2_sf(F.col("chi2_stat"), F.col("dof")).alias("chi2_p_value"))


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every baseline feature scored for every daily batch, with a drift verdict."""
    s = daily_scores(context(spark, data_dir))
    return s.select("batch_date", "feature", "kind", "psi", "ks_stat", "ks_p_value", "chi2_stat",
                    "chi2_p_value", "is_drifted")


def drift_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incident record per daily batch, with or without drift."""
    ctx = context(spark, data_dir)
    return D.incidents(daily_scores(ctx), ctx.batches, BATCH_KEYS, FEATURE_ORDER)


def drift_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift per branch region and month of 2025 against one shared baseline."""
    ctx = context(spark, data_dir)
    branches = read_table(spark, data_dir, "branches").select("branch_id", "region")
    b = ctx.batches.join(F.broadcast(branches), "branch_id", "left").withColumn(
        "month", F.trunc("batch_date", "month"))
    s = D.score_batches(b, ctx.num_ref, ctx.freqs, ctx.cat_features, loan.NUMERIC, loan.CATEGORICAL,
                        ["region", "month"])
    return s.select("region", "month", "feature", "kind", "psi", "ks_stat", "ks_p_value", "chi2_p_value",
                    "is_drifted")


def drift_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift per intake channel and month of 2025 against one shared pre-2025 baseline.

    Problems of one intake path (a broker sending amounts in other units, a mobile form that
    stops sending a field) show in that channel's batches long before they move the daily mix.
    """
    ctx = context(spark, data_dir)
    b = ctx.batches.withColumn("month", F.trunc("batch_date", "month"))
    s = D.score_batches(b, ctx.num_ref, ctx.freqs, ctx.cat_features, loan.NUMERIC, loan.CATEGORICAL,
                        ["channel", "month"])
    return s.select("channel", "month", "feature", "kind", "n", "psi", "ks_stat", "ks_p_value", "chi2_p_value",
                    "is_drifted")


def approx_numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric PSI from approximate baseline deciles; the edges used are returned with the score."""
    cur = loan.current_table(spark, data_dir)
    base = loan.baseline(cur)
    q = approx_quantiles(to_long(base, [], loan.NUMERIC), ["feature"], "value", DECILES, accuracy=10000)
    ref = small_table(q.select("feature", F.col("q").alias("sample"), strict_edges(F.col("q")).alias("edges"),
                               F.lit(None).cast("array<double>").alias("expected")))
    batches = loan.batches(cur)
    hist, groups, prep = D.numeric_histogram(batches, ref, loan.NUMERIC, BATCH_KEYS)
    psi = D.numeric_psi(D.psi_bins(hist, groups, prep, BATCH_KEYS), groups, BATCH_KEYS)
    return psi.join(F.broadcast(ref.select("feature", "edges")), "feature").select(
        "batch_date", "feature", "edges", "psi")


def drift_vs_stored_baseline(spark: SparkSession, data_dir: str, baseline_ids: Sequence[str] | None = None) -> DataFrame:
    """Each 2025 month scored against every usable stored baseline document, or against those of ``baseline_ids``.

    Documents that do not parse or have no features are skipped, but an error if they were asked for.
    Features that the applications table lacks are skipped. A profile without a type is numerical.
    """
    docs = read_table(spark, data_dir, "baseline_docs")
    if baseline_ids is not None:
        docs = stored.strict_documents(docs, baseline_ids)
    cur = loan.current_table(spark, data_dir)
    b = loan.batches(cur).withColumn("month", F.trunc("batch_date", "month"))
    columns = set(cur.columns)
    feats = materialize(stored.strict_profiles(docs).select("baseline_id", "feature", "kind"))
    rows = feats.collect()
    numeric = sorted({r["feature"] for r in rows if r["kind"] == "numerical" and r["feature"] in columns})
    categorical = sorted({r["feature"] for r in rows if r["kind"] == "categorical" and r["feature"] in columns})
    parts = []
    if numeric:
        # A missing min or max falls back to the month's own range, so the reference is per month. Nulls stay, so that
        # a month without any value of a feature has a reference too.
        brange = materialize(to_long(b, ["month"], numeric, drop_nulls=False).groupBy("month", "feature").agg(
            F.min("value").alias("bmin"), F.max("value").alias("bmax")))
        num_ref = materialize(stored.stored_numeric_reference(docs, brange, ("month",))
                              .where(F.col("feature").isin(numeric) & F.col("month").isNotNull()))
        parts.append(D.score_batches(b, num_ref, None, None, numeric, [], ["month"],
                                     ref_keys=["baseline_id", "month"]))
    if categorical:
        freqs = materialize(stored.frequencies(docs))
        cat_features = feats.where((F.col("kind") == "categorical") & F.col("feature").isin(categorical))
        parts.append(D.score_batches(b, None, freqs, cat_features, [], categorical, ["month"],
                                     ref_keys=["baseline_id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("baseline_id", "month", "feature", "kind", "psi", "ks_stat", "ks_p_value",
                      "chi2_p_value", "is_drifted")
