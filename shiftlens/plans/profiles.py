"""Reading, cleaning and profiling jobs over the intake log and the stored baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.functions.columns import encode_label as label_of
from shiftlens.operators import profile as prof
from shiftlens.plans import loan
from shiftlens.session import job_dir
from shiftlens.sources import baselines as stored
from shiftlens.sources.tables import read_table


CURRENT_APPLICATIONS_SQL = f"WITH {loan.CURRENT_APPLICATIONS_CTE} SELECT * FROM cur"

ENCODE_LABEL_SQL = """
SELECT DISTINCT Loan_ID, revision, Loan_Status,
       CASE WHEN regexp_replace(Loan_Status, '^\\s+|\\s+$', '', 'g') IN ('Y', '1') THEN 1
            WHEN regexp_replace(Loan_Status, '^\\s+|\\s+$', '', 'g') IN ('N', '0') THEN 0 END AS label
FROM applications
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {loan.CURRENT_APPLICATIONS_CTE}
SELECT Loan_Status, count(*) AS count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM cur WHERE Loan_Status IS NOT NULL GROUP BY Loan_Status
"""

NUMERIC_PROFILE_SQL = f"""
WITH {loan.CURRENT_APPLICATIONS_CTE}
SELECT feature, count(*) AS num_samples, count(*) - count(v) AS missing_count, avg(v) AS mean,
       CASE WHEN count(v) = 1 THEN 0.0 ELSE stddev_samp(v) END AS std, min(v) AS min, max(v) AS max
FROM base_num GROUP BY feature HAVING count(v) > 0
"""

QUANTILE_PROFILE_SQL = f"""
WITH {loan.CURRENT_APPLICATIONS_CTE}
SELECT feature, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, [{", ".join(repr(p) for p in prof.DECILES)}]) AS deciles,
       quantile_cont(v, [{", ".join(repr(p) for p in prof.PERCENTILES)}]) AS quantiles
FROM base_num WHERE v IS NOT NULL GROUP BY feature
"""

CATEGORICAL_PROFILE_SQL = f"""
WITH {loan.CURRENT_APPLICATIONS_CTE},
totals AS (SELECT feature, count(*) AS rows, count(v) AS n FROM base_cat GROUP BY feature),
counts AS (SELECT feature, v AS category, count(*) AS count FROM base_cat WHERE v IS NOT NULL GROUP BY ALL)
SELECT c.feature, c.category, c.count, c.count / t.n AS frequency,
       count(*) OVER (PARTITION BY c.feature) AS unique_categories, t.rows - t.n AS missing_count
FROM counts c JOIN totals t USING (feature)
"""


DROP_MISSING_SQL = f"""
WITH {loan.CURRENT_APPLICATIONS_CTE}
SELECT Loan_ID, feature, value FROM (UNPIVOT (SELECT Loan_ID, {", ".join(loan.NUMERIC)} FROM cur)
                                     ON {", ".join(loan.NUMERIC)} INTO NAME feature VALUE value)
WHERE value IS NOT NULL
"""

MISSING_SUMMARY_SQL = """
SELECT "column", missing FROM (
  SELECT 'Loan_ID' AS "column", count_if(Loan_ID IS NULL) AS missing FROM applications
  UNION ALL SELECT 'Gender', count_if(Gender IS NULL) FROM applications
  UNION ALL SELECT 'Married', count_if(Married IS NULL) FROM applications
  UNION ALL SELECT 'Dependents', count_if(Dependents IS NULL) FROM applications
  UNION ALL SELECT 'Education', count_if(Education IS NULL) FROM applications
  UNION ALL SELECT 'Self_Employed', count_if(Self_Employed IS NULL) FROM applications
  UNION ALL SELECT 'ApplicantIncome', count_if(ApplicantIncome IS NULL OR isnan(ApplicantIncome)) FROM applications
  UNION ALL SELECT 'CoapplicantIncome', count_if(CoapplicantIncome IS NULL OR isnan(CoapplicantIncome)) FROM applications
  UNION ALL SELECT 'LoanAmount', count_if(LoanAmount IS NULL OR isnan(LoanAmount)) FROM applications
  UNION ALL SELECT 'Loan_Amount_Term', count_if(Loan_Amount_Term IS NULL OR isnan(Loan_Amount_Term)) FROM applications
  UNION ALL SELECT 'Credit_History', count_if(Credit_History IS NULL OR isnan(Credit_History)) FROM applications
  UNION ALL SELECT 'Property_Area', count_if(Property_Area IS NULL) FROM applications
  UNION ALL SELECT 'Loan_Status', count_if(Loan_Status IS NULL) FROM applications
  UNION ALL SELECT 'branch_id', count_if(branch_id IS NULL) FROM applications
  UNION ALL SELECT 'channel', count_if(channel IS NULL) FROM applications
  UNION ALL SELECT 'applied_at', count_if(applied_at IS NULL) FROM applications
  UNION ALL SELECT 'received_at', count_if(received_at IS NULL) FROM applications
  UNION ALL SELECT 'revision', count_if(revision IS NULL) FROM applications
) WHERE missing > 0
"""


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applications table with its stored schema, every stored row, NaN read as NULL."""
    return loan.applications(spark, data_dir)


def current_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Loan_ID: its highest revision, re-deliveries collapsed."""
    return loan.current(spark, data_dir)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record version's decision text mapped to 0/1, unknown values to NULL."""
    versions = read_table(spark, data_dir, "applications").select(loan.ID, loan.VERSION, loan.LABEL).distinct()
    return versions.select(loan.ID, loan.VERSION, loan.LABEL, label_of(F.col(loan.LABEL)).alias("label"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features of current applications as (Loan_ID, feature, value), missing values dropped."""
    return prof.to_long(loan.current(spark, data_dir), [loan.ID], loan.NUMERIC)


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, column names and total missing cells of the raw applications table."""
    raw = read_table(spark, data_dir, "applications")
    fields = raw.schema.fields
    def missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())
    total = sum((missing(f) for f in fields[1:]), missing(fields[0]))
    return raw.agg(F.count(F.lit(1)).alias("rows"), total.alias("total_nulls")).select(
        "rows", F.lit(len(fields)).alias("columns"),
        F.array(*[F.lit(f.name) for f in fields]).alias("column_names"), "total_nulls")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per column of the raw applications table, only columns that have any."""
    raw = loan.applications(spark, data_dir)
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in raw.columns])))
    return stacked.where(F.col("missing") > 0)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each raw label value among current applications."""
    cur = loan.current(spark, data_dir).where(F.col(loan.LABEL).isNotNull())
    counts = cur.groupBy(loan.LABEL).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.select(loan.LABEL, "count",
                         F.round(100.0 * F.col("count") / F.lit(max(total, 1)), 2).alias("percent"))


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan.baseline(loan.current(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing, mean, sample std, min and max of each numeric baseline feature."""
    p = prof.numeric_profile(_baseline(spark, data_dir), loan.NUMERIC)
    return p.where(F.col("_n") > 0).drop("_n")


def quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, deciles and percentiles of each numeric baseline feature."""
    return prof.quantile_profile(_baseline(spark, data_dir), loan.NUMERIC).drop("n")


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequency of every category of every categorical baseline feature."""
    return prof.categorical_profile(_baseline(spark, data_dir), loan.CATEGORICAL)


def build_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored baseline profile of pre-2025 applications, one row per feature.

    Writes the profile table, the long frequency table and the same baseline as one JSON
    document under the shared work folder, and returns the profile read back.
    """
    base = loan.baseline(loan.current_table(spark, data_dir))
    profile, freqs = prof.build_baseline(base, loan.NUMERIC, loan.CATEGORICAL)
    out = job_dir(spark, "baseline")
    profile.write.mode("overwrite").parquet(f"{out}/profile")
    saved = spark.read.parquet(f"{out}/profile")
    freqs.write.mode("overwrite").parquet(f"{out}/frequencies")
    prof.baseline_json(saved, spark.read.parquet(f"{out}/frequencies")).write.mode("overwrite").text(f"{out}/json")
    return saved


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and percentiles of numeric features over all current applications."""
    long_df = prof.to_long(loan.current(spark, data_dir), [], loan.NUMERIC)
    q = prof.approx_quantiles(long_df, ["feature"], "value", prof.DECILES + prof.PERCENTILES, accuracy=10000)
    return q.select("feature", "n", F.slice("q", 1, 11).alias("deciles"), F.slice("q", 12, 101).alias("quantiles"))


def baseline_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored baseline documents as a per-feature profile table; unusable documents are recorded.

    Stores the profile table and the category frequency table as Parquet and returns the
    profile table read back. Detection against chosen documents fails if one of them is unusable.
    """
    docs = read_table(spark, data_dir, "baseline_docs")
    out = job_dir(spark, "baseline_store")
    stored.profile_table(docs).write.mode("overwrite").parquet(f"{out}/profiles")
    stored.frequencies(docs).write.mode("overwrite").parquet(f"{out}/frequencies")
    return spark.read.parquet(f"{out}/profiles")


def stored_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category frequencies of every categorical profile in the stored baseline documents."""
    return stored.frequencies(read_table(spark, data_dir, "baseline_docs"))


def reference_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored numeric profile, the points KS tests compare batches against."""
    return stored.reference_samples(read_table(spark, data_dir, "baseline_docs"))
