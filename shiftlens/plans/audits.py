"""Audits of the data around the model: late records, serving latency and changed decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.columns import encode_label
from shiftlens.plans import loan
from shiftlens.sources.tables import latest_version, read_table

DAY_SECONDS = 86_400
TIMEOUT_MS = 30_000


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between application and arrival per channel and month, to size the streaming watermark."""
    records = read_table(spark, data_dir, "applications").groupBy(loan.ID, loan.VERSION).agg(
        F.min(F.struct("received_at", "applied_at", "channel")).alias("r")).select("r.*")
    micros = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("applied_at").cast("timestamp"))
    delays = records.select("channel", F.trunc("applied_at", "month").alias("month"), (micros / 1e6).alias("delay"))
    return delays.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg((F.col("delay") >= DAY_SECONDS).cast("double")).alias("days_late_share"),
        F.avg((F.col("delay") >= 7 * DAY_SECONDS).cast("double")).alias("weeks_late_share"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY delay)").alias("p99_delay_s"),
        F.max("delay").alias("max_delay_s"))


def score_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles and the share of timeouts per model version and day; retries count once."""
    requests = read_table(spark, data_dir, "score_log").groupBy("request_id").agg(
        F.min(F.struct("scored_at", "model_version", "latency_ms")).alias("r")).select("r.*")
    at = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY latency_ms)").cast("int")
    return requests.groupBy("model_version", F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms"), at(0.99).alias("p99_ms"),
        F.avg((F.col("latency_ms") == TIMEOUT_MS).cast("double")).alias("timeout_share"))


def label_dependence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept drift: the approval rate per Credit_History value in each month of 2025 against the baseline.

    Every application counts with its highest revision that has a known label.
    """
    known = loan.applications(spark, data_dir).withColumn("label", encode_label(F.col(loan.LABEL))).where("label IS NOT NULL")
    rows = latest_version(known, loan.ID, loan.VERSION)
    rate = F.avg(F.col("label").cast("double"))
    base = loan.baseline(rows).groupBy(F.col("Credit_History").alias("_history")).agg(rate.alias("baseline_rate"))
    months = loan.batches(rows).groupBy(F.trunc("batch_date", "month").alias("month"), "Credit_History").agg(
        F.count(F.lit(1)).alias("decisions"), rate.alias("approval_rate"))
    return months.join(base, F.col("Credit_History").eqNullSafe(F.col("_history")), "left").select(
        "month", "Credit_History", "decisions", "approval_rate", "baseline_rate",
        (F.col("approval_rate") - F.col("baseline_rate")).alias("rate_change"))


LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT Loan_ID, revision, channel, CAST(date_trunc('month', applied_at) AS DATE) AS month,
                  (epoch_us(received_at) - epoch_us(applied_at)) / 1e6 AS delay FROM applications)
SELECT channel, month, count(*) AS records, avg(CAST(delay >= 86400 AS DOUBLE)) AS days_late_share,
       avg(CAST(delay >= 604800 AS DOUBLE)) AS weeks_late_share, quantile_disc(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY channel, month
"""

SCORE_LATENCY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT request_id, model_version, CAST(scored_at AS DATE) AS day, latency_ms FROM score_log)
SELECT model_version, day, count(*) AS requests, quantile_disc(latency_ms, 0.5) AS p50_ms, quantile_disc(latency_ms, 0.95) AS p95_ms,
       quantile_disc(latency_ms, 0.99) AS p99_ms, avg(CAST(latency_ms = 30000 AS DOUBLE)) AS timeout_share
FROM r GROUP BY model_version, day
"""
