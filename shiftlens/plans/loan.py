"""The loan-application dataset: its column roles and the standard row selections.

Every job in :mod:`shiftlens.plans` starts from these selections:

* current applications – the highest revision of each ``Loan_ID`` over the whole intake log,
  NaN read as NULL;
* the baseline – current applications applied before 2025-01-01;
* daily batches – current applications applied in 2025, keyed by the date of ``applied_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.columns import encode_label, nan_as_null
from shiftlens.session import materialize
from shiftlens.sources.tables import latest_version, read_table

ID = "Loan_ID"
LABEL = "Loan_Status"
VERSION = "revision"
NUMERIC = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
CATEGORICAL = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
FEATURES = NUMERIC + CATEGORICAL
REQUIRED = ["ApplicantIncome", "LoanAmount", "Credit_History"]

BASELINE_END = "2025-01-01"
BATCH_START = "2025-01-01"
BATCH_END = "2026-01-01"
# first day, and the day after the last, of the applications that a model is retrained on after the drift of 2025
RETRAINING_WINDOW = ("2025-07-01", "2025-10-01")
SEED = 42
# model whose importances weigh drift in investigations
DEPLOYED_MODEL = "v2.0"
# the two models compared on commonly scored applications
PRIMARY_MODEL = "v2.0"
SHADOW_MODEL = "v3.0-rc"


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw intake log, NaN in double columns read as NULL."""
    return nan_as_null(read_table(spark, data_dir, "applications"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest revision of every application."""
    return latest_version(applications(spark, data_dir), ID, VERSION)


def current_table(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """:func:`current`, or some of its ``columns``, computed once for jobs that read it repeatedly."""
    cur = current(spark, data_dir)
    return materialize(cur.select(*columns) if columns else cur)


def baseline(cur: DataFrame) -> DataFrame:
    return cur.where(F.col("applied_at") < F.lit(BASELINE_END).cast("timestamp_ntz"))


def in_batches() -> Column:
    """Whether an application was made in the monitored year."""
    return (F.col("applied_at") >= F.lit(BATCH_START).cast("timestamp_ntz")) & (F.col("applied_at") < F.lit(BATCH_END).cast("timestamp_ntz"))


def batches(cur: DataFrame) -> DataFrame:
    """2025 applications with their ``batch_date``."""
    return cur.where(in_batches()).withColumn("batch_date", F.to_date("applied_at"))


def labelled(cur: DataFrame) -> DataFrame:
    """Rows with a known label, as ``label`` 0/1."""
    return cur.withColumn("label", encode_label(F.col(LABEL))).where(F.col("label").isNotNull())


def _unpivot_sql(source: str, keys: str, cols: list[str], cast: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}'{c}' AS feature, CAST({c} AS {cast}) AS v FROM {source}" for c in cols)


# DuckDB SQL (tables registered as views under their names) for the standard row selections:
# current applications, the pre-2025 baseline and the 2025 daily batches, with long forms.
CURRENT_APPLICATIONS_CTE = (
    "cur AS (SELECT Loan_ID, Gender, Married, Dependents, Education, Self_Employed, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in NUMERIC)
    + ", Property_Area, Loan_Status, branch_id, channel, applied_at, received_at, revision FROM ("
    "SELECT *, row_number() OVER (PARTITION BY Loan_ID ORDER BY revision DESC) AS rn FROM applications) "
    "WHERE rn = 1), "
    "base AS (SELECT * FROM cur WHERE applied_at < TIMESTAMP '2025-01-01'), "
    "bat AS (SELECT *, CAST(applied_at AS DATE) AS batch_date FROM cur "
    "WHERE applied_at >= TIMESTAMP '2025-01-01' AND applied_at < TIMESTAMP '2026-01-01'), "
    f"base_num AS ({_unpivot_sql('base', '', NUMERIC, 'DOUBLE')}), "
    f"base_cat AS ({_unpivot_sql('base', '', CATEGORICAL, 'VARCHAR')}), "
    f"bat_cat AS ({_unpivot_sql('bat', 'batch_date, ', CATEGORICAL, 'VARCHAR')})"
)
