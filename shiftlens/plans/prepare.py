"""Feature preparation and splitting jobs over current applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions.columns import encode_label
from shiftlens.operators.prepare import FittedPreprocessor, Preprocessor
from shiftlens.operators.split import assign_splits, first_ids
from shiftlens.plans import loan
from shiftlens.session import job_dir, materialize
from shiftlens.sources.tables import require_columns


def fitted_on_baseline(cur: DataFrame, numeric: list[str] = loan.NUMERIC, categorical: list[str] = loan.CATEGORICAL,
                       one_hot: bool = True) -> FittedPreprocessor:
    """Preprocessing state of the given columns, fitted on current applications applied before 2025."""
    return Preprocessor(numeric, categorical, one_hot).fit(loan.baseline(cur))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features of every current application, missing values filled with pre-2025 medians."""
    cur = loan.current_table(spark, data_dir)
    fills = fitted_on_baseline(cur, categorical=[]).filled(cur)
    return cur.select(loan.ID, *[fills[c].alias(c) if c in fills else F.col(c) for c in loan.NUMERIC])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical features of every current application, missing values filled with the pre-2025 mode."""
    cur = loan.current_table(spark, data_dir)
    fills = fitted_on_baseline(cur, numeric=[], one_hot=False).filled(cur)
    return cur.select(loan.ID, *[fills[c].alias(c) if c in fills else F.col(c) for c in loan.CATEGORICAL])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled numeric features z-scored with statistics fitted on pre-2025 rows."""
    cur = loan.current_table(spark, data_dir)
    scaled = fitted_on_baseline(cur, categorical=[]).scaled(cur)
    return cur.select(loan.ID, *[scaled[c].alias(c) if c in scaled else F.lit(None).cast("double").alias(c)
                                 for c in loan.NUMERIC])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current application and categorical feature with its one-hot vector."""
    cur = loan.current_table(spark, data_dir)
    fitted = fitted_on_baseline(cur, numeric=[])
    hot = fitted.one_hot()
    return fitted.with_places(cur).select(loan.ID, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), hot[c].alias("onehot")) for c in loan.CATEGORICAL if c in hot])))


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", encode_label(F.col(loan.LABEL)))


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current application as a model-ready row: features fitted on pre-2025 rows, and its label."""
    cur = loan.current_table(spark, data_dir)
    fitted = fitted_on_baseline(cur)
    return fitted.transform(_with_label(cur), keep=[loan.ID, "label"]).select(loan.ID, "features", "label")


def preprocessor_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing state fitted on pre-2025 rows, written, reloaded and returned as reloaded."""
    cur = loan.current_table(spark, data_dir)
    path = job_dir(spark, "preprocessor")
    fitted_on_baseline(cur).save(path)
    return FittedPreprocessor.load(spark, path).state


def labelled_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications with a known label."""
    return loan.labelled(loan.current_table(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labelled applications assigned to train, val and test, 70/15/15 stratified, seed 42."""
    return assign_splits(labelled_current(spark, data_dir), loan.ID, "label", seed=loan.SEED).select(loan.ID, "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current application assigned to train, val and test, 70/15/15, seed 42."""
    return assign_splits(loan.current_table(spark, data_dir), loan.ID, None, seed=loan.SEED).select(loan.ID, "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each split of current labelled applications and its five smallest Loan_IDs."""
    s = assign_splits(labelled_current(spark, data_dir), loan.ID, "label", seed=loan.SEED)
    sizes = s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return sizes.join(first_ids(s, loan.ID, ["split"]), "split").select("split", "rows", "first_ids")


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current labelled applications as train / val / test folders; report each split's size."""
    s = assign_splits(labelled_current(spark, data_dir), loan.ID, "label", seed=loan.SEED)
    path = job_dir(spark, "splits")
    s.select(loan.ID, *loan.FEATURES, "label", "split").write.mode("overwrite").partitionBy("split").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("positives"))


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, FittedPreprocessor, str]:
    """Leakage-free ingestion of pre-2025 labelled applications.

    Validates the required columns, splits stratified 70/15/15 with seed 42, fits preprocessing on
    the train rows only, transforms every row, and writes the splits (partitioned by ``split``)
    and the fitted state. Returns the written rows, the fitted state and the output folder. Rows are written
    with one number a column; :meth:`FittedPreprocessor.expanded` gives their one-hot blocks.
    """
    out = out_dir or job_dir(spark, "ingest")
    raw = require_columns(loan.applications(spark, data_dir), loan.REQUIRED)
    from shiftlens.sources.tables import latest_version
    cur = latest_version(raw, loan.ID, loan.VERSION)
    # Splitting reads its rows several times, so the log is reduced to them once.
    rows = materialize(loan.labelled(loan.baseline(cur)).select(loan.ID, *loan.FEATURES, "label"))
    split = assign_splits(rows, loan.ID, "label", seed=loan.SEED)
    split.write.mode("overwrite").parquet(f"{out}/assigned")
    split = spark.read.parquet(f"{out}/assigned")
    fitted = Preprocessor(loan.NUMERIC, loan.CATEGORICAL).fit(split.where(F.col("split") == "train"))
    fitted.save(f"{out}/preprocessor")
    fitted.coded(split, keep=[loan.ID, "split", "label"]).write.mode("overwrite").partitionBy("split").parquet(
        f"{out}/data")
    data = spark.read.parquet(f"{out}/data")
    return data, FittedPreprocessor.load(spark, f"{out}/preprocessor"), out


def ingest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, val and test rows of pre-2025 labelled applications with train-fitted preprocessing."""
    data, fitted, _ = ingest(spark, data_dir)
    return fitted.expanded(data).select(loan.ID, "split", "features", F.col("label").cast("int"))
