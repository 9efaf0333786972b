"""Binary-classifier quality over scored rows: confusion counts, rates, ROC-AUC, threshold sweeps.

Every function takes a DataFrame of scored rows with a 0/1 ``label`` and optional group keys, so
one job measures many models and periods at once. Class 1 is positive; a zero denominator
gives 0; AUC is NULL when a group lacks one class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.operators.ranks import IN_TASK_DISTINCT_LIMIT, prefix_positions, search_sorted


def confusion(df: DataFrame, keys: Sequence[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """``keys, tn, fp, fn, tp``: all four cells, 0 where empty."""
    y, p = F.col(label), F.col(predicted)
    return df.groupBy(*keys).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def rates(conf: DataFrame) -> DataFrame:
    """Add precision, recall, f1_score and accuracy to a confusion table."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return conf.select(
        "*", _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"), _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"))


def roc_auc(df: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """``keys, positives, negatives, roc_auc``: exact, ties counting one half.

    Rows are first counted per distinct score, then each score's negatives below come from a
    running total over scores (``prefix_positions``, which splits large groups into ranges):
    ``AUC = sum(pos * (neg_below + neg / 2)) / (P * N)``.
    """
    per_score = df.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    rows, _ = prefix_positions(per_score, keys, score, "_neg", in_task_limit=IN_TASK_DISTINCT_LIMIT)
    return _auc_from_counts(rows, keys)


def compare_predictors(df: DataFrame, predictors: dict[str, tuple[str, str]], keys: Sequence[str], label: str = "label") -> DataFrame:
    """Quality of several predictors on the same rows: ``keys, predictor, rows, roc_auc`` and the rates.

    ``predictors`` maps a name to its score and decision columns. A predictor without probabilities has its 0/1
    decision for a score; its ROC-AUC then is the mean of its recalls on both classes.
    """
    each = df.select(*keys, label, F.inline(F.array(*[
        F.struct(F.lit(name).alias("predictor"), F.col(score).cast("double").alias("score"), F.col(decision).cast("int").alias("predicted"))
        for name, (score, decision) in predictors.items()])))
    groups = [*keys, "predictor"]
    counts = rates(confusion(each, groups, label)).join(roc_auc(each, groups, label=label), groups)
    return counts.select(*groups, (F.col("positives") + F.col("negatives")).alias("rows"), "roc_auc", "precision", "recall", "f1_score", "accuracy")


def _auc_from_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_before") + F.col("_neg") / 2.0)).alias("_u"))
    p, n = F.col("positives"), F.col("negatives")
    return agg.select(*keys, p.cast("long").alias("positives"), n.cast("long").alias("negatives"),
                      F.when((p > 0) & (n > 0), F.col("_u") / (p.cast("double") * n)).alias("roc_auc"))


def roc_auc_approx(df: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label",
                   bins: int = 1000, accuracy: int = 10000) -> DataFrame:
    """ROC-AUC within ``1 / (2 bins) + 1 / accuracy`` of the exact value, without sorting scores.

    Bin bounds are approximate quantiles of each group's negative scores. A score equal to a
    bound gets a bin of its own; other scores share a bin with scores between the same two
    bounds, where their order is taken as a tie. Each such open bin holds at most about
    ``1 / bins`` of the negatives, so each positive's share of negatives ranked below it is off
    by at most half that. Positive and negative counts stay exact.
    """
    probs = [i / bins for i in range(1, bins)]
    bounds = df.where(F.col(label) == 0).groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx(F.col(score).cast("double"), probs, accuracy)).alias("_bounds"))
    scored = df.join(F.broadcast(bounds), list(keys), "left").withColumn(
        "_bounds", F.coalesce("_bounds", F.array().cast("array<double>"))).withColumn("_s", F.col(score).cast("double"))
    scored = search_sorted(scored, "_bounds", "_s", "_lt", bins, strict=True)
    scored = search_sorted(scored, "_bounds", "_s", "_le", bins, strict=False)
    scored = scored.withColumn("_key", 2 * F.col("_lt") + (F.col("_le") - F.col("_lt")))
    per_key = scored.groupBy(*keys, "_key").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    w = Window.partitionBy(*keys).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = per_key.withColumn("_before", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    return _auc_from_counts(rows, keys)


def threshold_sweep(df: DataFrame, keys: Sequence[str], thresholds: Sequence[float], score: str = "score",
                    label: str = "label") -> DataFrame:
    """``keys, threshold, tp, fp, tn, fn, precision, recall, f1_score`` for each candidate threshold.

    One pass: each row is counted under the number of thresholds at or below its score, then
    the small count table is summed per threshold.
    """
    ts = sorted(float(t) for t in thresholds)
    scored = df.withColumn("_t", F.array(*[F.lit(t) for t in ts])).withColumn("_s", F.col(score).cast("double"))
    scored = search_sorted(scored, "_t", "_s", "_k", len(ts), strict=False)
    counts = scored.groupBy(*keys, "_k").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    grid = counts.select(*keys, "_k", "_pos", "_neg",
                         F.posexplode(F.array(*[F.lit(t) for t in ts])).alias("_j", "threshold"))
    # predicted positive at threshold j when the score clears it, i.e. _k > j
    hit = F.col("_k") > F.col("_j")
    conf = grid.groupBy(*keys, "threshold").agg(
        F.sum(F.when(hit, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~hit, F.col("_pos")).otherwise(0)).alias("fn"))
    conf = conf.select(*keys, "threshold", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")])
    return rates(conf).drop("accuracy")
