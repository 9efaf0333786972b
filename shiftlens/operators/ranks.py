"""Positions, running totals and exact quantiles without sending a whole group to one task.

A window ordered over a whole group (``partitionBy(feature)`` over every value of a feature,
``partitionBy(label)`` over every row of a class) puts that group in a single task. Here each
group is first cut into ranges at approximate quantile bounds, the running total is taken
inside each range, and the ranges' own offsets come from a table of at most
``groups x buckets`` rows. Every window then covers about ``1 / buckets`` of its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.session import materialize

DEFAULT_BUCKETS = 256
# A group with at most this many distinct values is small enough for one task's memory.
IN_TASK_DISTINCT_LIMIT = 1_000_000


def search_sorted(df: DataFrame, arr: str, x: str, out: str, max_len: int, strict: bool = False) -> DataFrame:
    """Add ``out`` = number of elements of the ascending array ``arr`` that are <= ``x``.

    With ``strict`` the count is of elements < ``x``. A binary search of ``ceil(log2(max_len))``
    steps, each its own projection of ``try_element_at`` comparisons, so it stays in generated
    code and costs O(log n) per row.
    """
    step = 1
    while step * 2 <= max_len:
        step *= 2
    tmp = f"{out}__pos"
    df = df.withColumn(tmp, F.lit(0))
    while step >= 1:
        probe = F.try_element_at(F.col(arr), F.col(tmp) + F.lit(step))
        cond = (probe < F.col(x)) if strict else (probe <= F.col(x))
        df = df.withColumn(tmp, F.when(cond, F.col(tmp) + F.lit(step)).otherwise(F.col(tmp)))
        step //= 2
    return df.withColumnRenamed(tmp, out)


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn("_grp", F.lit(0)), ["_grp"]


def prefix_positions(df: DataFrame, keys: Sequence[str], order_col: str, weight: Column | str | None = None,
                     tiebreak: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                     bucket_col: Column | None = None, in_task_limit: int | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Exclusive running total of ``weight`` within ``keys`` in ``order_col`` (then ``tiebreak``) order.

    Returns ``(rows, ranges)``: ``rows`` is ``df`` plus ``_bucket`` and ``_before`` (total weight
    of the rows ordered before the row); ``ranges`` has ``keys, _bucket, _bstart, _btotal``.
    ``order_col`` must be numeric. When ``bucket_col`` is given (any expression monotone in
    the order, such as the top bits of a uniform hash) it replaces the quantile bounds. When
    ``in_task_limit`` is given and no group has more rows than that (checked with one small
    aggregation), every group is one range and no bounds are computed.
    """
    no_keys = not keys
    df, keys = _with_group_key(df, keys)
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    df = df.withColumn("_w", w.cast("long"))
    if bucket_col is None and in_task_limit is not None:
        widest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_r")).agg(F.max("_r")).first()[0] or 0
        if widest <= in_task_limit:
            bucket_col = F.lit(0)
    if bucket_col is not None:
        df = df.withColumn("_bucket", bucket_col.cast("int"))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = df.groupBy(*keys).agg(
            F.percentile_approx(F.col(order_col).cast("double"), probs, 10 * buckets).alias("_bounds"))
        df = df.join(bounds, keys, "left")
        df = search_sorted(df.withColumn("_ov", F.col(order_col).cast("double")),
                           "_bounds", "_ov", "_bucket", buckets).drop("_bounds", "_ov")
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col, *tiebreak).rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.coalesce(F.sum("_w").over(within), F.lit(0).cast("long")))
    ranges = df.groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_btotal"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_bstart", F.coalesce(F.sum("_btotal").over(before), F.lit(0).cast("long")))
    rows = (df.join(ranges.select(*keys, "_bucket", "_bstart"), [*keys, "_bucket"])
            .withColumn("_before", F.col("_bstart") + F.col("_within"))
            .drop("_within", "_bstart"))
    if no_keys:
        rows = rows.drop("_grp")
        ranges = ranges.drop("_grp")
    return rows, ranges


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``keys`` group.

    For ``n`` non-null values sorted as ``x[0..n-1]`` the quantile at ``p`` sits at ``h = p (n - 1)``
    and is ``x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h])``. Returns ``keys, n, q``
    with ``q`` aligned with ``probs``.

    Values are first counted per distinct value, so repeats cost nothing beyond their count. Groups
    are cut into ranges as described in the module docstring.
    """
    no_keys = not keys
    long_df, keys = _with_group_key(long_df.where(F.col(value).isNotNull()), keys)
    counts = materialize(long_df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    out = _bucketed_quantiles(counts, keys, value, probs, buckets)
    return out.drop("_grp") if no_keys else out


def _bucketed_quantiles(counts: DataFrame, keys: list[str], value: str, probs: Sequence[float],
                        buckets: int) -> DataFrame:
    rows, ranges = prefix_positions(counts, keys, value, "_c", buckets=buckets)
    totals = ranges.groupBy(*keys).agg(F.sum("_btotal").alias("n"))
    targets = totals.select(*keys, "n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_pi", "_p"))
    targets = (targets.withColumn("_h", F.col("_p") * (F.col("n") - 1))
               .withColumn("_lo", F.floor("_h").cast("long"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))
               .withColumn("_frac", F.col("_h") - F.col("_lo")))
    wanted = targets.select(*keys, F.explode(F.array("_lo", "_hi")).alias("_pos")).distinct()
    located = wanted.join(ranges, keys).where(
        (F.col("_pos") >= F.col("_bstart")) & (F.col("_pos") < F.col("_bstart") + F.col("_btotal"))
    ).select(*keys, "_pos", "_bucket")
    found = located.join(rows, [*keys, "_bucket"]).where(
        (F.col("_pos") >= F.col("_before")) & (F.col("_pos") < F.col("_before") + F.col("_c"))
    ).select(*keys, "_pos", F.col(value).cast("double").alias("_x"))
    lo = found.withColumnRenamed("_pos", "_lo").withColumnRenamed("_x", "_xlo")
    hi = found.withColumnRenamed("_pos", "_hi").withColumnRenamed("_x", "_xhi")
    q = (targets.join(lo, [*keys, "_lo"]).join(hi, [*keys, "_hi"])
         .withColumn("_q", F.col("_xlo") + F.col("_frac") * (F.col("_xhi") - F.col("_xlo"))))
    return q.groupBy(*keys, "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pi", "_q"))), lambda s: s["_q"]).alias("q"))


def approx_quantiles(long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles that are values of the column with rank error at most ``1 / accuracy``.

    One partial aggregation (Greenwald-Khanna summaries merged across tasks); no sort.
    Returns ``keys, n, q``.
    """
    return (long_df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("q")))
