"""Seeded train / val / test splits with exact sizes, stratified by label or not.

Sizes follow the usual two-step rule: ``n_test = ceil(test_size * n)`` and
``n_val = ceil(val_size / (1 - test_size) * (n - n_test))``; per-class quotas share each total
in proportion to class sizes by largest remainder, ties to the smaller label. Rows are ranked
within their class by a seeded 64-bit hash of the id, so which rows go where is fixed by the
seed and independent of partitioning and input order. The rank is a running count over ranges
of the hash (its top bits), so no class is ever sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.ranks import prefix_positions


def split_sizes(n: int, test_size: float = 0.15, val_size: float = 0.15) -> tuple[int, int, int]:
    """(train, val, test) sizes for n rows."""
    if not (0 <= test_size < 1 and 0 <= val_size < 1 and test_size + val_size < 1):
        raise ValueError("split fractions must lie in [0, 1) and sum to less than 1")
    if n <= 0:
        raise ValueError("cannot split an empty table")
    n_test = math.ceil(test_size * n)
    n_val = math.ceil(val_size / (1 - test_size) * (n - n_test)) if val_size > 0 else 0
    return n - n_test - n_val, n_val, n_test


def largest_remainder(total: int, weights: dict) -> dict:
    """Share ``total`` in proportion to ``weights``: floors first, then the largest remainders.

    Ties go to the smaller key.
    """
    s = sum(weights.values())
    if s == 0:
        return {k: 0 for k in weights}
    exact = {k: total * w / s for k, w in weights.items()}
    out = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(out.values())
    for k in sorted(weights, key=lambda k: (-(exact[k] - out[k]), k))[:left]:
        out[k] += 1
    return out


def class_quotas(counts: dict, test_size: float = 0.15, val_size: float = 0.15) -> dict:
    """Per-class ``(n_test, n_val)``: test shared by class size, val by what each class has left."""
    n = sum(counts.values())
    _, n_val, n_test = split_sizes(n, test_size, val_size)
    test = largest_remainder(n_test, counts)
    rest = {k: counts[k] - test[k] for k in counts}
    val = largest_remainder(n_val, rest)
    return {k: (test[k], val[k]) for k in counts}


def assign_splits(df: DataFrame, id_col: str, label: str | None = None, seed: int = 42, test_size: float = 0.15,
                  val_size: float = 0.15, min_class_rows: int = 2) -> DataFrame:
    """``df`` plus ``split`` (train, val or test) with the sizes described in the module docstring."""
    keys = [label] if label else []
    if label:
        counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
        small = [k for k, v in counts.items() if v < min_class_rows]
        if small:
            raise ValueError(f"classes with fewer than {min_class_rows} rows cannot be stratified: {small}")
    else:
        counts = {None: df.count()}
    quotas = class_quotas(counts, test_size, val_size)
    h = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    ranked = df.withColumn("_h", h)
    rows, _ = prefix_positions(ranked, keys, "_h", tiebreak=[id_col],
                               bucket_col=F.shiftright(F.col("_h"), 54) + F.lit(512))
    test_q, val_q = F.lit(0), F.lit(0)
    for k, (t, v) in quotas.items():
        if label:
            test_q = F.when(F.col(label) == F.lit(k), F.lit(t)).otherwise(test_q)
            val_q = F.when(F.col(label) == F.lit(k), F.lit(v)).otherwise(val_q)
        else:
            test_q, val_q = F.lit(t), F.lit(v)
    split = (F.when(F.col("_before") < test_q, F.lit("test"))
             .when(F.col("_before") < test_q + val_q, F.lit("val")).otherwise(F.lit("train")))
    return rows.withColumn("split", split).drop("_h", "_w", "_bucket", "_before")


def first_ids(df: DataFrame, id_col: str, by: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` smallest ids per group; the rank filter keeps only ``k`` rows per task and group
    before the shuffle."""
    from pyspark.sql import Window
    w = Window.partitionBy(*by).orderBy(id_col)
    top = df.select(*by, id_col).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", id_col))), lambda s: s[id_col]).alias("first_ids"))
