"""Profiles of a table's features: the statistics a baseline stores.

All profiles take optional ``keys`` so one job can profile many slices at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.ranks import approx_quantiles, exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
DECILES = [i / 10 for i in range(11)]
PERCENTILES = [i / 100 for i in range(101)]
EDGE_NUDGE = 1e-5


def to_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str], value_type: str = "double",
            value: str = "value", drop_nulls: bool = True) -> DataFrame:
    """One row per (row, feature): ``keys, feature, value``; NULL values dropped unless asked."""
    if not cols:
        raise ValueError("no feature columns to profile")
    casted = df.select(*keys, *[F.col(c).try_cast(value_type).alias(c) for c in cols])
    out = casted.unpivot(list(keys), list(cols), "feature", value)
    return out.where(F.col(value).isNotNull()) if drop_nulls else out


def _stack(df: DataFrame, keys: Sequence[str], items: dict[str, dict[str, Column]]) -> DataFrame:
    """Turn one wide row per key into one row per feature, fields named by the inner dicts."""
    structs = [F.struct(F.lit(name).alias("feature"), F.lit(i).alias("_ord"),
                        *[c.alias(k) for k, c in fields.items()]) for i, (name, fields) in enumerate(items.items())]
    return df.select(*keys, F.inline(F.array(*structs))).drop("_ord")


def numeric_profile(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys, feature, num_samples, missing_count, mean, std, min, max`` in one pass.

    ``num_samples`` counts all rows; the rest use non-null values; ``std`` is the sample
    standard deviation, 0 for a single value.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_std{i}"),
                 F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}")]
    wide = df.groupBy(*keys).agg(*aggs)
    items = {
        c: {
            "num_samples": F.col("_rows"),
            "missing_count": F.col("_rows") - F.col(f"_n{i}"),
            "_n": F.col(f"_n{i}"),
            "mean": F.col(f"_mean{i}"),
            "std": F.when(F.col(f"_n{i}") == 1, F.lit(0.0)).otherwise(F.col(f"_std{i}")),
            "min": F.col(f"_min{i}"),
            "max": F.col(f"_max{i}"),
        }
        for i, c in enumerate(cols)
    }
    return _stack(wide, keys, items)


def quantile_profile(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """``keys, feature, n, p25, p50, p75, deciles, quantiles`` per numeric feature with values.

    Exact quantiles interpolate linearly at ``p (n - 1)``; approximate ones are values of the
    column within a rank error of ``1 / accuracy``.
    """
    probs = QUARTILES + DECILES + PERCENTILES
    long_df = to_long(df, keys, cols)
    if exact:
        q = exact_quantiles(long_df, [*keys, "feature"], "value", probs)
    else:
        q = approx_quantiles(long_df, [*keys, "feature"], "value", probs, accuracy)
    return q.select(
        *keys, "feature", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        F.slice("q", 4, 11).alias("deciles"), F.slice("q", 15, 101).alias("quantiles"))


def category_counts(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys, feature, category, count`` over non-null values compared as exact strings."""
    return to_long(df, keys, cols, "string", "category").groupBy(*keys, "feature", "category").agg(
        F.count(F.lit(1)).alias("count"))


def value_counts(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys, feature, rows, n``: all rows and the non-null count of every column, in one pass.

    Every column gets a row, even one that is entirely NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*keys).agg(*aggs)
    return _stack(wide, keys, {c: {"rows": F.col("_rows"), "n": F.col(f"_n{i}")} for i, c in enumerate(cols)})


def categorical_profile(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys, feature, category, count, frequency, unique_categories, missing_count``."""
    counts = category_counts(df, cols, keys)
    totals = value_counts(df, cols, keys)
    distinct = counts.groupBy(*keys, "feature").agg(F.count(F.lit(1)).alias("unique_categories"))
    return (counts.join(totals, [*keys, "feature"]).join(distinct, [*keys, "feature"])
            .select(*keys, "feature", "category", "count",
                    (F.col("count") / F.col("n")).alias("frequency"),
                    "unique_categories", (F.col("rows") - F.col("n")).alias("missing_count")))


def strict_edges(raw: Column, nudge: float = EDGE_NUDGE) -> Column:
    """Make ascending edges strictly increasing: an edge not above its predecessor becomes it + nudge."""
    first = F.array(F.element_at(raw, 1))
    return F.when(F.size(raw) < 1, raw).otherwise(F.aggregate(
        F.slice(raw, 2, 1 << 20), first,
        lambda acc, x: F.concat(acc, F.array(
            F.when(x > F.element_at(acc, -1), x).otherwise(F.element_at(acc, -1) + F.lit(nudge))))))


def build_baseline(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                   keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The stored baseline: ``(profile, frequencies)``.

    ``profile`` has one row per feature with a non-null value (ordinal from the given order,
    numerics first): ``feature, ordinal, kind, num_samples, missing_count, mean, std, min, p25,
    p50, p75, max, deciles, quantiles, unique_categories``. ``frequencies`` is the long table
    ``feature, category, frequency``.
    """
    order = {c: i for i, c in enumerate([*numeric, *categorical])}
    ordinal = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    parts = []
    if numeric:
        num = numeric_profile(df, numeric, keys).where(F.col("_n") > 0)
        qs = quantile_profile(df, numeric, keys)
        parts.append(num.join(qs.drop("n"), [*keys, "feature"]).select(
            *keys, "feature", F.lit("numerical").alias("kind"), "num_samples", "missing_count",
            "mean", "std", "min", "p25", "p50", "p75", "max", "deciles", "quantiles",
            F.lit(None).cast("bigint").alias("unique_categories")))
    freqs = None
    if categorical:
        cat = categorical_profile(df, categorical, keys)
        totals = value_counts(df, categorical, keys).where(F.col("n") > 0)
        distinct = cat.groupBy(*keys, "feature").agg(F.count(F.lit(1)).alias("unique_categories"))
        nulls = F.lit(None).cast("double")
        parts.append(totals.join(distinct, [*keys, "feature"]).select(
            *keys, "feature", F.lit("categorical").alias("kind"), F.col("rows").alias("num_samples"),
            (F.col("rows") - F.col("n")).alias("missing_count"),
            nulls.alias("mean"), nulls.alias("std"), nulls.alias("min"), nulls.alias("p25"),
            nulls.alias("p50"), nulls.alias("p75"), nulls.alias("max"),
            F.lit(None).cast("array<double>").alias("deciles"), F.lit(None).cast("array<double>").alias("quantiles"),
            "unique_categories"))
        freqs = cat.select(*keys, "feature", "category", "frequency")
    profile = parts[0]
    for p in parts[1:]:
        profile = profile.unionByName(p)
    profile = profile.withColumn("ordinal", ordinal[F.col("feature")]).select(
        *keys, "feature", "ordinal", *[c for c in profile.columns if c not in (*keys, "feature", "ordinal")])
    return profile, freqs


def baseline_json(profile: DataFrame, freqs: DataFrame | None) -> DataFrame:
    """One JSON document per baseline: ``{"num_samples", "features": {name: profile}}``.

    Numeric profiles carry type, mean, std, min, 25%, 50%, 75%, max, missing_count, deciles and
    quantiles_100; categorical ones type, frequencies, missing_count and unique_categories.
    """
    if freqs is not None:
        fmap = freqs.groupBy("feature").agg(F.map_from_entries(F.collect_list(F.struct("category", "frequency")))
                                            .alias("frequencies"))
        profile = profile.join(fmap, "feature", "left")
    else:
        profile = profile.withColumn("frequencies", F.lit(None).cast("map<string,double>"))
    num = F.to_json(F.struct(
        F.lit("numerical").alias("type"), "mean", "std", "min", F.col("p25").alias("25%"),
        F.col("p50").alias("50%"), F.col("p75").alias("75%"), "max", "missing_count", "deciles",
        F.col("quantiles").alias("quantiles_100")))
    cat = F.to_json(F.struct(F.lit("categorical").alias("type"), "frequencies", "missing_count",
                             "unique_categories"))
    entries = profile.select("ordinal", "feature", "num_samples",
                             F.when(F.col("kind") == "numerical", num).otherwise(cat).alias("_json"))
    doc = entries.groupBy().agg(
        F.max("num_samples").alias("num_samples"),
        F.array_sort(F.collect_list(F.struct("ordinal", "feature", "_json"))).alias("_items"))
    body = F.concat(
        F.lit('{"num_samples": '), F.coalesce(F.col("num_samples").cast("string"), F.lit("0")),
        F.lit(', "features": {'),
        F.array_join(F.transform("_items", lambda s: F.concat(
            F.regexp_extract(F.to_json(F.array(s["feature"])), r"^\[(.*)\]$", 1), F.lit(": "), s["_json"])), ", "),
        F.lit("}}"))
    return doc.select(body.alias("body"))
