"""Feature preparation fitted on one table and applied to any: median / mode fill, z-score, one-hot.

The fitted state is a table with one row per feature:
``feature, ordinal, kind, fill_num, fill_cat, mean, scale, categories``. Fitting runs a few
aggregations over the fit rows. Fills and scales are applied as literals. Categories never reach the
driver or the plan: they stay a table, and rows find the place of theirs by a join, which is a broadcast
for dictionaries of up to ``BROADCAST_CATEGORIES``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators.profile import category_counts, to_long
from shiftlens.operators.ranks import exact_quantiles
from shiftlens.session import materialize

#: Larger vocabularies are joined by a shuffle.
BROADCAST_CATEGORIES = 100_000
STATE_SCHEMA = ("feature string, ordinal int, kind string, fill_num double, fill_cat string, mean double, "
                "scale double, categories array<string>")


def median_fills(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Median of the non-null values of each column (mean of the middle two for even counts)."""
    q = exact_quantiles(to_long(df, [], cols), ["feature"], "value", [0.5])
    return {r["feature"]: r["q"][0] for r in q.collect()}


def mode_fills(counts: DataFrame) -> dict[str, str]:
    """Most frequent category per feature of a table of category counts; ties go to the smallest."""
    best = F.min(F.struct((-F.col("count")).alias("count"), "category")).alias("best")
    return {r["feature"]: r["best"]["category"] for r in counts.groupBy("feature").agg(best).collect()}


def one_hot_block(place: Column, width: int) -> list[Column]:
    """Arrays that together are a one-hot block: zeros, a 1 at ``place``, zeros; only zeros without a place below ``width``."""
    at = F.coalesce(place, F.lit(width))
    return [F.array_repeat(F.lit(0.0), at), F.array_repeat(F.lit(1.0), (at < width).cast("int")), F.array_repeat(F.lit(0.0), F.lit(width - 1) - at)]


@dataclass
class FittedPreprocessor:
    """Fitted state plus the projection that applies it."""
    state: DataFrame
    _rows: list | None = None

    def rows(self) -> list:
        """The state without its categories, of which it has the number: ``width``."""
        if self._rows is None:
            known = [c for c in self.state.columns if c != "categories"]
            self._rows = sorted(self.state.select(*known, F.size("categories").alias("width")).collect(), key=lambda r: r["ordinal"])
        return self._rows

    def feature_names(self) -> list[str]:
        """Model inputs: numerics, then ``<column>_<category>`` for every category; as long as a model's input."""
        named = self.state.select("ordinal", "feature", F.explode_outer("categories").alias("category")).orderBy("ordinal", "category")
        return [r["feature"] if r["category"] is None else f"{r['feature']}_{r['category']}" for r in named.collect()]

    def filled(self, df: DataFrame) -> dict[str, Column]:
        out = {}
        for r in self.rows():
            c = F.col(r["feature"])
            out[r["feature"]] = (F.coalesce(c.cast("double"), F.lit(r["fill_num"])) if r["kind"] == "numerical"
                                 else F.coalesce(c.cast("string"), F.lit(r["fill_cat"])))
        return out

    def scaled(self, df: DataFrame) -> dict[str, Column]:
        fills = self.filled(df)
        return {r["feature"]: (fills[r["feature"]] - F.lit(r["mean"])) / F.lit(r["scale"])
                for r in self.rows() if r["kind"] == "numerical"}

    def with_places(self, df: DataFrame) -> DataFrame:
        """Add ``_place_<feature>``: where a row's category stands in the feature's vocabulary, null if it is new."""
        fills = self.filled(df)
        for r in self.rows():
            if r["kind"] == "categorical":
                name = r["feature"]
                words = self.state.where(F.col("feature") == name).select(F.posexplode("categories").alias(f"_place_{name}", "_category"))
                words = F.broadcast(words) if r["width"] <= BROADCAST_CATEGORIES else words
                df = df.withColumn("_value", fills[name]).join(words, F.col("_value") == F.col("_category"), "left").drop("_value", "_category")
        return df

    def one_hot(self) -> dict[str, Column]:
        """Per categorical feature 1.0 at the place of the row's category, else 0.0; for rows :meth:`with_places`."""
        return {r["feature"]: F.concat(*one_hot_block(F.col(f"_place_{r['feature']}"), r["width"])) for r in self.rows() if r["kind"] == "categorical"}

    def widths(self) -> list[int]:
        """For each number of a :meth:`coded` row how many categories it can name; 0 if it is a measure."""
        return [r["width"] if r["kind"] == "categorical" else 0 for r in self.rows()]

    def coded(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` and ``features array<double>`` with one number a column, however many categories there are.

        A scaled numeric stands for itself, and the place of the 1 for a one-hot block; a new category has the place after the last.
        """
        scaled = self.scaled(df)
        codes = [scaled[r["feature"]] if r["kind"] == "numerical" else F.coalesce(F.col(f"_place_{r['feature']}"), F.lit(r["width"])).cast("double")
                 for r in self.rows()]
        return self.with_places(df).select(*keep, F.array(*codes).cast("array<double>").alias("features"))

    def expanded(self, coded: DataFrame) -> DataFrame:
        """:meth:`coded` rows with their one-hot blocks written out."""
        parts = []
        for i, width in enumerate(self.widths()):
            code = F.get("features", F.lit(i))
            parts += one_hot_block(code.cast("int"), width) if width else [F.array(code)]
        return coded.withColumn("features", F.concat(*parts)) if parts else coded

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` and ``features array<double>``: scaled numerics, then each one-hot block, in state order."""
        return self.expanded(self.coded(df, keep))

    def save(self, path: str) -> None:
        self.state.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedPreprocessor":
        return FittedPreprocessor(spark.read.schema(STATE_SCHEMA).parquet(path))


class Preprocessor:
    """Median fill and z-score for numeric columns; mode fill and one-hot for categorical ones.

    Mean and population standard deviation are taken after filling; a deviation of 0 scales by
    1. A column with no non-null fit value is dropped. Categories are exact strings sorted by
    code point, none dropped; a value unseen at fit time encodes as all zeros. Without ``one_hot`` only
    the fills of categorical columns are learned.
    """

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str], one_hot: bool = True):
        self.vocabulary = one_hot
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.fitted: FittedPreprocessor | None = None

    def fit(self, df: DataFrame) -> FittedPreprocessor:
        spark = df.sparkSession
        medians = median_fills(df, self.numeric) if self.numeric else {}
        counts = materialize(category_counts(df, self.categorical)) if self.categorical else None
        modes = mode_fills(counts) if self.categorical else {}
        num = [c for c in self.numeric if medians.get(c) is not None]
        rows = []
        if num:
            filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in num}
            means = df.agg(*[F.avg(x).alias(c) for c, x in filled.items()]).first().asDict()
            var = df.agg(*[F.avg((x - F.lit(means[c])) * (x - F.lit(means[c]))).alias(c)
                           for c, x in filled.items()]).first().asDict()
            for c in num:
                sd = var[c] ** 0.5 if var[c] is not None else 0.0
                rows.append((c, "numerical", medians[c], None, means[c], sd if sd != 0 else 1.0))
        for c in self.categorical:
            if c in modes:
                rows.append((c, "categorical", None, modes[c], None, None))
        state = spark.createDataFrame([(f, i, *rest) for i, (f, *rest) in enumerate(rows)], STATE_SCHEMA.removesuffix(", categories array<string>"))
        if modes and self.vocabulary:
            state = state.join(counts.groupBy("feature").agg(F.array_sort(F.collect_list("category")).alias("categories")), "feature", "left")
        else:
            state = state.withColumn("categories", F.lit(None).cast("array<string>"))
        state = materialize(state)
        self.fitted = FittedPreprocessor(state)
        return self.fitted

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        if self.fitted is None:
            raise RuntimeError("the preprocessor must be fitted before it is applied")
        return self.fitted.transform(df, keep)
