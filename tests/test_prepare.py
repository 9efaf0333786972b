import pytest
from pyspark.sql import functions as F

from shiftlens.operators.prepare import Preprocessor
from shiftlens.operators.split import assign_splits, largest_remainder, split_sizes
from shiftlens.plans import loan
from shiftlens.plans.prepare import ingest


def test_split_sizes():
    assert [split_sizes(n) for n in (10, 100, 614, 15000)] == [
        (6, 2, 2), (69, 16, 15), (429, 92, 93), (10500, 2250, 2250)]
    with pytest.raises(ValueError):
        split_sizes(0)
    with pytest.raises(ValueError):
        split_sizes(10, 0.6, 0.5)


def test_largest_remainder_ties_to_smaller_label():
    assert largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}
    assert sum(largest_remainder(93, {0: 190, 1: 424}).values()) == 93


def test_median_mode_and_scaling(spark):
    df = spark.createDataFrame([(100.0, "b"), (None, "a"), (150.0, "c"), (None, None)], "x double, c string")
    df = df.where(F.col("x").isNotNull() | F.col("c").isNotNull())
    fitted = Preprocessor(["x"], ["c"]).fit(df)
    state = {r.feature: r for r in fitted.state.collect()}
    assert state["x"].fill_num == pytest.approx(125.0)
    assert state["c"].fill_cat == "a" and state["c"].categories == ["a", "b", "c"]
    z = [r.z for r in df.select(fitted.scaled(df)["x"].alias("z")).collect()]
    assert z == pytest.approx([-1.22474, 0.0, 1.22474], abs=1e-5)


def test_unseen_category_is_all_zeros_and_transform_needs_fit(spark):
    fit = spark.createDataFrame([("Urban",), ("Rural",)], "area string")
    p = Preprocessor([], ["area"])
    with pytest.raises(RuntimeError):
        p.transform(fit)
    p.fit(fit)
    new = spark.createDataFrame([("Periurban",), ("Urban",)], "area string")
    assert [r.features for r in p.transform(new).collect()] == [[0.0, 0.0], [0.0, 1.0]]


def test_a_million_categories_stay_a_table(spark):
    df = spark.range(1_000_000).select(F.format_string("c%07d", "id").alias("c"))
    fitted = Preprocessor([], ["c"]).fit(df)
    assert [r.width for r in fitted.rows()] == [1_000_000] and fitted.rows()[0]["fill_cat"] == "c0000000"
    some = spark.createDataFrame([("c0000007",), ("c0999999",), ("new",), (None,)], "c string")
    assert {r.c: r._place_c for r in fitted.with_places(some).collect()} == {"c0000007": 7, "c0999999": 999_999, "new": None, None: 0}


def test_fitted_statistics_come_from_fit_rows_only(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    everything = train.union(spark.createDataFrame([(1000000.0,)], "x double"))
    fitted = Preprocessor(["x"], []).fit(train)
    assert fitted.state.first().mean == pytest.approx(2.0)
    assert fitted.transform(everything).count() == 4


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(f"id{i:05d}", int(i % 7 < 2)) for i in range(2000)]
    return spark.createDataFrame(rows, "id string, label int")


def test_stratified_split_sizes_and_balance(labelled):
    s = assign_splits(labelled, "id", "label", seed=42)
    counts = {(r.split, r.label): r["count"] for r in s.groupBy("split", "label").count().collect()}
    sizes = {k: sum(v for (sp, _), v in counts.items() if sp == k) for k in ("train", "val", "test")}
    assert (sizes["train"], sizes["val"], sizes["test"]) == split_sizes(2000)
    assert counts[("test", 1)] == round(300 * 572 / 2000)
    assert s.select("id").distinct().count() == 2000


def test_split_is_independent_of_partitioning_and_order(labelled):
    a = {r.id: r.split for r in assign_splits(labelled, "id", "label").collect()}
    b = {r.id: r.split for r in assign_splits(labelled.repartition(7).orderBy(F.rand(3)), "id", "label").collect()}
    assert a == b


def test_one_row_class_is_an_error(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "id string, label int")
    with pytest.raises(ValueError):
        assign_splits(df, "id", "label")


def test_ingestion_reads_the_log_once(spark, monkeypatch, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    # Made-up applications, every third declined.
    kinds = [F.lit("x").alias(c) for c in loan.CATEGORICAL]
    log = spark.range(60).select(F.col("id").cast("string").alias(loan.ID), *[F.col("id").cast("double").alias(c) for c in loan.NUMERIC], *kinds,
                                 F.when(F.col("id") % 3 == 0, "N").otherwise("Y").alias(loan.LABEL), F.lit(1).alias(loan.VERSION),
                                 F.lit("2024-05-01").cast("timestamp_ntz").alias("applied_at"))
    monkeypatch.setattr(loan, "applications", lambda *_: log.mapInPandas(counted, log.schema))
    data, fitted, _ = ingest(spark, "", str(tmp_path))
    assert {r["split"]: r["count"] for r in data.groupBy("split").count().collect()} == {"train": 42, "val": 9, "test": 9}
    assert len(fitted.feature_names()) == len(loan.FEATURES) and read.value == 60
