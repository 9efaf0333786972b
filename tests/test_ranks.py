import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.operators.ranks import exact_quantiles, prefix_positions, search_sorted

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


def numpy_quantiles(values, probs):
    x = np.sort(np.asarray(values, dtype=float))
    out = []
    for p in probs:
        h = p * (len(x) - 1)
        lo = int(np.floor(h))
        hi = min(lo + 1, len(x) - 1)
        out.append(x[lo] + (h - lo) * (x[hi] - x[lo]))
    return out


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    # ties, a heavy tail and a group with a single value
    a = np.round(rng.lognormal(8, 1, 3000), 0)
    b = rng.integers(0, 3, 500).astype(float)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("c", 5.0)]
    return rows, spark.createDataFrame(rows, "g string, value double")


@pytest.mark.parametrize("buckets", [256, 16])
def test_exact_quantiles_match_numpy(values, buckets):
    rows, df = values
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "value", PROBS, buckets=buckets).collect()}
    for g in ("a", "b", "c"):
        want = numpy_quantiles([v for k, v in rows if k == g], PROBS)
        assert np.allclose(got[g], want, rtol=1e-12, atol=1e-9), g


def test_prefix_positions_bucketed_equals_running_count(spark):
    rng = np.random.default_rng(3)
    vals = rng.random(2000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows, _ = prefix_positions(df, [], "x", buckets=32)
    got = sorted((r["x"], r["_before"]) for r in rows.collect())
    assert [b for _, b in got] == list(range(len(vals)))


def test_search_sorted(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 0.5, 1.0, 2.0, 3.0, 9.0]], "x double").withColumn(
        "arr", F.array(*[F.lit(v) for v in [0.0, 1.0, 1.0, 2.0, 3.0]]))
    le = search_sorted(df, "arr", "x", "le", 5)
    lt = search_sorted(le, "arr", "x", "lt", 5, strict=True)
    got = [(r.x, r.le, r.lt) for r in lt.orderBy("x").collect()]
    assert got == [(-1.0, 0, 0), (0.0, 1, 0), (0.5, 1, 1), (1.0, 3, 1), (2.0, 4, 3), (3.0, 5, 4), (9.0, 5, 5)]
