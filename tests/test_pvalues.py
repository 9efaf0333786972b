import itertools
import math

import numpy as np
import pytest

from shiftlens.functions.pvalues import kolmogorov_cdf, ks_pvalues, ks_two_sample_pvalue


def brute_force_pvalue(m, n, d):
    """Share of all orderings of the two samples whose KS distance is at least d."""
    hits = total = 0
    for xs in itertools.combinations(range(m + n), m):
        chosen = set(xs)
        i = j = 0
        worst = 0.0
        for k in range(m + n):
            if k in chosen:
                i += 1
            else:
                j += 1
            worst = max(worst, abs(i / m - j / n))
        total += 1
        hits += worst >= d - 1e-12
    return hits / total


@pytest.mark.parametrize("m,n,d", [(3, 3, 1.0), (5, 4, 0.55), (6, 6, 0.5), (7, 3, 0.6), (8, 5, 0.375), (4, 4, 1.0),
                                   (9, 2, 0.5)])
def test_exact_ks_matches_enumeration(m, n, d):
    assert ks_two_sample_pvalue(d, m, n) == pytest.approx(brute_force_pvalue(m, n, d), abs=1e-12)


def test_worked_example():
    # reference 1, 2, 3 against batch 4, 5, 6: D = 1, p = 0.1
    assert ks_two_sample_pvalue(1.0, 3, 3) == pytest.approx(0.1)


def test_small_samples_give_one():
    assert ks_two_sample_pvalue(0.9, 101, 1) == 1.0
    assert ks_two_sample_pvalue(0.0, 101, 50) == 1.0


def test_vectorised_equals_scalar():
    rng = np.random.default_rng(1)
    n = rng.integers(1, 60, 200).astype(float)
    m = np.full(200, 101.0)
    d = np.round(rng.random(200) * 0.6, 4)
    got = ks_pvalues(d, m, n)
    want = [ks_two_sample_pvalue(a, int(b), int(c)) for a, b, c in zip(d, m, n)]
    assert np.allclose(got, want, atol=1e-12)


def test_kolmogorov_limits_and_monotone():
    assert kolmogorov_cdf(100, 0.0) == 0.0
    assert kolmogorov_cdf(100, 1.0) == 1.0
    vals = [kolmogorov_cdf(100, d) for d in (0.05, 0.1, 0.15, 0.2)]
    assert all(a < b for a, b in zip(vals, vals[1:]))
    # large-sample limit: P(sqrt(n) D < 1.36) is about 0.95
    assert kolmogorov_cdf(400, 1.358 / math.sqrt(400)) == pytest.approx(0.95, abs=0.01)


def test_asymptotic_branch_is_close_to_exact_at_the_switch():
    exact = ks_two_sample_pvalue(0.12, 101, 10000)
    approx = ks_two_sample_pvalue(0.12, 101, 10001)
    assert exact == pytest.approx(approx, abs=0.02)


def test_chi_square_tail(spark):
    from pyspark.sql import functions as F
    from shiftlens.functions.pvalues import chi2_sf
    row = spark.range(1).select(chi2_sf(F.lit(12.0), F.lit(2)).alias("p"), chi2_sf(F.lit(3.0), F.lit(0)).alias("q")).first()
    assert row.p == pytest.approx(math.exp(-6.0), rel=1e-9)
    assert row.q is None
