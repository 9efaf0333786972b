"""p-values for the drift tests.

* Two-sample Kolmogorov-Smirnov, two-sided: exact over all orderings of the two samples
  (lattice-path counting, Hodges 1958) up to ``EXACT_KS_MAX_N`` values on the larger side, else
  the limiting one-sample Kolmogorov distribution at the effective size ``round(m n / (m + n))``
  (Marsaglia, Tsang and Wang 2003).
* Chi-square upper tail through the regularized incomplete gamma function, evaluated on the JVM.

The p-value functions run once per (batch, feature) score row, never per input row; the pandas
UDF receives those score rows in Arrow batches.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest sample size for which the exact two-sample distribution is used.
EXACT_KS_MAX_N = 10000


def _ks_exact_sf_many(m: int, n: int, hs: np.ndarray) -> np.ndarray:
    """P(D >= h / lcm(m, n)) for two independent samples of sizes m >= n, for every h in ``hs``.

    Walks the anti-diagonals of the (m + 1) x (n + 1) lattice once for all ``hs`` together.
    ``a[t, i]`` is the share of all monotone paths to (i, s - i) that stayed strictly inside the
    band |i n - j m| < h_t g; shares instead of counts keep every value in [0, 1]. Each step
    rewrites only the current anti-diagonal's columns ``lo..hi`` in place: the next step reads
    columns ``lo..hi + 1``, and column ``hi + 1`` is still untouched zero, so the cost per step is
    the diagonal's length, at most ``n + 1``.
    """
    g = math.gcd(m, n)
    bounds = (np.asarray(hs, dtype=np.int64) * g)[:, None]
    a = np.zeros((len(hs), m + 2))
    a[:, 0] = 1.0
    idx = np.arange(m + 1, dtype=np.int64)
    for s in range(1, m + n + 1):
        lo, hi = max(0, s - n), min(m, s)
        i = idx[lo:hi + 1]
        # (i - 1, j): column i - 1, or nothing at i = 0; (i, j - 1): column i, still zero at j = 0
        from_left = a[:, lo - 1:hi] if lo >= 1 else np.concatenate([np.zeros((len(hs), 1)), a[:, 0:hi]], axis=1)
        vals = (i * from_left + (s - i) * a[:, lo:hi + 1]) / s
        inside = np.abs(i * (m + n) - s * m)[None, :] < bounds
        a[:, lo:hi + 1] = np.where(inside, vals, 0.0)
    return np.clip(1.0 - a[:, m], 0.0, 1.0)


def _ks_exact_sf(m: int, n: int, h: int) -> float:
    return float(_ks_exact_sf_many(max(m, n), min(m, n), np.array([h]))[0])


def _matrix_power_scaled(h: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """h ** n as (matrix, decimal exponent), rescaling to stay within floating-point range."""
    if n == 1:
        return h.copy(), 0
    half, e = _matrix_power_scaled(h, n // 2)
    v = half @ half
    ev = 2 * e
    if n % 2 == 1:
        v = h @ v
    top = np.abs(v).max()
    if top > 1e140:
        v = v * 1e-140
        ev += 140
    return v, ev


def kolmogorov_cdf(n: int, d: float) -> float:
    """P(D_n < d) for the one-sample Kolmogorov statistic (Marsaglia, Tsang and Wang 2003)."""
    if d <= 0:
        return 0.0
    if d >= 1:
        return 1.0
    nd = n * d
    k = int(nd) + 1
    size = 2 * k - 1
    frac = k - nd
    idx = np.arange(size)
    diff = idx[:, None] - idx[None, :] + 1
    hm = (diff >= 0).astype(float)
    powers = frac ** (idx + 1)
    hm[:, 0] -= powers
    hm[size - 1, :] -= powers[::-1]
    if 2 * frac - 1 > 0:
        hm[size - 1, 0] += (2 * frac - 1) ** size
    fact = np.array([math.lgamma(v + 1) if v > 0 else 0.0 for v in range(size + 1)])
    scale = np.where(diff > 0, np.exp(-fact[np.clip(diff, 0, size)]), 1.0)
    hm = hm * scale
    q, e = _matrix_power_scaled(hm, n)
    s = q[k - 1, k - 1]
    # multiply by n! / n^n, tracking the exponent
    log_factor = math.lgamma(n + 1) - n * math.log(n)
    if s <= 0:
        return 0.0
    val = math.log(s) + log_factor + e * math.log(10.0)
    return float(min(1.0, max(0.0, math.exp(val))))


def ks_two_sample_pvalue(d: float, m: int, n: int, cache: dict | None = None) -> float:
    """Two-sided p-value of a two-sample KS distance ``d`` between samples of sizes m and n."""
    if d is None or m is None or n is None or m < 2 or n < 2:
        return 1.0
    m, n = int(m), int(n)
    if max(m, n) <= EXACT_KS_MAX_N:
        g = math.gcd(m, n)
        lcm = (m // g) * n
        h = int(round(d * lcm))
        if h <= 0:
            return 1.0
        key = (max(m, n), min(m, n), h)
        if cache is None:
            return _ks_exact_sf(*key)
        if key not in cache:
            cache[key] = _ks_exact_sf(*key)
        return cache[key]
    en = int(round(m * n / (m + n)))
    return float(min(1.0, max(0.0, 1.0 - kolmogorov_cdf(en, d))))


def ks_pvalues(d: np.ndarray, m: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Vectorised :func:`ks_two_sample_pvalue`: rows sharing sizes share one lattice walk."""
    out = np.ones(len(d))
    frame = pd.DataFrame({"d": d, "m": m, "n": n})
    frame = frame[frame["d"].notna() & frame["m"].notna() & frame["n"].notna()]
    frame = frame[(frame["m"] >= 2) & (frame["n"] >= 2)]
    for (mi, ni), part in frame.groupby(["m", "n"]):
        mi, ni = int(mi), int(ni)
        if max(mi, ni) <= EXACT_KS_MAX_N:
            g = math.gcd(mi, ni)
            lcm = (mi // g) * ni
            h = np.rint(part["d"].to_numpy() * lcm).astype(np.int64)
            pos = h > 0
            uniq, inv = np.unique(h[pos], return_inverse=True)
            vals = np.ones(len(part))
            if len(uniq):
                vals[pos] = _ks_exact_sf_many(max(mi, ni), min(mi, ni), uniq)[inv]
            out[part.index.to_numpy()] = vals
        else:
            out[part.index.to_numpy()] = [ks_two_sample_pvalue(float(x), mi, ni) for x in part["d"]]
    return out


@pandas_udf(T.DoubleType())
def ks_pvalue_udf(d: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(ks_pvalues(d.to_numpy(dtype=float), m.to_numpy(dtype=float), n.to_numpy(dtype=float)))


def ks_pvalue(d: Column, m: Column, n: Column) -> Column:
    """Two-sided KS p-value column; 1 when either sample has fewer than two values."""
    return F.when((m < 2) | (n < 2) | d.isNull(), F.lit(1.0)).otherwise(ks_pvalue_udf(d, m, n))


def chi2_sf(stat: Column, dof: Column) -> Column:
    """P(chi-square with ``dof`` degrees of freedom >= stat) = Q(dof / 2, stat / 2); NULL when dof <= 0."""
    q = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / 2.0),
        (stat.cast("double") / 2.0),
    ).cast("double")
    return F.when(stat.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(q)
