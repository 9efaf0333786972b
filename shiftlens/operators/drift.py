"""Drift scores of batches against a baseline: KS, PSI and chi-square, with verdicts and incidents.

Inputs are a *wide* batch table (one row per record, optional batch-key columns) and reference
tables derived from a baseline profile:

* numeric reference – ``ref_keys..., feature, sample, edges[, expected]``: the points the KS test
  treats as the baseline sample, the PSI bin edges (strictly increasing), and optionally the
  baseline's own share per bin;
* frequencies – ``ref_keys..., feature, category, frequency``;
* categorical features – ``ref_keys..., feature`` (a profile can have no frequencies).

The reference tables are bounded (at most ~100 points per feature and baseline) and are
broadcast. The batch is scanned once: every value gets its position among the reference points
and bin edges, and the rest works on the small histogram that leaves the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.pvalues import chi2_sf, ks_pvalue
from shiftlens.operators.profile import strict_edges, to_long
from shiftlens.operators.ranks import search_sorted
from shiftlens.session import materialize

EPS = 1e-4
KS_P_THRESHOLD = 0.05
PSI_THRESHOLD = 0.20
CHI2_P_THRESHOLD = 0.05
MIN_CHI2_N = 5


def _group_keys(keys: Sequence[str], ref_keys: Sequence[str]) -> list[str]:
    """Batch keys, then reference keys that are not batch keys, then ``feature``."""
    return [*keys, *[k for k in ref_keys if k not in keys], "feature"]


def psi_term(a: Column, e: Column, eps: float = EPS) -> Column:
    """One bin's contribution ``(a - e) ln((a + eps) / (e + eps))``."""
    return (a - e) * F.log((a + F.lit(eps)) / (e + F.lit(eps)))


def numeric_reference(profile: DataFrame, ref_keys: Sequence[str] = (), empirical_shares: DataFrame | None = None
                      ) -> DataFrame:
    """Reference table from a baseline profile: 101 percentiles as the KS sample, strict decile edges."""
    ref = profile.where(F.col("kind") == "numerical").select(
        *ref_keys, "feature", "ordinal", "mean",
        F.col("quantiles").alias("sample"), strict_edges(F.col("deciles")).alias("edges"))
    if empirical_shares is not None:
        ref = ref.join(empirical_shares, [*ref_keys, "feature"], "left")
    else:
        ref = ref.withColumn("expected", F.lit(None).cast("array<double>"))
    return ref


def prepared_reference(ref: DataFrame, ref_keys: Sequence[str]) -> DataFrame:
    """Add the distinct sorted points ``u``, the reference CDF at them and the sample size ``m``."""
    s = F.array_sort(F.filter(F.col("sample"), lambda v: v.isNotNull()))
    out = ref.withColumn("_s", s).withColumn("_u", F.array_distinct(F.col("_s")))
    out = (out.withColumn("_rle", F.transform("_u", lambda u: F.size(F.filter(F.col("_s"), lambda v: v <= u))))
           .withColumn("_rlt", F.transform("_u", lambda u: F.size(F.filter(F.col("_s"), lambda v: v < u))))
           .withColumn("_m", F.size("_s").cast("long"))
           .withColumn("_nb", F.greatest(F.size(F.coalesce(F.col("edges"), F.array().cast("array<double>"))) - 1,
                                         F.lit(0))))
    if "expected" not in out.columns:
        out = out.withColumn("expected", F.lit(None).cast("array<double>"))
    return out


def _weighted(batch: DataFrame, weight: str | None) -> DataFrame:
    return batch.withColumn("_cnt", F.lit(1).cast("long") if weight is None else F.col(weight).cast("long"))


def numeric_cells(batch: DataFrame, prep: DataFrame, cols: Sequence[str], keys: Sequence[str],
                  ref_keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Count the values of every batch and feature by their place in the baseline; one scan of the batch.

    ``keys, ref_keys, feature, _a, _b, _bin, _cnt``, where ``_a`` / ``_b`` count the reference points
    below / at or below a value and ``_bin`` is its PSI bin (0 below the first edge, ``nb + 1`` above the
    last). Missing values have a cell without places. There are never more cells than the baseline has
    places. A row counts ``weight`` times, which may be negative, so counts of batches can be added and
    taken back.
    """
    present = [c for c in cols if c in batch.columns]
    slim = F.broadcast(prep.select(*ref_keys, "feature", "_u", "edges", "_nb"))
    sizes = prep.agg(F.max(F.size("_u")).alias("u"), F.max(F.size("edges")).alias("e")).first()
    max_u = max(1, sizes["u"] or 1)
    max_e = max(1, sizes["e"] or 1)
    shared = [k for k in ref_keys if k in keys]
    only_ref = [k for k in ref_keys if k not in keys]
    long_df = to_long(_weighted(batch, weight), [*keys, "_cnt"], present, drop_nulls=False)
    if only_ref:  # with several baselines per batch, each different value meets them once, not each row
        long_df = long_df.groupBy(*keys, "feature", "value").agg(F.sum("_cnt").alias("_cnt"))
    long_df = long_df.join(slim, [*shared, "feature"])
    long_df = search_sorted(long_df, "_u", "value", "_a", max_u, strict=True)
    long_df = search_sorted(long_df, "_u", "value", "_b", max_u, strict=False)
    long_df = search_sorted(long_df, "edges", "value", "_c", max_e, strict=False)
    nb = F.col("_nb")
    place = (F.when(F.col("_c") == 0, F.lit(0))
             .when(F.col("_c") <= nb, F.col("_c"))
             .when(F.col("value") == F.element_at("edges", -1), nb)
             .otherwise(nb + 1))
    known = F.col("value").isNotNull()
    return (long_df.select(*keys, *only_ref, "feature", "_cnt", F.when(known, F.col("_a")).alias("_a"),
                           F.when(known, F.col("_b")).alias("_b"), F.when(known, place).alias("_bin"))
            .groupBy(*keys, *only_ref, "feature", "_a", "_b", "_bin").agg(F.sum("_cnt").alias("_cnt")))


def category_cells(batch: DataFrame, cols: Sequence[str], keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """``keys, feature, category, _cnt``: how often each category occurs; missing values count as null."""
    present = [c for c in cols if c in batch.columns]
    return (to_long(_weighted(batch, weight), [*keys, "_cnt"], present, "string", "category", drop_nulls=False)
            .groupBy(*keys, "feature", "category").agg(F.sum("_cnt").alias("_cnt")))


def cell_totals(cells: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """``keys, feature, rows, n``: all rows and those with a value, also where no row has one."""
    return cells.groupBy(*keys, "feature").agg(
        F.sum("_cnt").alias("rows"), F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_cnt"))), F.lit(0)).alias("n"))


def _numeric_counts(cells: DataFrame, prep: DataFrame, keys: Sequence[str], ref_keys: Sequence[str]
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    only_ref = [k for k in ref_keys if k not in keys]
    return cells.where(F.col("_a").isNotNull()), cell_totals(cells, "_a", [*keys, *only_ref]), prep


def numeric_histogram(batch: DataFrame, ref: DataFrame, cols: Sequence[str], keys: Sequence[str],
                      ref_keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scan the batch once; return ``(hist, groups, prepared_ref)``.

    ``hist`` has the :func:`numeric_cells` with a value, ``groups`` the totals of every batch and
    reference feature, also where the batch column is entirely NULL.
    """
    prep = prepared_reference(ref, ref_keys)
    return _numeric_counts(materialize(numeric_cells(batch, prep, cols, keys, ref_keys)), prep, keys, ref_keys)


def ks_distance(hist: DataFrame, groups: DataFrame, prep: DataFrame, keys: Sequence[str],
                ref_keys: Sequence[str] = ()) -> DataFrame:
    """``keys, ref_keys, feature, n, m, ks_stat``.

    D = max over reference points r of max(|R(<= r)/m - X(<= r)/n|, |R(< r)/m - X(< r)/n|): the
    reference CDF only steps at its own points, so those are the only places to look. D is 0
    when either side has fewer than two values.
    """
    gk = _group_keys(keys, ref_keys)
    grid = groups.join(F.broadcast(prep.select(*ref_keys, "feature", "_u", "_rle", "_rlt", "_m")),
                       [*ref_keys, "feature"])
    grid = grid.select(*gk, "n", "_m", "_rle", "_rlt", F.posexplode("_u").alias("_t", "_uval"))
    ca = hist.groupBy(*gk, F.col("_a").alias("_t")).agg(F.sum("_cnt").alias("_ca"))
    cb = hist.groupBy(*gk, F.col("_b").alias("_t")).agg(F.sum("_cnt").alias("_cb"))
    w = Window.partitionBy(*gk).orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = (grid.join(ca, [*gk, "_t"], "left").join(cb, [*gk, "_t"], "left")
         .withColumn("_xle", F.sum(F.coalesce("_ca", F.lit(0))).over(w))
         .withColumn("_xlt", F.sum(F.coalesce("_cb", F.lit(0))).over(w)))
    m = F.col("_m").cast("double")
    n = F.col("n").cast("double")
    diff = F.greatest(
        F.abs(F.element_at("_rle", F.col("_t") + 1) / m - F.try_divide(F.col("_xle"), n)),
        F.abs(F.element_at("_rlt", F.col("_t") + 1) / m - F.try_divide(F.col("_xlt"), n)))
    d = g.groupBy(*gk, "n", "_m").agg(F.max(diff).alias("_d"))
    d = groups.join(d, [*gk, "n"], "left").join(
        F.broadcast(prep.select(*ref_keys, "feature", F.col("_m").alias("_m2"))), [*ref_keys, "feature"])
    return d.select(*gk, "n", F.col("_m2").alias("m"),
                    F.when((F.col("n") < 2) | (F.col("_m2") < 2), F.lit(0.0))
                    .otherwise(F.coalesce(F.col("_d"), F.lit(0.0))).alias("ks_stat"))


def with_ks_pvalue(ks: DataFrame, out: str = "ks_p_value") -> DataFrame:
    """``ks`` (with ``ks_stat``, ``m``, ``n``) plus the two-sided KS p-value.

    The score table is small, so adaptive execution would pack it into one or two tasks, while
    each exact p-value walks a lattice of up to ``(m + n) x min(m, n)`` cells. A repartition to
    the cluster's parallelism by ``(m, n)`` spreads the walks and keeps rows that share sizes,
    and so one walk, together; a fixed partition count is not coalesced away. The result is computed
    here, since a later filter on the p-value would be moved before the repartition, into one task.
    """
    parts = ks.sparkSession.sparkContext.defaultParallelism
    return materialize(ks.repartition(parts, "m", "n").withColumn(out, ks_pvalue(F.col("ks_stat"), F.col("m"), F.col("n"))))


def psi_bins(hist: DataFrame, groups: DataFrame, prep: DataFrame, keys: Sequence[str],
             ref_keys: Sequence[str] = ()) -> DataFrame:
    """``keys, ref_keys, feature, bin, count, share, expected``: every bin of every group, empty ones too."""
    gk = _group_keys(keys, ref_keys)
    grid = groups.join(F.broadcast(prep.select(*ref_keys, "feature", "_nb", "expected")), [*ref_keys, "feature"])
    grid = grid.where(F.col("_nb") >= 1).select(
        *gk, "n", "_nb", "expected", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    counts = hist.groupBy(*gk, F.col("_bin").alias("bin")).agg(F.sum("_cnt").alias("_count"))
    out = grid.join(counts, [*gk, "bin"], "left").withColumn("count", F.coalesce("_count", F.lit(0)).cast("long"))
    e = F.coalesce(F.element_at("expected", F.col("bin")), F.lit(1.0) / F.col("_nb"))
    return out.select(*gk, "n", "bin", "count",
                      F.when(F.col("n") > 0, F.col("count") / F.col("n")).otherwise(F.lit(0.0)).alias("share"),
                      e.alias("expected"))


def numeric_psi(bins: DataFrame, groups: DataFrame, keys: Sequence[str], ref_keys: Sequence[str] = (),
                eps: float = EPS) -> DataFrame:
    """``keys, ref_keys, feature, psi`` = max(0, sum of (a - e) ln((a + eps) / (e + eps))); 0 for an empty batch."""
    gk = _group_keys(keys, ref_keys)
    s = bins.groupBy(*gk).agg(F.sum(psi_term(F.col("share"), F.col("expected"), eps)).alias("_s"))
    return groups.join(s, gk, "left").select(
        *gk, F.when(F.col("n") > 0, F.greatest(F.lit(0.0), F.coalesce("_s", F.lit(0.0)))).otherwise(F.lit(0.0))
        .alias("psi"))


def out_of_range(hist: DataFrame, groups: DataFrame, prep: DataFrame, keys: Sequence[str],
                 ref_keys: Sequence[str] = ()) -> DataFrame:
    """``keys, ref_keys, feature, n, below, above, share``: values outside the PSI edges."""
    gk = _group_keys(keys, ref_keys)
    h = hist.join(F.broadcast(prep.select(*ref_keys, "feature", "_nb")), [*ref_keys, "feature"])
    agg = h.groupBy(*gk).agg(
        F.sum(F.when(F.col("_bin") == 0, F.col("_cnt")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_bin") == F.col("_nb") + 1, F.col("_cnt")).otherwise(0)).alias("_above"))
    out = groups.join(agg, gk, "left")
    below = F.coalesce("_below", F.lit(0)).cast("long")
    above = F.coalesce("_above", F.lit(0)).cast("long")
    return out.select(*gk, "n", below.alias("below"), above.alias("above"),
                      F.when(F.col("n") > 0, (below + above) / F.col("n")).alias("share"))


def categorical_scores(batch: DataFrame, freqs: DataFrame, cat_features: DataFrame, cols: Sequence[str],
                       keys: Sequence[str], ref_keys: Sequence[str] = (), eps: float = EPS) -> DataFrame:
    """:func:`category_scores` of the rows of ``batch``, which is scanned once."""
    return category_scores(materialize(category_cells(batch, cols, keys)), freqs, cat_features, keys, ref_keys, eps)


def category_scores(cells: DataFrame, freqs: DataFrame, cat_features: DataFrame, keys: Sequence[str],
                    ref_keys: Sequence[str] = (), eps: float = EPS) -> DataFrame:
    """``keys, ref_keys, feature, n, psi, chi2_stat, dof`` per batch and categorical feature.

    PSI runs over baseline and batch categories together (an unseen category expects ``eps``).
    Chi-square has a cell per baseline category plus one pooled cell for unseen values (expected
    ``eps * n``), expectations rescaled to total ``n``; it is NULL below ``MIN_CHI2_N`` values or
    without baseline frequencies. A category that does not occur adds its expectation, so only those that
    occur need a cell: the statistic is the sum of ``(o - e)^2 / e`` over these plus what ``n`` exceeds
    their expectations by.
    The PSI of a batch without values is a sum over the baseline alone; each category that occurs
    changes it by the difference between its terms.
    """
    gk = _group_keys(keys, ref_keys)
    shared = [k for k in ref_keys if k in keys]
    feats = F.broadcast(cat_features.select(*ref_keys, "feature").distinct())
    groups = cell_totals(cells, "category", keys).join(feats, [*shared, "feature"])
    counts = cells.where(F.col("category").isNotNull() & (F.col("_cnt") != 0)).join(feats, [*shared, "feature"])
    freqs = freqs.select(*ref_keys, "feature", "category", "frequency")
    absent = psi_term(F.lit(0.0), F.col("frequency"), eps)
    base = freqs.groupBy(*ref_keys, "feature").agg(
        F.sum(absent).alias("_absent"), F.sum("frequency").alias("_fsum"), F.count("frequency").alias("_kseen"))
    o = F.col("_cnt").cast("double")
    seen = F.col("frequency").isNotNull()
    change = psi_term(o / F.col("_n"), F.coalesce("frequency", F.lit(eps)), eps) - F.when(seen, absent).otherwise(0.0)
    found = counts.join(freqs, [*ref_keys, "feature", "category"], "left").join(groups.select(*gk, F.col("n").cast("double").alias("_n")), gk)
    unseen = found.groupBy(*gk).agg(F.coalesce(F.sum(F.when(~seen, o)), F.lit(0.0)).alias("_unseen"))
    total = F.col("_fsum") + F.when(F.col("_unseen") > 0, F.lit(eps)).otherwise(F.lit(0.0))
    # Expectations need the number of unseen values, so totals come first; both tables hold cells, not rows.
    scale = groups.select(*gk, F.col("n").alias("_rows")).join(unseen, gk, "left").join(base.select(*ref_keys, "feature", "_fsum"), [*ref_keys, "feature"], "left").select(
        *gk, (F.try_divide(F.col("_rows").cast("double"), total)).alias("_scale"))
    expected = F.col("frequency") * F.col("_scale")
    agg = found.join(scale, gk).groupBy(*gk).agg(
        F.sum(change).alias("_change"), F.first("_scale").alias("_scale"),
        F.sum(F.when(seen, F.pow(o - expected, F.lit(2)) / expected)).alias("_s1"),
        F.sum(F.when(seen, expected)).alias("_e"),
        F.sum(F.when(~seen, o)).alias("_unseen"))
    out = groups.join(agg, gk, "left").join(base, [*ref_keys, "feature"], "left").withColumn(
        "_psi", F.coalesce("_absent", F.lit(0.0)) + F.coalesce("_change", F.lit(0.0)))
    unseen_n = F.coalesce(F.col("_unseen"), F.lit(0.0))
    has_unseen = unseen_n > 0
    unseen_e = F.lit(eps) * F.col("_scale")
    pooled = F.when(has_unseen, F.pow(unseen_n - unseen_e, F.lit(2)) / unseen_e).otherwise(F.lit(0.0))
    missing = F.col("_fsum") * F.col("_scale") - F.coalesce("_e", F.lit(0.0))
    stat = F.coalesce("_s1", F.lit(0.0)) + pooled + F.greatest(missing, F.lit(0.0))
    cells_n = F.coalesce(F.col("_kseen"), F.lit(0)) + F.when(has_unseen, F.lit(1)).otherwise(F.lit(0))
    valid = (F.col("n") >= MIN_CHI2_N) & (F.coalesce(F.col("_kseen"), F.lit(0)) > 0)
    return out.select(
        *gk, "n",
        F.when(F.col("n") > 0, F.greatest(F.lit(0.0), F.coalesce("_psi", F.lit(0.0)))).otherwise(F.lit(0.0)).alias("psi"),
        F.when(valid, F.greatest(stat, F.lit(0.0))).alias("chi2_stat"),
        F.when(valid, cells_n - 1).cast("int").alias("dof"))


def score_batches(batch: DataFrame, num_ref: DataFrame | None, freqs: DataFrame | None,
                  cat_features: DataFrame | None, numeric: Sequence[str], categorical: Sequence[str],
                  keys: Sequence[str], ref_keys: Sequence[str] = (), ks_p: float = KS_P_THRESHOLD,
                  psi_max: float = PSI_THRESHOLD, chi2_p: float = CHI2_P_THRESHOLD, digits: int | None = 5
                  ) -> DataFrame:
    """Every reference feature for every batch, with a verdict; see :func:`score_cells`."""
    numeric_part = categorical_part = None
    if num_ref is not None and numeric:
        prep = prepared_reference(num_ref, ref_keys)
        numeric_part = materialize(numeric_cells(batch, prep, numeric, keys, ref_keys)), prep
    if cat_features is not None and categorical:
        categorical_part = materialize(category_cells(batch, categorical, keys)), freqs, cat_features
    return score_cells(numeric_part, categorical_part, keys, ref_keys, ks_p, psi_max, chi2_p, digits)


def score_cells(numeric: tuple[DataFrame, DataFrame] | None, categorical: tuple[DataFrame, DataFrame, DataFrame] | None,
                keys: Sequence[str], ref_keys: Sequence[str] = (), ks_p: float = KS_P_THRESHOLD,
                psi_max: float = PSI_THRESHOLD, chi2_p: float = CHI2_P_THRESHOLD, digits: int | None = 5) -> DataFrame:
    """All scores from counted cells: numeric ones with their reference, categories with theirs.

    Numerical drift: ``ks_p_value < ks_p or psi > psi_max``; categorical: ``psi > psi_max or
    chi2_p_value < chi2_p``; verdicts use unrounded values, returned scores are rounded to
    ``digits``. Columns: ``keys, ref_keys, feature, kind, n, psi, ks_stat, ks_p_value,
    chi2_stat, dof, chi2_p_value, is_drifted``.
    """
    gk = _group_keys(keys, ref_keys)
    parts = []
    rnd = (lambda c: F.round(c, digits)) if digits is not None else (lambda c: c)
    if numeric is not None:
        hist, groups, prep = _numeric_counts(*numeric, keys, ref_keys)
        ks = ks_distance(hist, groups, prep, keys, ref_keys)
        bins = psi_bins(hist, groups, prep, keys, ref_keys)
        psi = numeric_psi(bins, groups, keys, ref_keys)
        s = with_ks_pvalue(ks.join(psi, gk))
        drifted = (F.col("ks_p_value") < ks_p) | (F.col("psi") > psi_max)
        parts.append(s.select(
            *gk, F.lit("numerical").alias("kind"), "n", rnd(F.col("psi")).alias("psi"),
            rnd(F.col("ks_stat")).alias("ks_stat"), rnd(F.col("ks_p_value")).alias("ks_p_value"),
            F.lit(None).cast("double").alias("chi2_stat"), F.lit(None).cast("int").alias("dof"),
            F.lit(None).cast("double").alias("chi2_p_value"), F.coalesce(drifted, F.lit(False)).alias("is_drifted")))
    if categorical is not None:
        c = category_scores(*categorical, keys, ref_keys)
        c = c.withColumn("chi2_p_value", chi2_sf(F.col("chi2_stat"), F.col("dof")))
        drifted = (F.col("psi") > psi_max) | F.coalesce(F.col("chi2_p_value") < chi2_p, F.lit(False))
        parts.append(c.select(
            *gk, F.lit("categorical").alias("kind"), "n", rnd(F.col("psi")).alias("psi"),
            F.lit(None).cast("double").alias("ks_stat"), F.lit(None).cast("double").alias("ks_p_value"),
            rnd(F.col("chi2_stat")).alias("chi2_stat"), "dof", rnd(F.col("chi2_p_value")).alias("chi2_p_value"),
            drifted.alias("is_drifted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incidents(scores: DataFrame, batch: DataFrame, keys: Sequence[str], order: dict[str, int],
              id_prefix: str = "inc_", id_from: Column | None = None) -> DataFrame:
    """One incident per batch: ``keys, incident_id, batch_sample_size, has_drift, num_drifted, drifted_features``.

    ``drifted_features`` keeps the baseline feature order given by ``order``; the size counts
    every row of the batch. The id is derived from ``id_from`` (by default the first key as
    ``yyyyMMdd``), so reruns and replays give the same id.
    """
    sizes = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_sample_size"))
    return sized_incidents(scores, sizes, keys, order, id_prefix, id_from)


def sized_incidents(scores: DataFrame, sizes: DataFrame, keys: Sequence[str], order: dict[str, int],
                    id_prefix: str = "inc_", id_from: Column | None = None) -> DataFrame:
    """:func:`incidents` of batches whose ``batch_sample_size`` is known."""
    ordinal = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    drifted = scores.where(F.col("is_drifted")).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(ordinal[F.col("feature")].alias("o"), F.col("feature")))).alias("_d"))
    ident = id_from if id_from is not None else F.date_format(F.col(keys[0]), "yyyyMMdd")
    out = sizes.join(drifted, list(keys), "left").withColumn(
        "drifted_features", F.coalesce(F.transform("_d", lambda s: s["feature"]), F.array().cast("array<string>")))
    return out.select(
        *keys, F.concat(F.lit(id_prefix), ident).alias("incident_id"), "batch_sample_size",
        (F.size("drifted_features") > 0).alias("has_drift"), F.size("drifted_features").alias("num_drifted"),
        "drifted_features")


def empirical_bin_shares(base: DataFrame, ref: DataFrame, cols: Sequence[str], ref_keys: Sequence[str] = ()
                         ) -> DataFrame:
    """The baseline's own share per PSI bin: ``ref_keys, feature, expected array<double>``."""
    hist, groups, prep = numeric_histogram(base, ref, cols, [], ref_keys)
    bins = psi_bins(hist, groups, prep, [], ref_keys)
    return bins.groupBy(*ref_keys, "feature").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bin", "share"))), lambda s: s["share"]).alias("expected"))
