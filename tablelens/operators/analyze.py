"""Statistical analyses of a cleaned table: distributions, variability, correlation structure,
drivers, group effects, outliers, rare values, spikes, segments, tiers, trends and seasonality.

Aggregations run on the executors; only bounded results (per-column figures,
k x k matrices, a handful of period means) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.expressions import clean_double, coerce_numeric, correlation, is_string, require_columns
from tablelens.functions.ranks import (
    column_percentiles, pairwise_rank_correlations, quantiles_wide, rank_columns, to_long, value_ranks,
)
from tablelens.functions.special import chi2_sf_udf, r_p_value
from tablelens.functions.stats import adjusted_kurt, adjusted_skew, column_moments
from tablelens.operators.explore import _ranked, covariance_matrix, pairwise_correlations, value_counts


def _inline(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def characterize_distributions(df: DataFrame, cols: Sequence[str], skew_t: float = 0.5, kurt_t: float = 1.0,
                               min_values: int = 4) -> DataFrame:
    """Mean, median, sample std, quartiles, adjusted skew / kurtosis, zero share and shape / tail labels."""
    require_columns(df, cols)
    mom = column_moments(df, cols)
    q = quantiles_wide(to_long(df, cols), ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    m = mom.join(q, "column_name", "left")
    n = F.col("n")
    ok = n >= min_values
    sk = adjusted_skew(F.col("skew_pop"), n)
    ku = adjusted_kurt(F.col("kurt_pop"), n)
    iqr = F.col("q3") - F.col("q1")
    shape = (F.when(F.abs(sk) < skew_t, "approximately_normal").when(sk > skew_t, "right_skewed").otherwise("left_skewed"))
    shape = F.when((iqr > 0) & (F.col("std") / iqr > 2) & (F.abs(sk) < 0.3), "bimodal_hint").otherwise(shape)
    tail = F.when(ku > kurt_t, "heavy_tailed").when(ku < -kurt_t, "light_tailed").otherwise("normal_tails")

    def r4(c):
        return F.when(ok, F.round(c, 4))

    return m.select(
        "column_name", n.alias("n_valid"), r4(F.col("mean")).alias("mean"), r4(F.col("median")).alias("median"),
        r4(F.col("std")).alias("std"), F.when(ok, F.col("min")).alias("min"), F.when(ok, F.col("max")).alias("max"),
        r4(F.col("q1")).alias("q1"), r4(F.col("q3")).alias("q3"), r4(iqr).alias("iqr"),
        r4(F.coalesce(sk, F.lit(0.0))).alias("skewness"), r4(F.coalesce(ku, F.lit(0.0))).alias("kurtosis"),
        F.when(ok & (F.col("mean") != 0), F.round(F.col("std") / F.col("mean"), 4)).alias("cv"),
        F.when(ok, F.round(F.col("zeros") * 100.0 / n, 2)).alias("zero_pct"),
        F.when(ok, F.coalesce(shape, F.lit("approximately_normal"))).alias("shape"),
        F.when(ok, F.coalesce(tail, F.lit("normal_tails"))).alias("tail"),
    )


def variance_anomalies(df: DataFrame, cols: Sequence[str], group_col: str | None = None, cv_t: float = 1.5) -> DataFrame:
    """Coefficient of variation per column with high / low flags ('*' rows), plus per-group mean and std."""
    require_columns(df, list(cols) + ([group_col] if group_col else []))
    mom = column_moments(df, cols)
    cv = F.abs(F.col("std") / F.col("mean"))
    cv = F.when(F.col("mean") != 0, cv)
    flag = (F.when(cv > cv_t, "high").when(cv < 0.01, "low")
            .when(cv.isNull() & (F.col("std") < 1e-8), "low"))
    overall = mom.select("column_name", F.lit("*").alias("group"), F.round("mean", 4).alias("mean"),
                         F.round("std", 4).alias("std"), F.round(cv, 4).alias("cv"), flag.alias("flag"))
    if not group_col:
        return overall
    long = to_long(df.where(F.col(group_col).isNotNull()), cols, ids=[group_col])
    per = long.groupBy("column_name", F.col(group_col).cast("string").alias("group")).agg(
        F.round(F.avg("value"), 4).alias("mean"), F.round(F.stddev_samp("value"), 4).alias("std"))
    per = per.select("column_name", "group", "mean", "std", F.lit(None).cast("double").alias("cv"),
                     F.lit(None).cast("string").alias("flag"))
    return overall.unionByName(per)


def correlation_matrix(df: DataFrame, cols: Sequence[str], strong: float = 0.6, redundant: float = 0.9) -> DataFrame:
    """Listwise Pearson matrix (upper triangle) with strong / redundant flags and driver counts."""
    if len(cols) < 2:
        raise ValueError("correlation_matrix needs at least two columns")
    pc = pairwise_correlations(df, cols, listwise=True).where(F.col("i") < F.col("j"))
    is_strong = F.col("r").isNotNull() & (F.abs("r") >= strong)
    drivers = pc.where(is_strong).select(F.explode(F.array("col_a", "col_b")).alias("c")).groupBy("c").agg(
        F.count(F.lit(1)).cast("int").alias("d"))
    a = drivers.select(F.col("c").alias("col_a"), F.col("d").alias("drivers_a"))
    b = drivers.select(F.col("c").alias("col_b"), F.col("d").alias("drivers_b"))
    return pc.join(a, "col_a", "left").join(b, "col_b", "left").select(
        "col_a", "col_b", F.round("r", 4).alias("r"), F.when(F.col("r").isNotNull(), F.abs("r") >= strong).alias("strong"),
        F.when(F.col("r").isNotNull(), F.abs("r") >= redundant).alias("redundant"),
        F.coalesce("drivers_a", F.lit(0)).alias("drivers_a"), F.coalesce("drivers_b", F.lit(0)).alias("drivers_b"))


def spearman(df: DataFrame, cols: Sequence[str], listwise: bool = True) -> DataFrame:
    """Spearman rho (Pearson correlation of average ranks) per unordered pair, over complete rows."""
    base = df.select([clean_double(df, c).alias(c) for c in cols])
    if listwise:
        base = base.na.drop("any")
    ranked = rank_columns(base, cols)
    rcols = [f"{c}_rank" for c in cols]
    pc = pairwise_correlations(ranked.select(rcols), rcols).where(F.col("i") < F.col("j"))
    names = F.array(*[F.lit(c) for c in cols])
    return pc.select(F.element_at(names, F.col("i") + 1).alias("col_a"), F.element_at(names, F.col("j") + 1).alias("col_b"),
                     F.round("r", 4).alias("rho"))


def nonlinear_relationships(df: DataFrame, target: str, features: Sequence[str], gap_t: float = 0.2,
                            min_rows: int = 10) -> DataFrame:
    """Pearson vs Spearman of each feature with the target over pairwise-complete rows, with p-values."""
    rc = pairwise_rank_correlations(df, [(f, target) for f in features])
    parts = [rc.select(F.col("col_a").alias("feature"), "n", F.col("pearson").alias("pr"), F.col("spearman").alias("sr"))]
    res = _union(parts).where(F.col("n") >= min_rows)
    pr = F.when(~F.isnan("pr"), F.col("pr"))
    sr = F.when(~F.isnan("sr"), F.col("sr"))
    res = res.select("feature", "n", pr.alias("pr"), sr.alias("sr"))
    gap = F.abs(F.round("sr", 4)) - F.abs(F.round("pr", 4))
    w = Window.orderBy(F.abs("sr").desc_nulls_last(), "feature")
    return res.select(
        "feature", "n", F.round("pr", 4).alias("pearson_r"), F.round(r_p_value(F.col("pr"), F.col("n")), 6).alias("pearson_p"),
        F.round("sr", 4).alias("spearman_rho"), F.round(r_p_value(F.col("sr"), F.col("n")), 6).alias("spearman_p"),
        F.round(gap, 4).alias("gap"), F.coalesce((gap >= gap_t) & (F.abs("sr") > 0.3), F.lit(False)).alias("nonlinear"),
        F.row_number().over(w).cast("int").alias("rank"))


def linear_importance(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """|coefficients| of least squares on standardised features (median-filled), ranked with shares.

    Only the (k+1) x (k+1) covariance matrix and medians reach the driver.
    """
    base = df.where(clean_double(df, target).isNotNull())
    med = column_percentiles(base, {c: clean_double(base, c) for c in features}, [0.5])
    filled = base.select(*[F.coalesce(clean_double(base, c), F.lit(med[c][0])).alias(c) for c in features],
                         clean_double(base, target).alias("__y"))
    n, means, cov = covariance_matrix(filled, list(features) + ["__y"], complete=False)
    k = len(features)
    sd = np.sqrt(np.clip(np.diag(cov)[:k], 0, None))
    keep = [i for i in range(k) if sd[i] > 0]
    coef = np.zeros(k)
    if keep:
        # Covariance of standardised features is cov / (sd_i sd_j); with y it is cov_iy / sd_i.
        sxx = cov[np.ix_(keep, keep)] / np.outer(sd[keep], sd[keep])
        sxy = cov[keep, k] / sd[keep]
        coef[keep] = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    imp = np.abs(coef)
    total = imp.sum()
    order = sorted(range(k), key=lambda i: (-imp[i], features[i]))
    data = [(features[i], float(imp[i]), r + 1, float(imp[i] / total) if total > 0 else None) for r, i in enumerate(order)]
    return df.sparkSession.createDataFrame(data, "feature string, importance double, rank int, share double")


def variance_contribution(df: DataFrame, target: str, group_cols: Sequence[str]) -> DataFrame:
    """Eta squared = SSB / SST of the target per grouping column, with a strength label."""
    y = clean_double(df, target)
    base = df.where(y.isNotNull())
    tot = base.agg(F.avg(y).alias("gm"), (F.var_pop(y) * F.count(F.lit(1))).alias("sst"))
    parts = []
    for g in group_cols:
        per = base.where(F.col(g).isNotNull()).groupBy(F.col(g)).agg(F.count(F.lit(1)).alias("c"), F.avg(y).alias("m"))
        # ``tot`` is a single row: joined on a constant key, broadcast.
        s = per.where(F.col("c") > 1).join(F.broadcast(tot.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k")).agg(
            F.count(F.lit(1)).cast("int").alias("n_groups"),
            F.sum(F.col("c") * (F.col("m") - F.col("gm")) ** 2).alias("ssb"), F.first("sst").alias("sst"))
        eta = F.when((F.col("n_groups") >= 2) & (F.col("sst") > 0), F.round(F.col("ssb") / F.col("sst"), 4))
        parts.append(s.select(F.lit(g).alias("group_column"), "n_groups", eta.alias("eta_sq"),
                              F.when(eta.isNull(), F.lit(None)).when(F.col("ssb") / F.col("sst") > 0.14, "strong")
                              .when(F.col("ssb") / F.col("sst") > 0.06, "moderate").otherwise("weak").alias("strength")))
    return _union(parts)


def kruskal_wallis(df: DataFrame, target: str, group_cols: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Kruskal-Wallis H with tie correction and chi-square p-value per grouping column."""
    parts = []
    for g in group_cols:
        base = df.select(clean_double(df, target).alias("y"), F.col(g).cast("string").alias("g")).na.drop("any")
        ranked = rank_columns(base, ["y"])
        per = ranked.groupBy("g").agg(F.count(F.lit(1)).alias("ng"), F.sum("y_rank").alias("rs"))
        ties = value_ranks(to_long(base, ["y"]), ["column_name"]).agg(
            F.sum(F.col("cnt").cast("double") ** 3 - F.col("cnt")).alias("tt"))
        h = per.agg(F.sum("ng").alias("N"), F.sum(F.col("rs") ** 2 / F.col("ng")).alias("s"), F.count(F.lit(1)).alias("k"))
        h = h.join(F.broadcast(ties.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k"))
        n = F.col("N").cast("double")
        raw = 12.0 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)
        corr = 1 - F.col("tt") / (n ** 3 - n)
        hv = F.when((F.col("k") >= 2) & (corr > 0), raw / corr)
        parts.append(h.select(F.lit(g).alias("group_column"), hv.alias("h"), F.col("k")))
    res = _union(parts)
    p = F.when(F.col("h").isNotNull(), chi2_sf_udf(F.col("h"), (F.col("k") - 1).cast("double")))
    return res.select("group_column", "h", p.alias("p_value"), F.coalesce(p < alpha, F.lit(False)).alias("significant"))


def statistical_outliers(df: DataFrame, cols: Sequence[str], id_col: str, method: str = "iqr", k: float = 1.5,
                         z: float = 3.0, min_values: int = 4) -> DataFrame:
    """Outlier cells per column with per-column bounds, counts, share of all rows and severity."""
    long = to_long(df, cols, ids=[id_col])
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    if method == "iqr":
        q = quantiles_wide(long, ["column_name"], {"q1": 0.25, "q3": 0.75})
        cnt = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
        b = q.join(cnt, "column_name").where(F.col("n") >= min_values).select(
            "column_name", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"),
            (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi"))
        hits = long.join(F.broadcast(b), "column_name").where((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
    else:
        b = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"),
                                            F.stddev_pop("value").alias("s")).where((F.col("n") >= min_values) & (F.col("s") > 0))
        hits = long.join(F.broadcast(b), "column_name").withColumn("z", (F.col("value") - F.col("m")) / F.col("s")).where(F.abs("z") > z)
    # One row per column: counted before the shuffle, so that no task gathers all outliers of a column.
    totals = hits.groupBy("column_name").agg(F.count(F.lit(1)).alias("_hits")).crossJoin(F.broadcast(rows))
    hits = hits.join(F.broadcast(totals), "column_name")
    cnt = F.col("_hits")
    pct = F.round(cnt * 100.0 / F.col("_rows"), 2)
    if method == "iqr":
        return hits.select("column_name", F.col(id_col), "value", F.round("lo", 4).alias("lower"), F.round("hi", 4).alias("upper"),
                           cnt.alias("outlier_count"), pct.alias("outlier_pct"),
                           F.when(cnt * 100.0 / F.col("_rows") > 5, "high").otherwise("low").alias("severity"))
    return hits.select("column_name", F.col(id_col), "value", F.round("z", 4).alias("z"), cnt.alias("outlier_count"),
                       pct.alias("outlier_pct"))


def rare_categories(df: DataFrame, cols: Sequence[str], threshold_pct: float = 2.0) -> DataFrame:
    """Category shares (2 decimals), rare flag, rank, dominant value, top-two imbalance and rare count."""
    ranked = _ranked(value_counts(df, cols))
    pct = F.round(F.col("count") * 100.0 / F.col("_nn"), 2)
    r = ranked.withColumn("pct", pct).withColumn("rare", F.col("pct") < threshold_pct)
    per = r.groupBy("column_name").agg(
        F.max_by("value", F.when(F.col("rank") == 1, F.lit(1))).alias("dominant"),
        F.max(F.when(F.col("rank") == 1, F.col("pct"))).alias("p1"), F.max(F.when(F.col("rank") == 2, F.col("pct"))).alias("p2"),
        F.count_if("rare").cast("int").alias("rare_count"))
    return r.join(per, "column_name").select(
        "column_name", "value", "count", "pct", "rare", F.col("rank").cast("int"), "dominant",
        F.when(F.col("p2").isNotNull() & (F.col("p2") != 0), F.round(F.col("p1") / F.col("p2"), 2)).alias("imbalance"),
        "rare_count")


def group_zscores(df: DataFrame, value: str, group: str | None, *ids: str, min_values: int = 4) -> DataFrame:
    """z of each value against its group's mean and sample std (groups with >= ``min_values`` values), with the columns ``ids``.

    Without ``group``, the whole column is one group.
    """
    groups = [group] if group else []
    v = clean_double(df, value)
    base = df.where(v.isNotNull() & (F.col(group).isNotNull() if group else F.lit(True))).select(*ids, *groups, v.alias("value"))
    stats = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    stats = stats.where((F.col("n") >= min_values) & (F.col("s") > 0))
    # One row per group: broadcast when small, shuffle-joined otherwise (adaptive execution decides).
    both = base.join(stats, groups) if groups else base.crossJoin(F.broadcast(stats))  # a single row
    return both.withColumn("z", (F.col("value") - F.col("m")) / F.col("s"))


def metric_spikes(df: DataFrame, value: str, group: str | None, id_col: str, z: float = 2.5, top: int = 50) -> DataFrame:
    """The ``top`` strongest spikes (|z| > threshold) of a metric within its group, or in the whole column without one."""
    zs = group_zscores(df, value, group, id_col).where(F.abs("z") > z)
    best = zs.orderBy(F.abs("z").desc(), F.col(id_col)).limit(top)
    w = Window.orderBy(F.abs("z").desc(), F.col(id_col))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), F.col(id_col), *([group] if group else []),
                       F.round("value", 4).alias("value"), F.round("z", 4).alias("z"),
                       F.when(F.col("z") > 0, "spike_up").otherwise("spike_down").alias("direction"))


def all_spikes(df: DataFrame, value: str, group: str | None, *ids: str, z: float = 2.5) -> DataFrame:
    """Every spike of a metric with its direction; one beyond 1.5 times the threshold is extreme."""
    found = group_zscores(df, value, group, *ids).where(F.abs("z") > z)
    return found.select(*ids, "value", F.round("z", 4).alias("z"), F.when(F.col("z") > 0, "spike_up").otherwise("spike_down").alias("direction"),
                        F.when(F.abs("z") > 1.5 * z, "extreme").otherwise("moderate").alias("severity"))


def spike_severity(df: DataFrame, value: str, group: str | None, id_col: str, z: float = 2.5) -> DataFrame:
    """Totals of all spikes: extreme (|z| > 1.5 * threshold), moderate, up and down."""
    zs = group_zscores(df, value, group, id_col).where(F.abs("z") > z)
    return zs.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.abs("z") > 1.5 * z).alias("extreme"),
                  F.count_if(F.abs("z") <= 1.5 * z).alias("moderate"), F.count_if(F.col("z") > 0).alias("up"),
                  F.count_if(F.col("z") < 0).alias("down"))


def quantile_tiers(df: DataFrame, value: str, n_tiers: int = 4, labels: Sequence[str] | None = None,
                   max_null_share: float = 0.3) -> DataFrame:
    """Add ``tier``: quantile-edge tiers, right-closed, minimum in tier 1; repeated edges are an error."""
    v = coerce_numeric(F.col(value), parentheses=False) if is_string(df, value) else clean_double(df, value)
    labels = list(labels) if labels else [
        f"Tier {i + 1} (Bottom)" if i == 0 else f"Tier {i + 1} (Top)" if i == n_tiers - 1 else f"Tier {i + 1}"
        for i in range(n_tiers)]
    probs = [i / n_tiers for i in range(n_tiers + 1)]
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(v).alias("nn")).first()
    if row["n"] and (row["n"] - row["nn"]) / row["n"] > max_null_share:
        raise ValueError(f"column {value!r} is more than {int(max_null_share * 100)} % null after conversion")
    edges = list(dict.fromkeys(e for e in column_percentiles(df, {"v": v}, probs)["v"] if e is not None))
    if len(edges) - 1 != len(labels):
        raise ValueError(f"quantile edges of {value!r} repeat: {len(edges) - 1} tiers cannot take {len(labels)} labels")
    tier = F.lit(None).cast("string")
    for i in range(len(labels) - 1, -1, -1):
        tier = F.when(v <= F.lit(edges[i + 1]), F.lit(labels[i])).otherwise(tier)
    tier = F.when(v.isNull() | (v < F.lit(edges[0])), F.lit(None)).otherwise(tier)
    return df.withColumn("tier", tier)


def tier_profiles(tiered: DataFrame, value: str, other: Sequence[str]) -> DataFrame:
    """Per tier: count, share of all rows, min / max / mean of the value and means of other columns."""
    total = tiered.agg(F.count(F.lit(1)).alias("_all"))
    per = tiered.where(F.col("tier").isNotNull()).groupBy("tier").agg(
        F.count(F.lit(1)).alias("count"), F.min(clean_double(tiered, value)).alias("min"),
        F.max(clean_double(tiered, value)).alias("max"), F.avg(clean_double(tiered, value)).alias("mean"),
        *[F.avg(clean_double(tiered, c)).alias(f"mean_{c}") for c in other])
    return per.join(F.broadcast(total.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k")).select(
        "tier", "count", F.round(F.col("count") * 100.0 / F.col("_all"), 2).alias("pct"), "min", "max", "mean",
        *[f"mean_{c}" for c in other])


def category_numeric_ranking(df: DataFrame, cat: str, value: str, top_n: int = 20) -> DataFrame:
    """Mean / median / count of a value in the ``top_n`` most frequent categories, with best, worst and spread."""
    counts = df.where(F.col(cat).isNotNull()).groupBy(cat).agg(F.count(F.lit(1)).alias("_c"))
    top = counts.orderBy(F.col("_c").desc(), F.col(cat).cast("binary")).limit(top_n).select(cat)
    v = clean_double(df, value)
    # The top categories are at most ``top_n`` rows: a bounded broadcast semi join.
    sel = df.where(v.isNotNull()).join(F.broadcast(top), cat, "left_semi")
    stats = sel.groupBy(F.col(cat).alias("category")).agg(F.avg(v).alias("mean"), F.count(F.lit(1)).alias("count"))
    med = quantiles_wide(sel.select(F.col(cat).alias("category"), v.alias("value")), ["category"], {"median": 0.5})
    g = stats.join(med, "category").select("category", "mean", "median", "count")
    n = g.count()
    if n < 2:
        raise ValueError("category_numeric_ranking needs at least two categories with values")
    ext = g.agg(F.min_by("category", F.struct(-F.col("mean"), F.col("category").cast("binary"))).alias("best"),
                F.min_by("category", F.struct(F.col("mean"), F.col("category").cast("binary"))).alias("worst"),
                F.max("mean").alias("bm"), F.min("mean").alias("wm"))
    return g.join(F.broadcast(ext.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k")).select(
        "category", "mean", "median", "count", "best", "worst",
        F.when(F.col("wm") != 0, F.col("bm") / F.col("wm")).alias("spread"))


def categorical_dominance(df: DataFrame, cols: Sequence[str], top_n: int = 10, dominance_pct: float = 50.0) -> DataFrame:
    """Top values, dominance flag, normalised entropy and usefulness for grouping per text column."""
    counts = value_counts(df, cols)
    tot = counts.groupBy("column_name").agg(F.sum("count").alias("_nn"))
    p = F.col("count") / F.col("_nn")
    per = counts.join(F.broadcast(tot), "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_unique"), F.max(p * 100).alias("top_share_pct"),
        F.sum(-p * F.log2(p + F.lit(1e-10))).alias("_h"))
    per = per.select("column_name", "n_unique", "top_share_pct", (F.col("top_share_pct") > dominance_pct).alias("dominant"),
                     F.when(F.col("n_unique") <= 1, F.lit(0.0)).otherwise(F.col("_h") / F.log2(F.col("n_unique"))).alias("entropy"))
    per = per.withColumn("useful", (F.col("n_unique") >= 2) & (F.col("n_unique") <= 30) & ~F.col("dominant"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").cast("binary"))
    top = counts.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= top_n)
    return top.join(F.broadcast(per), "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "count", "n_unique", "top_share_pct", "dominant", "entropy", "useful")


# ---------------------------------------------------------------- time

def monthly_means(df: DataFrame, time_col: str, value: str) -> DataFrame:
    """Mean of the non-null values per calendar month present: ``(period_end date, mean, n)``."""
    v = clean_double(df, value)
    return df.where(F.col(time_col).isNotNull() & v.isNotNull()).groupBy(
        F.last_day(F.col(time_col)).alias("period_end")).agg(F.avg(v).alias("mean"), F.count(F.lit(1)).alias("n"))


_FREQ_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def period_means(df: DataFrame, time_col: str, value: str, freq: str = "month") -> DataFrame:
    """Mean per calendar period from the first to the last period, labelled by period end; empty periods NULL."""
    if freq not in _FREQ_MONTHS:
        raise ValueError("freq must be month, quarter or year")
    unit = {"month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}[freq]
    step = _FREQ_MONTHS[freq]
    v = clean_double(df, value)
    start = F.date_trunc(unit, F.col(time_col)).cast("date")
    obs = df.where(F.col(time_col).isNotNull()).groupBy(start.alias("p")).agg(F.avg(v).alias("mean"), F.count(v).alias("n"))
    span = obs.agg(F.min("p").alias("a"), F.max("p").alias("b"))
    periods = span.select(F.explode(F.sequence("a", "b", F.expr(f"INTERVAL {step} MONTH"))).alias("p"))
    end = F.date_sub(F.add_months(F.col("p"), step), 1)
    return periods.join(obs, "p", "left").select(end.alias("period_end"), "mean", F.coalesce("n", F.lit(0)).alias("n"))


def time_trends(df: DataFrame, time_col: str, values: Sequence[str], p_t: float = 0.05, min_points: int = 4) -> DataFrame:
    """Least-squares trend of monthly means on days since the first month end, with t-test p-value."""
    parts = []
    for c in values:
        m = monthly_means(df, time_col, c)
        first = m.agg(F.min("period_end").alias("f"))
        t = m.join(F.broadcast(first.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k")).select(
            F.datediff("period_end", "f").cast("double").alias("t"), "mean")
        parts.append(t.agg(F.count(F.lit(1)).cast("int").alias("n_points"), F.regr_slope("mean", "t").alias("slope"),
                           F.regr_r2("mean", "t").alias("r2"), correlation(F.col("mean"), F.col("t")).alias("r")).select(
            F.lit(c).alias("column_name"), "*"))
    res = _union(parts)
    ok = F.col("n_points") >= min_points
    p = F.when(ok, r_p_value(F.col("r"), F.col("n_points")))
    sig = F.coalesce(p < p_t, F.lit(False))
    return res.select(
        "column_name", "n_points", F.when(ok, F.round("slope", 6)).alias("slope"), F.when(ok, F.round("r2", 4)).alias("r_squared"),
        F.round(p, 6).alias("p_value"),
        F.when(sig & (F.col("slope") > 0), "increasing").when(sig & (F.col("slope") < 0), "decreasing").otherwise("flat").alias("direction"),
        sig.alias("significant"))


def period_trends(df: DataFrame, time_col: str, values: Sequence[str], freq: str = "quarter", p_t: float = 0.05, min_points: int = 4) -> DataFrame:
    """Least-squares trend of the mean per ``quarter`` or ``year`` on the days since the end of the first period, with t-test.

    All values share one aggregation by period. With fewer than ``min_points`` periods there is no trend.
    """
    months = _FREQ_MONTHS[freq]
    end = F.date_sub(F.add_months(F.date_trunc(freq, F.col(time_col)), months), 1)
    periods = df.where(F.col(time_col).isNotNull()).groupBy(end.alias("end")).agg(*[F.avg(clean_double(df, c)).alias(f"m{i}") for i, c in enumerate(values)])
    means = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean")) for i, c in enumerate(values)])
    points = periods.crossJoin(F.broadcast(periods.agg(F.min("end").alias("first")))).select(F.datediff("end", "first").alias("t"), F.inline(means))
    lines = points.groupBy("column_name").agg(
        F.count("mean").cast("int").alias("n_points"), F.regr_slope("mean", "t").alias("slope"), F.regr_r2("mean", "t").alias("r2"))
    enough = F.col("n_points") >= min_points
    lines = lines.withColumn("p", F.when(enough, r_p_value(F.signum("slope") * F.sqrt("r2"), F.col("n_points"))))
    clear = F.coalesce(F.col("p") < p_t, F.lit(False))
    return lines.select(
        F.lit(freq).alias("frequency"), "column_name", "n_points", F.when(enough, F.round("slope", 6)).alias("slope"), F.when(enough, F.round("r2", 4)).alias("r_squared"),
        F.round("p", 6).alias("p_value"),
        F.when(enough, F.when(clear & (F.col("slope") > 0), "increasing").when(clear & (F.col("slope") < 0), "decreasing").otherwise("flat")).alias("direction"))


def explained_shares(df: DataFrame, target: str, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """How much of a numeric target each column explains by itself, ranked: ``(column_name, n, explained, rank)``.

    For a number that is its squared correlation with the target, for a category the share of variance between its groups.
    NULL, NaN and infinite values are left out column by column; what can't be computed is NULL and comes last.
    """
    y = F.col(target).cast("double")
    df = df.where(y.isNotNull())
    finite = {c: F.when(F.abs(clean_double(df, c)) < float("inf"), clean_double(df, c)) for c in numbers}
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), finite[c].alias("x")) for c in numbers])
    spread = F.var_pop("x") * F.var_pop("y")
    by_number = df.select(y.alias("y"), F.inline(values)).where("x IS NOT NULL").groupBy("column_name").agg(
        F.count("*").alias("n"), F.when(spread > 0, F.pow(F.covar_pop("x", "y"), F.lit(2)) / spread).alias("explained"))
    names = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in categories])
    groups = df.select(y.alias("y"), F.inline(names)).where("value IS NOT NULL").groupBy("column_name", "value").agg(
        F.count("*").alias("k"), F.avg("y").alias("m"), F.var_pop("y").alias("v"))
    mean = F.sum(F.col("k") * F.col("m")) / F.sum("k")
    between = F.sum(F.col("k") * F.col("m") * F.col("m")) - F.sum("k") * mean * mean
    within = F.sum(F.col("k") * F.col("v"))
    by_group = groups.groupBy("column_name").agg(F.sum("k").alias("n"), F.when(between + within > 0, between / (between + within)).alias("explained"))
    found = by_number.union(by_group).withColumn("explained", F.when(~F.isnan("explained"), F.col("explained")))
    columns = df.sparkSession.createDataFrame([(c,) for c in [*numbers, *categories]], "column_name string")
    found = columns.join(found, "column_name", "left").na.fill(0, ["n"])  # a row per column
    return found.withColumn("rank", F.row_number().over(Window.orderBy(F.col("explained").desc_nulls_last(), "column_name")))


def category_tree_figures(df: DataFrame, path: str, price: str, discount: str, rating: str, weight: str, separator: str = "|") -> DataFrame:
    """Compare the categories of a hierarchy on every level; a row counts for its own category and for each one above it."""
    levels = F.split(F.col(path), F.lit("\\" + separator))
    rows = df.select(F.col(price).alias("price"), F.col(discount).alias("discount"), F.col(rating).alias("rating"), F.when(F.col(rating).isNotNull(), F.col(weight)).alias("weight"),
                     F.explode(F.transform(F.sequence(F.lit(1), F.size(levels)), lambda k: F.struct(F.array_join(F.slice(levels, 1, k), separator).alias("category"), k.alias("depth")))).alias("at"))
    rows = rows.select("at.*", "price", "discount", "rating", "weight")
    figures = rows.groupBy("category", "depth").agg(
        F.count("*").alias("listings"), F.avg("price").alias("mean_price"), F.avg("discount").alias("mean_discount"),
        F.when(F.sum("weight") != 0, F.sum(F.col("rating") * F.col("weight")) / F.sum("weight")).alias("mean_rating"))
    medians = quantiles_wide(rows, ["category"], {"median_price": 0.5}, "price")
    order = Window.partitionBy("depth").orderBy(F.col("mean_price").desc_nulls_last(), "category")
    return figures.join(medians, "category", "left").select(
        "category", "depth", "listings", "mean_price", "median_price", "mean_discount", "mean_rating", F.row_number().over(order).alias("price_rank"))


def growth_momentum(df: DataFrame, time_col: str, value: str, split_share: float = 0.75) -> DataFrame:
    """Average month-over-month change of monthly means and acceleration of the last quarter of the series.

    The monthly series has one row per month (a few hundred at most), so it is
    ordered and differenced in one small window.
    """
    m = monthly_means(df, time_col, value)
    w = Window.orderBy("period_end")
    s = m.select("period_end", "mean", F.row_number().over(w).alias("i"), F.lag("mean").over(w).alias("prev"))
    s = s.withColumn("chg", F.when(F.col("prev") != 0, 100.0 * (F.col("mean") - F.col("prev")) / F.col("prev")))
    n = F.max("i")
    agg = s.agg(n.alias("n"), F.collect_list(F.struct("i", "chg")).alias("c"))
    row = agg.first()
    npts = row["n"] or 0
    ch = sorted([(r["i"], r["chg"]) for r in row["c"]], key=lambda t: t[0])
    changes = [c for _, c in ch if c is not None]
    avg = float(np.mean(changes)) if changes else 0.0
    split = int(math.floor(split_share * npts))
    if 0 < split < npts:
        early = [c for i, c in ch if c is not None and i <= split]
        late = [c for i, c in ch if c is not None and i > split + 1]
        acc = (float(np.mean(late)) if late else 0.0) - (float(np.mean(early)) if early else 0.0)
        label = "accelerating" if acc > 2 else "decelerating" if acc < -2 else "stable_growth"
    else:
        acc, label = 0.0, "insufficient_data"
    return df.sparkSession.createDataFrame([(int(npts), round(avg, 4), round(acc, 4), label)],
                                           "n_points int, avg_growth_pct double, acceleration double, label string")


def seasonality_profile(df: DataFrame, time_col: str, value: str) -> DataFrame:
    """Monthly and quarterly mean profile with peak / trough month, cv of monthly means and strength."""
    v = clean_double(df, value)
    base = df.where(F.col(time_col).isNotNull() & v.isNotNull())
    mon = base.groupBy(F.month(time_col).alias("period")).agg(F.avg(v).alias("m")).withColumn("period_type", F.lit("month"))
    qtr = base.groupBy(F.quarter(time_col).alias("period")).agg(F.avg(v).alias("m")).withColumn("period_type", F.lit("quarter"))
    summ = mon.agg(F.min_by("period", F.struct(-F.col("m"), F.col("period"))).alias("peak_month"),
                   F.min_by("period", F.struct(F.col("m"), F.col("period"))).alias("trough_month"),
                   (F.stddev_samp("m") / F.avg("m")).alias("cv"))
    both = mon.unionByName(qtr)
    cv = F.col("cv")
    return both.join(F.broadcast(summ.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k")).select(
        "period_type", F.col("period").cast("int"), F.round("m", 4).alias("mean"), F.col("peak_month").cast("int"),
        F.col("trough_month").cast("int"), F.round(cv, 4).alias("cv"),
        F.when(cv > 0.2, "strong").when(cv > 0.08, "moderate").otherwise("weak").alias("strength"))
