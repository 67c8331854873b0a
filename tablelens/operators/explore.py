"""Exploratory statistics: univariate summaries, correlations, relationships, distribution tests.

Per-column figures are computed for all columns in one aggregation; pairwise
figures (correlations, covariances) for all pairs in one aggregation. Small
square matrices (k x k for k columns) are the only things brought to the
driver, for inversion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.expressions import NUMERIC_TYPES, TIME_TYPES, clean_double, correlation, require_columns
from tablelens.functions.ranks import quantiles_wide, to_long
from tablelens.functions.stats import column_moments


def _inline(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def _nan_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


# Percentiles reported by the numeric summary, with their column names.
SUMMARY_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75,
                       "p90": 0.90, "p95": 0.95, "p99": 0.99}


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Moments, percentiles, population skew / excess kurtosis, cv and nulls per numeric column."""
    require_columns(df, cols)
    mom = column_moments(df, cols)
    pct = quantiles_wide(to_long(df, cols), ["column_name"], SUMMARY_PERCENTILES)
    res = mom.join(pct, "column_name", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    some = F.col("n") > 0
    return res.orderBy(order).select(
        "column_name", F.col("n").alias("count"), F.when(some, F.col("mean")).alias("mean"),
        F.col("std"), F.col("variance"), F.col("min"), F.col("max"), (F.col("max") - F.col("min")).alias("range"),
        *[F.col(k) for k in SUMMARY_PERCENTILES], F.col("p50").alias("median"),
        F.col("skew_pop").alias("skewness"), F.col("kurt_pop").alias("kurtosis"),
        F.when(F.col("mean") != 0, F.col("std") / F.col("mean")).alias("cv"),
        F.col("nulls").alias("null_count"),
        F.round(F.col("nulls") * 100.0 / F.col("rows"), 4).alias("null_pct"),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, count)`` over non-null values of text columns (exact text)."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                        for c in cols])))
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def _ranked(counts: DataFrame, top: int | None = None) -> DataFrame:
    """Rank values per column by count descending, then value ascending (binary order), with the
    column's non-null total ``_nn`` and distinct count ``_k``.

    With ``top`` only the first ``top`` ranks are kept; the window then holds only
    ``row_number`` under a ``<= top`` filter, which Spark turns into a per-partition
    group limit before the shuffle. Totals come from a plain aggregate (one row per column).
    """
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").cast("binary"))
    ranked = counts.select("*", F.row_number().over(w).alias("rank"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_nn"), F.count(F.lit(1)).alias("_k"))
    return ranked.join(F.broadcast(totals), "column_name")


def _column_totals(counts: DataFrame) -> DataFrame:
    """Per column: non-null total, distinct values, entropy in nats and the mode (ties by value)."""
    tot = counts.groupBy("column_name").agg(F.sum("count").alias("_nn"))
    p = F.col("count") / F.col("_nn")
    return counts.join(F.broadcast(tot), "column_name").groupBy("column_name").agg(
        F.first("_nn").alias("_nn"), F.count(F.lit(1)).alias("_k"), (-F.sum(p * F.ln(p))).alias("entropy"),
        F.min_by("value", F.struct(-F.col("count"), F.col("value").cast("binary"))).alias("mode"),
        F.max("count").alias("_top"))


def categorical_summary(df: DataFrame, cols: Sequence[str], top_n: int = 5) -> DataFrame:
    """Top values with shares, mode, binary flag, null share and entropy (nats) per text column."""
    require_columns(df, cols)
    counts = value_counts(df, cols)
    per_col = _column_totals(counts)
    nulls = _inline(df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]),
                    [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("null_count"), F.col("_n").alias("_rows"))
                     for i, c in enumerate(cols)])
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").cast("binary"))
    top = counts.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= top_n)
    return top.join(per_col, "column_name").join(nulls, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", F.col("count").alias("value_count"),
        F.round(F.col("count") * 100.0 / F.col("_nn"), 4).alias("value_pct"),
        F.col("_k").cast("bigint").alias("n_unique"), "null_count",
        F.round(F.col("null_count") * 100.0 / F.col("_rows"), 4).alias("null_pct"),
        "mode", F.round(F.col("_top") * 100.0 / F.col("_nn"), 4).alias("mode_pct"), (F.col("_k") == 2).alias("is_binary"),
        "entropy",
    )


def iqr_outlier_summary(df: DataFrame, cols: Sequence[str], fence: float = 1.5) -> DataFrame:
    """Quartiles, fences (6 decimals) and low / high outlier counts per numeric column."""
    long = to_long(df, cols)
    q = quantiles_wide(long, ["column_name"], {"q1": 0.25, "q3": 0.75})
    f = q.select("column_name", "q1", "q3", (F.col("q1") - fence * (F.col("q3") - F.col("q1"))).alias("lo"),
                 (F.col("q3") + fence * (F.col("q3") - F.col("q1"))).alias("hi"))
    # One row per column: bounded broadcast.
    counts = long.join(F.broadcast(f), "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") < F.col("lo")).alias("low_count"),
        F.count_if(F.col("value") > F.col("hi")).alias("high_count"))
    res = f.join(counts, "column_name")
    total = F.col("low_count") + F.col("high_count")
    return res.select(
        "column_name", F.round("q1", 6).alias("q1"), F.round("q3", 6).alias("q3"),
        F.round(F.col("q3") - F.col("q1"), 6).alias("iqr"), F.round("lo", 6).alias("lower_fence"),
        F.round("hi", 6).alias("upper_fence"), "low_count", "high_count", total.alias("total"),
        F.when(F.col("n") > 0, F.round(total * 100.0 / F.col("n"), 4)).otherwise(F.lit(0.0)).alias("outlier_pct"),
        (total > 0).alias("has_outliers"),
    )


def pairwise_correlations(df: DataFrame, cols: Sequence[str], listwise: bool = False) -> DataFrame:
    """Pearson r and complete-pair count for every unordered pair (including a column with itself).

    Returns ``(col_a, col_b, i, j, r, n_pairs)`` with i <= j (positions in ``cols``).
    ``listwise`` restricts to rows complete in all columns first.
    """
    require_columns(df, cols)
    v = {c: clean_double(df, c) for c in cols}
    base = df.select([v[c].alias(f"c{i}") for i, c in enumerate(cols)])
    if listwise:
        base = base.na.drop("any")
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = []
    for i, j in pairs:
        a, b = F.col(f"c{i}"), F.col(f"c{j}")
        both = a.isNotNull() & b.isNotNull()
        aggs += [correlation(a, b).alias(f"r{i}_{j}"), F.count_if(both).alias(f"n{i}_{j}")]
    wide = base.agg(*aggs)
    return _inline(wide, [
        F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.lit(i).alias("i"), F.lit(j).alias("j"),
                 _nan_null(F.col(f"r{i}_{j}")).alias("r"), F.col(f"n{i}_{j}").alias("n_pairs"))
        for i, j in pairs
    ])


def pearson_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair (a, b), a may equal b: pairwise-complete Pearson r and pair count."""
    pc = pairwise_correlations(df, cols)
    mirror = pc.where(F.col("i") != F.col("j")).select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"),
                                                        F.col("j").alias("i"), F.col("i").alias("j"), "r", "n_pairs")
    out = pc.unionByName(mirror)
    r = F.when(F.col("n_pairs") < 2, F.lit(None)).when((F.col("i") == F.col("j")) & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r"))
    return out.select("col_a", "col_b", r.alias("r"), "n_pairs")


def strong_pairs(df: DataFrame, cols: Sequence[str], threshold: float = 0.6, very: float = 0.9) -> DataFrame:
    """Pairs of different columns with |r| >= threshold, ranked by |r| (ties by column order)."""
    pc = pairwise_correlations(df, cols).where((F.col("i") < F.col("j")) & F.col("r").isNotNull())
    sel = pc.where(F.abs("r") >= threshold)
    w = Window.orderBy(F.abs("r").desc(), "i", "j")
    return sel.select("col_a", "col_b", "r", F.abs("r").alias("abs_r"),
                      F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"),
                      (F.abs("r") >= very).alias("very_strong"), F.row_number().over(w).cast("int").alias("rank"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Exact distinct non-null counts of a few columns (one small aggregation, collected)."""
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"u{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"u{i}"] for i, c in enumerate(cols)}


def numeric_by_category(df: DataFrame, cat_cols: Sequence[str], num_cols: Sequence[str], max_card: int = 20) -> DataFrame:
    """Mean, median, sample std and count of numeric columns per category (4 decimals), for
    categorical columns with at most ``max_card`` distinct values."""
    card = distinct_counts(df, cat_cols)
    used = [c for c in cat_cols if card[c] <= max_card]
    parts = []
    for c in used:
        base = df.where(F.col(c).isNotNull())
        g = base.groupBy(F.col(c).cast("string").alias("category")).agg(*[
            agg for k, n in enumerate(num_cols) for agg in (
                F.avg(clean_double(df, n)).alias(f"m{k}"), F.stddev_samp(clean_double(df, n)).alias(f"s{k}"),
                F.count(clean_double(df, n)).alias(f"n{k}"))
        ])
        long = to_long(base.withColumn("category", F.col(c).cast("string")), num_cols, ids=["category"], name="numeric_column")
        med = quantiles_wide(long, ["category", "numeric_column"], {"median": 0.5})
        stats = g.select(F.lit(c).alias("category_column"), "category", F.inline(F.array(*[
            F.struct(F.lit(n).alias("numeric_column"), F.round(f"m{k}", 4).alias("mean"),
                     F.round(f"s{k}", 4).alias("std"), F.col(f"n{k}").alias("count"))
            for k, n in enumerate(num_cols)
        ])))
        parts.append(stats.join(med, ["category", "numeric_column"], "left").select(
            "category_column", "category", "numeric_column", "mean", F.round("median", 4).alias("median"), "std", "count"))
    if not parts:
        return df.sparkSession.createDataFrame([], "category_column string, category string, numeric_column string, "
                                                   "mean double, median double, std double, count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contingency(df: DataFrame, cols: Sequence[str], max_card: int = 20) -> DataFrame:
    """Counts for every combination of distinct non-null values of each low-cardinality pair, zeros included.

    The grid is built from the (at most ``max_card``) distinct values of each
    side by exploding two small arrays, then the observed counts are joined on.
    """
    card = distinct_counts(df, cols)
    used = [c for c in cols if card[c] <= max_card]
    parts = []
    for x in range(len(used)):
        for y in range(x + 1, len(used)):
            a, b = used[x], used[y]
            sets = df.agg(F.collect_set(F.col(a).cast("string")).alias("va"), F.collect_set(F.col(b).cast("string")).alias("vb"))
            grid = sets.select(F.explode("va").alias("value_a"), "vb").select("value_a", F.explode("vb").alias("value_b"))
            obs = (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                   .groupBy(F.col(a).cast("string").alias("value_a"), F.col(b).cast("string").alias("value_b"))
                   .agg(F.count(F.lit(1)).alias("count")))
            parts.append(grid.join(obs, ["value_a", "value_b"], "left").select(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), "value_a", "value_b",
                F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def covariance_matrix(df: DataFrame, cols: Sequence[str], complete: bool = True) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, means, population covariance)`` over rows complete in ``cols`` (one aggregation)."""
    v = {c: clean_double(df, c) for c in cols}
    base = df.select([v[c].alias(f"c{i}") for i, c in enumerate(cols)])
    if complete:
        base = base.na.drop("any")
    k = len(cols)
    row = base.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"c{i}").alias(f"m{i}") for i in range(k)],
                   *[F.covar_pop(f"c{i}", f"c{j}").alias(f"v{i}_{j}") for i in range(k) for j in range(i, k)]).first()
    n = row["n"]
    means = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            val = row[f"v{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if val is None else val
    return n, means, cov


def r_squared_from_cov(cov: np.ndarray, target: int, predictors: Sequence[int]) -> float:
    """R^2 of the least-squares fit of one column on others, from a covariance matrix."""
    syy = cov[target, target]
    if syy <= 0:
        return 0.0
    p = list(predictors)
    sxx = cov[np.ix_(p, p)]
    sxy = cov[p, target]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    r2 = float(sxy @ beta / syy)
    return min(max(r2, 0.0), 1.0)


def vif(df: DataFrame, cols: Sequence[str], threshold: float = 5.0) -> DataFrame:
    """Variance inflation factor of each column against the others (complete rows, >= 5 needed)."""
    n, _, cov = covariance_matrix(df, cols)
    schema = "column_name string, vif double, multicollinear boolean"
    if n < 5:
        return df.sparkSession.createDataFrame([], schema)
    data = []
    for t in range(len(cols)):
        r2 = r_squared_from_cov(cov, t, [i for i in range(len(cols)) if i != t])
        v = math.inf if r2 >= 1.0 - 1e-15 else round(1.0 / (1.0 - r2), 4)
        data.append((cols[t], float(v), bool(v > threshold)))
    return df.sparkSession.createDataFrame(data, schema)


def distribution_flags(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Skewed (|g1| > 1), heavy-tailed (g2 > 3), log candidate (|g1| > 1.5, all > 0) and near normal flags."""
    mom = column_moments(df, cols)
    s, k = F.col("skew_pop"), F.col("kurt_pop")
    ok = s.isNotNull()
    return mom.select(
        "column_name", s.alias("skewness"), k.alias("kurtosis"),
        F.coalesce(ok & (F.abs(s) > 1), F.lit(False)).alias("skewed"),
        F.coalesce(ok & (k > 3), F.lit(False)).alias("heavy_tailed"),
        F.coalesce(ok & (F.abs(s) > 1.5) & (F.col("zeros") + F.col("negatives") == 0), F.lit(False)).alias("log_candidate"),
        F.coalesce(ok & (F.abs(s) <= 0.5) & (F.abs(k) <= 1), F.lit(False)).alias("near_normal"),
    )


def normality_jarque_bera(df: DataFrame, cols: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Whole-table Jarque-Bera test: jb = n/6 (s^2 + k^2/4), p = exp(-jb/2)."""
    mom = column_moments(df, cols)
    s, k, n = F.col("skew_pop"), F.col("kurt_pop"), F.col("n")
    jb = F.when((n >= 3) & s.isNotNull(), n / 6.0 * (s * s + k * k / 4.0))
    p = F.exp(-jb / 2.0)
    return mom.select("column_name", n.alias("n"), jb.alias("jb"), p.alias("p_value"),
                      F.coalesce(p > alpha, F.lit(False)).alias("is_normal"))


def feature_kind(dt: T.DataType) -> str:
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, TIME_TYPES):
        return "datetime"
    return "categorical"


def analysis_opportunities(df: DataFrame, numeric_cols: Sequence[str], strong: float = 0.6,
                           max_card: int = 50, id_ratio: float = 0.95) -> DataFrame:
    """Regression / segmentation / time-series / classification candidates per column."""
    kinds = {f.name: feature_kind(f.dataType) for f in df.schema.fields}
    pc = pairwise_correlations(df, numeric_cols).where((F.col("i") < F.col("j")) & (F.abs("r") >= strong))
    reg = pc.select(F.explode(F.array("col_a", "col_b")).alias("column_name")).distinct().select(
        F.lit("regression").alias("kind"), "column_name")
    cats = [c for c, k in kinds.items() if k == "categorical"]
    spark = df.sparkSession
    parts = [reg]
    if cats:
        wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_distinct(F.col(c)).alias(f"u{i}") for i, c in enumerate(cats)])
        seg = _inline(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"u{i}").alias("u"), F.col("_n").alias("n"))
                             for i, c in enumerate(cats)])
        parts.append(seg.where((F.col("u") < max_card) & (F.col("u") / F.col("n") < id_ratio)).select(
            F.lit("segmentation").alias("kind"), "column_name"))
    fixed = [("time_series", c) for c, k in kinds.items() if k == "datetime"] + \
            [("classification", c) for c, k in kinds.items() if k == "boolean"]
    if fixed:
        parts.append(spark.createDataFrame(fixed, "kind string, column_name string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_signals(df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str], strong: float = 0.6,
                top: int = 10, vif_limit: float = 5.0, high_card: int = 50, id_ratio: float = 0.95) -> DataFrame:
    """One row per (signal, column) an analyst acts on: strong correlations (top ``top`` pairs by |r|),
    multicollinear columns (VIF above ``vif_limit``), skewed columns, log-transform candidates, columns
    with IQR outliers, high-cardinality and identifier-like text columns. ``detail`` carries the figure."""
    pairs = strong_pairs(df, numeric_cols, strong).where(F.col("rank") <= top)
    parts = [pairs.select(F.lit("strong_correlation").alias("signal"), F.concat_ws("|", "col_a", "col_b").alias("column_name"),
                          F.col("r").alias("detail"))]
    if len(numeric_cols) >= 2:
        parts.append(vif(df, numeric_cols, vif_limit).where("multicollinear").select(
            F.lit("multicollinear").alias("signal"), "column_name", F.col("vif").alias("detail")))
    flags = distribution_flags(df, numeric_cols)
    parts.append(flags.where("skewed").select(F.lit("skewed").alias("signal"), "column_name", F.col("skewness").alias("detail")))
    parts.append(flags.where("log_candidate").select(F.lit("log_candidate").alias("signal"), "column_name",
                                                     F.col("skewness").alias("detail")))
    parts.append(iqr_outlier_summary(df, numeric_cols).where("has_outliers").select(
        F.lit("outliers").alias("signal"), "column_name", F.col("outlier_pct").alias("detail")))
    if text_cols:
        wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_distinct(F.col(c)).alias(f"u{i}") for i, c in enumerate(text_cols)])
        card = _inline(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"u{i}").alias("u"), F.col("_n").alias("n"))
                              for i, c in enumerate(text_cols)])
        parts.append(card.where(F.col("u") >= high_card).select(F.lit("high_cardinality").alias("signal"), "column_name",
                                                                 F.col("u").cast("double").alias("detail")))
        parts.append(card.where((F.col("u") == F.col("n")) | (F.col("u") / F.col("n") >= id_ratio)).select(
            F.lit("id_like").alias("signal"), "column_name", (F.col("u") / F.col("n")).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_clusters(df: DataFrame, cols: Sequence[str], threshold: float = 0.6) -> DataFrame:
    """Groups of columns that strong correlations connect, directly or through other columns.

    Groups and the columns in them follow the order of ``cols``; a column without a strong correlation is in none. The
    links are at most k(k-1)/2 for k columns, so they are followed on the driver. Returns ``(cluster, position, column_name)``.
    """
    neighbours: dict[str, set[str]] = {c: set() for c in cols}
    for link in strong_pairs(df, cols, threshold).select("col_a", "col_b").collect():
        neighbours[link["col_a"]].add(link["col_b"])
        neighbours[link["col_b"]].add(link["col_a"])
    rows, placed, number = [], set(), 0
    for first in cols:
        if first in placed or not neighbours[first]:
            continue
        reached, edge = {first}, {first}
        while edge:
            edge = set().union(*(neighbours[c] for c in edge)) - reached
            reached |= edge
        rows += [(number, i, c) for i, c in enumerate(c for c in cols if c in reached)]
        placed |= reached
        number += 1
    return df.sparkSession.createDataFrame(rows, "cluster int, position int, column_name string")


def eda(df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str], max_card: int = 20) -> dict[str, DataFrame]:
    """All exploratory tables of a table, keyed by name (each a lazy DataFrame unless noted by its operator)."""
    from tablelens.operators.profile import dataset_summary

    return {
        "dataset_summary": dataset_summary(df),
        "numeric_summary": numeric_summary(df, numeric_cols),
        "categorical_summary": categorical_summary(df, categorical_cols),
        "iqr_outliers": iqr_outlier_summary(df, numeric_cols),
        "correlations": pearson_long(df, numeric_cols),
        "strong_pairs": strong_pairs(df, numeric_cols),
        "correlation_clusters": correlation_clusters(df, numeric_cols),
        "numeric_by_category": numeric_by_category(df, categorical_cols, numeric_cols, max_card),
        "contingency": contingency(df, categorical_cols, max_card) if len(categorical_cols) > 1 else None,
        "vif": vif(df, numeric_cols),
        "distribution_flags": distribution_flags(df, numeric_cols),
        "normality": normality_jarque_bera(df, numeric_cols),
        "analysis_opportunities": analysis_opportunities(df, numeric_cols),
        "signals": eda_signals(df, numeric_cols, categorical_cols),
    }
