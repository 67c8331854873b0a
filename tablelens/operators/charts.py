"""Tables behind charts: histograms, densities, box figures, shares, samples, pivots, series,
regression figures, maps, graphs, hierarchies and binned scatter aggregations.

Every operator returns a bounded DataFrame (bins, grid points, categories,
sampled points) computed from all rows; drawing is left to the caller.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.density import densities
from tablelens.functions.expressions import clean_double, correlation, require_columns
from tablelens.functions.ranks import column_percentiles, quantiles_wide, to_long
from tablelens.functions.special import f_sf_udf, norm_ppf, r_p_value, t_ppf


def _inline(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one(df: DataFrame) -> DataFrame:
    """A single-row frame with a constant join key, for broadcasting scalars onto rows."""
    return F.broadcast(df.withColumn("_k1", F.lit(1)))


def _with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    return df.withColumn("_k1", F.lit(1)).join(_one(scalars), "_k1").drop("_k1")


# ---------------------------------------------------------------- distributions

def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between min and max (last bin closed); empty bins have count 0."""
    v = clean_double(df, col)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = _with_scalars(vals, rng).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = _with_scalars(df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")), rng)
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"), (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def kde_params(values: DataFrame, group: str, points: int, margin: float = 3.0) -> DataFrame:
    """Per group: n, bandwidth h = sample std * n^(-1/5), and the grid from min - margin * h to max + margin * h."""
    p = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"),
                                  F.max("v").alias("mx"))
    p = p.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    return p.select(group, "n", "h", (F.col("mn") - margin * F.col("h")).alias("g0"),
                    ((F.col("mx") - F.col("mn") + 2 * margin * F.col("h")) / (points - 1)).alias("step"))


def kde(df: DataFrame, col: str, group: str | None = None, points: int = 200, all_label: str = "*") -> DataFrame:
    """Gaussian KDE (Scott-style bandwidth s * n^(-1/5)) on a ``points``-point grid, per group and for all rows."""
    v = clean_double(df, col)
    allv = df.select(F.lit(all_label).alias("group"), v.alias("v")).where(F.col("v").isNotNull())
    parts = [allv]
    if group:
        parts.append(df.select(F.col(group).cast("string").alias("group"), v.alias("v"))
                     .where(F.col("v").isNotNull() & F.col("group").isNotNull()))
    values = _union(parts)
    return densities(values, kde_params(values, "group", points), "group", points)


def violins(df: DataFrame, value: str, cat: str, points: int = 100, all_label: str = "*") -> DataFrame:
    """Density curve and quartiles of ``value`` per category and for all rows.

    ``position`` orders the categories by median, the highest first; the violin of all rows has none. Densities below 1e-12
    are 0. Violins with fewer than two values or without spread are left out.
    """
    v = clean_double(df, value)
    named = F.array(F.struct(F.lit(True).alias("whole"), F.lit(all_label).alias("name")), F.struct(F.lit(False).alias("whole"), F.col(cat).cast("string").alias("name")))
    values = df.select(F.explode(named).alias("violin"), v.alias("v")).where(F.col("v").isNotNull() & F.col("violin.name").isNotNull())
    grids = kde_params(values, "violin", points, margin=2.0)
    quartiles = quantiles_wide(values, ["violin"], {"q1": 0.25, "median": 0.5, "q3": 0.75}, "v").join(grids.select("violin"), "violin")
    order = Window.partitionBy("violin.whole").orderBy(F.col("median").desc(), "violin.name")
    quartiles = quartiles.withColumn("position", F.when(~F.col("violin.whole"), F.row_number().over(order)))
    density = F.when(F.col("density") >= 1e-12, F.col("density")).otherwise(0.0)
    return densities(values, grids, "violin", points).join(quartiles, "violin").select(
        F.col("violin.name").alias(cat), "point", "grid_x", density.alias("density"), "q1", "median", "q3", "position")


def box_figures(values: DataFrame, group: str) -> DataFrame:
    """Quartiles, whiskers (the extreme values within 1.5 IQR, at most the box) and fliers of ``v`` per ``group``."""
    q = quantiles_wide(values, [group], {"q1": 0.25, "median": 0.5, "q3": 0.75}, "v")
    low, high = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col("v")
    return values.join(q, group).groupBy(group, "q1", "median", "q3").agg(
        F.count("v").alias("n"), F.min(F.when(v >= low, v)).alias("low"), F.max(F.when(v <= high, v)).alias("high"),
        F.count_if((v < low) | (v > high)).alias("fliers")).select(
        group, "n", "q1", "median", "q3", F.least("low", "q1").alias("whisker_low"), F.greatest("high", "q3").alias("whisker_high"), "fliers")


def box_by_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Box-plot figures of whole columns; a column without values has 0 values and fliers."""
    boxes = box_figures(to_long(df, cols, value="v"), "column_name")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(boxes, "column_name", "left").na.fill(0, ["n", "fliers"])


def box_by_category(df: DataFrame, value: str, cat: str) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR) and flier counts per category, ordered by median."""
    v = clean_double(df, value)
    base = df.select(F.col(cat).cast("string").alias("category"), v.alias("value")).where(
        F.col("category").isNotNull() & F.col("value").isNotNull())
    q = quantiles_wide(base, ["category"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per category: bounded broadcast.
    wh = base.join(F.broadcast(q), "category").groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= F.col("lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("hi"), F.col("value"))).alias("whisker_high"))
    res = q.join(wh, "category")
    fl = base.join(F.broadcast(res.select("category", "whisker_low", "whisker_high")), "category").groupBy("category").agg(
        F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias("fliers"))
    w = Window.orderBy(F.col("median").desc(), F.col("category").cast("binary"))
    return res.join(fl, "category").select("category", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "fliers",
                                           F.row_number().over(w).cast("int").alias("order"))


def top_values(df: DataFrame, col: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most frequent non-null values (ties by value), ranked."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("value").cast("binary")).limit(top_n)
    w = Window.orderBy(F.col("count").desc(), F.col("value").cast("binary"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "value", "count")


def pie_shares(df: DataFrame, col: str, top_n: int = 8, other: str = "Other") -> DataFrame:
    """Top ``top_n`` values with their shares and the rest folded into ``other``.

    The top values come from a bounded top-k; the remainder is the total minus their sum.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("value").cast("binary")).limit(top_n)
    tot = counts.agg(F.sum("count").alias("_t"), F.count(F.lit(1)).alias("_k"))
    rest = _with_scalars(top.agg(F.sum("count").alias("_s")), tot).where(F.col("_k") > top_n).select(
        F.lit(other).alias("label"), (F.col("_t") - F.col("_s")).alias("count"))
    both = top.select(F.col("value").alias("label"), "count").unionByName(rest)
    return _with_scalars(both, tot.select("_t")).select("label", F.col("count").cast("bigint"),
                                                        (F.col("count") * 100.0 / F.col("_t")).alias("pct"))


def sample_points(df: DataFrame, cols: Sequence[str], required: Sequence[str], limit: int = 5000,
                  key: str | None = None, seed: int = 42) -> DataFrame:
    """A repeatable bounded sample: rows with ``required`` present, the ``limit`` smallest by a hash
    of the row. Top-k per partition then merged (no global sort); every row has the same chance."""
    ok = F.lit(True)
    for c in required:
        ok = ok & clean_double(df, c).isNotNull()
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return df.where(ok).select(*cols, h.alias("_h")).orderBy(*[F.col("_h")] + ([F.col(key)] if key else [])).limit(limit).drop("_h")


def grouped_sample_points(df: DataFrame, cols: Sequence[str], required: Sequence[str], group: str,
                          per_group: int = 1000, key: str | None = None, seed: int = 42) -> DataFrame:
    """A repeatable stratified sample for grouped scatter charts: at most ``per_group`` rows of each group,
    the smallest by a hash of the row. ``row_number() <= k`` lets Spark keep only the best rows per group
    and partition before the shuffle, so a hot group never ships more than ``per_group`` rows per task."""
    ok = F.col(group).isNotNull()
    for c in required:
        ok = ok & clean_double(df, c).isNotNull()
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    w = Window.partitionBy(group).orderBy(*([F.col("_h")] + ([F.col(key)] if key else [])))
    picked = df.where(ok).select(*cols, *([group] if group not in cols else []), h.alias("_h"))
    return picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_group).drop("_h", "_r")


def regression_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """OLS slope / intercept, Pearson r and its p-value over complete pairs."""
    base = df.select(clean_double(df, x).alias("x"), clean_double(df, y).alias("y")).na.drop("any")
    a = base.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                 correlation(F.col("x"), F.col("y")).alias("r"))
    ok = (F.col("n") >= 3) & F.col("slope").isNotNull()
    r = F.when(ok & ~F.isnan("r"), F.col("r"))
    return a.select("n", F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
                    r.alias("r"), F.when(ok, r_p_value(r, F.col("n"))).alias("p_value"))


def pair_plot(df: DataFrame, cols: Sequence[str], hue: str, key: str, limit: int = 5000, points: int = 200) -> DataFrame:
    """Per-column KDE grids and pairwise point samples over rows complete in ``cols``."""
    complete = df.select(F.col(key), F.col(hue).cast("string").alias("hue"), *[clean_double(df, c).alias(c) for c in cols]).na.drop(
        "any", subset=list(cols))
    values = _union([complete.select(F.lit(c).alias("group"), F.col(c).alias("v")) for c in cols])
    dens = densities(values, kde_params(values, "group", points), "group", points).select(
        F.lit("kde").alias("kind"), F.col("group").alias("col_a"), F.col("group").alias("col_b"), F.col("point").cast("bigint").alias("item"),
        F.col("grid_x").alias("x"), F.col("density").alias("y"), F.lit(None).cast("string").alias("hue"))
    parts = [dens]
    sample = sample_points(complete, [key, "hue", *cols], [], limit, key=key)
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            parts.append(sample.select(F.lit("point").alias("kind"), F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                                       F.col(key).cast("bigint").alias("item"), F.col(cols[i]).alias("x"), F.col(cols[j]).alias("y"), "hue"))
    return _union(parts)


def kde_before_after(before: DataFrame, after: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """KDE of each column before and after cleaning, on one grid per column spanning both versions."""
    parts = []
    for c in cols:
        for name, d in (("before", before), ("after", after)):
            parts.append(d.select(F.lit(c).alias("column_name"), F.lit(name).alias("version"), clean_double(d, c).alias("v"))
                         .where(F.col("v").isNotNull()))
    values = _union(parts).withColumn("group", F.concat_ws("\u0000", "column_name", "version"))
    per = values.groupBy("column_name", "version", "group").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"), F.max("v").alias("mx"))
    per = per.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    span = per.groupBy("column_name").agg(F.min(F.col("mn") - 3 * F.col("h")).alias("g0"), F.max(F.col("mx") + 3 * F.col("h")).alias("g1"))
    params = per.join(span, "column_name").where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "group", "n", "h", "g0", ((F.col("g1") - F.col("g0")) / (points - 1)).alias("step"))
    dens = densities(values.select("group", "v"), params, "group", points)
    names = values.select("group", "column_name", "version").distinct()
    return dens.join(names, "group").select("column_name", "version", "point", "grid_x", "density")


# ---------------------------------------------------------------- category tables

def grouped_mean(df: DataFrame, x: str, group: str, value: str) -> DataFrame:
    """Mean and count of non-null values per (x, group) combination present (NULL categories excluded)."""
    v = clean_double(df, value)
    return df.where(F.col(x).isNotNull() & F.col(group).isNotNull()).groupBy(
        F.col(x).cast("string").alias("x"), F.col(group).cast("string").alias("group")).agg(
        F.avg(v).alias("mean"), F.count(v).alias("n"))


def stacked_sums(df: DataFrame, x: str, stack: str, value: str, max_values: int = 1000) -> DataFrame:
    """Sum per (x, stack) over the full grid of distinct values (zeros filled) with shares within x."""
    v = clean_double(df, value)
    base = df.where(F.col(x).isNotNull() & F.col(stack).isNotNull()).select(
        F.col(x).cast("string").alias("x"), F.col(stack).cast("string").alias("stack"), v.alias("v"))
    # Check the category counts before gathering them: the grid is built from at most ``max_values`` values a side.
    for side in ("x", "stack"):
        if base.select(side).distinct().limit(max_values + 1).count() > max_values:
            raise ValueError(f"stacked_sums: more than {max_values} values in {side}")
    sets = base.agg(F.collect_set("x").alias("xs"), F.collect_set("stack").alias("ss"))
    grid = sets.select(F.explode("xs").alias("x"), "ss").select("x", F.explode("ss").alias("stack"))
    tot = base.groupBy("x", "stack").agg(F.sum("v").alias("t"))
    res = grid.join(tot, ["x", "stack"], "left").select("x", "stack", F.coalesce("t", F.lit(0.0)).alias("total"))
    xs = Window.partitionBy("x")
    s = F.sum("total").over(xs)
    return res.select("x", "stack", "total", F.when(s != 0, F.col("total") / s).alias("share"))


def bar_totals(df: DataFrame, x: str, colour: str, value: str) -> DataFrame:
    """Sum (0 when no value) and row count per (x, colour); NULL is its own category."""
    v = clean_double(df, value)
    return df.groupBy(F.col(x).cast("string").alias("x"), F.col(colour).cast("string").alias("colour")).agg(
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("n"))


def radar_means(df: DataFrame, cat: str, metrics: Sequence[str]) -> DataFrame:
    """Mean of each metric per category (NULL category excluded)."""
    g = df.where(F.col(cat).isNotNull()).groupBy(F.col(cat).cast("string").alias("category")).agg(
        *[F.avg(clean_double(df, m)).alias(f"m{i}") for i, m in enumerate(metrics)])
    return g.select("category", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"m{i}").alias("mean"))
                                                   for i, m in enumerate(metrics)])))


def location_totals(df: DataFrame, location: str, value: str) -> DataFrame:
    """Mean, sum and row count per location (NULL location excluded)."""
    v = clean_double(df, value)
    return df.where(F.col(location).isNotNull()).groupBy(F.col(location).cast("string").alias("location")).agg(
        F.avg(v).alias("mean"), F.sum(v).alias("sum"), F.count(F.lit(1)).alias("n"))


def column_distances(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Euclidean distances between columns after scaling each complete row to 0..1 across its values."""
    vals = [clean_double(df, c) for c in cols]
    base = df.select([v.alias(f"c{i}") for i, v in enumerate(vals)]).na.drop("any")
    lo, hi = F.least(*[F.col(f"c{i}") for i in range(len(cols))]), F.greatest(*[F.col(f"c{i}") for i in range(len(cols))])
    scaled = base.where(hi > lo).select([((F.col(f"c{i}") - lo) / (hi - lo)).alias(f"s{i}") for i in range(len(cols))])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    wide = scaled.agg(*[F.sum((F.col(f"s{i}") - F.col(f"s{j}")) ** 2).alias(f"d{i}_{j}") for i, j in pairs])
    return _inline(wide, [F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                                   F.sqrt(F.coalesce(F.col(f"d{i}_{j}"), F.lit(0.0))).alias("distance")) for i, j in pairs])


def parallel_axes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per-axis min / max over rows complete in all axes."""
    base = df.select([clean_double(df, c).alias(f"c{i}") for i, c in enumerate(cols)]).na.drop("any")
    wide = base.agg(F.count(F.lit(1)).alias("n"), *[F.min(f"c{i}").alias(f"lo{i}") for i in range(len(cols))],
                    *[F.max(f"c{i}").alias(f"hi{i}") for i in range(len(cols))])
    return _inline(wide, [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("axis"), F.col(f"lo{i}").alias("min"),
                                   F.col(f"hi{i}").alias("max"), F.col("n").alias("n")) for i, c in enumerate(cols)])


# ---------------------------------------------------------------- time series

def daily_series(df: DataFrame, date: str, value: str, group: str, all_label: str = "*") -> DataFrame:
    """Total, mean and rows per calendar day, per group and for all groups together."""
    v = clean_double(df, value)
    base = df.where(F.col(date).isNotNull()).select(F.to_date(date).alias("day"), F.col(group).cast("string").alias("g"), v.alias("v"))
    rolled = base.rollup("day", "g").agg(F.sum("v").alias("total"), F.avg("v").alias("mean"), F.count(F.lit(1)).alias("n"),
                                         F.grouping_id().alias("_gid"))
    per = rolled.where((F.col("_gid") == 0) & F.col("g").isNotNull()).select("day", F.col("g").alias("group"), "total", "mean", "n")
    alls = rolled.where((F.col("_gid") == 1) & F.col("day").isNotNull()).select("day", F.lit(all_label).alias("group"), "total", "mean", "n")
    return per.unionByName(alls)


def series_long(df: DataFrame, key: str, date: str, values: Sequence[str]) -> DataFrame:
    """Several value columns as one long series (key, time, series name, value)."""
    base = df.where(F.col(date).isNotNull())
    return base.select(F.col(key), F.col(date), F.inline(F.array(*[
        F.struct(F.lit(c).alias("series"), clean_double(base, c).alias("value")) for c in values])))


def time_ranges(df: DataFrame, date: str, value: str) -> DataFrame:
    """Rows and value totals within look-back ranges (7 days, 1 / 6 months, 1 year, all) from the last time."""
    v, at = clean_double(df, value), F.col(date).cast("timestamp_ntz")
    steps = {"7d": "7 DAYS", "1m": "1 MONTH", "6m": "6 MONTHS", "1y": "12 MONTHS"}
    # Starts travel as text, which no time zone shifts.
    begins = df.agg(F.max(at).alias("last")).select(
        *[(F.col("last") - F.expr(f"INTERVAL {step}")).cast("string").alias(name) for name, step in steps.items()]).first().asDict()
    start = {name: F.lit(begins.get(name)).cast("timestamp_ntz") for name in [*steps, "all"]}
    inside = {name: at >= start[name] for name in steps} | {"all": at.isNotNull()}
    wide = df.agg(*[x for name in inside for x in (
        F.count_if(inside[name]).alias(f"n_{name}"), F.sum(F.when(inside[name], v)).alias(f"t_{name}"))])
    return _inline(wide, [F.struct(F.lit(name).alias("range_name"), start[name].alias("start"), F.col(f"n_{name}").alias("n"),
                                   F.col(f"t_{name}").alias("total")) for name in inside])


def _fill_ends(trend: np.ndarray, k: int) -> np.ndarray:
    """Extend a centred trend to both ends by straight lines fitted to the first / last ``k`` defined points."""
    out = trend.copy()
    idx = np.arange(len(trend))
    ok = ~np.isnan(trend)
    if ok.sum() < 2:
        return out
    first, last = idx[ok][:k], idx[ok][-k:]
    a = np.polyfit(first, trend[first], 1)
    b = np.polyfit(last, trend[last], 1)
    lead = idx < idx[ok][0]
    tail = idx > idx[ok][-1]
    out[lead] = np.polyval(a, idx[lead])
    out[tail] = np.polyval(b, idx[tail])
    return out


def seasonal_decompose(df: DataFrame, date: str, value: str, period: int = 12, multiplicative: bool = False) -> DataFrame:
    """Decomposition of the monthly totals: centred moving-average trend with linear ends, seasonal means by position, residual.

    The parts add up to the totals and the seasonal ones to 0; ``multiplicative`` parts multiply to the totals and the seasonal
    factors average 1, which needs two whole periods of totals above 0. The monthly series (one row per month) is small and
    decomposed on the driver after Spark aggregates the rows."""
    v = clean_double(df, value)
    monthly = (df.where(F.col(date).isNotNull() & v.isNotNull())
               .groupBy(F.trunc(F.col(date).cast("date"), "month").alias("period_start")).agg(F.sum(v).alias("y"))
               .orderBy("period_start").collect())
    starts = [r["period_start"] for r in monthly]
    y = np.array([r["y"] for r in monthly], dtype=float)
    n = len(y)
    trend = np.full(n, np.nan)
    if period % 2 == 0:
        w = np.r_[0.5, np.ones(period - 1), 0.5] / period
    else:
        w = np.ones(period) / period
    half = len(w) // 2
    for t in range(half, n - half):
        trend[t] = float(np.dot(w, y[t - half:t + half + 1]))
    trend = _fill_ends(trend, period - 1)
    if multiplicative and (n < 2 * period or (y <= 0).any()):
        raise ValueError(f"a multiplicative decomposition needs {2 * period} months with totals above 0")
    detr = y / trend if multiplicative else y - trend
    seas_pos = np.array([np.nanmean(detr[i::period]) if len(detr[i::period]) else np.nan for i in range(period)])
    seas_pos = seas_pos / np.nanmean(seas_pos) if multiplicative else seas_pos - np.nanmean(seas_pos)
    seasonal = np.array([seas_pos[t % period] for t in range(n)])
    resid = y / (trend * seasonal) if multiplicative else y - trend - seasonal
    data = [(starts[t], float(y[t]), float(trend[t]), float(seasonal[t]), float(resid[t])) for t in range(n)]
    return df.sparkSession.createDataFrame(data, "period_start date, observed double, trend double, seasonal double, residual double")


# ---------------------------------------------------------------- regression

def ols(df: DataFrame, y: str, xs: Sequence[str], level: float = 0.95) -> DataFrame:
    """Multiple OLS with intercept: coefficients, standard errors, confidence intervals, R^2, adjusted R^2.

    One aggregation gives means and the centred cross-product matrix; the
    (k+1) x (k+1) algebra is done on the driver.
    """
    cols = list(xs) + [y]
    base = df.select([clean_double(df, c).alias(f"c{i}") for i, c in enumerate(cols)]).na.drop("any")
    k = len(xs)
    row = base.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"c{i}").alias(f"m{i}") for i in range(k + 1)],
                   *[F.covar_pop(f"c{i}", f"c{j}").alias(f"v{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]).first()
    n = row["n"]
    if n < k + 2:
        raise ValueError(f"ols needs at least {k + 2} complete rows, found {n}")
    m = np.array([row[f"m{i}"] for i in range(k + 1)])
    c = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            c[i, j] = c[j, i] = row[f"v{i}_{j}"] * n
    sxx, sxy, syy = c[:k, :k], c[:k, k], c[k, k]
    inv = np.linalg.pinv(sxx)
    beta = inv @ sxy
    b0 = m[k] - m[:k] @ beta
    rss = max(syy - sxy @ beta, 0.0)
    dof = n - k - 1
    sigma2 = rss / dof
    se_b = np.sqrt(np.clip(np.diag(inv) * sigma2, 0, None))
    se_0 = math.sqrt(max(sigma2 * (1.0 / n + m[:k] @ inv @ m[:k]), 0.0))
    r2 = 1 - rss / syy if syy > 0 else float("nan")
    adj = 1 - (1 - r2) * (n - 1) / dof
    tq = t_ppf(0.5 + level / 2, dof)
    terms = [("const", b0, se_0)] + [(x, beta[i], se_b[i]) for i, x in enumerate(xs)]
    data = [(t, float(b), float(s), float(b - tq * s), float(b + tq * s), float(r2), float(adj)) for t, b, s in terms]
    return df.sparkSession.createDataFrame(data, "term string, coef double, std_err double, ci_low double, ci_high double, "
                                                 "r2 double, adj_r2 double")


def residual_points(df: DataFrame, x: str, y: str, key: str) -> DataFrame:
    """Fitted values and residuals of y on x, plus 99 normal Q-Q points of the residuals."""
    base = df.select(F.col(key), clean_double(df, x).alias("x"), clean_double(df, y).alias("y")).na.drop("any", subset=["x", "y"])
    fit = base.agg(F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a")).first()
    a, b = fit["a"], fit["b"]
    fitted = F.lit(a) + F.lit(b) * F.col("x")
    pts = base.select(F.lit("point").alias("kind"), F.col(key).cast("bigint").alias(key), F.lit(None).cast("int").alias("q"),
                      fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))
    qs = [i / 100 for i in range(1, 100)]
    res = pts.select("residual")
    st = res.agg(F.avg("residual").alias("m"), F.stddev_samp("residual").alias("s")).first()
    pq = column_percentiles(res, {"r": F.col("residual")}, qs)["r"]
    data = [("qq", None, i, None, None, float(pq[i - 1]), norm_ppf(i / 100), float(st["m"] + st["s"] * norm_ppf(i / 100)))
            for i in range(1, 100)]
    qq = df.sparkSession.createDataFrame(data, f"kind string, {key} bigint, q int, fitted double, residual double, sample double, "
                                               "theoretical double, line double")
    pts = pts.select("*", F.lit(None).cast("double").alias("sample"), F.lit(None).cast("double").alias("theoretical"),
                     F.lit(None).cast("double").alias("line"))
    return pts.unionByName(qq)


def anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """Group means with standard errors and the one-way ANOVA F test (p from the F distribution)."""
    v = clean_double(df, value)
    base = df.where(F.col(group).isNotNull() & v.isNotNull()).select(F.col(group).cast("string").alias("group"), v.alias("v"))
    per = base.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("var"))
    tot = per.agg(F.count(F.lit(1)).alias("_groups"), F.sum("n").alias("_rows"),
                  (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_gm"))
    j = _with_scalars(per, tot)
    f = j.agg(F.first("_groups").alias("_groups"), F.first("_rows").alias("_rows"),
              F.sum(F.col("n") * (F.col("mean") - F.col("_gm")) ** 2).alias("_ssb"),
              F.sum(F.coalesce(F.col("var") * (F.col("n") - 1), F.lit(0.0))).alias("_ssw"))
    g, rows = F.col("_groups"), F.col("_rows")
    fstat = F.when((g >= 2) & (rows > g) & (F.col("_ssw") > 0), (F.col("_ssb") / (g - 1)) / (F.col("_ssw") / (rows - g)))
    f = f.select(fstat.alias("f_stat"), g, rows)
    f = f.select("f_stat", F.when(F.col("f_stat").isNotNull(), f_sf_udf(F.col("f_stat"), (g - 1).cast("double"),
                                                                          (rows - g).cast("double"))).alias("p_value"))
    return _with_scalars(per, f).select("group", "n", "mean", F.when(F.col("n") > 1, F.sqrt("var") / F.sqrt("n")).alias("sem"),
                                        "f_stat", "p_value")


def pca_scores(df: DataFrame, cols: Sequence[str], key: str, colour: str, k: int = 2) -> DataFrame:
    """Scores on the first ``k`` principal components of the standardised complete rows, with explained
    variance ratios; each component's largest-magnitude entry is positive."""
    from tablelens.operators.explore import covariance_matrix

    n, means, cov = covariance_matrix(df, cols)
    sd = np.sqrt(np.diag(cov))
    sd_safe = np.where(sd > 0, sd, 1.0)
    corr = cov / np.outer(sd_safe, sd_safe)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    ratios = vals / vals.sum()
    base = df.select(F.col(key), F.col(colour), *[clean_double(df, c).alias(c) for c in cols]).na.drop("any", subset=list(cols))
    z = [(F.col(c) - F.lit(float(means[i]))) / F.lit(float(sd_safe[i])) for i, c in enumerate(cols)]
    scores = []
    for j in range(k):
        s = F.lit(0.0)
        for i in range(len(cols)):
            s = s + z[i] * F.lit(float(vecs[i, j]))
        scores.append(s.alias(f"pc{j + 1}"))
    return base.select(F.col(key), *scores, *[F.lit(float(ratios[j])).alias(f"ratio{j + 1}") for j in range(k)], F.col(colour))


# ---------------------------------------------------------------- maps

def valid_points(df: DataFrame, lat: str, lon: str) -> Column:
    la, lo = clean_double(df, lat), clean_double(df, lon)
    return la.isNotNull() & lo.isNotNull() & la.between(-90, 90) & lo.between(-180, 180)


def geo_points(df: DataFrame, lat: str, lon: str, value: str, hover: str, key: str) -> DataFrame:
    """Rows with valid coordinates."""
    return df.where(valid_points(df, lat, lon)).select(F.col(key), clean_double(df, lat).alias("lat"),
                                                       clean_double(df, lon).alias("lon"), clean_double(df, value).alias("value"),
                                                       F.col(hover))


def geo_density(df: DataFrame, lat: str, lon: str, weight: str, cell: float = 0.1) -> DataFrame:
    """Point counts and weight sums per lat / lon cell with the map centre (mean of valid points)."""
    base = df.where(valid_points(df, lat, lon)).select(clean_double(df, lat).alias("la"), clean_double(df, lon).alias("lo"),
                                                       F.coalesce(clean_double(df, weight), F.lit(0.0)).alias("w"))
    centre = base.agg(F.avg("la").alias("centre_lat"), F.avg("lo").alias("centre_lon"))
    cells = base.groupBy(F.floor(F.col("la") * (1 / cell)).cast("int").alias("cell_lat"),
                         F.floor(F.col("lo") * (1 / cell)).cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("weight"))
    return _with_scalars(cells, centre)


# ---------------------------------------------------------------- graphs

def undirected_edges(df: DataFrame, src: str, dst: str, weight: str, time: str) -> DataFrame:
    """One edge per unordered pair: weight of its last row by time (ties: larger weight last, NULL first),
    NULL weight as 1.0, and the number of rows of the pair."""
    a, b = F.least(src, dst), F.greatest(src, dst)
    last = F.max_by(F.col(weight), F.struct(F.col(time), F.col(weight).isNotNull(), F.col(weight)))
    g = df.groupBy(a.alias("node_a"), b.alias("node_b")).agg(last.alias("w"), F.count(F.lit(1)).alias("n_rows"))
    return g.select("node_a", "node_b", F.coalesce("w", F.lit(1.0)).alias("weight"), "n_rows")


def undirected_degrees(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Degree per node of the simple undirected graph (self-loop counts 2) and chart node size."""
    e = df.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()
    deg = e.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    return deg.select("node", "degree", (6 + 3 * F.col("degree")).alias("node_size"))


def directed_degrees(df: DataFrame, src: str, dst: str) -> DataFrame:
    """In- and out-degree per node of the graph of distinct directed edges."""
    e = df.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct()
    out = e.groupBy(F.col("s").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    inn = e.groupBy(F.col("d").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out.join(inn, "node", "full").select("node", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                                                F.coalesce("out_degree", F.lit(0)).alias("out_degree"))


def edge_widths(edges: DataFrame) -> DataFrame:
    """Edge width max(0.5, 5 * weight / largest weight)."""
    mx = edges.agg(F.max("weight").alias("max_w"))
    return _with_scalars(edges, mx).select("node_a", "node_b", "weight",
                                           F.greatest(F.lit(0.5), 5 * F.col("weight") / F.col("max_w")).alias("width"))


# ---------------------------------------------------------------- hierarchy

def hierarchy_rollup(df: DataFrame, path: str, value: str, sep: str = "|", depth: int = 3) -> DataFrame:
    """Totals at every depth of a ``sep``-separated path, with parent ids and value-weighted colour.

    A path shorter than ``depth`` counts at the depths that it has.
    """
    v = F.regexp_replace(F.col(value), ",", "")
    num = F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), v.cast("double"))
    parts = F.split(F.col(path), re.escape(sep), -1)
    base = df.select(*[F.try_element_at(parts, F.lit(i + 1)).alias(f"l{i + 1}") for i in range(depth)], num.alias("v")).where(
        F.col("v").isNotNull())
    levels = [f"l{i + 1}" for i in range(depth)]
    r = base.rollup(*levels).agg(F.sum("v").alias("value"), F.sum(F.col("v") * F.col("v")).alias("v2"), F.grouping_id().alias("gid"))
    d = F.lit(depth) - F.expr("bit_count(gid)")
    r = r.withColumn("depth", d.cast("int")).where(F.col("depth") >= 1)
    ids = F.array(*[F.col(c) for c in levels])
    r = r.where((F.col("depth") == 1) | F.element_at(ids, F.col("depth")).isNotNull())
    idc = F.array_join(F.slice(ids, 1, F.col("depth")), "/")
    parent = F.when(F.col("depth") == 1, F.lit("")).otherwise(F.array_join(F.slice(ids, 1, F.col("depth") - 1), "/"))
    return r.select(idc.alias("id"), parent.alias("parent"), "depth", F.element_at(ids, F.col("depth")).alias("label"), "value",
                    F.when(F.col("value") != 0, F.col("v2") / F.col("value")).alias("colour"))


# ---------------------------------------------------------------- binned scatter

def heatmap2d(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Two-axis equal-width histogram over complete rows, the full bins x bins grid with zeros."""
    base = df.select(clean_double(df, x).alias("x"), clean_double(df, y).alias("y")).na.drop("any")
    r = base.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))

    def lohi(a, b):
        return (F.when(F.col(a) == F.col(b), F.col(a) - 0.5).otherwise(F.col(a)),
                F.when(F.col(a) == F.col(b), F.col(b) + 0.5).otherwise(F.col(b)))

    xl, xh = lohi("x0", "x1")
    yl, yh = lohi("y0", "y1")
    r = r.select(xl.alias("xl"), ((xh - xl) / bins).alias("xw"), yl.alias("yl"), ((yh - yl) / bins).alias("yw"))
    i = F.least(F.floor((F.col("x") - F.col("xl")) / F.col("xw")), F.lit(bins - 1)).cast("int")
    j = F.least(F.floor((F.col("y") - F.col("yl")) / F.col("yw")), F.lit(bins - 1)).cast("int")
    counts = _with_scalars(base, r).groupBy(i.alias("i"), j.alias("j")).agg(F.count(F.lit(1)).alias("count"))
    sp = df.sparkSession
    grid = sp.range(bins * bins).select((F.col("id") / bins).cast("int").alias("i"), (F.col("id") % bins).cast("int").alias("j"))
    grid = _with_scalars(grid, r)
    return grid.join(counts, ["i", "j"], "left").select(
        "i", "j", (F.col("xl") + F.col("i") * F.col("xw")).alias("x_lower"), (F.col("xl") + (F.col("i") + 1) * F.col("xw")).alias("x_upper"),
        (F.col("yl") + F.col("j") * F.col("yw")).alias("y_lower"), (F.col("yl") + (F.col("j") + 1) * F.col("yw")).alias("y_upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def hexbin(df: DataFrame, x: str, y: str, nx: int = 50, ny: int | None = None) -> DataFrame:
    """Counts per hexagonal cell (two offset rectangular lattices, nearer centre wins)."""
    ny = ny if ny is not None else int(nx / math.sqrt(3))
    base = df.select(clean_double(df, x).alias("x"), clean_double(df, y).alias("y")).na.drop("any")
    r = base.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).first()

    def rng(a, b):
        if a == b:
            a, b = (a - 0.1 * abs(a), b + 0.1 * abs(b)) if a != 0 else (-0.1, 0.1)
        pad = 1e-9 * (b - a)
        return a - pad, b + pad

    xmin, xmax = rng(r["x0"], r["x1"])
    ymin, ymax = rng(r["y0"], r["y1"])
    sx, sy = (xmax - xmin) / nx, (ymax - ymin) / ny
    ix = (F.col("x") - F.lit(xmin)) / F.lit(sx)
    iy = (F.col("y") - F.lit(ymin)) / F.lit(sy)
    i1, j1 = F.bround(ix, 0), F.bround(iy, 0)
    i2, j2 = F.floor(ix), F.floor(iy)
    d1 = (ix - i1) ** 2 + 3 * (iy - j1) ** 2
    d2 = (ix - i2 - 0.5) ** 2 + 3 * (iy - j2 - 0.5) ** 2
    first = d1 < d2
    cells = base.select(F.when(first, 1).otherwise(2).alias("lattice"), F.when(first, i1).otherwise(i2).cast("int").alias("i"),
                        F.when(first, j1).otherwise(j2).cast("int").alias("j"))
    g = cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("count"))
    off = F.when(F.col("lattice") == 1, F.lit(0.0)).otherwise(F.lit(0.5))
    return g.select("lattice", "i", "j", (F.lit(xmin) + (F.col("i") + off) * F.lit(sx)).alias("centre_x"),
                    (F.lit(ymin) + (F.col("j") + off) * F.lit(sy)).alias("centre_y"), "count")


def density_grid_2d(df: DataFrame, x: str, y: str, points: int = 100, fine: int = 50, reach: float = 5.0) -> DataFrame:
    """Bivariate Gaussian KDE (covariance = sample covariance * n^(-1/3)) of all complete rows on a
    ``points`` x ``points`` grid.

    Rows are first counted in fine cells (``fine`` cells per kernel standard
    deviation); each occupied cell then adds its weight to the grid points within
    ``reach`` standard deviations. Work is bounded by occupied cells, not rows.
    """
    base = df.select(clean_double(df, x).alias("x"), clean_double(df, y).alias("y")).na.drop("any")
    st = base.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                  F.max("y").alias("y1"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
                  F.covar_samp("x", "y").alias("cxy")).first()
    n = st["n"]
    f = n ** (-1.0 / 3.0)
    cov = np.array([[st["vx"], st["cxy"]], [st["cxy"], st["vy"]]]) * f
    hx, hy = math.sqrt(st["vx"]) * n ** (-1 / 6), math.sqrt(st["vy"]) * n ** (-1 / 6)
    gx0, gx1 = st["x0"] - 3 * hx, st["x1"] + 3 * hx
    gy0, gy1 = st["y0"] - 3 * hy, st["y1"] + 3 * hy
    dx, dy = (gx1 - gx0) / (points - 1), (gy1 - gy0) / (points - 1)
    sdx, sdy = math.sqrt(cov[0, 0]), math.sqrt(cov[1, 1])
    cx, cy = sdx / fine, sdy / fine
    inv = np.linalg.inv(cov)
    norm = 1.0 / (2 * math.pi * math.sqrt(np.linalg.det(cov)) * n)
    cells = base.groupBy(F.floor((F.col("x") - F.lit(st["x0"])) / F.lit(cx)).alias("a"),
                         F.floor((F.col("y") - F.lit(st["y0"])) / F.lit(cy)).alias("b")).agg(F.count(F.lit(1)).alias("c"))
    px = F.lit(st["x0"]) + (F.col("a") + 0.5) * F.lit(cx)
    py = F.lit(st["y0"]) + (F.col("b") + 0.5) * F.lit(cy)
    lo_i = F.greatest(F.lit(0), F.ceil((px - F.lit(reach * sdx) - F.lit(gx0)) / F.lit(dx))).cast("int")
    hi_i = F.least(F.lit(points - 1), F.floor((px + F.lit(reach * sdx) - F.lit(gx0)) / F.lit(dx))).cast("int")
    lo_j = F.greatest(F.lit(0), F.ceil((py - F.lit(reach * sdy) - F.lit(gy0)) / F.lit(dy))).cast("int")
    hi_j = F.least(F.lit(points - 1), F.floor((py + F.lit(reach * sdy) - F.lit(gy0)) / F.lit(dy))).cast("int")
    near = cells.select("c", px.alias("px"), py.alias("py"), lo_i.alias("li"), hi_i.alias("hi"), lo_j.alias("lj"), hi_j.alias("hj"))
    near = near.where((F.col("li") <= F.col("hi")) & (F.col("lj") <= F.col("hj")))
    near = near.select("c", "px", "py", "lj", "hj", F.explode(F.sequence("li", "hi")).alias("i"))
    near = near.select("c", "px", "py", "i", F.explode(F.sequence("lj", "hj")).alias("j"))
    ex = F.lit(gx0) + F.col("i") * F.lit(dx) - F.col("px")
    ey = F.lit(gy0) + F.col("j") * F.lit(dy) - F.col("py")
    q = F.lit(inv[0, 0]) * ex * ex + F.lit(2 * inv[0, 1]) * ex * ey + F.lit(inv[1, 1]) * ey * ey
    dens = near.groupBy("i", "j").agg(F.sum(F.col("c") * F.exp(-0.5 * q)).alias("s"))
    grid = df.sparkSession.range(points * points).select((F.col("id") / points).cast("int").alias("i"),
                                                         (F.col("id") % points).cast("int").alias("j"))
    return grid.join(dens, ["i", "j"], "left").select(
        "i", "j", (F.lit(gx0) + F.col("i") * F.lit(dx)).alias("grid_x"), (F.lit(gy0) + F.col("j") * F.lit(dy)).alias("grid_y"),
        (F.coalesce("s", F.lit(0.0)) * F.lit(norm)).alias("density"))


def outlier_points(df: DataFrame, cols: Sequence[str], key: str, method: str = "iqr", threshold: float = 3.0) -> DataFrame:
    """Outlier rows per column: IQR with ``threshold`` as fence multiplier, or |z| > threshold (population std)."""
    long = to_long(df, cols, ids=[key])
    if method == "iqr":
        q = quantiles_wide(long, ["column_name"], {"q1": 0.25, "q3": 0.75})
        b = q.select("column_name", (F.col("q1") - threshold * (F.col("q3") - F.col("q1"))).alias("lo"),
                     (F.col("q3") + threshold * (F.col("q3") - F.col("q1"))).alias("hi"))
        hits = long.join(F.broadcast(b), "column_name").where((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
    else:
        b = long.groupBy("column_name").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
        hits = long.join(F.broadcast(b), "column_name").where(F.abs(F.col("value") - F.col("m")) > threshold * F.col("s"))
    # One row per column: counted before the shuffle, so that no task gathers all outliers of a column.
    totals = hits.groupBy("column_name").agg(F.count(F.lit(1)).alias("count"))
    return hits.join(F.broadcast(totals), "column_name").select("column_name", key, "value", "count")


def require(df: DataFrame, cols: Sequence[str]) -> None:
    require_columns(df, cols)
