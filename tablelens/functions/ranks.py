"""Exact ranks and quantiles that scale.

Percentiles and medians come from :func:`exact_quantiles`, which narrows value ranges by counts. Average ranks (Spearman,
Kruskal-Wallis, percentile ranks) come from :func:`value_ranks`, value counts with bucketed prefix sums:

1. ``groupBy(key, value).count()`` collapses repeated values with map-side
   partial aggregation, so a value holding a third of all rows is one row.
2. Approximate cut points (``approx_percentile``) split each key's distinct
   values into buckets; per-bucket totals are tiny and give each bucket the
   number of values before it.
3. A window partitioned by ``(key, bucket)`` and ordered by value turns the
   counts into "values strictly below", so no single task sorts a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.expressions import clean_double, correlation
from tablelens.session import work_path

DEFAULT_BUCKETS = 64
# Parts that a value range is cut into in each round of exact selection.
RANGE_PARTS = 65_536
# Ranges with up to this many values are sorted, each in one task, instead of being cut again.
SORTED_VALUES = 1_000_000
# A table of value ranges up to this size may be broadcast; a larger one is written and joined.
LOCAL_RANGES = 20_000
# Codes or ranks of up to this many values are broadcast to the rows: dealt by value, a frequent one would fill one task.
LOCAL_VALUES = 10_000


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column_name",
            value: str = "value", values: dict[str, Column] | None = None, keep_null: bool = False) -> DataFrame:
    """Unpivot numeric ``cols`` into ``(ids..., column_name, value double)``; NaN becomes NULL.

    NULL values are dropped unless ``keep_null``.
    """
    values = values or {}
    exprs = [((values[c] if c in values else clean_double(df, c))).alias(f"__v{i}") for i, c in enumerate(cols)]
    wide = df.select(*[F.col(i) for i in ids], *exprs)
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"__v{i}").alias(value)) for i, c in enumerate(cols)])
    out = wide.select(*ids, F.inline(pairs))
    return out if keep_null else out.where(F.col(value).isNotNull())


def value_ranks(long_df: DataFrame, keys: Sequence[str], value: str = "value",
                buckets: int = DEFAULT_BUCKETS, accuracy: int = 10000) -> DataFrame:
    """One row per ``(keys..., distinct value)`` with ``cnt``, ``below`` (values strictly smaller) and ``n``.

    ``keys`` must be non-empty (use the column name for per-column ranks) and few: their cut points are broadcast.
    Average rank of the value = ``below + (cnt + 1) / 2`` (1 = smallest).
    """
    keys = list(keys)
    if not keys:
        raise ValueError("value_ranks needs at least one key column")
    counts = long_df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    steps = max(1, (max(2, buckets) - 1).bit_length())
    probs = [i / 2 ** steps for i in range(1, 2 ** steps)]
    cuts = long_df.groupBy(*keys).agg(F.approx_percentile(F.col(value).cast("double"), probs, accuracy).alias("_cuts"))
    bucketed = counts.join(F.broadcast(cuts), keys)
    # Bucket = number of cut points below the value, by binary search over the sorted cuts
    # (log2(buckets) element lookups, each a plain expression kept in generated code).
    bucketed = bucketed.withColumn("_b", F.lit(0))
    for k in range(steps - 1, -1, -1):
        step = 1 << k
        bucketed = bucketed.withColumn(
            "_b", F.when(F.element_at("_cuts", F.col("_b") + step) < F.col(value), F.col("_b") + step).otherwise(F.col("_b")))
    bucketed = bucketed.select(*keys, value, "cnt", "_b")
    per_bucket = bucketed.groupBy(*keys, "_b").agg(F.sum("cnt").alias("_tot"))
    kw = Window.partitionBy(*keys)
    prefix = per_bucket.select(
        *keys, "_b",
        (F.sum("_tot").over(kw.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_tot")).alias("_pre"),
        F.sum("_tot").over(kw).alias("n"),
    )
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(prefix, keys + ["_b"]).select(
        *keys, value, "cnt", "n",
        (F.col("_pre") + F.coalesce(F.sum("cnt").over(within), F.lit(0))).alias("below"),
    )


def average_rank(ranks: DataFrame) -> Column:
    return F.col("below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)


def _settled(frame: DataFrame) -> tuple[DataFrame, int]:
    """Compute ranges once. A small table is then held by the driver and marked for broadcast, a larger one written.

    Also gives the most values in a range that still holds different ones.
    """
    spark = frame.sparkSession
    rows = frame.limit(LOCAL_RANGES + 1).collect()
    if len(rows) <= LOCAL_RANGES:
        return F.broadcast(spark.createDataFrame(rows, frame.schema)), max((r["cnt"] for r in rows if r["lo"] != r["hi"]), default=0)
    path = work_path(spark, "value-ranges")
    frame.write.parquet(path)
    written = spark.read.parquet(path)
    return written, written.where("lo < hi").agg(F.max("cnt")).first()[0] or 0


def _narrowed(parts: DataFrame, targets: DataFrame | None, ranks: Column) -> DataFrame:
    """The parts that hold wanted ranks: ``(key, lo, hi, cnt, ranks)``, each rank counted from the first value of its part.

    ``parts`` counts the values of each ``part`` of a range (``key``, ``range``); ``targets`` has the ranks wanted in each
    range. Without targets a range is a whole key and ``ranks`` follow from its number of values ``n``.
    """
    whole = Window.partitionBy("key", "range")
    placed = parts.withColumns({"n": F.sum("cnt").over(whole), "before": F.sum("cnt").over(whole.orderBy("part")) - F.col("cnt")})
    placed = placed.withColumn("ranks", ranks) if targets is None else placed.join(targets, ["key", "range"])
    inside = F.filter("ranks", lambda r: (r["rank"] >= F.col("before")) & (r["rank"] < F.col("before") + F.col("cnt")))
    moved = F.transform(inside, lambda r: r.withField("rank", r["rank"] - F.col("before")))
    return placed.select("key", "lo", "hi", "cnt", moved.alias("ranks")).where(F.size("ranks") > 0)


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value") -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics: ``(keys..., p, q)``.

    For ``n`` values, position ``p*(n-1)`` and ``q = x[lo] + frac * (x[hi] - x[lo])``, the rule of numpy and pandas.

    The values are counted in ranges, first by sign and size; then only the ranges that hold a wanted rank are cut again,
    and so on until few values are left in each, which are sorted. Every round reads the values once and sums before it
    shuffles, so neither a hot value nor a key with most of the rows burdens one task. NULL and NaN values are skipped.
    """
    keys, probs = list(keys), sorted({float(p) for p in probs})
    v = F.col("__v")
    rows = long_df.select(F.struct(*keys).alias("key"), F.col(value).cast("double").alias("__v")).where(v.isNotNull() & ~F.isnan(v))

    def counted(frame: DataFrame, part: Column) -> DataFrame:
        return frame.groupBy("key", "range", part.alias("part")).agg(F.count("*").alias("cnt"), F.min("__v").alias("lo"), F.max("__v").alias("hi"))

    size = F.floor(F.least(F.log2(F.abs(v)), F.lit(1025.0)) * 1024) + 2**21  # grows with the value, infinity included
    position = [F.lit(p) * (F.col("n") - 1) for p in probs]
    ranks = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(upper).alias("upper"), (F.ceil(at) if upper else F.floor(at)).alias("rank"), (at - F.floor(at)).alias("frac"))
                      for p, at in zip(probs, position) for upper in (False, True)])
    signed = F.when(v == 0, F.lit(0)).otherwise(F.signum(v).cast("bigint") * size)
    found, most = _settled(_narrowed(counted(rows.withColumn("range", F.lit(0.0)), signed), None, ranks))
    while most:
        ranges = found.select("key", F.col("lo").alias("range"), F.col("lo").alias("__lo"), F.col("hi").alias("__hi"))
        near = rows.join(ranges, (rows["key"] == ranges["key"]) & (v >= F.col("__lo")) & (v <= F.col("__hi"))).select(rows["key"], "range", "__v", "__lo", "__hi")
        cut = F.floor((v - F.col("__lo")) / (F.col("__hi") - F.col("__lo")) * RANGE_PARTS)
        part = v if most <= SORTED_VALUES else F.when(F.col("__lo") == F.col("__hi"), F.lit(0)).otherwise(cut)
        found, most = _settled(_narrowed(counted(near, part), found.select("key", F.col("lo").alias("range"), "ranks"), ranks))
    each = found.select("key", F.col("lo").alias("value"), F.inline("ranks"))
    ends = each.groupBy("key", "p").agg(
        F.max(F.when(~F.col("upper"), F.col("value"))).alias("below"), F.max(F.when(F.col("upper"), F.col("value"))).alias("above"), F.max("frac").alias("frac"))
    gap = F.col("above") - F.col("below")
    q = F.when((F.col("frac") == 0) | (F.col("below") == F.col("above")), F.col("below")).when(
        gap == float("inf"), F.col("below") * (1 - F.col("frac")) + F.col("above") * F.col("frac")).otherwise(F.col("below") + F.col("frac") * gap)
    return ends.select(*[F.col("key")[k].alias(k) for k in keys], "p", q.alias("q"))


def quantiles_wide(long_df: DataFrame, keys: Sequence[str], named_probs: dict[str, float], value: str = "value") -> DataFrame:
    """:func:`exact_quantiles` pivoted to one column per name: ``(keys..., name1, name2, ...)``."""
    q = exact_quantiles(long_df, keys, list(named_probs.values()), value)
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name) for name, p in named_probs.items()])


def column_quartiles(df: DataFrame, cols: Sequence[str], values: dict[str, Column] | None = None) -> DataFrame:
    """``(column_name, q1, q3)`` over the non-null values of each column."""
    return quantiles_wide(to_long(df, cols, values=values), ["column_name"], {"q1": 0.25, "q3": 0.75})


def rank_columns(df: DataFrame, cols: Sequence[str], suffix: str = "_rank") -> DataFrame:
    """Add the average rank (ties share the mean position, 1 = smallest) of each column's value.

    NULL values get a NULL rank. The ranks of all columns come from one
    :func:`value_ranks` job; each column is then joined to its distinct-value
    ranks by value. Ranks of few values are broadcast; among many, adaptive
    execution splits hot values in the join.
    """
    found = df.agg(*[F.approx_count_distinct(clean_double(df, c)) for c in cols]).first()
    ranks = value_ranks(to_long(df, cols), ["column_name"]).select(
        "column_name", "value", (F.col("below") + (F.col("cnt") + 1) / 2.0).alias("_r"))
    out = df
    for c, values in zip(cols, found, strict=True):
        rc = ranks.where(F.col("column_name") == c).select(F.col("value").alias(f"__rv_{c}"), F.col("_r").alias(f"{c}{suffix}"))
        out = out.join(F.broadcast(rc) if values <= LOCAL_VALUES else rc, clean_double(out, c) == F.col(f"__rv_{c}"), "left").drop(f"__rv_{c}")
    return out


def pairwise_rank_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson and Spearman correlation of each column pair over the rows where both are present.

    Returns ``(pair, col_a, col_b, n, pearson, spearman)``. Ranks are average
    ranks within each pair's complete rows; all pairs are ranked in one
    :func:`value_ranks` job keyed by (pair, side).
    """
    parts = []
    for k, (a, b) in enumerate(pairs):
        parts.append(df.select(F.lit(k).alias("_p"), clean_double(df, a).alias("x"), clean_double(df, b).alias("y"))
                     .na.drop("any", subset=["x", "y"]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    long = rows.select("_p", F.inline(F.array(F.struct(F.lit("x").alias("side"), F.col("x").alias("value")),
                                              F.struct(F.lit("y").alias("side"), F.col("y").alias("value")))))
    vr = value_ranks(long, ["_p", "side"]).select("_p", "side", "value", (F.col("below") + (F.col("cnt") + 1) / 2.0).alias("r"))
    rx = vr.where(F.col("side") == "x").select("_p", F.col("value").alias("x"), F.col("r").alias("rx"))
    ry = vr.where(F.col("side") == "y").select("_p", F.col("value").alias("y"), F.col("r").alias("ry"))
    j = rows.join(rx, ["_p", "x"]).join(ry, ["_p", "y"])
    agg = j.groupBy("_p").agg(F.count(F.lit(1)).alias("n"), correlation(F.col("x"), F.col("y")).alias("pearson"), correlation(F.col("rx"), F.col("ry")).alias("spearman"))
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])

    def nn(c):
        return F.when(~F.isnan(c), c)

    return agg.select(F.col("_p").alias("pair"), F.element_at(names_a, F.col("_p") + 1).alias("col_a"),
                      F.element_at(names_b, F.col("_p") + 1).alias("col_b"), "n",
                      nn(F.col("pearson")).alias("pearson"), nn(F.col("spearman")).alias("spearman"))


def column_percentiles(df: DataFrame, values: dict[str, Column], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact percentiles of a few column expressions, collected as ``{name: [q for each p]}``.

    The result is bounded (names x probabilities); the work runs through :func:`exact_quantiles`.
    """
    names = list(values)
    probs = [float(p) for p in probs]
    long = to_long(df, names, values=values)
    q = exact_quantiles(long, ["column_name"], probs).collect()
    out: dict[str, list[float | None]] = {n: [None] * len(probs) for n in names}
    for r in q:
        out[r["column_name"]][probs.index(r["p"])] = r["q"]
    return out
