"""Operators that depend on row order: forward / backward fill, trailing moving averages, row blocks.

A window ordered over a whole table runs in one task. Instead the order key is
cut into buckets at approximate quantiles (a handful of literals), windows run
inside each bucket in parallel, and the little state that crosses a bucket
boundary is carried over explicitly:

* fills: the last (or next) present value of each bucket, a tiny table;
* moving averages: the last ``w - 1`` rows before each bucket (a halo), also tiny.

The ordering must end in columns that make it total up to identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.expressions import clean_double, is_missing

DEFAULT_BUCKETS = 64
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _numeric_key(df: DataFrame, c: str) -> Column:
    """An order-preserving double for the leading order column."""
    dt = df.schema[c].dataType
    if isinstance(dt, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{c}`)").cast("double")
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(F.col(c)).cast("double")
    if isinstance(dt, T.DateType):
        return F.unix_date(F.col(c)).cast("double")
    return F.col(c).cast("double")


def with_bucket(df: DataFrame, order_by: Sequence[str], buckets: int = DEFAULT_BUCKETS, name: str = "_bucket",
                sample_per_bucket: int = 200, seed: int = 7) -> DataFrame:
    """Add an order-preserving bucket number from cut points on the whole order tuple.

    A bounded random sample (about ``buckets * sample_per_bucket`` rows) is
    sorted on the driver and every ``sample_per_bucket``-th tuple becomes a cut.
    Because cuts are full tuples, a single leading value holding a large share of
    the rows is still split by the following order columns. Each row finds its
    bucket by binary search over the cuts (struct comparisons, log2 steps, all in
    generated code). Only rows identical in every order column share a bucket
    unconditionally.
    """
    order = list(order_by)
    n = df.count()
    if n == 0:
        return df.withColumn(name, F.lit(0))
    fraction = min(1.0, buckets * sample_per_bucket / n)
    key = F.struct(*[F.col(c) for c in order])
    sample = [r[0] for r in df.select(key.alias("k")).sample(False, fraction, seed).orderBy("k").collect()]
    step_size = max(1, len(sample) // buckets)
    cuts = []
    for i in range(step_size, len(sample), step_size):
        if not cuts or tuple(sample[i]) != tuple(cuts[-1]):
            cuts.append(sample[i])
    if not cuts:
        return df.withColumn(name, F.lit(0))
    steps = max(1, len(cuts).bit_length())
    size = (1 << steps) - 1
    types = [df.schema[c].dataType for c in order]

    def lit_struct(row):
        return F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(row, types, order)])

    padded = [lit_struct(r) for r in cuts] + [lit_struct(cuts[-1])] * (size - len(cuts))
    # Padding repeats the last cut, so positions past the real cuts never count as "below".
    out = df.withColumn("__cuts", F.array(*padded)).withColumn(name, F.lit(0))
    for k in range(steps - 1, -1, -1):
        step = 1 << k
        probe = F.element_at("__cuts", F.col(name) + step)
        below = (probe < key) & ((F.col(name) + step) <= len(cuts))
        out = out.withColumn(name, F.when(below, F.col(name) + step).otherwise(F.col(name)))
    return out.drop("__cuts")


def fill_along(df: DataFrame, columns: Sequence[str], order_by: Sequence[str], forward: bool = True,
               buckets: int = DEFAULT_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Fill each missing value (NULL / NaN) with the nearest earlier (``forward``) or later present
    value along ``order_by``; one series over the whole table. Returns ``(df, log)``."""
    cols = list(columns)
    order = list(order_by)
    base = df.select("*", *[F.when(is_missing(df, c), F.lit(None)).otherwise(F.col(c)).alias(f"__v{i}")
                            for i, c in enumerate(cols)])
    base = with_bucket(base, order, buckets)
    ord_struct = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if forward else F.min_by
    edge = base.groupBy("_bucket").agg(*[
        pick(F.col(f"__v{i}"), F.when(F.col(f"__v{i}").isNotNull(), ord_struct)).alias(f"__e{i}") for i in range(len(cols))
    ])
    # Backward fills run forward over the reversed order: a frame that ends at the current row grows by one row at a time,
    # while one that starts there would be read to its end for every row.
    def along(c: str) -> Column:
        return F.col(c).asc() if forward else F.col(c).desc()

    carry_w = Window.orderBy(along("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.select("_bucket", *[F.last(f"__e{i}", True).over(carry_w).alias(f"__c{i}") for i in range(len(cols))])
    in_w = Window.partitionBy("_bucket").orderBy(*map(along, order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = [F.last(f"__v{i}", True).over(in_w) for i in range(len(cols))]
    # ``carry`` has one row per bucket (a few dozen rows): broadcast is bounded.
    joined = base.join(F.broadcast(carry), "_bucket", "left")
    filled = {c: F.coalesce(near[i], F.col(f"__c{i}")) for i, c in enumerate(cols)}
    out_cols = []
    for f in df.schema.fields:
        if f.name in cols:
            i = cols.index(f.name)
            out_cols.append(F.when(F.col(f"__v{i}").isNotNull(), F.col(f"__v{i}")).otherwise(filled[f.name]).cast(f.dataType).alias(f.name))
        else:
            out_cols.append(F.col(f.name))
    out = joined.select(out_cols)
    # The log is computed only when read: filled = missing before - missing after, per column.
    step = "ffill" if forward else "bfill"
    counts = out.agg(*[F.count_if(is_missing(out, c)).alias(f"a{i}") for i, c in enumerate(cols)]).withColumn("_k", F.lit(1)).join(
        F.broadcast(df.agg(*[F.count_if(is_missing(df, c)).alias(f"b{i}") for i, c in enumerate(cols)]).withColumn("_k", F.lit(1))), "_k")
    log = counts.select(F.inline(F.array(*(
        [F.struct(F.lit(step).alias("step"), F.lit(c).alias("column_name"), F.lit("filled").alias("detail"),
                  (F.col(f"b{i}") - F.col(f"a{i}")).alias("count")) for i, c in enumerate(cols)]
        + [F.struct(F.lit(step).alias("step"), F.lit(c).alias("column_name"), F.lit("still_missing").alias("detail"),
                    F.col(f"a{i}").alias("count")) for i, c in enumerate(cols)]))))
    return out, log


def moving_averages(df: DataFrame, value: str, order_by: Sequence[str], windows: Sequence[int] = (7, 30),
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``ma_{w}`` = mean of ``value`` over the row and the ``w - 1`` rows before it along
    ``order_by``; NULL unless all ``w`` values are present.

    Each bucket receives a halo of the ``max(w) - 1`` rows that precede it, so
    every window is computed inside one bucket.
    """
    order = list(order_by)
    halo_n = max(windows) - 1
    v = clean_double(df, value)
    base = with_bucket(df.withColumn("__v", v), order, buckets).withColumn("__real", F.lit(True))
    out_schema_cols = list(df.columns)
    if halo_n > 0:
        desc = Window.partitionBy("_bucket").orderBy(*[F.col(c).desc() for c in order])
        tails = base.withColumn("__rn", F.row_number().over(desc)).where(F.col("__rn") <= halo_n).drop("__rn")
        targets = base.select(F.col("_bucket").alias("__target")).distinct()
        # Tails hold at most buckets * (w - 1) rows; pairing them with later buckets stays tiny.
        halo = tails.join(F.broadcast(targets), F.col("_bucket") < F.col("__target"))
        hw = Window.partitionBy("__target").orderBy(*[F.col(c).desc() for c in order])
        halo = (halo.withColumn("__rn", F.row_number().over(hw)).where(F.col("__rn") <= halo_n)
                .drop("__rn", "_bucket").withColumnRenamed("__target", "_bucket").withColumn("__real", F.lit(False)))
        base = base.unionByName(halo)
    aggs = []
    for w in windows:
        frame = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(-(w - 1), Window.currentRow)
        aggs.append(F.when((F.count("__v").over(frame) == w) & (F.count(F.lit(1)).over(frame) == w),
                           F.avg("__v").over(frame)).alias(f"ma_{w}"))
    res = base.select(*out_schema_cols, "__real", *aggs).where("__real").drop("__real")
    return res


def row_blocks_missing(df: DataFrame, position: str, block_size: int = 1000) -> DataFrame:
    """Share of missing values (NULL, or NaN in floating columns) per column in blocks of
    ``block_size`` consecutive rows by file position."""
    cols = [c for c in df.columns if c != position]
    g = df.groupBy(F.floor(F.col(position) / block_size).cast("bigint").alias("block")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    return g.select("block", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(f"m{i}") / F.col("_n")).alias("null_share"))
        for i, c in enumerate(cols)
    ])))
