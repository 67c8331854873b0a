"""Data-quality profile of a raw table.

Every operator folds all columns into one aggregation (one scan, partial
aggregation on the executors) and reshapes the single result row into one row
per column with ``inline``; nothing is collected to the driver except where a
decision must be taken before the next job (noted per function).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.expressions import (
    BOOL_CANDIDATE_TOKENS, DECIMAL_RE, FLOAT_TYPES, INTEGER_TYPES, NUMERIC_LIKE_RE, NUMERIC_TYPES, TIME_TYPES,
    clean_double, finite_double, is_missing, parse_date_text, strip_ws,
)
from tablelens.functions.ranks import quantiles_wide, to_long
from tablelens.functions.stats import adjusted_skew, column_moments


def _inline(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def _numeric_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES + FLOAT_TYPES + (T.DecimalType,))]


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _groupable(df: DataFrame) -> list[Column]:
    """Columns usable as grouping keys; map columns are rendered as JSON text."""
    return [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
            for f in df.schema.fields]


def text_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` rows for the non-null values of text columns (an unpivot, no shuffle)."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
    return long.where(F.col("value").isNotNull())


def text_fingerprint(c: Column) -> list[Column]:
    """A 128-bit fingerprint of a text (two seeded 64-bit hashes) for counting distinct texts without
    shuffling them; a collision among 10^12 distinct values has probability below 10^-14."""
    return [F.xxhash64(c), F.xxhash64(F.lit("tablelens"), c)]


def _names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")


def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, exact duplicate rows (NULLs and NaNs equal) and names that need quoting.

    Distinct rows are counted by one ``groupBy`` over all columns, whose
    partial aggregation collapses repeated rows before the shuffle.
    """
    cols = df.columns
    issues = [c for c in cols if (" " in c or "-" in c or any(ch.isupper() for ch in c))]
    grouped = df.select(_groupable(df)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    total = grouped.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("row_count"),
                        F.count(F.lit(1)).alias("_distinct"))
    dup = (F.col("row_count") - F.col("_distinct")).cast("bigint")
    return total.select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        dup.alias("duplicate_rows"),
        F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(F.round(dup * 100.0 / F.col("row_count"), 4)).alias(
            "duplicate_rows_pct"),
        F.array(*[F.lit(c) for c in issues]).cast("array<string>").alias("name_issue_columns"),
    )


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Columns whose text rendering equals an earlier column's on every row (NULL equals only NULL).

    Pass 1 takes an order-independent fingerprint of every column (count of
    NULLs and a sum of 31-bit value hashes); only pairs with equal fingerprints
    can be equal, and pass 2 checks exactly those pairs row by row with
    ``bool_and(a <=> b)``. Both passes are single aggregations.
    """
    cols = df.columns
    rendered = df.select([F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)])
    spark = df.sparkSession
    empty = spark.createDataFrame([], "column_name string, same_as string")
    if len(cols) < 2:
        return empty
    fp = rendered.agg(*[F.count_if(F.col(f"c{i}").isNull()).alias(f"n{i}") for i in range(len(cols))],
                      *[F.sum(F.xxhash64(F.col(f"c{i}")).cast("decimal(20,0)")).alias(f"h{i}")
                        for i in range(len(cols))]).first()
    key = [(fp[f"n{i}"], fp[f"h{i}"]) for i in range(len(cols))]
    pairs = [(i, j) for j in range(len(cols)) for i in range(j) if key[i] == key[j]]
    if not pairs:
        return empty
    wide = rendered.agg(*[
        F.coalesce(F.bool_and(F.col(f"c{i}").eqNullSafe(F.col(f"c{j}"))), F.lit(True)).alias(f"e{i}_{j}")
        for i, j in pairs
    ])
    long = _inline(wide, [
        F.struct(F.lit(j).alias("j"), F.lit(i).alias("i"), F.col(f"e{i}_{j}").alias("eq")) for i, j in pairs
    ])
    names = F.array(*[F.lit(c) for c in cols])
    return long.where("eq").groupBy("j").agg(F.min("i").alias("i")).select(
        F.element_at(names, F.col("j") + 1).alias("column_name"),
        F.element_at(names, F.col("i") + 1).alias("same_as"),
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns), 50/80 % flags,
    blank-looking strings, and the number of rows missing in every column.

    Null counts come from one narrow aggregation; the blank-value check runs on
    the distinct values of the text columns.
    """
    cols = df.columns
    miss = {c: is_missing(df, c) for c in cols}
    all_missing = miss[cols[0]]
    for c in cols[1:]:
        all_missing = all_missing & miss[c]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(all_missing).alias("_all"),
                  *[F.count_if(miss[c]).alias(f"n{i}") for i, c in enumerate(cols)])
    text = _string_cols(df)
    # Columns holding a blank-looking value: at most one name per text column, so collected and used as literals
    # (joining after the wide aggregate would make the optimizer infer constraints from every missing test).
    blank = set()
    if text:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text])))
        blank = {r[0] for r in long.where(F.col("value").rlike(r"(?U)^\s*$")).select("column_name").distinct().collect()}
    counts = _inline(wide, [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                     F.col("_rows").alias("_rows"), F.col("_all").alias("all_null_rows"),
                                     F.lit(c in blank).alias("_blank"))
                            for i, c in enumerate(cols)])
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.round(F.col("null_count") * 100.0 / F.col("_rows"), 4))
    return counts.select("column_name", "null_count", pct.alias("null_pct"), (pct > 50).alias("above_50"),
                         (pct > 80).alias("above_80"), F.coalesce("_blank", F.lit(False)).alias("masked_null"), "all_null_rows")


def infer_semantic_types(df: DataFrame, order_by: str, sample: int = 100, date_share: float = 0.8) -> DataFrame:
    """numeric / datetime / categorical per column.

    Number and boolean types are numeric, time types datetime. A text column is
    judged on its first ``sample`` non-null values by ``order_by`` (file
    position): numeric if all are decimal numbers, datetime if at least 80 %
    are real dates in a known form. Each column's first values are found with a
    bounded top-k (``orderBy().limit()``), never a full sort.
    """
    parts = []
    spark = df.sparkSession
    for f in df.schema.fields:
        if f.name == order_by:
            continue
        if isinstance(f.dataType, NUMERIC_TYPES + (T.BooleanType,)):
            kind = "numeric"
        elif isinstance(f.dataType, TIME_TYPES):
            kind = "datetime"
        elif not isinstance(f.dataType, T.StringType):
            kind = "categorical"
        else:
            kind = None
        if kind is not None:
            parts.append(spark.range(1).select(F.lit(f.name).alias("column_name"), F.lit(kind).alias("semantic_type")))
            continue
        c = F.col(f.name)
        first = df.where(c.isNotNull()).orderBy(order_by).limit(sample).select(c.alias("v"))
        judged = first.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.bool_and(strip_ws(F.col("v")).rlike(DECIMAL_RE)), F.lit(False)).alias("num"),
            F.avg(parse_date_text(F.col("v")).isNotNull().cast("double")).alias("dates"),
        ).select(
            F.lit(f.name).alias("column_name"),
            F.when(F.col("n") == 0, "categorical").when(F.col("num"), "numeric")
            .when(F.col("dates") >= date_share, "datetime").otherwise("categorical").alias("semantic_type"),
        )
        parts.append(judged)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_numeric(df: DataFrame, iqr_k: float = 1.5) -> DataFrame:
    """Range, adjusted skew, zero/negative shares, IQR outliers and infinities per numeric column.

    Statistics use the finite non-null values. Quartiles come from Spark's
    exact percentile; outliers are counted in a second pass against the fences
    (a broadcast of one row per column).
    """
    cols = _numeric_cols(df)
    spark = df.sparkSession
    schema = ("column_name string, count_non_null bigint, min double, max double, skewness double, "
              "zero_ratio double, negative_ratio double, outlier_count bigint, outlier_ratio double, inf_count bigint")
    if not cols:
        return spark.createDataFrame([], schema)
    fin = {c: finite_double(df, c) for c in cols}
    mom = column_moments(df, cols, values=fin)
    infs = _inline(df.agg(*[F.count_if(clean_double(df, c).isin(float("inf"), float("-inf"))).alias(f"i{k}")
                            for k, c in enumerate(cols)]),
                   [F.struct(F.lit(c).alias("column_name"), F.col(f"i{k}").alias("inf_count")) for k, c in enumerate(cols)])
    long = to_long(df, cols, values=fin)
    quart = quantiles_wide(long, ["column_name"], {"q1": 0.25, "q3": 0.75})
    fences = quart.select("column_name", (F.col("q1") - iqr_k * (F.col("q3") - F.col("q1"))).alias("lo"),
                          (F.col("q3") + iqr_k * (F.col("q3") - F.col("q1"))).alias("hi"))
    outl = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("outlier_count"))
    n = F.col("n")
    some = n > 0
    res = mom.join(infs, "column_name").join(outl, "column_name", "left")
    res = res.select(
        "column_name",
        n.alias("count_non_null"),
        F.when(some, F.col("min")).alias("min"),
        F.when(some, F.col("max")).alias("max"),
        F.round(adjusted_skew(F.col("skew_pop"), n), 6).alias("skewness"),
        F.when(some, F.round(F.col("zeros") / n, 6)).alias("zero_ratio"),
        F.when(some, F.round(F.col("negatives") / n, 6)).alias("negative_ratio"),
        F.coalesce(F.col("outlier_count"), F.lit(0)).cast("bigint").alias("outlier_count"),
        F.when(some, F.round(F.coalesce(F.col("outlier_count"), F.lit(0)) / n, 6)).otherwise(F.lit(0.0)).alias("outlier_ratio"),
        F.when(some, F.col("inf_count")).otherwise(0).cast("bigint").alias("inf_count"),
    )
    return res


def profile_categorical(df: DataFrame) -> DataFrame:
    """Distinct values, binary / constant / identifier flags, numeric-like share and boolean-candidate flag
    per text column (values compared exactly).

    Text columns are unpivoted into one narrow frame and aggregated by column name; distinct values are
    counted on 128-bit fingerprints of the texts, so long texts are never shuffled.
    """
    cols = _string_cols(df)
    schema = ("column_name string, count_non_null bigint, unique_count bigint, unique_ratio double, is_binary boolean, "
              "is_constant boolean, is_identifier boolean, numeric_like_ratio double, boolean_candidate boolean")
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    stripped = strip_ws(F.col("value"))
    per = text_long(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(*text_fingerprint(F.col("value"))).alias("u"),
        F.count_if(stripped.rlike(NUMERIC_LIKE_RE)).alias("x"),
        F.count_if(~F.lower(stripped).isin(*BOOL_CANDIDATE_TOKENS)).alias("b"))
    res = _names(df, cols).join(per, "column_name", "left")
    n, u = F.coalesce("n", F.lit(0)).cast("bigint"), F.coalesce("u", F.lit(0)).cast("bigint")
    ratio_u = F.when(n == 0, F.lit(0.0)).otherwise(F.round(u / n, 6))
    return res.select(
        "column_name", n.alias("count_non_null"), u.alias("unique_count"), ratio_u.alias("unique_ratio"),
        (u == 2).alias("is_binary"), (u <= 1).alias("is_constant"), ((ratio_u > 0.98) & (u > 1)).alias("is_identifier"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.round(F.coalesce("x", F.lit(0)) / n, 6)).alias("numeric_like_ratio"),
        ((n > 0) & (F.coalesce("b", F.lit(0)) == 0)).alias("boolean_candidate"),
    )


def profile_datetime(df: DataFrame, now: _dt.datetime) -> DataFrame:
    """Present, future-dated (after ``now``) and 1970-01-01 counts per timestamp / date column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, TIME_TYPES)]
    now_lit = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")  # from text, which no time zone shifts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("timestamp_ntz")
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(v > now_lit).alias(f"f{i}"), F.count_if(v == epoch).alias(f"e{i}")]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, count_non_null bigint, "
                                                   "future_dated_count bigint, epoch_zero_count bigint")
    return _inline(df.agg(*aggs), [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count_non_null"),
                 F.col(f"f{i}").alias("future_dated_count"), F.col(f"e{i}").alias("epoch_zero_count"))
        for i, c in enumerate(cols)
    ])


def quality_flags(df: DataFrame) -> DataFrame:
    """One row per raised (column, flag): mixed_types, whitespace_values, constant_column, near_constant_numeric.

    Constant columns are found with min / max (no distinct counts); text patterns are checked once per
    distinct value.
    """
    aggs, structs = [], []
    for i, f in enumerate(df.schema.fields):
        c = f.name
        v = F.col(c)
        if isinstance(f.dataType, (T.MapType,)):
            src = F.to_json(v)
        elif isinstance(f.dataType, FLOAT_TYPES):
            src = clean_double(df, c)
        else:
            src = v
        # At most one distinct non-null value <=> smallest equals largest.
        aggs += [F.min(src).alias(f"lo{i}"), F.max(src).alias(f"hi{i}")]
        several = F.coalesce(F.col(f"lo{i}") < F.col(f"hi{i}"), F.lit(False))
        flags = [F.when(~several, F.lit("constant_column"))]
        if isinstance(f.dataType, INTEGER_TYPES + FLOAT_TYPES + (T.DecimalType,)):
            fin = finite_double(df, c)
            aggs += [F.stddev_samp(fin).alias(f"sd{i}"), F.count(fin).alias(f"fn{i}")]
            flags.append(F.when(several & (F.col(f"fn{i}") > 1) & (F.col(f"sd{i}") < 1e-9), F.lit("near_constant_numeric")))
        structs.append(F.struct(F.lit(c).alias("column_name"), F.array(*flags).alias("flags")))
    wide = df.agg(*aggs)
    out = _inline(wide, structs).select("column_name", F.explode("flags").alias("flag")).where(F.col("flag").isNotNull())
    text = _string_cols(df)
    if text:
        stripped = strip_ws(F.col("value"))
        per = text_long(df, text).groupBy("column_name").agg(
            F.count_if(stripped.rlike(DECIMAL_RE)).alias("num"),
            F.count_if((stripped != "") & ~stripped.rlike(DECIMAL_RE)).alias("txt"),
            F.count_if(stripped == "").alias("ws"))
        text_flags = per.select("column_name", F.explode(F.array(
            F.when((F.col("num") > 0) & (F.col("txt") > 0), F.lit("mixed_types")),
            F.when(F.col("ws") > 0, F.lit("whitespace_values")))).alias("flag")).where(F.col("flag").isNotNull())
        out = out.unionByName(text_flags)
    return out


def candidate_keys(df: DataFrame, table_name: str, lg_k: int = 12) -> DataFrame:
    """Columns with no NULL (NaN counts as NULL) and as many distinct values as rows; arrays and maps never qualify.

    One pass counts missing values and sketches distinct counts (HyperLogLog,
    mergeable across partitions); only columns without missing values whose
    estimate is within 10 % of the row count get an exact distinct count.
    """
    eligible = [f for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType))]
    spark = df.sparkSession
    schema = "table_name string, column_name string"

    def sketch_input(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.StringType, T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.BinaryType)):
            return c
        return c.cast("string")

    first = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(is_missing(df, f.name)).alias(f"m{i}") for i, f in enumerate(eligible)],
                   *[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(f), lg_k)).alias(f"a{i}") for i, f in enumerate(eligible)]).first()
    rows = first["_rows"]
    maybe = [i for i, _ in enumerate(eligible) if first[f"m{i}"] == 0 and first[f"a{i}"] >= 0.9 * rows]
    if not maybe or rows == 0:
        return spark.createDataFrame([], schema)
    exact = df.agg(*[F.count_distinct(F.col(eligible[i].name)).alias(f"u{i}") for i in maybe]).first()
    keys = [(table_name, eligible[i].name) for i in maybe if exact[f"u{i}"] == rows]
    return spark.createDataFrame(keys, schema)


def feature_type(dt: T.DataType) -> str:
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, TIME_TYPES):
        return "datetime"
    return "categorical"


def dataset_summary(df: DataFrame) -> DataFrame:
    """Rows, columns, cells and each column's type and feature type; an empty table is an error."""
    rows = df.count()
    if rows == 0:
        raise ValueError("dataset_summary: the table has no rows")
    k = len(df.columns)
    data = [(f.name, f.dataType.simpleString(), feature_type(f.dataType), rows, k, rows * k) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(
        data, "column_name string, data_type string, feature_type string, row_count bigint, column_count int, "
              "cell_count bigint")


def cardinality_summary(df: DataFrame, cols: Sequence[str] | None = None, high: int = 50,
                        id_ratio: float = 0.95) -> DataFrame:
    """Distinct non-null values of text columns with high-cardinality and identifier-like flags."""
    cols = list(cols) if cols is not None else _string_cols(df)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_distinct(F.col(c)).alias(f"u{i}") for i, c in enumerate(cols)])
    return _inline(wide, [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"u{i}").alias("n_unique"),
            F.round(F.col(f"u{i}") / F.col("_rows"), 4).alias("unique_ratio"),
            (F.col(f"u{i}") >= high).alias("high_cardinality"),
            ((F.col(f"u{i}") == F.col("_rows")) | (F.col(f"u{i}") / F.col("_rows") >= id_ratio)).alias("id_like"),
        )
        for i, c in enumerate(cols)
    ])


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, lg_k: int = 14,
                           exact_below: int = 1000) -> DataFrame:
    """HyperLogLog sketch distinct counts of text columns (relative error about 1.04/sqrt(2**lg_k));
    columns estimated below ``exact_below`` are recounted exactly in a second pass (their distinct
    sets are small). Sketches merge across partitions, so one pass serves any table size."""
    cols = list(cols) if cols is not None else _string_cols(df)
    first = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                   *[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(f"a{i}")
                     for i, c in enumerate(cols)]).first()
    small = [i for i in range(len(cols)) if first[f"a{i}"] <= exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(cols[i])).alias(f"e{i}") for i in small]).first()
        exact = {i: row[f"e{i}"] for i in small}
    data = []
    for i, c in enumerate(cols):
        n = first[f"n{i}"]
        u = exact.get(i, first[f"a{i}"])
        data.append((c, n, u, (u / n) if n else None))
    return df.sparkSession.createDataFrame(data, "column_name string, non_null bigint, approx_unique bigint, "
                                                 "approx_ratio double")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, rank error about n/accuracy); values are actual data values."""
    probs = [float(p) for p in probs]
    wide = df.agg(*[F.approx_percentile(clean_double(df, c), probs, accuracy).alias(f"q{i}") for i, c in enumerate(cols)])
    return _inline(wide, [
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"), F.col(f"q{i}")[j].alias("value"))
        for i, c in enumerate(cols) for j, p in enumerate(probs)
    ])


def profile(df: DataFrame, table_name: str, now: _dt.datetime, order_by: str | None = None) -> dict[str, DataFrame]:
    """The whole data-quality profile of a raw table, keyed by section; ``order_by`` (file position)
    enables the first-values type inference."""
    out = {
        "overview": profile_overview(df),
        "completeness": profile_completeness(df),
        "numeric": profile_numeric(df),
        "categorical": profile_categorical(df),
        "datetime": profile_datetime(df, now),
        "quality_flags": quality_flags(df),
        "candidate_keys": candidate_keys(df, table_name),
    }
    if order_by:
        out["semantic_types"] = infer_semantic_types(df, order_by)
    return out
