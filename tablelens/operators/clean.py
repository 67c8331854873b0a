"""Cleaning operators: imputation, deduplication, outliers, type repair, text and feature transforms.

Each operator is a pure function ``df -> (df, log)``. Values every row needs
(fill values, fences, means) are aggregated in one job and folded into the
plan as literals, so the per-row work stays inside generated code. ``log`` is a
small DataFrame with the counts a cleaning report needs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.ranks import LOCAL_VALUES, column_percentiles
from tablelens.functions.expressions import (
    BOOL_TOKENS, FLOAT_TYPES, INTEGER_TYPES, TRUE_TOKENS, clean_double, coerce_numeric, is_missing, is_numeric,
    is_string, parse_date_text, require_columns, standardize_text, strip_ws, title_case,
)

FILL_STRATEGIES = ("mean", "median", "mode", "ffill", "bfill", "drop_rows", "drop_cols", "constant")

LOG_SCHEMA = "step string, column_name string, detail string, count bigint"


def _log(df: DataFrame, rows: list[tuple]) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, LOG_SCHEMA)


def _lazy_log(counts: DataFrame, rows: list[tuple[str, str | None, str | None, str]]) -> DataFrame:
    """A log computed only when read: ``counts`` is a one-row aggregation, each log row names one of its columns."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(col).cast("string").alias("column_name"),
                 F.lit(detail).cast("string").alias("detail"), F.col(c).cast("bigint").alias("count"))
        for step, col, detail, c in rows
    ])))


def _scalar_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df`` (broadcast on a constant key)."""
    return df.withColumn("__k", F.lit(1)).join(F.broadcast(one_row.withColumn("__k", F.lit(1))), "__k").drop("__k")


def _lit_double(v):
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


# ---------------------------------------------------------------- missing values

def fill_missing(df: DataFrame, strategy: str = "mean", columns: Sequence[str] | None = None,
                 fill_value=None, drop_threshold: float = 0.5,
                 order_by: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Handle missing values (NULL, or NaN in floating columns) of the target columns.

    Strategies: ``mean`` / ``median`` (numeric targets, result double), ``mode``
    (most frequent value, smallest among ties), ``ffill`` / ``bfill`` (along
    ``order_by``), ``constant`` (``fill_value`` required), ``drop_rows``,
    ``drop_cols`` (share strictly above ``drop_threshold``). Arguments are
    checked before any data is read.
    """
    if strategy not in FILL_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {', '.join(FILL_STRATEGIES)}")
    cols = list(columns) if columns is not None else list(df.columns)
    require_columns(df, cols)
    if strategy == "constant" and fill_value is None:
        raise ValueError("strategy 'constant' needs a fill_value")
    if strategy in ("mean", "median"):
        bad = [c for c in cols if not is_numeric(df, c)]
        if bad:
            raise ValueError(f"strategy {strategy!r} needs numeric columns; not numeric: {', '.join(bad)}")
    if strategy in ("ffill", "bfill"):
        if not order_by:
            raise ValueError(f"strategy {strategy!r} needs order_by columns (row order is not defined otherwise)")
        from tablelens.operators.ordered import fill_along

        return fill_along(df, cols, list(order_by), forward=(strategy == "ffill"))

    missing = {c: is_missing(df, c) for c in cols}
    if strategy == "drop_rows":
        keep = F.lit(True)
        for c in cols:
            keep = keep & ~missing[c]
        out = df.where(keep)
        return out, _lazy_log(df.agg(F.count_if(~keep).alias("d")), [("drop_rows", None, "dropped_rows", "d")])

    if strategy == "drop_cols":
        row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(missing[c]).alias(f"m{i}") for i, c in enumerate(cols)]).first()
        n = row["_n"]
        share = {c: (row[f"m{i}"] / n if n else 0.0) for i, c in enumerate(cols)}
        dropped = [c for c in cols if share[c] > drop_threshold]
        log = [("drop_cols", c, repr(share[c]), int(c in dropped)) for c in cols]
        return df.drop(*dropped), _log(df, log)

    if strategy == "constant":
        out_cols = []
        for f in df.schema.fields:
            if f.name in cols:
                out_cols.append(F.when(missing[f.name], F.lit(fill_value).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
            else:
                out_cols.append(F.col(f.name))
        counts = df.agg(*[F.count_if(missing[c]).alias(f"m{i}") for i, c in enumerate(cols)])
        return df.select(out_cols), _lazy_log(counts, [("constant", c, str(fill_value), f"m{i}") for i, c in enumerate(cols)])

    aggs = []
    medians = column_percentiles(df, {c: clean_double(df, c) for c in cols}, [0.5]) if strategy == "median" else {}
    for i, c in enumerate(cols):
        aggs.append(F.count_if(missing[c]).alias(f"m{i}"))
        if strategy == "mean":
            aggs.append(F.avg(clean_double(df, c)).alias(f"v{i}"))
        elif strategy == "median":
            aggs.append(_lit_double(medians[c][0]).alias(f"v{i}"))
        else:
            src = clean_double(df, c) if isinstance(df.schema[c].dataType, FLOAT_TYPES) else F.col(c)
            aggs.append(F.mode(src, True).alias(f"v{i}"))
    row = df.agg(*aggs).first()
    fills = {c: row[f"v{i}"] for i, c in enumerate(cols)}
    out_cols = []
    for f in df.schema.fields:
        c = f.name
        if c not in cols:
            out_cols.append(F.col(c))
        elif strategy in ("mean", "median"):
            out_cols.append(F.when(missing[c], _lit_double(fills[c])).otherwise(clean_double(df, c)).alias(c))
        else:
            fill = F.lit(None).cast(f.dataType) if fills[c] is None else F.lit(fills[c]).cast(f.dataType)
            out_cols.append(F.when(missing[c], fill).otherwise(F.col(c)).alias(c))
    log = [(strategy, c, None if fills[c] is None else str(fills[c]), row[f"m{i}"]) for i, c in enumerate(cols)]
    return df.select(out_cols), _log(df, log)


def missing_summary(df: DataFrame) -> DataFrame:
    """Columns that still have missing values: count and share of rows (2 decimals)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"),
                 F.round(F.col(f"m{i}") * 100.0 / F.col("_n"), 2).alias("missing_pct"))
        for i, c in enumerate(cols)
    ])))
    return long.where(F.col("missing_count") > 0)


# ---------------------------------------------------------------- duplicates

def _row_key(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Grouping keys for row equality: NaN equals NaN and NULL equals NULL in Spark's grouping."""
    return [F.to_json(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, T.MapType) else F.col(c) for c in cols]


def dedupe(df: DataFrame, subset: Sequence[str] | None = None, keep="first",
           order_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Remove duplicate rows by ``subset`` (all columns by default).

    ``keep='first'`` / ``'last'`` keeps the row with the smallest / largest
    ``order_by`` value per key through ``min_by`` / ``max_by`` aggregation
    (partial aggregation collapses hot keys before the shuffle); when the
    subset is every column the copies are identical and no order is needed.
    ``keep=False`` drops every row whose key occurs more than once.
    """
    cols = list(df.columns)
    subset = list(subset) if subset else [c for c in cols if c != order_by]
    require_columns(df, subset)
    full = set(subset) >= {c for c in cols if c != order_by}
    if keep is False:
        rest = [c for c in cols if c not in subset]
        packed = F.struct(*[F.col(c) for c in rest]) if rest else F.lit(None)
        g = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("_c"), F.first(packed).alias("_r"))
        out = g.where(F.col("_c") == 1).select(*subset, *([F.col(f"_r.{c}").alias(c) for c in rest])).select(*cols)
    elif keep in ("first", "last"):
        if full:
            out = df.dropDuplicates(subset)
        else:
            if order_by is None:
                raise ValueError("keep='first'/'last' on a column subset needs order_by")
            rest = [c for c in cols if c not in subset]
            pick = F.min_by if keep == "first" else F.max_by
            g = df.groupBy(*subset).agg(pick(F.struct(*[F.col(c) for c in rest]), F.col(order_by)).alias("_r"))
            out = g.select(*subset, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)
    else:
        raise ValueError("keep must be 'first', 'last' or False")
    counts = _scalar_join(df.agg(F.count(F.lit(1)).alias("o")), out.agg(F.count(F.lit(1)).alias("r")))
    counts = counts.select("o", "r", (F.col("o") - F.col("r")).alias("d"))
    log = _lazy_log(counts, [("dedupe", None, "original_rows", "o"), ("dedupe", None, "removed_rows", "d"),
                             ("dedupe", None, "remaining_rows", "r")])
    return out, log


def duplicate_report(df: DataFrame, subset: Sequence[str] | None = None, keep="first",
                     sample_rows: int = 20) -> tuple[DataFrame, DataFrame]:
    """Count duplicates without removing them; also a sample of at most ``sample_rows`` duplicated rows.

    Returns ``(report, sample)``. With ``keep='first'``/``'last'`` every row
    after the first of its group counts as a duplicate; with ``keep=False``
    every row of a repeated group does.
    """
    subset = list(subset) if subset else list(df.columns)
    require_columns(df, subset)
    groups = df.select(_row_key(df, subset)).groupBy(*subset).agg(F.count(F.lit(1)).alias("_c"))
    dup_rows = (F.sum(F.when(F.col("_c") > 1, F.col("_c") - 1).otherwise(0)) if keep in ("first", "last")
                else F.sum(F.when(F.col("_c") > 1, F.col("_c")).otherwise(0)))
    rep = groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("original_rows"),
                     F.coalesce(dup_rows, F.lit(0)).cast("bigint").alias("duplicate_rows"),
                     F.count_if(F.col("_c") > 1).alias("groups"))
    report = rep.select(
        "original_rows", "duplicate_rows", F.col("original_rows").alias("rows_after"),
        F.lit(0).cast("bigint").alias("rows_removed"),
        F.when(F.col("original_rows") == 0, F.lit(0.0)).otherwise(
            F.round(F.col("duplicate_rows") * 100.0 / F.col("original_rows"), 2)).alias("duplicate_pct"),
        "groups",
    )
    repeated = groups.where(F.col("_c") > 1).select(*subset)
    sample = df.join(repeated, [df[c].eqNullSafe(repeated[c]) for c in subset], "left_semi").limit(sample_rows)
    return report, sample


# ---------------------------------------------------------------- outliers

def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5,
               values: dict[str, Column] | None = None) -> dict[str, tuple[float | None, float | None]]:
    """``{column: (lower, upper)}`` from exact quartiles of the non-null values (one aggregation)."""
    values = values or {}
    qs = column_percentiles(df, {c: (values[c] if c in values else clean_double(df, c)) for c in cols}, [0.25, 0.75])
    out = {}
    for c in cols:
        q = qs[c]
        if q[0] is None:
            out[c] = (None, None)
        else:
            iqr = q[1] - q[0]
            out[c] = (q[0] - k * iqr, q[1] + k * iqr)
    return out


def zscore_bounds(df: DataFrame, cols: Sequence[str], t: float = 3.0,
                  population: bool = False) -> dict[str, tuple[float | None, float | None, float | None, float | None]]:
    """``{column: (lower, upper, mean, std)}`` with mean -/+ t*std; std sample (default) or population."""
    sd = F.stddev_pop if population else F.stddev_samp
    row = df.agg(*[F.avg(clean_double(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[sd(clean_double(df, c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if m is None or s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
            out[c] = (None, None, m, s)
        else:
            out[c] = (m - t * s, m + t * s, m, s)
    return out


def _outside(v: Column, lo, hi) -> Column:
    if lo is None:
        return F.lit(False)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def detect_outliers(df: DataFrame, columns: Sequence[str], method: str = "iqr", action: str = "flag",
                    k: float = 1.5, z: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Flag (``{col}_outlier`` 0/1), cap (clip to the bounds, result double) or remove outliers.

    ``iqr``: fences q1 - k*iqr, q3 + k*iqr. ``zscore``: mean -/+ z * sample std;
    a column with zero or undefined std is left alone. NULL is never an outlier.
    """
    cols = list(columns)
    require_columns(df, cols)
    if method == "iqr":
        bounds = {c: b for c, b in iqr_fences(df, cols, k).items()}
    elif method == "zscore":
        bounds = {c: b[:2] for c, b in zscore_bounds(df, cols, z).items()}
    else:
        raise ValueError("method must be 'iqr' or 'zscore' (isolation forest: tablelens.operators.ml)")
    masks = {c: _outside(clean_double(df, c), *bounds[c]) for c in cols}
    any_out = F.lit(False)
    for c in cols:
        any_out = any_out | masks[c]
    counts = df.agg(*[F.count_if(masks[c]).alias(f"o{i}") for i, c in enumerate(cols)], F.count_if(any_out).alias("rows"))
    log_rows = [(f"{method}_{action}", c, f"[{bounds[c][0]}, {bounds[c][1]}]", f"o{i}") for i, c in enumerate(cols)]
    if action == "flag":
        out = df.select("*", *[masks[c].cast("int").alias(f"{c}_outlier") for c in cols])
    elif action == "cap":
        sel = []
        for f in df.schema.fields:
            c = f.name
            if c in cols and bounds[c][0] is not None:
                v = clean_double(df, c)
                sel.append(F.when(v < bounds[c][0], F.lit(bounds[c][0])).when(v > bounds[c][1], F.lit(bounds[c][1]))
                           .otherwise(v).alias(c))
            elif c in cols:
                sel.append(clean_double(df, c).alias(c))
            else:
                sel.append(F.col(c))
        out = df.select(sel)
    elif action == "remove":
        out = df.where(~any_out)
    else:
        raise ValueError("action must be 'flag', 'cap' or 'remove'")
    log_rows.append((f"{method}_{action}", None, "outlier_rows", "rows"))
    return out, _lazy_log(counts, log_rows)


def outlier_log(df: DataFrame, columns: Sequence[str], k: float = 1.5, max_null_share: float = 0.5) -> DataFrame:
    """IQR outlier counts per requested column; text columns are coerced to numbers first and skipped
    when more than ``max_null_share`` of them is NULL afterwards."""
    cols = list(columns)
    require_columns(df, cols)
    vals = {c: (coerce_numeric(F.col(c)) if is_string(df, c) else clean_double(df, c)) for c in cols}
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(vals[c]).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    n = row["_n"]
    checked = [c for i, c in enumerate(cols) if n and (n - row[f"n{i}"]) / n <= max_null_share]
    fences = iqr_fences(df, checked, k, values=vals) if checked else {}
    masks = {c: _outside(vals[c], *fences[c]) for c in checked}
    any_out = F.lit(False)
    for c in checked:
        any_out = any_out | masks[c]
    counts = df.agg(F.count_if(any_out).alias("_rows"), *[F.count_if(masks[c]).alias(f"o{i}") for i, c in enumerate(checked)]).first()
    data = []
    for c in cols:
        if c in checked:
            data.append((c, "checked", counts[f"o{checked.index(c)}"], counts["_rows"]))
        else:
            data.append((c, "skipped", None, counts["_rows"]))
    return df.sparkSession.createDataFrame(data, "column_name string, status string, outlier_count bigint, outlier_rows bigint")


# ---------------------------------------------------------------- types

def coerce_money(df: DataFrame, column: str, out: str, max_null_share: float = 0.5) -> DataFrame:
    """Add ``out`` = money / percentage text of ``column`` as double; fails when more than half is NULL."""
    require_columns(df, [column])
    res = df.withColumn(out, coerce_numeric(F.col(column)))
    row = res.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(out).isNull()).alias("m")).first()
    if row["n"] and row["m"] / row["n"] > max_null_share:
        raise ValueError(f"column {column!r} could not be converted to numbers: {row['m']} of {row['n']} values are null")
    return res


# Column-name fragments that suggest a date or time column.
DATE_NAME_HINTS = r"(?i)(date|time|dt|year|month|day|timestamp|created|updated|born|expir|modif|start|end|open|close)"


def auto_fix_dtypes(df: DataFrame, order_by: str, category_threshold: float = 0.10,
                    date_probe: int = 200, date_share: float = 0.8) -> DataFrame:
    """Decide for every text column: ``numeric``, ``datetime``, ``category`` or ``unchanged``.

    One aggregation counts, for all text columns at once, the NULLs after
    numeric coercion and after date parsing and the distinct values; date
    probes of the first values in ``order_by`` order are bounded top-k jobs.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != order_by]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [F.count_if(v.isNull()).alias(f"b{i}"), F.count_if(coerce_numeric(v).isNull()).alias(f"num{i}"),
                 F.count_if(parse_date_text(v).isNull()).alias(f"dt{i}"), F.count_distinct(v).alias(f"u{i}")]
    row = df.agg(*aggs).first()
    n = row["_n"]
    limit = max(1, int(n * 0.10))
    data = []
    for i, c in enumerate(cols):
        before = row[f"b{i}"]
        if row[f"num{i}"] - before <= limit and row[f"num{i}"] < n:
            data.append((c, "numeric"))
            continue
        date_new = row[f"dt{i}"] - before
        if re.search(DATE_NAME_HINTS, c):
            if date_new <= limit:
                data.append((c, "datetime"))
                continue
        else:
            probe = (df.where(F.col(c).isNotNull()).orderBy(order_by).limit(date_probe)
                     .agg(F.avg(parse_date_text(F.col(c)).isNotNull().cast("double")).alias("r")).first()["r"])
            if probe is not None and probe >= date_share and date_new <= limit:
                data.append((c, "datetime"))
                continue
        if row[f"u{i}"] / max(n, 1) <= category_threshold:
            data.append((c, "category"))
        else:
            data.append((c, "unchanged"))
    return df.sparkSession.createDataFrame(data, "column_name string, new_type string")


def apply_types(df: DataFrame, decisions: dict[str, str], date_format: str | None = None) -> DataFrame:
    """Apply type decisions ``{column: numeric | datetime | category | boolean | unchanged}``: text to
    double by the money rule, to timestamps by the date forms, to booleans by yes/no tokens; categories
    stay text and are tagged in the column metadata."""
    out = []
    for f in df.schema.fields:
        kind = decisions.get(f.name, "unchanged")
        c = F.col(f.name)
        if kind == "numeric":
            out.append(coerce_numeric(c).alias(f.name))
        elif kind == "datetime":
            out.append(parse_date_text(c, date_format).alias(f.name))
        elif kind == "boolean":
            out.append(F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(strip_ws(c)).isin(*TRUE_TOKENS)).alias(f.name))
        elif kind == "category":
            out.append(c.alias(f.name, metadata={"semantic": "category"}))
        else:
            out.append(c)
    return df.select(out)


def repair_types(df: DataFrame, numbers: Sequence[str] = (), dates: Sequence[str] = (), category_share: float = 0.10) -> tuple[DataFrame, DataFrame]:
    """Give every column its fitting type; returns ``(retyped, report)``.

    Text in ``numbers`` and ``dates`` is parsed. Any other text column with at most ``category_share`` distinct texts per row
    is tagged as a category in its column metadata, which written tables keep. Integers take the smallest type that holds
    them, floating columns become float where that changes no value by more than 1e-8 + 1e-5 of it. The report has one row
    per column: types before and after, and values lost to parsing.
    """
    require_columns(df, [*numbers, *dates])
    parsed = apply_types(df, dict.fromkeys(numbers, "numeric") | dict.fromkeys(dates, "datetime"))
    aggs = [F.count("*").alias("rows")]
    for i, f in enumerate(parsed.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, INTEGER_TYPES):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        elif isinstance(f.dataType, FLOAT_TYPES):
            x, narrow = c.cast("double"), c.cast("float").cast("double")
            endless = F.lit(float("inf"))
            far = (F.abs(narrow) == endless) | (F.abs(x - narrow) > 1e-8 + 1e-5 * F.abs(narrow))
            aggs.append(F.count_if(~F.isnan(x) & (F.abs(x) < endless) & far).alias(f"far{i}"))
    seen = parsed.agg(*aggs).first()
    texts = [f.name for f in parsed.schema.fields if isinstance(f.dataType, T.StringType)]
    prints = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("name"), F.xxhash64(c).alias("a"), F.xxhash64(F.lit(1), c).alias("b"))) for c in texts])
    distinct = dict(parsed.select(F.explode(prints).alias("t")).where("t IS NOT NULL").distinct().groupBy("t.name").count().collect()) if texts else {}
    before = df.agg(*[F.count(c).alias(c) for c in [*numbers, *dates]]).first().asDict() if numbers or dates else {}
    columns, report = [], []
    for i, f in enumerate(parsed.schema.fields):
        kind = new = parsed.schema[f.name].dataType.simpleString()
        if f.name in texts and distinct.get(f.name, 0) <= category_share * seen["rows"]:
            new = "category"
        elif isinstance(f.dataType, INTEGER_TYPES):
            low, high = seen[f"lo{i}"] or 0, seen[f"hi{i}"] or 0
            new = next((t for t, a, b in _INT_RANGES if a <= low and high <= b), "bigint")
        elif isinstance(f.dataType, FLOAT_TYPES):
            new = "double" if seen[f"far{i}"] else "float"
        c = F.col(f.name)
        columns.append(c.alias(f.name, metadata={"semantic": "category"}) if new == "category" else c if new == kind else c.cast(new).alias(f.name))
        names = [t.replace("timestamp_ntz", "timestamp") for t in (df.schema[f.name].dataType.simpleString(), new)]
        report.append((f.name, *names, before.get(f.name, seen[f"n{i}"]) - seen[f"n{i}"]))
    return parsed.select(columns), df.sparkSession.createDataFrame(report, "column_name string, type_before string, type_after string, new_nulls bigint")


_INT_RANGES = (("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2147483648, 2147483647))


def downcast_numerics(df: DataFrame) -> DataFrame:
    """Smallest integer type holding each integer column's range; float when every value of a floating
    column survives float32 within 1e-8 + 1e-5*|float32(x)| (NULL and NaN as 0)."""
    aggs, kinds = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, INTEGER_TYPES):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            kinds.append((i, f.name, "int"))
        elif isinstance(f.dataType, FLOAT_TYPES):
            x = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c.cast("double"))
            x32 = x.cast("float").cast("double")
            bad = F.when(F.isnan(x32) | F.isnan(x), F.lit(True)).when(x == x32, F.lit(False)).otherwise(
                F.abs(x - x32) > F.lit(1e-8) + F.lit(1e-5) * F.abs(x32))
            aggs.append(F.count_if(bad).alias(f"bad{i}"))
            kinds.append((i, f.name, "float"))
    row = df.agg(*aggs).first() if aggs else None
    data = []
    for i, name, kind in kinds:
        if kind == "int":
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            new = "bigint"
            if lo is not None:
                for t, a, b in _INT_RANGES:
                    if a <= lo and hi <= b:
                        new = t
                        break
            data.append((name, new))
        else:
            data.append((name, "float" if row[f"bad{i}"] == 0 else "double"))
    return df.sparkSession.createDataFrame(data, "column_name string, new_type string")


def repair_booleans(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Turn text columns made only of yes/no style tokens into booleans; returns the converted names."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    tok = {c: F.lower(strip_ws(F.col(c))) for c in cols}
    row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                 *[F.count_if(F.col(c).isNotNull() & ~tok[c].isin(*BOOL_TOKENS)).alias(f"x{i}") for i, c in enumerate(cols)]).first()
    conv = [c for i, c in enumerate(cols) if row[f"n{i}"] > 0 and row[f"x{i}"] == 0]
    out = df.select([
        F.when(F.col(f.name).isNull(), F.lit(None).cast("boolean")).otherwise(tok[f.name].isin(*TRUE_TOKENS)).alias(f.name)
        if f.name in conv else F.col(f.name)
        for f in df.schema.fields
    ])
    return out, conv


# ---------------------------------------------------------------- text

def standardize_text_columns(df: DataFrame, columns: Sequence[str], title: bool = False) -> tuple[DataFrame, DataFrame]:
    """Free text: lower case, trimmed, white-space runs collapsed (``title=False``); categories: trimmed
    title case capitalising after every non-letter (``title=True``). Logs cells changed per column."""
    cols = list(columns)
    require_columns(df, cols)
    fn = title_case if title else standardize_text
    new = {c: fn(F.col(c)) for c in cols}
    counts = df.agg(*[F.count_if(F.col(c).isNotNull() & (new[c] != F.col(c))).alias(f"c{i}") for i, c in enumerate(cols)])
    out = df.select([new[f.name].alias(f.name) if f.name in cols else F.col(f.name) for f in df.schema.fields])
    step = "title_case" if title else "standardize_text"
    return out, _lazy_log(counts, [(step, c, "cells_changed", f"c{i}") for i, c in enumerate(cols)])


# ---------------------------------------------------------------- numeric transforms

def scale(df: DataFrame, columns: Sequence[str], method: str = "standard") -> DataFrame:
    """Fill NULL with the mean, then standardise by the population std (``standard``) or rescale to
    0..1 (``minmax``); a constant column becomes 0. Outputs are doubles."""
    cols = list(columns)
    require_columns(df, cols)
    row = df.agg(*[F.avg(clean_double(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = {c: row[f"m{i}"] for i, c in enumerate(cols)}
    filled = {c: F.coalesce(clean_double(df, c), _lit_double(means[c])) for c in cols}
    if method == "standard":
        r2 = df.agg(*[F.stddev_pop(filled[c]).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        exprs = {}
        for i, c in enumerate(cols):
            s = r2[f"s{i}"]
            exprs[c] = F.lit(0.0) if not s else (filled[c] - F.lit(means[c])) / F.lit(s)
    elif method == "minmax":
        r2 = df.agg(*[F.min(filled[c]).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(filled[c]).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
        exprs = {}
        for i, c in enumerate(cols):
            lo, hi = r2[f"lo{i}"], r2[f"hi{i}"]
            exprs[c] = F.lit(0.0) if lo is None or hi == lo else (filled[c] - F.lit(lo)) / F.lit(hi - lo)
    else:
        raise ValueError("method must be 'standard' or 'minmax'")
    return df.select([exprs[f.name].cast("double").alias(f.name) if f.name in cols else F.col(f.name)
                      for f in df.schema.fields])


def log_transform(df: DataFrame, columns: Sequence[str], shift: float = 1.0) -> DataFrame:
    """Add ``{col}_log`` = ln(max(x, 0) + shift); NULL stays NULL."""
    require_columns(df, columns)
    return df.select("*", *[
        F.when(clean_double(df, c).isNotNull(), F.ln(F.greatest(clean_double(df, c), F.lit(0.0)) + F.lit(shift))).alias(f"{c}_log")
        for c in columns
    ])


def _category_text(df: DataFrame, c: str) -> Column:
    """Category value as text with NULL as the text 'nan'."""
    return F.coalesce(F.col(c).cast("string"), F.lit("nan"))


def one_hot(df: DataFrame, column: str, max_values: int = 1000, drop_first: bool = True) -> DataFrame:
    """Replace ``column`` by 0/1 double indicators ``{column}_{value}`` over its sorted distinct texts.

    The output schema depends on the data, so the distinct values are computed
    first (an error above ``max_values``).
    """
    require_columns(df, [column])
    txt = _category_text(df, column)
    values = [r[0] for r in df.select(txt.alias("v")).distinct().orderBy("v").limit(max_values + 1).collect()]
    if len(values) > max_values:
        raise ValueError(f"column {column!r} has more than {max_values} distinct values")
    values = sorted(values, key=lambda s: s.encode("utf-8"))
    keep = values[1:] if drop_first else values
    rest = [F.col(c) for c in df.columns if c != column]
    return df.select(*rest, *[(txt == F.lit(v)).cast("double").alias(f"{column}_{v}") for v in keep])


def label_encode(df: DataFrame, column: str, out: str | None = None, max_values: int = 1_000_000) -> DataFrame:
    """Replace category text (NULL as 'nan') by its 0-based rank among the sorted distinct texts.

    Distinct texts are ranked by one window over the distinct values only (checked to be at most
    ``max_values``, so the single sorted partition stays bounded) and joined back; up to
    ``LOCAL_VALUES`` codes are broadcast, so that rows with a frequent text stay spread over all tasks.
    """
    require_columns(df, [column])
    out = out or column
    txt = _category_text(df, column)
    found = df.select(txt.alias("__t")).distinct().limit(max_values + 1).count()
    if found > max_values:
        raise ValueError(f"column {column!r} has more than {max_values} distinct values to encode")
    from pyspark.sql import Window

    codes = df.select(txt.alias("__t")).distinct().select(
        "__t", (F.dense_rank().over(Window.orderBy(F.col("__t").cast("binary"))) - 1).cast("int").alias("__code"))
    joined = df.withColumn("__t", txt).join(F.broadcast(codes) if found <= LOCAL_VALUES else codes, "__t")
    cols = [F.col("__code").alias(out) if c == column else F.col(c) for c in df.columns]
    if out != column:
        cols = [F.col(c) for c in df.columns] + [F.col("__code").alias(out)]
    return joined.select(cols)
