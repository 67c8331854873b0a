"""Profiling jobs over the uploaded tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tablelens.jobs.sqltext import (
    BRANCH_COLUMNS, DECIMAL_FULL, LOAN_COLUMNS, LOAN_NUMERIC_COLUMNS, LOAN_TEXT_COLUMNS, NUMERIC_LIKE_FULL, finite, missing, nn, strip,
    union_all,
)
from tablelens.operators import profile as P
from tablelens.operators.bundles import profile_figures
from tablelens.session import table_path
from tablelens.sources.readers import read_parquet_ordered, read_table


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one uploaded table (float NaN as NULL)."""
    return read_table(spark, table_path(data_dir, table))


def roster_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, exact duplicate rows and awkward column names of the customer roster."""
    return P.profile_overview(load(spark, data_dir, "customer_roster"))


def loan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the loan book."""
    return P.profile_completeness(spark.read.parquet(table_path(data_dir, "loan_book")))


def roster_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """numeric / datetime / categorical for each roster column, text judged on its first values in file order."""
    df = read_parquet_ordered(spark, table_path(data_dir, "customer_roster"))
    return P.infer_semantic_types(df, order_by="_pos")


def loan_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric signals (range, skew, zeros, negatives, IQR outliers, infinities) of the loan book."""
    return P.profile_numeric(spark.read.parquet(table_path(data_dir, "loan_book")))


def loan_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-column signals of the loan book."""
    return P.profile_categorical(load(spark, data_dir, "loan_book"))


# Reference time for future-dated checks, fixed so results repeat.
PROFILE_NOW = _dt.datetime(2025, 1, 1)


def loan_datetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, future-dated and epoch-zero timestamps of the loan book."""
    return P.profile_datetime(load(spark, data_dir, "loan_book"), PROFILE_NOW)


def loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data-quality profile of the loan book, a row per figure."""
    return profile_figures(load(spark, data_dir, "loan_book"), PROFILE_NOW)


def loan_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning flags raised on the loan book."""
    return P.quality_flags(spark.read.parquet(table_path(data_dir, "loan_book")))


def candidate_keys_loans_and_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate key columns of the loan book and of the branch dimension."""
    loans = P.candidate_keys(spark.read.parquet(table_path(data_dir, "loan_book")), "loan_book")
    branches = P.candidate_keys(spark.read.parquet(table_path(data_dir, "branches")), "branches")
    return loans.unionByName(branches)


def loan_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and feature type of each loan-book column."""
    return P.dataset_summary(load(spark, data_dir, "loan_book"))


def loan_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of the loan book's text columns."""
    return P.cardinality_summary(load(spark, data_dir, "loan_book"))


def loan_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of the loan book's text columns."""
    return P.approx_distinct_counts(load(spark, data_dir, "loan_book"))


# Percentiles reported for large-table summaries.
SUMMARY_PROBS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def purchase_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of purchase amount, unit price and income."""
    return P.approx_quantiles(load(spark, data_dir, "purchase_log"), ["purchase_amount", "unit_price", "income"],
                              SUMMARY_PROBS)


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

ROSTER_OVERVIEW_SQL = """
WITH g AS (SELECT COLUMNS(*), count(*) AS _c FROM customer_roster GROUP BY ALL)
SELECT sum(_c)::BIGINT AS row_count, 10::INT AS column_count, (sum(_c) - count(*))::BIGINT AS duplicate_rows,
       round(100.0 * (sum(_c) - count(*)) / sum(_c), 4) AS duplicate_rows_pct, []::VARCHAR[] AS name_issue_columns
FROM g
"""

_ALL_MISSING = " AND ".join(missing(c, f) for c, f in LOAN_COLUMNS)

LOAN_COMPLETENESS_SQL = union_all([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing(c, f)}) AS null_count, "
    f"round(100.0 * count(*) FILTER (WHERE {missing(c, f)}) / count(*), 4) AS null_pct, "
    f"round(100.0 * count(*) FILTER (WHERE {missing(c, f)}) / count(*), 4) > 50 AS above_50, "
    f"round(100.0 * count(*) FILTER (WHERE {missing(c, f)}) / count(*), 4) > 80 AS above_80, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {strip(c)} = '') > 0" if c in LOAN_TEXT_COLUMNS else "false")
    + f" AS masked_null, count(*) FILTER (WHERE {_ALL_MISSING}) AS all_null_rows FROM loan_book"
    for c, f in LOAN_COLUMNS
])

LOAN_DATETIME_PROFILE_SQL = union_all([
    f"SELECT '{c}' AS column_name, count({c}) AS count_non_null, "
    f"count(*) FILTER (WHERE {c} > TIMESTAMP '2025-01-01 00:00:00') AS future_dated_count, "
    f"count(*) FILTER (WHERE {c} = TIMESTAMP '1970-01-01 00:00:00') AS epoch_zero_count FROM loan_book"
    for c in ("application_ts", "account_open_date")
])


def _keys_sql(table: str, cols: list[tuple[str, bool]]) -> str:
    return union_all([
        f"SELECT '{table}' AS table_name, '{c}' AS column_name FROM {table} "
        f"HAVING count(*) FILTER (WHERE {missing(c, f)}) = 0 AND count(DISTINCT {c}) = count(*)"
        for c, f in cols
    ])


CANDIDATE_KEYS_SQL = _keys_sql("loan_book", LOAN_COLUMNS) + "\nUNION ALL\n" + _keys_sql("branches", BRANCH_COLUMNS)

LOAN_CARDINALITY_SQL = union_all([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_unique, round(count(DISTINCT {c}) / count(*), 4) AS unique_ratio, "
    f"count(DISTINCT {c}) >= 50 AS high_cardinality, "
    f"(count(DISTINCT {c}) = count(*) OR count(DISTINCT {c}) / count(*) >= 0.95) AS id_like FROM loan_book"
    for c in LOAN_TEXT_COLUMNS
])

LOAN_CATEGORICAL_PROFILE_SQL = union_all([
    f"""SELECT '{c}' AS column_name, count({c}) AS count_non_null, count(DISTINCT {c}) AS unique_count,
  CASE WHEN count({c}) = 0 THEN 0.0 ELSE round(count(DISTINCT {c}) / count({c}), 6) END AS unique_ratio,
  count(DISTINCT {c}) = 2 AS is_binary, count(DISTINCT {c}) <= 1 AS is_constant,
  (CASE WHEN count({c}) = 0 THEN 0.0 ELSE round(count(DISTINCT {c}) / count({c}), 6) END > 0.98 AND count(DISTINCT {c}) > 1)
    AS is_identifier,
  CASE WHEN count({c}) = 0 THEN 0.0 ELSE
    round(count(*) FILTER (WHERE regexp_full_match({strip(c)}, '{NUMERIC_LIKE_FULL}')) / count({c}), 6) END AS numeric_like_ratio,
  (count({c}) > 0 AND count(*) FILTER (WHERE {c} IS NOT NULL AND lower({strip(c)}) NOT IN ('true', 'false', 'yes', 'no', '0', '1')) = 0)
    AS boolean_candidate
FROM loan_book"""
    for c in LOAN_TEXT_COLUMNS
])


def _numeric_profile_part(c: str, f: bool) -> str:
    x = finite(c, f)
    return f"""SELECT '{c}' AS column_name, count({x}) AS count_non_null, min({x}) AS min, max({x}) AS max,
  CASE WHEN count({x}) >= 3 AND min({x}) < max({x}) THEN round(skewness({x}), 6) END AS skewness,
  CASE WHEN count({x}) > 0 THEN round(count(*) FILTER (WHERE {x} = 0) / count({x}), 6) END AS zero_ratio,
  CASE WHEN count({x}) > 0 THEN round(count(*) FILTER (WHERE {x} < 0) / count({x}), 6) END AS negative_ratio,
  count(*) FILTER (WHERE {x} < q[1] - 1.5 * (q[2] - q[1]) OR {x} > q[2] + 1.5 * (q[2] - q[1])) AS outlier_count,
  CASE WHEN count({x}) > 0 THEN round(count(*) FILTER (WHERE {x} < q[1] - 1.5 * (q[2] - q[1]) OR {x} > q[2] + 1.5 * (q[2] - q[1]))
       / count({x}), 6) ELSE 0.0 END AS outlier_ratio,
  count(*) FILTER (WHERE {'isinf(' + c + ')' if f else 'false'}) AS inf_count
FROM loan_book, (SELECT quantile_cont({x}, [0.25, 0.75]) AS q FROM loan_book)"""


LOAN_NUMERIC_PROFILE_SQL = union_all([_numeric_profile_part(c, f) for c, f in LOAN_NUMERIC_COLUMNS])


def _flags_part(c: str, f: bool, text: bool, numeric: bool) -> str:
    parts = []
    if text:
        s = strip(c)
        parts.append(f"SELECT '{c}' AS column_name, 'mixed_types' AS flag FROM loan_book HAVING "
                     f"count(*) FILTER (WHERE regexp_full_match({s}, '{DECIMAL_FULL}')) > 0 AND "
                     f"count(*) FILTER (WHERE {c} IS NOT NULL AND {s} <> '' AND NOT regexp_full_match({s}, '{DECIMAL_FULL}')) > 0")
        parts.append(f"SELECT '{c}' AS column_name, 'whitespace_values' AS flag FROM loan_book HAVING "
                     f"count(*) FILTER (WHERE {c} IS NOT NULL AND {s} = '') > 0")
    v = nn(c) if f else c
    parts.append(f"SELECT '{c}' AS column_name, 'constant_column' AS flag FROM loan_book HAVING count(DISTINCT {v}) <= 1")
    if numeric:
        x = finite(c, f)
        parts.append(f"SELECT '{c}' AS column_name, 'near_constant_numeric' AS flag FROM loan_book HAVING "
                     f"count(DISTINCT {v}) > 1 AND count({x}) > 1 AND stddev_samp({x}) < 1e-9")
    return union_all(parts)


LOAN_QUALITY_FLAGS_SQL = union_all([
    _flags_part(c, f, c in LOAN_TEXT_COLUMNS, c in dict(LOAN_NUMERIC_COLUMNS)) for c, f in LOAN_COLUMNS
])
