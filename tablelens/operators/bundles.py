"""Whole profiles and explorations of a table as one narrow table: a row per figure, ready to store, compare and chart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.expressions import clean_double
from tablelens.functions.ranks import quantiles_wide, to_long
from tablelens.functions.stats import column_moments
from tablelens.operators import explore as E
from tablelens.operators import profile as P


def figures(table: DataFrame, section: str, measures: dict[str, Column | str], name: Column | str = "column_name", other: Column | str = "") -> DataFrame:
    """The chosen columns of a table as rows ``(section, column_name, other, measure, value)``; yes is 1, no is 0."""
    name, other = F.col(name) if isinstance(name, str) else name, F.lit(other) if isinstance(other, str) else other
    return table.select(F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), name.alias("column_name"), other.alias("other"), F.lit(measure).alias("measure"),
                 (F.col(value) if isinstance(value, str) else value).cast("double").alias("value")) for measure, value in measures.items()])))


def same(*names: str) -> dict[str, Column | str]:
    return {name: name for name in names}


def flags(columns: Sequence[str], measure: str, found: DataFrame) -> DataFrame:
    """Every column with 1 or 0 for whether it is among the columns found."""
    names = found.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    marked = names.join(found.select("column_name", F.lit(1).alias(measure)).distinct(), "column_name", "left").na.fill(0, [measure])
    return marked


def profile_figures(df: DataFrame, now: dt.datetime) -> DataFrame:
    """The data-quality profile: size and repeats, missing values, a profile per column by type, flags and possible keys."""
    texts = [name for name, kind in df.dtypes if kind == "string"]
    repeated = P.duplicate_columns(df).agg(F.count("*").alias("duplicate_columns"))
    quality = P.quality_flags(df)
    parts = [
        figures(P.profile_overview(df), "dataset_overview", same("row_count", "column_count", "duplicate_rows"), F.lit("*")),
        figures(repeated, "dataset_overview", same("duplicate_columns"), F.lit("*")),
        figures(P.profile_completeness(df), "completeness_analysis", same("null_count", "null_pct")),
        figures(P.profile_numeric(df), "univariate_profiles", same(
            "count_non_null", "min", "max", "skewness", "zero_ratio", "negative_ratio", "outlier_count", "inf_count")),
        figures(P.profile_categorical(df), "univariate_profiles", same("count_non_null", "unique_count", "boolean_candidate")),
        figures(P.profile_datetime(df, now), "univariate_profiles", same("count_non_null", "future_dated_count", "epoch_zero_count")),
        figures(flags(df.columns, "constant_column", quality.where("flag = 'constant_column'")), "data_quality_flags", same("constant_column")),
        figures(flags(texts, "whitespace_values", quality.where("flag = 'whitespace_values'")), "data_quality_flags", same("whitespace_values")),
        figures(flags(df.columns, "candidate_primary_key", P.candidate_keys(df, "table")), "key_analysis", same("candidate_primary_key")),
    ]
    return reduce(DataFrame.union, parts).drop("other")


def exploration_figures(df: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """The exploratory analysis: moments, outliers, categories, correlations, collinearity and means by category, unrounded."""
    values, moments = to_long(df, numbers), column_moments(df, numbers)
    quartiles = quantiles_wide(values, ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    every = df.sparkSession.createDataFrame([(c,) for c in numbers], "column_name string")
    moments = every.join(moments, "column_name", "left").join(quartiles, "column_name", "left")
    gap = 1.5 * (F.col("q3") - F.col("q1"))
    outliers = every.join(values.join(quartiles, "column_name").groupBy("column_name").agg(
        F.count_if(F.col("value") < F.col("q1") - gap).alias("low_count"), F.count_if(F.col("value") > F.col("q3") + gap).alias("high_count")), "column_name", "left")
    shares = E.value_counts(df, categories).groupBy("column_name").agg(
        F.count("*").alias("n_unique"), F.sum("count").alias("n"), F.sum(F.col("count") * F.ln("count")).alias("s"))
    shares = shares.withColumn("entropy", F.ln("n") - F.col("s") / F.col("n"))
    n, _, covariance = E.covariance_matrix(df, numbers)
    inflation = []
    for i, c in enumerate(numbers):
        rest = E.r_squared_from_cov(covariance, i, [j for j in range(len(numbers)) if j != i]) if n > len(numbers) and covariance[i, i] > 0 else 1.0
        inflation.append((c, 1 / (1 - rest) if rest < 1 - 1e-15 else None))
    groups = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("group")) for c in categories])
    by_group = df.select(F.inline(groups), *[clean_double(df, c).alias(f"x{i}") for i, c in enumerate(numbers)]).where("group IS NOT NULL").groupBy("category", "group").agg(
        *[a for i in range(len(numbers)) for a in (F.avg(f"x{i}").alias(f"mean{i}"), F.count(f"x{i}").alias(f"count{i}"))])
    member = F.concat_ws("=", "category", "group")
    parts = [
        figures(moments, "numeric_analysis", {"count": "n", "skewness": "skew_pop", "kurtosis": "kurt_pop", **same("mean", "std", "min", "median", "max")}),
        figures(moments, "distributions", {"skewed": F.coalesce(F.abs("skew_pop") > 1, F.lit(False))}),
        figures(outliers.na.fill(0), "outliers", same("low_count", "high_count")),
        figures(shares, "categorical_analysis", same("n_unique", "entropy")),
        figures(E.pairwise_correlations(df, numbers).where("i < j"), "correlations", {"pearson": "r"}, "col_a", F.col("col_b")),
        figures(df.sparkSession.createDataFrame(inflation, "column_name string, vif double"), "multivariate", same("vif")),
        *[figures(by_group, "feature_relationships", {"mean": f"mean{i}", "count": f"count{i}"}, F.lit(c), member) for i, c in enumerate(numbers)],
    ]
    return reduce(DataFrame.union, parts)
