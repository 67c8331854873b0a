"""The bundled profile and exploration tables against pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tablelens.jobs import analysis, profiling
from tablelens.operators.bundles import exploration_figures


def keyed(rows) -> dict[tuple, float | None]:
    found = {tuple(r)[:-1]: r["value"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_profile_of_loans(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = pd.read_parquet(os.path.join(data, "loan_book.parquet"))
    got = keyed(profiling.loan_profile(spark, data).collect())
    assert got["dataset_overview", "*", "row_count"] == len(raw) and got["dataset_overview", "*", "column_count"] == raw.shape[1]
    assert got["dataset_overview", "*", "duplicate_rows"] == raw.duplicated().sum()
    for c in raw:
        assert got["completeness_analysis", c, "null_count"] == raw[c].isna().sum()
        assert got["completeness_analysis", c, "null_pct"] == pytest.approx(100 * raw[c].isna().mean(), abs=6e-5)
        assert got["data_quality_flags", c, "constant_column"] == (raw[c].nunique() <= 1)
        assert got["key_analysis", c, "candidate_primary_key"] == (raw[c].nunique() == len(raw))
        if raw[c].dtype == object and not isinstance(raw[c].dropna().iloc[0], bool):
            assert got["univariate_profiles", c, "unique_count"] == raw[c].nunique()
            assert got["data_quality_flags", c, "whitespace_values"] == (raw[c].dropna().str.strip() == "").any()
    for c in ("age", "income", "credit_score", "debt_ratio"):
        x = raw[c].astype(float)
        x = x[np.isfinite(x)]
        low, high = x.quantile([0.25, 0.75])
        assert got["univariate_profiles", c, "outlier_count"] == ((x < low - 1.5 * (high - low)) | (x > high + 1.5 * (high - low))).sum()
        assert got["univariate_profiles", c, "skewness"] == pytest.approx(x.skew(), rel=1e-5, abs=1e-5)
    assert ("univariate_profiles", "is_fraud", "count_non_null") not in got


def test_exploration_of_purchases(spark, sf_mid):
    log = pd.read_parquet(os.path.join(sf_mid, "purchase_log.parquet"))
    got = keyed(analysis.purchase_exploration(spark, sf_mid).collect())
    numbers = ["age", "income", "quantity", "unit_price", "purchase_amount"]
    complete = log[numbers].astype(float).dropna()
    inflation = np.diag(np.linalg.inv(complete.corr()))
    for i, c in enumerate(numbers):
        x = log[c].astype(float).dropna()
        low, middle, high = x.quantile([0.25, 0.5, 0.75])
        spread = (x - x.mean()) / x.std(ddof=0)
        want = {"count": len(x), "mean": x.mean(), "std": x.std(), "min": x.min(), "median": middle, "max": x.max(), "skewness": (spread**3).mean(), "kurtosis": (spread**4).mean() - 3}
        assert {m: got["numeric_analysis", c, "", m] for m in want} == pytest.approx(want)
        assert got["distributions", c, "", "skewed"] == (abs(want["skewness"]) > 1)
        assert got["outliers", c, "", "low_count"] == (x < low - 1.5 * (high - low)).sum()
        assert got["outliers", c, "", "high_count"] == (x > high + 1.5 * (high - low)).sum()
        assert got["multivariate", c, "", "vif"] == pytest.approx(inflation[i])
        for other in numbers[i + 1 :]:
            assert got["correlations", c, other, "pearson"] == pytest.approx(log[c].astype(float).corr(log[other].astype(float)))
        for region, part in log.groupby("region"):
            assert got["feature_relationships", c, f"region={region}", "mean"] == pytest.approx(part[c].mean())
            assert got["feature_relationships", c, f"region={region}", "count"] == part[c].count()
    share = log["channel"].value_counts(normalize=True)
    assert got["categorical_analysis", "channel", "", "entropy"] == pytest.approx(-(share * np.log(share)).sum())
    assert got["categorical_analysis", "region", "", "n_unique"] == log["region"].nunique()


def test_undefined_figures_are_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, None, "a"), (2.0, 5.0, None, None)], "x double, flat double, none double, t string")
    got = keyed(exploration_figures(df, ["x", "flat", "none"], ["t"]).collect())
    assert got["numeric_analysis", "flat", "", "skewness"] is None and got["multivariate", "x", "", "vif"] is None
    assert got["correlations", "x", "flat", "pearson"] is None and got["numeric_analysis", "none", "", "mean"] is None
    assert got["feature_relationships", "none", "t=a", "mean"] is None and got["feature_relationships", "none", "t=a", "count"] == 0
