"""Spikes, trends, drivers, category trees and seasons against pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tablelens.jobs import analysis, charts
from tablelens.operators import analyze


@pytest.fixture(scope="module")
def log(sf_mid):
    return pd.read_parquet(os.path.join(sf_mid, "purchase_log.parquet"))


def test_overall_spikes(spark, sf_mid, log):
    got = analysis.purchase_overall_spikes(spark, sf_mid).toPandas()
    z = (log["purchase_amount"] - log["purchase_amount"].mean()) / log["purchase_amount"].std()
    want = log[z.abs() > 2.5]
    assert sorted(got["purchase_id"]) == sorted(want["purchase_id"]) and got["value"].sum() == pytest.approx(want["purchase_amount"].sum())
    assert (got["severity"] == "extreme").sum() == (z.abs() > 3.75).sum() and (got["direction"] == "spike_down").sum() == (z < -2.5).sum()


def test_quarter_and_year_trends(spark, sf_mid, log):
    got = analysis.purchase_long_trends(spark, sf_mid).toPandas().set_index(["frequency", "column_name"])
    for freq, code in (("quarter", "Q"), ("year", "Y")):
        for column in ("purchase_amount", "quantity"):
            means = log.groupby(log["purchase_ts"].dt.to_period(code))[column].mean()
            ends = means.index.end_time.normalize()
            t = (ends - ends[0]).days.to_numpy(float)
            slope, _ = np.polyfit(t, means, 1)
            row = got.loc[(freq, column)]
            assert row["n_points"] == len(means) and row["slope"] == pytest.approx(slope, abs=6e-7)
            assert row["r_squared"] == pytest.approx(np.corrcoef(t, means)[0, 1] ** 2, abs=6e-5)


def test_trends_need_four_periods_and_skip_empty_ones(spark):
    rows = [(f"{2000 + y}-06-01", 2.0 * y if y != 2 else None, 1.0 if y < 3 else None) for y in range(6)]
    df = spark.createDataFrame(rows, "day string, x double, few double").withColumn("day", analyze.F.to_date("day"))
    got = {r["column_name"]: r for r in analyze.period_trends(df, "day", ["x", "few"], "year").collect()}
    assert (got["x"]["n_points"], got["x"]["direction"], got["x"]["slope"]) == (5, "increasing", pytest.approx(2 / 365.25, abs=1e-5))
    assert tuple(got["few"])[2:] == (3, None, None, None, None)


def test_explained_shares(spark):
    draw = np.random.default_rng(4)
    y = draw.integers(0, 2, 500)
    pdf = pd.DataFrame({"y": y, "x": y + draw.normal(size=500), "flat": 1.0, "g": np.where(y + draw.normal(size=500) > 0.5, "a", "b")})
    pdf.loc[:3, "x"] = [np.inf, -np.inf, np.nan, np.nan]
    df = spark.createDataFrame(pdf).withColumn("none", analyze.F.lit(None).cast("string"))
    got = {r["column_name"]: r for r in analyze.explained_shares(df, "y", ["x", "flat"], ["g", "none"]).collect()}
    used = pdf[np.isfinite(pdf["x"])]
    assert got["x"]["n"] == 496 and got["x"]["explained"] == pytest.approx(used["x"].corr(used["y"]) ** 2)
    means = pdf.groupby("g")["y"].transform("mean")
    assert got["g"]["explained"] == pytest.approx(means.var(ddof=0) / pdf["y"].var(ddof=0))
    assert tuple(got["flat"])[1:] == (500, None, 3) and tuple(got["none"])[1:] == (0, None, 4)


def test_default_drivers_rank_every_column(spark, sf_mid):
    got = analysis.loan_default_drivers(spark, sf_mid).toPandas()
    assert sorted(got["rank"]) == list(range(1, 13)) and got["explained"].dropna().between(0, 1).all() and (got["n"] > 0).all()


def test_category_tree(spark, sf_mid):
    rows = [("A|B", 10.0, 1.0, 4.0, 1.0), ("A|B|C", 20.0, None, 2.0, 3.0), ("A", None, 5.0, 5.0, None), ("Z", None, None, None, None)]
    got = {r["category"]: tuple(r)[1:] for r in analyze.category_tree_figures(spark.createDataFrame(rows, "p string, price double, d double, r double, w double"), "p", "price", "d", "r", "w").collect()}
    assert got == {"A": (1, 3, 15.0, 15.0, 3.0, 2.5, 1), "A|B": (2, 2, 15.0, 15.0, 1.0, 2.5, 1), "A|B|C": (3, 1, 20.0, 20.0, None, 2.0, 1), "Z": (1, 1, None, None, None, None, 2)}
    whole = analysis.listing_categories(spark, sf_mid).toPandas()
    listings = pd.read_parquet(os.path.join(sf_mid, "product_listings.parquet")).drop_duplicates("product_id")
    assert whole.loc[whole["depth"] == 1, "listings"].sum() == len(listings)


def test_monthly_factors(spark, sf_mid, log):
    got = charts.monthly_factors(spark, sf_mid).toPandas()
    totals = log.groupby(log["purchase_ts"].dt.to_period("M"))["purchase_amount"].sum()
    np.testing.assert_allclose(got["observed"], totals)
    np.testing.assert_allclose(got["trend"] * got["seasonal"] * got["residual"], got["observed"])
    assert got["seasonal"].iloc[:12].mean() == pytest.approx(1)
    weights = np.r_[0.5, np.ones(11), 0.5] / 12
    np.testing.assert_allclose(got["trend"].iloc[6:-6], np.convolve(totals, weights, "valid"))
