"""Statistics without a SQL form, checked against direct numpy / pandas computations on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from tablelens.jobs import analysis as A
from tablelens.jobs import charts as V


@pytest.fixture(scope="module")
def purchases(sf_mid) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf_mid, "purchase_log.parquet"))


def _avg_rank(s: pd.Series) -> pd.Series:
    return s.rank(method="average")


def _monthly_means(purchases: pd.DataFrame, col: str) -> pd.Series:
    d = purchases[["purchase_ts", col]].dropna()
    return d.groupby(d["purchase_ts"].dt.to_period("M"))[col].mean()


def test_time_trends(spark, sf_mid, purchases):
    out = A.purchase_time_trends(spark, sf_mid).toPandas().set_index("column_name")
    for col in ["purchase_amount", "quantity"]:
        m = _monthly_means(purchases, col)
        ends = m.index.to_timestamp(how="end").normalize()
        t = (ends - ends[0]).days.to_numpy(dtype=float)
        slope, _ = np.polyfit(t, m.to_numpy(), 1)
        r = np.corrcoef(t, m.to_numpy())[0, 1]
        assert out.loc[col, "n_points"] == len(m)
        assert out.loc[col, "slope"] == pytest.approx(round(slope, 6), abs=1e-9)
        assert out.loc[col, "r_squared"] == pytest.approx(round(r * r, 4), abs=1e-9)


def test_growth_momentum(spark, sf_mid, purchases):
    out = A.purchase_growth_momentum(spark, sf_mid).toPandas().iloc[0]
    m = _monthly_means(purchases, "purchase_amount").to_numpy()
    n = len(m)
    ch = [100 * (m[i] - m[i - 1]) / m[i - 1] if m[i - 1] != 0 else None for i in range(1, n)]
    valid = [c for c in ch if c is not None]
    split = int(math.floor(0.75 * n))
    early = [c for i, c in enumerate(ch, start=2) if c is not None and i <= split]
    late = [c for i, c in enumerate(ch, start=2) if c is not None and i > split + 1]
    acc = np.mean(late) - np.mean(early)
    assert out["n_points"] == n
    assert out["avg_growth_pct"] == pytest.approx(round(float(np.mean(valid)), 4), abs=1e-9)
    assert out["acceleration"] == pytest.approx(round(float(acc), 4), abs=1e-9)


def test_seasonal_decomposition(spark, sf_mid, purchases):
    out = V.monthly_decomposition(spark, sf_mid).toPandas()
    d = purchases[["purchase_ts", "purchase_amount"]].dropna()
    y = d.groupby(d["purchase_ts"].dt.to_period("M"))["purchase_amount"].sum().to_numpy()
    n, p = len(y), 12
    w = np.r_[0.5, np.ones(11), 0.5] / 12
    trend = np.full(n, np.nan)
    trend[6:n - 6] = np.convolve(y, w[::-1], mode="valid")
    idx = np.arange(n)
    a = np.polyfit(idx[6:17], trend[6:17], 1)
    b = np.polyfit(idx[n - 17:n - 6], trend[n - 17:n - 6], 1)
    trend[:6] = np.polyval(a, idx[:6])
    trend[n - 6:] = np.polyval(b, idx[n - 6:])
    det = y - trend
    seas = np.array([det[i::p].mean() for i in range(p)])
    seas -= seas.mean()
    np.testing.assert_allclose(out["observed"], y, rtol=1e-9)
    np.testing.assert_allclose(out["trend"], trend, rtol=1e-7)
    np.testing.assert_allclose(out["seasonal"], seas[idx % p], rtol=1e-6, atol=1e-6)
    np.testing.assert_allclose(out["residual"], y - trend - seas[idx % p], rtol=1e-6, atol=1e-6)


def test_residual_points(spark, sf_mid, purchases):
    out = V.amount_residuals(spark, sf_mid).toPandas()
    d = purchases[["purchase_id", "unit_price", "purchase_amount"]].dropna()
    slope, icpt = np.polyfit(d["unit_price"], d["purchase_amount"], 1)
    pts = out[out.kind == "point"].sort_values("purchase_id")
    assert len(pts) == len(d)
    res = d["purchase_amount"] - (icpt + slope * d["unit_price"])
    np.testing.assert_allclose(np.sort(pts["residual"].to_numpy()), np.sort(res.to_numpy()), rtol=1e-6, atol=1e-6)
    qq = out[out.kind == "qq"].sort_values("q")
    assert list(qq["q"]) == list(range(1, 100))
    np.testing.assert_allclose(qq["sample"], np.percentile(res, np.arange(1, 100)), rtol=1e-6, atol=1e-6)


def test_vif(spark, sf_mid, purchases):
    out = A.purchase_vif(spark, sf_mid).toPandas().set_index("column_name")
    cols = ["age", "income", "quantity", "unit_price"]
    d = purchases[cols].dropna().astype(float)
    for c in cols:
        x = np.column_stack([np.ones(len(d)), d[[o for o in cols if o != c]].to_numpy()])
        y = d[c].to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert out.loc[c, "vif"] == pytest.approx(round(1 / (1 - r2), 4), abs=1e-4)


def test_pca_scores(spark, sf_mid, purchases):
    cols = ["age", "income", "quantity", "unit_price", "purchase_amount"]
    out = V.purchase_pca(spark, sf_mid).toPandas().sort_values("purchase_id")
    d = purchases[["purchase_id", *cols]].dropna().sort_values("purchase_id")
    z = (d[cols] - d[cols].mean()) / d[cols].std(ddof=0)
    vals, vecs = np.linalg.eigh(np.cov(z.to_numpy().T, bias=True))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    scores = z.to_numpy() @ vecs[:, :2]
    np.testing.assert_allclose(np.sort(out["pc1"].to_numpy()), np.sort(scores[:, 0]), rtol=1e-6, atol=1e-6)
    assert out["ratio1"].iloc[0] == pytest.approx(vals[0] / vals.sum(), rel=1e-6)
    assert out["ratio1"].iloc[0] >= out["ratio2"].iloc[0]


def test_linear_importance(spark, sf_mid, purchases):
    out = A.purchase_linear_importance(spark, sf_mid).toPandas().set_index("feature")
    feats = ["age", "income", "quantity", "unit_price"]
    d = purchases[purchases["purchase_amount"].notna()]
    x = d[feats].astype(float).fillna(d[feats].astype(float).median())
    x = (x - x.mean()) / x.std(ddof=0)
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x.to_numpy()]), d["purchase_amount"].to_numpy(), rcond=None)
    for i, f in enumerate(feats):
        assert out.loc[f, "importance"] == pytest.approx(abs(beta[i + 1]), rel=1e-6)
    assert out["share"].sum() == pytest.approx(1.0)


def test_regression_line(spark, sf_mid, purchases):
    out = V.income_amount_regression(spark, sf_mid).toPandas().iloc[0]
    d = purchases[["income", "purchase_amount"]].dropna()
    slope, icpt = np.polyfit(d["income"], d["purchase_amount"], 1)
    r = d["income"].corr(d["purchase_amount"])
    assert out["n"] == len(d)
    assert out["slope"] == pytest.approx(slope, rel=1e-7)
    assert out["intercept"] == pytest.approx(icpt, rel=1e-7)
    assert out["r"] == pytest.approx(r, rel=1e-9)


def test_density_grid_2d_close_to_exact_kernel(spark, sf_mid, purchases):
    out = V.income_amount_density(spark, sf_mid).toPandas()
    d = purchases[["income", "purchase_amount"]].dropna().to_numpy()
    n = len(d)
    cov = np.cov(d.T) * n ** (-1 / 3)
    inv = np.linalg.inv(cov)
    norm = 1 / (2 * math.pi * math.sqrt(np.linalg.det(cov)) * n)
    sub = out.sample(300, random_state=1)
    g = sub[["grid_x", "grid_y"]].to_numpy()
    diff = g[:, None, :] - d[None, :, :]
    q = np.einsum("gni,ij,gnj->gn", diff, inv, diff)
    exact = norm * np.exp(-0.5 * q).sum(axis=1)
    peak = out["density"].max()
    assert np.max(np.abs(sub["density"].to_numpy() - exact)) <= 0.01 * peak
    assert len(out) == 100 * 100
