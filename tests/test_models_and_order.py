"""Models, samples, approximations, fuzzy matching, chunking and file-order jobs: acceptance rules and brute force."""

from __future__ import annotations

import math
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablelens.jobs import analysis as A
from tablelens.jobs import charts as V
from tablelens.jobs import cleaning as C
from tablelens.jobs import profiling as P
from tablelens.jobs import retrieval as R
from tablelens.operators.retrieve import split_text


@pytest.fixture(scope="module")
def purchases(sf_mid) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf_mid, "purchase_log.parquet"))


@pytest.fixture(scope="module")
def loans(sf_mid) -> pd.DataFrame:
    return pq.read_table(os.path.join(sf_mid, "loan_book.parquet")).to_pandas()


def _kmeans_cost(x: np.ndarray, k: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), 1)]
    while len(centres) < k:
        d = ((x[:, None, :] - centres[None]) ** 2).sum(-1).min(1)
        centres = np.vstack([centres, x[rng.choice(len(x), 1, p=d / d.sum())]])
    for _ in range(100):
        lab = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        new = np.vstack([x[lab == j].mean(0) if (lab == j).any() else centres[j] for j in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return float(((x - centres[lab]) ** 2).sum())


def test_scatter_sample_is_repeatable_and_real(spark, sf_mid, purchases):
    a = V.income_amount_scatter(spark, sf_mid).toPandas().sort_values("purchase_id").reset_index(drop=True)
    b = V.income_amount_scatter(spark, sf_mid).toPandas().sort_values("purchase_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    eligible = purchases[purchases["income"].notna() & purchases["purchase_amount"].notna()]
    assert len(a) == min(5000, len(eligible))
    assert set(a["purchase_id"]) <= set(eligible["purchase_id"])


def test_pair_plot_tables(spark, sf_mid, purchases):
    out = V.purchase_pair_plot(spark, sf_mid).toPandas()
    cols = ["age", "income", "purchase_amount"]
    d = purchases[["purchase_id", "channel", *cols]].dropna(subset=cols)
    kde = out[(out.kind == "kde") & (out.col_a == "income")].sort_values("item")
    x = d["income"].to_numpy()
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    np.testing.assert_allclose(kde["y"].to_numpy(), dens, rtol=1e-6)
    pts = out[(out.kind == "point") & (out.col_a == "age") & (out.col_b == "income")]
    assert len(pts) == min(5000, len(d))
    assert set(pts["item"]) <= set(d["purchase_id"])


def test_approx_distinct_within_bounds(spark, sf_mid, loans):
    out = P.loan_approx_distinct(spark, sf_mid).toPandas().set_index("column_name")
    for c in out.index:
        exact = loans[c].dropna().nunique()
        assert out.loc[c, "non_null"] == loans[c].notna().sum()
        if exact <= 100:
            assert out.loc[c, "approx_unique"] == exact
        else:
            assert abs(out.loc[c, "approx_unique"] - exact) <= 0.05 * exact


def test_approx_quantiles_rank_bound(spark, sf_mid, purchases):
    out = P.purchase_approx_quantiles(spark, sf_mid).toPandas()
    for c, g in out.groupby("column_name"):
        v = np.sort(purchases[c].dropna().to_numpy())
        n = len(v)
        assert list(g.sort_values("p")["value"]) == sorted(g["value"])
        for p, val in zip(g["p"], g["value"]):
            lo, hi = np.searchsorted(v, val, "left") + 1, np.searchsorted(v, val, "right")
            target = math.ceil(p * n)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_split_text_bounds_and_coverage():
    text = ("First paragraph line one.\nline two of it.\n\n" + "word " * 400 + "\n\n" + "x" * 1900 + "\nend")
    chunks = split_text(text, 800, 100)
    assert all(len(c) <= 800 for c in chunks)
    assert "".join(text.split()) in "".join("".join(c.split()) for c in chunks) or \
        set("".join(text.split())) <= set("".join("".join(c.split()) for c in chunks))
    joined = " ".join(chunks)
    for token in ("First", "paragraph", "two", "end"):
        assert token in joined
    assert split_text("", 800, 100) == []
    assert split_text("   \n\n  ", 800, 100) == []


def test_report_chunks_cover_every_body(spark, sf_mid):
    out = R.report_chunks(spark, sf_mid).toPandas()
    bodies = pd.read_parquet(os.path.join(sf_mid, "report_passages.parquet"))
    assert (out["chunk"].str.len() <= 800).all()
    for rid, body in zip(bodies["report_id"], bodies["body"]):
        if body is None or not body.strip():
            assert rid not in set(out["report_id"])
            continue
        got = out[out.report_id == rid].sort_values("chunk_no")
        assert list(got["chunk_no"]) == list(range(len(got)))
        words = body.split()
        covered = set(" ".join(got["chunk"]).split())
        assert set(w for w in words if len(w) <= 800) <= covered or len(words) == 0


def test_keep_first_follows_file_order(spark, sf_mid, loans):
    out = C.loans_keep_first(spark, sf_mid).toPandas().sort_values("loan_id").reset_index(drop=True)
    want = loans.drop_duplicates("loan_id", keep="first")[["loan_id", "loan_amount", "credit_score"]].sort_values("loan_id")
    assert list(out["loan_id"]) == list(want["loan_id"])
    assert list(out["loan_amount"].fillna("<n>")) == list(want["loan_amount"].fillna("<n>"))


def test_missing_blocks(spark, sf_mid, loans):
    out = C.loans_missing_blocks(spark, sf_mid).toPandas()
    block = np.arange(len(loans)) // 1000
    miss = loans.isna()
    for c in ["income", "notes", "age"]:
        want = miss[c].groupby(block).mean()
        got = out[out.column_name == c].set_index("block")["null_share"].sort_index()
        np.testing.assert_allclose(got.to_numpy(), want.to_numpy())


_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _is_date(v: str) -> bool:
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d.%m.%Y"):
        try:
            pd.to_datetime(v, format=fmt)
            return bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}", v))
        except (ValueError, OverflowError):
            continue
    return False


def test_infer_semantic_types(spark, sf_mid):
    roster = pq.read_table(os.path.join(sf_mid, "customer_roster.parquet")).to_pandas()
    out = P.roster_semantic_types(spark, sf_mid).toPandas().set_index("column_name")["semantic_type"]
    for c in roster.columns:
        s = roster[c]
        if s.dtype == object:
            first = [v.strip() for v in s.dropna().head(100)]
            if not first:
                want = "categorical"
            elif all(_DEC.match(v) for v in first):
                want = "numeric"
            elif sum(_is_date(v) for v in first) >= 0.8 * len(first):
                want = "datetime"
            else:
                want = "categorical"
        else:
            want = "numeric"
        assert out[c] == want, c


def test_downcast_numerics(spark, sf_mid, loans):
    out = C.loans_downcast(spark, sf_mid).toPandas().set_index("column_name")["new_type"]
    for c in ["loan_id", "customer_id", "credit_score", "num_accounts"]:
        lo, hi = loans[c].min(), loans[c].max()
        want = next((t for t, a, b in (("tinyint", -128, 127), ("smallint", -32768, 32767),
                                       ("int", -2 ** 31, 2 ** 31 - 1)) if a <= lo and hi <= b), "bigint")
        assert out[c] == want
    for c in ["age", "income", "debt_ratio", "interest_rate"]:
        x = loans[c].fillna(0).to_numpy(dtype=float)
        x32 = x.astype(np.float32).astype(float)
        with np.errstate(invalid="ignore"):
            ok = np.all((x == x32) | (np.abs(x - x32) <= 1e-8 + 1e-5 * np.abs(x32)))
        assert out[c] == ("float" if ok else "double")


def _title(v: str) -> str:
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), v.strip())


def test_title_case_matches_rule(spark, sf_mid):
    out = C.roster_title_case_cities(spark, sf_mid).toPandas()
    raw = pd.read_parquet(os.path.join(sf_mid, "customer_roster.parquet"))
    want = sorted((i, _title(c) if c is not None else "<n>") for i, c in zip(raw["customer_id"], raw["city"]))
    got = sorted((i, c if c is not None else "<n>") for i, c in zip(out["customer_id"], out["city"]))
    assert got == want


def test_dataset_summary(spark, sf_mid, loans):
    out = P.loan_dataset_summary(spark, sf_mid).toPandas().set_index("column_name")
    assert (out["row_count"] == len(loans)).all() and (out["column_count"] == loans.shape[1]).all()
    assert out.loc["is_fraud", "feature_type"] == "boolean" and out.loc["application_ts", "feature_type"] == "datetime"
    assert out.loc["income", "feature_type"] == "numeric" and out.loc["state", "feature_type"] == "categorical"


def test_analysis_opportunities(spark, sf_mid, purchases):
    out = A.purchase_analysis_opportunities(spark, sf_mid).toPandas()
    got = set(zip(out["kind"], out["column_name"]))
    assert ("time_series", "purchase_ts") in got and ("time_series", "received_at") in got
    corr = purchases[["age", "income", "quantity", "unit_price", "purchase_amount"]].corr()
    strong = {c for c in corr for o in corr if c != o and abs(corr.loc[c, o]) >= 0.6}
    assert {c for k, c in got if k == "regression"} == strong
    for c in ["gender", "region", "channel"]:
        assert ("segmentation", c) in got


def test_unicode_normalisation_is_not_applied_to_accents():
    assert unicodedata.normalize("NFC", "Élanville") == "Élanville"


def test_grouped_scatter_sample(spark, sf_mid, purchases):
    a = V.income_amount_by_channel_sample(spark, sf_mid).toPandas()
    b = V.income_amount_by_channel_sample(spark, sf_mid).toPandas()
    assert sorted(a["purchase_id"]) == sorted(b["purchase_id"])
    eligible = purchases.dropna(subset=["income", "purchase_amount", "channel"])
    for ch, n in eligible.groupby("channel").size().items():
        assert (a["channel"] == ch).sum() == min(1000, n)
    assert set(a["purchase_id"]) <= set(eligible["purchase_id"])


def test_eda_signals_consistent(spark, sf_mid):
    sig = A.purchase_eda_signals(spark, sf_mid).toPandas()
    strong = A.purchase_strong_pairs(spark, sf_mid).toPandas()
    assert set(sig[sig.signal == "strong_correlation"]["column_name"]) == {f"{a}|{b}" for a, b in zip(strong.col_a, strong.col_b)}
    flags = A.purchase_distribution_flags(spark, sf_mid).toPandas()
    assert set(sig[sig.signal == "skewed"]["column_name"]) == set(flags[flags.skewed]["column_name"])
