"""Operators on small hand-built frames: odd values, ties, empty and constant columns, and the bucketed
order / rank helpers forced into many small buckets so the carry across bucket boundaries is exercised."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.functions.expressions import coerce_numeric, parse_date_text, standardize_text, title_case
from tablelens.functions.ranks import exact_quantiles, to_long, value_ranks
from tablelens.operators import analyze, charts, clean, explore, ordered, profile
from tablelens.sources.readers import read_table
from tablelens.sources.upload import json_safe


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_coerce_money_examples(spark):
    vals = ["$12,500.00", "(1,200.00)", "USD 12500", "12.5k", "n/a", "", None, "  12500 ", "€9,800", "Brand#2", "Customer#1"]
    got = [r[0] for r in _one_col(spark, vals).select(coerce_numeric(F.col("v"))).collect()]
    assert got == [12500.0, -1200.0, 12500.0, 12.5, None, None, None, 12500.0, 9800.0, 2.0, None]


def test_parse_date_forms(spark):
    vals = ["2024-01-05", " 2024-01-05 ", "2024-01-05 13:04:05", "01/31/2023", "02.06.2022", "2031-02-30", "1970-01-01",
            "N/A", "", "2024-1-5", None]
    got = [r[0] for r in _one_col(spark, vals).select(parse_date_text(F.col("v"))).collect()]
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 13, 4, 5), dt.datetime(2023, 1, 31),
                   dt.datetime(2022, 6, 2), None, dt.datetime(1970, 1, 1), None, None, None, None]


def test_title_case_and_free_text(spark):
    vals = ["o'neil 3rd", "saint-orry", "  ÉLANVILLE ", "new  carden", None]
    got = [r[0] for r in _one_col(spark, vals).select(title_case(F.col("v"))).collect()]
    assert got == ["O'Neil 3Rd", "Saint-Orry", "Élanville", "New  Carden", None]
    again = [r[0] for r in _one_col(spark, got).select(title_case(F.col("v"))).collect()]
    assert again == got
    txt = [" A\tB  C ", "   ", "Ünïcode  TEXT\n", None]
    got = [r[0] for r in _one_col(spark, txt).select(standardize_text(F.col("v"))).collect()]
    assert got == ["a b c", "", "ünïcode text", None]


def test_fill_argument_errors_before_reading(spark):
    df = spark.createDataFrame([(1, "a")], "x int, s string")
    with pytest.raises(ValueError):
        clean.fill_missing(df, "constant", ["x"])
    with pytest.raises(ValueError):
        clean.fill_missing(df, "nonsense", ["x"])
    with pytest.raises(ValueError):
        clean.fill_missing(df, "mean", ["s"])
    with pytest.raises(ValueError):
        clean.fill_missing(df, "mean", ["missing_column"])


def test_mode_ties_take_smallest(spark):
    df = _one_col(spark, ["b", "a", "b", "a", None, "c"])
    out, log = clean.fill_missing(df, "mode", ["v"])
    assert [r[0] for r in out.collect()] == ["b", "a", "b", "a", "a", "c"]
    assert log.first()["count"] == 1


def test_nan_and_infinity_in_numeric_profile(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,), (0.0,), (-2.0,)], "x double")
    row = profile.profile_numeric(df).first()
    assert row["count_non_null"] == 3 and row["inf_count"] == 2 and row["min"] == -2.0 and row["max"] == 1.0
    comp = profile.profile_completeness(df).first()
    assert comp["null_count"] == 2


def test_all_null_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 5.0), (None, 5.0)], "a double, b double")
    summ = {r["column_name"]: r for r in explore.numeric_summary(df, ["a", "b"]).collect()}
    assert summ["a"]["count"] == 0 and summ["a"]["mean"] is None
    assert summ["b"]["skewness"] is None and summ["b"]["std"] == 0.0
    flags = {r["column_name"]: r for r in explore.distribution_flags(df, ["b"]).collect()}
    assert flags["b"]["skewed"] is False and flags["b"]["near_normal"] is False
    qf = {(r["column_name"], r["flag"]) for r in profile.quality_flags(df).collect()}
    assert ("a", "constant_column") in qf and ("b", "constant_column") in qf


def test_empty_table_summary_is_an_error(spark):
    with pytest.raises(ValueError):
        profile.dataset_summary(spark.createDataFrame([], "x int"))


def test_repeated_quantile_edges_fail(spark):
    df = spark.createDataFrame([(1.0,)] * 10 + [(2.0,)], "v double")
    with pytest.raises(ValueError):
        analyze.quantile_tiers(df, "v", 4)


def test_dedupe_variants(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, "b", 20), (2, "c", 30), (None, None, 40), (None, None, 40)]
    df = spark.createDataFrame(rows, "k int, s string, pos int")
    none_kept, _ = clean.dedupe(df.drop("pos"), keep=False)
    assert sorted(none_kept.collect(), key=str) == sorted([(2, "b"), (2, "c")], key=str)
    first, log = clean.dedupe(df, ["k"], keep="first", order_by="pos")
    assert sorted((r["k"], r["s"]) for r in first.collect() if r["k"] is not None) == [(1, "a"), (2, "b")]
    assert {r["detail"]: r["count"] for r in log.collect()}["removed_rows"] == 3
    last, _ = clean.dedupe(df, ["k"], keep="last", order_by="pos")
    assert sorted((r["k"], r["s"]) for r in last.collect() if r["k"] is not None) == [(1, "a"), (2, "c")]
    rep, sample = clean.duplicate_report(df.drop("pos"))
    r = rep.first()
    assert (r["original_rows"], r["duplicate_rows"], r["groups"]) == (6, 2, 2)
    assert sample.count() == 4


def _series(n=200, seed=3):
    rng = np.random.default_rng(seed)
    t = pd.Timestamp("2024-01-01") + pd.to_timedelta(np.sort(rng.integers(0, 10_000, n)), unit="m")
    v = rng.normal(size=n)
    v[rng.random(n) < 0.3] = np.nan
    v[:3] = np.nan
    return pd.DataFrame({"id": np.arange(n), "t": t, "v": v})


def test_forward_and_backward_fill_across_buckets(spark):
    pdf = _series()
    df = spark.createDataFrame(pdf).withColumn("t", F.col("t").cast("timestamp_ntz"))
    out, log = ordered.fill_along(df, ["v"], ["t", "id"], forward=True, buckets=8)
    got = out.toPandas().sort_values(["t", "id"])["v"].to_numpy()
    want = pdf.sort_values(["t", "id"])["v"].ffill().to_numpy()
    np.testing.assert_array_equal(np.isnan(got), np.isnan(want))
    np.testing.assert_allclose(got[~np.isnan(got)], want[~np.isnan(want)])
    out, _ = ordered.fill_along(df, ["v"], ["t", "id"], forward=False, buckets=8)
    got = out.toPandas().sort_values(["t", "id"])["v"].to_numpy()
    want = pdf.sort_values(["t", "id"])["v"].bfill().to_numpy()
    np.testing.assert_array_equal(np.isnan(got), np.isnan(want))
    counts = {r["detail"]: r["count"] for r in log.collect()}
    assert counts["still_missing"] == 3


def test_backward_fill_of_a_long_stretch_takes_linear_time(spark):
    rows = 100_000
    df = spark.range(rows).withColumn("v", F.when(F.col("id") % 3 == 2, F.col("id").cast("double")))
    begun = time.monotonic()
    out, _ = ordered.fill_along(df, ["v"], ["id"], forward=False, buckets=1)
    got = out.toPandas().sort_values("id")["v"].to_numpy()
    assert time.monotonic() - begun < 30  # minutes if every row looks through all that follow
    ids = np.arange(rows)
    np.testing.assert_array_equal(got, np.where(ids < rows - 1, ids + 2 - ids % 3, np.nan))


def test_moving_averages_across_buckets(spark):
    pdf = _series(300, seed=5)
    df = spark.createDataFrame(pdf).withColumn("t", F.col("t").cast("timestamp_ntz"))
    out = ordered.moving_averages(df, "v", ["t", "id"], (3, 7, 30), buckets=16).toPandas().sort_values(["t", "id"])
    s = pdf.sort_values(["t", "id"])["v"]
    for w in (3, 7, 30):
        want = s.rolling(w, min_periods=w).mean().to_numpy()
        got = out[f"ma_{w}"].to_numpy(dtype=float)
        np.testing.assert_array_equal(np.isnan(got), np.isnan(want))
        np.testing.assert_allclose(got[~np.isnan(got)], want[~np.isnan(want)], rtol=1e-12)


def test_bucketed_ranks_and_quantiles(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.integers(0, 50, 500).astype(float), np.full(300, 7.0), [1e9, -1e9]])
    df = spark.createDataFrame(pd.DataFrame({"x": vals}))
    vr = value_ranks(to_long(df, ["x"]), ["column_name"], buckets=8).toPandas().set_index("value")
    ranks = pd.Series(vals).rank(method="average")
    for v, r in zip(vals[:50], ranks[:50]):
        assert vr.loc[v, "below"] + (vr.loc[v, "cnt"] + 1) / 2 == pytest.approx(r)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    q = exact_quantiles(to_long(df, ["x"]), ["column_name"], probs).toPandas().sort_values("p")
    np.testing.assert_allclose(q["q"].to_numpy(), np.quantile(vals, probs))


def test_label_and_one_hot_treat_null_as_text(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "B")], "id int, c string")
    codes = {r["id"]: r["c"] for r in clean.label_encode(df, "c").collect()}
    assert codes == {1: 2, 2: 3, 3: 1, 4: 0}
    oh = clean.one_hot(df, "c")
    assert oh.columns == ["id", "c_a", "c_b", "c_nan"]


def test_json_safe_values(spark):
    df = spark.createDataFrame([(float("nan"), dt.datetime(2024, 1, 1, 10, 0, 0)), (float("inf"), dt.datetime(2024, 1, 1, 10, 0, 0, 5))],
                               "x double, t timestamp_ntz")
    rows = json_safe(df).collect()
    assert rows[0]["x"] is None and rows[1]["x"] is None
    assert rows[0]["t"] == "2024-01-01T10:00:00" and rows[1]["t"] == "2024-01-01T10:00:00.000005"


def test_readers_from_hand_written_files(spark, tmp_path):
    # Made-up upload content for the test.
    csv = tmp_path / "people.csv"
    csv.write_text('id,name,score,ok,note\n1,Ann,1.5,True,"hello, world"\n2,NA,,False,"multi\nline"\n3,Bo,inf,TRUE,n/a\n',
                   encoding="utf-8")
    df = read_table(spark, str(csv))
    assert {f.name: f.dataType.simpleString() for f in df.schema.fields} == {
        "id": "bigint", "name": "string", "score": "double", "ok": "boolean", "note": "string"}
    rows = sorted(df.collect(), key=lambda r: r["id"])
    assert rows[1]["name"] is None and rows[1]["score"] is None and rows[1]["note"] == "multi\nline"
    assert math.isinf(rows[2]["score"]) and rows[2]["note"] is None and rows[0]["note"] == "hello, world"
    jl = tmp_path / "events.jsonl"
    jl.write_text('{"b": 1, "a": "x", "at": "2024-01-02T03:04:05.000006", "d": {"z": 1, "y": null}}\n'
                  '{"b": 2, "a": null, "at": "2024-01-03T00:00:00.000000", "d": null}\n', encoding="utf-8")
    j = read_table(spark, str(jl))
    assert j.columns == ["b", "a", "at", "d"]
    assert j.schema["at"].dataType.simpleString() == "timestamp_ntz"
    assert sorted([r["d"] for r in j.collect()], key=str) == ['{"z":1,"y":null}', None] or \
        sorted([r["d"] for r in j.collect()], key=str) == [None, '{"z":1,"y":null}']
    arr = tmp_path / "items.json"
    arr.write_text('[{"k": "₹1,299", "n": 1},\n{"k": "Élan", "n": 2}]', encoding="utf-8")
    a = read_table(spark, str(arr))
    assert sorted(r["k"] for r in a.collect()) == sorted(["₹1,299", "Élan"])
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path / "sheet.xlsx"))
    assert not os.path.exists(tmp_path / "sheet.xlsx")


def test_apply_types(spark):
    df = spark.createDataFrame([("$1,200", "2024-01-05", "Yes", "a"), ("(3)", "bad", "n", "b"), (None, None, None, None)],
                               "m string, d string, b string, c string")
    out = clean.apply_types(df, {"m": "numeric", "d": "datetime", "b": "boolean", "c": "category"})
    rows = out.collect()
    assert [r["m"] for r in rows] == [1200.0, -3.0, None]
    assert [r["d"] for r in rows] == [dt.datetime(2024, 1, 5), None, None]
    assert [r["b"] for r in rows] == [True, False, None]
    assert out.schema["c"].metadata == {"semantic": "category"}


def test_hot_leading_order_value_is_split_across_buckets(spark):
    rng = np.random.default_rng(21)
    n = 600
    t = np.where(np.arange(n) < 300, pd.Timestamp("2024-05-01"), pd.Timestamp("2024-01-01") + pd.to_timedelta(np.arange(n), unit="h"))
    v = rng.normal(size=n)
    v[rng.random(n) < 0.4] = np.nan
    pdf = pd.DataFrame({"id": rng.permutation(n), "t": pd.to_datetime(t), "v": v})
    df = spark.createDataFrame(pdf).withColumn("t", F.col("t").cast("timestamp_ntz"))
    tagged = ordered.with_bucket(df, ["t", "id"], buckets=8, sample_per_bucket=20)
    hot = tagged.where(F.col("t") == F.lit(dt.datetime(2024, 5, 1))).select("_bucket").distinct().count()
    assert hot > 1
    out, _ = ordered.fill_along(df, ["v"], ["t", "id"], forward=True, buckets=8)
    got = out.toPandas().sort_values(["t", "id"])["v"].to_numpy()
    want = pdf.sort_values(["t", "id"])["v"].ffill().to_numpy()
    np.testing.assert_array_equal(np.isnan(got), np.isnan(want))
    np.testing.assert_allclose(got[~np.isnan(got)], want[~np.isnan(want)])


def test_correlation_clusters_and_bundles(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=400)
    pdf = pd.DataFrame({"a": a, "b": a * 2 + rng.normal(scale=0.1, size=400), "c": rng.normal(size=400),
                        "d": -a + rng.normal(scale=0.2, size=400), "g": rng.choice(["x", "y"], 400)})
    df = spark.createDataFrame(pdf)
    cl = explore.correlation_clusters(df, ["a", "b", "c", "d"]).toPandas()
    assert set(cl["column_name"]) == {"a", "b", "d"} and cl["cluster"].nunique() == 1
    tables = explore.eda(df, ["a", "b", "c", "d"], ["g"])
    assert tables["numeric_summary"].count() == 4 and tables["contingency"] is None
    prof = profile.profile(df, "t", dt.datetime(2025, 1, 1))
    assert prof["overview"].first()["row_count"] == 400


def test_category_bounds_are_checked(spark):
    df = spark.createDataFrame([(i, f"c{i}", "s", 1.0) for i in range(30)], "id int, c string, s string, v double")
    with pytest.raises(ValueError):
        clean.label_encode(df, "c", max_values=10)
    with pytest.raises(ValueError):
        charts.stacked_sums(df, "c", "s", "v", max_values=10)
    assert clean.label_encode(df, "c", max_values=30).count() == 30


def test_short_paths_count_once_at_the_depths_they_have(spark):
    df = spark.createDataFrame([("home|lamps|desk", "3"), ("home|lamps", "2"), ("garden", "4")], "path string, value string")
    rows = charts.hierarchy_rollup(df, "path", "value").collect()
    assert sorted((r["id"], r["parent"], r["label"], r["value"]) for r in rows) == [
        ("garden", "", "garden", 4.0), ("home", "", "home", 5.0), ("home/lamps", "home", "lamps", 5.0), ("home/lamps/desk", "home/lamps", "desk", 3.0)]


def test_spikes_of_a_whole_column(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(40)] + [(99, 500.0), (100, None)], "id int, v double")
    rows = analyze.metric_spikes(df, "v", None, "id").collect()
    assert [(r["rank"], r["id"], r["value"], r["direction"]) for r in rows] == [(1, 99, 500.0, "spike_up")]
    assert analyze.spike_severity(df, "v", None, "id").first()["total"] == 1
