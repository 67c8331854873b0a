"""Exact selection by value ranges and the fast Gauss transform, against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tablelens.functions import ranks
from tablelens.operators import charts

PROBS = [0.0, 0.01, 0.25, 1 / 3, 0.5, 0.75, 0.999, 1.0]


def samples() -> dict[str | None, np.ndarray]:
    draw = np.random.default_rng(3)
    return {
        "close": 1e9 + draw.integers(0, 5_000, 4_000) * 1e-4, "wide": draw.standard_cauchy(3_000) * 10.0 ** draw.integers(-300, 300, 3_000),
        "hot": np.append(np.full(5_000, 7.25), draw.normal(7.25, 1e-9, 500)), "one": np.array([-3.5]), "two": np.array([-0.0, 5e-324]),
        "infinite": np.array([-np.inf, 1.0, 2.0, np.inf, np.inf, np.inf]), None: draw.normal(size=999)}


@pytest.mark.parametrize(("local_ranges", "sorted_values"), [(20_000, 1_000_000), (0, 3)])
def test_quantiles_equal_numpy(spark, monkeypatch, local_ranges, sorted_values):
    monkeypatch.setattr(ranks, "LOCAL_RANGES", local_ranges)
    monkeypatch.setattr(ranks, "SORTED_VALUES", sorted_values)
    rows = [(name, 1, float(x)) for name, values in samples().items() for x in values] + [("one", 1, None), ("one", 1, float("nan")), ("none", 1, None)]
    got = ranks.exact_quantiles(spark.createDataFrame(rows, "name string, k int, x double"), ["name", "k"], PROBS, "x").collect()
    assert len(got) == len(samples()) * len(PROBS)
    for r in got:
        values = np.sort(samples()[r["name"]])
        at = r["p"] * (len(values) - 1)
        low, high = values[int(np.floor(at))], values[int(np.ceil(at))]
        part = at - int(at)
        expected = low if low == high or part == 0 else low * (1 - part) + high * part
        assert r["q"] == pytest.approx(expected, rel=1e-13, abs=0, nan_ok=True), r


def test_densities_equal_the_full_sum(spark):
    draw = np.random.default_rng(8)
    groups = {"a": np.append(draw.normal(50, 9, 700), [900.0, 900.0]), "b": draw.integers(0, 4, 400).astype(float), "flat": np.full(9, 2.0), "single": np.array([1.0])}
    rows = [(name, float(x)) for name, values in groups.items() for x in values] + [(None, 4.0), ("a", None)]
    got = charts.violins(spark.createDataFrame(rows, "region string, x double"), "x", "region").toPandas()
    groups["*"] = np.concatenate([*groups.values(), [4.0]])
    assert set(got["region"]) == {"a", "b", "*"} and len(got) == 300
    assert got.groupby("region")["position"].first().to_dict() == pytest.approx({"a": 1, "b": 2, "*": float("nan")}, nan_ok=True)
    for name, part in got.sort_values("point").groupby("region"):
        x = groups[name]
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min() - 2 * h, x.max() + 2 * h, 100)
        density = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(part["grid_x"], grid, rtol=1e-12)
        np.testing.assert_allclose(part["density"], np.where(density < 1e-12, 0, density), rtol=1e-7, atol=1.01e-12)
        np.testing.assert_allclose(part[["q1", "median", "q3"]].iloc[0], np.quantile(x, [0.25, 0.5, 0.75]))


def test_box_figures_of_columns(spark):
    rows = [(float(x), None) for x in [1, 2, 2, 3, 3, 3, 4, 50, -40]] + [(None, None)]
    got = {r["column_name"]: r for r in charts.box_by_column(spark.createDataFrame(rows, "x double, empty double"), ["x", "empty"]).collect()}
    assert tuple(got["x"])[1:] == (9, 2.0, 3.0, 3.0, 1.0, 4.0, 2)
    assert tuple(got["empty"])[1:] == (0, None, None, None, None, None, 0)
