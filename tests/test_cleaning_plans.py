"""Cleaning plans: results against pandas, and what is computed again when a plan or its data change."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablelens.operators import clean

FILL = {"fill_missing": {"strategy": "median", "columns": ["x"]}}
TRIM = {"standardize_text": {"columns": ["t"]}}


def test_type_repair(spark, tmp_path):
    rows = [(i, 3.5, 1e300, f"${i},000.5" if i else "?", "2024-02-29" if i % 2 else "30.02.2024", "ab"[i % 2], f"t{i}", None, 40_000 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "small bigint, half double, huge double, money string, day string, kind string, free string, none string, mid bigint")
    retyped, report = clean.repair_types(df, ["money"], ["day"])
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        "small": ("bigint", "tinyint", 0), "half": ("double", "float", 0), "huge": ("double", "double", 0), "money": ("string", "float", 1),
        "day": ("string", "timestamp", 20), "kind": ("string", "category", 0), "free": ("string", "string", 0), "none": ("string", "category", 0), "mid": ("bigint", "int", 0)}
    retyped.write.parquet(str(tmp_path / "t"))
    written = spark.read.parquet(str(tmp_path / "t"))
    assert written.count() == 40 and dict(written.dtypes)["small"] == "tinyint"
    assert {f.name for f in written.schema.fields if f.metadata.get("semantic") == "category"} == {"kind", "none"}
