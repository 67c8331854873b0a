"""Correlation heat-map cells (strictly lower triangle), Pearson or Spearman, pairwise-complete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.ranks import pairwise_rank_correlations
from tablelens.operators.explore import pairwise_correlations


def correlation_cells(df: DataFrame, cols: Sequence[str], methods: Sequence[str] = ("pearson", "spearman"),
                      digits: int = 2) -> DataFrame:
    """One row per (method, row column, earlier column) with the rounded correlation.

    Spearman ranks each pair over the rows where both columns are present, as
    pairwise-complete deletion requires.
    """
    parts = []
    if "pearson" in methods:
        pc = pairwise_correlations(df, cols).where(F.col("i") < F.col("j"))
        parts.append(pc.select(F.lit("pearson").alias("method"), F.col("col_b").alias("row_col"), F.col("col_a").alias("col_col"),
                               F.round("r", digits).alias("value")))
    if "spearman" in methods:
        pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
        sp = pairwise_rank_correlations(df, pairs)
        parts.append(sp.select(F.lit("spearman").alias("method"), F.col("col_b").alias("row_col"), F.col("col_a").alias("col_col"),
                               F.round("spearman", digits).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
