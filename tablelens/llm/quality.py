"""Text quality from the text itself and from where it comes.

A logistic model reads measures of the text (repetition, capitals, marks, numbers, word lengths). Its evidence is then
combined with what is known of the site: the mean probability of all documents of a host is shrunk toward the global
mean, that of a path toward its host. How strongly follows from the spread between sites (empirical Bayes), so a site
with few documents hardly moves and a consistently poor one lowers the odds of its documents.

Sites are reached through grouped sums, a hot host is one row per task. Texts are never shuffled: a filter measures them
again and joins the table of path posteriors. NULL hosts and paths are sites of their own; NULL and empty texts are scored
like any other. Repeated rows each get their own score.
"""

from __future__ import annotations


from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablelens.llm import logistic
from tablelens.session import work_path

#: Labelled rows that the text model is fitted on, taken in hash order of their ids.
TRAINING_ROWS = 20_000
MEASURES = 13


def measures_of(text: str | None) -> list[float]:
    """Measures of one text; all are 0 for an empty one but for the share of missing text."""
    press = zstandard.ZstdCompressor(level=1)
    data = (text or "").encode("utf-8")
    words = (text or "").split()
    if not words:
        return [0.0] * 12 + [1.0]
    byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, m = len(data), len(words)
    lines = text.splitlines()
    upper, digits, letters = byte[65:91].sum(), byte[48:58].sum(), byte[65:91].sum() + byte[97:123].sum() + byte[128:].sum()
    packed = len(press.compress(data)) / n
    marks = n - letters - digits - byte[32] - byte[10] - byte[46] - byte[44]
    return [
        upper / n, digits / n, marks / n, byte[124] / m, min(1.0, marks / m), (byte[46] + byte[44]) / m,
        len(set(words)) / m, packed, packed * np.log(m),
        np.log(m), n / m, len(set(lines)) / len(lines), 0.0]


@F.arrow_udf(ArrayType(DoubleType()))
def measures(texts: pa.Array) -> pa.Array:
    return pa.array((measures_of(t.as_py()) for t in texts), type=pa.list_(pa.float64()))


def shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Posterior mean of each group with sums ``n``, ``good`` (and ``noise``, the variance of one document) toward ``prior``.

    The prior's weight in documents is the within-group variance over the between-group variance (method of moments).
    """
    rows = groups.withColumn("_prior", prior)
    moments = rows.agg(F.sum("noise").alias("noise"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
                       F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("_prior")) ** 2).alias("spread")).first()
    if not moments["n"]:
        return rows.withColumn(name, F.col("_prior")).drop("_prior")
    within = moments["noise"] / moments["n"] + 1e-6
    between = max(1e-6, (moments["spread"] - moments["groups"] * within) / moments["n"])
    weight = max(1.0, within / between)
    return rows.withColumn(name, (F.col("good") + weight * F.col("_prior")) / (F.col("n") + weight)).drop("_prior")


@dataclass(frozen=True)
class Evidence:
    """What ``gather`` has learned: measures of every document, the text model, and the posterior mean of every path."""

    measured: DataFrame
    model: logistic.Logistic
    sites: DataFrame
    mean: float


def gather(docs: DataFrame, labels: DataFrame, host: Column, path: Column, training_rows: int = TRAINING_ROWS) -> Evidence:
    """Measure every document, fit the text model and sum up hosts and paths.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, NULL unknown).
    """
    spark = docs.sparkSession
    narrow = work_path(spark, "quality-measures")
    docs.select("doc_id", host.alias("host"), path.alias("path"), measures("text").alias("x")).write.parquet(narrow)
    measured = spark.read.parquet(narrow)
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.join(measured.select("doc_id").distinct(), "doc_id", "semi")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = measured.dropDuplicates(["doc_id"]).join(F.broadcast(known), "doc_id").select("x", "quality").toPandas()
    x = np.array(sample["x"].tolist(), dtype=float).reshape(len(sample), -1) if len(sample) else np.zeros((0, MEASURES))
    model = logistic.fit(x, sample["quality"].to_numpy(dtype=float))

    p = 1 / (1 + F.exp(-logistic.log_odds(F.col("x"), model)))
    paths = measured.select("host", "path", p.alias("p")).groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * (1 - F.col("p"))).alias("noise"))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "good", "noise")])
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = min(0.999, max(0.001, total[0] / total[1])) if total[1] else 0.5
    hosts = shrunk(hosts, F.lit(mean), "host_mean").select(F.col("host").alias("_host"), "host_mean")
    sites = shrunk(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))), F.col("host_mean"), "site_mean")
    site_table = work_path(spark, "quality-sites")
    sites.select(F.col("host").alias("_q_host"), F.col("path").alias("_q_path"),
                 F.least(F.lit(0.999), F.greatest(F.lit(0.001), "site_mean")).alias("_q_site")).write.parquet(site_table)
    return Evidence(measured, model, spark.read.parquet(site_table), mean)  # written, so that Spark knows its size when it joins


def combine(rows: DataFrame, evidence: Evidence, host: Column, path: Column, features: Column) -> DataFrame:
    """``rows`` with ``quality_score``: the probability (0 to 1) that a document is good.

    ``features`` are the measures of the text. ``quality_score`` and names that begin with ``_q_`` are replaced.
    """
    joined = rows.withColumns({"_q_h": host, "_q_p": path}).join(
        evidence.sites, F.col("_q_h").eqNullSafe(F.col("_q_host")) & F.col("_q_p").eqNullSafe(F.col("_q_path")), "left")
    everywhere = float(np.log(evidence.mean / (1 - evidence.mean)))
    shift = F.coalesce(F.log(F.col("_q_site") / (1 - F.col("_q_site"))) - everywhere, F.lit(0.0))
    joined = joined.withColumn("_q_x", features).withColumn("quality_score", 1 / (1 + F.exp(-logistic.log_odds(F.col("_q_x"), evidence.model) - shift)))
    return joined.drop("_q_h", "_q_p", "_q_host", "_q_path", "_q_site", "_q_x")
