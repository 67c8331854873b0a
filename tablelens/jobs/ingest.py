"""Ingest and export jobs: load an upload into raw and working copies; export results as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.session import table_path, work_path
from tablelens.sources.upload import load_upload, write_json_result


def loan_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loan-book upload; returns the working copy (identical to the raw copy)."""
    _, working = load_upload(spark, table_path(data_dir, "loan_book"), work_path(spark, "upload"))
    return working


def purchase_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase log as JSON-safe objects and return the rows as written."""
    df = spark.read.parquet(table_path(data_dir, "purchase_log"))
    return write_json_result(df, work_path(spark, "json-export"))
