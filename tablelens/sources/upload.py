"""Uploads and exports: load an uploaded file into a raw and a working copy; write JSON-safe results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.sources.readers import file_extension, read_table


def load_upload(spark: SparkSession, path: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check the extension (before reading), read the file (float NaN as NULL), write a raw copy and an
    identical working copy under ``run_dir``; returns ``(raw, working)`` read back from those copies."""
    file_extension(path)
    df = read_table(spark, path)
    raw_dir, work_dir = f"{run_dir.rstrip('/')}/raw", f"{run_dir.rstrip('/')}/working"
    df.write.mode("overwrite").parquet(raw_dir)
    spark.read.parquet(raw_dir).write.mode("overwrite").parquet(work_dir)
    return spark.read.parquet(raw_dir), spark.read.parquet(work_dir)


def _iso(c: Column) -> Column:
    """ISO-8601 text; fractional seconds (6 digits) only when the microseconds are not zero."""
    has_frac = F.date_format(c, "SSSSSS") != "000000"
    return F.when(c.isNull(), F.lit(None)).when(has_frac, F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).otherwise(
        F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"))


def json_safe(df: DataFrame) -> DataFrame:
    """Non-finite floats to NULL, timestamps to ISO text, nested values to compact JSON text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(_iso(c).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(c, {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(c)
    return df.select(cols)


def write_json_result(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines in a JSON-safe form (one object per row, NULLs kept) and return the
    rows as written, read back with the written schema."""
    safe = json_safe(df)
    safe.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(safe.schema).json(path)
