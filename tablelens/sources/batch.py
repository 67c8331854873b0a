"""Loads a batch of uploaded files into one table and sets broken records aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.expressions import nan_to_null
from tablelens.sources.readers import RECORD, delimited_text, field_count, file_extension, missing_to_null, text_as

#: Kinds of files whose records can be judged one by one, with the separator of their fields.
RECORD_FILES = {".csv": ",", ".tsv": "\t", ".jsonl": None}


def _judged(df: DataFrame, path: str, schema: T.StructType, cells: list[Column], reason: Column, record: Column) -> DataFrame:
    row = F.struct(*[c.alias(f.name) for c, f in zip(cells, schema.fields, strict=True)])
    judged = df.select(F.lit(path).alias("file"), row.alias("row"), reason.alias("reason"), record.alias("record"))
    sound = F.col("reason").isNull()
    return judged.select("file", F.when(sound, F.col("row")).alias("row"), "reason", F.when(~sound, F.col("record")).alias("record"))


def delimited_records(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """Records of delimited text; broken are those with a wrong number of fields or a value that its column can't hold."""
    raw = delimited_text(spark, path, sep)
    names = [c for c in raw.columns if c != RECORD]
    texts = {f.name: missing_to_null(f.name) if f.name in names else F.lit(None).cast("string") for f in schema.fields}
    cells = [text_as(texts[f.name], f.dataType) for f in schema.fields]
    misfits = F.array_compact(F.array(*[
        F.when(texts[f.name].isNotNull() & cell.isNull(), F.lit(f.name)) for f, cell in zip(schema.fields, cells, strict=True)]))
    count = F.concat(field_count(F.col(RECORD), sep).cast("string"), F.lit(f" fields instead of {len(names)}"))
    reason = F.when(F.col(RECORD).isNotNull(), count).when(
        F.size(misfits) > 0, F.concat(F.lit("unfitting value in "), F.array_join(misfits, ", ")))
    again = F.to_csv(F.struct(*names), {"sep": sep, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return _judged(raw, path, schema, cells, reason, F.coalesce(F.col(RECORD), again))


def json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of JSON lines; broken are lines that are no JSON object or hold a value that its column can't hold."""
    fields = T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])
    raw = nan_to_null(spark.read.schema(fields).option("columnNameOfCorruptRecord", RECORD).option("mode", "PERMISSIVE").json(path))
    reason = F.when(F.col(RECORD).isNotNull(), F.lit("no JSON object with fitting values"))
    return _judged(raw, path, schema, [F.col(f.name) for f in schema.fields], reason, F.col(RECORD))


def load_batch(spark: SparkSession, paths: Sequence[str], schema: T.StructType, run_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load uploads (CSV, TSV, JSON lines) that share their columns: ``(loaded, quarantine, report)``.

    ``loaded`` has ``file`` and the columns of ``schema``, found by name: columns that a file lacks are NULL, others are left
    out. ``quarantine`` has ``file``, ``reason`` and ``record``, the text as it stands in the file; a delimited record that
    only holds an unfitting value is written anew from its fields. ``report`` counts both for each file, also for empty ones.
    Missing-value tokens of delimited text become NULL; in JSON they stay text. All three are written under ``run_dir``,
    and each file is parsed once. Another kind of file is refused before anything is read.
    """
    kinds = {path: file_extension(path) for path in paths}
    if unfit := [path for path, kind in kinds.items() if kind not in RECORD_FILES]:
        raise ValueError(f"records can't be set aside in {', '.join(unfit)}; expected {', '.join(RECORD_FILES)}")
    if not kinds:
        raise ValueError("no files to load")
    for path, kind in kinds.items():
        sep = RECORD_FILES[kind]
        records = delimited_records(spark, path, schema, sep) if sep else json_records(spark, path, schema)
        records.withColumn("state", F.when(F.col("reason").isNull(), "loaded").otherwise("quarantine")).write.mode("append").partitionBy(
            "state").parquet(f"{run_dir}/records")
    columns = T.StructType().add("file", "string").add("row", schema).add("reason", "string").add("record", "string").add("state", "string")
    records = spark.read.schema(columns).parquet(f"{run_dir}/records")
    counts = records.groupBy("file").agg(F.count_if(F.col("state") == "loaded").alias("loaded"), F.count_if(F.col("state") == "quarantine").alias("quarantined"))
    files = spark.createDataFrame([(path,) for path in kinds], "file string")
    files.join(counts, "file", "left").na.fill(0).write.parquet(f"{run_dir}/report")
    return (records.where("state = 'loaded'").select("file", "row.*"),
            records.where("state = 'quarantine'").select("file", "reason", "record"), spark.read.parquet(f"{run_dir}/report"))
