"""Readers for uploaded tables: CSV, TSV, JSON (array or lines) and Parquet.

The extension of the file name picks the reader and is checked before any data
is read. Text formats are read as strings first; missing-value tokens become
NULL and column types are then inferred from all values in one aggregation, so
type inference never looks at a sample and never pulls data to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.expressions import nan_to_null

SUPPORTED_EXTENSIONS = (".csv", ".tsv", ".json", ".jsonl", ".parquet")

# Field texts that count as missing when reading delimited text (the usual
# spreadsheet/pandas missing-value tokens, matched exactly, case as listed).
NA_TOKENS = (
    "", "#N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Holds the text of records that do not fit, beside the columns of a file.
RECORD = "__record"

_INT_RE = r"^[+-]?[0-9]+$"
_NUM_RE = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)$"
_ISO_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def file_extension(path: str) -> str:
    """Lower-case extension of ``path``; raises ``ValueError`` for unsupported files."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext not in SUPPORTED_EXTENSIONS:
        raise ValueError(f"unsupported file type {ext or '(none)'!r}; expected one of {', '.join(SUPPORTED_EXTENSIONS)}")
    return ext


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded table by its extension; float NaN becomes NULL (infinities stay)."""
    ext = file_extension(path)
    if ext == ".parquet":
        return nan_to_null(spark.read.parquet(path))
    if ext in (".csv", ".tsv"):
        return read_delimited(spark, path, sep="\t" if ext == ".tsv" else ",")
    return read_json(spark, path)


def read_parquet_ordered(spark: SparkSession, path: str, position: str = "_pos") -> DataFrame:
    """Read Parquet and add the row's position in file order (0-based, across files sorted by name).

    Positions come from the Parquet row index plus the row count of the files
    before it, so they are stable between evaluations and need no global sort.
    """
    raw = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("_file"),
                                          F.col("_metadata.row_index").alias("_row"))
    per_file = raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_file.select(
        "_file",
        (F.sum("_rows").over(_file_window()) - F.col("_rows")).alias("_offset"),
    )
    # One row per input file: bounded by the file listing, so broadcasting is safe.
    out = raw.join(F.broadcast(offsets), "_file").withColumn(position, F.col("_offset") + F.col("_row"))
    return nan_to_null(out.drop("_file", "_row", "_offset"))


def _file_window():
    from pyspark.sql import Window

    return Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def missing_to_null(c: str) -> Column:
    """A text column with missing-value tokens as NULL."""
    return F.when(F.col(c).isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c))


def _outside_quotes(record: Column, sep: str) -> Column:
    """The record without its quoted fields; a quote is left only where a field is not closed or not quoted as a whole."""
    mark = r"\t" if sep == "\t" else sep
    return F.regexp_replace(F.replace(record, F.lit('""'), F.lit("")), f'(?<![^{mark}\\r\\n])"[^"]*"(?![^{mark}\\r\\n])', "")


def field_count(record: Column, sep: str) -> Column:
    """Number of fields in the text of one record."""
    return F.size(F.split(_outside_quotes(record, sep), r"\t" if sep == "\t" else f"[{sep}]", -1))


def _lines_are_records(spark: SparkSession, path: str, sep: str) -> bool:
    """Whether no quoted field holds a line break and no line is blank but for white space, so that lines can be read apart."""
    line = F.regexp_replace("value", r"\r\z", "")
    unclear = F.contains(_outside_quotes(line, sep), F.lit('"')) | F.contains(line, F.lit("\r")) | line.rlike(r"^[\x00-\x20]+$")
    return spark.read.text(path, lineSep="\n").where(unclear).isEmpty()


def delimited_text(spark: SparkSession, path: str, sep: str = ",", multiline: bool | None = None) -> DataFrame:
    """The fields of delimited text with a header row, all as text, white space as written.

    The further column ``__record`` holds the whole text of records that have more or fewer fields than the header, and is
    NULL for all others. Files are split between tasks unless a quoted field holds a line break (``multiline``; found out
    from the lines when not given).
    """
    if multiline is None:
        multiline = not _lines_are_records(spark, path, sep)
    reader = (
        spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
        .option("multiLine", multiline).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None).option("emptyValue", "").option("mode", "PERMISSIVE")
    )
    fields = [T.StructField(c, T.StringType()) for c in [*reader.csv(path).columns, RECORD]]
    return reader.option("columnNameOfCorruptRecord", RECORD).schema(T.StructType(fields)).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", multiline: bool | None = None) -> DataFrame:
    """Read delimited text with a header row into typed columns.

    Missing-value tokens become NULL. A column whose values are all whole
    numbers becomes bigint, else all numbers double, else all true/false (any
    case) boolean, else it stays text. Quoted fields may hold separators,
    quotes and line breaks; white space is kept as written. Fields that a
    record lacks at its end are NULL; a record with more fields than the header
    is an error (``batch.load_batch`` sets such records aside instead).
    """
    raw = delimited_text(spark, path, sep, multiline)
    cols = [c for c in raw.columns if c != RECORD]
    surplus = F.col(RECORD).isNotNull() & (field_count(F.col(RECORD), sep) > len(cols))
    message = F.concat(F.lit(f"{path}: more than {len(cols)} fields in the record "), F.col(RECORD))
    first = F.when(surplus, F.raise_error(message)).otherwise(missing_to_null(cols[0]))
    strings = raw.select(first.alias(cols[0]), *[missing_to_null(c).alias(c) for c in cols[1:]])
    return strings.select([_typed(c, t).alias(c) for c, t in infer_text_types(strings).items()])


def infer_text_types(df: DataFrame) -> dict[str, str]:
    """Decide bigint / double / boolean / string for every string column with a single aggregation."""
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count_if(col.rlike(_INT_RE) & F.expr(f"try_cast(`{c}` as bigint)").isNotNull()).alias(f"i{i}"),
            F.count_if(col.rlike(_NUM_RE)).alias(f"d{i}"),
            F.count_if(F.lower(col).isin("true", "false")).alias(f"b{i}"),
        ]
    row = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        n = row[f"n{i}"]
        if n == 0:
            types[c] = "double"
        elif row[f"i{i}"] == n:
            types[c] = "bigint"
        elif row[f"d{i}"] == n:
            types[c] = "double"
        elif row[f"b{i}"] == n:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def text_as(text: Column, kind: T.DataType) -> Column:
    """Text as a value of the given type; NULL where it is none."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(_INT_RE), text.try_cast(kind))
    if isinstance(kind, T.FractionalType):
        return F.when(text.rlike(_NUM_RE), text.try_cast(kind))
    return text.try_cast(kind)


def _typed(c: str, t: str) -> Column:
    col = F.col(c)
    if t == "bigint":
        return col.cast("bigint")
    if t == "double":
        return F.expr(f"try_cast(`{c}` as double)")
    if t == "boolean":
        return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(col) == "true")
    return col


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array document or JSON lines; columns keep the key order of the first record.

    Nested objects become compact JSON text (null fields kept), and text
    columns whose values are all ISO timestamps become ``timestamp_ntz``. A
    broken record is an error.
    """
    head = (
        spark.read.text(path).where(F.trim("value") != "").limit(1)
        .select(
            F.substring(F.ltrim("value"), 1, 1).alias("c"),
            F.coalesce(
                F.json_object_keys(F.get_json_object("value", "$[0]")),
                F.json_object_keys(F.regexp_replace(F.regexp_replace("value", r"^\s*\[", ""), r",\s*$", "")),
            ).alias("keys"),
        ).first()
    )
    if head is None:
        return spark.createDataFrame([], T.StructType([]))
    is_array = head["c"] == "["
    order = list(head["keys"] or [])
    reader = spark.read.option("multiLine", is_array).option("allowNonNumericNumbers", True)
    df = reader.json(path)
    if "_corrupt_record" in df.columns and "_corrupt_record" not in order:  # added by Spark only where a record is broken
        raise ValueError(f"{path} holds records that are not valid JSON; batch.load_batch sets such lines aside")
    cols = [c for c in order if c in df.columns] + [c for c in df.columns if c not in order and c != "_corrupt_record"]
    df = df.select(*cols)
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            order = _nested_key_order(spark, path, f.name) or [x.name for x in f.dataType.fields]
            names = [k for k in order if k in f.dataType.fieldNames()] + [
                k for k in f.dataType.fieldNames() if k not in order]
            rebuilt = F.when(F.col(f.name).isNull(), F.lit(None)).otherwise(
                F.to_json(F.struct(*[F.col(f.name)[k].alias(k) for k in names]), {"ignoreNullFields": "false"}))
            out.append(rebuilt.alias(f.name))
        elif isinstance(f.dataType, (T.MapType, T.ArrayType)):
            out.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            out.append(F.col(f.name))
    df = df.select(out)
    str_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if str_cols:
        row = df.agg(*[
            F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(_ISO_TS_RE)).alias(f"x{i}")
            for i, c in enumerate(str_cols)
        ] + [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(str_cols)]).first()
        ts_cols = {c for i, c in enumerate(str_cols) if row[f"x{i}"] == 0 and row[f"n{i}"] > 0}
        df = df.select([
            F.to_timestamp_ntz(F.regexp_replace(F.col(c), "T", " ")).alias(c) if c in ts_cols else F.col(c)
            for c in df.columns
        ])
    return df


def _nested_key_order(spark: SparkSession, path: str, column: str) -> list[str]:
    """Key order of the first non-null nested object ``column`` in the file (as written, not sorted)."""
    record = F.regexp_replace(F.regexp_replace(F.col("value"), r"^\s*\[", ""), r"[,\]]\s*$", "")
    obj = F.get_json_object(record, f"$.{column}")
    row = (spark.read.text(path).select(F.json_object_keys(obj).alias("k")).where(F.col("k").isNotNull())
           .limit(1).first())
    return list(row["k"]) if row else []
