"""Daily purchase figures from a purchase feed read as a stream.

The feed is a folder of Parquet files that arrive in ``received_at`` order. ``readStream`` picks them up a few files per
micro-batch. Each batch stores its purchases sorted by day and then works out anew the figures of the days it has touched,
counting every ``purchase_id`` once; the latest figures of a day count. So no purchase is lost however late it comes, and
replays, also those of a batch that is tried again, change nothing. The checkpoint records finished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LATE_AFTER_SECONDS = 86400
PURCHASES = "purchase_id bigint, purchase_amount double, channel string, delay bigint, day date, batch bigint"
DAYS = "day date, purchases bigint, amount_total double, refunds bigint, channels bigint, late bigint, max_delay_us bigint"


def _delay_micros() -> F.Column:
    return F.expr("timestampdiff(MICROSECOND, purchase_ts, received_at)")


def _update_days(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark, purchases = batch.sparkSession, f"{out_dir}/purchases"
    rows = batch.select("purchase_id", "purchase_amount", "channel", _delay_micros().alias("delay"), F.to_date("purchase_ts").alias("day")).where("day IS NOT NULL")
    rows.repartitionByRange("day", "purchase_id").sortWithinPartitions("day").write.parquet(f"{purchases}/batch={batch_id}", mode="append")
    stored = spark.read.schema(PURCHASES).parquet(purchases)
    touched = [r["day"] for r in stored.where(F.col("batch") == batch_id).select("day").distinct().collect()]
    if not touched:
        return
    amount = F.col("purchase_amount")
    figures = stored.where(F.col("day").isin([F.lit(day) for day in touched])).dropDuplicates(["day", "purchase_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(amount).alias("amount_total"), F.count_if(amount < 0).alias("refunds"),
        F.count_distinct("channel").alias("channels"), F.count_if(F.col("delay") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        F.max("delay").alias("max_delay_us"))
    figures.write.parquet(f"{out_dir}/days/batch={batch_id}", mode="append")


def run_feed(spark: SparkSession, landing_dir: str, schema: T.StructType, out_dir: str, checkpoint_dir: str,
             files_per_batch: int = 1) -> None:
    """Process every file now in ``landing_dir`` (then stop), continuing from ``checkpoint_dir``. An empty feed gives no days."""
    spark.createDataFrame([], DAYS).write.parquet(f"{out_dir}/days/batch=-1", mode="append")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(lambda b, i: _update_days(b, i, out_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def _days(spark: SparkSession, out_dir: str) -> DataFrame:
    versions = spark.read.schema(f"{DAYS}, batch bigint").parquet(f"{out_dir}/days")
    return versions.groupBy("day").agg(F.max_by(F.struct(*versions.columns[1:-1]), "batch").alias("latest")).select("day", "latest.*")


def daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day: distinct purchases, amount total (NULL when no amount), refunds and distinct channels."""
    return _days(spark, out_dir).select("day", "purchases", "amount_total", "refunds", "channels")


def late_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day: distinct purchases, late ones (arrived more than a day after the event), share and
    largest delay in whole seconds."""
    return _days(spark, out_dir).select(
        "day", "purchases", "late", (F.col("late") * 100.0 / F.col("purchases")).alias("late_pct"),
        (F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a daily table (replacing the previous version) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
