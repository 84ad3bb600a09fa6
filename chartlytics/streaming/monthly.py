"""Streaming monthly popularity per track: best rank, chart days, top-50 flag.

Valid feed rows are aggregated by (market, id, month). A key's state is its
best rank and one bit for every day of the month that the track charted, so
repeats and re-scrapes never raise the day count, and a late row updates its own
month whenever it arrives; there is no watermark because no row may be
dropped. Every batch appends the new version of each key that it changed to a
log; the monthly table is the latest version per key, see
:func:`read_monthly_table`. A batch that is run again repeats its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlytics.functions.dates import month_start
from chartlytics.sources.feed import VALID, with_status
from chartlytics.streaming.ingest import read_feed_stream

KEYS = ["market", "id", "month"]
OUTPUT_SCHEMA = "market string, id string, month date, best_rank int, appearances long, popular int, version long"


def monthly_popularity(valid_rows: DataFrame) -> DataFrame:
    """One row per (market, id, month) of valid credit rows, streamed or not."""
    day = F.expr("shiftleft(1L, dayofmonth(chart_date))")
    return (
        valid_rows.groupBy("market", "id", month_start("chart_date").alias("month"))
        .agg(F.min("rank").alias("best_rank"), F.bit_count(F.bit_or(day)).cast("long").alias("appearances"))
        .withColumn("popular", (F.col("best_rank") <= 50).cast("int"))
    )


def start_monthly_popularity(
    spark: SparkSession,
    source: str,
    log_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from raw feed files to the monthly change log."""
    valid = with_status(read_feed_stream(spark, source, max_files_per_trigger)).filter(F.col("status") == VALID)

    def log_changes(changed: DataFrame, batch: int) -> None:
        changed.withColumn("version", F.lit(batch).cast("long")).write.mode("append").parquet(log_dir)

    writer = (
        monthly_popularity(valid)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .foreachBatch(log_changes)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_monthly_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The monthly table: the latest version of every (market, id, month) in the change log."""
    log = spark.read.schema(OUTPUT_SCHEMA).parquet(log_dir)
    latest = Window.partitionBy(*KEYS).orderBy(F.col("version").desc())
    return (
        log.withColumn("__rn", F.row_number().over(latest))
        .filter(F.col("__rn") == 1)
        .select("market", "id", "month", "best_rank", "appearances", "popular")
    )
