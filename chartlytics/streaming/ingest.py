"""Streaming ingestion of the chart feed into the clean credit table.

Feed files are read in arrival order (the file source takes them by
modification time). Every batch is classified exactly as in batch ingestion
and appended, partitioned by ``status`` and by the month of arrival. Copies of
a row share their arrival time, so a batch is compared only with the stored
rows of its own arrival months: a repeat delivered weeks later adds nothing, a
late row is never dropped, and no stream state grows with the feed. A batch
that is run again after a stop finds the rows that it had stored and adds the
rest. The result is the same table and quarantine as batch ingestion of the
whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlytics.schema import RAW_CREDIT_SCHEMA
from chartlytics.sources.feed import with_status


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(RAW_CREDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def append_new_rows(batch: DataFrame, table_dir: str) -> None:
    """Append the rows of ``batch`` whose ``src_pos`` the table at ``table_dir`` does not hold yet."""
    spark = batch.sparkSession
    arrived = F.coalesce(F.date_format("ingested_at", "yyyyMM").cast("int"), F.lit(0))
    rows = with_status(batch).withColumn("arrived", arrived).dropDuplicates(["src_pos"])
    months = [r.arrived for r in batch.select(arrived.alias("arrived")).distinct().collect()]
    # Without columns this only makes the folder, so that the first batch finds an empty table.
    spark.createDataFrame([], "src_pos long").write.mode("append").parquet(table_dir)
    stored = spark.read.schema("src_pos long, status string, arrived int").parquet(table_dir)
    known = stored.filter(F.col("arrived").isin(months)).select("src_pos")
    rows.join(known, "src_pos", "left_anti").write.mode("append").partitionBy("status", "arrived").parquet(table_dir)


def start_chart_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream; returns the running query.

    With ``available_now`` the query processes every file present, in
    batches of ``max_files_per_trigger`` files, and stops.
    """
    rows = read_feed_stream(spark, source, max_files_per_trigger)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _: append_new_rows(batch, table_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
