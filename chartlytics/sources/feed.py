"""The raw chart feed: declared-schema reads, validation, quarantine, clean table.

A feed row is valid when its ``date`` parses strictly as ``dd/MM/yyyy`` to a
real calendar day, its ``rank`` is an integer from 1 to 200 and ``market``,
``id`` and ``title`` are present. Exact repeats (same ``src_pos``, every column
equal) collapse to one row; re-scraped credits, which differ in ``src_pos`` and
``ingested_at``, are all kept. Invalid rows go to the quarantine with the first
failing reason, checked in the order ``bad_date``, ``bad_rank``,
``missing_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlytics.functions.dates import parse_chart_date
from chartlytics.schema import CREDIT_COLUMNS, CREDIT_SCHEMA, RAW_COLUMNS, RAW_CREDIT_SCHEMA
from chartlytics.session import table_path

VALID = "valid"
REASONS = ("bad_date", "bad_rank", "missing_key")
#: Rows that a task takes at most, on average; it sorts them in about 100 MB.
TASK_ROWS = 1 << 17


def dealt(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` into as many partitions as ``total`` rows need.

    The session's own number of partitions stays the same however long the feed
    gets, and with it a task's memory would grow. It is used only while one
    round of tasks holds all rows.
    """
    needed = -(-total // TASK_ROWS)
    if needed <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(needed, *keys)


def read_raw_credits(spark: SparkSession, path: str) -> DataFrame:
    """Read the chart feed (Parquet) with the declared raw schema."""
    return spark.read.schema(RAW_CREDIT_SCHEMA).parquet(path)


def chart_credits(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ``chart_credits`` table of a data folder."""
    return read_raw_credits(spark, table_path(folder, "chart_credits"))


def failure_reason(chart_date: Column | None = None) -> Column:
    """First failing check of a raw row, or ``valid``."""
    d = parse_chart_date("date") if chart_date is None else chart_date
    rank = F.col("rank")
    return (
        F.when(d.isNull(), F.lit("bad_date"))
        .when(rank.isNull() | (rank < 1) | (rank > 200), F.lit("bad_rank"))
        .when(
            F.col("market").isNull() | F.col("id").isNull() | F.col("title").isNull(),
            F.lit("missing_key"),
        )
        .otherwise(F.lit(VALID))
    )


def with_status(raw: DataFrame) -> DataFrame:
    """``chart_date`` and ``status`` for every row as it comes, repeats included."""
    rows = raw.select(*RAW_COLUMNS).withColumn("chart_date", parse_chart_date("date"))
    return rows.withColumn("status", failure_reason(F.col("chart_date")))


def classify_credits(raw: DataFrame) -> DataFrame:
    """Collapse exact repeats and add ``chart_date`` and ``status`` to every row.

    Rows with the same ``src_pos`` are copies, so they meet in one partition and
    one of them is kept. Valid rows are dealt by track, invalid ones, which may
    lack an id, by their position, so that no group of them piles up.
    """
    position = F.when(F.col("status") != VALID, F.col("src_pos"))
    rows = dealt(with_status(raw).withColumn("invalid_pos", position), raw.count(), "market", "id", "invalid_pos")
    return rows.dropDuplicates(["market", "id", "invalid_pos", "src_pos"]).drop("invalid_pos")


def valid_credits(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """The clean credit rows of a raw feed, in the clean table's schema, without exact repeats.

    Invalid rows, and rows outside ``where``, which may use ``chart_date``, go
    before anything is shuffled. The rest is dealt by (market, id) once; the
    same partitioning serves every later per-track step (entry de-duplication,
    track sums, per-track lag windows). A track's rows are bounded by its chart
    days, so no partition key is hot.
    """
    valid = with_status(raw).filter(F.col("status") == VALID)
    kept = valid if where is None else valid.filter(where)
    return dealt(kept, raw.count(), "market", "id").dropDuplicates(["market", "id", "src_pos"]).select(*CREDIT_COLUMNS)


def quarantined_credits(raw: DataFrame) -> DataFrame:
    """Invalid distinct feed rows with their first failing reason."""
    return (
        classify_credits(raw)
        .filter(F.col("status") != VALID)
        .select(*RAW_COLUMNS, F.col("status").alias("reason"))
    )


def ingest_chart_feed(raw: DataFrame, out_dir: str) -> str:
    """Validate the feed and write clean rows and quarantine in one pass.

    The table at ``out_dir`` is partitioned by ``status``: ``status=valid``
    holds the clean credit table, the other partitions the quarantine. One
    write means one scan and one de-duplication of the feed. Returns
    ``out_dir``.
    """
    (
        classify_credits(raw)
        .select(*RAW_COLUMNS, "chart_date", "status")
        .write.mode("errorifexists")
        .partitionBy("status")
        .parquet(out_dir)
    )
    return out_dir


def _stored_schema() -> T.StructType:
    return T.StructType(
        RAW_CREDIT_SCHEMA.fields
        + [T.StructField("chart_date", T.DateType()), T.StructField("status", T.StringType())]
    )


def read_clean_credits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean credit table written by :func:`ingest_chart_feed`."""
    stored = spark.read.schema(_stored_schema()).parquet(table_dir).filter(F.col("status") == VALID)
    return dealt(stored.select(*CREDIT_COLUMNS), stored.count(), "market", "id")


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined rows written by :func:`ingest_chart_feed`, with ``reason``."""
    stored = spark.read.schema(_stored_schema()).parquet(table_dir)
    return stored.filter(F.col("status") != VALID).select(
        *RAW_COLUMNS, F.col("status").alias("reason")
    )


__all__ = [
    "CREDIT_SCHEMA",
    "chart_credits",
    "classify_credits",
    "dealt",
    "ingest_chart_feed",
    "quarantined_credits",
    "read_clean_credits",
    "read_quarantine",
    "read_raw_credits",
    "valid_credits",
]
