"""Contiguous, byte-balanced shards from prefix sums over partition totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlytics.llm.texts import read_table, saved


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` contiguous runs of nearly equal byte size.

    A document weighs its UTF-8 bytes plus one, so null and empty texts weigh
    one. Each input partition contributes one total; running sums over those
    totals give every document its global byte position without moving texts,
    and a document belongs to the shard that holds its middle byte.

    Returns one row per input row: the id column, ``size``, ``text_crc32``
    (null text counts as empty), ``shard`` from 0 and ``slot``, the gapless
    place within the shard. Repeated rows and ids are separate documents. More
    shards than documents leave some shards empty; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = saved(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "byte-shards",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = sized.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy("place")
    middle = 2 * (F.col("first_byte") + F.sum("size").over(within)) - F.col("size")
    placed = sized.join(starts, "part").select(
        id_col,
        "size",
        "text_crc32",
        F.floor(middle * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("first_row") + F.row_number().over(within) - 1).alias("row"),
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("shard_row"))
    return placed.join(firsts, "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("row") - F.col("shard_row")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return byte_shards(read_table(spark, folder, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
