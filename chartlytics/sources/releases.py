"""Release dates from a crawl log, merged into a per-track release table.

A crawl is usable when its ``release_date`` parses as ``yyyy-MM-dd``,
``yyyy-MM`` (first day of that month) or ``yyyy`` (1 January); its precision
follows that layout, whatever the crawler reported. Per track the chosen crawl
is the usable one crawled last; ties go to the finer precision, then the
earlier date, then the smaller album type. Tracks without a usable crawl keep
one row with no date and the album type of their latest crawl.

The choice is the minimum of a total order over crawls, so merging new crawls
into an existing table gives the same table as recomputing from every crawl,
and repeated crawls change nothing. The stored table carries ``seen_at``, the
crawl time behind each row, so later merges can keep ordering unusable-only
tracks correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlytics.functions.dates import parse_partial_date, partial_date_precision
from chartlytics.schema import RELEASE_CRAWL_SCHEMA, RELEASE_SCHEMA
from chartlytics.session import table_path

RELEASE_COLUMNS = [f.name for f in RELEASE_SCHEMA.fields]

STORED_RELEASE_SCHEMA = T.StructType(
    RELEASE_SCHEMA.fields + [T.StructField("seen_at", T.TimestampType(), True)]
)


def track_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ``track_releases`` crawl log of a data folder."""
    return spark.read.schema(RELEASE_CRAWL_SCHEMA).parquet(table_path(folder, "track_releases"))


def _crawl_candidates(crawls: DataFrame) -> DataFrame:
    date = parse_partial_date("release_date")
    return crawls.select(
        "track_id",
        date.alias("release_date"),
        partial_date_precision("release_date").alias("release_date_precision"),
        "album_type",
        F.col("crawled_at").alias("seen_at"),
    )


def _table_candidates(existing: DataFrame) -> DataFrame:
    return existing.select(
        "track_id", "release_date", "release_date_precision", "album_type", "seen_at"
    )


def _choose(candidates: DataFrame) -> DataFrame:
    precision_rank = (
        F.when(F.col("release_date_precision") == "day", 0)
        .when(F.col("release_date_precision") == "month", 1)
        .otherwise(2)
    )
    order_key = F.struct(
        F.when(F.col("release_date").isNotNull(), 0).otherwise(1).alias("unusable"),
        (-F.unix_micros("seen_at")).alias("latest_first"),
        precision_rank.alias("finer_first"),
        F.col("release_date").alias("earlier_first"),
        F.col("album_type").alias("album_type"),
    )
    row = F.struct("release_date", "release_date_precision", "album_type", "seen_at")
    chosen = candidates.groupBy("track_id").agg(F.min_by(row, order_key).alias("c"))
    usable = F.col("c.release_date").isNotNull()
    return chosen.select(
        "track_id",
        F.col("c.release_date").alias("release_date"),
        F.col("c.release_date_precision").alias("release_date_precision"),
        F.col("c.album_type").alias("album_type"),
        F.when(usable, F.col("c.seen_at")).alias("crawled_at"),
        F.col("c.seen_at").alias("seen_at"),
    )


def upsert_release_dates(crawls: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge crawls into an existing release table (or an empty one).

    Returns the stored form (release columns plus ``seen_at``); select
    :data:`RELEASE_COLUMNS` for the release table users read.
    """
    candidates = _crawl_candidates(crawls)
    if existing is not None:
        candidates = candidates.unionByName(_table_candidates(existing))
    return _choose(candidates)


def release_dates(crawls: DataFrame) -> DataFrame:
    """The per-track release table users read, computed from every crawl."""
    return upsert_release_dates(crawls).select(*RELEASE_COLUMNS)


def write_release_table(table: DataFrame, path: str) -> str:
    """Write one version of the stored release table to a new folder."""
    table.select(*[f.name for f in STORED_RELEASE_SCHEMA.fields]).write.mode(
        "errorifexists"
    ).parquet(path)
    return path


def read_release_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_RELEASE_SCHEMA).parquet(path)
