"""Ordered de-duplication of credit rows into chart entries.

A chart delivers one row per credited artist, and entries can be delivered
more than once. ``first_credits`` keeps the first-delivered row (smallest
``src_pos``) per market, track, day and artist; ``chart_entries`` then keeps
the first of those per market, title, track and day, so the first-listed
artist of the first delivery describes the entry.

Both steps group on keys that contain (market, id), so rows hash-partitioned
on (market, id) (as :func:`chartlytics.sources.feed.valid_credits` leaves
them) run both windows without another shuffle. ``row_number() == 1`` lets
Spark apply a per-partition group limit before sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY_KEYS = ["market", "title", "id", "chart_date"]
CREDIT_KEYS = ["market", "id", "chart_date", "artist"]


def first_per(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("src_pos",)) -> DataFrame:
    """The first row of each ``keys`` group by ``order`` (ascending)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def first_credits(valid: DataFrame) -> DataFrame:
    """First-delivered credit row per (market, id, chart_date, artist)."""
    return first_per(valid, CREDIT_KEYS)


def chart_entries(valid: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per (market, title, id, chart_date), from the kept credit row.

    ``keep`` lists the extra columns carried from that row; by default
    src_pos, rank, points_total, artist, artists and continent.
    """
    extra = list(keep) if keep is not None else [
        "src_pos",
        "rank",
        "points_total",
        "artist",
        "artists",
        "continent",
    ]
    if "src_pos" not in extra:
        extra = ["src_pos"] + extra
    entries = first_per(first_credits(valid), ENTRY_KEYS)
    return entries.select(*ENTRY_KEYS, *extra)
