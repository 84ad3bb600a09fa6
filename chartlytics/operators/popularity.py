"""Popularity labels, calendar lags, the next-month target and fixed-offset lags.

A title is popular when any of its entries in the market reached 151 points
(rank 50 or better), over its whole history. The monthly panel value of a
track is the popularity of its entry with the largest ``src_pos`` in that
calendar month. Calendar lags look exactly k months back: a skipped month
gives 0, never the last value seen, so they are range frames on a month
index rather than row lags.

Lag windows partition by (market, id): a partition holds one track's entries,
which is bounded by the number of chart days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions.dates import day_number, month_end, month_index, month_label

POPULAR_POINTS = 151


def title_popularity(entries: DataFrame, min_points: int = POPULAR_POINTS) -> DataFrame:
    """Per (market, title): the largest points_total and its 0/1 popularity label."""
    return (
        entries.groupBy("market", "title")
        .agg(F.max("points_total").alias("max_points"))
        .withColumn(
            "popularity",
            F.when(F.col("max_points") >= min_points, 1).otherwise(0).cast("int"),
        )
    )


def with_popularity(entries: DataFrame, min_points: int = POPULAR_POINTS) -> DataFrame:
    """Entries with the ``popularity`` of their exact title attached."""
    labels = title_popularity(entries, min_points).select("market", "title", "popularity")
    return entries.join(labels, ["market", "title"], "left")


def monthly_popularity(entries: DataFrame, min_points: int = POPULAR_POINTS) -> DataFrame:
    """Per (market, id, month_label): largest points that month and whether it reached the top 50."""
    return (
        entries.withColumn("month_label", month_label("chart_date"))
        .groupBy("market", "id", "month_label")
        .agg(F.max("points_total").alias("max_points"))
        .withColumn(
            "popular_in_month",
            F.when(F.col("max_points") >= min_points, 1).otherwise(0).cast("int"),
        )
    )


def _panel_frame(order_col: str, offset: int):
    return (
        Window.partitionBy("market", "id").orderBy(order_col).rangeBetween(offset, offset)
    )


def calendar_popularity_lags(entries: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    """Add ``popularity_lag_k`` for each k and ``target`` (one month ahead).

    ``entries`` must carry ``popularity`` and ``src_pos``. Each value is the
    panel value of the track exactly k calendar months away, 0 when the track
    has no entry in that month.
    """
    df = entries.withColumn("__m", month_index("chart_date"))
    value = F.max_by("popularity", "src_pos")
    cols = {
        f"popularity_lag_{k}": F.coalesce(value.over(_panel_frame("__m", -k)), F.lit(0)).cast(
            "int"
        )
        for k in lags
    }
    cols["target"] = F.coalesce(value.over(_panel_frame("__m", 1)), F.lit(0)).cast("int")
    return df.withColumns(cols).drop("__m")


def day_offset_lags(entries: DataFrame, delta: int = 30) -> DataFrame:
    """Add ``lag_<delta>`` and ``target_<delta>``: popularity exactly ``delta`` days away."""
    df = entries.withColumn("__d", day_number("chart_date"))
    value = F.max_by("popularity", "src_pos")
    return df.withColumns(
        {
            f"lag_{delta}": F.coalesce(value.over(_panel_frame("__d", -delta)), F.lit(0)).cast(
                "int"
            ),
            f"target_{delta}": F.coalesce(
                value.over(_panel_frame("__d", delta)), F.lit(0)
            ).cast("int"),
        }
    ).drop("__d")


def row_lags_30day(entries: DataFrame, lags=(1, 2, 3), days: int = 30) -> DataFrame:
    """Row lags of popularity per track, kept only inside the matching 30-day window.

    ``row_lag_k`` is the popularity k entries earlier (by chart_date, then
    src_pos), kept when chart_date lies in [month_end - days*k, month_end -
    days*(k-1)], else 0.
    """
    w = Window.partitionBy("market", "id").orderBy("chart_date", "src_pos")
    end = month_end("chart_date")
    cols = {}
    for k in lags:
        inside = (F.col("chart_date") >= F.date_sub(end, days * k)) & (
            F.col("chart_date") <= F.date_sub(end, days * (k - 1))
        )
        cols[f"row_lag_{k}"] = (
            F.when(inside, F.coalesce(F.lag("popularity", k).over(w), F.lit(0)))
            .otherwise(F.lit(0))
            .cast("int")
        )
    return entries.withColumns(cols)


def popularity_panel(entries: DataFrame) -> DataFrame:
    """Per (market, id, month): the panel value and the next month's value."""
    panel = (
        entries.withColumn("__m", month_index("chart_date"))
        .groupBy("market", "id", "__m")
        .agg(
            F.max_by("popularity", "src_pos").alias("value"),
            F.min("chart_date").alias("__d"),
        )
    )
    nxt = Window.partitionBy("market", "id").orderBy("__m").rangeBetween(1, 1)
    return panel.select(
        "market",
        "id",
        month_label("__d").alias("month_label"),
        F.col("value").cast("int").alias("value"),
        F.coalesce(F.max("value").over(nxt), F.lit(0)).cast("int").alias("next_value"),
    )


def monthly_popular_next_summary(entries: DataFrame) -> DataFrame:
    """Per (market, month_label): charting tracks, popular ones, and those popular again next month."""
    return (
        popularity_panel(entries)
        .groupBy("market", "month_label")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count_if(F.col("value") == 1).cast("long").alias("popular_tracks"),
            F.count_if((F.col("value") == 1) & (F.col("next_value") == 1))
            .cast("long")
            .alias("popular_again"),
        )
    )
