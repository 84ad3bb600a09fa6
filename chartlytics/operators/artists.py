"""Artist features: average points, superstar flags, top-50 counts, track points.

All are aggregates at a coarse grain (credit string, artist, track) joined back
where needed. Aggregations run with map-side partial aggregation, so an artist
holding a large share of all rows never lands in one task as raw rows; the
joins back are left to adaptive execution, which broadcasts small feature
tables and splits skewed partitions at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.operators.entries import first_credits

DEFAULT_CUTOFF = "2023-05-31"
# Pieces of a credit string are separated by exactly comma and space.
CREDIT_SEPARATOR = ", "


def _before(cutoff) -> F.Column:
    cut = cutoff if isinstance(cutoff, _dt.date) else _dt.date.fromisoformat(str(cutoff))
    return F.col("chart_date") < F.lit(cut)


def artist_avg_points(valid: DataFrame) -> DataFrame:
    """Mean ``points_ind`` per (market, artists) credit string, with its row count."""
    return (
        valid.filter(F.col("artists").isNotNull())
        .groupBy("market", "artists")
        .agg(
            F.avg("points_ind").alias("artist_avg_points"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def top50_counts(valid: DataFrame, cutoff=DEFAULT_CUTOFF, max_rank: int = 50) -> DataFrame:
    """Rows with rank <= ``max_rank`` before the cutoff, per (market, artist); 0 if none."""
    hit = (F.col("rank") <= max_rank) & _before(cutoff)
    return valid.groupBy("market", "artist").agg(
        F.count_if(hit).cast("long").alias("top50_counts")
    )


def _superstar_from(artists: DataFrame) -> DataFrame:
    """Flag artist values whose pieces match a member of the market's set.

    ``artists`` has one row per (market, artist) and a boolean ``is_member``.
    """
    members = artists.filter("is_member").select("market", F.col("artist").alias("piece"))
    pieces = artists.select(
        "market", "artist", F.explode(F.split("artist", CREDIT_SEPARATOR)).alias("piece")
    )
    matched = (
        pieces.join(members, ["market", "piece"], "left_semi").select("market", "artist").distinct()
    )
    return artists.join(
        matched.withColumn("superstar", F.lit(True)), ["market", "artist"], "left"
    ).withColumn("superstar", F.coalesce(F.col("superstar"), F.lit(False)))


def superstar_flags(valid: DataFrame, cutoff=DEFAULT_CUTOFF, max_rank: int = 5) -> DataFrame:
    """Per (market, artist): true when a piece of the artist value reached the top ``max_rank``.

    The superstar set holds the whole artist values seen at rank <= max_rank
    before the cutoff; probes split the artist value on ``", "``, so a member
    whose own name contains that separator does not match its own rows.
    """
    artists = valid.groupBy("market", "artist").agg(
        F.max(F.coalesce((F.col("rank") <= max_rank) & _before(cutoff), F.lit(False))).alias(
            "is_member"
        )
    )
    return _superstar_from(artists).select("market", "artist", "superstar")


def artist_features(
    valid: DataFrame,
    cutoff=DEFAULT_CUTOFF,
    superstar_rank: int = 5,
    top_rank: int = 50,
) -> DataFrame:
    """``superstar`` and ``top50_counts`` per (market, artist) from one aggregation."""
    before = _before(cutoff)
    artists = valid.groupBy("market", "artist").agg(
        F.max(F.coalesce((F.col("rank") <= superstar_rank) & before, F.lit(False))).alias(
            "is_member"
        ),
        F.count_if((F.col("rank") <= top_rank) & before).cast("long").alias("top50_counts"),
    )
    return _superstar_from(artists).select("market", "artist", "superstar", "top50_counts")


def track_artist_points(valid: DataFrame) -> DataFrame:
    """Sum of credited artists' average points over a track's whole chart life.

    Counts the first-delivered row per (market, id, chart_date, artist); null
    averages are skipped and a track with none gets 0.
    """
    avg = artist_avg_points(valid).select("market", "artists", "artist_avg_points")
    kept = first_credits(valid).select("market", "id", "artists")
    return (
        kept.join(avg, ["market", "artists"], "left")
        .groupBy("market", "id")
        .agg(F.coalesce(F.sum("artist_avg_points"), F.lit(0.0)).alias("artist_points"))
    )


def point_in_time_artist_features(valid: DataFrame, top_rank: int = 50) -> DataFrame:
    """Leak-free top-50 counts and artist points: each row sees strictly earlier days only.

    Both are running sums over a daily aggregate (one row per artist-day or
    track-day), so a window partition holds at most one row per chart day.
    """
    earlier = Window.orderBy("chart_date").rowsBetween(Window.unboundedPreceding, -1)

    artist_days = (
        valid.filter(F.col("artist").isNotNull())
        .groupBy("market", "artist", "chart_date")
        .agg(F.count_if(F.col("rank") <= top_rank).cast("long").alias("n"))
        .withColumn(
            "pit_top50_counts",
            F.coalesce(
                F.sum("n").over(earlier.partitionBy("market", "artist")), F.lit(0)
            ).cast("long"),
        )
        .drop("n")
    )
    track_days = (
        first_credits(valid)
        .groupBy("market", "id", "chart_date")
        .agg(F.sum("points_ind").alias("p"))
        .withColumn(
            "pit_artist_points",
            F.coalesce(F.sum("p").over(earlier.partitionBy("market", "id")), F.lit(0.0)),
        )
        .drop("p")
    )
    return (
        valid.select("src_pos", "market", "id", "artist", "chart_date")
        .join(artist_days, ["market", "artist", "chart_date"], "left")
        .join(track_days, ["market", "id", "chart_date"], "left")
        .select(
            "src_pos",
            "market",
            "id",
            "artist",
            "chart_date",
            F.coalesce("pit_top50_counts", F.lit(0)).cast("long").alias("pit_top50_counts"),
            F.coalesce("pit_artist_points", F.lit(0.0)).alias("pit_artist_points"),
        )
    )
