"""What late chart rows and release crawls change in a written feature table.

A late row changes more than its own track: it moves the totals of its artist,
credit string and title, and may make a superstar. All tracks tied to one of
these are computed again from the whole feed, the others are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.operators.artists import CREDIT_SEPARATOR
from chartlytics.operators.entries import ENTRY_KEYS, first_credits, first_per
from chartlytics.operators.features import prepare_chart_features

SHARED = ("id", "title", "artists", "artist")


def _tie(kind: str, value) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), F.coalesce(value, F.lit("")).alias("value"))


def loudness_ranges(valid: DataFrame) -> DataFrame:
    """Per market, the ``range`` of loudness that entries are scaled by."""
    entries = first_per(first_credits(valid), ENTRY_KEYS)
    return entries.groupBy("market").agg(F.struct(F.min("loudness"), F.max("loudness")).alias("range"))


def changed_tracks(before: DataFrame, late: DataFrame, releases_before: DataFrame, releases: DataFrame) -> DataFrame:
    """The (market, id) whose features may differ once the valid rows ``late`` join those ``before``.

    These are the tracks that share an id, title, credit string or artist with a
    late row, those whose artist names a late top-5 artist, those with another
    release date, and all of a market whose range of loudness changed.
    """
    valid = before.unionByName(late)
    own = F.array(*(_tie(c, F.col(c)) for c in SHARED))
    members = F.transform(F.split(F.coalesce("artist", F.lit("")), CREDIT_SEPARATOR), lambda name: _tie("member", name))
    ties = valid.select("market", "id", F.explode(F.concat(own, members)).alias("tie")).select("market", "id", "tie.*").distinct()
    risen = F.when(F.col("rank") <= 5, F.array(_tie("member", F.col("artist")))).otherwise(F.array())
    causes = late.select("market", F.explode(F.concat(own, risen)).alias("tie")).select("market", "tie.*").distinct()
    tied = ties.join(causes, ["market", "kind", "value"], "left_semi").select("market", "id")

    tracks = valid.select("market", "id").distinct()
    old_dates = releases_before.select("track_id", F.col("release_date").alias("old_date"))
    moved = releases.join(old_dates, "track_id", "left").filter(~F.col("release_date").eqNullSafe(F.col("old_date")))
    redated = tracks.join(moved.select(F.col("track_id").alias("id")), "id", "left_semi").select("market", "id")

    old_ranges = loudness_ranges(before).withColumnRenamed("range", "old_range")
    rescaled = loudness_ranges(valid).join(old_ranges, "market", "left").filter(~F.col("range").eqNullSafe(F.col("old_range")))
    everywhere = tracks.join(rescaled.select("market"), "market", "left_semi")
    return tied.unionByName(redated).unionByName(everywhere).distinct()


def refreshed_features(
    old: DataFrame, tracks: DataFrame, valid: DataFrame, releases: DataFrame, entries: DataFrame | None = None
) -> DataFrame:
    """The feature table ``old`` with the rows of ``tracks`` computed again from all ``valid`` rows and their ``entries``."""
    fresh = prepare_chart_features(valid, releases, tracks=tracks, entries=entries)
    kept = old.join(tracks, ["market", "id"], "left_anti")
    # Rows kept from before have none of the continents that are new.
    columns = [F.col(c) if c in old.columns else F.lit(False).alias(c) for c in fresh.columns]
    return kept.select(*columns).unionByName(fresh)


def table_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row per entry that is ``added``, ``removed`` or ``changed``, with the columns that differ.

    Doubles differ when they are further apart than ``tolerance`` times the
    larger. An indicator column that one table lacks counts as false there.
    """
    doubles = {name for name, kind in new.dtypes if kind == "double"}
    columns = sorted({*old.columns, *new.columns} - set(ENTRY_KEYS))

    def side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(*(F.col(c) if c in df.columns else F.lit(False).alias(c) for c in columns))
        return df.select(*ENTRY_KEYS, values.alias(name))

    def differs(c: str) -> F.Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        same = a.eqNullSafe(b)
        if c in doubles:
            same = same | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return F.when(~same, F.lit(c))

    none = F.array().cast("array<string>")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = side(old, "old").join(side(new, "new"), ENTRY_KEYS, "full").withColumn("change", change)
    listed = F.when(F.col("change") == "changed", F.array_compact(F.array(*map(differs, columns)))).otherwise(none)
    return (
        both.withColumn("changed_columns", listed)
        .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .select(*ENTRY_KEYS, "change", "changed_columns")
    )
