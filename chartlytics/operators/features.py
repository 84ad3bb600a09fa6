"""The model-ready feature table: one row per market, title, track and chart day.

Order of work, all within each market:

1. keep the first-delivered credit per (id, chart_date, artist), then the
   first per (title, id, chart_date): the chart entries;
2. attach artist features of the kept row's artist (superstar, top-50 count),
   the track's summed artist points and its title's popularity;
3. add calendar lags and the next-month target from the monthly panel;
4. scale loudness per market, binarize instrumentalness, one-hot continent and
   convert chart and release dates to epoch seconds.

Artist-level inputs are computed from every valid credit row, duplicates
included, before de-duplication: these features describe the whole feed, not single entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlytics.functions.dates import epoch_seconds, month_label
from chartlytics.functions.scaling import min_max_scale
from chartlytics.operators.artists import DEFAULT_CUTOFF, artist_avg_points, artist_features
from chartlytics.operators.entries import ENTRY_KEYS, first_credits, first_per
from chartlytics.operators.popularity import calendar_popularity_lags, title_popularity
from chartlytics.schema import PREPARED_SCHEMA

ENTRY_VALUES = [
    "src_pos",
    "rank",
    "points_total",
    "artist",
    "continent",
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "valence",
]


def one_hot_name(prefix: str, value: str) -> str:
    """Indicator column name: lower case, spaces as underscores."""
    return f"{prefix}_{value.lower().replace(' ', '_')}"


def distinct_categories(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a categorical column; each becomes a column of its own."""
    rows = df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col).collect()
    return [r[0] for r in rows]


def one_hot(df: DataFrame, col: str, prefix: str, values: list[str]) -> DataFrame:
    """One boolean column per category name; the source column is kept.

    Values that differ only in case or in spaces for underscores share a name and a column.
    """
    spellings: dict[str, list[str]] = {}
    for v in values:
        spellings.setdefault(one_hot_name(prefix, v), []).append(v)
    return df.withColumns({name: F.coalesce(F.col(col).isin(same), F.lit(False)) for name, same in spellings.items()})


def model_entries(valid: DataFrame) -> DataFrame:
    """The chart entries of valid credit rows, with the columns that features are made from."""
    return first_per(first_credits(valid), ENTRY_KEYS).select(*ENTRY_KEYS, *ENTRY_VALUES)


def prepare_chart_features(
    valid: DataFrame,
    releases: DataFrame,
    cutoff=DEFAULT_CUTOFF,
    continents: list[str] | None = None,
    tracks: DataFrame | None = None,
    entries: DataFrame | None = None,
) -> DataFrame:
    """The whole feature job from valid credit rows and the per-track release table.

    With ``tracks`` (market, id) only their rows are returned. Totals of
    artists, titles and markets still come from all valid rows. The entries are
    read several times; ``entries`` takes written ones (:func:`model_entries`).
    """
    firsts = first_credits(valid)
    entries = model_entries(valid) if entries is None else entries
    if continents is None:
        continents = distinct_categories(entries, "continent")
    labels = title_popularity(entries).select("market", "title", "popularity")
    entries = min_max_scale(entries, ["loudness"], by=["market"], suffix="_normalized")
    if tracks is not None:
        firsts = firsts.join(tracks, ["market", "id"], "left_semi")
        entries = entries.join(tracks, ["market", "id"], "left_semi")

    artists = artist_features(valid, cutoff).select(
        F.col("market").alias("__market"), F.col("artist").alias("__artist"), "superstar", "top50_counts"
    )
    # Entries without an artist share the counts of all rows without one.
    same_artist = (F.col("market") == F.col("__market")) & F.col("artist").eqNullSafe(F.col("__artist"))
    avg = artist_avg_points(valid).select("market", "artists", "artist_avg_points")
    release = releases.select(F.col("track_id").alias("id"), "release_date")
    # Release dates join one row per market and track, so that a track that
    # charts in every market does not bring all its days to one task.
    track_values = (
        firsts.select("market", "id", "artists")
        .join(avg, ["market", "artists"], "left")
        .groupBy("market", "id")
        .agg(F.coalesce(F.sum("artist_avg_points"), F.lit(0.0)).alias("artist_points"))
        .join(release, ["id"], "left")
    )

    df = (
        entries.join(artists, same_artist, "left")
        .drop("__market", "__artist")
        .join(labels, ["market", "title"], "left")
        .join(track_values, ["market", "id"], "left")
    )
    df = calendar_popularity_lags(df)
    df = one_hot(df, "continent", "continent", continents)
    df = df.withColumns(
        {
            "month_label": month_label("chart_date"),
            "instrumentalness_binary": F.when(F.col("instrumentalness") > 0, 1)
            .otherwise(0)
            .cast("int"),
            "superstar": F.coalesce(F.col("superstar"), F.lit(False)),
            "top50_counts": F.coalesce(F.col("top50_counts"), F.lit(0)).cast("long"),
            "epoch": epoch_seconds("chart_date"),
            "release_epoch": epoch_seconds("release_date"),
        }
    )
    columns = [f.name for f in PREPARED_SCHEMA.fields if not f.name.startswith("continent_")]
    hot = dict.fromkeys(one_hot_name("continent", v) for v in continents)
    pos = columns.index("instrumentalness_binary") + 1
    return df.select(*columns[:pos], *hot, *columns[pos:])


def write_prepared_features(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write the prepared table (Parquet by default, CSV with a header on request)."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_prepared_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload the prepared table with the continent columns that it was written with.

    Other formats carry their schema. A CSV file's columns are matched by the
    names in its header: continent indicators are boolean, the rest as declared.
    """
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    reader = spark.read.option("header", True)
    types = {f.name: f.dataType for f in PREPARED_SCHEMA.fields}
    names = reader.csv(path).columns
    schema = T.StructType([T.StructField(n, types.get(n, T.BooleanType())) for n in names])
    return reader.schema(schema).csv(path)


def release_gap_days(entries: DataFrame, releases: DataFrame) -> DataFrame:
    """Entries with their track's chosen release date and chart_date - release_date in days.

    Release dates are looked up once per market and track, so that a track that
    charts in every market does not bring all its days to one task.
    """
    release = releases.select(F.col("track_id").alias("id"), "release_date")
    tracks = entries.select("market", "id").distinct().join(release, ["id"], "left")
    return entries.join(tracks, ["market", "id"], "left").withColumn("gap_days", F.datediff("chart_date", "release_date"))
