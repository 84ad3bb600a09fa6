"""Jobs over the chart feed: ingestion, entries, artist and popularity features.

Each job reads the raw tables of a data folder and returns its result. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.functions.dates import month_label as month_label_of
from chartlytics.operators import artists as A
from chartlytics.operators import entries as E
from chartlytics.operators import features as FE
from chartlytics.operators import popularity as P
from chartlytics.plans import refresh
from chartlytics.plans.sqlparts import (
    ENTRIES_CTE,
    POPULAR_ENTRIES_CTE,
    VALID_CREDITS_CTE,
    with_ctes,
)
from chartlytics.schema import CREDIT_COLUMNS
from chartlytics.session import new_run_dir
from chartlytics.sources import feed, releases

ENTRY_KEY_COLS = ["market", "title", "id", "chart_date"]


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid credit rows of a folder's raw feed."""
    return feed.valid_credits(feed.chart_credits(spark, folder))


def entries_of(spark: SparkSession, folder: str, keep=None) -> DataFrame:
    return E.chart_entries(valid_rows(spark, folder), keep)


def popular_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Chart entries with their title's popularity attached."""
    return P.with_popularity(entries_of(spark, folder))


# --- ingestion -------------------------------------------------------------


def ingest_chart_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw feed, write clean rows and quarantine, return the clean table."""
    out = feed.ingest_chart_feed(feed.chart_credits(spark, folder), new_run_dir(spark, "credits"))
    return feed.read_clean_credits(spark, out)


INGEST_CHART_FEED_SQL = with_ctes(VALID_CREDITS_CTE, body="SELECT * FROM valid")


def upsert_release_dates(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Merge a folder's crawls into the release table at ``current``, write the new version and return it.

    Without ``current`` the table starts empty. The old version stays as it is.
    """
    existing = releases.read_release_table(spark, current) if current else None
    merged = releases.upsert_release_dates(releases.track_releases(spark, folder), existing)
    path = releases.write_release_table(merged, new_run_dir(spark, "releases"))
    return releases.read_release_table(spark, path).select(*releases.RELEASE_COLUMNS)


RELEASES_CTE = """
crawls AS (
  SELECT track_id, album_type, crawled_at,
    CASE
      WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}')
        THEN CAST(try_strptime(release_date || '-01', '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(release_date, '[0-9]{4}')
        THEN CAST(try_strptime(release_date || '-01-01', '%Y-%m-%d') AS DATE)
    END AS rd,
    CASE length(release_date) WHEN 10 THEN 'day' WHEN 7 THEN 'month' ELSE 'year' END AS prec
  FROM track_releases
),
chosen AS (
  SELECT track_id, rd, prec, album_type, crawled_at FROM crawls
  QUALIFY row_number() OVER (
    PARTITION BY track_id
    ORDER BY (rd IS NULL), crawled_at DESC,
             CASE prec WHEN 'day' THEN 0 WHEN 'month' THEN 1 ELSE 2 END,
             rd, album_type NULLS FIRST) = 1
),
releases AS (
  SELECT track_id, rd AS release_date,
         CASE WHEN rd IS NULL THEN NULL ELSE prec END AS release_date_precision,
         album_type,
         CASE WHEN rd IS NULL THEN NULL ELSE crawled_at END AS crawled_at
  FROM chosen
)"""

UPSERT_RELEASE_DATES_SQL = with_ctes(RELEASES_CTE, body="SELECT * FROM releases")


# --- entries ---------------------------------------------------------------


def chart_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (market, title, id, chart_date) from the first delivered credit."""
    return entries_of(spark, folder)


CHART_ENTRIES_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
SELECT market, title, id, chart_date, src_pos, rank, points_total, artist, artists, continent
FROM entries""",
)


def chart_entries_in_period(
    spark: SparkSession,
    folder: str,
    year: int | None = 2022,
    quarter: int | None = 2,
    start=None,
    end=None,
) -> DataFrame:
    """Entries in one period: an inclusive date range, a year, or a year and quarter."""
    if start is not None or end is not None:
        lo = _dt.date.fromisoformat(str(start)) if start is not None else _dt.date.min
        hi = _dt.date.fromisoformat(str(end)) if end is not None else _dt.date.max
    elif quarter is not None:
        lo = _dt.date(year, 3 * quarter - 2, 1)
        hi = (_dt.date(year + (quarter == 4), (3 * quarter) % 12 + 1, 1)) - _dt.timedelta(days=1)
    else:
        lo, hi = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    # An entry's credits share its chart day, so the period can go first.
    inside = F.col("chart_date").between(F.lit(lo), F.lit(hi))
    return E.chart_entries(feed.valid_credits(feed.chart_credits(spark, folder), inside)).select(*ENTRY_KEY_COLS, "rank")


CHART_ENTRIES_IN_PERIOD_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
SELECT market, title, id, chart_date, rank FROM entries
WHERE chart_date BETWEEN DATE '2022-04-01' AND DATE '2022-06-30'""",
)


def rank_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and distinct tracks per market, chart day and rank tier."""
    tier = F.when(F.col("rank") <= 50, "top50").otherwise("rest")
    return (
        entries_of(spark, folder)
        .withColumn("tier", tier)
        .groupBy("market", "chart_date", "tier")
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("id").alias("tracks"))
    )


RANK_BAND_COUNTS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
SELECT market, chart_date, CASE WHEN rank <= 50 THEN 'top50' ELSE 'rest' END AS tier,
       count(*) AS entries, count(DISTINCT id) AS tracks
FROM entries GROUP BY ALL""",
)


def drop_positive_loudness_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of tracks whose loudness is never above 0 dB."""
    valid = valid_rows(spark, folder)
    loud = valid.filter(F.col("loudness") > 0).select("market", "id")
    return valid.join(loud, ["market", "id"], "left_anti").select(*CREDIT_COLUMNS)


DROP_POSITIVE_LOUDNESS_TRACKS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
SELECT * FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM valid o WHERE o.market = v.market AND o.id = v.id AND o.loudness > 0)""",
)


# --- artist features --------------------------------------------------------


def artist_avg_points(spark: SparkSession, folder: str) -> DataFrame:
    """Mean individual points per (market, credit string)."""
    return A.artist_avg_points(valid_rows(spark, folder))


ARTIST_AVG_POINTS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
SELECT market, artists, avg(points_ind) AS artist_avg_points, count(*) AS n_rows
FROM valid WHERE artists IS NOT NULL GROUP BY market, artists""",
)


def superstar_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per (market, artist): whether a piece of the artist value reached the top 5 before the cutoff."""
    return A.superstar_flags(valid_rows(spark, folder))


SUPERSTAR_FLAGS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, members AS (
  SELECT DISTINCT market, artist AS member FROM valid
  WHERE rank <= 5 AND chart_date < DATE '2023-05-31' AND artist IS NOT NULL
),
artists AS (SELECT DISTINCT market, artist FROM valid)
SELECT a.market, a.artist,
       EXISTS (SELECT 1 FROM members m
               WHERE m.market = a.market
                 AND list_contains(string_split(a.artist, ', '), m.member)) AS superstar
FROM artists a""",
)


def top50_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (market, artist): top-50 rows before the global cutoff, duplicates included."""
    return A.top50_counts(valid_rows(spark, folder))


TOP50_COUNTS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
SELECT market, artist,
       count(*) FILTER (WHERE rank <= 50 AND chart_date < DATE '2023-05-31') AS top50_counts
FROM valid GROUP BY market, artist""",
)


def track_artist_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per (market, id): summed average points of the track's credits over its chart life."""
    return A.track_artist_points(valid_rows(spark, folder))


TRACK_ARTIST_POINTS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
, avgp AS (
  SELECT market, artists, avg(points_ind) AS a FROM valid
  WHERE artists IS NOT NULL GROUP BY market, artists
)
SELECT f.market, f.id, coalesce(sum(p.a), 0.0) AS artist_points
FROM firsts f LEFT JOIN avgp p ON p.market = f.market AND p.artists = f.artists
GROUP BY f.market, f.id""",
)


def point_in_time_artist_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid row: top-50 count and artist points over strictly earlier chart days."""
    return A.point_in_time_artist_features(valid_rows(spark, folder))


POINT_IN_TIME_ARTIST_FEATURES_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
, ad AS (
  SELECT market, artist, chart_date, count(*) FILTER (WHERE rank <= 50) AS n
  FROM valid WHERE artist IS NOT NULL GROUP BY ALL
),
td AS (SELECT market, id, chart_date, sum(points_ind) AS p FROM firsts GROUP BY ALL)
SELECT v.src_pos, v.market, v.id, v.artist, v.chart_date,
  coalesce((SELECT sum(n) FROM ad WHERE ad.market = v.market AND ad.artist = v.artist
            AND ad.chart_date < v.chart_date), 0)::BIGINT AS pit_top50_counts,
  coalesce((SELECT sum(p) FROM td WHERE td.market = v.market AND td.id = v.id
            AND td.chart_date < v.chart_date), 0.0) AS pit_artist_points
FROM valid v""",
)


# --- popularity ------------------------------------------------------------------


def title_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per (market, title): the largest points and whether it ever reached the top 50."""
    return P.title_popularity(entries_of(spark, folder))


TITLE_POPULARITY_SQL = with_ctes(
    VALID_CREDITS_CTE, ENTRIES_CTE, POPULAR_ENTRIES_CTE, body="SELECT * FROM titles"
)


def monthly_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per (market, id, month): the largest points and whether the track reached the top 50 that month."""
    return P.monthly_popularity(entries_of(spark, folder))


MONTHLY_POPULARITY_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
SELECT market, id, strftime(chart_date, '%Y-%m') AS month_label, max(points_total) AS max_points,
       CASE WHEN max(points_total) >= 151 THEN 1 ELSE 0 END AS popular_in_month
FROM entries GROUP BY ALL""",
)


def calendar_popularity_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry: popularity 1, 2 and 3 calendar months earlier and the next month's target."""
    return P.calendar_popularity_lags(popular_entries(spark, folder)).select(
        *ENTRY_KEY_COLS, "popularity_lag_1", "popularity_lag_2", "popularity_lag_3", "target"
    )


PANEL_CTE = """
popm AS (SELECT *, year(chart_date) * 12 + month(chart_date) - 1 AS m FROM pop),
panel AS (
  SELECT market, id, m, arg_max(popularity, src_pos) AS v,
         strftime(min(chart_date), '%Y-%m') AS month_label
  FROM popm GROUP BY market, id, m
)"""

CALENDAR_POPULARITY_LAGS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    POPULAR_ENTRIES_CTE,
    PANEL_CTE,
    body="""
SELECT p.market, p.title, p.id, p.chart_date,
  CAST(coalesce(l1.v, 0) AS INTEGER) AS popularity_lag_1,
  CAST(coalesce(l2.v, 0) AS INTEGER) AS popularity_lag_2,
  CAST(coalesce(l3.v, 0) AS INTEGER) AS popularity_lag_3,
  CAST(coalesce(n.v, 0) AS INTEGER) AS target
FROM popm p
LEFT JOIN panel l1 ON l1.market = p.market AND l1.id = p.id AND l1.m = p.m - 1
LEFT JOIN panel l2 ON l2.market = p.market AND l2.id = p.id AND l2.m = p.m - 2
LEFT JOIN panel l3 ON l3.market = p.market AND l3.id = p.id AND l3.m = p.m - 3
LEFT JOIN panel n ON n.market = p.market AND n.id = p.id AND n.m = p.m + 1""",
)


def day_offset_lags(spark: SparkSession, folder: str, delta: int = 30) -> DataFrame:
    """Per entry: popularity of the track's entries exactly ``delta`` days before and after."""
    return P.day_offset_lags(popular_entries(spark, folder), delta).select(
        *ENTRY_KEY_COLS, f"lag_{delta}", f"target_{delta}"
    )


DAY_OFFSET_LAGS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    POPULAR_ENTRIES_CTE,
    body="""
, days AS (
  SELECT market, id, chart_date, arg_max(popularity, src_pos) AS v FROM pop GROUP BY ALL
)
SELECT p.market, p.title, p.id, p.chart_date,
  CAST(coalesce(b.v, 0) AS INTEGER) AS lag_30,
  CAST(coalesce(a.v, 0) AS INTEGER) AS target_30
FROM pop p
LEFT JOIN days b ON b.market = p.market AND b.id = p.id AND b.chart_date = p.chart_date - 30
LEFT JOIN days a ON a.market = p.market AND a.id = p.id AND a.chart_date = p.chart_date + 30""",
)


def row_lags_30day(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry: row lags of popularity kept inside their 30-day windows before month end."""
    return P.row_lags_30day(popular_entries(spark, folder)).select(
        *ENTRY_KEY_COLS, "row_lag_1", "row_lag_2", "row_lag_3"
    )


ROW_LAGS_30DAY_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    POPULAR_ENTRIES_CTE,
    body="""
, l AS (
  SELECT market, title, id, chart_date, last_day(chart_date) AS me,
    lag(popularity, 1) OVER w AS p1, lag(popularity, 2) OVER w AS p2, lag(popularity, 3) OVER w AS p3
  FROM pop WINDOW w AS (PARTITION BY market, id ORDER BY chart_date, src_pos)
)
SELECT market, title, id, chart_date,
  CAST(CASE WHEN chart_date BETWEEN me - 30 AND me THEN coalesce(p1, 0) ELSE 0 END AS INTEGER) AS row_lag_1,
  CAST(CASE WHEN chart_date BETWEEN me - 60 AND me - 30 THEN coalesce(p2, 0) ELSE 0 END AS INTEGER) AS row_lag_2,
  CAST(CASE WHEN chart_date BETWEEN me - 90 AND me - 60 THEN coalesce(p3, 0) ELSE 0 END AS INTEGER) AS row_lag_3
FROM l""",
)


def monthly_popular_next_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (market, month): charting tracks, popular tracks, and tracks popular again next month."""
    return P.monthly_popular_next_summary(popular_entries(spark, folder))


MONTHLY_POPULAR_NEXT_SUMMARY_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    POPULAR_ENTRIES_CTE,
    PANEL_CTE,
    body="""
SELECT a.market, a.month_label, count(*) AS tracks,
       count(*) FILTER (WHERE a.v = 1) AS popular_tracks,
       count(*) FILTER (WHERE a.v = 1 AND b.v = 1) AS popular_again
FROM panel a LEFT JOIN panel b ON b.market = a.market AND b.id = a.id AND b.m = a.m + 1
GROUP BY a.market, a.month_label""",
)


# --- releases and the feature table --------------------------------------------


def release_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry: the chosen release date and days from release to chart date."""
    chosen = releases.release_dates(releases.track_releases(spark, folder))
    return FE.release_gap_days(entries_of(spark, folder), chosen).select(
        *ENTRY_KEY_COLS, "release_date", "gap_days"
    )


RELEASE_GAP_DAYS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    RELEASES_CTE,
    body="""
SELECT e.market, e.title, e.id, e.chart_date, r.release_date,
       CAST(e.chart_date - r.release_date AS INTEGER) AS gap_days
FROM entries e LEFT JOIN releases r ON r.track_id = e.id""",
)


def prepared_features(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The feature table written at ``table``, or a new one made from the raw tables of ``folder``."""
    if table is None:
        raw = feed.chart_credits(spark, folder), releases.track_releases(spark, folder)
        table = refresh.first_version(spark, *raw).prepared
    return FE.read_prepared_features(spark, table)


def prepare_chart_features(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feature job: one model-ready row per market, title, track and chart day."""
    return prepared_features(spark, folder)


PREPARE_CHART_FEATURES_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    POPULAR_ENTRIES_CTE,
    PANEL_CTE,
    RELEASES_CTE,
    body="""
, members AS (
  SELECT DISTINCT market, artist AS member FROM valid
  WHERE rank <= 5 AND chart_date < DATE '2023-05-31' AND artist IS NOT NULL
),
arts AS (
  SELECT market, artist,
         count(*) FILTER (WHERE rank <= 50 AND chart_date < DATE '2023-05-31') AS top50_counts
  FROM valid GROUP BY market, artist
),
star AS (
  SELECT a.market, a.artist, a.top50_counts,
         EXISTS (SELECT 1 FROM members m WHERE m.market = a.market
                 AND list_contains(string_split(a.artist, ', '), m.member)) AS superstar
  FROM arts a
),
avgp AS (
  SELECT market, artists, avg(points_ind) AS a FROM valid
  WHERE artists IS NOT NULL GROUP BY market, artists
),
tp AS (
  SELECT f.market, f.id, coalesce(sum(p.a), 0.0) AS artist_points
  FROM firsts f LEFT JOIN avgp p ON p.market = f.market AND p.artists = f.artists
  GROUP BY f.market, f.id
),
loud AS (SELECT market, min(loudness) AS lo, max(loudness) AS hi FROM entries GROUP BY market)
SELECT p.market, p.title, p.id, p.chart_date, p.rank, p.continent, p.points_total,
  p.danceability, p.energy, p.speechiness, p.acousticness, p.valence,
  coalesce(s.superstar, false) AS superstar,
  coalesce(s.top50_counts, 0) AS top50_counts,
  tp.artist_points,
  strftime(p.chart_date, '%Y-%m') AS month_label,
  p.popularity,
  CAST(coalesce(l1.v, 0) AS INTEGER) AS popularity_lag_1,
  CAST(coalesce(l2.v, 0) AS INTEGER) AS popularity_lag_2,
  CAST(coalesce(l3.v, 0) AS INTEGER) AS popularity_lag_3,
  CAST(coalesce(n.v, 0) AS INTEGER) AS target,
  CASE WHEN p.loudness IS NULL THEN NULL WHEN ld.hi = ld.lo THEN 0.0
       ELSE (p.loudness - ld.lo) / (ld.hi - ld.lo) END AS loudness_normalized,
  CASE WHEN p.instrumentalness > 0 THEN 1 ELSE 0 END AS instrumentalness_binary,
  coalesce(p.continent = 'Africa', false) AS continent_africa,
  coalesce(p.continent = 'Asia', false) AS continent_asia,
  coalesce(p.continent = 'Europe', false) AS continent_europe,
  coalesce(p.continent = 'Latin America', false) AS continent_latin_america,
  coalesce(p.continent = 'Middle East', false) AS continent_middle_east,
  coalesce(p.continent = 'North America', false) AS continent_north_america,
  coalesce(p.continent = 'Oceania', false) AS continent_oceania,
  CAST(epoch(CAST(p.chart_date AS TIMESTAMP)) AS BIGINT) AS epoch,
  CAST(epoch(CAST(r.release_date AS TIMESTAMP)) AS BIGINT) AS release_epoch
FROM popm p
LEFT JOIN star s ON s.market = p.market AND s.artist = p.artist
LEFT JOIN tp ON tp.market = p.market AND tp.id = p.id
LEFT JOIN loud ld ON ld.market = p.market
LEFT JOIN releases r ON r.track_id = p.id
LEFT JOIN panel l1 ON l1.market = p.market AND l1.id = p.id AND l1.m = p.m - 1
LEFT JOIN panel l2 ON l2.market = p.market AND l2.id = p.id AND l2.m = p.m - 2
LEFT JOIN panel l3 ON l3.market = p.market AND l3.id = p.id AND l3.m = p.m - 3
LEFT JOIN panel n ON n.market = p.market AND n.id = p.id AND n.m = p.m + 1""",
)
