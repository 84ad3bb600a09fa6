"""Versions of the feature table, each made from the one before and the rows that came since."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.operators import features as FE
from chartlytics.operators import refresh
from chartlytics.session import new_run_dir
from chartlytics.sources import feed, releases


@dataclass(frozen=True)
class FeatureVersion:
    """Where a version of the feature table and what it was made from are written."""

    credits: tuple[str, ...]
    releases: str
    prepared: str


def valid_rows(spark: SparkSession, version: FeatureVersion) -> DataFrame:
    """All valid chart rows behind a version, each once."""
    parts = [feed.read_clean_credits(spark, path) for path in version.credits]
    if len(parts) == 1:
        return parts[0]
    return reduce(DataFrame.unionByName, parts).repartition("market", "id").dropDuplicates(["market", "id", "src_pos"])


def written_entries(spark: SparkSession, valid: DataFrame, path: str) -> DataFrame:
    """The chart entries behind the features of ``valid`` rows, found once and written at ``path``."""
    entries = FE.model_entries(valid)
    entries.write.parquet(path)
    return spark.read.schema(entries.schema).parquet(path)


def first_version(spark: SparkSession, credits: DataFrame, crawls: DataFrame) -> FeatureVersion:
    """Compute the feature table from raw chart rows and release crawls, and write it with its inputs."""
    run = new_run_dir(spark, "features")
    clean = feed.ingest_chart_feed(credits, f"{run}/credits")
    dates = releases.write_release_table(releases.upsert_release_dates(crawls), f"{run}/releases")
    valid = feed.read_clean_credits(spark, clean)
    entries = written_entries(spark, valid, f"{run}/entries")
    prepared = FE.prepare_chart_features(valid, releases.read_release_table(spark, dates), entries=entries)
    return FeatureVersion((clean,), dates, FE.write_prepared_features(prepared, f"{run}/prepared"))


def next_version(spark: SparkSession, last: FeatureVersion, credits: DataFrame, crawls: DataFrame) -> tuple[FeatureVersion, DataFrame]:
    """Take later raw chart rows and crawls into a new version; the last one stays as it is.

    Also returns the (market, id) whose rows were computed again.
    """
    run = new_run_dir(spark, "features")
    clean = feed.ingest_chart_feed(credits, f"{run}/credits")
    old_dates = releases.read_release_table(spark, last.releases)
    dates = releases.write_release_table(releases.upsert_release_dates(crawls, old_dates), f"{run}/releases")
    new = FeatureVersion((*last.credits, clean), dates, f"{run}/prepared")
    release = releases.read_release_table(spark, dates)
    late = feed.read_clean_credits(spark, clean)
    refresh.changed_tracks(valid_rows(spark, last), late, old_dates, release).write.parquet(f"{run}/tracks")
    tracks = spark.read.schema("market string, id string").parquet(f"{run}/tracks")
    old = FE.read_prepared_features(spark, last.prepared)
    valid = valid_rows(spark, new)
    entries = written_entries(spark, valid, f"{run}/entries")
    FE.write_prepared_features(refresh.refreshed_features(old, tracks, valid, release, entries), new.prepared)
    return new, tracks


def refresh_chart_features(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """What the chart rows and crawls from ``cutoff`` on change in the feature table of those before."""
    credits, crawls = feed.chart_credits(spark, folder), releases.track_releases(spark, folder)
    arrived, crawled = F.col("ingested_at"), F.col("crawled_at")
    old = first_version(spark, credits.filter(arrived < cutoff), crawls.filter(crawled < cutoff))
    new, tracks = next_version(spark, old, credits.filter(arrived >= cutoff), crawls.filter(crawled >= cutoff))
    # Other tracks are copied, so only these can differ.
    before, after = (
        FE.read_prepared_features(spark, v.prepared).join(tracks, ["market", "id"], "left_semi") for v in (old, new)
    )
    return refresh.table_changes(before, after)
