"""Chart lifecycle: debuts, exits, tenure, appearance counts and feature trends.

These run on credit rows (one per credited artist) unless stated, so a
multi-artist song weighs more in counts and means. First and last rows per
title are ``min_by`` aggregates keyed by (date, src_pos), which aggregate
partially before the shuffle instead of sorting every row of a title.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.functions.dates import quarter_start
from chartlytics.operators.profile import bucket_counts, share_table
from chartlytics.schema import AUDIO_FEATURES


def _date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def first_appearances(valid: DataFrame) -> DataFrame:
    """Per (market, title): the earliest row (ties: smallest src_pos) as the debut."""
    row = F.struct(
        F.col("chart_date").alias("debut_date"),
        F.col("rank").alias("debut_rank"),
        F.col("points_total").alias("debut_points"),
        F.col("id").alias("debut_id"),
    )
    return (
        valid.groupBy("market", "title")
        .agg(F.min_by(row, F.struct("chart_date", "src_pos")).alias("d"))
        .select("market", "title", "d.*")
    )


def last_appearances(valid: DataFrame) -> DataFrame:
    """Per (market, title): the latest row (ties: smallest src_pos); its points are exit points."""
    row = F.struct(
        F.col("chart_date").alias("exit_date"),
        F.col("rank").alias("exit_rank"),
        F.col("points_total").alias("exit_points"),
    )
    key = F.struct((-F.unix_date("chart_date")).alias("latest"), F.col("src_pos"))
    return (
        valid.groupBy("market", "title")
        .agg(F.min_by(row, key).alias("d"))
        .select("market", "title", "d.*")
    )


def value_distribution(df: DataFrame, col: str, by: Sequence[str] = ("market",)) -> DataFrame:
    """Rows per value of ``col`` within ``by`` and their share."""
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    return share_table(counts, by)


def debut_rank_summary(debuts: DataFrame) -> DataFrame:
    """Per market: titles, mean and median debut rank, percent debuting in the top 50 and at 1."""
    r = F.col("debut_rank")
    return debuts.groupBy("market").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg(r).alias("mean_debut_rank"),
        F.percentile(r, 0.5).alias("median_debut_rank"),
        (100.0 * F.avg((r <= 50).cast("double"))).alias("pct_top50"),
        (100.0 * F.avg((r == 1).cast("double"))).alias("pct_rank1"),
    )


def clipped_year_tenure(valid: DataFrame, year: int = 2022) -> DataFrame:
    """Distribution of lifetime spans clamped to one year, in weeks (days / 7)."""
    lo, hi = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    spans = valid.groupBy("market", "id").agg(
        F.greatest(F.min("chart_date"), F.lit(lo)).alias("first"),
        F.least(F.max("chart_date"), F.lit(hi)).alias("last"),
    )
    kept = spans.withColumn("weeks", F.datediff("last", "first") / 7.0).filter(
        (F.col("first") <= F.lit(hi)) & (F.col("weeks") > 0)
    )
    return value_distribution(kept, "weeks")


def top_span_weeks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: (last - first chart_date) / 7 + 1, so a single day is 1."""
    return df.groupBy(*keys).agg(
        (F.datediff(F.max("chart_date"), F.min("chart_date")) / 7.0 + 1.0).alias("weeks")
    )


def yearly_top50_tenure(valid: DataFrame, first_year: int = 2017, last_year: int = 2022, max_rank: int = 50) -> DataFrame:
    """Per year: distribution of top-50 spans in weeks, both end weeks counted."""
    top = valid.filter(
        (F.col("rank") <= max_rank) & F.year("chart_date").between(first_year, last_year)
    ).withColumn("year", F.year("chart_date"))
    return value_distribution(top_span_weeks(top, ["market", "year", "id"]), "weeks", ("market", "year"))


def tenure_shares(
    valid: DataFrame,
    start="2017-01-01",
    end="2022-12-31",
    long_weeks: float = 48,
    max_rank: int = 50,
) -> DataFrame:
    """Per market: percent of tracks whose top-50 span is one day, and above ``long_weeks``."""
    top = valid.filter(
        (F.col("rank") <= max_rank) & F.col("chart_date").between(F.lit(_date(start)), F.lit(_date(end)))
    )
    spans = top_span_weeks(top, ["market", "id"])
    return spans.groupBy("market").agg(
        F.count(F.lit(1)).alias("tracks"),
        (100.0 * F.avg((F.col("weeks") == 1).cast("double"))).alias("pct_one"),
        (100.0 * F.avg((F.col("weeks") > long_weeks).cast("double"))).alias("pct_long"),
    )


def mean_rank_distribution(valid: DataFrame) -> DataFrame:
    """Distribution of titles by mean rank rounded half to even."""
    means = valid.groupBy("market", "title").agg(
        F.bround(F.avg("rank"), 0).cast("int").alias("mean_rank")
    )
    return value_distribution(means, "mean_rank")


def _feature_means(df: DataFrame, keys: Sequence[str], features: Sequence[str], with_n: bool) -> DataFrame:
    """Per ``keys`` group, mean (and non-null count) of every feature, in long form."""
    aggs = []
    for f in features:
        aggs.append(F.avg(f).alias(f"{f}__mean"))
        if with_n:
            aggs.append(F.count(f).alias(f"{f}__n"))
    wide = df.groupBy(*keys).agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"{f}__mean").alias("mean"),
            *([F.col(f"{f}__n").alias("n")] if with_n else []),
        )
        for f in features
    ]
    return wide.select(*keys, F.explode(F.array(*structs)).alias("__r")).select(*keys, "__r.*")


def rank_tier(rank_col: str = "rank") -> F.Column:
    """'top50' for ranks 1-50, 'rest' for 51-200."""
    return F.when(F.col(rank_col) <= 50, "top50").otherwise("rest")


def tier_quarterly_trends(valid: DataFrame, features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Quarterly mean and count of raw features, top-50 tier against ranks 51-200."""
    df = valid.withColumns({"quarter": quarter_start("chart_date"), "tier": rank_tier()})
    return _feature_means(df, ["market", "quarter", "tier"], features, with_n=True)


def season_trends(valid: DataFrame, features: Sequence[str] = AUDIO_FEATURES, max_rank: int = 50) -> DataFrame:
    """Yearly means of top-50 rows in summer (April-June) and winter (October-December)."""
    m = F.month("chart_date")
    season = F.when(m.between(4, 6), "summer").when(m.between(10, 12), "winter")
    df = (
        valid.filter(F.col("rank") <= max_rank)
        .withColumns({"season": season, "year": F.year("chart_date")})
        .filter(F.col("season").isNotNull())
    )
    return _feature_means(df, ["market", "year", "season"], features, with_n=False)


def normalized_quarterly_trends(valid: DataFrame, features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Quarterly means of features min-max scaled over all valid rows."""
    from chartlytics.functions.scaling import min_max_scale

    scaled = min_max_scale(valid.select("market", "chart_date", *features), features)
    df = scaled.withColumn("quarter", quarter_start("chart_date"))
    return _feature_means(df, ["market", "quarter"], features, with_n=False)


def rows_per_title(valid: DataFrame, keys: Sequence[str] = ("market", "title")) -> DataFrame:
    return valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def appearance_histogram(valid: DataFrame) -> DataFrame:
    """Titles per row count in unit bins 1 .. m-1, the last bin also holding m; empty bins kept."""
    counts = rows_per_title(valid)
    top = counts.groupBy("market").agg(F.max("n").alias("m")).withColumn(
        "last_bin", F.greatest(F.col("m") - 1, F.lit(1))
    )
    binned = (
        counts.join(top, ["market"], "inner")
        .withColumn("bin_start", F.least(F.col("n"), F.col("last_bin")).cast("int"))
        .groupBy("market", "bin_start")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )
    grid = top.select("market", F.explode(F.sequence(F.lit(1), F.col("last_bin").cast("int"))).alias("bin_start"))
    return grid.join(binned, ["market", "bin_start"], "left").select(
        "market", "bin_start", F.coalesce("n_titles", F.lit(0)).cast("long").alias("n_titles")
    )


# Left-closed edges for titles' credit-row counts.
WIDE_EDGES = (0, 10, 50, 100, 500, 1000, 3500)
NARROW_EDGES = (1, 2, 3, 4, 5)


def appearance_count_buckets(valid: DataFrame, edge_sets=None) -> DataFrame:
    """Titles per left-closed bucket of row counts, per market and edge set; empty buckets kept."""
    edge_sets = edge_sets or {"wide": WIDE_EDGES, "narrow": NARROW_EDGES}
    counts = rows_per_title(valid)
    out = None
    for name, edges in edge_sets.items():
        part = bucket_counts(counts, "n", list(edges), by=["market"], closed="left").select(
            "market",
            F.lit(name).alias("edge_set"),
            F.col("lower").cast("int").alias("lower"),
            F.col("upper").cast("int").alias("upper"),
            F.col("n").alias("n_titles"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def yearly_appearance_buckets(valid: DataFrame, width: int = 10, top: int = 360) -> DataFrame:
    """Per year: titles per right-closed bucket (0, 10], ..., (350, 360]; larger counts dropped."""
    counts = rows_per_title(valid.withColumn("year", F.year("chart_date")), ("market", "year", "title"))
    edges = list(range(0, top + 1, width))
    return bucket_counts(counts, "n", edges, by=["market", "year"], closed="right").select(
        "market",
        "year",
        F.col("lower").cast("int").alias("lower"),
        F.col("upper").cast("int").alias("upper"),
        F.col("n").alias("n_titles"),
    )


def top_titles(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k titles with most rows per market, ties by title; a per-market top-k."""
    counts = rows_per_title(valid)
    w = Window.partitionBy("market").orderBy(F.col("n").desc(), F.col("title").asc())
    return (
        counts.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("market", "position", "title", "n")
    )


def longest_chart_stay(valid: DataFrame) -> DataFrame:
    """Per market: every (title, artists) pair whose first-to-last span is the market's longest."""
    spans = (
        valid.filter(F.col("artists").isNotNull())
        .groupBy("market", "title", "artists")
        .agg(F.min("chart_date").alias("first_date"), F.max("chart_date").alias("last_date"))
        .withColumn("stay_days", F.datediff("last_date", "first_date"))
    )
    longest = spans.groupBy("market").agg(F.max("stay_days").alias("stay_days"))
    return spans.join(longest, ["market", "stay_days"], "left_semi").select(
        "market", "title", "artists", "first_date", "last_date", "stay_days"
    )


def track_lifecycle_summary(valid: DataFrame, top_rank: int = 50) -> DataFrame:
    """Per market and track: first and last chart day, span, days charted, best rank, top-50 days.

    Credit rows first collapse to one row per track and day (its best rank
    that day), so a multi-artist track counts each day once; both steps group
    within the (market, id) keys and need no distinct count.
    """
    days = valid.groupBy("market", "id", "chart_date").agg(F.min("rank").alias("__best"))
    return days.groupBy("market", "id").agg(
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        F.datediff(F.max("chart_date"), F.min("chart_date")).alias("span_days"),
        F.count(F.lit(1)).alias("days_charted"),
        F.min("__best").alias("best_rank"),
        F.count_if(F.col("__best") <= top_rank).alias("top50_days"),
    )
