"""Jobs that profile the chart: column profile, statistics, distributions,
chart lifecycle, appearance counts and feature trends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.functions.scaling import min_max_scale
from chartlytics.operators import lifecycle as L
from chartlytics.operators import profile as PR
from chartlytics.operators import splines
from chartlytics.plans.chart import entries_of, prepared_features, valid_rows
from chartlytics.plans.sqlparts import ENTRIES_CTE, VALID_CREDITS_CTE, with_ctes
from chartlytics.schema import AUDIO_FEATURES, RAW_CREDIT_SCHEMA
from chartlytics.sources import feed


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


# --- profiles --------------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-null and null counts of every raw feed column, before validation."""
    return PR.column_profile(feed.chart_credits(spark, folder))


COLUMN_PROFILE_SQL = _union(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) - count({f.name}) AS nulls FROM chart_credits"
    for f in RAW_CREDIT_SCHEMA.fields
)


def describe_audio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the seven audio features."""
    return PR.describe(valid_rows(spark, folder), AUDIO_FEATURES)


DESCRIBE_AUDIO_FEATURES_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body=_union(
        f"SELECT '{f}' AS feature, count({f}) AS count, avg({f}) AS mean, stddev_samp({f}) AS std, "
        f"min({f}) AS min, quantile_cont({f}, 0.25) AS q25, quantile_cont({f}, 0.5) AS q50, "
        f"quantile_cont({f}, 0.75) AS q75, max({f}) AS max FROM valid"
        for f in AUDIO_FEATURES
    ),
)


def approx_describe_audio(spark: SparkSession, folder: str) -> DataFrame:
    """As describe_audio_features with approximate quartiles for very large histories."""
    return PR.approx_describe(valid_rows(spark, folder), AUDIO_FEATURES)


def audio_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of the seven audio features."""
    return PR.box_stats(valid_rows(spark, folder), AUDIO_FEATURES)


AUDIO_BOX_STATS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body=_union(
        f"""SELECT '{f}' AS feature, q.q1, q.med AS median, q.q3,
  (SELECT min({f}) FROM valid WHERE {f} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max({f}) FROM valid WHERE {f} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  (SELECT count(*) FROM valid WHERE {f} < q.q1 - 1.5 * (q.q3 - q.q1) OR {f} > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM (SELECT quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.5) AS med, quantile_cont({f}, 0.75) AS q3 FROM valid) q"""
        for f in AUDIO_FEATURES
    ),
)


def value_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each continent value among a market's chart entries."""
    return PR.frequency(entries_of(spark, folder), "continent", ["market"], value_name="value")


VALUE_FREQUENCY_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
SELECT market, continent AS value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM entries GROUP BY market, continent""",
)


def density_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Density histogram of debut ranks per market in equal-width bins."""
    debuts = L.first_appearances(valid_rows(spark, folder))
    return PR.density_histogram(debuts, "debut_rank", ["market"], bins)


DEBUTS_CTE = """
debut_rows AS (
  SELECT market, title,
         arg_min({'d': chart_date, 'r': rank, 'p': points_total, 'i': id}, (chart_date, src_pos)) AS row
  FROM valid GROUP BY market, title
),
debuts AS (
  SELECT market, title, row.d AS debut_date, row.r AS debut_rank, row.p AS debut_points, row.i AS debut_id
  FROM debut_rows
)"""

DENSITY_HISTOGRAM_SQL = with_ctes(
    VALID_CREDITS_CTE,
    DEBUTS_CTE,
    body="""
, st AS (
  SELECT market, count(*) AS total,
    CASE WHEN max(debut_rank) = min(debut_rank) THEN min(debut_rank) - 0.5 ELSE CAST(min(debut_rank) AS DOUBLE) END AS lo,
    CASE WHEN max(debut_rank) = min(debut_rank) THEN 1.0 / 100 ELSE (max(debut_rank) - min(debut_rank)) / 100.0 END AS w
  FROM debuts GROUP BY market
),
c AS (
  SELECT d.market, least(CAST(floor((d.debut_rank - st.lo) / st.w) AS INTEGER) + 1, 100) AS bin, count(*) AS n
  FROM debuts d JOIN st USING (market) GROUP BY ALL
)
SELECT st.market, CAST(b.bin AS INTEGER) AS bin, st.lo + (b.bin - 1) * st.w AS lower, st.lo + b.bin * st.w AS upper,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (st.total * st.w) AS density
FROM st CROSS JOIN range(1, 101) AS b(bin)
LEFT JOIN c ON c.market = st.market AND c.bin = b.bin""",
)


def chart_catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, entries, distinct tracks, titles, artists and date range per market."""
    valid = valid_rows(spark, folder)
    from chartlytics.operators.entries import chart_entries as _entries

    return PR.catalog_stats(valid, _entries(valid, ["src_pos"]))


CHART_CATALOG_STATS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    ENTRIES_CTE,
    body="""
SELECT v.market, count(*) AS credit_rows,
       (SELECT count(*) FROM entries e WHERE e.market = v.market) AS entries,
       count(DISTINCT id) AS tracks, count(DISTINCT title) AS titles, count(DISTINCT artist) AS artists,
       min(chart_date) AS first_date, max(chart_date) AS last_date, count(DISTINCT chart_date) AS chart_days
FROM valid v GROUP BY v.market""",
)


def approx_catalog_size(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct tracks, titles and artists per market and year."""
    return PR.approx_catalog_size(valid_rows(spark, folder))


def audio_kde_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density curves of min-max scaled audio features, top-50 rows against the rest."""
    valid = valid_rows(spark, folder)
    scaled = min_max_scale(valid.select("rank", *AUDIO_FEATURES), AUDIO_FEATURES)
    long = scaled.select(
        L.rank_tier().alias("tier"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in AUDIO_FEATURES])
        ).alias("x"),
    ).select("x.feature", "tier", "x.v")
    return PR.gaussian_kde(long, "v", ["feature", "tier"]).select(
        "feature", "tier", F.col("point").cast("int").alias("point"), "x", "density"
    )


AUDIO_KDE_BY_TIER_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, mm AS (SELECT """
    + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in AUDIO_FEATURES)
    + """ FROM valid),
long AS ("""
    + _union(
        f"""SELECT '{f}' AS feature, CASE WHEN rank <= 50 THEN 'top50' ELSE 'rest' END AS tier,
  CASE WHEN {f} IS NULL THEN NULL WHEN hi_{f} = lo_{f} THEN 0.0 ELSE ({f} - lo_{f}) / (hi_{f} - lo_{f}) END AS v
FROM valid, mm"""
        for f in AUDIO_FEATURES
    )
    + """),
st AS (
  SELECT feature, tier, count(v) AS n, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS lo, max(v) AS hi
  FROM long WHERE v IS NOT NULL GROUP BY feature, tier HAVING count(v) >= 2
),
g AS (
  SELECT feature, tier, n, h, CAST(p.point AS INTEGER) AS point,
         lo - 3 * h + p.point * ((hi - lo + 6 * h) / 199) AS x
  FROM st CROSS JOIN range(0, 200) AS p(point) WHERE h > 0
),
cnt AS (SELECT feature, tier, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY ALL)
SELECT g.feature, g.tier, g.point, g.x,
       sum(cnt.c * exp(-pow(g.x - cnt.v, 2) / (2 * pow(g.h, 2)))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN cnt ON cnt.feature = g.feature AND cnt.tier = g.tier
GROUP BY g.feature, g.tier, g.point, g.x, g.n, g.h""",
)


def smoothed_debut_distribution(spark: SparkSession, folder: str, points: int = 300) -> DataFrame:
    """Not-a-knot cubic spline through each market's debut-points shares, on an even grid."""
    dist = debut_points_distribution(spark, folder)
    return splines.smooth_distribution(dist, "debut_points", "share", ["market"], points)


# The prepared numeric and boolean columns whose pairwise correlations are reported.
CORRELATION_COLUMNS = [
    "rank",
    "points_total",
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "valence",
    "superstar",
    "artist_points",
    "popularity",
    "popularity_lag_1",
    "target",
    "loudness_normalized",
    "instrumentalness_binary",
]


def feature_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between prepared numeric and boolean features, long form."""
    prepared = prepared_features(spark, folder)
    cols = CORRELATION_COLUMNS + [c for c in prepared.columns if c.startswith("continent_")]
    return PR.correlation_matrix(prepared, cols)


def _correlation_sql() -> str:
    from chartlytics.plans.chart import PREPARE_CHART_FEATURES_SQL
    from chartlytics.schema import CONTINENTS

    cols = CORRELATION_COLUMNS + ["continent_" + c.lower().replace(" ", "_") for c in CONTINENTS]
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = ", ".join(
        f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n{k}, corr({a}, {b}) AS r{k}"
        for k, (a, b) in enumerate(pairs)
    )
    rows = []
    for k, (a, b) in enumerate(pairs):
        r = f"CASE WHEN n{k} < 2 OR isnan(r{k}) THEN NULL ELSE r{k} END"
        rows.append(f"SELECT '{a}' AS x, '{b}' AS y, n{k} AS n, {r} AS r FROM agg")
        if a != b:
            rows.append(f"SELECT '{b}' AS x, '{a}' AS y, n{k} AS n, {r} AS r FROM agg")
    return (
        "WITH prepared AS MATERIALIZED (\n" + PREPARE_CHART_FEATURES_SQL.strip() + "\n),\n"
        + f"p AS (SELECT {casts} FROM prepared),\nagg AS MATERIALIZED (SELECT {aggs} FROM p)\n"
        + _union(rows)
    )


FEATURE_CORRELATION_MATRIX_SQL = _correlation_sql()


# --- lifecycle --------------------------------------------------------------


def first_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's debut row per market."""
    return L.first_appearances(valid_rows(spark, folder))


FIRST_APPEARANCES_SQL = with_ctes(VALID_CREDITS_CTE, DEBUTS_CTE, body="SELECT * FROM debuts")


def last_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's final row per market: exit date, rank and points."""
    return L.last_appearances(valid_rows(spark, folder))


EXITS_CTE = """
exit_rows AS (
  SELECT market, title,
         arg_min({'d': chart_date, 'r': rank, 'p': points_total}, (-(chart_date - DATE '1970-01-01'), src_pos)) AS row
  FROM valid GROUP BY market, title
),
exits AS (SELECT market, title, row.d AS exit_date, row.r AS exit_rank, row.p AS exit_points FROM exit_rows)"""

LAST_APPEARANCES_SQL = with_ctes(VALID_CREDITS_CTE, EXITS_CTE, body="SELECT * FROM exits")


def debut_points_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of titles per debut points value per market."""
    return L.value_distribution(first_appearances(spark, folder), "debut_points")


DEBUT_POINTS_DISTRIBUTION_SQL = with_ctes(
    VALID_CREDITS_CTE,
    DEBUTS_CTE,
    body="""
SELECT market, debut_points, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM debuts GROUP BY market, debut_points""",
)


def debut_rank_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median debut rank and percentages debuting in the top 50 and at 1."""
    return L.debut_rank_summary(first_appearances(spark, folder))


DEBUT_RANK_SUMMARY_SQL = with_ctes(
    VALID_CREDITS_CTE,
    DEBUTS_CTE,
    body="""
SELECT market, count(*) AS titles, avg(debut_rank) AS mean_debut_rank,
       quantile_cont(debut_rank, 0.5) AS median_debut_rank,
       100.0 * avg(CASE WHEN debut_rank <= 50 THEN 1.0 ELSE 0.0 END) AS pct_top50,
       100.0 * avg(CASE WHEN debut_rank = 1 THEN 1.0 ELSE 0.0 END) AS pct_rank1
FROM debuts GROUP BY market""",
)


def exit_points_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of titles per exit points value per market."""
    return L.value_distribution(last_appearances(spark, folder), "exit_points")


EXIT_POINTS_DISTRIBUTION_SQL = with_ctes(
    VALID_CREDITS_CTE,
    EXITS_CTE,
    body="""
SELECT market, exit_points, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM exits GROUP BY market, exit_points""",
)


def clipped_year_tenure(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """Distribution of track tenure in weeks within one year, lifetime dates clamped to it."""
    return L.clipped_year_tenure(valid_rows(spark, folder), year)


CLIPPED_YEAR_TENURE_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, s AS (
  SELECT market, id, greatest(min(chart_date), DATE '2022-01-01') AS f, least(max(chart_date), DATE '2022-12-31') AS l
  FROM valid GROUP BY market, id
),
k AS (SELECT market, (l - f) / 7.0 AS weeks FROM s WHERE f <= DATE '2022-12-31' AND (l - f) / 7.0 > 0)
SELECT market, weeks, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM k GROUP BY market, weeks""",
)


def yearly_top50_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: distribution of top-50 spans in weeks, both end weeks counted."""
    return L.yearly_top50_tenure(valid_rows(spark, folder))


YEARLY_TOP50_TENURE_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, s AS (
  SELECT market, CAST(year(chart_date) AS INTEGER) AS year, id, (max(chart_date) - min(chart_date)) / 7.0 + 1 AS weeks
  FROM valid WHERE rank <= 50 AND year(chart_date) BETWEEN 2017 AND 2022 GROUP BY ALL
)
SELECT market, year, weeks, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY market, year) AS share
FROM s GROUP BY market, year, weeks""",
)


def tenure_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of tracks whose top-50 span is one day and above 48 weeks, 2017-2022."""
    return L.tenure_shares(valid_rows(spark, folder))


TENURE_SHARES_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, s AS (
  SELECT market, id, (max(chart_date) - min(chart_date)) / 7.0 + 1 AS weeks
  FROM valid WHERE rank <= 50 AND chart_date BETWEEN DATE '2017-01-01' AND DATE '2022-12-31' GROUP BY ALL
)
SELECT market, count(*) AS tracks,
       100.0 * avg(CASE WHEN weeks = 1 THEN 1.0 ELSE 0.0 END) AS pct_one,
       100.0 * avg(CASE WHEN weeks > 48 THEN 1.0 ELSE 0.0 END) AS pct_long
FROM s GROUP BY market""",
)


def mean_rank_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of titles by mean rank rounded half to even."""
    return L.mean_rank_distribution(valid_rows(spark, folder))


MEAN_RANK_DISTRIBUTION_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, m AS (SELECT market, title, CAST(round_even(avg(rank), 0) AS INTEGER) AS mean_rank FROM valid GROUP BY ALL)
SELECT market, mean_rank, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM m GROUP BY market, mean_rank""",
)


def tier_quarterly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly feature means per market, top-50 tier against ranks 51-200."""
    return L.tier_quarterly_trends(valid_rows(spark, folder))


TIER_QUARTERLY_TRENDS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body=_union(
        f"""SELECT market, CAST(date_trunc('quarter', chart_date) AS DATE) AS quarter,
  CASE WHEN rank <= 50 THEN 'top50' ELSE 'rest' END AS tier, '{f}' AS feature, avg({f}) AS mean, count({f}) AS n
FROM valid GROUP BY 1, 2, 3"""
        for f in AUDIO_FEATURES
    ),
)


def season_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly top-50 feature means in summer (April-June) and winter (October-December)."""
    return L.season_trends(valid_rows(spark, folder))


SEASON_TRENDS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, s AS (
  SELECT *, CASE WHEN month(chart_date) BETWEEN 4 AND 6 THEN 'summer'
                 WHEN month(chart_date) BETWEEN 10 AND 12 THEN 'winter' END AS season
  FROM valid WHERE rank <= 50
)
"""
    + _union(
        f"""SELECT market, CAST(year(chart_date) AS INTEGER) AS year, season, '{f}' AS feature, avg({f}) AS mean
FROM s WHERE season IS NOT NULL GROUP BY 1, 2, 3"""
        for f in AUDIO_FEATURES
    ),
)


def normalized_quarterly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly means of min-max scaled audio features per market."""
    return L.normalized_quarterly_trends(valid_rows(spark, folder))


NORMALIZED_QUARTERLY_TRENDS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, mm AS (SELECT """
    + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in AUDIO_FEATURES)
    + """ FROM valid)
"""
    + _union(
        f"""SELECT market, CAST(date_trunc('quarter', chart_date) AS DATE) AS quarter, '{f}' AS feature,
  avg(CASE WHEN {f} IS NULL THEN NULL WHEN hi_{f} = lo_{f} THEN 0.0 ELSE ({f} - lo_{f}) / (hi_{f} - lo_{f}) END) AS mean
FROM valid, mm GROUP BY 1, 2"""
        for f in AUDIO_FEATURES
    ),
)


def appearance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per credit-row count in unit bins, the last bin also holding the maximum."""
    return L.appearance_histogram(valid_rows(spark, folder))


APPEARANCE_HISTOGRAM_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, c AS (SELECT market, title, count(*) AS n FROM valid GROUP BY ALL),
m AS (SELECT market, greatest(max(n) - 1, 1) AS last_bin FROM c GROUP BY market),
h AS (SELECT c.market, least(c.n, m.last_bin) AS b, count(*) AS k FROM c JOIN m USING (market) GROUP BY ALL)
SELECT m.market, CAST(g.b AS INTEGER) AS bin_start, coalesce(h.k, 0) AS n_titles
FROM m, LATERAL (SELECT unnest(range(1, m.last_bin + 1)) AS b) g
LEFT JOIN h ON h.market = m.market AND h.b = g.b""",
)


def appearance_count_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per left-closed bucket of credit-row counts, wide and narrow edge sets."""
    return L.appearance_count_buckets(valid_rows(spark, folder))


def _edge_values(name, edges) -> str:
    return ", ".join(f"('{name}', {lo}, {hi})" for lo, hi in zip(edges[:-1], edges[1:]))


APPEARANCE_COUNT_BUCKETS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body=f"""
, c AS (SELECT market, title, count(*) AS n FROM valid GROUP BY ALL),
e(edge_set, lower, upper) AS (VALUES {_edge_values('wide', L.WIDE_EDGES)}, {_edge_values('narrow', L.NARROW_EDGES)}),
mk AS (SELECT DISTINCT market FROM c)
SELECT mk.market, e.edge_set, CAST(e.lower AS INTEGER) AS lower, CAST(e.upper AS INTEGER) AS upper,
       (SELECT count(*) FROM c WHERE c.market = mk.market AND c.n >= e.lower AND c.n < e.upper) AS n_titles
FROM mk CROSS JOIN e""",
)


def yearly_appearance_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: titles per right-closed bucket of width 10 up to 360 credit rows."""
    return L.yearly_appearance_buckets(valid_rows(spark, folder))


YEARLY_APPEARANCE_BUCKETS_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, c AS (SELECT market, CAST(year(chart_date) AS INTEGER) AS year, title, count(*) AS n FROM valid GROUP BY ALL),
y AS (SELECT DISTINCT market, year FROM c),
b AS (SELECT CAST(lo AS INTEGER) AS lower, CAST(lo + 10 AS INTEGER) AS upper FROM range(0, 360, 10) AS t(lo))
SELECT y.market, y.year, b.lower, b.upper,
       (SELECT count(*) FROM c WHERE c.market = y.market AND c.year = y.year AND c.n > b.lower AND c.n <= b.upper) AS n_titles
FROM y CROSS JOIN b""",
)


def top_titles_by_appearances(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k titles with the most credit rows per market."""
    return L.top_titles(valid_rows(spark, folder), k)


TOP_TITLES_BY_APPEARANCES_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, c AS (SELECT market, title, count(*) AS n FROM valid GROUP BY ALL),
r AS (SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY n DESC, title) AS INTEGER) AS position, title, n FROM c)
SELECT * FROM r WHERE position <= 20""",
)


def longest_chart_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Title and credit pairs with the market's longest first-to-last span, ties kept."""
    return L.longest_chart_stay(valid_rows(spark, folder))


LONGEST_CHART_STAY_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, s AS (
  SELECT market, title, artists, min(chart_date) AS first_date, max(chart_date) AS last_date,
         CAST(max(chart_date) - min(chart_date) AS INTEGER) AS stay_days
  FROM valid WHERE artists IS NOT NULL GROUP BY ALL
)
SELECT * FROM s WHERE stay_days = (SELECT max(stay_days) FROM s s2 WHERE s2.market = s.market)""",
)


def track_lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each track's chart life per market: first and last day, span, days charted, best rank, top-50 days."""
    return L.track_lifecycle_summary(valid_rows(spark, folder))


TRACK_LIFECYCLE_SUMMARY_SQL = with_ctes(
    VALID_CREDITS_CTE,
    body="""
, d AS (SELECT market, id, chart_date, min(rank) AS best FROM valid GROUP BY ALL)
SELECT market, id, min(chart_date) AS first_date, max(chart_date) AS last_date,
       CAST(max(chart_date) - min(chart_date) AS INTEGER) AS span_days,
       count(*) AS days_charted, min(best) AS best_rank, count_if(best <= 50) AS top50_days
FROM d GROUP BY ALL""",
)
