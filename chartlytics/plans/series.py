"""Jobs over each market's monthly mean-rank series: the series and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlytics.operators import timeseries as TS
from chartlytics.plans.chart import valid_rows
from chartlytics.plans.sqlparts import VALID_CREDITS_CTE, with_ctes

BY = ["market"]


def monthly_mean_rank_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean rank of valid credit rows per market, labelled by month end."""
    return TS.resample_mean(valid_rows(spark, folder), "rank", BY)


SERIES_CTE = """
series AS (
  SELECT market, last_day(chart_date) AS period, avg(rank) AS value, count(*) AS n
  FROM valid GROUP BY ALL
)"""

MONTHLY_MEAN_RANK_SERIES_SQL = with_ctes(VALID_CREDITS_CTE, SERIES_CTE, body="SELECT * FROM series")


def series_autocorrelation(spark: SparkSession, folder: str, nlags: int = 40) -> DataFrame:
    """Autocorrelation of each market's series up to ``nlags`` with the 95% Bartlett band."""
    return TS.acf(monthly_mean_rank_series(spark, folder), BY, nlags).drop("n")


SERIES_AUTOCORRELATION_SQL = with_ctes(
    VALID_CREDITS_CTE,
    SERIES_CTE,
    body="""
, pos AS (
  SELECT market, value, row_number() OVER (PARTITION BY market ORDER BY period) AS t,
         count(*) OVER (PARTITION BY market) AS n,
         value - avg(value) OVER (PARTITION BY market) AS d
  FROM series
),
lags AS (SELECT DISTINCT market, n, unnest(range(0, least(40, n - 1) + 1)) AS lag FROM pos),
a AS (
  SELECT l.market, l.lag, l.n,
         (SELECT sum(p.d * q.d) FROM pos p JOIN pos q ON q.market = p.market AND q.t = p.t - l.lag
          WHERE p.market = l.market) /
         nullif((SELECT sum(d * d) FROM pos WHERE pos.market = l.market), 0) AS acf
  FROM lags l
)
SELECT market, CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN lag = 0 THEN NULL ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END)
    OVER (PARTITION BY market ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM a""",
)


def series_partial_autocorrelation(spark: SparkSession, folder: str, nlags: int = 40) -> DataFrame:
    """Yule-Walker partial autocorrelation of each market's series with a 95% band."""
    series = monthly_mean_rank_series(spark, folder)
    return TS.pacf(TS.acf(series, BY, nlags), BY, nlags)


def series_adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each market's series, lag order chosen by AIC."""
    return TS.adf(monthly_mean_rank_series(spark, folder), BY)


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Additive 12-month decomposition of each market's series: trend, seasonal, residual."""
    return TS.decompose(monthly_mean_rank_series(spark, folder), BY)


SEASONAL_DECOMPOSITION_SQL = with_ctes(
    VALID_CREDITS_CTE,
    SERIES_CTE,
    body="""
, pos AS (
  SELECT market, period, value, row_number() OVER w AS t, count(*) OVER (PARTITION BY market) AS n,
         sum(value) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS s,
         lag(value, 6) OVER w AS lg, lead(value, 6) OVER w AS ld
  FROM series WINDOW w AS (PARTITION BY market ORDER BY period)
),
tr AS (
  SELECT *, CASE WHEN t > 6 AND t <= n - 6 THEN (s - 0.5 * (lg + ld)) / 12 END AS trend, (t - 1) % 12 AS phase
  FROM pos WHERE n >= 24
),
ph AS (SELECT market, phase, avg(value - trend) AS pm FROM tr GROUP BY ALL),
se AS (SELECT market, phase, pm - avg(pm) OVER (PARTITION BY market) AS seasonal FROM ph)
SELECT tr.market, tr.period, tr.value, tr.trend, se.seasonal, tr.value - tr.trend - se.seasonal AS residual
FROM tr JOIN se USING (market, phase)""",
)


def series_difference(spark: SparkSession, folder: str) -> DataFrame:
    """First difference of each market's series over consecutive observed months."""
    return TS.difference(monthly_mean_rank_series(spark, folder), BY)


SERIES_DIFFERENCE_SQL = with_ctes(
    VALID_CREDITS_CTE,
    SERIES_CTE,
    body="""
, d AS (SELECT market, period, value - lag(value) OVER (PARTITION BY market ORDER BY period) AS diff FROM series)
SELECT * FROM d WHERE diff IS NOT NULL""",
)
