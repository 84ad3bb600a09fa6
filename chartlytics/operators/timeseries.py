"""Keyed time-series diagnostics over many monthly series at once.

A series is a long table ``(keys..., period, value)``. Every operator takes
``by`` keys and treats each key's rows as one series in period order, with
observed months only. Autocorrelation, decomposition and differencing are
window and join expressions; the partial autocorrelation (Durbin-Levinson on
the autocorrelations) and the augmented Dickey-Fuller regression run per
series in ``applyInPandas``, where one group is one series of a few hundred
points at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resample_mean(df: DataFrame, value: str, by: Sequence[str] = (), date_col: str = "chart_date") -> DataFrame:
    """Monthly mean of ``value`` labelled by month end; months without rows are absent."""
    return df.groupBy(*by, F.last_day(date_col).alias("period")).agg(
        F.avg(value).alias("value"), F.count(F.lit(1)).alias("n")
    )


def _keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with grouping keys; a constant key stands in when ``by`` is empty."""
    if by:
        return df, list(by)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def acf(series: DataFrame, by: Sequence[str] = (), nlags: int = 40) -> DataFrame:
    """Autocorrelation per series with the full-series mean and denominator, and the Bartlett band.

    acf_k = sum_{t>k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2 for k up to
    min(nlags, n - 1); band_k = 1.96 sqrt((1 + 2 sum_{j<k} acf_j^2) / n).
    A constant series has no autocorrelation: its acf is null.
    Each row is joined with at most nlags + 1 earlier rows of its own series.
    """
    series, keys = _keyed(series, by)
    pos = series.withColumn("t", F.row_number().over(Window.partitionBy(*keys).orderBy("period")))
    stats = pos.groupBy(*keys).agg(F.avg("value").alias("__m"), F.count(F.lit(1)).alias("__n"))
    dev = pos.join(stats, keys, "inner").withColumn("__d", F.col("value") - F.col("__m"))
    lagged = (
        dev.select(
            *keys,
            "t",
            "__d",
            F.explode(F.sequence(F.lit(0), F.least(F.lit(nlags), F.col("__n") - 1))).alias("lag"),
        )
        .withColumn("__t2", F.col("t") - F.col("lag"))
        .filter(F.col("__t2") >= 1)
    )
    other = dev.select(*keys, F.col("t").alias("__t2"), F.col("__d").alias("__d2"))
    num = (
        lagged.join(other, [*keys, "__t2"], "inner")
        .groupBy(*keys, "lag")
        .agg(F.sum(F.col("__d") * F.col("__d2")).alias("__num"))
    )
    den = dev.groupBy(*keys).agg(
        F.sum(F.col("__d") * F.col("__d")).alias("__den"),
        (F.min("value") == F.max("value")).alias("__constant"),
        F.first("__n").alias("n"),
    )
    out = num.join(den, keys, "inner").withColumn(
        "acf",
        F.when(F.col("__constant") | (F.col("__den") == 0), F.lit(None).cast("double")).otherwise(
            F.col("__num") / F.col("__den")
        ),
    )
    prior = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    earlier_sq = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(0.0)).over(prior)
    band = F.when(F.col("lag") == 0, F.lit(None).cast("double")).otherwise(
        1.96 * F.sqrt((1 + 2 * F.coalesce(earlier_sq, F.lit(0.0))) / F.col("n"))
    )
    return out.select(
        *keys, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"), "n"
    ).drop("__all")


def _durbin_levinson(r: np.ndarray, nlags: int) -> np.ndarray:
    """Partial autocorrelations phi_kk for k = 1..nlags from autocorrelations r_0..r_nlags."""
    pacf = np.empty(nlags)
    phi = np.zeros(nlags + 1)
    v = r[0]
    for k in range(1, nlags + 1):
        num = r[k] - np.dot(phi[1:k], r[k - 1 : 0 : -1]) if k > 1 else r[1]
        a = num / v
        new = phi.copy()
        new[k] = a
        for j in range(1, k):
            new[j] = phi[j] - a * phi[k - j]
        phi = new
        v = v * (1 - a * a)
        pacf[k - 1] = a
    return pacf


def pacf(acf_table: DataFrame, by: Sequence[str] = (), nlags: int = 40) -> DataFrame:
    """Yule-Walker partial autocorrelation per series from its autocorrelations.

    Lags run to min(nlags, n // 2 - 1); pacf_0 = 1; band = 1.96 / sqrt(n).
    """
    keys = list(by)
    key_schema = ", ".join(f"{k} string" for k in keys)
    schema = (key_schema + ", " if keys else "") + "lag int, pacf double, band double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        r = pdf["acf"].to_numpy(dtype=float)
        top = max(0, min(nlags, n // 2 - 1, len(r) - 1))
        lags = np.arange(0, top + 1)
        values = np.empty(top + 1)
        values[0] = 1.0
        if top > 0:
            if np.isnan(r[: top + 1]).any():
                values[1:] = np.nan
            else:
                values[1:] = _durbin_levinson(r[: top + 1], top)
        band = np.full(top + 1, 1.96 / math.sqrt(n))
        band[0] = np.nan
        out = pd.DataFrame({"lag": lags.astype("int32"), "pacf": values, "band": band})
        for k in keys:
            out.insert(keys.index(k), k, pdf[k].iloc[0])
        return out

    src = acf_table.select(*keys, "lag", "acf", "n")
    if keys:
        return src.groupBy(*keys).applyInPandas(solve, schema)
    return src.groupBy().applyInPandas(solve, schema)


# MacKinnon (2010) response-surface critical values of the Dickey-Fuller tau
# statistic with a constant and one variable, for 1%, 5% and 10%: b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRITICAL_C = (
    (-3.43035, -6.5393, -16.786, -79.433),
    (-2.86154, -2.8903, -4.234, -40.040),
    (-2.56677, -1.5384, -2.809, 0.0),
)
# MacKinnon (1994) p-value approximation for tau with a constant, one variable:
# bounds, switch point, and the small-p and large-p polynomial coefficients.
ADF_TAU_MAX_C = 2.74
ADF_TAU_MIN_C = -18.83
ADF_TAU_STAR_C = -1.61
ADF_SMALL_P_C = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P_C = (1.7339, 0.93202, -0.12745, -0.010368)


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of an ADF tau statistic (constant term)."""
    if stat > ADF_TAU_MAX_C:
        return 1.0
    if stat < ADF_TAU_MIN_C:
        return 0.0
    coef = ADF_SMALL_P_C if stat <= ADF_TAU_STAR_C else ADF_LARGE_P_C
    return _norm_cdf(sum(c * stat**i for i, c in enumerate(coef)))


def adf_critical(nobs: int) -> tuple[float, float, float]:
    return tuple(b0 + b1 / nobs + b2 / nobs**2 + b3 / nobs**3 for b0, b1, b2, b3 in ADF_CRITICAL_C)


def _adf_design(x: np.ndarray, lags: int):
    dx = np.diff(x)
    nobs = len(dx) - lags
    y = dx[lags:]
    cols = [x[lags : lags + nobs]]
    for j in range(1, lags + 1):
        cols.append(dx[lags - j : lags - j + nobs])
    cols.append(np.ones(nobs))
    return y, np.column_stack(cols)


def _ols(y, X):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def adf_test(x: np.ndarray, maxlag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant and AIC lag choice.

    The candidate lags 0..maxlag are compared on the common sample trimmed by
    maxlag; the chosen lag is then refit on its own full sample.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    if maxlag is None:
        maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
        maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0:
        raise ValueError("series too short for the test")
    dx = np.diff(x)
    nobs_common = len(dx) - maxlag
    best, best_aic = 0, math.inf
    y_full, X_full = _adf_design(x, maxlag)
    for lag in range(0, maxlag + 1):
        X = np.column_stack([X_full[:, : lag + 1], X_full[:, -1]])
        _, ssr = _ols(y_full, X)
        k = X.shape[1]
        aic = nobs_common * (math.log(2 * math.pi) + math.log(ssr / nobs_common) + 1) + 2 * k
        if aic < best_aic - 1e-12:
            best, best_aic = lag, aic
    y, X = _adf_design(x, best)
    beta, ssr = _ols(y, X)
    nobs, k = X.shape
    sigma2 = ssr / (nobs - k)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    stat = float(beta[0] / math.sqrt(cov[0, 0]))
    c1, c5, c10 = adf_critical(nobs)
    return {
        "statistic": stat,
        "p_value": adf_pvalue(stat),
        "lags_used": best,
        "n_obs": nobs,
        "crit_1pct": c1,
        "crit_5pct": c5,
        "crit_10pct": c10,
    }


ADF_FIELDS = "statistic double, p_value double, lags_used int, n_obs int, crit_1pct double, crit_5pct double, crit_10pct double, error string"


def adf(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ADF test per series: statistic, p-value, lags used, observations, 1/5/10% critical values."""
    keys = list(by)
    schema = ", ".join([f"{k} string" for k in keys] + [ADF_FIELDS])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        row = {k: pdf[k].iloc[0] for k in keys}
        try:
            row.update(adf_test(pdf["value"].to_numpy()))
            row["error"] = None
        except (ValueError, np.linalg.LinAlgError, ZeroDivisionError) as exc:
            row.update({f: None for f in ("statistic", "p_value", "lags_used", "n_obs", "crit_1pct", "crit_5pct", "crit_10pct")})
            row["error"] = str(exc)
        return pd.DataFrame([row])

    src = series.select(*keys, "period", "value")
    grouped = src.groupBy(*keys) if keys else src.groupBy()
    return grouped.applyInPandas(run, schema)


def decompose(series: DataFrame, by: Sequence[str] = (), period: int = 12, min_points: int = 24) -> DataFrame:
    """Additive decomposition: centred 2 x period moving-average trend, zero-mean seasonal, residual.

    Positions count observed months only; series shorter than ``min_points``
    are omitted. Trend is null for the first and last period/2 positions.
    """
    keys = list(by)
    half = period // 2
    w = Window.partitionBy(*keys).orderBy("period")
    pos = series.withColumn("t", F.row_number().over(w)).withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    pos = pos.filter(F.col("__n") >= min_points)
    centred = w.rowsBetween(-half, half)
    total = F.sum("value").over(centred)
    ends = F.lag("value", half).over(w) + F.lead("value", half).over(w)
    trend = F.when(
        (F.col("t") > half) & (F.col("t") <= F.col("__n") - half), (total - 0.5 * ends) / period
    )
    pos = pos.withColumn("trend", trend).withColumn("phase", (F.col("t") - 1) % period)
    phase_means = (
        pos.groupBy(*keys, "phase")
        .agg(F.avg(F.col("value") - F.col("trend")).alias("__pm"))
        .withColumn("seasonal", F.col("__pm") - F.avg("__pm").over(Window.partitionBy(*keys)))
        .drop("__pm")
    )
    return pos.join(phase_means, [*keys, "phase"], "left").select(
        *keys,
        "period",
        "value",
        "trend",
        "seasonal",
        (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def difference(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First difference over consecutive observed periods; the first period is dropped."""
    w = Window.partitionBy(*by).orderBy("period")
    return (
        series.withColumn("diff", F.col("value") - F.lag("value").over(w))
        .filter(F.col("diff").isNotNull())
        .select(*by, "period", "diff")
    )
