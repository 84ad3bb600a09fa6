"""Smoothing of keyed distributions with interpolating cubic splines.

Each group is one small distribution (one point per distinct value), so the
spline is solved per group in ``applyInPandas`` with NumPy while Spark spreads
the groups over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def not_a_knot_second_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives at the knots of the not-a-knot interpolating cubic spline (n >= 4)."""
    n = len(x)
    h = np.diff(x)
    a = np.zeros((n, n))
    b = np.zeros(n)
    a[0, 0], a[0, 1], a[0, 2] = h[1], -(h[0] + h[1]), h[0]
    for i in range(1, n - 1):
        a[i, i - 1] = h[i - 1]
        a[i, i] = 2 * (h[i - 1] + h[i])
        a[i, i + 1] = h[i]
        b[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    a[n - 1, n - 3], a[n - 1, n - 2], a[n - 1, n - 1] = h[n - 2], -(h[n - 3] + h[n - 2]), h[n - 3]
    return np.linalg.solve(a, b)


def evaluate_spline(x: np.ndarray, y: np.ndarray, m: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Value of the cubic spline with knot second derivatives ``m`` at points ``at``."""
    i = np.clip(np.searchsorted(x, at, side="right") - 1, 0, len(x) - 2)
    x0, x1, y0, y1, m0, m1 = x[i], x[i + 1], y[i], y[i + 1], m[i], m[i + 1]
    h = x1 - x0
    return (
        m0 * (x1 - at) ** 3 / (6 * h)
        + m1 * (at - x0) ** 3 / (6 * h)
        + (y0 / h - m0 * h / 6) * (x1 - at)
        + (y1 / h - m1 * h / 6) * (at - x0)
    )


def smooth_distribution(
    dist: DataFrame, x: str, y: str, by: Sequence[str], points: int = 300, min_points: int = 4
) -> DataFrame:
    """Spline through each group's (x, y) pairs, evaluated on ``points`` even x from min to max.

    Groups with fewer than ``min_points`` distinct x are omitted.
    """
    keys = list(by)
    schema = ", ".join([f"{k} string" for k in keys] + ["point int", "x double", "y double"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x)
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[y].to_numpy(dtype=float)
        if len(xs) < min_points:
            return pd.DataFrame(columns=[*keys, "point", "x", "y"])
        grid = np.linspace(xs[0], xs[-1], points)
        values = evaluate_spline(xs, ys, not_a_knot_second_derivatives(xs, ys), grid)
        out = pd.DataFrame({"point": np.arange(points, dtype="int32"), "x": grid, "y": values})
        for pos, k in enumerate(keys):
            out.insert(pos, k, pdf[k].iloc[0])
        return out

    return dist.select(*keys, x, y).groupBy(*keys).applyInPandas(fit, schema)
