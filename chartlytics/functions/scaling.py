"""Table-wide scaling of columns: min-max and z-scores.

Statistics come from one aggregate (a single row, or one row per group), which
is joined back; a one-row side is always safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_scale(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), suffix: str = ""
) -> DataFrame:
    """(x - min) / (max - min) per column, over the table or per ``by`` group.

    A constant column scales to 0; nulls stay null. With ``suffix`` empty the
    columns are replaced, otherwise scaled copies are added.
    """
    stats = df.groupBy(*by).agg(
        *[F.min(c).alias(f"__min_{c}") for c in cols],
        *[F.max(c).alias(f"__max_{c}") for c in cols],
    )
    joined = df.crossJoin(F.broadcast(stats)) if not by else df.join(stats, list(by), "left")
    out = joined
    for c in cols:
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        scaled = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(0.0)
        ).otherwise((F.col(c) - lo) / (hi - lo))
        out = out.withColumn(c + suffix, scaled)
    return out.drop(*[f"__min_{c}" for c in cols], *[f"__max_{c}" for c in cols])


def standardize(
    df: DataFrame, cols: Sequence[str], prefix: str = "z_", fit_on: DataFrame | None = None
) -> DataFrame:
    """Z-scores with the mean and population standard deviation of each column.

    Statistics skip nulls and come from ``fit_on`` (default ``df`` itself); a
    null value stays null; a zero deviation gives 0.
    """
    stats = (df if fit_on is None else fit_on).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"__mu_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"__sd_{c}") for c in cols],
    )
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        mu, sd = F.col(f"__mu_{c}"), F.col(f"__sd_{c}")
        x = F.col(c).cast("double")
        z = F.when(x.isNull(), F.lit(None).cast("double")).when(
            sd == 0, F.lit(0.0)
        ).otherwise((x - mu) / sd)
        out = out.withColumn(prefix + c, z)
    return out.drop(*[f"__mu_{c}" for c in cols], *[f"__sd_{c}" for c in cols])
