"""Date parsing and calendar columns, all as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chart days are printed day first, zero padded: 31/12/2021.
CHART_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
CHART_DATE_FORMAT = "dd/MM/yyyy"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_chart_date(col="date") -> Column:
    """Strict ``dd/MM/yyyy`` parse; null for other layouts and impossible days."""
    c = _c(col)
    return F.when(c.rlike(CHART_DATE_PATTERN), F.try_to_date(c, CHART_DATE_FORMAT))


def parse_partial_date(col="release_date") -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``; partial dates become the first day."""
    c = _c(col)
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM"))
        .when(c.rlike(r"^[0-9]{4}$"), F.try_to_date(c, "yyyy"))
    )


def partial_date_precision(col="release_date") -> Column:
    """``day``, ``month`` or ``year`` by the layout of a parseable release date."""
    c = _c(col)
    parsed = parse_partial_date(c)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(F.length(c) == 10, F.lit("day"))
        .when(F.length(c) == 7, F.lit("month"))
        .otherwise(F.lit("year"))
    )


def month_label(col="chart_date") -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")


def month_start(col="chart_date") -> Column:
    return F.trunc(_c(col), "month")


def month_end(col="chart_date") -> Column:
    """Last day of the month; a month end stays put."""
    return F.last_day(_c(col))


def quarter_start(col="chart_date") -> Column:
    return F.trunc(_c(col), "quarter")


def month_index(col="chart_date") -> Column:
    """Months since January of year 0, so calendar lags are integer offsets."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c) - 1


def day_number(col="chart_date") -> Column:
    """Days since 1970-01-01, so day offsets are integer offsets."""
    return F.unix_date(_c(col))


def epoch_seconds(col) -> Column:
    """Seconds since 1970-01-01 at UTC midnight of a date, independent of the session zone."""
    return F.unix_date(_c(col)).cast("long") * F.lit(86400)
