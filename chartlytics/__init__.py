"""chartlytics: Spark DataFrame jobs for ranked daily chart data.

The library turns a raw chart feed (one row per market, chart day, rank and
credited artist) into clean chart entries, artist and popularity features,
profiles, chart-lifecycle tables, keyed time-series diagnostics, and
time-ordered backtests of Spark ML classifiers that predict whether an entry
will be popular next month.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the Spark driver except bounded category lists.
"""

__version__ = "0.1.0"
