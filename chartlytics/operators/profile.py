"""Profiles and distributions: column profile, summary statistics, box plots,
frequency tables, histograms, kernel densities, correlations, catalogue sizes.

Statistics over several columns are computed in one aggregation pass and the
one-row result is reshaped to long form afterwards, so the wide table is read
once and no row is multiplied before the shuffle. Exact quantiles come
from counted values in ordered ranges (:func:`exact_quantiles`); the approximate
forms use ``percentile_approx`` and ``approx_count_distinct`` where one pass has
to do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlytics.schema import AUDIO_FEATURES
from chartlytics.session import new_run_dir


def _long_from_wide(wide: DataFrame, keys: Sequence[str], items: Sequence[str], stats: Sequence[str], name: str) -> DataFrame:
    """Reshape columns ``<item>__<stat>`` of an aggregate into one row per item."""
    structs = [
        F.struct(F.lit(i).alias(name), *[F.col(f"`{i}__{s}`").alias(s) for s in stats])
        for i in items
    ]
    return wide.select(*keys, F.explode(F.array(*structs)).alias("__r")).select(
        *keys, "__r.*"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type name, non-null count and null count (NaN counts as a value)."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"{c}__nn") for c in cols]
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"`{c}__nn`").alias("non_null"),
            (F.col("__rows") - F.col(f"`{c}__nn`")).alias("nulls"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def exact_quantiles(df: DataFrame, cols: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """One row with the linearly interpolated quantiles of each column, as arrays ``<col>__q``.

    Values are counted, dealt into ordered ranges and written once with their
    range. Running totals of the ranges tell which of them hold the wanted
    ranks, and only those are put in order. No task holds more than one range,
    however many distinct values there are. Nulls don't count; a column without
    values has null for an array.
    """
    spark = df.sparkSession
    cells = F.array(*(F.struct(F.lit(i).alias("item"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)))
    counted = df.select(F.explode(cells).alias("cell")).select("cell.*").filter("x IS NOT NULL").groupBy("item", "x").count()
    path = new_run_dir(spark, "value_ranges")
    counted.repartitionByRange("item", "x").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.schema("item int, x double, count long, part int").parquet(path)

    item = Window.partitionBy("item")
    before = item.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = F.array(*(F.struct(F.lit(k).alias("k"), (F.lit(s) * (F.col("total") - 1)).alias("at")) for k, s in enumerate(shares)))
    wanted = (
        ranged.groupBy("item", "part")
        .agg(F.sum("count").alias("size"))
        .withColumns({"start": F.coalesce(F.sum("size").over(before), F.lit(0)), "total": F.sum("size").over(item)})
        .withColumn("place", F.explode(places))
        .select("item", "part", "start", "size", "place.*")
        .withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))))
        .filter("rank >= start AND rank < start + size")
    )
    # Ranges are put in order once, however many ranks they hold.
    running = Window.partitionBy("item", "part").orderBy("x")
    ends = ranged.join(F.broadcast(wanted.select("item", "part").distinct()), ["item", "part"], "left_semi").withColumn(
        "end", F.sum("count").over(running)
    )
    value = F.min(F.when(F.col("start") + F.col("end") > F.col("rank"), F.col("x")))
    found = ends.join(F.broadcast(wanted), ["item", "part"]).groupBy("item", "k", "at", "rank").agg(value.alias("x"))
    low, high = F.min_by("x", "rank"), F.max_by("x", "rank")
    mixed = (F.ceil("at") - F.col("at")) * low + (F.col("at") - F.floor("at")) * high
    quantiles = found.groupBy("item", "k", "at").agg(F.when(low == high, low).otherwise(mixed).alias("q"))
    arrays = [
        F.transform(F.array_sort(F.collect_list(F.when(F.col("item") == i, F.struct("k", "q")))), lambda e: e["q"])
        for i in range(len(cols))
    ]
    return quantiles.agg(*(F.when(F.size(a) > 0, a).alias(f"{c}__q") for c, a in zip(cols, arrays, strict=True)))


DESCRIBE_STATS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe(df: DataFrame, cols: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs).crossJoin(F.broadcast(exact_quantiles(df, cols, [0.25, 0.5, 0.75])))
    for c in cols:
        wide = wide.withColumns(
            {f"{c}__q{p}": F.col(f"{c}__q")[i] for i, p in enumerate((25, 50, 75))}
        )
    return _long_from_wide(wide, [], cols, DESCRIBE_STATS, "feature")


def approx_describe(
    df: DataFrame, cols: Sequence[str] = AUDIO_FEATURES, accuracy: int = 10000
) -> DataFrame:
    """As :func:`describe`, with quartiles from ``percentile_approx``.

    The quartile picked has a rank within ``count / accuracy`` of the exact
    quantile's position; count, mean, std, min and max stay exact.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    for c in cols:
        wide = wide.withColumns(
            {f"{c}__q{p}": F.col(f"{c}__q")[i] for i, p in enumerate((25, 50, 75))}
        )
    return _long_from_wide(wide, [], cols, DESCRIBE_STATS, "feature")


def box_stats(df: DataFrame, cols: Sequence[str] = AUDIO_FEATURES, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``whisker`` IQR (furthest values inside) and outlier counts.

    A value lies outside the whiskers exactly when it lies outside the fences
    q1 - whisker IQR and q3 + whisker IQR, so whiskers and outliers come from
    one pass after the quartiles.
    """
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    fences = quart.select(
        *[
            e
            for c in cols
            for e in (
                F.col(f"{c}__q")[0].alias(f"{c}__q1"),
                F.col(f"{c}__q")[1].alias(f"{c}__median"),
                F.col(f"{c}__q")[2].alias(f"{c}__q3"),
            )
        ]
    )
    joined = df.select(*cols).crossJoin(F.broadcast(fences))
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q1, q3 = F.col(f"{c}__q1"), F.col(f"{c}__q3")
        lo, hi = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
        aggs += [
            F.first(q1).alias(f"{c}__q1"),
            F.first(F.col(f"{c}__median")).alias(f"{c}__median"),
            F.first(q3).alias(f"{c}__q3"),
            F.min(F.when(x >= lo, x)).alias(f"{c}__lower_whisker"),
            F.max(F.when(x <= hi, x)).alias(f"{c}__upper_whisker"),
            F.count_if((x < lo) | (x > hi)).cast("long").alias(f"{c}__n_outliers"),
        ]
    counted = joined.agg(*aggs)
    return _long_from_wide(
        counted, [], cols, ("q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"), "feature"
    )


def frequency(df: DataFrame, col: str, by: Sequence[str] = (), value_name: str | None = None) -> DataFrame:
    """Count and share of each value of ``col`` within ``by`` groups; null is its own value."""
    name = value_name or col
    counts = df.groupBy(*by, F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    return share_table(counts, by)


def share_table(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``share = n / sum(n)`` within ``by`` to a table of counts (one row per value).

    Group totals are a grouped aggregate joined back rather than a window, so
    a group with very many distinct values is never sorted into one task;
    without groups the single total row is broadcast.
    """
    keys = {k: f"__key_{i}" for i, k in enumerate(by)}
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("__total"))
    if keys:
        totals = totals.select(*[F.col(k).alias(v) for k, v in keys.items()], "__total")
        # Null-safe keys keep a null group's values together, as a window would.
        joined = counts.join(totals, [F.col(k).eqNullSafe(F.col(v)) for k, v in keys.items()], "inner")
    else:
        joined = counts.crossJoin(F.broadcast(totals))
    return joined.select(*counts.columns, (F.col("n") / F.col("__total")).alias("share"))


def _group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with grouping keys; a constant key stands in when ``by`` is empty."""
    if by:
        return df, list(by)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def density_histogram(df: DataFrame, col: str, by: Sequence[str] = (), bins: int = 100) -> DataFrame:
    """Equal-width density histogram of ``col`` per group; every bin appears.

    Bin b covers [lo + (b-1)w, lo + bw), the last also holding the maximum;
    density = n / (N w). A constant group spans lo - 0.5 to lo + 0.5.
    """
    df, keys = _group_keys(df, by)
    data = df.select(*keys, F.col(col).cast("double").alias("__x")).filter(F.col("__x").isNotNull())
    stats = data.groupBy(*keys).agg(
        F.min("__x").alias("__lo0"), F.max("__x").alias("__hi0"), F.count(F.lit(1)).alias("__N")
    )
    constant = F.col("__hi0") == F.col("__lo0")
    stats = stats.withColumns(
        {
            "__lo": F.when(constant, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")),
            "__range": F.when(constant, F.lit(1.0)).otherwise(F.col("__hi0") - F.col("__lo0")),
            "__w": F.when(constant, F.lit(1.0 / bins)).otherwise(
                (F.col("__hi0") - F.col("__lo0")) / bins
            ),
        }
    )
    counts = (
        data.join(stats, keys, "inner")
        .withColumn(
            "bin",
            F.least(
                F.floor((F.col("__x") - F.col("__lo")) * bins / F.col("__range")).cast("int") + 1, F.lit(bins)
            ),
        )
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select(*keys, "__lo", "__w", "__N", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
        n.alias("n"),
        (n / (F.col("__N") * F.col("__w"))).alias("density"),
    )
    return out.drop("__all")


def bucket_counts(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    by: Sequence[str] = (),
    closed: str = "left",
) -> DataFrame:
    """Counts per bucket between consecutive ``edges``, empty buckets kept.

    ``closed='left'`` buckets are [lower, upper); ``'right'`` are (lower,
    upper]. Values outside every bucket are dropped. ``by`` groups come from
    the data, so every group present gets every bucket.
    """
    x = F.col(col)
    bucket = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        inside = (x >= lo) & (x < hi) if closed == "left" else (x > lo) & (x <= hi)
        bucket = F.when(inside, F.lit(lo)) if bucket is None else bucket.when(inside, F.lit(lo))
    edge_rows = F.array(
        *[F.struct(F.lit(lo).alias("lower"), F.lit(hi).alias("upper")) for lo, hi in zip(edges[:-1], edges[1:])]
    )
    df, keys = _group_keys(df, by)
    counts = (
        df.withColumn("lower", bucket)
        .filter(F.col("lower").isNotNull())
        .groupBy(*keys, "lower")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = (
        df.select(*keys)
        .distinct()
        .select(*keys, F.explode(edge_rows).alias("__e"))
        .select(*keys, "__e.lower", "__e.upper")
    )
    out = grid.join(counts, [*keys, "lower"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long")
    )
    return out.drop("__all")


#: Bandwidths beyond which a value adds nothing to a density: exp(-50) is below 1e-21.
KERNEL_REACH = 10


def gaussian_kde(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    points: int = 200,
    pad: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density per group with Scott's bandwidth, on an even grid.

    h = sample std x n^(-1/5); the grid runs from min - pad h to max + pad h.
    Values are counted first, and each distinct value meets only the grid points
    within ``KERNEL_REACH`` bandwidths: the larger the data, the narrower the
    bandwidth and the fewer the points. Groups with fewer than two values or
    h = 0 are omitted.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("v")).dropna()
    stats = (
        vals.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.stddev_samp("v").alias("__sd"),
            F.min("v").alias("__lo"),
            F.max("v").alias("__hi"),
        )
        .filter(F.col("__n") >= 2)
        .withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2))
        .filter(F.col("__h") > 0)
    )
    width = (F.col("__hi") - F.col("__lo") + 2 * pad * F.col("__h")) / (points - 1)
    stats = stats.withColumns({"__from": F.col("__lo") - pad * F.col("__h"), "__step": width})
    x = F.col("__from") + F.col("point") * F.col("__step")
    counted = vals.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("__c"))
    nearest = [(F.col("v") + side * KERNEL_REACH * F.col("__h") - F.col("__from")) / F.col("__step") for side in (-1, 1)]
    first, last = F.greatest(F.ceil(nearest[0]), F.lit(0)), F.least(F.floor(nearest[1]), F.lit(points - 1))
    kernel = F.col("__c") * F.exp(-F.pow(x - F.col("v"), 2) / (2 * F.pow(F.col("__h"), 2)))
    # A value always has points in reach unless they lie further apart than the reach.
    sums = (
        counted.join(stats, list(by), "inner")
        .filter(first <= last)
        .withColumn("point", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
        .groupBy(*by, "point")
        .agg(F.sum(kernel).alias("__s"))
    )
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    scale = F.col("__n") * F.col("__h") * math.sqrt(2 * math.pi)
    return grid.join(sums, [*by, "point"], "left").select(
        *by, "point", x.alias("x"), (F.coalesce("__s", F.lit(0.0)) / scale).alias("density")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and pairwise-complete n for every ordered pair of columns, in long form.

    Booleans count as 0/1. r is null when n < 2 or a column is constant on the
    pair's rows. Each task sums its rows for all pairs at once with matrix
    products, and the pairs' sums are added up. Values are taken relative to
    their column's mean, so that large values lose no digits.
    """
    spark, count = df.sparkSession, len(cols)
    values = df.select(*(F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)))
    finite = [F.when(F.abs(f"c{k}") < math.inf, F.col(f"c{k}")) for k in range(count)]
    means = np.array([m or 0.0 for m in values.agg(*map(F.avg, finite)).first()])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.triu_indices(count)
        total = np.zeros((7, count, count))
        least, most = np.full((count, count), np.inf), np.full((count, count), -np.inf)
        for batch in batches:
            there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            raw = np.column_stack([c.fill_null(0.0).to_numpy() for c in batch.columns])
            known = np.isfinite(raw)
            x = np.where(there & known, raw - means, 0.0)
            on, odd = there.astype(float), (there & ~known).astype(float)
            total += [on.T @ on, x.T @ on, on.T @ x, (x * x).T @ on, on.T @ (x * x), x.T @ x, odd.T @ on + on.T @ odd]
            for k in range(count):
                rows = x[there[:, k]]
                least[:, k] = np.minimum(least[:, k], rows.min(axis=0, initial=np.inf, where=there[there[:, k]]))
                most[:, k] = np.maximum(most[:, k], rows.max(axis=0, initial=-np.inf, where=there[there[:, k]]))
        ends = [least, least.T, most, most.T]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (*pairs, *(t[pairs] for t in (*total, *ends)))], names=names)

    added = ["n", "sx", "sy", "sxx", "syy", "sxy", "odd"]
    names = ["i", "j", *added, "x0", "y0", "x1", "y1"]
    parts = values.mapInArrow(sums, ", ".join(["i long", "j long", *(f"{c} double" for c in names[2:])]))
    whole = parts.groupBy("i", "j").agg(
        *(F.sum(c).alias(c) for c in added), *(F.min(c).alias(c) for c in ("x0", "y0")), *(F.max(c).alias(c) for c in ("x1", "y1"))
    )
    n, sx, sy = F.nullif("n", F.lit(0.0)), F.col("sx"), F.col("sy")
    spread = F.sqrt(F.col("sxx") - sx * sx / n) * F.sqrt(F.col("syy") - sy * sy / n)
    varied = (n >= 2) & (F.col("odd") == 0) & (F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1"))
    r = F.when(varied, F.try_divide(F.col("sxy") - sx * sy / n, spread))
    found = whole.select("i", "j", n.cast("long").alias("n"), F.when(~F.isnan(r), r).alias("r"))
    pairs = [(i, j, cols[i], cols[j]) for i in range(count) for j in range(i, count)]
    named = spark.createDataFrame(pairs, "i long, j long, a string, b string").join(found, ["i", "j"], "left")
    ways = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    both = F.when(F.col("i") == F.col("j"), F.slice(ways, 1, 1)).otherwise(ways)
    return named.select(F.explode(both).alias("p"), F.coalesce("n", F.lit(0)).alias("n"), "r").select("p.x", "p.y", "n", "r")


def catalog_stats(valid: DataFrame, entries: DataFrame) -> DataFrame:
    """Per market: credit rows, entries, distinct tracks, titles, artists, first/last day, chart days."""
    sizes = valid.groupBy("market").agg(
        F.count(F.lit(1)).alias("credit_rows"),
        F.countDistinct("id").alias("tracks"),
        F.countDistinct("title").alias("titles"),
        F.countDistinct("artist").alias("artists"),
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        F.countDistinct("chart_date").alias("chart_days"),
    )
    n_entries = entries.groupBy("market").agg(F.count(F.lit(1)).alias("entries"))
    return sizes.join(n_entries, ["market"], "left").select(
        "market",
        "credit_rows",
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        "tracks",
        "titles",
        "artists",
        "first_date",
        "last_date",
        "chart_days",
    )


def approx_catalog_size(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per market and year: exact rows and HyperLogLog++ distinct tracks, titles and artists."""
    return valid.groupBy("market", F.year("chart_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("tracks"),
        F.approx_count_distinct("title", rsd).alias("titles"),
        F.approx_count_distinct("artist", rsd).alias("artists"),
    )
