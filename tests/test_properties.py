"""Laws and brute-force checks for jobs whose results SQL cannot state simply."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from chartlytics.operators import models as M
from chartlytics.operators import profile as P
from chartlytics.operators import splines
from chartlytics.operators import timeseries as TS
from chartlytics.plans import chart, modeling, profiles, series
from chartlytics.session import new_run_dir
from chartlytics.sources import feed, releases
from conftest import rows_of


def _series(spark, values, key="m"):
    start = dt.date(2000, 1, 1)
    rows = []
    for i, v in enumerate(values):
        y, mo = divmod(i, 12)
        rows.append((key, dt.date(start.year + y, mo + 1, 28), float(v)))
    return spark.createDataFrame(rows, "market string, period date, value double")


def _numpy_acf(x, nlags):
    d = x - x.mean()
    den = (d * d).sum()
    return np.array([(d[k:] * d[: len(d) - k]).sum() / den for k in range(nlags + 1)])


def test_pacf_matches_yule_walker_solve(spark):
    rng = np.random.default_rng(7)
    x = np.zeros(90)
    for t in range(1, 90):
        x[t] = 0.7 * x[t - 1] + rng.normal()
    df = _series(spark, x)
    got = {r["lag"]: r["pacf"] for r in TS.pacf(TS.acf(df, ["market"], 40), ["market"], 40).collect()}
    r = _numpy_acf(x, 40)
    top = min(40, len(x) // 2 - 1)
    assert max(got) == top
    for k in range(1, top + 1):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1 : k + 1])
        assert got[k] == pytest.approx(phi[-1], abs=1e-9)
    # An AR(1) series has one large partial autocorrelation.
    assert got[1] > 0.5 and all(abs(got[k]) < 0.35 for k in range(2, top + 1))


def test_decomposition_adds_up(spark):
    x = [100 + 0.3 * t + 5 * np.sin(2 * np.pi * t / 12) for t in range(40)]
    out = TS.decompose(_series(spark, x), ["market"]).orderBy("period").collect()
    seasonal = {}
    for i, r in enumerate(out):
        seasonal[i % 12] = r["seasonal"]
        if r["trend"] is not None:
            assert r["trend"] + r["seasonal"] + r["residual"] == pytest.approx(r["value"])
    assert sum(seasonal.values()) == pytest.approx(0.0, abs=1e-9)
    assert out[0]["trend"] is None and out[5]["trend"] is None and out[6]["trend"] is not None


def test_adf_separates_stationary_from_random_walk(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=200)
    walk = np.cumsum(rng.normal(size=200))
    df = _series(spark, noise, "noise").unionByName(_series(spark, walk, "walk"))
    got = {r["market"]: r for r in TS.adf(df, ["market"]).collect()}
    assert got["noise"]["p_value"] < 0.01 and got["walk"]["p_value"] > 0.05
    assert got["noise"]["crit_1pct"] < got["noise"]["crit_5pct"] < got["noise"]["crit_10pct"] < 0


def test_spline_reproduces_a_cubic(spark):
    xs = np.array([1.0, 2.0, 4.0, 5.0, 7.0, 8.0])
    ys = 0.5 * xs**3 - 2 * xs**2 + xs - 3
    dist = spark.createDataFrame([("m", float(a), float(b)) for a, b in zip(xs, ys)], "market string, x double, y double")
    out = splines.smooth_distribution(dist, "x", "y", ["market"], points=50).collect()
    assert len(out) == 50
    for r in out:
        assert r["y"] == pytest.approx(0.5 * r["x"] ** 3 - 2 * r["x"] ** 2 + r["x"] - 3, abs=1e-6)


def test_smoothed_debut_distribution_hits_the_shares(spark, small):
    dist = {r["debut_points"]: r["share"] for r in profiles.debut_points_distribution(spark, small).collect()}
    out = profiles.smoothed_debut_distribution(spark, small).collect()
    assert len(out) == 300
    ends = sorted(out, key=lambda r: r["point"])
    assert ends[0]["y"] == pytest.approx(dist[min(dist)])
    assert ends[-1]["y"] == pytest.approx(dist[max(dist)])


def test_release_merge_equals_recompute(spark, odd):
    crawls = releases.track_releases(spark, odd)
    cut = crawls.agg(F.expr("percentile_approx(crawled_at, 0.5)")).first()[0]
    first = releases.upsert_release_dates(crawls.filter(F.col("crawled_at") <= cut))
    path = releases.write_release_table(first, new_run_dir(spark, "test_releases"))
    merged = releases.upsert_release_dates(
        crawls.filter(F.col("crawled_at") > cut).unionByName(crawls.limit(50)),
        releases.read_release_table(spark, path),
    )
    whole = releases.upsert_release_dates(crawls)
    cols = releases.RELEASE_COLUMNS
    assert rows_of(merged.select(*cols).collect()) == rows_of(whole.select(*cols).collect())


def test_ingest_splits_every_distinct_row_once(spark, odd):
    raw = feed.chart_credits(spark, odd)
    out = feed.ingest_chart_feed(raw, new_run_dir(spark, "test_ingest"))
    clean = feed.read_clean_credits(spark, out)
    quarantine = feed.read_quarantine(spark, out)
    distinct = raw.select("src_pos").distinct().count()
    both = clean.select("src_pos").unionAll(quarantine.select("src_pos"))
    assert both.count() == distinct == both.distinct().count()
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "bad_rank", "missing_key"} and "bad_date" in reasons
    again = feed.read_clean_credits(spark, feed.ingest_chart_feed(raw, new_run_dir(spark, "test_ingest")))
    assert rows_of(again.collect()) == rows_of(clean.collect())


def test_point_in_time_features_ignore_later_rows(spark, small):
    valid = chart.valid_rows(spark, small)
    cut = dt.date(2019, 1, 1)
    from chartlytics.operators.artists import point_in_time_artist_features as pit

    early = pit(valid.filter(F.col("chart_date") < cut))
    full = pit(valid).filter(F.col("chart_date") < cut)
    assert rows_of(early.collect()) == rows_of(full.collect())


def test_approximate_quartiles_within_rank_tolerance(spark, medium):
    valid = chart.valid_rows(spark, medium)
    approx = {r["feature"]: r for r in profiles.approx_describe_audio(spark, medium).collect()}
    for f in ("danceability", "loudness"):
        vals = np.sort(np.array([r[0] for r in valid.select(f).filter(F.col(f).isNotNull()).collect()]))
        n = len(vals)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            ranks = np.nonzero(vals == approx[f][q])[0]
            target = p * (n - 1)
            assert ranks.size and min(abs(ranks - target)) <= 0.01 * n


def test_approximate_catalog_within_five_percent(spark, medium):
    valid = chart.valid_rows(spark, medium).withColumn("year", F.year("chart_date"))
    exact = {
        (r["market"], r["year"]): r
        for r in valid.groupBy("market", "year")
        .agg(F.countDistinct("id").alias("tracks"), F.countDistinct("title").alias("titles"), F.countDistinct("artist").alias("artists"))
        .collect()
    }
    for r in profiles.approx_catalog_size(spark, medium).collect():
        e = exact[(r["market"], r["year"])]
        for c in ("tracks", "titles", "artists"):
            assert abs(r[c] - e[c]) <= 0.05 * e[c]


def test_series_autocorrelation_band(spark, small):
    acf = {r["lag"]: r for r in series.series_autocorrelation(spark, small).collect()}
    n = series.monthly_mean_rank_series(spark, small).count()
    assert acf[0]["acf"] == pytest.approx(1.0) and acf[0]["band"] is None
    assert acf[1]["band"] == pytest.approx(1.96 / np.sqrt(n))


def test_nested_grid_search_marks_the_top_score_per_fold(spark, small):
    grids = {
        "logistic_regression": {"C": [0.1, 1], "penalty": ["l2"]},
        "decision_tree": {"max_depth": [2, 4]},
    }
    out = modeling.nested_grid_search(spark, small, grids=grids).collect()
    assert {r["scheme"] for r in out} == {"all"}
    groups = {}
    for r in out:
        groups.setdefault((r["model"], r["fold"]), []).append(r)
    assert sorted(groups) == sorted((m, f) for m in grids for f in range(1, 6))
    for (model, _), rows in groups.items():
        assert len(rows) == 2
        assert sum(r["is_best"] for r in rows) == 1
        best = [r for r in rows if r["is_best"]][0]
        assert best["score"] == max(r["score"] for r in rows)
        assert all(0.0 <= r["score"] <= 1.0 for r in rows)
        listed = [{k: str(v) for k, v in c.items()} for c in M.candidates(grids[model])]
        if rows[0]["score"] == rows[1]["score"]:
            assert best["params"] == listed[0]


def test_recursive_forecast_steps_and_fixed_point(spark, small):
    out = modeling.recursive_forecast(spark, small, model="decision_tree").collect()
    by_key = {(r["market"], r["id"], r["step"]): r for r in out}
    assert len(by_key) == len(out)
    tracks = {(m, i) for m, i, _ in by_key}
    assert len(out) == 3 * len(tracks)
    prepared = chart.prepared_features(spark, small)
    last = {r["market"]: r["m"] for r in prepared.groupBy("market").agg(F.max(F.trunc("chart_date", "month")).alias("m")).collect()}
    in_last = prepared.filter(F.trunc("chart_date", "month") == F.lit(list(last.values())[0]))
    assert tracks == {(r["market"], r["id"]) for r in in_last.select("market", "id").distinct().collect()}
    observed = {}
    for r in in_last.orderBy(F.col("chart_date").desc(), "title").collect():
        observed.setdefault((r["market"], r["id"]), r["popularity"])
    for (market, track) in tracks:
        steps = [by_key[(market, track, h)] for h in (1, 2, 3)]
        for h, r in enumerate(steps, start=1):
            m = last[market]
            assert r["month"] == dt.date(m.year + (m.month + h - 1) // 12, (m.month + h - 1) % 12 + 1, 1)
            assert r["prediction"] in (0, 1) and 0.0 <= r["probability"] <= 1.0
        # A prediction equal to the fed value leaves the next step's features unchanged.
        if steps[0]["prediction"] == observed[(market, track)]:
            assert steps[1]["prediction"] == steps[0]["prediction"]
            assert steps[1]["probability"] == pytest.approx(steps[0]["probability"])
        if steps[1]["prediction"] == steps[0]["prediction"]:
            assert steps[2]["prediction"] == steps[1]["prediction"]


def test_exact_quantiles_equal_the_aggregate(spark):
    rng = np.random.default_rng(5)
    rows = [(float(x), float(round(y, 1)), None, 3.0) for x, y in rng.normal(size=(3001, 2))]
    df = spark.createDataFrame([*rows, (None, float("nan"), None, None)], "a double, b double, c double, d double")
    shares = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = P.exact_quantiles(df.repartition(8), ["a", "b", "c", "d"], shares).first()
    expected = df.agg(*(F.percentile(c, shares).alias(f"{c}__q") for c in "abcd")).first()
    assert [repr(got[f"{c}__q"]) for c in "abcd"] == [repr(expected[f"{c}__q"]) for c in "abcd"]
    empty = P.describe(df.limit(0), ["a"]).first()
    assert empty["count"] == 0 and empty.q50 is None


def test_density_leaves_out_only_what_adds_nothing(spark):
    values = [0.0, 0.1, 0.1, 0.4, 50.0, *np.random.default_rng(2).normal(size=3000).tolist()]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    got = {r.point: r for r in P.gaussian_kde(df, "v", ["g"]).collect()}
    h = np.std(values, ddof=1) * len(values) ** -0.2
    assert len(got) == 200
    for r in got.values():
        full = np.exp(-((r.x - np.array(values)) ** 2) / (2 * h * h)).sum() / (len(values) * h * np.sqrt(2 * np.pi))
        assert r.density == pytest.approx(full, rel=1e-9, abs=1e-12)
