"""Hand-computed cases for edges: constant series, bin edges, unit-root p-values, continents, missing artists."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from chartlytics.operators import features, models, profile, timeseries
from chartlytics.session import new_run_dir
from chartlytics.sources import feed
from helpers import raw_rows


def test_constant_series_has_no_autocorrelation(spark):
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=31 * k), 98.7) for k in range(13)]
    out = timeseries.acf(spark.createDataFrame(rows, "period date, value double"), nlags=3).collect()
    assert len(out) == 4 and all(r.acf is None for r in out)


def test_values_on_a_bin_edge_belong_to_the_upper_bin(spark):
    df = spark.createDataFrame([(k,) for k in range(1, 30)], "rank int")
    bins = {r.bin: r.n for r in profile.density_histogram(df, "rank").collect()}
    assert bins[26] == 1 and bins[25] == 0 and sum(bins.values()) == 29


def test_unit_root_p_values_are_continuous():
    assert timeseries.adf_pvalue(-1.6101) == pytest.approx(timeseries.adf_pvalue(-1.6099), abs=0.005)
    assert timeseries.adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.002)
    assert timeseries.adf_pvalue(0.0) == pytest.approx(0.9585, abs=0.001)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
@pytest.mark.parametrize("values", [["Asia", "Europe"], ["Antarctica", "Asia"]])
def test_prepared_table_keeps_its_continents(spark, fmt, values):
    df = spark.createDataFrame([("m", values[0], 5), ("m", values[1], 7)], "market string, continent string, epoch long")
    written = features.one_hot(df, "continent", "continent", values)
    path = features.write_prepared_features(written, new_run_dir(spark, "continents"), fmt)
    back = features.read_prepared_features(spark, path, fmt)
    assert back.dtypes == written.dtypes
    assert sorted(back.collect()) == sorted(written.collect())


def test_spellings_of_one_continent_share_a_column(spark):
    df = spark.createDataFrame([("North America",), ("north america",), ("Asia",), (None,)], "continent string")
    out = features.one_hot(df, "continent", "continent", ["Asia", "North America", "north america"])
    assert out.columns == ["continent", "continent_asia", "continent_north_america"]
    assert [r.continent_north_america for r in out.collect()] == [True, True, False, False]


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_invalid_rows_go_before_the_shuffle(spark):
    good = [{"id": f"t{k}", "artist": "A", "date": "2020-01-01", "rank": 1 + k} for k in range(3)]
    bad = [{"id": None, "artist": "A", "date": "2020-01-01", "rank": 5} for _ in range(400)]
    raw = raw_rows(spark, [*good, *bad, {**good[0], "src_pos": 1}])
    steps = plan(feed.valid_credits(raw)).splitlines()
    where = {name: next(k for k, line in enumerate(steps) if name in line) for name in ("RepartitionByExpression", "Filter")}
    assert where["Filter"] > where["RepartitionByExpression"]
    assert feed.valid_credits(raw).count() == 3
    # Rows without an id are dealt by their position, and every one of them is quarantined once.
    assert feed.quarantined_credits(raw).count() == 400
    assert "invalid_pos" in next(line for line in plan(feed.classify_credits(raw)).splitlines() if "RepartitionBy" in line)


def test_release_dates_are_looked_up_once_per_track(spark):
    day = dt.date(2020, 1, 5)
    entries = spark.createDataFrame([("m", "a", day), ("m", "a", day), ("n", "a", day), ("m", "b", day)], "market string, id string, chart_date date")
    releases = spark.createDataFrame([("a", dt.date(2020, 1, 1))], "track_id string, release_date date")
    out = features.release_gap_days(entries, releases)
    assert sorted((r.market, r.id, r.gap_days) for r in out.collect()) == [("m", "a", 4), ("m", "a", 4), ("m", "b", None), ("n", "a", 4)]


def test_rows_of_a_task_stay_bounded_as_the_feed_grows(spark, monkeypatch):
    monkeypatch.setattr(feed, "TASK_ROWS", 10)
    raw = raw_rows(spark, [{"id": f"t{k}", "artist": "A", "date": "2020-01-01", "rank": 1 + k % 200} for k in range(1000)])
    clean = feed.read_clean_credits(spark, feed.ingest_chart_feed(raw, new_run_dir(spark, "test_tasks")))
    for valid in (feed.valid_credits(raw), clean):
        tasks = valid.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert sum(t["count"] for t in tasks) == 1000
        assert max(t["count"] for t in tasks) < 50


def test_all_folds_are_fitted_at_once(spark):
    together = threading.Barrier(5, timeout=60)

    def fitter(name, train, test):
        together.wait()
        return test.select("label", F.lit(1).alias("prediction"), F.lit(0.5).alias("score")), None

    rows = spark.createDataFrame([(float(k % 2),) for k in range(4)], "label double")
    saved, failures = models.save_predictions([("decision_tree", k, rows, rows) for k in range(1, 6)], fitter)
    assert failures == []
    assert saved.count() == 20
