"""Delivered files, merged release tables, monthly forecasts and model quality on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from chartlytics.operators import models
from chartlytics.plans import chart
from chartlytics.session import new_run_dir
from chartlytics.sources import releases

HEADER = "Rank,Title,Date,id"


def test_merging_new_crawls_equals_one_run_over_all(spark, small):
    crawls = releases.track_releases(spark, small)
    middle = crawls.selectExpr("percentile_approx(crawled_at, 0.5) AS t").first().t
    old, run = crawls.filter(crawls.crawled_at < middle), new_run_dir(spark, "merge")
    releases.write_release_table(releases.upsert_release_dates(old), f"{run}/table")
    crawls.filter(crawls.crawled_at >= middle).write.parquet(f"{run}/new/track_releases.parquet")
    merged = chart.upsert_release_dates(spark, f"{run}/new", f"{run}/table")
    assert sorted(merged.collect(), key=str) == sorted(chart.upsert_release_dates(spark, small).collect(), key=str)


def test_shuffling_only_hurts_features_that_count(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [float(rng.normal()), float(rng.normal()), 1.0]) for k in range(600)]
    rows = [(k, x, float(x[0] > 0)) for k, x in rows]
    matrix = spark.createDataFrame(rows, "position long, features array<double>, label double").coalesce(1).cache()
    groups = {"counts": [0], "noise": [1], "constant": [2]}
    out = models.permutation_importance(matrix, groups, "logistic_regression").collect()
    assert len(out) == 15 and len({(r.fold, r.base_auc) for r in out}) == 5
    drops = {(r.fold, r.feature): r.auc_drop for r in out}
    for fold in range(1, 6):
        assert drops[fold, "counts"] > 0.3 and abs(drops[fold, "noise"]) < 0.05 and drops[fold, "constant"] == 0
    order = models.shuffled_positions(matrix.select("position"), 0, 1).collect()
    assert sorted(r["from"] for r in order) == sorted(r.position for r in order) == list(range(600))
