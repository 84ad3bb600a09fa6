"""Random forests of several folds that are grown together."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlytics.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    """Rows in three parts whose label follows from two of four features, but for some noise."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1800, 4))
    label = (x[:, 0] + np.abs(x[:, 1]) > 0.7) ^ (rng.random(1800) < 0.05)
    data = [(k, [float(v) for v in x[k]], float(label[k]), k // 600) for k in range(1800)]
    return spark.createDataFrame(data, "position long, features array<double>, label double, part int").repartition(3).persist()


def test_backtests_do_not_fit_folds_one_by_one(rows, monkeypatch):
    monkeypatch.setattr(models, "make_estimator", None)
    dated = rows.withColumn("chart_date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("position").cast("int")))
    found = models.backtest(dated, ["random_forest"]).filter("metric = 'accuracy'").collect()
    assert sorted(r.fold for r in found) == [1, 2, 3, 4, 5]
    assert all(r.value > 0.8 and r.error is None for r in found)
