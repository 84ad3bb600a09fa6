"""Logistic regressions fitted together against Spark's own, one at a time."""

from __future__ import annotations

import numpy as np
import pytest

from chartlytics.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 4))
    y = (x @ [2.0, -1.0, 0.0, 0.1] + rng.logistic(size=600) > 1).astype(float)
    data = [(x[k].tolist(), float(y[k]), 1 + k % 3) for k in range(600)]
    return spark.createDataFrame(data, "features array<double>, label double, inner_fold int").repartition(3).cache()


def test_search_does_not_fit_candidates_one_by_one(spark, rows, monkeypatch):
    made, make = [], models.make_estimator
    monkeypatch.setattr(models, "make_estimator", lambda *a: made.append(a) or make(*a))
    results, _ = models.grid_search(rows, {"logistic_regression": models.GRIDS["logistic_regression"]}, k=3)
    assert results.count() == 12
    # Only the best candidate is fitted on its own, on all rows.
    assert len(made) == 1
