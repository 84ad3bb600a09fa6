"""Correlations of columns with gaps, constants and large values against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from chartlytics.operators.profile import correlation_matrix


def test_correlations_use_each_pairs_own_rows(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame(rng.normal(size=(400, 3)), columns=["a", "b", "c"])
    table["b"] += table["a"] + 1e9
    table["flat"] = 0.1
    # Varies, but not on the rows where c is present.
    table["step"] = np.where(np.arange(400) < 200, 0.3, table["a"])
    table.loc[200:, "c"] = None
    table.loc[::7, "a"] = None
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, "a double, b double, c double, flat double, step double").repartition(3)
    got = {(r.x, r.y): r for r in correlation_matrix(df, list(table)).collect()}
    assert len(got) == 25
    for (x, y), r in got.items():
        both = table[[x, y]].dropna().to_numpy()
        assert r.n == len(both) and r.r == got[y, x].r
        if "flat" in (x, y) or {x, y} == {"step", "c"}:
            assert r.r is None
        else:
            assert r.r == pytest.approx(np.corrcoef(both[:, 0], both[:, 1])[0, 1], abs=1e-7)
    empty = correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert [(r.n, r.r) for r in empty] == [(0, None)] * 4


def test_many_columns_take_few_aggregates(spark):
    df = spark.range(10).selectExpr(*(f"id * {k} AS c{k}" for k in range(21)))
    plan = correlation_matrix(df, df.columns)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("covar") == 0 and plan.count("stddev") == 0
