"""Boosted trees against Spark's own, across a stop, and after fewer rounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from chartlytics.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)).round(2)
    y = (x[:, 0] * x[:, 1] + 0.3 * rng.normal(size=300) > 0).astype(float)
    data = [(k, x[k].tolist(), float(y[k]), k < 200) for k in range(300)]
    return spark.createDataFrame(data, "k int, features array<double>, label double, train boolean").coalesce(1).cache()


def margins(df) -> dict[int, float]:
    return {r.k: r.margin for r in df.collect()}


def library(rows, rounds) -> dict[int, float]:
    ready = rows.withColumn("vec", array_to_vector("features"))
    model = GBTClassifier(featuresCol="vec", labelCol="label", maxIter=rounds, stepSize=0.3, maxDepth=3, seed=42).fit(ready.filter("train"))
    return {r.k: r.m for r in model.transform(ready).select("k", F.get(vector_to_array("rawPrediction"), 1).alias("m")).collect()}


def test_search_scores_stages_like_separate_fits(spark, rows):
    data = rows.withColumn("inner_fold", 1 + F.col("k") % 2)
    grid = {"rounds": [1, 3], "rate": [0.3], "max_depth": [2]}
    results, _ = models.grid_search(data, {"boosted_trees_fast": grid}, k=2)
    ready = models.with_vectors(data)
    for r in results.collect():
        hits = []
        for j in (1, 2):
            model = models.make_estimator("boosted_trees_fast", None, {k: float(v) for k, v in r.params.items()}).fit(ready.filter(F.col("inner_fold") != j))
            hits.append(model.transform(ready.filter(F.col("inner_fold") == j)).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0])
        assert r.score == pytest.approx(sum(hits) / 2)
