"""Classifiers of next-month popularity: design matrix, backtests, tuning, forecasts.

The design matrix is built once (standardized over all prepared rows, as the
the backtests are defined) and persisted; each expanding fold is a filter on
``position``, and each fit is a distributed Spark ML job. Metrics for every
(model, fold) come from one evaluation pass over the unioned predictions.

Model presets map the supported model list onto Spark ML:

* ``random_forest``: 100 trees, Gini, sqrt of the features per split, depth
  up to Spark's limit of 30, seed 42;
* ``gaussian_nb``: Gaussian naive Bayes;
* ``decision_tree``: Gini, all features, depth up to 30, seed 42;
* ``logistic_regression``: L2 with C = 1 on the summed log loss, which is
  Spark's mean-loss objective with ``regParam = 1 / (C n)``;
* ``boosted_trees_fast``: gradient-boosted trees, 100 rounds, rate 0.3, depth 6;
* ``boosted_trees_long``: 1000 rounds, rate 0.1, depth 6, seed 42; backtests
  save its rounds as they go, so a stopped fit goes on where it was;
* ``svm``: Gaussian-kernel SVM approximated by random Fourier features and a
  linear hinge-loss classifier, C = 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from chartlytics.functions.scaling import standardize
from chartlytics.operators import boosting, forests, kernels, logistic, trees
from chartlytics.operators import evaluate as EV
from chartlytics.operators.features import distinct_categories
from chartlytics.operators.folds import expanding_row_folds, fold_periods, row_fold_bounds
from chartlytics.session import new_run_dir

ENTRY_KEYS = ["market", "title", "id", "chart_date"]

# The numeric model features, in vector order.
NUMERIC_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "valence",
    "loudness_normalized",
    "instrumentalness_binary",
    "top50_counts",
    "artist_points",
    "points_total",
    "popularity",
    "popularity_lag_1",
    "epoch",
    "release_epoch",
)

AUDIO_SET = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "valence",
    "loudness_normalized",
    "instrumentalness_binary",
)
ARTIST_SET = ("top50_counts", "artist_points")

# Feature schemes: the numeric features kept and whether continent slots are added.
SCHEMES = {
    "all": ([f for f in NUMERIC_FEATURES], True),
    "no_audio": ([f for f in NUMERIC_FEATURES if f not in AUDIO_SET], False),
    "no_artist": ([f for f in NUMERIC_FEATURES if f not in ARTIST_SET], False),
}

MODEL_NAMES = (
    "random_forest",
    "gaussian_nb",
    "decision_tree",
    "logistic_regression",
    "boosted_trees_fast",
    "boosted_trees_long",
)

SEED = 42
MAX_TREE_DEPTH = 30
LONG_SCHEDULE = {"rounds": 1000, "rate": 0.1, "max_depth": 6}


def standardized_features(prepared: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Prepared rows with ``z_<feature>`` for the 14 numeric features, fitted on all rows."""
    return standardize(prepared, NUMERIC_FEATURES, fit_on=fit_on)


def continent_slots(prepared: DataFrame) -> list[str | None]:
    """Sorted distinct continent values, then None when some rows have no continent."""
    values: list[str | None] = distinct_categories(prepared, "continent")
    if prepared.filter(F.col("continent").isNull()).limit(1).count():
        values.append(None)
    return values


def design_matrix(
    prepared: DataFrame,
    scheme: str = "all",
    slots: list | None = None,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Entry keys, ``features`` (array of doubles) and ``label`` (target as double).

    Standardized numerics come first in the scheme's order with null as 0 (the
    mean), then one 0/1 slot per continent value where the scheme keeps it.
    """
    numeric, with_continent = SCHEMES[scheme]
    z = standardized_features(prepared, fit_on)
    parts = [F.coalesce(F.col(f"z_{c}"), F.lit(0.0)) for c in numeric]
    if with_continent:
        slots = continent_slots(prepared if fit_on is None else fit_on) if slots is None else slots
        for v in slots:
            hit = F.col("continent").isNull() if v is None else F.col("continent") == v
            parts.append(F.when(hit, 1.0).otherwise(0.0))
    return z.select(
        *ENTRY_KEYS,
        F.array(*parts).alias("features"),
        F.col("target").cast("double").alias("label"),
    )


# --- estimators ------------------------------------------------------------------


def make_estimator(name: str, n_train: int | None = None, params: dict | None = None):
    """A Spark ML estimator for a model preset, optionally with tuned parameters."""
    p = dict(params or {})
    common = {"featuresCol": "vec", "labelCol": "label"}
    if name == "random_forest":
        leaf = int(p.get("min_leaf", 1))
        split = int(p.get("min_split", 2))
        return RandomForestClassifier(
            numTrees=int(p.get("trees", 100)),
            maxDepth=_depth(p.get("max_depth")),
            minInstancesPerNode=max(leaf, math.ceil(split / 2)),
            featureSubsetStrategy="sqrt",
            impurity="gini",
            seed=SEED,
            **common,
        )
    if name == "decision_tree":
        leaf = int(p.get("min_leaf", 1))
        split = int(p.get("min_split", 2))
        return DecisionTreeClassifier(
            maxDepth=_depth(p.get("max_depth")),
            minInstancesPerNode=max(leaf, math.ceil(split / 2)),
            impurity="gini",
            seed=SEED,
            **common,
        )
    if name == "gaussian_nb":
        return NaiveBayes(modelType="gaussian", **common)
    if name == "logistic_regression":
        c = float(p.get("C", 1.0))
        penalty = p.get("penalty", "l2")
        n = max(int(n_train or 1), 1)
        return LogisticRegression(
            regParam=1.0 / (c * n),
            elasticNetParam=1.0 if penalty == "l1" else 0.0,
            maxIter=100,
            standardization=False,
            fitIntercept=True,
            **common,
        )
    if name == "boosted_trees_fast":
        return GBTClassifier(
            maxIter=int(p.get("rounds", 100)),
            stepSize=float(p.get("rate", 0.3)),
            maxDepth=int(p.get("max_depth", 6)),
            lossType="logistic",
            seed=SEED,
            **common,
        )
    if name == "boosted_trees_long":
        return GBTClassifier(
            maxIter=int(p.get("rounds", 1000)),
            stepSize=float(p.get("rate", 0.1)),
            maxDepth=int(p.get("max_depth", 6)),
            lossType="logistic",
            seed=SEED,
            checkpointInterval=10,
            cacheNodeIds=True,
            **common,
        )
    raise ValueError(f"unknown model {name}")


def _depth(value) -> int:
    if value is None or str(value) == "none":
        return MAX_TREE_DEPTH
    return min(int(value), MAX_TREE_DEPTH)


def with_vectors(dm: DataFrame) -> DataFrame:
    return dm.withColumn("vec", array_to_vector("features"))


def class1_score(pred: DataFrame, model_name: str) -> F.Column:
    """Class-1 probability, or the decision value for margin classifiers.

    A tree or naive Bayes model fitted on class-0 rows only has a one-element
    probability vector; its class-1 probability is 0.
    """
    if model_name == "svm":
        return F.get(vector_to_array(F.col("rawPrediction")), 1)
    return F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))


# --- random Fourier features for the Gaussian-kernel SVM ---------------------------


def rbf_gamma(train: DataFrame, p: int) -> float:
    """gamma = 1 / (p x variance of all training vector entries)."""
    var = (
        train.select(F.explode("features").alias("v"))
        .agg(F.var_pop("v").alias("v"))
        .first()["v"]
    )
    return 1.0 / (p * var) if var and var > 0 else 1.0


def fourier_features(df: DataFrame, gamma: float, p: int, dim: int, seed: int = SEED) -> DataFrame:
    """Replace ``features`` by sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi).

    W and b are (p x D) and D numbers, fixed by the seed and shipped with the
    task; the projection is one matrix product per Arrow batch.
    """
    w, b = kernels.waves(gamma, p, dim, seed)
    scale = math.sqrt(2.0 / dim)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(features: pd.Series) -> pd.Series:
        x = np.vstack(features.to_numpy())
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    return df.withColumn("features", project("features"))


# --- backtests --------------------------------------------------------------------


def fit_and_score(
    name: str,
    train: DataFrame,
    test: DataFrame,
    svm_dim: int = 256,
    state: str | None = None,
):
    """Fit one preset on ``train`` and score ``test``; returns (predictions, model).

    The long boosted trees keep their rounds in the folder ``state`` (a fresh
    one if none is given), go on from what it holds, and return no model.
    """
    if name == "boosted_trees_long":
        rows = train.withColumn("train", F.lit(True)).unionByName(test.withColumn("train", F.lit(False)), allowMissingColumns=True)
        state = state or new_run_dir(train.sparkSession, "boosting")
        scored = boosting.predicted(boosting.boost(rows, state, **LONG_SCHEDULE).filter(~F.col("train")))
        return scored.withColumn("label", F.col("label").cast("int")).drop("features", "train", "margin"), None
    n_train = train.count()
    if name == "svm":
        p = len(train.select("features").first()["features"])
        gamma = rbf_gamma(train, p)
        train = fourier_features(train, gamma, p, svm_dim)
        test = fourier_features(test, gamma, p, svm_dim)
        est = LinearSVC(regParam=1.0 / max(n_train, 1), maxIter=100, standardization=False, featuresCol="vec", labelCol="label")
    else:
        est = make_estimator(name, n_train)
    model = est.fit(with_vectors(train))
    pred = model.transform(with_vectors(test))
    return (
        pred.select(
            *(c for c in test.columns if c not in ("features", "label")),
            F.col("label").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction"),
            class1_score(pred, name).alias("score"),
        ),
        model,
    )


#: Models that all folds of a backtest fit in the same passes over the rows.
TOGETHER = ("logistic_regression", "boosted_trees_fast", "svm")


def in_parts(positioned: DataFrame, folds: Sequence[tuple[int, int, int]]) -> tuple[DataFrame, list[frozenset[int]]]:
    """The rows with the number of test sets that have begun (``part``), and the parts that each fold learns from."""
    part = sum(((F.col("position") >= start).cast("int") for _, start, _ in folds), F.lit(0))
    rows = positioned.select("position", "features", "label", part.alias("part"))
    return rows, [frozenset(range(k)) for k in range(1, len(folds) + 1)]


def fit_folds_together(name: str, positioned: DataFrame, folds: Sequence[tuple[int, int, int]]) -> list:
    """One fitted model of :data:`TOGETHER` per fold, each from the rows before its test set only."""
    rows, learns = in_parts(positioned, folds)
    if name == "logistic_regression":
        return logistic.models(rows, "part", [logistic.Fit(parts) for parts in learns])
    if name == "svm":
        return kernels.fit_together(rows, "part", [logistic.Fit(parts) for parts in learns])
    return trees.fit_together(rows, "part", learns)


def scored_by(model, test: DataFrame) -> DataFrame:
    """``test`` without its features, with the prediction and score of a model from :func:`fit_folds_together`."""
    scored = boosting.predicted(model.scored(test))
    if isinstance(model, kernels.Model):
        scored = scored.withColumn("score", F.col("margin"))
    return scored.withColumn("label", F.col("label").cast("int")).drop("features", "margin")


def save_forest_predictions(positioned: DataFrame, folds: Sequence[tuple[int, int, int]]) -> DataFrame:
    """Grow a random forest per fold, all together, and write what each predicts for its test rows."""
    rows, learns = in_parts(positioned, folds)
    numbers = F.array(*(F.lit(fold) for fold, _, _ in folds))
    scored = forests.predictions(rows, learns, range(1, len(folds) + 1), depth=MAX_TREE_DEPTH, seed=SEED).select(
        F.lit("random_forest").alias("model"),
        F.get(numbers, "fit").cast("int").alias("fold"),
        "label",
        (F.col("score") > 0.5).cast("int").alias("prediction"),
        "score",
    )
    path = new_run_dir(positioned.sparkSession, "predictions")
    scored.write.parquet(path)
    return positioned.sparkSession.read.schema(scored.schema).parquet(path)


def save_predictions(
    tasks: Sequence[tuple[str, int, DataFrame, DataFrame]],
    fitter: Callable | None = None,
    parallelism: int = 5,
    state: str | None = None,
) -> tuple[DataFrame, list[tuple[str, int, str]]]:
    """Fit every (model, fold, train, test), and write what it predicts for the test rows.

    ``train`` is handed to ``fitter`` as it is, so it may also be a fitted model.
    Returns the written predictions with ``model`` and ``fold``, and (model,
    fold, message) for every fit that failed. Each test row is scored once,
    however many figures are taken from it. Fits are independent Spark jobs;
    running several at once keeps the cluster busy while each waits on its stages.
    Fits that save their progress do so under the folder ``state``.
    """
    fitter = fitter or fit_and_score
    spark = SparkSession.active()
    folder = new_run_dir(spark, "predictions")

    def run(task):
        name, fold, train, test = task
        path = f"{folder}/{name}-{fold}"
        try:
            progress = {"state": f"{state}/{name}-{fold}"} if state else {}
            pred, _ = fitter(name, train, test, **progress)
            scored = pred.select(
                F.lit(name).alias("model"),
                F.lit(fold).cast("int").alias("fold"),
                F.col("label").cast("int").alias("label"),
                F.col("prediction").cast("int").alias("prediction"),
                F.col("score").cast("double").alias("score"),
            )
            scored.write.parquet(path)
            return path, None
        except Exception as exc:
            return None, (name, fold, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        done = list(pool.map(run, tasks))
    paths = [path for path, _ in done if path]
    schema = "model string, fold int, label int, prediction int, score double"
    saved = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return saved, [failure for _, failure in done if failure]


def backtest(
    positioned: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    scheme: str = "all",
    n_splits: int = 5,
    fitter: Callable | None = None,
    parallelism: int = 5,
    state: str | None = None,
) -> DataFrame:
    """Metrics rows for every (model, fold) of the expanding row folds.

    ``positioned`` is a persisted design matrix with ``position``. A failed fit
    still yields its rows with null values and the error message. A backtest
    that is run again with the same folder ``state`` keeps finished boosting rounds.
    """
    periods = _periods_wide(fold_periods(expanding_row_folds(positioned, n_splits)))
    position = F.col("position")
    folds = [f for f in row_fold_bounds(positioned.count(), n_splits) if f[2] > f[1]]
    together = [name for name in models if name in (*TOGETHER, "random_forest") and fitter is None and folds]
    tasks = [
        (name, fold, positioned.filter(position < start), positioned.filter((position >= start) & (position < end)))
        for name in models
        if name not in together
        for fold, start, end in folds
    ]
    predictions, failures = save_predictions(tasks, fitter, parallelism, state)
    for name in together:
        try:
            if name == "random_forest":
                predictions = predictions.unionByName(save_forest_predictions(positioned, folds))
                continue
            fitted = fit_folds_together(name, positioned, folds)
        except Exception as exc:
            failures += [(name, fold, f"{type(exc).__name__}: {exc}") for fold, _, _ in folds]
            continue
        ready = [
            (name, fold, model, positioned.filter((position >= start) & (position < end)).select("features", "label"))
            for model, (fold, start, end) in zip(fitted, folds, strict=True)
        ]
        scored, failed = save_predictions(ready, lambda _, model, test: (scored_by(model, test), model), parallelism)
        predictions, failures = predictions.unionByName(scored), failures + failed
    metrics = EV.metrics_long(predictions.withColumn("scheme", F.lit(scheme)), ["scheme", "model", "fold"])
    if failures:
        metrics = metrics.unionByName(_failure_rows(positioned.sparkSession, scheme, failures))
    return metrics.join(periods, ["fold"], "left").select(
        "scheme",
        "model",
        F.col("fold").cast("int").alias("fold"),
        "train_start",
        "train_end",
        "test_start",
        "test_end",
        "label",
        "metric",
        "value",
        "error",
    )


def _periods_wide(periods: DataFrame) -> DataFrame:
    return periods.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("start_date"))).alias("train_start"),
        F.max(F.when(F.col("role") == "train", F.col("end_date"))).alias("train_end"),
        F.max(F.when(F.col("role") == "test", F.col("start_date"))).alias("test_start"),
        F.max(F.when(F.col("role") == "test", F.col("end_date"))).alias("test_end"),
    )


def _failure_rows(spark: SparkSession, scheme, failures) -> DataFrame:
    """Null-valued metric rows for failed fits."""
    rows = []
    for name, fold, message in failures:
        rows.append((scheme, name, fold, None, "accuracy", message))
        rows.append((scheme, name, fold, None, "auc", message))
        for label in ("0", "1", "macro avg", "weighted avg"):
            for metric in EV.CLASS_METRICS:
                rows.append((scheme, name, fold, label, metric, message))
    schema = "scheme string, model string, fold int, label string, metric string, error string"
    return spark.createDataFrame(rows, schema).select(
        "scheme", "model", "fold", "label", "metric", F.lit(None).cast("double").alias("value"), "error"
    )


# --- feature importance ---------------------------------------------------------------


def permutation_importance(
    positioned: DataFrame, groups: dict[str, list[int]], name: str = "boosted_trees_fast", n_splits: int = 5
) -> DataFrame:
    """Loss of AUC per fold when one feature's values are shuffled among the test rows.

    ``positioned`` is a design matrix with ``position``; ``groups`` names the
    vector slots that are shuffled together. Each fold's model is fitted once.
    Test rows are paired at random with donor rows, one to one, and every
    feature takes its donor's values in turn while the rest stays.
    """
    spark, position = positioned.sparkSession, F.col("position")
    folds = [f for f in row_fold_bounds(positioned.count(), n_splits) if f[2] > f[1]]
    run = new_run_dir(spark, "permutations")
    fitted = fit_folds_together(name, positioned, folds) if name in TOGETHER and folds else [None] * len(folds)

    def variant(slots: list[int]):
        taken = F.array(*(F.lit(k) for k in slots))
        return F.transform(
            "features", lambda x, k: F.when(F.array_contains(taken, k), F.get("donor", k)).otherwise(x)
        )

    def score(fold: tuple[int, int, int], model) -> str:
        number, start, end = fold
        train = positioned.filter(position < start)
        test = positioned.filter((position >= start) & (position < end)).select("position", "features", "label")
        order = shuffled_positions(test.select("position"), start, SEED + number)
        donors = test.select(position.alias("from"), F.col("features").alias("donor")).join(order, "from")
        versions = [F.struct(F.lit(None).cast("string").alias("feature"), F.col("features"))]
        versions += [F.struct(F.lit(g).alias("feature"), variant(slots).alias("features")) for g, slots in groups.items()]
        rows = test.join(donors, "position").select("label", F.explode(F.array(*versions)).alias("v"))
        rows = rows.select("label", "v.feature", "v.features")
        scored = scored_by(model, rows) if model else fit_and_score(name, train, rows)[0]
        scored.withColumn("fold", F.lit(number)).write.parquet(f"{run}/{number}")
        return f"{run}/{number}"

    with ThreadPoolExecutor(max_workers=max(1, n_splits)) as pool:
        paths = list(pool.map(score, folds, fitted))
    schema = "feature string, label int, prediction int, score double, fold int"
    scored = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    auc = EV.roc_auc(scored.fillna("", ["feature"]), ["fold", "feature"])
    base = auc.filter("feature = ''").select("fold", F.col("auc").alias("base_auc"))
    return (
        auc.filter("feature <> ''")
        .join(base, "fold")
        .select("fold", "feature", "base_auc", (F.col("base_auc") - F.col("auc")).alias("auc_drop"))
    )


def shuffled_positions(rows: DataFrame, start: int, seed: int) -> DataFrame:
    """A random one-to-one map ``from`` -> ``position`` of gapless positions that begin at ``start``.

    Rows are dealt by a hash into blocks, ordered by another hash within their
    block, and numbered on from the blocks before.
    """
    block = F.pmod(F.xxhash64("position", F.lit(seed)), F.lit(4096))
    dealt = rows.select(F.col("position").alias("from"), block.alias("block"))
    sizes = dealt.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("from", F.lit(~seed)), "from"))
    return (
        dealt.withColumn("place", place)
        .join(offsets, "block")
        .select("from", (F.col("offset") + F.col("place") - 1 + start).alias("position"))
    )


# --- Gaussian naive Bayes parameters -------------------------------------------------


def gaussian_nb_parameters(positioned: DataFrame, n_splits: int = 5, smoothing: float = 1e-9) -> DataFrame:
    """Per (fold, class, feature_index): prior, mean and smoothed population variance.

    The variance adds ``smoothing`` times the largest population variance of
    any slot over the fold's whole training set. Every row is read once: folds
    only add blocks of rows to those before, so counts, means and squared
    deviations are taken per block and merged.
    """
    starts = [start for _, start, _ in row_fold_bounds(positioned.count(), n_splits)]
    position = F.col("position")
    block = sum(((position >= start).cast("int") for start in starts), F.lit(0))
    cells = positioned.filter(position < starts[-1]).select(
        block.alias("block"), F.col("label").cast("int").alias("class"), F.posexplode("features").alias("feature_index", "x")
    )
    parts = (
        cells.groupBy("block", "class", "feature_index")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.var_pop("x").alias("v"))
        .select("*", F.explode(F.sequence(F.col("block") + 1, F.lit(n_splits))).alias("fold"))
    )
    per_class = _merged_moments(parts, ["fold", "class", "feature_index"])
    overall = _merged_moments(parts, ["fold", "feature_index"])
    whole = overall.groupBy("fold").agg(F.max("n").alias("rows"), (F.lit(smoothing) * F.max("v")).alias("least"))
    return per_class.join(whole, ["fold"]).select(
        F.col("fold").cast("int").alias("fold"),
        "class",
        F.col("feature_index").cast("int").alias("feature_index"),
        (F.col("n") / F.col("rows")).alias("prior"),
        F.col("m").alias("mean"),
        (F.col("v") + F.col("least")).alias("variance"),
    )


def _merged_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Count ``n``, mean ``m`` and population variance ``v`` per key of parts that have their own."""
    together = Window.partitionBy(*keys)
    mean = F.sum(F.col("n") * F.col("m")).over(together) / F.sum("n").over(together)
    spread = F.col("n") * (F.col("v") + (F.col("m") - F.col("mean")) ** 2)
    return (
        parts.withColumn("mean", mean)
        .withColumn("spread", spread)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.first("mean").alias("m"), (F.sum("spread") / F.sum("n")).alias("v"))
    )


# --- grid search ------------------------------------------------------------------

# Default search grids, in listed order; the last parameter varies fastest.
GRIDS = {
    "random_forest": {
        "trees": [100, 200, 300],
        "max_depth": [4, 6, 8],
        "min_split": [2, 5, 10],
        "min_leaf": [1, 2, 4],
    },
    "decision_tree": {
        "max_depth": [3, 5, 10, "none"],
        "min_split": [2, 5, 10],
        "min_leaf": [1, 2, 4],
    },
    "logistic_regression": {"C": [0.001, 0.01, 0.1, 1, 10, 100], "penalty": ["l1", "l2"]},
    "boosted_trees_fast": {"rounds": [100, 200, 300], "rate": [0.01, 0.1, 0.2], "max_depth": [3, 5, 7]},
    "boosted_trees_long": {"rounds": [500, 1000, 1500], "max_depth": [4, 6, 10], "rate": [0.01, 0.05, 0.1]},
}


def candidates(grid: dict) -> list[dict]:
    """Every parameter combination in listed order, the last parameter varying fastest."""
    out = [{}]
    for name, values in grid.items():
        out = [dict(c, **{name: v}) for c in out for v in values]
    return out


def grid_search(
    rows: DataFrame,
    grids: dict | None = None,
    k: int = 5,
    inner_col: str = "inner_fold",
    parallelism: int = 4,
) -> tuple[DataFrame, dict]:
    """Exhaustive search by mean inner-fold accuracy; the best candidate is refit on all rows.

    ``rows`` carry features, label and an ``inner_col`` fold number 1..k.
    Returns the (model, params, score, is_best) table and the refit models.
    Every (candidate, inner fold) fit is an independent Spark job; up to
    ``parallelism`` of them run at once. Boosted trees that differ only in their
    rounds are scored at stages of one fit, and logistic regressions are fitted
    together. Ties go to the first candidate in listed order.
    """
    spark = rows.sparkSession
    grids = grids or GRIDS
    data = with_vectors(rows).persist(StorageLevel.MEMORY_AND_DISK)
    results, refits = [], {}
    sizes = {r[inner_col]: r["n"] for r in data.groupBy(inner_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())

    correct = F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")

    def accuracies(task) -> list[float]:
        """The accuracy on one inner fold of candidates that share a fit."""
        name, cands, j = task
        inside = F.col(inner_col) == j
        if "rounds" in cands[0]:
            stages, state = [c["rounds"] for c in cands], new_run_dir(spark, "boosting")
            marked = rows.select("features", "label", (~inside).alias("train"))
            boosting.boost(marked, state, max(stages), cands[0]["rate"], cands[0]["max_depth"], tuple(stages))
            tests = [boosting.predicted(boosting.margins_after(spark, state, k).filter(~F.col("train"))) for k in stages]
        else:
            model = make_estimator(name, total - sizes.get(j, 0), cands[0]).fit(data.filter(~inside))
            tests = [model.transform(data.filter(inside))]
        return [test.agg(correct).first()["a"] or 0.0 for test in tests]

    def separately(pool: ThreadPoolExecutor, name: str, cands: list[dict]) -> np.ndarray:
        """The accuracy of every candidate on every inner fold, from fits of their own."""
        fits: dict = {}
        for i, cand in enumerate(cands):
            # Boosted trees of fewer rounds are stages of the longest fit with the same settings.
            own = i if "rounds" not in cand else tuple(v for k, v in cand.items() if k != "rounds")
            fits.setdefault(own, []).append(i)
        tasks = [(name, [cands[i] for i in same], j) for same in fits.values() for j in range(1, k + 1)]
        accs = np.zeros((len(cands), k))
        done = pool.map(accuracies, tasks)
        for (same, j), found in zip(((same, j) for same in fits.values() for j in range(k)), done, strict=True):
            accs[same, j] = found
        return accs

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for name, grid in grids.items():
                cands = candidates(grid)
                if name == "logistic_regression":
                    folds = range(1, k + 1)
                    fits = [logistic.Fit(frozenset(folds) - {j}, float(c.get("C", 1)), c.get("penalty", "l2")) for c in cands for j in folds]
                    weights = logistic.fit_together(data, inner_col, fits)
                    accs = np.reshape(logistic.accuracies(data, inner_col, weights, [*folds] * len(cands)), (-1, k))
                else:
                    accs = separately(pool, name, cands)
                scores = [float(np.mean(a)) for a in accs]
                best = max(range(len(cands)), key=lambda i: (scores[i], -i))
                for i, cand in enumerate(cands):
                    results.append((name, {kk: str(v) for kk, v in cand.items()}, scores[i], i == best))
                refits[name] = make_estimator(name, total, cands[best]).fit(data)
    finally:
        data.unpersist()
    schema = "model string, params map<string,string>, score double, is_best boolean"
    return spark.createDataFrame(results, schema), refits
