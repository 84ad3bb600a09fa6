"""Jobs that prepare, fold, train and evaluate the next-month popularity classifiers.

Every job starts from the prepared feature table. Fold jobs and backtests take
the path of a written one as ``table``; without it the raw tables are prepared
first (:func:`chartlytics.plans.chart.prepared_features`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from chartlytics.operators import folds as FO
from chartlytics.operators import models as M
from chartlytics.plans.chart import PREPARE_CHART_FEATURES_SQL, prepared_features
from chartlytics.session import new_run_dir
from chartlytics.sources.reports import (
    read_metrics_report,
    read_search_results,
    write_metrics_report,
    write_search_results,
)

ENTRY_KEYS = ["market", "title", "id", "chart_date"]
PREPARED_CTE = "prepared AS (\n" + PREPARE_CHART_FEATURES_SQL.strip() + "\n)"


def _positioned(spark: SparkSession, folder: str, scheme: str = "all", table: str | None = None) -> DataFrame:
    """Persisted design matrix rows with their time-order position."""
    dm = M.design_matrix(prepared_features(spark, folder, table), scheme)
    return FO.time_positions(dm).persist(StorageLevel.MEMORY_AND_DISK)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the 14 numeric features over all prepared rows."""
    z = M.standardized_features(prepared_features(spark, folder))
    return z.select(*ENTRY_KEYS, *[f"z_{c}" for c in M.NUMERIC_FEATURES])


STANDARDIZE_FEATURES_SQL = (
    "WITH "
    + PREPARED_CTE
    + ",\nst AS (SELECT "
    + ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in M.NUMERIC_FEATURES)
    + " FROM prepared)\nSELECT market, title, id, chart_date, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN sd_{c} = 0 THEN 0.0 ELSE ({c} - mu_{c}) / sd_{c} END AS z_{c}"
        for c in M.NUMERIC_FEATURES
    )
    + "\nFROM prepared, st\n"
)


def design_matrix(spark: SparkSession, folder: str, scheme: str = "all") -> DataFrame:
    """Feature vector (standardized numerics, continent slots) and label per entry."""
    return M.design_matrix(prepared_features(spark, folder), scheme)


def expanding_row_folds(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Five expanding folds by row count over the time-ordered prepared rows."""
    positioned = FO.time_positions(prepared_features(spark, folder, table).select(*ENTRY_KEYS))
    return FO.expanding_row_folds(positioned).select(*ENTRY_KEYS, "fold", "role", "position")


ROW_FOLDS_CTE = (
    PREPARED_CTE
    + """,
pos AS (
  SELECT market, title, id, chart_date,
         row_number() OVER (ORDER BY chart_date, market, title, id) - 1 AS position,
         count(*) OVER () AS n
  FROM prepared
),
fb AS (
  SELECT CAST(f AS INTEGER) AS fold, n - (6 - f) * (n // 6) AS ts, n - (5 - f) * (n // 6) AS te
  FROM (SELECT DISTINCT n FROM pos), range(1, 6) AS r(f)
),
folds AS (
  SELECT p.market, p.title, p.id, p.chart_date, fb.fold,
         CASE WHEN p.position < fb.ts THEN 'train' ELSE 'test' END AS role, p.position
  FROM pos p JOIN fb ON p.position < fb.te
)"""
)

EXPANDING_ROW_FOLDS_SQL = "WITH " + ROW_FOLDS_CTE + "\nSELECT * FROM folds\n"


def fold_periods(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """First and last chart date and size of every train and test set of the row folds."""
    return FO.fold_periods(expanding_row_folds(spark, folder, table))


FOLD_PERIODS_SQL = (
    "WITH "
    + ROW_FOLDS_CTE
    + """
SELECT fold, role, min(chart_date) AS start_date, max(chart_date) AS end_date, count(*) AS rows
FROM folds GROUP BY fold, role
"""
)


def expanding_date_folds(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Five expanding folds by calendar span, never splitting a chart date."""
    return FO.expanding_date_folds(prepared_features(spark, folder, table).select(*ENTRY_KEYS)).select(
        *ENTRY_KEYS, "fold", "role"
    )


EXPANDING_DATE_FOLDS_SQL = (
    "WITH "
    + PREPARED_CTE
    + """,
sp AS (SELECT min(chart_date) AS d0, max(chart_date) AS d1, (max(chart_date) - min(chart_date) + 1) // 6 AS w FROM prepared),
fb AS (
  SELECT CAST(f AS INTEGER) AS fold, d0 + CAST(f * w AS INTEGER) AS ts,
         CASE WHEN f = 5 THEN d1 ELSE d0 + CAST((f + 1) * w - 1 AS INTEGER) END AS te
  FROM sp, range(1, 6) AS r(f)
)
SELECT p.market, p.title, p.id, p.chart_date, fb.fold,
       CASE WHEN p.chart_date < fb.ts THEN 'train' ELSE 'test' END AS role
FROM prepared p JOIN fb ON p.chart_date <= fb.te
"""
)


def stratified_inner_folds(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Inner class-stratified fold of every outer training row, for cross-validated tuning."""
    positioned = FO.time_positions(
        prepared_features(spark, folder, table).select(*ENTRY_KEYS, F.col("target").alias("label"))
    )
    return FO.stratified_inner_folds(positioned).select(*ENTRY_KEYS, "fold", "inner_fold")


# --- backtests ---------------------------------------------------------------------


def _write_metrics(spark: SparkSession, metrics: DataFrame, job: str) -> DataFrame:
    path = write_metrics_report(metrics, new_run_dir(spark, job))
    return read_metrics_report(spark, path)


def run_backtest(
    spark: SparkSession,
    folder: str,
    models,
    scheme: str = "all",
    job: str = "backtest",
    state: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Backtest ``models`` on the expanding time folds and write the metrics of ``job``."""
    positioned = _positioned(spark, folder, scheme, table)
    try:
        metrics = M.backtest(positioned, models, scheme, state=state)
        return _write_metrics(spark, metrics, job)
    finally:
        positioned.unpersist()


def backtest_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Six classifiers on five expanding time folds; accuracy, AUC and class metrics per fold."""
    return run_backtest(spark, folder, M.MODEL_NAMES, job="backtest_classifiers")


def random_forest_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest backtest on the expanding time folds."""
    return run_backtest(spark, folder, ["random_forest"], job="random_forest_backtest")


def decision_tree_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Decision tree backtest on the expanding time folds."""
    return run_backtest(spark, folder, ["decision_tree"], job="decision_tree_backtest")


def logistic_regression_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression backtest on the expanding time folds."""
    return run_backtest(spark, folder, ["logistic_regression"], job="logistic_regression_backtest")


def boosted_trees_fast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees, 100 rounds at rate 0.3, on the expanding time folds."""
    return run_backtest(spark, folder, ["boosted_trees_fast"], job="boosted_trees_fast_backtest")


def boosted_trees_long_backtest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Gradient-boosted trees, 1000 rounds at rate 0.1, on the expanding time folds.

    The fits take long. Started again with the same folder ``state``, a stopped
    run goes on from the rounds that it saved there.
    """
    return run_backtest(spark, folder, ["boosted_trees_long"], job="boosted_trees_long_backtest", state=state)


def rbf_svm_approx_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian-kernel SVM approximated by random Fourier features, on the expanding folds."""
    return run_backtest(spark, folder, ["svm"], job="rbf_svm_approx_backtest")


def feature_ablation_backtest(spark: SparkSession, folder: str, models=M.MODEL_NAMES) -> DataFrame:
    """The backtest of ``models`` under the all, no_audio and no_artist feature schemes, one table."""
    prepared = prepared_features(spark, folder)
    metrics = None
    for scheme in M.SCHEMES:
        path = new_run_dir(spark, f"matrix_{scheme}")
        FO.time_positions(M.design_matrix(prepared, scheme)).write.parquet(path)
        part = M.backtest(spark.read.parquet(path), models, scheme)
        metrics = part if metrics is None else metrics.unionByName(part)
    return _write_metrics(spark, metrics, "feature_ablation_backtest")


def logistic_regression_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """What audio and artist features add to the forecasts of a logistic regression."""
    return feature_ablation_backtest(spark, folder, ["logistic_regression"])


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """AUC lost per fold and feature when the feature's values are shuffled among the test rows."""
    path = new_run_dir(spark, "matrix")
    FO.time_positions(M.design_matrix(prepared_features(spark, folder))).write.parquet(path)
    positioned = spark.read.parquet(path)
    first = positioned.select(F.size("features").alias("n")).first()
    count = len(M.NUMERIC_FEATURES)
    groups = {name: [k] for k, name in enumerate(M.NUMERIC_FEATURES)}
    groups["continent"] = list(range(count, first.n if first else count))
    feature = F.col("feature")
    kind = (
        F.when(feature.isin(*M.ARTIST_SET, "continent"), "artist").when(feature.isin(*M.AUDIO_SET), "audio").otherwise("chart")
    )
    drops = M.permutation_importance(positioned, groups)
    return drops.select("fold", "feature", kind.alias("feature_group"), "base_auc", "auc_drop")


def gaussian_nb_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes parameters per expanding training fold; fold metrics are written too."""
    positioned = _positioned(spark, folder)
    try:
        _write_metrics(spark, M.backtest(positioned, ["gaussian_nb"]), "gaussian_nb_backtest")
        params = M.gaussian_nb_parameters(positioned)
        path = new_run_dir(spark, "gaussian_nb_parameters")
        params.write.parquet(path)
        return spark.read.parquet(path)
    finally:
        positioned.unpersist()


# --- tuning --------------------------------------------------------------------------


def grid_search_single(
    spark: SparkSession, folder: str, model: str = "logistic_regression", grid: dict | None = None
) -> DataFrame:
    """Search one model's whole grid over every prepared row with stratified inner folds; refit the best."""
    path = new_run_dir(spark, "matrix")
    FO.class_ranks(FO.time_positions(M.design_matrix(prepared_features(spark, folder)))).write.parquet(path)
    ranked = spark.read.parquet(path)
    n = ranked.count()
    n0 = ranked.filter(F.col("label") == 0).count()
    rows = _inner_folds_single(ranked, n, n0)
    results, _ = M.grid_search(rows, {model: grid or M.GRIDS[model]})
    return results


def _inner_folds_single(ranked: DataFrame, m: int, n0: int, k: int = 5) -> DataFrame:
    is_one = F.col("label") == 1
    inner = F.lit(1)
    cum = None
    for j in range(1, k):
        c0 = max((n0 - j + k) // k, 0)
        c1 = max((m - j + k) // k, 0) - c0
        term = F.when(is_one, F.lit(c1)).otherwise(F.lit(c0))
        cum = term if cum is None else cum + term
        inner = inner + (cum <= F.col("class_rank")).cast("int")
    return ranked.withColumn("inner_fold", inner)


def nested_grid_search(spark: SparkSession, folder: str, grids: dict | None = None, scheme: str = "all") -> DataFrame:
    """Grid search with inner stratified folds inside every outer expanding fold.

    Writes every candidate's score per (scheme, model, fold) with the best
    marked, after refitting the best candidate on each outer training set.
    """
    path = new_run_dir(spark, "matrix")
    FO.time_positions(M.design_matrix(prepared_features(spark, folder), scheme)).write.parquet(path)
    inner = FO.stratified_inner_folds(spark.read.parquet(path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = []
        for fold in [r["fold"] for r in inner.select("fold").distinct().orderBy("fold").collect()]:
            rows = inner.filter(F.col("fold") == fold)
            res, _ = M.grid_search(rows, grids)
            parts.append(res.withColumns({"scheme": F.lit(scheme), "fold": F.lit(fold).cast("int")}))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        path = write_search_results(out, new_run_dir(spark, "nested_grid_search"))
        return read_search_results(spark, path)
    finally:
        inner.unpersist()


def logistic_regression_nested_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best strength and kind of penalty of a logistic regression in every expanding time fold."""
    return nested_grid_search(spark, folder, {"logistic_regression": M.GRIDS["logistic_regression"]})


# --- forecasting -------------------------------------------------------------------------


def recursive_forecast(spark: SparkSession, folder: str, model: str = "boosted_trees_long", steps: int = 3) -> DataFrame:
    """Forecast each track's popularity 1..steps months past its market's last month.

    The model is fitted on every prepared row. Each step feeds the previous
    step's predicted label back in as both popularity_lag_1 and popularity.
    """
    prepared = prepared_features(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        slots = M.continent_slots(prepared)
        train = M.design_matrix(prepared, "all", slots)
        fitted = M.make_estimator(model, train.count()).fit(M.with_vectors(train))
        last_month = prepared.groupBy("market").agg(F.max(F.trunc("chart_date", "month")).alias("__m"))
        latest = Window.partitionBy("market", "id").orderBy(F.col("chart_date").desc(), F.col("title"))
        rows = (
            prepared.join(last_month, ["market"], "inner")
            .filter(F.trunc("chart_date", "month") == F.col("__m"))
            .withColumn("__rn", F.row_number().over(latest))
            .filter(F.col("__rn") == 1)
            .drop("__rn")
            .withColumn("__fed", F.col("popularity"))
        )
        outputs = []
        for h in range(1, steps + 1):
            step_rows = rows.withColumns(
                {"popularity_lag_1": F.col("__fed"), "popularity": F.col("__fed")}
            )
            feats = M.design_matrix(step_rows, "all", slots, fit_on=prepared)
            scored = fitted.transform(M.with_vectors(feats)).select(
                "market",
                "id",
                F.col("prediction").cast("int").alias("prediction"),
                M.class1_score(None, model).alias("probability"),
            )
            step_out = scored.join(rows.select("market", "id", "__m"), ["market", "id"], "inner").select(
                "market",
                "id",
                F.lit(h).alias("step"),
                F.add_months("__m", h).alias("month"),
                "prediction",
                "probability",
            )
            path = new_run_dir(spark, f"forecast_step_{h}")
            step_out.write.parquet(path)
            step_out = spark.read.parquet(path)
            outputs.append(step_out)
            rows = rows.drop("__fed").join(
                step_out.select("market", "id", F.col("prediction").alias("__fed")), ["market", "id"], "inner"
            )
        out = outputs[0]
        for o in outputs[1:]:
            out = out.unionByName(o)
        return out
    finally:
        prepared.unpersist()


def logistic_regression_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each track's popularity three months ahead with a logistic regression."""
    return recursive_forecast(spark, folder, "logistic_regression")
