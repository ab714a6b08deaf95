"""Model jobs: gate, dataset, splits, linear fits and walk-forward backtests.

The feature panel and the gated dataset are written once per job as Parquet
under the shared checkpoint folder, so the feature pipeline runs once however
many passes (moments, scores, metrics) follow, each pass reads only the
columns it needs, and a lost executor re-reads the stored table instead of
recomputing from the landed tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volcast.operators import linear
from volcast.operators.gate import (MODEL_CANDIDATES, complete_cases, coverage_table as gate_table, kept_features,
                                   kept_from_observation, observe_coverage)
from volcast.operators.metrics import long_predictions, regression_metrics
from volcast.operators.splits import (date_calendar, eighty_percent, fold_starts, fold_table,
                                      fold_test_dates, holdout_labels)
from volcast.plans import inputs
from volcast.session import materialize, scratch_path
from volcast.sources.store import store_table, stored_table

LABEL = "future_rv_5"
RIDGE_ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]
SERVING_ALPHA = 100.0


def coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_table(inputs.feature_rows(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete cases of the feature panel under the coverage gate.

    The panel is stored once, since the gate and the complete cases both read it.
    """
    panel = materialize(spark, inputs.feature_rows(spark, data_dir), "feature-panel")
    return complete_cases(panel, kept_features(gate_table(panel)))


@dataclass
class ModelData:
    """The gated dataset with calendar positions and split labels."""

    features: list[str]
    panel: DataFrame      # stored feature panel: keys, rv_20, label and candidate features
    dataset: DataFrame    # complete cases with position, holdout and inner
    calendar: DataFrame   # one row per model date
    n_dates: int

    @property
    def cut(self) -> int:
        return (self.n_dates * 4) // 5

    @property
    def inner_cut(self) -> int:
        return (self.cut * 4) // 5


def prepare(spark: SparkSession, data_dir: str, feature_store: str | None = None) -> ModelData:
    """Build, gate and store the model dataset once for a job.

    With ``feature_store`` (a panel kept by
    :func:`volcast.plans.feature_store.refresh_feature_panel`) the stored
    panel is read instead of rebuilding features from the landed tables.
    """
    if feature_store is not None:
        from volcast.plans.feature_store import stored_feature_panel

        panel = stored_feature_panel(spark, feature_store)
        features = kept_features(gate_table(panel))
    else:
        observed, coverage = observe_coverage(inputs.feature_rows(spark, data_dir))
        panel = materialize(spark, observed.select("ts_code", "trade_date", "rv_20", LABEL, *MODEL_CANDIDATES), "feature-panel")
        features = kept_from_observation(coverage)
    rows = complete_cases(panel, features).select("ts_code", "trade_date", LABEL, *features)
    calendar = date_calendar(rows).checkpoint(eager=True)
    labels = holdout_labels(calendar)
    dataset = materialize(spark, rows.join(F.broadcast(labels), "trade_date"), "model-dataset")
    n_dates = calendar.count()
    return ModelData(features, panel, dataset, calendar, n_dates)


def coverage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate features with coverage and whether they pass the 20% gate."""
    return coverage_table(spark, data_dir)


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case model rows with the number of kept features."""
    panel = materialize(spark, inputs.feature_rows(spark, data_dir), "feature-panel")
    features = kept_features(gate_table(panel))
    return complete_cases(panel, features).select(
        "ts_code", "trade_date", LABEL, F.lit(len(features)).cast("int").alias("kept_count"))


def model_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model dates numbered from 0, with rows per date."""
    return date_calendar(model_rows(spark, data_dir)).select("trade_date", "position", "rows")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test and subtrain/validation labels of every model row."""
    rows = model_rows(spark, data_dir)
    labels = holdout_labels(date_calendar(rows))
    return rows.join(F.broadcast(labels), "trade_date").select("ts_code", "trade_date", "holdout", "inner")


def walk_forward_folds(spark: SparkSession, data_dir: str, min_train: int = 60, test_window: int = 10,
                       step: int = 10, embargo: int = 0) -> DataFrame:
    """The expanding-window backtest calendar, one row per fold."""
    calendar = date_calendar(model_rows(spark, data_dir))
    folds = fold_starts(calendar, min_train, test_window, step, embargo)
    return fold_table(calendar, folds).select(
        "fold_id", "train_end_date", "test_start_date", "test_end_date", "train_rows", "test_rows")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean, population deviation and scale of each kept feature."""
    panel = materialize(spark, inputs.feature_rows(spark, data_dir), "feature-panel")
    features = kept_features(gate_table(panel))
    rows = complete_cases(panel, features)
    labels = holdout_labels(date_calendar(rows))
    train = rows.join(F.broadcast(labels), "trade_date").where(F.col("holdout") == "train")
    stats = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                      *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{i}").alias("mean"), F.col(f"s_{i}").alias("std_pop"))
               for i, c in enumerate(features)]
    long = stats.select(F.inline(F.array(*entries)))
    return long.withColumn("scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")))


# Holdout fits ---------------------------------------------------------------

TRAIN, SUBTRAIN, ALL_ROWS = 0, 1, 2


def holdout_moments(spark: SparkSession, md: ModelData) -> dict[int, linear.Moments]:
    """Moments of the train, subtrain and all-rows windows in one pass."""
    windows = spark.createDataFrame(
        [(TRAIN, md.cut - 1), (SUBTRAIN, md.inner_cut - 1), (ALL_ROWS, md.n_dates - 1)],
        "window_id int, train_end_pos int")
    return linear.window_moments(md.dataset, md.features, LABEL, windows, md.calendar)


def ridge_trials(md: ModelData, moments: dict[int, linear.Moments],
                 alphas: list[float] = RIDGE_ALPHAS) -> DataFrame:
    """Validation metrics of each alpha, fitted on subtrain rows."""
    models = {a: linear.solve_ridge(moments[SUBTRAIN], a) for a in alphas}
    val = md.dataset.where(F.col("inner") == "validation")
    entries = [F.struct(F.lit(float(a)).alias("alpha"), m.predict().alias("pred")) for a, m in models.items()]
    long = val.select(LABEL, F.inline(F.array(*entries)))
    metrics = regression_metrics(long, LABEL, "pred", ["alpha"], with_rows=False)
    best = F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("alpha").asc()))
    return metrics.withColumn("chosen", best == 1).select("alpha", "mae", "rmse", "r2", "chosen")


def chosen_alpha(trials: DataFrame) -> float:
    return float(trials.where(F.col("chosen")).select("alpha").collect()[0][0])


def _store_linear_holdout(spark: SparkSession, md: ModelData, model: linear.LinearModel, name: str, out: str | None,
                          *extra: F.Column) -> DataFrame:
    """Store a model's test ``predictions`` and its train and test ``metrics``; returns the predictions."""
    path = out or scratch_path(spark, f"{name}-holdout")
    scored = md.dataset.select("ts_code", "trade_date", LABEL, model.predict().alias("pred"), *extra, F.col("holdout").alias("split"))
    metrics = regression_metrics(scored, LABEL, "pred", ["split"]).select(F.lit(name).alias("model"), "split", "rows", "mae", "rmse", "r2")
    store_table(spark, metrics, "metrics", f"{path}/metrics")
    return store_table(spark, scored.where("split = 'test'").drop("split"), "predictions", f"{path}/predictions")


def ols_holdout(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pooled least squares fitted on training dates, scored on test dates; predictions and metrics are stored."""
    md = prepare(spark, data_dir)
    return _store_linear_holdout(spark, md, linear.solve_ols(holdout_moments(spark, md)[TRAIN]), "ols", out)


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of the five ridge penalties and the chosen one."""
    md = prepare(spark, data_dir)
    return ridge_trials(md, holdout_moments(spark, md))


def ridge_holdout(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ridge with the chosen penalty, refitted on all training dates; predictions, metrics and penalty ``trials`` are stored."""
    md, path = prepare(spark, data_dir), out or scratch_path(spark, "ridge-holdout")
    moments = holdout_moments(spark, md)
    alpha = chosen_alpha(store_table(spark, ridge_trials(md, moments), "trials", f"{path}/trials"))
    return _store_linear_holdout(spark, md, linear.solve_ridge(moments[TRAIN], alpha), "ridge", path, F.lit(alpha).alias("alpha"))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test MAE, RMSE and R-squared of the linear and ridge models."""
    md = prepare(spark, data_dir)
    moments = holdout_moments(spark, md)
    return linear_metrics(md, moments, chosen_alpha(ridge_trials(md, moments)))


def linear_metrics(md: ModelData, moments: dict[int, linear.Moments], alpha: float) -> DataFrame:
    """Metrics of both linear models, fitted on all training dates, per split."""
    ols, ridge = linear.solve_ols(moments[TRAIN]), linear.solve_ridge(moments[TRAIN], alpha)
    scored = md.dataset.select(LABEL, F.col("holdout").alias("split"),
                               ols.predict().alias("ols"), ridge.predict().alias("ridge"))
    long = long_predictions(scored, ["split"], LABEL, {"ols": "ols", "ridge": "ridge"})
    return regression_metrics(long, LABEL, "pred", ["model", "split"]).select(
        "model", "split", "rows", "mae", "rmse", "r2")


def serving_ridge(spark: SparkSession, md: ModelData, alpha: float = SERVING_ALPHA) -> linear.LinearModel:
    return linear.solve_ridge(holdout_moments(spark, md)[ALL_ROWS], alpha)


def ridge_serving_fit(spark: SparkSession, data_dir: str, alpha: float = SERVING_ALPHA, out: str | None = None) -> DataFrame:
    """Coefficients of the serving ridge model on the original feature scale; the model is saved under ``out``."""
    model = serving_ridge(spark, prepare(spark, data_dir), alpha)
    save_linear_model(spark, model, out or scratch_path(spark, "ridge-serving"))
    return spark.createDataFrame(model.coefficient_rows(), "term string, coefficient double")


def align_features(rows: DataFrame, features: list[str]) -> DataFrame:
    """The rows that a model with these features can score: those with a value for each of them.

    Absent columns are an error, and so is a table without any such row.
    """
    if absent := [name for name in features if name not in rows.columns]:
        raise ValueError(f"the rows lack features of the model: {', '.join(absent)}")
    complete = rows.dropna(subset=features)
    if complete.isEmpty():
        raise ValueError("no row has a value for every feature of the model")
    return complete


def score_new_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-ridge scores for symbols without stored holdout predictions."""
    md = prepare(spark, data_dir)
    model = serving_ridge(spark, md)
    stored = md.dataset.where(F.col("holdout") == "test").select("ts_code").distinct()
    fresh = md.panel.join(stored, "ts_code", "left_anti").dropna(subset=md.features)
    return fresh.select("ts_code", "trade_date", LABEL, model.predict().alias("pred"),
                        F.lit("live").alias("source_mode"))


def save_linear_model(spark: SparkSession, model: linear.LinearModel, path: str) -> None:
    """Store a fitted model as a coefficient table with its feature list; the newest one counts."""
    rows = [(i, term, coef) for i, (term, coef) in enumerate(model.coefficient_rows())]
    store_table(spark, spark.createDataFrame(rows, "position int, term string, coefficient double"), "linear-model", path)


def load_linear_model(spark: SparkSession, path: str) -> linear.LinearModel:
    rows = stored_table(spark, path).orderBy("position").collect()
    terms = [(r["term"], r["coefficient"]) for r in rows]
    return linear.LinearModel([t for t, _ in terms[:-1]], np.array([c for _, c in terms[:-1]]), terms[-1][1])


# Walk-forward backtests -----------------------------------------------------

def _fold_frames(md: ModelData, min_train: int, test_window: int, step: int, embargo: int):
    folds = fold_starts(md.calendar, min_train, test_window, step, embargo).cache()
    table = fold_table(md.calendar, folds)
    return folds, table


def walk_forward_predictions(spark: SparkSession, md: ModelData, solver, min_train: int = 60,
                             test_window: int = 10, step: int = 10, embargo: int = 0) -> DataFrame:
    """Refit per fold from running moments; predict each fold's test rows."""
    folds, _ = _fold_frames(md, min_train, test_window, step, embargo)
    windows = folds.where(F.col("train_end_pos") >= 0).select(
        F.col("fold_id").alias("window_id"), "train_end_pos")
    moments = linear.window_moments(md.dataset, md.features, LABEL, windows, md.calendar)
    models = {k: solver(m) for k, m in moments.items()}
    coefs = F.broadcast(linear.coefficient_frame(spark, models))
    test_dates = F.broadcast(fold_test_dates(md.calendar, folds))
    rows = md.dataset.join(test_dates, "trade_date").join(coefs, "fold_id")
    return rows.select("fold_id", "ts_code", "trade_date", LABEL,
                       linear.predict_with_frame(rows, md.features).alias("pred"))


def walk_forward_ols(spark: SparkSession, data_dir: str, min_train: int = 60, test_window: int = 10,
                     step: int = 10, embargo: int = 0, out: str | None = None) -> DataFrame:
    """Least squares refitted on each expanding training window; see :func:`store_walk_forward`."""
    md = prepare(spark, data_dir)
    found = walk_forward_predictions(spark, md, linear.solve_ols, min_train, test_window, step, embargo)
    return store_walk_forward(spark, found, md, out, min_train, test_window, step, embargo)


def walk_forward_ridge(spark: SparkSession, data_dir: str, alpha: float = SERVING_ALPHA, min_train: int = 60,
                       test_window: int = 10, step: int = 10, embargo: int = 0, out: str | None = None) -> DataFrame:
    """Ridge with scaler and model refitted on each fold's training window; see :func:`store_walk_forward`."""
    md = prepare(spark, data_dir)
    found = walk_forward_predictions(spark, md, lambda m: linear.solve_ridge(m, alpha),
                                     min_train, test_window, step, embargo)
    return store_walk_forward(spark, found, md, out, min_train, test_window, step, embargo)


def fold_summary(predictions: DataFrame, md: ModelData, min_train: int = 60, test_window: int = 10,
                 step: int = 10, embargo: int = 0) -> DataFrame:
    """Per-fold dates, row counts and metrics of a walk-forward run."""
    _, table = _fold_frames(md, min_train, test_window, step, embargo)
    metrics = regression_metrics(predictions, LABEL, "pred", ["fold_id"], with_rows=False)
    return table.join(metrics, "fold_id", "left").select(
        "fold_id", "train_end_date", "test_start_date", "test_end_date", "train_rows", "test_rows",
        "mae", "rmse", "r2")


def pooled_metrics(predictions: DataFrame) -> DataFrame:
    """Metrics over all fold predictions pooled (a row counts once per fold)."""
    return regression_metrics(predictions, LABEL, "pred")


def store_walk_forward(spark: SparkSession, predictions: DataFrame, md: ModelData, out: str | None, *fold_args: int) -> DataFrame:
    """Store a backtest's predictions, fold table and pooled metrics under ``out``; returns the stored predictions."""
    path = out or scratch_path(spark, "walk-forward")
    stored = store_table(spark, predictions, "predictions", f"{path}/predictions")
    store_table(spark, fold_summary(stored, md, *fold_args), "folds", f"{path}/folds")
    store_table(spark, pooled_metrics(stored), "pooled", f"{path}/pooled")
    return stored


def walk_forward_summary(spark: SparkSession, data_dir: str, alpha: float = SERVING_ALPHA, min_train: int = 60,
                         test_window: int = 10, step: int = 10, embargo: int = 0) -> DataFrame:
    """Per-fold and pooled metrics of the OLS and ridge backtests.

    One row per model and fold with its dates and row counts, plus one
    pooled row per model (``fold_id`` null) over all fold predictions, a row
    counting once per fold it is tested in.
    """
    md = prepare(spark, data_dir)
    fold_args = dict(min_train=min_train, test_window=test_window, step=step, embargo=embargo)
    solvers = {"ols": linear.solve_ols, "ridge": lambda m: linear.solve_ridge(m, alpha)}
    parts = []
    for model, solver in solvers.items():
        preds = walk_forward_predictions(spark, md, solver, **fold_args)
        per_fold = fold_summary(preds, md, **fold_args)
        pooled = pooled_metrics(preds).select(
            F.lit(None).cast("int").alias("fold_id"), F.lit(None).cast("date").alias("train_end_date"),
            F.lit(None).cast("date").alias("test_start_date"), F.lit(None).cast("date").alias("test_end_date"),
            F.lit(None).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"), "mae", "rmse", "r2")
        parts.append(per_fold.unionByName(pooled).select(F.lit(model).alias("model"), "*"))
    return parts[0].unionByName(parts[1])
