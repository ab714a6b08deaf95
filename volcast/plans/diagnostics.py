"""Prediction diagnostics, screens and per-stock signals.

Every job here reads a prediction panel: ``trade_date, ts_code,
future_rv_5`` with ``regularized_pred`` and ``boosted_pred``.  The jobs
registered with a data folder use the stand-in panel, where the two
predictions are the feature panel's ``volatility_20`` and ``volatility_5``,
so their results can be checked exactly without fitting a model; each
``*_of`` function takes any prediction panel instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volcast.functions.windows import global_row_number
from volcast.operators.metrics import long_predictions, regression_metrics
from volcast.operators.quantiles import (calibration_buckets as bucket_op, equal_width_histogram,
                                         quantile_agg, tier_column)
from volcast.operators.splits import date_calendar, fold_starts, fold_table, fold_test_dates, holdout_labels
from volcast.operators.gate import complete_cases, coverage_table, kept_features
from volcast.plans import inputs
from volcast.session import materialize

ACTUAL, REG, BOOST = "future_rv_5", "regularized_pred", "boosted_pred"
PANEL_COLUMNS = ["ts_code", "trade_date", ACTUAL, REG, BOOST]
MODELS = {"regularized": REG, "boosted": BOOST}
MISSING_RANK = 999999


# Prediction panels --------------------------------------------------------

def merge_prediction_sets(regularized: DataFrame, boosted: DataFrame) -> DataFrame:
    """Inner join of two models' outputs on date, symbol and the actual value.

    Inputs carry ``ts_code, trade_date, future_rv_5, pred``; the actual is
    matched null-safely and rows without an actual are dropped.
    """
    left = regularized.select("ts_code", "trade_date", ACTUAL, F.col("pred").alias(REG))
    right = boosted.select(F.col("ts_code").alias("_ts"), F.col("trade_date").alias("_td"),
                           F.col(ACTUAL).alias("_act"), F.col("pred").alias(BOOST))
    cond = ((left["ts_code"] == right["_ts"]) & (left["trade_date"] == right["_td"])
            & left[ACTUAL].eqNullSafe(right["_act"]))
    return left.join(right, cond).where(F.col(ACTUAL).isNotNull()).select(*PANEL_COLUMNS)


def standin_panel_of(features: DataFrame) -> DataFrame:
    """Stand-in predictions from one feature panel.

    Both predictions come from the same row, so the null-safe join on the
    row's own keys is the identity and the panel is a single projection.
    """
    return features.where(F.col(ACTUAL).isNotNull()).select(
        "ts_code", "trade_date", ACTUAL, F.col("volatility_20").alias(REG), F.col("volatility_5").alias(BOOST))


def standin_panel(spark: SparkSession, data_dir: str, shared: bool = True) -> DataFrame:
    """The prediction panel over one data folder.

    ``shared`` stores the panel's five columns once as Parquet under the
    checkpoint folder, for jobs that read the panel in several branches (latest date
    and rows, cut-offs and screens, two top-k lists); each branch then reads
    the stored columns instead of rebuilding features from the landed bars.
    Single-pass jobs pass ``shared=False`` and stay one lazy plan.
    """
    panel = standin_panel_of(inputs.feature_rows(spark, data_dir))
    return materialize(spark, panel, "prediction-panel") if shared else panel


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual forward volatility beside the two models' predictions."""
    return standin_panel(spark, data_dir, shared=False)


def scored_rows(panel: DataFrame, pred: str = REG) -> DataFrame:
    """Rows where the actual and the prediction both exist."""
    return panel.where(F.col(ACTUAL).isNotNull() & F.col(pred).isNotNull())


# Error summaries ------------------------------------------------------------

def regression_metrics_of(panel: DataFrame) -> DataFrame:
    long = long_predictions(panel, [], ACTUAL, MODELS)
    return regression_metrics(long, ACTUAL, "pred", ["model"])


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared per model."""
    return regression_metrics_of(standin_panel(spark, data_dir, shared=False))


def prediction_errors_of(panel: DataFrame) -> DataFrame:
    return panel.select(
        "ts_code", "trade_date",
        (F.col(REG) - F.col(ACTUAL)).alias("regularized_residual"),
        F.abs(F.col(REG) - F.col(ACTUAL)).alias("regularized_abs_error"),
        (F.col(BOOST) - F.col(ACTUAL)).alias("boosted_residual"),
        F.abs(F.col(BOOST) - F.col(ACTUAL)).alias("boosted_abs_error"),
        (F.col(BOOST) - F.col(REG)).alias("model_gap"))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row residuals, absolute errors and the gap between the models."""
    return prediction_errors_of(standin_panel(spark, data_dir, shared=False))


def fit_summary_of(panel: DataFrame) -> DataFrame:
    long = long_predictions(panel, [], ACTUAL, MODELS).where(
        F.col(ACTUAL).isNotNull() & F.col("pred").isNotNull())
    err = F.col("pred") - F.col(ACTUAL)
    n = F.count(F.lit(1))
    spread = F.stddev_pop("pred") * F.stddev_pop(ACTUAL)
    corr = F.when(n >= 2, F.try_divide(F.covar_pop("pred", ACTUAL), F.when(spread > 0, spread)))
    return long.groupBy("model").agg(
        n.cast("bigint").alias("rows"), F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"), corr.alias("correlation"))


def fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error, bias and correlation per model."""
    return fit_summary_of(standin_panel(spark, data_dir, shared=False))


def error_by_date_of(panel: DataFrame) -> DataFrame:
    return scored_rows(panel).groupBy("trade_date").agg(
        F.avg(ACTUAL).alias("mean_actual"), F.avg(REG).alias("mean_pred"),
        F.avg(F.abs(F.col(REG) - F.col(ACTUAL))).alias("mean_abs_error"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def error_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean actual, prediction and absolute error."""
    return error_by_date_of(standin_panel(spark, data_dir, shared=False))


def error_by_symbol_of(panel: DataFrame) -> DataFrame:
    reg_err = F.abs(F.col(REG) - F.col(ACTUAL))
    boost_err = F.abs(F.col(BOOST) - F.col(ACTUAL))
    return (panel.groupBy("ts_code").agg(
        F.count(reg_err).cast("bigint").alias("rows"),
        F.avg(reg_err).alias("regularized_mae"),
        F.avg(boost_err).alias("boosted_mae"))
        .where(F.col("rows") > 0))


def error_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per stock for each model."""
    return error_by_symbol_of(standin_panel(spark, data_dir, shared=False))


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered from 1 (a bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def worst_symbols(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stocks with the largest mean absolute error."""
    per = error_by_symbol(spark, data_dir)
    top = ranked_top(per, [F.col("regularized_mae").desc(), F.col("ts_code").asc()], k)
    return top.select("rank", "ts_code", "regularized_mae", "rows")


def calibration_buckets(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Mean actual and prediction per prediction quantile bucket."""
    return bucket_op(standin_panel(spark, data_dir), ACTUAL, REG, exact=exact)


def universe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.universe(spark, data_dir).select("ts_code", "sec_name", "turnover_amount", "liquidity_rank")


def tiers_of(panel: DataFrame, universe: DataFrame, exact: bool = True, ranks: bool = True) -> DataFrame:
    """Scored rows with amount (and rank) terciles over rows, not symbols."""
    rows = scored_rows(panel).join(F.broadcast(universe), "ts_code", "left")
    rows = tier_column(rows, "turnover_amount", "amount", exact=exact)
    if ranks:
        rows = tier_column(rows, "liquidity_rank", "rank", exact=exact)
    return rows


def quantile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity terciles (by amount and by rank) of each prediction row."""
    rows = tiers_of(standin_panel(spark, data_dir), universe_values(spark, data_dir))
    return rows.select("ts_code", "trade_date", "amount_tier", "amount_label", "rank_tier", "rank_label")


def approx_liquidity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount terciles with approximate, sketch-based quantile edges."""
    rows = tiers_of(standin_panel(spark, data_dir), universe_values(spark, data_dir), exact=False, ranks=False)
    return rows.select("ts_code", "trade_date", "amount_tier", "amount_label")


def tier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error summary per liquidity tier, by rank and by amount."""
    return tier_stability_of(standin_panel(spark, data_dir), universe_values(spark, data_dir))


def tier_stability_of(panel: DataFrame, universe: DataFrame) -> DataFrame:
    rows = tiers_of(panel, universe)
    entries = F.array(F.struct(F.lit("rank").alias("dimension"), F.col("rank_label").alias("label")),
                      F.struct(F.lit("amount").alias("dimension"), F.col("amount_label").alias("label")))
    long = rows.select(ACTUAL, REG, F.inline(entries)).where(F.col("label").isNotNull())
    err = F.col(REG) - F.col(ACTUAL)
    return long.groupBy("dimension", "label").agg(
        F.avg(ACTUAL).alias("mean_actual"), F.avg(REG).alias("mean_pred"),
        F.avg(F.abs(err)).alias("mean_abs_error"), F.avg(err).alias("bias"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def residual_extremes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest and ``k`` smallest residuals, whatever their sign."""
    return residual_extremes_of(standin_panel(spark, data_dir), k)


def residual_extremes_of(panel: DataFrame, k: int = 20) -> DataFrame:
    rows = scored_rows(panel).select(
        "ts_code", "trade_date", (F.col(REG) - F.col(ACTUAL)).alias("residual"))
    ties = [F.col("ts_code").asc(), F.col("trade_date").asc()]
    largest = ranked_top(rows, [F.col("residual").desc(), *ties], k).withColumn("side", F.lit("largest"))
    smallest = ranked_top(rows, [F.col("residual").asc(), *ties], k).withColumn("side", F.lit("smallest"))
    return largest.unionByName(smallest).select("side", "rank", "ts_code", "trade_date", "residual")


def latest_cross_section_of(panel: DataFrame) -> DataFrame:
    """Rows on the panel's latest date (a one-row broadcast join)."""
    latest = panel.agg(F.max("trade_date").alias("trade_date"))
    return panel.join(F.broadcast(latest), "trade_date").select(*PANEL_COLUMNS)


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stocks' predictions on the latest date of the prediction panel."""
    return latest_cross_section_of(standin_panel(spark, data_dir))


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins of the latest predictions (30) and of residuals (40)."""
    panel = standin_panel(spark, data_dir)
    latest = latest_cross_section_of(panel).select(F.col(REG).alias("v"))
    resid = scored_rows(panel).select((F.col(REG) - F.col(ACTUAL)).alias("v"))
    return equal_width_histogram(latest, "v", 30, "latest_pred").unionByName(
        equal_width_histogram(resid, "v", 40, "residual"))


def fit_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of prediction (y) on actual (x) over all rows."""
    rows = scored_rows(standin_panel(spark, data_dir, shared=False))
    x, y = ACTUAL, REG
    n = F.count(F.lit(1))
    var_x = F.when(n >= 2, F.var_pop(x))
    slope = F.try_divide(F.covar_pop(x, y), F.when(var_x > 0, var_x))
    stats = rows.agg(slope.alias("slope"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                     F.covar_pop(x, y).alias("cxy"), var_x.alias("vx"), F.var_pop(y).alias("vy"),
                     n.cast("bigint").alias("rows"))
    r2 = F.when(F.col("slope").isNotNull(),
                F.try_divide(F.col("cxy") * F.col("cxy"), F.when(F.col("vy") > 0, F.col("vx") * F.col("vy"))))
    return stats.select("slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
                        r2.alias("r2"), "rows")


def market_summary_of(panel: DataFrame) -> DataFrame:
    latest = latest_cross_section_of(panel)
    return latest.agg(
        F.max("trade_date").alias("trade_date"),
        F.count_distinct("ts_code").cast("bigint").alias("symbols"),
        F.avg(REG).alias("mean_pred"),
        F.percentile(F.col(REG), F.lit(0.5)).alias("median_pred"))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols scored on the latest date, with mean and median prediction."""
    return market_summary_of(standin_panel(spark, data_dir))


def top_risk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` highest predicted volatilities on the latest date."""
    latest = latest_cross_section(spark, data_dir)
    top = ranked_top(latest, [F.col(REG).desc_nulls_last(), F.col("ts_code").asc()], k)
    return top.select("rank", "ts_code", REG)


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows with name, traded amount and liquidity rank attached."""
    rows = scored_rows(standin_panel(spark, data_dir, shared=False)).join(
        F.broadcast(universe_values(spark, data_dir)), "ts_code", "left")
    return rows.select("ts_code", "trade_date", ACTUAL, REG, "sec_name", "turnover_amount", "liquidity_rank")


# Screens --------------------------------------------------------------------

def screen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cross section with filled amount (null as 0) and rank (null as 999999)."""
    latest = latest_cross_section(spark, data_dir).join(
        F.broadcast(universe_values(spark, data_dir)), "ts_code", "left")
    return latest.select(
        "ts_code", REG,
        F.coalesce(F.col("turnover_amount"), F.lit(0.0)).alias("turnover_amount"),
        F.coalesce(F.col("liquidity_rank"), F.lit(MISSING_RANK)).cast("int").alias("liquidity_rank"))


def thresholds_of(rows: DataFrame, exact: bool = True) -> DataFrame:
    """Screen ranges and default cut-offs (30th pct amount, 70th pct rank)."""
    amount = quantile_agg(F.col("turnover_amount"), [0.3], exact)[0]
    rank = quantile_agg(F.col("liquidity_rank").cast("double"), [0.7], exact)[0]
    return rows.agg(
        F.min("turnover_amount").alias("min_amount"), F.max("turnover_amount").alias("max_amount"),
        amount.alias("amount_floor"),
        F.min("liquidity_rank").cast("int").alias("min_rank"), F.max("liquidity_rank").cast("int").alias("max_rank"),
        F.floor(rank).cast("int").alias("rank_cap"))


def screen_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges and default cut-offs for the liquidity screen."""
    return thresholds_of(screen_rows(spark, data_dir))


def approx_screen_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen cut-offs from approximate percentiles."""
    return thresholds_of(screen_rows(spark, data_dir), exact=False)


def risk_screen(spark: SparkSession, data_dir: str, amount_floor: float | None = None,
                rank_cap: int | None = None) -> DataFrame:
    """Liquid-enough stocks ranked by predicted volatility.

    Cut-offs default to :func:`screen_thresholds`; the one-row thresholds
    table is broadcast, so nothing is collected.
    """
    rows = screen_rows(spark, data_dir)
    limits = thresholds_of(rows).select("amount_floor", "rank_cap")
    if amount_floor is not None:
        limits = limits.withColumn("amount_floor", F.lit(float(amount_floor)))
    if rank_cap is not None:
        limits = limits.withColumn("rank_cap", F.lit(int(rank_cap)))
    kept = rows.crossJoin(F.broadcast(limits)).where(
        (F.col("turnover_amount") >= F.col("amount_floor")) & (F.col("liquidity_rank") <= F.col("rank_cap")))
    order = [F.col(REG).desc_nulls_last(), F.col("ts_code").asc()]
    # One latest cross section: at most one row per listed symbol.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return kept.select(position.alias("position"), "ts_code", REG, "turnover_amount", "liquidity_rank")


def liquidity_risk_picks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Screened stocks, most liquid first, then most volatile."""
    screen = risk_screen(spark, data_dir).drop("position")
    order = [F.col("liquidity_rank").asc(), F.col(REG).desc_nulls_last(), F.col("ts_code").asc()]
    top = ranked_top(screen, order, k, "position")
    return top.select("position", "ts_code", "liquidity_rank", REG)


def signal_explanation_of(panel: DataFrame, market: DataFrame, window: int = 20) -> DataFrame:
    """Per symbol: latest prediction versus the market median, and its trend.

    The trend uses the symbol's non-null actuals when it has at least two,
    else its non-null predictions: the last value minus the value
    ``window - 1`` places before it (the first if fewer).
    """
    desc = Window.partitionBy("ts_code").orderBy(F.col("trade_date").desc())
    act_rank = F.when(F.col(ACTUAL).isNotNull(), F.count(ACTUAL).over(desc.rowsBetween(Window.unboundedPreceding, 0)))
    pred_rank = F.when(F.col(REG).isNotNull(), F.count(REG).over(desc.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = panel.select("ts_code", "trade_date", ACTUAL, REG, act_rank.alias("_ar"), pred_rank.alias("_pr"))
    agg = ranked.groupBy("ts_code").agg(
        F.max_by(F.struct("trade_date", REG), "trade_date").alias("_latest"),
        F.count(ACTUAL).alias("_n_act"),
        F.max_by(F.col(ACTUAL), F.when(F.col("_ar") == 1, F.col("trade_date"))).alias("_act_last"),
        F.max_by(F.col(ACTUAL), F.when(F.col("_ar") <= window, F.col("_ar"))).alias("_act_first"),
        F.max_by(F.col(REG), F.when(F.col("_pr") == 1, F.col("trade_date"))).alias("_pred_last"),
        F.max_by(F.col(REG), F.when(F.col("_pr") <= window, F.col("_pr"))).alias("_pred_first"))
    use_act = F.col("_n_act") >= 2
    change = F.when(use_act, F.col("_act_last") - F.col("_act_first")).otherwise(
        F.col("_pred_last") - F.col("_pred_first"))
    latest_pred = F.col("_latest")[REG]
    joined = agg.crossJoin(F.broadcast(market.select("median_pred")))
    relative = F.when(latest_pred.isNotNull(),
                      F.when(latest_pred >= F.col("median_pred"), "above").otherwise("below"))
    return joined.select(
        "ts_code", F.col("_latest.trade_date").alias("latest_date"), latest_pred.alias("latest_pred"),
        relative.alias("relative"), change.alias("trend_change"),
        F.when(change.isNull(), F.lit(None).cast("string")).when(change >= 0, "rising").otherwise("cooling").alias("trend"))


def signal_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Above or below the market median, and rising or cooling, per stock."""
    panel = standin_panel(spark, data_dir)
    return signal_explanation_of(panel, market_summary_of(panel))


def stock_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tradable stocks with rank, model coverage and a display label."""
    spot = inputs.spot_lookup(spark, data_dir)
    members = inputs.universe(spark, data_dir).select("ts_code", "liquidity_rank", "universe_date")
    covered = standin_panel(spark, data_dir, shared=False).select("ts_code").distinct().withColumn("_cov", F.lit(True))
    rows = spot.join(F.broadcast(members), "ts_code", "left").join(covered, "ts_code", "left")
    is_cov = F.coalesce(F.col("_cov"), F.lit(False))
    status = F.when(is_cov, "Covered").otherwise("Live Fetch")
    rows = rows.select("ts_code", "sec_name", "amount", "liquidity_rank", "universe_date",
                       is_cov.alias("is_model_covered"), status.alias("coverage_status"))
    label = F.concat_ws(" | ", F.col("ts_code"), F.col("sec_name"), F.col("coverage_status"))
    order = [F.col("is_model_covered").desc(), F.col("amount").desc_nulls_last(), F.col("ts_code").asc()]
    numbered = global_row_number(rows.select("*", label.alias("stock_label")), order, "order_no")
    return numbered.withColumn("order_no", F.col("order_no").cast("int"))


def date_window_of(panel: DataFrame, mode: str | int = 90, start=None, end=None) -> DataFrame:
    """Panel rows within the last N distinct dates, all history or [start, end]."""
    if mode == "all":
        return panel
    if mode == "custom":
        return panel.where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    n = int(mode)
    if n not in (30, 90, 180, 252):
        raise ValueError("mode must be 30, 90, 180, 252, 'all' or 'custom'")
    dates = panel.select("trade_date").distinct()
    recent = dates.orderBy(F.col("trade_date").desc()).limit(n)
    bounds = recent.agg(F.min("trade_date").alias("_start"), F.max("trade_date").alias("_end"))
    return panel.crossJoin(F.broadcast(bounds)).where(
        F.col("trade_date").between(F.col("_start"), F.col("_end"))).select(*panel.columns)


def date_window(spark: SparkSession, data_dir: str, mode: str | int = 90, start=None, end=None) -> DataFrame:
    """Prediction rows in the last N trading dates or a custom inclusive range."""
    return date_window_of(standin_panel(spark, data_dir), mode, start, end)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` distinct panel rows.

    Rows are ordered by a seeded hash of their key, so the same seed and
    input give the same rows however the input is partitioned; the top-n is
    a bounded heap per partition.
    """
    panel = standin_panel(spark, data_dir, shared=False)
    key = F.xxhash64(F.lit(seed), F.col("ts_code"), F.col("trade_date"))
    return panel.orderBy(key, "ts_code", "trade_date").limit(n).select(*PANEL_COLUMNS)


# Fold and model comparisons -------------------------------------------------

def _gated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored once: the gate and the complete cases both read it.
    panel = materialize(spark, inputs.feature_rows(spark, data_dir), "feature-panel")
    return complete_cases(panel, kept_features(coverage_table(panel)))


def fold_metrics(spark: SparkSession, data_dir: str, min_train: int = 60, test_window: int = 10,
                 step: int = 10, embargo: int = 0) -> DataFrame:
    """Per model and fold: test dates, rows, RMSE and R-squared of stand-ins."""
    rows = _gated_rows(spark, data_dir)
    calendar = date_calendar(rows)
    folds = fold_starts(calendar, min_train, test_window, step, embargo)
    table = fold_table(calendar, folds).select("fold_id", "test_start_date", "test_end_date")
    tests = rows.join(F.broadcast(fold_test_dates(calendar, folds)), "trade_date")
    long = long_predictions(tests.withColumnRenamed("volatility_20", REG).withColumnRenamed("volatility_5", BOOST),
                            ["fold_id"], ACTUAL, MODELS)
    metrics = regression_metrics(long, ACTUAL, "pred", ["model", "fold_id"])
    return metrics.join(F.broadcast(table), "fold_id").select(
        "model", "fold_id", "test_start_date", "test_end_date", "rows", "rmse", "r2")


COMPARE_MODELS = {"baseline": "volatility_20", "regularized": "_blend", "boosted": "volatility_5"}


def comparison_of(predictions: DataFrame) -> DataFrame:
    """Metrics of three models side by side with their differences, from rows of (view, model, label, pred)."""
    metrics = regression_metrics(predictions, ACTUAL, "pred", ["view", "model"], with_rows=False)
    long = metrics.select("view", "model", F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("mae", "rmse", "r2")])))
    wide = long.groupBy("view", "metric").pivot("model", list(COMPARE_MODELS)).agg(F.first("value"))
    is_holdout = F.col("view") == "holdout"
    return wide.select(
        "view", "metric", "baseline", "regularized", "boosted",
        F.when(is_holdout, F.col("boosted") - F.col("baseline")).alias("boosted_minus_baseline"),
        F.when(is_holdout, F.col("regularized") - F.col("baseline")).alias("regularized_minus_baseline"),
        (F.col("boosted") - F.col("regularized")).alias("boosted_minus_regularized"))


def compare_models(spark: SparkSession, data_dir: str, min_train: int = 60, test_window: int = 10,
                   step: int = 10, embargo: int = 0) -> DataFrame:
    """Holdout and pooled walk-forward metrics of three stand-in models."""
    rows = _gated_rows(spark, data_dir).withColumn(
        "_blend", (F.col("volatility_5") + F.col("volatility_20")) / 2)
    calendar = date_calendar(rows)
    labels = holdout_labels(calendar)
    holdout = rows.join(F.broadcast(labels.where(F.col("holdout") == "test").select("trade_date")), "trade_date")
    folds = fold_starts(calendar, min_train, test_window, step, embargo)
    walk = rows.join(F.broadcast(fold_test_dates(calendar, folds)), "trade_date")
    views = (long_predictions(holdout.withColumn("view", F.lit("holdout")), ["view"], ACTUAL, COMPARE_MODELS)
             .unionByName(long_predictions(walk.withColumn("view", F.lit("walk_forward")), ["view"], ACTUAL,
                                           COMPARE_MODELS)))
    return comparison_of(views)


def model_decision_of(comparison: DataFrame) -> DataFrame:
    """Best holdout model by RMSE and the default-model recommendation."""
    rmse = comparison.where(F.col("metric") == "rmse")
    hold = rmse.where(F.col("view") == "holdout")
    # Ties go to BASELINE, then BOOSTED, then REGULARIZED (alphabetical).
    candidates = F.array(
        F.struct(F.col("baseline").alias("rmse"), F.lit("BASELINE").alias("name")),
        F.struct(F.col("boosted").alias("rmse"), F.lit("BOOSTED").alias("name")),
        F.struct(F.col("regularized").alias("rmse"), F.lit("REGULARIZED").alias("name")))
    present = F.filter(candidates, lambda s: s["rmse"].isNotNull())
    best = F.when(F.col("regularized").isNotNull(), F.array_min(present)["name"])
    h = hold.select(best.alias("best_model"), F.col("boosted_minus_regularized").alias("holdout_gap"))
    w = rmse.where(F.col("view") == "walk_forward").select(F.col("boosted_minus_regularized").alias("walk_forward_gap"))
    out = h.crossJoin(w)
    decision = F.when(F.col("best_model") == "REGULARIZED", "LOCK_REGULARIZED_AS_DEFAULT").otherwise("KEEP_COMPARISON_OPEN")
    return out.select("best_model", decision.alias("decision"), F.lit("REGULARIZED").alias("default_model"),
                      "holdout_gap", "walk_forward_gap")


def model_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best holdout model and the recommendation code."""
    return model_decision_of(compare_models(spark, data_dir))

