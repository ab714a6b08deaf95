"""Date calendars, holdout splits and walk-forward folds.

Splits are by date, never by row.  The calendar holds one row per distinct
date of the model dataset, so it is small whatever the number of symbols;
windows over it are unpartitioned and it is broadcast into joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_calendar(dataset: DataFrame, date: str = "trade_date") -> DataFrame:
    """Distinct dates numbered from 0, with rows per date and running totals."""
    per_date = dataset.groupBy(date).agg(F.count("*").alias("rows"))
    ordered = Window.orderBy(date)
    return per_date.select(
        date,
        (F.row_number().over(ordered) - 1).cast("int").alias("position"),
        F.col("rows").cast("bigint").alias("rows"),
        F.sum("rows").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cum_rows"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("n_dates"))


def eighty_percent(n: Column) -> Column:
    """``floor(0.8 * n)`` in exact integer arithmetic."""
    return F.floor(n * 4 / 5).cast("int")


def holdout_labels(calendar: DataFrame) -> DataFrame:
    """Per date: ``holdout`` train/test and ``inner`` subtrain/validation/null.

    The test cut is ``d[floor(0.8 n)]``; the validation cut repeats the rule
    on the training dates.
    """
    cut = eighty_percent(F.col("n_dates"))
    inner_cut = eighty_percent(cut)
    pos = F.col("position")
    holdout = F.when(pos < cut, "train").otherwise("test")
    inner = F.when(pos < inner_cut, "subtrain").when(pos < cut, "validation")
    return calendar.select("trade_date", "position", holdout.alias("holdout"), inner.alias("inner"))


def fold_starts(calendar: DataFrame, min_train: int = 60, test_window: int = 10,
                step: int = 10, embargo: int = 0) -> DataFrame:
    """Walk-forward folds: ``(fold_id, train_end_pos, test_start_pos, test_end_pos)``.

    Starts run ``min_train, min_train + step, ...`` while a whole test block
    fits; a fold trains on positions ``0 .. start - 1 - embargo``.  No fold
    at all raises when the folds are read.
    """
    if step < 1:
        raise ValueError("step must be at least 1")
    if min_train < 1 or test_window < 1 or embargo < 0:
        raise ValueError("min_train and test_window must be positive and embargo not negative")
    last_start = F.col("n_dates") - test_window
    starts = F.when(last_start >= min_train, F.sequence(F.lit(min_train), last_start, F.lit(step))).otherwise(
        F.raise_error(F.lit("no walk-forward fold fits the calendar")).cast("array<int>"))
    one = calendar.agg(F.coalesce(F.max("n_dates"), F.lit(0)).alias("n_dates"))  # one row also without dates
    folds = one.select(F.explode(starts).alias("test_start_pos"))
    return folds.select(
        ((F.col("test_start_pos") - min_train) / step + 1).cast("int").alias("fold_id"),
        (F.col("test_start_pos") - 1 - embargo).cast("int").alias("train_end_pos"),
        F.col("test_start_pos").cast("int"),
        (F.col("test_start_pos") + test_window - 1).cast("int").alias("test_end_pos"))


def fold_table(calendar: DataFrame, folds: DataFrame) -> DataFrame:
    """Fold dates and model-row counts on each side, from the calendar totals."""
    cal = F.broadcast(calendar.select("position", "trade_date", "cum_rows"))
    train_end = cal.select(F.col("position").alias("train_end_pos"), F.col("trade_date").alias("train_end_date"),
                           F.col("cum_rows").alias("_train_cum"))
    start = cal.select(F.col("position").alias("test_start_pos"), F.col("trade_date").alias("test_start_date"),
                       (F.col("cum_rows")).alias("_start_cum"), F.col("position").alias("_sp"))
    before = cal.select((F.col("position") + 1).alias("test_start_pos"), F.col("cum_rows").alias("_before_cum"))
    end = cal.select(F.col("position").alias("test_end_pos"), F.col("trade_date").alias("test_end_date"),
                     F.col("cum_rows").alias("_end_cum"))
    out = (folds.join(train_end, "train_end_pos", "left").join(start, "test_start_pos", "left")
           .join(before, "test_start_pos", "left").join(end, "test_end_pos", "left"))
    return out.select(
        "fold_id", "train_end_date", "test_start_date", "test_end_date",
        F.coalesce(F.col("_train_cum"), F.lit(0)).cast("bigint").alias("train_rows"),
        (F.col("_end_cum") - F.coalesce(F.col("_before_cum"), F.lit(0))).cast("bigint").alias("test_rows"),
        "train_end_pos", "test_start_pos", "test_end_pos")


def fold_test_dates(calendar: DataFrame, folds: DataFrame) -> DataFrame:
    """``(fold_id, trade_date)`` for every date in each fold's test block.

    Its size is the number of folds times the test window, bounded by the
    calendar, so it is broadcast onto the model rows.
    """
    pairs = folds.select("fold_id", F.explode(F.sequence("test_start_pos", "test_end_pos")).alias("position"))
    return pairs.join(F.broadcast(calendar.select("position", "trade_date")), "position").select("fold_id", "trade_date")
