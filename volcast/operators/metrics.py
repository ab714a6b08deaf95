"""Regression metrics as one grouped aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def r2_expr(n: Column, sse: Column, sst: Column) -> Column:
    """``1 - SSE/SST`` about the evaluated rows' own mean.

    A constant actual scores 1 for a perfect fit and 0 otherwise; fewer than
    two rows give null.
    """
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - F.try_divide(sse, sst)))


def regression_metrics(df: DataFrame, actual: str, pred: str, group_cols: list[str] | None = None,
                       with_rows: bool = True) -> DataFrame:
    """``rows, mae, rmse, r2`` per group over rows where both values exist."""
    both = df.where(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    err = F.col(pred) - F.col(actual)
    grouped = both.groupBy(*(group_cols or []))
    agg = grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"))
    out = agg.withColumn("r2", r2_expr(F.col("rows"), F.col("_sse"), F.col("_sst")))
    cols = [*(group_cols or []), *(["rows"] if with_rows else []), "mae", "rmse", "r2"]
    return out.select(*cols).withColumn("rows", F.col("rows").cast("bigint")) if with_rows else out.select(*cols)


def long_predictions(df: DataFrame, keys: list[str], actual: str, models: dict[str, str]) -> DataFrame:
    """Stack ``{model name: prediction column}`` into ``(model, pred)`` rows."""
    entries = [F.struct(F.lit(name).alias("model"), F.col(col).cast("double").alias("pred"))
               for name, col in models.items()]
    return df.select(*keys, actual, F.inline(F.array(*entries)))
