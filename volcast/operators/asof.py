"""Backward as-of join of a fact table to a calendar-sized series.

Each fact row takes the *whole* series row with the largest date on or
before its own, nulls included; no value is borrowed from another row.

The join never compares fact rows with series rows directly.  Every
calendar day from the series' first to its last date is unioned with the
series rows, a running ``last(struct)`` resolves each day to its series row,
and that day mapping -- one row per calendar day of the series, so bounded
by the calendar and not by the data -- is broadcast into an equi join.  A
fact date after the series' last date joins on that last date, which is its
latest row on or before; a date before the first gets nulls.  The fact side
is neither shuffled nor evaluated twice (no distinct pass over its dates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_date_map(fact_dates: DataFrame, series: DataFrame, date: str,
                  value_cols: list[str]) -> DataFrame:
    """Map each distinct fact date to the latest series row on or before it."""
    facts = fact_dates.select(F.col(date), F.lit(None).cast(
        series.select(F.struct(*value_cols)).schema[0].dataType).alias("_row"), F.lit(1).alias("_side"))
    rows = series.select(F.col(date), F.struct(*value_cols).alias("_row"), F.lit(0).alias("_side"))
    # The calendar holds one row per day, so one ordered window over it is small.
    running = Window.orderBy(date, "_side").rowsBetween(Window.unboundedPreceding, 0)
    resolved = (facts.unionByName(rows)
                .withColumn("_match", F.last("_row", ignorenulls=True).over(running))
                .where(F.col("_side") == 1))
    return resolved.select(date, *[F.col(f"_match.{c}").alias(c) for c in value_cols])


def asof_join(fact: DataFrame, series: DataFrame, date: str, value_cols: list[str]) -> DataFrame:
    """Left as-of join; fact dates before the first series row get nulls."""
    first, last = series.agg(F.min(date), F.max(date)).first()
    if last is None:
        empty = series.select(*value_cols).schema
        return fact.select("*", *[F.lit(None).cast(empty[c].dataType).alias(c) for c in value_cols])
    days = series.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(date))
    mapping = asof_date_map(days, series, date, value_cols).withColumnRenamed(date, "_asof_day")
    keyed = fact.withColumn("_asof_day", F.least(F.col(date), F.lit(last)))
    return keyed.join(F.broadcast(mapping), "_asof_day", "left").drop("_asof_day")
