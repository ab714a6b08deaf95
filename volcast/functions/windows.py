"""Row-based rolling expressions that are null unless the window is full.

Each symbol's rows are counted in trade-date order; there is no shared
calendar.  Spark averages whatever a frame holds, so every rolling value is
guarded by a count of the non-null inputs: a value exists only when all of
the frame's rows exist and carry a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def symbol_window(key: str = "ts_code", order: str = "trade_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def full_mean(value: Column, window: WindowSpec, start: int, end: int) -> Column:
    """Mean of ``value`` over rows ``start..end`` relative to the current row."""
    frame = window.rowsBetween(start, end)
    size = end - start + 1
    return F.when(F.count(value).over(frame) == size, F.avg(value).over(frame))


def full_rms(value: Column, window: WindowSpec, start: int, end: int) -> Column:
    """Root mean square over a full frame (realized volatility, not demeaned)."""
    return F.sqrt(full_mean(value * value, window, start, end))


def ratio_change(value: Column, window: WindowSpec, lag: int) -> Column:
    """``value / value lag rows earlier - 1``; null on a missing operand or zero divisor."""
    return F.try_divide(value, F.lag(value, lag).over(window)) - F.lit(1.0)


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number the rows 1..n in ``order`` without gathering them in one partition.

    The sort range-partitions the rows; within each sorted partition
    ``monotonically_increasing_id`` counts rows in order (partition index
    in the high bits).  The rows are stored once (a checkpoint, so both
    passes see the same partitions), a per-partition count -- one row per
    partition -- gives each partition's offset, and a broadcast join adds
    it.  ``order`` must be a total order (end it with a unique key).
    """
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part, local = F.shiftright(F.col("_rid"), 33), F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort, so this window and broadcast are tiny.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(*df.columns, (F.col("_offset") + local + 1).alias(name))
