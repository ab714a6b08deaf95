"""Jobs on large tables: sorts over all tasks, narrow shuffles and rows that are evaluated once."""

from __future__ import annotations

import contextlib
import io

import numpy as np
from pyspark.sql import functions as F
from volcast.plans import inputs
from volcast.session import scratch_path
from volcast.sources.store import read_store, replace_keys


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_yields_are_attached_after_the_windows(spark, small_dir):
    plan = plan_of(inputs.feature_rows(spark, small_dir))
    assert plan.index("_asof_day") < plan.index("Window [")


def test_an_update_of_known_size_is_evaluated_once(spark):
    path, seen = scratch_path(spark, "test-once"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([("600000.SH", 1), ("600001.SH", 2), ("600001.SH", 3)], "ts_code string, n int")
    replace_keys(spark, path, rows, rows.mapInPandas(count, rows.schema), rows_per_bucket=2, at_most=3)
    assert seen.value == 3
    replace_keys(spark, path, rows.limit(1), rows.limit(1).withColumn("n", F.lit(9)), rows_per_bucket=2, at_most=1)
    assert sorted(tuple(row) for row in read_store(spark, path).select("ts_code", "n").collect()) == [
        ("600000.SH", 9), ("600001.SH", 2), ("600001.SH", 3)]
