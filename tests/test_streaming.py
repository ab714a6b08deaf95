"""Streaming landing of bars and basket edits equals the batch jobs, whatever the arrival order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from volcast.sources.bars import clean_price_bars
from volcast.sources.tables import read_table
from volcast.streaming.bars import BarStreamTables, run_bar_stream, stored_latest_volatility, stored_panel


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_bar_stream_in_chunks_with_newest_files_first(spark, small_dir, scratch):
    bars = read_table(spark, small_dir, "price_bars")
    files = sorted(r[0] for r in bars.select("source_file").distinct().collect())
    tables = BarStreamTables(panel=f"{scratch}/panel", checkpoint=f"{scratch}/ckpt",
                             latest_volatility=f"{scratch}/latest", rows_per_bucket=500)
    # Files arrive in reverse name order, three at a time, each run of the stream a restart.
    for i in range(0, len(files), 3):
        chunk = list(reversed(files))[i:i + 3]
        bars.where(F.col("source_file").isin(chunk)).write.parquet(f"{scratch}/landing/chunk={i}")
        run_bar_stream(spark, f"{scratch}/landing", tables, files_per_trigger=2)
    expected = clean_price_bars(bars)
    assert same_rows(stored_panel(spark, tables), expected.select(*stored_panel(spark, tables).columns))
    latest = stored_latest_volatility(spark, tables)
    assert latest.count() == expected.select("ts_code").distinct().count()


def test_newer_run_replaces_history_and_older_run_is_ignored(spark, small_dir, scratch):
    bars = read_table(spark, small_dir, "price_bars")
    symbol = bars.groupBy("ts_code").count().orderBy(F.col("count").desc(), "ts_code").first()["ts_code"]
    own = bars.where(F.col("ts_code") == symbol)
    newest = own.agg(F.max("run_date")).first()[0]
    current = own.where(F.col("run_date") == newest)
    tables = BarStreamTables(panel=f"{scratch}/panel", checkpoint=f"{scratch}/ckpt", rows_per_bucket=500)
    current.write.parquet(f"{scratch}/landing/a")
    run_bar_stream(spark, f"{scratch}/landing", tables)
    # Made-up refetch: a later run restating every close, and a late file of an earlier run.
    later = current.withColumn("run_date", F.date_add("run_date", 7)).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 7 DAYS")).withColumn("close", F.col("close") * 2)
    older = current.withColumn("run_date", F.date_sub("run_date", 7)).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 30 DAYS")).withColumn("close", F.lit(1.0))
    later.write.parquet(f"{scratch}/landing/b")
    older.write.parquet(f"{scratch}/landing/c")
    run_bar_stream(spark, f"{scratch}/landing", tables)
    stored = stored_panel(spark, tables)
    assert same_rows(stored, clean_price_bars(later.unionByName(older).unionByName(current)).select(*stored.columns))
    assert stored.select("run_date").distinct().collect()[0][0] == later.first()["run_date"]
