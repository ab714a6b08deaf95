"""Landing daily bar files continuously: the clean panel and latest volatility.

A file source watches the landing folder; each micro-batch holds the rows of
one or more newly landed files.  ``foreachBatch`` merges them into two
stored tables (see :mod:`volcast.sources.store`):

* the clean panel -- for each symbol in the batch, its stored rows and the
  batch rows compete exactly as in the batch ingest: the newest run wins
  whole, and within it the latest landing of each date.  A late file of an
  older run loses to the stored newer run and changes nothing.
* the latest volatility -- for the same symbols only, the targets are
  recomputed on their merged panel rows and the newest row is kept.

Both merges are idempotent, so the checkpointed file source, which replays
an unfinished batch after a restart, never loses or doubles a row, and a
file landed again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from volcast.functions.numeric import nan_to_null, null_if_not_positive
from volcast.operators.targets import add_targets
from volcast.session import materialize
from volcast.sources.bars import CLEAN_PANEL_COLUMNS, newest_run_rows
from volcast.sources.store import ROWS_PER_BUCKET, read_store, replace_keys, rows_of
from volcast.sources.tables import BAR_MEASURES, SCHEMAS

STORED_PANEL_COLUMNS = [*CLEAN_PANEL_COLUMNS, "ingested_at", "source_file"]
LATEST_VOL_COLUMNS = ["ts_code", "trade_date", "close", "rv_20", "run_date"]


@dataclass
class BarStreamTables:
    """Where a bar stream keeps its state: the two tables and the checkpoint."""

    panel: str
    checkpoint: str
    latest_volatility: str | None = None
    rows_per_bucket: int = ROWS_PER_BUCKET


def clean_values(bars: DataFrame) -> DataFrame:
    """Row-wise cleaning of landed bars: NaN to null, a close of 0 or below to null."""
    cleaned = {m: nan_to_null(F.col(m)) for m in BAR_MEASURES}
    cleaned["close"] = null_if_not_positive(cleaned["close"])
    return bars.withColumns(cleaned)


def merge_bar_batch(spark: SparkSession, batch: DataFrame, tables: BarStreamTables) -> int:
    """Merge one batch of landed bar rows into the stored tables.

    Returns the number of panel buckets rewritten (0 for an empty batch).
    """
    symbols = batch.select("ts_code").distinct().checkpoint(eager=True)
    candidates = clean_values(batch).select(*STORED_PANEL_COLUMNS)
    prior = rows_of(spark, tables.panel, symbols)
    if prior is not None:
        candidates = prior.select(*STORED_PANEL_COLUMNS).unionByName(candidates)
    merged = newest_run_rows(candidates, "ts_code", "trade_date", ranking=["run_date", "ingested_at"],
                             carried=["source_file", "ak_symbol", *BAR_MEASURES])
    rows = materialize(spark, merged.select(*STORED_PANEL_COLUMNS), "merged-bars")

    def replace(path: str, new: DataFrame) -> int:
        return replace_keys(spark, path, symbols, new, rows_per_bucket=tables.rows_per_bucket)

    if not tables.latest_volatility:
        return replace(tables.panel, rows)
    with ThreadPoolExecutor(1) as pool:  # both tables are written at once
        latest = pool.submit(inheritable_thread_target(spark)(replace), tables.latest_volatility, latest_volatility_rows(rows))
        rewritten = replace(tables.panel, rows)
        latest.result()
    return rewritten


def latest_volatility_rows(panel: DataFrame) -> DataFrame:
    """Each symbol's newest clean-panel row with its trailing volatility."""
    targets = add_targets(panel.select(*CLEAN_PANEL_COLUMNS))
    newest = F.max(F.struct("trade_date", "close", "rv_20", "run_date")).alias("_n")
    return targets.groupBy("ts_code").agg(newest).select("ts_code", *[F.col(f"_n.{c}").alias(c)
                                                                      for c in LATEST_VOL_COLUMNS[1:]])


def start_bar_stream(spark: SparkSession, landing: str, tables: BarStreamTables,
                     files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the landing stream over ``landing`` (Parquet files of landed bars).

    Files are found in any sub-folder; each carries all of its columns, so
    folder names are not read as values.

    ``available_now`` processes what has landed and stops (a scheduled
    run); otherwise the query keeps polling for new files.
    """
    source = (spark.readStream.schema(SCHEMAS["price_bars"])
              .option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", True)
              .parquet(landing))
    writer = (source.writeStream.foreachBatch(lambda df, _id: merge_bar_batch(df.sparkSession, df, tables))
              .option("checkpointLocation", tables.checkpoint).queryName("land_price_bars"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_bar_stream(spark: SparkSession, landing: str, tables: BarStreamTables,
                   files_per_trigger: int = 1, timeout_s: float | None = None) -> None:
    """Process every file landed so far, then return."""
    query = start_bar_stream(spark, landing, tables, files_per_trigger, available_now=True)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("bar stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def stored_panel(spark: SparkSession, tables: BarStreamTables) -> DataFrame:
    """The clean panel as the stream keeps it, in the batch ingest's columns."""
    return read_store(spark, tables.panel).select(*CLEAN_PANEL_COLUMNS)


def stored_latest_volatility(spark: SparkSession, tables: BarStreamTables) -> DataFrame:
    return read_store(spark, tables.latest_volatility).select(*LATEST_VOL_COLUMNS)
