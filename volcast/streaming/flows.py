"""Landing fund-flow files continuously into the parsed flow table.

The stored table (see :mod:`volcast.sources.store`) holds each symbol's newest
fetch run.  A micro-batch competes with the stored rows of its own symbols by
the rules of the batch ingest, so late files of older runs, files that land
twice and batches replayed after a stop change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from volcast.sources.flows import PARSED_FLOW_COLUMNS, newest_flow_rows, parse_measures
from volcast.sources.store import ROWS_PER_BUCKET, current_version, read_store, replace_keys, rows_of
from volcast.sources.tables import SCHEMAS


@dataclass
class FlowStreamTables:
    """Where a flow stream keeps its table and its checkpoint."""

    flows: str
    checkpoint: str
    rows_per_bucket: int = ROWS_PER_BUCKET


def merge_flow_batch(spark: SparkSession, batch: DataFrame, tables: FlowStreamTables) -> int:
    """Merge landed flow rows into the stored table; returns the number of buckets rewritten."""
    symbols = batch.select("ts_code").distinct().checkpoint(eager=True)
    candidates = parse_measures(batch).select(*PARSED_FLOW_COLUMNS)
    stored = rows_of(spark, tables.flows, symbols)
    if stored is not None:
        candidates = stored.select(*PARSED_FLOW_COLUMNS).unionByName(candidates)
    return replace_keys(spark, tables.flows, symbols, newest_flow_rows(candidates),
                        rows_per_bucket=tables.rows_per_bucket)


def start_flow_table(spark: SparkSession, flows: DataFrame, tables: FlowStreamTables) -> None:
    """Fill the stored table from flows landed before the stream; one that exists is left as it is."""
    if not current_version(spark, tables.flows):
        merge_flow_batch(spark, flows, tables)


def start_flow_stream(spark: SparkSession, landing: str, tables: FlowStreamTables,
                      files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing``, a folder of Parquet files of landed flows, sub-folders included.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps polling for new files.
    """
    source = (spark.readStream.schema(SCHEMAS["flow_landings"])
              .option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", True)
              .parquet(landing))
    writer = (source.writeStream.foreachBatch(lambda df, _id: merge_flow_batch(df.sparkSession, df, tables))
              .option("checkpointLocation", tables.checkpoint).queryName("land_fund_flows"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_flows(spark: SparkSession, tables: FlowStreamTables) -> DataFrame:
    """The parsed flows as the stream keeps them, in the batch ingest's columns."""
    stored = read_store(spark, tables.flows)
    if stored is None:
        return newest_flow_rows(parse_measures(spark.createDataFrame([], SCHEMAS["fund_flows"])))
    return stored.select(*PARSED_FLOW_COLUMNS)
