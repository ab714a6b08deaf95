"""Applying basket edit requests continuously as they are delivered.

Edits arrive as files; a delivery can repeat and can arrive after edits
that were requested later.  The registry after any batch must equal the
batch job's result on every edit seen so far: each ``edit_id`` once, in
``requested_at`` then ``edit_id`` order.

State kept under one folder, one partition per micro-batch id:

* ``log/batch=K`` -- the edits batch K applied for the first time;
* ``registry/batch=K`` -- the whole registry (member rows) after batch K.

A batch reads only the state of earlier batches, so a batch replayed after
a restart recomputes and overwrites exactly what it wrote before.  New
edits that all come after everything logged are applied to the previous
registry; a late edit (requested before some logged edit) makes the batch
replay the whole log from the base registry, which restores request order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from volcast.operators.baskets import apply_edits, members_to_registry
from volcast.sources.store import read_if_there
from volcast.sources.tables import SCHEMAS

EDIT_COLUMNS = [f.name for f in SCHEMAS["basket_edits"].fields]
MEMBER_COLUMNS = ["basket_name", "position", "ts_code", "updated_at"]


@dataclass
class EditStreamState:
    """The base registry the stream starts from and where it keeps its state."""

    base_registry: str
    state: str
    checkpoint: str


def _before(df: DataFrame | None, batch_id: int) -> DataFrame | None:
    return None if df is None else df.where(F.col("batch") < batch_id)


def apply_edit_batch(spark: SparkSession, batch: DataFrame, batch_id: int, st: EditStreamState) -> int:
    """Apply one micro-batch of edit deliveries; returns the number of new edits."""
    logged = _before(read_if_there(spark, f"{st.state}/log"), batch_id)
    fresh = batch.select(*EDIT_COLUMNS).dropDuplicates(["edit_id"])
    if logged is not None:
        fresh = fresh.join(logged.select("edit_id"), "edit_id", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    order = F.struct("requested_at", "edit_id")
    found, oldest_fresh = fresh.agg(F.count("*"), F.min(order)).first()
    if not found:
        return 0
    snapshots = _before(read_if_there(spark, f"{st.state}/registry"), batch_id)
    last, newest_logged = (None, None) if snapshots is None or logged is None else logged.agg(F.max("batch"), F.max(order)).first()
    in_order = last is not None and tuple(oldest_fresh) > tuple(newest_logged)
    if in_order:
        previous = members_to_registry(snapshots.where(F.col("batch") == last).select(*MEMBER_COLUMNS))
        members, _ = apply_edits(previous, fresh, clean_stored=False)
    else:
        base = spark.read.schema(SCHEMAS["basket_registry"]).parquet(st.base_registry)
        every = fresh if logged is None else logged.select(*EDIT_COLUMNS).unionByName(fresh)
        members, _ = apply_edits(base, every)
    members.select(*MEMBER_COLUMNS).write.mode("overwrite").parquet(f"{st.state}/registry/batch={batch_id}")
    fresh.write.mode("overwrite").parquet(f"{st.state}/log/batch={batch_id}")
    return found


def start_edit_stream(spark: SparkSession, landing: str, st: EditStreamState, files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start applying the edit files landed under ``landing``."""
    source = (spark.readStream.schema(SCHEMAS["basket_edits"])
              .option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", True)
              .parquet(landing))
    writer = (source.writeStream.foreachBatch(lambda df, bid: apply_edit_batch(df.sparkSession, df, bid, st))
              .option("checkpointLocation", st.checkpoint).queryName("apply_basket_edits"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_edit_stream(spark: SparkSession, landing: str, st: EditStreamState, files_per_trigger: int = 1,
                    timeout_s: float | None = None) -> None:
    """Apply every edit file landed so far, then return."""
    query = start_edit_stream(spark, landing, st, files_per_trigger, available_now=True)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("edit stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def current_registry(spark: SparkSession, st: EditStreamState) -> DataFrame:
    """The registry as member rows after the latest applied batch.

    Before any edit has been applied it is the base registry, cleaned the
    same way.
    """
    snapshots = read_if_there(spark, f"{st.state}/registry")
    if snapshots is None:
        base = spark.read.schema(SCHEMAS["basket_registry"]).parquet(st.base_registry)
        empty = spark.createDataFrame([], SCHEMAS["basket_edits"])
        return apply_edits(base, empty)[0].select(*MEMBER_COLUMNS)
    last = read_if_there(spark, f"{st.state}/log").agg(F.max("batch")).first()[0]  # its snapshot may hold no basket
    return snapshots.where(F.col("batch") == last).select(*MEMBER_COLUMNS)
