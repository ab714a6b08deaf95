"""Stored tables updated one symbol group at a time.

The clean panel, the latest-volatility table and the feature store are kept
as Parquet in buckets, by a hash of ``ts_code``.  An update names the symbols
it changes and brings their complete new rows; only the buckets holding those
symbols are read and written anew.  The number of buckets doubles as the table
grows, so a bucket stays small enough for one task.

New buckets go to a new folder under ``data``.  A small table, ``versions``,
then names the folders that make up the table; its single file appears last.
A job stopped at any point leaves the table as it was, and running an update
twice leaves it as running it once.  Folders that the newest version no longer
names can be removed once no reader uses them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from volcast.session import materialize, scratch_path

BUCKET = "bucket"
ROWS_PER_BUCKET = 2_000_000
VERSIONS = "version long, buckets int, bucket int, folder string, n_rows long"


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable bucket number of a key: ``pmod(xxhash64(key), buckets)``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A plain Parquet table, or None when nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_version(spark: SparkSession, path: str) -> list[Row]:
    """One row for each bucket of the newest version; none if nothing was written yet."""
    versions = read_if_there(spark, f"{path}/versions", VERSIONS)
    if versions is None:
        return []
    parts = F.collect_list(F.struct("version", "buckets", BUCKET, "folder", "n_rows")).alias("parts")
    newest = versions.groupBy("version").agg(parts).orderBy(F.desc("version")).first()
    return newest["parts"] if newest else []


def _read_buckets(spark: SparkSession, path: str, parts: list[Row]) -> DataFrame | None:
    folders = [f"{path}/data/{part['folder']}/{BUCKET}={part[BUCKET]}" for part in parts if part["folder"]]
    return spark.read.parquet(*folders) if folders else None


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when it has no rows yet."""
    return _read_buckets(spark, path, current_version(spark, path))


def _buckets_of(keys: DataFrame, key: str, buckets: int) -> set[int]:
    return {row[0] for row in keys.select(bucket_of(F.col(key), buckets)).distinct().collect()}


def rows_of(spark: SparkSession, path: str, keys: DataFrame, key: str = "ts_code") -> DataFrame | None:
    """Stored rows of the given keys, reading only the buckets that hold them; None if there are no such buckets."""
    parts = current_version(spark, path)
    if not parts:
        return None
    touched = _buckets_of(keys, key, parts[0]["buckets"])
    stored = _read_buckets(spark, path, [part for part in parts if part[BUCKET] in touched])
    return None if stored is None else stored.join(keys.select(key).distinct(), key, "left_semi")


def replace_keys(spark: SparkSession, path: str, changed: DataFrame, rows: DataFrame,
                 key: str = "ts_code", rows_per_bucket: int = ROWS_PER_BUCKET, at_most: int | None = None) -> int:
    """Replace every stored row of the ``changed`` keys by ``rows``.

    ``changed`` has the ``key`` column; ``rows`` holds the complete new rows
    of those keys, none for keys to delete.  Rows of other keys are carried
    over unchanged.  Returns the number of buckets written or emptied; zero
    means nothing changed and nothing was written.

    The number of new rows decides about the number of buckets.  If it is known
    not to exceed ``at_most``, ``rows`` are evaluated once and each task writes its own
    into their buckets, without a shuffle of all columns; otherwise they are
    stored first, counted and dealt out by bucket.
    """
    keys = changed.select(key).distinct()
    parts = current_version(spark, path)
    new = materialize(spark, rows, "changed-rows") if at_most is None else rows
    buckets = old = parts[0]["buckets"] if parts else 1
    total = sum(part["n_rows"] for part in parts) + (new.count() if at_most is None else at_most)
    while total > buckets * rows_per_bucket:
        buckets *= 2
    touched = _buckets_of(keys, key, buckets)
    if not touched:
        return 0
    replaced = [part for part in parts if buckets != old or part[BUCKET] in touched]
    stored = _read_buckets(spark, path, replaced)
    if stored is not None:
        new = stored.join(F.broadcast(keys), key, "left_anti").unionByName(new.select(*stored.columns))
    folder = f"w{uuid4().hex}"
    placed = new.withColumn(BUCKET, bucket_of(F.col(key), buckets))
    (placed.repartition(BUCKET) if at_most is None else placed).write.partitionBy(BUCKET).parquet(f"{path}/data/{folder}")
    _switch(spark, path, [part for part in parts if part not in replaced], folder, buckets, 1 + max(
        (part["version"] for part in parts), default=0))
    return len(touched) if buckets == old else buckets


def _switch(spark: SparkSession, path: str, kept: list[Row], folder: str, buckets: int, version: int) -> None:
    """Make ``kept`` buckets and those of the new ``folder`` the table's newest version."""
    written = spark.read.schema(f"{BUCKET} int").parquet(f"{path}/data/{folder}").groupBy(BUCKET).count().collect()
    rows = [(version, buckets, part[BUCKET], part["folder"], part["n_rows"]) for part in kept]
    rows += [(version, buckets, row[BUCKET], folder, row["count"]) for row in written]
    rows = rows or [(version, buckets, 0, None, 0)]
    spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")


# Whole tables --------------------------------------------------------------------

TABLE_VERSIONS = "version long, folder string"


def _newest_folder(spark: SparkSession, path: str) -> Row | None:
    versions = read_if_there(spark, f"{path}/versions", TABLE_VERSIONS)
    return None if versions is None else versions.orderBy(F.desc("version"), "folder").first()


def store_table(spark: SparkSession, df: DataFrame, label: str, out: str | None = None,
                partition_by: str | None = None) -> DataFrame:
    """Store a job's result as the newest version of the table at ``out`` and return what was stored.

    Without ``out`` the table goes to the shared scratch folder.  Rows go to a
    folder of their own, which the table names once it is complete.  So a rerun
    replaces the result, and what a stopped run left behind is never read.
    """
    path = out or scratch_path(spark, label)
    before, folder = _newest_folder(spark, path), f"data/w{uuid4().hex}"
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(f"{path}/{folder}")
    else:
        df.write.parquet(f"{path}/{folder}")
    version = spark.createDataFrame([(1 + (before["version"] if before else 0), folder)], TABLE_VERSIONS)
    version.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.schema(df.schema).parquet(f"{path}/{folder}").select(df.columns)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that :func:`store_table` wrote."""
    newest = _newest_folder(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    return spark.read.parquet(f"{path}/{newest['folder']}")
