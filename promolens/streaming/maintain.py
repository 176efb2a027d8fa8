"""Keep the daily fact table and offer catalog current as data arrives.

Two ways in:

* `merge_activity_files` / `merge_catalog_files`: a batch of whole export
  files is merged into a stored table.  A ledger of merged files makes the
  merge idempotent: files already merged are skipped, and a batch of only
  such files leaves the table unchanged.
* `stream_*`: Structured Streaming reads the arriving rows or export lines;
  each micro-batch is merged in `foreachBatch`.  Progress is recorded in the
  stream checkpoint, and version n of the state is always computed from the
  last committed version before n, so a replayed batch rewrites its own
  version instead of counting twice.

A maintained table folder holds a folder `v=<n>` for each version, committed by a
marker, with the `ledger` of merged files.  A catalog is stored whole in every version
(`state` and `catalog`); daily facts are stored by day, see `promolens.streaming.day_store`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.sinks.versioned import VersionedTable
from promolens.sources.activity import ACTIVITY_SCHEMA, canonical_rows
from promolens.sources.exports import (
    LINES_SCHEMA, canonical_export_rows, export_layouts, record_cells, records,
)
from promolens.streaming import state as st
from promolens.streaming.day_store import add_rows, read_facts


# ---- batch merges -------------------------------------------------------

def _add_to_catalog(table: VersionedTable, version: int, prev: int | None, rows: DataFrame) -> None:
    """Write `version`: the catalog of version `prev` and that of canonical `rows` together."""
    added = st.catalog_candidates(rows)
    table.write(version, "state", added if prev is None else st.merge_catalogs(table.read(prev, "state"), added))
    table.write(version, "catalog", st.catalog_from_state(table.read(version, "state")))


def _merge_files(table: VersionedTable, batch: DataFrame, add) -> int:
    """`add` the not-yet-merged files of `batch` to the latest version; returns the version to read."""
    prev = table.latest()
    ledger = table.read(prev, "ledger") if prev is not None else batch.select("source_file").where(F.lit(False))
    # Broadcast: one name for each merged file.  Dealt out by file, a large file's rows would meet in one task.
    fresh = batch.join(F.broadcast(ledger), "source_file", "left_anti")
    new_files = fresh.select("source_file").distinct()
    if prev is not None and new_files.isEmpty():
        return prev
    version = 0 if prev is None else prev + 1
    add(table, version, prev, canonical_rows(fresh))
    table.write(version, "ledger", ledger.unionByName(new_files))
    table.commit(version)
    return version


def merge_activity_files(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of whole files of raw activity rows into the daily fact table at `table_dir`."""
    table = VersionedTable(spark, table_dir)
    return read_facts(table, _merge_files(table, batch, add_rows))


def merge_catalog_files(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of whole files of raw activity rows into the offer catalog at `table_dir`."""
    table = VersionedTable(spark, table_dir)
    return table.read(_merge_files(table, batch, _add_to_catalog), "catalog")


def read_maintained(spark: SparkSession, table_dir: str, part: str) -> DataFrame:
    """The latest committed published table (`facts` or `catalog`)."""
    table = VersionedTable(spark, table_dir)
    version = table.latest()
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return read_facts(table, version) if part == "facts" else table.read(version, part)


# ---- streams ------------------------------------------------------------

def _stream_step(table: VersionedTable, batch_id: int, rows: DataFrame, add) -> None:
    add(table, batch_id, table.latest(before=batch_id), rows)
    table.commit(batch_id)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    return query


def stream_daily_facts(
    spark: SparkSession, source: str, table_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Maintain the daily fact table at `table_dir` from raw activity rows arriving under `source`."""
    table = VersionedTable(spark, table_dir)
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stream_step(table, batch_id, canonical_rows(batch), add_rows)

    return _run(stream, handle, os.path.join(table_dir, "_stream_checkpoint"), trigger)


def stream_offer_catalog(
    spark: SparkSession, source: str, table_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Maintain the offer catalog at `table_dir` from raw activity rows arriving under `source`."""
    table = VersionedTable(spark, table_dir)
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stream_step(table, batch_id, canonical_rows(batch), _add_to_catalog)

    return _run(stream, handle, os.path.join(table_dir, "_stream_checkpoint"), trigger)


def stream_export_files(
    spark: SparkSession, source: str, table_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Maintain the daily fact table at `table_dir` from export-file lines arriving under `source`.

    Every arriving file is parsed with its own header; files resolving no
    loadable layout are logged under `<table_dir>/unresolved/batch=<id>`.
    All lines of a file must arrive in the same micro-batch.
    """
    table = VersionedTable(spark, table_dir)
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = export_layouts(batch)
        unresolved = files.where(~F.col("loadable")).select("file_name", "layout", "missing_columns")
        unresolved.write.mode("overwrite").parquet(os.path.join(table_dir, "unresolved", f"batch={batch_id}"))
        rows = canonical_export_rows(record_cells(records(batch, files), files))
        rows = rows.where(F.col("loadable")).drop("loadable")
        _stream_step(table, batch_id, rows, add_rows)

    return _run(stream, handle, os.path.join(table_dir, "_stream_checkpoint"), trigger)
