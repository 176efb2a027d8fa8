"""Incremental maintenance gives the batch result whatever the arrival order.

The tests split the small tables into deliveries themselves: whole files in
groups with one group delivered twice, and landing files read as a stream in
two runs (a stop and restart in between).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from promolens.plans import activity_jobs, export_jobs
from promolens.sources.activity import ACTIVITY_SCHEMA, read_offer_activity
from promolens.sources.exports import read_export_lines
from promolens.streaming import day_store, maintain
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "odd")


def _file_groups(raw, n=3):
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    groups = [files[i::n] for i in range(n)]
    return [raw.where(F.col("source_file").isin(g)) for g in groups]


def test_merging_file_batches_equals_batch_ingest(spark, data_dir, scratch):
    raw = read_offer_activity(spark, data_dir)
    batches = _file_groups(raw)
    table = os.path.join(scratch, "facts")
    for b in [batches[2], batches[0], batches[2], batches[1], batches[0]]:
        merged = maintain.merge_activity_files(spark, b, table)
    assert _rows(merged) == _rows(activity_jobs.ingest_activity_table(spark, data_dir))


def test_repeated_batch_leaves_table_unchanged(spark, data_dir, scratch):
    from promolens.sinks.versioned import VersionedTable
    raw = read_offer_activity(spark, data_dir)
    batches = _file_groups(raw)
    table = os.path.join(scratch, "facts")
    maintain.merge_activity_files(spark, batches[0], table)
    version = VersionedTable(spark, table).latest()
    maintain.merge_activity_files(spark, batches[0], table)
    assert VersionedTable(spark, table).latest() == version


def test_a_batch_rewrites_only_the_days_it_touches(spark, scratch):
    def batch(file, *rows):
        names = ("source_file", "line_no", "offer_id", "offer_name", "activity_date", "views")
        cells = [dict(zip(names, (file, i, *row))) for i, row in enumerate(rows)]
        return spark.createDataFrame([tuple(c.get(n) for n in ACTIVITY_SCHEMA.names) for c in cells], ACTIVITY_SCHEMA)

    def facts(df):
        return {(r.offer_id, str(r.activity_date)): (r.views, r.offer_name) for r in df.collect()}

    table = os.path.join(scratch, "facts")
    maintain.merge_activity_files(spark, batch("b.csv", ("1", "new", "2024-01-01", "5"), ("1", "new", "2024-01-02", "7"), ("2", None, "2024-01-02", "1"), ("3", "x", "no date", "9")), table)
    merged = maintain.merge_activity_files(spark, batch("a.csv", ("1", "old", "2024-01-02", "10"), ("", None, "2024-01-02", "4")), table)
    # The earlier file gives the name of all the offer's days, also of those not rewritten.
    expected = {("1", "2024-01-01"): (5, "old"), ("1", "2024-01-02"): (17, "old"), ("2", "2024-01-02"): (1, None), ("", "2024-01-02"): (4, None)}
    assert facts(merged) == expected
    assert [f for f in os.listdir(os.path.join(table, "days", "v=1")) if "=" in f] == ["activity_date=2024-01-02"]
    assert "dynamicpruning" in merged._jdf.queryExecution().executedPlan().toString()
    # A batch without a valid date changes nothing.
    assert facts(maintain.merge_activity_files(spark, batch("c.csv", ("1", "z", "never", "3")), table)) == expected


def test_a_day_gets_parts_and_is_put_together_when_it_has_many(spark, scratch, monkeypatch):
    monkeypatch.setattr(day_store, "MOST_PARTS", 2)
    table, empty = maintain.VersionedTable(spark, scratch), dict.fromkeys(ACTIVITY_SCHEMA.names)
    rows_written = []
    for version, offers in enumerate(["abc", "a", "b", "c"]):
        cells = [{**empty, "source_file": f"{version}.csv", "line_no": i, "offer_id": o, "activity_date": "2024-01-01", "views": "0.5"} for i, o in enumerate(offers)]
        batch = spark.createDataFrame([tuple(c.values()) for c in cells], ACTIVITY_SCHEMA)
        merged = maintain.merge_activity_files(spark, batch, scratch)
        rows_written.append(spark.read.parquet(f"{scratch}/days/v={version}").count())
    # The second batch adds its own row only; the third finds two parts and makes them one.
    assert rows_written == [3, 1, 3, 1]
    assert sorted(r.v for r in table.read(3, "places").collect()) == [2, 3]
    # Rounded after adding up: two halves are 1.
    assert sorted((r.offer_id, r.views) for r in merged.collect()) == [("a", 1), ("b", 1), ("c", 1)]


def test_merging_catalog_batches_equals_catalog(spark, data_dir, scratch):
    raw = read_offer_activity(spark, data_dir)
    batches = _file_groups(raw)
    table = os.path.join(scratch, "catalog")
    for b in [batches[1], batches[2], batches[1], batches[0]]:
        merged = maintain.merge_catalog_files(spark, b, table)
    assert _rows(merged) == _rows(activity_jobs.offer_catalog(spark, data_dir))


def _landing(raw, folder, parts):
    raw.repartition(parts).write.mode("overwrite").parquet(folder)


def test_stream_with_restart_equals_batch_ingest(spark, data_dir, scratch):
    raw = read_offer_activity(spark, data_dir)
    late = F.col("exported_at") > F.lit(raw.agg(F.max("exported_at")).first()[0]) - F.expr("INTERVAL 60 DAYS")
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "facts")
    _landing(raw.where(~late), os.path.join(source, "a"), 3)
    maintain.stream_daily_facts(spark, os.path.join(source, "*"), table, max_files_per_trigger=1)
    _landing(raw.where(late), os.path.join(source, "b"), 3)
    maintain.stream_daily_facts(spark, os.path.join(source, "*"), table, max_files_per_trigger=1)
    assert _rows(maintain.read_maintained(spark, table, "facts")) == _rows(activity_jobs.ingest_activity_table(spark, data_dir))


def test_catalog_stream_equals_catalog(spark, data_dir, scratch):
    raw = read_offer_activity(spark, data_dir)
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "catalog")
    _landing(raw, os.path.join(source, "a"), 4)
    maintain.stream_offer_catalog(spark, os.path.join(source, "*"), table, max_files_per_trigger=2)
    assert _rows(maintain.read_maintained(spark, table, "catalog")) == _rows(activity_jobs.offer_catalog(spark, data_dir))


def test_export_stream_equals_export_ingest(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    lines = read_export_lines(spark, data_dir)
    source, table = os.path.join(scratch, "in"), os.path.join(scratch, "facts")
    lines.repartition(3, "file_name").write.parquet(os.path.join(source, "a"))
    maintain.stream_export_files(spark, os.path.join(source, "*"), table, max_files_per_trigger=1)
    assert _rows(maintain.read_maintained(spark, table, "facts")) == _rows(export_jobs.ingest_export_files(spark, data_dir))


def test_merging_files_does_not_gather_the_rows_of_a_file(spark, scratch):
    raw = spark.createDataFrame([(f"{i % 3}.csv", i, *[None] * 17) for i in range(30)], ACTIVITY_SCHEMA)
    table, plans = maintain.VersionedTable(spark, scratch), []

    def add(table, version, prev, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        table.write(version, "rows", rows)

    for names in (["0.csv"], ["0.csv", "1.csv", "2.csv"]):
        maintain._merge_files(table, raw.where(raw.source_file.isin(names)), add)
    assert [table.read(v, "rows").count() for v in (0, 1)] == [10, 20]
    assert not any("Exchange hashpartitioning" in plan for plan in plans)
