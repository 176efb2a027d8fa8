"""Plan shape: built-in expressions only, pruning and pushdown where they apply."""

from __future__ import annotations

import os

import pytest

from promolens.operators.facts import daily_facts, daily_rollup
from promolens.plans import activity_jobs, export_jobs
from promolens.sources.activity import activity_rows
from promolens.sources.exports import read_export_lines
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def parsed_activity(spark, data_dir):
    """The facts of `ingest_activity_table` before they are stored."""
    return daily_facts(daily_rollup(activity_rows(spark, data_dir)))


def parsed_exports(spark, data_dir):
    """The facts of `ingest_export_files` before they are stored."""
    return export_jobs.ingest_lines(read_export_lines(spark, data_dir))


@pytest.mark.parametrize("job", [
    parsed_activity, parsed_exports, activity_jobs.insight_feed, activity_jobs.summary_display,
    activity_jobs.provider_period_summary,
])
def test_no_python_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert "Scan" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = activity_jobs.kpi_summary(spark, data_dir, "2024-03-01", "2024-03-07")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("offer_name" not in s and "provider_name" not in s for s in scan)


def test_daily_sums_sort_only_dealt_rows(spark, data_dir):
    plan = _plan(daily_rollup(activity_rows(spark, data_dir)))
    assert "SortAggregate" in plan and "SortAggregate" not in plan[plan.index("Exchange") :]


def test_stored_facts_prune_days(spark, data_dir, scratch):
    from pyspark.sql import functions as F
    out = os.path.join(scratch, "facts")
    activity_jobs.ingest_activity_table(spark, data_dir, output=out)
    stored = spark.read.parquet(out).where(F.col("activity_date").between("2024-03-01", "2024-03-07"))
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(activity_date" in plan
    assert stored.count() == activity_jobs.ingest_activity_table(spark, data_dir).where(
        F.col("activity_date").between("2024-03-01", "2024-03-07")).count()


def test_line_windows_are_cut_into_blocks(spark, data_dir):
    plan = _plan(parsed_exports(spark, data_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line and "line_no" in line]
    assert windows and all("block" in w for w in windows)
