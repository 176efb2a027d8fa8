"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

import pytest

from promolens.__main__ import find_job, main
from promolens.plans import activity_jobs
from tests.conftest import data_root


def test_cli_writes_job_result(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "kpis")
    main(["kpi_summary", data_dir, "--start", "2024-03-01", "--end", "2024-03-14", "--output", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    direct = sorted(map(tuple, activity_jobs.kpi_summary(spark, data_dir, "2024-03-01", "2024-03-14").collect()))
    assert written == direct


def test_cli_rejects_unknown_job_and_period_for_periodless_job(spark):
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        main(["offer_catalog", os.path.join(data_root(), "sf0.001"), "--start", "2024-03-01"])
