"""Export-file parsing against a brute-force version built on Python's csv module."""

from __future__ import annotations

import os

import pytest

from promolens.plans import export_jobs
from tests import brute
from tests.conftest import data_root


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_profile_matches_brute_force(spark, data_dir):
    files = brute.parse_files(data_dir)
    got = {r["file_name"]: r for r in export_jobs.profile_export_files(spark, data_dir).collect()}
    assert set(got) == set(files)
    for name, f in files.items():
        r = got[name]
        assert r["layout"] == f["layout"], name
        assert r["loadable"] == f["loadable"], name
        assert list(r["missing_columns"]) == f["missing"], name
        assert r["data_records"] == len(f["records"]), name


def test_standard_scan_matches_brute_force(spark, data_dir):
    files = brute.parse_files(data_dir)
    expected = []
    for name, f in files.items():
        if f["layout"] != "standard" or not f["loadable"]:
            continue
        for i, cells in enumerate(f["records"], start=1):
            vals = []
            for c in brute.CANON:
                v = brute.raw_cell(f, cells, c)
                vals.append(None if v is None or v in brute.MISSING_TOKENS else v)
            expected.append((name, i, *vals))
    got = [tuple(r) for r in export_jobs.scan_standard_csv(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(expected)


def test_strict_columns_match_brute_force(spark, data_dir, scratch):
    files = brute.parse_files(data_dir)

    def value(cells, at):
        return None if at >= len(cells) or cells[at] in brute.MISSING_TOKENS else cells[at]

    expected, required = [], ("offer_id", "activity_date", "views", "leads")
    for name, f in files.items():
        if f["loadable"]:
            bound = [f["pos"][c] for c in required]
            others = [i for i, h in enumerate(f["header"]) if h and f["header"].index(h) == i and i not in bound]
            for i, cells in enumerate(f["records"], start=1):
                expected.append((name, i, *[value(cells, at) for at in bound], [(f["header"][at], value(cells, at)) for at in others]))
    found = export_jobs.conform_columns_strict(spark, data_dir, f"{scratch}/refused")
    assert found.columns == ["file_name", "record_no", *required, "other_columns"]
    assert _sorted((*r[:-1], [tuple(o) for o in r[-1]]) for r in found.collect()) == _sorted(expected)
    refused = {r.file_name: r.message for r in spark.read.parquet(f"{scratch}/refused").collect()}
    assert refused == {n: f"{n} lacks required columns: {', '.join(f['missing'])}" for n, f in files.items() if not f["loadable"]}


def test_preamble_scan_matches_brute_force(spark, data_dir):
    files = brute.parse_files(data_dir)
    cols = ("offer_id", "activity_date", "views", "leads", "offer_name", "provider_name")
    expected = []
    for name, f in files.items():
        if f["layout"] != "preamble" or not f["loadable"]:
            continue
        for i, cells in enumerate(f["records"], start=1):
            vals = [brute.raw_cell(f, cells, c) for c in cols]
            expected.append((name, i, *[None if v is None or v in brute.MISSING_TOKENS else v for v in vals]))
    got = [tuple(r) for r in export_jobs.scan_preamble_csv(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(expected)


def test_ingest_matches_brute_force(spark, data_dir):
    rows = [(o, r) for o, loadable, r in brute.export_rows(data_dir) if loadable]
    expected = brute.daily_facts(rows)
    got = [tuple(r) for r in export_jobs.ingest_export_files(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(expected)


def test_catalog_and_bounds_match_brute_force(spark, data_dir):
    rows = [(o, r) for o, _, r in brute.export_rows(data_dir)]
    got = [tuple(r) for r in export_jobs.export_offer_catalog(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(brute.catalog(rows))
    dates = [r["activity_date"] for _, r in rows if r["activity_date"] is not None]
    bounds = export_jobs.export_date_bounds(spark, data_dir).collect()
    assert [tuple(b) for b in bounds] == [(min(dates), max(dates))]
