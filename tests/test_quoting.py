"""Quoting in delivered CSV files, with hand-worked answers.  All file contents are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promolens.functions.csvsplit import split_csv_record
from promolens.plans import export_jobs
from promolens.sources import exports as ex

HEADER = "id,date,조회수_전체,상담수_전체,이벤트명"


def lines_of(spark, **files):
    delivered = dt.datetime(2024, 1, 1)
    rows = [(name, i, line, delivered) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, ex.LINES_SCHEMA)


def names(spark, text, block_size=ex.DEFAULT_BLOCK):
    lines = lines_of(spark, f=text)
    files = ex.export_layouts(lines)
    cells = ex.record_cells(ex.records(lines, files, block_size), files)
    return [r[0] for r in cells.orderBy("record_no").select("raw_offer_name").collect()]


@pytest.mark.parametrize("block_size", [1, 2, 100])
def test_records_keep_every_row(spark, block_size):
    rows = [
        '1,2024-01-01,1,1,5" laser',
        '2,2024-01-01,1,1,"two',
        'lines, ""quoted"""',
        '"3","2024-01-01","1","1","a,b"',
        '4,2024-01-01,1,1,plain',
        "",
        '5,2024-01-01,1,1,"x"y',
        '6,2024-01-01,1,1,"never closed',
        "7,2024-01-01,1,1,swallowed",
    ]
    assert names(spark, "\n".join([HEADER, *rows]), block_size) == [
        '5" laser', 'two\nlines, "quoted"', "a,b", "plain", '"x"y', '"never closed\n7',
    ]


def test_long_runs_of_doubled_quotes(spark):
    cell = '"' + '""' * 20_000 + '"'
    row = spark.createDataFrame([(f"a,{cell},b",)], "r string").select(split_csv_record(F.col("r")).alias("c")).first()
    assert row.c == ["a", '"' * 20_000, "b"]


def test_a_full_header_on_line_4_is_loaded_although_line_1_names_key_and_date(spark):
    text = "\n".join(["id,date", "x,y", "z,2024-01-01", "event_id,Time,pageview_event.detail--All Users,apply_event--All Users", "9,2024-02-01,3,1"])
    headers = ex.file_headers(lines_of(spark, f=text))
    loading, profile = (ex.resolve_layouts(headers, loading).first() for loading in (True, False))
    assert (loading.layout, loading.header_line) == (ex.PREAMBLE, 4)
    facts = export_jobs.ingest_lines(lines_of(spark, f=text)).select("offer_id", "activity_date", "views")
    assert [tuple(r) for r in facts.collect()] == [("9", dt.date(2024, 2, 1), 3)]
    assert (profile.layout, profile.header_line) == (ex.STANDARD, 1)
