"""Column functions on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from promolens.functions import (
    clean_attribute, clean_key, format_count_or_dash, format_signed_fixed, parse_activity_date, parse_metric,
    split_csv_record,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_key_and_attribute(spark):
    values = [None, "", "NA", "N/A", "null", '"NA"', " 007 ", '"\t007　"', " x y ", "Lift", '""']
    assert _one_col(spark, values, clean_key) == ["", "", "", "", "", "NA", "007", "007", "x y", "Lift", ""]
    assert _one_col(spark, values, clean_attribute) == [None, None, None, None, None, "NA", "007", "007", "x y", "Lift", None]


def test_cleaning_is_idempotent(spark):
    values = ['  "a" ', "\t\"b\" ", "c  d", "\x1cE\x1f"]
    once = _one_col(spark, values, clean_attribute)
    twice = _one_col(spark, once, clean_attribute)
    assert once == twice == ["a", "b", "c  d", "E"]


def test_parse_dates(spark):
    values = {
        "2024-03-06": dt.date(2024, 3, 6), "2024/3/6": dt.date(2024, 3, 6), "2024.3.6": dt.date(2024, 3, 6),
        "20240306": dt.date(2024, 3, 6), "Mar 6, 2024": dt.date(2024, 3, 6),
        "2024-03-06 15:00:00": dt.date(2024, 3, 6), "2024-03-06T23:59:59": dt.date(2024, 3, 6),
        ' "2024-03-06" ': dt.date(2024, 3, 6), "2024-02-29": dt.date(2024, 2, 29),
        "2024-02-30": None, "2023-02-29": None, "0000-00-00": None, "미정": None, "-": None, "NA": None,
        "not-a-date": None, "2024-3-6": None, "mar 6, 2024": None, "2024-03-06x": None, "": None,
    }
    got = _one_col(spark, list(values), parse_activity_date)
    assert dict(zip(values, got)) == values


def test_parse_metrics(spark):
    values = ["12", "-3", "12.0", "700.25", "+5", "1,234", "abc", "#N/A", "없음", "-", "", None, " 12", "1.2.3", "-0"]
    got = _one_col(spark, values, parse_metric)
    expected = ["12", "-3", "12", "700.25", "5", "0", "0", "0", "0", "0", "0", "0", "0", "0", "0"]
    assert got == [decimal.Decimal(x) for x in expected]


def test_split_csv_record(spark):
    records = {
        'a,b,c': ["a", "b", "c"],
        ',a,': ["", "a", ""],
        '"9,000원",x': ["9,000원", "x"],
        '" ""Lift"" ",,': [' "Lift" ', "", ""],
        '"\t101","\t2024-03-02",50': ["\t101", "\t2024-03-02", "50"],
        '"two\nlines",1': ["two\nlines", "1"],
        '"",b': ["", "b"],
        'ab"c,d': ['ab"c', "d"],
    }
    got = _one_col(spark, list(records), split_csv_record)
    assert [list(g) for g in got] == list(records.values())


def test_display_formats(spark):
    df = spark.createDataFrame([(6.25,), (-0.04,), (1234.5,), (None,), (0.0,)], "x double")
    rates = [r[0] for r in df.select(format_signed_fixed(F.col("x"), 1, "%")).collect()]
    assert rates == ["+6.2%", "-0.0%", "+1234.5%", None, "+0.0%"]
    counts = spark.createDataFrame([(1234,), (0,), (None,), (-25,)], "x long")
    assert [r[0] for r in counts.select(format_count_or_dash(F.col("x"))).collect()] == ["1,234", "-", "-", "-25"]
