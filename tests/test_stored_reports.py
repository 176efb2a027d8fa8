"""Reports from stored facts, for chosen offers and per provider, on hand-worked made-up exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from promolens.operators import series
from promolens.plans import activity_jobs as jobs
from promolens.sources.activity import ACTIVITY_SCHEMA, activity_rows
from tests.test_plans import _plan

PERIOD = ("2024-03-04", "2024-03-06")
LINES = [
    # file, line, offer, name, provider id and name, date, views, purchases
    ("a", 1, "007", "Early name", "p1", None, "no date", "5", "5"),
    ("a", 2, "007", None, None, "Clinic", "2024-03-01", "10", "1"),
    ("a", 3, "007", "Laser", " \"p2\" ", "Clinic P", "2024-03-04", "30", "3"),
    ("b", 1, "007", "Laser", "p1", None, "2024-03-05", "10", "1"),
    ("a", 4, "7", "Lift", "p2", "Clinic Q", "2024-03-06", "20", "9"),
    ("b", 2, "", "Blank", None, None, "2024-03-03", "4", "0"),
    ("b", 3, "8", "Old", "p3", "Gone", "2024-01-01", "4", "0"),
    ("b", 4, "9", "Peel", "p9", None, "2024-03-04", "1", "1"),
    ("c", 1, "007", "Early name", None, None, "2024-03-09", "2", "0"),
]


@pytest.fixture()
def data_dir(spark, scratch):
    rows = []
    for file, line, offer, name, provider, clinic, date, views, purchases in LINES:
        row = dict.fromkeys(ACTIVITY_SCHEMA.names) | {
            "source_file": file, "line_no": line, "exported_at": dt.datetime(2024, 3, 10), "offer_id": offer, "offer_name": name,
            "provider_id": provider, "provider_name": clinic, "activity_date": date, "views": views, "purchases": purchases,
        }
        rows.append(tuple(row[c] for c in ACTIVITY_SCHEMA.names))
    spark.createDataFrame(rows, ACTIVITY_SCHEMA).write.parquet(os.path.join(scratch, "offer_activity.parquet"))
    return scratch


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_reports_read_only_their_days(spark, data_dir, scratch):
    facts = jobs.load_named_facts(activity_rows(spark, data_dir), os.path.join(scratch, "facts"))
    by_id = {r.offer_id: r for r in facts.where("activity_date = '2024-03-04'").collect()}
    assert (by_id["007"].offer_name, by_id["007"].catalog_name, by_id["007"].provider_name) == ("Laser", "Early name", "Clinic")
    from promolens.operators.periods import Period
    from promolens.operators.summary import stored_period_summary
    plan = _plan(stored_period_summary(facts, Period(*PERIOD)))
    assert "PartitionFilters: [isnotnull(activity_date" in plan and "2024-03-01" in plan
    with pytest.raises(ValueError):
        jobs.stored_facts_report(spark, data_dir, "2024-03-04", "2024-03-03")


def test_select_offers(spark, data_dir, scratch):
    out = os.path.join(scratch, "selected")
    found = jobs.select_offers(spark, data_dir, ["007", "", "007", "unknown", "8"], *PERIOD, output=out).collect()
    assert [(r.offer_id, r.offer_name, r.views_cur, r.views_prev, r.purchases_delta) for r in found] == [
        ("", "Blank", 0, 4, 0), ("007", "Early name", 40, 10, 3),
    ]
    stored = spark.read.parquet(out).select("offer_id", "activity_date").collect()
    assert sorted((r.offer_id, str(r.activity_date)) for r in stored) == [
        ("", "2024-03-03"), ("007", "2024-03-01"), ("007", "2024-03-04"), ("007", "2024-03-05"), ("007", "2024-03-09"), ("8", "2024-01-01"),
    ]
    assert jobs.select_offers(spark, data_dir, ["unknown"], *PERIOD).count() == 0
    with pytest.raises(ValueError):
        jobs.select_offers(spark, data_dir, [], *PERIOD)


def test_provider_summary(spark, data_dir):
    got = {r.provider_id: r for r in jobs.provider_period_summary(spark, data_dir, *PERIOD).collect()}
    assert set(got) == {None, "p2", "p9"}
    # Offer 007 belongs to p2, its first provider on a row with a valid date.
    both = got["p2"]
    assert (both.provider_name, both.offers, both.views_cur, both.views_prev, both.purchases_cur) == ("Clinic", 2, 60, 10, 13)
    assert both.conversion_cur == pytest.approx(13 / 60 * 100) and both.views_growth_pct == 500
    assert (got[None].offers, got[None].views_prev, got["p9"].provider_name) == (1, 4, None)


def test_offer_name_history(spark, data_dir):
    got = {tuple(r) for r in jobs.offer_name_history(spark, data_dir).where("offer_id = '007'").collect()}
    assert got == {("007", "Early name", "a", 1, "c", 1), ("007", "Laser", "a", 3, "b", 1)}


def test_daily_offer_sketches(spark, sf01):
    exact = {r.activity_date: r.n for r in jobs.ingest_activity_table(spark, sf01).groupBy("activity_date").agg({"offer_id": "count"}).toDF("activity_date", "n").collect()}
    got = {r.activity_date: r.active_offers for r in jobs.approx_daily_active_offers(spark, sf01).collect()}
    assert set(got) == set(exact) and all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_sketches_merge_and_count_the_blank_key(spark):
    rows = spark.createDataFrame([("", dt.date(2024, 3, 1)), ("1", dt.date(2024, 3, 1)), ("1", dt.date(2024, 3, 2)), ("2", None)], "offer_id string, activity_date date")
    once = series.daily_offer_sketches(rows)
    merged = series.merge_offer_sketches(once.unionByName(once))
    assert sorted(r.active_offers for r in series.offers_in_sketches(merged).collect()) == [1, 2]
    assert series.offers_in_sketches(merged, by=()).first().active_offers == 2
