"""Promotion reports and files with two usable headers, on small made-up export files."""

from __future__ import annotations

import datetime as dt
import os

from promolens.plans import export_jobs as jobs
from tests.test_golden import write_files

HEADER = "id,date,event_name,hospital_name,조회수_전체,상담수_전체\n"
# Line 1 names a key, a date and a name; the counts stand under the header on line 4.
TWO_HEADERS = """id,date,name
7,2024-03-01,first

event_id,Time,event_name,pageview_event.detail--All Users,apply_event--All Users
7,2024-03-02,second,5,1"""


def test_names_follow_the_profile_header(spark, scratch):
    folder = write_files(spark, scratch, {"two.csv": TWO_HEADERS})
    catalog = [tuple(r)[:2] for r in jobs.export_offer_catalog(spark, folder).where("offer_id = '7'").collect()]
    summary = jobs.export_offer_summary(spark, folder, "2024-03-01", "2024-03-02").collect()
    assert catalog == [("7", "first")]
    assert [(r.offer_id, r.offer_name, r.views_cur) for r in summary] == [("7", "first", 5)]
    assert jobs.ingest_export_files(spark, folder).first().offer_name == "second"
    assert jobs.profile_export_files(spark, folder).first().loadable


def test_promotions_keep_their_files_apart(spark, scratch):
    files = {
        "a.csv": HEADER + "1,2024-03-05,Laser,Clinic A,10.5,1\n1,2024-03-05,,,0.25,0\n2,2024-03-03,Lift,,4,0",
        "b.csv": HEADER + "1,2024-03-04,Peel,Clinic B,20,2\n1,2024-03-01,,,7,0",
        "names.csv": "id,date,event_name\n2,2024-03-05,Catalog only",
        "unlisted.csv": HEADER + "1,2024-03-05,Wrong,,1000,0",
        "unknown.csv": HEADER + "1,2024-03-05,Wrong,,1000,0",
        "none.csv": HEADER + "1,2024-03-05,Wrong,,1000,0",
    }
    folder = write_files(spark, scratch, files)
    day = dt.date
    promotions = [
        (1, "Spring", day(2024, 3, 4), day(2024, 3, 5)), (2, None, day(2024, 3, 4), day(2024, 3, 6)),
        (3, "Reversed", day(2024, 3, 6), day(2024, 3, 4)), (4, "No files", day(2024, 3, 4), day(2024, 3, 5)),
    ]
    spark.createDataFrame(promotions, "promotion_id long, title string, start_date date, end_date date").write.parquet(f"{folder}/promotions.parquet")
    listed = [("a.csv", 1), ("names.csv", 1), ("b.csv", 2), ("unknown.csv", 99), ("none.csv", None), ("not delivered.csv", 1)]
    spark.createDataFrame(listed, "file_name string, promotion_id long").write.parquet(f"{folder}/promotion_files.parquet")
    refused = os.path.join(scratch, "refused")
    found = jobs.promotion_offer_summaries(spark, folder, refused_output=refused).collect()
    got = {(r.promotion_id, r.offer_id): (r.title, r.offer_name, r.provider_name, r.views_cur, r.views_prev) for r in found}
    assert len(found) == 3 and got == {
        (1, "1"): ("Spring", "Laser", "Clinic A", 11, 0), (1, "2"): ("Spring", "Lift", None, 0, 4), (2, "1"): (None, "Peel", "Clinic B", 20, 7),
    }
    assert [r.promotion_id for r in spark.read.parquet(refused).collect()] == [3]


def test_each_promotion_equals_a_report_of_its_files(spark, sf001, scratch):
    found = jobs.promotion_offer_summaries(spark, sf001)
    largest = found.groupBy("promotion_id").count().orderBy("count", ascending=False).first().promotion_id
    lines, promotions, files = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("export_lines", "promotions", "promotion_files"))
    own = files.where(f"promotion_id = {largest}").select("file_name")
    lines.join(own, "file_name", "left_semi").write.parquet(f"{scratch}/export_lines.parquet")
    run = promotions.where(f"promotion_id = {largest}").first()
    expected = jobs.export_offer_summary(spark, scratch, run.start_date, run.end_date)
    got = found.where(f"promotion_id = {largest}").drop("promotion_id", "title")
    assert got.columns == expected.columns and got.count() > 0
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
