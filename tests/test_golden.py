"""Golden cases: small hand-written export files with known answers.

The files below are made up for the test.  Each is stored as an export-lines
table in a fresh folder and run through the same jobs as production data.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from promolens.plans import export_jobs
from promolens.sources.exports import LINES_SCHEMA

STANDARD_EXPORT = """id,event_name,hospital_name,date,조회수_전체,상담수_전체,CPV_전체,결제수_전체,category1,category2,category3
001,,Clinic A,2024-03-01,100,10,1000.5,2,Skin,,
001,Laser,Clinic B,2024-03-03,60,6,1.5,0,Face,Tone,Pico
001,Laser v2,,2024-03-05,120,12,700.25,3,,,
001,,,2024-03-05,50,8,700.25,1,,,
002," ""Lift"" ",,2024-03-06,40,20,500,1,,,
003,Peel,Clinic C,2024-03-02,80,5,300,4,,,
004,,,2024-03-06,"1,200",abc,,0,,,
005,Ghost,,not-a-date,9,9,9,9,,,
006,Old,,2024-02-29,7,7,7,7,,,
,,,2024-03-06,5,1,0,0,,,"""

SIXTEEN_COLUMN_EXPORT = """병원 ID,병원 이름,대행사 ID,대행사 이름,이벤트 ID (식별자),이벤트 이름,이벤트 가격 (text),카테고리 (최상위),카테고리 (대),카테고리 (중),카테고리 (소),대상일,조회 수,상담신청 수,CPV 매출,결제 수
10,가나의원,20,다라대행,101,봄 할인,"99,000원",시술,피부,레이저,토닝,2024-03-05,120,12,36000,3"""

PREAMBLE_EXPORT = '''"Daily report"

"range","2024-03-01"
"\tEVENT_ID","\tTime","\tevent_name","\tpageview_event.detail--All Users","\tapply_event--All Users","결제 수"
"\t101","\t2024-03-02","\tLaser",50,5,9
"\t101","\t2024-03-05","\tLaser",75,4,9'''


def write_files(spark, folder: str, files: dict[str, str], crlf: bool = False) -> str:
    rows = []
    stamp = dt.datetime(2024, 3, 10)
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line + ("\r" if crlf else ""), stamp))
    spark.createDataFrame(rows, LINES_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "export_lines.parquet"))
    return folder


@pytest.fixture(params=["plain", "bom", "crlf"])
def standard_dir(spark, scratch, request):
    text = ("\ufeff" + STANDARD_EXPORT) if request.param == "bom" else STANDARD_EXPORT
    return write_files(spark, scratch, {"standard.csv": text}, crlf=request.param == "crlf")


PERIOD = ("2024-03-04", "2024-03-06")


def test_standard_export_facts_and_attributes(spark, standard_dir):
    facts = {(r.offer_id, r.activity_date): r for r in export_jobs.ingest_export_files(spark, standard_dir).collect()}
    assert len(facts) == 8 and not any(k[0] == "005" for k in facts)
    assert [facts[("001", dt.date(2024, 3, d))].revenue for d in (1, 3, 5)] == [1000, 2, 1400]
    r = facts[("001", dt.date(2024, 3, 1))]
    assert (r.offer_name, r.provider_name, r.category1, r.category2, r.category3) == ("Laser", "Clinic A", "Skin", "Tone", "Pico")
    catalog = {r.offer_id: r for r in export_jobs.export_offer_catalog(spark, standard_dir).collect()}
    assert set(catalog) == {"001", "002", "003", "004", "005", "006", ""}
    assert [tuple(r) for r in export_jobs.export_date_bounds(spark, standard_dir).collect()] == [(dt.date(2024, 2, 29), dt.date(2024, 3, 6))]


def test_standard_export_summary(spark, standard_dir):
    rows = export_jobs.export_offer_summary(spark, standard_dir, *PERIOD).collect()
    assert [r.offer_id for r in rows] == ["001", "002", "", "003", "004"]
    by_id = {r.offer_id: r for r in rows}
    a = by_id["001"]
    assert (a.offer_name, a.views_cur, a.views_prev, a.leads_cur, a.leads_prev) == ("Laser", 170, 160, 20, 16)
    assert (a.purchases_cur, a.purchases_prev, a.revenue_cur, a.revenue_prev) == (4, 2, 1400, 1002)
    assert a.views_growth_pct == pytest.approx(6.25) and a.revenue_growth_pct == pytest.approx(39.72, abs=0.01)
    assert a.conversion_cur == pytest.approx(2.3529, abs=1e-4) and a.conversion_prev == pytest.approx(1.25)
    assert by_id["002"].offer_name == "Lift" and by_id["002"].views_growth_pct is None
    assert by_id[""].offer_name == "" and by_id[""].conversion_cur == 0
    assert by_id["003"].views_growth_pct == -100 and by_id["003"].conversion_cur is None
    assert by_id["004"].offer_name == "004" and by_id["004"].conversion_cur is None


def test_standard_export_kpis_and_display(spark, standard_dir):
    from promolens.operators.display import kpi_display
    kpis = export_jobs.export_kpi_summary(spark, standard_dir, *PERIOD)
    got = {r.metric: (r.value_cur, r.value_prev) for r in kpis.collect()}
    assert got["views"] == (215, 240) and got["leads"] == (41, 21) and got["revenue"] == (1900, 1302)
    text = {r.metric: (r.value_text, r.change_text) for r in kpi_display(kpis).collect()}
    assert text["views"] == ("215", "-25 (-10.4%)")
    assert text["leads"] == ("41", "+20 (+95.2%)")
    assert text["purchases"] == ("5", "-1 (-16.7%)")
    assert text["revenue"] == ("1,900", "+598 (+45.9%)")
    assert text["conversion"] == ("2.33%", "-0.17%p")


def test_sixteen_column_export(spark, scratch):
    folder = write_files(spark, scratch, {"sixteen.csv": SIXTEEN_COLUMN_EXPORT})
    rows = [tuple(r) for r in export_jobs.ingest_export_files(spark, folder).collect()]
    assert rows == [("101", dt.date(2024, 3, 5), 120, 12, 36000, 3, "봄 할인", "가나의원", None, None, None)]


def test_preamble_layout(spark, scratch):
    folder = write_files(spark, scratch, {"preamble.csv": PREAMBLE_EXPORT})
    profile = export_jobs.profile_export_files(spark, folder).first()
    assert (profile.layout, profile.loadable, profile.data_records) == ("preamble", True, 2)
    facts = export_jobs.ingest_export_files(spark, folder).orderBy("activity_date").collect()
    assert [(r.offer_id, r.views, r.leads, r.revenue, r.purchases, r.offer_name, r.provider_name) for r in facts] == [
        ("101", 50, 5, 0, 0, "Laser", None), ("101", 75, 4, 0, 0, "Laser", None)]
    summary = export_jobs.export_offer_summary(spark, folder, "2024-03-04", "2024-03-06").first()
    assert summary.views_growth_pct == 50 and summary.leads_growth_pct == -20
    assert summary.conversion_cur == 0 and summary.conversion_prev == 0


def test_header_and_value_edge_cases(spark, scratch):
    files = {
        "only_key_date.csv": "id,date\n1,2024-03-01",
        "two_keys.csv": "id,event_id,date,조회 수,상담신청 수\nA,B,2024-03-01,1,1",
        "two_dates.csv": "Time,대상일,id,조회 수,상담신청 수\n2024-03-01,2024-03-02,X,1,1",
        "upper.csv": "EVENT_ID,date,views,leads\nQ,2024-03-01,1,1",
        "reordered_a.csv": "id,date,조회 수,상담신청 수,이벤트명\nR,2024-03-01,1,2,one",
        "reordered_b.csv": "이벤트명,상담신청 수,조회 수,date,id\ntwo,3,4,2024-03-02,R",
        "na_key.csv": "id,date,조회 수,상담신청 수,이벤트명\nNA,2024-03-01,1,1,\"\t pad 　\"",
        "header_only.csv": "id,date,조회 수,상담신청 수",
    }
    folder = write_files(spark, scratch, files)
    profile = {r.file_name: r for r in export_jobs.profile_export_files(spark, folder).collect()}
    assert profile["only_key_date.csv"].layout == "standard" and not profile["only_key_date.csv"].loadable
    assert list(profile["only_key_date.csv"].missing_columns) == ["leads", "views"]
    assert profile["upper.csv"].layout is None and profile["upper.csv"].data_records == 0
    assert profile["header_only.csv"].loadable and profile["header_only.csv"].data_records == 0
    facts = {(r.offer_id, r.activity_date): r for r in export_jobs.ingest_export_files(spark, folder).collect()}
    assert ("B", dt.date(2024, 3, 1)) in facts and ("A", dt.date(2024, 3, 1)) not in facts
    assert ("X", dt.date(2024, 3, 2)) in facts
    assert facts[("R", dt.date(2024, 3, 1))].leads == 2 and facts[("R", dt.date(2024, 3, 2))].views == 4
    assert facts[("", dt.date(2024, 3, 1))].offer_name == "pad"
    assert not any(k[0] == "Q" or k[0] == "1" for k in facts)


def test_periods_baselines_and_rejections(spark, scratch):
    folder = write_files(spark, scratch, {"a.csv": "id,date,조회 수,상담신청 수,CPV 매출\n"
                                                  "m,2024-03-01,1,1,-10\nm,2024-03-02,1,1,5\n"
                                                  "m,2024-03-06 15:00:00,1,1,0"})
    with pytest.raises(ValueError):
        export_jobs.export_offer_summary(spark, folder, "2024-03-05", "2024-03-04")
    whole = export_jobs.export_kpi_summary(spark, folder).collect()
    assert all(r.value_prev is None for r in whole)
    kpi = {r.metric: r for r in export_jobs.export_kpi_summary(spark, folder, "2024-03-02", "2024-03-02").collect()}
    assert kpi["revenue"].growth_pct == pytest.approx(-150.0)
    summary = export_jobs.export_offer_summary(spark, folder, "2024-03-02", "2024-03-02").first()
    assert summary.revenue_growth_pct is None
    last_day = export_jobs.export_daily_leads_trend(spark, folder, "2024-03-05", "2024-03-06").collect()
    assert [(r.day_index, r.leads) for r in last_day] == [(1, 1)]
