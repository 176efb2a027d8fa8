"""Jobs over the activity table against their DuckDB SQL, on the small and odd tables.

Period jobs are also checked with explicit periods whose previous window has
data, so growth, movers and cards are exercised.
"""

from __future__ import annotations

import os

import pytest

from promolens.plans import activity_jobs as jobs
from promolens.plans import sql_activity as sql
from tests.compare import assert_same_rows, with_period
from tests.conftest import data_root

CASES = [
    ("ingest_activity_table", "DAILY_FACTS_SQL", False),
    ("offer_catalog", "OFFER_CATALOG_SQL", False),
    ("first_offer_attributes", "FIRST_ATTRIBUTES_SQL", False),
    ("date_bounds", "DATE_BOUNDS_SQL", False),
    ("offer_period_summary", "OFFER_PERIOD_SUMMARY_SQL", True),
    ("kpi_summary", "KPI_SUMMARY_SQL", True),
    ("period_split_facts", "PERIOD_SPLIT_FACTS_SQL", False),
    ("offer_period_totals", "OFFER_PERIOD_TOTALS_SQL", False),
    ("active_offers", "ACTIVE_OFFERS_SQL", False),
    ("growth_breadth", "GROWTH_BREADTH_SQL", False),
    ("top_movers", "TOP_MOVERS_SQL", False),
    ("insight_feed", "INSIGHT_FEED_SQL", False),
    ("offer_labels", "OFFER_LABELS_SQL", False),
    ("summary_display", "SUMMARY_DISPLAY_SQL", True),
    ("kpi_display", "KPI_DISPLAY_SQL", True),
    ("daily_leads_trend", "DAILY_LEADS_TREND_SQL", False),
    ("daily_metric_trend", "DAILY_METRIC_TREND_SQL", False),
    ("catalog_listing", "CATALOG_LISTING_SQL", True),
    ("offer_name_pairs", "OFFER_NAME_PAIRS_SQL", True),
    ("facts_preview", "FACTS_PREVIEW_SQL", True),
    ("clean_text_columns", "CLEAN_TEXT_COLUMNS_SQL", False),
    ("parse_date_columns", "PARSE_DATE_COLUMNS_SQL", False),
    ("coerce_metric_columns", "COERCE_METRIC_COLUMNS_SQL", False),
    ("invalid_date_quarantine", "INVALID_DATE_QUARANTINE_SQL", False),
    ("export_quality_report", "EXPORT_QUALITY_REPORT_SQL", False),
    ("repeated_delivery_lines", "REPEATED_DELIVERY_LINES_SQL", False),
    ("weekly_offer_changes", "WEEKLY_OFFER_CHANGES_SQL", False),
    ("monthly_kpi_series", "MONTHLY_KPI_SERIES_SQL", False),
]

PERIOD_CASES = [
    ("offer_period_summary", "OFFER_PERIOD_SUMMARY_SQL", True),
    ("kpi_summary", "KPI_SUMMARY_SQL", True),
    ("top_movers", "TOP_MOVERS_SQL", False),
    ("insight_feed", "INSIGHT_FEED_SQL", False),
    ("summary_display", "SUMMARY_DISPLAY_SQL", True),
    ("kpi_display", "KPI_DISPLAY_SQL", True),
    ("growth_breadth", "GROWTH_BREADTH_SQL", False),
    ("daily_leads_trend", "DAILY_LEADS_TREND_SQL", False),
    ("active_offers", "ACTIVE_OFFERS_SQL", False),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name,sql_name,ordered", CASES, ids=[c[0] for c in CASES])
def test_default_period_matches_sql(spark, data_dir, name, sql_name, ordered):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), getattr(sql, sql_name), data_dir, ordered)


@pytest.mark.parametrize("start,end", [("2024-03-01", "2024-03-31"), ("2024-06-24", "2024-06-30")])
@pytest.mark.parametrize("name,sql_name,ordered", PERIOD_CASES, ids=[c[0] for c in PERIOD_CASES])
def test_explicit_period_matches_sql(spark, data_dir, name, sql_name, ordered, start, end):
    df = getattr(jobs, name)(spark, data_dir, start, end)
    assert_same_rows(df, with_period(getattr(sql, sql_name), start, end), data_dir, ordered)


def test_reversed_period_is_rejected(spark, data_dir):
    with pytest.raises(ValueError):
        jobs.offer_period_summary(spark, data_dir, "2024-03-02", "2024-03-01")


def test_approx_active_offers_within_five_percent(spark, data_dir):
    from tests.compare import duckdb_rows
    _, exact = duckdb_rows("WITH " + sql.DAILY_FACTS_CTES + "\nSELECT activity_date, count(DISTINCT offer_id) FROM facts GROUP BY 1", data_dir)
    got = {r.activity_date: r.active_offers for r in jobs.approx_daily_active_offers(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day.date() if hasattr(day, "date") else day] - n) <= 0.05 * n
