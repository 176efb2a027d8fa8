"""Canonical column names, header aliases, missing-value tokens and display text.

These values define what the exports mean, so they are kept together here and
passed as defaults to the operators, which accept other values as parameters.
"""

from __future__ import annotations

# Canonical columns of the daily fact table, in output order.
OFFER_ID = "offer_id"
ACTIVITY_DATE = "activity_date"
METRICS = ("views", "leads", "revenue", "purchases")
ATTRIBUTES = ("offer_name", "provider_name", "category1", "category2", "category3")
FACT_COLUMNS = (OFFER_ID, ACTIVITY_DATE, *METRICS, *ATTRIBUTES)
CANONICAL_ORDER = FACT_COLUMNS

# Metrics in the order the comparison reports list them.
REPORT_METRICS = ("views", "leads", "purchases", "revenue")

# Standard layout (header on line 1): for each canonical column, the header
# aliases in priority order.  Matching is exact and case-sensitive.
STANDARD_ALIASES: dict[str, tuple[str, ...]] = {
    "offer_id": ("이벤트 ID (식별자)", "이벤트 ID", "event_id", "eventId", "id"),
    "activity_date": ("대상일", "일자", "날짜", "Time", "time", "date", "day"),
    "views": ("조회 수", "pageview_event.detail--All Users", "조회수_전체"),
    "leads": ("상담신청 수", "apply_event--All Users", "상담수_전체"),
    "revenue": ("CPV 매출", "CPV_전체"),
    "purchases": ("결제 수", "결제수_전체"),
    "offer_name": ("이벤트 이름", "이벤트명", "event_name", "name"),
    "provider_name": ("병원 이름", "병원명", "hospital_name", "client_name"),
    "category1": ("대카테고리명", "category1"),
    "category2": ("중카테고리명", "category2"),
    "category3": ("소카테고리명", "category3"),
}

# Preamble layout (three leading lines, header on line 4): aliases in priority
# order; each is tried exactly and then ignoring case before the next one.
# Revenue, purchases and the categories are never read in this layout.
PREAMBLE_ALIASES: dict[str, tuple[str, ...]] = {
    "offer_id": ("event_id", "이벤트 ID", "이벤트ID"),
    "activity_date": ("Time", "time", "date", "day", "대상일", "일자", "날짜"),
    "views": ("pageview_event.detail--All Users",),
    "leads": ("apply_event--All Users",),
    "offer_name": ("event_name", "이벤트명", "이벤트 이름"),
    "provider_name": ("hospital_name", "병원 이름", "병원명"),
}

# Columns a file must resolve before facts can be loaded from it, and the
# smaller set needed to profile it (catalog and date bounds).
LOAD_REQUIRED = ("offer_id", "activity_date", "views", "leads")
PROFILE_REQUIRED = ("offer_id", "activity_date")

# Lines before the header in the preamble layout.
PREAMBLE_LINES = 3

# Cell values read as missing, exactly as written (the usual CSV reader defaults).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Display names of the metrics on tiles, cards and charts.
METRIC_LABELS = {
    "views": "조회 수",
    "leads": "상담신청 수",
    "purchases": "결제 수",
    "revenue": "CPV 매출",
}
CONVERSION_LABEL = "결제 전환율 (결제 수 / 조회 수)"

# Unit suffix of mover values: won for revenue, "cases" otherwise.
UNIT_COUNT = "건"
UNIT_WON = "원"

# Names of the two windows in trend outputs.
CURRENT_PERIOD_LABEL = "진행 기간"
PREVIOUS_PERIOD_LABEL = "이전 기간"

# Insight card text.
CARD_DELTA_TITLE = "{metric} 상승 TOP {k}"
CARD_GROWTH_TITLE = "{metric} 증감률 TOP {k}"
CARD_GROWTH_BADGE = "{metric} 증감률"
NO_CHANGE_TITLE = "변화 없음"
NO_CHANGE_TEXT = "두 기간 사이에서 뚜렷한 증감을 보이는 이벤트가 없습니다."
NO_DATA_TITLE = "데이터 부족"
NO_DATA_TEXT = "선택된 이벤트에 대한 비교 가능한 데이터가 없습니다."
INFO_BADGE = "Info"
BREADTH_TITLE = "기획전 내 이벤트 성장 현황"
BREADTH_BADGE = "요약"
BREADTH_LABELS = ("전체 이벤트 수", "조회수 증가 이벤트", "상담신청 증가 이벤트", "결제 증가 이벤트")

# KPI tile text.
NO_COMPARISON_TEXT = "비교 데이터 없음"
ZERO_BASELINE_TEXT = "이전 기간 0"

# Name shown for a selected offer key that is not in the catalog.
UNKNOWN_OFFER_NAME = "알 수 없음"

# Default number of top movers per card.
DEFAULT_TOP_N = 3
# Rows shown by the catalog listing and the facts preview.
CATALOG_LISTING_ROWS = 300
PREVIEW_ROWS = 500

# Period and offers of the reports that ask for both when none are given.
SAMPLE_PERIOD = ("2024-04-01", "2024-04-30")
SAMPLE_OFFERS = ("500001", "00000001", "00000002", "00000010", "00000010", "3", "unknown")
