"""SQL versions (DuckDB, tables as views under their own names) of the activity
jobs with their default period, used to test the Spark plans."""

from __future__ import annotations

from promolens.plans.sql_text import (
    TOKENS, WS, attr, date, key, metric,
    ACTIVITY_ROWS_CTE, DAILY_FACTS_CTES, DEFAULT_PERIOD_CTE, summary_select, window_totals_select,
)

DAILY_FACTS_SQL = "WITH " + DAILY_FACTS_CTES + "\nSELECT * FROM facts"

OFFER_CATALOG_SQL = "WITH " + DAILY_FACTS_CTES + "\nSELECT * FROM catalog"

FIRST_ATTRIBUTES_SQL = "WITH " + DAILY_FACTS_CTES + "\nSELECT * FROM attrs"

DATE_BOUNDS_SQL = "WITH " + ACTIVITY_ROWS_CTE + """
SELECT min(activity_date) AS min_date, max(activity_date) AS max_date FROM rows"""

PERIOD_FACTS_CTES = DAILY_FACTS_CTES + "," + DEFAULT_PERIOD_CTE + """,
windowed AS (
  SELECT f.*, p.* FROM facts f, period p WHERE f.activity_date BETWEEN p.prev_start AND p.cur_end
)"""

OFFER_PERIOD_SUMMARY_SQL = "WITH " + PERIOD_FACTS_CTES + """,
totals AS (""" + window_totals_select("windowed") + """),
t AS (
  SELECT totals.*, c.offer_name AS catalog_name, a.provider_name, a.category1, a.category2, a.category3
  FROM totals LEFT JOIN catalog c USING (offer_id) LEFT JOIN attrs a USING (offer_id)
)
""" + summary_select() + "\nORDER BY leads_cur DESC, offer_id"

KPI_SUMMARY_SQL = "WITH " + PERIOD_FACTS_CTES + """,
k AS (
  SELECT
    sum(views) FILTER (WHERE activity_date BETWEEN cur_start AND cur_end)::DOUBLE AS views_cur,
    sum(views) FILTER (WHERE activity_date BETWEEN prev_start AND prev_end)::DOUBLE AS views_prev,
    sum(leads) FILTER (WHERE activity_date BETWEEN cur_start AND cur_end)::DOUBLE AS leads_cur,
    sum(leads) FILTER (WHERE activity_date BETWEEN prev_start AND prev_end)::DOUBLE AS leads_prev,
    sum(purchases) FILTER (WHERE activity_date BETWEEN cur_start AND cur_end)::DOUBLE AS purchases_cur,
    sum(purchases) FILTER (WHERE activity_date BETWEEN prev_start AND prev_end)::DOUBLE AS purchases_prev,
    sum(revenue) FILTER (WHERE activity_date BETWEEN cur_start AND cur_end)::DOUBLE AS revenue_cur,
    sum(revenue) FILTER (WHERE activity_date BETWEEN prev_start AND prev_end)::DOUBLE AS revenue_prev
  FROM windowed
),
u AS (
  SELECT 1 AS metric_order, 'views' AS metric, views_cur AS c, views_prev AS p FROM k
  UNION ALL SELECT 2, 'leads', leads_cur, leads_prev FROM k
  UNION ALL SELECT 3, 'purchases', purchases_cur, purchases_prev FROM k
  UNION ALL SELECT 4, 'revenue', revenue_cur, revenue_prev FROM k
)
SELECT metric_order, metric, c AS value_cur, p AS value_prev, c - p AS delta,
  CASE WHEN p <> 0 THEN (c - p) / p * 100 END AS growth_pct FROM u
UNION ALL
SELECT 5, 'conversion', cc, cp, cc - cp, NULL::DOUBLE FROM (
  SELECT CASE WHEN views_cur <> 0 THEN purchases_cur / views_cur * 100 END AS cc,
         CASE WHEN views_prev <> 0 THEN purchases_prev / views_prev * 100 END AS cp FROM k)
ORDER BY metric_order"""

PERIOD_SPLIT_FACTS_SQL = "WITH " + PERIOD_FACTS_CTES + """
SELECT offer_id, activity_date,
  CASE WHEN activity_date >= cur_start THEN 'current' ELSE 'previous' END AS period,
  views, leads, revenue, purchases
FROM windowed"""

OFFER_PERIOD_TOTALS_SQL = "WITH " + PERIOD_FACTS_CTES + """
SELECT offer_id, CASE WHEN activity_date >= cur_start THEN 'current' ELSE 'previous' END AS period,
  sum(views)::BIGINT AS views, sum(leads)::BIGINT AS leads, sum(revenue)::BIGINT AS revenue,
  sum(purchases)::BIGINT AS purchases, count(*)::BIGINT AS fact_days
FROM windowed GROUP BY ALL"""

ACTIVE_OFFERS_SQL = "WITH " + PERIOD_FACTS_CTES + """
SELECT offer_id, bool_or(activity_date >= cur_start) AS in_current,
  bool_or(activity_date < cur_start) AS in_previous
FROM windowed GROUP BY offer_id"""

SUMMARY_CTES = PERIOD_FACTS_CTES + """,
totals AS (""" + window_totals_select("windowed") + """),
t AS (
  SELECT totals.*, c.offer_name AS catalog_name, a.provider_name, a.category1, a.category2, a.category3
  FROM totals LEFT JOIN catalog c USING (offer_id) LEFT JOIN attrs a USING (offer_id)
),
summary AS (""" + summary_select() + ")"

GROWTH_BREADTH_SQL = "WITH " + SUMMARY_CTES + """
SELECT count(*)::BIGINT AS total_offers,
  count(*) FILTER (WHERE views_delta > 0)::BIGINT AS views_up,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE views_delta > 0) / count(*) * 100 END AS views_up_pct,
  count(*) FILTER (WHERE leads_delta > 0)::BIGINT AS leads_up,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE leads_delta > 0) / count(*) * 100 END AS leads_up_pct,
  count(*) FILTER (WHERE purchases_delta > 0)::BIGINT AS purchases_up,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE purchases_delta > 0) / count(*) * 100 END AS purchases_up_pct
FROM summary"""

LABEL = (
    "coalesce(nullif(offer_name, ''), offer_id) || CASE WHEN provider_name IS NOT NULL AND "
    f"trim(provider_name, {WS}) <> '' THEN ' (' || provider_name || ')' ELSE '' END"
)


def _movers_cte(source: str, by: str = "", n: str = "3") -> str:
    parts = []
    order = 0
    for m in ("leads", "views", "purchases", "revenue"):
        for r in ("delta", "growth"):
            order += 1
            key = f"{m}_delta" if r == "delta" else f"{m}_growth_pct"
            prefix = f"{by}, " if by else ""
            limit_col = "" if n.isdigit() else f"{n} AS top_n_limit, "
            parts.append(
                f"SELECT {prefix}{order} AS card_order, '{m}' AS metric, '{r}' AS ranking, offer_id, {LABEL} AS label, "
                f"{limit_col}{m}_delta AS delta, {m}_growth_pct AS growth_pct, {key}::DOUBLE AS score "
                f"FROM {source} WHERE {key} > 0"
            )
    part = f"{by}, card_order" if by else "card_order"
    return (
        "cand AS (" + "\nUNION ALL ".join(parts) + "),\n"
        f"movers AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY score DESC, offer_id)::INTEGER AS rank "
        f"FROM cand) WHERE rank <= {n if n.isdigit() else 'top_n_limit'})"
    )


TOP_MOVERS_SQL = "WITH " + SUMMARY_CTES + ",\n" + _movers_cte("summary") + """
SELECT card_order, metric, ranking, rank, offer_id, label, delta, growth_pct FROM movers"""

OFFER_LABELS_SQL = "WITH " + SUMMARY_CTES + f"\nSELECT offer_id, {LABEL} AS label FROM summary"


def _feed_sql(source: str, by: str = "", n: str = "3", groups: str = "") -> str:
    """Insight feed over a summary relation; `groups` lists report keys when `by` is set."""
    pb = f"PARTITION BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    card_flags = []
    for m in ("leads", "views", "purchases", "revenue"):
        card_flags.append(f"(count(*) FILTER (WHERE {m}_delta > 0) > 0)::INTEGER")
        card_flags.append(f"(count(*) FILTER (WHERE {m}_growth_pct > 0) > 0)::INTEGER")
    stats_from = f"{groups} g LEFT JOIN {source} s USING ({by})" if by else f"{source} s"
    count_expr = "count(s.offer_id)"
    flags = " + ".join(f.replace("count(*)", "count(s.offer_id)") for f in card_flags)
    return f"""{_movers_cte(source, by, n)},
mover_rows AS (
  SELECT {sel}dense_rank() OVER ({pb} ORDER BY card_order)::INTEGER AS card_order,
    CASE metric WHEN 'views' THEN '조회 수' WHEN 'leads' THEN '상담신청 수' WHEN 'purchases' THEN '결제 수' ELSE 'CPV 매출' END AS m_label,
    ranking, count(*) OVER (PARTITION BY {sel}card_order) AS k, rank AS item_order, label, delta, growth_pct, metric
  FROM movers
),
items AS (
  SELECT {sel}card_order,
    CASE WHEN ranking = 'delta' THEN m_label || ' 상승 TOP ' || k ELSE m_label || ' 증감률 TOP ' || k END AS title,
    CASE WHEN ranking = 'delta' THEN m_label ELSE m_label || ' 증감률' END AS badge,
    item_order, label,
    CASE WHEN ranking = 'delta' THEN '+' || format('{{:,}}', delta) || CASE WHEN metric = 'revenue' THEN '원' ELSE '건' END
      ELSE printf('+%.1f%% (', growth_pct) || CASE WHEN delta <> 0 THEN '+' || format('{{:,}}', delta) ||
        CASE WHEN metric = 'revenue' THEN '원' ELSE '건' END ELSE '-' END || ')' END AS value
  FROM mover_rows
),
stats AS (
  SELECT {sel}{count_expr} AS total,
    count(s.offer_id) FILTER (WHERE views_delta > 0) AS vu,
    count(s.offer_id) FILTER (WHERE leads_delta > 0) AS lu,
    count(s.offer_id) FILTER (WHERE purchases_delta > 0) AS pu,
    {flags} AS n_cards
  FROM {stats_from} {"GROUP BY " + by if by else ""}
),
tail AS (
  SELECT {sel}1 AS card_order, '데이터 부족' AS title, 'Info' AS badge, 1 AS item_order, NULL AS label,
    '선택된 이벤트에 대한 비교 가능한 데이터가 없습니다.' AS value FROM stats WHERE total = 0
  UNION ALL
  SELECT {sel}1, '변화 없음', 'Info', 1, NULL, '두 기간 사이에서 뚜렷한 증감을 보이는 이벤트가 없습니다.'
    FROM stats WHERE total > 0 AND n_cards = 0
  UNION ALL
  SELECT {sel}greatest(n_cards, 1) + 1, '기획전 내 이벤트 성장 현황', '요약', 1, '전체 이벤트 수', format('{{:,}}', total)
    FROM stats WHERE total > 0
  UNION ALL
  SELECT {sel}greatest(n_cards, 1) + 1, '기획전 내 이벤트 성장 현황', '요약', 2, '조회수 증가 이벤트',
    format('{{:,}}', vu) || printf(' (%.1f%%)', vu / total * 100) FROM stats WHERE total > 0
  UNION ALL
  SELECT {sel}greatest(n_cards, 1) + 1, '기획전 내 이벤트 성장 현황', '요약', 3, '상담신청 증가 이벤트',
    format('{{:,}}', lu) || printf(' (%.1f%%)', lu / total * 100) FROM stats WHERE total > 0
  UNION ALL
  SELECT {sel}greatest(n_cards, 1) + 1, '기획전 내 이벤트 성장 현황', '요약', 4, '결제 증가 이벤트',
    format('{{:,}}', pu) || printf(' (%.1f%%)', pu / total * 100) FROM stats WHERE total > 0
)
SELECT {sel}card_order::INTEGER AS card_order, title, badge, item_order::INTEGER AS item_order, label, value FROM items
UNION ALL
SELECT {sel}card_order::INTEGER, title, badge, item_order::INTEGER, label, value FROM tail"""


INSIGHT_FEED_SQL = "WITH " + SUMMARY_CTES + ",\n" + _feed_sql("summary")


def _count_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = 0 THEN '-' ELSE format('{{:,}}', {c}) END"


def _rate_text(c: str, decimals: int, suffix: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '-' ELSE printf('%+.{decimals}f{suffix}', {c}) END"


def _display_cols() -> str:
    cols = ["offer_name", "provider_name", "category1", "category2", "category3", "offer_id"]
    for m in ("views", "leads", "purchases"):
        cols += [f"{_count_text(m + '_cur')} AS {m}_cur", f"{_count_text(m + '_prev')} AS {m}_prev",
                 f"{_count_text(m + '_delta')} AS {m}_delta", f"{_rate_text(m + '_growth_pct', 1, '%%')} AS {m}_growth_pct"]
    cols += [f"{_rate_text('conversion_cur', 1, '%%')} AS conversion_cur",
             f"{_rate_text('conversion_prev', 1, '%%')} AS conversion_prev",
             f"{_rate_text('conversion_delta_pp', 2, '%%p')} AS conversion_delta_pp"]
    m = "revenue"
    cols += [f"{_count_text(m + '_cur')} AS {m}_cur", f"{_count_text(m + '_prev')} AS {m}_prev",
             f"{_count_text(m + '_delta')} AS {m}_delta", f"{_rate_text(m + '_growth_pct', 1, '%%')} AS {m}_growth_pct"]
    return ", ".join(cols)


SUMMARY_DISPLAY_SQL = "WITH " + SUMMARY_CTES + f"""
SELECT {_display_cols()} FROM (SELECT *, leads_cur AS sort_leads FROM summary) ORDER BY sort_leads DESC, offer_id"""

EXPORT_SUMMARY_CSV_SQL = OFFER_PERIOD_SUMMARY_SQL

KPI_DISPLAY_SQL = "WITH kpi AS (" + KPI_SUMMARY_SQL + """)
SELECT metric,
  CASE metric WHEN 'views' THEN '조회 수' WHEN 'leads' THEN '상담신청 수' WHEN 'purchases' THEN '결제 수'
    WHEN 'revenue' THEN 'CPV 매출' ELSE '결제 전환율 (결제 수 / 조회 수)' END AS label,
  CASE WHEN metric = 'conversion' THEN CASE WHEN value_cur IS NULL THEN '-' ELSE printf('%.2f%%', value_cur) END
    ELSE CASE WHEN value_cur IS NULL THEN '-' ELSE format('{:,}', value_cur::BIGINT) END END AS value_text,
  CASE WHEN value_cur IS NULL OR value_prev IS NULL THEN '비교 데이터 없음'
    WHEN metric = 'conversion' THEN printf('%+.2f%%p', delta)
    WHEN value_prev = 0 THEN (CASE WHEN delta >= 0 THEN '+' ELSE '' END) || format('{:,}', delta::BIGINT) || ' (이전 기간 0)'
    ELSE (CASE WHEN delta >= 0 THEN '+' ELSE '' END) || format('{:,}', delta::BIGINT) || printf(' (%+.1f%%)', growth_pct) END
    AS change_text
FROM kpi"""


def _trend_sql(metric: str, value_name: str, window: str, label: str) -> str:
    lo, hi = ("cur_start", "cur_end") if window == "current" else ("prev_start", "prev_end")
    return "WITH " + PERIOD_FACTS_CTES + f""",
per_day AS (SELECT activity_date, sum({metric})::BIGINT AS {value_name} FROM windowed
  WHERE activity_date BETWEEN {lo} AND {hi} GROUP BY activity_date)
SELECT (activity_date - min(activity_date) OVER () + 1)::INTEGER AS day_index, activity_date, {value_name},
  '{label}' AS period,
  'Day ' || (activity_date - min(activity_date) OVER () + 1) || ' (' || strftime(activity_date, '%Y-%m-%d') || ')' AS label
FROM per_day"""


DAILY_LEADS_TREND_SQL = _trend_sql("leads", "leads", "current", "진행 기간")
DAILY_METRIC_TREND_SQL = _trend_sql("leads", "value", "current", "진행 기간")

CATALOG_LISTING_SQL = "WITH " + DAILY_FACTS_CTES + """
SELECT row_number() OVER (ORDER BY display_name, offer_id)::INTEGER AS rank, offer_id, display_name FROM (
  SELECT offer_id, coalesce(offer_name, offer_id) AS display_name FROM catalog
  ORDER BY display_name, offer_id LIMIT 300)
ORDER BY rank"""

OFFER_NAME_PAIRS_SQL = "WITH " + ACTIVITY_ROWS_CTE + """
SELECT DISTINCT offer_id, offer_name FROM rows ORDER BY offer_name ASC NULLS LAST, offer_id"""

FACTS_PREVIEW_SQL = "WITH " + DAILY_FACTS_CTES + """
SELECT row_number() OVER (ORDER BY activity_date, offer_id)::INTEGER AS rank, * FROM (
  SELECT * FROM facts ORDER BY activity_date, offer_id LIMIT 500)
ORDER BY rank"""

CLEAN_TEXT_COLUMNS_SQL = f"""
SELECT source_file, line_no, {key('offer_id')} AS offer_id, {attr('offer_name')} AS offer_name,
  {attr('provider_name')} AS provider_name, {attr('category1')} AS category1,
  {attr('category2')} AS category2, {attr('category3')} AS category3
FROM offer_activity"""

PARSE_DATE_COLUMNS_SQL = f"""
SELECT source_file, line_no, activity_date AS raw_date, {date('activity_date')} AS activity_date FROM offer_activity"""

COERCE_METRIC_COLUMNS_SQL = f"""
SELECT source_file, line_no, {metric('views')} AS views, {metric('leads')} AS leads,
  {metric('revenue')} AS revenue, {metric('purchases')} AS purchases FROM offer_activity"""

INVALID_DATE_QUARANTINE_SQL = f"""
SELECT source_file, line_no, {key('offer_id')} AS offer_id, activity_date AS raw_date
FROM offer_activity WHERE {date('activity_date')} IS NULL"""


def _zeroed(c: str) -> str:
    return (f"(CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({TOKENS}) AND "
            f"NOT regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 1 ELSE 0 END)")


EXPORT_QUALITY_REPORT_SQL = f"""
SELECT source_file, max(exported_at) AS exported_at, count(*)::BIGINT AS row_count,
  (count(*) - count(DISTINCT line_no))::BIGINT AS repeated_lines,
  count(*) FILTER (WHERE {date('activity_date')} IS NULL)::BIGINT AS invalid_dates,
  count(*) FILTER (WHERE {key('offer_id')} = '')::BIGINT AS blank_offer_ids,
  sum({' + '.join(_zeroed(m) for m in ('views', 'leads', 'revenue', 'purchases'))})::BIGINT AS zeroed_metric_cells,
  sum({' + '.join(f'(CASE WHEN {metric(m)} < 0 THEN 1 ELSE 0 END)' for m in ('views', 'leads', 'revenue', 'purchases'))})::BIGINT
    AS negative_metric_cells
FROM offer_activity GROUP BY source_file"""

REPEATED_DELIVERY_LINES_SQL = f"""
SELECT source_file, line_no, count(*)::BIGINT AS copies,
  count(DISTINCT (provider_id, provider_name, agency_id, agency_name, offer_id, offer_name, price_text, category0,
    category1, category2, category3, activity_date, views, leads, purchases, revenue, exported_at)) = 1 AS identical,
  min({key('offer_id')}) AS offer_id
FROM offer_activity GROUP BY source_file, line_no HAVING count(*) > 1"""

WEEKLY_OFFER_CHANGES_SQL = "WITH " + DAILY_FACTS_CTES + """,
bounds AS (SELECT date_trunc('week', max(activity_date))::DATE AS last_week FROM facts),
tagged AS (
  SELECT date_trunc('week', activity_date)::DATE AS week_start, true AS is_cur, * FROM facts
  UNION ALL
  SELECT (date_trunc('week', activity_date) + INTERVAL 7 DAY)::DATE, false, * FROM facts
),
totals AS (
  SELECT week_start, offer_id,
    coalesce(sum(views) FILTER (WHERE is_cur), 0)::BIGINT AS views_cur, coalesce(sum(views) FILTER (WHERE NOT is_cur), 0)::BIGINT AS views_prev,
    coalesce(sum(leads) FILTER (WHERE is_cur), 0)::BIGINT AS leads_cur, coalesce(sum(leads) FILTER (WHERE NOT is_cur), 0)::BIGINT AS leads_prev,
    coalesce(sum(purchases) FILTER (WHERE is_cur), 0)::BIGINT AS purchases_cur, coalesce(sum(purchases) FILTER (WHERE NOT is_cur), 0)::BIGINT AS purchases_prev,
    coalesce(sum(revenue) FILTER (WHERE is_cur), 0)::BIGINT AS revenue_cur, coalesce(sum(revenue) FILTER (WHERE NOT is_cur), 0)::BIGINT AS revenue_prev
  FROM tagged, bounds WHERE week_start <= last_week GROUP BY week_start, offer_id
)
SELECT week_start, offer_id,
""" + ",\n".join(
    f"  {m}_cur, {m}_prev, {m}_cur - {m}_prev AS {m}_delta, "
    f"CASE WHEN {m}_prev > 0 THEN ({m}_cur - {m}_prev) / {m}_prev * 100 END AS {m}_growth_pct"
    for m in ("views", "leads", "purchases", "revenue")
) + """,
  CASE WHEN views_cur > 0 THEN purchases_cur / views_cur * 100 END AS conversion_cur,
  CASE WHEN views_prev > 0 THEN purchases_prev / views_prev * 100 END AS conversion_prev,
  (CASE WHEN views_cur > 0 THEN purchases_cur / views_cur * 100 END) -
  (CASE WHEN views_prev > 0 THEN purchases_prev / views_prev * 100 END) AS conversion_delta_pp
FROM totals"""

MONTHLY_KPI_SERIES_SQL = "WITH " + DAILY_FACTS_CTES + """,
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(activity_date)), date_trunc('month', max(activity_date)),
    INTERVAL 1 MONTH))::DATE AS month_start FROM facts
),
win AS (
  SELECT month_start, month_start AS cur_start, (month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS cur_end,
    (month_start - ((month_start + INTERVAL 1 MONTH)::DATE - month_start)::INTEGER)::DATE AS prev_start,
    (month_start - INTERVAL 1 DAY)::DATE AS prev_end FROM months
),
k AS (
  SELECT w.month_start,
""" + ",\n".join(
    f"    sum(f.{m}) FILTER (WHERE f.activity_date BETWEEN cur_start AND cur_end)::DOUBLE AS {m}_cur, "
    f"sum(f.{m}) FILTER (WHERE f.activity_date BETWEEN prev_start AND prev_end)::DOUBLE AS {m}_prev"
    for m in ("views", "leads", "purchases", "revenue")
) + """
  FROM win w LEFT JOIN facts f ON f.activity_date BETWEEN w.prev_start AND w.cur_end GROUP BY w.month_start
),
u AS (
  SELECT month_start, 'views' AS metric, views_cur AS c, views_prev AS p FROM k
  UNION ALL SELECT month_start, 'leads', leads_cur, leads_prev FROM k
  UNION ALL SELECT month_start, 'purchases', purchases_cur, purchases_prev FROM k
  UNION ALL SELECT month_start, 'revenue', revenue_cur, revenue_prev FROM k
)
SELECT month_start, metric, c AS value_cur, p AS value_prev, c - p AS delta,
  CASE WHEN p <> 0 THEN (c - p) / p * 100 END AS growth_pct FROM u
UNION ALL
SELECT month_start, 'conversion', cc, cp, cc - cp, NULL::DOUBLE FROM (
  SELECT month_start, CASE WHEN views_cur <> 0 THEN purchases_cur / views_cur * 100 END AS cc,
    CASE WHEN views_prev <> 0 THEN purchases_prev / views_prev * 100 END AS cp FROM k)"""
