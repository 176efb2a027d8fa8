"""SQL versions (DuckDB) of the report-request jobs, used to test the Spark plans."""

from __future__ import annotations

from promolens.plans.sql_activity import _feed_sql, _movers_cte
from promolens.plans.sql_text import DAILY_FACTS_CTES, WS, summary_select

REQUEST_CTES = DAILY_FACTS_CTES + f""",
pieces AS (
  SELECT request_id, unnest(l) AS piece, unnest(generate_series(1, len(l))) AS pos
  FROM (SELECT request_id, string_split_regex(offer_ids_text, '[,\\n]+') AS l FROM report_requests)
),
toks AS (
  SELECT request_id, trim(piece, {WS}) AS token, min(pos) AS first_pos FROM pieces
  WHERE trim(piece, {WS}) <> '' GROUP BY ALL
),
tokens AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY first_pos)::INTEGER AS position, token FROM toks
),
validated AS (
  SELECT t.request_id, t.position, t.token, c.offer_id IS NOT NULL AS is_valid
  FROM tokens t LEFT JOIN catalog c ON t.token = c.offer_id
),
counts AS (
  SELECT request_id, count(*) AS n_tokens, count(*) FILTER (WHERE is_valid) AS n_valid FROM validated GROUP BY ALL
),
checked AS (
  SELECT r.request_id, r.start_date, r.end_date,
    CASE WHEN r.start_date > r.end_date THEN 'rejected'
         WHEN coalesce(n_tokens, 0) > 0 AND n_valid = 0 THEN 'rejected' ELSE 'accepted' END AS status,
    CASE WHEN r.start_date > r.end_date THEN 'start_after_end'
         WHEN coalesce(n_tokens, 0) > 0 AND n_valid = 0 THEN 'no_valid_offer' END AS reason,
    (r.end_date - r.start_date + 1)::INTEGER AS days, coalesce(n_tokens, 0) AS n_tokens, n_valid,
    coalesce(r.top_n, 3)::INTEGER AS effective_top_n
  FROM report_requests r LEFT JOIN counts USING (request_id)
),
accepted AS (
  SELECT request_id, start_date AS cur_start, end_date AS cur_end, start_date - days AS prev_start,
    start_date - 1 AS prev_end, effective_top_n, n_tokens = 0 AS selects_all
  FROM checked WHERE status = 'accepted'
),
scoped AS (
  SELECT a.request_id, f.offer_id, f.activity_date, f.activity_date >= a.cur_start AS is_cur,
    f.views, f.leads, f.purchases, f.revenue
  FROM accepted a JOIN facts f ON f.activity_date BETWEEN a.prev_start AND a.cur_end
  WHERE a.selects_all OR EXISTS (
    SELECT 1 FROM validated v WHERE v.request_id = a.request_id AND v.is_valid AND v.token = f.offer_id)
),
totals AS (
  SELECT request_id, offer_id,
""" + ",\n".join(
    f"    coalesce(sum({m}) FILTER (WHERE is_cur), 0)::BIGINT AS {m}_cur, "
    f"coalesce(sum({m}) FILTER (WHERE NOT is_cur), 0)::BIGINT AS {m}_prev"
    for m in ("views", "leads", "purchases", "revenue")
) + """
  FROM scoped GROUP BY request_id, offer_id
),
t AS (
  SELECT totals.*, c.offer_name AS catalog_name, a.provider_name, a.category1, a.category2, a.category3
  FROM totals LEFT JOIN catalog c USING (offer_id) LEFT JOIN attrs a USING (offer_id)
),
rsummary AS (""" + summary_select("request_id") + """),
summary_n AS (SELECT s.*, a.effective_top_n FROM rsummary s JOIN accepted a USING (request_id))"""

_SUMMARY_COLS = (
    "request_id, offer_id, offer_name, provider_name, category1, category2, category3, "
    + ", ".join(f"{m}_{x}" for m in ("views", "leads", "purchases") for x in ("cur", "prev", "delta", "growth_pct"))
    + ", conversion_cur, conversion_prev, conversion_delta_pp, "
    + ", ".join(f"revenue_{x}" for x in ("cur", "prev", "delta", "growth_pct"))
)

REQUEST_OFFER_VALIDATION_SQL = "WITH " + REQUEST_CTES + "\nSELECT request_id, position, token, is_valid FROM validated"

REQUEST_SELECTED_LABELS_SQL = "WITH " + REQUEST_CTES + """
SELECT t.request_id, t.position, t.token AS offer_id,
  CASE WHEN c.offer_id IS NULL THEN '알 수 없음' ELSE coalesce(c.offer_name, c.offer_id) END AS offer_name
FROM tokens t LEFT JOIN catalog c ON t.token = c.offer_id"""

REQUEST_PERIOD_CHECK_SQL = "WITH " + REQUEST_CTES + """
SELECT request_id, status, reason,
  CASE WHEN status = 'accepted' THEN days END AS period_days,
  CASE WHEN status = 'accepted' THEN start_date - days END AS prev_start,
  CASE WHEN status = 'accepted' THEN start_date - 1 END AS prev_end,
  CASE WHEN status = 'accepted' AND n_tokens > 0 THEN n_valid::INTEGER END AS selected_offers,
  effective_top_n
FROM checked"""

REQUEST_OFFER_SUMMARIES_SQL = "WITH " + REQUEST_CTES + f"\nSELECT {_SUMMARY_COLS} FROM rsummary"

REQUEST_SUMMARY_EXPORTS_SQL = REQUEST_OFFER_SUMMARIES_SQL

REQUEST_KPIS_SQL = "WITH " + REQUEST_CTES + """,
k AS (
  SELECT a.request_id,
""" + ",\n".join(
    f"    sum(s.{m}) FILTER (WHERE s.is_cur)::DOUBLE AS {m}_cur, sum(s.{m}) FILTER (WHERE NOT s.is_cur)::DOUBLE AS {m}_prev"
    for m in ("views", "leads", "purchases", "revenue")
) + """
  FROM accepted a LEFT JOIN scoped s USING (request_id) GROUP BY a.request_id
),
u AS (
  SELECT request_id, 1 AS metric_order, 'views' AS metric, views_cur AS c, views_prev AS p FROM k
  UNION ALL SELECT request_id, 2, 'leads', leads_cur, leads_prev FROM k
  UNION ALL SELECT request_id, 3, 'purchases', purchases_cur, purchases_prev FROM k
  UNION ALL SELECT request_id, 4, 'revenue', revenue_cur, revenue_prev FROM k
)
SELECT request_id, metric_order, metric, c AS value_cur, p AS value_prev, c - p AS delta,
  CASE WHEN p <> 0 THEN (c - p) / p * 100 END AS growth_pct FROM u
UNION ALL
SELECT request_id, 5, 'conversion', cc, cp, cc - cp, NULL::DOUBLE FROM (
  SELECT request_id, CASE WHEN views_cur <> 0 THEN purchases_cur / views_cur * 100 END AS cc,
    CASE WHEN views_prev <> 0 THEN purchases_prev / views_prev * 100 END AS cp FROM k)"""

REQUEST_TOP_MOVERS_SQL = "WITH " + REQUEST_CTES + ",\n" + _movers_cte("summary_n", "request_id", "effective_top_n") + """
SELECT request_id, metric, ranking, rank, offer_id, label, delta, growth_pct FROM movers"""

REQUEST_DAILY_TRENDS_SQL = "WITH " + REQUEST_CTES + """,
per_day AS (SELECT request_id, activity_date, sum(leads)::BIGINT AS leads FROM scoped WHERE is_cur GROUP BY ALL)
SELECT request_id, (activity_date - min(activity_date) OVER (PARTITION BY request_id) + 1)::INTEGER AS day_index,
  activity_date, leads, '진행 기간' AS period,
  'Day ' || (activity_date - min(activity_date) OVER (PARTITION BY request_id) + 1) || ' (' ||
  strftime(activity_date, '%Y-%m-%d') || ')' AS label
FROM per_day"""

REQUEST_GROWTH_BREADTH_SQL = "WITH " + REQUEST_CTES + """
SELECT a.request_id, count(s.offer_id)::BIGINT AS total_offers,
""" + ",\n".join(
    f"  count(s.offer_id) FILTER (WHERE {m}_delta > 0)::BIGINT AS {m}_up, "
    f"CASE WHEN count(s.offer_id) > 0 THEN count(s.offer_id) FILTER (WHERE {m}_delta > 0) / count(s.offer_id) * 100 END AS {m}_up_pct"
    for m in ("views", "leads", "purchases")
) + """
FROM accepted a LEFT JOIN rsummary s USING (request_id) GROUP BY a.request_id"""

REQUEST_INSIGHT_FEEDS_SQL = "WITH " + REQUEST_CTES + ",\n" + _feed_sql("summary_n", "request_id", "effective_top_n", "accepted")

