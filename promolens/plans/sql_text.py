"""SQL fragments (DuckDB dialect) that state the cleaning rules in plain SQL.

They are used to write independent SQL versions of the jobs, against which the
Spark plans are tested.  They restate the rules of `promolens.functions`.
"""

from __future__ import annotations

from promolens.config import MISSING_TOKENS
from promolens.functions.cleaning import WHITESPACE_CHARS

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

_TIME = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?"
NUMERIC_DATE = (
    r"^(\d{4})(?:-(\d{2})-(\d{2})|/(\d{1,2})/(\d{1,2})|\.(\d{1,2})\.(\d{1,2})|(\d{2})(\d{2}))" + _TIME + "$"
)
MONTH_DATE = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{1,2}), (\d{4})" + _TIME + "$"


def clean(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({TOKENS}) THEN NULL ELSE trim(replace({x}, '\"', ''), {WS}) END)"


def key(x: str) -> str:
    return f"coalesce({clean(x)}, '')"


def attr(x: str) -> str:
    return f"nullif({clean(x)}, '')"


def date(x: str) -> str:
    c = clean(x)
    num = f"try_strptime(regexp_replace({c}, '{NUMERIC_DATE}', '\\1-\\2\\4\\6\\8-\\3\\5\\7\\9'), '%Y-%m-%d')"
    mon = f"try_strptime(regexp_replace({c}, '{MONTH_DATE}', '\\3 \\1 \\2'), '%Y %b %d')"
    parsed = (
        f"(CASE WHEN regexp_matches({c}, '{NUMERIC_DATE}') THEN {num} "
        f"WHEN regexp_matches({c}, '{MONTH_DATE}') THEN {mon} END)::DATE"
    )
    return f"(CASE WHEN year({parsed}) >= 1 THEN {parsed} END)"


def metric(x: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({x} AS DECIMAL(28,6)) END, 0::DECIMAL(28,6))"
    )


# Cleaned canonical rows of the activity table.
ACTIVITY_ROWS_CTE = f"""
rows AS (
  SELECT source_file, line_no,
    {key('offer_id')} AS offer_id,
    {date('activity_date')} AS activity_date,
    {metric('views')} AS views, {metric('leads')} AS leads,
    {metric('revenue')} AS revenue, {metric('purchases')} AS purchases,
    {attr('offer_name')} AS offer_name, {attr('provider_name')} AS provider_name,
    {attr('category1')} AS category1, {attr('category2')} AS category2, {attr('category3')} AS category3
  FROM offer_activity
)"""


def first(col: str) -> str:
    return f"arg_min({col}, (source_file, line_no)) FILTER (WHERE {col} IS NOT NULL)"


# Daily facts with first attributes over valid-date rows.
DAILY_FACTS_CTES = ACTIVITY_ROWS_CTE + f""",
sums AS (
  SELECT offer_id, activity_date,
    round_even(sum(views), 0)::BIGINT AS views, round_even(sum(leads), 0)::BIGINT AS leads,
    round_even(sum(revenue), 0)::BIGINT AS revenue, round_even(sum(purchases), 0)::BIGINT AS purchases
  FROM rows WHERE activity_date IS NOT NULL GROUP BY ALL
),
attrs AS (
  SELECT offer_id, {first('offer_name')} AS offer_name, {first('provider_name')} AS provider_name,
    {first('category1')} AS category1, {first('category2')} AS category2, {first('category3')} AS category3
  FROM rows WHERE activity_date IS NOT NULL GROUP BY offer_id
),
facts AS (
  SELECT s.*, a.offer_name, a.provider_name, a.category1, a.category2, a.category3
  FROM sums s JOIN attrs a USING (offer_id)
),
catalog AS (
  SELECT offer_id, {first('offer_name')} AS offer_name, {first('provider_name')} AS provider_name
  FROM rows GROUP BY offer_id
)"""

# The default period: the whole valid-date span.
DEFAULT_PERIOD_CTE = """
period AS (
  SELECT lo AS cur_start, hi AS cur_end,
    lo - (hi - lo + 1)::INTEGER AS prev_start, lo - 1 AS prev_end
  FROM (SELECT min(activity_date) AS lo, max(activity_date) AS hi FROM rows WHERE activity_date IS NOT NULL)
)"""


def summary_select(by: str = "") -> str:
    """25 summary columns from a relation `t` holding m_cur / m_prev, names and attributes."""
    cols = []
    for m in ("views", "leads", "purchases"):
        cols += [f"{m}_cur", f"{m}_prev", f"{m}_cur - {m}_prev AS {m}_delta",
                 f"CASE WHEN {m}_prev > 0 THEN ({m}_cur - {m}_prev) / {m}_prev * 100 END AS {m}_growth_pct"]
    conv_cur = "CASE WHEN views_cur > 0 THEN purchases_cur / views_cur * 100 END"
    conv_prev = "CASE WHEN views_prev > 0 THEN purchases_prev / views_prev * 100 END"
    cols += [f"{conv_cur} AS conversion_cur", f"{conv_prev} AS conversion_prev",
             f"({conv_cur}) - ({conv_prev}) AS conversion_delta_pp"]
    m = "revenue"
    cols += [f"{m}_cur", f"{m}_prev", f"{m}_cur - {m}_prev AS {m}_delta",
             f"CASE WHEN {m}_prev > 0 THEN ({m}_cur - {m}_prev) / {m}_prev * 100 END AS {m}_growth_pct"]
    prefix = f"{by}, " if by else ""
    return (
        f"SELECT {prefix}coalesce(catalog_name, offer_id) AS offer_name, provider_name, category1, category2, category3, "
        f"offer_id, " + ", ".join(cols) + " FROM t"
    )


def window_totals_select(source: str, by: str = "") -> str:
    """Per offer (and `by`) window sums over `source` joined to `period` columns."""
    parts = []
    for m in ("views", "leads", "purchases", "revenue"):
        parts.append(f"coalesce(sum({m}) FILTER (WHERE activity_date BETWEEN cur_start AND cur_end), 0)::BIGINT AS {m}_cur")
        parts.append(f"coalesce(sum({m}) FILTER (WHERE activity_date BETWEEN prev_start AND prev_end), 0)::BIGINT AS {m}_prev")
    prefix = f"{by}, " if by else ""
    return (
        f"SELECT {prefix}offer_id, " + ", ".join(parts) + f" FROM {source} "
        f"WHERE activity_date BETWEEN prev_start AND cur_end GROUP BY {prefix}offer_id"
    )
