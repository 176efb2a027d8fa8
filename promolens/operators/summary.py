"""Per-offer comparison of a period with the equally long period before it.

For each metric: current and previous window sums (0 when absent), the change
and the growth in percent over a positive baseline.  Conversion is purchases
over views in percent over positive views, and its change is in points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE, ATTRIBUTES, OFFER_ID, REPORT_METRICS
from promolens.operators.facts import daily_rollup, first_candidate, rounded
from promolens.operators.periods import Period

SUMMARY_METRIC_COLUMNS = (
    *[f"{m}_{s}" for m in ("views", "leads", "purchases") for s in ("cur", "prev", "delta", "growth_pct")],
    "conversion_cur", "conversion_prev", "conversion_delta_pp",
    *[f"revenue_{s}" for s in ("cur", "prev", "delta", "growth_pct")],
)
SUMMARY_COLUMNS = (*ATTRIBUTES, OFFER_ID, *SUMMARY_METRIC_COLUMNS)


def growth_pct(delta: Column, prev: Column) -> Column:
    """delta / prev * 100 when prev > 0, else null."""
    return F.when(prev > 0, delta / prev * 100)


def conversion(purchases: Column, views: Column) -> Column:
    """purchases / views * 100 when views > 0, else null."""
    return F.when(views > 0, purchases / views * 100)


def metric_changes(totals: DataFrame) -> DataFrame:
    """Add deltas, growth and conversion to per-offer window totals (m_cur, m_prev)."""
    cols = {}
    for m in REPORT_METRICS:
        cur, prev = F.coalesce(F.col(f"{m}_cur"), F.lit(0)), F.coalesce(F.col(f"{m}_prev"), F.lit(0))
        cols[f"{m}_cur"] = cur
        cols[f"{m}_prev"] = prev
    totals = totals.withColumns(cols)
    cols = {}
    for m in REPORT_METRICS:
        delta = F.col(f"{m}_cur") - F.col(f"{m}_prev")
        cols[f"{m}_delta"] = delta
        cols[f"{m}_growth_pct"] = growth_pct(delta, F.col(f"{m}_prev"))
    cols["conversion_cur"] = conversion(F.col("purchases_cur"), F.col("views_cur"))
    cols["conversion_prev"] = conversion(F.col("purchases_prev"), F.col("views_prev"))
    totals = totals.withColumns(cols)
    return totals.withColumn("conversion_delta_pp", F.col("conversion_cur") - F.col("conversion_prev"))


def window_sums(in_cur: Column, in_prev: Column, metric_col=rounded) -> list[Column]:
    """Aggregates m_cur and m_prev for every metric, plus `active` (a fact in either window)."""
    out = []
    for m in REPORT_METRICS:
        out.append(F.sum(F.when(in_cur, metric_col(m))).alias(f"{m}_cur"))
        out.append(F.sum(F.when(in_prev, metric_col(m))).alias(f"{m}_prev"))
    out.append(F.bool_or(in_cur | in_prev).alias("active"))
    return out


def finish_summary(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Shape window totals with names and attributes into the summary columns.

    `totals` holds offer_id, m_cur / m_prev, `catalog_name` and the first
    attributes.  offer_name falls back to the offer_id when the catalog has none.
    """
    out = metric_changes(totals).withColumn(
        "offer_name", F.coalesce(F.col("catalog_name"), F.col(OFFER_ID))
    )
    return out.select(*by, *SUMMARY_COLUMNS)


def sort_summary(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report order: current leads descending, then offer_id as text."""
    return summary.orderBy(*by, F.col("leads_cur").desc(), F.col(OFFER_ID).asc())


def offer_period_summary(
    rollup: DataFrame, period: Period, fact_filter: Column | None = None, catalog_name: str = "offer_name"
) -> DataFrame:
    """The 25-column per-offer comparison, in report order.

    One aggregation per offer over the daily rollup yields window sums of the
    rounded daily facts, the catalog name (all rows) and the first attributes
    (valid-date rows) together, so the raw input is scanned once and no join
    is needed.  Attributes come from the whole input, not the windows.
    `fact_filter` limits which rollup rows give facts and attributes; the catalog
    name still comes from every row, from its attribute `catalog_name`.
    """
    d = F.col(ACTIVITY_DATE)
    totals = compared_totals(rollup, period.in_current(d), period.in_previous(d), fact_filter, catalog_name)
    return sort_summary(finish_summary(totals))


def compared_totals(
    rollup: DataFrame, in_current: Column, in_previous: Column, fact_filter: Column | None = None,
    catalog_name: str = "offer_name", by: Sequence[str] = (),
) -> DataFrame:
    """Window totals, catalog name and first attributes of each offer with a fact in either window.

    With `by`, each group is a report of its own, and the windows may depend on its columns.
    """
    facts = F.lit(True) if fact_filter is None else fact_filter
    valid = F.col(ACTIVITY_DATE).isNotNull() & facts
    return (
        rollup.groupBy(*by, OFFER_ID)
        .agg(
            *window_sums(facts & in_current, facts & in_previous),
            F.min(catalog_name).getField("v").alias("catalog_name"),
            *[F.min(F.when(valid, F.col(a))).getField("v").alias(a) for a in ATTRIBUTES],
        )
        .where(F.col("active"))
    )


PROMOTION_COLUMNS = ("promotion_id", "title")


def promotion_summaries(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The per-offer comparison of every promotion over its own files and its own period.

    `rows` are canonical export rows with `file_name`, `loadable` and `catalog_name`; `files` has one row
    per listed file with its promotion's `promotion_id`, `title`, `start_date` and `end_date`.  The
    daily sums, names and attributes are kept apart by promotion from the first aggregation on.
    """
    promotion = ("promotion_id", "title", "start_date", "end_date")
    tagged = rows.join(files.select("file_name", "promotion_id"), "file_name")
    rollup = daily_rollup(tagged, ("promotion_id", "loadable"), (*ATTRIBUTES, "catalog_name"))
    # Runs and titles are added to the daily sums, of which there are far fewer than rows.
    rollup = rollup.join(files.select(*promotion).distinct(), "promotion_id")
    d, start, end = F.col(ACTIVITY_DATE), F.col("start_date"), F.col("end_date")
    before = F.date_sub(start, F.datediff(end, start) + 1)
    totals = compared_totals(
        rollup, d.between(start, end), (d >= before) & (d < start), F.col("loadable"), "catalog_name", PROMOTION_COLUMNS
    )
    return finish_summary(totals, PROMOTION_COLUMNS)


def stored_period_summary(facts: DataFrame, period: Period) -> DataFrame:
    """The per-offer comparison from stored daily facts with catalog names, in report order.

    Only the days of both windows are read.  An offer's names and attributes are the same on
    all its facts, so they are grouping keys and need no search.
    """
    d = F.col(ACTIVITY_DATE)
    within = facts.where(period.in_either(d))
    sums = window_sums(period.in_current(d), period.in_previous(d), metric_col=F.col)
    kept = [a for a in ATTRIBUTES if a != "offer_name"]
    totals = within.groupBy(OFFER_ID, "catalog_name", *kept).agg(*sums)
    return sort_summary(finish_summary(totals))


PROVIDER_COLUMNS = ("provider_id", "provider_name", "offers", *SUMMARY_METRIC_COLUMNS)


def provider_period_summary(rows: DataFrame, period: Period) -> DataFrame:
    """The period comparison per provider: one row for each `provider_id` with a fact in either window.

    `rows` are canonical rows with a cleaned `provider_id`.  An offer belongs to its first provider
    with all its facts; offers without one share a row.  Conversion is that of the provider's sums.
    """
    d = F.col(ACTIVITY_DATE)
    daily = rows.where(d.isNotNull()).groupBy(OFFER_ID, ACTIVITY_DATE).agg(
        *[F.sum(m).alias(m) for m in REPORT_METRICS],
        first_candidate("provider_id").alias("provider_id"), first_candidate("provider_name").alias("provider_name"),
    )
    offers = daily.groupBy(OFFER_ID).agg(
        *window_sums(period.in_current(d), period.in_previous(d)),
        F.min("provider_id").getField("v").alias("provider_id"), F.min("provider_name").alias("provider_name"),
    )
    sums = [F.sum(f"{m}_{when}").alias(f"{m}_{when}") for m in REPORT_METRICS for when in ("cur", "prev")]
    providers = offers.groupBy("provider_id").agg(
        *sums, F.min("provider_name").getField("v").alias("provider_name"), F.count_if("active").alias("offers")
    )
    return metric_changes(providers.where("offers > 0")).select(*PROVIDER_COLUMNS)
