"""Comparisons over many windows at once: weekly per offer, monthly KPIs, and
the approximate number of active offers per day.

Each daily fact is copied once per window it belongs to (current of its own
week or month, previous of the following ones), so all windows are computed in
one aggregation instead of one job per window.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE, OFFER_ID, REPORT_METRICS
from promolens.operators.kpis import KPI_COLUMNS, kpi_aggregates, kpi_rows
from promolens.operators.summary import metric_changes

WEEKLY_COLUMNS = (
    "week_start", OFFER_ID,
    *[f"{m}_{s}" for m in REPORT_METRICS for s in ("cur", "prev", "delta", "growth_pct")],
    "conversion_cur", "conversion_prev", "conversion_delta_pp",
)


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def weekly_offer_changes(daily: DataFrame, min_date: dt.date | None, max_date: dt.date | None) -> DataFrame:
    """Week-over-week comparison per offer for every Monday-started week in [min_date, max_date].

    Without dates there are no rows.
    """
    last_week = _monday(max_date) if max_date else None
    week = F.date_trunc("week", F.col(ACTIVITY_DATE)).cast("date")
    roles = F.array(
        F.struct(week.alias("week_start"), F.lit(True).alias("is_cur")),
        F.struct(F.date_add(week, 7).alias("week_start"), F.lit(False).alias("is_cur")),
    )
    tagged = daily.select(OFFER_ID, *REPORT_METRICS, F.inline(roles)).where(F.col("week_start") <= F.lit(last_week).cast("date"))
    sums = []
    for m in REPORT_METRICS:
        sums.append(F.sum(F.when(F.col("is_cur"), F.col(m))).alias(f"{m}_cur"))
        sums.append(F.sum(F.when(~F.col("is_cur"), F.col(m))).alias(f"{m}_prev"))
    totals = tagged.groupBy("week_start", OFFER_ID).agg(*sums)
    return metric_changes(totals).select(*WEEKLY_COLUMNS)


def monthly_kpi_series(spark: SparkSession, daily: DataFrame, min_date: dt.date | None, max_date: dt.date | None) -> DataFrame:
    """KPI rows per calendar month against the equally long stretch of days before it; none without dates.

    Facts are first summed per day (a small table), then each day is tagged as
    current of its month and previous of any of the next two months whose
    previous window reaches back to it.  Months without facts still get rows.
    """
    per_day = daily.groupBy(ACTIVITY_DATE).agg(*[F.sum(m).alias(m) for m in REPORT_METRICS])
    d = F.col(ACTIVITY_DATE)
    own = F.trunc(d, "month")
    roles = [F.struct(own.alias("month_start"), F.lit(True).alias("is_cur"))]
    for ahead in (1, 2):
        start = F.add_months(own, ahead)
        length = F.datediff(F.add_months(start, 1), start)
        roles.append(F.struct(
            F.when(d >= F.date_sub(start, length), start).alias("month_start"), F.lit(False).alias("is_cur")
        ))
    tagged = per_day.select(*REPORT_METRICS, F.inline(F.array(*roles))).where(F.col("month_start").isNotNull())
    totals = tagged.groupBy("month_start").agg(*kpi_aggregates(F.col("is_cur"), ~F.col("is_cur")))
    first_month, last_month = (F.trunc(F.lit(d).cast("date"), "month") for d in (min_date, max_date))
    months = spark.range(1).select(
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    spine = months.join(totals, "month_start", "left")
    return kpi_rows(spine, by=["month_start"]).select("month_start", *KPI_COLUMNS[1:])


def daily_offer_sketches(rows: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per day with a valid row: a sketch of its offers, about 2^lg_size bytes at most.

    Sketches are built from single rows, so no offer is grouped on its own.  Those of several
    exports or days merge into one, as `merge_offer_sketches` and `offers_in_sketches` do.
    """
    # A prefix keeps the blank key, which a sketch would skip.
    key = F.concat(F.lit("k"), F.col(OFFER_ID))
    return rows.where(F.col(ACTIVITY_DATE).isNotNull()).groupBy(ACTIVITY_DATE).agg(
        F.hll_sketch_agg(key, F.lit(lg_size)).alias("offers")
    )


def merge_offer_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per day from several tables of daily sketches."""
    return sketches.groupBy(ACTIVITY_DATE).agg(F.hll_union_agg("offers").alias("offers"))


def offers_in_sketches(sketches: DataFrame, by: Sequence[str] = (ACTIVITY_DATE,)) -> DataFrame:
    """Estimated number of distinct offers in each group of daily sketches."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("offers")).cast("double").alias("active_offers"))
