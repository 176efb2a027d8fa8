"""Headline totals: each metric and overall conversion, current against previous.

A window with no fact rows has null totals, not 0.  Growth needs a non-null,
non-zero previous value (negative baselines allowed).  Conversion is total
purchases over total views in percent, null for an empty window or zero views;
its change is in points and it has no growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE, REPORT_METRICS
from promolens.operators.periods import Period

KPI_COLUMNS = ("metric_order", "metric", "value_cur", "value_prev", "delta", "growth_pct")


def kpi_aggregates(in_cur: Column, in_prev: Column) -> list[Column]:
    """Window totals of every metric; null when the window holds no fact row."""
    out = []
    for m in REPORT_METRICS:
        out.append(F.sum(F.when(in_cur, F.col(m))).alias(f"{m}_cur"))
        out.append(F.sum(F.when(in_prev, F.col(m))).alias(f"{m}_prev"))
    return out


def kpi_rows(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot window totals into the five KPI rows (per `by` group)."""

    def ratio(cur_or_prev: str) -> Column:
        views = F.col(f"views_{cur_or_prev}")
        purchases = F.col(f"purchases_{cur_or_prev}")
        return F.when(views != 0, purchases / views * 100)

    items = []
    for order, m in enumerate(REPORT_METRICS, start=1):
        cur = F.col(f"{m}_cur").cast("double")
        prev = F.col(f"{m}_prev").cast("double")
        delta = cur - prev
        items.append(F.struct(
            F.lit(order).alias("metric_order"), F.lit(m).alias("metric"),
            cur.alias("value_cur"), prev.alias("value_prev"), delta.alias("delta"),
            F.when(prev != 0, delta / prev * 100).alias("growth_pct"),
        ))
    conv_cur, conv_prev = ratio("cur"), ratio("prev")
    items.append(F.struct(
        F.lit(len(REPORT_METRICS) + 1).alias("metric_order"), F.lit("conversion").alias("metric"),
        conv_cur.alias("value_cur"), conv_prev.alias("value_prev"),
        (conv_cur - conv_prev).alias("delta"), F.lit(None).cast("double").alias("growth_pct"),
    ))
    return totals.select(*by, F.inline(F.array(*items))).select(*by, *KPI_COLUMNS)


def kpi_summary(daily: DataFrame, period: Period) -> DataFrame:
    """Five KPI rows for one period over daily facts (rounded metrics)."""
    d = F.col(ACTIVITY_DATE)
    totals = daily.where(period.in_either(d)).agg(*kpi_aggregates(period.in_current(d), period.in_previous(d)))
    return kpi_rows(totals)
