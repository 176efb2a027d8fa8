"""Text tables for reports: the formatted summary and the KPI tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens import config
from promolens.config import ATTRIBUTES, OFFER_ID, REPORT_METRICS
from promolens.functions.formatting import (
    format_count,
    format_count_or_dash,
    format_fixed,
    format_signed_count,
    format_signed_fixed,
)
from promolens.operators.summary import SUMMARY_COLUMNS


def summary_display(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All 25 summary columns as text.

    Counts and changes: '1,234', with 0 and null as '-'.  Growth and
    conversion: '+6.2%'.  Conversion change: '-0.17%p'.  Null rates: '-'.
    """
    cols = [F.col(c) for c in (*ATTRIBUTES, OFFER_ID)]
    for name in SUMMARY_COLUMNS[len(ATTRIBUTES) + 1:]:
        c = F.col(name)
        if name == "conversion_delta_pp":
            text = format_signed_fixed(c, 2, "%p")
        elif name.endswith("_growth_pct") or name.startswith("conversion_"):
            text = format_signed_fixed(c, 1, "%")
        else:
            text = format_count_or_dash(c)
        cols.append(F.coalesce(text, F.lit("-")).alias(name))
    return summary.select(*by, *cols)


def kpi_display(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tile text per KPI row: label, current value and change against the previous period."""
    metric = F.col("metric")
    cur, prev, delta, growth = F.col("value_cur"), F.col("value_prev"), F.col("delta"), F.col("growth_pct")
    label = F.coalesce(
        *[F.when(metric == m, F.lit(config.METRIC_LABELS[m])) for m in REPORT_METRICS],
        F.when(metric == "conversion", F.lit(config.CONVERSION_LABEL)),
    )
    both = cur.isNotNull() & prev.isNotNull()
    count_value = F.coalesce(format_count(cur), F.lit("-"))
    count_change = F.when(
        both,
        F.when(prev == 0, F.concat(format_signed_count(delta), F.lit(f" ({config.ZERO_BASELINE_TEXT})")))
        .otherwise(F.concat(format_signed_count(delta), F.lit(" ("), format_signed_fixed(growth, 1, "%"), F.lit(")"))),
    ).otherwise(F.lit(config.NO_COMPARISON_TEXT))
    rate_value = F.coalesce(format_fixed(cur, 2, "%"), F.lit("-"))
    rate_change = F.when(both, format_signed_fixed(delta, 2, "%p")).otherwise(F.lit(config.NO_COMPARISON_TEXT))
    is_rate = metric == "conversion"
    return kpis.select(
        *by,
        metric,
        label.alias("label"),
        F.when(is_rate, rate_value).otherwise(count_value).alias("value_text"),
        F.when(is_rate, rate_change).otherwise(count_change).alias("change_text"),
    )
