"""Daily trend series for charts.

Days are numbered from the first date that has data in the window (day 1),
not from the window start, and dates without facts are left out, not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE


def daily_trend(
    daily: DataFrame,
    in_window: Column,
    metric: str = "leads",
    period_label: str | Column = "",
    value_name: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per date with facts in the window: the metric summed over offers, day_index and label.

    The day numbering window runs over one row per date (per `by` group), so
    it stays small whatever the number of offers.
    """
    value_name = value_name or metric
    per_day = daily.where(in_window).groupBy(*by, ACTIVITY_DATE).agg(F.sum(metric).cast("long").alias(value_name))
    first_day = F.min(ACTIVITY_DATE).over(Window.partitionBy(*by))
    day_index = (F.datediff(F.col(ACTIVITY_DATE), first_day) + 1).cast("int")
    label = period_label if isinstance(period_label, Column) else F.lit(period_label)
    out = per_day.select(*by, day_index.alias("day_index"), ACTIVITY_DATE, value_name, label.alias("period"))
    return out.withColumn(
        "label",
        F.format_string("Day %d (%s)", F.col("day_index"), F.date_format(ACTIVITY_DATE, "yyyy-MM-dd")),
    )
