"""Reporting periods: a current window and the equally long window before it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE, METRICS, OFFER_ID

CURRENT = "current"
PREVIOUS = "previous"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """Inclusive current window [start, end]; previous is [start - n, start - 1], n = end - start + 1."""

    start: dt.date
    end: dt.date

    def __init__(self, start, end):
        start, end = _as_date(start), _as_date(end)
        if start > end:
            raise ValueError(f"period start {start} is after its end {end}")
        object.__setattr__(self, "start", start)
        object.__setattr__(self, "end", end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def prev_start(self) -> dt.date:
        return self.start - dt.timedelta(days=self.days)

    @property
    def prev_end(self) -> dt.date:
        return self.start - dt.timedelta(days=1)

    def in_current(self, date_col: Column | str = ACTIVITY_DATE) -> Column:
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        return d.between(F.lit(self.start), F.lit(self.end))

    def in_previous(self, date_col: Column | str = ACTIVITY_DATE) -> Column:
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        return d.between(F.lit(self.prev_start), F.lit(self.prev_end))

    def in_either(self, date_col: Column | str = ACTIVITY_DATE) -> Column:
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        return d.between(F.lit(self.prev_start), F.lit(self.end))


def filter_period(facts: DataFrame, start, end) -> DataFrame:
    """Facts with start <= activity_date <= end."""
    return facts.where(F.col(ACTIVITY_DATE).between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def split_periods(daily: DataFrame, period: Period) -> DataFrame:
    """Facts of both windows, tagged 'current' or 'previous'; others dropped.

    One range predicate covers both windows, so on a stored fact table the
    filter reaches the scan.
    """
    tag = F.when(F.col(ACTIVITY_DATE) >= F.lit(period.start), F.lit(CURRENT)).otherwise(F.lit(PREVIOUS))
    return daily.where(period.in_either()).select(
        OFFER_ID, ACTIVITY_DATE, tag.alias("period"), *METRICS
    )


def period_totals(split: DataFrame) -> DataFrame:
    """Per offer and window with facts: summed metrics and the number of daily facts."""
    return split.groupBy(OFFER_ID, "period").agg(
        *[F.sum(m).alias(m) for m in METRICS], F.count(F.lit(1)).alias("fact_days")
    )


def active_offers(split: DataFrame) -> DataFrame:
    """Offers with a fact in either window and in which windows they were seen."""
    return split.groupBy(OFFER_ID).agg(
        F.bool_or(F.col("period") == CURRENT).alias("in_current"),
        F.bool_or(F.col("period") == PREVIOUS).alias("in_previous"),
    )
