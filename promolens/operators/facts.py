"""Daily facts, first attributes, the offer catalog and date bounds.

Input to all of these is the canonical row table (see
`promolens.sources.activity.canonical_rows`): offer_id, activity_date (null
when invalid), four decimal metrics, five cleaned attributes and row_order.

Rules:
* Metrics are summed per offer and day over every row, repeated lines
  included, and only then rounded half to even into integers.
* Each attribute of an offer is the first non-null value in export order,
  chosen per column, so two attributes may come from different rows.  Daily
  facts and the summary take attributes from valid-date rows only; the catalog
  takes names from every row.

The workhorse is `daily_rollup`, a single aggregation per (offer, day) that
carries both the decimal sums and, per attribute, the earliest non-null value
tagged with its export order.  Every later step works on the much smaller
daily grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE, ATTRIBUTES, FACT_COLUMNS, METRICS, OFFER_ID


def first_candidate(value: str | Column, order: str | Column = "row_order") -> Column:
    """Aggregate: the earliest non-null `value` as struct(o: order, v: value)."""
    value = F.col(value) if isinstance(value, str) else value
    order = F.col(order) if isinstance(order, str) else order
    return F.min(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))


def rounded(c: str | Column) -> Column:
    """Half-to-even rounding of a decimal sum into a long; null beyond the range of a long."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 0).try_cast("long")


def daily_rollup(rows: DataFrame, extra_keys=(), attributes=ATTRIBUTES) -> DataFrame:
    """One row per (offer_id, activity_date), the null date included.

    Columns: offer_id, activity_date, the four decimal metric sums, one
    struct(o, v) for each of `attributes` holding its earliest non-null value, and
    `row_count`.  `extra_keys` are further grouping columns (such as a flag
    telling which rows may give facts).
    """
    # The date is returned as an aggregate of its own grouping key, so later
    # filters on it stay above the aggregation: pushed below, they would make
    # the scan parse every raw date cell a second time.
    # Values tagged with their order can only be aggregated in sorted rows.  Dealing the rows out first
    # lets small partitions be sorted instead of whole input splits; an offer's days go apart.
    dealt = rows.repartition(OFFER_ID, ACTIVITY_DATE)
    return dealt.groupBy(OFFER_ID, F.col(ACTIVITY_DATE).alias("_day"), *extra_keys).agg(
        F.max(ACTIVITY_DATE).alias(ACTIVITY_DATE),
        *[F.sum(m).alias(m) for m in METRICS],
        *[first_candidate(a).alias(a) for a in attributes],
        F.count(F.lit(1)).alias("row_count"),
    ).drop("_day")


def daily_metrics(rollup: DataFrame) -> DataFrame:
    """Valid-date daily facts without attributes: offer_id, activity_date, rounded metrics."""
    return rollup.where(F.col(ACTIVITY_DATE).isNotNull()).select(
        OFFER_ID, ACTIVITY_DATE, *[rounded(m).alias(m) for m in METRICS]
    )


def daily_facts(rollup: DataFrame) -> DataFrame:
    """The daily fact table: rounded sums per offer and day plus first attributes.

    Attributes are taken over the offer's valid-date rows with a window per
    offer on the daily grain, so no join back to the facts is needed.
    """
    per_offer = Window.partitionBy(OFFER_ID)
    valid = rollup.where(F.col(ACTIVITY_DATE).isNotNull())
    return valid.select(
        OFFER_ID,
        ACTIVITY_DATE,
        *[rounded(m).alias(m) for m in METRICS],
        *[F.min(a).over(per_offer).getField("v").alias(a) for a in ATTRIBUTES],
    ).select(*FACT_COLUMNS)


def named_daily_facts(rollup: DataFrame) -> DataFrame:
    """The daily fact table with each offer's `catalog_name` beside its first attributes.

    The catalog name also counts rows without a valid date; they give no facts.
    """
    per_offer, valid = Window.partitionBy(OFFER_ID), F.col(ACTIVITY_DATE).isNotNull()
    named = rollup.select(
        OFFER_ID,
        ACTIVITY_DATE,
        *[rounded(m).alias(m) for m in METRICS],
        *[F.min(F.when(valid, F.col(a))).over(per_offer).getField("v").alias(a) for a in ATTRIBUTES],
        F.min("offer_name").over(per_offer).getField("v").alias("catalog_name"),
    )
    return named.where(valid).select(*FACT_COLUMNS, "catalog_name")


def first_attributes(rollup: DataFrame) -> DataFrame:
    """Per offer with a valid-date row: first non-null name, provider and categories."""
    return (
        rollup.where(F.col(ACTIVITY_DATE).isNotNull())
        .groupBy(OFFER_ID)
        .agg(*[F.min(a).getField("v").alias(a) for a in ATTRIBUTES])
    )


def offer_catalog(rows: DataFrame) -> DataFrame:
    """Every offer seen, invalid dates included, with its first name and provider."""
    return rows.groupBy(OFFER_ID).agg(
        first_candidate("offer_name").getField("v").alias("offer_name"),
        first_candidate("provider_name").getField("v").alias("provider_name"),
    )


def date_bounds(rows: DataFrame) -> DataFrame:
    """Exactly one row: earliest and latest valid activity date (null when none)."""
    return rows.agg(F.min(ACTIVITY_DATE).alias("min_date"), F.max(ACTIVITY_DATE).alias("max_date"))


def offer_dimension(rollup: DataFrame) -> DataFrame:
    """Per offer: catalog name (all rows) and first attributes (valid-date rows).

    Columns: offer_id, catalog_name, offer_name, provider_name, category1-3.
    """
    valid = F.col(ACTIVITY_DATE).isNotNull()
    return rollup.groupBy(OFFER_ID).agg(
        F.min("offer_name").getField("v").alias("catalog_name"),
        *[F.min(F.when(valid, F.col(a))).getField("v").alias(a) for a in ATTRIBUTES],
    )
