"""Catalog listings, name pairs and the facts preview."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens import config
from promolens.config import ACTIVITY_DATE, FACT_COLUMNS, OFFER_ID


def catalog_listing(catalog: DataFrame, limit: int = config.CATALOG_LISTING_ROWS) -> DataFrame:
    """The first `limit` offers by display name (name, else key), then key.

    Spark plans the sort and limit as a per-partition top-k, so only `limit`
    rows per partition move.
    """
    listed = catalog.select(OFFER_ID, F.coalesce("offer_name", OFFER_ID).alias("display_name"))
    top = listed.orderBy("display_name", OFFER_ID).limit(limit)
    rank = F.row_number().over(Window.orderBy("display_name", OFFER_ID)).cast("int")
    return top.select(rank.alias("rank"), OFFER_ID, "display_name")


def offer_name_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (offer_id, offer_name) pairs over all rows, names ascending with nulls last."""
    return (
        rows.select(OFFER_ID, "offer_name").distinct()
        .orderBy(F.col("offer_name").asc_nulls_last(), F.col(OFFER_ID).asc())
    )


def facts_preview(facts: DataFrame, limit: int = config.PREVIEW_ROWS) -> DataFrame:
    """The earliest `limit` daily facts by date then offer, numbered from 1."""
    top = facts.orderBy(ACTIVITY_DATE, OFFER_ID).limit(limit)
    rank = F.row_number().over(Window.orderBy(ACTIVITY_DATE, OFFER_ID)).cast("int")
    return top.select(rank.alias("rank"), *FACT_COLUMNS)


def select_offers(rows: DataFrame, offer_ids: Iterable[str]) -> DataFrame:
    """Rows of the listed offers.  Keys must match exactly: case and leading zeros count.

    Repeated and unknown keys change nothing, '' selects the offer without a key, and an empty
    list is an error.  On canonical rows the filter runs before anything is added up.
    """
    keys = sorted(set(offer_ids))
    if not keys:
        raise ValueError("no offers are selected")
    return rows.where(F.col(OFFER_ID).isin(keys))


def offer_name_history(rows: DataFrame) -> DataFrame:
    """Every name an offer carried, with the first and last export position that has it.

    Positions are ordered by file name, then by line.  Rows without a name don't count.
    """
    place = F.col("row_order")
    spans = rows.where("offer_name is not null").groupBy(OFFER_ID, "offer_name").agg(
        F.min(place).alias("first"), F.max(place).alias("last")
    )
    return spans.select(OFFER_ID, "offer_name", *[
        part for end in ("first", "last")
        for part in (F.col(f"{end}.source").alias(f"{end}_file"), F.col(f"{end}.position").cast("int").alias(f"{end}_line"))
    ])
