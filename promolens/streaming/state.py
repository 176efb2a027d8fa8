"""Mergeable state of the offer catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.config import OFFER_ID
from promolens.operators import facts as facts_ops

CATALOG_ATTRIBUTES = ("offer_name", "provider_name")


def catalog_candidates(rows: DataFrame) -> DataFrame:
    """Per offer, the earliest non-null name and provider candidates (all rows)."""
    return rows.groupBy(OFFER_ID).agg(*[facts_ops.first_candidate(a).alias(a) for a in CATALOG_ATTRIBUTES])


def merge_catalogs(*states: DataFrame) -> DataFrame:
    """Upsert by offer_id: a value is replaced only by one earlier in export order."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(OFFER_ID).agg(*[F.min(a).alias(a) for a in CATALOG_ATTRIBUTES])


def catalog_from_state(state: DataFrame) -> DataFrame:
    return state.select(OFFER_ID, *[F.col(a).getField("v").alias(a) for a in CATALOG_ATTRIBUTES])
