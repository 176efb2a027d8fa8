"""The offer activity table: one row per line of a daily export file, every
cell still text.  Reading it with a declared schema keeps Spark from inferring
types, so keys keep their leading zeros and dirty cells reach the cleaners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.config import ACTIVITY_DATE, ATTRIBUTES, METRICS, OFFER_ID
from promolens.functions.cleaning import clean_attribute, clean_cell, clean_key
from promolens.functions.dates import parse_clean_date
from promolens.functions.numbers import parse_metric
from promolens.session import table_path

_TEXT_COLUMNS = (
    "provider_id", "provider_name", "agency_id", "agency_name", "offer_id",
    "offer_name", "price_text", "category0", "category1", "category2",
    "category3", "activity_date", "views", "leads", "purchases", "revenue",
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in _TEXT_COLUMNS]
)


def read_offer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw activity table with its declared, all-text schema."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(table_path(data_dir, "offer_activity"))


def row_order(source: Column | str, position: Column | str) -> Column:
    """Export order of a row: its file, then its position in the file."""
    source = F.col(source) if isinstance(source, str) else source
    position = F.col(position) if isinstance(position, str) else position
    return F.struct(source.alias("source"), position.cast("long").alias("position"))


def canonical_rows(
    raw: DataFrame, source_col: str = "source_file", position_col: str = "line_no", keep: Sequence[str] = ()
) -> DataFrame:
    """Clean raw export rows into canonical columns.

    offer_id is cleaned text ('' when missing), activity_date the parsed date
    (null when invalid; such rows are kept here), metrics exact decimals and
    attributes cleaned text or null.  row_order records export order for the
    first-value rules.  Columns named in `keep` are carried along unchanged.
    """
    cleaned = raw.select(
        clean_key(OFFER_ID).alias(OFFER_ID),
        clean_cell(ACTIVITY_DATE).alias("_date_text"),
        *METRICS,
        *[clean_attribute(a).alias(a) for a in ATTRIBUTES],
        row_order(source_col, position_col).alias("row_order"),
        *keep,
    )
    # Parsing reads the cleaned text several times, so it is cleaned once in
    # its own projection first.
    return cleaned.select(
        OFFER_ID,
        parse_clean_date(F.col("_date_text")).alias(ACTIVITY_DATE),
        *[parse_metric(m).alias(m) for m in METRICS],
        *ATTRIBUTES,
        "row_order",
        *keep,
    )


def activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical, cleaned rows of the activity table in `data_dir`."""
    return canonical_rows(read_offer_activity(spark, data_dir))
