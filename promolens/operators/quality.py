"""Row-level cleaning views and data-quality reports over raw export rows.

These expose what the cleaners do silently: which dates fail to parse, which
metric cells become zero, which lines were delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.config import ATTRIBUTES, METRICS, MISSING_TOKENS, OFFER_ID
from promolens.functions.cleaning import clean_attribute, clean_key
from promolens.functions.dates import with_parsed_date
from promolens.functions.numbers import is_plain_decimal, parse_metric


def clean_text_columns(raw: DataFrame) -> DataFrame:
    """Cleaned key and attributes of every row, repeated lines kept."""
    return raw.select(
        "source_file", "line_no", clean_key(OFFER_ID).alias(OFFER_ID), *[clean_attribute(a).alias(a) for a in ATTRIBUTES]
    )


def parse_date_columns(raw: DataFrame) -> DataFrame:
    """Raw and parsed activity date of every row (null when invalid)."""
    return with_parsed_date(raw.select("source_file", "line_no", F.col("activity_date").alias("raw_date")), "raw_date")


def coerce_metric_columns(raw: DataFrame) -> DataFrame:
    """The four metric cells of every row as exact decimals, 0 when not a plain number."""
    return raw.select("source_file", "line_no", *[parse_metric(m).alias(m) for m in METRICS])


def invalid_date_rows(raw: DataFrame) -> DataFrame:
    """Rows left out of daily facts because their date is missing or unparseable."""
    dated = with_parsed_date(raw.select("source_file", "line_no", OFFER_ID, F.col("activity_date").alias("raw_date")),
                             "raw_date", "parsed_date")
    return dated.where(F.col("parsed_date").isNull()).select(
        "source_file", "line_no", clean_key(OFFER_ID).alias(OFFER_ID), "raw_date"
    )


def _zeroed(cell: Column) -> Column:
    """A present, non-token cell that is not a plain decimal (so it becomes 0)."""
    return cell.isNotNull() & ~cell.isin(*MISSING_TOKENS) & ~is_plain_decimal(cell)


def export_quality_report(raw: DataFrame) -> DataFrame:
    """Per export file: rows, repeated lines, invalid dates, blank keys, zeroed and negative cells.

    Partial aggregation per file happens before the shuffle, so a file holding
    a large share of the rows does not land whole in one task; the distinct
    line count is planned as a two-level aggregation keyed by line.
    """
    zeroed = sum((_zeroed(F.col(m)).cast("long") for m in METRICS), F.lit(0).cast("long"))
    negative = sum(((parse_metric(m) < 0).cast("long") for m in METRICS), F.lit(0).cast("long"))
    raw = with_parsed_date(raw, "activity_date", "parsed_date")
    return raw.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_lines"),
        F.count_if(F.col("parsed_date").isNull()).alias("invalid_dates"),
        F.count_if(clean_key(OFFER_ID) == "").alias("blank_offer_ids"),
        F.sum(zeroed).cast("long").alias("zeroed_metric_cells"),
        F.sum(negative).cast("long").alias("negative_metric_cells"),
    )


def repeated_delivery_lines(raw: DataFrame) -> DataFrame:
    """Lines (source_file, line_no) present in more than one row.

    First only the narrow keys are counted; the wide rows of repeated keys are
    then picked with a semi join, whose small side the adaptive planner
    broadcasts when its measured size allows.
    """
    keys = ("source_file", "line_no")
    repeated = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    whole_row = F.struct(*[F.col(c) for c in raw.columns])
    copies = raw.join(repeated.select(*keys), list(keys), "left_semi")
    detail = copies.groupBy(*keys).agg(
        F.min(whole_row).eqNullSafe(F.max(whole_row)).alias("identical"),
        F.min(clean_key(OFFER_ID)).alias(OFFER_ID),
    )
    return repeated.join(detail, list(keys), "inner").select(*keys, "copies", "identical", OFFER_ID)
