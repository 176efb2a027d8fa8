"""Column expressions: cleaning, parsing and formatting, all built-in Spark functions."""

from promolens.functions.cleaning import clean_attribute, clean_cell, clean_key, clean_header
from promolens.functions.dates import parse_activity_date
from promolens.functions.numbers import is_plain_decimal, parse_metric
from promolens.functions.csvsplit import split_csv_record
from promolens.functions.formatting import (
    format_count_or_dash,
    format_count,
    format_signed_count,
    format_signed_fixed,
    format_fixed,
)

__all__ = [
    "clean_attribute", "clean_cell", "clean_key", "clean_header",
    "parse_activity_date", "is_plain_decimal", "parse_metric", "split_csv_record",
    "format_count_or_dash", "format_count", "format_signed_count",
    "format_signed_fixed", "format_fixed",
]
