"""Parsing of activity-date cells.

A cleaned cell is a valid date when it is a real calendar date written as
yyyy-MM-dd, yyyy/M/d, yyyy.M.d, yyyyMMdd or "MMM d, yyyy" (English month
abbreviation), optionally followed by a time of day after one space or a T.
The result is the written calendar date; the time is dropped.  Anything else,
including impossible days such as 2024-02-30, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolens.functions.cleaning import clean_cell

_TIME = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?"

# Numeric layouts; exactly one month group and one day group takes part.
NUMERIC_DATE = (
    r"^(\d{4})(?:-(\d{2})-(\d{2})|/(\d{1,2})/(\d{1,2})|\.(\d{1,2})\.(\d{1,2})|(\d{2})(\d{2}))"
    + _TIME + "$"
)
_NUMERIC_REWRITE = "$1-$2$4$6$8-$3$5$7$9"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

MONTH_NAME_DATE = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{1,2}), (\d{4})" + _TIME + "$"
_MONTH_NAME_REWRITE = "$3 $1 $2"


def parse_clean_date(text: Column) -> Column:
    """Date of already-cleaned text, null when it is not a valid written date.

    The common yyyy-MM-dd shape goes straight to Spark's date cast, which
    rejects impossible days; other numeric layouts are rewritten to yyyy-M-d
    and cast the same way; only month names need a formatter.
    """
    iso_shape = (F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    numeric = F.regexp_replace(text, NUMERIC_DATE, _NUMERIC_REWRITE).try_cast("date")
    named = F.try_to_date(F.regexp_replace(text, MONTH_NAME_DATE, _MONTH_NAME_REWRITE), "yyyy MMM d")
    parsed = (
        F.when(iso_shape & text.rlike(ISO_DATE), text.try_cast("date"))
        .when(text.rlike(NUMERIC_DATE), numeric)
        .when(text.rlike(MONTH_NAME_DATE), named)
    )
    # Year zero is not a calendar year.
    return F.when(F.year(parsed) >= 1, parsed)


def parse_activity_date(c: Column | str) -> Column:
    """Clean a raw date cell (missing tokens, quotes, padding) and parse it."""
    return parse_clean_date(clean_cell(c))


def with_parsed_date(df, source: Column | str, name: str = "activity_date"):
    """`df` plus column `name`: the parsed date of raw cell `source`.

    The cell is cleaned in one projection and parsed in the next, so the
    cleaning is not repeated for each test the parser makes.
    """
    source = F.col(source) if isinstance(source, str) else source
    tmp = f"_{name}_text"
    return df.withColumn(tmp, clean_cell(source)).withColumn(name, parse_clean_date(F.col(tmp))).drop(tmp)
