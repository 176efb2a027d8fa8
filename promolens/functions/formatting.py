"""Text formatting of counts and rates for display tables.

Numbers are rounded from their exact binary value with ties to even, which is
what `format_number` does, so '+6.2%' comes from 6.25 and '-0.0%' from -0.04.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(c: Column) -> Column:
    """'1,234' with thousands separators; null stays null."""
    return F.format_number(c, 0)


def format_count_or_dash(c: Column) -> Column:
    """'1,234'; zero and null give '-'."""
    return F.when(c.isNull() | (c == 0), F.lit("-")).otherwise(F.format_number(c, 0))


def format_signed_count(c: Column) -> Column:
    """'+1,234' or '-25'; null stays null."""
    text = F.format_number(c, 0)
    return F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def format_fixed(c: Column, decimals: int, suffix: str = "") -> Column:
    """Fixed decimals without thousands separators, then the suffix; null stays null."""
    return F.concat(F.replace(F.format_number(c, decimals), F.lit(","), F.lit("")), F.lit(suffix))


def format_signed_fixed(c: Column, decimals: int, suffix: str = "") -> Column:
    """'+6.2%' style: explicit sign, fixed decimals, no separators; null stays null."""
    text = F.replace(F.format_number(c, decimals), F.lit(","), F.lit(""))
    signed = F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))
    return F.concat(signed, F.lit(suffix))
