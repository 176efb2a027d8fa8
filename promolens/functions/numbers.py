"""Parsing of metric cells as exact decimals.

A raw cell is its value when it is a plain decimal number: an optional sign,
digits and an optional fraction.  Everything else (blank, missing tokens,
thousands separators, words, a lone dash) counts as zero.  Negative values
and fractions are kept; rounding happens only after daily sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_TYPE = "decimal(28,6)"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(PLAIN_DECIMAL)


def parse_metric(c: Column | str) -> Column:
    """Exact decimal(28,6) value of a raw metric cell, 0 when it is not a plain decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.when(is_plain_decimal(c), c.try_cast(METRIC_TYPE)),
        F.lit(0).cast(METRIC_TYPE),
    )
