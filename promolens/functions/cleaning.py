"""Text cleaning of export cells.

A cell that is exactly one of the missing-value tokens is missing.  Otherwise
every double quote is removed and white space is stripped from both ends,
where white space means every Unicode white-space character (tab, NBSP,
ideographic space and the like) plus the separators U+001C-U+001F.  Inner
characters and case are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolens.config import MISSING_TOKENS

# Every character that counts as white space when stripping cell text.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove every double quote, then strip white space from both ends."""
    return F.btrim(F.translate(_col(c), '"', ""), F.lit(WHITESPACE_CHARS))


def clean_cell(c: Column | str, missing_tokens=MISSING_TOKENS) -> Column:
    """Cleaned text, or null for a null cell or a missing-value token."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*missing_tokens), F.lit(None).cast("string")).otherwise(strip_text(c))


def clean_key(c: Column | str, missing_tokens=MISSING_TOKENS) -> Column:
    """Offer key text; a missing or empty key is the empty string, a real group."""
    return F.coalesce(clean_cell(c, missing_tokens), F.lit(""))


def clean_attribute(c: Column | str, missing_tokens=MISSING_TOKENS) -> Column:
    """Attribute text; empty after cleaning becomes null."""
    return F.nullif(clean_cell(c, missing_tokens), F.lit(""))


def clean_header(c: Column | str) -> Column:
    """Header cell text: byte-order mark and quotes removed, outer white space stripped."""
    return strip_text(F.regexp_replace(_col(c), "^" + BOM, ""))
