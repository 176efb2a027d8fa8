"""Splitting one CSV record into its fields with Spark's regular expressions.

Fields are separated by commas.  A field that starts and ends with a double
quote, with inner quotes doubled, is quoted: the outer quotes are removed and
doubled quotes become one.  Quoted fields may hold commas and line breaks.
Anything else is taken as written.  The split stays inside the JVM, so it runs
in whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a well-formed quoted field ending at a comma or the end of the
# record, else everything up to the next comma.  A field starts at the record
# start or right after a comma.
FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

# A line that ends inside a quoted field.  Quotes count only where a field starts; complete fields
# are skipped from the start of the line (OUTSIDE), or after the field that was open before (INSIDE).
_OPEN = r'"[^"]*+(?:""[^"]*+)*+\z'
_SKIPPED = r'(?:(?:"[^"]*+(?:""[^"]*+)*+"(?=,)|(?!' + _OPEN + r')[^,]*+),)*+'
OPEN_FROM_OUTSIDE = "^" + _SKIPPED + _OPEN
OPEN_FROM_INSIDE = r'^[^"]*+(?:""[^"]*+)*+(?:\z|"[^,]*+,' + _SKIPPED + _OPEN + ")"


def _unquote(x: Column) -> Column:
    inner = F.substring(x, F.lit(2), F.length(x) - 2)
    quoted = (
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        & (F.instr(F.replace(inner, F.lit('""'), F.lit("")), '"') == 0)
    )
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def ends_in_quotes(line: Column, inside: bool) -> Column:
    """Whether a quoted field is open at the end of `line`, given whether one was open before it."""
    return line.rlike(OPEN_FROM_INSIDE if inside else OPEN_FROM_OUTSIDE)


def split_csv_record(record: Column | str) -> Column:
    """array<string> of the record's fields with CSV quoting undone."""
    record = F.col(record) if isinstance(record, str) else record
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD), 1), _unquote)
