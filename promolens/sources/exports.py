"""Delivered CSV export files, stored one row per physical line.

A file is its lines in line order joined by line feeds; a trailing carriage
return per line and a leading byte-order mark are ignored.  Two layouts exist:

* standard: the header is line 1 and headers match their aliases exactly;
* preamble: three leading lines (title, blank, range), the header on line 4,
  and each alias matched exactly, else ignoring case.  Only key, date, views,
  leads, name and provider are read.

A file is loadable (gives daily facts) when a header binds key, date, views and
leads.  For loading, its layout is 'standard' when line 1 binds those four, else
'preamble' when line 4 does.  Profiles, and files that can't be loaded, ask for key
and date only, again line 1 first.

Everything is planned as DataFrame operations: header resolution is a handful
of array expressions on one row per file, CSV records are rebuilt from lines
with block-wise running sums (so no file has to fit in one task), and fields
are split by a JVM regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens.config import (
    ACTIVITY_DATE, ATTRIBUTES, LOAD_REQUIRED, METRICS, OFFER_ID, PREAMBLE_ALIASES, PREAMBLE_LINES,
    STANDARD_ALIASES,
)
from promolens.functions.cleaning import BOM, clean_attribute, clean_cell, clean_header, clean_key
from promolens.functions.csvsplit import ends_in_quotes, split_csv_record
from promolens.functions.dates import parse_clean_date
from promolens.functions.numbers import parse_metric
from promolens.session import materialize, table_path
from promolens.sources.activity import row_order

CANONICAL = (OFFER_ID, ACTIVITY_DATE, *METRICS, *ATTRIBUTES)
DEFAULT_BLOCK = 1 << 16
STANDARD = "standard"
PREAMBLE = "preamble"

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "export_lines"))


def line_text(lines: DataFrame) -> Column:
    """The line without a trailing carriage return (and without a BOM on line 1)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)


def _header_cells(text: Column) -> Column:
    return F.transform(split_csv_record(text), clean_header)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: cleaned header cells of line 1 (`h1`) and line 4 (`h4`).

    Only lines 1 and 4 are read and parsed; `h4` is null for files with fewer
    than four lines.
    """
    header_line = PREAMBLE_LINES + 1
    return (
        lines.where(F.col("line_no").isin(1, header_line))
        .select("file_name", "line_no", _header_cells(line_text(lines)).alias("cells"))
        .groupBy("file_name")
        .agg(
            F.max_by("cells", F.when(F.col("line_no") == 1, F.lit(1))).alias("h1"),
            F.max_by("cells", F.when(F.col("line_no") == header_line, F.lit(1))).alias("h4"),
        )
    )


def _exact(cells: Column, alias: str) -> Column:
    return F.nullif(F.array_position(cells, F.lit(alias)), F.lit(0))


def standard_position(cells: Column, aliases) -> Column:
    """1-based position bound by the first alias present (alias order beats column order)."""
    return F.coalesce(*[_exact(cells, a) for a in aliases], F.lit(None).cast("long"))


def preamble_position(cells: Column, folded_reversed: Column, aliases) -> Column:
    """Each alias exactly, else ignoring case, before the next alias.

    Of several headers equal to the alias ignoring case, the last one counts;
    its position is that of the first header with exactly its text.
    `folded_reversed` is the lower-cased header cells in reverse order.
    """
    options = []
    for a in aliases:
        from_end = F.array_position(folded_reversed, F.lit(a.lower()))
        text = F.when(from_end > 0, F.try_element_at(cells, (F.size(cells) - from_end + 1).cast("int")))
        options.append(F.coalesce(_exact(cells, a), F.nullif(F.array_position(cells, text), F.lit(0))))
    return F.coalesce(*options, F.lit(None).cast("long"))


def resolve_layouts(headers: DataFrame, loading: bool = True) -> DataFrame:
    """Per file: layout, loadable, missing_columns, header_line and `pos_<column>` per canonical column.

    With `loading`, a header that binds all columns needed for facts comes before one that doesn't.
    `loadable` tells whether there is such a header, `profile_layout` which layout a profile takes.
    """
    folded = F.reverse(F.transform(F.col("h4"), F.lower))
    bound = headers.withColumns({
        **{f"std_{c}": standard_position(F.col("h1"), STANDARD_ALIASES[c]).cast("int") for c in CANONICAL},
        **{f"pre_{c}": preamble_position(F.col("h4"), folded, PREAMBLE_ALIASES[c]).cast("int") for c in PREAMBLE_ALIASES},
    })
    std_ok = F.col(f"std_{OFFER_ID}").isNotNull() & F.col(f"std_{ACTIVITY_DATE}").isNotNull()
    pre_ok = F.col(f"pre_{OFFER_ID}").isNotNull() & F.col(f"pre_{ACTIVITY_DATE}").isNotNull()
    std_full, pre_full = (
        F.forall(F.array(*[F.col(f"{kind}_{c}") for c in LOAD_REQUIRED]), lambda x: x.isNotNull())
        for kind in ("std", "pre")
    )
    profile_layout = F.when(std_ok, STANDARD).when(pre_ok, PREAMBLE)
    load_layout = F.when(std_full, STANDARD).when(pre_full, PREAMBLE)
    out = bound.withColumns({
        "layout": F.coalesce(load_layout, profile_layout) if loading else profile_layout,
        "loadable": load_layout.isNotNull(),
        "profile_layout": profile_layout,
    })
    is_std, is_pre = F.col("layout") == STANDARD, F.col("layout") == PREAMBLE
    out = out.withColumns({
        f"pos_{c}": F.when(is_std, F.col(f"std_{c}")).when(
            is_pre, F.col(f"pre_{c}") if c in PREAMBLE_ALIASES else F.lit(None).cast("int")
        )
        for c in CANONICAL
    })
    judged = {c: F.when(F.col("layout").isNull(), F.col(f"std_{c}")).otherwise(F.col(f"pos_{c}")) for c in LOAD_REQUIRED}
    missing = F.array_sort(F.filter(
        F.array(*[F.when(judged[c].isNull(), F.lit(c)) for c in LOAD_REQUIRED]), lambda x: x.isNotNull()
    ))
    return out.withColumns({
        "missing_columns": missing,
        "header_line": F.when(is_std, F.lit(1)).when(is_pre, F.lit(PREAMBLE_LINES + 1)),
    }).drop(*[f"std_{c}" for c in CANONICAL], *[f"pre_{c}" for c in PREAMBLE_ALIASES])


def export_layouts(lines: DataFrame, loading: bool = True) -> DataFrame:
    """The per-file layout table of `lines`, stored in the checkpoint folder.

    It has one row per file and is read by several branches of every export
    plan (record assembly and cell extraction), so it is computed once and
    read back rather than rebuilt from its header expressions in each branch.
    """
    return materialize(resolve_layouts(file_headers(lines), loading))


def _block_lines(lines: DataFrame, files: DataFrame, block_size: int, with_text: bool) -> DataFrame:
    """Data lines (after the header) of files with a layout, with block, blank flag and quoting.

    `ends_out` and `ends_in` tell whether a quoted field is open after the line when none,
    or one, was open before it.
    """
    with_layout = files.where(F.col("layout").isNotNull()).select("file_name", "header_line")
    text = line_text(lines)
    cols = [
        "file_name", "line_no",
        F.floor(F.col("line_no") / F.lit(block_size)).alias("block"),
        # Most lines hold no quote: they leave things as they are.
        F.when(text.contains('"'), ends_in_quotes(text, inside=False)).otherwise(False).alias("ends_out"),
        F.when(text.contains('"'), ends_in_quotes(text, inside=True)).otherwise(True).alias("ends_in"),
        (text == "").alias("blank"),
    ]
    if with_text:
        cols.append(text.alias("text"))
    return (
        lines.join(with_layout, "file_name", "inner")
        .where(F.col("line_no") > F.col("header_line"))
        .select(*cols)
    )


def _with_open_before(df: DataFrame, keys: tuple[str, ...], order: str) -> DataFrame:
    """Add `open_out` and `open_in`: whether a quoted field is open before a row, given whether
    none, or one, was open before the first row of `keys`.

    A row either settles the state (both ends equal), keeps it or flips it.  So the
    state before a row is what the last settling row left, flipped once for each
    flipping row since.
    """
    through = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn("flips", F.sum((F.col("ends_out") & ~F.col("ends_in")).cast("long")).over(through))
    settled = F.when(F.col("ends_out") == F.col("ends_in"), F.struct(F.col("ends_out").alias("open"), "flips"))
    out = out.withColumns({
        "settled": F.last(settled, ignorenulls=True).over(before),
        "flips": F.coalesce(F.max("flips").over(before), F.lit(0)),
    })
    flipped = (F.col("flips") - F.coalesce(F.col("settled.flips"), F.lit(0))) % 2 == 1
    start = F.col("settled.open")
    return out.withColumns({
        "open_out": F.coalesce(start, F.lit(False)) != flipped,
        "open_in": F.coalesce(start, F.lit(True)) != flipped,
    }).drop("flips", "settled")


def _in_block_counts(df: DataFrame) -> DataFrame:
    """Per line: the quoting before it, and records opened so far in the block if the block is
    entered outside (`opens_out`) or inside (`opens_in`) a quoted field."""
    through = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return _with_open_before(df, ("file_name", "block"), "line_no").withColumns({
        "opens_out": F.sum((~F.col("open_out") & ~F.col("blank")).cast("long")).over(through),
        "opens_in": F.sum((~F.col("open_in") & ~F.col("blank")).cast("long")).over(through),
    })


def records(lines: DataFrame, files: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Data records of every file with a layout: file_name, record_no, record text.

    A record starts on a line before which no quoted field is open; otherwise the
    line continues the previous record (a quoted value spanning lines).  A quote
    opens a field only at the field's start, so a stray one elsewhere is plain text.  Blank records are skipped, and record_no
    counts the file's non-blank records from 1.

    A file may be huge, so it is cut into blocks of consecutive lines and no
    step needs a whole file in one task:

    1. a pass over narrow rows (no text) computes, per block, how its quoting ends
       and how many records it opens when entered outside or inside a quoted
       field; a window over the few blocks of each file then tells how every block
       is entered and how many records open before it (a small table);
    2. the lines, joined to that table, get their exact quoting and record number
       from one window per block;
    3. lines are grouped into records (almost all records are one line).
    """
    narrow = _in_block_counts(_block_lines(lines, files, block_size, with_text=False))
    after_out = F.when(F.col("open_out"), F.col("ends_in")).otherwise(F.col("ends_out"))
    after_in = F.when(F.col("open_in"), F.col("ends_in")).otherwise(F.col("ends_out"))
    per_block = narrow.groupBy("file_name", "block").agg(
        F.max_by(after_out, "line_no").alias("ends_out"),
        F.max_by(after_in, "line_no").alias("ends_in"),
        F.max("opens_out").alias("block_opens_out"),
        F.max("opens_in").alias("block_opens_in"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entered = _with_open_before(per_block, ("file_name",), "block").withColumn(
        "opened", F.when(F.col("open_out"), F.col("block_opens_in")).otherwise(F.col("block_opens_out"))
    )
    carried = entered.select(
        "file_name", "block", F.col("open_out").alias("entered_in"),
        F.coalesce(F.sum("opened").over(earlier), F.lit(0)).alias("opens_before"),
    )
    wide = _block_lines(lines, files, block_size, with_text=True).join(carried, ["file_name", "block"], "inner")
    inside = F.col("entered_in")
    numbered = _in_block_counts(wide).select(
        "file_name", "line_no", "text",
        (~F.when(inside, F.col("open_in")).otherwise(F.col("open_out"))).alias("is_start"),
        "blank",
        (F.col("opens_before") + F.when(inside, F.col("opens_in")).otherwise(F.col("opens_out"))).alias("record_no"),
    )
    kept = numbered.where(~(F.col("is_start") & F.col("blank")))
    return (
        kept.groupBy("file_name", "record_no")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select("file_name", "record_no", F.array_join(F.col("parts.text"), "\n").alias("record"))
    )


def record_cells(recs: DataFrame, files: DataFrame) -> DataFrame:
    """Records with their layout and the raw (unquoted) cell of every canonical column.

    Columns: file_name, record_no, layout, loadable, `raw_<column>` per
    canonical column (null when the file lacks it).
    """
    file_cols = files.select("file_name", "layout", "profile_layout", "loadable", *[f"pos_{c}" for c in CANONICAL])
    cells = F.col("cells")
    return (
        recs.join(file_cols, "file_name", "inner")
        .withColumn("cells", split_csv_record("record"))
        .select(
            "file_name", F.col("record_no").cast("long").alias("record_no"), "layout", "profile_layout", "loadable",
            *[F.try_element_at(cells, F.col(f"pos_{c}")).alias(f"raw_{c}") for c in CANONICAL],
        )
    )


def conform_columns(recs: DataFrame, files: DataFrame) -> DataFrame:
    """Records of loadable files: required columns under their canonical names, all others kept.

    Columns: file_name, record_no, the columns needed for facts, and `other_columns`,
    an array of `header` and `value` in header order.  Of equal headers only the first
    counts, and cells without a header are left out.  Values are unquoted but not cleaned.
    """
    header = F.when(F.col("layout") == STANDARD, F.col("h1")).otherwise(F.col("h4"))
    bound = F.array(*[F.col(f"pos_{c}") for c in LOAD_REQUIRED])
    placed = F.transform("header", lambda h, i: F.struct(h.alias("header"), (i + 1).cast("int").alias("position")))
    others = F.filter(placed, lambda x: (
        (x["header"] != "") & (F.array_position("header", x["header"]) == x["position"]) & ~F.array_contains(bound, x["position"])
    ))
    layouts = files.where("loadable").withColumn("header", header)
    layouts = layouts.select("file_name", *[f"pos_{c}" for c in LOAD_REQUIRED], others.alias("others"))
    cells = F.col("cells")
    return (
        recs.join(layouts, "file_name", "inner")
        .withColumn("cells", split_csv_record("record"))
        .select(
            "file_name", F.col("record_no").cast("long").alias("record_no"),
            *[missing_to_null(F.try_element_at(cells, F.col(f"pos_{c}"))).alias(c) for c in LOAD_REQUIRED],
            F.transform("others", lambda x: F.struct(
                x["header"].alias("header"), missing_to_null(F.try_element_at(cells, x["position"])).alias("value")
            )).alias("other_columns"),
        )
    )


def export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw canonical cells of every data record of every file with a layout."""
    lines = read_export_lines(spark, data_dir)
    files = export_layouts(lines)
    return record_cells(records(lines, files), files)


def canonical_export_rows(cells: DataFrame) -> DataFrame:
    """Cleaned canonical rows (as for the activity table) plus `loadable`, `catalog_name` and `file_name`.

    row_order is (file_name, record_no); files of one folder tree come folder by folder.
    Only loadable files give facts; the others still name offers in the catalog.  `catalog_name`
    is the offer's name where the row was read with the layout that the catalog takes, else null.
    """
    folder_by_folder = F.translate("file_name", "/", "\x01")
    cleaned = cells.select(
        clean_key(F.col(f"raw_{OFFER_ID}")).alias(OFFER_ID),
        clean_cell(F.col(f"raw_{ACTIVITY_DATE}")).alias("_date_text"),
        *[F.col(f"raw_{m}").alias(m) for m in METRICS],
        *[clean_attribute(F.col(f"raw_{a}")).alias(a) for a in ATTRIBUTES],
        row_order(folder_by_folder, "record_no").alias("row_order"),
        "loadable",
        (F.col("layout") == F.col("profile_layout")).alias("_profiled"),
        "file_name",
    )
    return cleaned.select(
        OFFER_ID,
        parse_clean_date(F.col("_date_text")).alias(ACTIVITY_DATE),
        *[parse_metric(m).alias(m) for m in METRICS],
        *ATTRIBUTES,
        "row_order",
        "loadable",
        F.when(F.col("_profiled"), F.col("offer_name")).alias("catalog_name"),
        "file_name",
    )


def missing_to_null(c: Column) -> Column:
    """The raw cell, or null when it is empty or a missing-value token."""
    return F.when(clean_cell(c).isNotNull(), c)
