"""Delivered CSV export files read straight from storage.

`csv_file_lines` turns a folder (or glob) of CSV files into the export-lines
table: file_name, line_no, line, delivered_at.  Spark's text reader splits
large files across tasks; each split knows its file and start offset, and
rows keep file order within a split.  Lines are numbered by counting the
lines of every split, carrying the counts of earlier splits of the same file
(a small table with one row per split), and numbering within each split, so
no file has to be read by a single task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _below(spark: SparkSession, path: str) -> Column:
    """Each file's path below the folder that `path` names or starts with."""
    fixed = re.split(r"[*?\[{]", path, maxsplit=1)
    folder = fixed[0] if len(fixed) == 1 else fixed[0].rpartition("/")[0]
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder or "/").toUri().getPath().rstrip("/") + "/"
    # Spark gives paths as URLs, in which only a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.instr(full, F.lit(root))
    # Of a path that doesn't show the folder, as through a mounted store, all is kept.
    return F.when(start > 0, F.substring(full, start + len(root), F.length(full))).otherwise(full)


def csv_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The export-lines table of the CSV files at `path` (a folder with all its subfolders, or a glob).

    file_name is the file's path below the folder, so files of one name in different folders stay
    apart; delivered_at is its modification time.  Lines are split on line feeds only; a
    trailing carriage return stays in the line, as in stored line tables.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        _below(spark, path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.monotonically_increasing_id().alias("row_in_split"),
        F.col("value").alias("line"),
    )
    per_split = raw.groupBy("file_path", "split_start").agg(F.count(F.lit(1)).alias("split_lines"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "file_path", "split_start", F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).alias("lines_before")
    )
    in_split = Window.partitionBy("file_path", "split_start").orderBy("row_in_split")
    numbered = raw.join(offsets, ["file_path", "split_start"], "inner").withColumn(
        "line_no", (F.col("lines_before") + F.row_number().over(in_split)).cast("int")
    )
    return numbered.select(
        "file_name",
        "line_no",
        "line",
        F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
    )
