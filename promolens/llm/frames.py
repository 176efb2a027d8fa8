"""What the operators share: columns kept apart, stored intermediate tables, code on the executors."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from pathlib import Path

import promolens
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.session import new_output_folder


def without(docs: DataFrame, *names: str) -> DataFrame:
    """`docs` without columns that an operator is about to add (names compare without case)."""
    taken = {n.lower() for n in names}
    return docs.select(*[column(docs, c) for c in docs.columns if c.lower() not in taken])


def column(docs: DataFrame, name: str) -> Column:
    """The column called `name`, dots and all."""
    return docs["`" + name.replace("`", "``") + "`"]


def packed_row(docs: DataFrame) -> Column:
    """All columns of `docs` in one struct, so that no working column can clash with them."""
    return F.struct(*[column(docs, c) for c in docs.columns])


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a table in the shared checkpoint folder and return the stored copy.

    This cuts the lineage like a checkpoint, in a fraction of the space.
    """
    path = new_output_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def memory_returned(result):
    """`result` as it is, after the memory that a task no longer uses went back to the system.

    Worker processes outlive their tasks; several stages in a row would otherwise each leave
    their largest share behind in every one.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
    return result


def one_task_each(files: DataFrame, most: int = 10_000) -> DataFrame:
    """A stored list of files dealt to about as many tasks as it has rows, `most` at the most.

    The rows are so small that Spark would otherwise read all files in one task.
    """
    return files.repartition(max(1, min(files.count(), most)), "path")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, also where it isn't installed (once per application)."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        source = Path(promolens.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="promolens-code-")) / "promolens"
        context.addPyFile(shutil.make_archive(str(archive), "zip", source.parent, source.name))
        _SHIPPED.add(context.applicationId)
