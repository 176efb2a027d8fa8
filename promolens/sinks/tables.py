"""Writing result tables as Parquet and returning what was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from promolens.config import ACTIVITY_DATE


def store(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write `df` and return the stored table, so that using it computes nothing again."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_fact_table(facts: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write daily facts as Parquet partitioned by activity_date; returns the stored table.

    Partitioning by day lets later period reports prune to the days of their
    two windows instead of scanning the whole history.  Rows are brought
    together by day first, so a day becomes few files; large days stay split.
    """
    facts.hint("rebalance", ACTIVITY_DATE).write.mode(mode).partitionBy(ACTIVITY_DATE).parquet(path)
    return facts.sparkSession.read.schema(facts.schema).parquet(path).select(*facts.columns)
