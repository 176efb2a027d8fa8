"""Daily facts stored by day, so that new data adds to the days it touches and rewrites few.

Beside the versions of a maintained table lies `days/v=<n>/activity_date=<day>`: the sums per
offer that version n added to a day.  A day in many parts is put together when it is touched
again.  Each version has two small tables of its own:

* `places`: for every day, the versions that hold a part of it;
* `offers`: for every offer, the earliest value of each attribute over all valid days.

The fact table is put together when it is read.  A version that was never committed is named
in no `places`, so what it left behind is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE, ATTRIBUTES, FACT_COLUMNS, METRICS, OFFER_ID
from promolens.operators.facts import daily_rollup, rounded
from promolens.sinks.versioned import VersionedTable

# A day in so many parts becomes one part when it is touched again.
MOST_PARTS = 10
_SUM = "decimal(38,6)"
_DAYS_SCHEMA = ", ".join([f"{OFFER_ID} string", *[f"{m} {_SUM}" for m in METRICS], "v int", f"{ACTIVITY_DATE} date"])


def _stored_days(table: VersionedTable, places: DataFrame) -> DataFrame:
    """The stored sums of the parts in `places`; Spark reads the folders of those days only."""
    versions = [r.v for r in places.select("v").distinct().collect()]
    if not versions:
        return table.spark.createDataFrame([], _DAYS_SCHEMA).drop("v")
    root = f"{table.root}/days"
    stored = table.spark.read.schema(_DAYS_SCHEMA).option("basePath", root).parquet(*[f"{root}/v={v}" for v in versions])
    # Spark leaves out folders by a joined table only where that table is filtered.
    # Broadcast: a few rows per calendar day at most.
    wanted = F.broadcast(places.where(F.col("v") >= 0))
    return stored.join(wanted, ["v", ACTIVITY_DATE], "left_semi").drop("v")


def _together(sums: DataFrame) -> DataFrame:
    """One row per offer and day from the sums of several parts."""
    return sums.groupBy(OFFER_ID, ACTIVITY_DATE).agg(*[F.sum(m).cast(_SUM).alias(m) for m in METRICS])


def add_rows(table: VersionedTable, version: int, prev: int | None, rows: DataFrame) -> None:
    """Write `version`: the facts of version `prev` and those of canonical `rows` together."""
    table.write(version, "added", daily_rollup(rows).where(F.col(ACTIVITY_DATE).isNotNull()))
    added = table.read(version, "added")
    touched = added.select(ACTIVITY_DATE).distinct()
    sums = added.select(OFFER_ID, *[F.col(m).cast(_SUM).alias(m) for m in METRICS], ACTIVITY_DATE)
    offers = added.select(OFFER_ID, *ATTRIBUTES)
    places = touched.withColumn("v", F.lit(version))
    if prev is not None:
        before = table.read(prev, "places")
        offers = offers.unionByName(table.read(prev, "offers"))
        parts = before.join(touched, ACTIVITY_DATE, "left_semi").groupBy(ACTIVITY_DATE).count()
        full = parts.where(F.col("count") >= MOST_PARTS).select(ACTIVITY_DATE)
        replaced = before.join(full, ACTIVITY_DATE, "left_semi")
        if not replaced.isEmpty():
            sums = _together(sums.unionByName(_stored_days(table, replaced)))
        places = places.unionByName(before.join(full, ACTIVITY_DATE, "left_anti"))
    # Rebalancing gathers a day's rows in few files and splits a day that is too large for one.
    by_day = sums.hint("rebalance", F.col(ACTIVITY_DATE))
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(ACTIVITY_DATE).parquet(f"{table.root}/days/v={version}")
    table.write(version, "offers", offers.groupBy(OFFER_ID).agg(*[F.min(a).alias(a) for a in ATTRIBUTES]))
    table.write(version, "places", places.coalesce(1))


def read_facts(table: VersionedTable, version: int) -> DataFrame:
    """The daily fact table as of `version`."""
    days = _together(_stored_days(table, table.read(version, "places")))
    offers = table.read(version, "offers").select(F.col(OFFER_ID).alias("_offer"), *[F.col(a).getField("v").alias(a) for a in ATTRIBUTES])
    facts = days.select(OFFER_ID, ACTIVITY_DATE, *[rounded(m).alias(m) for m in METRICS])
    return facts.join(offers, F.col(OFFER_ID).eqNullSafe(F.col("_offer")), "left").select(*FACT_COLUMNS)
