"""Deal records to weighted shards by rendezvous hashing, with a gapless place in each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from promolens.llm.frames import column, materialize, without


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that bids most for a key; shard i gets a share in proportion to weights[i].

    Every shard's bid depends on the key and on that shard alone.  A new shard therefore
    takes only the keys it wins, and no key moves between the others.  A null key is
    a key like any other; a shard of weight 0 gets nothing.
    """
    name = F.coalesce(key.cast("string"), F.lit("\0null"))
    bids = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 53 bits of the hash as a fraction strictly between 0 and 1
            draw = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            bids.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("bid"), F.lit(shard).alias("shard")))
    if not bids:
        raise ValueError("at least one shard needs a weight above 0")
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """`records` with `shard` and `slot`, the record's place in its shard from 0 without gaps.

    The input is stored once, so that places stay the same when a task is repeated;
    pass the columns to keep, not whole texts, where only the assignment is wanted.
    Rows are numbered within each shard of each stored partition, and partitions are
    lined up by their counts, so no task ever holds a whole shard.  Columns already
    called `shard` or `slot` are replaced.
    """
    records = without(records, "shard", "slot")
    own = records.columns
    placed = records.select(
        F.struct(*[column(records, c) for c in own]).alias("row"),
        rendezvous_shard(column(records, key), weights).alias("shard"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("seq"),
    )
    placed = materialize(placed)
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("seq"))
    numbered = placed.select("row", "shard", "part", rank.alias("rank")).join(offsets, ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("before") + F.col("rank") - 1).alias("slot"))
