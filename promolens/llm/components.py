"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: one row `(node, root)` per node but the roots.

    `links` has long columns `a` and `b`.  Each pass ties the larger neighbours
    of every node to its smallest one, then does the same for the smaller
    neighbours.  The diameter shrinks geometrically, so a few passes suffice
    at any size, and the number of links never grows.  A node with very many
    links is aggregated before the shuffle.  Every pass is stored before the next.
    """
    ties = materialize(_ordered(links))
    while not _all_stars(ties):
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tie_to_smallest(both).where("node < b").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ties = materialize(_ordered(_small_stars(_ordered(large))))
    return ties.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node `a` to the smaller node `b`."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _tie_to_smallest(both: DataFrame) -> DataFrame:
    """Each link `(node, b)` with the smallest node among `node` and all its neighbours."""
    low = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("low"))
    return both.join(low, F.col("a") == F.col("node")).select("node", "b", "low")


def _small_stars(ties: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    low = ties.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = ties.join(low, F.col("a") == F.col("node"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        low.select(F.col("node").alias("a"), F.col("low").alias("b"))
    )


def _all_stars(ties: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    roots = ties.select(F.col("b").alias("a")).distinct()
    repeated = ties.groupBy("a").count().where("count > 1").select("a")
    return ties.join(roots, "a", "left_semi").select("a").unionByName(repeated).isEmpty()
