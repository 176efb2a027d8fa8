"""Fingerprints of texts that keep every shingle hash below a fixed share of the hash range.

The number of hashes kept grows with the text, so a short text can be found inside a
long one, and the fingerprint of a collection is the union of its members' fingerprints.
Everything here is a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.frames import column, packed_row, without


def fingerprint(text: Column, words: int = 5, share: float = 0.25) -> Column:
    """Sorted distinct hashes of the text's runs of `words` words that lie in the lowest `share` of the range.

    A text of fewer words is one shingle.  Where no hash is low enough the smallest one is
    kept, so only texts without words (null ones too) have an empty fingerprint.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    return F.transform(F.array(tokens), lambda t: _kept(_shingles(t, words), share))[0]


def _shingles(tokens: Column, words: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - (words - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, words)))
    return F.when(F.size(tokens) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _kept(hashes: Column, share: float) -> Column:
    limit = -(1 << 63) + int(share * (1 << 64))
    low = F.transform(F.array(hashes), lambda h: F.struct(F.filter(h, lambda x: x < limit).alias("low"), F.array_min(h).alias("least")))[0]
    kept = F.transform(F.array(low), lambda s: F.when(F.size(s["low"]) > 0, s["low"]).otherwise(F.array_compact(F.array(s["least"]))))[0]
    return F.array_sort(F.array_distinct(kept))


def as_text(prints: Column) -> Column:
    """A fingerprint as one string of hexadecimal numbers."""
    return F.concat_ws(",", F.transform(prints, lambda h: F.lower(F.hex(h))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too, from 0 to 1.

    Two texts without words are alike (1); one without and one with words are not (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def with_next(docs: DataFrame, key: str, text: str, bucket_bytes: int = 16 << 20, words: int = 5, share: float = 0.25) -> DataFrame:
    """`docs` with `prints`, and `next_text` and `next_prints` of the row with the next larger `key`.

    After the last row comes the first.  Keys are numbers; rows without one come last, and rows
    with the same key are ordered by text.  Rows are ordered within ranges of keys, and the first
    row of each range is also placed at the end of the range before, so no task sees all.
    Columns that already have the names of the added ones are replaced.
    """
    docs = without(docs, "prints", "next_text", "next_prints")
    rows = docs.select(column(docs, key).alias("key"), column(docs, text).alias("text"), packed_row(without(docs, text)).alias("row"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = max(1, math.ceil(size / bucket_bytes))
    keys = rows.select(F.col("key").cast("double").alias("k"))
    cuts = keys.approxQuantile("k", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    splits = [-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf]
    # Rows without a key fall into a range of their own behind all others.
    keyed = rows.withColumn("k", F.coalesce(F.col("key").cast("double"), F.lit(math.nan)))
    keyed = Bucketizer(splits=splits, inputCol="k", outputCol="range", handleInvalid="keep").transform(keyed).drop("k")
    # Spark deals rows out anew for a window over a float, but not over a whole number.
    keyed = keyed.withColumn("range", F.col("range").cast("int"))

    # One row per range: its first key, and the range that comes before it (the last one for the first).
    firsts = keyed.groupBy("range").agg(F.min("key").alias("first"))
    order = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    firsts = firsts.select(F.col("range").alias("r"), "first", F.coalesce(F.lag("range").over(order), last).alias("before"))
    ahead = keyed.join(firsts, (F.col("range") == F.col("r")) & F.col("key").eqNullSafe(F.col("first")), "left")
    places = F.array_compact(F.array(F.struct(F.lit(False).alias("copy"), F.col("range").alias("range")), F.when(F.col("r").isNotNull(), F.struct(F.lit(True).alias("copy"), F.col("before").alias("range")))))
    placed = ahead.select("key", "text", "row", F.explode(places).alias("at")).select("key", "text", "row", "at.copy", "at.range")
    # Fingerprints are made after the shuffle and so needn't travel.
    made = placed.repartition("range").withColumn("prints", fingerprint(F.col("text"), words, share))
    follow = Window.partitionBy("range").orderBy("copy", F.col("key").asc_nulls_last(), "text")
    found = made.withColumns({"next_text": F.lead("text").over(follow), "next_prints": F.lead("prints").over(follow)}).where("not copy")
    own = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    return found.select(*own, "prints", "next_text", "next_prints")


def spliced(text: Column, next_text: Column) -> Column:
    """The text with its last quarter replaced by as many first characters of the next one."""
    text, next_text = F.coalesce(text, F.lit("")), F.coalesce(next_text, F.lit(""))
    quarter = F.floor(F.char_length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - quarter), F.substring(next_text, F.lit(1), quarter))
