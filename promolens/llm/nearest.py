"""Exact top-k search over vectors by bounds from segment statistics.

A vector is cut into segments, first a few long ones, then more short ones.  The means and
deviations of two vectors' segments give a least distance between them, and so, with their
lengths known, a greatest inner product:

    <q, x>  <=  sum over segments of  length * (mean_q * mean_x + deviation_q * deviation_x)

Candidates that can't reach a query's k-th best score fall out at the first level that shows
it.  Exact scores are computed for the survivors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, materialize
from promolens.llm.vectors import LEAST, Best, Block, best_rows, products, search_cells, usable, vector_blocks

SEGMENTS = (4, 16)
_ROUNDING = 1e-5  # of the vectors' lengths: more than 32-bit arithmetic can be off
_FOUND = "query long, key long, score long"


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256,
    segments: Sequence[int] = SEGMENTS,
) -> DataFrame:
    """The `k` rows of highest inner product with each query: `query`, `rank`, `key`, `score`.

    `queries` has the columns of `rows`; a row is never found by its own key.  Components count as
    floor(scale * x), held within +-2^23.  Ties go to the smaller key.  Vectors that are null or
    hold null or infinite components or NaN take no part, nor do rows without a key.  Of queries
    with one key, the one with the least vector is asked.  A query has fewer than `k` rows only
    if there are no more.  Short vectors count as filled up with 0.  Other columns are ignored.
    """
    def stored(table: DataFrame) -> DataFrame:
        return materialize(vector_blocks(table, scale))

    def chosen(table: DataFrame) -> DataFrame:
        named = table.select(column(table, key).alias("key"), column(table, vector).alias("vector"))
        return named.where(F.col("key").isNotNull() & usable(F.col("vector")))

    asked = chosen(queries).groupBy("key").agg(F.min("vector").alias("vector"))
    found = search_cells(stored(asked), stored(chosen(rows)), lambda q, x: _search(q, x, k, segments), _FOUND)
    return best_rows(found, k, ["query"]).select("query", "rank", "key", "score")


def segment_statistics(values: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of each vector's segments, both times the root of the segment's length."""
    width = -(-values.shape[1] // segments)
    parts = np.pad(values, ((0, 0), (0, width * segments - values.shape[1]))).reshape(len(values), segments, width)
    root = np.sqrt(width)
    return np.hstack([parts.mean(2) * root, parts.std(2) * root]).astype(np.float32)


def _search(queries: Block, rows: Block, k: int, segments: Sequence[int], tile: int = 1024, step: int = 4096) -> Iterator[pa.RecordBatch]:
    width = max(queries.values.shape[1], rows.values.shape[1], 1)
    asked, given = (np.pad(b.values, ((0, 0), (0, width - b.values.shape[1]))) for b in (queries, rows))
    levels = [(segment_statistics(asked, n), segment_statistics(given, n)) for n in segments]
    lengths = [np.sqrt((v.astype(float) ** 2).sum(1)) for v in (asked, given)]
    best = Best(len(asked), k)
    for top in range(0, len(asked), tile):
        for left in range(0, len(given), step):
            q, x = np.arange(top, min(top + tile, len(asked))), np.arange(left, min(left + step, len(given)))
            for of_queries, of_rows in levels:
                slack = _ROUNDING * lengths[0][q].max() * lengths[1][x].max() + 1
                open_pairs = of_queries[q] @ of_rows[x].T >= (best.last[q] - slack).astype(np.float32)[:, None]
                q, x = q[open_pairs.any(1)], x[open_pairs.any(0)]
                if not len(q):
                    break
            if len(q):
                scores = products(asked[q], given[x])
                own = np.flatnonzero(np.isin(rows.keys[x], queries.keys[q]))
                scores[:, own] = np.where(queries.keys[q][:, None] == rows.keys[x[own]], LEAST, scores[:, own])
                best.offer_table(q, rows.keys[x], scores)
    query, place = np.nonzero(best.scores > LEAST)
    columns = [queries.keys[query], best.keys[query, place], best.scores[query, place]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "key", "score"])
