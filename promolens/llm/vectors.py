"""Blocks of whole-number vectors, and jobs that bring blocks of queries and of candidates together.

Vectors travel as blocks: one row holds the keys and components of many vectors.  A search
deals query blocks and candidate blocks to cells, so that every query meets every candidate
in exactly one cell, and no cell outgrows a task however large the tables are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.frames import ship_package

BLOCK_BYTES = 1 << 20
QUERY_BYTES = 1 << 24  # of query vectors in a cell
REGION_BYTES = 1 << 26  # of candidate vectors in a cell
LARGEST = 1 << 23  # a hundred times a score of 512 such components still fits a 64-bit integer
LEAST, MOST = -(1 << 62), (1 << 62)


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector is there, holds only finite numbers and, if given, has `size` components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite if size is None else finite & (F.size(vector) == size), F.lit(False))


@dataclass
class Block:
    """Keys, whole-number components and further numbers of some vectors; each has a row in every array."""

    keys: np.ndarray
    values: np.ndarray
    extra: list[np.ndarray]


def whole_components(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component x, held within +-LARGEST; short vectors are filled up with 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int32)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.clip(flat, -LARGEST, LARGEST)
    return out


def vector_blocks(rows: DataFrame, scale: int, extra: Sequence[str] = ()) -> DataFrame:
    """Rows of about a megabyte: `slot`, `n`, `keys`, `body` and an array for each column of `extra`.

    `rows` has `key` (long), `vector` (usable) and the columns of `extra`, arrays of longs that all
    have the same length.  Components become floor(scale * x).
    """
    ship_package(rows.sparkSession)
    schema = ", ".join(["slot long", "n long", "keys array<long>", "body binary", *[f"{name} array<long>" for name in extra]])
    kept = rows.select(F.col("key").cast("long"), "vector", *extra)
    return kept.mapInArrow(lambda batches: _to_blocks(batches, scale), schema)


def _to_blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    slot = TaskContext.get().partitionId()
    for batch in batches:
        widest = int(np.diff(batch.column(1).offsets.to_numpy()).max(initial=1))
        step = max(1, BLOCK_BYTES // (4 * max(widest, 1)))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            body = whole_components(part.column(1), scale).astype("<i4").tobytes()
            lists = [[part.column(0).to_numpy()], *[[c.flatten().to_numpy()] for c in part.columns[2:]]]
            arrays = [pa.array([slot]), pa.array([part.num_rows]), pa.array(lists[0], pa.list_(pa.int64())), pa.array([body], pa.binary())]
            arrays += [pa.array(x, pa.list_(pa.int64())) for x in lists[1:]]
            yield pa.RecordBatch.from_arrays(arrays, ["slot", "n", "keys", "body", *batch.schema.names[2:]])
            slot += 1


def read_blocks(batch: pa.RecordBatch, first: int = 2) -> Iterator[Block]:
    """The blocks of a batch whose columns from `first` on are keys, body and further arrays."""
    for i in range(batch.num_rows):
        keys = batch.column(first)[i].values.to_numpy()
        values = np.frombuffer(batch.column(first + 1)[i].as_buffer(), "<i4").reshape(len(keys), -1)
        extra = [column[i].values.to_numpy().reshape(len(keys), -1) for column in batch.columns[first + 2 :]]
        yield Block(keys, values, extra)


def joined(blocks: Sequence[Block]) -> Block:
    """One block of all vectors; the shorter ones are filled up with 0."""
    width = max(b.values.shape[1] for b in blocks)
    values = np.concatenate([np.pad(b.values, ((0, 0), (0, width - b.values.shape[1]))) for b in blocks])
    return Block(np.concatenate([b.keys for b in blocks]), values, [np.concatenate(x) for x in zip(*[b.extra for b in blocks])])


def search_cells(
    queries: DataFrame, candidates: DataFrame, search: Callable[[Block, Block], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run `search(queries, candidates)` in every cell of query blocks and candidate blocks.

    Both are stored results of `vector_blocks` with the same further columns.  A cell holds a
    bounded number of bytes; there are at least as many cells as the cluster has cores, if
    there are as many blocks.
    """
    def measured(blocks: DataFrame) -> tuple[int, int]:
        return tuple(blocks.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first())

    (_, query_bytes), (n_blocks, n_bytes) = measured(queries), measured(candidates)
    groups = 1 + query_bytes // QUERY_BYTES
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    regions = max(1, min(n_blocks, max(1 + n_bytes // REGION_BYTES, -(-2 * cores // groups))))
    columns = candidates.columns[2:]

    def dealt(blocks: DataFrame, candidate: int, copies: int, cell: Callable[[Column], Column]) -> DataFrame:
        cells = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: cell(i).cast("int"))
        return blocks.select(F.explode(cells).alias("cell"), F.lit(candidate).alias("candidate"), *columns)

    left = dealt(queries, 0, regions, lambda region: region * groups + F.col("slot") % groups)
    right = dealt(candidates, 1, groups, lambda group: F.col("slot") % regions * groups + group)
    cells = left.unionByName(right).repartitionById(regions * groups, "cell").sortWithinPartitions("cell", "candidate")
    return cells.mapInArrow(lambda batches: _search(batches, search), schema)


def _search(batches: Iterator[pa.RecordBatch], search: Callable) -> Iterator[pa.RecordBatch]:
    rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), read_blocks(b)))
    for _, cell in groupby(rows, key=lambda row: row[0]):
        sides = {side: joined([r[2] for r in part]) for side, part in groupby(cell, key=lambda row: row[1])}
        if len(sides) == 2:
            yield from search(sides[0], sides[1])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of `a` with all rows of `b`; missing components count as 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    limit = np.sqrt((a.astype(float) ** 2).sum(1).max(initial=0) * (b.astype(float) ** 2).sum(1).max(initial=0))
    kind = np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


class Best:
    """The `k` best scores of each of `n` queries: higher scores first, then smaller keys."""

    def __init__(self, n: int, k: int):
        self.scores, self.keys = np.full((n, k), LEAST), np.full((n, k), MOST)

    @property
    def last(self) -> np.ndarray:
        """The score that a candidate has to reach."""
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Take in candidates, each named by its query's place, its key and its score."""
        if not len(queries):
            return
        touched, k = np.unique(queries), self.scores.shape[1]
        queries = np.concatenate([queries, np.repeat(touched, k)])
        keys = np.concatenate([keys, self.keys[touched].ravel()])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        order = np.lexsort((keys, -scores, queries))
        queries, keys, scores = queries[order], keys[order], scores[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        kept = rank < k
        self.scores[queries[kept], rank[kept]] = scores[kept]
        self.keys[queries[kept], rank[kept]] = keys[kept]

    def offer_table(self, queries: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Take in a score of every query with every key; LEAST marks pairs that don't count."""
        k = self.scores.shape[1]
        keep = scores >= np.maximum(self.last[queries], LEAST + 1)[:, None]
        crowded = np.flatnonzero(keep.sum(1) > 4 * k)
        if len(crowded):
            keep[crowded] &= scores[crowded] >= np.partition(scores[crowded], -k, axis=1)[:, -k, None]
        row, column = np.nonzero(keep)
        self.offer(queries[row], keys[column], scores[row, column])


def best_rows(found: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """The `k` best rows of each group with their `rank`: higher `score` first, then smaller `key`."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "key")))
    return ranked.where(F.col("rank") <= k)
