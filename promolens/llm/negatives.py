"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are clustered by direction.  For each cluster the candidates are sorted once by an upper
bound on their score with any member: their length times the cosine of their angle to the
cluster's centre less the cluster's own angle.  Every member walks that shared list from the top
and stops where the bound certifies that nothing further down can change its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, materialize
from promolens.llm.vectors import LEAST, Best, Block, best_rows, products, search_cells, usable, vector_blocks

_STEP = 2048  # list entries that a cluster's members look at together
_ROUNDING = 1e-9  # relative error of the bounds, and more


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """Up to `negatives` rows for each anchor and positive: `anchor`, `positive`, `rank`, `negative`, `positive_score`, `negative_score`.

    Scores are inner products of components taken as floor(scale * x), held within +-2^23.  An anchor's
    positives are the `positives` other rows of its label with the highest scores.  A negative has
    another label and a score from `low` to `high` percent of the positive's.  Higher scores come
    first, ties by smaller key.

    `anchors` has the columns of `rows`.  Labels are whole numbers.  Rows without a key or label, and
    vectors that are null or hold null or infinite components or NaN, take no part.  Of anchors with
    one key, the one with the least vector counts, and rows with an anchor's key are never its
    positives or negatives.  Other repeated rows count each time.  Other columns are ignored.
    """
    def chosen(table: DataFrame) -> DataFrame:
        named = table.select(column(table, key).alias("key"), column(table, vector).alias("vector"), column(table, label).cast("long").alias("label"))
        return named.where(F.col("key").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))

    asked = chosen(anchors).groupBy("key").agg(F.min(F.struct("vector", "label")).alias("row")).select("key", "row.*")
    labels = F.array("label").alias("labels")
    # Candidates have no positives: an array of the same form keeps one layout for both.
    given = materialize(vector_blocks(chosen(rows).select("key", "vector", labels), scale, ["labels"]))
    alone = materialize(vector_blocks(asked.select("key", "vector", labels), scale, ["labels"]))
    found = search_cells(alone, given, lambda a, x: _positives(a, x, positives), "anchor long, key long, score long")
    first = materialize(best_rows(found, positives, ["anchor"]).select("anchor", "rank", "key", "score"))

    # At most `positives` rows for each anchor; places without a positive hold the least score.
    named = [F.max(F.when(F.col("rank") == i + 1, F.col(c))) for c in ("key", "score") for i in range(positives)]
    slots = F.array(*[F.coalesce(c, F.lit(LEAST)) for c in named]).alias("slots")
    known = asked.join(first.groupBy(F.col("anchor").alias("key")).agg(slots), "key")
    ready = materialize(vector_blocks(known.select("key", "vector", F.concat(labels, "slots").alias("labels")), scale, ["labels"]))
    found = search_cells(
        ready, given, lambda a, x: _negatives(a, x, negatives, low, high),
        "anchor long, slot int, positive long, positive_score long, key long, score long",
    )
    return best_rows(found, negatives, ["anchor", "slot"]).select(
        "anchor", "positive", "rank", F.col("key").alias("negative"), "positive_score", F.col("score").alias("negative_score")
    )


def _directions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (0 for a vector of zeros) and lengths."""
    values = values.astype(float)
    lengths = np.sqrt((values**2).sum(1))
    return values / np.maximum(lengths, 1)[:, None], lengths


def direction_clusters(units: np.ndarray, rounds: int = 2) -> Iterator[np.ndarray]:
    """Places of the members of each cluster: about as many clusters as a cluster has members."""
    centres = units[:: max(1, int(np.sqrt(len(units))))]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        used = np.unique(nearest)
        centres = np.stack([_directions(1e6 * units[nearest == i].mean(0, keepdims=True))[0][0] for i in used])
    nearest = (units @ centres.T).argmax(1)
    return (np.flatnonzero(nearest == i) for i in np.unique(nearest))


def shared_list(members: np.ndarray, units: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates in falling order of their greatest score with any member of length 1, and that bound."""
    centre = _directions(1e6 * members.mean(0, keepdims=True))[0][0]
    spread = np.arccos(np.clip(members @ centre, -1, 1))
    # A member of length 0 scores 0 with everything.
    spread = spread[(members != 0).any(1)].max(initial=0) + 1e-7
    bound = lengths * np.cos(np.maximum(np.arccos(np.clip(units @ centre, -1, 1)) - spread, 0))
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def _walk(anchors: Block, rows: Block, needed, look) -> None:
    """Let every anchor walk its cluster's list.

    `needed(places)` is the least score that can still change the answers of the anchors at
    `places`; `look(places, entries, scores)` takes in scores, with LEAST for an anchor's own row.
    """
    units, lengths = _directions(anchors.values)
    row_units, row_lengths = _directions(rows.values)
    width = max(units.shape[1], row_units.shape[1])
    units, row_units = (np.pad(u, ((0, 0), (0, width - u.shape[1]))) for u in (units, row_units))
    for members in direction_clusters(units):
        order, bound = shared_list(units[members], row_units, row_lengths)
        for start in range(0, len(order), _STEP):
            greatest = lengths[members] * bound[start]
            members = members[greatest + np.abs(greatest) * _ROUNDING + 1 >= needed(members)]
            if not len(members):
                break
            entries = order[start : start + _STEP]
            scores = products(anchors.values[members], rows.values[entries])
            scores[anchors.keys[members][:, None] == rows.keys[entries]] = LEAST
            look(members, entries, scores)


def _positives(anchors: Block, rows: Block, k: int) -> Iterator[pa.RecordBatch]:
    best, own, labels = Best(len(anchors.keys), k), anchors.extra[0][:, 0], rows.extra[0][:, 0]

    def look(members: np.ndarray, entries: np.ndarray, scores: np.ndarray) -> None:
        scores[own[members][:, None] != labels[entries]] = LEAST
        best.offer_table(members, rows.keys[entries], scores)

    _walk(anchors, rows, lambda members: best.last[members], look)
    anchor, place = np.nonzero(best.scores > LEAST)
    columns = [anchors.keys[anchor], best.keys[anchor, place], best.scores[anchor, place]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "key", "score"])


def _negatives(anchors: Block, rows: Block, k: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    own, labels = anchors.extra[0][:, 0], rows.extra[0][:, 0]
    names, scores_of = np.split(anchors.extra[0][:, 1:], 2, axis=1)
    n, slots = names.shape
    there = scores_of > LEAST
    known = np.where(there, scores_of, 0)
    least, most = -(-known * low // 100), known * high // 100
    # Below 0, low percent of a score is more than high percent of it: no score lies between.
    least[~there | (least > most)] = -LEAST
    best = Best(n * slots, k)

    def needed(members: np.ndarray) -> np.ndarray:
        return np.maximum(least, best.last.reshape(n, slots))[members].min(1)

    def look(members: np.ndarray, entries: np.ndarray, scores: np.ndarray) -> None:
        scores[own[members][:, None] == labels[entries]] = LEAST
        for slot in range(slots):
            inside = (scores >= least[members, slot, None]) & (scores <= most[members, slot, None])
            best.offer_table(members * slots + slot, rows.keys[entries], np.where(inside, scores, LEAST))

    _walk(anchors, rows, needed, look)
    place, rank = np.nonzero(best.scores > LEAST)
    anchor, slot = np.divmod(place, slots)
    columns = [anchors.keys[anchor], slot.astype(np.int32), names[anchor, slot], scores_of[anchor, slot], best.keys[place, rank], best.scores[place, rank]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "slot", "positive", "positive_score", "key", "score"])
