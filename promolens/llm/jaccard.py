"""Exact Jaccard join of documents on word shingles, grouped into linked components.

The join works on set relations instead of on pairs of documents:

* Documents with equal shingle sets are one set from the start.
* Two sets that reach the threshold differ in at most k shingles.  Cut the hash
  range into more than k parts, and the sets agree entirely on all but k of them, so
  on at least one of the k + 1 fullest.  Sets that share such a part form a family,
  which holds every partner of its members.  Nearly empty parts, which unrelated
  documents would share, are left out, so families are small.
* Within a family every set is answered through an inverted index whose lists are
  ordered by set size: only the positions that the size bound leaves are kept.
  Answers are derived, not recomputed: the next set is the one most like the last,
  and only the lists of the shingles in which the two differ are read.

A family too large for one task is cut into cells, and each pair of cells is a
task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.components import component_roots
from promolens.llm.frames import column, materialize, memory_returned, packed_row, ship_package, without
from promolens.llm.words import byte_codes, hash_words, mix, row_blocks, text_buffer

_CLASS_GROWTH = 1.3
_SPARE_PARTS = 1.5
_SET = "struct<n:long,id:long>"
_SIGNED = "part long, id long"
_FAMILY = "id long, leader long, links long"


def shingle_components(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
    family_shingles: int = 1 << 20,
) -> DataFrame:
    """`docs` with `n_shingles`, `n_links`, `component_id`, `component_root`, `shingle_set` and `component_set`.

    A document's set holds the distinct runs of `words` words, A-Z folded to a-z;
    a document of fewer words is one shingle, one without words is empty and
    linked with nothing.  Documents link when the intersection of their sets is at
    least `percent` percent of the union.  `n_links` counts a document's links,
    `component_id` is the smallest `key` reachable by links.  Null keys don't count
    for the smallest; a component of null keys alone has a null id.  `component_root`
    tells components apart also where keys are null or repeated; it is null for
    documents without words.  `shingle_set` is the same for equal sets, and `component_set`
    is the one set of the component that stands for it: one that has the smallest key.
    Columns that already have the names of the added ones are replaced.

    Rows come out distributed by `shingle_set`, so grouping by it moves no text again.

    `family_shingles` bounds the shingles that one task compares.
    """
    ship_package(docs.sparkSession)
    docs = without(docs, "n_shingles", "n_links", "component_id", "component_root", "shingle_set", "component_set")
    sets = F.arrow_udf(lambda t: _summaries(t, words), _SET)
    body = column(docs, text)
    # Only small columns travel from here on; the texts are read again where they are needed.
    known = materialize(docs.select(sets(body).alias("set"), column(docs, key).alias("key")).select("set.*", "key"))
    copies = known.where("n > 0").groupBy("id").agg(F.count("*").alias("copies"), F.first("n").alias("n"))

    texts = docs.select(body.alias("text"))
    parts = texts.mapInArrow(lambda batches: _sign(batches, words, percent), _SIGNED)
    families = component_roots(_links_of(parts))
    members = families.select(F.col("node").alias("id"), F.col("root").alias("family")).unionByName(
        families.select(F.col("root").alias("id"), F.col("root").alias("family")).distinct()
    )
    members = materialize(members.join(copies, "id"))
    answers = materialize(_join_families(texts, members, words, percent, family_shingles))

    roots = component_roots(answers.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    links = answers.groupBy("id").agg(F.sum("links").alias("links"))
    sets_of = copies.join(roots, F.col("id") == F.col("node"), "left").join(links, "id", "left")
    sets_of = sets_of.select(
        "id", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    lowest = known.groupBy("id").agg(F.min("key").alias("low")).join(sets_of, "id")
    keyed = F.min(F.when(F.col("low").isNotNull(), F.struct("low", "id"))).getField("id")
    leads = F.coalesce(keyed, F.min("id")).alias("component_set")
    named = lowest.groupBy("root").agg(F.min("low").alias("component_id"), leads).join(sets_of, "root")
    found = docs.select(packed_row(docs).alias("row"), sets(body).alias("set")).select("row", "set.*")
    named = named.select(F.col("id").alias("set_id"), "n_links", "component_id", "root", "component_set")
    joined = found.join(named, (F.col("id") == F.col("set_id")) & (F.col("n") > 0), "left")
    return joined.select(
        "row.*",
        F.col("n").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("row").getField(key)).alias("component_id"),
        F.col("root").alias("component_root"),
        F.col("id").alias("shingle_set"),
        "component_set",
    )


# ---------------------------------------------------------------- shingle sets


def _shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    data, offsets = text_buffer(texts)
    codes = byte_codes(fold_case=True)
    for start, stop in row_blocks(offsets):
        part = hash_words(data[offsets[start] : offsets[stop]], offsets[start : stop + 1], codes)
        at, hashes = part.windows(words)
        bounds = np.searchsorted(at, part.first)
        for i in range(stop - start):
            if bounds[i] < bounds[i + 1]:
                ordered = np.sort(hashes[bounds[i] : bounds[i + 1]])
                yield ordered[np.append(True, ordered[1:] != ordered[:-1])]
            else:
                few = part.hashes[part.first[i] : part.first[i + 1]]
                order = np.arange(1, len(few) + 1, dtype=np.uint64)
                yield mix(few * (np.uint64(2) * order + np.uint64(1))).sum(keepdims=True) if len(few) else few


def _identity(shingles: np.ndarray) -> int:
    """One number for a whole set, whatever its order."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))]))[0].view(np.int64))


def _summaries(texts: pa.Array, words: int) -> pa.Array:
    """Size and identity of every text's set."""
    sets = [(len(s), _identity(s)) for s in _shingle_sets(texts, words)]
    found = [pa.array([n for n, _ in sets], pa.int64()), pa.array([i for _, i in sets], pa.int64())]
    return memory_returned(pa.StructArray.from_arrays(found, ["n", "id"]))


# ---------------------------------------------------------------- families


def most_different(a: int, b: int, percent: int) -> int:
    """In how many shingles sets of these sizes can differ and still reach the threshold."""
    return (a + b) * (100 - percent) // (100 + percent)


def size_classes(largest: int, percent: int) -> list[tuple[int, int, int]]:
    """Classes of set sizes: smallest and largest size, and the number of parts their sets are cut into."""
    classes, low = [], 1
    while low <= largest:
        high = max(low, int(low * _CLASS_GROWTH))
        classes.append((low, high, int((most_different(high, high, percent) + 1) * _SPARE_PARTS)))
        low = high + 1
    return classes


def _signatures(shingles: np.ndarray, classes: list[tuple[int, int, int]], percent: int) -> np.ndarray:
    """Hashes of the fullest parts of the set, for its own size class and any larger one that can hold partners."""
    n, found = len(shingles), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    for number, (low, high, parts) in enumerate(classes):
        differ = most_different(n, min(high, 100 * n // percent), percent)
        # Sets that may not differ can only link when they are equal, which needs no signature.
        if differ and n <= high and 100 * n >= percent * low:
            edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
            tags = np.arange(parts, dtype=np.uint64) + np.uint64(number << 32)
            hashes = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(tags + np.uint64(1)))
            # Both sets rank an equal part alike: by its size, then by its place.
            found.append(hashes[np.argsort(-np.diff(cuts), kind="stable")[: differ + 1]])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _sign(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Part signatures, each with one set that has it, for two megabytes of text at a time.

    Other sets read with that one are tied to it by a signature of their own, so a part
    that very many documents share is not sent once for each of them.
    """
    for batch in batches:
        _, offsets = text_buffer(batch.column(0))
        for start, stop in row_blocks(offsets, 2 << 20):
            rows = _signed(batch.column(0).slice(start, stop - start), words, percent)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["part", "id"])
    memory_returned(None)


def _signed(texts: pa.Array, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    sets = {}
    for shingles in _shingle_sets(texts, words):
        if len(shingles):
            sets.setdefault(_identity(shingles), shingles)
    classes = size_classes(max(map(len, sets.values()), default=0) * 100 // percent + 1, percent)
    parts = [_signatures(s, classes, percent) for s in sets.values()]
    ids = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(p) for p in parts])
    if not len(ids):
        return ids, ids
    values, leads, place = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
    leader = ids[leads][place]
    ties = np.unique(np.stack([ids, leader])[:, ids != leader], axis=1)
    tags = mix(mix(ties[0].view(np.uint64)) ^ ties[1].view(np.uint64))
    return np.concatenate([values, tags, tags]).view(np.int64), np.concatenate([ids[leads], ties[0], ties[1]])


def _links_of(signed: DataFrame) -> DataFrame:
    """Links from every set to the smallest one that shares a part with it.

    Each part's sets are sorted, not collected, so a part of any number of sets fits.
    """
    in_order = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    return signed.select(F.col("id").alias("a"), F.first("id").over(in_order).alias("b")).where("a <> b")


# ---------------------------------------------------------------- answers within a family


def _join_families(texts: DataFrame, members: DataFrame, words: int, percent: int, family_shingles: int) -> DataFrame:
    """For every set with partners: one of them as `leader`, and how many documents it links with."""
    cells = members.groupBy("family").agg(F.ceil(F.sum("n") / family_shingles).cast("int").alias("cells"))
    members = members.join(cells, "family").withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")).cast("int"))
    # A set meets its own cell once, and every other cell of the family once.
    others = F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda c: F.struct(F.least(c, "cell").alias("i"), F.greatest(c, "cell").alias("j")))
    members = members.select("id", "family", "copies", "cell", F.explode(others).alias("task"))
    # Few texts belong to a family.  The filter drops most others where they are read, and copies are
    # reduced to one before they travel; the join decides.
    wanted = _id_filter(members)
    found = texts.mapInArrow(lambda batches: _texts_of(batches, words, wanted), "id long, text string")
    bodies = found.groupBy("id").agg(F.first("text").alias("text"))
    # Texts travel, not their sets: they are a fraction of the size.
    tasks = members.join(bodies, "id").select("family", "task.i", "task.j", "cell", "id", "copies", "text")
    return tasks.groupBy("family", "i", "j").applyInArrow(lambda t: memory_returned(_answer(t, words, percent)), _FAMILY)


def _id_filter(members: DataFrame, bits: int = 1 << 26) -> np.ndarray:
    """A Bloom filter of the members' ids: 8 MB, whatever their number."""
    place = F.pmod("id", F.lit(bits))
    filled = members.groupBy(F.floor(place / 32).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits")
    )
    table, out = filled.toArrow(), np.zeros(bits // 32, np.uint32)
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return out


def _texts_of(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Texts whose set may be one of those in the filter, with its id."""
    for batch in batches:
        ids = _summaries(batch.column(0), words).field("id").to_numpy()
        place = ids % (32 * len(wanted))
        likely = (wanted[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1) == 1
        yield pa.RecordBatch.from_arrays([pa.array(ids[likely]), batch.column(0).filter(pa.array(likely))], ["id", "text"])
    memory_returned(None)


def _answer(family: pa.Table, words: int, percent: int) -> pa.Table:
    """All links between the sets of one task, as a leader and a number of links for each set."""
    sets = list(_shingle_sets(family.column("text"), words))
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    ids, copies, cell = (family.column(c).to_numpy()[order] for c in ("id", "copies", "cell"))
    across = family.column("i")[0].as_py() != family.column("j")[0].as_py()
    links, label = link_sets(sets, percent, copies, cell if across else None)
    found = links > 0
    return pa.table([pa.array(ids[found]), pa.array(ids[label][found]), pa.array(links[found])], names=["id", "leader", "links"])


def link_sets(sets: list[np.ndarray], percent: int, copies: np.ndarray, cell: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set, weighted by copies, and the place of one set of its component.

    `sets` come ordered by size.  With `cell`, only sets of different cells are compared.
    """
    sizes = np.array([len(s) for s in sets])
    links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
    start = 0
    while start < len(sets):
        # Sets of nearly one size share one window of positions in the index.
        stop = int(np.searchsorted(sizes, max(sizes[start] * 1.1, sizes[start]), side="right"))
        low = int(np.searchsorted(100 * sizes, percent * sizes[start], side="left"))
        high = int(np.searchsorted(percent * sizes, 100 * sizes[stop - 1], side="right"))
        for at, shared in _shared_counts(sets[low:high], start - low, stop - low):
            at += low
            near = 100 * shared >= percent * (sizes[low:high] + sizes[at] - shared)
            near[at - low] = False
            if cell is not None:
                near &= cell[low:high] != cell[at]
            near = np.flatnonzero(near) + low
            if len(near):
                links[at] = copies[near].sum()
                merged = np.unique(np.append(label[near], label[at]))
                if len(merged) > 1:
                    label[np.isin(label, merged)] = merged[0]
        start = stop
    return links, label


def _shared_counts(sets: list[np.ndarray], start: int, stop: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set from `start` to `stop`, how many shingles it shares with every set."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(token)[token] > 1
    owner, token = owner[often], token[often]
    own = np.split(token, np.searchsorted(owner, np.arange(1, n)))
    order = np.argsort(token, kind="stable")
    lists, ends = owner[order], np.cumsum(np.bincount(token)) if len(token) else np.zeros(0, np.int64)

    def read(tokens: np.ndarray) -> np.ndarray:
        if not len(tokens):
            return np.zeros(n, np.int64)
        return np.bincount(np.concatenate([lists[(ends[t - 1] if t else 0) : ends[t]] for t in tokens.tolist()]), minlength=n)

    left = np.zeros(n, bool)
    left[start:stop] = True
    shared, last, at = np.zeros(n, np.int64), np.empty(0, token.dtype), start
    while True:
        left[at] = False
        now = own[at]
        fresh = np.setdiff1d(now, last, assume_unique=True)
        stale = np.setdiff1d(last, now, assume_unique=True)
        shared = shared + read(fresh) - read(stale) if len(fresh) + len(stale) < len(now) else read(now)
        yield at, shared
        if not left.any():
            return
        last, at = now, int(np.argmax(np.where(left, shared, -1)))
