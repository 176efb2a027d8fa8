"""Pack tokenized documents into training sequences of several context sizes.

A document fills as many windows of the longest context as it can.  What is left goes
to the shortest tier it fits in.  Tiers are packed from the longest down: a piece opens
a window, pieces of shorter tiers fill its gap, and when none fits, one is cut to close
it.  So every window is exactly full, except the last of each partition.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, memory_returned, ship_package, without
from promolens.llm.vocabulary import encoder, read_tokenizer
from promolens.llm.words import row_blocks, text_buffer

_ADDED = {
    "start": "long", "length": "long", "ids": "binary", "doc_tokens": "long",
    "sequence_id": "long", "offset": "long", "tier": "int", "step": "long",
}


@dataclass
class Piece:
    """Consecutive ids of one document."""

    doc: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    tiers: Sequence[int] = (2048, 1024, 512, 256),
    step_tokens: int = 16384,
) -> DataFrame:
    """One row per piece: the key, `start`, `length`, `ids`, `doc_tokens`, `sequence_id`, `offset`, `tier`, `step`.

    `tokenizer` is the path of a tokenizers file.  Each document's ids end with `end_id`,
    also those of an empty or null text.  `ids` holds little-endian unsigned 32-bit
    numbers.  `start` is the piece's place in its document, `offset` its place in the
    sequence.  A sequence holds `tier` ids; sequences of one tier are grouped into
    steps of `step_tokens` ids, so that every step costs the same.

    Each partition is packed on its own, without a shuffle, and leaves at most one
    sequence that is not full.
    """
    ship_package(docs.sparkSession)
    definition, sizes = read_tokenizer(tokenizer), sorted(tiers, reverse=True)
    source = docs.select(column(docs, key).alias(key), column(docs, text).alias("_text"))
    schema = source.select(key, *[F.lit(None).cast(kind).alias(name) for name, kind in _ADDED.items()]).schema
    return source.mapInArrow(lambda batches: _pack(batches, definition, end_id, sizes, step_tokens), schema)


def _pack(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, tiers: list[int], step_tokens: int) -> Iterator[pa.RecordBatch]:
    tokens, number = encoder(definition), TaskContext.get().partitionId() << 33
    made, open_pieces, keys, totals = dict.fromkeys(tiers, 0), [], [], []
    names = None

    def rows(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        nonlocal number
        out = {name: [] for name in names}
        for tier, pieces in sequences:
            # The tier is part of the step's number: steps never mix context sizes.
            step = ((number >> 33) << 33) + made[tier] * tier // step_tokens * len(tiers) + tiers.index(tier)
            made[tier] += 1
            offset = 0
            for p in pieces:
                values = (keys[p.doc], p.start, len(p), p.ids.tobytes(), totals[p.doc], number, offset, tier, step)
                for name, value in zip(names, values):
                    out[name].append(value)
                offset += len(p)
            number += 1
        kinds = [key_type, *[{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[k] for k in _ADDED.values()]]
        return pa.RecordBatch.from_arrays([pa.array(out[n], k) for n, k in zip(names, kinds)], names)

    for batch in batches:
        names, key_type = [batch.schema.names[0], *_ADDED], batch.schema.types[0]
        _, offsets = text_buffer(batch.column(1))
        for start, stop in row_blocks(offsets):
            part = batch.slice(start, stop - start)
            # Pieces left open come first; they keep their documents' keys.
            keys, totals = [keys[p.doc] for p in open_pieces], [totals[p.doc] for p in open_pieces]
            pool = [Piece(i, p.start, p.ids) for i, p in enumerate(open_pieces)]
            for name, ids in zip(part.column(0).to_pylist(), tokens.encode(part.column(1))):
                pool.append(Piece(len(keys), 0, np.append(ids, np.uint32(end_id)).astype("<u4")))
                keys.append(name)
                totals.append(len(ids) + 1)
            sequences, open_pieces = pack_pieces(pool, tiers)
            if sequences:
                yield rows(sequences)
    if open_pieces:
        sequences, open_pieces = pack_pieces([Piece(p.doc, p.start, p.ids) for p in open_pieces], tiers, last=True)
        yield rows(sequences + [(tiers[-1], open_pieces)] * bool(open_pieces))
    # The worker outlives this task; it keeps only what the next one is likely to need.
    tokens.forget_rare()
    memory_returned(None)


def pack_pieces(pool: list[Piece], tiers: list[int], last: bool = False) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full sequences with their context size, and the pieces that are left over.

    Less than one window is left over; with `last`, less than one of the shortest.
    """
    longest, full, rest = tiers[0], [], []
    for piece in pool:
        whole = len(piece) // longest * longest
        full += [(longest, [Piece(piece.doc, piece.start + i, piece.ids[i : i + longest])]) for i in range(0, whole, longest)]
        if whole < len(piece):
            rest.append(Piece(piece.doc, piece.start + whole, piece.ids[whole:]))
    rest.sort(key=len)
    sizes, left = [len(p) for p in rest], sum(map(len, rest))
    while rest:
        # The longest piece opens a window of its own tier.
        tier = min(t for t in tiers if t >= sizes[-1])
        if left < tier:
            tier = max((t for t in tiers if t <= left), default=0) if last else 0
            if not tier:
                break
        gap, window = tier, []
        while gap:
            at = bisect_right(sizes, gap) - 1
            if at < 0:
                at = 0  # nothing fits: cut the shortest piece
            piece = rest.pop(at)
            sizes.pop(at)
            if len(piece) > gap:
                tail = Piece(piece.doc, piece.start + gap, piece.ids[gap:])
                piece = Piece(piece.doc, piece.start, piece.ids[:gap])
                place = bisect_right(sizes, len(tail))
                rest.insert(place, tail)
                sizes.insert(place, len(tail))
            window.append(piece)
            gap -= len(piece)
        full.append((tier, window))
        left -= tier
    return full, rest
