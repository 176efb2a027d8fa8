"""Write token ids to compact binary files in key order, and read them back.

A file holds blocks of ids in patched frame of reference: the block's minimum is
subtracted, most values are packed at a width that a given share of them fits, and the
few larger ones are stored whole as exceptions.  An index at the end of the file names the
place of every block and the key and length of every document, so any document can be
read alone.

    magic | blocks ... | index of blocks | index of documents | sizes of both | magic
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.frames import column, materialize, one_task_each, ship_package
from promolens.llm.storage import create, open_file
from promolens.llm.vocabulary import encoder, read_tokenizer
from promolens.llm.words import row_blocks, text_buffer

MAGIC = b"TOKPFOR1"
_HEAD = struct.Struct("<IIBI")  # number of ids, minimum, width, number of exceptions


def encode_block(ids: np.ndarray, share: float = 0.95) -> bytes:
    """Pack up to 65536 ids at the width that `share` of them fit."""
    low = ids.min()
    values = ids - low
    width = int(np.partition(values, int(share * (len(values) - 1)))[int(share * (len(values) - 1))]).bit_length()
    large = np.flatnonzero(values >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    exceptions = large.astype("<u2").tobytes() + values[large].astype("<u4").tobytes()
    bits = (values[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return _HEAD.pack(len(ids), int(low), width, len(large)) + exceptions + np.packbits(bits).tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block."""
    n, low, width, large = _HEAD.unpack_from(block)
    places = np.frombuffer(block, "<u2", large, _HEAD.size)
    whole = np.frombuffer(block, "<u4", large, _HEAD.size + 2 * large)
    values = np.zeros(n, np.uint32)
    if width:
        bits = np.unpackbits(np.frombuffer(block, np.uint8, offset=_HEAD.size + 6 * large), count=n * width).reshape(n, width)
        for i in range(width):
            values |= bits[:, i].astype(np.uint32) << np.uint32(i)
    values[places] = whole
    return values + np.uint32(low)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1, block_ids: int = 8192
) -> DataFrame:
    """Write the ids of all texts under `folder` in ascending order of `key`; one row per file.

    `tokenizer` is the path of a tokenizers file.  Each document's ids end with `end_id`,
    also those of an empty or null text.  Null keys come first, equal keys in order of
    their texts.  The rows returned (`path`, `start`, `n_docs`, `n_tokens`) name the files of
    finished tasks only; `start` is the number of ids in all files before.
    """
    ship_package(docs.sparkSession)
    definition = read_tokenizer(tokenizer)
    source = docs.select(column(docs, key).alias("key"), column(docs, text).alias("text"))
    ordered = source.repartitionByRange("key").sortWithinPartitions("key", "text")
    files = ordered.mapInArrow(
        lambda batches: _write(batches, folder, definition, end_id, block_ids), "part long, path string, n_docs long, n_tokens long"
    )
    files = materialize(files)
    # One row per file, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    part, tokens, file = TaskContext.get().partitionId(), encoder(definition), None
    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
    rest, blocks, keys, lengths = np.empty(0, np.uint32), [], [], []

    def flush(least: int) -> None:
        nonlocal rest
        while len(rest) >= least and len(rest):
            blocks.append(file.tell())
            file.write(encode_block(rest[:block_ids]))
            rest = rest[block_ids:]

    for batch in batches:
        _, offsets = text_buffer(batch.column(1))
        for start, stop in row_blocks(offsets):
            if file is None:
                file = create(path)
                file.write(MAGIC)
            rows = batch.slice(start, stop - start)
            found = [np.append(ids, np.uint32(end_id)) for ids in tokens.encode(rows.column(1))]
            keys.append(rows.column(0))
            lengths += map(len, found)
            rest = np.concatenate([rest, *found]).astype(np.uint32)
            flush(block_ids)
    if file is None:
        return
    flush(0)
    blocks.append(file.tell())
    starts = _table([pa.array(blocks, pa.int64())], ["start"])
    documents = _table([pa.chunked_array(keys), pa.array(lengths, pa.int64())], ["key", "n_tokens"])
    file.write(starts + documents + struct.pack("<QQ", len(starts), len(documents)) + MAGIC)
    file.close()
    yield pa.RecordBatch.from_pydict(
        {"part": pa.array([part], pa.int64()), "path": [path], "n_docs": pa.array([len(lengths)], pa.int64()), "n_tokens": pa.array([sum(lengths)], pa.int64())}
    )


def _table(arrays: list, names: list[str]) -> bytes:
    table, sink = pa.table(arrays, names=names), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def read_token_files(files: DataFrame, key_type: str = "long") -> DataFrame:
    """Documents of the files that `write_token_files` returned: `key`, `start`, `n_tokens`, `ids`."""
    ship_package(files.sparkSession)
    places = one_task_each(files.select("path", "start"))
    return places.mapInArrow(_read, f"key {key_type}, start long, n_tokens long, ids binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield from read_file(path, start)


def read_file(path: str, start: int = 0, max_ids: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The documents of one file, about `max_ids` ids at a time."""
    with open_file(path) as file:
        size = file.size()
        tail = file.read_at(24, size - 24)
        if tail[16:] != MAGIC:
            raise ValueError(f"{path} is not a finished token file")
        n_starts, n_documents = struct.unpack("<QQ", tail[:16])
        index = file.read_at(n_starts + n_documents, size - 24 - n_starts - n_documents)
        blocks = pa.ipc.open_stream(index[:n_starts]).read_all().column("start").to_pylist()
        documents = pa.ipc.open_stream(index[n_starts:]).read_all()
        lengths = documents.column("n_tokens").to_numpy()
        ends, done, rest, held = np.cumsum(lengths), 0, [], 0
        for place, stop in zip(blocks, blocks[1:]):
            rest.append(decode_block(file.read_at(stop - place, place)))
            held += len(rest[-1])
            if held < max_ids and stop != blocks[-1]:
                continue
            ids = np.concatenate(rest)
            base = int(ends[done - 1]) if done else 0
            ready = int(np.searchsorted(ends, base + held, side="right"))
            if ready > done:
                cuts = ends[done:ready] - base
                bodies = [part.astype("<u4").tobytes() for part in np.split(ids[: cuts[-1]], cuts[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [
                        documents.column("key").slice(done, ready - done).combine_chunks(),
                        pa.array(start + ends[done:ready] - lengths[done:ready]),
                        pa.array(lengths[done:ready]),
                        pa.array(bodies, pa.binary()),
                    ],
                    ["key", "start", "n_tokens", "ids"],
                )
                ids, done = ids[cuts[-1] :], ready
            rest, held = [ids], len(ids)
