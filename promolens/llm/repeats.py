"""Remove long passages that occur more than once anywhere in a corpus.

A passage is found through anchors.  Every text is cut into non-overlapping
reference blocks of k words, with 2k - 1 <= window, so each repeated window
holds a whole block of the text it repeats.  All blocks are indexed and every
rolling run of k words of every text probes that index.  A run that hits a block
and occurs at least twice is an anchor; from the anchors, matches are extended
word by word: the windows around them are compared in full, and the union of the
equal ones is the maximal repeat.

Texts are dealt into chunks of bounded size.  A chunk asks about each distinct
hash once, packed by hash range, and gets one bit back per question.  A passage
copied a billion times is therefore asked about once per chunk, and no pair of
copies is ever formed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, memory_returned, packed_row, ship_package, without
from promolens.llm.words import Words, byte_codes, hash_words, row_blocks, text_buffer

_MAIL = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("kind", pa.int8()), ("body", pa.binary())])
_MAIL_DDL = "bucket long, chunk long, kind byte, body binary"
_ASK, _ANSWER, _ANCHORS = 0, 1, 2


@dataclass(frozen=True)
class _Plan:
    """Window sizes in words, and how many leading hash bits choose the bucket of a question."""

    window: int
    bucket_bits: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2


def remove_repeats(
    docs: DataFrame, text: str = "text", window: int = 35, chunk_bytes: int = 8 << 20, bucket_words: int = 4 << 20
) -> DataFrame:
    """`docs` with the repeated passages cut from `text`, plus `n_words` and `n_removed`.

    A word goes when it lies in a run of `window` words that also starts anywhere
    else, in the same text or another.  Words are what white space separates.  A
    text that loses words keeps the others joined by single spaces; any other
    text stays as it was, a null too.  Columns that already have the names of
    the added ones are replaced.

    `chunk_bytes` bounds the text one task holds at a time, `bucket_words` the
    hashes compared in one task.  Windows are compared by 64-bit hash.
    """
    ship_package(docs.sparkSession)
    docs = without(docs, "n_words", "n_removed")
    body = column(docs, text)
    size = docs.agg(F.coalesce(F.sum(F.octet_length(body)), F.lit(0))).first()[0]
    chunks = max(1, math.ceil(size / chunk_bytes))
    plan = _Plan(window, max(0, math.ceil(math.log2(max(1, size / 6 / bucket_words)))))
    # Chunks are dealt by row number, so that repeated keys or texts can't fill one of them.
    dealt = docs.select(
        F.monotonically_increasing_id().alias("seq"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(chunks)).alias("chunk"),
        body.alias("text"),
        packed_row(without(docs, text)).alias("row"),
    )
    by_chunk = dealt.groupBy("chunk")
    questions = by_chunk.applyInArrow(lambda t: memory_returned(_ask_blocks(t, plan)), _MAIL_DDL)
    anchors = questions.groupBy("bucket").applyInArrow(_answer_blocks, _MAIL_DDL)
    windows = by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(
        lambda t, mail: memory_returned(_ask_windows(t, mail, plan)), _MAIL_DDL
    )
    repeats = windows.groupBy("bucket").applyInArrow(_answer_windows, _MAIL_DDL)
    schema = dealt.select("text", "row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    cut = by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(lambda t, mail: memory_returned(_cut(t, mail, plan)), schema)
    return cut.select(
        *[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns], "n_words", "n_removed"
    )


def kept_words_digest(text: Column) -> Column:
    """SHA-256 of the words of `text` joined by single spaces ."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", " ")), 256)


# ---------------------------------------------------------------- one chunk of texts


def _in_order(texts: pa.Table) -> pa.Table:
    """The chunk's rows in the order of the input; a shuffle delivers them in any order, each time anew."""
    return texts.take(pc.sort_indices(texts.column("seq")))


def _words(texts: pa.Table) -> Words:
    """Word hashes of a chunk, hashed a few megabytes at a time."""
    data, offsets = text_buffer(texts.column("text"))
    codes, hashes, first = byte_codes(), [], [np.zeros(1, np.int64)]
    for start, stop in row_blocks(offsets):
        part = hash_words(data[offsets[start] : offsets[stop]], offsets[start : stop + 1], codes)
        first.append(part.first[1:] + first[-1][-1])
        hashes.append(part.hashes)
    return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.concatenate(first))


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, whether each occurs again, and the place of every hash among them."""
    values, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return values, count > 1, place


def _letters(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut sorted hashes into one slice for each bucket: bucket numbers and slice bounds."""
    if not len(hashes):
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    return bucket[starts], np.concatenate([starts, [len(hashes)]])


def _mail(buckets, chunk: int, kind: int, bodies: list[bytes]) -> pa.Table:
    n = len(bodies)
    return pa.table(
        [pa.array(buckets, pa.int64()), pa.array([chunk] * n, pa.int64()), pa.array([kind] * n, pa.int8()), pa.array(bodies, pa.binary())],
        schema=_MAIL,
    )


def _ask_blocks(texts: pa.Table, plan: _Plan) -> pa.Table:
    """One question per distinct rolling run: 30 bits of its hash, whether it is a block, whether it recurs here."""
    words = _words(texts)
    at, hashes = words.windows(plan.block)
    values, again, place = _distinct(hashes)
    text_of = np.searchsorted(words.first, at, side="right") - 1
    block = np.zeros(len(values), bool)
    block[place[(at - words.first[text_of]) % plan.block == 0]] = True
    short = ((values << np.uint64(plan.bucket_bits)) >> np.uint64(34)).astype(np.uint32) << np.uint32(2)
    short |= block.astype(np.uint32) | (again.astype(np.uint32) << np.uint32(1))
    buckets, bounds = _letters(values, plan.bucket_bits)
    bodies = [short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    return _mail(buckets, texts.column("chunk")[0].as_py(), _ASK, bodies)


def _answer_blocks(mail: pa.Table) -> pa.Table:
    """A bit per question: a block has this hash, and it occurs at least twice in all."""
    bodies = [np.frombuffer(b.as_buffer(), np.uint32) for b in mail.column("body")]
    asked = np.concatenate(bodies)
    order = np.argsort(asked >> np.uint32(2), kind="stable")
    flags, values = asked[order] & np.uint32(3), asked[order] >> np.uint32(2)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.diff(np.concatenate([starts, [len(values)]]))
    either = np.bitwise_or.reduceat(flags, starts)
    hit = np.empty(len(asked), bool)
    hit[order] = np.repeat((either & 1 > 0) & ((counts > 1) | (either & 2 > 0)), counts)
    return _reply(mail, bodies, hit)


def _reply(mail: pa.Table, bodies: list[np.ndarray], hit: np.ndarray) -> pa.Table:
    """Send the bits of `hit` back to the chunks that asked, in the order of their questions."""
    ends = np.cumsum([len(b) for b in bodies])
    bits = [np.packbits(part).tobytes() for part in np.split(hit, ends[:-1])]
    return pa.table(
        [mail.column("bucket"), mail.column("chunk"), pa.array([_ANSWER] * len(bits), pa.int8()), pa.array(bits, pa.binary())], schema=_MAIL
    )


def _opened(mail: pa.Table, values: np.ndarray, bits: int) -> np.ndarray:
    """The answers to the questions about `values`, in their order."""
    answers = {
        b: np.frombuffer(body.as_buffer(), np.uint8)
        for b, kind, body in zip(mail.column("bucket").to_pylist(), mail.column("kind").to_pylist(), mail.column("body"))
        if kind == _ANSWER
    }
    buckets, bounds = _letters(values, bits)
    parts = [np.unpackbits(answers[b], count=int(n)).astype(bool) for b, n in zip(buckets.tolist(), np.diff(bounds))]
    return np.concatenate(parts) if parts else np.empty(0, bool)


def _near_anchor(starts: np.ndarray, anchors: np.ndarray, reach: int, n: int) -> np.ndarray:
    """Which windows hold an anchor: one begins at most `reach` words after the window does."""
    before = np.zeros(n + 1, np.int64)
    np.cumsum(np.bincount(anchors, minlength=n)[:n], out=before[1:])
    return before[np.minimum(starts + reach + 1, n)] > before[starts]


def _ask_windows(texts: pa.Table, mail: pa.Table, plan: _Plan) -> pa.Table:
    """One question per distinct window around an anchor: its whole hash, and whether it recurs here."""
    if not texts.num_rows:
        return _MAIL.empty_table()
    chunk, words = texts.column("chunk")[0].as_py(), _words(_in_order(texts.select(["seq", "text"])))
    at, hashes = words.windows(plan.block)
    values, _, place = _distinct(hashes)
    anchors = at[_opened(mail, values, plan.bucket_bits)[place]]
    at, hashes = words.windows(plan.window)
    near = _near_anchor(at, anchors, plan.window - plan.block, len(words.hashes))
    values, again, _ = _distinct(hashes[near])
    buckets, bounds = _letters(values, plan.bucket_bits)
    bodies = [np.packbits(again[a:b]).tobytes() + values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    asked = _mail(buckets, chunk, _ASK, bodies)
    # The chunk needs to know later which windows it asked about; the note passes through any bucket.
    note = _mail([chunk % (1 << plan.bucket_bits)], chunk, _ANCHORS, [np.packbits(near).tobytes()])
    return pa.concat_tables([asked, note])


def _answer_windows(mail: pa.Table) -> pa.Table:
    """A bit per question: the window occurs at least twice in all.  Notes pass through."""
    asks = np.array(mail.column("kind").to_pylist()) == _ASK
    notes, mail = mail.filter(pa.array(~asks)), mail.filter(pa.array(asks))
    if not mail.num_rows:
        return notes
    bodies, again = [], []
    for body in mail.column("body"):
        raw = np.frombuffer(body.as_buffer(), np.uint8)
        n = len(raw) * 8 // 65
        again.append(np.unpackbits(raw[: len(raw) - 8 * n], count=n).astype(bool))
        bodies.append(raw[len(raw) - 8 * n :].copy().view(np.uint64))
    _, place, count = np.unique(np.concatenate(bodies), return_inverse=True, return_counts=True)
    return pa.concat_tables([notes, _reply(mail, bodies, (count > 1)[place] | _any(again, place, len(count)))])


def _any(again: list[np.ndarray], place: np.ndarray, n: int) -> np.ndarray:
    """Whether any chunk saw the window of a question more than once."""
    seen = np.zeros(n, bool)
    seen[place[np.concatenate(again)]] = True
    return seen[place]


def _cut(texts: pa.Table, mail: pa.Table, plan: _Plan) -> pa.Table:
    """Drop the words that repeated windows cover."""
    texts = _in_order(texts)
    words = _words(texts)
    n = len(words.hashes)
    at, hashes = words.windows(plan.window)
    note = next((b for k, b in zip(mail.column("kind").to_pylist(), mail.column("body")) if k == _ANCHORS), None)
    gone = np.zeros(n, bool)
    if note is not None and len(at):
        near = np.unpackbits(np.frombuffer(note.as_buffer(), np.uint8), count=len(at)).astype(bool)
        values, _, place = _distinct(hashes[near])
        starts = at[near][_opened(mail, values, plan.bucket_bits)[place]]
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + plan.window, -1)
        gone = np.cumsum(change[:-1]) > 0
    before = np.concatenate([[0], np.cumsum(gone)])
    removed = np.diff(before[words.first])
    column = texts.column("text").combine_chunks()
    if removed.any():
        kept = column.to_pylist()
        for i in np.flatnonzero(removed):
            keep = ~gone[words.first[i] : words.first[i + 1]]
            parts = np.array(kept[i].encode().split(), dtype=object)
            kept[i] = b" ".join(parts[keep]).decode()
        column = pa.array(kept, column.type)
    return pa.table(
        [column, texts.column("row"), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64())],
        names=["text", "row", "n_words", "n_removed"],
    )
