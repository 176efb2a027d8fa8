"""Find passages of benchmark items in documents with one automaton.

Stretches of all items are the patterns of one Aho-Corasick automaton, which reads
each text once whatever the number of items.  Texts are
normalised byte for byte, so a match leads back to its place in the original.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, ship_package, without
from promolens.llm.storage import read_table
from promolens.session import new_output_folder

# Lower-cases A-Z and turns every other ASCII byte but digits and a-z into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_FOUND = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,stop:long>>>"
_AUTOMATA: dict[tuple[str, int, int], object] = {}


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """`docs` with `n_words`, `n_hit`, `items` and `spans`.

    Words are runs of letters, digits and non-ASCII characters, A-Z folded to a-z.  An
    item leaks into a document where `window` of its words follow one another; an
    item of fewer words leaks where all of them do.  `n_hit` counts the document's
    words inside such runs, `items` lists the ids concerned, and `spans` holds the
    character ranges in the original text.  Null texts have no words; items without
    an id are looked for but not listed.  Columns that already have the names of the
    added ones are replaced.

    The items are stored in blocks of about `block_bytes`, an automaton each.  A task
    takes every batch of texts through one automaton after the other and holds one at a
    time, so the texts are read once and its memory stays the same for any benchmark.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = without(docs, "n_words", "n_hit", "items", "spans")
    items = items.select(column(items, item_id).cast("string").alias("id"), column(items, item_text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, folder = math.ceil(size / block_bytes), new_output_folder(spark, "items")
    # The id counts too, so that many items of one text are spread over the blocks.
    items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(max(blocks, 1)))).write.partitionBy("block").parquet(folder)
    kept = [column(docs, c) for c in docs.columns]
    marked = docs.select(*kept, _scanner(folder, blocks, window)(column(docs, text)).alias("spans"))
    return marked.select(*[column(marked, c) for c in docs.columns], "spans.n_words", "spans.n_hit", "spans.items", "spans.spans")


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def _scanner(folder: str, blocks: int, window: int):
    """A function that finds the items stored in `folder` in a column of texts."""

    def scan(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        rows = [find(None, t) for t in texts] if not blocks else [None] * len(texts)
        for block in range(blocks):
            automaton = _stored_automaton(folder, block, window)
            rows = [find(automaton, t, row) for t, row in zip(texts, rows)]
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ]))

    return F.arrow_udf(scan, _FOUND)


def _stored_automaton(folder: str, block: int, window: int):
    """The automaton of one block of items; the worker process keeps the last one it used."""
    key = (folder, block, window)
    if key not in _AUTOMATA:
        _AUTOMATA.clear()
        rows = read_table(folder, block=block)
        _AUTOMATA[key] = build_automaton(list(zip(rows["id"].to_pylist(), rows["text"].to_pylist())), window)
    return _AUTOMATA[key]


@dataclass
class Items:
    """Passages to look for: every run of `window` words of the items, and shorter items whole.

    The automaton knows only every other stretch of half a window: any run of `window` words
    holds one of them.  Around its matches the runs themselves are looked up.
    """

    window: int
    runs: dict[bytes, set]
    automaton: object


def build_automaton(items: list[tuple[str, str]], window: int) -> Items:
    """The passages of (id, text) pairs; UTF-8 bytes are read as Latin-1 characters, so places are byte places."""
    import ahocorasick

    runs, half, automaton = defaultdict(set), (window + 1) // 2, ahocorasick.Automaton()
    for item, text in items:
        words = _words(text)
        if not words:
            continue
        for i in range(max(len(words) - window, 0) + 1):
            runs[b" ".join(words[i : i + window])].add(item)
        size = half if len(words) >= window else len(words)
        for i in range(0, len(words) - size + 1, size):
            automaton.add_word(f" {b' '.join(words[i : i + size]).decode('latin-1')} ", size)
    if runs:
        automaton.make_automaton()
    return Items(window, dict(runs), automaton)


def _matches(known: Items, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
    """First word, number of words and items of every passage found in a text."""
    stretches = list(known.automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
    gaps = np.cumsum([0, *[len(w) + 1 for w in words]]) if stretches else None
    done = 0  # runs that start before this word were looked up
    for end, size in stretches:
        first = int(np.searchsorted(gaps, end)) - size
        if size < known.window and (ids := known.runs.get(b" ".join(words[first : first + size]))):
            yield first, size, ids
        for start in range(max(done, first + size - known.window, 0), min(first, len(words) - known.window) + 1):
            if ids := known.runs.get(b" ".join(words[start : start + known.window])):
                yield start, known.window, ids
        done = max(done, first + 1)


def find(known: Items | None, text: str, earlier: dict | None = None) -> dict:
    """Words, hits, items and character spans of one text, joined with `earlier` finds."""
    folded = text.encode().translate(_FOLD)
    words = folded.split()
    matches = list(_matches(known, words)) if known and known.runs and words else []
    result = earlier or {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    if not matches:
        return result
    solid = np.frombuffer(folded, np.uint8) != 32
    edges = np.diff(np.concatenate([[False], solid, [False]]).astype(np.int8))
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # Byte positions become character positions by leaving out UTF-8 continuation bytes.
    raw = np.frombuffer(text.encode(), np.uint8)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    hit = np.zeros(len(words) + 1, bool)
    for span in result["spans"]:
        hit[:-1] |= (chars[starts] >= span["start"]) & (chars[stops] <= span["stop"])
    items = set(result["items"])
    for first, size, ids in matches:
        hit[first : first + size] = True
        items |= ids
    edges = np.diff(np.concatenate([[False], hit]).astype(np.int8))
    runs = zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))
    return {
        "n_words": len(words),
        "n_hit": int(hit.sum()),
        "items": sorted(i for i in items if i is not None),
        "spans": [{"start": int(chars[starts[a]]), "stop": int(chars[stops[b - 1]])} for a, b in runs],
    }
