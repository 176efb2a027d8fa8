"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promolens.llm import archives, decontaminate, fingerprints, jaccard, language, packing, repeats, sharding, token_counts, token_files
from promolens.llm.components import component_roots
from promolens.llm.vocabulary import encoder, read_tokenizer, tokenizer_path
from promolens.session import new_output_folder

SCHEMA = "doc_id long, text string, lang string, chunk string, n_words string, `a.b` int"


def made_up_rows():
    """Random words with copies, near copies, shared passages, odd white space, nulls and repeated rows."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 4, 9, 40, 90]))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=45))
    texts += [f"{texts[i]}\n{passage} {texts[i + 1]}" for i in range(0, 12, 3)]
    for text in texts[20:26]:
        parts = text.split()
        parts[draw.randrange(len(parts))] = "Edited"
        texts += [text, text.upper(), " ".join(parts)]
    texts += [None, "", " \t\n", "...", "one", "x " * 3000, passage + " " + passage, "<|endoftext|>  tail\x00 ", "日本語 テキスト"]
    rows = [(i * 3, t, None if i % 7 == 0 else "en", "c", None, i) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "no id", None, None, None, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, empty):
    rows, window = docs.collect(), 10
    words = [(r.text or "").encode().split() for r in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    expected = Counter()
    for row, w in zip(rows, words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected[row.doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    for sizes in ({}, {"chunk_bytes": 4000, "bucket_words": 500}):
        found = repeats.remove_repeats(docs, window=window, **sizes)
        assert found.columns == ["doc_id", "text", "lang", "chunk", "a.b", "n_words", "n_removed"]
        got = found.select("doc_id", "n_words", "n_removed", repeats.kept_words_digest(F.col("text")))
        assert Counter(map(tuple, got.collect())) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_do_not_depend_on_the_order_of_delivery():
    draw, plan = random.Random(3), repeats._Plan(window=9, bucket_bits=0)
    passage = " ".join(f"p{i}" for i in range(12))
    texts = [" ".join(f"w{draw.random()}" for _ in range(draw.randint(0, 60))) + f" {passage}" * (i % 3 == 0) for i in range(30)]
    table = pa.table({"seq": range(30), "chunk": [0] * 30, "text": texts, "row": range(30)})

    def delivered():
        return table.take(pa.array(draw.sample(range(30), 30)))

    anchors = repeats._answer_blocks(repeats._ask_blocks(delivered(), plan))
    windows = repeats._answer_windows(repeats._ask_windows(delivered(), anchors, plan))
    cut = repeats._cut(delivered(), windows, plan).to_pylist()
    assert {r["row"]: r["n_removed"] for r in cut} == {i: 12 * (i % 3 == 0) for i in range(30)}
    assert not any("p" in r["text"] for r in cut)


def test_jaccard_components(docs, empty):
    rows, size, percent = docs.collect(), 2, 70
    sets = []
    for r in rows:
        w = "".join(c.lower() if c.isascii() else c for c in r.text or "").encode().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    linked = [[bool(a) and i != j and 100 * len(a & b) >= percent * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    expected = Counter()
    for i, r in enumerate(rows):
        group, todo = {i}, [i]
        while todo:
            fresh = {j for j, near in enumerate(linked[todo.pop()]) if near} - group
            group |= fresh
            todo += fresh
        keys = [rows[j].doc_id for j in group if rows[j].doc_id is not None]
        expected[r.doc_id, len(sets[i]), sum(linked[i]), min(keys, default=None)] += 1
    found = jaccard.shingle_components(docs, words=size, percent=percent, family_shingles=300)
    got = found.select("doc_id", "n_shingles", "n_links", "component_id")
    assert Counter(map(tuple, got.collect())) == expected
    assert jaccard.shingle_components(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part(percent):
    draw = np.random.default_rng(5)
    classes = jaccard.size_classes(2000, percent)
    for _ in range(3000):
        common = draw.integers(0, 1 << 63, int(10 ** draw.uniform(0, 3)), np.uint64) * np.uint64(2)
        # As many shingles of their own as the threshold allows, split at random.
        spare = len(common) * (100 - percent) // percent
        own = draw.integers(0, 1 << 63, spare, np.uint64) * np.uint64(2) + np.uint64(1)
        cut = draw.integers(0, spare + 1)
        a, b = (np.unique(np.concatenate([common, part])) for part in (own[:cut], own[cut:]))
        if spare:
            assert np.intersect1d(*(jaccard._signatures(s, classes, percent) for s in (a, b))).size


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in component_roots(links).collect()} == {(i, 0) for i in range(1, 40)}


def test_benchmark_leaks(spark, docs, empty):
    rows = {r.doc_id: r.text for r in docs.collect() if r.text}
    long = next(t for t in rows.values() if len(t.split()) == 90)
    items = [("q1", "".join(c.upper() if c.isascii() else c for c in " ".join(long.split()[20:40]))), ("q2", "ONE!"), ("q3", None), (None, "one"), ("q4", "...")]
    table = spark.createDataFrame(items, "item_id string, text string")
    for size in (1 << 20, 60):  # one automaton, and several
        found = decontaminate.mark_leaks(docs, table, block_bytes=size)
        hits = [(r.text, r.n_hit, r["items"], r.spans) for r in found.where("n_hit > 0").collect()]
        assert {t for t, *_ in hits} >= {long, "one"}
        for text, n_hit, ids, spans in hits:
            if text == long:
                assert (n_hit, ids) == (20, ["q1"])
                assert [text[s.start : s.stop] for s in spans] == [" ".join(long.split()[20:40])]
            if text == "one":
                assert (n_hit, ids) == (1, ["q2"])
    assert decontaminate.mark_leaks(empty, table).count() == 0


def test_benchmark_items_of_one_text_are_spread_over_blocks(spark, monkeypatch, scratch):
    text = " ".join(f"w{i}" for i in range(12))
    monkeypatch.setattr(decontaminate, "new_output_folder", lambda spark, name: f"{scratch}/{name}")
    items = spark.createDataFrame([(f"q{i:02}", text) for i in range(60)] + [(None, text)] * 60, "item_id string, text string")
    docs = spark.createDataFrame([(1, f"before {text} after"), (2, "other words")], "doc_id long, text string")
    found = decontaminate.mark_leaks(docs, items, block_bytes=20 * len(text)).orderBy("doc_id").collect()
    blocks = [r["count"] for r in spark.read.parquet(f"{scratch}/items").groupBy("block").count().collect()]
    assert sum(blocks) == 61 and max(blocks) < 40
    assert [(r.n_hit, r["items"]) for r in found] == [(12, [f"q{i:02}" for i in range(60)]), (0, [])]


@pytest.mark.parametrize("window", [1, 2, 5, 6])
def test_leaks_equal_a_search_for_every_run(window):
    rng = random.Random(window)
    some = lambda most: " ".join(rng.choices(["a", "b", "Ö", "d1"], k=rng.randint(0, most)))
    for _ in range(300):
        items, text = [(str(i), some(9)) for i in range(4)], some(30)
        words, hit, ids = text.split(), set(), set()
        for item, passage in items:
            sought = passage.split()
            size = min(window, len(sought))
            runs = [sought[i : i + size] for i in range(len(sought) - size + 1)] if size else []
            for at in range(len(words)):
                if words[at : at + size] in runs:
                    hit |= set(range(at, at + size))
                    ids.add(item)
        halves = decontaminate.find(decontaminate.build_automaton(items[:2], window), text)
        for found in (
            decontaminate.find(decontaminate.build_automaton(items, window), text),
            decontaminate.find(decontaminate.build_automaton(items[2:], window), text, halves),
        ):
            assert (found["n_words"], found["n_hit"], found["items"]) == (len(words), len(hit), sorted(ids))
            assert sum(len(text[s["start"] : s["stop"]].split()) for s in found["spans"]) == len(hit)


def test_token_counts_and_ids_match_the_libraries(spark, docs):
    import sentencepiece
    from tokenizers import Tokenizer

    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = docs.select("text", token_counts.token_counter(spark, path)(F.col("text")).alias("n")).collect()
    assert [r.n for r in counted] == [len(model.encode(r.text or "")) for r in counted]
    texts = [r.text or "" for r in counted] + [" a  b", "it's  'S x\n\n y", "A<|endoftext|> b", "é ́x"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in encoder(read_tokenizer(tokenizer_path(name))).encode(texts)] == [e.ids for e in whole]


def test_packing_keeps_every_id_once(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    ids = {t: np.append(i, 1) for t, i in zip(*(lambda ts: (ts, encoder(read_tokenizer(path)).encode(ts)))(sorted({r.text or "" for r in docs.collect()})))}
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, tiers=(256, 64, 16)).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc, part in pieces.sort_values("start").groupby("doc_id"):
        assert np.array_equal(np.frombuffer(b"".join(part.ids), "<u4"), ids[texts[doc]])
        assert (part.start == part.length.cumsum() - part.length).all() and (part.doc_tokens == part.length.sum()).all()
    assert set(pieces.doc_id) == {i for i in texts if i is not None}
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert all((s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= s.tier.iloc[0] for _, s in sequences)
    assert sum(s.length.sum() < s.tier.iloc[0] for _, s in sequences) <= 4
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_round_trip(docs, empty, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    files = token_files.write_token_files(docs, f"{scratch}/tokens", path, block_ids=100)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, r.text))
    ids = encoder(read_tokenizer(path)).encode(r.text or "" for r in rows)
    start = 0
    for row, own, read in zip(rows, ids, got, strict=True):
        assert (read.key, read.start, read.n_tokens) == (row.doc_id, start, len(own) + 1)
        assert np.frombuffer(read.ids, "<u4").tolist() == [*own.tolist(), 1]
        start += len(own) + 1
    assert token_files.read_token_files(token_files.write_token_files(empty, f"{scratch}/none", path)).count() == 0


@pytest.mark.parametrize("values", [[5], [0, 2**32 - 1], [7] * 99, [*range(60), 10**9], list(range(5000))])
def test_blocks_round_trip(values):
    assert token_files.decode_block(token_files.encode_block(np.array(values, np.uint32))).tolist() == values


def test_shards(docs, empty):
    weights = [1.0, 0.0, 3.0]
    rows = sharding.assign_shards(docs.withColumn("more", sharding.rendezvous_shard(F.col("doc_id"), [*weights, 1.0])), "doc_id", weights).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
        assert r.more in (r.shard, 3)
    assert set(slots) == {0, 2} and len(slots[2]) > len(slots[0])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(empty, "doc_id", weights).count() == 0


def test_fingerprints(docs, empty):
    rows = sorted((r for r in docs.collect()), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    found = fingerprints.with_next(docs, "doc_id", "text", bucket_bytes=5000)
    unique = {i for i, n in Counter(r.doc_id for r in rows).items() if n == 1}
    following = {r.doc_id: n.text for r, n in zip(rows, rows[1:] + rows[:1])}
    prints = {}
    for r in found.collect():
        if r.doc_id in unique:
            assert r.next_text == following[r.doc_id]
        assert prints.setdefault(r.text, r.prints) == r.prints
        assert bool(r.prints) == bool((r.text or "").split())
    assert found.count() == len(rows) and fingerprints.with_next(empty, "doc_id", "text").count() == 0


def test_archives_round_trip(spark, scratch):
    big = "<p>é</p>\r\n\r\n" * 5000
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"), (5, "u", None), (9, "u", big), (None, "u", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = archives.read_archives(archives.write_archives(archives.mark_revisits(table), f"{scratch}/warc"), chunk_bytes=999).collect()
    bodies = defaultdict(bytes)
    for c in sorted(chunks, key=lambda c: c.chunk):
        assert len(c.body) <= 999
        bodies[c.record_id] += c.body
    last = {c.record_id: c for c in chunks if c["last"]}
    for key, _, html in pages:
        payload, record = (html or "").encode(), last[None if key is None else str(key)]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = key in (1, 2)
        assert (record.record_type, record.refers_to) == (("revisit", "9") if revisit else ("response", None))
        assert bodies[record.record_id] == (b"" if revisit else payload)


def test_languages(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.fit_languages(table.where(~held_out), rows_per_language=100)
    judged = table.where(held_out & F.col("lang").isNotNull()).select("lang", language.language_of(model, F.col("text")).alias("p"))
    assert judged.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é",)], "text string")
    assert [r[0].lang == "und" for r in odd.select(language.language_of(model, F.col("text"))).collect()] == [True, True, True, False]
    assert language.fit_languages(table.limit(0)) is None


def test_languages_are_learned_from_different_texts(spark):
    # Made-up texts: one language has many copies of two texts, the other has two texts.
    rows = [("hyvää huomenta", "fi"), ("kiitos paljon", "fi")] * 200 + [("good morning", "en"), ("thank you", "en")]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=2)
    assert model.families == {"germanic": ["en"], "uralic": ["fi"]}


def test_remembered_pieces_give_the_same_ids():
    """However little is remembered, ids equal those of the whole text."""
    definition = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    small = type(encoder(definition))(definition, capacity=20)
    draw = random.Random(1)
    for _ in range(40):
        texts = [" ".join(draw.choices(["alpha", "beta", "gamma,", "x1", "é", "  ", str(draw.random())], k=12)) for _ in range(3)]
        for text, ids in zip(texts, small.encode(texts)):
            assert ids.tolist() == small.tokenizer.encode(text, add_special_tokens=False).ids
    assert 0 < small.came_again.sum() and len(small.place) < 100


def test_words_are_learned_once_whatever_follows_them():
    """Marks and line breaks are pieces of their own, and ids still equal those of the whole text."""
    # Made-up texts; the last ones hold marks and letters that must not be cut apart.
    texts = ["so alpha, alpha. alpha!", "an alpha.\nalpha", "", "don't\n\nİ's a\u0301, x<|endoftext|>y 3,5"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        fresh = type(encoder(read_tokenizer(tokenizer_path(name))))(read_tokenizer(tokenizer_path(name)))
        found = fresh.encode(pa.array([*texts, None]))
        assert [ids.tolist() for ids in found] == [fresh.tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]
        assert sorted(p for p in fresh.place if "alpha" in p) == [" alpha", "alpha"]


def test_packing_leaves_only_recurring_pieces_in_memory(monkeypatch):
    """A worker process outlives its task, so what it learned for one document must not stay."""
    definition = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [f"again and again only{i}"]}) for i in range(3)]
    rows = [r for b in packing._pack(iter(batches), definition, 1, [256], 16384) for r in b.to_pylist()]
    assert {r["doc_id"] for r in rows} == {0, 1, 2}
    assert set(encoder(definition).place) >= {"again", " and", " again"}
    assert not [p for p in encoder(definition).place if "only" in p]


def test_files_are_read_by_several_tasks(spark):
    many = spark.createDataFrame([(i, "http://x", f"page {i}") for i in range(60)], "page_id long, url string, html string")
    # Spark may gather so few rows in one task, so they are dealt out last.
    dealt = archives.mark_revisits(many).repartitionByRange(12, "key")
    made = archives.write_archives(dealt, new_output_folder(spark, "many-archives"))
    assert made.count() == 12
    read = archives.read_archives(made)
    assert read.select(F.spark_partition_id()).distinct().count() > 3
    assert archives.records_of(read).count() == 60
