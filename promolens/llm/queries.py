"""Each operator applied to a whole table of a data folder, with results small enough to compare.

Every function takes (spark, data_dir).  Token vocabularies are read from the folder that the
environment variable TOKENIZER_DIR names, or from `tokenizers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.archives import mark_revisits, read_archives, records_of, write_archives
from promolens.llm.clustering import cluster_vectors
from promolens.llm.decontaminate import mark_leaks
from promolens.llm.fingerprints import as_text, fingerprint, likeness, spliced, with_next
from promolens.llm.jaccard import shingle_components
from promolens.llm.language import fit_languages, language_of
from promolens.llm.nearest import nearest_vectors
from promolens.llm.packing import pack_documents
from promolens.llm.repeats import kept_words_digest, remove_repeats
from promolens.llm.sharding import assign_shards, rendezvous_shard
from promolens.llm.token_counts import token_counter
from promolens.llm.token_files import read_token_files, write_token_files
from promolens.llm.vocabulary import tokenizer_path
from promolens.session import new_output_folder, table_path


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select(*columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, chosen by id, is never learned from."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 35 words that occur again, and a digest of the rest."""
    kept = remove_repeats(_documents(spark, data_dir, "doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", kept_words_digest(F.col("text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items share ten consecutive words with each document."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    marked = mark_leaks(_documents(spark, data_dir, "doc_id", "text"), items, window=10)
    listed = F.concat_ws(",", F.array_sort("items"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    tokens = token_counter(spark, tokenizer_path("piece_bpe_32k.model", tokenizers))
    docs = _documents(spark, data_dir, "doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place of each document among 16 shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, data_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(rows, "doc_id", [1.0] * shards)
    grown = rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into training sequences of at most 2048 tokens, a row for each piece."""
    packed = pack_documents(_documents(spark, data_dir, "doc_id", "text"), tokenizer_path("byte_bpe_50k.json", tokenizers))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and how like it are a version with a new last quarter and the next document."""
    rows = with_next(_documents(spark, data_dir, "doc_id", "text"), "doc_id", "text")
    edited = rows.select("doc_id", "text", "prints", "next_prints", spliced(F.col("text"), F.col("next_text")).alias("edited"))
    edited = edited.withColumn("edited_prints", fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"),
        as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary files, read them back and describe what was read."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    files = write_token_files(docs, new_output_folder(spark, "tokens"), tokenizer_path("word_bpe_49k.json", tokenizers))
    return read_token_files(files).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe the records."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    archives = write_archives(mark_revisits(pages), new_output_folder(spark, "warc"))
    records = records_of(read_archives(archives))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 percent of their three-word shingles."""
    found = shingle_components(_documents(spark, data_dir, "doc_id", "text"), words=3, percent=90)
    return found.select("doc_id", F.col("n_shingles"), "component_id", "n_links")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five embeddings most like each one whose id is divisible by `every`."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    found = nearest_vectors(rows, rows.where(F.col("vec_id") % every == 0), k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, with the inertia and a digest of the final centroid of each."""
    found = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), clusters=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
