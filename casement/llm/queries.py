"""Corpus jobs: each applies an operator of this package to a whole table.

Each takes the session and the folder that holds ``documents``, ``pages``, ``labels``,
``benchmark`` and ``conversations`` as Parquet, and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casement.llm.chat import format_chats
from casement.llm.decontamination import benchmark_overlaps
from casement.llm.language import language_of, train_language_model
from casement.llm.mixing import mix_sources, word_count
from casement.llm.pages import extract_text
from casement.llm.personal_data import BASE_PATTERNS, personal_data, span_text
from casement.llm.quality import rate_quality
from casement.llm.sharding import shard_documents, text_size
from casement.llm.signature_join import near_duplicates
from casement.llm.similar_documents import similar_documents
from casement.llm.storage import saved
from casement.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model that a fifth of the documents is held out from.

    ``held_out`` is true where the CRC-32 of the id's decimal text is divisible by 5.
    A document without id is neither held out nor learned from.
    """
    docs = _table(spark, tables, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = train_language_model(docs.where(fold != 0))
    rows = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), language_of(model, F.col("text")).alias("language"))
    return rows.select("doc_id", "held_out", "language.lang_pred", "language.score")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, a digest of their spans, and all spans as text."""
    found = personal_data(_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(F.encode(span_text(F.col("base")), "UTF-8"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, BASE_PATTERNS), digest, span_text(F.concat("base", "learned")).alias("spans"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix with source weights 3, 1, 2 takes."""
    docs = _table(spark, tables, "documents")
    sizes = saved(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")), "sizes")
    mixed = mix_sources(sizes, text_col="text_hash", size_col="size")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Records of all pages, written to compressed WARC archives and read back."""
    records = read_archives(write_archives(_table(spark, tables, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item: ``doc_id, item_id, matched``."""
    leaks = benchmark_overlaps(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"))


def similar_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return similar_documents(_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rule statistics of every document and whether to keep it."""
    return rate_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with each document's place."""
    placed = shard_documents(_table(spark, tables, "documents"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_format(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation with repaired roles, rendered for training."""
    return format_chats(_table(spark, tables, "conversations"))


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents by their signatures, and the document to keep of each."""
    return near_duplicates(_table(spark, tables, "documents"))
