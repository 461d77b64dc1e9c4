"""From raw documents to training shards.

``STAGES`` names the steps in order.  Each function takes the session, the documents that
the step before kept, and the folder with the other tables; each returns a DataFrame with
the columns of the documents, the last one also each row's shard and slot.  ``run`` writes
every step's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casement.llm.decontamination import without_benchmark
from casement.llm.language import UNDETERMINED, language_of, train_language_model
from casement.llm.mixing import mix_sources, mixed_rows
from casement.llm.sharding import shard_documents
from casement.llm.similar_documents import similar_documents
from casement.llm.storage import joinable, saved, small_batches


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language: those without a letter.  The others get the
    language found as ``lang`` if they had none."""
    found = language_of(train_language_model(docs), F.col("text"))
    rows = docs.withColumn("_language", found["lang_pred"]).where(F.col("_language") != UNDETERMINED)
    with small_batches(spark):
        return saved(rows.withColumn("lang", F.coalesce("lang", "_language")).select(docs.columns), "in_a_language")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id.

    Documents without words have no similar ones and stay.  If several rows of a
    group have its smallest id, one of them stays.  In a group without any id,
    one row of each text stays.
    """
    rows = saved(similar_documents(docs).where("n_shingles > 0"), "similar")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    keys = ("doc_id", "text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    others = joinable(saved(rows.where(~first).select(*keys).distinct().toDF("_id", "_hash"), "others"), 32)
    kept = docs.join(others, same, "left_anti")

    repeated = rows.where(first).groupBy("component_id", "group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    repeated = rows.where(first).join(repeated, "group", "left_semi").select(*keys, "group").distinct()
    repeated = joinable(saved(repeated.toDF("_id", "_hash", "_group"), "repeated"), 40)
    once = kept.join(repeated, same, "left_anti")
    return once.union(kept.join(repeated, same).dropDuplicates(["_group", "_id"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as the source weights say: never, once or twice."""
    return mixed_rows(mix_sources(docs)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents into shards of nearly equal bytes; adds ``shard`` and ``slot``."""
    return shard_documents(docs)


STAGES = [
    ("language", identify_language),
    ("similar documents", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the sharded corpus."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
