"""Find benchmark passages in training documents with spaced seeds.

A spaced seed is a fixed mask over neighbouring words that looks at some of them
and ignores the others, so a changed word spoils only the seeds that look at it.
Seeds of the benchmark are joined with those of the documents by hash, and the
words around each hit are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casement.llm.storage import BROADCAST_BYTES, joinable, saved

#: 1 looks at a word, 0 ignores it.  Any two changed words in thirteen leave a hit.
MASKS = ("11010111", "11100100101")
OVERLAP_WORDS = 13
_SEED_ROW_BYTES = 64


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _bytes(words: Column | str) -> Column:
    """About how much memory an array of words takes."""
    return F.octet_length(F.array_join(words, "")).cast("long") + 16 * F.size(words) + 32


def short_masks(words: int, percent: int) -> tuple[str, ...]:
    """Masks over a whole item of so many words: each looks at every n-th word, and n is one more
    than the words that may be replaced, so one of the masks sees none of those."""
    n = words * (100 - percent) // 100 + 1
    return tuple("".join("1" if k % n == first else "0" for k in range(words)) for first in range(n))


def _seed(words: Column, at: Column, mask: str) -> Column:
    """Hash of the words that a mask looks at from some word on; null where the mask goes over the end."""
    looked = [F.get(words, at + k) for k, c in enumerate(mask) if c == "1"]
    return F.when(F.size(words) - at >= len(mask), F.xxhash64(F.lit(mask), *looked))


def _each_seed(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    last = F.size("words") - min(map(len, masks))
    rows = rows.where(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    return rows.withColumn("seed", F.explode(F.array(*[_seed(F.col("words"), F.col("at"), m) for m in masks]))).where("seed is not null")


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    overlap: int = OVERLAP_WORDS,
    percent: int = 80,
    masks: tuple[str, ...] = MASKS,
) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, one row per document and item.

    A passage counts if ``overlap`` consecutive words of the item (all of them, if it
    has fewer) stand in the document with at most 100 - ``percent`` percent of them
    replaced.  Case and punctuation are ignored.  Returns ``doc_id``, ``text_hash``
    (which tells rows with the same id apart), ``item_id`` and ``matched``, the words
    that agree in the best such stretch.

    Items shorter than ``overlap`` have masks of their own length, so they are found
    whichever words are replaced; those under five words must stand in the document as they are.
    Null and empty texts match nothing.  Repeated rows give one result row.  An empty table on
    either side gives an empty result.  The benchmark is broadcast in blocks of
    bounded size; a larger one takes more passes over the documents.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("words")).distinct()
    items = saved(items.where(F.size("words") > 0), "items")
    size = F.size("words")
    # at most one length for each number below the overlap
    lengths = [r[0] for r in items.where(size < overlap).select(size).distinct().collect()]
    short = {m: n for n in sorted(lengths) for m in short_masks(n, percent)}
    seeds = _each_seed(items.where(size >= overlap), masks)
    if short:
        whole = F.array(*[F.when(size == n, _seed(F.col("words"), F.lit(0), m)) for m, n in short.items()])
        whole = items.where(size < overlap).select("*", F.lit(0).alias("at"), F.explode(whole).alias("seed"))
        seeds = seeds.unionByName(whole.where("seed is not null"))
    seeds = saved(seeds.select("seed", "item_id", F.col("at").alias("item_at")), "seeds")
    masks = (*masks, *short)
    blocks = 1 + seeds.count() * _SEED_ROW_BYTES // BROADCAST_BYTES
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), _words(F.col(text_col)).alias("words"))
    places = None
    for block in range(blocks):
        part = F.broadcast(seeds.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        hits = _each_seed(rows, masks).join(part, "seed").select("doc_id", "text_hash", "at", "item_id", "item_at")
        places = hits if places is None else places.union(hits)
    # hits of one alignment that lie close together are looked at once
    cell = [F.expr("at - item_at").alias("shift"), F.expr(f"item_at div {overlap}").alias("cell")]
    places = places.groupBy("doc_id", "text_hash", "item_id", *cell).agg(F.min("at").alias("at"))
    places = places.join(joinable(items, _bytes("words")), "item_id")
    item_at = F.col("at") - F.col("shift")
    before = F.least(F.col("at"), item_at, F.lit(overlap - 1))
    span = 3 * overlap + max(map(len, masks))
    hit = F.struct(
        "item_id", (F.col("at") - before).alias("at"), F.least(F.size("words"), F.lit(overlap)).alias("need"),
        F.slice("words", item_at - before + 1, F.lit(span)).alias("words"),
    )
    by_text = saved(places.groupBy("doc_id", "text_hash").agg(F.collect_list(hit).alias("hits")), "hits")
    return _verified(docs, by_text, id_col, text_col, percent)


def _verified(docs: DataFrame, by_text: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Compare the words around the hits of each text; keep items with a stretch that agrees well enough."""
    by_text = joinable(by_text, F.aggregate("hits", F.lit(24).cast("long"), lambda s, h: s + _bytes(h["words"])))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    texts = docs.join(by_text.toDF("_id", "_hash", "_hits"), same).select("_id", "_hash", "_hits", _words(F.col(text_col)).alias("_words"))

    def matched(hit: Column) -> Column:
        here = F.slice("_words", hit["at"] + 1, F.size(hit["words"]))
        agree = F.zip_with(here, hit["words"], lambda x, y: F.when(x == y, 1).otherwise(0))
        stretch = lambda k: F.aggregate(F.slice(agree, k, hit["need"]), F.lit(0), lambda s, x: s + x)
        starts = F.sequence(F.lit(1), F.greatest(F.size(hit["words"]) - hit["need"] + 1, F.lit(1)))
        return F.struct(hit["item_id"].alias("item_id"), hit["need"].alias("need"), F.array_max(F.transform(starts, stretch)).alias("matched"))

    found = F.filter(F.transform("_hits", matched), lambda m: m["matched"] * 100 >= m["need"] * percent)
    found = texts.select(F.col("_id").alias("doc_id"), F.col("_hash").alias("text_hash"), F.explode(found).alias("m"))
    return found.groupBy("doc_id", "text_hash", "m.item_id").agg(F.max("m.matched").alias("matched"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 5) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage; columns stay as they are.

    Items under ``least_words`` words are everyday phrases and remove no document.
    Rows without text stay.
    """
    benchmark = benchmark.where(F.size(_words(F.col("text"))) >= least_words)
    leaks = saved(benchmark_overlaps(docs, benchmark, id_col, text_col).select("doc_id", "text_hash").distinct(), "leaks")
    leaks = joinable(leaks.toDF("_leak_id", "_leak_hash"), 32)
    same = F.col(id_col).eqNullSafe(F.col("_leak_id")) & (F.xxhash64(text_col) == F.col("_leak_hash"))
    return docs.join(leaks, same, "left_anti")
