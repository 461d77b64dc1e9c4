"""Near-duplicate documents by an inverted join of their MinHash signatures.

A signature has one number for each of 64 hash functions, and two documents agree at a
coordinate with the probability of their similarity.  Documents are posted under their
coordinate-value pairs, and pairs of documents with enough collisions are candidates.

Two rules keep that small.  *Prefix:* of two documents that agree at 32 coordinates, each
has one of the common pairs among its rarest; so only those are posted, and a document with
fewer than 32 pairs that others have is left out.  *Skip:* long lists, as under the pairs of
a text with many copies, are not merged pair by pair but read against a typical document.

Candidates are confirmed on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casement.llm.linked_groups import linked_groups
from casement.llm.storage import joinable, saved
from casement.llm.words import mix, text_blocks, window_hashes, words_of

COORDINATES = 64
#: Collisions of a candidate pair.  At a similarity of 0.8 fewer occur once in 50 million pairs.
MATCHES = 32
BLOCK_BYTES = 1_000_000


class _Shingles:
    """Distinct shingle hashes of Arrow batches of texts."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.factors = mix(np.arange(COORDINATES, dtype=np.uint64), 11) | np.uint64(1)

    def sets(self, column: pa.Array) -> Iterator[list[np.ndarray]]:
        for block in text_blocks(column, BLOCK_BYTES):
            _, row, hashed = window_hashes(words_of(block, True), block.rows, self.words, True)
            cuts = np.searchsorted(row, np.arange(block.rows + 1))
            yield [np.unique(hashed[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]

    @staticmethod
    def sums(sets: list[np.ndarray]) -> list[pa.Array]:
        """Size of each set and two sums that identify it."""
        n = np.array([len(s) for s in sets])
        sums = np.zeros((2, len(sets)), dtype=np.uint64)
        if n.any():
            every, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(n[n > 0])[:-1]))
            for k in range(2):
                sums[k, n > 0] = np.add.reduceat(mix(every, 21 + k), starts)
        return [pa.array(n), *(pa.array(s.astype(np.int64)) for s in sums)]

    def signed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of ``doc_id, n, s1, s2, pairs``: what identifies the set, and its coordinate-value pairs."""
        for batch in batches:
            first = 0
            for sets in self.sets(batch.column("text")):
                n = np.array([len(s) for s in sets])
                full = np.flatnonzero(n)
                pairs = np.zeros((len(full), COORDINATES), dtype=np.uint64)
                if len(full):
                    every, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(n[full])[:-1]))
                    for k, factor in enumerate(self.factors):
                        pairs[:, k] = mix(np.minimum.reduceat((every ^ (factor >> np.uint64(7))) * factor, starts), k)
                bounds = np.concatenate(([0], np.cumsum(n > 0))) * COORDINATES
                columns = [
                    batch.column("doc_id").slice(first, len(sets)), *self.sums(sets),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs.ravel().astype(np.int64))),
                ]
                first += len(sets)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "s1", "s2", "pairs"])

    def elements(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of ``n, s1, s2, elements``."""
        for batch in batches:
            for sets in self.sets(batch.column("text")):
                bounds = pa.array(np.concatenate(([0], np.cumsum([len(s) for s in sets]))), pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(sets).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*self.sums(sets), lists], ["n", "s1", "s2", "elements"])


def _posts(signed: DataFrame) -> DataFrame:
    """``key, node, weight``: each document under the rarest of its pairs that others have too."""
    pairs = signed.select("node", F.explode("pairs").alias("key"))
    common = saved(pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common_pairs")
    own = pairs.join(joinable(common, 16), "key").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("own"))
    own = own.where(F.size("own") >= MATCHES)
    rarest = F.slice("own", F.lit(1), F.size("own") - MATCHES + 1)
    weight = F.aggregate("own.n", F.lit(0).cast("long"), lambda total, n: total + n)
    return own.select("node", weight.alias("weight"), F.explode(rarest["key"]).alias("key"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs without space or the controls 0x09 to 0x0D; A-Z count as a-z.  A text with
    fewer than ``words`` words has its whole sequence as its only shingle.  Returns one row per
    input row: ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is the smallest id
    reachable by links, its own included; the document that has it is ``kept``.

    A null, empty or blank text has no shingles, links with nothing and is kept.  Equal texts
    link; of repeated rows with one id all are kept or none.  A null id never becomes a
    component's id unless no member has one.  Other columns are ignored; an empty table gives an
    empty result.  ``percent`` has to be 80 or more, else pairs with too few collisions are missed.
    """
    shingles = _Shingles(words)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = "doc_id long, n long, s1 long, s2 long, pairs array<long>"
    rows = saved(texts.mapInArrow(shingles.signed, kind).withColumn("row", F.monotonically_increasing_id()), "signatures")
    sets = rows.where("n > 0").groupBy("n", "s1", "s2").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    )
    sets = saved(sets, "distinct_sets")
    signed = rows.select(F.col("row").alias("node"), "pairs").join(joinable(sets.select("node"), 8), "node", "left_semi")
    posts = saved(_posts(signed), "posts")

    # whole sets of the documents that may have a partner, one document of each set
    chosen = saved(posts.select("node").distinct().join(sets, "node").select("node", "n", "s1", "s2", "first_id"), "chosen")
    signed = signed.join(joinable(chosen.select("node"), 8), "node", "left_semi")
    first_ids = joinable(saved(chosen.select("first_id").distinct(), "chosen_ids"), 8)
    wanted = texts.join(first_ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    elements = wanted.mapInArrow(shingles.elements, "n long, s1 long, s2 long, elements array<long>")
    elements = elements.join(joinable(chosen, 40), ["n", "s1", "s2"]).groupBy("node").agg(F.first("elements").alias("elements"))
    elements = saved(elements.join(signed, "node"), "elements")

    def linked(pairs: DataFrame) -> DataFrame:
        ends = [elements.select(F.col("node").alias(e), F.col("pairs").alias(f"{e}_pairs"), F.col("elements").alias(f"{e}_set")) for e in "uv"]
        both = pairs.select("u", "v").join(ends[0], "u").join(ends[1], "v")
        both = both.where(F.size(F.array_intersect("u_pairs", "v_pairs")) >= MATCHES)
        shared = F.size(F.array_intersect("u_set", "v_set"))
        return both.where(100 * shared >= percent * (F.size("u_set") + F.size("v_set") - shared)).select("u", "v")

    groups = linked_groups(elements, posts, linked, percent).join(chosen, "node")
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = groups.join(least, "root").select("n", "s1", "s2", "component_id")
    copied = sets.where("copies > 1").join(found, ["n", "s1", "s2"], "left_anti")
    found = saved(found.union(copied.select("n", "s1", "s2", "first_id")), "components")
    component = F.coalesce("component_id", "doc_id")
    return rows.join(joinable(found, 32), ["n", "s1", "s2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
