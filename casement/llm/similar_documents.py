"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

All n-grams share one global order, the order of their 64-bit hashes, and that
order is cut into fragments.  Whatever needs the n-grams of many documents at
once is counted in each fragment on its own and summed per document or pair:

1. *Screen.*  Each fragment counts, for every document, the n-grams that some other
   document has too.  A document with less than four fifths of such n-grams (at a
   similarity of 0.8) can have no partner.  Only packed hashes are shuffled.
2. *Candidates.*  For the documents left, n-grams are ranked from rare to common.
   Two documents that link share one of the rarest of each.
3. *Partial overlaps.*  The n-grams that a candidate pair shares are counted per
   fragment and summed.

The join is meant for grouping, so it finds every component of the link graph
without listing all pairs of a large group; see ``linked_groups``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.llm.linked_groups import linked_groups
from casement.llm.storage import joinable, saved, small_batches
from casement.llm.words import text_blocks, window_hashes, words_of

BLOCK_BYTES = 2_000_000
SEGMENTS = 16
#: Stands for an n-gram that several sets of a block have.
_SHARED = 0


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    fragment_bytes: int = 16_000_000,
) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs without space or the controls 0x09 to 0x0D; A-Z count as a-z.
    A text with fewer than ``words`` words has its whole sequence as its only
    n-gram.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, its own included), and for work
    with rows that have no id of their own, ``text_hash`` and a number of the ``group``.

    A null, empty or blank text has no n-grams and links with nothing.  Repeated
    rows and equal texts link with each other.  A null id never becomes a
    component's id unless no member has one.  Other columns are ignored.  An
    empty table gives an empty result.  ``fragment_bytes`` is the amount of text
    whose n-grams one fragment takes; the number of fragments grows with the input.
    """
    with small_batches(docs.sparkSession):
        return _similar_documents(docs, id_col, text_col, words, percent, fragment_bytes)


def _similar_documents(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, fragment_bytes: int) -> DataFrame:
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    gram = _Grams(words)
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    rows = saved(hashed.mapInArrow(gram.signatures, "doc_id long, text_hash long, n long, s1 long, s2 long"), "signatures")
    distinct = rows.where("n > 0").groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(distinct, "distinct")

    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 << max(0, int(total // fragment_bytes).bit_length())
    shared = (
        texts.mapInArrow(gram.packed(fragments), "fragment int, block long, owner binary, low binary, facts binary")
        .groupBy("fragment")
        .applyInArrow(count_shared_grams, "block long, owner binary, facts binary")
        .groupBy("block")
        .applyInArrow(sum_shared_grams, "n long, s1 long, s2 long, shared long")
        .groupBy("n", "s1", "s2")
        .agg(F.max("shared").alias("shared"))
    )
    hopeful = distinct.join(shared.where(f"100 * shared >= {percent} * n"), ["n", "s1", "s2"])
    hopeful = saved(hopeful.select("n", "s1", "s2", "first_id"), "hopeful")

    sets, groups = _linked_sets(texts, hopeful, gram, percent)
    members = groups.join(sets.select("node", "n", "s1", "s2", "first_id"), "node")
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(least, "root").select("n", "s1", "s2", "component_id", F.xxhash64("root").alias("group"))
    copied = distinct.where("copies > 1").join(linked, ["n", "s1", "s2"], "left_anti")
    known = saved(linked.union(copied.select("n", "s1", "s2", F.col("first_id").alias("component_id"), F.col("s1").alias("group"))), "groups")
    return rows.join(joinable(known, 56), ["n", "s1", "s2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        "text_hash", F.coalesce("group", "s1").alias("group"),
    )


class _Grams:
    """The n-gram sets of Arrow batches of ``doc_id, text`` rows, in three forms."""

    def __init__(self, words: int) -> None:
        self.words = words

    def sets(self, column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """For each block of rows: its first row, and the sorted distinct n-gram hashes of each row."""
        for block in text_blocks(column, BLOCK_BYTES):
            _, row, hashed = window_hashes(words_of(block, True), block.rows, self.words, True)
            cuts = np.searchsorted(row, np.arange(block.rows + 1))
            yield block.first_row, [np.unique(hashed[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]

    @staticmethod
    def signature(grams: np.ndarray) -> tuple[int, int, int]:
        """Size and two sums that identify a set, whatever its order."""
        scrambled = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        scrambled ^= scrambled >> np.uint64(32)
        return len(grams), int(grams.sum(dtype=np.uint64).astype(np.int64)), int((scrambled * scrambled).sum(dtype=np.uint64).astype(np.int64))

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [self.signature(g) for _, sets in self.sets(batch.column("text")) for g in sets]
            n, s1, s2 = (pa.array([x[k] for x in signed], pa.int64()) for k in range(3))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), n, s1, s2], ["doc_id", "text_hash", "n", "s1", "s2"])

    def packed(self, fragments: int):
        """Rows of ``fragment, block, owner, low, facts``: the n-grams of a block that fall in a fragment.

        ``low`` has the 32 hash bits below the fragment's, ``owner`` the name of the set that has
        the n-gram, or 0 if several of the block have it; so a common n-gram is one entry per
        block.  ``facts``, in the block's first row, has each set's signature and how many of its
        n-grams others of the block have.  The packed size doesn't depend on the number of fragments.
        """
        bits = np.uint64(fragments.bit_length() - 1)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, sets in self.sets(batch.column("text")):
                    by_signature = {self.signature(g): g for g in sets if len(g)}
                    if not by_signature:
                        continue
                    signatures = np.array(list(by_signature), dtype=np.int64)
                    every = np.concatenate(list(by_signature.values()))
                    owner = np.repeat(np.arange(len(signatures)), signatures[:, 0])
                    order = np.argsort(every)
                    every, owner = every[order], owner[order]
                    first = np.concatenate(([True], every[1:] != every[:-1]))
                    alone = first & np.concatenate((first[1:], [True]))
                    within = np.bincount(owner[~alone], minlength=len(signatures))
                    facts = np.concatenate((signatures, within[:, None]), axis=1).tobytes()
                    owner = np.where(alone, _names(signatures)[owner], _SHARED).astype(np.uint32)[first]
                    every = every[first]
                    part = (every >> (np.uint64(64) - bits)).astype(np.int64) if bits else np.zeros(len(every), dtype=np.int64)
                    low = (every >> (np.uint64(32) - bits)).astype(np.uint32)
                    cuts = np.searchsorted(part, np.arange(fragments + 1))
                    full = np.flatnonzero(np.diff(cuts))
                    columns = [
                        pa.array(full, pa.int32()),
                        pa.array(np.full(len(full), signatures[:, 1:].sum()), pa.int64()),
                        *(pa.array([x[cuts[f] : cuts[f + 1]].tobytes() for f in full], pa.binary()) for x in (owner, low)),
                        pa.array([facts] + [b""] * (len(full) - 1), pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["fragment", "block", "owner", "low", "facts"])

        return pack

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of ``first_id, n, s1, s2, grams``: the sorted n-grams of a text, cut into ``SEGMENTS`` fragments."""
        limits = np.arange(1, SEGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // SEGMENTS)
        for batch in batches:
            for first_row, sets in self.sets(batch.column("text")):
                signed = [self.signature(g) for g in sets]
                cut = [x.astype(np.int64) for g in sets for x in np.split(g, np.searchsorted(g, limits))]
                inner = np.concatenate(([0], np.cumsum([len(x) for x in cut])))
                values = pa.ListArray.from_arrays(pa.array(inner, pa.int32()), pa.array(np.concatenate(cut), pa.int64()))
                outer = pa.array(np.arange(0, len(cut) + 1, SEGMENTS), pa.int32())
                columns = [
                    batch.column("doc_id").slice(first_row, len(sets)),
                    *(pa.array([x[k] for x in signed], pa.int64()) for k in range(3)),
                    pa.ListArray.from_arrays(outer, values),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["first_id", "n", "s1", "s2", "grams"])


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), dtype=kind) for x in column]


def _names(signatures: np.ndarray) -> np.ndarray:
    """A number from 1 to 2**32 - 1 for each set, the same in every block."""
    return signatures[:, 1].astype(np.uint64) % np.uint64(2**32 - 1) + np.uint64(1)


def count_shared_grams(table: pa.Table) -> pa.Table:
    """Of one fragment: for each block, the owners of n-grams that a different set of another block has."""
    owner, low = _numbers(table.column("owner"), np.uint32), _numbers(table.column("low"), np.uint32)
    which, every = np.concatenate(owner), np.concatenate(low)
    order = np.argsort(every)
    starts = np.flatnonzero(np.concatenate(([True], every[order[1:]] != every[order[:-1]])))
    which = which[order]
    # owned by one set throughout (its copies are in several blocks), or by several
    several = np.minimum.reduceat(which, starts) != np.maximum.reduceat(which, starts)
    shared = np.zeros(len(every), dtype=bool)
    shared[order] = np.repeat(several, np.diff(np.append(starts, len(every))))
    cuts = np.cumsum([0, *map(len, low)])
    found = [x[shared[a:b] & (x != _SHARED)].tobytes() for x, a, b in zip(owner, cuts, cuts[1:])]
    return pa.table([table.column("block"), pa.array(found, pa.binary()), table.column("facts")], names=["block", "owner", "facts"])


def sum_shared_grams(table: pa.Table) -> pa.Table:
    """Of one block: for each set, its n-grams that other sets have, summed over the fragments."""
    facts = np.frombuffer(next(x for x in table.column("facts").to_pylist() if x), dtype=np.int64).reshape(-1, 4)
    names, place = np.unique(_names(facts[:, :3]), return_inverse=True)
    owner = np.concatenate(_numbers(table.column("owner"), np.uint32))
    across = np.bincount(np.searchsorted(names, owner), minlength=len(names))[place]
    return pa.table([*(pa.array(facts[:, k]) for k in range(3)), pa.array(facts[:, 3] + across)], names=["n", "s1", "s2", "shared"])


def _alike(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Shared n-grams of each pair ``u, v``: counted per fragment, then summed."""
    fragments = sets.select("node", F.posexplode("grams").alias("fragment", "part")).where(F.size("part") > 0)
    left = fragments.join(joinable(pairs, 16), F.col("node") == F.col("u")).select("u", "v", "fragment", F.col("part").alias("a"))
    seconds = saved(pairs.select("v").distinct(), "seconds")
    right = fragments.join(joinable(seconds, 8), F.col("node") == F.col("v")).select("v", "fragment", F.col("part").alias("b"))
    partial = left.join(right, ["v", "fragment"]).select("u", "v", F.size(F.array_intersect("a", "b")).alias("k"))
    return partial.groupBy("u", "v").agg(F.sum("k").alias("shared"))


def _linked_sets(texts: DataFrame, hopeful: DataFrame, gram: _Grams, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sets of ``hopeful``, and the groups ``node, root`` of those that link."""
    wanted = joinable(hopeful.select(F.col("first_id").alias("wanted_id")).distinct(), 16)
    chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = chosen.mapInArrow(gram.segments, "first_id long, n long, s1 long, s2 long, grams array<array<long>>")
    sets = sets.join(hopeful.select("n", "s1", "s2"), ["n", "s1", "s2"], "left_semi")
    sets = sets.groupBy("n", "s1", "s2").agg(F.min("first_id").alias("first_id"), F.first("grams").alias("grams"))
    sets = saved(sets.withColumn("node", F.monotonically_increasing_id()), "sets")

    # the rarest n-grams of each set, as many as a link can't avoid all of
    grams = sets.select("node", "n", F.explode(F.flatten("grams")).alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = Window.partitionBy("node")
    ranked = grams.join(common, "gram").withColumn("own", F.col("n") - F.count(F.lit(1)).over(own))
    ranked = ranked.withColumn("rank", F.row_number().over(own.orderBy("sets", "gram")))
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    posts = ranked.where(F.col("rank") <= spare - F.col("own"))
    posts = saved(posts.select(F.col("gram").alias("key"), "node", (-F.col("own") / F.col("n")).alias("weight")), "posts")

    sizes = sets.select("node", "n")

    def linked(pairs: DataFrame) -> DataFrame:
        shared = _overlaps(pairs.select("u", "v"), sets).join(sizes.toDF("u", "un"), "u").join(sizes.toDF("v", "vn"), "v")
        return shared.where(_alike(F.col("shared"), F.col("un"), F.col("vn"), percent))

    return sets, linked_groups(sets.select("node", F.flatten("grams").alias("elements")), posts, linked, percent)
