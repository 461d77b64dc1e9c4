"""Split a corpus into shards of equal bytes by a histogram sort.

Shards are ranges of a key.  The range limits are found without sorting: probe keys
are spread over the open range of each limit, one pass counts the exact bytes up to
every probe, and the ranges close in until each limit is near enough.  Only then do
the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.llm.storage import joinable, saved

PROBES = 2_048
#: Number of values of the second key, which divides large groups of rows with the same key.
CUTS = 1 << 32


def byte_splitters(rows: DataFrame, shards: int, tolerance: float = 0.005) -> list[tuple[int, int]]:
    """Places that cut ``rows(key long, cut long, size long)`` into ranges of nearly equal size.

    Returns ``shards`` - 1 pairs of ``key`` and ``cut``; a range ends with its limit.
    Each is within ``tolerance`` of a shard's size from its ideal place, or at the
    row nearest to it.  Rows with the same key stay together unless a limit would be
    further off than that; then their ``cut``, from 0 to below ``CUTS``, divides them.
    The driver holds ``PROBES`` counts per open limit.
    """
    total, low, high = rows.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    if total is None:
        return [(0, 0)] * (shards - 1)
    slack = tolerance * total / shards
    goals = [total * k / shards for k in range(1, shards)]
    known = {low - 1: 0, high: total}
    nearest = _nearest_keys(rows, known, goals, slack)
    limits = [(key, CUTS) for key in nearest]
    # where even the nearest key is too far off, the goal lies inside the rows of one key
    inside = {n: k + (known[k] < goals[n]) for n, k in enumerate(nearest) if abs(known[k] - goals[n]) > slack}
    if inside:
        groups = sorted(set(inside.values()))
        ends = {-1: 0}
        for i, key in enumerate(groups):
            ends[(i + 1) * CUTS - 1] = ends[i * CUTS - 1] + known[key] - known[key - 1]
        number = F.array_position(F.array(*[F.lit(k).cast("long") for k in groups]), F.col("key")) - 1
        members = rows.where(F.col("key").isin(groups)).select((number * CUTS + F.col("cut")).alias("key"), "size")
        first = {key: i * CUTS for i, key in enumerate(groups)}
        within = [ends[first[key] - 1] + goals[n] - known[key - 1] for n, key in inside.items()]
        for (n, key), place in zip(inside.items(), _nearest_keys(members, ends, within, slack)):
            limits[n] = (key, place - first[key])
    return limits


def _nearest_keys(rows: DataFrame, known: dict[int, int], goals: list[float], slack: float) -> list[int]:
    """For each goal a key with that many bytes up to it, give or take ``slack``, or the nearest there is.

    ``known`` has the bytes up to some keys, at least the ends of the range; those found on the way are added.
    """
    done: dict[int, int] = {}
    while len(done) < len(goals):
        keys = sorted(known)
        below = np.array([known[k] for k in keys], dtype=np.float64)
        spans = set()
        for n, goal in enumerate(goals):
            if n in done:
                continue
            after = min(int(np.searchsorted(below, goal)), len(keys) - 1)
            near = min((abs(below[i] - goal), keys[i]) for i in (max(after - 1, 0), after))
            a, b = keys[max(after - 1, 0)], keys[after]
            if near[0] <= slack or b - a <= 1:
                done[n] = near[1]
            else:
                spans.add((a, b))
        if spans:
            probes = sorted({a + (b - a) * i // PROBES for a, b in spans for i in range(1, PROBES)} - known.keys())
            known.update(_bytes_upto(rows, sorted({*probes, *(x for span in spans for x in span)}), known))
    return [done[n] for n in range(len(goals))]


def _bytes_upto(rows: DataFrame, probes: list[int], known: dict[int, int]) -> dict[int, int]:
    """Exact bytes of all keys up to each probe, from one sum per task and probe."""
    edges = np.array(probes, dtype=np.float64 if max(map(abs, probes)) >= 1 << 63 else np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(edges) + 1, dtype=np.int64)
        for batch in batches:
            np.add.at(sums, np.searchsorted(edges, batch.column("key").to_numpy()), batch.column("size").to_numpy())
        full = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(sums[full], pa.int64())], ["probe", "size"])

    found = rows.select("key", "size").mapInArrow(count, "probe int, size long").groupBy("probe").agg(F.sum("size").alias("size")).collect()
    between = np.zeros(len(probes) + 1, dtype=np.int64)
    for r in found:
        between[r["probe"]] = r["size"]
    out, at = {}, 0
    for n, probe in enumerate(probes):
        # a known limit restarts the sum: rows outside the open ranges count there already
        at = known[probe] if probe in known else at + int(between[n])
        out[probe] = at
    return out


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none if null) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", rows_per_task: int = 50_000) -> DataFrame:
    """Put documents into shards of nearly equal bytes; equal texts share a shard if they are few.

    Returns ``docs`` plus ``shard`` (from 0) and ``slot`` (the row's number in its
    shard, from 0 without gaps); columns of these names are replaced.  The key is a
    hash of the text, so a shard is a random part of the corpus, and the rows of a
    shard are in random order.  A group of equal texts that would make shards uneven is
    divided by a hash of the id.  A shard can differ from the mean by about one percent, or
    by the size of the largest text; rows equal in id and text count as one.

    Null texts have size 1 and count as equal.  Rows equal in id and text take
    neighbouring slots in any order.  An empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    key = F.xxhash64(text)
    order = F.xxhash64(F.lit(17), F.col(id_col), text)
    rows = saved(docs.select(key.alias("key"), text_size(text).alias("size"), order.alias("order")), "keys")
    # hashed again, so that the rows of a divided group are in random order too
    cut = lambda o: F.shiftrightunsigned(F.xxhash64(F.lit(5), o), 32)
    place = lambda k, c: F.struct(k.cast("long").alias("key"), c.cast("long").alias("cut"))
    splitters = sorted(byte_splitters(rows.withColumn("cut", cut(F.col("order"))), shards))
    limits = F.array(*[place(F.lit(k), F.lit(c)) for k, c in splitters])
    parts = 1 + rows.count() // (shards * rows_per_task)
    shard = lambda k, o: F.size(F.filter(limits, lambda x: x < place(k, cut(o)))) if shards > 1 else F.lit(0)
    part = lambda o: F.pmod(o, F.lit(parts))

    counts = rows.groupBy(shard(F.col("key"), F.col("order")).alias("_s"), part(F.col("order")).alias("_p")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("_s").orderBy("_p")) - F.col("n")
    counts = joinable(saved(counts.select((F.col("_s") * parts + F.col("_p")).alias("_cell"), before.alias("_before")), "counts"), 16)
    placed = docs.withColumns({"shard": shard(key, order), "_part": part(order), "_order": order})
    slot = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order")) - 1
    placed = placed.withColumn("slot", slot).join(counts, F.col("shard") * parts + F.col("_part") == F.col("_cell"))
    return placed.withColumn("slot", (F.col("slot") + F.col("_before")).cast("long")).drop("_part", "_order", "_cell", "_before")
