"""Mix the sources of a corpus to target weights by drawing blocks without replacement.

The documents of a source are laid out in a fixed random order, the order of a
hash.  A source's target says how far the mix reads into that order; a target
above the source's own size starts a second reading.  Equal ranges of the hash
order are the source's blocks.  A splitting tree deals the blocks out to output
shards: each node draws from a multivariate hypergeometric distribution how many
blocks of every source go to its left half, so the counts add up exactly.  Which
blocks those are follows from a permutation, and each shard is shuffled locally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
ORDER_BITS = 60
_STEP_BITS = 15


@dataclass(frozen=True)
class MixPlan:
    """Weights for sources in code point order (repeating), the size of the mix
    relative to the input, and how often a document may be taken."""

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most_repeats: int = 2
    shards: int = 16
    blocks_per_source: int = 256
    seed: int = 20_240


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_order(seed: int, *columns: Column) -> Column:
    """A row's place in the fixed random order of its source, an integer of 60 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - ORDER_BITS)


def source_targets(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """How much the mix takes of each source: ``source, source_size, target``.

    ``sizes`` has one row per source, so its windows are small.  Targets share
    ``plan.share`` times the total by weight.  No target passes ``most_repeats``
    times its source's size; what is above goes to the others by weight.  That
    fills the sources with the least room per weight first, so one ordered pass
    finds the common level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weights = F.array(*map(F.lit, plan.weights))
    rows = sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(plan.weights)))))
    rows = rows.withColumn("room", F.col("source_size") * float(plan.most_repeats))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * plan.share
    left = total - F.coalesce(F.sum("room").over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    rows = rows.withColumn("level", left / weight_left)
    # the level stays the same for all sources after the last one that is full
    full = F.col("room") <= F.col("level") * F.col("weight")
    level = F.min(F.when(~full, F.struct((F.col("room") / F.col("weight")).alias("r"), F.col("level")))).over(everything)["level"]
    target = F.least("room", F.coalesce(level, F.col("level")) * F.col("weight"))
    return rows.select("source", "source_size", F.when(full, F.col("room")).otherwise(target).alias("target"))


def _limits(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Where in its order the last reading of each source stops.

    Adds to ``targets``: full readings ``laps``, the place ``stop`` and the words
    ``part`` taken at that place, out of the ``stop_size`` words there.  The place is
    found digit by digit: each pass sums the words below 32,768 equal ranges of
    the range found before, so no task sorts the rows of a source.
    """
    now = targets.withColumn("goal", F.floor("target").cast("long"))
    now = now.withColumn("laps", F.when(F.col("source_size") > 0, F.expr("goal div source_size")).otherwise(F.lit(0)))
    now = now.withColumn("part", F.col("goal") - F.col("laps") * F.col("source_size")).withColumn("stop", F.lit(0).cast("long"))
    now = saved(now, "targets")
    for shift in range(ORDER_BITS - _STEP_BITS, -1, -_STEP_BITS):
        high = F.shiftright("place", shift + _STEP_BITS)
        ranges = (
            rows.join(F.broadcast(now.select(F.col("source").alias("s"), "stop")), F.col("source").eqNullSafe(F.col("s")))
            .where(high == F.col("stop"))
            .groupBy("source", F.shiftright("place", shift).alias("digit"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        ranges = ranges.withColumn("upto", upto).select(F.col("source").alias("s"), "digit", "words", "upto")
        # the first range that goes beyond what is left to take
        inside = now.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("upto") > F.col("part")), "left")
        first = F.min(F.struct("digit", "words", "upto")).alias("f")
        keys = ["source", "source_size", "target", "goal", "laps", "part"]
        now = inside.groupBy(*keys).agg(first).withColumn("part", F.col("part") - F.coalesce(F.expr("f.upto - f.words"), F.lit(0)))
        now = now.withColumn("stop", F.coalesce("f.digit", F.lit(0))).withColumn("stop_size", F.coalesce("f.words", F.lit(0))).drop("f")
        now = saved(now, "targets")
    return now


def deal_blocks(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Split block quotas (one per source) over shards; returns sources x shards.

    Each tree node gives its left half the share of its blocks that fits its
    shards, drawn without replacement over all sources.
    """
    rng = np.random.default_rng(seed)
    out = np.zeros((len(quotas), shards), dtype=np.int64)
    open_nodes = [(0, shards, np.asarray(quotas, dtype=np.int64))]
    while open_nodes:
        low, high, own = open_nodes.pop()
        if high - low == 1:
            out[:, low] = own
            continue
        middle = (low + high) // 2
        wanted = round(own.sum() * (middle - low) / (high - low))
        left = rng.multivariate_hypergeometric(own, wanted, method="marginals")
        open_nodes += [(low, middle, left), (middle, high, own - left)]
    return out


def mix_sources(
    docs: DataFrame, plan: MixPlan = MixPlan(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", size_col: str | None = None
) -> DataFrame:
    """Decide how often, how far and in which shard the mix takes each document.

    Returns ``docs`` plus one struct column ``mix``: ``size`` (words of the text; a
    null text has none), ``source_size``, ``target``, ``taken`` (words taken, repeats
    counted) and ``draws``, an array with a ``shard``, a random ``place`` in it and the
    ``words`` of each time that the document is taken.  A column named ``mix`` is
    replaced.  Only the last document of a source is taken in part, so each source
    gives its target, rounded down.  Rows that are equal in id and text share a
    place; if the target ends there, each gives the same share of its words.

    ``size_col`` names a column with the words of each text, where they are known; ``text_col`` may
    then be any value that tells texts apart.  A null source is a source of its own and comes last.  Reruns give the same
    mix.  What reaches the driver is one row per source.
    """
    text, source = F.col(text_col).cast("string"), F.col(source_col).cast("string")
    place = hash_order(plan.seed, F.col(id_col), text)
    words = F.col(size_col) if size_col else word_count(text)
    rows = saved(docs.select(source.alias("source"), words.alias("size"), place.alias("place")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = _limits(rows, source_targets(sizes, plan)).orderBy(F.col("source").isNull(), "source").collect()

    width = ORDER_BITS - int(math.log2(plan.blocks_per_source))
    quotas = [r["laps"] * plan.blocks_per_source + (r["stop"] >> width) + (r["part"] > 0) for r in limits]
    dealt = deal_blocks(np.array(quotas, dtype=np.int64), plan.shards, plan.seed).cumsum(axis=1)
    steps = [_coprime(q, plan.seed + k) for k, q in enumerate(quotas)]
    fields = "s string, source_size long, target double, laps long, stop long, part long, stop_size long, quota long, step long, upto array<long>"
    table = docs.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], r["target"], r["laps"], r["stop"], r["part"], r["stop_size"], q, s, [int(x) for x in d]) for r, q, s, d in zip(limits, quotas, steps, dealt)],
        fields,
    )
    table = table.select(F.struct(*table.columns).alias("_source"))
    if len(limits) * plan.shards * 8 < 32_000_000:
        table = F.broadcast(table)
    facts = F.struct(words.alias("size"), place.alias("place"))
    out = docs.withColumn("mix", facts).join(table, source.eqNullSafe(F.col("_source.s")), "left")

    size, at, own = F.col("mix.size"), F.col("mix.place"), F.col("_source")
    last = F.when(at < own["stop"], size).when(at == own["stop"], F.expr("mix.size * _source.part div greatest(_source.stop_size, 1)")).otherwise(F.lit(0))
    block = F.shiftright(at, width)

    def draw(lap: Column) -> Column:
        words = F.when(lap < own["laps"], size).otherwise(last)
        dealt_as = F.pmod((lap * plan.blocks_per_source + block) * own["step"], F.greatest(own["quota"], F.lit(1)))
        shard = F.size(F.filter(own["upto"], lambda x: x <= dealt_as))
        return F.struct(shard.alias("shard"), F.xxhash64(at, lap, F.lit(plan.seed)).alias("place"), words.cast("long").alias("words"))

    draws = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), own["laps"]), draw), lambda d: d["words"] > 0)
    taken = own["laps"] * size + last
    mix = F.struct(size.alias("size"), own["source_size"].alias("source_size"), own["target"].alias("target"), taken.cast("long").alias("taken"), draws.alias("draws"))
    return out.withColumn("mix", mix).drop("_source")


def _coprime(n: int, seed: int) -> int:
    """A multiplier that permutes 0 .. n - 1."""
    step = int(np.random.default_rng(seed).integers(1, max(2, min(n, 1 << 20))))
    while math.gcd(step, max(n, 1)) != 1:
        step += 1
    return step


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with ``mix_shard``, in random order within a shard.

    Texts stay whole, also the one at which a source's target ends.
    """
    rows = mixed.withColumn("mix", F.explode("mix.draws")).withColumns({"mix_shard": F.col("mix.shard"), "mix": F.col("mix.place")})
    return rows.repartition("mix_shard", F.pmod("mix", F.lit(16))).sortWithinPartitions("mix_shard", "mix").drop("mix")
