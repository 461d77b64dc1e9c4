"""Groups of linked sets without comparing all pairs of a large group.

Sets that may link are listed under common keys.  Everyone under a key is first compared
with the key's most typical set, so a group of many copies costs one comparison each.
What is left are pairs of a set that isn't linked with the typical one (an outsider) and
another member.  Each member is then seen as its *differences* from the typical set R: the
elements it lacks and those it has more.  With l and m such differences, s of them shared,

    |a & b| = |R| - l_a - l_b + s

and with a member's distance d = 100 l + p m, for a similarity of p percent, a and b link if

    (100 + p) s >= d_a + d_b - (100 - p) |R|

For an outsider d is greater than (100 - p) |R|, so it has to share about half of the
differences of its partner.  Edits that only one copy has are never shared, so few pairs
qualify; they are found under their rarest differences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casement.llm.components import connected_components
from casement.llm.storage import joinable, saved


def linked_groups(sets: DataFrame, posts: DataFrame, linked: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Label each node that has a link with the root of its group: ``node, root``.

    ``sets`` has ``node, elements`` (distinct numbers), stored.  ``posts`` lists nodes under
    keys, ``key, node, weight``: two sets that link share a key, and the set with the greatest
    weight under a key is its typical one.  ``linked`` takes pairs ``u, v`` and returns those with
    a Jaccard similarity of ``percent`` / 100 or more.
    """
    typical = F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("t")
    typical = posts.groupBy("key").agg(typical, F.count(F.lit(1)).alias("n")).where("n > 1")
    typical = saved(typical.select("key", (-F.col("t.node")).alias("v")), "typical")
    near = posts.join(typical, "key").where("node <> v").select(F.col("node").alias("u"), "v").distinct()
    near = saved(near, "near")
    first = saved(linked(near), "first_links").select("u", "v")
    groups = saved(connected_components(first), "first_groups")

    members = _with_root(_with_root(near, groups, "u"), groups, "v")
    contested = members.where("u_root <> v_root").select("v").distinct()
    members = saved(members.join(contested, "v"), "contested")
    rest = saved(_outside_pairs(members, sets, percent), "outside_pairs")
    return connected_components(first.union(linked(rest).select("u", "v")))


def _with_root(pairs: DataFrame, groups: DataFrame, end: str) -> DataFrame:
    roots = groups.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
    return pairs.join(roots, end, "left").withColumn(f"{end}_root", F.coalesce(f"{end}_root", end))


def _outside_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u, v`` of different groups that their differences from a typical set don't exclude."""
    ends = [sets.select(F.col("node").alias(end), F.col("elements").alias(f"{end}_set")) for end in "uv"]
    apart = members.join(ends[0], "u").join(ends[1], "v").select(
        "u", "v", "u_root", (F.col("u_root") != F.col("v_root")).alias("outside"), ((100 - percent) * F.size("v_set")).alias("spare"),
        F.array_except("v_set", "u_set").alias("lacks"), F.array_except("u_set", "v_set").alias("more"),
    )
    distance = 100 * F.size("lacks") + percent * F.size("more")
    keys = F.concat(F.transform("lacks", lambda x: F.xxhash64("v", F.lit(0), x)), F.transform("more", lambda x: F.xxhash64("v", F.lit(1), x)))
    apart = saved(apart.select("u", "v", "u_root", "outside", distance.alias("d"), "spare", keys.alias("keys")), "differences")

    # only differences that an outsider has, and that members of several groups have
    each = apart.select("u", "v", "u_root", "outside", "d", "spare", F.explode("keys").alias("key"))
    spread = each.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.max("outside").alias("outside"), (F.min("u_root") < F.max("u_root")).alias("several")
    )
    spread = saved(spread.where("n > 1 AND outside AND several").select("key", "n"), "shared_differences")
    own = Window.partitionBy("v", "u")
    shared = each.join(joinable(spread, 16), "key").withColumn("rank", F.row_number().over(own.orderBy("n", "key")))
    shared = shared.withColumn("after", F.count(F.lit(1)).over(own) - F.col("rank"))  # later ones of the same member

    # a is the member farther away, always an outsider; each is posted under as many of its rarest
    # differences as a link can't avoid all of
    whole = 100 + percent
    far = F.col("outside") & (whole * (F.col("after") + 1) >= F.col("d") - F.col("spare") + 1)
    close = whole * (F.col("after") + 1) >= F.greatest(F.col("d") + 1, 2 * F.col("d") - F.col("spare"))
    shared = saved(shared.select("key", "u", "u_root", "d", "spare", "after", far.alias("far"), close.alias("close")).where("far OR close"), "posted")
    a, b = (shared.where(role).select("key", "spare", *(F.col(c).alias(f"{c}_{role}") for c in ("u", "u_root", "d", "after"))) for role in ("far", "close"))
    farther = F.struct("d_far", "u_far") > F.struct("d_close", "u_close")
    # at the first difference that both have, no more than the later ones can follow
    enough = whole * (1 + F.least("after_far", "after_close")) >= F.col("d_far") + F.col("d_close") - a["spare"]
    pairs = a.join(b.drop("spare"), (a["key"] == b["key"]) & (F.col("u_root_far") != F.col("u_root_close")) & farther & enough)
    return pairs.select(F.least("u_far", "u_close").alias("u"), F.greatest("u_far", "u_close").alias("v")).distinct()
