"""Repair the roles of chat conversations at the least cost and render them.

A legal conversation is an optional system turn and then user and assistant turns
in exchange, the assistant last.  Dynamic programming over that automaton finds the
cheapest way to read the turns as a legal conversation: a turn can keep its role,
join the turn before, or take another role, and empty turns can be put in between.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from casement.llm.storage import saved, small_batches

#: What the automaton has seen last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, NAME_UNKNOWN, INSERT = 2, 5, 1, 4
PART_TURNS = 512
_FAR = 1 << 40


def _steps() -> tuple[np.ndarray, dict[tuple[int, int, int], tuple[tuple[int, ...], bool, int]]]:
    """Cost of going from one state to another over a turn of a role (0: unknown), and how.

    ``how`` has the empty turns put before it, whether it joins the turn before, and its role.
    """
    cost, how = np.full((4, 4, 4), _FAR, dtype=np.int64), {}
    fillers = {s: [()] + [(a,) for a in NEXT[s]] + [(a, b) for a in NEXT[s] for b in NEXT[a]] for s in range(4)}
    for role in range(4):
        for state in range(4):
            options = []
            for extra in fillers[state]:
                at = extra[-1] if extra else state
                for new in NEXT[at]:
                    name = 0 if new == role else NAME_UNKNOWN if role == 0 else RELABEL
                    options.append((INSERT * len(extra) + name, new, extra, False))
            if state != START:
                options.append((MERGE + (0 if role == state else NAME_UNKNOWN if role == 0 else RELABEL), state, (), True))
            for price, new, extra, joins in sorted(options, key=lambda o: (o[0], o[3], o[2], o[1])):
                if price < cost[role, state, new]:
                    cost[role, state, new], how[role, state, new] = price, (extra, joins, new)
    return cost, how


STEP_COST, STEP = _steps()
#: Cost of ending in each state: an empty assistant turn closes an open user turn.
END_COST = np.array([_FAR, 2 * INSERT, INSERT, 0], dtype=np.int64)
END_FILL = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def role_number(role: str | None) -> int:
    return {"system": SYSTEM, "user": USER, "human": USER, "assistant": ASSISTANT, "model": ASSISTANT}.get((role or "").strip().lower(), 0)


@lru_cache(maxsize=50_000)
def part_costs(roles: tuple[int, ...]) -> list[int]:
    """The least cost between any two states over turns of these roles, row by row."""
    total = np.where(np.eye(4, dtype=bool), 0, _FAR)
    for role in roles:
        total = np.minimum((total[:, :, None] + STEP_COST[role][None]).min(axis=1), _FAR)
    return total.ravel().tolist()


def part_ends(parts: list[list[int]]) -> list[list[int]]:
    """For the parts of one conversation in order, given by their costs: the states in which each
    begins and ends on the cheapest way, and the cost of the whole way."""
    costs = [np.array(x, dtype=np.int64).reshape(4, 4) for x in parts]
    best = [np.where(np.arange(4) == START, 0, _FAR)]
    for c in costs:
        best.append((best[-1][:, None] + c).min(axis=0))
    state, total = int((best[-1] + END_COST).argmin()), int((best[-1] + END_COST).min())
    ends = []
    for c, before in zip(reversed(costs), reversed(best[:-1])):
        enter = int((before + c[:, state]).argmin())
        ends.append([enter, state, total])
        state = enter
    return ends[::-1]


def repair(roles: list[str | None], texts: list[str | None], enter: int = START, leave: int | None = None, last: bool = True) -> tuple[list[tuple[int, str, bool]], int]:
    """The cheapest legal reading of some turns: messages of role, text and whether it goes on
    with the message before the first turn; and the cost."""
    best, came = [np.where(np.arange(4) == enter, 0, _FAR)], []
    for role in roles:
        paths = best[-1][:, None] + STEP_COST[role_number(role)]
        came.append(paths.argmin(axis=0))
        best.append(paths.min(axis=0))
    closing = END_COST if last else np.zeros(4, dtype=np.int64)
    state = int((best[-1] + closing).argmin()) if leave is None else leave
    cost, states = int(best[-1][state] + closing[state]), [state]
    for where in reversed(came):
        states.append(int(where[states[-1]]))
    states.reverse()
    out: list[tuple[int, str, bool]] = []
    for role, text, a, b in zip(roles, texts, states, states[1:]):
        extra, joins, new = STEP[role_number(role), a, b]
        out += [(x, "", False) for x in extra]
        if joins and out:
            out[-1] = (new, "\n\n".join(filter(None, (out[-1][1], text or ""))), out[-1][2])
        else:
            out.append((new, text or "", joins))
    if last:
        out += [(x, "", False) for x in END_FILL[states[-1]]]
    return out, cost


def render(messages: list[tuple[int, str, bool]], last: bool = True) -> str:
    """Messages between ``<|im_start|>role`` and ``<|im_end|>`` marks.

    A part of a conversation leaves its last message open; the next part closes it
    or goes on with it.
    """
    out = []
    for k, (role, text, goes_on) in enumerate(messages):
        if goes_on:
            out.append(f"\n\n{text}" if text else "")
        else:
            out.append(f"<|im_start|>{ROLES[role]}\n{text}")
        if k < len(messages) - 1 or last:
            out.append("<|im_end|>\n")
    return "".join(out)


@F.pandas_udf(ArrayType(LongType()))
def _part_costs(roles: pd.Series) -> pd.Series:
    return roles.map(lambda part: part_costs(tuple(map(role_number, part))))


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _part_ends(costs: pd.Series) -> pd.Series:
    return costs.map(part_ends)


@F.pandas_udf(StructType().add("messages", LongType()).add("rendered", StringType()))
def _rendered(roles: pd.Series, texts: pd.Series, ends: pd.Series, last: pd.Series) -> pd.DataFrame:
    found = []
    for part_roles, part_texts, (enter, leave, _), is_last in zip(roles, texts, ends, last):
        messages, _ = repair(list(part_roles), list(part_texts), int(enter), int(leave), bool(is_last))
        closes = "<|im_end|>\n" if enter != START and not messages[0][2] else ""
        found.append((sum(not m[2] for m in messages), closes + render(messages, bool(is_last))))
    return pd.DataFrame(found, columns=["messages", "rendered"])


def format_chats(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair and render the conversations of ``turns(conv_id, turn, role, text)``.

    Returns one row per conversation: ``conv_id``, ``turns``, ``messages``, ``cost`` (of its
    repair) and ``rendered``.  Long conversations are repaired in parts of at most
    ``part_turns`` turns, whatever their turn numbers; only the finished text is put
    together in one place.

    Turns go by number, then role, then text; a null number comes after all others.
    Rows that are equal in all four columns count once.  A null or unfamiliar role fits
    any place at little cost; a null text is empty.  A turn without a conversation
    id is a conversation of its own.  Further columns are ignored; an empty table gives an
    empty result.  Ways of equal cost are told apart by a fixed order, so reruns agree.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")).distinct()
    own = F.concat(F.lit("-"), F.xxhash64("turn", "role", "text").cast("string"))
    rows = rows.withColumn("chat", F.coalesce(F.col("conv_id").cast("string"), own))
    order = (F.col("chat"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = saved(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")

    turn = F.struct("place", "role", "text")
    parts = rows.groupBy("chat", "conv_id", F.floor(F.col("place") / part_turns).alias("part")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    with small_batches(spark):
        parts = saved(parts.withColumn("costs", _part_costs("turns.role")), "parts")
        whole = parts.groupBy("chat").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("parts"))
        ends = whole.withColumn("ends", _part_ends("parts.costs")).select("chat", "parts.part", F.posexplode("ends").alias("k", "ends"))
        ends = ends.select("chat", F.get("part", F.col("k")).alias("part"), "ends", (F.col("k") == F.size("part") - 1).alias("last"))
        done = parts.join(saved(ends, "ends"), ["chat", "part"]).withColumn("out", _rendered("turns.role", "turns.text", "ends", "last"))
        done = saved(done.select("chat", "conv_id", "part", F.size("turns").alias("turns"), F.col("ends")[2].alias("cost"), "out.*"), "rendered")
    text = F.array_join(F.array_sort(F.collect_list(F.struct("part", "rendered")))["rendered"], "")
    counts = [F.sum("turns").alias("turns"), F.sum("messages").alias("messages"), F.max("cost").alias("cost")]
    return done.groupBy("chat", "conv_id").agg(*counts, text.alias("rendered")).drop("chat")
