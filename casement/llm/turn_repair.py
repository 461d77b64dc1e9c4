"""Cheapest repair of the turn order of conversations, in linear space.

A repaired conversation is empty or alternates user and assistant, ends with the
assistant and may begin with one system turn.  Four states say how far a legal
sequence has come.  What one turn costs between any two states is a small table, so
a stretch of turns is a table as well, and stretches can be joined.

Hirschberg's scheme finds the edits: costs from the front and from the back meet in
the middle of a stretch, the cheapest crossing state is kept, and both halves are
solved alone.  Only cost vectors are held, never a table of all turns and states.
The same scheme first crosses the blocks of a long conversation, which different
tasks have summed up, and then the turns within each block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from casement.llm.storage import joinable, saved

START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The speaker that can follow in each state, besides a system turn at the start.
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: What has to follow the last turn.
ENDING = {START: "", SYSTEM: "IuIa", USER: "Ia", ASSISTANT: ""}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
BLOCK_TURNS = 1024

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_WORD = r"[^\x20\x09-\x0D]"

# A step is a tuple of rows, one for each state before it; a row has (cost, order) for each
# state after it, or None.  ``order`` ranks the row's edit strings; a cheaper one wins first.
Step = tuple


def _turn_edits(kind: str) -> list[list[tuple[int, str] | None]]:
    """Cheapest edits of one turn between all states: inserted turns, then its own edit.

    ``kind`` is ``D`` for a turn that has to go, else the role's initial (``o`` for other
    roles), as a capital if the text is cut off.
    """
    table = [[None] * 4 for _ in range(4)]
    for before in range(4):
        state, inserted, spent = before, "", 0
        for _ in range(4):
            ways = [(COSTS["D"], "D-", state)]
            if kind != "D":
                more = TRUNCATED_COST * kind.isupper()
                role = kind.lower()
                if role == NEXT[state] or (role == "s" and state == START):
                    ways.append((COSTS["K"] + more, "K-", AFTER[role]))
                ways.append((COSTS["R"] + more, "R" + NEXT[state], AFTER[NEXT[state]]))
            for cost, edit, after in ways:
                way = (spent + cost, inserted + edit)
                if table[before][after] is None or _audit_key(way) < _audit_key(table[before][after]):
                    table[before][after] = way
            inserted, spent, state = inserted + "I" + NEXT[state], spent + COSTS["I"], AFTER[NEXT[state]]
    return table


def _audit_key(way: tuple[int, str]) -> tuple[int, str]:
    return way[0], way[1][::2]


EDITS = {kind: _turn_edits(kind) for kind in "DsuaoSUAO"}
STEPS: dict[str, Step] = {
    kind: tuple(tuple(way and (way[0], way[1][::2]) for way in row) for row in table) for kind, table in EDITS.items()
}


def _ranked(ways: list[tuple | None]) -> tuple:
    """Replace the order keys of (cost, key) pairs by their ranks."""
    ranks = {key: k for k, key in enumerate(sorted(way[1] for way in ways if way))}
    return tuple(way and (way[0], ranks[way[1]]) for way in ways)


@lru_cache(maxsize=200_000)
def _forward(vector: tuple, step: Step) -> tuple[int, tuple]:
    """Cost vector behind a step, less its least cost, and that cost.

    Edit strings that end with the same turn are never prefixes of one another, so the
    first difference decides and ranks carry all that later comparisons need.
    """
    ways = []
    for after in range(4):
        found = [(a[0] + b[0], (a[1], b[1])) for a, row in zip(vector, step) if a and (b := row[after])]
        ways.append(min(found, default=None))
    least = min(way[0] for way in ways if way)
    return least, _ranked([way and (way[0] - least, way[1]) for way in ways])


@lru_cache(maxsize=200_000)
def _backward(costs: tuple, step: Step) -> tuple:
    """Least cost from each state before a step to the end that ``costs`` counts from, less the least."""
    found = [min((way[0] + c for way, c in zip(row, costs) if way and c is not None), default=None) for row in step]
    least = min(c for c in found if c is not None)
    return tuple(None if c is None else c - least for c in found)


def _only(state: int, value: object) -> tuple:
    return tuple(value if k == state else None for k in range(4))


def crossings(steps: Sequence[Step], first: int, last: int) -> list[int]:
    """States behind each step on the cheapest way from ``first`` to ``last``; of equal ones, that with the least edits in ASCII order."""
    if len(steps) == 1:
        return [last]
    middle = len(steps) // 2
    front, back = _only(first, (0, 0)), _only(last, 0)
    for step in steps[:middle]:
        _, front = _forward(front, step)
    for step in reversed(steps[middle:]):
        back = _backward(back, step)
    _, _, state = min((a[0] + b, a[1], k) for k, (a, b) in enumerate(zip(front, back)) if a and b is not None)
    return crossings(steps[:middle], first, state) + crossings(steps[middle:], state, last)


@lru_cache(maxsize=50_000)
def summed_up(kinds: str) -> Step:
    """All turns of a block as one step."""
    rows = []
    for before in range(4):
        vector, spent = _only(before, (0, 0)), 0
        for kind in kinds:
            least, vector = _forward(vector, STEPS[kind])
            spent += least
        rows.append(tuple(way and (way[0] + spent, way[1]) for way in vector))
    return tuple(rows)


def route(blocks: Sequence[Step]) -> list[tuple[int, int]]:
    """States before and behind each block of a conversation."""
    vector = _only(START, (0, 0))
    for block in blocks:
        _, vector = _forward(vector, block)
    rest = [sum(COSTS[e] for e in ENDING[k][::2]) for k in range(4)]
    _, _, last = min((way[0] + rest[k], way[1], k) for k, way in enumerate(vector) if way)
    behind = crossings(blocks, START, last)
    return list(zip([START, *behind[:-1]], behind))


@lru_cache(maxsize=50_000)
def block_edits(kinds: str, first: int, last: int) -> list[str]:
    """Edits of each turn of a block: pairs of an edit's initial and the role it gives."""
    behind = crossings([STEPS[kind] for kind in kinds], first, last)
    return [EDITS[kind][a][b][1] for kind, a, b in zip(kinds, [first, *behind[:-1]], behind)]


def _packed(step: Step) -> str:
    return " ".join("-" if way is None else f"{way[0]}:{way[1]}" for row in step for way in row)


def _unpacked(text: str) -> Step:
    ways = [None if x == "-" else tuple(map(int, x.split(":"))) for x in text.split(" ")]
    return tuple(tuple(ways[k : k + 4]) for k in range(0, 16, 4))


@F.pandas_udf(StringType())
def _summary(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for kinds in batches:
        yield kinds.map(lambda k: _packed(summed_up(k)))


@F.pandas_udf(ArrayType(StringType()))
def _routes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for blocks in batches:
        yield blocks.map(lambda b: [f"{x}{y}" for x, y in route([_unpacked(s) for s in b])])


@F.pandas_udf(ArrayType(StringType()))
def _edits(kinds: pd.Series, ways: pd.Series, ends: pd.Series) -> pd.Series:
    """A turn's edits each, and for a conversation's last block those behind its last turn."""
    found = []
    for kind, way, end in zip(kinds, ways, ends):
        first, last = map(int, way)
        found.append(block_edits(kind, first, last) + [ENDING[last]] * bool(end))
    return pd.Series(found)


def repair_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Edit the turns of conversations so that their roles follow ``(system? (user assistant)+)?``.

    Takes ``conv_id, turn, role, text``, each conversation in the order of ``turn`` (null
    first), then role and text.  A turn's first fault counts: ``blank`` (text without a
    word character), ``duplicate`` (role and text as in an earlier turn) or ``truncated``
    (the last character that is not white space isn't one of ``.!?``).

    Edits: keep (costs 0), new role (2), delete (3; a must for blank and duplicate turns),
    insert an empty turn (2); a truncated turn that stays adds 1.  The cheapest edits win;
    of equally cheap ones, those whose initials K, R, D, I come first in ASCII order.

    Returns one row per edit: ``conv_id, place, step, edit, role, text, turn, fault, fits,
    cost``.  ``place`` and ``step`` give the order.  ``role`` and ``text`` are those after the
    edit, null if deleted.  ``fault`` and ``fits`` (whether the role may follow the turn before
    it) describe the given turn and are null for inserted ones.

    A null role or text counts as empty.  Turns without a conversation id form one
    conversation.  A role counts by its first letter.  Repeated rows are duplicates.  An
    empty table gives an empty result; other columns are ignored.  No task needs more than
    ``block_turns`` turns of a conversation at once.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    owner = F.struct(F.col("conv_id").isNull(), "conv_id")
    rows = rows.withColumns({f"said{k}": F.xxhash64(F.lit(k), owner, "role", F.lit(k), "text") for k in (1, 2)})
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("conv_id", "turn", "role", "text")
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "turns")

    repeated = rows.groupBy("said1", "said2").agg(F.min("place").alias("said_at"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(joinable(saved(repeated, "repeated_turns"), 24), ["said1", "said2"], "left")
    last_character = F.regexp_extract("text", rf"({_WORD})[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last_character == "", BLANK)
        .when(F.col("place") > F.col("said_at"), DUPLICATE)
        .when(~last_character.isin(*".!?"), TRUNCATED)
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*AFTER), initial).otherwise("o")
    kind = F.when(F.col("fault").isin(BLANK, DUPLICATE), "D").when(F.col("fault") == TRUNCATED, F.upper(known)).otherwise(known)
    rows = rows.withColumn("fault", fault).withColumn("kind", kind)

    block = F.floor(F.col("place") / block_turns)
    item = F.struct("place", "turn", "role", "text", "fault", "kind")
    blocks = rows.groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(item)).alias("turns"))
    blocks = blocks.withColumns({"first_place": F.col("turns")[0]["place"], "kinds": F.array_join("turns.kind", "")})
    blocks = saved(blocks.withColumn("summary", _summary("kinds")), "turn_blocks")

    facts = F.struct("first_place", "summary", F.element_at("turns.role", -1).alias("last_role"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(facts)).alias("blocks"))
    whole = whole.withColumn("ways", _routes("blocks.summary"))
    ways = whole.select(F.posexplode("ways").alias("k", "way"), "blocks").select(
        F.col("blocks")[F.col("k")]["first_place"].alias("first_place"), "way",
        F.get("blocks.last_role", F.col("k") - 1).alias("role_before"), (F.col("k") == F.size("blocks") - 1).alias("ends"),
    )
    edited = blocks.join(joinable(saved(ways, "turn_ways"), 40), "first_place").withColumn("edits", _edits("kinds", "way", "ends"))
    each = edited.select("conv_id", "turns", "role_before", F.posexplode("edits").alias("k", "edits")).where("edits <> ''").select(
        "conv_id", F.get("turns", F.col("k")).alias("t"), F.element_at("turns.place", -1).alias("last_place"),
        F.when(F.col("k") == 0, F.col("role_before")).otherwise(F.get("turns.role", F.col("k") - 1)).alias("role_before"),
        F.explode(F.sequence(F.lit(1), F.length("edits"), F.lit(2))).alias("at"), "edits",
    )
    edit, given = F.substr("edits", F.col("at"), F.lit(1)), F.substr("edits", F.col("at") + 1, F.lit(1))
    each = each.withColumns({"edit": edit, "given": given, "own": edit != "I"})
    follows = F.concat(F.substring("role_before", 1, 1), F.substring("t.role", 1, 1))
    role = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").when(F.col("edit") == "K", F.col("t.role"))
    stays_truncated = F.col("edit").isin("K", "R") & F.col("t.fault").eqNullSafe(TRUNCATED)
    cost = F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair])[F.col("edit")]
    return each.select(
        "conv_id",
        F.coalesce("t.place", "last_place").alias("place"),
        # what follows a conversation's last turn comes behind its own edits
        (F.col("at") + F.when(F.col("t").isNull(), 100).otherwise(0)).alias("step"),
        "edit", role.alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("t.text")).alias("text"),
        F.when(F.col("own"), F.col("t.turn")).alias("turn"),
        F.when(F.col("own"), F.col("t.fault")).alias("fault"),
        F.when(F.col("own"), F.col("role_before").isNull() | follows.isin("su", "ua", "au")).alias("fits"),
        (cost + F.when(stays_truncated, TRUNCATED_COST).otherwise(0)).cast("long").alias("cost"),
    )
