"""Find personal data in texts: fixed patterns, and a classifier trained without labels.

Four kinds of span follow a fixed grammar and always count: e-mail addresses, IPv4
addresses, payment card numbers and international phone numbers.  Names and
national numbers have no such grammar.  For them three labelers (a format rule,
a gazetteer and the words before the span) vote yes, no or nothing on every
candidate.  Expectation-maximisation estimates from the agreement of the votes how
reliable each labeler is, which gives each candidate a probability; those train a
naive Bayes classifier on other features of the span, which decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from casement.llm.storage import saved

_LOCAL = r"A-Za-z0-9._%+\-"
#: Patterns of the fixed kinds.  A match begins where the last one ended or where a run
#: of its characters begins, and gives nothing back; that keeps long runs linear.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20\-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9\-]+[0-9]",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Candidates for the learned kinds.
CANDIDATE_PATTERNS = {
    "name": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}{1,15}\x20\p{Lu}\p{Ll}{1,20}(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}@+.\-])(?<![0-9)][\x20.\-])\(?[0-9]{2,4}\)?[\x20.\-][0-9]{2,4}[\x20.\-][0-9]{2,6}(?![\x20.\-]?[0-9])(?![\p{L}@])",
}
#: Numbers that may be a part of a longer run of a fixed kind: what one begins with, the text
#: that it can take with a character more, what divides its digits, and how many it has.
PART_PATTERNS = {
    "card": (r"[0-9]++", r"(?<![0-9])(?=([\x20\-0-9]{1,38}))[0-9]++", r"[\x20\-]?", range(13, 20)),
    "phone": (r"\+", r"(?=(\+[0-9](?:[\x20().\-]*+[0-9]){0,15}[\x20().\-]?))\+", r"[\x20().\-]*+", range(9, 16)),
}

#: Common given names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alexander Alice Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emma Francisco "
    "Hans Helen Isabel James Jean Jennifer John Jose Juan Julia Karl Klaus Laura Linda Louis Luis Manuel Maria Marie "
    "Martin Mary Michael Miguel Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sofia Stefan Susan Thomas "
    "Ursula William Wolfgang"
).split()
#: Capitalised words that begin places, institutions and titles, not names of people.
OTHER_CAPITALS = (
    "All Creative General Great High Los Madame Monsieur National New North Open Public Saint San Santa South The This "
    "United West"
).split()
#: Words before a name or a personal number, and words before other numbers.
PERSON_CUES = "mr mrs ms dr prof herr frau señor señora monsieur madame named name contact signed patient employee".split()
NUMBER_CUES = "tel telephone phone mobile cell call fax ssn security passport telefon handy téléphone teléfono móvil".split()
OTHER_CUES = "version page pages chapter section isbn issn order invoice item figure table seite artikel article".split()

LABELERS = ("format_vote", "gazetteer_vote", "context_vote")
FEATURES = ("shape", "left", "right")
_SPAN = "struct<kind: string, start: int, end: int>"


#: Items that ``_running`` handles at once.
_BLOCK = 256
_MATCH = "struct<match: string, before: string, after: string, start: int>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state, a number that begins at 0, after each item of an array.

    Adding to an array copies it, so the states are collected in blocks: time stays
    near linear in long arrays.
    """
    numbers = F.sequence(F.lit(0), F.floor(F.size(items) / _BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda k: F.slice(items, k * _BLOCK + 1, F.lit(_BLOCK)))
    begin = lambda at: F.struct(at.alias("at"), F.array().cast("array<bigint>").alias("out"))

    def over_block(state: Column, block: Column) -> Column:
        after = F.aggregate(block, state["at"], step)
        return F.struct(after.alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))

    def over_item(state: Column, item: Column) -> Column:
        after = step(state["at"], item)
        return F.struct(after.alias("at"), F.concat(state["out"], F.array(after)).alias("out"))

    def states(blocks: Column) -> Column:
        begins = F.aggregate(blocks, begin(F.lit(0).cast("bigint")), over_block, lambda s: s["out"])
        return F.flatten(F.zip_with(blocks, begins, lambda block, at: F.aggregate(block, begin(at), over_item, lambda s: s["out"])))

    return _once(blocks, states)


def _matches(text: Column, pattern: str) -> Column:
    """Array of ``match, before, after, start``: what a pattern finds, leftmost and non-overlapping.

    The text between the matches gives their places; it is split off by the same pattern.
    """
    found, rest = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = _once(rest, lambda r: _once(found, lambda m: F.arrays_zip(m.alias("m"), F.slice(r, F.lit(1), F.size(m)).alias("b"), F.slice(r, F.lit(2), F.size(m)).alias("a"))))

    def placed(pieces: Column) -> Column:
        ends = _running(pieces, lambda at, x: at + F.length(x["m"]) + F.length(x["b"]))
        return F.zip_with(pieces, ends, lambda x, end: F.struct(
            x["m"].alias("match"), F.right(x["b"], F.lit(24)).alias("before"), F.left(x["a"], F.lit(1)).alias("after"),
            (end - F.length(x["m"])).cast("int").alias("start"),
        ))

    return F.when(text.rlike(pattern), _once(pieces, placed)).otherwise(F.array().cast(f"array<{_MATCH}>"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


#: Whether a match of a fixed pattern is valid.
_VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x["match"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": lambda x: F.length(_digits(x["match"])).between(13, 19) & F.call_function("luhn_check", _digits(x["match"])),
    "phone": lambda x: F.length(_digits(x["match"])).between(9, 15),
}


def _base_spans(text: Column) -> Column:
    """Valid spans of the fixed kinds in the order of ``BASE_PATTERNS``, then by start."""
    def spans(kind: str, pattern: str) -> Column:
        return F.transform(F.filter(_matches(text, pattern), _VALID[kind]), lambda x: _span(F.lit(kind), x))

    return F.concat(*[spans(kind, pattern) for kind, pattern in BASE_PATTERNS.items()])


def _parts(text: Column, kind: str) -> Column:
    """Valid numbers of a fixed kind, also those within runs that are not valid as a whole, like ``_matches``.

    A number and its neighbours match as one run.  Every part that begins and ends
    with whole groups of digits is looked at, so parts can overlap.
    """
    begin, window, divider, sizes = PART_PATTERNS[kind]

    def inside(run: Column) -> Column:
        def at(first: Column, ahead: Column) -> Column:
            def part(n: int) -> Column:
                match = F.regexp_extract(ahead, rf"^\+?[0-9](?:{divider}[0-9]){{{n - 1}}}(?![0-9])", 0)
                after = F.substr(ahead, F.length(match) + 1, F.lit(1))
                return F.struct(
                    match.alias("match"), F.when(first["start"] == 0, run["before"]).otherwise(first["before"]).alias("before"),
                    F.when(after == "", run["after"]).otherwise(after).alias("after"), (run["start"] + first["start"]).alias("start"),
                )

            return F.filter(F.array(*map(part, sizes)), lambda x: (x["match"] != "") & _VALID[kind](x))

        return F.flatten(F.zip_with(_matches(run["match"], begin), F.regexp_extract_all(run["match"], F.lit(window), F.lit(1)), at))

    long = rf"[0-9](?:{divider}[0-9]){{{sizes[0] - 1}}}"
    runs = F.filter(_matches(text, BASE_PATTERNS[kind]), lambda x: x["match"].rlike(long))
    found = F.flatten(F.transform(runs, lambda x: F.when(_VALID[kind](x), F.array(x)).otherwise(inside(x))))
    return F.when(text.rlike(long), found).otherwise(F.array().cast(f"array<{_MATCH}>"))


def _span(kind: Column, x: Column) -> Column:
    return F.struct(kind.alias("kind"), x["start"].alias("start"), (x["start"] + F.length(x["match"])).alias("end"))


def _candidates(text: Column) -> Column:
    """Candidates of the learned kinds with their votes (1 yes, -1 no, 0 nothing) and features."""
    def describe(kind: str):
        def one(x: Column) -> Column:
            first = F.substring_index(x["match"], " ", 1)
            cue = F.lower(F.regexp_extract(x["before"], r"(\p{L}+)[^\p{L}]*$", 1))
            vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
            if kind == "name":
                form = vote(F.lit(False), x["before"].rlike(r"(^|[.!?:\n][\"')\]]*\s*)$"))
                listed = vote(first.isin(GIVEN_NAMES), first.isin(OTHER_CAPITALS))
                context = vote(cue.isin(PERSON_CUES), cue.isin(OTHER_CUES))
                last = F.length(x["match"]) - F.length(first) - 1
                shape = F.concat_ws("-", F.least(F.length(first), F.lit(9)), F.least(last, F.lit(12)))
            else:
                national = r"\(?[0-9]{3}\)?[\x20.\-][0-9]{3}[\x20.\-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
                phone = r"\+1[\x20.\-]?\(?[0-9]{3}\)?[\x20.\-]?[0-9]{3}[\x20.\-]?[0-9]{4}|\+[2-9].*"
                card = r"[0-9]{13,19}|[0-9]{4}(?:[\x20\-][0-9]{4}){3}|[0-9]{4}[\x20\-][0-9]{6}[\x20\-][0-9]{4,5}"
                form = vote(x["match"].rlike(f"^(?:{national}|{phone}|{card})$"), x["match"].rlike(r"^(?:[0-9]{1,2}[.\-][0-9]{1,2}[.\-][0-9]{2,4}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})$"))
                listed = vote(cue.isin(NUMBER_CUES), cue.isin(OTHER_CUES))
                context = vote(x["before"].rlike(r"[:#]\s*$"), x["before"].rlike(r"[$€£=*/]\s*$"))
                shape = F.concat(F.length(_digits(x["match"])).cast("string"), F.regexp_extract(x["match"], r"[\x20.\-]", 0))
            left = F.when(x["before"] == "", "start").when(x["before"].rlike(r"\p{L}\x20$"), "word").when(x["before"].rlike(r"\s$"), "gap").otherwise("mark")
            right = F.when(x["after"] == "", "end").when(x["after"].rlike(r"\s"), "gap").otherwise("mark")
            return F.struct(
                _span(F.lit(kind), x).alias("span"), form.alias("format_vote"), listed.alias("gazetteer_vote"), context.alias("context_vote"),
                shape.alias("shape"), left.alias("left"), right.alias("right"),
            )

        return one

    found = {kind: _matches(text, pattern) for kind, pattern in CANDIDATE_PATTERNS.items()}
    found["number"] = F.concat(found["number"], *[_parts(text, kind) for kind in PART_PATTERNS])
    return F.concat(*[F.transform(matches, describe(kind)) for kind, matches in found.items()])


def _compared(candidates: Column, base: Column) -> Column:
    """Candidates in order with ``known`` (is a base span) and ``apart`` (overlaps none).

    Both are put in one order, so the base spans that end last before a candidate and
    begin first after it decide.
    """
    empty = F.get(F.slice(candidates, F.lit(1), F.lit(0)), F.lit(0))
    event = lambda span, own, c: F.struct(span["start"].alias("start"), span["end"].alias("end"), own.alias("own"), c.alias("c"))
    events = F.sort_array(F.concat(
        F.transform(base, lambda b: event(b, F.lit(False), empty)), F.transform(candidates, lambda c: event(c["span"], F.lit(True), c)),
    ))
    key = lambda x: x["start"].cast("bigint") * (1 << 31) + x["end"]

    def compare(events: Column) -> Column:
        reached = _running(events, lambda at, x: F.when(x["own"], at).otherwise(F.greatest(at, x["end"].cast("bigint"))))
        last = _running(events, lambda at, x: F.when(x["own"], at).otherwise(key(x)))
        # counted down from a number above every place, so that it can begin at 0
        ahead = F.reverse(_running(F.reverse(events), lambda at, x: F.when(x["own"], at).otherwise((1 << 31) - x["start"].cast("bigint"))))
        facts = F.arrays_zip(events.alias("x"), reached.alias("r"), last.alias("l"), ahead.alias("a"))
        own = F.filter(facts, lambda f: f["x"]["own"])
        return F.transform(own, lambda f: F.struct(
            f["x"]["c"].alias("c"), (f["l"] == key(f["x"])).alias("known"),
            ((f["r"] <= f["x"]["start"]) & ((1 << 31) - f["a"] >= f["x"]["end"])).alias("apart"),
        ))

    return _once(events, compare)


def label_probabilities(patterns: list[Row], rounds: int = 60) -> list[float]:
    """Probability that candidates with a pattern of votes are personal data.

    Each row has a vote per labeler, ``n``, how many candidates voted so, and ``known``,
    whether they are personal data for certain.  The labelers are taken to err
    independently; both classes start from the votes' sum.
    """
    total = [sum(r[c] for c in LABELERS) for r in patterns]
    chance = [1.0 if r["known"] else 0.9 if t > 0 else 0.02 if t < 0 else 0.1 for r, t in zip(patterns, total)]
    for _ in range(rounds):
        weight = [(sum(r["n"] * p for r, p in zip(patterns, chance)) + 1), (sum(r["n"] * (1 - p) for r, p in zip(patterns, chance)) + 1)]
        logs = [math.log(w) for w in weight]
        scores = [[logs[0], logs[1]] for _ in patterns]
        for labeler in LABELERS:
            votes = defaultdict(lambda: [0.5, 0.5])
            for r, p in zip(patterns, chance):
                votes[r[labeler]][0] += r["n"] * p
                votes[r[labeler]][1] += r["n"] * (1 - p)
            # a yes must speak for the class and a no against it, else the classes could swap
            for s, r in zip(scores, patterns):
                ratio = math.log(votes[r[labeler]][0] / weight[0]) - math.log(votes[r[labeler]][1] / weight[1])
                s[0] += max(ratio, 0.0) if r[labeler] > 0 else min(ratio, 0.0) if r[labeler] < 0 else 0.0
        chance = [1.0 if r["known"] else 1 / (1 + math.exp(min(50.0, s[1] - s[0]))) for r, s in zip(patterns, scores)]
    return chance


def _classifier(found: DataFrame) -> dict[str, float]:
    """Train on all candidates; returns a log-odds weight for each ``kind|feature|value``.

    Votes and features have few values, so the grouped candidates are few rows.
    Candidates that are spans of a fixed kind are known to be personal data.
    """
    every = found.select(F.explode("candidates").alias("x")).select("x.c.span.kind", "x.known", *(f"x.c.{x}" for x in (*LABELERS, *FEATURES)))
    rows = every.groupBy("kind", "known", *LABELERS, *FEATURES).agg(F.count(F.lit(1)).alias("n")).collect()
    weights: dict[str, float] = {}
    for kind in sorted({r["kind"] for r in rows}):
        own = [r for r in rows if r["kind"] == kind]
        chance = label_probabilities(own)
        yes = sum(r["n"] * p for r, p in zip(own, chance))
        no = sum(r["n"] * (1 - p) for r, p in zip(own, chance))
        weights[f"{kind}||"] = math.log((yes + 1) / (no + 1))
        for feature in (*LABELERS, *FEATURES):
            sums = defaultdict(lambda: [1.0, 1.0])
            for r, p in zip(own, chance):
                sums[r[feature]][0] += r["n"] * p
                sums[r[feature]][1] += r["n"] * (1 - p)
            for value, (a, b) in sums.items():
                weights[f"{kind}|{feature}|{value}"] = math.log(a / (yes + len(sums))) - math.log(b / (no + len(sums)))
    return weights


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.95) -> DataFrame:
    """Spans of personal data in every text.

    Returns one row per input row: ``doc_id``, ``base`` (spans of the fixed kinds) and
    ``learned`` (spans of kinds ``name`` and ``number`` that the classifier gives at
    least ``threshold`` and that overlap no base span), both arrays of ``kind, start,
    end`` in code points, end exclusive.  A null text counts as empty and has no
    spans.  Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    both = F.struct(_base_spans(F.col("text")).alias("base"), _candidates(F.col("text")).alias("candidates"))
    compared = _once(both, lambda x: F.struct(x["base"].alias("base"), F.when(
        F.size(x["candidates"]) > 0, _compared(x["candidates"], x["base"])).alias("candidates")))
    found = saved(rows.select("doc_id", compared.alias("x")).select("doc_id", "x.*"), "spans")
    weights = _classifier(found)
    if not weights:
        return found.select("doc_id", "base", F.array().cast(f"array<{_SPAN}>").alias("learned"))
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])

    def personal(x: Column) -> Column:
        c = x["c"]
        kind = c["span"]["kind"]
        logs = [F.coalesce(table[F.concat(kind, F.lit(f"|{x}|"), c[x].cast("string"))], F.lit(0.0)) for x in (*LABELERS, *FEATURES)]
        odds = sum(logs, table[F.concat(kind, F.lit("||"))])
        return (odds >= math.log(threshold / (1 - threshold))) & x["apart"]

    learned = F.sort_array(F.transform(F.filter("candidates", personal), lambda x: x["c"]["span"]))
    return found.select("doc_id", "base", F.coalesce(learned, F.array().cast(f"array<{_SPAN}>")).alias("learned"))


def span_text(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
