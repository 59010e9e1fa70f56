"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in
alternation, ending with an assistant turn. Turns may be kept (K), given another role (R), deleted (D)
or inserted without text (I). Blank turns and repeated ones must go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]"
#: Turns that are edited in one go. Longer conversations are edited in several and then chained.
SEGMENT = 200

# What a conversation ended with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
ANYWHERE = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)
#: Initials of roles that may follow each other.
NEIGHBOURS = ("su", "ua", "au")


class Costs(NamedTuple):
    """Costs of edits; ``truncated`` is added for each unfinished turn that stays."""
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def next_role(state: int) -> str:
    return "a" if state == USER else "u"


def after_turn(state: int, role: str) -> int | None:
    """State after a turn of that role, or None where it can't stand."""
    if role == "s":
        return SYSTEM if state == START else None
    return (ASSISTANT if role == "a" else USER) if role == next_role(state) else None


def least_costs(turns: str, leave: tuple[int, ...], costs: Costs) -> list[tuple[int, int]]:
    """Lower bounds of what the turns from each place on cost, if a user or an assistant is next.

    The bounds only ask for alternation, so system turns count as misplaced.
    """
    def with_insert(user: int, assistant: int) -> tuple[int, int]:
        return min(user, assistant + costs.insert), min(assistant, user + costs.insert)

    bounds = [with_insert(0 if set(leave) - {USER} else costs.insert, 0 if USER in leave else costs.insert)]
    for turn in reversed(turns):
        after = bounds[-1]
        options = [costs.delete + cost for cost in after]
        if turn != "-":
            stay = costs.truncated if turn.isupper() else 0
            for k, role in enumerate("ua"):
                options[k] = min(options[k], stay + after[1 - k] + (0 if turn.lower() == role else costs.rerole))
        bounds.append(with_insert(*options))
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str, enter: int = START, leave: tuple[int, ...] = COMPLETE,
                   costs: Costs = Costs()) -> tuple[int, str] | None:
    """Cost and edits that lead from state ``enter`` over all turns to a state of ``leave``, if any do.

    ``turns`` has the role's initial for each turn, upper-case if it is truncated and "-" if it must go.
    Of equally cheap edits the alphabetically first are taken.

    Depth-first branch and bound: a branch ends when its cost and the least cost of the turns to come
    exceed the best edits so far, or when its place was reached in the same state by better edits.
    """
    bounds = least_costs(turns, leave, costs)

    def least(at: int, state: int) -> int:
        if state == START:  # a system turn that opens the conversation saves at most its deletion
            return max(0, bounds[at][0] - costs.delete)
        return bounds[at][1 if state == USER else 0]

    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(least(0, enter), "", 0, 0, enter)]
    while stack:
        bound, edits, cost, at, state = stack.pop()
        if best and (bound, edits) > (best[0], best[1][:len(edits)]):
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(turns) and state in leave:
            best = min(best or (cost, edits), (cost, edits))
            continue
        options = [("I", costs.insert, at, after_turn(state, next_role(state)))]
        if at < len(turns):
            turn = turns[at]
            options.append(("D", costs.delete, at + 1, state))
            if turn != "-":
                stay = costs.truncated if turn.isupper() else 0
                options += [("K", stay, at + 1, after_turn(state, turn.lower())),
                            ("R", stay + costs.rerole, at + 1, after_turn(state, next_role(state)))]
        # States only go back and forth between user and assistant.
        branches = [(cost + extra + least(place, to), edits + edit, cost + extra, place, to)
                    for edit, extra, place, to in options
                    if to is not None and (to <= max(leave) or max(leave) >= USER)]
        stack.extend(sorted(branches, reverse=True))
    return best


def chained(segments: Iterable[list[dict]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost and (state before, edits) of each segment for a whole conversation.

    Each segment lists what its cheapest edits cost from one state to another. Equally cheap edits
    differ before either ends, so the better of two stays better whatever follows.
    """
    done: list[tuple[int, str]] = []
    paths: dict[int, tuple[int, list[tuple[int, str]]]] = {START: (0, [])}
    ranked = lambda path: (path[0], "".join(edits for _, edits in path[1]))
    for options in segments:
        reached: dict[int, tuple[int, list[tuple[int, str]]]] = {}
        for option in options:
            if option["enter"] in paths:
                cost, before = paths[option["enter"]]
                path = cost + option["cost"], before + [(option["enter"], option["edits"])]
                reached[option["leave"]] = min(reached.get(option["leave"], path), path, key=ranked)
        paths = reached
        while len({path[1][0] if path[1] else None for path in paths.values()}) == 1 and next(iter(paths.values()))[1]:
            done.append([path[1].pop(0) for path in paths.values()][0])
    cost, rest = min((path for state, path in paths.items() if state in COMPLETE), key=ranked)
    return cost, done + rest


def in_arrow(table: DataFrame, function, schema: StructType) -> DataFrame:
    """Apply a generator over rows (dicts) to each partition, in its order."""
    names, arrow = table.columns, to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (dict(zip(names, row)) for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        chunk: list[dict] = []
        for row in function(rows):
            chunk.append(row)
            if len(chunk) == 5000:
                yield pa.RecordBatch.from_pylist(chunk, schema=arrow)
                chunk = []
        yield pa.RecordBatch.from_pylist(chunk, schema=arrow)

    return table.mapInArrow(run, schema)


def text_key() -> Column:
    """Digest that is equal for equal role and text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns without their texts: conv_id, turn, key, initial, fault and how often each stands there.

    ``key`` is equal for equal role and text. ``fault`` is blank, duplicate, truncated or null; of
    copies in one place only the first may be without. Copies are counted before they are sent.
    """
    text = F.coalesce("text", F.lit(" "))
    spaces = r"[\x20\x09-\x0D]*\z"
    fault = F.when(~text.rlike(WORD), "blank").when(~text.rlike(r"[.!?]" + spaces), "truncated")
    light = stored(turns.select("conv_id", "turn", text_key().alias("key"),
                                F.substring(F.coalesce("role", F.lit(" ")), 1, 1).alias("initial"), fault.alias("fault"))
                   .groupBy("conv_id", "turn", "key", "initial", "fault").agg(F.count("*").alias("copies")), "turns")
    firsts = (light.groupBy("conv_id", "key").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
              .select(F.col("conv_id").alias("c"), F.col("key").alias("k"), F.col("first.turn").alias("t"), F.lit(True).alias("is_first")))
    return light.join(firsts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("key") == F.col("k"))
                      & F.col("turn").eqNullSafe(F.col("t")), "left").drop("c", "k", "t")


def segments(rows: Iterator[dict], costs: Costs, most: int) -> Iterator[dict]:
    """Cut ordered turns into segments and find each one's cheapest edits.

    The first and the last conversation of a partition may go on in its neighbours, as may those
    longer than a segment; those are edited for every state that they may begin and end in.
    """
    base = [0]  # place of the partition's first turn; numbers from there on are the partition's own

    def single_turns() -> Iterator[tuple]:
        for number, row in enumerate(rows):
            if number == 0:
                base[0] = row["place"]
            for copy in range(row["copies"]):
                fault = row["fault"]
                if fault != "blank" and not (row["is_first"] and copy == 0):
                    fault = "duplicate"
                code = row["initial"] if row["initial"] in ("s", "u", "a") else "x"
                yield (row["conv_id"], row["turn"], row["key"], row["initial"], fault,
                       "-" if fault in ("blank", "duplicate") else code.upper() if fault else code)

    def parts() -> Iterator[tuple[bool, bool, list[tuple]]]:
        """Segments with whether they begin and end their conversation for sure."""
        first = True
        held: tuple[bool, list[tuple]] | None = None
        for _, conversation in groupby(single_turns(), itemgetter(0)):
            if held:
                yield held[0], True, held[1]
            begins, own = not first, []
            for turn in conversation:
                if len(own) == most:
                    yield begins, False, own
                    begins, own = False, []
                own.append(turn)
            held, first = (begins, own), False
        if held:
            yield held[0], False, held[1]

    for number, (begins, ends, own) in enumerate(parts()):
        codes = "".join(turn[5] for turn in own)
        numbers = [turn[1] for turn in own if turn[1] is not None]
        faults = [turn[4] for turn in own]
        edits = [(enter, leave[-1], cheapest_edits(codes, enter, leave, costs))
                 for enter in ((START,) if begins else ANYWHERE)
                 for leave in ((COMPLETE,) if ends else [(state,) for state in ANYWHERE])]
        yield {"conv_id": own[0][0], "part": base[0] + number, "codes": codes,
               "keys": [turn[2] for turn in own if turn[5] != "-"],
               "least": min(numbers, default=None), "most": max(numbers, default=None), "numbers": len(set(numbers)),
               "opens": own[0][3], "closes": own[-1][3],
               "illegal": sum(a[3] + b[3] not in NEIGHBOURS for a, b in zip(own, own[1:])),
               **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
               "edits": [{"enter": enter, "leave": leave, "cost": found[0], "edits": found[1]}
                         for enter, leave, found in edits if found]}


def summaries(rows: Iterator[dict]) -> Iterator[dict]:
    """Chain the segments of each conversation, and add up what they counted."""
    for row in rows:
        own = row["segments"]
        cost, edits = chained([segment["edits"] for segment in own])
        pairs = list(zip(own, own[1:]))
        numbered = [segment for segment in own if segment["numbers"]]
        distinct = sum(s["numbers"] for s in own) - sum(a["most"] == b["least"] for a, b in zip(numbered, numbered[1:]))
        yield {"conv_id": row["conv_id"],
               "gaps": numbered[-1]["most"] - numbered[0]["least"] + 1 - distinct if numbered else 0,
               **{count: sum(s[count] for s in own) for count in ("blank", "duplicate", "truncated")},
               "illegal": sum(s["illegal"] for s in own) + sum(a["closes"] + b["opens"] not in NEIGHBOURS for a, b in pairs),
               "cost": cost, "audit": "".join(audit for _, audit in edits),
               "parts": [{"part": s["part"], "enter": enter, "audit": audit} for s, (enter, audit) in zip(own, edits)]}


def remaining_turns(rows: Iterator[dict]) -> Iterator[dict]:
    """Turns that the chosen edits leave or insert, with their role where it is a new one."""
    for row in rows:
        state, turns, keys = row["enter"], iter(row["codes"]), iter(row["keys"])
        for step, edit in enumerate(row["audit"]):
            turn = next(turns) if edit != "I" else None
            key = next(keys) if turn not in (None, "-") else None
            if edit != "D":
                role = turn.lower() if edit == "K" else next_role(state)
                state = after_turn(state, role)
                yield {"conv_id": row["conv_id"], "part": row["part"], "step": step, "edit": edit, "key": key,
                       "new_role": None if edit == "K" else {"u": "user", "a": "assistant"}[role]}


def repaired(turns: DataFrame, costs: Costs = Costs(), most: int = SEGMENT) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Turns count in the order of ``turn``, nulls first; those with the same number by role and then by
    a digest of role and text. A null role or text counts as a space. A turn is *blank* without any
    word, else a *duplicate* if its conversation has the same role and text earlier on, else *truncated*
    if it ends without a full stop, question or exclamation mark.

    Returns two tables:

    * one row per conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
      ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``audit`` (the edits);
    * the repaired turns: conv_id, ``part`` and ``step`` (their order), ``edit``, role and text.

    An empty table gives two empty ones. A null conv_id is a conversation like any other. Columns
    beyond the four are ignored. A conversation may be longer than one machine can hold: its turns are
    edited in segments of at most ``most`` turns, and only the edits come together.
    """
    ids = turns.schema["conv_id"].dataType.simpleString()
    edit = "struct<enter: int, leave: int, cost: long, edits: string>"
    counts = "blank: long, duplicate: long, truncated: long, illegal: long"
    segment = StructType.fromDDL(
        f"conv_id: {ids}, part: long, codes: string, keys: array<binary>, least: long, most: long, numbers: long, "
        f"opens: string, closes: string, {counts}, edits: array<{edit}>")
    summary = StructType.fromDDL(f"conv_id: {ids}, gaps: long, {counts}, cost: long, audit: string, "
                                 "parts: array<struct<part: long, enter: int, audit: string>>")
    remaining = StructType.fromDDL(f"conv_id: {ids}, part: long, step: int, edit: string, key: binary, new_role: string")

    ordered = judged_turns(turns).repartitionByRange("conv_id", "turn", "initial", "key").sortWithinPartitions(
        "conv_id", "turn", "initial", "key").withColumn("place", F.monotonically_increasing_id())
    cut = stored(in_arrow(ordered, lambda rows: segments(rows, costs, most), segment), "segments")
    light = F.struct("part", *[name for name in cut.columns if name not in ("conv_id", "part", "codes", "keys")])
    by_conversation = cut.groupBy("conv_id").agg(F.sort_array(F.collect_list(light)).alias("segments"))
    summed = stored(in_arrow(by_conversation, summaries, summary), "repaired-conversations")

    chosen = summed.select(F.inline("parts")).join(cut.select("conv_id", "part", "codes", "keys"), "part")
    texts = turns.select("conv_id", "role", "text", text_key().alias("key")).groupBy(
        F.col("conv_id").alias("c"), F.col("key").alias("k")).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    left = in_arrow(chosen, remaining_turns, remaining).join(
        texts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("key") == F.col("k")), "left")
    return summed.drop("parts"), left.select(
        "conv_id", "part", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.coalesce("text", F.lit(" "))).alias("text"))
