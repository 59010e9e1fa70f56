"""Conversation repair against a plain dynamic programme and on made-up chats."""

from __future__ import annotations

import random

import pytest

from threatlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(codes: str, costs: repair.Costs = repair.Costs()) -> tuple[int, str]:
    """Best (cost, edits) by trying every edit of every turn in every state."""
    def with_inserts(states):
        for _ in range(3):
            for state, (cost, edits) in list(states.items()):
                to = repair.after_turn(state, repair.next_role(state))
                states[to] = min(states.get(to, (1e9, "")), (cost + costs.insert, edits + "I"))
        return states

    states = with_inserts({repair.START: (0, "")})
    for turn in codes:
        options = []
        for state, (cost, edits) in states.items():
            options.append((state, cost + costs.delete, edits + "D"))
            if turn != "-":
                cost += costs.truncated if turn.isupper() else 0
                options.append((repair.after_turn(state, turn.lower()), cost, edits + "K"))
                options.append((repair.after_turn(state, repair.next_role(state)), cost + costs.rerole, edits + "R"))
        states = with_inserts({to: min((c, e) for s, c, e in options if s == to) for to, _, _ in options if to is not None})
    return min(states[state] for state in repair.COMPLETE if state in states)


def test_search_finds_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(3000):
        codes = "".join(rng.choice(rng.choice(["suaSUAx-X", "sssu", "uuuas"])) for _ in range(rng.randrange(14)))
        costs = rng.choice([repair.Costs(), repair.Costs(1, 2, 1, 1), repair.Costs(3, 2, 1, 0), repair.Costs(1, 4, 2, 5)])
        assert repair.cheapest_edits(codes, costs=costs) == cheapest(codes, costs)


@pytest.mark.parametrize("most", [200, 3])
def test_long_conversations_are_repaired_in_segments(spark, most):
    """Two conversations hold most rows; one has only copies, one each kind of fault."""
    rng = random.Random(2)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    codes = {1: "".join(rng.choice("uauauasx") for _ in range(300)), 2: "s", 3: "uaUA", 4: "sxuua", 5: "xx"}
    rows = [(c, t, roles[x.lower()], f"text {t}" + ("" if x.isupper() else "."), "clash")
            for c, own in codes.items() for t, x in enumerate(own)]
    rows += [(6, 4, "user", "Same.", "")] * 250 + [(7, None, None, None, ""), (None, 1, "user", "Hi!", ""), (None, 5, "assistant", "Yes? ", "")]
    codes |= {6: "u" + "-" * 249, 7: "-", None: "ua"}
    summary, left = repair.repaired(spark.createDataFrame(rows, SCHEMA).repartition(3), most=most)
    found = {r["conv_id"]: r for r in summary.collect()}
    assert {c: (r["cost"], r["audit"]) for c, r in found.items()} == {c: cheapest(own) for c, own in codes.items()}
    assert [found[6][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [0, 0, 249, 0, 249]
    assert [found[7][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [0, 1, 0, 0, 0]
    assert (found[None]["gaps"], found[3]["truncated"], found[1]["gaps"]) == (3, 2, 0)
    turns = left.orderBy("conv_id", "part", "step").collect()
    for c in codes:
        own = [r for r in turns if r["conv_id"] == c]
        spoken = [r["role"] for r in own if r["role"] != "system"]
        assert spoken == ["user", "assistant"] * (len(spoken) // 2)
        assert [r["edit"] for r in own] == [e for e in found[c]["audit"] if e != "D"]
    assert [(r["role"], r["text"]) for r in turns if r["conv_id"] is None] == [("user", "Hi!"), ("assistant", "Yes? ")]


def test_no_conversations(spark):
    summary, left = repair.repaired(spark.createDataFrame([], SCHEMA))
    assert summary.count() == left.count() == 0
