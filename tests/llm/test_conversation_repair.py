"""Conversation repair against a search over all edits, on chat turns made up for the tests."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from papertrail.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def cheapest(turns):
    """Cost, edits and result of the cheapest repair of ``(role, text, fault)`` turns, by trying edits in order of cost."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, roles, lines = heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(lines)
        if not re.fullmatch("s?(ua)*u?", roles) or (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 5, edits + "I", i, roles + role[0], (*lines, f"{role}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heappush(queue, (cost + 2, edits + "D", i + 1, roles, lines))
            if fault in ("", "truncated"):
                stays = 5 * bool(fault)
                heappush(queue, (cost + stays, edits + "K", i + 1, roles + (role or "?")[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + stays + 1, edits + "R", i + 1, roles + new[0], (*lines, f"{new}:{text}")))


def judged(turns):
    seen = set()
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        yield role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))


def test_edits_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(2)
    conversations = {
        i: [(rng.choice(["user", "assistant", "system", "user", "assistant", "bot", ""]), rng.choice(["Yes.", "No!", "So", " \n", "Why? ", f"{k}."]))
            for k in range(rng.randrange(1, 9))] for i in range(150)}
    rows = [(i, k, role, text, "mine") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = {r.conv_id: r for r in repair.plan_repairs(turns).collect()}
    repaired = repair.apply_repairs(turns, repair.plan_repairs(turns))
    digests = {r.conv_id: r.sha256 for r in repair.digest_conversations(repaired).collect()}
    for i, conversation in conversations.items():
        found = list(judged(conversation))
        cost, edits, result = cheapest(found)
        assert (plans[i].cost, plans[i].audit) == (cost, edits), found
        assert digests.get(i, sha256().hexdigest()) == sha256(result.encode()).hexdigest()
        faults = [fault for *_, fault in found]
        assert [faults.count(f) for f in ("blank", "duplicate", "truncated")] == [plans[i].blank, plans[i].duplicate, plans[i].truncated]


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "user", "Hi."), (1, 2, None, None), (1, 2, None, None), (1, 7, "assistant", "Hi."), (None, 1, "system", "A.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = repair.plan_repairs(turns)
    assert sorted(map(tuple, plans.collect()), key=str) == [(1, 3, 2, 1, 0, 3, 6, "KDDDK"), (None, 0, 0, 0, 0, 0, 2, "D")]
    assert [tuple(r) for r in repair.apply_repairs(turns, plans).collect()] == [(1, None, "user", "Hi.", "K"), (1, 7, "assistant", "Hi.", "K")]
    assert repair.plan_repairs(turns.limit(0)).count() == repair.apply_repairs(turns.limit(0), plans.limit(0)).count() == 0


@pytest.mark.parametrize("roles", [("user", "assistant"), ("system", "user"), ("user",)])
def test_long_conversations_take_linear_time(roles):
    codes = {"system": repair.SYSTEM, "user": repair.USER, "assistant": repair.ASSISTANT}
    rng = random.Random(1)
    turns = bytes(codes[rng.choice(roles)] | rng.choice((0, 0, 0, 1, 2, 3)) << 2 for _ in range(100_000))
    cost, edits = repair.cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost > 0
