"""Conversation repair against an exhaustive search for the cheapest edits."""

import hashlib
import heapq
import random
import re

import pytest

from writerscope.llm.conversation_repair import repair_conversations, repair_report

SPACES = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn int, role string, text string, nth string, node int"


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns):
    """The first repair in order of cost and audit letters whose roles are sound."""
    faults = faults_of(turns)
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(paths)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        ways = [(3, "I", i, new, "") for new in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            ways.append((4, "D", i + 1, None, text))
            if faults[i] not in ("blank", "duplicate"):
                worse = 3 * (faults[i] == "truncated")
                ways += [(worse, "K", i + 1, role, text)] + [(3 + worse, "R", i + 1, new, text) for new in ("user", "assistant")]
        for more, letter, at, role, text in ways:
            after = roles if role is None else roles + (role[:1] or "-")
            if re.fullmatch("(s?(ua)*u?)?", after):
                heapq.heappush(paths, (cost + more, audit + letter, at, after,
                                       out if role is None else out + ((role, text),)))


def made_up_conversations():
    """Random chat turns, invented for this test, with every fault, NULLs, missing and repeated turn numbers."""
    rng = random.Random(3)
    rows = []
    for conv in [None, *range(120)]:
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why?", f"Answer {turn}.", "and then", " ", None, "Done. \n"])
            row = (conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "x", turn)
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.fixture(scope="module")
def conversations():
    found = {}
    for conv, turn, role, text, *_ in made_up_conversations():
        found.setdefault(conv, []).append((turn, role or "", text or ""))
    for turns in found.values():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    return found


def test_report(spark, conversations):
    rows = spark.createDataFrame(made_up_conversations(), SCHEMA)
    got = {r.conv_id: r.asDict() for r in repair_report(rows.repartition(5)).collect()}
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        cost, audit, out = cheapest(turns)
        numbers = {t for t, *_ in turns if t is not None}
        initials = [role[:1] for _, role, _ in turns]
        faults = faults_of(turns)
        assert got[conv] == {
            "conv_id": conv, "cost": cost, "audit": audit,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()}


def test_repaired_turns(spark, conversations):
    got = {}
    for r in repair_conversations(spark.createDataFrame(made_up_conversations(), SCHEMA)).orderBy("position").collect():
        got.setdefault(r.conv_id, []).append(r)
    for conv, turns in conversations.items():
        _, audit, out = cheapest(turns)
        assert "".join(r.edit for r in got[conv]) == audit
        assert [(r.role, r.text) for r in got[conv] if r.edit != "D"] == list(out)
        assert [r.fault for r in got[conv] if r.edit != "I"] == faults_of(turns)


def test_long_conversation_and_empty_table(spark):
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], "word " * 50_000 + f"{i}.", "x", 0) for i in range(40)]
    rows += [(2, i, roles[i % 2], f"Turn {i}.", "x", 0) for i in range(5001)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: (r.cost, r.audit) for r in repair_report(turns).collect()}
    assert got == {1: (0, "K" * 40), 2: (3, "K" * 5001 + "I")}
    assert repair_report(turns.where("turn < 0")).count() == 0
    assert repair_conversations(turns.where("turn < 0")).count() == 0
