"""Repairs of conversations against a search of all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from kontobook.llm.conversation_repair import END, conversation_digests, node_before, plan_repairs, repaired_turns, solve

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string, body int"


def cheapest(turns):
    """(cost, audit, turns left) by trying edits in order of cost, then of audits."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, left = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, left
        # What comes later depends on the last roles alone.
        if (at, roles[-1:], roles[:1] if len(roles) < 2 else "") in seen or not any(
            SOUND.fullmatch(roles + more) for more in ("", "a", "ua")
        ):
            continue
        seen.add((at, roles[-1:], roles[:1] if len(roles) < 2 else ""))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*left, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, left))
            if fault in (None, "truncated"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role[:1], (*left, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + new[0], (*left, f"{new}:{text}")))


def with_faults(rows):
    seen, turns = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    return turns


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(6)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? \n", "Hello ", "Fine."]
    roles = ["user", "assistant", "system", "tool"]
    made = {
        i: [(rng.choices(roles, [5, 5, 1, 1])[0], rng.choice(texts) if rng.random() < 0.4 else f"Turn {n}.") for n in range(rng.randrange(9))]
        for i in range(300)
    }
    made[300] = [("user" if n % 2 else "assistant", f"Turn {n}.") for n in range(3000)]
    return {i: rows for i, rows in made.items() if rows}


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(i, 2 * n if n else None, role, text, "x", 1) for i, c in conversations.items() for n, (role, text) in enumerate(c)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x", 1)], SCHEMA)
    plans = plan_repairs(frame)
    found = {r.conv_id: r for r in plans.collect()}
    digests = dict(conversation_digests(repaired_turns(frame, plans)).collect())
    assert set(found) == set(conversations)
    for i, own in conversations.items():
        turns, row = with_faults(own), found[i]
        faults = [fault for _, _, fault in turns]
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][0] + b[0][0] for a, b in zip(own, own[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row.gaps == max(0, len(own) - 2)
        cost, audit, left = cheapest(turns)
        assert (row.cost, row.audit) == (cost, audit), own
        # A conversation without turns has no digest.
        assert digests.get(i) == (hashlib.sha256("\n".join(left).encode()).hexdigest() if left else None)


def test_shared_ends_are_worked_out_once(monkeypatch):
    from kontobook.llm import conversation_repair

    made = []
    monkeypatch.setattr(conversation_repair, "node_before", lambda *given: made.append(1) or node_before(*given))
    signatures = sorted(s[::-1] for s in ("uaua", "suaua", "aua", "ua", "uA", "-uA"))
    assert [cost for _, cost, _ in solve(signatures)] == [3, 7, 0, 3, 0, 0]
    assert len(made) == len({s[:n] for s in signatures for n in range(1, len(s) + 1)})
    assert END[0] == (0, "")


def test_nulls_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, None, None, "Hi.", "", 0), (1, None, "user", None, "", 0), (2, 5, "", "Yo.", "", 0)], SCHEMA)
    plans = plan_repairs(frame)
    found = {r.conv_id: (r.gaps, r.blank, r.cost) for r in plans.collect()}
    assert found == {1: (0, 1, 8), 2: (0, 0, 4)}
    none = frame.where("false")
    assert plan_repairs(none).count() == 0
    assert conversation_digests(repaired_turns(none, plan_repairs(none))).count() == 0
