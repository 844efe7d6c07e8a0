"""Conversation repair against a search over all edit scripts."""

import hashlib
import heapq
import random

from carestack.llm import conversation_repair as repair

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost int, at string"


def cheapest(turns):
    """Cost, audit and lines of the cheapest repair of (role, text, fault)
    turns, by best-first search."""
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, k, state, lines = heapq.heappop(heap)
        if (k, state) in done:
            continue
        done.add((k, state))
        if k == len(turns) and state in (0, 3):
            return cost, audit, lines
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heapq.heappush(heap, (cost + 2, audit + "I", k, NEXT[state, role[0]], lines + (role + ":",)))
        if k < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, state, lines))
            role, text, fault = turns[k]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                for new, edit, price in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if (state, new[:1]) in NEXT:
                        heapq.heappush(heap, (cost + price + extra, audit + edit, k + 1, NEXT[state, new[0]], lines + (f"{new}:{text}",)))


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_are_the_cheapest(spark):
    pick = random.Random(3)
    # Made-up turns with every kind of fault.
    talks = {k: [(pick.choice(["system", "user", "assistant", "tool", ""]), pick.choice(["Yes.", "No!", "cut", " \n", "Why?\t", "é."])) for _ in range(pick.randint(1, 9))] for k in range(150)}
    talks[900] = [("user", "Go on."), ("assistant", "On.")] * 300
    talks[901] = [("user", f"{k}.") for k in range(301)]
    rows = [(k, n, role, text, 5, "own") for k, turns in talks.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = repair.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    found = repair.repairs(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.digests(repair.repaired_turns(turns, found)).collect()}
    reports = found.collect()
    assert len(reports) == len(talks)
    for row in reports:
        judged = with_faults(talks[row.conv_id])
        cost, audit, lines = cheapest(judged)
        assert (row.cost, row.audit) == (cost, audit)
        assert digests.get(row.conv_id) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        faults = [f for _, _, f in judged]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _, _ in judged]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and row.gaps == 0


def test_odd_conversations(spark):
    # Made up: null roles, texts and turn numbers, repeated rows and gaps.
    rows = [(1, None, None, None, 0, ""), (1, 2, "user", "A.", 0, ""), (1, 2, "user", "A.", 0, ""), (1, 6, "assistant", "B.", 0, ""), (None, 1, "user", "C.", 0, "")]
    found = {r.conv_id: r for r in repair.repairs(repair.ordered_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (3, 1, 1, "DKDK")
    assert (found[None].cost, found[None].audit) == (2, "KI")
    empty = repair.ordered_turns(spark.createDataFrame([], SCHEMA))
    assert repair.repairs(empty).count() == 0
    assert repair.digests(repair.repaired_turns(empty, repair.repairs(empty))).count() == 0
