"""Repaired conversations against a plain search for the least cost and audit.

All turns are made up for the tests.
"""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from crease.llm.conversation_repair import repair_conversations, repair_report

FILLED = re.compile(r"[^\x20\x09-\x0D]")
LEGAL = re.compile("(s?(ua)+)?")


def fault_of(role, text, seen):
    if not FILLED.search(text):
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if FILLED.findall(text)[-1] in ".!?" else "truncated"


def repaired(turns):
    """All figures of one conversation, its turns in order."""
    faults, seen = [], set()
    for role, text in turns:
        faults.append(fault_of(role, text, seen))
        seen.add((role, text))

    @cache
    def best(i, said):
        """Cost, audit and lines from turn ``i`` on after initials that end in ``said``."""
        options = []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[said[-1:]]
        if i == len(turns) and said[-1:] in ("", "a"):
            options.append((0, "", ()))
        if len(said) < 3:
            for to in set(follows) & set("ua"):
                cost, audit, lines = best(i, said + to)
                options.append((cost + 5, "I" + audit, ({"u": "user", "a": "assistant"}[to] + ":", *lines)))
        if i < len(turns):
            (role, text), extra = turns[i], 5 * (faults[i] == "truncated")
            cost, audit, lines = best(i + 1, said[-1:])
            options.append((cost + 2, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                ways = [(0, "K", role)] + [(1, "R", to) for to in ("user", "assistant")]
                for price, edit, to in ways:
                    if to[:1] and to[:1] in follows:
                        cost, audit, lines = best(i + 1, to[:1])
                        options.append((cost + price + extra, edit + audit, (f"{to}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "")
    assert LEGAL.fullmatch("".join(line[0] for line in lines))
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def expected(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    out = set()
    for conv_id, turns in conversations.items():
        numbers = {n for (numbered, n), _, _ in turns if numbered}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out.add((conv_id, gaps, *repaired([(r, t) for _, r, t in sorted(turns)])))
    return out


def sample(rng, conversations, longest):
    rows = []
    for conv_id in range(conversations):
        for i in range(rng.randrange(1, longest)):
            turn = rng.choice([i, i, i, i, i + 2, None])
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = rng.choice([f"Line {i}.", f"Line {i}?", "Yes!", "Cut off", f"Cut {i}", " \n", "", None, "Ends.  \n", "é."])
            rows.append((conv_id if conv_id else None, turn, role, text))
            rows += rows[-1:] * rng.choice([0, 0, 0, 0, 1, 3])
    return rows


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_same_repairs_as_plain_search(spark, partitions):
    rows = sample(random.Random(5), 60, 9) + [(900, *r[1:]) for r in sample(random.Random(6), 40, 5)]
    turns = spark.createDataFrame([(*r, "K") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = repair_report(repair_conversations(turns)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(report) == 61
    assert {tuple(r) for r in report} == expected(rows)


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hi there."), (1, 2, "user", "And now?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair_conversations(turns).orderBy("part", "place").select("turn", "edit", "new_role", "text").collect()
    assert [tuple(e) for e in edits] == [(0, "D", "user", "Hello."), (1, "K", "user", "Hi there."), (2, "R", "assistant", "And now?")]
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
