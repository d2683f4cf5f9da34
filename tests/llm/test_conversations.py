"""Repaired conversations against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from tripspark.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def plain(turns):
    """Faults, cost, letters and text of one conversation."""
    rows = sorted(((t is not None, t or 0, r or " ", x or (" " if x is None else "")) for t, r, x in turns))
    faults, seen = [], set()
    for _, _, role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "sound" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def step(state, role):
        return {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}[state].get(role)

    @cache
    def best(i, state, inserts):
        """The least (cost, letters, new turns) from turn ``i`` on."""
        found = []
        if i == len(rows) and state in ("", "a"):
            found.append((0, "", ()))
        if inserts < 3:
            for role in ("user", "assistant"):
                if to := step(state, role[0]):
                    c, letters, out = best(i, to, inserts + 1)
                    found.append((5 + c, "I" + letters, ((role, ""), *out)))
        if i < len(rows):
            role, text, fault = *rows[i][2:], faults[i]
            c, letters, out = best(i + 1, state, 0)
            found.append((2 + c, "D" + letters, out))
            if fault in ("sound", "truncated"):
                extra = 5 * (fault == "truncated")
                for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                    if to := step(state, new[0]):
                        c, letters, out = best(i + 1, to, 0)
                        found.append((extra + (edit == "R") + c, edit + letters, ((new, text), *out)))
        return min(found, key=lambda x: x[:2]) if found else (10**9, "", ())

    cost, letters, out = best(0, "", 0)
    numbers = {t for t, _, _ in turns} - {None}
    roles = [r[2][0] for r in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        cost,
        letters,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest(),
    )


def repaired(spark, talks):
    rows = [(i, t, r, x, 1) for i, turns in talks.items() for t, r, x in turns]
    turns, report = conversations.repair(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in conversations.text_digests(turns).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}


def test_equals_a_search_over_all_edits(spark):
    draw = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    texts = ["Yes.", "Why?", "No\n", "well", "", " \t", None, "Ok! ", "So. be it", "a:b."]
    talks = {i: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts) and f"{draw.choice(texts) or ''}") for _ in range(draw.randint(1, 9))] for i in range(150)}
    assert repaired(spark, talks) == {i: plain(turns) for i, turns in talks.items()}


def test_long_conversations_and_repeated_turns(spark):
    draw = random.Random(4)
    long = [(i, draw.choice(["user", "assistant", "assistant"]), f"{i} said" + draw.choice([".", ".", ""])) for i in range(3000)]
    edits, cost = conversations.cheapest_edits([])
    assert (edits, cost) == ([], 0)
    found = repaired(spark, {1: long, 2: [(0, "user", "Same.")] * 2500, 3: [(0, "user", "word. " * 20_000), (1, "assistant", "Yes.")]})
    assert len(found[1][6].replace("I", "")) == 3000
    # Repairing it piece by piece is one way to repair the whole.
    assert found[1][5] <= sum(plain(long[i : i + 50])[5] for i in range(0, 3000, 50))
    assert found[2][:7] == (0, 0, 2499, 0, 2499, 5000, "D" * 2500)
    assert found[3][:7] == (0, 0, 0, 0, 0, 0, "KK")


def test_no_turns(spark):
    assert repaired(spark, {}) == {}
