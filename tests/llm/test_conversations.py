"""Conversation repair against trying every sequence of edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from textmill.llm.conversations import Repair, repair_turns, report_repairs

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def by_trial(turns):
    """The cheapest repair of (role, text) turns, found by trying all edits with up to two insertions at a place."""
    seen, kinds = set(), []
    for role, text in turns:
        blank, again = not text.strip(" \t\n\v\f\r"), (role, text) in seen
        seen.add((role, text))
        kinds.append((blank or again, not text.rstrip(" \t\n\v\f\r").endswith((".", "!", "?"))))
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    best = None
    edits = [[("D", None)] if go else [("K", r), ("R", "user"), ("R", "assistant"), ("D", None)] for (r, _), (go, _) in zip(turns, kinds, strict=True)]
    for chosen in itertools.product(*edits):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            cost, audit, lines = 0, "", []
            for k, roles in enumerate(added):
                cost, audit = cost + 3 * len(roles), audit + "I" * len(roles)
                lines += [f"{r}:" for r in roles]
                if k < len(turns):
                    letter, role = chosen[k]
                    cost += {"K": 0, "R": 3, "D": 4}[letter] + (3 if letter != "D" and kinds[k][1] else 0)
                    audit += letter
                    lines += [f"{role}:{turns[k][1]}"] if role is not None else []
            if WELL_FORMED.fullmatch("".join(x[0] for x in lines)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(lines)
    return best


def searched(turns):
    search, seen, steps = Repair(), set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\v\f\r")
        go = blank or (role, text) in seen
        seen.add((role, text))
        steps += search.add(role, text, go, not go and not text.rstrip(" \t\n\v\f\r").endswith((".", "!", "?")))
    cost, rest = search.finish()
    steps += rest
    return cost, "".join(s.letters for s in steps), "\n".join(f"{r}:{t}" for s in steps for r, t in s.turns)


def test_cheapest_repair():
    draw = random.Random(5)
    for _ in range(200):
        turns = [(draw.choice(["user", "assistant", "system", "tool"]), draw.choice(["A.", "B!", "cut", " ", "C?"])) for _ in range(draw.choice([0, 1, 2, 2, 3]))]
        assert searched(turns) == by_trial(turns), turns


def test_dropped_survivors_change_nothing(monkeypatch):
    draw = random.Random(6)
    talks = [[(draw.choice(["user", "assistant", "system", "tool"]), draw.choice([f"{k}.", "B!", "cut", " "])) for k in range(30)] for _ in range(200)]
    done = [searched(turns) for turns in talks]
    monkeypatch.setattr("textmill.llm.conversations.CATCH_UP_COST", 10**9)
    assert done == [searched(turns) for turns in talks]


def test_settled_edits_leave_memory():
    search, most = Repair(), 0
    for k in range(20_000):
        list(search.add(("user", "assistant")[k % 2], f"{k}.", False, k % 7 == 0))
        size, todo = 0, [search.root]
        while todo:
            edits = todo.pop()
            size, todo = size + 1, todo + edits.children
        most = max(most, size)
    assert most < 40


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "And"),
    (2, None, None, None), (2, 7, "assistant", "Yes."), (3, 4, "user", ""), (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
]


@pytest.fixture
def turns(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn int, role string, text string, audit string")


def test_report(turns):
    got = {r.conv_id: r for r in report_repairs(turns).collect()}
    for conv_id in (1, 2, 3, None):
        rows = [(r or " ", " " if t is None else t) for c, _, r, t in ROWS if c == conv_id]
        cost, audit, text = by_trial(rows) if len(rows) < 4 else searched(rows)
        assert (got[conv_id].cost, got[conv_id].audit) == (cost, audit)
        assert got[conv_id].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:6] == (2, 0, 1, 1, 1)
    assert got[2][1:6] == (0, 1, 0, 0, 1)
    assert got[3].audit == "D"


def test_repaired_turns(turns):
    got = sorted((r for r in repair_turns(turns).collect() if r.conv_id == 1), key=lambda r: r.place)
    assert [(r.role, r.text) for r in got] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")]


def test_empty(turns):
    assert report_repairs(turns.limit(0)).count() == 0
    assert repair_turns(turns.limit(0)).count() == 0
