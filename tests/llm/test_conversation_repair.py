"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidecast.llm import edit_audit
from tidecast.llm.conversation_repair import apply_repairs, plan_repairs, repair_report
from tidecast.llm.edit_audit import Edit, cheapest_edits, comes_first

SOUND = re.compile(r"(s?(ua)+)?\Z")
SOUND_START = re.compile(r"s?(ua)*u?\Z")
NOTHING = hashlib.sha256(b"").hexdigest()


def least(roles: str, faults: str) -> tuple[int, str]:
    """The best of all edits, tried one by one."""
    best = (10**9, "")

    def go(i: int, out: str, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0] or not SOUND_START.match(out):
            return
        if i == len(roles) and SOUND.match(out):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(i, out + role, cost + 3, audit + "I", inserted + 1)
        if i < len(roles):
            go(i + 1, out, cost + 4, audit + "D", 0)
            if faults[i] != "x":
                kept = cost + 3 * (faults[i] == "t")
                go(i + 1, out + roles[i], kept, audit + "K", 0)
                for role in "ua":
                    go(i + 1, out + role, kept + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])
def test_edits_are_the_cheapest_and_alphabetically_least(monkeypatch, prime):
    monkeypatch.setattr(edit_audit, "_PRIME", prime)  # with 3, hashes collide all the time
    rng = random.Random(prime)
    for _ in range(400):
        roles = "".join(rng.choices("suuaa?", k=rng.randint(0, 5)))
        faults = "".join(rng.choices("...tx", k=len(roles)))
        assert cheapest_edits(roles, faults) == least(roles, faults), (roles, faults)


def test_comparison_finds_the_first_difference_of_long_lists():
    start = Edit("", None)
    lists = []
    for changed in (None, 0, 7, 400):
        node = start
        for i in range(500):
            node = Edit("D" if i == changed else "K", node)
        lists.append(node)
    plain, *others = lists
    assert all(comes_first(o, plain) and not comes_first(plain, o) for o in others)
    assert comes_first(others[0], others[1]) and comes_first(others[1], others[2])


def test_a_long_conversation_is_planned():
    roles = "ua" * 5000 + "uu" + "ua" * 5000
    cost, audit = cheapest_edits(roles, "." * len(roles))
    # "uu" becomes "ua"; the alphabet decides nothing here.
    assert cost == 3 and len(audit) == len(roles)


def test_repairs_of_small_conversations(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello."),
        (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One?"),
        (2, 0, "user", "One?"),
        (2, 5, "assistant", "no end"),
        (3, None, None, None),
        (4, 0, "assistant", "Only an answer."),
        (5, 3, "tool", "out."),
        (5, 4, "user", " "),
        (None, 1, "user", "Lost."),
    ]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, cost int")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(df.repartition(3)).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    # gaps, blank, duplicate, truncated, illegal, cost, audit, digest
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello.", "assistant:Hello!"))
    assert got[2] == (4, 0, 1, 1, 1, 7, "KDK", digest("user:One?", "assistant:no end"))
    assert got[3] == (0, 1, 0, 0, 0, 4, "D", NOTHING)
    assert got[4] == (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Only an answer."))
    # A no-break space is text, so this turn is only truncated.
    assert got[5] == (0, 0, 0, 1, 1, 8, "DD", NOTHING)
    assert got[None][5:7] == (3, "KI")
    repaired = apply_repairs(df, plan_repairs(df)).filter("conv_id = 4").orderBy("position").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in repaired] == [("I", "user", ""), ("K", "assistant", "Only an answer.")]
    assert repair_report(df.limit(0)).collect() == []
