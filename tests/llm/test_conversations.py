"""Conversation repair against trying every combination of edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from postlake.llm import conversations

KIND = "conv_id long, turn long, role string, text string, number int"


def _repairs(codes):
    """Every way to edit the turns into a sound conversation: (cost, audit, roles)."""
    gaps = [("", 0), ("u", 3), ("a", 3), ("ua", 6), ("au", 6)]
    edits = []
    for initial, fault in codes:
        more = 3 if fault == "t" else 0
        edits.append([("D", "", 4)] + ([] if fault in "bd" else [("K", initial, more), ("R", "u", 3 + more), ("R", "a", 3 + more)]))
    for chosen in itertools.product(*edits):
        for put in itertools.product(gaps, repeat=len(codes) + 1):
            roles, audit, cost = put[0][0], "I" * len(put[0][0]), put[0][1]
            for (edit, role, price), (extra, paid) in zip(chosen, put[1:], strict=True):
                roles, audit, cost = roles + role + extra, audit + edit + "I" * len(extra), cost + price + paid
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit, roles


def test_the_cheapest_repair_is_found():
    pick = random.Random(8)
    for size in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3):
        codes = [pick.choice("suua-") + pick.choice("---tbd") for _ in range(size)]
        cost, audit, roles = min(_repairs(codes))
        whole = conversations.parse_span("".join(codes))
        assert conversations.cheapest_repair([whole]) == (cost, audit)
        assert conversations.cheapest_repair([conversations.parse_span(code) for code in codes]) == (cost, audit)
        steps = conversations.steps_of(audit)
        assert [(role or {"s": "system", "u": "user", "a": "assistant"}[codes[number - 1][0]])[0] for number, _, role in steps] == list(roles)


@pytest.mark.parametrize("span", [1024, 2])
def test_reports_and_repaired_turns(spark, monkeypatch, span):
    monkeypatch.setattr(conversations, "SPAN", span)
    sound = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    rows = sound + [
        (2, 4, "user", "Well?"),
        (2, 4, "user", "Well?"),
        (2, 7, "assistant", "cut sho"),
        (2, 8, "assistant", " \t\n"),
        (2, None, None, "Who?"),
        (3, 0, "assistant", None),
        (None, 1, "user", "No id."),
        (None, 2, "assistant", "None."),
    ]
    rows += [(4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(501)]
    checked = conversations.check_turns(spark.createDataFrame([(*r, 5) for r in rows], KIND).repartition(3))
    found = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_report(checked).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello."))
    # "Who?" has no role; cheapest is to delete it and the faulty turns
    assert found[2] == (2, 1, 1, 1, 3, 4 + 4 + 3 + 4, "DKDKD", digest("user:Well?", "assistant:cut sho"))
    assert found[3] == (0, 1, 0, 0, 0, 4, "D", digest())
    assert found[None][5:7] == (0, "KK")
    assert found[4][5:7] == (3, "K" * 501 + "I")


def test_no_conversations(spark):
    checked = conversations.check_turns(spark.createDataFrame([], KIND))
    assert conversations.conversation_report(checked).isEmpty()
