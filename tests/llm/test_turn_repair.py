"""Repairs against a search that tries the cheapest edits first."""

import hashlib
import heapq
import random

import pytest

from logweave.llm import queries
from logweave.llm.turn_repair import cheapest_edits, repair_conversations


def _search(initials: str, faults: bytes) -> str:
    """The first of the cheapest edit texts that gives `(s?(ua)+)?`."""
    ahead, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, row, last = heapq.heappop(ahead)
        if (row, last) in done:
            continue
        done.add((row, last))
        if row == len(initials) and last in ("", "a"):
            return edits
        due = "a" if last == "u" else "u"
        heapq.heappush(ahead, (cost + 2, edits + "I", row, due))
        if row < len(initials):
            heapq.heappush(ahead, (cost + 3, edits + "D", row + 1, last))
            if faults[row] in (0, 3):
                cut = faults[row] == 3
                heapq.heappush(ahead, (cost + 2 + cut, edits + "R", row + 1, due))
                if initials[row] == due or (initials[row] == "s" and last == ""):
                    heapq.heappush(ahead, (cost + cut, edits + "K", row + 1, initials[row]))


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 5, 9, 17, 40])
def test_edits_are_the_cheapest_and_first(rows):
    rng = random.Random(rows)
    for _ in range(300):
        initials = "".join(rng.choices("suaua ", k=rows))
        faults = bytes(rng.choices([0, 0, 0, 1, 2, 3], k=rows))
        assert cheapest_edits(initials, faults) == _search(initials, faults)


# Turns made up for the test.
ROWS = [
    (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
    (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "cut off"), (2, None, "system", "Be kind."),
    (3, 1, None, None), (None, 1, "tool", "42."),
]


def test_rows_say_what_was_done(spark):
    conversations = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS edit", "2 AS pass")
    got = {}
    for r in repair_conversations(conversations).collect():
        got.setdefault(r.conv_id, []).append((r.position, r.turn, r.old_role, r.fault, r.edit, r.role, r.text))
    got = {k: sorted(v) for k, v in got.items()}
    assert got[1] == [(0, 1, "user", None, "K", "user", "Hi."), (1, 2, "assistant", None, "K", "assistant", "Hello.")]
    assert got[2] == [
        (0, None, "system", None, "K", "system", "Be kind."), (1, 1, "user", None, "K", "user", "One."),
        (2, 1, "user", "duplicate", "D", None, None), (3, 4, "assistant", "truncated", "K", "assistant", "cut off"),
    ]
    assert got[3] == [(0, 1, "", "blank", "D", None, None)]
    assert got[None] == [(0, 1, "tool", None, "D", None, None)]


def test_digest_of_a_conversation_and_of_one_without_rows(spark):
    conversations = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").where("conv_id = 2")
    ids = spark.createDataFrame([(2,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in queries.repair_and_digest(conversations, ids).collect()}
    text = "system:Be kind.\nuser:One.\nassistant:cut off"
    assert got[2] == (2, 0, 1, 1, 1, 4, "KKDK", hashlib.sha256(text.encode()).hexdigest())
    assert got[9] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
