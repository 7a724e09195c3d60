"""Repairs conversations whose turns are missing, repeated, cut off or out of order, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Rows can be kept, given another role or deleted, and empty turns inserted. How far
the rows are read and what may come next form a lattice, in which each edit is an arc with a whole
number as its cost, and a repair is a path. An auction finds the shortest one: it
extends a path along arcs that the nodes' prices make exact, and where there is none it raises
the last node's price and takes that node back. When the path arrives, the prices along it are
true distances, so the exact arcs hold every cheapest repair, and the alphabetically first is
traced along them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added to keeping a row that breaks off, under its own role or another.
CUT_OFF = 1

# What has been read of the new conversation: nothing, a system turn, a user's or an assistant's turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_COMPLETE = (_EMPTY, _ASSISTANT)
#: Rows between two places where the distances are worked out for all four states.
_STRETCH = 16
_BLANK, _DUPLICATE, _TRUNCATED = 1, 2, 3
FAULTS = {0: None, _BLANK: "blank", _DUPLICATE: "duplicate", _TRUNCATED: "truncated"}


def _next(state: int) -> int:
    """The turn that must come after `state`, if it isn't a system turn."""
    return _ASSISTANT if state == _USER else _USER


def _keeps(state: int, initial: str) -> int | None:
    """The state after a turn whose role starts with `initial`, or None if it can't come next."""
    if initial == "s":
        return _SYSTEM if state == _EMPTY else None
    after = {"u": _USER, "a": _ASSISTANT}.get(initial)
    return after if after == _next(state) else None


class RepairLattice:
    """Node prices of one conversation: row times four, plus the state; the last node is the goal."""

    def __init__(self, initials: str, faults: bytes) -> None:
        self.initials, self.faults, self.rows = initials, faults, len(initials)
        self.goal = 4 * (self.rows + 1)
        self.price = array("q", bytes(8 * (self.goal + 1)))
        self.exact = bytearray(self.goal + 1)
        self.exact[self.goal] = 1
        # from the end, so that prices start close to the distances and paths stay short
        for at in range(self.rows // _STRETCH * _STRETCH, -1, -_STRETCH):
            end = min(at + _STRETCH, self.rows + 1)
            if end <= self.rows:
                least = min(self.price[4 * end : 4 * end + 4])
                for node in range(4 * at, 4 * end):
                    self.price[node] = least
            for state in range(4):
                self.settle(4 * at + state)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edits possible at a node in alphabetical order, with cost and end."""
        row, state = divmod(node, 4)
        insert = (INSERT, COSTS[INSERT], 4 * row + _next(state))
        if row == self.rows:
            return [("", 0, self.goal), insert] if state in _COMPLETE else [insert]
        found = [(DELETE, COSTS[DELETE], node + 4), insert]
        fault = self.faults[row]
        if fault in (_BLANK, _DUPLICATE):
            return found
        more = CUT_OFF if fault == _TRUNCATED else 0
        after = _keeps(state, self.initials[row])
        if after is not None:
            found.append((KEEP, COSTS[KEEP] + more, 4 * row + 4 + after))
        found.append((REROLE, COSTS[REROLE] + more, 4 * row + 4 + _next(state)))
        return found

    def settle(self, start: int) -> None:
        """Extend and contract a path from `start` until it meets a node whose price is its distance."""
        price, path = self.price, [start]
        while not self.exact[path[-1]]:
            node = path[-1]
            best, end = min((cost + price[end], end) for _, cost, end in self.arcs(node))
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(end)
        for node in path:
            self.exact[node] = 1

    def trace(self) -> str:
        """The edits of the cheapest repair; of several, the alphabetically first."""
        node, edits = 0, []
        while node != self.goal:
            for edit, cost, end in self.arcs(node):
                if self.price[node] == cost + self.price[end]:
                    self.settle(end)
                    if self.price[node] == cost + self.price[end]:
                        edits.append(edit)
                        node = end
                        break
        return "".join(edits)


def cheapest_edits(initials: str, faults: bytes) -> str:
    """The edits that repair turns with these role initials and fault codes."""
    return RepairLattice(initials, faults).trace()


class _Conversation:
    """What is known of a conversation: first of all its rows without texts, then row by row."""

    def __init__(self) -> None:
        self.initials: list[str] = []
        self.faults = bytearray()
        self.keys = array("q")
        self.edits: str | None = None
        self.at = self.row = self.position = 0
        self.state = _EMPTY

    def see(self, initial: str, fault: int, key: int, other: int) -> None:
        self.initials.append(initial)
        self.faults.append(fault)
        self.keys.extend((key, other))

    def plan(self) -> None:
        keys = np.frombuffer(self.keys, np.int64).reshape(-1, 2)
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, axis=0, return_index=True)[1]] = True
        faults = np.frombuffer(self.faults, np.uint8).copy()
        faults[~first & (faults != _BLANK)] = _DUPLICATE
        self.faults, self.keys = bytearray(faults.tobytes()), array("q")
        self.edits = cheapest_edits("".join(self.initials), bytes(self.faults))
        self.initials = []

    def inserts(self) -> Iterator[dict]:
        while self.edits[self.at : self.at + 1] == INSERT:
            self.state = _next(self.state)
            yield self._edit(INSERT, role=_NAMES[self.state], text="")

    def take(self, turn: int | None, role: str, text: str) -> Iterator[dict]:
        if self.edits is None:
            self.plan()
        yield from self.inserts()
        edit = self.edits[self.at]
        old = {"turn": turn, "old_role": role, "fault": FAULTS[self.faults[self.row]]}
        self.row += 1
        if edit == DELETE:
            yield self._edit(edit, role=None, text=None, **old)
        else:
            self.state = _next(self.state) if edit == REROLE else _keeps(self.state, role[:1])
            yield self._edit(edit, role=_NAMES[self.state] if edit == REROLE else role, text=text, **old)

    def _edit(self, edit: str, **columns: object) -> dict:
        self.at += 1
        self.position += 1
        return {"position": self.position - 1, "turn": None, "old_role": None, "fault": None, "edit": edit, **columns}


_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_SCHEMA = "conv_id long, position long, turn long, old_role string, fault string, edit string, role string, text string"


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per edit: `conv_id, position, turn, old_role, fault, edit, role, text`.

    `edit` is `K` for a row kept, `R` for one with a new `role`, `D` for one deleted (null `role`
    and `text`) and `I` for an empty turn put in (null `turn` and `old_role`). The repaired
    conversation is all rows but the deleted ones, by `position`. `fault` is a row's first one:
    `blank`, `duplicate` (role and text stand earlier too) or `truncated` (no end of a sentence).
    Blank and duplicate rows are always deleted.

    Turns are ordered by `turn`, nulls first, and ties by role and text. A null role or text is
    empty; a role that starts with neither `s`, `u` nor `a` can't be kept. Rows whose `conv_id` is
    null form one conversation. Other columns are ignored. A conversation passes through one
    task twice, first without its texts: about 50 bytes of each of its rows are kept.
    """
    text, role = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("role"), F.lit(""))
    visible = F.rtrim(F.regexp_replace(text, r"[\x09-\x0D]", " "))
    fault = F.when(visible == "", _BLANK).when(~F.substring(visible, -1, 1).isin(".", "!", "?"), _TRUNCATED).otherwise(0)
    order = [
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.substring(text, 1, 32).alias("start"), F.xxhash64(role, text).alias("key"), F.xxhash64(text, F.lit(1), role).alias("other"),
    ]
    passes = F.array(
        F.struct(F.lit(0).alias("pass"), fault.alias("fault"), F.lit("").alias("text")),
        F.struct(F.lit(1).alias("pass"), F.lit(0).alias("fault"), text.alias("text")),
    )
    rows = conversations.select(*order, F.inline(passes)).repartition("conv_id").sortWithinPartitions("conv_id", "pass", "turn", "role", "start", "key", "other")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for batch in batches:
            out: list[dict] = []
            columns = (batch[c] for c in ("pass", "turn", "role", "text", "fault", "key", "other"))
            for conv, step, turn, role, text, fault, key, other in zip(_whole(batch["conv_id"]), *columns, strict=True):
                if conv != current:
                    if state is not None:
                        out += ({"conv_id": current, **e} for e in state.inserts())
                    current, state = conv, _Conversation()
                if step == 0:
                    state.see(role[:1] or " ", fault, key, other)
                else:
                    out += ({"conv_id": conv, **e} for e in state.take(None if pd.isna(turn) else int(turn), role, text))
            if out:
                yield _frame(out)
        if state is not None and (out := [{"conv_id": current, **e} for e in state.inserts()]):
            yield _frame(out)

    return rows.select("conv_id", "pass", "turn", "role", "text", "fault", "key", "other").mapInPandas(repair, _SCHEMA)


def _whole(column: pd.Series) -> list[int | None]:
    return [None if pd.isna(x) else int(x) for x in column]


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"conv_id": "Int64", "turn": "Int64"})
