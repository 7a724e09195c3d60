"""Formatting conversations with any chat template, and finding out where each turn went.

A template is a function from a list of turns to one text. It is treated as a black box:
the turns are rendered one prefix after the other, and what a longer prefix adds to the
output before it is the new turn's span. A template that changes earlier output when a
turn is added (one that drops old reasoning, say) shows in the comparison.

Rows of one conversation are sorted by turn and streamed through one task. Each turn is
rendered with all turns before it, as a template may look back any number of them; time
grows with the square of the conversation's length. A template declared with `turn_by_turn`
writes each turn alike whatever stands around it. It gets each turn with the one before it, so
memory and time stay in proportion to the conversation, and a wrong declaration shows as a
rewritten turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: Stands for a turn's text when its place in the output is looked for.
PROBE = "\ue000"

_OPEN, _CLOSE = "### ", "</turn>"
_CONTROL = re.compile(r"### |</turn>")
_ESCAPED = re.compile(r"\\(### |</turn>)")
_TURN = re.compile(r"### ((?:[^\\\n]|\\[\\n])*)\n(.*?)\n(?<!\\)</turn>\n", re.S)


def escape(text: str) -> str:
    """A backslash before each control string; a real one never follows a backslash."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_by_turn(template: Template) -> Template:
    """Declare that the output for several turns is always that of each turn alone, one after the other."""
    template.turn_by_turn = True
    return template


@turn_by_turn
def marked_turns(turns: Sequence[Turn]) -> str:
    """The built-in template: `### role`, the text, and `</turn>` on lines of their own."""
    return "".join(f"{_OPEN}{_role(role)}\n{escape(text)}\n{_CLOSE}\n" for role, text in turns)


def _role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that `marked_turns` wrote."""
    found, at = [], 0
    for m in _TURN.finditer(formatted):
        if m.start() != at:
            break
        at = m.end()
        found.append((re.sub(r"\\([\\n])", lambda x: "\n" if x[1] == "n" else "\\", m[1]), unescape(m[2])))
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return found


@dataclass
class Rendering:
    """One conversation's output so far, as far as it is still needed."""

    template: Template
    before: list[Turn] = field(default_factory=list)
    base: int = 0  # characters of the output before these turns
    output: str = ""  # of these turns
    last: str = ""  # what the last of them added

    def add(self, turn: Turn, learn: bool) -> dict:
        """Render one more turn: what it adds, from where, and the part to learn from."""
        if getattr(self.template, "turn_by_turn", False):
            self.base += len(self.output) - len(self.last)
            self.before, self.output = self.before[-1:], self.last
        longer = self.template([*self.before, turn])
        keep = _common(self.output, longer)
        piece = longer[keep:]
        start, rewrites = self.base + keep, keep < len(self.output)
        mask = (0, 0)
        if learn:
            probe = self.template([*self.before, (turn[0], PROBE)])
            at = probe.rfind(PROBE)
            mask = (max(0, at - keep), max(0, len(longer) - (len(probe) - at - 1) - keep)) if at >= 0 else (0, 0)
        self.before.append(turn)
        self.output, self.last = longer, piece
        return {"piece": piece, "start": start, "rewrites": rewrites, "learn_from": mask[0], "learn_to": mask[1]}


def _common(a: str, b: str) -> int:
    """Length of the common start."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[:mid] == b[:mid] else (low, mid - 1)
    return low


def format_conversations(conversations: DataFrame, template: Template = marked_turns, *, learn_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per turn: `conv_id, position, role, piece, start, rewrites, learn_from, learn_to`.

    `piece` is what the turn adds to the conversation's output from character `start` on; if
    `rewrites` is true, it replaces what stood there. Writing the pieces at their starts in
    order gives the whole output. Characters `learn_from` to `learn_to` of `piece` hold the
    texts of `learn_roles`, as the template wrote them.

    Turns are ordered by `turn`, ties by role and text; repeated rows are repeated turns. A
    null role or text is empty, null turns come first, and rows whose `conv_id` is null form
    one conversation. Other columns are ignored. The rows of a conversation lie in one
    partition, in order.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    learned = frozenset(learn_roles)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, position, state = object(), 0, Rendering(template)
        for batch in batches:
            out = []
            for conv, role, text in zip(_ids(batch["conv_id"]), batch["role"], batch["text"], strict=True):
                if conv != current:
                    current, position, state = conv, 0, Rendering(template)
                out.append({"conv_id": conv, "position": position, "role": role, **state.add((role, text), role in learned)})
                position += 1
            if out:
                yield pd.DataFrame(out).astype({"conv_id": "Int64"})

    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInPandas(render, "conv_id long, position long, role string, piece string, start long, rewrites boolean, learn_from long, learn_to long")
    )


def _ids(column: pd.Series) -> list[int | None]:
    return [None if pd.isna(x) else int(x) for x in column]


def fold_conversations(formatted: DataFrame, start: Callable[[], object], add: Callable[[object, dict], None], finish: Callable[[object], dict], schema: str) -> DataFrame:
    """One row per conversation, folded from the rows of `format_conversations` in order.

    `start` makes a conversation's state, `add` takes a turn's row into it and `finish` gives
    the columns of `schema`. Only the state is kept, so a conversation may be of any length.
    Use it directly on the result of `format_conversations`, whose order it relies on.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for batch in batches:
            out = []
            ids = _ids(batch["conv_id"])
            for conv, row in zip(ids, batch.drop(columns="conv_id").to_dict("records"), strict=True):
                if conv != current:
                    if state is not None:
                        out.append({"conv_id": current, **finish(state)})
                    current, state = conv, start()
                add(state, row)
            if out:
                yield pd.DataFrame(out).astype({"conv_id": "Int64"})
        if state is not None:
            yield pd.DataFrame([{"conv_id": current, **finish(state)}]).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(fold, f"conv_id long, {schema}")
