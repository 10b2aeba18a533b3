"""Conversations as training text: turns checked by a state machine, written by a template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """What stands around a role's text, and whether the model learns the text."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Markers per role, and the roles that may follow each role ('' is the start).

    A role without an entry in ``turns`` is written by name between ``other``,
    so that every conversation can be written and read back.
    """

    turns: dict[str, Turn]
    follow: dict[str, frozenset[str]]
    last: frozenset[str]
    other: Turn = Turn("[ROLE]", "[/ROLE]")
    named: str = "[TEXT]"
    controls: re.Pattern = field(init=False)

    def __post_init__(self) -> None:
        marks = [m.strip() for t in [*self.turns.values(), self.other] for m in (t.before, t.after)]
        marks = "|".join(re.escape(m) for m in {*marks, self.named} if m)
        object.__setattr__(self, "controls", re.compile(rf"\\|(?=(?:{marks})).", re.S))

    def escape(self, text: str) -> str:
        """``text`` with a backslash after the first character of each control string, and each backslash doubled.

        So no control string stands in the result.
        """
        return self.controls.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as (text, loss) segments."""
        if turn := self.turns.get(role):
            return [(turn.before, False), (self.escape(text), turn.loss), (turn.after, False)]
        return [(self.other.before + self.escape(role) + self.named, False), (self.escape(text), False), (self.other.after, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted text."""
        turns, at = [], 0
        while at < len(formatted):
            role = next((r for r, t in self.turns.items() if formatted.startswith(t.before, at)), None)
            turn = self.turns.get(role, self.other)
            at += len(turn.before)
            if role is None:
                role, at = self._until(formatted, at, self.named)
            text, at = self._until(formatted, at, turn.after)
            turns.append((role, text))
        return turns

    def _until(self, formatted: str, at: int, mark: str) -> tuple[str, int]:
        end = re.compile(r"(?:[^\\]|\\.)*?(?=" + re.escape(mark) + ")", re.S).match(formatted, at)
        if not end:
            raise ValueError(f"no {mark!r} after position {at}")
        return self.unescape(end[0]), end.end() + len(mark)


INSTRUCT = Template(
    turns={
        "system": Turn("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn(" ", "</s>", loss=True),
    },
    follow={
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
    last=frozenset({"assistant"}),
)

SEGMENTS = "conv_id long, turn_no long, segment int, text string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """The text segments of all conversations, each with its loss flag.

    ``turns`` has conv_id, turn, role and text.  A conversation's rows are
    taken in the order of turn (then role and text, NULL first); NULL roles and
    texts count as empty, rows without a conversation id form one conversation,
    and repeated rows are turns of their own.  ``in_order`` tells whether the
    roles up to this turn follow the template's state machine; conversations
    out of order are written all the same.  Turns stream through a task one by
    one, so a conversation of any length fits.

    Rows of a conversation stay together and in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, number, state, in_order = object(), 0, "", True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv_id != conv:
                    conv, number, state, in_order = conv_id, 0, "", True
                in_order = in_order and role in template.follow.get(state, ())
                state = role
                rows += [(conv_id, number, i, t, loss, in_order) for i, (t, loss) in enumerate(template.segments(role, text))]
                number += 1
            yield _batch(rows, SEGMENTS)

    ordered = turns.select(
        F.col("conv_id").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn"
    )
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, SEGMENTS)


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, valid boolean"
)


def conversation_digests(segments: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per conversation, read back from the segments of ``format_conversations``.

    turns_sha256 covers each turn's role and text, each followed by a line
    break; loss_sha256 covers the text under the loss flag; ``valid`` tells
    whether the roles follow the state machine to an allowed end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in batches:
            rows = []
            for conv_id, turn_no, segment, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if turn_no == segment == 0:
                    if conv:
                        rows.append(conv.row())
                    conv = _Digest(conv_id, template)
                conv.add(text, loss, in_order)
            yield _batch(rows, DIGESTS)
        if conv:
            yield _batch([conv.row()], DIGESTS)

    return segments.mapInArrow(run, DIGESTS)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None, template: Template):
        self.conv_id, self.template = conv_id, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.open: list[str] = []
        self.valid, self.role = True, ""

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.valid = in_order
        self.open.append(text)
        if loss:
            plain = self.template.unescape(text)
            self.loss.update(plain.encode())
            self.loss_chars += len(plain)
        if len(self.open) == 3:
            for self.role, said in self.template.read("".join(self.open)):
                self.turns.update(f"{self.role}\n{said}\n".encode())
                self.n_turns += 1
            self.open = []

    def row(self) -> tuple:
        valid = self.valid and self.role in self.template.last
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, valid)


ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(",")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])
