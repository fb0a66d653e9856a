"""Format conversations for training, with a mask of the text to learn.

A declarative template says which role may follow which, how turns are marked
and whose text is learned.  Conversations are streamed turn by turn, so even
a very long one needs little memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class ChatTemplate(NamedTuple):
    """Turns read ``opening`` role newline text ``closing``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    #: Roles that may come after each role; "" stands for the start.
    follows: dict[str, frozenset[str]] = {
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    }


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The segments of every formatted conversation, in order.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, whose nulls read
    as empty.  Turns with the same number go by role, then text; repeated rows
    stay.  Returns ``conv_id``, ``segment`` (from 0), ``text``, ``learn`` (is this text under
    the loss mask?) and ``in_order`` (does the turn's role fit the state that the
    turn before left?).  Turns out of order are formatted all the same.

    A partition holds whole conversations, their segments in order.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, state = None, 0, ""
        for batch in batches:
            out: list[tuple] = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != current or not number:
                    current, number, state = conv_id, 0, ""
                role = role or ""
                fits = role in template.follows.get(state, ())
                name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
                for part, learn in ((f"{template.opening}{name}\n", False), (escape(text or ""), role in template.learned), (template.closing, False)):
                    out.append((conv_id, number, part, learn, fits))
                    number += 1
                state = role
            yield _batch(out, ["conv_id", "segment", "text", "learn", "in_order"], [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()])

    turns = conversations.select("conv_id", "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(segments, "conv_id long, segment long, text string, learn boolean, in_order boolean")


def read_chats(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back, to check them against their source.

    Returns per conversation ``n_turns``, ``turns_sha256`` (of role, newline, text,
    newline for each turn), ``loss_chars`` and ``loss_sha256`` of all learned text, and
    ``formatted_chars``.  ``segments`` must come straight from ``format_chats``, whose order it relies on.
    """
    turn = re.compile(re.escape(template.opening) + r"(.*?)\n(.*?)" + re.escape(template.closing), re.S)

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Summary | None = None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, number, text, learn in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "text", "learn")), strict=True):
                if not number:
                    if current:
                        done.append(current.row())
                    current = _Summary(conv_id, turn)
                current.add(text, learn)
            yield _batch(done, names, types)
        if current:
            yield _batch([current.row()], names, types)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return segments.mapInArrow(summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


class _Summary:
    def __init__(self, conv_id: int, turn: re.Pattern):
        self.conv_id, self.turn, self.unread = conv_id, turn, ""
        self.turns = self.loss = self.length = 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, learn: bool) -> None:
        self.length += len(text)
        self.unread += text
        if learn:
            plain = unescape(text)
            self.loss += len(plain)
            self.loss_hash.update(plain.encode())
        while found := self.turn.match(self.unread):
            role = re.sub(r"\\([n\\])", lambda m: "\n" if m[1] == "n" else "\\", unescape(found[1]))
            self.turn_hash.update(f"{role}\n{unescape(found[2])}\n".encode())
            self.turns += 1
            self.unread = self.unread[found.end() :]

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.turn_hash.hexdigest(), self.loss, self.loss_hash.hexdigest(), self.length


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
