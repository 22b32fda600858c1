"""Chat conversations as training text with a loss mask, assembled column by column.

Every turn becomes five segments: an opening string, the role's name where the template has no strings
of its own for it, a middle string, the escaped text and a closing string.  For a batch of turns all
segment lengths are added up to offsets, and each column of segments is moved to its places in one
preallocated buffer with one indexed copy.  That buffer and the offsets of the conversations are the
Arrow column that Spark gets.

Control strings inside a text or role are escaped with a backslash after their first character, so
nobody can open or close a turn from within a text; ``turns`` takes the backslashes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histdim.llm.text import places

#: Turn numbers of one piece of a conversation, and the bytes from which a piece is cut further.
PIECE_TURNS, PIECE_BYTES = 1024, 16_000_000
#: Turns assembled together, and the bytes from which a segment is copied by itself.
BATCH_TURNS, LONG_SEGMENT = 1024, 1_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings: all begin with ``[`` or ``<`` and have neither further on.

    ``roles`` holds each known role's opening and closing string; the turns of other roles are written
    as ``other[0]``, the role, ``other[1]``, the text and ``other[2]``.  ``learned`` names the roles whose
    text is under the loss mask.
    """

    roles: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(re.fullmatch(r"[\[<][^\[<\\]+", c) for c in self.controls):
            raise ValueError("control strings must begin with [ or < and have neither, nor a backslash, further on")

    @property
    def controls(self) -> list[str]:
        return [*(c for pair in self.roles.values() for c in pair), *self.other]

    def _tails(self) -> str:
        return "|".join(re.escape(c[1:]) for c in self.controls)

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, rf"([\[<])(\\*(?:{self._tails()}))", r"\1\\\2")

    def unescape(self, text: str) -> str:
        return re.sub(rf"([\[<])\\(\\*(?:{self._tails()}))", r"\1\2", text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of each turn of a formatted piece."""
        known = {opening: (role, closing) for role, (opening, closing) in self.roles.items()}
        found, at = [], 0
        while at < len(formatted):
            opening = formatted[at : formatted.index(">" if formatted[at] == "<" else "]", at) + 1]
            at += len(opening)
            role, closing = known.get(opening, (None, self.other[2]))
            if role is None:
                end = formatted.index(self.other[1], at)
                role, at = self.unescape(formatted[at:end]), end + len(self.other[1])
            end = formatted.index(closing, at)
            found.append((role, self.unescape(formatted[at:end])))
            at = end + len(closing)
        return found


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The strings of several equally long columns, row after row, in one buffer; and where each row begins."""
    offsets = [np.frombuffer(c.buffers()[1], np.int64, len(c) + 1, 8 * c.offset) for c in columns]
    lengths = np.stack([np.diff(o) for o in offsets], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    out = np.empty(ends[-1, -1] if len(ends) else 0, np.uint8)
    for column, source, length, place in zip(columns, offsets, lengths.T, (ends - lengths).T):
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        for i in np.flatnonzero(length >= LONG_SEGMENT):
            out[place[i] : place[i] + length[i]] = data[source[i] : source[i + 1]]
        short = np.where(length < LONG_SEGMENT, length, 0)
        out[places(place, short)] = data[places(source[:-1], short)]
    return out, np.concatenate([[0], ends[:, -1]])


def _assembled(turns: pa.RecordBatch, starts: np.ndarray, template: ChatTemplate) -> list[pa.Array]:
    """Turn count, text and loss spans of pieces whose first turns are at ``starts``."""
    text = template.escape(turns["text"].cast(pa.large_string()).fill_null(""))
    role = turns["role"].cast(pa.large_string()).fill_null("")
    names = list(template.roles)
    known = pc.index_in(role, value_set=pa.array(names, pa.large_string())).fill_null(len(names))
    opening, closing = (pa.array([*(template.roles[n][k] for n in names), template.other[2 * k]], pa.large_string()).take(known) for k in (0, 1))
    is_known = pc.less(known, len(names))
    name = pc.if_else(is_known, pa.scalar("", pa.large_string()), template.escape(role))
    middle = pc.if_else(is_known, pa.scalar("", pa.large_string()), pa.scalar(template.other[1], pa.large_string()))
    segments = [opening, name, middle, text, closing]
    data, begins = assemble(segments)
    bounds = np.append(starts, turns.num_rows)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(begins[bounds].astype(np.int64)), pa.py_buffer(data)])

    chars = np.stack([pc.utf8_length(s).to_numpy(zero_copy_only=False) for s in segments], axis=1).astype(np.int64)
    ends = np.cumsum(chars.ravel()).reshape(chars.shape)
    first = np.repeat(np.append(0, ends[:, -1])[starts], np.diff(bounds))
    learned = np.flatnonzero(pc.is_in(role, value_set=pa.array(template.learned, pa.large_string())).to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays([pa.array((ends[:, 2] - first)[learned]), pa.array((ends[:, 3] - first)[learned])], names=["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, bounds), pa.int32()), spans)
    return [pa.array(np.diff(bounds), pa.int64()), pieces.cast(pa.string()), loss]


def _pieces(turns: pa.RecordBatch, keys: list[tuple], part: int, template: ChatTemplate) -> pa.RecordBatch:
    """One row for each run of equal keys; the first continues an earlier one as its part ``part``."""
    starts = np.array([i for i, key in enumerate(keys) if not i or key != keys[i - 1]])
    parts = pa.array([part] + [0] * (len(starts) - 1), pa.int64())
    columns = [turns["conv_id"].take(pa.array(starts)), turns["piece"].take(pa.array(starts)), parts, *_assembled(turns, starts, template)]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", "piece", "part", "n_turns", "text", "loss"])


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) as training text.

    Gives rows of ``conv_id``, ``piece``, ``part``, ``n_turns``, ``text`` and ``loss``, the spans
    (``start``, ``end``, in characters of ``text``) that a model should learn to write.  Turns follow one
    another by number, those without one first; turns that share a number by role and text, repeated
    rows included.  A null role or text is empty; rows with a null ``conv_id`` are one conversation.

    A conversation is one row as long as its turn numbers are below ``PIECE_TURNS``.  Each further
    ``PIECE_TURNS`` numbers are another ``piece``, so that the turns of a very long conversation are
    spread over tasks; a piece of over ``PIECE_BYTES`` is cut between turns into numbered parts.  Put
    together by ``piece`` (null first) and ``part`` they are the whole text.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, part = None, None, 0
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TURNS):
                turns = whole.slice(start, BATCH_TURNS)
                turns = pa.concat_batches([held, turns]) if held else turns
                keys = list(zip(turns["conv_id"].to_pylist(), turns["piece"].to_pylist()))
                ready = keys.index(keys[-1]) or (len(keys) if turns.nbytes > PIECE_BYTES else 0)
                if ready:
                    yield _pieces(turns.slice(0, ready), keys[:ready], part + 1 if keys[0] == last else 0, template)
                    part = part + 1 if keys[0] == last == keys[ready - 1] else 0
                    last = keys[ready - 1]
                held = turns.slice(ready) if ready < len(keys) else None
        if held:
            keys = list(zip(held["conv_id"].to_pylist(), held["piece"].to_pylist()))
            yield _pieces(held, keys, part + 1 if keys[0] == last else 0, template)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select("conv_id", F.floor(F.col("turn") / PIECE_TURNS).alias("piece"), "turn", "role", "text")
    ordered = turns.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(
        formatted, f"conv_id {kind}, piece bigint, part bigint, n_turns bigint, text string, loss array<struct<start:bigint, end:bigint>>"
    )
