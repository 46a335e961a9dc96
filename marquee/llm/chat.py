r"""Training texts from chat logs.

Chats are stored as events: a message begins, grows by streamed deltas, is edited, or is
generated again.  Events are partitioned by conversation and sorted by turn and sequence,
so one pass folds them into final messages while holding a single message, however long
the conversation.  Each message becomes one row of rendered text::

    ### assistant: Paris.</turn>

The rows of a conversation in order are its training text.  A backslash is put before the
characters that would make up ``###`` or ``</turn>`` inside a message, so texts can hold
those strings and are read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
_CONTROL = re.compile(r"[\\#]|(?<=<)/(?=turn>)")
_CONTROL_IN_ROLE = re.compile(r"[\\#]|(?<=:) |(?<=<)/(?=turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### (.*?): (.*?)</turn>\n", re.DOTALL)
_RENDERED = "conv_id bigint, position bigint, text string, loss_start bigint, loss_end bigint"


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and the slice of it that is trained on (empty for most roles)."""
    head = TURN_START + _CONTROL_IN_ROLE.sub(r"\\\g<0>", role) + ROLE_END
    body = _CONTROL.sub(r"\\\g<0>", text)
    return head + body + TURN_END, len(head), len(head) + (len(body) if role == TRAINED_ROLE else 0)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """Role and text of every message in a rendered text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


@dataclass
class _Message:
    conversation: int
    turn: int | None
    began: int
    role: str
    parts: list[str]


def _fold(rows: Iterator[tuple]) -> Iterator[_Message]:
    """Final messages from events sorted by conversation, turn and sequence."""
    message, cut, conversation = None, None, object()
    for conv_id, turn, seq, kind, role, text in rows:
        if conv_id != conversation:
            if message:
                yield message
            message, cut, conversation = None, None, conv_id
        if message and (turn != message.turn or kind == "message"):
            yield message
            message = None
        if cut is not None and seq < cut[0] and turn != cut[1]:
            continue
        if kind == "message" or message is None:
            message = _Message(conv_id, turn, seq, role or "", [])
        if kind in ("edit", "regenerate"):
            message.parts.clear()
        if kind == "regenerate" and (cut is None or seq > cut[0]):
            cut = (seq, turn)
        message.parts.append(text or "")
    if message:
        yield message


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size, last, position = [], 0, object(), 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in
             zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            names=["conv_id", "position", "text", "loss_start", "loss_end"])

    for message in _fold(_rows(batches)):
        position = position + 1 if message.conversation == last else 0
        last = message.conversation
        rows.append((last, position, *render_turn(message.role, "".join(message.parts))))
        size += len(rows[-1][2])
        if size > 4_000_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered messages: conv_id, position, text, loss_start, loss_end.

    ``events`` has conv_id, turn, seq, kind, role and text.  Kinds are 'message' (a message
    begins with this text), 'delta' (text is appended), 'edit' (text replaces the message)
    and 'regenerate' (as 'edit', and everything said in later turns before it is dropped).
    The characters from loss_start to loss_end of a row are trained on: what the assistant
    says.

    An event without a beginning starts its message; a null text or role counts as empty;
    two beginnings in one turn are two messages.  Events repeated exactly apply twice, as
    a log is expected to hold each once.  Other columns are ignored.
    """
    order = ["conv_id", "turn", "seq"]
    return (events.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("seq").cast("bigint"),
                          "kind", "role", "text")
                  .repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_render, _RENDERED))


def joined_texts(rendered: DataFrame) -> DataFrame:
    """One training text per conversation, for conversations that fit a row: conv_id, text."""
    parts = F.array_sort(F.collect_list(F.struct("position", "text")))
    return rendered.groupBy("conv_id").agg(F.concat_ws("", F.transform(parts, lambda p: p["text"])).alias("text"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, conversation = [], None

    def start(conv_id: int) -> dict:
        return {"conv_id": conv_id, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                "loss": hashlib.sha256(), "formatted_chars": 0}

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"conv_id": c["conv_id"], "n_turns": c["n_turns"], "turns_sha256": c["turns"].hexdigest(),
              "loss_chars": c["loss_chars"], "loss_sha256": c["loss"].hexdigest(),
              "formatted_chars": c["formatted_chars"]} for c in done])

    for conv_id, _, text, loss_start, loss_end in _rows(batches):
        if conversation is None or conv_id != conversation["conv_id"]:
            if conversation:
                done.append(conversation)
            conversation = start(conv_id)
            if len(done) >= 10_000:
                yield batch()
                done = []
        for role, said in read_turns(text):
            conversation["n_turns"] += 1
            conversation["turns"].update(f"{role}\n{said}\n".encode())
        trained = unescape(text[loss_start:loss_end])
        conversation["loss_chars"] += len(trained)
        conversation["loss"].update(trained.encode())
        conversation["formatted_chars"] += len(text)
    if conversation:
        done.append(conversation)
        yield batch()


def read_back(rendered: DataFrame) -> DataFrame:
    """Parse rendered messages again and digest what each conversation says.

    Columns: conv_id, n_turns, turns_sha256 (role and text of every turn, each followed by
    a line feed), loss_chars and loss_sha256 (the text trained on), formatted_chars.
    """
    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                    "loss_sha256 string, formatted_chars bigint"))
