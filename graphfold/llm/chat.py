"""Conversations as training text: turn order, template and loss flags.

A finite-state machine over roles checks the order of turns.  A declarative
template says what surrounds each text; texts are escaped so that they can
never hold a control string, and the escape can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands before and after each text, and which roles are learned.
TEMPLATE = {"before": "<|im_start|>{role}\n", "after": "<|im_end|>\n", "learned": ("assistant",)}
#: The roles that may follow each state; the state after a turn is its role.
MOVES = {
    "start": {"system", "user"},
    "system": {"user"},
    "user": {"assistant"},
    "assistant": {"user", "tool"},
    "tool": {"assistant"},
}
#: A conversation may end after these.
ENDS = {"assistant"}


def escape(text: str) -> str:
    """The text with a backslash more between every '<' and '|', so that '<|' never occurs."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo escape."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _segments(template: dict) -> callable:
    before, after, learned = template["before"], template["after"], set(template["learned"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, place, valid = object(), "start", 0, True
        for batch in batches:
            out = []
            for conv_id, role, text, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "last"))):
                if conv_id != conv:
                    conv, state, place, valid = conv_id, "start", 0, True
                valid = valid and role in MOVES.get(state, ()) and (not last or role in ENDS)
                state = role
                for part, loss in ((before.format(role=escape(role or "")), False), (escape(text or ""), role in learned), (after, False)):
                    out.append((conv_id, place, part, loss, valid))
                    place += 1
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["conv_id", "place", "segment", "loss", "valid"])

    return run


def format_conversations(turns: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """Rows (conv_id, place, segment, loss, valid): the text of every conversation, in three segments a turn.

    turns has conv_id, turn, role and text.  Joining the segments of a
    conversation by place gives its text; loss marks the segments to learn.
    valid says whether the turns up to this one are in a right order, and at
    the last turn whether the conversation may end there; no turn is dropped.
    Turns are taken by turn, then role and text, so repeated turn numbers have
    one order.  A null text is empty, a null role is an unknown one, and rows
    with a null conv_id make one conversation.  A conversation streams through
    one task a turn at a time, so its length does not matter for memory.
    """
    order = ["conv_id", "turn", "role", "text"]
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("turn", "role", F.xxhash64("text"))).alias("end"))
    ends = ends.select(F.col("conv_id").alias("_conv"), "end")
    marked = turns.select(*order).join(ends, F.col("conv_id").eqNullSafe(F.col("_conv")))
    marked = marked.withColumn("last", F.struct("turn", "role", F.xxhash64("text")) == F.col("end")).drop("_conv", "end")
    return marked.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_segments(template), "conv_id long, place long, segment string, loss boolean, valid boolean")


def _read_back(template: dict) -> callable:
    """Parse formatted text, using nothing but the segments and the template."""
    head, tail = (re.escape(template[k]).replace(r"\{role\}", "(.*?)") for k in ("before", "after"))
    one_turn = re.compile(f"{head}(.*?){tail}", re.S)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, text, digests = object(), "", None

        def closed():
            n, turns, loss_chars, loss, chars, valid = digests
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid

        for batch in batches:
            out = []
            for conv_id, segment, loss, valid in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss", "valid"))):
                if digests is None or conv_id != conv:
                    if digests:
                        out.append(closed())
                    conv, text, digests = conv_id, "", [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                digests[4] += len(segment)
                digests[5] = valid
                if loss:
                    learned = unescape(segment)
                    digests[2] += len(learned)
                    digests[3].update(learned.encode())
                text += segment
                if turn := one_turn.fullmatch(text) if segment == template["after"] else None:
                    digests[0] += 1
                    digests[1].update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                    text = ""
            yield _digest_rows(out)
        if digests:
            yield _digest_rows([closed()])

    return run


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "valid": pa.bool_()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))


def read_conversations(segments: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """One row per conversation with what its formatted segments say when they are read back.

    turns_sha256 digests role, newline, text and newline of each turn, and
    loss_sha256 all text under the loss flags, unescaped.
    """
    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_read_back(template), kinds)
