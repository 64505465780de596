"""Chat conversations as token ids with a loss mask.

A turn is laid out as

    <turn>ROLE<says>TEXT</turn>

The three markers are reserved ids beyond the vocabulary, spliced between
segments that are encoded separately, so no text can produce one. Where the
marker strings occur in a role or text they are broken with a backslash, so
the layout can be read back from its text form as well. Loss is taken on the
texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.tables import slices
from cellwatch.llm.tokens import TextEncoder, text_encoder

MARKERS = ("<turn>", "<says>", "</turn>")
TRAINED_ROLE = "assistant"

TURN_SCHEMA = "conv_id long, turn long, ids binary, loss binary"
CONVERSATION_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                       "loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Text in which no marker occurs; ``unescape`` gives the original."""
    text = text.replace("\\", "\\\\")
    for marker in MARKERS:
        text = text.replace(marker, marker[0] + "\\" + marker[1:])
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def assemble_turn(encoder: TextEncoder, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn, and a mask that is 1 where loss is taken."""
    opening, says, closing = range(encoder.size, encoder.size + len(MARKERS))
    segments = [[opening], encoder.encode_plain(escape(role)), [says], encoder.encode_plain(escape(text)), [closing]]
    trained = [0, 0, 0, int(role == TRAINED_ROLE), 0]
    ends = np.cumsum([len(segment) for segment in segments])
    changes = np.zeros(ends[-1] + 1, dtype=np.int8)
    np.add.at(changes, ends - [len(segment) for segment in segments], np.array(trained, dtype=np.int8))
    np.add.at(changes, ends, -np.array(trained, dtype=np.int8))
    return np.concatenate(segments).astype("<u4"), np.cumsum(changes[:-1], dtype=np.int8)


def read_turn(encoder: TextEncoder, ids: np.ndarray) -> tuple[str, str]:
    """Role and text of one turn's ids."""
    says = int(np.flatnonzero(ids == encoder.size + 1)[0])
    return unescape(encoder.decode(ids[1:says])), unescape(encoder.decode(ids[says + 1:-1]))


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """One row per turn: its ids (4 bytes each) and loss mask (1 byte each).

    Null roles and texts count as empty. Turns are encoded where they are
    read, so a long conversation is spread over tasks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in slices(batches, 512):
            turns = [assemble_turn(encoder, role or "", text or "") for role, text in
                     zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").cast(pa.int64()), batch.column("turn").cast(pa.int64()),
                 pa.array([ids.tobytes() for ids, _ in turns], pa.binary()),
                 pa.array([loss.tobytes() for _, loss in turns], pa.binary())],
                names=["conv_id", "turn", "ids", "loss"])

    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(encode, TURN_SCHEMA)


class _Digest:
    """What the turns of one conversation say, gathered turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.said, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, encoder: TextEncoder, ids: np.ndarray, loss: np.ndarray) -> None:
        role, text = read_turn(encoder, ids)
        self.said.update(f"{role}\n{text}\n".encode())
        trained = unescape(encoder.decode(ids[loss == 1]))
        self.trained.update(trained.encode())
        self.turns += 1
        self.loss_chars += len(trained)
        self.formatted_chars += len(encoder.decode(ids[ids < encoder.size])) + sum(map(len, MARKERS))

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.trained.hexdigest(),
                self.formatted_chars)


def conversation_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation, read back from formatted turns.

    Turns are taken in order of ``turn``; rows that repeat a turn all count,
    ordered by their ids, and a null turn comes first. Conversations stream
    through their task turn by turn, so their length is not bounded by memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current, done = text_encoder(vocabulary), None, []

        def rows() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = [part.split()[0] for part in CONVERSATION_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

        for batch in slices(batches, 512):
            for conv_id, ids, loss in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "ids", "loss"))):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(encoder, np.frombuffer(ids, "<u4"), np.frombuffer(loss, np.int8))
            if done:
                yield rows()
                done = []
        if current:
            done = [current.row()]
            yield rows()

    ordered = turns.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "ids")
    return ordered.mapInArrow(read, CONVERSATION_SCHEMA)


def formatted_conversations(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Format all conversations and read them back, one row each."""
    return conversation_digests(format_turns(conversations, vocabulary), vocabulary)
